"""Turn raw documents into packed training sequences: filter, deduplicate, pseudonymize, pack.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages except the last preserve the input columns. Each handles nulls, duplicate rows, extra
columns and empty tables as documented by its operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from pricetide.llm.exact_dedup import drop_exact_duplicates
from pricetide.llm.near_dedup import drop_near_duplicates
from pricetide.llm.pii import pseudonymize
from pricetide.llm.quality import apply_quality_filter, order_rules
from pricetide.llm.queries import read_corpus, sequence_layout
from pricetide.llm.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including those with null text."""
    return apply_quality_filter(docs, order_rules(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest doc_id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def pseudonymize_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` if present. No rows are dropped."""
    pseudonymized = pseudonymize(docs)
    if "n_chars" not in docs.columns:
        return pseudonymized
    return pseudonymized.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 4096-token sequence."""
    return sequence_layout(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("minhash_near_dedup", remove_near_duplicates),
    ("pii", pseudonymize_pii),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each in the shared folder."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
