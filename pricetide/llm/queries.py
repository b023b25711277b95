"""Predefined corpus jobs, each taking a SparkSession and a folder of Parquet tables.

Each job runs an operator over a full table with production settings. Large outputs, such as token
ids or archives, are reported as digests so that runs can be compared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from pricetide.llm.bpe import ID_TYPE, resolve_tokenizer_path
from pricetide.llm.encoding import Codec, build_lexicon
from pricetide.llm.exact_dedup import find_exact_duplicates
from pricetide.llm.minhash import SimilaritySettings
from pricetide.llm.near_dedup import find_near_duplicates
from pricetide.llm.packing import chunk_documents, pack_chunks
from pricetide.llm.pii import replace_pii
from pricetide.llm.quality import COUNTS, evaluate_quality, order_rules
from pricetide.llm.token_counts import count_tokens
from pricetide.llm.toxicity import fit_toxicity
from pricetide.llm.warc import describe_payloads, read_warc, write_warc
from pricetide.runtime import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed sequences and a CRC of its token ids."""
    chunks = chunk_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return one row per chunk."""
    return sequence_layout(read_corpus(spark, folder))


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_corpus(spark, folder)
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    codec = Codec(spark, tokenizer_path, build_lexicon(docs, tokenizer_path))
    return codec.round_trip(docs).select(
        "doc_id",
        (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, a flag for short or repetitive text, and the filter result."""
    docs = read_corpus(spark, folder)
    base_failed = (col("n_words") < 50) | (2 * col("n_repeat_words") > col("n_words"))
    evaluated = evaluate_quality(docs, order_rules(docs), report=COUNTS)
    return evaluated.select("doc_id", *COUNTS, base_failed.alias("base_failed"), "kept")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 2048-token context."""
    return count_tokens(
        read_corpus(spark, folder), resolve_tokenizer_path(WORD_TOKENIZER), limit=2048
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents by whitespace-normalized text and mark the one to keep in each group."""
    return find_exact_duplicates(read_corpus(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at 85% similarity on three-word shingles."""
    return find_near_duplicates(
        read_corpus(spark, folder), SimilaritySettings(shingle_words=3, percent=85)
    )


def pii_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its PII replaced, along with the replacement spans."""
    return replace_pii(read_corpus(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, training without the labels of the 25% ``held_out`` split."""
    docs = read_corpus(spark, folder)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_toxicity(docs, read_corpus(spark, folder, "labels").filter(~held_out))
    scored = model.score(docs, threshold=0.3)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "log_ratio"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC to the shared folder, then read back and summarize each record."""
    archive_path = new_scratch_path(spark, "archives")
    write_warc(read_corpus(spark, folder, "pages"), archive_path)
    return describe_payloads(read_warc(spark, archive_path))
