"""CLI for the corpus operators. Each command reads a Parquet table and writes to a new folder."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pricetide.llm import chat, packing
from pricetide.llm.encoding import Codec, build_lexicon
from pricetide.llm.exact_dedup import drop_exact_duplicates
from pricetide.llm.minhash import SimilaritySettings
from pricetide.llm.near_dedup import drop_near_duplicates
from pricetide.llm.pii import pseudonymize
from pricetide.llm.quality import apply_quality_filter, order_rules
from pricetide.llm.token_counts import count_tokens
from pricetide.llm.toxicity import fit_toxicity
from pricetide.llm.warc import write_warc
from pricetide.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    if (result := args.job(spark.read.parquet(args.table), args)) is not None:
        result.write.parquet(args.output)


def filter_documents(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    return apply_quality_filter(docs, order_rules(docs))


def deduplicate_exact(docs: DataFrame, args: Namespace) -> DataFrame:
    """Deduplicate documents on whitespace-normalized text."""
    return drop_exact_duplicates(docs)


def deduplicate_near(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(
        docs, SimilaritySettings(args.shingle_words, args.percent)
    )


def pseudonymize_pii(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace PII with surrogates, keyed by the setting spark.pricetide.pii.secret."""
    return pseudonymize(docs)


def score_toxicity(docs: DataFrame, args: Namespace) -> DataFrame:
    """Train a toxicity model on the labelled documents, then score all documents."""
    model = fit_toxicity(docs, docs.sparkSession.read.parquet(args.labels))
    return model.score(docs, args.threshold)


def count_document_tokens(docs: DataFrame, args: Namespace) -> DataFrame:
    """Count each document's bytes and tokens."""
    return count_tokens(docs, args.tokenizer, args.limit)


def encode_documents(docs: DataFrame, args: Namespace) -> DataFrame:
    """Encode each document as little-endian uint32 token ids."""
    lexicon_path = build_lexicon(docs, args.tokenizer)
    return Codec(docs.sparkSession, args.tokenizer, lexicon_path).encode(docs)


def pack_documents(docs: DataFrame, args: Namespace) -> DataFrame:
    """Write one row per training sequence, with its token ids and document start offsets."""
    chunks = packing.chunk_documents(docs, args.tokenizer, args.end_id, args.capacity)
    return packing.assemble_sequences(packing.pack_chunks(chunks, args.capacity))


def format_conversations(turns: DataFrame, args: Namespace) -> DataFrame:
    """Format rows of conv_id, turn, role and either text or parts, with their loss spans."""
    turns = turns if "parts" in turns.columns else chat.to_text_turns(turns)
    return chat.format_chats(turns, segment_turns=args.segment_turns)


def archive_pages(pages: DataFrame, args: Namespace) -> None:
    """Write rows of page_id, url and html to dictionary-compressed WARC archives."""
    write_warc(pages, args.output)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "pricetide.llm", description="Prepare corpora for language models."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, needs_tokenizer: bool = False
    ) -> ArgumentParser:
        sub_parser = commands.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        sub_parser.set_defaults(job=job)
        sub_parser.add_argument("table", help="Parquet table to read")
        sub_parser.add_argument(
            "output", help="folder to write, which must not exist yet"
        )
        if needs_tokenizer:
            sub_parser.add_argument("--tokenizer", required=True, help="its JSON file")
        return sub_parser

    add_command("filter", filter_documents)
    add_command("dedup", deduplicate_exact)
    near_dedup_parser = add_command("near-dedup", deduplicate_near)
    near_dedup_parser.add_argument(
        "--shingle-words", type=int, default=SimilaritySettings.shingle_words
    )
    near_dedup_parser.add_argument(
        "--percent",
        type=int,
        default=SimilaritySettings.percent,
        help="least similarity",
    )
    add_command("pseudonymize", pseudonymize_pii)

    toxicity_parser = add_command("score-toxicity", score_toxicity)
    toxicity_parser.add_argument(
        "--labels", required=True, help="Parquet table of doc_id and toxic"
    )
    toxicity_parser.add_argument(
        "--threshold", type=float, default=0.3, help="least score to flag"
    )

    count_parser = add_command(
        "count-tokens", count_document_tokens, needs_tokenizer=True
    )
    count_parser.add_argument(
        "--limit", type=int, default=2048, help="flag documents with more tokens"
    )
    add_command("encode", encode_documents, needs_tokenizer=True)
    pack_parser = add_command("pack", pack_documents, needs_tokenizer=True)
    pack_parser.add_argument(
        "--end-id", type=int, required=True, help="id that ends a document"
    )
    pack_parser.add_argument(
        "--capacity", type=int, default=packing.SEQUENCE_TOKENS, help="in tokens"
    )

    chat_parser = add_command("format-chats", format_conversations)
    chat_parser.add_argument(
        "--segment-turns", type=int, help="cut conversations after so many turns"
    )
    add_command("archive", archive_pages)
    return parser
