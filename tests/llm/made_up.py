"""Synthetic data for the corpus tests, including deliberate edge cases."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "a",
    "It's  we'll   they'RE 'd'm\n\n indented\ttab \n",
    "1234567 3.14 ½ ² ٣٤ Ⅳ",
    "ΟΔΟΣ ΣΟΦΟΣ İstanbul ǅ ß ẞ",
    "é ́ café Å 한국어 가",
    "no break   wide　  x\u0085y \x1c\x1f z\x00z",
    "日本語のテキスト、空白なし。👩‍👩‍👧‍👦 🏳️‍🌈 \U0001fae9 \U00010d50 �",
    "a  <|endoftext|> b<|startoftext|><|endoftext|>\n<|ENDOFTEXT|> <|endoftext",
    "a" * 3001 + " " + "=-" * 700 + " " * 90 + "ab" * 24 + " " + "ab" * 25,
]

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    row salt value name rank count kept digest copy node key hub source attempts result kind toxic
    losing_id spared_id verdict score piece position page payload chat start
    """.split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def table(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    schema = pa.schema(column_types)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], schema
    )
    return with_conflicting_columns(spark.createDataFrame(arrow_table))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus columns with conflicting names."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts plus a long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 20_000)]))
    return [*rows, rows[5], (5, "another text"), (None, "no id")]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdgklmnprstv" for vowel in "aeiouéü"
    ]
    syllable_counts = rng.choices([2, 3], k=num_words)
    return " ".join(
        "".join(rng.choices(syllables, k=count)) for count in syllable_counts
    )


def replace_words(text: str, *positions: int, tag: object = "") -> str:
    """Return the text with the words at the given positions replaced."""
    words = text.split(" ")
    return " ".join(
        f"new{i}{tag}" if i in positions else word for i, word in enumerate(words)
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_duckdb_query(sql: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()
