"""Exact deduplication with deterministic block IDs, using only DataFrame operations.

Based on the naming technique of Karp, Miller and Rosenberg (1972). Texts are split into fixed-size
blocks, which are sorted to give equal blocks the same integer ID (the ``name`` column). Adjacent
IDs are paired and assigned new IDs, level by level, until one ID represents the whole text. IDs
come from comparing contents, so distinct texts never collide, and no shuffled row is larger than
a block.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    row_number,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from pricetide.llm.documents import (
    select_id_and_text,
    filter_by_verdicts,
    sanitize_text,
)
from pricetide.llm.scratch import Scratch, materialize
from pricetide.llm.skew import salted_join, salt_column

BLOCK_BYTES = 4096
RANK_BITS = 16
HOT_COPIES = 128
MAX_HOT_BUCKETS = 100_000


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for every row.

    Texts are compared after collapsing whitespace, with null treated as empty. Each group keeps
    exactly one row: the one with the smallest doc_id, nulls last. Repeated rows all count towards
    ``group_size``, and at most one of them is kept. ``text_sha256`` is the digest of the normalised
    text and is not used for grouping.
    """
    with Scratch(docs.sparkSession) as scratch:
        text_ids = materialize(
            _assign_text_ids(docs, block_bytes, scratch), "text-names"
        )
    sort_key = struct(isnull("doc_id"), "doc_id", "row")
    groups = text_ids.groupBy("level", "name").agg(
        F.min(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    return salted_join(text_ids, groups, ["level", "name"], spread_by="row").select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("keeper.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    verdicts = find_exact_duplicates(docs, block_bytes).withColumnRenamed(
        "text_sha256", "digest"
    )
    return filter_by_verdicts(
        docs, verdicts, sha2(normalize_whitespace(sanitize_text("text")), 256)
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    for character in "\t\n\v\f\r":
        text = replace(text, lit(character), lit(" "))
    return regexp_replace(text, "  +", " ")


def _assign_text_ids(docs: DataFrame, block_bytes: int, scratch: Scratch) -> DataFrame:
    """Return row, doc_id, text_sha256 and the (level, name) key that identifies the text."""
    blocks = _split_into_blocks(docs, block_bytes)
    levels = [_assign_value_ids(_salt_hot_blocks(blocks), scratch)]
    max_position = levels[0].agg(F.max("last")).first()[0] or 0
    salt = salt_column(docs.sparkSession, "row", "position")
    for _ in range(max_position.bit_length()):
        levels.append(
            _assign_value_ids(
                _pair_adjacent_ids(levels[-1]).withColumn("salt", salt), scratch
            )
        )
    text_ids_by_level = [
        block_ids.filter(col("last") == 0).withColumn("level", lit(level))
        for level, block_ids in enumerate(levels)
    ]
    return reduce(DataFrame.unionByName, text_ids_by_level).select(
        "row", "document.*", "level", "name"
    )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split texts into blocks with columns row, position, last, document and value.

    ``last`` is the position of the text's final block, and ``document`` is set only on its first.
    Rows are sorted before they are numbered so that task retries assign the same row IDs.
    """
    rows = select_id_and_text(docs).sortWithinPartitions("doc_id", "text")
    rows = rows.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        normalize_whitespace(col("text")).cast("binary").alias("content"),
    )
    last_position = greatest(lit(0), ceil(length("content") / block_bytes) - 1).cast(
        "int"
    )
    position = col("position")
    document = struct("doc_id", sha2("content", 256).alias("text_sha256"))
    return rows.withColumn("position", explode(sequence(lit(0), last_position))).select(
        "row",
        "position",
        last_position.alias("last"),
        when(position == 0, document).alias("document"),
        substring("content", position * block_bytes + 1, block_bytes).alias("value"),
    )


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Pair adjacent IDs in texts that still have more than one, padding an odd count with null."""
    pair_ids = [
        F.min(when(col("position") % 2 == parity, col("name"))) for parity in (0, 1)
    ]
    parent_positions = [
        shiftright(column, 1).alias(column) for column in ("position", "last")
    ]
    return (
        block_ids.filter(col("last") > 0)
        .groupBy("row", *parent_positions)
        .agg(F.max("document").alias("document"), array(*pair_ids).alias("value"))
    )


def _bucket() -> Column:
    """Hash ``value`` into a sort bucket, leaving the low bits zero to hold its rank."""
    return shiftleft(xxhash64("value"), RANK_BITS)


def _salt_hot_blocks(blocks: DataFrame) -> DataFrame:
    """Salt the most frequent blocks to reduce skew.

    Any unsalted block accounts for less than 1 / MAX_HOT_BUCKETS of all rows. Salting every block
    would send each one through a second sort.
    """
    hot_buckets = (
        blocks.groupBy(_bucket().alias("hot_bucket"))
        .count()
        .filter(col("count") >= HOT_COPIES)
        .orderBy(desc("count"), "hot_bucket")
        .limit(MAX_HOT_BUCKETS)
    )
    salt = when(
        isnotnull("hot_bucket"), salt_column(blocks.sparkSession, "row", "position")
    )
    flagged_blocks = blocks.join(
        broadcast(hot_buckets), _bucket() == col("hot_bucket"), "left"
    )
    return flagged_blocks.select(*blocks.columns, salt.alias("salt"))


def _assign_value_ids(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Replace value and salt with an ID (``name``): the value's bucket plus its rank in the bucket.

    Salted buckets are ranked per (bucket, salt) partition. Each partition emits its distinct
    values, a second sort ranks them across the bucket, and local ranks that are too low are
    corrected.
    """
    passthrough_cols = [
        column for column in df.columns if column not in ("value", "salt")
    ]
    join_keys = ["bucket", "salt", "rank"]
    window = Window.partitionBy("bucket", "salt").orderBy("value")
    is_representative = isnotnull("salt") & (
        row_number().over(window) == F.rank().over(window)
    )
    ranked = scratch.save(
        df.withColumn("bucket", _bucket()).withColumns(
            {
                "rank": dense_rank().over(window),
                "value": when(is_representative, col("value")),
            }
        )
    )
    bucket_rank = dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    corrections = scratch.save(
        ranked.filter(isnotnull("value"))
        .select(*join_keys, bucket_rank.alias("true_rank"))
        .filter(col("true_rank") != col("rank"))
    )
    rank = coalesce("true_rank", "rank")
    value_id = when(rank < 2**RANK_BITS, col("bucket") + rank).otherwise(
        raise_error("too many different blocks were dealt to one bucket")
    )
    return ranked.join(corrections, join_keys, "left").select(
        *passthrough_cols, value_id.alias("name")
    )
