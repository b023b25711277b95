"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)

from pricetide.llm.batches import lengths_to_offsets, expand_ranges, iter_slices
from pricetide.llm.bpe import Vocabulary, pack_ids
from pricetide.llm.documents import select_id_and_text
from pricetide.llm.packing_plan import GROUPINGS, Grouping, Run, plan_sequences
from pricetide.llm.scratch import materialize
from pricetide.llm.skew import salt_column

SEQUENCE_TOKENS = 4096


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into chunks of at most ``capacity`` tokens.

    Returns doc_id, piece (zero-based chunk index), start (token offset in the document), length and
    ids (binary, four little-endian bytes each). A null or empty text produces one chunk containing
    only ``end_id``.
    """
    df = select_id_and_text(docs)
    schema = f"doc_id {df.dtypes[0][1]}, piece int, start long, length long, ids binary"
    return df.mapInArrow(
        partial(_encode_and_chunk, Vocabulary(tokenizer_path), end_id, capacity), schema
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    groupings: Sequence[Grouping] = GROUPINGS,
) -> DataFrame:
    """Bin-pack rows by ``length`` using linear grouping, adding sequence_id and offset.

    A single plan covers the whole table, which avoids per-partition waste. It is built from the
    length histogram, which has at most ``capacity`` rows; see ``plan_sequences``. Chunks are ranked
    within each length, and the n-th chunk is assigned the n-th position planned for that length.

    Duplicate rows each get their own position. Other columns pass through, but an existing
    sequence_id or offset is replaced. Raises ValueError if a length is null or outside 1 to
    ``capacity``.
    """
    df = chunks.drop("sequence_id", "offset").select(
        struct("*").alias("piece"),
        coalesce(col("length").cast("long"), lit(0)).alias("length"),
        monotonically_increasing_id().alias("row"),
    )
    df = materialize(df, "pieces")
    histogram = df.groupBy(greatest(lit(0), least("length", lit(capacity + 1)))).count()
    runs = plan_sequences(dict(histogram.collect()), capacity, groupings)
    packed = _rank_within_length(df).select(
        "piece", _sequence_position(runs).alias("place")
    )
    return packed.select("piece.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ids, plus doc_ids and offsets for attention masks."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _encode_and_chunk(
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            words = vocabulary.splitter.split(batch["text"][row_slice])
            encoded = words.concatenate(vocabulary.encode_words(words.distinct))
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
            token_counts = np.diff(offsets).astype(np.int64) + 1
            chunk_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
            chunk_indices = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
            lengths = np.minimum(
                capacity, token_counts[doc_indices] - chunk_indices * capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": lengths,
                    "ids": pack_ids(ids, lengths_to_offsets(lengths)),
                }
            )


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Add a zero-based rank within each length, using salted shards since lengths may be skewed."""
    df = df.withColumn("shard", salt_column(df.sparkSession, "row"))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shards = df.groupBy("length", "shard").count()
    shards = shards.select(
        "length", "shard", (running_count - col("count")).alias("earlier")
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("row")
    )
    rank = col("earlier") + rank_in_shard - 1
    return df.join(shards, ["length", "shard"]).withColumn("rank", rank)


def _sequence_position(runs: list[Run]) -> Column:
    """Return a column that maps a chunk's length and rank to its sequence_id and offset."""
    slots, sequence_id = [], 0
    for run in runs:
        offset = 0
        for length, n_chunks in run.contents:
            slots.append((length, sequence_id, offset, n_chunks, n_chunks * run.count))
            offset += length * n_chunks
        sequence_id += run.count
    lengths, sequence_ids, offsets, per_sequence, sizes = (
        np.array(sorted(slots), int).reshape(-1, 5).T
    )
    slot_starts = lengths_to_offsets(sizes)

    @arrow_udf("sequence_id long, offset long")
    def assign_position(length: pa.Array, rank: pa.Array) -> pa.Array:
        global_rank = (
            slot_starts[np.searchsorted(lengths, length.to_numpy())] + rank.to_numpy()
        )
        slot = np.searchsorted(slot_starts, global_rank, "right") - 1
        index_in_run, position = np.divmod(
            global_rank - slot_starts[slot], per_sequence[slot]
        )
        arrays = [
            sequence_ids[slot] + index_in_run,
            offsets[slot] + position * lengths[slot],
        ]
        return pa.StructArray.from_arrays(arrays, ["sequence_id", "offset"])

    return assign_position("length", "rank")
