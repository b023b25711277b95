import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pricetide.llm import queries
from pricetide.llm.bpe import resolve_tokenizer_path
from pricetide.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from pricetide.llm.packing_plan import Grouping, best_fit, linear_groups, plan_sequences
from pricetide.llm.queries import WORD_TOKENIZER
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import documents, sort_rows, make_edge_case_rows, table
from tests.llm.test_tokens import encode_with_reference, serialize_token_ids

HISTOGRAMS = st.dictionaries(st.integers(1, 100), st.integers(1, 40), max_size=30)


def count_sequences(runs) -> int:
    return sum(run.count for run in runs)


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        ids = [*encode_with_reference(WORD_TOKENIZER, text), 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            chunks.append(
                (doc_id, chunk_index, start, len(chunk), serialize_token_ids(chunk))
            )
    return sort_rows(chunks)


def validate_and_get_sequence_lengths(layout_df, capacity: int) -> list[int]:
    """Assert that sequences are contiguous from offset 0 and within capacity; return their lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        layout_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_groups_have_equal_cardinality_and_split_ties():
    assert linear_groups({90: 1, 80: 4, 70: 2}, 3) == [
        {90: 1, 80: 2},
        {80: 2, 70: 1},
        {70: 1},
    ]


@settings(deadline=None)
@given(
    HISTOGRAMS,
    st.sampled_from([0.15, 0.25, 0.4]),
    st.integers(1, 20),
    st.integers(0, 11),
)
def test_plan_assigns_every_chunk_exactly_once(
    histogram, fraction, num_groups, exponent
):
    histogram = {length: count * 10**exponent for length, count in histogram.items()}
    assigned_counts = Counter()
    for run in plan_sequences(histogram, 100, [Grouping(fraction, num_groups)]):
        assert run.count > 0 and 0 <= run.room == 100 - sum(
            n * num_chunks for n, num_chunks in run.contents
        )
        for length, num_chunks in run.contents:
            assigned_counts[length] += num_chunks * run.count
    assert assigned_counts == histogram


@settings(deadline=None)
@given(HISTOGRAMS)
def test_best_fit_on_runs_matches_per_chunk_best_fit(histogram):
    free_space = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if not any(space >= length for space in free_space):
            free_space.append(100)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    runs = best_fit([], histogram, 100)
    assert [run.room for run in runs for _ in range(run.count)] == sorted(free_space)


def test_configuration_plan_outperforms_best_fit_on_its_worst_case():
    histogram = {42: 12_800, 29: 25_600}
    assert count_sequences(best_fit([], histogram, 100)) == 14_934
    assert count_sequences(plan_sequences(histogram, 100)) <= 12_800 * 1.01


def test_edge_cases_are_chunked_packed_and_assembled_losslessly(spark):
    docs = documents(spark, make_edge_case_rows())
    chunks_df = chunk_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1, capacity=64
    )
    layout_df = pack_chunks(chunks_df, capacity=64)
    assert collect_sorted_rows(layout_df, *chunks_df.columns) == expected_pieces(
        make_edge_case_rows(), 64
    )
    validate_and_get_sequence_lengths(layout_df, 64)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(layout_df), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in collect_sorted_rows(
        layout_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_packing_preserves_duplicate_rows_and_extra_columns(spark):
    chunks_df = table(
        spark, [(7, -1)] * 900 + [(3, -1)] * 900, length=pa.int32(), offset=pa.int64()
    )
    layout_df = pack_chunks(chunks_df, capacity=10)
    assert validate_and_get_sequence_lengths(layout_df, 10) == [10] * 900
    assert layout_df.filter(col("rank") == "my rank").count() == 1800


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_chunks(table(spark, [(length,)], length=pa.int64()), capacity=10)


def test_empty_input_returns_no_chunks(spark):
    assert queries.sequence_layout(documents(spark, [])).collect() == []


def test_corpus_packs_within_one_sequence_of_lower_bound(
    spark, corpus_folder, sample_documents
):
    layout_df = queries.packed_sequences(spark, corpus_folder)
    expected = expected_pieces(
        collect_sorted_rows(sample_documents, "doc_id", "text"), 4096
    )
    assert collect_sorted_rows(
        layout_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected]
    sequence_lengths = validate_and_get_sequence_lengths(layout_df, 4096)
    assert len(sequence_lengths) <= -(-sum(sequence_lengths) // 4096) + 1
