import pytest
from pyspark.sql.functions import xxhash64

from pricetide.llm import exact_dedup, queries
from pricetide.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from pricetide.llm.queries_sql import EXACT_DUPLICATES
from pricetide.llm.scratch import Scratch
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import documents, make_edge_case_rows, run_duckdb_query

# With 4-byte blocks, these texts differ only in a single block, block order or block count.
BLOCK_BOUNDARY_TEXTS = [
    *("abcd" * num_blocks for num_blocks in range(1, 8)),
    *("abcd" * 5 + suffix for suffix in ("a", "ab", "abce", "abcé", "abcè")),
    "abcdefgh",
    "efghabcd",
    "ab  cd\t\nef",
    "ab cd ef",
    " ab cd ef",
    "ab cd ef",
]


def assert_matches_sql(docs, **options):
    expected = run_duckdb_query(EXACT_DUPLICATES, documents=docs)
    assert_same_rows(find_exact_duplicates(docs, **options), expected)


def test_sample_corpus_matches_sql(spark, corpus_folder, sample_documents):
    expected = run_duckdb_query(EXACT_DUPLICATES, documents=sample_documents)
    assert_same_rows(queries.exact_duplicates(spark, corpus_folder), expected)


@pytest.mark.parametrize(
    "rows", [[], [*make_edge_case_rows(), (None, "a"), *make_edge_case_rows()[-4:]]]
)
def test_edge_cases_and_empty_input_match_sql(spark, rows):
    assert_matches_sql(documents(spark, rows), block_bytes=2**15)


def test_matches_sql_with_hash_collisions_and_hot_blocks(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_bucket", lambda: xxhash64("value") * 0)
    monkeypatch.setattr(exact_dedup, "HOT_COPIES", 2)
    assert_matches_sql(
        documents(spark, list(enumerate(BLOCK_BOUNDARY_TEXTS * 3))), block_bytes=4
    )


def test_intermediate_plans_use_no_python_udfs(spark, monkeypatch):
    plans, original_save = [], Scratch.save

    def capture_plan_and_save(scratch, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_save(scratch, df)

    monkeypatch.setattr(Scratch, "save", capture_plan_and_save)
    assert_matches_sql(
        documents(spark, list(enumerate(BLOCK_BOUNDARY_TEXTS))), block_bytes=16
    )
    assert plans and not any(
        marker in plan for plan in plans for marker in ("Python", "InArrow")
    )


def test_dedup_keeps_one_row_per_text_with_duplicate_and_null_ids(spark):
    rows = [(1, "a b"), (1, "a  b"), (1, "c"), (2, "c"), (None, "c"), (None, "d")]
    docs = documents(spark, [*rows, rows[0], (3, None), (4, "")])
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "d"),
        (1, "a  b"),
        (1, "c"),
        (3, None),
    ]
