"""The email address in these test documents is synthetic."""

from pyspark.sql.functions import length

import corpus_pipeline
from pricetide.llm.scratch import materialize
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, replace_words, generate_text
from tests.llm.test_packing import validate_and_get_sequence_lengths


def run_stages(spark, rows: list[tuple]) -> list:
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "unused"), name))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_processes_previous_stage_output(spark):
    text = generate_text(1, 300)
    pii_text = f"{generate_text(2, 100)} ann@example.org"
    rows = [
        (1, text),
        (1, text),
        (2, text.replace(" ", "\n")),
        (3, replace_words(text, 5)),
        (4, pii_text),
    ]
    rows += [
        (None, generate_text(3, 9000)),
        (5, text.upper()),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    filtered_df, exact_deduped_df, near_deduped_df, pseudonymized_df, packed_df = (
        run_stages(spark, rows)
    )

    def collect_ids(df) -> list:
        return [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]

    assert collect_ids(filtered_df) == [None, 1, 1, 2, 3, 4]
    assert collect_ids(exact_deduped_df) == [None, 1, 3, 4]
    assert (
        collect_ids(near_deduped_df)
        == collect_ids(pseudonymized_df)
        == collect_ids(packed_df.filter("piece = 0"))
        == [None, 1, 4]
    )
    assert collect_ids(pseudonymized_df.exceptAll(near_deduped_df)) == [4]
    assert pseudonymized_df.filter(
        "contains(text, 'ann@example') OR n_chars != length(text)"
    ).isEmpty()
    validate_and_get_sequence_lengths(packed_df, 4096)


def test_all_stages_handle_empty_input(spark):
    assert all(result.isEmpty() for result in run_stages(spark, []))


def test_pipeline_packs_corpus_with_high_utilization(
    spark, corpus_folder, sample_documents
):
    packed_df = corpus_pipeline.run(spark, corpus_folder)
    assert 0.6 < packed_df.filter("piece = 0").count() / sample_documents.count() < 0.85
    sequence_lengths = validate_and_get_sequence_lengths(packed_df, 4096)
    assert sum(sequence_lengths) > 0.99 * 4096 * len(sequence_lengths)
