import re
import time

import pytest

from pricetide.llm import queries
from pricetide.llm.quality import (
    COUNTS,
    RULES,
    Rule,
    evaluate_quality,
    apply_quality_filter,
    order_rules,
)
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import documents, sort_rows, make_edge_case_rows, generate_text

CLEAN_TEXT = generate_text(1, 120)
# Synthetic low-quality texts. Each fails the named rule and passes all earlier rules.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(2, 49),
    "repeated_phrases": f"{generate_text(3, 30)} " * 3,
    "odd_word_length": CLEAN_TEXT.replace(" ", "lengthening "),
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": "\nagain\nagain\n".join(
        generate_text(seed, 20) for seed in range(6)
    ),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "one_word_dominates": CLEAN_TEXT.replace(" ", " spam "),
}


def brute_force_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigram_starts = {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(" ".join(words[start : start + 3]), []).append(start)
    repeated_positions = {
        i + n
        for starts in trigram_starts.values()
        if starts[1:]
        for i in starts
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        (50, "a a a a"),
        (51, "a b c x a b c\n \n \nq\nq\r\nq"),
        (52, "a b a b"),
    ]
    quality_df = evaluate_quality(documents(spark, rows), RULES, report=COUNTS)
    expected = sort_rows((doc_id, *brute_force_counts(text)) for doc_id, text in rows)
    assert collect_sorted_rows(quality_df, "doc_id", *COUNTS) == expected


def test_each_rule_rejects_its_example_and_filtering_is_order_independent(spark):
    docs = documents(
        spark,
        [
            *enumerate(LOW_QUALITY_TEXTS.values()),
            (20, CLEAN_TEXT),
            (20, CLEAN_TEXT),
            (21, None),
        ],
    )
    expected_reasons = [
        *enumerate(LOW_QUALITY_TEXTS),
        (20, None),
        (20, None),
        (21, "too_few_words"),
    ]
    assert (
        collect_sorted_rows(evaluate_quality(docs, RULES), "doc_id", "rejected_by")
        == expected_reasons
    )
    filtered_df = apply_quality_filter(docs, RULES[::-1])
    assert filtered_df.columns == docs.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(20,), (20,)]


def test_evaluation_short_circuits_after_first_rejection(spark):
    rules = [Rule("first", lambda signals: True), Rule("broken", lambda signals: 1 / 0)]
    assert collect_sorted_rows(
        evaluate_quality(documents(spark, [(1, "a")]), rules)
    ) == [(1, "first", False)]


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def make_rule(name: str, rejected_letters: bytes, cost_ms: float) -> Rule:
        def rejects(signals) -> bool:
            deadline = time.thread_time() + cost_ms / 1000
            while time.thread_time() < deadline:
                pass
            return signals.text in rejected_letters

        return Rule(name, rejects)

    rules = [
        make_rule("redundant", b"abc", 2),
        make_rule("broad but slow", b"abcdefgh", 40),
        make_rule("narrow", b"i", 2),
        make_rule("broad", b"abcdef", 1),
    ]
    ordered_rules = order_rules(documents(spark, list(enumerate("abcdefghij"))), rules)
    assert [rule.name for rule in ordered_rules] == [
        "broad",
        "narrow",
        "broad but slow",
        "redundant",
    ]


def test_empty_input_preserves_rule_order_and_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert order_rules(empty_df) == list(RULES)
    assert evaluate_quality(empty_df, RULES, COUNTS).collect() == []


def test_quality_results_match_corpus_labels(spark, corpus_folder, sample_documents):
    quality_df = queries.quality_verdicts(spark, corpus_folder)
    texts = collect_sorted_rows(sample_documents, "doc_id", "text")
    assert collect_sorted_rows(quality_df, "doc_id", *COUNTS) == [
        (n, *brute_force_counts(t)) for n, t in texts
    ]
    assert quality_df.filter("base_failed AND kept").isEmpty()
    labelled_df = quality_df.join(
        queries.read_corpus(spark, corpus_folder, "labels"), "doc_id"
    )
    outcomes = collect_sorted_rows(
        labelled_df.filter("n_words >= 50"), "kept", "quality"
    )
    num_correct = sum(predicted == label for predicted, label in outcomes)
    assert num_correct / len(outcomes) == pytest.approx(1, abs=0.01)
