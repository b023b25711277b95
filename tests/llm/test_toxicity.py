"""The toxic texts in these tests are synthetic: generated text with nonsense words as insults."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pricetide.llm import queries
from pricetide.llm.kneser_ney import ModelSettings, fit_class_models
from pricetide.llm.toxicity import fit_toxicity
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import documents, make_edge_case_rows, generate_text, table


def generate_toxic_text(
    seed: int, num_words: int, insults=("zork", "Blargh!", "wuzzle")
) -> str:
    rng = random.Random(seed)
    indexed_words = enumerate(generate_text(seed, num_words).split())
    return " ".join(
        word if i % 25 else rng.choice(insults) for i, word in indexed_words
    )


def labels(spark, rows: list[tuple]):
    return table(spark, rows, doc_id=pa.int64(), label=pa.int32()).selectExpr(
        "doc_id", "label AS toxic", "score", "count"
    )


def test_likelihoods_match_direct_kneser_ney_computation(spark):
    examples = [
        ("a b a c", 0),
        ("b a b b d", 0),
        ("c c a e", 1),
        ("e c c b", 1),
        ("", 1),
    ]
    train_df = spark.createDataFrame(examples, "text string, toxic int")
    models = fit_class_models(train_df, ModelSettings(backoff_share=0, min_evidence=-1))
    bigram_counts = [Counter(), Counter()]
    for text, label in examples:
        bigram_counts[label].update(zip(["", *text.split()], text.split()))
    continuation_counts = [
        Counter(word for _, word in counts) for counts in bigram_counts
    ]

    def interpolate(counts: Counter, word: str, lower_order_prob: float) -> float:
        mass = max(counts[word] - 0.75, 0) + 0.75 * len(counts) * lower_order_prob
        return mass / counts.total() if counts else lower_order_prob

    def compute_probability(label: int, previous: str, word: str) -> float:
        pooled_counts = continuation_counts[0] + continuation_counts[1]
        pooled_prob = (pooled_counts[word] + 1) / (
            pooled_counts.total() + len(models.forms)
        )
        next_word_counts = Counter(
            {
                w: count
                for (v, w), count in bigram_counts[label].items()
                if v == previous
            }
        )
        return interpolate(
            next_word_counts,
            word,
            interpolate(continuation_counts[label], word, pooled_prob),
        )

    words = "c c e unseen a b d".split()
    ratios = [
        compute_probability(1, *bigram) / compute_probability(0, *bigram)
        for bigram in zip(["", *words], words)
    ]
    log_ratios = models.log_ratios(
        pa.array(["", "C, c; e unseen a-b d", "?"])
    ).to_pylist()
    assert log_ratios == pytest.approx([0, sum(map(math.log, ratios)) / len(words), 0])


def test_probabilities_sum_to_one_after_pruning(spark):
    examples = [
        (generate_toxic_text(n, 80), 1) if n % 3 == 0 else (generate_text(n, 80), 0)
        for n in range(60)
    ]
    train_df = spark.createDataFrame(examples, "text string, toxic int")
    models = fit_class_models(train_df, ModelSettings(max_forms=2, max_bigrams=3))
    tokens = np.arange(len(models.forms))
    for previous in tokens:
        totals = models.probabilities(np.full_like(tokens, previous), tokens).sum(
            axis=0
        )
        assert totals == pytest.approx([1, 1])


def test_classifies_unseen_texts_of_any_length_despite_near_duplicates_and_noisy_labels(
    spark,
):
    train_rows = [
        (n, generate_toxic_text(n, 100) if n % 5 == 0 else generate_text(n, 100))
        for n in range(100, 400)
    ]
    train_rows += [
        (n, f"{generate_toxic_text(7, 100)} {n}") for n in range(400, 600, 5)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n, _ in train_rows]
    label_rows += [(100, 0), (101, None), (102, 7), (None, 1), (9999, 1)]
    model = fit_toxicity(
        documents(spark, train_rows + make_edge_case_rows()), labels(spark, label_rows)
    )

    texts = [
        generate_toxic_text(1, 30),
        generate_toxic_text(2, 20_000),
        generate_text(3, 30),
        generate_text(7, 100),
    ]
    assert collect_sorted_rows(
        model.score(documents(spark, [*enumerate(texts)])), "doc_id", "predicted"
    ) == [*enumerate([1, 1, 0, 0])]
    scores = collect_sorted_rows(
        model.score(documents(spark, make_edge_case_rows())), "score", "predicted"
    )
    assert len(scores) == len(make_edge_case_rows())
    assert all(0 <= score < 0.3 and not predicted for score, predicted in scores)


@pytest.mark.parametrize("marks", [[], [(0, 0), (1, 0)]])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, marks):
    docs = documents(
        spark, [(0, generate_text(0, 50)), (1, generate_text(1, 50)), (2, None)]
    )
    model = fit_toxicity(docs, labels(spark, marks))
    scores = [score for (score,) in collect_sorted_rows(model.score(docs), "score")]
    assert scores == pytest.approx([1 / (len(marks) + 2)] * 3)
    assert model.score(documents(spark, [])).collect() == []


def test_held_out_precision_and_recall_exceed_90_percent(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scored_df = queries.toxicity_scores(spark, folder).filter("held_out")
    labelled_df = scored_df.join(queries.read_corpus(spark, folder, "labels"), "doc_id")
    confusion_matrix = Counter(collect_sorted_rows(labelled_df, "toxic", "predicted"))
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
