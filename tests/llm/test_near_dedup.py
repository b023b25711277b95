import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pricetide.llm import near_dedup, queries
from pricetide.llm.components import connected_components
from pricetide.llm.minhash import (
    CoordinateIndex,
    SimilaritySettings,
    compute_signatures,
)
from pricetide.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from pricetide.llm.scratch import Scratch
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import (
    documents,
    replace_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

STRICT_SIMILARITY = SimilaritySettings(shingle_words=3, percent=85)


def make_shingles(text: str | None, shingle_size: int) -> set:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(1, len(words) - shingle_size + 1))
        if words
    }


def brute_force_near_duplicates(
    rows: list[tuple], similarity: SimilaritySettings
) -> list[tuple]:
    shingles = [make_shingles(text, similarity.shingle_words) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if (
            min_size
            and 100 * min_size >= similarity.percent * max_size
            and labels[a] != labels[b]
        ):
            overlap = len(shingles[a] & shingles[b])
            if 100 * overlap >= similarity.percent * (min_size + max_size - overlap):
                labels = [
                    labels[a] if label == labels[b] else label for label in labels
                ]
    ids_by_label = {}
    for label, (doc_id, _) in zip(labels, rows):
        ids_by_label.setdefault(label, []).extend([] if doc_id is None else [doc_id])
    min_ids = [min(ids_by_label[label], default=None) for label in labels]
    return sort_rows(
        (n, len(s), min_id, n == min_id)
        for (n, _), s, min_id in zip(rows, shingles, min_ids)
    )


def test_minhash_estimates_jaccard_similarity_of_long_texts():
    text = generate_text(1, 6000)
    similarity = SimilaritySettings(coordinates=400)
    texts = [text, replace_words(text, *range(0, 6000, 30))]
    signature_a, signature_b = (
        compute_signatures(similarity, pa.array(texts)).field("signature").to_pylist()
    )
    a, b = (make_shingles(text, 5) for text in texts)
    assert np.equal(signature_a, signature_b).mean() == pytest.approx(
        len(a & b) / len(a | b), abs=0.07
    )


def test_prefix_and_skip_merge_return_exactly_the_candidates_with_min_matches():
    rng = np.random.default_rng(0)
    diff_mask = (
        rng.random((200, STRICT_SIMILARITY.coordinates)) < rng.random((200, 1)) * 0.5
    )
    signatures = diff_mask * rng.integers(1, 4, diff_mask.shape) + 10 * np.arange(
        STRICT_SIMILARITY.coordinates
    )
    index = CoordinateIndex(STRICT_SIMILARITY, signatures, hosts=np.arange(150))
    for probe in range(150, 200):
        is_candidate = (signatures[:150] == signatures[probe]).sum(
            axis=1
        ) >= STRICT_SIMILARITY.min_matches
        candidates = index.matching(probe, *index.merge_prefix(probe))
        assert sorted(candidates) == np.flatnonzero(is_candidate).tolist()


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(1, 60), 59)
    edges = [*zip(nodes, nodes[1:]), (100, 101), (101, 100), (200, 200)]
    with Scratch(spark) as scratch:
        components_df = connected_components(
            spark.createDataFrame(edges, "node long, other long"), scratch
        )
        assert collect_sorted_rows(components_df) == [
            *((node, 1) for node in range(2, 60)),
            (101, 100),
        ]


def test_edge_cases_chains_and_loose_clusters_match_brute_force_with_small_blocks(
    spark,
):
    rng = random.Random(1)
    base_text = generate_text(2, 150)
    words = generate_text(3, 400).split()
    variants = [
        replace_words(base_text, *rng.sample(range(0, 150, 9), n % 7))
        for n in range(150)
    ]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 120, 6)]
    at_threshold = [" ".join(words[200 : 200 + size]) for size in (22, 19)]
    below_threshold = [" ".join(words[250 : 250 + size]) for size in (102, 86)]
    short_texts = [
        "two Words",
        "TWO\twords",
        "two",
        "É x",
        "é x",
        "x y x y x y",
        "y x y x",
    ]
    texts = [
        *variants,
        *chain,
        *at_threshold,
        *below_threshold,
        *short_texts,
        replace_words(make_edge_case_rows()[-4][1], 7),
    ]
    rows = [
        *make_edge_case_rows(),
        *zip(rng.sample(range(100, 999), len(texts)), texts),
        (None, base_text),
    ]
    result_df = find_near_duplicates(
        documents(spark, rows), STRICT_SIMILARITY, block_bytes=60_000
    )
    assert collect_sorted_rows(result_df) == brute_force_near_duplicates(
        rows, STRICT_SIMILARITY
    )


def test_near_identical_documents_are_only_compared_with_their_representative(
    spark, monkeypatch
):
    probe_counts, original_fn = [], near_dedup._meet

    def spy(*args, hosts, guests):
        probe_counts.append(guests.count())
        return original_fn(*args, hosts=hosts, guests=guests)

    monkeypatch.setattr(near_dedup, "_meet", spy)
    base_text = generate_text(4, 300)
    docs = documents(
        spark, [(n, replace_words(base_text, n % 300, tag=n)) for n in range(1500)]
    )
    assert set(collect_sorted_rows(find_near_duplicates(docs), "component_id")) == {
        (0,)
    }
    assert probe_counts == [1, 0]


def test_dedup_keeps_one_row_per_component_and_all_rows_without_words(spark):
    text = generate_text(5, 200)
    other_text = generate_text(6, 200)
    rows = [
        (1, text),
        (1, text),
        (2, replace_words(text, 9)),
        (2, other_text),
        (None, text),
    ]
    docs = documents(spark, [*rows, (7, ""), (8, None)])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (1, text),
        (2, other_text),
        (7, ""),
        (8, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicates_match_brute_force_on_corpus(
    spark, corpus_folder, sample_documents
):
    expected = brute_force_near_duplicates(
        collect_sorted_rows(sample_documents, "doc_id", "text"), STRICT_SIMILARITY
    )
    assert (
        collect_sorted_rows(queries.near_duplicates(spark, corpus_folder)) == expected
    )
