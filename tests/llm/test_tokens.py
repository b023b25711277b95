"""Test token counting, encoding and decoding against the tokenizers library."""

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricetide.llm import queries
from pricetide.llm.batches import iter_slices
from pricetide.llm.bpe import Vocabulary, resolve_tokenizer_path
from pricetide.llm.encoding import Codec, build_lexicon
from pricetide.llm.lexicon import Lexicon, compile_lexicon
from pricetide.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from pricetide.llm.splitting import LATIN
from pricetide.llm.token_counts import count_tokens
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import documents, sort_rows, make_edge_case_rows, table

PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "name", [BYTE_TOKENIZER, WORD_TOKENIZER]
)
FRAGMENTS = [*" \n\t  'slLe1.<é́Σ語", "  ", "the", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


@cache
def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def load_vocabulary(name: str) -> Vocabulary:
    return Vocabulary(resolve_tokenizer_path(name))


def encode_with_reference(name: str, text: str | None) -> list[int]:
    return (
        load_reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )


def encode_with_vocabulary(name: str, texts: list[str]) -> list[list[int]]:
    words = load_vocabulary(name).splitter.split(pa.array(texts, pa.string()))
    return words.concatenate(
        load_vocabulary(name).encode_words(words.distinct)
    ).to_pylist()


def serialize_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def build_codec(docs, max_words: int = 1000) -> Codec:
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    return Codec(docs.sparkSession, path, build_lexicon(docs, path, max_words))


@PARAMETRIZE_TOKENIZERS
@settings(deadline=None, max_examples=200)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_batch_encoding_matches_reference(name, texts):
    assert encode_with_vocabulary(name, texts) == [
        encode_with_reference(name, text) for text in texts
    ]


@PARAMETRIZE_TOKENIZERS
def test_splitting_matches_reference_for_every_fast_path_character(name):
    texts = [f"a{c}b 1{c}2 .{c}. {c}{c} '{c}  {c} x" for c in LATIN]
    assert encode_with_vocabulary(name, texts) == [
        encode_with_reference(name, text) for text in texts
    ]


def test_slices_are_bounded_by_bytes_and_cover_all_values():
    values = pa.array(["aaa", "", "bb", "c" * 9, "d", "e"])
    assert list(iter_slices(values, 5)) == [slice(0, 3), slice(3, 4), slice(4, 6)]


def test_token_counts_match_reference_on_edge_cases(spark):
    counts_df = count_tokens(
        documents(spark, make_edge_case_rows()),
        resolve_tokenizer_path(WORD_TOKENIZER),
        limit=20,
    )
    expected_counts = [
        (
            doc_id,
            len((text or "").encode()),
            len(encode_with_reference(WORD_TOKENIZER, text)),
        )
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_sorted_rows(counts_df) == sort_rows(
        (*row, row[2] > 20) for row in expected_counts
    )


def test_token_counts_match_reference_on_corpus(spark, corpus_folder, sample_documents):
    texts = collect_sorted_rows(sample_documents, "doc_id", "text")
    expected = [
        (doc_id, len(encode_with_reference(WORD_TOKENIZER, text)))
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(
            queries.token_counts(spark, corpus_folder), "doc_id", "n_tokens"
        )
        == expected
    )


@settings(deadline=None)
@given(
    entries=st.dictionaries(
        st.text("abé", min_size=1, max_size=5), st.lists(st.integers(0, 3))
    ),
    others=st.lists(st.text("abéz", min_size=1, max_size=6)),
)
def test_lexicon_returns_ids_for_known_words_only(entries, others):
    lexicon = Lexicon(
        compile_lexicon({word.encode(): ids for word, ids in entries.items()})
    )
    words = [*others, *entries]
    is_known, ids = lexicon.look_up(pa.array(words, pa.string()))
    assert is_known.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries[word] for word in words if word in entries]


def test_lexicon_stores_shared_suffixes_once():
    suffixes = {b"": [], b"ing": [1000], b"ed": [1001]}
    words = {
        bytes([n]) + suffix: [n, *ids]
        for n in range(50)
        for suffix, ids in suffixes.items()
    }
    states = [
        "start",
        "after the stem",
        "after i",
        "after n",
        "after e",
        "before the end",
        "end",
    ]
    assert Lexicon(compile_lexicon(words)).state_count == len(states)


@pytest.mark.parametrize("max_words", [0, 40, 100_000])
def test_round_trip_is_independent_of_lexicon_size(spark, max_words):
    docs = documents(spark, make_edge_case_rows())
    expected = [
        (n, serialize_token_ids(encode_with_reference(BYTE_TOKENIZER, t)), t or "")
        for n, t in make_edge_case_rows()
    ]
    assert collect_sorted_rows(
        build_codec(docs, max_words).round_trip(docs)
    ) == sort_rows(expected)


def test_decoding_matches_reference_on_invalid_utf8_and_unknown_ids(spark):
    emoji_ids = encode_with_reference(BYTE_TOKENIZER, "a👩語")
    id_lists = [emoji_ids[:2], emoji_ids[2:], [50256, 64], [64, 99_999, 65], []]
    rows = [*enumerate(map(serialize_token_ids, id_lists)), (9, None)]
    codec = build_codec(documents(spark, [(1, "a few words")]))
    decoded_df = codec.decode(table(spark, rows, doc_id=pa.int64(), ids=pa.binary()))
    texts = [
        load_reference_tokenizer(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False)
        for ids in id_lists
    ]
    assert collect_sorted_rows(decoded_df) == [*enumerate(texts), (9, "")]
    assert collect_sorted_rows(
        codec.decode(codec.encode(documents(spark, [(1, "a b")])))
    ) == [(1, "a b")]


def test_round_trip_query_matches_reference(spark, corpus_folder, sample_documents):
    expected = []
    for doc_id, text in collect_sorted_rows(sample_documents, "doc_id", "text"):
        ids = encode_with_reference(BYTE_TOKENIZER, text)
        digests = [
            hashlib.sha256(content).hexdigest()
            for content in (serialize_token_ids(ids), text.encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    assert (
        collect_sorted_rows(queries.encoding_round_trip(spark, corpus_folder))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        count_tokens(empty_df, resolve_tokenizer_path(WORD_TOKENIZER)).collect() == []
    )
    assert build_codec(empty_df).round_trip(empty_df).collect() == []


def test_codec_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="cannot be decoded"):
        Codec(spark, resolve_tokenizer_path(WORD_TOKENIZER), "unused")
