"""Exact token counts without token ids, computed per word as byte count minus BPE merge count."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from pricetide.llm.batches import map_texts, segment_sums
from pricetide.llm.bpe import Vocabulary

MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_LENGTH = 32


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and over_limit (n_tokens > limit) for every row.

    A null or empty text has 0 bytes and 0 tokens. Rows are processed independently, without a
    shuffle, so null and duplicate ids pass through.
    """
    return docs.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        token_count("text", tokenizer_path).alias("n_tokens"),
    ).withColumn("over_limit", col("n_tokens") > limit)


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Return the token count of each text. A special token in the text counts as one token."""
    return map_texts(_TokenCounter(Vocabulary(tokenizer_path)), "long", text)


class _TokenCounter:
    """Counts tokens in text batches, with a bounded per-word cache shared across batches."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._known: dict[str, int] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = self._vocabulary.splitter.split(texts)
        get_cached = self._known.get
        counts = [
            get_cached(word) or self._count(word) for word in np.asarray(words.distinct)
        ]
        return pa.array(
            segment_sums(np.array(counts, np.int64)[words.codes], words.bounds)
        )

    def _count(self, word: str) -> int:
        if word in self._vocabulary.special_ids:
            return 1
        symbols = self._vocabulary.symbols_of(word.encode())
        count = len(symbols) - self._vocabulary.merge_by_heap(symbols)
        if len(self._known) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_WORD_LENGTH:
            self._known[word] = count
        return count
