"""Interpolated Kneser-Ney bigram models of toxic and ordinary text, with a shared backoff.

Both models back off from bigrams to their own continuation counts, then to shared continuation
counts, so an expression unseen in one class still gets a reasonable probability in it.

Most words carry no class signal, and their noisy counts would outweigh the few that do. A word
therefore gets its own token only if its usage differs significantly between the classes; otherwise
it falls back to a significant stem. All remaining words map to one out-of-vocabulary token. Both
models would use the shared counts within that token, so this factor cancels in their ratio.

The difference must be significant in both document frequency, which is robust to a single long
text, and continuation count (the number of distinct preceding words), which is robust to duplicate
texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    isnull,
    least,
    lit,
    log,
    substring,
    when,
)

from pricetide.llm.batches import (
    Words,
    map_texts,
    iter_slices,
    segment_sums,
    drop_empty_strings,
)
from pricetide.llm.scratch import Scratch

CLASSES = ("ordinary", "toxic")
COUNTS = "ordinary long, toxic long"
OTHER_WORD, TEXT_START, FIRST_FORM = 0, 1, 2
STEM_MARK = "-"


@dataclass(frozen=True)
class ModelSettings:
    """Smoothing, feature selection and size settings for the models.

    ``max_forms`` (words and stems) and ``max_bigrams`` cap the size of the model sent to tasks.
    Less significant forms and rarer bigrams are handled by the backoff. ``min_evidence`` is a
    G-test threshold; the default corresponds to p = 0.001. In addition to the ``discount``, each
    level reserves ``backoff_share`` of its probability mass for the backoff, which limits the
    influence of any single word.
    """

    discount: float = 0.75
    backoff_share: float = 0.1
    min_evidence: float = 10.83
    stem_chars: tuple[int, ...] = (5, 4, 3)
    max_forms: int = 50_000
    max_bigrams: int = 1_000_000


@dataclass(frozen=True)
class FormVocabulary:
    """Vocabulary of the words and stems that have their own token IDs."""

    spellings: pa.Array
    stem_chars: tuple[int, ...]

    def __len__(self) -> int:
        return FIRST_FORM + len(self.spellings)

    def tokens_of(self, words: pa.Array) -> pa.Array:
        """Map words to token IDs, falling back to the first known stem, then to ``OTHER_WORD``."""
        indices = (
            pc.index_in(forms, self.spellings)
            for forms in _expand_word_forms(words, self.stem_chars)
        )
        return pc.add(pc.coalesce(*indices), FIRST_FORM).fill_null(OTHER_WORD)

    def bigrams(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous and current token IDs for each word."""
        tokens = self.tokens_of(words.distinct).to_numpy()[words.codes]
        return _previous_codes(tokens, words.bounds, TEXT_START), tokens


class ClassModels:
    """Per-class bigram models. Arrays have one row per token or bigram and one column per class."""

    def __init__(
        self,
        settings: ModelSettings,
        vocab: FormVocabulary,
        continuations: np.ndarray,
        context_totals: np.ndarray,
        bigrams: np.ndarray,
        bigram_counts: np.ndarray,
    ):
        def apply_discount(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
            discounted = (1 - settings.backoff_share) * np.maximum(
                counts - settings.discount, 0
            )
            return discounted / np.maximum(totals, 1)

        shared_counts = continuations.sum(axis=1, keepdims=True) + 1
        class_probs = apply_discount(continuations, continuations.sum(axis=0))
        self._unigram = (
            class_probs
            + (1 - class_probs.sum(axis=0)) * shared_counts / shared_counts.sum()
        )

        contexts = bigrams // len(vocab)
        bigram_probs = apply_discount(bigram_counts, context_totals[contexts])
        self._backoff = np.ones_like(self._unigram)
        np.subtract.at(self._backoff, contexts, bigram_probs)
        self._bigrams = np.append(bigrams, len(vocab) ** 2)
        self._direct = np.vstack([bigram_probs, np.zeros(len(CLASSES))])
        self.forms = vocab

    def probabilities(self, prev_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return P(token | previous token) under each model."""
        keys = prev_tokens * len(self.forms) + tokens
        indices = np.searchsorted(self._bigrams, keys)
        indices[self._bigrams[indices] != keys] = -1
        return (
            self._direct[indices] + self._backoff[prev_tokens] * self._unigram[tokens]
        )

    def log_ratios(self, texts: pa.Array) -> pa.Array:
        """Return each text's toxic/ordinary log-likelihood ratio per word; 0 if it has no words."""
        words = split_words(texts)
        ordinary, toxic = self.probabilities(*self.forms.bigrams(words)).T
        totals = segment_sums(np.log(toxic / ordinary), words.bounds)
        return pa.array(totals / np.maximum(np.diff(words.bounds), 1))


def split_words(texts: pa.Array) -> Words:
    """Tokenise texts into lowercase runs of Unicode letters, marks and digits."""
    chunks = Words.between_spaces(texts)
    parts = pc.split_pattern_regex(pc.utf8_lower(chunks.distinct), r"[^\pL\pM\pN]+")
    return chunks.refine(drop_empty_strings(parts))


def fit_class_models(
    examples: DataFrame, settings: ModelSettings = ModelSettings()
) -> ClassModels:
    """Fit both models on rows with a non-null ``text`` and a non-null ``toxic`` label (0 or 1)."""
    examples = examples.select("text", "toxic")
    with Scratch(examples.sparkSession) as scratch:
        usage = scratch.save(_count_usage(examples, settings.stem_chars))
        word_counts = usage.filter("NOT by_document").drop("by_document")
        vocab = _select_forms(word_counts, usage.filter("by_document"), settings)
        token = map_texts(vocab.tokens_of, "long", "form").alias("token")
        continuations = _counts_by_token(_sum_class_counts(word_counts, token), vocab)

        bigram_counts = examples.mapInArrow(
            partial(_count_token_bigrams, vocab), f"bigram long, {COUNTS}"
        )
        bigram_counts = scratch.save(_sum_class_counts(bigram_counts, "bigram"))
        context = expr(f"bigram div {len(vocab)}").alias("token")
        totals = _counts_by_token(_sum_class_counts(bigram_counts, context), vocab)
        sorted_bigrams = bigram_counts.orderBy(
            -col("ordinary") - col("toxic"), "bigram"
        )
        top_bigrams = (
            sorted_bigrams.limit(settings.max_bigrams).toArrow().sort_by("bigram")
        )
    keys = top_bigrams["bigram"].to_numpy()
    return ClassModels(
        settings, vocab, continuations, totals, keys, _to_count_matrix(top_bigrams)
    )


def _count_usage(examples: DataFrame, stem_chars: tuple[int, ...]) -> DataFrame:
    """Return per-class continuation counts for words and document frequencies for forms.

    ``by_document`` is true on the document frequency rows.
    """
    schema = f"previous string, form string, {COUNTS}"
    counts = _sum_class_counts(
        examples.mapInArrow(partial(_count_bigrams_and_forms, stem_chars), schema),
        "previous",
        "form",
    )
    by_document = isnull("previous")
    count_exprs = {
        c: when(by_document, col(c)).otherwise(least(c, lit(1))) for c in CLASSES
    }
    return _sum_class_counts(
        counts.withColumns(count_exprs), "form", by_document.alias("by_document")
    )


def _select_forms(
    word_counts: DataFrame, doc_freqs: DataFrame, settings: ModelSettings
) -> FormVocabulary:
    stems = [
        concat(substring("form", 1, n), lit(STEM_MARK)) for n in settings.stem_chars
    ]
    forms = word_counts.withColumn(
        "form", explode(array_distinct(array("form", *stems)))
    )
    by_context = _significant_forms(
        _sum_class_counts(forms, "form"), word_counts, settings.min_evidence
    )
    by_document = _significant_forms(doc_freqs, doc_freqs, settings.min_evidence)
    top_forms = (
        by_document.join(by_context, "form", "left_semi")
        .orderBy(desc("evidence"), "form")
        .limit(settings.max_forms)
    )
    return FormVocabulary(
        top_forms.toArrow()["form"].combine_chunks(), settings.stem_chars
    )


def _significant_forms(
    forms: DataFrame, baseline: DataFrame, threshold: float
) -> DataFrame:
    """Return the forms whose class distribution differs from ``baseline`` according to a G-test."""
    totals = _to_count_matrix(_sum_class_counts(baseline).fillna(0).toArrow())[0] + 1
    priors = (totals / totals.sum()).tolist()
    form_total = col("ordinary") + col("toxic")
    terms = [
        col(c) * log(col(c) / (form_total * prior)) for c, prior in zip(CLASSES, priors)
    ]
    g_statistic = 2 * sum(coalesce(term, lit(0)) for term in terms)
    return forms.select("form", g_statistic.alias("evidence")).filter(
        col("evidence") >= threshold
    )


def _expand_word_forms(words: pa.Array, stem_chars: tuple[int, ...]) -> list[pa.Array]:
    stems = (pc.utf8_slice_codeunits(words, 0, length) for length in stem_chars)
    return [
        words,
        *(pc.binary_join_element_wise(stem, STEM_MARK, "") for stem in stems),
    ]


def _count_bigrams_and_forms(
    stem_chars: tuple[int, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's word bigram counts and form document frequencies (null ``previous``)."""
    column_names = ["previous", "form", *CLASSES]
    for words, labels in _labelled_words(batches):
        vocab_size = len(words.distinct)
        bigrams = (
            _previous_codes(words.codes, words.bounds, vocab_size) * vocab_size
            + words.codes
        )
        keys, counts = _count_by_class(bigrams, labels)
        vocab = pa.concat_arrays([words.distinct, pa.array([""])])
        yield pa.record_batch(
            [*map(vocab.take, np.divmod(keys, vocab_size)), *counts], column_names
        )

        forms = pc.dictionary_encode(
            pa.concat_arrays(_expand_word_forms(words.distinct, stem_chars))
        )
        codes = forms.indices.to_numpy().reshape(1 + len(stem_chars), vocab_size)
        doc_freqs = np.zeros((len(CLASSES), len(forms.dictionary)), np.int64)
        for start, end in pairwise(np.unique(words.bounds)):
            doc_freqs[labels[start], np.unique(codes[:, words.codes[start:end]])] += 1
        nulls = pa.nulls(len(forms.dictionary), pa.string())
        yield pa.record_batch([nulls, forms.dictionary, *doc_freqs], column_names)


def _count_token_bigrams(
    vocab: FormVocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for words, labels in _labelled_words(batches):
        prev_tokens, tokens = vocab.bigrams(words)
        keys, counts = _count_by_class(prev_tokens * len(vocab) + tokens, labels)
        yield pa.record_batch([keys, *counts], ["bigram", *CLASSES])


def _labelled_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Words, np.ndarray]]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            words = split_words(batch["text"][row_slice])
            yield words, np.repeat(
                batch["toxic"][row_slice].to_numpy(), np.diff(words.bounds)
            )


def _previous_codes(
    codes: np.ndarray, offsets: np.ndarray, start_code: int
) -> np.ndarray:
    shifted = np.insert(codes.astype(np.int64), 0, start_code)
    shifted[offsets] = start_code
    return shifted[:-1]


def _count_by_class(
    keys: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    distinct, inverse = np.unique(keys, return_inverse=True)
    return distinct, [
        np.bincount(inverse[labels == n], minlength=len(distinct)) for n in (0, 1)
    ]


def _sum_class_counts(counts: DataFrame, *group_cols: Column | str) -> DataFrame:
    return counts.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in CLASSES)
    )


def _to_count_matrix(table: pa.Table) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in CLASSES])


def _counts_by_token(counts: DataFrame, vocab: FormVocabulary) -> np.ndarray:
    table = counts.toArrow()
    dense = np.zeros((len(vocab), len(CLASSES)), np.int64)
    dense[table["token"].to_numpy()] = _to_count_matrix(table)
    return dense
