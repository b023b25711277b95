"""Quality rules, run as a cascade that short-circuits on a document's first failed rule.

Each rule is profiled on a sample, and the rules are ordered by rejections per second. The order
affects the cost of rejecting a document and which rule is reported, but never whether the document
is kept.
"""

import time
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnull

from pricetide.llm.batches import map_texts

SAMPLE_ROWS = 2000
MAX_RULES = 16
SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Signals:
    """Quality metrics for one UTF-8 text, computed lazily and cached."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        """The text split on ASCII whitespace."""
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Total number of code points in all words."""
        return len(self.text.translate(None, SPACES).decode())

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def n_upper_words(self) -> int:
        return sum(map(str.isupper, map(bytes.decode, self.words)))

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def top_word_uses(self) -> int:
        return max(Counter(self.words).values(), default=0)

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a trigram that occurs more than once."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        starts = [
            start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
        ]
        return 3 + sum(
            min(3, next_start - start) for start, next_start in zip(starts, starts[1:])
        )


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Signals], bool]


# The length, word length and symbol thresholds come from Rae et al., "Scaling Language Models"
# (2021). No rule uses a word list, so they work for any language with space-delimited words.
BASE_RULES = (
    Rule("too_few_words", lambda s: s.n_words < 50),
    Rule("repeated_phrases", lambda s: 2 * s.n_repeat_words > s.n_words),
)
RULES = (
    *BASE_RULES,
    Rule(
        "odd_word_length", lambda s: not 3 * s.n_words <= s.word_chars <= 10 * s.n_words
    ),
    Rule("many_symbols", lambda s: s.n_symbols > 0 and 10 * s.n_symbols > s.n_words),
    Rule("repeated_lines", lambda s: 2 * s.n_dup_lines > len(s.lines)),
    Rule("mostly_capitals", lambda s: 2 * s.n_upper_words > s.n_words),
    Rule("one_word_dominates", lambda s: 10 * s.top_word_uses > 3 * s.n_words),
)


def order_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[Rule]:
    """Order the rules by rejections per second on a sample of about ``sample_rows`` documents.

    A rule is scored only on documents that pass the preceding rules, so two rules that reject the
    same documents do not both rank early. Ties go to the cheaper rule. Empty input preserves the
    given order.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"a cascade has at most {MAX_RULES} rules")
    sample = docs.sample(min(1.0, sample_rows / max(1, docs.count())), seed=0)
    profile = map_texts(
        partial(_profile_rules, rules),
        "failed array<int>, seconds array<double>",
        "text",
    )
    indices = list(range(len(rules)))
    outcomes = (
        sample.select(profile.alias("trial"))
        .groupBy("trial.failed")
        .agg(
            count("*").alias("documents"),
            array(*(F.sum(col("trial.seconds")[index]) for index in indices)).alias(
                "seconds"
            ),
        )
        .collect()
    )
    costs = [
        max(sum(outcome.seconds[index] for outcome in outcomes), 1e-9)
        for index in indices
    ]

    def score_rule(index: int) -> tuple[float, float]:
        rejections = sum(
            outcome.documents for outcome in outcomes if index in outcome.failed
        )
        return rejections / costs[index], -costs[index]

    ordered = []
    while indices:
        best_index = max(indices, key=score_rule)
        indices.remove(best_index)
        ordered.append(rules[best_index])
        outcomes = [outcome for outcome in outcomes if best_index not in outcome.failed]
    return ordered


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Return doc_id, the counts named in ``report``, rejected_by and kept for every row.

    ``rejected_by`` is the name of the first failed rule, or null if all pass. A null or empty text
    has no words, so all its counts are 0 and the default rules reject it.
    """
    evaluated = docs.select("doc_id", _verdict(rules, report).alias("verdict"))
    return evaluated.select(
        "doc_id", "verdict.*", isnull("verdict.rejected_by").alias("kept")
    )


def apply_quality_filter(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule, with all columns. Duplicate rows get the same result."""
    return docs.filter(_verdict(rules, ())["rejected_by"].isNull())


def _verdict(rules: Sequence[Rule], report: Sequence[str]) -> Column:
    result_type = pa.struct(
        [*((name, pa.int64()) for name in report), ("rejected_by", pa.string())]
    )

    def evaluate(signals: Signals) -> tuple:
        rejected_by = next((rule.name for rule in rules if rule.rejects(signals)), None)
        return *(getattr(signals, name) for name in report), rejected_by

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate(Signals(text)) for text in _as_bytes(texts)], result_type
        )

    columns = [*(f"{name} long" for name in report), "rejected_by string"]
    return map_texts(evaluate_batch, ", ".join(columns), "text")


def _profile_rules(rules: Sequence[Rule], texts: pa.Array) -> pa.Array:
    """Record each rule's failures and CPU time per text, without sharing cached signals."""
    profiles = []
    for text in _as_bytes(texts):
        failed, seconds = [], []
        for index, rule in enumerate(rules):
            start_time = time.thread_time()
            if rule.rejects(Signals(text)):
                failed.append(index)
            seconds.append(time.thread_time() - start_time)
        profiles.append((failed, seconds))
    fields = [("failed", pa.list_(pa.int32())), ("seconds", pa.list_(pa.float64()))]
    return pa.array(profiles, pa.struct(fields))


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()
