"""Replace PII with surrogates that preserve readability and referential integrity.

Detects e-mail, street and IP addresses, phone, card, bank account and social security numbers,
access keys and personal names. Each entity maps to the same surrogate in all documents, regardless
of formatting. Surrogates are checked against each other and against all real values in the corpus,
and are regenerated on collision so that distinct entities remain distinct.
"""

from collections.abc import Mapping, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    col,
    collect_set,
    concat_ws,
    conv,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    sha2,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from pricetide.llm.batches import map_texts
from pricetide.llm.documents import (
    MAX_BROADCAST_BYTES,
    unique_column_name,
    sanitize_text,
)
from pricetide.llm.entities import DETECTORS, Mention, NameDetector, find_mentions
from pricetide.llm.names import GIVEN_NAMES
from pricetide.llm.scratch import Scratch
from pricetide.llm.surrogates import SurrogateGenerator, match_mention_format
from pricetide.operators.joins import broadcast_if_small

KEY_SETTING = "spark.pricetide.pii.secret"
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
REWRITTEN_SCHEMA = (
    "text string, entities array<struct<kind string, start int, end int>>"
)

GivenNames = Mapping[tuple[str, str], Sequence[str]]


def replace_pii(
    docs: DataFrame, key: str | None = None, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Return doc_id, text, n_entities and entities (kind, start, end in the new text) per row.

    Texts without PII are unchanged, and nulls stay null. Duplicate rows get the same text. ``key``
    defaults to the ``spark.pricetide.pii.secret`` setting. If neither is set, the key is derived
    from all detected PII: it is deterministic for a given corpus, differs between corpora, and is
    only as hard to guess as that data. ``given_names`` lists names by script and gender.
    """
    df, rewritten = _rewrite_texts(docs.select("doc_id", "text"), key, given_names)
    return df.select(
        "doc_id",
        when(isnotnull("text"), rewritten["text"]).alias("text"),
        size(rewritten["entities"]).cast("long").alias("n_entities"),
        rewritten["entities"].alias("entities"),
    )


def pseudonymize(
    docs: DataFrame, key: str | None = None, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Return all rows and columns of ``docs``, with the text rewritten as in ``replace_pii``."""
    df, rewritten = _rewrite_texts(docs, key, given_names)
    df = df.withColumn("text", when(isnotnull("text"), rewritten["text"]))
    return df.drop(*df.columns[len(docs.columns) :])


def _rewrite_texts(
    docs: DataFrame, key: str | None, given_names: GivenNames
) -> tuple[DataFrame, Column]:
    """Return ``docs`` with temporary columns appended, and the column of new text and entities."""
    spark = docs.sparkSession
    detectors = [
        *DETECTORS,
        NameDetector(name for names in given_names.values() for name in names),
    ]
    source_col, attempts_col, result_col = (
        unique_column_name(docs, n) for n in ("source", "attempts", "result")
    )
    row_hash = xxhash64("doc_id", "text")

    with Scratch(spark) as scratch:
        entities = inline(_extract_entities(detectors))
        occurrences = scratch.save(docs.select(row_hash.alias(source_col), entities))
        key = key or spark.conf.get(KEY_SETTING, None) or _derive_key(occurrences)
        generator = SurrogateGenerator(key.encode(), given_names.values())
        retries_by_row = (
            occurrences.join(
                _resolve_collisions(occurrences, generator, scratch), ["kind", "value"]
            )
            .groupBy(source_col)
            .agg(collect_set(struct("tag", "attempt")).alias(attempts_col))
        )
        retries_by_row = broadcast_if_small(retries_by_row, MAX_BROADCAST_BYTES)

    @arrow_udf(REWRITTEN_SCHEMA)
    def rewrite(texts: pa.Array, retries: pa.Array) -> pa.Array:
        rows = zip(texts, find_mentions(detectors, texts), retries.to_pylist())
        results = (
            _replace_mentions(generator, text.as_py(), *rest) for text, *rest in rows
        )
        result_type = pa.struct([("text", pa.string()), ("entities", pa.list_(SPAN))])
        return pa.array(results, result_type, size=len(texts))

    df = docs.join(retries_by_row, row_hash == col(source_col), "left")
    return df.withColumn(result_col, rewrite(sanitize_text("text"), attempts_col)), col(
        result_col
    )


def _extract_entities(detectors: list) -> Column:
    """Return a column of the distinct (kind, value) pairs detected in each text."""

    def extract(texts: pa.Array) -> pa.Array:
        mentions_by_text = find_mentions(detectors, texts)
        entities = [
            sorted({(mention.kind, mention.value) for mention in mentions})
            for mentions in mentions_by_text
        ]
        return pa.array(
            entities,
            pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])),
        )

    return map_texts(extract, "array<struct<kind string, value string>>", "text")


def _derive_key(occurrences: DataFrame) -> str:
    digest = sha2(concat_ws(":", "kind", "value"), 256)
    parts = [
        conv(substring(digest, start, 15), 16, 10).cast("long") for start in (1, 16, 31)
    ]
    entities = occurrences.select("kind", "value").distinct()
    return str(tuple(entities.agg(*map(bit_xor, parts)).first()))


def _resolve_collisions(
    occurrences: DataFrame, generator: SurrogateGenerator, scratch: Scratch
) -> DataFrame:
    """Return kind, value, tag and attempt for the few entities whose first surrogate collided.

    A candidate collides if it equals a real value, a previously assigned surrogate, or the
    candidate generated for a smaller value in the same attempt.
    """
    pending = (
        occurrences.filter(col("kind") != "given_name")
        .select("kind", "value")
        .distinct()
    )
    pending = scratch.save(pending)
    reserved = pending.withColumnRenamed("value", "surrogate")
    candidate_rank = row_number().over(
        Window.partitionBy("kind", "surrogate").orderBy("value")
    )
    resolved = None
    for attempt in count():
        candidates = scratch.save(
            pending.select(
                "kind", "value", _generate_surrogate(generator, attempt).alias("drawn")
            )
            .select("kind", "value", "drawn.*", lit(attempt).alias("attempt"))
            .join(
                reserved.withColumn("is_taken", lit(True)),
                ["kind", "surrogate"],
                "left",
            )
            .withColumn("free", isnull("is_taken") & (candidate_rank == 1))
        )
        accepted = candidates.filter("free")
        pending = candidates.filter("NOT free")
        resolved = resolved.union(accepted) if attempt else accepted.limit(0)
        reserved = reserved.union(accepted.select("kind", "surrogate"))
        if pending.isEmpty():
            return resolved.select("kind", "value", "tag", "attempt")


def _generate_surrogate(generator: SurrogateGenerator, attempt: int) -> Column:
    @arrow_udf("tag string, surrogate string")
    def generate(kinds: pa.Array, values: pa.Array) -> pa.Array:
        entities = zip(kinds.to_pylist(), values.to_pylist())
        candidates = [
            (generator.tag(*entity), generator.draw(*entity, attempt))
            for entity in entities
        ]
        return pa.array(
            candidates, pa.struct([("tag", pa.string()), ("surrogate", pa.string())])
        )

    return generate("kind", "value")


def _replace_mentions(
    generator: SurrogateGenerator,
    text: str,
    mentions: list[Mention],
    retries: list[dict] | None,
) -> tuple[str, list[tuple[str, int, int]]]:
    attempt_by_tag = {retry["tag"]: retry["attempt"] for retry in retries or ()}
    parts, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, value in mentions:
        surrogate = generator.draw(
            kind, value, attempt_by_tag.get(generator.tag(kind, value), 0)
        )
        replacement = match_mention_format(text[start:end], kind, surrogate)
        parts += [text[cursor:start], replacement]
        spans.append((kind, start + shift, start + shift + len(replacement)))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join(parts) + text[cursor:], spans
