"""Shared helpers for document operators: input preparation and filtering by keep/drop verdicts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    to_json,
)

from pricetide.operators.joins import broadcast_if_small

MAX_BROADCAST_BYTES = 16 * 2**20


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", sanitize_text("text").alias("text"))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_by_verdicts(
    docs: DataFrame, verdicts: DataFrame, digest: Column
) -> DataFrame:
    """Return the rows of ``docs`` that ``verdicts`` marks as kept, preserving all columns.

    ``verdicts`` has doc_id, digest and kept for every row of ``docs``, and ``digest`` is the
    expression that computes a document's digest. Only ids with rejected or duplicate rows are
    joined to the documents, which avoids shuffling the text while those ids fit in a broadcast.
    Rows sharing an id, including null, are matched by digest and deduplicated on (doc_id, digest).
    """
    is_unaffected = ((count("*") == 1) & every("kept")).alias("untouched")
    id_status = verdicts.groupBy(col("doc_id").alias("losing_id")).agg(is_unaffected)
    affected_ids = broadcast_if_small(
        id_status.filter("NOT untouched").select("losing_id"), MAX_BROADCAST_BYTES
    )
    matches_affected_id = col("doc_id").eqNullSafe(affected_ids["losing_id"])

    retained_keys = verdicts.filter("kept").join(
        affected_ids, matches_affected_id, "left_semi"
    )
    retained_keys = retained_keys.select(col("doc_id").alias("spared_id"), "digest")
    retained_keys = broadcast_if_small(retained_keys, MAX_BROADCAST_BYTES)
    matches_retained_key = col("doc_id").eqNullSafe(retained_keys["spared_id"]) & (
        digest == retained_keys["digest"]
    )
    row_number_col = unique_column_name(docs, "copy")
    dedup_window = Window.partitionBy("doc_id", digest).orderBy(to_json(struct("*")))
    deduplicated = (
        docs.join(retained_keys, matches_retained_key, "left_semi")
        .withColumn(row_number_col, row_number().over(dedup_window))
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )
    return docs.join(affected_ids, matches_affected_id, "left_anti").union(deduplicated)
