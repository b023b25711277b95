"""Validate the raw tables against the data quality rules that the daily tables rely on."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from pricetide.functions.cleaning import clean_code, finite_or_null, parse_date
from pricetide.operators.reshape import union_by_name
from pricetide.runtime import run_concurrently
from pricetide.schemas import PAY_TYPE_DEFERRED, PAY_TYPE_IMMEDIATE
from pricetide.sources.store import TableStore

REPORT_TABLE = "validation_report"

# Rows that violate any of these rules lack a key required by the daily tables.
QUARANTINE_RULES = ("no_product", "no_day", "no_competitor")


def sales_rules() -> dict[str, Column]:
    """Return the violation condition for each rule on raw order lines."""
    quantity = finite_or_null(col("qty_order"))
    return {
        "no_product": clean_code(col("prod_id")).isNull(),
        "no_day": parse_date(col("date_order_str")).isNull(),
        "no_quantity": quantity.isNull(),
        "no_revenue": finite_or_null(col("revenue")).isNull(),
        "quantity_not_positive": quantity <= 0,
    }


def scrape_rules() -> dict[str, Column]:
    """Return the violation condition for each rule on raw scrapes."""
    price = finite_or_null(col("competitor_price"))
    pay_type = col("pay_type")
    return {
        "no_product": clean_code(col("prod_id")).isNull(),
        "no_day": parse_date(col("date_extraction_str")).isNull(),
        "no_competitor": clean_code(col("competitor")).isNull(),
        "no_price": price.isNull(),
        "price_not_positive": price <= 0,
        "unknown_pay_type": pay_type.isNull()
        | ~pay_type.isin(PAY_TYPE_DEFERRED, PAY_TYPE_IMMEDIATE),
    }


def validate_raw_tables(
    store: TableStore, raw_sales: DataFrame, raw_scrapes: DataFrame
) -> DataFrame:
    """Count violations of each rule and quarantine rows without a valid key.

    These rows are written unchanged to ``raw_sales_quarantine`` and ``comp_prices_quarantine``,
    with the violated rules in ``broken_rules``. Each raw table is scanned once: an ``Observation``
    collects the counts during the quarantine write. Returns the stored ``validation_report``.
    """
    validation_tasks = [
        lambda: _validate_table(store, "raw_sales", raw_sales, sales_rules()),
        lambda: _validate_table(store, "comp_prices", raw_scrapes, scrape_rules()),
    ]
    with store.transaction():
        return store.replace(
            REPORT_TABLE, union_by_name(run_concurrently(store.spark, validation_tasks))
        )


def _validate_table(
    store: TableStore, table_name: str, raw_df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    observation = Observation()
    flagged_df = raw_df.withColumns(rules).observe(
        observation,
        count("*").alias("total_rows"),
        *[count_if(rule).alias(rule) for rule in rules],
    )
    has_invalid_key = greatest(*[rule for rule in rules if rule in QUARANTINE_RULES])
    violated_rules = array_compact(array(*[when(col(rule), rule) for rule in rules]))
    quarantined_df = flagged_df.filter(has_invalid_key).select(
        *raw_df.columns, violated_rules.alias("broken_rules")
    )
    store.replace(f"{table_name}_quarantine", quarantined_df)

    metrics = observation.get
    report_rows = [
        struct(
            lit(table_name).alias("table_name"),
            lit(rule).alias("rule_name"),
            lit(metrics[rule]).cast("long").alias("failed_rows"),
            lit(metrics["total_rows"]).cast("long").alias("total_rows"),
        )
        for rule in rules
    ]
    return store.spark.tvf.inline(array(*report_rows))
