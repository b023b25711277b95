"""DuckDB reference SQL for the ``daily`` queries."""

from collections.abc import Sequence

from pricetide.queries.loading_sql import COMP_PRICES_DATED, SALES_DATED
from pricetide.schemas import COMPETITORS


def pivot_columns_sql(
    pivot_column: str, value_column: str, codes: Sequence[str]
) -> str:
    return ", ".join(
        f"min({value_column}) FILTER ({pivot_column} = '{code}') AS {code.lower()}"
        for code in codes
    )


SALES_AGG = f"""
    SELECT *, revenue / nullif(qty_order, 0) AS price, lower(dayname(date_order)) AS day_week,
           month(date_order)::INTEGER AS month
    FROM (
        SELECT prod_id, date_order,
               if(abs(sum(qty_order)) < 1e-12 * sum(abs(qty_order)), 0, sum(qty_order))
                   AS qty_order,
               sum(revenue) AS revenue
        FROM ({SALES_DATED}) WHERE prod_id IS NOT NULL AND date_order IS NOT NULL GROUP BY ALL
    )"""

KEYED_SCRAPES = f"""
    SELECT * FROM ({COMP_PRICES_DATED})
    WHERE prod_id IS NOT NULL AND date_order IS NOT NULL AND competitor IS NOT NULL"""

MIN_COMPETITOR_PRICE = f"""
    SELECT prod_id, date_order, competitor, min(competitor_price) AS competitor_price
    FROM ({KEYED_SCRAPES}) WHERE pay_type = 2 GROUP BY ALL"""

OFFERS = f"SELECT * FROM ({MIN_COMPETITOR_PRICE}) WHERE competitor_price IS NOT NULL"

COMPETITOR_PRICES_WIDE = f"""
    SELECT prod_id, date_order, {pivot_columns_sql("competitor", "competitor_price", COMPETITORS)}
    FROM ({OFFERS}) WHERE competitor IN {COMPETITORS} GROUP BY ALL"""

MASTER_TABLE = f"""
    SELECT * FROM ({SALES_AGG}) LEFT JOIN ({COMPETITOR_PRICES_WIDE}) USING (prod_id, date_order)"""

PRODUCT_DAILY_SERIES = f"""
    SELECT prod_id, date_order, date_trunc('month', date_order)::DATE AS year_month,
           qty_order, price
    FROM ({SALES_AGG}) WHERE prod_id = 'P1'"""

MONTHLY_SALES = f"""
    SELECT prod_id, date_trunc('month', date_order)::DATE AS year_month,
           avg(qty_order) AS qty_order, count(qty_order) AS day_count
    FROM ({SALES_AGG}) GROUP BY ALL"""

WEEKDAY_SALES = f"""
    SELECT prod_id, day_week, isodow(date_order)::INTEGER AS weekday_no,
           avg(qty_order) AS qty_order, count(qty_order) AS day_count
    FROM ({SALES_AGG}) GROUP BY ALL"""

SALES_FIRST_ROWS = f"SELECT * FROM ({SALES_DATED}) ORDER BY ALL NULLS LAST LIMIT 5"

SALES_AGG_FIRST_ROWS = f"""
    SELECT prod_id, date_order, qty_order, revenue FROM ({SALES_AGG}) ORDER BY ALL LIMIT 5"""

COMP_PRICES_FIRST_ROWS = f"""
    SELECT * FROM ({COMP_PRICES_DATED})
    ORDER BY prod_id, date_order, competitor, pay_type, competitor_price LIMIT 5"""

MOST_SCRAPED_DAYS = f"""
    SELECT prod_id, date_order, competitor, pay_type, count(*) AS cnt
    FROM ({KEYED_SCRAPES}) GROUP BY ALL
    ORDER BY cnt DESC, prod_id, date_order, competitor, pay_type LIMIT 5"""

LEAST_SCRAPED_DAYS = f"""
    SELECT prod_id, date_order, competitor, count(*) AS cnt
    FROM ({KEYED_SCRAPES}) GROUP BY ALL
    ORDER BY cnt, prod_id, date_order, competitor LIMIT 5"""
