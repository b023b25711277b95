"""DuckDB reference SQL for the ``exploration`` queries."""

from pricetide.queries.daily_sql import (
    MASTER_TABLE,
    MONTHLY_SALES,
    OFFERS,
    SALES_AGG,
    WEEKDAY_SALES,
    pivot_columns_sql,
)
from pricetide.queries.market_sql import QTY_VS_COMPETITOR_PRICE


def local_regression_sql(points_sql: str, key_alias: str = "prod_id") -> str:
    """Build SQL for a local quadratic regression on (prod_id, x, y), solved by Cramer's rule."""
    return f"""
        WITH points AS (FROM ({points_sql}) WHERE x IS NOT NULL AND y IS NOT NULL), grid AS (
            SELECT prod_id, n, level, grid_no, low + (high - low) * grid_no / 79 AS grid_price
            FROM (
                SELECT prod_id, count(*) AS n, min(x) AS low, max(x) AS high, median(y) AS level,
                       unnest(range(80))::INTEGER AS grid_no
                FROM points GROUP BY prod_id HAVING n >= 6 AND high - low > 1e-6
            )
        ), radii AS (
            SELECT prod_id, level, grid_no, grid_price,
                   list_sort(list(abs(x - grid_price)))[floor(0.75 * n)::INTEGER] AS d
            FROM grid JOIN points USING (prod_id) GROUP BY prod_id, level, n, grid_no, grid_price
        ), weighted AS (
            SELECT *, (x - grid_price) / nullif(d, 0) AS v, y - level AS z,
                   if(abs(v) < 1, (1 - abs(v) ** 3) ** 3, 0) AS w
            FROM radii JOIN points USING (prod_id)
        ), means AS (
            SELECT prod_id, level, grid_no, grid_price, d, fsum(w) AS mass,
                   fsum(w * v) / mass AS s1, fsum(w * v ** 2) / mass AS s2,
                   fsum(w * v ** 3) / mass AS s3, fsum(w * v ** 4) / mass AS s4,
                   fsum(w * z) / mass AS t0, fsum(w * v * z) / mass AS t1,
                   fsum(w * v ** 2 * z) / mass AS t2
            FROM weighted GROUP BY prod_id, level, grid_no, grid_price, d
        ), minors AS (
            SELECT *, s2 * s4 - s3 * s3 AS m0, s2 * s3 - s1 * s4 AS m1, s1 * s3 - s2 * s2 AS m2,
                   m0 + s1 * m1 + s2 * m2 AS det
            FROM means
        )
        SELECT prod_id AS {key_alias}, grid_no, grid_price,
               CASE WHEN d >= 1e-6 AND mass >= 1e-6 AND det >= 1e-9
                    THEN level + (t0 * m0 + t1 * m1 + t2 * m2) / det END AS fit
        FROM minors"""


def _cross_price_points_sql(product: str, measure: str) -> str:
    return f"""
        WITH daily AS ({SALES_AGG})
        SELECT daily.prod_id, daily.price AS x, chosen.{measure} AS y
        FROM daily JOIN daily chosen USING (date_order) WHERE chosen.prod_id = '{product}'"""


OFFERS_WITH_QUARTILES = f"""
    SELECT *, CASE WHEN q1 - competitor_price > 1.5 * (q3 - q1) + 1e-6 THEN 'low'
                   WHEN competitor_price - q3 > 1.5 * (q3 - q1) + 1e-6 THEN 'high' END AS side
    FROM (
        SELECT *, quantile_cont(competitor_price, 0.25) OVER pair AS q1,
               quantile_cont(competitor_price, 0.75) OVER pair AS q3
        FROM ({OFFERS}) WINDOW pair AS (PARTITION BY prod_id, competitor)
    )"""

COMPETITOR_BOX_STATS = f"""
    SELECT prod_id, competitor, count(*) AS n,
           min(competitor_price) FILTER (side IS NULL) AS lower_whisker,
           q1, median(competitor_price) AS median_price, q3,
           max(competitor_price) FILTER (side IS NULL) AS upper_whisker,
           count(side) AS outlier_count
    FROM ({OFFERS_WITH_QUARTILES}) GROUP BY ALL"""

COMPETITOR_PRICE_OUTLIERS = (
    f"SELECT * FROM ({OFFERS_WITH_QUARTILES}) WHERE side IS NOT NULL"
)

COMPETITOR_DENSITY = f"""
    WITH offers AS ({OFFERS_WITH_QUARTILES}), grid AS (
        SELECT prod_id, grid_no, low + (high - low) * grid_no / 511 AS grid_price
        FROM (
            SELECT prod_id, min(competitor_price) AS low, max(competitor_price) AS high,
                   unnest(range(512))::INTEGER AS grid_no
            FROM offers GROUP BY prod_id
        )
    ), kernels AS (
        SELECT prod_id, competitor, 0.9 * pow(count(*), -0.2) * CASE
                   WHEN min(competitor_price) = max(competitor_price)
                       THEN coalesce(nullif(abs(min(competitor_price)), 0), 1)
                   WHEN q3 - q1 < 1e-6 THEN stddev_samp(competitor_price)
                   ELSE least(stddev_samp(competitor_price), (q3 - q1) / 1.34) END AS bandwidth
        FROM offers GROUP BY prod_id, competitor, q1, q3 HAVING count(*) >= 2
    )
    SELECT prod_id, competitor, grid_no, grid_price, bandwidth,
           avg(exp(-0.5 * ((grid_price - competitor_price) / bandwidth) ** 2)
               / (bandwidth * sqrt(2 * pi()))) AS density
    FROM kernels JOIN offers USING (prod_id, competitor) JOIN grid USING (prod_id) GROUP BY ALL"""

QTY_PRICE_SMOOTH = local_regression_sql(
    f"SELECT prod_id, price AS x, qty_order AS y FROM ({SALES_AGG})"
)

CROSS_PRICE_SMOOTH = local_regression_sql(
    _cross_price_points_sql("P1", "qty_order"), "other_prod_id"
)

PRICE_PAIR_SMOOTH = local_regression_sql(_cross_price_points_sql("P9", "price"))

_SAME_DAY_PAIRS = f"""
    WITH daily AS ({SALES_AGG})
    SELECT own.prod_id, date_order, other.prod_id AS other_prod_id, own.day_week, own.qty_order,
           own.price, other.price AS other_price
    FROM daily own JOIN daily other USING (date_order)"""

CROSS_PRODUCT_PRICES = (
    f"{_SAME_DAY_PAIRS} WHERE own.prod_id IN (SELECT prod_id FROM product_list)"
)

CROSS_PRODUCT_PAIRS = f"{_SAME_DAY_PAIRS} WHERE other.prod_id IN ('P6', 'P9')"

CROSS_PRODUCT_WIDE = f"""
    WITH daily AS ({SALES_AGG})
    SELECT prod_id, date_order, day_week, qty_order, price, p6, p9
    FROM daily JOIN (
        SELECT date_order, {pivot_columns_sql("prod_id", "price", ("P6", "P9"))}
        FROM daily WHERE prod_id IN ('P6', 'P9') GROUP BY date_order
    ) USING (date_order)"""

_REPORT_TABLES = {
    "sales_agg": SALES_AGG,
    "monthly_sales": MONTHLY_SALES,
    "weekday_sales": WEEKDAY_SALES,
    "competitor_box_stats": COMPETITOR_BOX_STATS,
    "competitor_density": COMPETITOR_DENSITY,
    "qty_price_smooth": QTY_PRICE_SMOOTH,
    "cross_product_prices": CROSS_PRODUCT_PRICES,
    "cross_product_wide": CROSS_PRODUCT_WIDE,
    "cross_price_smooth": CROSS_PRICE_SMOOTH,
    "price_pair_smooth": PRICE_PAIR_SMOOTH,
    "qty_vs_competitor_price": QTY_VS_COMPETITOR_PRICE,
    "master_table": MASTER_TABLE,
}

EXPLORATION_REPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in _REPORT_TABLES.items()
)
