"""DuckDB reference SQL for the ``features`` queries."""

from pricetide.queries.daily_sql import (
    MASTER_TABLE,
    OFFERS,
    SALES_AGG,
    pivot_columns_sql,
)
from pricetide.queries.loading_sql import ALL_PRICES, ALL_SALES, with_tables
from pricetide.schemas import COMPETITOR_COLUMNS, LEAD_PRODUCTS

COMPETITOR_COLUMNS_SQL = ", ".join(COMPETITOR_COLUMNS)

_IMPUTED_COMPETITOR_PRICES = ", ".join(
    f"coalesce({name}, if(count({name}) OVER product > 0, list_avg([{COMPETITOR_COLUMNS_SQL}]), NULL)) AS {name}"
    for name in COMPETITOR_COLUMNS
)
_IMPUTED_LEAD_PRICES = ", ".join(
    f"if(prod_id = '{code}', NULL, coalesce(wide.{code}, (SELECT min({code}) FROM wide))) "
    f"AS {code.lower()}"
    for code in LEAD_PRODUCTS
)

COMPETITOR_COVERAGE = f"""
    SELECT prod_id, competitor, count(*) AS priced_days, selling_days,
           priced_days / selling_days AS coverage
    FROM (SELECT *, count(*) OVER (PARTITION BY prod_id) AS selling_days FROM ({SALES_AGG}))
    JOIN ({OFFERS}) USING (prod_id, date_order)
    GROUP BY prod_id, competitor, selling_days"""

DAYS_WITH_LISTED_COMPETITOR = f"""
    SELECT prod_id, date_order, qty_order, price, count(*)::INTEGER AS offer_count
    FROM ({SALES_AGG}) JOIN ({OFFERS}) USING (prod_id, date_order) JOIN product_list USING (prod_id)
    WHERE list_contains(competitors, competitor) GROUP BY ALL"""

FILL_COMPETITOR_PRICES = f"""
    SELECT * EXCLUDE (present), (list_count([{COMPETITOR_COLUMNS_SQL}]) - present)::INTEGER AS filled_count
    FROM (
        SELECT prod_id, date_order, {_IMPUTED_COMPETITOR_PRICES}, list_count([{COMPETITOR_COLUMNS_SQL}]) AS present
        FROM ({MASTER_TABLE}) WINDOW product AS (PARTITION BY prod_id)
    ) WHERE present > 0"""

PRODUCT_PRICES_WIDE = f"""
    SELECT date_order, {pivot_columns_sql("prod_id", "price", LEAD_PRODUCTS)}
    FROM ({SALES_AGG}) WHERE prod_id IN {LEAD_PRODUCTS} AND price IS NOT NULL GROUP BY ALL"""

FILL_PRODUCT_PRICES = f"""
    WITH wide AS ({PRODUCT_PRICES_WIDE})
    SELECT prod_id, date_order, qty_order, price, {_IMPUTED_LEAD_PRICES}
    FROM ({SALES_AGG}) LEFT JOIN wide USING (date_order)"""

CALENDAR_CODES = f"""
    WITH daily AS ({SALES_AGG})
    SELECT prod_id, 'day_week' AS field_name, day_week AS field_value,
           (rank() OVER (PARTITION BY prod_id ORDER BY day_week) - 1)::INTEGER AS code,
           count(*) AS day_count
    FROM daily GROUP BY prod_id, day_week
    UNION ALL
    SELECT prod_id, 'month', month::VARCHAR,
           (rank() OVER (PARTITION BY prod_id ORDER BY month) - 1)::INTEGER, count(*)
    FROM daily GROUP BY prod_id, month"""

QTY_LAGS = f"""
    SELECT *, list_sum([qty_lag_2, qty_lag_3]) AS cumsum_lag_3
    FROM (
        SELECT prod_id, date_order, qty_order,
               lag(qty_order, 1, opening) OVER days AS qty_lag_1,
               lag(qty_order, 2, opening) OVER days AS qty_lag_2,
               lag(qty_order, 3, opening) OVER days AS qty_lag_3
        FROM (
            SELECT *, first_value(qty_order) OVER (PARTITION BY prod_id ORDER BY date_order) opening
            FROM ({SALES_AGG})
        ) WINDOW days AS (PARTITION BY prod_id ORDER BY date_order)
    )"""

PREPARED_FEATURES = f"""
    SELECT prod_id, date_order, qty_order, revenue, price,
           (dense_rank() OVER (PARTITION BY prod_id ORDER BY day_week) - 1)::INTEGER AS day_week,
           (dense_rank() OVER (PARTITION BY prod_id ORDER BY month) - 1)::INTEGER AS month,
           {COMPETITOR_COLUMNS_SQL},
           lag(qty_order, 1, qty_order) OVER (PARTITION BY prod_id ORDER BY date_order) AS qty_lag_1
    FROM ({MASTER_TABLE})"""

FEATURES_REFRESH_AFTER_FEED = with_tables(
    PREPARED_FEATURES, raw_sales=ALL_SALES, comp_prices=ALL_PRICES
)

SPLIT_ROWS = f"""
    SELECT *, row_number() OVER (
                  PARTITION BY prod_id
                  ORDER BY md5(prod_id || '|' || date_order || '|200'), date_order
              )::INTEGER AS split_rank,
           if(split_rank <= round(0.8 * count(*) OVER (PARTITION BY prod_id)), 'train', 'test')
               AS split_set
    FROM ({PREPARED_FEATURES})
    WHERE price IS NOT NULL AND qty_lag_1 IS NOT NULL AND coalesce({COMPETITOR_COLUMNS_SQL}) IS NOT NULL"""

TRAIN_TEST_SPLIT = (
    f"SELECT prod_id, date_order, split_rank, split_set FROM ({SPLIT_ROWS})"
)

FEATURE_MATRIX = f"""
    SELECT prod_id, date_order, split_set, price, day_week, month, {COMPETITOR_COLUMNS_SQL}, qty_lag_1, qty_order
    FROM (SELECT * EXCLUDE ({COMPETITOR_COLUMNS_SQL}) FROM ({SPLIT_ROWS}))
    JOIN ({FILL_COMPETITOR_PRICES}) USING (prod_id, date_order)"""
