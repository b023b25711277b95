"""DuckDB reference SQL for the ``linear`` queries."""

from pricetide.queries.features_sql import COMPETITOR_COLUMNS_SQL, SPLIT_ROWS

LINEAR_COEFFICIENTS = f"""
    SELECT prod_id, count(*) AS n_train,
           sum(price * qty_order) / nullif(sum(price * price), 0) AS coefficient
    FROM ({SPLIT_ROWS}) WHERE split_set = 'train' GROUP BY prod_id"""

LINEAR_DEMAND_JOB = f"""
    SELECT prod_id, qty_order, revenue, price, date_order, day_week, month, {COMPETITOR_COLUMNS_SQL}, qty_lag_1,
           coefficient * price AS y_pred, qty_order AS y_test
    FROM ({SPLIT_ROWS}) JOIN ({LINEAR_COEFFICIENTS}) USING (prod_id) WHERE split_set = 'test'"""

LINEAR_METRICS = f"""
    SELECT prod_id, count(*) AS n_test, avg(abs(y_test - y_pred)) AS mae,
           avg((y_test - y_pred) ** 2) AS mse
    FROM ({LINEAR_DEMAND_JOB}) GROUP BY prod_id"""

PREDICTIONS_PREVIEW = f"""
    SELECT prod_id, date_order, price, y_test, y_pred FROM ({LINEAR_DEMAND_JOB})
    QUALIFY row_number() OVER (PARTITION BY prod_id ORDER BY date_order) <= 10"""

PREDICTION_SERIES_FROM_FILES = f"""
    SELECT prod_id, 'MLR' AS model, date_order, unnest(['Y_test', 'Y_pred']) AS obs_type,
           unnest([y_test, y_pred]) AS qty_sold
    FROM ({LINEAR_DEMAND_JOB})"""

MULTIPLE_LINEAR_FIT = f"""
    WITH days AS (
        SELECT prod_id, split_set, price AS a, list_avg([{COMPETITOR_COLUMNS_SQL}]) AS b, qty_lag_1 AS c,
               qty_order AS y
        FROM ({SPLIT_ROWS})
    ), sums AS (
        SELECT prod_id, count(*) AS n_train, fsum(a * a) AS aa, fsum(a * b) AS ab,
               fsum(a * c) AS ac, fsum(b * b) AS bb, fsum(b * c) AS bc, fsum(c * c) AS cc,
               fsum(a * y) AS ya, fsum(b * y) AS yb, fsum(c * y) AS yc
        FROM days WHERE split_set = 'train' GROUP BY prod_id HAVING n_train >= 10
    ), minors AS (
        SELECT *, bb * cc - bc * bc AS maa, ac * bc - ab * cc AS mab, ab * bc - ac * bb AS mac,
               aa * cc - ac * ac AS mbb, ab * ac - aa * bc AS mbc, aa * bb - ab * ab AS mcc,
               aa * maa + ab * mab + ac * mac AS det,
               if(det > 1e-8 * aa * bb * cc, det, NULL) AS divisor
        FROM sums
    ), fits AS (
        SELECT prod_id, n_train, (maa * ya + mab * yb + mac * yc) / divisor AS coef_price,
               (mab * ya + mbb * yb + mbc * yc) / divisor AS coef_rival,
               (mac * ya + mbc * yb + mcc * yc) / divisor AS coef_lag
        FROM minors
    )
    SELECT prod_id, n_train, coef_price, coef_rival, coef_lag,
           avg((y - coef_price * a - coef_rival * b - coef_lag * c) ** 2) AS test_mse
    FROM fits JOIN days USING (prod_id) WHERE split_set = 'test' GROUP BY ALL"""

LINEAR_BACKTEST = f"""
    WITH days AS (
        SELECT prod_id, date_trunc('month', date_order)::DATE AS year_month, price, qty_order
        FROM ({SPLIT_ROWS})
    ), fits AS (
        SELECT prod_id, tested.year_month, count(*) AS n_train,
               sum(price * qty_order) / nullif(sum(price * price), 0) AS coefficient
        FROM (SELECT DISTINCT prod_id, year_month FROM days) tested JOIN days USING (prod_id)
        WHERE days.year_month < tested.year_month GROUP BY ALL
    )
    SELECT prod_id, year_month, n_train, count(*) AS n_test, coefficient,
           avg(abs(qty_order - coefficient * price)) AS mae,
           avg((qty_order - coefficient * price) ** 2) AS mse
    FROM fits JOIN days USING (prod_id, year_month) GROUP BY ALL"""
