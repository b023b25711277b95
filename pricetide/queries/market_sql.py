"""DuckDB SQL equivalents of the ``market`` queries."""

from pricetide.queries.daily_sql import KEYED_SCRAPES, OFFERS, SALES_AGG

QTY_VS_COMPETITOR_PRICE = f"""
    SELECT prod_id, date_order, competitor, competitor_price, qty_order, price,
           CASE WHEN qty_order > 0 THEN ln(qty_order) END AS log_qty
    FROM ({OFFERS}) LEFT JOIN ({SALES_AGG}) USING (prod_id, date_order)"""

PRICE_POSITION = f"""
    SELECT * EXCLUDE (log_qty), price / nullif(competitor_price, 0) AS price_ratio,
           CASE WHEN price - competitor_price > 1e-6 THEN 'above'
                WHEN competitor_price - price > 1e-6 THEN 'below' ELSE 'equal' END AS standing
    FROM ({QTY_VS_COMPETITOR_PRICE}) WHERE price IS NOT NULL"""

UNDERCUT_SUMMARY = f"""
    SELECT prod_id, competitor, count(*) AS compared_days,
           count(*) FILTER (standing = 'above') AS undercut_days,
           undercut_days / compared_days AS undercut_share,
           avg(qty_order) FILTER (standing = 'above') AS qty_when_undercut,
           avg(qty_order) FILTER (standing <> 'above') AS qty_otherwise
    FROM ({PRICE_POSITION}) GROUP BY prod_id, competitor"""

CHEAPEST_COMPETITOR = f"""
    SELECT prod_id, date_order,
           first(competitor ORDER BY competitor_price, competitor) AS competitor,
           min(competitor_price) AS lowest_offer, avg(competitor_price) AS mean_offer,
           count(*)::INTEGER AS offer_count,
           (1 + sum((price - competitor_price > 1e-6)::INTEGER))::INTEGER AS own_rank
    FROM ({QTY_VS_COMPETITOR_PRICE}) GROUP BY prod_id, date_order"""

PAY_TYPE_PREMIUM = f"""
    SELECT prod_id, competitor, count(*) AS paired_days,
           count(*) FILTER (pay_later > pay_now) AS dearer_days,
           avg(pay_later / pay_now) AS mean_ratio, max(pay_later / pay_now) AS max_ratio
    FROM (
        SELECT prod_id, competitor, date_order,
               min(competitor_price) FILTER (pay_type = 1) AS pay_later,
               min(competitor_price) FILTER (pay_type = 2) AS pay_now
        FROM ({KEYED_SCRAPES}) GROUP BY ALL
    ) WHERE pay_later > 0 AND pay_now > 0 GROUP BY ALL"""

COMPETITOR_PRICE_CHANGES = f"""
    SELECT *, competitor_price / nullif(previous_price, 0) AS change_ratio
    FROM (
        SELECT *, lag(date_order) OVER days AS previous_date,
               lag(competitor_price) OVER days AS previous_price
        FROM ({OFFERS}) WINDOW days AS (PARTITION BY prod_id, competitor ORDER BY date_order)
    ) WHERE competitor_price <> previous_price"""

COMPETITOR_DEMAND_CORRELATION = f"""
    SELECT prod_id, competitor, count(*) AS day_count,
           CASE WHEN max(competitor_price) - min(competitor_price) > 1e-6
                 AND max(qty_order) - min(qty_order) > 1e-6
                THEN corr(competitor_price, qty_order) END AS qty_corr,
           CASE WHEN max(competitor_price) - min(competitor_price) > 1e-6
                 AND max(price) - min(price) > 1e-6
                THEN corr(competitor_price, price) END AS price_corr
    FROM ({PRICE_POSITION}) GROUP BY prod_id, competitor HAVING day_count >= 10"""

CROSS_PRICE_CORRELATION = f"""
    WITH daily AS ({SALES_AGG}), pairs AS (
        SELECT own.prod_id, other.prod_id AS other_prod_id, count(*) AS day_count,
               corr(own.qty_order, other.price) AS correlation
        FROM daily own JOIN daily other USING (date_order)
        WHERE own.prod_id <> other.prod_id AND own.qty_order IS NOT NULL AND other.price IS NOT NULL
        GROUP BY own.prod_id, other.prod_id
        HAVING day_count >= 30 AND max(own.qty_order) - min(own.qty_order) > 1e-6
           AND max(other.price) - min(other.price) > 1e-6
    )
    SELECT prod_id, other_prod_id,
           row_number() OVER (
               PARTITION BY prod_id ORDER BY round(abs(correlation), 6) DESC, other_prod_id
           )::INTEGER AS pair_rank,
           day_count, correlation
    FROM pairs QUALIFY pair_rank <= 5"""
