"""DuckDB SQL equivalents of the ``loading`` queries."""

DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
INTEGER = "[+-]?[0-9]+"
SALES_FIELDS = "prod_id, date_order_str, qty_order, revenue"
PRICE_FIELDS = "prod_id, date_extraction_str, competitor, competitor_price, pay_type"


def code(column: str) -> str:
    return f"nullif(trim({column}, ' '), '')"


def finite_number_sql(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def parse_date_sql(column: str) -> str:
    return f"""
        CASE WHEN regexp_matches({column}, '^[0-9]{{4}}(-[0-9]{{2}}-|/[0-9]{{2}}/)[0-9]{{2}}')
              AND NOT starts_with({column}, '0000')
             THEN try_cast(replace({column}[1:10], '/', '-') AS DATE) END"""


def with_tables(query: str, **tables: str) -> str:
    """Wrap the query in CTEs that override each named table with the given subquery."""
    outer_ctes = ", ".join(
        f"new_{name} AS ({subquery})" for name, subquery in tables.items()
    )
    inner_ctes = ", ".join(f"{name} AS (FROM new_{name})" for name in tables)
    return (
        f"WITH {outer_ctes} SELECT * FROM (WITH {inner_ctes} SELECT * FROM ({query}))"
    )


def _parse_decimal_sql(field: str) -> str:
    value = finite_number_sql(f"try_cast({field} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({field}, '{DECIMAL}') THEN {value} END"


SALES_DATED = f"""
    SELECT {code("prod_id")} AS prod_id, {parse_date_sql("date_order_str")} AS date_order,
           {finite_number_sql("qty_order")} AS qty_order, {finite_number_sql("revenue")} AS revenue
    FROM raw_sales"""

COMP_PRICES_DATED = f"""
    SELECT {code("prod_id")} AS prod_id, {code("competitor")} AS competitor,
           {finite_number_sql("competitor_price")} AS competitor_price, pay_type,
           {parse_date_sql("date_extraction_str")} AS date_extraction, date_extraction AS date_order
    FROM comp_prices"""

SCRAPES_BY_PAY_TYPE = f"""
    SELECT if(pay_type = 1, 'deferred', 'immediate') AS pay_kind,
           prod_id, date_order, competitor, competitor_price
    FROM ({COMP_PRICES_DATED}) WHERE pay_type IN (1, 2)"""

RAW_DATA_VALIDATION = f"""
    WITH sales AS (
        SELECT 'raw_sales' AS table_name, count(*) AS total_rows,
               count(*) - count(prod_id) AS no_product,
               count(*) - count(date_order) AS no_day,
               count(*) - count(qty_order) AS no_quantity,
               count(*) - count(revenue) AS no_revenue,
               count(*) FILTER (qty_order <= 0) AS quantity_not_positive
        FROM ({SALES_DATED})
    ), scrapes AS (
        SELECT 'comp_prices' AS table_name, count(*) AS total_rows,
               count(*) - count(prod_id) AS no_product,
               count(*) - count(date_order) AS no_day,
               count(*) - count(competitor) AS no_competitor,
               count(*) - count(competitor_price) AS no_price,
               count(*) FILTER (competitor_price <= 0) AS price_not_positive,
               count(*) - count(*) FILTER (pay_type IN (1, 2)) AS unknown_pay_type
        FROM ({COMP_PRICES_DATED})
    )
    SELECT table_name, rule_name, failed_rows, total_rows
    FROM (FROM sales UNION ALL BY NAME FROM scrapes)
    UNPIVOT (failed_rows FOR rule_name IN (COLUMNS(* EXCLUDE (table_name, total_rows))))"""

LINE_FIELDS = """
    WITH lines AS (
        SELECT 'sales' AS source_name, * FROM sales_file_lines
        UNION ALL SELECT 'prices', * FROM price_file_lines
    ), cut AS (
        SELECT *, regexp_extract_all(
                      if(line_no = 1, ltrim(line, chr(65279)), line) || ',',
                      ' *((?:[^",]|"[^"]*")*?) *,', 1) AS parts
        FROM lines
    )
    SELECT source_name, file_id, line_no, line,
           CASE WHEN len(string_split(line, '"')) % 2 = 1 THEN [
               if(regexp_full_match(part, '"([^"]|"")*"'),
                  trim(replace(part[2:-2], '""', '"'), ' '), part)
               FOR part IN parts] END AS fields
    FROM cut"""

SALES_RECORDS = f"""
    SELECT source_name, file_id, line_no, line,
           nullif(fields[1], '') AS prod_id, fields[2] AS date_order_str,
           {_parse_decimal_sql("fields[3]")} AS qty_order, {_parse_decimal_sql("fields[4]")} AS revenue,
           {parse_date_sql("fields[2]")} AS date_order,
           CASE WHEN len(fields) IS DISTINCT FROM 4 THEN 'fields'
                WHEN fields[3] <> '' AND qty_order IS NULL THEN 'number'
                WHEN fields[4] <> '' AND revenue IS NULL THEN 'number'
                WHEN date_order IS NULL THEN 'date'
                WHEN prod_id IS NULL THEN 'code' END AS reason
    FROM ({LINE_FIELDS}) WHERE source_name = 'sales' AND line_no > 1 AND trim(line, ' ') <> ''"""

PRICE_RECORDS = f"""
    SELECT source_name, file_id, line_no, line,
           nullif(fields[1], '') AS prod_id, fields[2] AS date_extraction_str,
           nullif(fields[3], '') AS competitor, {_parse_decimal_sql("fields[4]")} AS competitor_price,
           CASE WHEN regexp_full_match(fields[5], '{INTEGER}')
                THEN try_cast(fields[5] AS INTEGER) END AS pay_type,
           {parse_date_sql("fields[2]")} AS date_order,
           CASE WHEN len(fields) IS DISTINCT FROM 5 THEN 'fields'
                WHEN fields[4] <> '' AND competitor_price IS NULL THEN 'number'
                WHEN fields[5] <> '' AND pay_type IS NULL THEN 'number'
                WHEN date_order IS NULL THEN 'date'
                WHEN prod_id IS NULL OR competitor IS NULL THEN 'code' END AS reason
    FROM ({LINE_FIELDS}) WHERE source_name = 'prices' AND line_no > 1 AND trim(line, ' ') <> ''"""

CSV_RECORDS = f"FROM ({SALES_RECORDS}) UNION ALL BY NAME FROM ({PRICE_RECORDS})"

CSV_QUARANTINE = f"""
    SELECT source_name, file_id, line_no, reason, line
    FROM ({CSV_RECORDS}) WHERE reason IS NOT NULL"""

CSV_STRICT_LOAD = f"""
    SELECT source_name, file_id, count(line_no) AS record_count, count(reason) AS bad_count,
           min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
           if(bad_count = 0, 'loaded', 'refused') AS status,
           if(bad_count = 0, record_count, 0) AS stored_count
    FROM (SELECT DISTINCT source_name, file_id FROM ({LINE_FIELDS}))
    LEFT JOIN ({CSV_RECORDS}) USING (source_name, file_id)
    GROUP BY source_name, file_id"""

CSV_SCHEMA_INFERENCE = f"""
    WITH cells AS (
        SELECT source_name, file_id, line_no, len(fields) AS width, unnest(fields) AS cell,
               generate_subscripts(fields, 1)::INTEGER AS column_no
        FROM ({LINE_FIELDS})
    )
    SELECT source_name, file_id, column_no, header.cell AS column_name,
           count(body.cell) AS value_count,
           CASE WHEN value_count = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(body.cell, '{INTEGER}')) THEN 'integer'
                WHEN bool_and(regexp_full_match(body.cell, '{DECIMAL}')) THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM (FROM cells WHERE line_no = 1) header
    LEFT JOIN (FROM cells WHERE line_no > 1 AND cell NOT IN ('', 'NA')) body
        USING (source_name, file_id, width, column_no)
    GROUP BY source_name, file_id, column_no, header.cell"""

FEED_SALES = (
    f"SELECT {SALES_FIELDS} FROM (SELECT DISTINCT ON (msg_id) * FROM sales_feed)"
)

LATEST_VERSIONS = """
    SELECT *, sent_at > min(sent_at) OVER (PARTITION BY scrape_id) AS corrected FROM price_feed
    QUALIFY row_number() OVER (PARTITION BY scrape_id ORDER BY sent_at DESC) = 1"""

ALL_SALES = f"SELECT {SALES_FIELDS} FROM raw_sales UNION ALL {FEED_SALES}"

ALL_PRICES = f"""
    SELECT {PRICE_FIELDS} FROM comp_prices
    UNION ALL SELECT {PRICE_FIELDS} FROM ({LATEST_VERSIONS})"""
