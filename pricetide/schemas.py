"""Schemas, key columns and default competitor and product IDs for the shop's tables."""

RAW_SALES_SCHEMA = (
    "prod_id string, date_order_str string, qty_order double, revenue double"
)
RAW_SCRAPES_SCHEMA = (
    "prod_id string, date_extraction_str string, competitor string, "
    "competitor_price double, pay_type int"
)
SALES_FEED_SCHEMA = f"msg_id bigint, sent_at timestamp, {RAW_SALES_SCHEMA}"
PRICE_FEED_SCHEMA = f"scrape_id bigint, sent_at timestamp, {RAW_SCRAPES_SCHEMA}"
FILE_LINES_SCHEMA = "file_id bigint, file_name string, line_no int, line string"
PRODUCT_LIST_SCHEMA = "prod_id string, competitors array<string>"

INPUT_TABLE_SCHEMAS = {
    "raw_sales": RAW_SALES_SCHEMA,
    "comp_prices": RAW_SCRAPES_SCHEMA,
    "sales_feed": SALES_FEED_SCHEMA,
    "price_feed": PRICE_FEED_SCHEMA,
    "sales_file_lines": FILE_LINES_SCHEMA,
    "price_file_lines": FILE_LINES_SCHEMA,
    "product_list": PRODUCT_LIST_SCHEMA,
}

DAY_KEY = ["prod_id", "date_order"]
OFFER_KEY = ["prod_id", "date_order", "competitor"]
PAIR_KEY = ["prod_id", "competitor"]

# Values of pay_type.
PAY_TYPE_DEFERRED = 1
PAY_TYPE_IMMEDIATE = 2

# Default competitors and products to pivot into columns; callers can override them.
COMPETITORS = ("C1", "C2", "C3", "C4", "C5", "C6")
LEAD_PRODUCTS = ("P1", "P2", "P3", "P4", "P5", "P6", "P7", "P8", "P9")
COMPETITOR_COLUMNS = tuple(competitor.lower() for competitor in COMPETITORS)
