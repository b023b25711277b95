"""Generate small synthetic retail tables for tests, with deliberately corrupted values."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pricetide.schemas import INPUT_TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
FIRST_DAY = date(2023, 11, 20)
NUM_DAYS = 75

EDGE_CASE_CODES = [
    "p1",
    "P10",
    'P"7,x',
    "P\\8/=%",
    "\tP2\t",
    "line\nbreak",
    "carriage\rreturn\r\nfeed",
    "\N{NO-BREAK SPACE}P3",
    "#P4",
    "null",
    "箱灯",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER P}",
]
PRODUCTS = ["P1", "P2", "P3", "P6", "P9", *EDGE_CASE_CODES]
COMPETITORS = ["C1", "C2", "C3", "C4", "C5", "C6", "C7", "c1", "price", "C.`1`"]
VERY_LONG_CODE = "L" * 40_000

EDGE_CASE_DATES = [
    None,
    "",
    "n/a",
    "2023-02-29",
    "2023-13-01",
    "2023-12/01",
    "2023-1-5",
    "2023-12-1 ",
    " 2023-12-01",
    "27/09/2023",
    "0000-01-01",
    "２０２３-12-01",
    "1970-01-01",
    "1900-03-01",
    "9999-12-31",
    "2023-12-015",
    "2024-02-29 and more",
]
EDGE_CASE_TIMES = [
    "",
    " 24:00:00",
    " 23:59:60",
    " 1:02:03",
    "T10:00:00",
    " 10:00:00\n",
    " 10:00:00 ok",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 0.5]

EDGE_CASE_SALES_LINES = [
    "",
    "   ",
    ",,,",
    "PROD_ID,DATE_ORDER,QTY_ORDER,REVENUE",
    "P1,2024-01-02,1",
    "P1,2024-01-02,1,2,",
    "P1;2024-01-02;1;2",
    '"P1,2024-01-02,1,2',
    'P1,2024-01-02,1,"2',
    '"P,""1""","2024/01/02"," 1 ",""',
    ' "P1" , 2024-01-02 at noon , +.5 , 5. ',
    '"",2024-01-02,1,2',
    "#P1,2024-01-02,1e0,-2.5E+1",
    "P\\1,2024-01-02,,",
    "P\x00\x001,2024-01-02,1,2",
    "P1,2024-01-02,1,2\t",
    "P1,2024-01-02,1d,2",
    "P1,2024-01-02,NaN,2",
    "P1,2024-01-02,NA,1e999",
    'P1,2024-01-02,1,"2,5"',
    "P1,2024-02-30,1,2",
    f"{VERY_LONG_CODE},2024-01-02,1,2",
    '"' + '""' * 20_000 + '",2024-01-02,1,2',
]
EDGE_CASE_PRICE_LINES = [
    "",
    "P1,2024-01-02 10:00:00,C1,5",
    "P1,2024-01-02 10:00:00,,5,2",
    "P1,2024-01-02 99:99:99,C1,,",
    "P1,2024-01-02,C1,5,+2",
    "P1,2024-01-02,C1,5,2.0",
    "P1,2024-01-02,C1,5,2147483648",
    "P1,2024-01-02,C1,5,-2147483648",
    "P1,2024-01-02,C1,5,000000000000002",
    '"P1","2024/01/02 10:00:00","箱,灯","5","2"',
    ",n/a,C1,five,2",
]


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write every input table to the folder as Parquet; omitted tables are written empty."""
    for name, ddl in INPUT_TABLE_SCHEMAS.items():
        columns = [column.split() for column in ddl.split(",")]
        schema = pa.schema((column, ARROW_TYPES[dtype]) for column, dtype in columns)
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder: Path) -> str:
    """Write input tables in which about 5% of the values are edge cases."""
    rng = random.Random(7)
    sales = [_generate_order_line(rng) for _ in range(5000)]
    scrapes = [_generate_price_scrape(rng) for _ in range(9000)]
    sales.append((VERY_LONG_CODE, "2023-12-01", 1.0, 5.0))
    scrapes.append((VERY_LONG_CODE, "2023-12-01 10:00:00", "C1", 4.0, 2))
    scrapes += [
        ("P1", "2023-12-01 10:00:00", VERY_LONG_CODE, price, 2) for price in (3.0, 4.0)
    ]
    for offset in range(40):
        day = str(FIRST_DAY + timedelta(offset))
        sales += [("free", day, 1.0 + offset % 3, 0.0), ("flat", day, 2.0, 20.0)]
        scrapes += [("free", day, "C1", 0.0, 2), ("flat", day, "C2", -9.5, 2)]
    return write_tables(
        folder,
        raw_sales=sales + sales[:200],
        comp_prices=scrapes + scrapes[:200],
        sales_feed=_generate_messages(rng, _generate_order_line, versions=1),
        price_feed=_generate_messages(rng, _generate_price_scrape, versions=3),
        sales_file_lines=_generate_file_lines(
            rng, _generate_order_line, 'A,b, c ,"d,e"', EDGE_CASE_SALES_LINES
        ),
        price_file_lines=_generate_file_lines(
            rng, _generate_price_scrape, "a,b,c,d,e", EDGE_CASE_PRICE_LINES
        ),
        product_list=[
            ("P1", ["C1", "C1", None, "C7", "C9"]),
            ("P2", []),
            (" P3", ["C1"]),
            ("箱灯", ["c1", " C2"]),
        ],
    )


def _maybe_inject_edge_case(rng: random.Random, value, edge_cases: list):
    return rng.choice(edge_cases) if rng.random() < 0.05 else value


def _generate_code(rng: random.Random, codes: list[str]) -> str | None:
    code = rng.choice(codes)
    return _maybe_inject_edge_case(rng, code, [None, "", "  ", f" {code}  "])


def _generate_date_string(rng: random.Random, days: int) -> str | None:
    iso_date = str(FIRST_DAY + timedelta(rng.randrange(days)))
    return _maybe_inject_edge_case(
        rng, rng.choice([iso_date, iso_date.replace("-", "/")]), EDGE_CASE_DATES
    )


def _generate_order_line(rng: random.Random, products=PRODUCTS, days=NUM_DAYS) -> tuple:
    quantity = float(rng.randint(1, 3))
    revenue = quantity * rng.randint(360, 440) / 4
    measures = [
        _maybe_inject_edge_case(rng, value, EDGE_CASE_NUMBERS)
        for value in (quantity, revenue)
    ]
    return _generate_code(rng, products), _generate_date_string(rng, days), *measures


def _generate_price_scrape(
    rng: random.Random, products=PRODUCTS, days=NUM_DAYS
) -> tuple:
    product = _generate_code(rng, products)
    day = _generate_date_string(rng, days)
    competitors = [
        code for code in COMPETITORS if code != "C4" or "P1" not in (product or "")
    ]
    time = _maybe_inject_edge_case(
        rng, rng.choice([" 02:30:00", " 18:00:00"]), EDGE_CASE_TIMES
    )
    return (
        product,
        day and day + time,
        _generate_code(rng, competitors),
        _maybe_inject_edge_case(
            rng, rng.randint(180, 220) / 2, [*EDGE_CASE_NUMBERS, 1000.0]
        ),
        _maybe_inject_edge_case(rng, rng.choice([1, 2, 2]), [None, 0, 3]),
    )


def _generate_messages(rng: random.Random, make_row, versions: int) -> list[tuple]:
    """Generate out-of-order messages with some duplicates; a new version may change any field."""
    start = datetime(2024, 2, 1, tzinfo=UTC)
    products = ["new", *PRODUCTS]
    messages = [
        (
            record_id,
            start + timedelta(hours=version),
            *make_row(rng, products, NUM_DAYS + 40),
        )
        for record_id in rng.sample(range(-(2**61), 2**61), 600)
        for version in range(rng.randint(1, versions))
    ]
    messages += messages[:150]
    rng.shuffle(messages)
    return messages


def _generate_file_lines(
    rng: random.Random, make_row, header: str, edge_case_lines: list[str]
) -> list[tuple]:
    def generate_line() -> str:
        row = make_row(rng, PRODUCTS[:3], 30)
        text = ",".join("" if value is None else str(value) for value in row)
        return text.replace("\n", "")

    valid_line = (
        "P1,2024-01-05,1,2.5"
        if make_row is _generate_order_line
        else "P1,2024-01-05,C1,2.5,2"
    )
    files = {
        1: [
            "\N{BYTE ORDER MARK}" + header,
            *(generate_line() for _ in range(400)),
            *edge_case_lines * 2,
        ],
        2: [header],
        3: [header, "", valid_line, valid_line],
        4: [valid_line, valid_line],
        5: ["", valid_line],
        -6: [None, valid_line],
    }
    return [
        (file_id, "delivery.csv", line_no, text)
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]
