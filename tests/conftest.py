import os

import pytest

from pricetide.queries.shop import ShopDataset
from pricetide.runtime import build_session
from pricetide.sources.store import TableStore
from tests.made_up_shop import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC to catch time-zone-dependent results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir}/derby.log",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_shop(spark) -> ShopDataset:
    """Return a realistic dataset of about 60 products over 14 months."""
    return ShopDataset(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(spark, tmp_path_factory) -> ShopDataset:
    return ShopDataset(
        spark, write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory) -> ShopDataset:
    return ShopDataset(spark, write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture
def make_shop(spark, tmp_path_factory):
    """Return a factory that builds a ``ShopDataset`` from lists of rows keyed by table name."""
    return lambda **rows: ShopDataset(
        spark, write_tables(tmp_path_factory.mktemp("shop"), **rows)
    )


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "output folder"))


@pytest.fixture
def csv_folders(tmp_path):
    """Create folders of sales and price CSV files for two products over 20 days.

    The data is synthetic, and each folder includes one intentionally malformed line.
    """
    product_days = [(product, day) for product in ("P1", "P2") for day in range(1, 21)]
    lines_by_source = {
        "sales": [
            f"{p},2024-01-{day:02},{day % 4 + 1},{day + 20}" for p, day in product_days
        ],
        "prices": [
            f"{p},2024/01/{day:02} 08:00:00,C1,{day + 5},2" for p, day in product_days
        ],
    }
    for name, lines in lines_by_source.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "first.csv").write_text(
            "\n".join(["header", *lines[:25], "bad line"])
        )
        (tmp_path / name / "second.csv").write_text(
            "\r\n".join(["header", *lines[25:], ""])
        )
    return str(tmp_path / "sales"), str(tmp_path / "prices")
