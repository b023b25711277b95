from pathlib import Path

import pytest
from pyspark.sql.functions import count, spark_partition_id

from pricetide.llm.scratch import Scratch, materialize
from pricetide.llm.skew import salted_join, with_group_aggregates
from tests.comparison import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third with key 0, with auto-broadcast off and low skew thresholds."""
    session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "16",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def get_max_partition_size(df) -> int:
    return (
        df.withColumn("task", spark_partition_id())
        .toPandas()["task"]
        .value_counts()
        .max()
    )


def test_group_aggregates_avoid_partition_skew_on_hot_key(skewed):
    result_df = with_group_aggregates(skewed, "key", count("*").alias("size"))
    assert_same_rows(
        result_df, skewed.selectExpr("key", "id", "if(key = 0, 10000L, 1L) AS size")
    )
    assert get_max_partition_size(result_df) < 4000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_without_aqe(skewed, how):
    skewed.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    lookup_df = skewed.sparkSession.range(20_000).selectExpr(
        "id AS key", "-id AS value"
    )
    joined_df = salted_join(skewed, lookup_df, ["key"], "id", how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert get_max_partition_size(joined_df) < 4000


def test_failure_cleans_up_scratch_tables_and_keeps_materialized_results(spark):
    with pytest.raises(ZeroDivisionError), Scratch(spark) as scratch:
        scratch_df = scratch.save(spark.range(5))
        files = scratch_df.inputFiles()
        result_df = materialize(scratch_df, "result")
        raise ZeroDivisionError
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )
    assert result_df.count() == 5
