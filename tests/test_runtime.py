from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count, spark_partition_id

from pricetide.runtime import (
    materialize,
    run_concurrently,
    new_scratch_path,
    ensure_shared_folder,
    repartition_across_cores,
)


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_and_checkpoints_use_configured_directory():
    session = mock_cluster_session("hdfs:///shared/")
    first_path = new_scratch_path(session, "work")
    second_path = new_scratch_path(session, "work")
    assert first_path != second_path and first_path.startswith("hdfs:///shared/work-")
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_folder(mock_cluster_session(None))


def test_materialized_dataframe_is_unaffected_by_source_changes(spark, tmp_path):
    source = tmp_path / "lines.txt"
    source.write_text("before\n")
    materialized_df = materialize(spark.read.text(str(source)))
    source.write_text("after!\n")
    assert materialized_df.first().value == "before"


def test_repartition_is_not_coalesced_after_shuffle_on_same_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20")
    windowed_df = session.range(1000).withColumn(
        "n", count("*").over(Window.partitionBy("id"))
    )
    rows = (
        repartition_across_cores(windowed_df, "id")
        .select("n", spark_partition_id().alias("task"))
        .collect()
    )
    assert len({row.task for row in rows}) >= 20


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
