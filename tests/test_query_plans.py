"""Tests for physical query plans when no table qualifies for an automatic broadcast join."""

import re

import pytest
from pyspark.sql.functions import lit, repeat
from pricetide.models import boosted
from pricetide.operators.features import filled_split_rows
from pricetide.operators.joins import broadcast_if_small
from pricetide.queries.shop import ShopDataset


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def explain(capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_broadcasts_only_when_measured_size_is_within_limit(session, explain):
    df = session.range(1000)
    lookup_df = session.range(10).withColumn("code", repeat(lit("x"), 500))
    assert "Broadcast" in explain(
        df.join(broadcast_if_small(lookup_df, max_bytes=6000), "id")
    )
    assert "Broadcast" not in explain(
        df.join(broadcast_if_small(lookup_df, max_bytes=5000), "id")
    )


def get_plan_before_fitting(
    model_step, spark, folder: str, shuffle_partitions: int, explain
) -> str:
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    features_df = filled_split_rows(ShopDataset(session, folder).features())
    return explain(model_step(features_df)).split("MapInPandas")[1]


@pytest.mark.parametrize(("partitions", "tasks"), [(200, 40), (2000, 400)])
def test_tuning_uses_large_partitions_and_sorts_before_generating_folds(
    spark, awkward_shop, explain, partitions, tasks
):
    plan = get_plan_before_fitting(
        boosted.tune, spark, awkward_shop.folder, partitions, explain
    )
    assert f", {tasks}), REPARTITION_BY_NUM" in plan
    assert plan.index("Generate") < plan.index("Sort")


def test_final_fit_uses_large_partitions(spark, awkward_shop, explain):
    plan = get_plan_before_fitting(
        boosted.fit, spark, awkward_shop.folder, 200, explain
    )
    assert ", 40), REPARTITION_BY_NUM" in plan
