"""Rows of given listeners are kept or dropped without bringing a heavy listener to one task."""

import pytest
from pyspark.sql import functions as F

from playlog.operators.listeners import of_listeners, without_listeners
from playlog.plans import warehouse
from test_plans import seq, walk


@pytest.fixture()
def no_broadcast(spark):
    kept = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for name, value in kept.items():
        spark.conf.set(name, value)


def test_a_heavy_listener_is_spread_over_tasks(spark, no_broadcast):
    plays = spark.range(8000).select(F.lit(1).cast("bigint").alias("user_id"), F.col("id").cast("string").alias("played_at"))
    for found in (
        of_listeners(plays, spark.createDataFrame([(1,), (1,), (2,)], "user_id bigint")),
        without_listeners(plays, spark.createDataFrame([(2,)], "user_id bigint")),
    ):
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 8000
        assert max(sizes) < 4000


def test_repeated_rows_stay_and_null_listeners_are_in_no_list(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 1), ("c", None)], "song_name string, user_id bigint")
    listed = spark.createDataFrame([(1,), (1,), (None,)], "user_id bigint")
    assert of_listeners(rows, listed).columns == ["song_name", "user_id"]
    assert sorted(map(str, of_listeners(rows, listed).collect())) == sorted(map(str, [rows.collect()[i] for i in (0, 1, 3)]))
    assert sorted(map(str, without_listeners(rows, listed).collect())) == sorted(map(str, [rows.collect()[i] for i in (2, 4)]))


@pytest.mark.parametrize("job", [warehouse.reconcile_history_warehouse])
def test_reconciliations_join_no_plays_by_the_listener_alone(spark, sf_small, job):
    plan = job(spark, sf_small)._jdf.queryExecution().optimizedPlan()
    joins = [node for node in walk(plan) if node.nodeName() == "Join"]
    of_plays = [j for j in joins if "played_at" in {str(a.name()) for a in seq(j.left().output())}]
    assert of_plays
    for join in of_plays:
        assert join.condition().get().references().size() > 2


@pytest.mark.parametrize("job", [warehouse.reconcile_history_warehouse])
def test_both_sides_are_dealt_out_before_they_are_grouped(spark, sf_small, job):
    plan = job(spark, sf_small)._jdf.queryExecution().optimizedPlan()
    (union,) = [node for node in walk(plan) if node.nodeName() == "Union"]
    for side in seq(union.children()):
        assert "RepartitionByExpression" in {node.nodeName() for node in walk(side)}
