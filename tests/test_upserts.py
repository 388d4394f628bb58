"""The current points table and the merged model history are upserts: reapplying changes nothing."""

from pathlib import Path

from pyspark.sql import functions as F

from centroidal.plans.point_versions import latest_version, upsert_points_table
from centroidal.plans.workspace import table


def _plain(v):
    if isinstance(v, list):
        return tuple("NaN" if x != x else x for x in v)
    return v


def snapshot(df):
    rows = df.select("point_id", "revision", "account", "features").collect()
    return sorted((tuple(_plain(v) for v in r) for r in rows), key=repr)


def test_points_upsert_is_idempotent_and_order_free(spark, small_dir, scratch):
    deliveries = table(spark, small_dir, "points")
    once = f"{scratch}/once"
    upsert_points_table(spark, deliveries, once)
    first = snapshot(latest_version(spark, once))
    upsert_points_table(spark, deliveries, once)
    assert snapshot(latest_version(spark, once)) == first
    halves = f"{scratch}/halves"
    upsert_points_table(spark, deliveries.where("point_id % 2 = 1"), halves)
    upsert_points_table(spark, deliveries.where("point_id % 2 = 0"), halves)
    assert snapshot(latest_version(spark, halves)) == first
    late_first = f"{scratch}/late_first"
    upsert_points_table(spark, deliveries.where("revision > 0"), late_first)
    upsert_points_table(spark, deliveries.where("revision = 0"), late_first)
    assert snapshot(latest_version(spark, late_first)) == first


def test_small_upsert_rewrites_only_its_buckets(spark, small_dir, scratch):
    deliveries = table(spark, small_dir, "points")
    upsert_points_table(spark, deliveries, scratch, buckets=50)
    before = latest_version(spark, scratch)
    ids = [r[0] for r in deliveries.select("point_id").distinct().orderBy("point_id").limit(5).collect()]
    five = deliveries.where(F.col("point_id").isin(ids)).withColumn("revision", F.lit(9))
    new = Path(upsert_points_table(spark, five, scratch))
    assert 1 <= len(list(new.glob("data/bucket=*"))) <= 5
    after = latest_version(spark, scratch)
    assert after.count() == before.count() and after.where("revision = 9").count() == 5
    assert snapshot(after.where("revision <> 9")) == snapshot(before.join(five.select("point_id"), "point_id", "left_anti"))
    untouched = upsert_points_table(spark, deliveries.limit(0), scratch)
    assert not list(Path(untouched).glob("data/bucket=*")) and snapshot(latest_version(spark, scratch)) == snapshot(after)
