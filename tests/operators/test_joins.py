import pytest
from pyspark.sql import functions as F

from tests.support.rows import assert_same_rows, make_df, values
from tests.support.sessions import get_query_plan, settings
from trastienda.operators.joins import (
    lookup_join,
    build_prefilter,
    salted_lookup_join,
    shuffle_lookup_join,
    tiled_join,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")

SMALL_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 60_000, 1, 8).select(key, F.sha1(F.hex("id")).alias("text"))
    counts_df = df.groupBy("key").count()
    with settings(spark, SMALL_PARTITIONS_CONF):
        plain_df = df.join(counts_df, "key", "left")
        result_df = lookup_join(df, counts_df, ["key"])
        assert_same_rows(result_df, plain_df.collect())
    assert "skew=true" in get_query_plan(result_df)
    assert "skew=true" not in get_query_plan(plain_df)


def test_shuffle_lookup_join_splits_skewed_partition_without_broadcast(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 60_000, 1, 8).select(key, F.sha1(F.hex("id")).alias("text"))
    counts_df = df.groupBy("key").count()
    with settings(
        spark, {**SMALL_PARTITIONS_CONF, "spark.sql.autoBroadcastJoinThreshold": "10m"}
    ):
        broadcast_df = lookup_join(df, counts_df, ["key"])
        shuffled_df = shuffle_lookup_join(df, counts_df, ["key"])
        assert_same_rows(shuffled_df, broadcast_df.collect())
    assert "Broadcast" in get_query_plan(broadcast_df)
    assert "Broadcast" not in get_query_plan(
        shuffled_df
    ) and "skew=true" in get_query_plan(shuffled_df)


def test_salted_lookup_join_distributes_hot_key_without_aqe(spark):
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 3 > 0, F.col("id"))
    df = spark.range(0, 6000, 1, 4).withColumn("key", key)
    lookup_df = spark.range(3000).select(
        F.col("id").alias("key"), F.hex("id").alias("text")
    )
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, no_aqe_conf):
        joined_df = salted_lookup_join(df, lookup_df, ["key"])
        assert_same_rows(joined_df, df.join(lookup_df, "key", "left").collect())
        assert (
            max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
            < 600
        )


def test_prefilter_broadcasts_only_within_size_limit(spark):
    df = make_df(spark, "name string", zip("abc"))
    keys_df = make_df(spark, "name string", zip("bb"))
    assert values(build_prefilter(keys_df, "name")(df), "name") == ["b"]
    assert build_prefilter(keys_df, "name", limit_bytes=10)(df) is df


def test_tiled_join_matches_plain_join_and_balances_partitions(spark):
    key = F.when(F.col("id") < 200, 0).otherwise(F.col("id")).alias("key")
    left_df, right_df = (
        spark.range(220).select(key, F.col("id").alias(name)) for name in "ab"
    )
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=5)
    assert_same_rows(joined_df, left_df.join(right_df, "key").collect())
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert max(partition_sizes) < sum(partition_sizes) / 3
