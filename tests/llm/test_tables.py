"""Tests that salted joins on duplicate groups match a regular join and spread out hot keys."""

from collections import Counter

import pytest
from pyspark.sql.functions import count, spark_partition_id

from skyledger.llm.tables import join_groups_by_size
from tests.support.compare import assert_same_rows, column, collect_rows


def make_rows_with_duplicates(spark, n_rows):
    """Return rows and their duplicate groups.

    A third of the rows share one hot key, a third come in pairs, and a third are unique.
    """
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 1 + id div 6 ELSE -id END AS key"
    df = spark.range(n_rows, numPartitions=32).selectExpr(key_expr)
    groups_df = df.groupBy("key").agg(count("*").alias("group_size"))
    return df, groups_df.filter("group_size > 1")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, too_large_to_broadcast, how):
    df, groups_df = make_rows_with_duplicates(spark, 3_000)
    expected_df = df.join(groups_df, "key", how)
    joined_df = join_groups_by_size(df, groups_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df, collect_rows(expected_df))


def test_hot_key_is_spread_across_partitions_without_aqe(
    spark, too_large_to_broadcast, settings
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    joined_df = join_groups_by_size(*make_rows_with_duplicates(spark, 30_000), "key")
    partition_sizes = Counter(
        column(joined_df.withColumn("task", spark_partition_id()), "task")
    )
    assert partition_sizes.total() == 30_000 and max(partition_sizes.values()) < 3_000
