"""Tests that running aggregates match plain window results regardless of partitioning."""

from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from skyledger.operators import ordered
from skyledger.operators.keys import with_sequential_ids
from skyledger.operators.quantiles import exact_median
from tests.support.compare import assert_same_rows, collect_as_map

KEY_DISTRIBUTIONS = {
    "one hot key": lambda rng: 0 if rng.random() < 0.4 else rng.randrange(200),
    "hot null key": lambda rng: rng.choice([None, None, 1, rng.randrange(200)]),
    "no hot key": lambda rng: rng.randrange(500),
}


def numbers(distribution):
    rng = Random(0)
    return [
        {
            "key": KEY_DISTRIBUTIONS[distribution](rng),
            "at": at,
            "value": rng.choice([None, *range(-9, 10)]),
        }
        for at in rng.sample(range(1500), 1500)
    ]


@pytest.mark.parametrize("keys", KEY_DISTRIBUTIONS)
def test_window_scans_match_reference_implementation(spark, keys):
    rows, value = numbers(keys), col("value")
    result_df = ordered.with_window_scans(
        spark.createDataFrame(rows, "key long, at long, value long"),
        ["key"],
        ["at"],
        sum_before=ordered.sum_before(value),
        sum_after=ordered.sum_after(value),
        max_before=ordered.max_before(value),
        min_before=ordered.min_before(value),
        min_after=ordered.min_after(value),
        previous=ordered.previous_row("value"),
        following=ordered.next_row("value"),
    )
    rows.sort(key=lambda row: row["at"])
    for index, row in enumerate(rows):
        before = [
            other["value"] for other in rows[:index] if other["key"] == row["key"]
        ]
        after = [
            other["value"] for other in rows[index + 1 :] if other["key"] == row["key"]
        ]
        row.update(
            previous=before[-1] if before else None,
            following=after[0] if after else None,
        )
        before, after = (
            [v for v in values if v is not None] for values in (before, after)
        )
        row.update(
            sum_before=sum(before),
            sum_after=sum(after),
            min_after=min(after, default=None),
        )
        row.update(
            max_before=max(before, default=None), min_before=min(before, default=None)
        )
    flattened_columns = {name: col(name)["value"] for name in ("previous", "following")}
    assert_same_rows(result_df.withColumns(flattened_columns), rows)


@pytest.mark.parametrize("keys", KEY_DISTRIBUTIONS)
def test_min_after_ascending_matches_min_after(spark, keys):
    df = spark.createDataFrame(numbers(keys), "key long, at long, value long")
    value = when(col("value") > 7, col("at"))
    scans = {
        "general": ordered.min_after(value),
        "quick": ordered.min_after_ascending(value),
    }
    result_df = ordered.with_window_scans(df, ["key"], ["at"], **scans)
    assert result_df.filter("general <=> quick").count() == 1500


def test_skewed_group_is_spread_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"spark.sql.shuffle.partitions": "32"})
    # All rows share the key and the first sort column, so only the id can separate them.
    df = spark.range(100_000).selectExpr("7 AS key", "0 AS at", "id")
    result_df = ordered.with_window_scans(
        df, ["key"], ["at", "id"], rank=ordered.sum_before(lit(1))
    )
    partition_counts = (
        result_df.filter("rank = id").groupBy(spark_partition_id()).count().collect()
    )
    assert sum(row["count"] for row in partition_counts) == 100_000
    assert max(row["count"] for row in partition_counts) < 12_000


@pytest.mark.parametrize("partitions", [1, 7])
def test_sequential_ids_have_no_gaps_regardless_of_partitioning(spark, partitions):
    df = spark.range(3000).repartition(partitions)
    result_df = with_sequential_ids(
        df, "new", ["id"], after=40, where=col("id") % 3 == 0
    )
    expected = {n: 41 + n // 3 if n % 3 == 0 else None for n in range(3000)}
    assert collect_as_map(result_df, "id", "new") == expected


@pytest.mark.parametrize("keys", KEY_DISTRIBUTIONS)
def test_exact_median(spark, keys):
    rows = [
        row | {"value": row["value"] and row["value"] * row["at"]}
        for row in numbers(keys)
    ]
    non_null_rows = [row for row in rows if row["value"] is not None]
    expected = {
        key: median(row["value"] for row in non_null_rows if row["key"] == key)
        for key in {row["key"] for row in non_null_rows}
    }
    df = spark.createDataFrame(rows, "key long, at long, value long")
    assert (
        collect_as_map(exact_median(df, ["key"], "value"), "key", "median") == expected
    )
