"""Tests for the query plan properties that jobs rely on to scale to large datasets."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, spark_partition_id

from skyledger.operators.joins import lookup
from skyledger.plans import intake, integrity, reports, ticket_changes, updates
from skyledger.sources.generator import Generator
from skyledger.sources.scratch import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("report", reports.STANDARD_REPORTS)
def test_reports_avoid_forced_broadcasts_and_python_udfs(
    spark, sample, settings, plan_of, report
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(report(spark, sample.folder))
    assert not [
        node
        for node in ("Broadcast", "Cartesian", "BatchEval", "Window")
        if node in plan
    ]
    # Python is only used as a fallback for JSON strings that Spark's parser can't handle reliably.
    assert ("Python" in plan) == (report is reports.crew_by_language)


def test_top_flights_prunes_columns_and_avoids_global_sort(spark, sample, plan_of):
    plan = plan_of(reports.top_flights_by_revenue(spark, sample.folder))
    assert "Not(EqualTo(ticket_status,Refunded))" in plan
    assert (
        "ReadSchema: struct<flight_id:bigint,fare:decimal(10,2),ticket_status:string>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_language_filter_is_pushed_down(spark, sample, plan_of):
    plan = plan_of(reports.crew_by_language(spark, sample.folder))
    assert "StringContains(crew_data,Armenian)" in plan


def test_range_checks_are_pushed_down_and_do_not_shuffle(spark, sample, plan_of):
    plan = plan_of(integrity.check_ranges(spark, sample.folder))
    assert "LessThan(fare,0.00)" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "job",
    [
        intake.upsert_aircraft,
        ticket_changes.check_in_baggage,
        updates.backfill_ticket_times,
        updates.redirect_flights,
        updates.roll_up_booking_totals,
    ],
)
def test_reading_update_result_does_not_recompute_joins(spark, awkward, plan_of, job):
    plan = plan_of(job(spark, awkward.folder))
    assert "Join" not in plan and "Exchange" not in plan


def test_table_generation_does_not_shuffle(spark, plan_of):
    for df in Generator(spark, 10**12).tables().values():
        assert "Exchange" not in plan_of(df)


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_lookup_against_aggregate_splits_skewed_key(spark, settings, how):
    def max_partition_fraction(df, join_fn):
        joined_df = join_fn(
            df, df.groupBy("key").agg(F.min("id").alias("first")), "key", how
        )
        partition_counts = (
            joined_df.groupBy(spark_partition_id())
            .agg(F.count(F.hash("*") / 2))
            .collect()
        )
        assert sum(count for _, count in partition_counts) == num_rows
        return max(count for _, count in partition_counts) / num_rows

    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    num_rows = 300_000
    narrow_df = spark.range(num_rows, numPartitions=16).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    wide_df = materialize(
        narrow_df.withColumn("text", sha2(col("id").cast("string"), 256))
    )
    assert max_partition_fraction(wide_df, lambda df, *args: df.join(*args)) > 1 / 2
    assert max_partition_fraction(wide_df, lookup) < 1 / 5
    # AQE splits by compressed size, so narrow rows dominated by the hot key get fewer tasks.
    assert max_partition_fraction(narrow_df, lookup) < 1 / 2
