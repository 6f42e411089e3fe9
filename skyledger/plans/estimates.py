"""Approximate aggregations using mergeable sketches: a single scan and fixed memory per group."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    zeroifnull,
)

from skyledger.model.bookings import ACTIVE_TICKET, ROUTE_COLUMNS
from skyledger.operators.joins import lookup, union_all
from skyledger.sources.database import Source, connect

# A HyperLogLog sketch of 2^14 buckets has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

FARE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000

# Foreign key columns that jobs use as join and grouping keys.
JOIN_COLUMNS = {
    "ticket": ("passenger_id", "reservation_id", "flight_id"),
    "reservation": ("passenger_id",),
    "baggage": ("ticket_id",),
    "flight": ("aircraft_id", *ROUTE_COLUMNS),
}


def approx_route_passengers(spark: SparkSession, source: Source) -> DataFrame:
    """Count active tickets and approximate distinct passengers per route, per origin and overall.

    One sketch is built per route, and the higher aggregation levels merge those sketches.
    """
    db = connect(spark, source)
    tickets = db["ticket"].filter(ACTIVE_TICKET).filter(isnotnull("passenger_id"))
    routes = db["flight"].select("flight_id", *ROUTE_COLUMNS).dropna()
    route_sketches = (
        lookup(tickets, routes, "flight_id", "inner")
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            count("*").alias("tickets"),
            hll_sketch_agg("passenger_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    # The three levels share one shuffle. Unlike a rollup, this returns a grand total row even when
    # there are no tickets.
    return union_all(
        route_sketches.groupBy(*ROUTE_COLUMNS[:depth]).agg(
            zeroifnull(F.sum("tickets")).alias("tickets"),
            hll_sketch_estimate(hll_union_agg("sketch", True)).alias("passengers"),
        )
        for depth in (2, 1, 0)
    )


def approx_fare_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate fare quantiles per cabin. Values are actual fares, not interpolated."""
    db = connect(spark, source)
    quantiles = percentile_approx(
        "fare", list(FARE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        db["ticket"]
        .filter(isnotnull("fare"))
        .groupBy("cabin_class")
        .agg(
            count("*").alias("fares"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(FARE_QUANTILES)
            ),
        )
    )


def approx_frequent_keys(
    spark: SparkSession, source: Source, *, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters in the foreign key columns, such as placeholder ids and hub airports.

    Every value in at least ``share`` of the non-null rows is reported, and none in less than half
    that fraction. The count error is less than ``share / 10`` of the non-null rows.
    """
    db = connect(spark, source)
    # The sketch's error bound is 3.5 times the row count, divided by the number of items tracked.
    top_k = ceil(2 / share)
    max_items_tracked = ceil(40 / share)
    sketches = union_all(
        db[table]
        .filter(isnotnull(column))
        .agg(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            expr(f"approx_top_k({column}, {top_k}, {max_items_tracked})").alias(
                "items"
            ),
            count("*").alias("filled_rows"),
        )
        for table, columns in JOIN_COLUMNS.items()
        for column in columns
    )
    return sketches.selectExpr(
        "table_name",
        "column_name",
        "inline(items) AS (key_value, estimated_rows)",
        "filled_rows",
    ).filter(col("estimated_rows") >= 0.75 * share * col("filled_rows"))
