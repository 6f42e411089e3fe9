"""Reachability and earliest-arrival queries over the route network.

Both jobs first aggregate the unbounded flight table by route. They then run a breadth-first search
from all airports at once, adding one leg per iteration until convergence. The state carried
between iterations is at most one row per airport pair.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    get,
    least,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from skyledger.functions.instants import MICROS_PER_MINUTE
from skyledger.model.bookings import (
    ARRIVAL_AFTER_DEPARTURE,
    AS_OF,
    OPERATING_FLIGHT,
    ROUTE_COLUMNS,
)
from skyledger.operators.joins import lookup, union_all
from skyledger.operators.ordered import min_after, with_window_scans, sum_after
from skyledger.plans.airports import filter_known_airports
from skyledger.sources.database import Database, Source, connect
from skyledger.sources.scratch import materialize

FLIGHTS_PER_PAGE = 128

_LEG_COLUMNS = ("stop", "next_stop")
_AIRPORT_PAIR_COLUMNS = ("origin_airport_id", "destination_airport_id")


def fewest_legs_between_airports(spark: SparkSession, source: Source) -> DataFrame:
    """Return the minimum number of legs between each pair of connected airports."""
    db = connect(spark, source)
    routes = filter_known_airports(
        _get_usable_flights(db).select(*ROUTE_COLUMNS).distinct(), db["airport"]
    )
    routes = materialize(routes.toDF("stop", "next_stop"))
    visited = frontier = routes.toDF("origin", "stop").withColumn("legs", lit(1))
    while not frontier.isEmpty():
        next_hops = lookup(frontier, routes, "stop", "inner").filter(
            "origin <> next_stop"
        )
        next_hops = next_hops.selectExpr(
            "origin", "next_stop AS stop", "legs + 1 AS legs"
        ).distinct()
        frontier = materialize(next_hops.join(visited, ["origin", "stop"], "anti"))
        visited = visited.unionByName(frontier)
    return visited.toDF(*_AIRPORT_PAIR_COLUMNS, "legs")


def earliest_arrivals(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    connection_minutes: int = 45,
) -> DataFrame:
    """Return the earliest arrival per airport pair over all itineraries starting from ``as_of``.

    The timetable is sorted once and split into pages. Each connection looks up a single page in its
    route's index, so an iteration only processes the pages it needs.
    """
    db = connect(spark, source)
    pages = _paginate_timetable(_build_timetable(db, as_of))
    last_departures = sort_array(collect_list("last_departure")).alias("index")
    route_index = materialize(pages.groupBy(*_LEG_COLUMNS).agg(last_departures))
    ready_time = col("arrives") + connection_minutes * MICROS_PER_MINUTE
    page_key = get(F.filter("index", lambda departure: departure >= col("ready")), 0)
    next_arrival = F.filter(
        "flights", lambda flight: flight["departs"] >= col("ready")
    )[0]["arrives"]

    direct_arrivals = pages.groupBy(*_LEG_COLUMNS).agg(
        F.min(col("flights")[0]["arrives"]), lit(True)
    )
    best_arrivals = materialize(
        direct_arrivals.toDF("origin", "stop", "arrives", "improved")
    )
    while not (improved := best_arrivals.filter("improved")).isEmpty():
        frontier = improved.select("origin", "stop", ready_time.alias("ready"))
        connections = frontier.join(route_index, "stop").filter("origin <> next_stop")
        connections = connections.select(
            "origin", *_LEG_COLUMNS, "ready", page_key.alias("last_departure")
        )
        matched_pages = connections.join(pages, [*_LEG_COLUMNS, "last_departure"])
        new_arrivals = matched_pages.select(
            "origin", col("next_stop").alias("stop"), next_arrival.alias("lands")
        )
        best_arrivals = materialize(
            _merge_earliest_arrivals(best_arrivals, new_arrivals)
        )
    arrival_time = timestamp_micros("arrives")
    return best_arrivals.select("origin", "stop", arrival_time).toDF(
        *_AIRPORT_PAIR_COLUMNS, "earliest_arrival"
    )


def _get_usable_flights(db: Database) -> DataFrame:
    return (
        db["flight"]
        .filter(OPERATING_FLIGHT)
        .filter("departure_airport_id <> arrival_airport_id")
    )


def _build_timetable(db: Database, as_of: datetime) -> DataFrame:
    """Return the earliest arrival per route and departure time, both in epoch microseconds."""
    upcoming_flights = _get_usable_flights(db).filter(col("departure_time") >= as_of)
    fastest_flights = (
        upcoming_flights.filter(ARRIVAL_AFTER_DEPARTURE)
        .groupBy(*ROUTE_COLUMNS, unix_micros("departure_time").alias("departs"))
        .agg(F.min(unix_micros("arrival_time")).alias("arrives"))
    )
    timetable = filter_known_airports(fastest_flights, db["airport"])
    return materialize(timetable.toDF("stop", "next_stop", "departs", "arrives"))


def _paginate_timetable(timetable: DataFrame) -> DataFrame:
    """Group each route's non-dominated flights into pages, stored as sorted ``flights`` arrays.

    A flight is dominated if a later departure arrives no later. With those removed, the next
    departure always gives the earliest arrival.
    """
    windowed = with_window_scans(
        timetable,
        _LEG_COLUMNS,
        ["departs"],
        later=sum_after(lit(1)),
        rival=min_after(col("arrives")),
    )
    non_dominated = windowed.filter("rival IS NULL OR arrives < rival")
    pages = non_dominated.groupBy(
        *_LEG_COLUMNS, expr(f"later div {FLIGHTS_PER_PAGE} AS page")
    ).agg(
        F.max("departs").alias("last_departure"),
        sort_array(collect_list(struct("departs", "arrives"))).alias("flights"),
    )
    return materialize(pages)


def _merge_earliest_arrivals(
    best_arrivals: DataFrame, new_arrivals: DataFrame
) -> DataFrame:
    current_min = F.min("arrives")
    new_min = F.min("lands")
    earliest = least(current_min, new_min)
    return (
        union_all([best_arrivals, new_arrivals])
        .groupBy("origin", "stop")
        .agg(
            earliest.alias("arrives"),
            (~earliest.eqNullSafe(current_min)).alias("improved"),
        )
    )
