"""Join flights to the airport table on both origin and destination."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.model.bookings import ROUTE_COLUMNS
from skyledger.operators.joins import lookup


def with_airport_column(
    flights: DataFrame,
    airports: DataFrame,
    column: str,
    aliases: tuple[str, str],
    how: str = "inner",
) -> DataFrame:
    """Add ``column`` from the origin and destination airports, named by the two ``aliases``."""
    for join_key, alias in zip(ROUTE_COLUMNS, aliases):
        flights = lookup(
            flights,
            airports.select("airport_id", column).toDF(join_key, alias),
            join_key,
            how,
        )
    return flights


def filter_known_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the flights whose origin and destination both exist in ``airports``."""
    for join_key in ROUTE_COLUMNS:
        flights = lookup(
            flights, airports.select("airport_id").toDF(join_key), join_key, "semi"
        )
    return flights
