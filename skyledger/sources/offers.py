"""Parse insert requests from the statement log and the ticket request feed."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    when,
)

from skyledger.functions.conversions import try_cast_strict
from skyledger.functions.documents import with_json_string_map
from skyledger.model.table import Field, Table
from skyledger.operators.columns import default_value

INSERT_TARGET_TABLES = ("aircraft", "passenger", "flight", "reservation", "baggage")


def is_insert_into(tables: Iterable[str] = INSERT_TARGET_TABLES) -> Column:
    """Return whether a logged statement inserts a row into one of ``tables``."""
    return (col("verb") == "insert") & col("target_table").isin(*tables)


def read_inserts(
    log_df: DataFrame, tables: Iterable[str] = INSERT_TARGET_TABLES
) -> DataFrame:
    """Deduplicate inserts and parse each payload into the ``members`` map (null if malformed)."""
    inserts_df = log_df.filter(is_insert_into(tables)).select(
        "log_id", "logged_at", "target_table", "payload"
    )
    return with_json_string_map(inserts_df.distinct(), "payload", "members")


def get_insertable_fields(table: Table) -> list[Field]:
    """Return the fields an insert can set. The id is excluded because it is always generated."""
    return [field for field in table.fields if field.name != table.id]


def get_raw_value(field: Field) -> Column:
    return col("members")[field.name]


def is_omitted(field: Field) -> Column:
    return ~map_contains_key("members", field.name)


def parse_field_value(field: Field) -> Column:
    """Cast a field to its type. Omitted values get the default; null or invalid ones yield null."""
    default = default_value(field, now=col("logged_at"))
    return when(is_omitted(field), default).otherwise(
        try_cast_strict(get_raw_value(field), field.type)
    )


def parse_inserts(log_df: DataFrame, table: Table) -> DataFrame:
    """Parse the logged inserts for ``table`` into typed rows.

    ``verdict`` is ``malformed`` for an invalid payload, ``unreadable`` for a failed cast, and null
    otherwise.
    """
    fields = get_insertable_fields(table)
    parsed_df = read_inserts(log_df, [table.name]).withColumns(
        {f.name: parse_field_value(f) for f in fields}
    )
    cast_failed = reduce(
        or_, (get_raw_value(f).isNotNull() & isnull(f.name) for f in fields)
    )
    parse_error = when(isnull("members"), "malformed").when(cast_failed, "unreadable")
    return parsed_df.withColumn("verdict", parse_error).drop("members", "target_table")


def parse_ticket_requests(requests_df: DataFrame, ticket_table: Table) -> DataFrame:
    """Fill omitted ticket request columns with defaults and cast ``fare_text`` to ``fare``.

    ``verdict`` is ``unreadable`` if the fare cannot be cast, and null otherwise.
    """

    def apply_default(field: Field) -> Column:
        default = default_value(field, now=col("requested_at"))
        if field.name not in requests_df.columns:
            return default
        use_default = array_contains("omitted", field.name) & lit(
            field.default is not None
        )
        return when(use_default, default).otherwise(col(field.name))

    columns = {
        field.name: apply_default(field)
        for field in get_insertable_fields(ticket_table)
    }
    columns["fare"] = try_cast_strict(col("fare_text"), ticket_table.field("fare").type)
    cast_failed = isnotnull("fare_text") & isnull("fare")
    return requests_df.withColumns(columns).withColumn(
        "verdict", when(cast_failed, "unreadable")
    )
