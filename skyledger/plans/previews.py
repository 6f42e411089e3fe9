"""Dry runs that preview how offers (logged inserts) parse, without validating or storing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
)

from skyledger.functions.choices import first_match
from skyledger.functions.conversions import try_cast_strict
from skyledger.model.table import NOW, Table
from skyledger.sources.database import Source, connect
from skyledger.sources.offers import (
    INSERT_TARGET_TABLES,
    is_omitted,
    get_insertable_fields,
    parse_field_value,
    read_inserts,
)

# Maps each output column for parsed values to its type and the declared type prefixes it covers.
_VALUE_COLUMNS = {
    "number_value": ("decimal(21,2)", ("int", "bigint", "decimal")),
    "flag_value": ("boolean", ("boolean",)),
    "date_value": ("date", ("date",)),
    "time_value": ("timestamp", ("timestamp",)),
}


def conform_offered_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw text, cast value and parse status of each non-string field in the offers."""
    db = connect(spark, source)
    declared_types = {
        f"{name}.{field.name}": field.type
        for name in INSERT_TARGET_TABLES
        for field in get_insertable_fields(db.model[name])
        if field.type != "string"
    }
    type_map = map_from_arrays(
        lit(list(declared_types)), lit(list(declared_types.values()))
    )
    raw_fields = (
        read_inserts(db["statement_log"])
        .select(
            "log_id",
            "target_table",
            explode("members").alias("column_name", "raw_text"),
        )
        .withColumn("type", type_map[concat_ws(".", "target_table", "column_name")])
        .dropna(subset=["raw_text", "type"])
    )
    parsed_columns = {
        name: first_match(
            (
                col("type") == sql_type,
                try_cast_strict(col("raw_text"), sql_type).cast(output_type),
            )
            for sql_type in sorted(set(declared_types.values()))
            if sql_type.startswith(type_prefixes)
        )
        for name, (output_type, type_prefixes) in _VALUE_COLUMNS.items()
    }
    is_parsable = greatest(*map(isnotnull, parsed_columns)).alias("readable")
    return raw_fields.withColumns(parsed_columns).select(
        "log_id",
        "target_table",
        "column_name",
        "raw_text",
        is_parsable,
        *parsed_columns,
    )


def apply_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Return the status and timestamp each offer would be stored with, flagging defaulted values.

    Defaults apply only to omitted fields. An explicit null stays null.
    """
    db = connect(spark, source)
    table_names = [
        name
        for name in INSERT_TARGET_TABLES
        if f"{name}_status" in db.model[name].columns
    ]
    defaults = first_match(
        (col("target_table") == name, _build_defaults_struct(db.model[name]))
        for name in table_names
    )
    offers = read_inserts(db["statement_log"], table_names).filter(isnotnull("members"))
    return offers.withColumn("filled", defaults).select(
        "log_id", "target_table", "filled.*"
    )


def _build_defaults_struct(table: Table) -> Column:
    status_field = table.field(f"{table.name}_status")
    timestamp_field = next(
        (field for field in table.fields if field.default is NOW), None
    )
    return struct(
        parse_field_value(status_field).alias("status"),
        is_omitted(status_field).alias("status_defaulted"),
        (
            parse_field_value(timestamp_field)
            if timestamp_field
            else lit(None).cast("timestamp")
        ).alias("stamped_at"),
        (is_omitted(timestamp_field) if timestamp_field else lit(False)).alias(
            "time_defaulted"
        ),
    )
