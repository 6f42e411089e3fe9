"""Directories of Parquet extracts that can be read as Python rows or queried with DuckDB."""

import re
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from skyledger.model.bookings import BOOKINGS
from skyledger.model.feeds import FEEDS

SCHEMAS = {source.name: source.schema for source in (*BOOKINGS, *FEEDS.values())}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(9,6)": pa.decimal128(9, 6),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def write_rows(path: Path, name: str, rows) -> None:
    """Write rows to a single Parquet file using the schema of the table or feed ``name``."""
    fields = (field.split() for field in re.split(r",\s+", SCHEMAS[name]))
    schema = pa.schema((column, _ARROW_TYPES[sql_type]) for column, sql_type in fields)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


class Extracts:
    def __init__(self, folder: Path):
        self.folder = folder

    @classmethod
    def write(cls, folder: Path, **tables):
        """Write the rows as extracts. Omitted tables are empty; tables set to None get no file."""
        for name in SCHEMAS:
            if (rows := tables.get(name, [])) is not None:
                write_rows(folder / f"{name}.parquet", name, rows)
        return cls(folder)

    def __getitem__(self, name: str) -> list[dict]:
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()

    def load(self) -> dict[str, list[dict]]:
        return {name: self[name] for name in SCHEMAS}

    def query(self, sql: str) -> pa.Table:
        return pa.table(self._duckdb.sql(sql))

    @cached_property
    def _duckdb(self):
        connection = duckdb.connect()
        connection.execute("SET TimeZone = 'UTC'")
        for file in self.folder.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection
