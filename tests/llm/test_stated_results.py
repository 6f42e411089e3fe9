"""Tests that queries with a reference SQL statement match its result in DuckDB exactly."""

import duckdb
import pyarrow as pa
import pytest

from skyledger.llm import queries
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_dedup, "exact_duplicates"),
        (queries.substring_dedup, "repeated_passages"),
    ],
)
def test_query_matches_reference_sql(spark, sample_corpus, query, statement):
    connection = duckdb.connect().register(
        "documents", pa.Table.from_pylist(sample_corpus.rows)
    )
    expected = pa.table(connection.sql(queries.load_reference_query(statement)))
    assert_same_rows(query(spark, sample_corpus.folder), expected)
