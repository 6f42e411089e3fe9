"""Audit the statement log against role grants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.model.grants import GRANTS, Grant, is_permitted
from skyledger.sources.database import Source, connect


def audit_access(
    spark: SparkSession, source: Source, *, grants: Sequence[Grant] = GRANTS
) -> DataFrame:
    """Write logged statements that none of the user's roles permits to ``denied_statements``."""
    db = connect(spark, source)
    denied = db["statement_log"].filter(~is_permitted(grants))
    details = denied.select("log_id", "logged_at", "login_name", "verb", "target_table")
    return db.replace("denied_statements", details.distinct())
