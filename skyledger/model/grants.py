"""Role-based table privileges. Access is denied unless explicitly granted."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, coalesce, lit

from skyledger.functions.text import ascii_lower
from skyledger.model.bookings import BOOKINGS


@dataclass(frozen=True)
class Grant:
    """Allows ``role`` to run ``verbs`` on ``tables`` (both lowercase). ``verbs=None`` allows all."""

    role: str
    tables: tuple[str, ...]
    verbs: tuple[str, ...] | None = None


READ_WRITE_PRIVILEGES = ("select", "insert", "update")

GRANTS = (
    Grant("administrator", tuple(table.name for table in BOOKINGS)),
    Grant(
        "operations",
        ("flight", "aircraft", "crew", "flight_crew"),
        READ_WRITE_PRIVILEGES,
    ),
    Grant(
        "agent",
        ("ticket", "reservation", "passenger", "baggage"),
        READ_WRITE_PRIVILEGES,
    ),
)


def is_permitted(grants: Iterable[Grant] = GRANTS) -> Column:
    """Return a non-null boolean column: whether any of a logged statement's roles permits it.

    Verbs and table names are matched case-insensitively (ASCII only), and roles must match exactly.
    The grants are compiled into a single expression, so the check needs no join or shuffle.
    """
    verb = ascii_lower("verb")
    table = ascii_lower("target_table")
    permitted = lit(False)
    for grant in grants:
        grant_applies = array_contains("role_names", grant.role) & table.isin(
            *grant.tables
        )
        permitted |= (
            grant_applies
            if grant.verbs is None
            else grant_applies & verb.isin(*grant.verbs)
        )
    return coalesce(permitted, lit(False))
