"""Assign crew from the roster to unfilled roles on flights."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    unix_micros,
    when,
)

from skyledger.model.bookings import SCHEDULE_COLUMNS
from skyledger.operators.joins import lookup, union_all
from skyledger.operators.ordered import with_window_scans, sum_before
from skyledger.operators.periods import (
    INTERVAL_COLUMNS,
    ids_overlapping,
    find_min_overlapping_id,
)
from skyledger.operators.settling import iterate_to_fixed_point
from skyledger.plans import statements
from skyledger.plans.crew import (
    REQUIRED_ROLES,
    get_duty_intervals,
    flights_missing_crew,
)
from skyledger.sources.database import Database, Source, connect
from skyledger.sources.scratch import discarding_intermediates, materialize

# Initial candidate limit per vacancy, and the factor it grows by whenever none is available.
CANDIDATES = 8

_VACANCY_KEY = ("flight_id", "crew_role")


def assign_missing_crew(spark: SparkSession, source: Source) -> DataFrame:
    """Assign the first available crew member to each unfilled role on an operating flight.

    Vacancies are filled as if sequentially, in flight order. Each role's roster is sorted by id and
    searched once with wraparound, starting at position ``(flight_id + 1) % roster_size``. A member
    is available if they have no overlapping duty, whether existing or newly assigned.

    Returns each vacancy with its ``crew_id`` (null if nobody is available) and the number of
    candidates skipped (``passed_over``).
    """
    db = connect(spark, source)
    with discarding_intermediates(spark), db.commit():
        members = db["crew"].select("crew_id", "crew_role")
        members = members.filter(col("crew_role").isin(*REQUIRED_ROLES.values()))
        members = with_window_scans(
            members, ["crew_role"], ["crew_id"], place=sum_before(lit(1))
        )
        roster = materialize(members)
        assign_step = partial(_assign_candidates, roster, get_duty_intervals(db))
        assignments = iterate_to_fixed_point(
            _find_vacancies(db, roster), assign_step, "(crew_id, reach)"
        )
        statements.insert(
            db, "flight_crew", assignments.select("flight_id", "crew_id").dropna()
        )
        return db.replace(
            "crew_vacancies",
            assignments.select(*_VACANCY_KEY, "crew_id", "passed_over"),
        )


def _find_vacancies(db: Database, roster: DataFrame) -> DataFrame:
    missing_roles = array(
        *(when(col(count) == 0, role) for count, role in REQUIRED_ROLES.items())
    )
    flights = flights_missing_crew(db.spark, db).join(db["flight"], "flight_id")
    vacancies = flights.select(
        "flight_id",
        explode(array_compact(missing_roles)),
        *map(unix_micros, SCHEDULE_COLUMNS),
    ).toDF(*_VACANCY_KEY, "opens", "closes")
    return lookup(
        vacancies, roster.groupBy("crew_role").count(), "crew_role"
    ).selectExpr(
        *vacancies.columns,
        "zeroifnull(count) AS roster_size",
        f"least({CANDIDATES}L, zeroifnull(count)) AS reach",
        "bigint(NULL) AS crew_id",
        "0L AS passed_over",
    )


def _assign_candidates(
    roster: DataFrame, duties: DataFrame, vacancies: DataFrame
) -> DataFrame:
    """Pick each vacancy's first available candidate within ``reach``, given earlier assignments."""
    candidates = vacancies.filter("reach > 0").selectExpr(
        *_VACANCY_KEY,
        "opens",
        "closes",
        "roster_size",
        "explode(sequence(0L, reach - 1)) AS before",
    )
    roster_index = expr("(pmod(flight_id, roster_size) + before + 1) % roster_size")
    candidates = candidates.withColumn("place", roster_index)
    candidates = lookup(candidates, roster, ["crew_role", "place"], "inner")
    id_columns = {"owner": col("crew_id"), "id": struct(*_VACANCY_KEY, "before")}
    candidates = materialize(candidates.withColumns(id_columns))

    proposed = candidates.filter("opens < closes")
    assigned = vacancies.filter("opens < closes AND crew_id IS NOT NULL")
    assigned = assigned.select("crew_id", "opens", "closes", "flight_id").toDF(
        *INTERVAL_COLUMNS, "id"
    )
    min_overlap_ids = find_min_overlapping_id(
        union_all([assigned, proposed.select(*INTERVAL_COLUMNS)])
    )
    available = lookup(
        candidates.join(ids_overlapping(proposed, duties), "id", "anti"),
        min_overlap_ids,
        INTERVAL_COLUMNS,
    )
    available = available.filter("(lowest < flight_id) IS NOT TRUE")
    first_available = available.groupBy(*_VACANCY_KEY).agg(
        F.min(struct("before", "crew_id")).alias("first")
    )
    updates = {
        "crew_id": col("first.crew_id"),
        "passed_over": coalesce("first.before", "roster_size"),
        "reach": expr(
            f"if(first IS NULL, least(reach * {CANDIDATES}, roster_size), reach)"
        ),
    }
    return (
        vacancies.join(first_available, list(_VACANCY_KEY), "left")
        .withColumns(updates)
        .drop("first")
    )
