"""Tests that the sweep-line interval operators match a brute-force pairwise comparison."""

import time
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from skyledger.operators import periods
from skyledger.operators.admission import admit_in_order
from skyledger.operators.periods import UNBOUNDED_MICROS, INTERVAL_COLUMNS
from skyledger.sources.scratch import materialize
from tests.support.compare import assert_same_rows, collect_rows


def random_intervals(seed, owners, count=400):
    """Generate intervals around time 0, one microsecond to unbounded, with many tied endpoints."""
    rng, rows = Random(seed), []
    for row_id in rng.sample(range(-50, count), count):
        start = rng.randint(-300, 300)
        end = start + rng.choice([1, 1, 2, 3, 5, 8, 30])
        start = -UNBOUNDED_MICROS if rng.random() < 0.005 else start
        end = UNBOUNDED_MICROS if rng.random() < 0.005 else end
        rows.append(dict(owner=rng.choice(owners), opens=start, closes=end, id=row_id))
    return rows


def make_intervals_df(spark, rows):
    return materialize(
        spark.createDataFrame(rows, "owner long, opens long, closes long, id long")
    )


def intervals_overlap(a, b):
    return (
        a["owner"] == b["owner"]
        and a["opens"] < b["closes"]
        and b["opens"] < a["closes"]
    )


def span(row):
    return tuple(row[name] for name in INTERVAL_COLUMNS)


def index_by_interval(df, value_column):
    return {span(row): row[value_column] for row in collect_rows(df)}


@pytest.fixture(params=[[1, 1, 1, 2, 3], range(120)], ids=["hot owner", "no hot owner"])
def rows(request):
    return random_intervals(3, request.param)


def test_overlapping(spark, rows):
    expected = [
        a for a in rows if any(a is not b and intervals_overlap(a, b) for b in rows)
    ]
    assert_same_rows(periods.overlapping(make_intervals_df(spark, rows)), expected)


def test_ids_overlapping(spark, rows):
    probes, existing = rows[100:], rows[:120]
    result_df = periods.ids_overlapping(
        make_intervals_df(spark, probes), make_intervals_df(spark, existing)
    )
    assert_same_rows(
        result_df, [a for a in probes if any(intervals_overlap(a, b) for b in existing)]
    )


def test_ids_overlapping_at(spark, rows):
    rng = Random(0)
    probes = [row | {"at": rng.randrange(100)} for row in rows]
    versions = [row | {"since": rng.randrange(-9, 99)} for row in rows]
    for version in versions:
        version["until"] = version["since"] + rng.choice([0, 1, 9, 50, 200])
    result_df = periods.ids_overlapping_at(
        *map(spark.createDataFrame, (probes, versions + versions))
    )
    expected = [
        a
        for a in probes
        if any(
            b["since"] <= a["at"] < b["until"] and intervals_overlap(a, b)
            for b in versions
        )
    ]
    assert 0 < len(expected) < len(probes)
    assert_same_rows(result_df, expected)


def test_overlap_pairs_and_counts(spark, rows, monkeypatch):
    monkeypatch.setattr(periods, "PARTNERS_PER_BLOCK", 3)
    pairs = [(a, b) for a, b in combinations(rows, 2) if intervals_overlap(a, b)]
    expected_pairs = [
        {
            "owner": a["owner"],
            "low_id": min(a["id"], b["id"]),
            "high_id": max(a["id"], b["id"]),
            "opens": max(a["opens"], b["opens"]),
            "closes": min(a["closes"], b["closes"]),
        }
        for a, b in pairs
    ]
    assert_same_rows(
        periods.find_overlapping_pairs(make_intervals_df(spark, rows)), expected_pairs
    )

    overlapping_per_owner = Counter(
        {row["id"]: row["owner"] for pair in pairs for row in pair}.values()
    )
    expected_counts = [
        {"owner": owner, "pairs": count, "involved": overlapping_per_owner[owner]}
        for owner, count in Counter(a["owner"] for a, _ in pairs).items()
    ]
    assert_same_rows(
        periods.count_overlaps(make_intervals_df(spark, rows)), expected_counts
    )


def test_count_overlaps_does_not_materialize_pairs(spark):
    nested_df = spark.range(1, 300_001).selectExpr(
        "1L AS owner", "-id AS opens", "id AS closes", "id"
    )
    assert tuple(periods.count_overlaps(nested_df).first()) == (
        1,
        44_999_850_000,
        300_000,
    )


def test_find_min_overlapping_id(spark, rows):
    rows = [row | {"id": None} if row["id"] % 2 else row for row in rows]
    candidates = [row for row in rows if row["id"] is not None]
    expected = {
        span(a): min(
            (b["id"] for b in candidates if intervals_overlap(a, b)), default=None
        )
        for a in rows
    }
    assert (
        index_by_interval(
            periods.find_min_overlapping_id(make_intervals_df(spark, rows)), "lowest"
        )
        == expected
    )


def reference_min_overlapping_ids(rows):
    admitted = []
    for row in sorted(
        (row for row in rows if row["id"] is not None), key=lambda row: row["id"]
    ):
        if not any(intervals_overlap(row, other) for other in admitted):
            admitted.append(row)
    overlapping_ids = {
        span(row): [other["id"] for other in admitted if intervals_overlap(row, other)]
        for row in rows
    }
    return {key: min(ids) for key, ids in overlapping_ids.items() if ids}


@pytest.mark.parametrize("queue_limit", [1000, 12])
def test_admission_matches_reference_implementation(spark, queue_limit):
    rows = random_intervals(5, [1, 1, 1, 2, 3])
    rows = [row | {"id": None} if row["id"] % 5 == 0 else row for row in rows]
    result_df = admit_in_order(make_intervals_df(spark, rows), queue_limit)
    assert index_by_interval(result_df, "holder") == reference_min_overlapping_ids(rows)


def test_admission_resolves_overlap_chain_longer_than_queue_limit(spark):
    chain = [
        {"owner": 1, "opens": 2 * n, "closes": 2 * n + 3, "id": n} for n in range(21)
    ]
    probes = [{"owner": 2, "opens": n, "closes": 99, "id": None} for n in range(90)]
    actual = index_by_interval(
        admit_in_order(make_intervals_df(spark, chain + probes), queue_limit=9),
        "holder",
    )
    assert actual == {span(row): row["id"] - row["id"] % 2 for row in chain}


def test_admission_scales_to_many_short_and_long_intervals(spark):
    rows_per_df = 100_000
    short_df = spark.range(rows_per_df).selectExpr(
        "1L owner", "-2 * id opens", "-2 * id + 1 closes", "id"
    )
    long_df = spark.range(rows_per_df).selectExpr(
        "1L", f"{-3 * rows_per_df} - id", "-2 * id + 1", f"id + {rows_per_df}"
    )
    start_time = time.monotonic()
    result_df = admit_in_order(short_df.union(long_df))
    assert result_df.filter("holder = (1 - closes) div 2").count() == 2 * rows_per_df
    assert time.monotonic() - start_time < 40
