"""Tests for WARC I/O and the replica fixity audit. All pages and corruption are synthetic."""

import gzip
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import fixity
from skyledger.llm.tables import stored
from skyledger.llm.warc import (
    read_warc,
    build_resource_record,
    iter_segments,
    write_warc,
)
from tests.llm import plain
from tests.support.compare import assert_same_rows, column, collect_rows

TIME = "2025-07-01T00:00:00Z"
PAGE_SCHEMA = "page_id long, url string, html string, file string"
RECORDS = [
    build_resource_record(
        n, f"http://example.org/{n}", plain.generate_text(Random(n), 800).encode(), TIME
    )
    for n in range(120)
]


def record_offset(index):
    return sum(map(len, RECORDS[:index]))


def replica(folder, **files):
    folder.mkdir()
    for name, records in files.items():
        (folder / f"{name}.warc.gz").write_bytes(b"".join(records))
    return str(folder)


def test_edge_case_pages_round_trip_through_warc(spark, tmp_path):
    pages = [
        *[(1, "http://example.org/é", "<p>字</p>\r\n\r\nWARC/1.1\r\n\r\n", "clash")]
        * 2,
        *[(None, None, None, None), (2, "http://example.org/", "", None)],
        (3, "http://example.org/long", plain.generate_text(Random(0), 300_000), None),
    ]
    folder = tmp_path / "an archive"
    pages_df = spark.createDataFrame(pages, PAGE_SCHEMA).coalesce(2)
    assert (
        sum(
            column(
                write_warc(pages_df, str(folder), TIME, max_file_bytes=400), "records"
            )
        )
        == 5
    )
    expected = [
        {"url": url or "about:blank", "block": (html or "").encode(), "intact": True}
        for _, url, html, _ in pages
    ]
    assert_same_rows(
        read_warc(spark, str(folder)), expected, ["url", "block", "intact"]
    )
    assert all(
        gzip.decompress(f.read_bytes()).startswith(b"WARC/1.1")
        for f in folder.iterdir()
    )


def test_empty_archives_report_no_faults(spark, tmp_path):
    folders = {name: str(tmp_path / name) for name in "ab"}
    assert write_warc(
        spark.createDataFrame([], PAGE_SCHEMA), folders["a"], TIME
    ).isEmpty()
    assert fixity.audit_replicas(spark, folders).isEmpty()


@settings(deadline=None)
@given(
    st.integers(0, record_offset(6)),
    st.integers(0, 3000),
    st.binary() | st.just(b"\x1f\x8b\x08"),
)
def test_reader_covers_every_byte_and_resumes_after_corruption(
    start, length, replacement
):
    data = bytearray(b"".join(RECORDS[:6]))
    data[start : start + length] = replacement
    segments = list(iter_segments(pa.BufferReader(data)))
    chunks = [
        bytes(data[segment.offset : segment.offset + segment.length])
        for segment in segments
    ]
    assert b"".join(chunks) == data
    uncorrupted = {
        RECORDS[n]
        for n in range(6)
        if not record_offset(n) - length < start < record_offset(n + 1)
    }
    assert uncorrupted <= {
        chunk for chunk, segment in zip(chunks, segments, strict=True) if segment.intact
    }


def test_audit_locates_faults_and_ignores_shifted_records(spark, tmp_path):
    flipped = RECORDS[50][:99] + bytes([RECORDS[50][99] ^ 255]) + RECORDS[50][100:]
    edited = gzip.compress(gzip.decompress(RECORDS[119]).replace(b" ka", b" ko"))
    forged = build_resource_record(0, "http://example.org/forged", b"forged", TIME)
    duplicates = [RECORDS[0]] * 2
    folders = {
        "a": replica(
            tmp_path / "a",
            big=[*RECORDS[:50], flipped, *RECORDS[51:]],
            small=duplicates,
        ),
        "b": replica(
            tmp_path / "b", big=RECORDS[:7] + RECORDS[8:], small=[*duplicates, forged]
        ),
        "c": replica(tmp_path / "c", big=[*RECORDS[:119], edited]),
    }
    faults = collect_rows(fixity.audit_replicas(spark, folders))
    assert sorted(
        (r["replica"], r["file"], r["fault"], r["offset"]) for r in faults
    ) == [
        ("a", "big.warc.gz", "damaged", record_offset(50)),
        ("a", "big.warc.gz", "lost", record_offset(50) - len(RECORDS[7])),
        ("b", "big.warc.gz", "lost", record_offset(7)),
        ("b", "small.warc.gz", "unexpected", 2 * record_offset(1)),
        ("c", "big.warc.gz", "damaged", record_offset(119)),
        ("c", "big.warc.gz", "lost", record_offset(119)),
        ("c", "small.warc.gz", "lost", 0),
        ("c", "small.warc.gz", "lost", record_offset(1)),
    ]
    repairs = {
        (row["replica"], row["repair_from"]) for row in faults if row["repair_from"]
    }
    assert repairs == {("a", "b"), ("b", "a"), ("c", "a")}


@pytest.mark.parametrize(("cut", "expected"), [(0, [0]), (1, [1] * 6)])
def test_audit_traverses_only_differing_branches(
    spark, tmp_path, monkeypatch, cut, expected
):
    def store_and_count_branches(df):
        df = stored(df)
        if df.columns == ["branch"]:
            branch_counts.append(df.count())
        return df

    branch_counts, archive = [], b"".join(RECORDS)
    monkeypatch.setattr(fixity, "stored", store_and_count_branches)
    folders = {
        "a": replica(tmp_path / "a", one=[archive], two=[archive]),
        "b": replica(
            tmp_path / "b", one=[archive], two=[archive[: len(archive) - cut]]
        ),
    }
    assert (
        fixity.audit_replicas(spark, folders).count() == 2 * cut
        and branch_counts == expected
    )
