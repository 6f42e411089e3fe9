"""Fixtures for the sample, edge-case and empty corpora that every operator is tested on."""

from pathlib import Path
from random import Random
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import tables
from tests.llm.plain import generate_text

# Input column names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    *(
        "row",
        "row_key",
        "kept",
        "words",
        "blob",
        "spans",
        "fingerprint",
        "rank",
        "start",
        "length",
    ),
    *(
        "ids",
        "score",
        "toxic",
        "group_size",
        "n_words",
        "clean",
        "one_stays",
        "family",
        "a.b",
    ),
)
_COLUMNS = [("doc_id", pa.int64()), ("text", pa.string()), ("n_chars", pa.int64())]
_LABEL_SCHEMA = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32())])


class Corpus(NamedTuple):
    folder: str
    rows: list[dict]

    @classmethod
    def read(cls, folder: Path):
        return cls(str(folder), pq.read_table(folder / "documents.parquet").to_pylist())

    @classmethod
    def write(cls, folder: Path, docs, labels=()):
        schema = pa.schema(
            _COLUMNS + [(name, pa.string()) for name in ("lang", *COLLIDING_COLUMNS)]
        )
        extra_columns = dict.fromkeys(COLLIDING_COLUMNS, "extra")
        rows = [
            {"doc_id": i, "text": t, "n_chars": t and len(t) or None} | extra_columns
            for i, t in docs
        ]
        (folder / "documents.parquet").mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3], schema)
            pq.write_table(table, folder / "documents.parquet" / f"{part}.parquet")
        labels = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels]
        pq.write_table(
            pa.Table.from_pylist(labels, _LABEL_SCHEMA), folder / "labels.parquet"
        )
        return cls.read(folder)


def edge_case_documents():
    rng = Random(7)
    long_text = generate_text(rng, 400)
    short_text = generate_text(rng, 90)
    passage = generate_text(rng, 70)
    # These credentials are fake test data.
    text_with_secrets = f'😀 é {short_text} Password: "hunter22" AKIA{"X7" * 8} token={"ab12" * 8}\nsecret=abc'
    return [
        *[
            (1, None),
            (2, ""),
            (3, " \t\r\n"),
            (4, "one"),
            (5, "Two WORDS"),
            (6, "two words"),
        ],
        *[
            (10, long_text),
            (11, long_text),
            (11, long_text),
            (12, long_text.upper()),
            (13, long_text + " more"),
        ],
        *[
            (None, long_text),
            (None, short_text),
            (None, short_text),
            (None, None),
            (-5, short_text + " " + passage),
        ],
        *[
            (20, passage + "\n" + passage),
            (20, generate_text(rng, 60)),
            (21, text_with_secrets),
            (22, text_with_secrets),
        ],
        (30, "ha " * 300),
        (31, "ha " * 120),
        (
            32,
            "a\u00a0b\x1cc\x00d\u2003e İ ß 字字 it's we'll ' s <|endoftext|>\x0b\x0c"
            * 30,
        ),
        (33, "x" * 5_000),
        (2**62, generate_text(rng, 30_000) + "\n" + passage + " " + text_with_secrets),
    ]


@pytest.fixture(scope="session")
def sample_corpus(sample):
    return Corpus.read(sample.folder)


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    labels = [
        (1, 0),
        (4, 1),
        (4, 0),
        (10, 0),
        (11, 0),
        (None, 1),
        (20, None),
        (30, 1),
        (99, 1),
    ]
    return Corpus.write(
        tmp_path_factory.mktemp("corpus"), edge_case_documents(), labels
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return Corpus.write(tmp_path_factory.mktemp("corpus"), [])


@pytest.fixture(params=["sample", "awkward", "empty"])
def corpus(request):
    return request.getfixturevalue(f"{request.param}_corpus")


@pytest.fixture
def too_large_to_broadcast(settings, monkeypatch):
    """Lower the broadcast thresholds to force the join strategy used on a large corpus."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tables, "MAX_BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(tables, "MAX_HOT_GROUPS", 400)


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from texts, using each text's index as its id."""

    def create_documents_df(texts):
        ids = pa.array(range(len(texts)), pa.int64())
        table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
        return spark.createDataFrame(table)

    return create_documents_df
