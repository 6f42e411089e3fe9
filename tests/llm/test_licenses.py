"""Tests for the licence classifier on notice wordings and documents not seen in training."""

from random import Random

import pytest

from skyledger.llm import queries
from skyledger.llm.corpus import read_table
from skyledger.llm.licenses import scan_licenses, train_license_model
from tests.llm import plain
from tests.support.compare import assert_same_rows, collect_as_map, collect_rows

SAMPLE_NOTICES = {
    "Apache": "Apache License",
    "CC-BY-NC": "CC BY-NC",
    "GPL": "GNU General Public",
    "MIT": "the MIT License",
    "proprietary": "All rights reserved",
}

NOTICE_VARIANTS = {
    "This package is licensed under the MIT licence; see the file COPYING.": ["MIT"],
    '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not': [
        "Apache"
    ],
    " * Redistribution and use in source and binary forms, with or without\n * modification,"
    " are permitted provided that the following conditions\n * are met:": ["BSD"],
    "Foo is free software; you can redistribute it and/or modify it\nunder the terms of the GNU"
    " General Public License as published by\nthe Free Software Foundation; version 2.": [
        "GPL"
    ],
    "The tool is licensed under the GNU Lesser General Public License v2.1.": ["LGPL"],
    "Our server is licensed under the GNU Affero General Public License.": ["AGPL"],
    "Photos are licensed under CC BY-SA 4.0 unless noted.": ["CC-BY-SA"],
    "Text is licensed under a Creative Commons Attribution 4.0 International Licence.": [
        "CC-BY"
    ],
    "Copyright 2020 Example Ltd. ALL RIGHTS RESERVED.\nLicensed under the ISC License.": [
        "ISC",
        "proprietary",
    ],
    "Die Katze spielt mit dem Ball, and the public library is free.": [],
    "You need a fishing license, and all boats are reserved.": [],
    "Licensed under the Boost Software License.": [],
}


@pytest.fixture(scope="module")
def model(spark, sample):
    return train_license_model(read_table(spark, sample.folder))


def test_detects_notices_without_false_positives(spark, corpus):
    def build_expected_row(row):
        text = " ".join((row["text"] or "").lower().split())
        return row | {
            "families": [
                f for f, phrase in SAMPLE_NOTICES.items() if phrase.lower() in text
            ]
        }

    actual = collect_rows(queries.license_scan(spark, corpus.folder))
    assert_same_rows(
        actual, map(build_expected_row, corpus.rows), ["doc_id", "families"]
    )
    assert all(row["license"] in (row["families"] or ["unknown"]) for row in actual)


def test_distinguishes_reworded_notices_from_similar_text(model, documents):
    actual = collect_as_map(
        scan_licenses(documents(list(NOTICE_VARIANTS)), model), "doc_id", "families"
    )
    assert actual == dict(enumerate(NOTICE_VARIANTS.values()))


def test_detects_notice_at_end_of_long_paragraph(model, documents):
    text = f"First.\nSecond.\n{plain.generate_text(Random(0), 100_000)} released under the BSD license"
    (row,) = collect_rows(scan_licenses(documents([text]), model))
    (notice,) = row["notices"]
    assert (row["license"], notice["paragraph"], notice["similarity"]) == ("BSD", 2, 1)


def test_prediction_without_matching_template_is_unconfirmed(model, documents):
    (row,) = collect_rows(
        scan_licenses(documents(["mozilla public mpl the mozilla"]), model)
    )
    (notice,) = row["notices"]
    assert notice["family"] == "MPL" and not notice["confirmed"]
    assert row["license"] == "unknown"
