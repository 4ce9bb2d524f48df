"""Tests for licence detection on notice wordings not seen in training. The texts are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from claimloom.llm import jobs
from claimloom.llm.licences import fit_licence_model, scan_licences
from tests.llm.support import collect_by_doc_id, documents, random_text
from tests.support import get_sample_data_dir, to_tuples

FILLER_TEXT = random_text(random.Random(1), 30_000)
CASES = {
    "This little tool is made available under the MIT licence, so do as you like.": "MIT",
    "# Licensed under the Apache\n# License, Version 2.0\nimport os": "Apache",
    "The plugin is distributed under the GNU General Public License, version 2.": "GPL",
    "Our library is released under the GNU Lesser General Public License v2.1.": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photo by the author, licensed under CC BY 4.0.": "CC-BY",
    "Text is available under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "Slides licensed under CC BY-NC-SA 4.0.": "CC-BY-NC",
    "Copyright 2020 Example Ltd. ALL RIGHTS RESERVED.": "all-rights-reserved",
    "All rights reserved.\nReleased under the Mozilla Public License.": "MPL",
    f"{FILLER_TEXT} released under the ISC License {FILLER_TEXT}": "ISC",
    "Licensed under the Frobnitz License, Version 2.0.": "unknown",
    "He left MIT without a license to drive.": "unknown",
    "The rights of all were reserved for the general public.": "unknown",
    "The prisoners were released under the terms of the treaty.": "unknown",
    "": "unknown",
    None: "unknown",
}

MULTI_LICENCE_CASES = {
    "Licensed under the MIT License or the Apache License, Version 2.0.": [
        "Apache",
        "MIT",
    ],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
    "Released under the GNU GPL or, at your option, the GNU LGPL.": ["GPL", "LGPL"],
    "Available under the MIT License, the ISC License or the BSD License.": [
        "BSD",
        "ISC",
        "MIT",
    ],
    "All rights reserved. Licensed under the MIT License.": [
        "MIT",
        "all-rights-reserved",
    ],
    "Released under the MIT License. Tested with the Apache server on BSD.": ["MIT"],
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(
        spark.read.parquet(f"{get_sample_data_dir('sf0.01')}/documents.parquet")
    )


def test_classifies_unseen_wordings_without_false_positives(spark, model):
    scanned_df = scan_licences(documents(spark, enumerate(CASES)), model)
    assert dict(to_tuples(scanned_df.select("text", "licence"))) == CASES


def test_detects_multiple_licences_in_one_paragraph(spark, model):
    scanned_df = scan_licences(documents(spark, enumerate(MULTI_LICENCE_CASES)), model)
    assert dict(to_tuples(scanned_df.select("text", "families"))) == MULTI_LICENCE_CASES


def test_does_not_report_related_licence_families(spark, model):
    expected = {
        text: [family]
        for text, family in CASES.items()
        if "GPL" in family or "CC" in family
    }
    scanned_df = scan_licences(documents(spark, enumerate(expected)), model)
    assert dict(to_tuples(scanned_df.select("text", "families"))) == expected


def test_reports_notices_per_paragraph_and_confirms_only_template_matches(spark, model):
    text = "Hello.\nReleased under the MIT License.\n\nParts use the Apache License, Version 2."
    row = scan_licences(
        documents(spark, [(1, text)]), model, min_similarity=0.99
    ).first()
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("MIT", True),
        ("Apache", False),
    ]
    assert row.notices[0].paragraph == 1 and row.families == ["MIT"]


def test_classifies_plain_prose_as_unknown_with_high_confidence(model):
    features = model.templates.features(
        ["This is the end of the work, and all is well.", ""]
    )
    probabilities = model.probabilities(features)
    assert (probabilities[:, 0] > 0.98).all() and probabilities.sum() == pytest.approx(
        2
    )


def test_licence_report_matches_sample_notices(spark):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "the MIT License",
        "all-rights-reserved": "All rights reserved",
    }
    data_dir = get_sample_data_dir("sf0.01")
    expected = {
        row["doc_id"]: ",".join(
            family for family, marker in markers.items() if marker in row["text"]
        )
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    assert collect_by_doc_id(jobs.licences(spark, data_dir), "families") == expected
