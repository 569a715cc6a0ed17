"""Tests for the licence classifier on notices not seen during training."""

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    odd_documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows
from txnlens.llm import licenses, queries
from txnlens.llm.licenses import LicenseClassifier

# These notices and their copyright holders are fictional test data.
NOTICES = {
    "Copyright Jo Doe. All rights reserved. Gizmo is distributed under the MIT license.": "MIT",
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this "
    "software and associated\n# documentation files (the Software), to deal in it": "MIT",
    "/* SPDX-License-Identifier: Apache-2.0 */": "Apache",
    "THE CODE IS LICENSED UNDER THE APACHE LICENSE, VERSION 2.0": "Apache",
    "Frob is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public\nLicense as published by the Free Software Foundation, version 3.": "GPL",
    "This library is released under the GNU Lesser General Public License v2.1.": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "Our tools are available under the BSD 3-Clause License, see COPYING.": "BSD",
    "Name: frob\nLicense: BSD-2-Clause\nVersion: 3.0": "BSD",
    "Use of this code is governed by the Mozilla Public License.": "MPL",
    "Photo by A. N. Other, licensed under CC BY 4.0.": "CC-BY",
    "Text is available under CC BY-SA 3.0; additional terms may apply.": "CC-BY-SA",
    "These slides are published under CC BY-NC-ND 4.0.": "CC-BY-NC",
    "The data set is released under CC0 1.0 Universal.": "public-domain",
    "© 2031 Beispiel GmbH. Alle Rechte vorbehalten.": "all-rights-reserved",
    "The bar is licensed under the laws of the county.": "unknown",
    "MIT researchers say that the general public needs a license to fly an Apache.": "unknown",
    "Licensed under the Frobnitz Community License, Version 2.0.": "unknown",
    "All tickets are reserved.": "unknown",
}


@pytest.fixture(scope="module")
def classifier(spark, sample):
    return LicenseClassifier.train(queries.load_table(spark, sample, "documents"))


def test_classifies_unseen_standalone_and_embedded_notices(spark, classifier):
    assert classifier.held_out_accuracy > 0.98
    cases = {
        template.format(notice): family
        for notice, family in NOTICES.items()
        for template in (
            "{}",
            f"{generate_text(0, 300)}.\n{{}}\n\n{generate_text(1, 9)}",
            f"{generate_text(0, 300)} {{}}",
        )
    }
    scanned_df = classifier.scan(documents(spark, enumerate(cases)))
    assert dict(collect_rows(scanned_df, "text", "license")) == cases


def test_probabilities_are_calibrated():
    rng = np.random.default_rng(0)
    true_scores = rng.normal(0, 1.5, (20_000, 4))
    labels = (true_scores + rng.gumbel(size=true_scores.shape)).argmax(axis=1)
    miscalibrated_scores = 2 * (true_scores - [1, 0, 0, 0])
    scale, shift = licenses._calibrate(miscalibrated_scores, labels)
    assert (scale, *shift) == pytest.approx((0.5, 1, 0, 0, 0))


def test_findings_report_paragraph_index_and_template_confirmation(spark, classifier):
    text = "Hello.\nAll rights reserved.\n\nWe like the Apache License, Version 2.0.\n"
    text += "Under MPL 2.0? No.\nReleased under the MIT License"
    row = classifier.scan(documents(spark, [(1, text)])).first()
    actual = {(f.paragraph, f.family): f.confirmed for f in row.findings}
    assert actual.items() >= {((1, "all-rights-reserved"), True), ((4, "MIT"), True)}
    assert (row.license, row.licenses) == ("MIT", ["MIT", "all-rights-reserved"])
    assert all(0 < f.probability <= 1 for f in row.findings)


def test_handles_edge_case_rows_and_notice_at_end_of_long_document(spark):
    long_doc = (99, f"{generate_text(0, 900_000)}\nReleased under the MIT License.")
    docs_df = with_colliding_columns(documents(spark, [*odd_documents(), long_doc]))
    rows = LicenseClassifier.train(docs_df).scan(docs_df).drop("text").collect()
    assert_colliding_columns_preserved(rows)
    expected = [*((doc_id, "unknown") for doc_id, _ in odd_documents()), (99, "MIT")]
    assert_same_rows([(row.doc_id, row.license) for row in rows], expected)


def test_supports_custom_templates_and_empty_input(spark):
    empty_df = documents(spark, [])
    classifier = LicenseClassifier.train(empty_df, {"house": ["For internal use only"]})
    assert classifier.scan(empty_df).isEmpty()
    notice_df = documents(spark, [(1, "FOR INTERNAL USE ONLY")])
    assert classifier.scan(notice_df).first().license == "house"


def test_query_matches_known_license_phrases(spark, sample):
    phrases = {
        "Apache": "under the apache license",
        "CC-BY-NC": "under cc by-nc",
        "GPL": "under the gnu general public license",
        "MIT": "under the mit license",
        "all-rights-reserved": "all rights reserved",
    }
    expected = [
        (
            doc_id,
            [family for family, phrase in phrases.items() if phrase in text.lower()],
        )
        for doc_id, text in brute_force.table(sample, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        collect_rows(queries.license_scan(spark, sample), "doc_id", "licenses"),
        expected,
    )
