"""Tests that license detection handles unseen wordings and positions without flagging unrelated text."""

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import Corpus
from tallyhouse.llm.license_notices import TEMPLATES
from tallyhouse.llm.licenses import UNKNOWN, fit_license_model, scan_licenses
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_IDS,
    documents,
    generate_text,
    collect_tuples,
)


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_license_model(Corpus(spark, small_dir).table("documents"))


def detect_licenses(spark, model, *texts):
    return [
        family
        for _, family in collect_tuples(
            scan_licenses(documents(spark, *texts), model), "doc_id", "license"
        )
    ]


def test_detects_every_template_within_unrelated_text(spark, model):
    cases = [
        (family, template)
        for family, templates in TEMPLATES.items()
        for template in templates
    ]
    texts = [
        f"{generate_text(30, template)}\n{template} {generate_text(9)}."
        for _, template in cases
    ]
    assert detect_licenses(spark, model, *texts) == [family for family, _ in cases]


def test_classifies_held_out_notices(spark, model):
    # These notices and copyright holders are fictional.
    cases = {
        "# Copyright 2020 Acme. This code is licensed under\n# the MIT license, see LICENSE for details.": "MIT",
        "TEXT IS AVAILABLE UNDER THE CREATIVE COMMONS ATTRIBUTION-SHAREALIKE 4.0 INTERNATIONAL LICENSE": "CC-BY-SA",
        "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL",
        "Acme is free software; you can redistribute it and/or modify it under the terms of the GNU\n"
        " * Lesser General Public License as published by the Free Software Foundation; either version 2.1": "LGPL",
        "Photo by Kim, licensed under CC BY 4.0": "CC-BY",
        "(c) 2019 Acme Ltd, all rights reserved": "proprietary",
        "Licensed under the Frobnitz Public License, version 3.": UNKNOWN,
        "Released under the Acme License.": UNKNOWN,
        "MIT has released a study of the general public.": UNKNOWN,
        "The rights of all were reserved for debate.": UNKNOWN,
    }
    assert dict(zip(cases, detect_licenses(spark, model, *cases))) == cases


def test_reports_paragraph_offsets_for_each_notice_in_long_text(spark, model):
    first = "Released under the MIT License."
    second = "All rights reserved."
    text = f"🙂 {LONG_TEXT}.\n{first}\n{generate_text(20)}!\n{second}"
    row = scan_licenses(documents(spark, text), model).first()
    assert row.families == ["MIT", "proprietary"]
    assert [text[notice.start : notice.end] for notice in row.notices] == [
        first,
        second,
    ]
    assert all(
        0.5 < notice.probability < 1 and notice.similarity == 1
        for notice in row.notices
    )


def test_prediction_without_template_match_is_listed_but_license_stays_unknown(
    spark, model
):
    row = scan_licenses(
        documents(spark, "Redistribution and use in source and binary forms is fun."),
        model,
    ).first()
    assert (row.license, row.families, [notice.family for notice in row.notices]) == (
        UNKNOWN,
        [],
        ["BSD"],
    )


def test_query_returns_expected_license_families(spark, medium_dir):
    family_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache",
        "General Public": "GPL",
        "BY-NC": "CC-BY-NC",
    }
    family_by_phrase["rights reserved"] = "proprietary"
    expected = [
        (
            doc_id,
            sorted(
                family for phrase, family in family_by_phrase.items() if phrase in text
            ),
        )
        for doc_id, text in collect_tuples(
            Corpus(spark, medium_dir).table("documents"), "doc_id", "text"
        )
    ]
    assert (
        collect_tuples(queries.license_scan(spark, medium_dir), "doc_id", "families")
        == expected
    )


def test_edge_case_rows_have_unknown_license_with_model_fit_on_empty_table(
    odd_documents, no_documents
):
    model = fit_license_model(no_documents)
    assert collect_tuples(scan_licenses(odd_documents, model)) == [
        (doc_id, UNKNOWN, [], []) for doc_id in EDGE_CASE_IDS
    ]
    assert scan_licenses(no_documents, fit_license_model(odd_documents)).isEmpty()
