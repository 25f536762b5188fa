"""Test that the classifier recognises licence notices with unseen wording and ignores incidental mentions."""

import re

import pytest
from pyspark.sql import functions as F

from tapeloom.llm import queries
from tapeloom.llm.licences import scan_licences, train_licence_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

# These notices and their copyright holders are fictional.
HELD_OUT = {
    "Widgetry is released under the MIT licence; see LICENSE.": "MIT",
    "# Licensed under the Apache License,\n# Version 2.0 by Example Ltd.": "Apache",
    "The code is distributed under the GNU General Public License, version 2.": "GPL",
    "This library is licensed under the GNU Lesser General Public License v3.": "LGPL",
    "Our server is available under the GNU Affero General Public License.": "AGPL",
    "Photos licensed under CC BY-NC 4.0 unless noted.": "CC-BY-NC",
    "Text is available under CC BY-SA 4.0; other terms may apply.": "CC-BY-SA",
    "The figures are licensed under CC BY 4.0 by their makers.": "CC-BY",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "© 2021 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "Licensed under the Frobnitz Community License.": "unknown",
    "This tool is not licensed under the MIT License.": "unknown",
    "They studied at MIT and got a license to teach the general public.": "unknown",
    "Human rights are for all, and no table was reserved.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(documents(spark, []))


def test_classifies_held_out_notices_embedded_in_text(spark, model):
    texts = [
        f"{generate_text(seed, 40)}.\n{notice}\n\n{generate_text(seed, 20)}."
        for seed, notice in enumerate(HELD_OUT)
    ]
    rows = collect_by_doc_id(scan_licences(documents(spark, texts), model))
    assert {
        notice: rows[doc_id].family for doc_id, notice in enumerate(HELD_OUT)
    } == HELD_OUT
    assert all(
        0.5 < row.probability <= 1 and row.similarity >= 0.7
        for row in rows.values()
        if row.n_notices
    )


def test_scan_handles_edge_cases_and_multiple_notices(spark, model):
    multi_licence_text = (
        "Released under the MIT License.\nAll rights reserved.\nAll rights reserved."
    )
    rows = [
        (-1, multi_licence_text),
        (-1, multi_licence_text),
        (None, f"{generate_text(1, 40_000)} released under the ISC License"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    result = scan_licences(
        documents(spark, rows).withColumns({"family": F.lit(1), "words": F.lit(2)}),
        model,
    )
    actual = (
        result.orderBy("doc_id").select("doc_id", "families", "n_notices").collect()
    )
    assert actual == [
        (None, "ISC", 1),
        *[(-1, "MIT,proprietary", 3)] * 2,
        *((n, "", 0) for n in range(len(EDGE_CASE_TEXTS))),
    ]
    assert scan_licences(documents(spark, []), model).collect() == []


def test_job_detects_sample_notices_without_python_workers(spark, samples):
    input_dir = str(samples / "sf0.1")
    phrases_by_family = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
        "MIT": "MIT License",
    }
    phrases_by_family["proprietary"] = "All rights reserved"
    result = queries.document_licences(spark, input_dir)
    assert not re.search(
        "Python|Pandas|Arrow", result._jdf.queryExecution().executedPlan().toString()
    )
    rows = collect_by_doc_id(result)
    docs = spark.read.parquet(f"{input_dir}/documents.parquet").collect()
    expected = {
        doc.doc_id: ",".join(
            family for family, phrase in phrases_by_family.items() if phrase in doc.text
        )
        for doc in docs
    }
    num_mismatches = sum(
        rows[doc_id].families != families for doc_id, families in expected.items()
    )
    assert num_mismatches <= 0.02 * sum(map(bool, expected.values()))
