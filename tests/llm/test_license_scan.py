"""Tests for license detection. All copyright holders in this file are fictional."""

import textwrap
from pathlib import Path

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, numbered, random_text, table
from tests.support import collect_sorted_rows, get_test_data_path
from tierhouse.llm import license_catalogue
from tierhouse.llm.corpus import read_table
from tierhouse.llm.license_scan import (
    load_builtin_licenses,
    compute_license_digests,
    scan_licenses,
)
from tierhouse.llm.queries import document_licenses
from tierhouse.session import materialize

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def read_license_text(name):
    return (
        Path(license_catalogue.__file__).parent / "license_texts" / f"{name}.txt"
    ).read_text()


@pytest.fixture(scope="module")
def catalogue(spark):
    return materialize(load_builtin_licenses(spark), "catalogue")


def widest(spark, catalogue, texts):
    return [
        (row.license, row.scope)
        for row in sorted(scan_licenses(numbered(spark, texts), catalogue).collect())
    ]


def test_matching_ignores_formatting_but_not_wording(spark, catalogue):
    mit = read_license_text("MIT")
    bsd = read_license_text("BSD-3-Clause")
    mit_variant = (
        mit.replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS")
        .replace(" and ", " & ")
    )
    bulleted_bsd = bsd.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")
    cases = {
        f"The MIT Licence\r\n\r\nCopyright (c) 2031 Example Ltd.\r\n\r\n{mit.upper()}": (
            "MIT",
            "document",
        ),
        textwrap.indent(f"© Example\n{textwrap.fill(mit_variant, 33)}", " // "): (
            "MIT",
            "document",
        ),
        f"Copyright 2031 Example\nAll rights reserved.\n\n{bulleted_bsd}": (
            "BSD-3-Clause",
            "document",
        ),
        f"{read_license_text('MPL-2.0')}\nsome code\nReleased under CC0": (
            "MPL-2.0",
            "paragraph",
        ),
        "# SPDX-License-Identifier: Apache-2.0\n\nsome code": ("Apache-2.0", "line"),
        "A poem.\nALL RIGHTS RESERVED": ("LicenseRef-All-Rights-Reserved", "line"),
        mit.replace("free of charge", "for a fee"): (None, None),
        f"{mit}\nNot for commercial use.": (None, None),
        "Not released under the MIT License.": (None, None),
    }
    assert widest(spark, catalogue, list(cases)) == list(cases.values())


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the licence texts of a Debian system"
)
def test_stored_digests_match_published_license_texts(spark, catalogue):
    names = list(license_catalogue.LONG_TEXT_DIGESTS)
    texts = [
        (
            SYSTEM_LICENSES / (name.removesuffix(".0") if "GPL" in name else name)
        ).read_text()
        for name in names
    ]
    assert names and widest(spark, catalogue, texts) == [
        (name, "document") for name in names
    ]


def test_custom_catalogue_with_edge_case_long_and_duplicate_rows(spark):
    entries = [
        ("B", "our terms"),
        ("A", "Our terms!"),
        ("A", "our terms"),
        (None, "one"),
        ("C", None),
        ("D", "..."),
    ]
    custom_catalogue_df = compute_license_digests(
        spark.createDataFrame(entries, "license string, text string")
    )
    licensed_rows = [
        (20, "our terms"),
        (20, "our terms"),
        (None, "our\nterms"),
        (21, f"{random_text(300_000, 1)}\nour terms"),
    ]
    result_df = scan_licenses(
        table(spark, [*enumerate(EDGE_CASE_TEXTS), *licensed_rows]), custom_catalogue_df
    ).drop("scope")
    expected_unmatched = [(doc_id, [], None) for doc_id in range(len(EDGE_CASE_TEXTS))]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        expected_unmatched + [(doc_id, ["A", "B"], "A") for doc_id, _ in licensed_rows]
    )
    assert scan_licenses(table(spark, []), custom_catalogue_df).collect() == []


def test_detects_license_notices_in_corpus(spark):
    license_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    data_dir = get_test_data_path("sf0.01")
    expected = [
        (
            row.doc_id,
            [
                name
                for notice, name in license_by_notice.items()
                if notice in row.text.split("\n")
            ],
        )
        for row in read_table(spark, data_dir, "documents").collect()
    ]
    assert collect_sorted_rows(
        document_licenses(spark, data_dir).select("doc_id", "licenses")
    ) == collect_sorted_rows(expected)
