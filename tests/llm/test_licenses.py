"""Tests for license detection and inheritance, using synthetic file trees."""

import textwrap

import pyarrow as pa
import pytest

from farestage.llm import jobs
from farestage.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LICENSE_TEXTS,
)
from farestage.llm.licenses import scan_licenses
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, read_sample_rows

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def run_license_scan(spark, rows, **options):
    return scan_licenses(documents(spark, rows, path=pa.string()), **options)


def make_source_with_header(text: str) -> str:
    lines = ["Copyright 2020 Nobody.", "All rights reserved.", *textwrap.wrap(text)]
    return "".join(f"# {line}\n" for line in lines) + "print('hello')\n" * 50


def test_detects_licenses_in_sample_documents(spark, sample_dir):
    expected = [
        (
            doc_id,
            next((NOTICES[line] for line in NOTICES if line in text.split("\n")), None),
        )
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert any(name for _, name in expected)
    result_df = jobs.document_licenses(spark, sample_dir).select("doc_id", "license")
    assert_same_rows(result_df.collect(), expected)


def test_detects_headers_and_reworded_notices_but_not_incidental_mentions(spark):
    cases = {template: name for name, template in TEMPLATES}
    cases |= {
        make_source_with_header(text): name for name, text in LICENSE_TEXTS.items()
    }
    cases |= {
        "This project is licensed under the MIT license": "MIT",
        "It is released under the terms of the Apache License, version 2.0": "Apache-2.0",
        f"{random_text(1, 100_000)}\nRELEASED UNDER THE ISC LICENSE!": "ISC",
        "Released under the MIT License\nReleased under the ISC License": "ISC",
        "She lost her driving license under the bridge.": None,
        "Human rights are reserved for all.": None,
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    result_df = run_license_scan(
        spark, [(n, text, f"file{n}") for n, text in enumerate(cases)]
    )
    assert_same_rows(
        result_df.select("doc_id", "license").collect(), enumerate(cases.values())
    )


def test_cosine_similarity_matches_hand_computed_value(spark):
    files = [(1, "free use", "a")]
    result_df = run_license_scan(
        spark, files, templates=[("X", "free")], cues="", min_similarity=0
    )
    # "free" has weight 1; "use" and "free use" are in no template, so each has weight 1 + ln 2.
    assert result_df.first().similarity == pytest.approx(
        (1 + 2 * 1.693147**2) ** -0.5, abs=1e-6
    )


def test_inherits_from_nearest_license_file(large_spark):
    tree = {
        "LICENSE": (LICENSE_TEXTS["ISC"], "ISC", "own", "LICENSE"),
        "a/COPYING.txt": (LICENSE_TEXTS["GPL-2.0"], "GPL-2.0", "own", "a/COPYING.txt"),
        "a/b/licence.md": (LICENSE_TEXTS["MIT"], "MIT", "own", "a/b/licence.md"),
        "a/b/c/LICENSE": ("to be decided", "MIT", "inherited", "a/b/licence.md"),
        "a/b/c/d/deep.py": (None, "MIT", "inherited", "a/b/licence.md"),
        "./a//odd.py": ("", "GPL-2.0", "inherited", "a/COPYING.txt"),
        "a/x/license.py": (
            make_source_with_header(LICENSE_TEXTS["MPL-2.0"]),
            "MPL-2.0",
            "own",
            "a/x/license.py",
        ),
        "a/x/beside.py": ("code", "GPL-2.0", "inherited", "a/COPYING.txt"),
        "ab/other.py": ("code", "ISC", "inherited", "LICENSE"),
        None: ("code", None, "none", None),
    }
    result_df = run_license_scan(
        large_spark, [(None, text, path) for path, (text, *_) in tree.items()] * 2
    )
    assert_same_rows(
        result_df.select("path", "license", "origin", "license_path").collect(),
        [(path, *expected) for path, (_, *expected) in tree.items()] * 2,
    )


def test_empty_input(spark):
    assert run_license_scan(spark, []).collect() == []
