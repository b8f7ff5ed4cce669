"""Tests for licence scanning on a synthetic repository tree, with cosine similarity checked in pure Python."""

import math
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starwright.llm.license_templates import HEADERS, RIGHTS_RESERVED
from starwright.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.support import Doc, make_documents_df, generate_text
from tests.support.compare import values


def make_files_df(spark, rows):
    docs_df = make_documents_df(
        spark, [Doc(doc_id, text, path) for doc_id, path, text in rows]
    )
    return docs_df.withColumnRenamed("source", "path").withColumn(
        "directory", F.lit("extra")
    )


def make_source_with_header(header, width):
    paragraphs = [
        textwrap.fill(" ".join(paragraph.split()), width)
        for paragraph in header.split("\n\n")
    ]
    notice = "\n\n".join(
        ["Copyright (c) 2020 Some Made-Up Holder. All rights reserved.", *paragraphs]
    )
    return textwrap.indent(notice, "# ", lambda line: True) + "\n\nimport this\n"


def test_detects_rewrapped_headers_and_short_notices_anywhere_in_text(spark):
    cases = [
        (name, make_source_with_header(header, width))
        for name, header in HEADERS.items()
        for width in (60, 110)
    ]
    cases += [
        ("MIT", f"{generate_text(1, 110_000)}\nReleased under the MIT License."),
        ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0\r\nint x;"),
        (
            "GPL-2.0",
            "Copyright 2001 Nobody, licenced under the GNU General Public Licence, version 2",
        ),
        ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
        ("CC-BY-SA-4.0", f"{generate_text(4, 50)}\nCC BY-SA 4.0"),
        (None, "The river rose by 4.0 metres within a week."),
        (RIGHTS_RESERVED, "Copyright © Nobody. All rights reserved."),
        ("ISC", "All rights reserved.\n\n\n\n\n\nDistributed under the ISC license."),
        (
            None,
            "The licence of the village pub was renewed under the usual conditions.",
        ),
        (None, generate_text(2, 50)),
    ]
    files_df = make_files_df(
        spark,
        [(doc_id, f"r/{doc_id}.py", text) for doc_id, (_, text) in enumerate(cases)],
    )
    assert [
        row.license for row in scan_licenses(files_df).orderBy("doc_id").collect()
    ] == [name for name, _ in cases]


def test_files_inherit_from_nearest_license_file(spark, nothing_is_small):
    cases = [
        (1, "a/LICENSE", HEADERS["MIT"], "MIT", "license_file", "a/LICENSE"),
        (2, "a/x/y/z/deep.py", "code", "MIT", "inherited", "a/LICENSE"),
        (
            3,
            "a/x/own.py",
            "SPDX-License-Identifier: ISC",
            "ISC",
            "header",
            "a/x/own.py",
        ),
        (
            4,
            "a/lib/COPYING.txt",
            HEADERS["GPL-3.0"],
            "GPL-3.0",
            "license_file",
            "a/lib/COPYING.txt",
        ),
        (5, "a/lib/sub/license.py", None, "GPL-3.0", "inherited", "a/lib/COPYING.txt"),
        (6, "a/library/b.py", "", "MIT", "inherited", "a/LICENSE"),
        (
            7,
            "a/odd/Licence.md",
            "Ask us first.",
            UNRECOGNISED,
            "license_file",
            "a/odd/Licence.md",
        ),
        (8, "a/odd/c.py", "code", UNRECOGNISED, "inherited", "a/odd/Licence.md"),
        (9, "ab/d.py", "code", None, "none", None),
        (10, "t/LICENSE-MIT", HEADERS["MIT"], "MIT", "license_file", "t/LICENSE-MIT"),
        (11, "t/LICENSE-Z", HEADERS["ISC"], "ISC", "license_file", "t/LICENSE-Z"),
        *[(None, "t/tied.py", "code", "ISC", "inherited", "t/LICENSE-Z")] * 2,
        (12, None, "code", None, "none", None),
        (13, None, "MIT License", "MIT", "header", None),
        (14, "", None, None, "none", None),
    ]
    scanned_df = scan_licenses(make_files_df(spark, [case[:3] for case in cases]))
    expected = Counter(case[:2] + case[3:] for case in cases)
    assert (
        values(scanned_df, "doc_id", "path", "license", "evidence", "license_path")
        == expected
    )


def test_lists_all_licenses_of_file_or_directory(spark):
    vendored_source = f"{make_source_with_header(HEADERS['MIT'], 80)}\n\n\n\n{make_source_with_header(HEADERS['GPL-3.0'], 80)}"
    cases = {
        "a/vendored.py": (vendored_source, ["GPL-3.0", "MIT"]),
        "a/granted.py": (
            "All rights reserved.\n\n\n\n\nDistributed under the ISC license.",
            ["ISC"],
        ),
        "a/reserved.py": ("All rights reserved.", [RIGHTS_RESERVED]),
        "a/plain.py": ("code", None),
        "b/LICENSE-MIT": (HEADERS["MIT"], ["MIT"]),
        "b/LICENSE-APACHE": (HEADERS["Apache-2.0"], ["Apache-2.0"]),
        "b/LICENSE-OTHER": ("Ask us first.", [UNRECOGNISED]),
        "b/src/dual.py": ("code", ["Apache-2.0", "MIT", UNRECOGNISED]),
        **{f"{name}/LICENSE": (header, [name]) for name, header in HEADERS.items()},
    }
    scanned_df = scan_licenses(
        make_files_df(spark, [(None, path, text) for path, (text, _) in cases.items()])
    )
    assert dict(scanned_df.select("path", "all_licenses").collect()) == {
        path: names for path, (_, names) in cases.items()
    }


def test_identifies_long_license_file_by_title(spark):
    title = "      GNU LESSER GENERAL PUBLIC LICENSE\n         Version 3, 29 June 2007"
    terms = f"This adds permissions to version 3 of the GNU General Public License. {generate_text(3, 900)}"
    scanned_df = scan_licenses(
        make_files_df(
            spark,
            [(1, "COPYING.LESSER", f"{title}\n\n{terms}"), (2, "src/a.c", "code")],
        )
    )
    assert values(scanned_df, "license", "evidence") == {
        ("LGPL-3.0", "license_file"): 1,
        ("LGPL-3.0", "inherited"): 1,
    }


def test_matches_all_template_lines_even_without_legal_keywords(spark):
    # The last licence is made up for the test.
    templates = [
        *HEADERS.items(),
        (
            "Postcard",
            "Take this and do as you please.\nIf we ever meet,\nbring a postcard.",
        ),
    ]
    files_df = make_files_df(
        spark,
        [
            (None, "a.py", f"{template_text}\n\nimport this")
            for _, template_text in templates
        ],
    )
    assert values(scan_licenses(files_df, templates), "license", "similarity") == {
        (name, 1): 1 for name, _ in templates
    }


def test_similarity_matches_tfidf_cosine(spark):
    templates = [("One", "license to copy and to share"), ("Two", "license to sell")]
    text = "license to share and to share widely"

    def count_terms(content):
        words = content.split()
        return Counter([*words, *zip(words, words[1:])])

    def vectorize(content):
        idf = {
            term: 1
            + math.log(3 / (1 + sum(term in count_terms(t) for _, t in templates)))
            for term in count_terms(content)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(content).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * vectorize(templates[0][1]).get(term, 0)
        for term, weight in vectorize(text).items()
    )
    result = scan_licenses(
        make_files_df(spark, [(1, "a.txt", text)]), templates, min_similarity=0.1
    ).first()
    assert (result.license, result.similarity) == (
        "One",
        pytest.approx(cosine, abs=1e-6),
    )


def test_empty_input(spark):
    assert scan_licenses(make_files_df(spark, [])).collect() == []
