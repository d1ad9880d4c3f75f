"""Test license detection and inheritance. All files and authors are synthetic."""

import math
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scrimlake.llm.license_templates import ALL_RIGHTS_RESERVED, STANDARD_TEMPLATES
from scrimlake.llm.licenses import UNRECOGNIZED, scan_licenses
from tests.comparing import assert_same_rows, rows_of
from tests.llm import corpora as c

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def files(spark, entries: list[tuple]):
    rows = [(doc_id, *entry) for doc_id, entry in enumerate(entries)]
    return spark.createDataFrame(rows, "doc_id long, path string, text string")


def make_license_header(license_text: str) -> str:
    comment = textwrap.fill(
        license_text, 90, initial_indent="# ", subsequent_indent="# "
    )
    return f"#!/bin/sh\n# Copyright 2031 Ima Ginary. All rights reserved.\n#\n{comment}\n\ndate"


def test_identifies_each_standard_template_in_header_comment(spark):
    templates = [
        template
        for template in STANDARD_TEMPLATES
        if template[0] != ALL_RIGHTS_RESERVED
    ]
    result_df = scan_licenses(
        files(spark, [("a.sh", make_license_header(text)) for _, text in templates])
    )
    actual = [
        name for _, name in sorted(rows_of(result_df.select("doc_id", "license")))
    ]
    assert actual == [name for name, _ in templates]


def test_distinguishes_license_versions_by_title(spark):
    titles = {
        "GPL-1.0": "GNU GENERAL PUBLIC LICENSE\n   Version 1, February 1989",
        "GPL-2.0": "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991",
        "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE\n   Version 2, June 1991",
        "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999",
        "MPL-1.1": "MOZILLA PUBLIC LICENSE\n   Version 1.1",
        "MPL-2.0": "Mozilla Public License Version 2.0\n=====",
    }
    entries = [
        (f"{name}/COPYING", f"{title}\n\n{c.generate_text(300, 1)}")
        for name, title in titles.items()
    ]
    result_df = scan_licenses(files(spark, entries)).select("path", "license")
    assert rows_of(result_df) == [(f"{name}/COPYING", name) for name in titles]


def test_cosine_similarity_matches_reference_tfidf(spark):
    templates = [
        ("A", "license to sing and sing"),
        ("B", "license to drive"),
        ("C", "no rights"),
    ]
    notices = [
        "License to SING loudly",
        "license to drive, drive, drive",
        "rights and license",
    ]

    def compute_tfidf(text: str) -> dict:
        term_counts = Counter(re.findall(r"\w+", text.lower()))
        doc_freqs = {
            term: sum(term in template.split() for _, template in templates)
            for term in term_counts
        }
        idf = {term: 1 + math.log(4 / (1 + count)) for term, count in doc_freqs.items()}
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in term_counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_match(notice: str) -> tuple:
        notice_vector = compute_tfidf(notice)
        return max(
            (
                sum(
                    weight * notice_vector.get(term, 0)
                    for term, weight in compute_tfidf(template).items()
                ),
                name,
            )
            for name, template in templates
        )

    result_df = scan_licenses(
        files(spark, [("f", text) for text in notices]), templates, 0.1
    )
    expected = [(doc_id, *find_best_match(text)) for doc_id, text in enumerate(notices)]
    assert_same_rows(
        rows_of(result_df.select("doc_id", "cosine", "license")), expected, 1e-6
    )


def test_files_inherit_from_nearest_directory_with_license_file(spark, as_on_a_cluster):
    cases = {
        "LICENSE": (MIT, "MIT", "license_file", None),
        "top.txt": ("words", "MIT", "inherited", "/"),
        "a/b/c/deep.txt": ("words", "MIT", "inherited", "/"),
        "lib/licence.md": (APACHE, "Apache-2.0", "license_file", None),
        "/lib//x/y.txt": (None, "Apache-2.0", "inherited", "/lib"),
        "lib/own.txt": (f"words\n{MIT}", "MIT", "notice", None),
        "lib/license.py": ("print(1)", "Apache-2.0", "inherited", "/lib"),
        "library/z.txt": ("She lost her driving license.", "MIT", "inherited", "/"),
        "lib/odd/COPYING": ("Ask me first.", UNRECOGNIZED, "license_file", None),
        "lib/odd/w.txt": ("", UNRECOGNIZED, "inherited", "/lib/odd"),
        "two/LICENSE-MIT": (MIT, "MIT", "license_file", None),
        "two/LICENSE-APACHE": (APACHE, "Apache-2.0", "license_file", None),
        "two/v.txt": ("words", "Apache-2.0 AND MIT", "inherited", "/two"),
        None: ("words", None, "none", None),
    }
    result_df = scan_licenses(
        files(spark, [(path, row[0]) for path, row in cases.items()])
    )
    expected = [(path, *row[1:]) for path, row in cases.items()]
    assert_same_rows(rows_of(result_df.drop("doc_id", "cosine")), expected)


def test_scans_every_edge_case_row_without_truncation(spark):
    rows = [
        *c.EDGE_CASE_ROWS,
        (
            99,
            f"{c.generate_text(30_000, 5)}\nAll rights reserved.\n{c.generate_text(9, 6)}",
        ),
    ]
    rows.append((100, "license " + "1." * 50_000))
    docs_df = c.with_conflicting_columns(c.documents(spark, rows)).withColumn(
        "path", F.hex("doc_id")
    )
    expected = [
        (doc_id, ALL_RIGHTS_RESERVED if doc_id == 99 else None) for doc_id, _ in rows
    ]
    assert_same_rows(
        rows_of(scan_licenses(docs_df).select("doc_id", "license")), expected
    )


@pytest.mark.parametrize(
    ("templates", "name"), [([("Z", MIT), ("A", MIT)], "A"), ([], None)]
)
def test_handles_tied_templates_and_empty_template_list(spark, templates, name):
    assert scan_licenses(files(spark, [("f", MIT)]), templates).first().license == name


def test_handles_empty_input_and_uses_no_python_udfs(spark, capsys):
    result_df = scan_licenses(c.documents(spark, []).withColumn("path", F.col("text")))
    result_df.explain()
    assert result_df.isEmpty() and "Python" not in capsys.readouterr().out


def test_distinguishes_license_files_from_source_files_by_name(spark):
    license_files = "LICENSE.APACHE LICENSE_MIT.md MIT-LICENSE LICENSE-BSD-3-Clause COPYING.LIB".split()
    source_files = (
        "license-checker.js license.py license_utils.txt driving-licence.txt".split()
    )
    rows = [(0, "LICENSE", "Licensed under the ISC License.")]
    for name in license_files + source_files:
        rows += [
            (1, f"{name}/{name}", "Released under the MIT License."),
            (2, f"{name}/a.c", ""),
        ]
    result_df = scan_licenses(
        spark.createDataFrame(rows, "doc_id long, path string, text string")
    )

    inherited = {
        row.path.split("/")[0]: row.license
        for row in result_df.filter("doc_id = 2").collect()
    }
    assert inherited == dict.fromkeys(license_files, "MIT") | dict.fromkeys(
        source_files, "ISC"
    )
