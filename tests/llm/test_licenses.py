"""Tests for license detection. All files and copyright holders are fictional."""

from __future__ import annotations

import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from martwright.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from martwright.llm.licenses import UNRECOGNISED, match_passages, scan_licenses
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, physical_plan, collect_sorted_rows
from tests.support.frames import make_df

FILES_SCHEMA = "path string, text string"


def make_license_header(license_id, comment_prefix=""):
    longest_template = max(
        (text for name, text in TEMPLATES if name == license_id), key=len
    )
    return textwrap.fill(
        " ".join(longest_template.split()),
        70,
        initial_indent=comment_prefix,
        subsequent_indent=comment_prefix,
    )


def test_similarity_matches_reference_tfidf_cosine(spark):
    def term_frequencies(text):
        words = re.findall(
            r"[^\W_]+(?:\.\d+)?", text.lower().replace("licenc", "licens")
        )
        return {
            term: 1 + math.log(count)
            for term, count in Counter([*words, *pairwise(words)]).items()
        }

    doc_frequencies = Counter(
        term for _, text in TEMPLATES for term in term_frequencies(text)
    )
    idf = {
        term: math.log((len(TEMPLATES) + 1) / count)
        for term, count in doc_frequencies.items()
    }

    def normalized_tfidf(text):
        vector = {
            term: frequency * idf.get(term, 1)
            for term, frequency in term_frequencies(text).items()
        }
        return {
            term: weight / math.hypot(*vector.values())
            for term, weight in vector.items()
        }

    passages = [
        "under the mit licence",
        "gnu gnu public license version 2",
        make_license_header("ISC")[:150].lower(),
        "zzz",
    ]
    matches_df = match_passages(
        make_df(spark, "passage_id int, passage string", list(enumerate(passages)))
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(matches_df))
    *matched, unmatched = sorted(collect_sorted_rows(matches_df))
    for (_, license_id, similarity), passage_vector in zip(
        matched, map(normalized_tfidf, passages)
    ):
        cosines = [
            (
                sum(
                    passage_vector.get(term, 0) * x
                    for term, x in normalized_tfidf(text).items()
                ),
                spdx,
            )
            for spdx, text in TEMPLATES
        ]
        assert (similarity, license_id) == (
            pytest.approx(max(cosines)[0], abs=1e-6),
            max(cosines)[1],
        )
    assert unmatched == (3, None, None)


def test_files_use_declared_license_or_inherit_nearest(strained):
    mit = f"MIT License\n\nCopyright (c) 2024 Ann Example\n\n{make_license_header('MIT')}\n"
    bsd = f"# Copyright 2020 Bo Example.\n# All rights reserved.\n#\n{make_license_header('BSD-3-Clause', '# ')}\nimport os\n"
    cases = [
        ("app/LICENSE", mit, "MIT", "license_file", "app/LICENSE"),
        (
            "app/LICENSE-extra.txt",
            "See the other file.",
            UNRECOGNISED,
            "license_file",
            "app/LICENSE-extra.txt",
        ),
        ("app/main.py", "print(1)", "MIT", "inherited", "app/LICENSE"),
        (
            "app/license.py",
            "def check_license(key): ...",
            "MIT",
            "inherited",
            "app/LICENSE",
        ),
        (
            "app/a/b/c/story.txt",
            f"{prose(1)} She lost her driving licence.",
            "MIT",
            "inherited",
            "app/LICENSE",
        ),
        ("app/own.py", bsd, "BSD-3-Clause", "notice", "app/own.py"),
        (
            "app/own.c",
            f"/*\n{make_license_header('GPL-2.0', ' * ')}\n */\nint x;",
            "GPL-2.0",
            "notice",
            "app/own.c",
        ),
        (
            "app/own.rs",
            "// SPDX-License-Identifier: Apache-2.0\nfn f() {}",
            "Apache-2.0",
            "notice",
            "app/own.rs",
        ),
        (
            "app/late.txt",
            f"{LONG_TEXT} Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "notice",
            "app/late.txt",
        ),
        (
            "app/closed.txt",
            "(c) Cy Example. All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "notice",
            "app/closed.txt",
        ),
        (
            "app/lib/COPYING.md",
            make_license_header("BSD-2-Clause"),
            "BSD-2-Clause",
            "license_file",
            "app/lib/COPYING.md",
        ),
        ("app/lib/deep/x.py", None, "BSD-2-Clause", "inherited", "app/lib/COPYING.md"),
        ("app/library/x.py", "", "MIT", "inherited", "app/LICENSE"),
        (
            "app/secret/licence",
            None,
            UNRECOGNISED,
            "license_file",
            "app/secret/licence",
        ),
        ("app/secret/x.py", "x = 1", UNRECOGNISED, "inherited", "app/secret/licence"),
        ("apple/x.py", "x = 1", None, None, None),
        (None, "x = 1", None, None, None),
        (None, "Released under the MIT License.", "MIT", "notice", None),
        *(
            ("app/odd", text, "MIT", "inherited", "app/LICENSE")
            for text in EDGE_CASE_TEXTS
        ),
    ] * 2
    files_df = with_conflicting_columns(
        make_df(strained, FILES_SCHEMA, [case[:2] for case in cases]),
        "license",
        "directory",
        "digest",
    )
    result_df = scan_licenses(files_df).select(
        "path", "license", "origin", "license_path"
    )
    assert_rows(result_df, [(path, *expected) for path, _, *expected in cases])


def test_detects_notices_without_license_keyword(spark):
    cc0 = "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nThe owner gives up copyright and related rights."
    cases = [
        ("LICENSE", make_license_header("MIT"), "MIT", "license_file"),
        ("tool.py", "Released under the GPLv3.", "GPL-3.0", "notice"),
        (
            "story.txt",
            f"{prose(2)} Available under CC-BY-NC-4.0.",
            "CC-BY-NC-4.0",
            "notice",
        ),
        (
            "essay.txt",
            "Creative Commons Attribution-NonCommercial 4.0 International",
            "CC-BY-NC-4.0",
            "notice",
        ),
        ("data/LICENSE", cc0, "CC0-1.0", "license_file"),
        ("data/deep/rows.csv", "a,b", "CC0-1.0", "inherited"),
    ]
    result_df = scan_licenses(
        make_df(spark, FILES_SCHEMA, [case[:2] for case in cases])
    )
    assert_rows(
        result_df.select("path", "license", "origin"),
        [(path, *expected) for path, _, *expected in cases],
    )


@pytest.mark.parametrize(
    ("templates", "threshold"),
    [
        (TEMPLATES, 0.6),
        (TEMPLATES, 0.3),
        ([("Haus", "Nur für den Hausgebrauch"), ("Frei", "Frei für alle")], 1.0),
    ],
)
def test_scan_matches_exhaustive_passage_scoring(spark, templates, threshold):
    template_words = [
        re.findall(r"[^\W_]+(?:\.\d+)?", text.lower()) for _, text in templates
    ]
    passages = {
        " ".join(words[start : start + size])
        for words in template_words
        for start in (0, 2, 5)
        for size in (1, 2, 4, 15, 60)
    }
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [(f"{index}.txt", passage) for index, passage in enumerate(sorted(passages))],
    )
    scored_df = match_passages(files_df.toDF("passage_id", "passage"), templates)
    expected = collect_sorted_rows(scored_df.filter(f"similarity >= {threshold}"))
    notices_df = scan_licenses(files_df, templates, threshold).filter(
        "origin = 'notice'"
    )
    assert 0 < len(expected) < len(passages)
    assert_rows(notices_df.select("path", "license", "similarity"), expected)


def test_root_license_is_inherited_and_ties_use_first_custom_template(spark):
    templates = [("First", "house licence terms"), ("Second", "house licence terms")]
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [("LICENSE", "House license terms."), ("x", None), ("a/b/x", None)],
    )
    assert_rows(
        scan_licenses(files_df, templates).select("license", "similarity"),
        [("First", 1.0)] * 3,
    )


def test_empty_input_returns_no_rows(spark):
    result_df = scan_licenses(make_df(spark, FILES_SCHEMA, []))
    assert result_df.isEmpty() and result_df.columns == [
        "path",
        "license",
        "similarity",
        "license_path",
        "origin",
    ]
