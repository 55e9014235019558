"""Tests for licence detection against hand-written cases and brute-force passage scoring."""

import random
import re

from jobloom.llm.licence_templates import TEMPLATES
from jobloom.llm.licences import scan_licences
from jobloom.llm.queries import licence_scan
from tests.llm.support import (
    make_dataframe,
    load_dataset_rows,
    make_edge_case_documents,
    prose,
)
from tests.support.plans import get_physical_plan
from tests.support.tables import assert_rows, require_data_folder

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}


def best_dice_score(text, template):
    text_bigrams, template_bigrams = (
        list(zip(s.split(), s.split()[1:])) for s in (text, template)
    )
    lengths = range(1, len(template_bigrams) * 3 // 2 + 1)
    passages = [
        set(text_bigrams[start : start + length])
        for start in range(len(text_bigrams))
        for length in lengths
    ]
    best_score = max(
        2 * len(p & set(template_bigrams)) / (len(p) + len(set(template_bigrams)))
        for p in passages
    )
    return best_score if best_score >= 0.8 else None


def test_detects_notices_in_sample_dataset(spark):
    def find_licence(text):
        return next((name for notice, name in NOTICES.items() if notice in text), None)

    expected = {doc_id: find_licence(text) for doc_id, text, *_ in load_dataset_rows()}
    candidate_ids = {
        row[0] for row in load_dataset_rows() if re.search("(?i)license|rights", row[1])
    }
    result_df = licence_scan(spark, require_data_folder())
    actual = {row.doc_id: row.licence for row in result_df.collect()}
    assert all(actual[doc_id] == name for doc_id, name in expected.items() if name)
    assert {doc_id for doc_id, name in actual.items() if name} <= candidate_ids
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))


def test_each_template_matches_only_its_own_licence(spark):
    rows = [
        (n, f"{prose(n, 9)}\n{template.text.upper()}\nEnd")
        for n, template in enumerate(TEMPLATES)
    ]
    result_df = scan_licences(make_dataframe(spark, rows)).select(
        "doc_id", "matches.licence"
    )
    assert_rows(
        result_df, [(n, [template.licence]) for n, template in enumerate(TEMPLATES)]
    )


def test_identifies_standard_notices_and_ignores_unknown_variants(spark):
    cc_notice = "This work is licensed under a Creative Commons {} License."
    gnu_notice = """This library is free software; you can redistribute it and/or modify it under the terms
        of the GNU {} Public License as published by the Free Software Foundation; either
        version {} of the License, or (at your option) any later version."""
    cases = {
        cc_notice.format("Attribution-NoDerivatives 4.0 International"): "CC-BY-ND-4.0",
        cc_notice.format(
            "Attribution-NonCommercial-NoDerivatives 4.0"
        ): "CC-BY-NC-ND-4.0",
        cc_notice.format(
            "Attribution-NonCommercial-NoDerivs 3.0 Unported"
        ): "CC-BY-NC-ND-3.0",
        cc_notice.format("Attribution-NoMachines 4.0 International"): None,
        gnu_notice.format("Lesser General", "2.1"): "LGPL-2.1",
        gnu_notice.format("Library General", "2"): "LGPL-2.0",
        gnu_notice.format("General", "1"): "GPL-1.0",
        gnu_notice.format("General", "4"): None,
        "// Copyright 2020. All rights reserved.\n// SPDX-License-Identifier: MIT": "MIT",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "Distributed under the GPLv3.": "GPL-3.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one.": "MPL-2.0",
        "Licensed under the Apache License, Version 2.5": None,
    }
    result_df = scan_licences(make_dataframe(spark, list(enumerate(cases))))
    assert_rows(
        result_df.selectExpr("doc_id", "get(matches, 0).licence"),
        enumerate(cases.values()),
    )


def test_edited_and_truncated_licence_texts_rank_above_all_rights_reserved(spark):
    rng = random.Random(2)
    long_templates = [template for template in TEMPLATES if len(template.text) > 1000]
    rows = []
    for n, template in enumerate(long_templates):
        words = template.text.split()
        for pos in rng.sample(range(150, len(words)), len(words) // 100):
            words[pos] = "other"
        rows.append(
            (n, " ".join(["All rights reserved.", *words[: len(words) * 19 // 20]]))
        )
    result_df = scan_licences(make_dataframe(spark, rows)).selectExpr(
        "doc_id", "get(matches, 0).licence"
    )
    assert_rows(
        result_df, [(n, template.licence) for n, template in enumerate(long_templates)]
    )


def test_edited_passages_match_brute_force(spark):
    rng = random.Random(5)
    template = prose("template", 24)
    rows = []
    for n in range(200):
        words = template.split()
        for _ in range(rng.randint(0, 4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = rng.choice(
                ([], ["other"], words[:2])
            )
        rows.append((n, " ".join([prose(n, 8), *words, prose(-n, 8)])))
    expected = [(n, best_dice_score(text, template)) for n, text in rows]
    assert 20 < sum(dice is None for _, dice in expected) < 180
    result_df = scan_licences(
        make_dataframe(spark, rows), [("Made-Up", template), ("Wordless", "!")]
    )
    assert_rows(result_df.selectExpr("doc_id", "get(matches, 0).dice"), expected)


def test_handles_edge_case_documents_and_multiple_notices(spark):
    multi_notice_text = (
        f"{prose(1, 30_000)} (c) all\nRIGHTS reserved; released under the MIT licence"
    )
    rows = scan_licences(
        make_dataframe(
            spark,
            [
                *make_edge_case_documents(),
                (20, multi_notice_text),
                (20, multi_notice_text),
            ],
        )
    ).collect()
    expected_matches = [
        ("MIT", 1.0, 30_004, 30_009),
        ("All-Rights-Reserved", 1.0, 30_001, 30_004),
    ]
    assert len(rows) == len(make_edge_case_documents()) + 2
    assert [tuple(row) for row in rows if row.matches] == [(20, expected_matches)] * 2


def test_handles_empty_input_and_empty_template_list(spark):
    assert scan_licences(make_dataframe(spark, [])).collect() == []
    assert scan_licences(
        make_dataframe(spark, [(1, "All rights reserved")]), []
    ).collect() == [(1, [])]
