"""Test license detection against exact shingle containment computed over every window."""

import math
import random
import re

import pytest

from tallymill.llm import licenses
from tallymill.llm.license_templates import DEFAULT_TEMPLATES, MENTION, LicenseTemplate
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import documents, apply_random_edits, prose


def test_detects_each_template_without_matching_similar_licenses(spark, stored_plans):
    rng = random.Random(7)
    rows = [
        (
            doc_id,
            "\n# ".join(
                [
                    *prose(rng, rng.randrange(90)),
                    *template.text.upper().split(),
                    *prose(rng, 9),
                ]
            ),
        )
        for doc_id, template in enumerate(DEFAULT_TEMPLATES)
    ]
    expected = [
        (
            doc_id,
            [template.license] * (template.kind != MENTION),
            [template.license] * (template.kind == MENTION),
        )
        for doc_id, template in enumerate(DEFAULT_TEMPLATES)
    ]
    dual_licensed = (
        "Released under the MIT License. "
        + " ".join(prose(rng, 200_000))
        + " Licensed under CC BY 4.0"
    )
    rows += [
        (-1, None),
        (-2, ""),
        (-3, "MIT License"),
        (-3, "the MIT license"),
        (None, dual_licensed),
        (None, dual_licensed),
    ]
    expected += [
        (-1, [], []),
        (-2, [], []),
        (-3, [], []),
        (-3, [], ["MIT"]),
        *[(None, ["CC-BY-4.0", "MIT"], [])] * 2,
    ]
    result_df = licenses.scan_licenses(documents(spark, rows))
    assert_same_rows(result_df.select("doc_id", "licenses", "mentions"), expected)
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*stored_plans, get_physical_plan(result_df)])
    )


def test_containment_matches_brute_force_near_threshold(spark, as_if_large):
    def build_shingles(words):
        return list(zip(words, words[1:], words[2:]))

    rng = random.Random(8)
    notices = [[f"t{size}x{n}" for n in range(size)] for size in (7, 19, 34, 35, 90)]
    texts = [
        prose(rng, rng.randrange(60))
        + apply_random_edits(rng, notice, rng.randrange(2 + len(notice) // 8))
        + prose(rng, 5)
        for notice in notices * 40
    ]
    expected = []
    for doc_id, words in enumerate(texts):
        notice_shingles, doc_shingles = set(
            build_shingles(notices[doc_id % 5])
        ), build_shingles(words)
        stride = 2 ** math.ceil(math.log2(len(notice_shingles))) // 2
        max_overlap = max(
            len(notice_shingles & set(doc_shingles[i : i + 3 * stride]))
            for i in range(0, len(doc_shingles), stride)
        )
        expected.append(
            (
                doc_id,
                [max_overlap] if 5 * max_overlap >= 4 * len(notice_shingles) else [],
            )
        )
    templates = [
        LicenseTemplate(str(i), " ".join(words)) for i, words in enumerate(notices)
    ]
    result_df = licenses.scan_licenses(
        documents(spark, enumerate(map(" ".join, texts))), templates
    )
    assert_same_rows(result_df.select("doc_id", "matches.shingles"), expected)
    assert 50 < sum(bool(overlaps) for _, overlaps in expected) < 170


@pytest.mark.parametrize("similarity", [0.1, 0.25, 0.9])
def test_lsh_band_count_is_minimal_for_target_recall(similarity):
    bands = licenses.min_bands_for_recall(similarity, 0.9999)
    miss_probability = 1 - similarity**licenses.ROWS_PER_BAND
    assert miss_probability**bands <= 1e-4 < miss_probability ** (bands - 1)


def test_handles_empty_documents_or_templates(spark):
    assert licenses.scan_licenses(documents(spark, [])).collect() == []
    assert_same_rows(
        licenses.scan_licenses(documents(spark, [(1, "a b c")]), []), [(1, [], [], [])]
    )


# Excerpts from the published BSD and MPL license texts, with a fictional copyright holder.
BSD_CLAUSES = """Copyright (c) 2021, Acme Rocket and Anvil Works Ltd. All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
   disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
   following disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_THIRD_CLAUSE = """3. Neither the name of Acme Rocket and Anvil Works Ltd. nor the names of its contributors may be
   used to endorse or promote products derived from this software without specific prior written permission.
"""
MPL_EXCERPTS = """Mozilla Public License Version 2.0
1.12. "Secondary License" means either the GNU General Public License, Version 2.0, the GNU Lesser General Public
License, Version 2.1, the GNU Affero General Public License, Version 3.0, or any later versions of those licenses.
Exhibit A - Source Code Form License Notice
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""


def test_classifies_real_world_license_texts(spark):
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    cases = [
        (BSD_CLAUSES + BSD_THIRD_CLAUSE, ["BSD-3-Clause"], [all_rights_reserved]),
        (BSD_CLAUSES, ["BSD-2-Clause"], [all_rights_reserved]),
        (MPL_EXCERPTS, ["MPL-2.0"], ["AGPL-3.0", "GPL-2.0", "LGPL-2.1"]),
        ("// SPDX-License-Identifier: MIT", ["MIT"], []),
        ("# SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0"], []),
        ("This part is not under the MIT License.", [], ["MIT"]),
        (
            "It is not licensed under the MIT License. All rights reserved.",
            [all_rights_reserved],
            ["MIT"],
        ),
        ("Licensed under the Apache License, Version 2.1", [], []),
    ]
    result_df = licenses.scan_licenses(
        documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    )
    assert_same_rows(
        result_df.drop("matches"),
        [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)],
    )


def test_keeps_tied_best_matches(spark):
    templates = [LicenseTemplate(name, "one two three four") for name in "AB"] + [
        LicenseTemplate("C", "two three four")
    ]
    result_df = licenses.scan_licenses(
        documents(spark, [(1, "one two three four")]), templates
    )
    assert result_df.first().licenses == ["A", "B"]
