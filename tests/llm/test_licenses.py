"""License detection tests. All copyright holders in these notices are fictional."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallycast.llm.license_rules import (
    COMMON_LICENSES,
    PERMISSIVE,
    LicenseRule,
    LicenseRuleSet,
)
from tallycast.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents
from tests.support import get_final_plan

BSD_HEADER = """/* Copyright (c) 2001 Example Widgets, Inc. and friends.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above\n *    copyright notice and this list.\n"
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above copyright notice in the documentation.\n"
BSD_ENDORSEMENT_CLAUSE = " * 3. The name of the author may not be used to endorse or promote products derived from this software.\n"
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software, to deal in it without restriction, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all
# copies or substantial portions of the Software."""
GNU_NOTICE_TEMPLATE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General
Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

EXPECTED_LICENSES_BY_NOTICE = {
    "Released under the MIT License.": ["MIT"],
    "no stop before it\nLICENCED UNDER THE APACHE LICENCE, VERSION 2.0": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Distributed under the GPLv2 or later. More words.": ["GPL-2.0-or-later"],
    "It is available under the GNU GPL.": ["GPL"],
    GNU_NOTICE_TEMPLATE.format("", 3): ["GPL-3.0-or-later"],
    GNU_NOTICE_TEMPLATE.format("Lesser ", 2.1): ["LGPL-2.1-or-later"],
    "// SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL-3.0-or-later"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under CC-BY-NC-SA": ["CC-BY-NC-SA"],
    "Published under a Creative Commons Attribution-ShareAlike 3.0 licence.": [
        "CC-BY-SA-3.0"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "© 2020 Example Widgets. All rights reserved.": ["LicenseRef-All-Rights-Reserved"],
    "Copyright 2020 Example Widgets\nAll rights reserved\nLicensed under the MIT license": [
        "MIT"
    ],
    MIT: ["MIT"],
    BSD_HEADER + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: ["BSD-2-Clause"],
    BSD_HEADER
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    BSD_HEADER
    + BSD_BINARY_CLAUSE
    + BSD_SOURCE_CLAUSE: ["LicenseRef-All-Rights-Reserved"],
    BSD_HEADER
    + BSD_SOURCE_CLAUSE
    + "Some. Other. Sentences. "
    + BSD_BINARY_CLAUSE: ["LicenseRef-All-Rights-Reserved"],
    "The MIT License is popular, but this text is not licensed under the MIT License.": [],
    "Released under mitigating circumstances, without a driving license.": [],
    "Filler words. " * 50_000 + "Released under the MIT License. " * 3: ["MIT"],
    "license " * 50_000: [],
    "Released under the MPL 2.0.": ["MPL-2.0"],
    "Distributed under the EPL 2.0.": ["EPL-2.0"],
    "Released under MIT.": ["MIT"],
    "SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
    "SPDX-License-Identifier: (GPL-2.0-only OR GPL-3.0+) AND MIT": [
        "GPL-2.0-only",
        "GPL-3.0-or-later",
        "MIT",
    ],
    "Licensed under version 3 of the GNU General Public License.": ["GPL-3.0-only"],
    "License: CC BY-NC 4.0": ["CC-BY-NC-4.0"],
    "Licensed under the BSD license.": ["BSD"],
    "Released under the Example Widgets Community License.": ["LicenseRef-Unknown"],
    "SPDX-License-Identifier: Example-1.0 OR MIT": ["LicenseRef-Unknown", "MIT"],
    "Unlike the MIT and GPL licenses, it is released under CC0 and the GPL does not apply.": [
        "CC0-1.0"
    ],
    "This file isn't licensed under the MIT License or the GPL.": [],
    "Software distributed under the License is distributed on an as is basis.": [],
    **{text: [] for text in EDGE_CASE_TEXTS},
}


@pytest.fixture(scope="module")
def scanned(spark):
    return collect_by_id(
        scan_licenses(
            documents(
                spark,
                list(EXPECTED_LICENSES_BY_NOTICE),
                ["id", "license", "sequence", "notices"],
            )
        )
    )


@pytest.mark.parametrize("number", range(len(EXPECTED_LICENSES_BY_NOTICE)))
def test_detects_expected_licenses(scanned, number):
    expected = list(EXPECTED_LICENSES_BY_NOTICE.values())[number]
    assert scanned[number].licenses == expected and scanned[number].license == next(
        iter(expected), None
    )


def test_selects_most_restrictive_license_and_breaks_ties_by_position(spark):
    text = "Released under the MIT License. Licensed under the MPL 2.0. Licensed under CC BY-SA 4.0."
    [row] = scan_licenses(documents(spark, [text])).collect()
    assert row[1:] == (
        "MPL-2.0",
        "copyleft",
        ["MIT", "MPL-2.0", "CC-BY-SA-4.0"],
        ["MIT", "MPL:2.0", "CC-BY-SA:4.0"],
    )


@pytest.mark.parametrize(
    ("text", "strictest"),
    [
        ("SPDX-License-Identifier: MIT AND GPL-3.0-only", "GPL-3.0-only"),
        ("Dual licensed under the MIT and GPL licenses.", "GPL"),
    ],
)
def test_dual_license_resolves_to_stricter_license(spark, text, strictest):
    assert scan_licenses(documents(spark, [text])).first()[1:4] == (
        strictest,
        "copyleft",
        ["MIT", strictest],
    )


@pytest.mark.parametrize("name", sorted(set(COMMON_LICENSES.sentences) - {"OTHER"}))
@settings(deadline=None, max_examples=15)
@given(st.data())
def test_every_pattern_match_contains_prefilter_keyword(name, data):
    simplified_pattern = (
        COMMON_LICENSES.sentences[name].replace(")?+", ")?").replace("(?= )", "")
    )
    sentence = data.draw(st.from_regex(simplified_pattern, fullmatch=True))
    assert any(keyword in sentence for keyword in COMMON_LICENSES.cues)


def test_detects_licenses_in_generated_notices_with_and_without_prefilter(spark):
    aliases = {
        "MIT": ["MIT", "the MIT Licence"],
        "BSD-3-Clause": ["BSD-3-Clause", "the New BSD License"],
        "Apache-2.0": [
            "Apache-2.0",
            "the Apache License, Version 2.0",
            "version 2 of the Apache License",
        ],
        "MPL-2.0": ["MPL 2.0", "the Mozilla Public License v2"],
        "LGPL-2.1-or-later": [
            "LGPL-2.1+",
            "the GNU Lesser General Public License, version 2.1 or later",
        ],
        "GPL-3.0-only": ["GPLv3", "GPL-3.0-only"],
        "CC-BY-SA-4.0": [
            "CC BY-SA 4.0",
            "a Creative Commons Attribution-ShareAlike 4.0 license",
        ],
    }
    grants = [
        "Released under",
        "IT IS AVAILABLE\n * UNDER",
        "Licenced under the terms of",
        "SPDX-License-Identifier:",
    ]
    rng, texts, expected = random.Random(0), [], []
    for _ in range(300):
        names, is_negated = (
            rng.sample(list(aliases), rng.randint(1, 3)),
            rng.random() < 0.2,
        )
        license_expr = rng.choice([" and ", " OR ", " and/or "]).join(
            rng.choice(aliases[name]) for name in names
        )
        texts.append(
            f"Words. {"It wasn't released under" if is_negated else rng.choice(grants)} {license_expr}. More."
        )
        expected.append([] if is_negated else names)
    for rule_set in (COMMON_LICENSES, COMMON_LICENSES._replace(cues=("",))):
        actual = collect_by_id(scan_licenses(documents(spark, texts), book=rule_set))
        assert {
            text: actual[doc_id].licenses for doc_id, text in enumerate(texts)
        } == dict(zip(texts, expected))


def test_supports_custom_rule_set(spark):
    patterns = {"TAKE": r"take this cake at table (\d\.\d)", "THANK": "thank the baker"}
    rule_set = LicenseRuleSet(
        ("cake", "baker"),
        patterns,
        (LicenseRule("Cake-{}", PERMISSIVE, "TAKE:* THANK"),),
    )
    texts = [
        "Take this cake at table 1.5! Then thank the baker.",
        "Thank the baker. Take this cake at table 1.5.",
    ]
    actual = collect_by_id(scan_licenses(documents(spark, texts), book=rule_set))
    assert [actual[0].license, actual[1].license] == ["Cake-1.5", None]


def test_scan_plan_has_no_shuffle_python_udf_or_explode(spark):
    plan = get_final_plan(
        scan_licenses(spark.range(3).selectExpr("id AS doc_id", "string(id) AS text"))
    )
    assert not any(
        operator in plan for operator in ("Exchange", "Python", "Arrow", "Generate")
    )
