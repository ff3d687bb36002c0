"""Tests for licence detection. Copyright holders are fictional and long notices are abridged."""

import random
from pathlib import Path

import pytest

from sunledger.llm.license_scan import scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import plan_of, collect_sorted

BSD = """/* Copyright (c) 2020 Nobody. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must
 *    reproduce the above copyright notice.
"""
NO_ENDORSEMENT = """ * 3. The names of its contributors may not be used to
 *    endorse or promote products derived from this software.
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS". */"""
APACHE = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# Unless required by law, software distributed under the License is distributed on an "AS IS" BASIS.
# See the License for the specific language governing permissions and limitations under the License.
"""
COPYRIGHT = "Copyright 2020 Nobody Inc. All Rights Reserved.\n"
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it.\n"
MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be included in it.\n"
)


def run_license_scan(spark, texts: list) -> list[tuple]:
    result_df = scan_licenses(
        with_conflicting_columns(documents(spark, texts), "licenses", "record")
    )
    columns = ("doc_id", "licenses", "license_category", "unmatched_sentences")
    return [row[1:] for row in collect_sorted(result_df, *columns)]


def test_detects_single_sentence_notices(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0.": ("Apache-2.0", "permissive"),
        "RELEASED UNDER THE\nMIT LICENCE": ("MIT", "permissive"),
        "Distributed under the BSD 3-Clause License.": ("BSD-3-Clause", "permissive"),
        "It is licensed under the GNU General Public License, version 3.": (
            "GPL-3.0",
            "copyleft",
        ),
        "Released under GPLv2 or any later version.": ("GPL-2.0-or-later", "copyleft"),
        "Released under the GPL.": ("GPL", "copyleft"),
        "Available under the LGPL v2.1.": ("LGPL-2.1", "copyleft"),
        "Subject to the terms of the Mozilla Public License, v. 2.0.": (
            "MPL-2.0",
            "copyleft",
        ),
        "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "restricted"),
        "Licensed under Creative Commons Attribution-ShareAlike 3.0.": (
            "CC-BY-SA-3.0",
            "copyleft",
        ),
        "It licenses this file to You under the Apache License 2.0": (
            "Apache-2.0",
            "permissive",
        ),
        "It is subject to the Mozilla Public License Version 1.1.": (
            "MPL-1.1",
            "copyleft",
        ),
        "Name: tool\nLicense: MIT\nVersion: 1": ("MIT", "permissive"),
        "Published under CC0.": ("CC0-1.0", "public-domain"),
        "All rights reserved.": ("All-Rights-Reserved", "proprietary"),
    }
    assert run_license_scan(spark, list(cases)) == [
        ([name], category, []) for name, category in cases.values()
    ]


def test_rules_require_consecutive_sentences_and_prefer_longest_match(spark):
    cases = {
        BSD: (["BSD-2-Clause"], "permissive", []),
        BSD + NO_ENDORSEMENT: (["BSD-3-Clause"], "permissive", []),
        MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive", []),
        MIT_NOTICE + MIT_GRANT: ([], None, ["mit-notice", "mit-grant"]),
        f"{MIT_GRANT}Not for sale. {MIT_NOTICE}": (
            [],
            None,
            ["mit-grant", "mit-notice"],
        ),
        "They studied at MIT under a licence from Apache.": ([], None, []),
    }
    assert run_license_scan(spark, list(cases)) == list(cases.values())


def test_parses_spdx_tags(spark):
    cases = {
        "MIT": (["MIT"], "permissive"),
        "ISC */": (["ISC"], "permissive"),
        "Unlicense": (["Unlicense"], "public-domain"),
        "MPL-2.0": (["MPL-2.0"], "copyleft"),
        "GPL-3.0-only": (["GPL-3.0"], "copyleft"),
        "LGPL-2.1+": (["LGPL-2.1-or-later"], "copyleft"),
        "MIT OR Apache-2.0": (["MIT", "Apache-2.0"], "permissive"),
        "AGPL-3.0-or-later AND CC-BY-NC-4.0": (
            ["AGPL-3.0-or-later", "CC-BY-NC-4.0"],
            "restricted",
        ),
        "((GPL-2.0 WITH An-exception) OR BSD-3-Clause)": (
            ["GPL-2.0", "BSD-3-Clause"],
            "copyleft",
        ),
        "ISC\nand MIT is a university": (["ISC"], "permissive"),
        "LicenseRef-Other": (["LICENSEREF-OTHER"], "unknown"),
        "EPL-2.0": (["EPL-2.0"], "unknown"),
        "MIT AND SSPL-1.0": (["MIT", "SSPL-1.0"], "unknown"),
        "BSD-3-Clause-No-Nuclear-Warranty": (
            ["BSD-3-CLAUSE-NO-NUCLEAR-WARRANTY"],
            "unknown",
        ),
    }
    texts = [f"// SPDX-License-Identifier: {tag}\nint main();" for tag in cases]
    assert run_license_scan(spark, texts) == [
        (*expected, []) for expected in cases.values()
    ]
    assert run_license_scan(spark, [" or MIT, under Python 3 or later"]) == [
        ([], None, [])
    ]


def test_all_rights_reserved_is_reported_only_without_nearby_grant(spark):
    grants = {
        APACHE: "Apache-2.0",
        "Licensed under the MIT License.": "MIT",
        "SPDX-License-Identifier: ISC": "ISC",
        "Use of this source code is governed by a BSD-style\n// license, see LICENSE.": "BSD",
    }
    expected = [([name], "permissive", []) for name in grants.values()]
    assert (
        run_license_scan(
            spark, [f"{COPYRIGHT * 2}By Nobody. {grant}" for grant in grants]
        )
        == expected
    )
    assert (
        run_license_scan(spark, [f"{grant}\n{COPYRIGHT}" for grant in grants])
        == expected
    )
    distant_grant_text = (
        "The font is released under the MIT License. " + "More words. " * 20 + COPYRIGHT
    )
    assert run_license_scan(spark, [distant_grant_text]) == [
        (["MIT", "All-Rights-Reserved"], "proprietary", [])
    ]


def test_handles_negated_unknown_and_dual_license_grants(spark):
    dual_license_text = "Dual licensed under the MIT or GPL Version 2 licenses."
    cases = {
        "This code is not licensed under the MIT License.": ([], None, ["negated"]),
        "It isn't released under the GPL.": ([], None, ["negated"]),
        "It may no longer be distributed under the MPL 2.0.": ([], None, ["negated"]),
        "Released under the Made Up Public License.": (
            [],
            "unknown",
            ["unknown-license"],
        ),
        dual_license_text: (["MIT", "GPL-2.0"], "copyleft", []),
        "Licensed under the SSPL.": ([], "unknown", ["unknown-license"]),
        "Licensed under MIT and the Commons Clause.": (
            ["MIT"],
            "unknown",
            ["unknown-license"],
        ),
        "Licensed under either of Apache 2.0 or MIT.": (
            ["Apache-2.0", "MIT"],
            "permissive",
            [],
        ),
        "It is governed by the laws of Nowhere, as is the license.": ([], None, []),
        "The report is available under the usual address.": ([], None, []),
    }
    assert run_license_scan(spark, list(cases)) == list(cases.values())


def test_ignores_notices_quoted_in_full_license_text(spark):
    title = "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999\n\n"
    body = (
        "Parts may be distributed under the GNU GPL. "
        + "More terms. " * 300
        + COPYRIGHT
    )
    text = (
        f"{title}{body}That's all there is to it!\n\nThe icons are released under CC0."
    )
    assert run_license_scan(spark, [text]) == [
        (["LGPL-2.1", "CC0-1.0"], "copyleft", [])
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.exists(), reason="this system keeps no licence texts"
)
def test_identifies_system_license_files(spark):
    spdx_ids = {"Artistic": "Artistic-1.0", "BSD": "BSD-3-Clause"}
    spdx_ids |= {
        name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    files = [file for file in SYSTEM_LICENSES_DIR.iterdir() if not file.is_symlink()]
    actual = run_license_scan(spark, [file.read_text() for file in files])
    assert [row[::2] for row in actual] == [
        ([spdx_ids.get(file.name, file.name)], []) for file in files
    ]


def test_detects_exact_licenses_in_random_notice_combinations(spark):
    notices = {
        BSD: "BSD-2-Clause",
        MIT_GRANT + MIT_NOTICE: "MIT",
        COPYRIGHT + APACHE: "Apache-2.0",
    }
    notices |= {
        COPYRIGHT: "All-Rights-Reserved",
        "SPDX-License-Identifier: Zlib": "ZLIB",
    }
    notices |= {"Released under GPLv3.": "GPL-3.0", "Not licensed under CC0.": None}
    rng = random.Random(8)
    filler = "\n\n" + "Under the trees they talked of software. " * 9
    samples = [rng.choices(list(notices), k=rng.randrange(5)) for _ in range(150)]
    actual = run_license_scan(spark, [filler.join(sample) for sample in samples])
    expected = [
        [*dict.fromkeys(filter(None, map(notices.get, sample)))] for sample in samples
    ]
    assert [row[0] for row in actual] == expected


def test_detects_multiple_notices_in_long_text(spark):
    mit = "Released under the MIT License. "
    text = mit + "Licensed under CC BY-ND 4.0. " + "Some words. " * 50_000 + mit
    expected = (["MIT", "CC-BY-ND-4.0", "CC0-1.0"], "restricted", [])
    assert run_license_scan(spark, [text + "Released under CC0."] * 2) == [expected] * 2


def test_handles_edge_cases_and_empty_input(spark):
    assert run_license_scan(spark, EDGE_CASE_TEXTS) == [([], None, [])] * len(
        EDGE_CASE_TEXTS
    )
    assert run_license_scan(spark, []) == []


def test_plan_has_no_shuffle_or_python_udfs(spark):
    plan = plan_of(scan_licenses(spark.range(3).selectExpr("string(id) AS text")))
    assert "Exchange" not in plan and "Python" not in plan
