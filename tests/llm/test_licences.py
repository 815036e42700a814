"""Tests for licence detection. Notices quote standard wording; works and owners are fictional."""

from stockyard.llm.licence_rules import RULES, SENTENCE_PATTERNS, TERMS
from stockyard.llm.queries import licence_findings, read_table
from tests.llm.support import (
    assert_native_plan,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)
from tests.support import get_physical_plan, rows

BSD_GRANT = """ * Copyright (c) 2001 Nobody, Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Nobody, Inc. nor the names of its contributors may be used
 *    to endorse or promote products derived from this software without permission.
"""
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy.\n"
MIT_NOTICE = """The above copyright notice and this permission notice
shall be included in all copies."""
GPL_HEADER = """// This program is free software; you can redistribute it and/or modify
// it under the terms of the GNU General Public License as published by
// the Free Software Foundation; either version 2 of the License, or
// (at your option) any later version."""

NOTICES = {
    "Released under the MIT License.": ("MIT", "permissive"),
    "LICENCED UNDER THE APACHE LICENCE, VERSION 2.0": ("Apache-2.0", "permissive"),
    "Licensed under CC BY-NC 4.0.": ("CC-BY-NC", "non_commercial"),
    "Available under a Creative Commons Attribution-ShareAlike licence.": (
        "CC-BY-SA",
        "copyleft",
    ),
    "It is licensed under the GNU General Public License, version 3.": (
        "GPL-3.0-only",
        "copyleft",
    ),
    "/* SPDX-License-Identifier: LGPL-2.1-or-later */": (
        "LGPL-2.1-or-later",
        "weak_copyleft",
    ),
    "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        "MPL-2.0",
        "weak_copyleft",
    ),
    "Its use is governed by the GPL.": ("GPL", "copyleft"),
    "Released under the GNU Lesser General Public License.": ("LGPL", "weak_copyleft"),
    "Distributed under the GNU Affero General Public License.": ("AGPL", "copyleft"),
    "Use of this code is governed by a BSD-style license.": ("BSD", "permissive"),
    "Dual licensed under the MIT and GPL licenses.": ("GPL,MIT", "copyleft"),
    "SPDX-License-Identifier: MIT OR Apache-2.0": ("Apache-2.0,MIT", "permissive"),
    "SPDX-License-Identifier: ISC AND CC-BY-NC-4.0": ("CC-BY-NC,ISC", "non_commercial"),
    "A talk on the MIT License and the GPL.": ("", None),
    "It is not licensed under the MIT License or the GPL.": ("", None),
    GPL_HEADER: ("GPL-2.0-or-later", "copyleft"),
    MIT_GRANT + MIT_NOTICE: ("MIT", "permissive"),
    BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: ("BSD-2-Clause", "permissive"),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: ("BSD-3-Clause", "permissive"),
    BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: ("Unknown", "unknown"),
    MIT_GRANT
    + "It shall be used on Mondays only. "
    + MIT_NOTICE: ("Unknown", "unknown"),
    "Licensed under the House Rules.": ("Unknown", "unknown"),
    "All rights reserved.": ("All-Rights-Reserved", "reserved"),
    "Released under CC0. Photo by me. All rights reserved.": (
        "All-Rights-Reserved,CC0-1.0",
        "reserved",
    ),
    "We compared the MIT License with the Apache License, Version 2.0.": ("", None),
    "This is not licensed under the GPL.": ("", None),
    "The report was published under Mitterrand.": ("", None),
    generate_text(1, 60_000)
    + " Dedicated to the public domain.": ("Public-Domain", "public_domain"),
}


def test_detects_licence_notices_without_false_positives(spark, corpus):
    data = make_edge_case_rows() + list(enumerate(NOTICES, start=100))
    findings_df = licence_findings(spark, corpus(data).folder)
    assert_native_plan(findings_df)
    assert "Exchange" not in get_physical_plan(findings_df)
    assert rows(findings_df["doc_id", "licences", "terms"]) == sort_rows(
        (doc_id, *NOTICES.get(text, ("", None))) for doc_id, text in data
    )


def test_rules_reference_exactly_the_defined_patterns_and_terms():
    assert {
        name.removesuffix("?") for rule in RULES for name in rule.sentences
    } == SENTENCE_PATTERNS.keys()
    assert {rule.terms for rule in RULES} == set(TERMS)


def test_detects_all_notices_in_sample(spark, sample):
    findings_df = licence_findings(spark, sample).where(
        "n_findings > 0 AND terms != 'unknown'"
    )
    expected_df = read_table(spark, sample).where(
        "text RLIKE 'icensed under|MIT License|rights reserved'"
    )
    assert (
        rows(findings_df.select("doc_id")) == rows(expected_df.select("doc_id")) != []
    )
