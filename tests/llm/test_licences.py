"""Tests for licence detection, using abridged versions of the public licence notices."""

from hazemill.llm import jobs, licences
from hazemill.llm.licence_rules import FALLBACK_RULE, RULES, SENTENCE_PATTERNS
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, make_documents_df, read_texts

BSD_GRANT = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY = " * 2. Redistributions in binary form must\n *    reproduce the above copyright notice.\n"
BSD_NAMES = " * 3. No name may be used to endorse or promote products derived from this software.\n"
MIT_GRANT = "Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software. "
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies. "
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_NOTICE = """This library is free software; you can redistribute it and/or modify it under the terms of the
GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the
License, or (at your option) any later version. See the GNU General Public License for more details."""

ONE_LINERS = {
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "All rights reserved.": ["LicenseRef-All-Rights-Reserved"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Released under the MIT License.": ["MIT"],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
}
NOTICES = ONE_LINERS | {
    BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_NAMES: ["BSD-3-Clause"],
    BSD_GRANT + BSD_SOURCE + BSD_BINARY: ["BSD-2-Clause"],
    BSD_BINARY + BSD_SOURCE + "Redistribution and use in source and binary forms.": [],
    MIT_GRANT + MIT_CONDITION + AS_IS: ["MIT"],
    MIT_GRANT + AS_IS: ["MIT-0"],
    GNU_NOTICE: ["LGPL-2.1-or-later"],
    "Use it under version 2 of the GNU General Public Licence.": ["GPL-2.0-only"],
    "// SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL-3.0-or-later"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported": [
        "CC-BY-NC-SA-3.0"
    ],
    "Text: CC BY-SA. Code: released under the GPL. Font: MIT License. Art: MIT licensed.": [
        "CC-BY-SA",
        "GPL",
        "MIT",
    ],
    "Er kam mit dem Zug. The Apache live in the Southwest. MIT is a university.": [],
}


def test_detects_licences_in_notices_and_none_in_edge_case_texts(spark):
    texts = [*NOTICES, *EDGE_CASE_TEXTS]
    rows = index_by_id(licences.scan_licences(make_documents_df(spark, texts)))
    assert {
        text: rows[doc_id].licences for doc_id, text in enumerate(texts)
    } == dict.fromkeys(EDGE_CASE_TEXTS, []) | NOTICES


def test_reports_known_and_unknown_licence_sentences(spark):
    text = f"Licensed under the Made-Up Licence. {MIT_GRANT}Some prose. {MIT_CONDITION}"
    row = licences.scan_licences(make_documents_df(spark, [text])).first()
    assert row[1:] == (
        ["MIT"],
        ["mit_grant", "mit_condition"],
        ["licensed under the made up license"],
    )


def test_job_detects_exactly_the_declared_licences(spark, medium):
    rows = index_by_id(jobs.document_licences(spark, medium))
    for doc_id, text in read_texts(medium).items():
        assert rows[doc_id].licences == [
            licence_ids[0]
            for notice, licence_ids in ONE_LINERS.items()
            if notice in text
        ]


def test_rules_reference_exactly_the_defined_sentence_patterns():
    rules = [*RULES, FALLBACK_RULE]
    assert {
        name.rstrip("?") for _, sequence in rules for name in sequence.split()
    } == SENTENCE_PATTERNS.keys()
