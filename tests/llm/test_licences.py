"""Licence recognition, on abridged licence texts in documents that are made up for the tests."""

from lodgelens.llm import jobs
from lodgelens.llm.licence_rules import Rule, Rulebook
from lodgelens.llm.licences import scan_licences
from tests.comparing import assert_rows_equal, run_query
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, with_conflicting_columns

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
BSD_GRANT = "Redistribution and use in source\n * and binary forms are permitted on these conditions:"
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice."
)
BSD_BINARY_CLAUSE = "2. Redistributions in binary form must\n *    reproduce the above copyright notice."
BSD_ENDORSEMENT_CLAUSE = (
    "3. No name may be used to endorse or promote products derived from this software."
)
BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS".'
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it."
MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be included with it."
)
GNU_NOTICE_TEMPLATE = """This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation; either version {} of the License,
# or (at your option) any later version."""

CASES = [
    (
        [BSD_GRANT, BSD_SOURCE_CLAUSE, BSD_BINARY_CLAUSE, BSD_DISCLAIMER],
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        [
            "All rights reserved.",
            BSD_GRANT,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
            BSD_ENDORSEMENT_CLAUSE,
            BSD_DISCLAIMER,
        ],
        ["BSD-3-Clause"],
        "permissive",
    ),
    ([BSD_GRANT, BSD_BINARY_CLAUSE, BSD_SOURCE_CLAUSE, BSD_DISCLAIMER], [], "unknown"),
    ([MIT_GRANT, MIT_NOTICE, "Have fun.", BSD_DISCLAIMER], ["MIT"], "permissive"),
    ([MIT_GRANT, BSD_DISCLAIMER], ["MIT-0"], "permissive"),
    (
        [MIT_GRANT, MIT_NOTICE, "This licence ends in May.", BSD_DISCLAIMER],
        [],
        "unknown",
    ),
    ([GNU_NOTICE_TEMPLATE.format("", "2")], ["GPL-2.0-or-later"], "copyleft"),
    ([GNU_NOTICE_TEMPLATE.format("Lesser ", "2.1")], ["LGPL-2.1-or-later"], "copyleft"),
    (["// SPDX-License-Identifier: AGPL-3.0-only"], ["AGPL-3.0-only"], "copyleft"),
    (
        ["It is subject to the terms of the Mozilla Public License, v. 2.0."],
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        ["Licenced under a Creative Commons Attribution-ShareAlike 3.0 Licence."],
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        ["Released under the MIT License.", "Licensed under CC BY-NC 4.0."] * 2,
        ["MIT", "CC-BY-NC-4.0"],
        "restricted",
    ),
    (["This is not licensed under the MIT License."], [], "unknown"),
    (["menu | home\nAll Rights Reserved"], [ALL_RIGHTS_RESERVED], "restricted"),
    (["The software was written at MIT."], [], "none"),
    (
        ["Filler."] * 200_000 + ["Licensed under the Apache License, Version 2.0."],
        ["Apache-2.0"],
        "permissive",
    ),
]


def test_detects_licences_when_sentences_follow_rule_order(spark):
    result = scan_licences(documents(spark, [sentences for sentences, _, _ in CASES]))
    assert_rows_equal(
        result.drop("sentence_ids"), [(n, *case[1:]) for n, case in enumerate(CASES)]
    )


def test_job_detects_licence_notices(spark, small_dir):
    query = f"""
        SELECT doc_id, licence FROM documents JOIN (VALUES
            ('MIT License', 'MIT'), ('Apache License', 'Apache-2.0'), ('CC BY-NC', 'CC-BY-NC-4.0'),
            ('Public License', 'GPL-3.0-only'), ('rights reserved', '{ALL_RIGHTS_RESERVED}')
        ) known(phrase, licence) ON contains(text, phrase)"""
    result = jobs.document_licences(spark, small_dir).selectExpr(
        "doc_id", "explode(licences)"
    )
    assert_rows_equal(result, run_query(small_dir, query))


def test_handles_custom_rules_edge_case_rows_and_conflicting_columns(spark):
    rulebook = Rulebook(
        ("share",),
        {"a": "share it", "b": "share alike"},
        (Rule("Own", "copyleft", ("a", "b")),),
    )
    rows = [(None, "Share it! Share alike.")] * 2 + [(1, None), (2, "")]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "licences", "category"
    )
    expected = [(None, ["a", "b"], ["Own"], "copyleft")] * 2 + [
        (n, [], [], "none") for n in (1, 2)
    ]
    assert_rows_equal(scan_licences(docs, rulebook), expected)
    assert scan_licences(documents(spark, [])).collect() == []
