from __future__ import annotations

from plaudit.llm import queries
from plaudit.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    create_partitioned_df,
)

BSD = """/* Copyright (c) 2001 Some One. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
ENDORSEMENT = " * 3. No name may be used to endorse or promote products derived from this software."
GPL = """# This program is free software: you can redistribute it and/or modify it under the terms of the
# GNU General Public License as published by the Free Software Foundation, either version 3 of the
# License, or (at your option) any later version."""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "

LICENSE_CASES = {
    BSD: (["BSD-2-Clause"], "permissive"),
    BSD + ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    GPL: (["GPL-3.0-or-later"], "copyleft"),
    MIT_GRANT + "Something else. " + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_NOTICE + MIT_GRANT: ([], "unknown"),
    "no full stop\nRELEASED UNDER THE MIT LICENCE": (["MIT"], "permissive"),
    "// SPDX-License-Identifier: LGPL-2.1-or-later": (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    "License: GPLv2": (["GPL-2.0"], "copyleft"),
    "Licensed under the GNU GPL.": (["GPL"], "copyleft"),
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Licensed under CC BY 4.0.": (["CC-BY-4.0"], "permissive"),
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License.": (
        ["CC-BY-NC-SA-3.0"],
        "non-commercial",
    ),
    "Licensed under the Apache License, Version 2.0. Photos: all rights reserved.": (
        ["All-Rights-Reserved", "Apache-2.0"],
        "proprietary",
    ),
    "Many words. " * 100_000
    + "Dedicated to the public domain.": (["Public-Domain"], "public-domain"),
    "This is not licensed under the MIT License.": ([], None),
    "She studied at MIT and has a driving license. The GPL is a topic.": ([], None),
}


def test_detects_license_statements_and_ignores_mentions(spark):
    actual = sorted(scan_licenses(documents(spark, LICENSE_CASES)).collect())
    assert [(row.licenses, row.category) for row in actual] == list(
        LICENSE_CASES.values()
    )
    assert actual[0].sentence_ids == [
        "RightsReserved",
        "BsdGrant",
        "BsdSource",
        "BsdBinary",
    ]


def test_handles_edge_case_rows_and_empty_table(spark):
    actual = scan_licenses(
        create_partitioned_df(
            spark, [(None, text, None) for text in EDGE_CASE_TEXTS * 2]
        )
    ).collect()
    assert list(map(tuple, actual)) == [(None, [], [], None)] * 2 * len(EDGE_CASE_TEXTS)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_finds_all_notices_without_shuffle_or_python_udf(spark, medium_dir):
    license_by_notice = {
        "All rights reserved.": "All-Rights-Reserved",
        "Apache License, Version 2.0": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "General Public License, version 3": "GPL-3.0",
        "MIT License": "MIT",
    }
    docs = queries.read_table(spark, medium_dir, "documents").collect()
    expected = {
        doc.doc_id: [
            name for notice, name in license_by_notice.items() if notice in doc.text
        ]
        for doc in docs
    }
    result_df = queries.license_statements(spark, medium_dir)
    assert any(expected.values())
    assert {row.doc_id: row.licenses for row in result_df.collect()} == expected
    assert not any(
        operator in get_executed_plan(result_df) for operator in ("Exchange", "Python")
    )
