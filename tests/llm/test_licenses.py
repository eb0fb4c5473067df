from rankloom.llm.licenses import scan_licenses
from tests.llm.support import (
    assert_no_python_udfs,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Abridged license notices with fictional copyright holders.
MIT = """# Copyright (c) 2020 Nobody. All rights reserved.
#
# Permission is hereby granted, free of charge, to any
# person obtaining a copy of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies.
#
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
BSD_GRANT = "Redistribution and use in source and binary forms are permitted if these are met:\n"
SOURCE_CLAUSE = (
    " 1. Redistributions of source code must retain the above copyright notice.\n"
)
BINARY = (
    " 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
ENDORSEMENT_CLAUSE = (
    " 3. Neither name may be used to endorse or promote products derived from it.\n"
)
WARRANTY_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND WITHOUT WARRANTY.'
)
GNU = """ * This library is free software; you can redistribute it and/or modify it under
 * the terms of the GNU Lesser General Public License as published by the Free Software
 * Foundation; either version 2.1 of the License, or (at your option) any later version."""

CASES = {
    MIT: ["MIT"],
    BSD_GRANT
    + SOURCE_CLAUSE
    + BINARY
    + ENDORSEMENT_CLAUSE
    + WARRANTY_DISCLAIMER: ["BSD-3-Clause"],
    BSD_GRANT + SOURCE_CLAUSE + BINARY + WARRANTY_DISCLAIMER: ["BSD-2-Clause"],
    BSD_GRANT + BINARY + SOURCE_CLAUSE + WARRANTY_DISCLAIMER: ["Unknown"],
    GNU: ["LGPL-2.1-or-later"],
    "junk ### no full stop\nReleased under the MIT Licence.\nmore": ["MIT"],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Under a Creative Commons Attribution-ShareAlike 3.0 License.": ["CC-BY-SA-3.0"],
    "It is subject to the terms of the Mozilla Public License, v. 2.0. If not, ask.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: GPL-2.0+ OR MIT": ["GPL-2.0-or-later", "MIT"],
    "Available under the AGPLv3. The manual is under the GPL.": ["AGPL-3.0", "GPL"],
    "© Nobody. ALL RIGHTS RESERVED.": ["All-Rights-Reserved"],
    "Licensed under the Fantasy Public License.": ["Unknown"],
    "This file is not licensed under the MIT License.": [],
    "They studied at MIT and argued about the GPL and a driving licence.": [],
    generate_text(0, 100_000)
    + " under" * 5000
    + ". Released under the MIT License": ["MIT"],
    "": [],
    None: [],
}


def test_detects_license_notices_and_ignores_mentions(spark):
    scanned_df = scan_licenses(
        with_conflicting_columns(
            documents(spark, enumerate(CASES)), "found sentence_ids"
        )
    )
    assert_no_python_udfs(scanned_df)
    results = collect_by_id(scanned_df)
    assert [results[i].licenses for i in range(len(CASES))] == list(CASES.values())
    assert results[0].sentence_ids == [
        "RightsReserved",
        "MitGrant",
        "MitNotice",
        "AsIs",
    ]


def test_selects_most_restrictive_license_per_row(spark):
    multi_license_text = "Released under the MIT License. Pictures are under CC BY-ND 2.5. Code under ISC."
    rows = scan_licenses(
        documents(
            spark, [(1, multi_license_text), (1, multi_license_text), (None, None)]
        )
    ).collect()
    results = sorted((row.category, row.license) for row in rows)
    assert results == [("none", None), *[("restricted", "CC-BY-ND-2.5")] * 2]
    assert scan_licenses(documents(spark, [])).collect() == []
