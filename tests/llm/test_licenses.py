"""Licence matches and inheritance on a small made-up file tree."""

from pyspark.sql import functions as F

from pricecast.llm.licenses import file_licenses, full_texts


def test_match_and_inherit(spark):
    apache = "Licensed under the Apache License, Version 2.0."
    files = [
        (1, "a/LICENSE", f"Some words.\n{apache}"), (2, "a/x.txt", "nothing"), (3, "a/b/c/y.txt", None), (4, "a/b/z.txt", "text\nReleased under the MIT License."),
        (5, "d/e.txt", "we talk about licensing of many other things here"), (6, None, apache), (7, "a/b/c/COPYING", "Licensed under CC BY-NC 4.0."),
        (8, "LICENSE.md", "This work is licensed under the GNU General Public License, version 3."), (9, "ab/q.txt", ""),
    ]
    got = {r.doc_id: (r.license, r.basis, r.licensed_path) for r in file_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert got == {
        1: ("Apache-2.0", "text", None), 2: ("Apache-2.0", "directory", "a"), 3: ("CC-BY-NC-4.0", "directory", "a/b/c"), 4: ("MIT", "text", None),
        5: ("GPL-3.0", "directory", ""), 6: ("Apache-2.0", "text", None), 7: ("CC-BY-NC-4.0", "text", None), 8: ("GPL-3.0", "text", None), 9: ("GPL-3.0", "directory", ""),
    }


def test_usual_wordings(spark):
    # Notices as source files carry them, with made-up holders.
    gpl = "/*\n * This program is free software{} you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation{} either version {} of the License, or\n * (at your option) any later version.\n */\nint x;"
    bsd = "# Copyright 2020 Foo\n# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are met:\n"
    wanted = [
        ("MIT", "# SPDX-License-Identifier: MIT\nx = 1"), ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-or-later"), ("Apache-2.0 OR MIT", "SPDX-License-Identifier: Apache-2.0 OR MIT"),
        ("Apache-2.0", "Copyright 2020 Foo. Licensed under the Apache License, Version 2.0"), ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"),
        ("GPL-1.0", "GNU GENERAL PUBLIC LICENSE"), ("GPL-3.0", gpl.format(":", "", ",", 3)), ("GPL-2.0", gpl.format(";", "", ";", 2)), ("LGPL-2.1", gpl.format(";", "Lesser ", ";", 2.1)),
        ("BSD-2-Clause", bsd), ("BSD-3-Clause", bsd + "#\n# Neither the name of Foo nor the names of its contributors may be used to endorse or promote\n# products derived from this software without specific prior written permission."),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0."), ("MIT", "This project is licensed under the MIT License - see the LICENSE file for details."),
        ("GPL-3.0", "License: GPLv3"), ("CC-BY-SA-4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."), ("AGPL-3.0", "License: GNU AGPL version 3"),
        (None, "Copyright 2020 Foo. All rights reserved."), (None, "The driving license, version 3, was lost."), (None, "SPDX-License-Identifier: NONE"),
    ]
    files = spark.createDataFrame([(i, f"{i}/x.c", text) for i, (_, text) in enumerate(wanted)], "doc_id long, path string, text string")
    got = {r.doc_id: r.license for r in file_licenses(files).collect()}
    assert [(got[i], text) for i, (_, text) in enumerate(wanted)] == wanted


def test_whole_texts_of_licence_files(spark):
    texts = [(name, f"Copyright (c) 2020 Foo Inc.\n\n{text}") for name, text in full_texts()]
    # Without their titles and first sentences, only the rest of the text tells.
    texts += [(name, text[len(text) // 3:]) for name, text in full_texts() if name in ("Apache-2.0", "MIT", "BSD-2-Clause", "MPL-2.0")]
    files = spark.createDataFrame([(i, f"{i}/LICENSE", text) for i, (_, text) in enumerate(texts)], "doc_id long, path string, text string")
    got = {r.doc_id: r.license for r in file_licenses(files).collect()}
    assert [got[i] for i in range(len(texts))] == [name for name, _ in texts]


def test_unknown_licence_files_end_inheritance(spark):
    # A made-up tree with an MIT root and two parts under other terms.
    files = [
        (1, "LICENSE", "Released under the MIT License."), (2, "a.c", "x"), (3, "vendor/x/LICENSE", "Proprietary. All rights reserved."),
        (4, "vendor/x/deep/b.c", "x"), (5, "vendor/c.c", None), (6, "vendor/y/LICENSE", " \n"), (7, "vendor/y/d.c", ""),
    ]
    got = {r.doc_id: (r.license, r.basis, r.licensed_path) for r in file_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    inherited, unknown = ("MIT", "directory", ""), (None, "unknown", "vendor/x")
    assert got == {1: ("MIT", "text", None), 2: inherited, 3: unknown, 4: unknown, 5: inherited, 6: inherited, 7: inherited}


def test_choices_and_denials(spark):
    wanted = [
        ("Apache-2.0 OR MIT", "Licensed under either of Apache License, Version 2.0 or MIT license at your option."),
        ("GPL-2.0 OR MIT", "This file is available under the GNU General Public License, version 2, or the MIT License."),
        ("GPL-2.0", "Licensed under the GNU General Public License, version 2 or any later version."),
        (None, "This file is NOT licensed under the MIT License."), (None, "// It is no longer distributed\n// under the terms of the Apache License, Version 2.0."),
        ("ISC", "Not licensed under the MIT License. Use it under the ISC License."),
    ]
    files = spark.createDataFrame([(i, f"{i}/x.c", text) for i, (_, text) in enumerate(wanted)], "doc_id long, path string, text string")
    got = {r.doc_id: r.license for r in file_licenses(files).collect()}
    assert [(got[i], text) for i, (_, text) in enumerate(wanted)] == wanted


def test_empty_table(spark):
    assert file_licenses(spark.createDataFrame([], "doc_id long, path string, text string")).count() == 0


def test_paths_are_found_once(spark):
    found = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def path(number):
        found.add(1)
        return f"a/{number}.txt" if number else "LICENSE"

    files = spark.range(5).select(F.col("id").alias("doc_id"), path("id").alias("path"), F.lit("Released under the MIT License.").alias("text"))
    assert file_licenses(files).where("license = 'MIT'").count() == 5
    assert found.value == 5
