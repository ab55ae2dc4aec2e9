"""Licence families that are easily mixed up, narrow lines, and probabilities that tell sure from doubtful texts."""

from __future__ import annotations

from parcelreel.llm.licences import find_licences

GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
         "files, to deal in the Software without restriction").split()
CASES = {
    "Licensed under the Eclipse Public License 2.0.": "EPL",
    "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0": "GPL",
    "This server is licensed under the GNU Affero General Public License, version 3.": "AGPL",
    "The MIT licensed three patents to the company.": "unknown",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.": "ISC",
    "This is free and unencumbered software released into the public domain.": "Unlicense",
    "Released under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "Licensed under CC BY-NC 4.0.": "CC",
    "SPDX-License-Identifier: MIT": "MIT",
    "Use is subject to the Mozilla Public License 2.0.": "MPL",
    "This tool is licensed under the GNU\nGeneral Public License, version 3.": "GPL",
}


def wrapped(width: int) -> str:
    lines = [""]
    for word in GRANT:
        lines[-1:] = [f"{lines[-1]} {word}".strip()] if len(lines[-1]) + len(word) < width else [lines[-1], word]
    return "\n".join(lines)


def test_families_and_probabilities(spark):
    texts = [*CASES, "Her old license came from another state.", *(f"A tool for maps.\n\n{wrapped(width)}." for width in (24, 36, 50, 72))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in find_licences(rows).collect()}
    assert [found[i]["family"] if i in found else None for i in range(len(texts))] == [*CASES.values(), "unknown", *["MIT"] * 4]
    assert all(found[i]["line_no"] == 2 for i in range(len(CASES) + 1, len(texts)))
    doubtful, sure = found[len(CASES)]["probability"], found[0]["probability"]
    assert doubtful < sure - 0.1 and len({round(r["probability"], 3) for r in found.values()}) > 3
