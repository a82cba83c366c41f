"""Licences named or quoted in texts, recognised sentence by sentence.

A text's sentences are normalised (lower case, words only, numbers as ``#``) and
looked up among known licence sentences. The identifiers found, in the order of
the text, are then matched against rules: each rule is a sequence of identifiers
and names a licence, and longer sequences are tried first. Comment marks at the
edges of lines count as blanks, so headers of source files are read like prose. So the MIT licence's
full text counts once, and as MIT, though its sentences also occur elsewhere.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitbook.llm.frames import map_batches
from splitbook.llm.tokens import documents_with_text

GNU = {"gpl": "gnu general public license", "lgpl": "gnu lesser general public license", "agpl": "gnu affero general public license"}


def _free_software(licence: str) -> list[str]:
    """The grant of a GNU header: one sentence after a semicolon, or the part that follows "free software:"."""
    terms = f"you can redistribute it and or modify it under the terms of the {licence}"
    published = "as published by the free software foundation"
    grants = [
        f"{terms} {published} either version # of the license or at your option any later version",
        f"{terms} {published} version # of the license",
        f"{terms} version # {published}",
        f"{terms} version # only {published}",
    ]
    return [start + grant for start in ("", "this program is free software ", "this library is free software ") for grant in grants]


CREATIVE = {
    "cc-by": "attribution",
    "cc-by-sa": "attribution sharealike",
    "cc-by-nc": "attribution noncommercial",
    "cc-by-nd": "attribution noderivatives",
    "cc-by-nc-sa": "attribution noncommercial sharealike",
    "cc-by-nc-nd": "attribution noncommercial noderivatives",
}
#: What notices call a licence, by the identifier of the notice.
NAMES = {
    "apache-notice": ["apache license version #", "apache license #", "apache # license", "apache #"],
    "mit-notice": ["mit license", "mit"],
    "mit-apache-notice": ["mit or apache #", "mit or apache # license"],
    "isc-notice": ["isc license", "isc"],
    "bsd-notice": ["bsd license"],
    "bsd-clauses-notice": ["bsd # clause license", "bsd # clause", "# clause bsd license", "bsd # clause new or revised license"],
    **{
        f"{name}-notice": [
            *(f"{full}{number}" for full in (licence, f"gnu {name}", name) for number in (" version #", " #")),
            *(f"{name} # {versions}" for versions in ("license", "only", "or later")),
        ]
        for name, licence in GNU.items()
    },
    "mpl-notice": ["mozilla public license version #", "mozilla public license #", "mpl #"],
    "epl-notice": ["eclipse public license version #", "eclipse public license #", "epl #"],
    "boost-notice": ["boost software license version #", "boost software license #", "bsl #"],
    "unlicense-notice": ["unlicense"],
    **{
        name: [
            *(f"{name.replace('-', ' ')} #{end}" for end in ("", " license")),
            *(f"creative commons {terms} #{end}" for end in (" international license", " license", " international")),
        ]
        for name, terms in CREATIVE.items()
    },
}
SUBJECTS = ["project", "software", "work", "program", "library", "package", "repository", "code"]
#: Where a notice sends the reader for the full text.
POINTERS = ["", *(f" see {file} for details" for file in ("license", "license md", "the license file", "the license md file", "the license license file"))]


def _notices(names: list[str]) -> list[str]:
    """Sentences that put something under the licence of these names."""
    starts = ["licensed under", "released under", "distributed under", *(f"this {subject} is licensed under" for subject in SUBJECTS)]
    sentences = [
        f"{start}{article} {name}{pointer}" for start in starts for article in ("", " the", " a") for name in names for pointer in POINTERS
    ]
    return sentences + [f"spdx license identifier {name}" for name in names]


#: Known sentences in normalised form, by identifier.
SENTENCES = {
    "apache-header": [
        "licensed under the apache license version # the license you may not use this file except in compliance with the license",
        "the asf licenses this file to you under the apache license version # the license you may not use this file except in compliance with the license",
    ],
    "apache-grant": ["you may not use this file except in compliance with the license"],
    "apache-copy": [
        "you may obtain a copy of the license at http www apache org licenses license #",
        "you may obtain a copy of the license at https www apache org licenses license #",
        "you may obtain a copy of the license at",
    ],
    "apache-address": ["http www apache org licenses license #", "https www apache org licenses license #"],
    "mit-grant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"
    ],
    "mit-condition": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "isc-grant": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"
    ],
    "bsd-grant": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
    ],
    "bsd-binary": [
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"
    ],
    "bsd-names": [
        f"neither the name of {holder} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"
        for holder in ("the copyright holder", "the copyright holders", "the author", "the organization")
    ],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "free-software": ["this program is free software", "this library is free software"],
    **{f"{name}-free": _free_software(licence) for name, licence in GNU.items()},
    "mpl-header": ["this source code form is subject to the terms of the mozilla public license v #"],
    "epl-header": [
        f"this program and the accompanying materials are made available under the terms of the eclipse public license {rest}"
        for rest in (
            "# which is available at https www eclipse org legal epl #",
            "# which accompanies this distribution and is available at http www eclipse org legal epl # html",
            "#",
        )
    ],
    "unlicense-grant": ["this is free and unencumbered software released into the public domain"],
    "reserved": ["all rights reserved"],
    **{name: _notices(names) for name, names in NAMES.items()},
}
#: Licence, whether it is named with the version found (at ``{}``, or else at the end), and the sequence of identifiers that shows it.
RULES = [
    ("Apache", True, ("apache-header", "apache-copy", "apache-address")),
    ("Apache", True, ("apache-header", "apache-copy")),
    ("Apache", True, ("apache-header",)),
    ("Apache", True, ("apache-notice", "apache-grant", "apache-copy", "apache-address")),
    ("Apache", True, ("apache-notice", "apache-grant", "apache-copy")),
    ("Apache", True, ("apache-notice", "apache-grant")),
    ("Apache", True, ("apache-notice",)),
    ("MIT", False, ("mit-notice", "mit-grant", "mit-condition")),
    ("MIT", False, ("mit-grant", "mit-condition")),
    ("MIT", False, ("mit-notice",)),
    ("MIT OR Apache", True, ("mit-apache-notice",)),
    ("ISC", False, ("isc-grant",)),
    ("ISC", False, ("isc-notice",)),
    *(
        (licence, False, (*before, "bsd-grant", "bsd-source", *rest))
        for before in (("reserved",), ())
        for licence, rest in (("BSD-3-Clause", ("bsd-binary", "bsd-names")), ("BSD-2-Clause", ("bsd-binary",)), ("BSD", ()))
    ),
    ("BSD", False, ("bsd-notice",)),
    ("BSD-{}-Clause", True, ("bsd-clauses-notice",)),
    ("GPL", True, ("gpl-notice",)),
    *((name.upper(), True, sequence) for name in GNU for sequence in (("free-software", f"{name}-free"), (f"{name}-free",))),
    ("LGPL", True, ("lgpl-notice",)),
    ("AGPL", True, ("agpl-notice",)),
    *((name, True, (f"{name.lower()}-{kind}",)) for name in ("MPL", "EPL") for kind in ("header", "notice")),
    ("BSL", True, ("boost-notice",)),
    ("Unlicense", False, ("unlicense-grant",)),
    ("Unlicense", False, ("unlicense-notice",)),
    *((name.upper(), True, (name,)) for name in CREATIVE),
    ("All rights reserved", False, ("reserved",)),
]
#: Every known sentence has one of these; texts without any need no look at their sentences.
SIGNS = "licens|reserved|permission|redistribut|free software|public domain|distributed under|released under"

#: Ends at a mark before white space, but not in "v. 2.0", or at an empty line.
_SENTENCE = re.compile(r"(?:[^.!?:\n]|[.!?:](?!\s|$)|(?<=\b[vV])\.(?=\s+\d)|\n(?!\s*\n))+[.!?:]?")
_COMMENT = re.compile(r"^[ \t]*(?:<!--|--+|//+!?|/?\*+/?|[#;%>]+|\(\*|\.\.|dnl\b|rem\b)|(?:\*+[/)]|-->)[ \t]*$", re.I | re.M)
#: The colon of this tag ends no sentence.
_TAG = re.compile(r"(?<=SPDX-License-Identifier):", re.I)
_LINE = re.compile(r"[^\n]+")
_NUMBER = re.compile(r"v?\d+(?:\.\d+)*")


def normalised(sentence: str) -> tuple[str, str | None]:
    """The sentence as it is looked up, and the first number in it."""
    low = sentence.lower()
    number = _NUMBER.search(low)
    return " ".join(re.findall(r"[^\W\d_]+|#", _NUMBER.sub(" # ", low))), number and number[0].lstrip("v")


_KNOWN = {form: name for name, forms in SENTENCES.items() for form in forms}
#: Every beginning of a known sentence, by words.
_BEGINNINGS = {" ".join(words[:n]) for words in map(str.split, _KNOWN) for n in range(len(words) + 1)}


def _known_lines(text: str, start: int, end: int) -> list[tuple[str, str | None, int, int]]:
    """Known sentences that begin and end with a line between two offsets; lines of their own may lack a full stop."""
    lines = [line.span() for line in _LINE.finditer(text, start, end)]
    found, at = [], 0
    while at < len(lines):
        longest = None
        for last in range(at, len(lines)):
            form, number = normalised(text[lines[at][0] : lines[last][1]])
            if form in _KNOWN:
                longest = last, (_KNOWN[form], number, lines[at][0], lines[last][1])
            if form not in _BEGINNINGS:
                break
        if longest:
            found.append(longest[1])
        at = longest[0] + 1 if longest else at + 1
    return found


def _named(licence: str, version: str | None) -> str:
    if version is None:
        return licence
    if licence.lower() in GNU:
        version = version.removesuffix(".0")  # "version 3" and "3.0" are one licence
    return licence.format(version) if "{}" in licence else f"{licence}-{version}"


def recognised(text: str) -> list[tuple[str, int, int]]:
    """Licences of a text, each with the offsets of its first and last sentence."""
    text = _COMMENT.sub(lambda mark: " " * len(mark[0]), text)
    text = _TAG.sub(" ", text)
    found: list[tuple[str, str | None, int, int]] = []
    for sentence in _SENTENCE.finditer(text):
        if re.search(SIGNS, " ".join(sentence[0].lower().split())):
            form, number = normalised(sentence[0])
            found += [(_KNOWN[form], number, *sentence.span())] if form in _KNOWN else _known_lines(text, *sentence.span())
    out, at = [], 0
    names = tuple(f[0] for f in found)
    rules = sorted(RULES, key=lambda r: -len(r[2]))
    while at < len(found):
        for licence, versioned, sequence in rules:
            if names[at : at + len(sequence)] == sequence:
                last = found[at + len(sequence) - 1]
                version = next((f[1] for f in found[at : at + len(sequence)] if f[1]), None) if versioned else None
                out.append((_named(licence, version), found[at][2], last[3]))
                at += len(sequence)
                break
        else:
            at += 1  # a sentence that shows no licence by itself
    return out


def licences(docs: DataFrame) -> DataFrame:
    """``doc_id, licence, start, end``: each licence found in each text, with its character offsets.

    Null and empty texts give no row; a licence that a text names twice gives two
    rows, and repeated documents give theirs again.
    """

    def work(batch: pa.RecordBatch) -> dict:
        rows = [
            (doc_id, *found)
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
            for found in recognised(text)
        ]
        columns = list(zip(*rows)) if rows else [()] * 4
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
        return {n: pa.array(c, k) for n, c, k in zip(("doc_id", "licence", "start", "end"), columns, kinds)}

    signed = documents_with_text(docs).filter(F.col("text").rlike(f"(?i){SIGNS.replace(' ', chr(92) + 's+')}"))
    return map_batches(signed, work, "doc_id long, licence string, start long, end long")
