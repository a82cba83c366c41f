"""Corpus operators on small tables that the tests build; all texts are made up."""

from __future__ import annotations

import functools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitbook.llm import (
    decontamination,
    id_store,
    language,
    licences,
    packing,
    quality_rules,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from splitbook.llm.frames import shared_folder

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, `end` string"
ODD = [None, "", " ", "one", "\n\n  two  words \n", "Ärger, naïve 12 ½ ...", "word " * 5000, None]


def words(n, seed=0, stems=("ka", "lo", "mi", "ren", "tus", "vo", "sha", "pel")):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(stems, k=draw.randint(1, 4))) for _ in range(n))


def docs_of(spark, texts, ids=None, lang="xx", source="s"):
    ids = ids if ids is not None else range(len(texts))
    return spark.createDataFrame([(i, t, lang, source, 0, 0.0, "") for i, t in zip(ids, texts)], SCHEMA)


@pytest.fixture
def odd(spark):
    """Null, empty, blank and long texts, repeated rows, a null id, and columns named like results."""
    return docs_of(spark, [*ODD, "one", "one"], [*range(len(ODD)), 3, None])


def encoded(name, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, name))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_words_give_the_ids_of_whole_texts(name):
    from splitbook.llm.tokens import CachedEncoder

    encoder = CachedEncoder(os.path.join(TOKENIZERS, name), cached=50)
    # Made-up texts: white space at the edges, control characters, quotes, combining accents, spelled-out special tokens.
    texts = ["", " ", "a ", "\n", "a\tb c\t", "x\x01 y \x01z .\x01", "don't 'tis '' 's", "cafe\u0301 \u0301x", "<s> </s> a", "a  b", "a.\n.b\n'll x", words(300)]
    assert encoder.encode(texts) == encoder.plain(texts)
    assert encoder.encode(texts[::-1]) == encoder.plain(texts[::-1])


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_store_returns_what_was_written(spark, odd):
    rows = sorted(((r["doc_id"], r["text"]) for r in odd.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    ids = encoded("byte_bpe_50k.json", [t for _, t in rows])
    folder = shared_folder(spark, "test-store")
    id_store.write_store(odd, folder, os.path.join(TOKENIZERS, "byte_bpe_50k.json"), 2)
    asked = odd.select("doc_id").union(spark.createDataFrame([(777,)], "doc_id long"))
    got = id_store.read_store(spark, folder, asked).select("doc_id", "start", "n_tokens", F.crc32("ids")).collect()
    starts = np.cumsum([0, *map(len, ids)])
    want = [(d, int(s), len(i), crc(i)) for (d, _), s, i in zip(rows, starts, ids)]
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(3).integers(-(2**62), 2**62, 5000))
    table = id_store.PerfectHash.of(keys)
    assert sorted(table.numbers(keys).tolist()) == list(range(len(keys)))


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_packing_keeps_every_id_once(spark):
    texts = [*ODD, *(words(n, n) + "." for n in (10, 700, 3000))]
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rows = packing.packed(docs_of(spark, texts), file, 2, length=256).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["ids"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, ids in enumerate(encoded("word_bpe_49k.json", texts)):
        assert b"".join(p for _, p in sorted(pieces[i])) == np.array(ids, "<u4").tobytes()
    padding = 0
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist()
        size = sum(n for _, n in parts)
        assert size <= 256
        padding += 0 if size & (size - 1) == 0 else 256 - size
    assert padding <= 0.05 * sum(r["length"] for r in rows)


def test_best_cuts_are_the_cheapest():
    draw = random.Random(5)
    for _ in range(30):
        places = [0, *np.cumsum([draw.randint(1, 9) for _ in range(12)]).tolist()]
        penalties = [draw.randint(0, 5) for _ in places]
        cost = [0]
        for j in range(1, len(places)):
            cost.append(min(cost[i] + 10 - places[j] + places[i] + penalties[j] for i in range(j) if places[j] - places[i] <= 10))
        assert packing.best_cuts(places, penalties, 10)[0] == cost


def test_curve_neighbours_touch(spark):
    points = spark.range(512).select(*[(F.shiftright("id", 3 * i) % 8).cast("int").alias(f"c{i}") for i in range(3)])
    order = points.withColumn("at", sharding.hilbert_index([F.col(f"c{i}") for i in range(3)], 3)).orderBy("at").collect()
    assert [r["at"] for r in order] == list(range(512))
    assert all(sum(abs(a[i] - b[i]) for i in range(3)) == 1 for a, b in zip(order, order[1:]))


def test_shards_are_even_and_gapless(spark, odd):
    rows = sharding.sharded(odd.select("doc_id", "lang", "source", "n_chars"), ["lang", "source", "n_chars"], 4).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert sum(sizes.values()) == odd.count() and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    assert sharding.sharded(odd.select("doc_id", "lang").limit(0), ["lang"], 4).count() == 0


def test_longest_url_rule_decides(spark):
    rules = [("allow", "org/"), ("block", "example.org/en/1"), ("block", "b.net"), ("allow", "b.net/ok/")]
    urls = {
        "https://A.Example.org/en/123?q": ("block", "example.org/en/1"),
        "http://example.org/en/2": ("allow", "org/"),
        "http://notexample.org/en/1": ("allow", "org/"),
        "http://b.net": ("block", "b.net"),
        "http://x.b.net/ok/1#t": ("allow", "b.net/ok/"),
        "nonsense": ("allow", None),
        None: ("allow", None),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = url_filter.judged_urls(pages, rules).orderBy("page_id").collect()
    assert [(r["verdict"], r["rule"]) for r in got] == list(urls.values())
    assert (got[0]["host"], got[0]["path"], got[5]["host"]) == ("a.example.org", "/en/123", "")


def test_reworded_benchmark_passage_is_found(spark, odd):
    item = words(40, 9) + ". " + words(8, 10) + "."
    changed = " ".join(w for i, w in enumerate(item.split()) if i % 12)
    texts = [words(300, i) for i in range(30)] + [f"{words(200, 50)} {item} {words(90, 51)}", f"{words(90, 52)} {changed} {words(200, 53)}"]
    benchmark = spark.createDataFrame([(7, item), (8, words(40, 99)), (9, None), (10, "")], "item_id long, text string")
    found = decontamination.contaminated(docs_of(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(30, 7), (31, 7)}
    assert decontamination.contaminated(odd, benchmark).count() == 0
    assert decontamination.contaminated(odd, benchmark.limit(0)).count() == 0


def test_benchmark_passages_copied_into_many_documents_are_found(spark):
    often, always = words(40, 9), words(40, 11)
    texts = [f"{words(60, 100 + i)} {often if i % 3 == 0 else words(40, -i)} {words(50, 9000 + i)} {always}" for i in range(3000)]
    benchmark = spark.createDataFrame([(7, often), (8, always), (9, words(40, 99))], "item_id long, text string")
    found = decontamination.contaminated(docs_of(spark, texts), benchmark).collect()
    want = {(i, 8) for i in range(3000)} | {(i, 7) for i in range(0, 3000, 3)}
    assert {(r["doc_id"], r["item_id"]) for r in found} == want


def test_toxic_words_are_learned_from_documents(spark, odd):
    texts = [words(80, i) + (f" grumbel{'ase'[i % 3]} " + words(20, -i) if i % 4 == 0 else "") for i in range(200)]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)], "doc_id long, toxic int")
    chain = toxicity.train(docs, labels)
    held_out = toxicity.scored(docs, chain).filter("doc_id >= 150").collect()
    right = sum((r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in held_out)
    assert right >= 0.9 * len(held_out)
    spans = next(r for r in held_out if r["doc_id"] == 152)["spans"]
    assert any(texts[152][s["start"] : s["end"]].startswith("grumbel") for s in spans)
    assert toxicity.scored(odd, chain).filter("score between 0 and 1").count() == odd.count()
    assert toxicity.train(docs, labels.limit(0)).weights == {}


def test_languages_are_told_apart(spark, odd):
    other = ("sch", "ung", "keit", "ber", "zu", "ein")
    a = docs_of(spark, [words(40, i) for i in range(60)], lang="aa")
    b = docs_of(spark, [words(40, i, other) for i in range(60)], range(100, 160), lang="bb")
    models = language.train(a.union(b).filter("doc_id % 3 > 0"))
    got = language.identified(a.union(b).filter("doc_id % 3 = 0"), models).collect()
    assert all(r["lang_pred"] == ("aa" if r["doc_id"] < 100 else "bb") for r in got)
    rest = {r["doc_id"]: r["lang_pred"] for r in language.identified(odd, models).collect()}
    assert rest[0] == rest[1] == rest[2] == "und" and rest[5] != "und"


def test_rare_languages_have_a_limit_beside_many_texts(spark):
    common = docs_of(spark, [words(4, i) for i in range(20_000)], lang="common")
    rare = [docs_of(spark, [words(30, i, (a + "u", a + "ip", "o" + a))], [-i], lang=a) for i, a in enumerate("bcdfghjk", 1)]
    models = language.train(functools.reduce(DataFrame.union, rare, common))
    assert len(models.langs) == 9 and np.isfinite(models.usual).all()
    noise = docs_of(spark, ["bqxzbqxzb zbxqzbbx"])  # made up
    assert language.identified(noise, models).first()["doubtful"]


def test_quality_counts_and_adaptive_limits(spark, odd):
    assert quality_rules.text_counts("a b c x a b c\nq #\nq #\n\n") == (11, 11, 2, 1, 6, 0, 3)
    usual = [words(100, i) for i in range(40)]
    strange = [" ".join(f"{w}##" for w in words(100, 77).split())]
    got = {r["doc_id"]: r["kept"] for r in quality_rules.judged(docs_of(spark, usual + strange)).collect()}
    assert got == {i: i < 40 for i in range(41)}
    assert quality_rules.judged(odd).filter("kept").count() == 0


def test_near_duplicate_groups_match_brute_force(spark, odd):
    base = [words(120, i) for i in range(8)]
    texts = [*base, *base[:3], *(t + " end" for t in base[:4]), None, ""]
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    got = simhash.near_duplicate_groups(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [(r["fingerprint"], r["component_id"]) for r in got] == [(f"{p:016x}", g) for p, g in zip(prints, group)]
    assert simhash.near_duplicate_groups(odd).count() == odd.count()
    assert simhash.near_duplicate_groups(odd.limit(0)).count() == 0


def test_large_bands_lose_no_link(spark):
    close = [5 << 40 | 1 << i for i in range(30)]
    edges = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in close], "fp long"), block=7)
    linked = {x for r in edges.collect() for x in r}
    assert linked == set(close)


def test_licence_sentences(spark, odd):
    text = "Hi.\nLicensed under the Apache License, Version 2.0.\nReleased under the MIT License\nAll rights reserved."
    got = licences.licences(docs_of(spark, [text, None])).collect()
    assert [r["licence"] for r in got] == ["Apache-2.0", "MIT", "All rights reserved"]
    assert licences.licences(odd).count() == 0


GNU_HEADER = """This {0} is free software{1} you can redistribute it and/or modify
it under the terms of the GNU {2} as published by
the Free Software Foundation{3} either version {4} of the License, or
(at your option) any later version."""
CREATIVE = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
#: The notices that each licence's publisher gives for use in files.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.""",
    "GPL-2": GNU_HEADER.format("program", ";", "General Public License", ";", 2),
    "GPL-3": GNU_HEADER.format("program", ":", "General Public License", ",", 3),
    "LGPL-2.1": GNU_HEADER.format("library", ";", "Lesser General Public License", ";", 2.1),
    "AGPL-3": GNU_HEADER.format("program", ":", "Affero General Public License", ",", 3),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "CC-BY-4.0": CREATIVE.format(""),
    "CC-BY-SA-4.0": CREATIVE.format("-ShareAlike"),
    "CC-BY-NC-4.0": CREATIVE.format("-NonCommercial"),
    "CC-BY-ND-4.0": CREATIVE.format("-NoDerivatives"),
    "All rights reserved": "All rights reserved.",
}


@pytest.mark.parametrize("licence", HEADERS)
@pytest.mark.parametrize("mark", ["", "# ", "// ", " * ", "-- "])
def test_published_licence_headers(licence, mark):
    text = "\n".join((mark + line).rstrip() for line in ["Copyright 2020 A. Writer", *HEADERS[licence].splitlines()])
    text = f"/*\n{text}\n */\nimport os\n" if mark == " * " else f"{text}\n\nimport os\n"
    ((found, start, end),) = licences.recognised(text)
    assert found == licence and text[start:end].lstrip("#/*- \n").startswith(HEADERS[licence][:20])


BSD_CLAUSES = HEADERS["BSD"] + """

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
#: Short notices as projects write them, and the licence of each.
NOTICES = [
    ("This project is licensed under the MIT License - see the LICENSE file for details.", "MIT"),
    ("This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details", "MIT"),
    ("Licensed under the Apache License 2.0.", "Apache-2.0"),
    ("// SPDX-License-Identifier: MIT", "MIT"),
    ("# SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
    ("/* SPDX-License-Identifier: GPL-2.0-only */", "GPL-2"),
    ("// SPDX-License-Identifier: MIT OR Apache-2.0", "MIT OR Apache-2.0"),
    ("# SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
    ("Licensed under the BSD 3-Clause License.", "BSD-3-Clause"),
    (BSD_CLAUSES, "BSD-2-Clause"),
    (BSD_CLAUSES + """

3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.""", "BSD-3-Clause"),
    ("This software is licensed under GPLv3.", "GPL-3"),
    ("Licensed under the GNU General Public License v3.0", "GPL-3"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"),
    ("""This program and the accompanying materials are made
available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/""", "EPL-2.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", "CC-BY-NC-SA-4.0"),
    ("This work is licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
    ("The licence of the match was revoked under the old rules.", None),
    ("He was released under the bridge.", None),
]


@pytest.mark.parametrize("notice, licence", NOTICES)
def test_short_licence_notices(spark, notice, licence):
    found = licences.licences(docs_of(spark, [f"Some tool.\n\n{notice}\nint main;\n"])).collect()
    assert [r["licence"] for r in found] == ([licence] if licence else [])


def test_a_licence_sentence_has_one_meaning():
    forms = [form for forms in licences.SENTENCES.values() for form in set(forms)]
    assert len(forms) == len(set(forms))


def test_every_known_licence_sentence_has_a_sign():
    assert all(re.search(licences.SIGNS, form) for forms in licences.SENTENCES.values() for form in forms)
