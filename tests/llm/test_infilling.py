"""Fill-in-the-middle texts against direct slicing; all texts are made up."""

from __future__ import annotations

import hashlib
import random

from splitbook.llm import infilling
from splitbook.llm.infilling import FramedText

SCHEMA = "doc_id long, text string, n long, form int"


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return "plain", text, None
    if h4 % 100 < 20:
        return "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", a
    return "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", a


def test_outputs_equal_direct_slicing_and_restore_the_text(spark):
    texts = [None, "", "a", "has <M> inside", "naïve 😀 ́x\n" * 9000, "<P", "word " * 30, "word " * 30]
    rows = [(i, texts[i % len(texts)], 0, 0) for i in range(200)] + [(None, "no id", 0, 0), (3, texts[3], 0, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    outputs = infilling.fill_in_middle(docs).collect()
    assert len(outputs) == len(rows)
    text_of = {r[0]: r[1] for r in rows}
    forms = set()
    for row in outputs:
        form, output, prefix = expected(row["doc_id"], text_of[row["doc_id"]])
        forms.add(form)
        made = FramedText(row["output_starts"], [bytes(f) for f in row["output_frames"]])
        assert (row["form"], "".join(made.read()), row["prefix_chars"]) == (form, output, prefix)
        assert "".join(infilling.restored(made, form)) == (text_of[row["doc_id"]] or "")
    assert forms == {"plain", "psm", "spm"}
    digests = {r["doc_id"]: r for r in infilling.digests(infilling.fill_in_middle(docs)).collect()}
    assert digests[4]["restored_sha256"] == hashlib.sha256(texts[4].encode()).hexdigest()
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_any_span_is_read_from_the_frames_it_touches():
    draw = random.Random(1)
    text = "".join(draw.choices("aé😀<P>", k=997))
    framed = FramedText.of([text[:10], "", text[10:]], frame_chars=100)
    assert len(framed.frames) == 10 and len(framed) == 997
    for _ in range(200):
        a, b = sorted(draw.choices(range(998), k=2))
        assert "".join(framed.read(a, b)) == text[a:b]
        assert framed.find("<P>", a) == text.find("<P>", a)
    damaged = FramedText(framed.starts, [b"unread" if i != 5 else f for i, f in enumerate(framed.frames)])
    assert "".join(damaged.read(510, 590)) == text[510:590]
