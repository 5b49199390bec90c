"""Fill-in-the-middle texts: exact round trips and a comparison with plain slicing."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from keelson.llm import fill_middle

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab<PSM>é漢😀\n"), max_size=30), st.data())
def test_any_cut_is_restored(text, data):
    ends = sorted(data.draw(st.tuples(*[st.integers(0, len(text))] * 2)))
    for form in ("plain", "psm", "spm"):
        if form != "plain" and re.search("<[PSM]>", text):
            continue
        written = fill_middle.rearrange(text, form, *ends).text()
        assert fill_middle.restore(written.encode(), form).text() == text


def test_cutting_splits_pieces_without_copying():
    data = b"abcdef"
    whole = fill_middle.PieceTable.of(data) + fill_middle.PieceTable.of(b"gh")
    parts = whole.cut(0, 2, 7)
    assert [part.text() for part in parts] == ["", "ab", "cdefg", "h"]
    assert parts[1].pieces[-1].buffer is data and len(parts[2]) == 5


def test_documents_equal_plain_slicing(spark):
    # Made-up texts, some with sentinels inside.
    texts = [None, "", "a", "<P> inside", "no <M", "漢字 😀 é" * 7, "word " * 200_000, *(f"text {k} of many" for k in range(300))]
    rows = [(7 * k, t, "clash", -1) for k, t in enumerate(texts)] + [(14, "a", "clash", -1), (None, "b", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    got = fill_middle.fill_in_middle(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for k, text in enumerate(texts):
        text, row = text or "", by_id[7 * k]
        h = [int(sha(f"1:{7 * k}")[at : at + 8], 16) for at in (0, 8, 16, 24)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        plain = not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        cuts = (None, None) if plain else (a, b - a)
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (len(text), form, *cuts)
        assert (row.text, row.output_sha256, row.restored_sha256) == (output, sha(output), sha(text))
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0
