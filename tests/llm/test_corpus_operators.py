"""Corpus operators against plain-Python versions on small made-up texts, odd rows included."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import (
    components, main_text, mixing, order_minhash, packing, quality_votes, repeated_passages, simhash, token_counts, toxicity, url_lists,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, begin int"


def _texts() -> list[str | None]:
    """Made-up prose with copies, near copies, shared passages and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = text(60), text(120)
    near = [base.replace(base.split()[k], "changed", 1) for k in range(3, 50)]
    odd = [None, "", " \n\t ", "one", "two words", "a b  c\n\nd %%% <|endoftext|> x", "word " * 3000, text(20_000)]
    return [*(text(rng.randint(1, 300)) for _ in range(60)), *(f"{text(15)} {passage}\n{text(9)}" for _ in range(20)), *[base] * 30, *near, *odd]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(3 * k, t, "en", None if k % 9 == 0 else f"s{k % 4}", len(t or ""), 1, 2) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("bucket_rows", [20_000, 3])
def test_simhash_groups_equal_all_pairs(docs, texts, bucket_rows):
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs, bucket_rows=bucket_rows).collect()}
    prints = np.array([simhash.simhash(t) for t in texts]).view(np.uint64)
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in np.flatnonzero(np.bitwise_count(prints ^ prints[a]) <= 4):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert [got[3 * k].component_id for k in range(len(texts))] == [3 * g for g in group]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(100, 101), (5, 5)], "a long, b long")
    got = dict(components.connected_components(links).collect())
    assert got == {**{k: 1 for k in range(2, 61)}, 101: 100}


def test_fingerprints_follow_edits(docs, texts):
    got = {r.doc_id: r for r in order_minhash.compare_with_edits(docs).collect()}
    for k, text in enumerate(texts):
        text, following = text or "", texts[k - 1] or ""
        edited = order_minhash.spliced(text, following)
        row = got[3 * k]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_edited == order_minhash.likeness(order_minhash.signature(text), order_minhash.signature(edited))
    text = texts[20] * 3
    swapped = text[len(text) // 2 :] + text[: len(text) // 2]
    signature = order_minhash.signature(text)
    assert order_minhash.likeness(signature, order_minhash.signature(text[:-5])) > order_minhash.likeness(signature, order_minhash.signature(swapped))


def test_url_rules_equal_a_plain_search(spark):
    urls = [None, "", "no scheme", "http://net/", "https://A.Example.NET/en/x?y", "http://example.net", "http://x.org/fr/#a", "http://notexample.com/de/", "http://b.example.com/de/1"]
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls * 2)], "page_id int, url string, note string")
    rules = spark.createDataFrame(url_lists.RULES, "verdict string, host string, path string")
    for row in url_lists.judge_urls(pages, rules).collect():
        host, path = re.fullmatch(r"(?s).*?://([^/?#]*)([^?#]*).*", row.url).groups() if row.url and "://" in row.url else ("", "")
        host = host.lower()
        fits = [(len(h + p), h + p, v) for v, h, p in url_lists.RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_bloom_filter_never_misses_a_listed_key(spark):
    words = url_lists.bloom_words(spark.range(5000).select(F.xxhash64("id").alias("hash")))
    hashes = spark.range(50_000).select(F.xxhash64("id")).toPandas().iloc[:, 0].to_numpy()
    found = url_lists.listed(words, hashes)
    assert found[:5000].all() and found[5000:].mean() < 0.05


def test_main_text_keeps_the_article_only():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body class="has-sidebar"><nav><a href=#>Home</a></nav>
      <div class="ad">Buy it now</div><article><header><h1>Big &amp; small</h1></header><p><b>First&nbsp;line<br>goes on.<p>Ti.
      <aside>See also</aside><p>a &lt; b</p><form><input>Search</form></article><section id="comments"><p>Nice post, I read it to the end and liked it.</p></section>
      <footer>&copy; x</footer>"""
    assert main_text.main_text(page) == "Big & small\n\nFirst line goes on.\n\nTi.\n\na < b"
    long = "This is the text of a page that does not mark its article, and it is long enough to be judged by itself."
    assert main_text.main_text(f"<body><div><a href=#>Start</a></div><div>{long}</div><p>Yes.</p><p>{long}</p>") == f"{long}\n\nYes.\n\n{long}"
    assert main_text.main_text(None) == main_text.main_text("") == ""


#: Made-up paragraphs for the page tests.
PROSE = "This is the first part of the text, and it is long enough to be judged by the words that are in it."
MORE = "The second part of the text follows on from the first, and it is as long as that one was to the reader."


@pytest.mark.parametrize("tag", ["main", "div"])
def test_main_text_beside_a_small_article_is_kept(tag):
    page = f"<body><{tag}><p>{PROSE}</p><article><h3>Other news</h3></article><p>Yes.</p><p>{MORE}</p></{tag}>"
    text = main_text.main_text(page).split("\n\n")
    assert [block for block in text if block != "Other news"] == [PROSE, "Yes.", MORE]


def test_main_text_leaves_out_link_lists_and_word_lists_inside_an_article():
    links = "<ul><li><a href=#>One more story</a></li><li><a href=#>Another story</a></li></ul>"
    tags = "shoes boots sandals trainers slippers heels laces soles leather suede canvas cotton wool " * 3
    page = f"<article><h1>Title</h1><p><a href=#>Jo Doe</a></p><p>{PROSE}</p><p>Yes.</p><div>{tags}</div><pre>{tags}</pre><p>{MORE}</p><h2>Read on</h2>{links}</article>"
    assert main_text.main_text(page).split("\n\n") == ["Title", PROSE, "Yes.", tags.strip(), MORE]


@pytest.mark.parametrize("tag", ["article", "main"])
def test_main_text_judges_named_sections_of_an_article_by_their_text(tag):
    page = f"""<{tag}><h1>Title</h1><section id="related-work"><h2>Related work</h2><p>{PROSE}</p><p>Yes.</p></section>
      <h2 id="social-impact">Social impact</h2><div id="notice-period">{MORE}</div><h2 id="comments-on-law">On law</h2><p>{PROSE}</p>
      <div class="share">Share this</div><div class="related"><h3>Read on</h3><a href=#>Another story</a></div>
      <div id="comments"><p>{MORE}</p></div></{tag}>"""
    assert main_text.main_text(page).split("\n\n") == ["Title", "Related work", PROSE, "Yes.", "Social impact", MORE, "On law", PROSE]


def test_main_text_keeps_languages_without_listed_words():
    # Made-up Finnish and Russian paragraphs.
    finnish = "Talvella järvi jäätyy ja lapset luistelevat siellä joka päivä, kunnes kevät tulee ja jää sulaa pois."
    russian = "Зимой озеро замерзает, и дети катаются там каждый день, пока не придёт весна и лёд не растает совсем."
    for text in (finnish, russian):
        for tag in ("article", "div"):
            assert main_text.main_text(f"<{tag}><p>{text}</p><p>{text}</p></{tag}>") == f"{text}\n\n{text}"


def test_token_counts_and_pieces_equal_the_tokenizer(docs, texts):
    from tokenizers import Tokenizer

    path = token_counts.tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    ids = {3 * k: tokenizer.encode(t or "", add_special_tokens=False).ids for k, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, path).collect()} == {k: len(x) for k, x in ids.items()}
    sequences, pieces = collections.defaultdict(list), collections.defaultdict(list)
    rows = packing.pack_documents(docs, path, 512).collect()
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append(row)
    for doc_id, own in pieces.items():
        data, at = np.array([*ids[doc_id], 0], "<u4"), 0
        for k, row in enumerate(sorted(own, key=lambda r: r.piece)):
            assert (row.piece, row.start, row.ids_crc32) == (k, at, zlib.crc32(data[at : at + row.length].tobytes()))
            assert k == 0 or row.length == 512
            at += row.length
        assert at == len(data)
    for spans in sequences.values():
        ends = np.cumsum([length for _, length in sorted(spans)])
        assert [offset for offset, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 512
    in_one_task, _ = packing.best_fit(np.array([r.length for r in rows]), 512)
    assert len(sequences) <= 1.02 * (in_one_task.max() + 1)


def test_severity_model_separates_held_out_texts():
    rng = random.Random(1)
    # Made-up insults among neutral words.
    insults, words = ["fool", "crook", "villain"], [f"w{k}" for k in range(300)]
    make = lambda bad: " ".join(rng.choices(words, k=80) + rng.choices(insults, k=bad))
    grades = [rng.choice([0, 0, 0, 2, 6]) for _ in range(600)]
    texts = [make(g) for g in grades]
    model = toxicity.train(texts[:400], [int(g > 0) for g in grades[:400]])
    reached = [model.reaching(t) for t in texts[400:]]
    assert np.mean([(p[0] >= 0.2) == (g > 0) for p, g in zip(reached, grades[400:])]) > 0.97
    mean = lambda grade: np.mean([p.sum() for p, g in zip(reached, grades[400:]) if g == grade])
    assert mean(0) < mean(2) < mean(6)
    assert toxicity.train(["a"], [0]).reaching(None)[0] < 0.01


def test_repeated_passages_equal_a_plain_search(docs, texts):
    got = {r.doc_id: r for r in repeated_passages.without_repeats(docs).collect()}
    seen: set[tuple[str, ...]] = set()
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        row = got[3 * k]
        assert (row.n_words, row.n_removed) == (len(words), sum(gone))
        assert row.text == (" ".join(w for w, g in zip(words, gone) if not g) if any(gone) else text)


def test_mix_reaches_its_targets(docs, texts):
    placed, spans = mixing.mix_sources(docs, block=64)
    rows = placed.join(spans.groupBy("source_no", "begin").agg(F.sum("words").alias("taken")), ["source_no", "begin"], "left").where("size > 0")
    by_source = rows.groupBy("source_no").agg(F.sum("taken"), F.first("target"), F.max(F.col("taken") / F.col("size"))).collect()
    assert len(by_source) == 5
    assert all(0 <= target - taken < 1 and most <= 2 for _, taken, target, most in by_source)
    assert mixing.source_targets([10, 10, 10]) == [20, 50 / 3, 25 / 3]
    again = mixing.mixed_documents(docs).agg(F.sum(F.regexp_count("text", F.lit(WORD.pattern)))).first()[0]
    assert again == sum(row[1] for row in by_source)


def test_schedule_equals_the_golden_ratio_sequence(spark):
    wanted, total = [700, 0, 250, 1, 49], 1000
    got = {(r.source_no, r["rank"]): r.slot for r in mixing.slot_schedule(spark, wanted).collect()}
    assert sorted(got) == [(k, rank) for k, n in enumerate(wanted) for rank in range(n)]
    given = [0] * len(wanted)
    for slot in range(total):
        point = slot * mixing.GOLDEN % 2**64 / 2**64
        source = next(k for k in range(len(wanted)) if point < sum(wanted[: k + 1]) / total)
        if given[source] < wanted[source]:
            assert got[source, given[source]] == slot
        given[source] += 1
    assert all(slot >= total for (source, rank), slot in got.items() if rank >= given[source])


def test_every_stretch_of_the_mix_holds_all_sources(spark):
    rows = [(k, f"word{k} " * 40, f"s{k % 3}", 0) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    mixed = [r.source for r in mixing.mixed_documents(docs).collect()]
    share = lambda part, name: part.count(name) / len(part)
    for at in range(0, len(mixed) - 1000, 500):
        assert all(abs(share(mixed[at : at + 1000], name) - share(mixed, name)) < 0.08 for name in ("s0", "s1", "s2"))


def test_quality_counts_and_votes(docs, texts):
    got = {r.doc_id: r for r in quality_votes.judge_quality(docs).collect()}
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        count = collections.Counter(windows)
        covered = {at + step for at, window in enumerate(windows) if count[window] > 1 for step in range(3)}
        row = got[3 * k]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    patterns = [((1, -1, -1, -1, -1, -1), 900), ((0, -1, 0, -1, -1, -1), 80), ((-1, -1, 0, -1, -1, -1), 20)]
    prior, weights = quality_votes.estimate_reliability(patterns)
    odds = [prior + sum(w[v] for w, v in zip(weights, votes)) for votes, _ in patterns]
    assert odds[0] > 0 > max(odds[1:])


def test_a_rule_that_votes_bad_on_good_texts_too_loses_its_weight():
    # Three rules agree on 200 bad texts; the first one votes bad on a tenth of all texts, good or bad.
    good, bad = (-1, 1, 1, 1, -1, -1), (-1, 0, 0, 0, -1, -1)
    patterns = [(good, 720), ((0, *good[1:]), 80), (bad, 180), ((0, *bad[1:]), 20)]
    prior, weights = quality_votes.estimate_reliability(patterns)
    assert -0.1 < weights[0][0] <= 0 and all(w[0] < -3 for w in weights[1:4])
    assert prior + sum(w[v] for w, v in zip(weights, patterns[1][0])) > 0


def test_empty_tables_give_no_rows(no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.DEFAULT_TOKENIZER)
    for frame in (
        simhash.near_duplicate_groups(no_docs), order_minhash.compare_with_edits(no_docs), token_counts.token_counts(no_docs, path),
        packing.pack_documents(no_docs, path), repeated_passages.without_repeats(no_docs), mixing.mixed_documents(no_docs),
        quality_votes.judge_quality(no_docs), toxicity.severity(no_docs, toxicity.train([], [])),
    ):
        assert frame.count() == 0
