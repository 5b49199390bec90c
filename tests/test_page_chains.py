"""Long, circular and joining page chains, against a plain walk."""

from __future__ import annotations

import json

from keelson.sources.api import follow_chains


def test_chains_follow_links_to_the_end_or_the_first_repeat(spark):
    # Made-up pages: 0..299 end in a circle back to 40, 300 joins it at 100, 301 links to itself, 302 leads nowhere.
    following = {k: k + 1 for k in range(299)} | {299: 40, 300: 100, 301: 301, 302: 999}
    starts = {0, 300, 301, 302}
    url = lambda k: f"http://pages.test/{k}" + ("" if k in starts else f"?cursor={k}")
    rows = [(k, url(k), json.dumps({"next_page_url": url(n)}), f"seed{k}", k) for k, n in following.items()]
    pages = spark.createDataFrame(rows, "response_id long, request_url string, body string, seed_key string, fetched_at long")
    want = set()
    for start in starts:
        page, seen = start, []
        while page in following and page not in seen:
            want.add((start, page, len(seen), f"seed{page}"))
            seen.append(page)
            page = following[page]
    got = [tuple(row) for row in follow_chains(pages).collect()]
    assert len(got) == len(want) and set(got) == want
    short = {tuple(row) for row in follow_chains(pages, max_hops=5).collect()}
    assert short == {row for row in want if row[2] <= 5}
