"""Main text of pages with broken markup and with unusual prose."""

from __future__ import annotations

import random

import pytest

from keelson.llm import main_text


@pytest.mark.parametrize("odd", ["<![foo]>", "<![", "<![CDATA[ x ]]>", "<!x", "<!DOCTYPE [", "<?php", "</", "<![if !IE]>"])
def test_broken_declarations_do_not_end_the_page(odd):
    assert main_text.main_text(f"<article><p>Before it.</p>{odd}").startswith("Before it.")
    if odd.endswith(">"):
        assert main_text.main_text(f"<article>a{odd}b</article>") in ("ab", "a\n\nb")


def test_random_markup_raises_no_error():
    rng = random.Random(4)
    parts = ["<", ">", "!", "[", "]", "-", "--", "/", "?", "&", "#", ";", "x", "p", "article", "script", "style", "=", "'", '"', " ", "\x00", "é", "DOCTYPE", "CDATA"]
    for _ in range(20_000):
        assert isinstance(main_text.main_text("".join(rng.choices(parts, k=rng.randint(1, 30)))), str)


def test_article_sentences_that_repeat_rare_words_are_kept():
    # Made-up prose.
    usual = "This is the text of the page and it is long enough to be judged by the words that are in it. " * 3
    rare = "Aivi leaition. " + "Aivi " * 300 + "leaition."
    assert main_text.main_text(f"<article><p>{usual}</p><p>{rare}</p><p>{usual}</p></article>").split("\n\n")[1] == rare
