"""The main text of web pages, by rules on blocks of text.

Markup that says what it is (navigation, footers, forms, adverts, comments) settles its
blocks. A first pass judges the others by length, link density and the share of common
words. Short or unclear blocks stay undecided, and a second pass gives them the label of
their decided neighbours. A heading is kept if anything under it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.quality_votes import COMMON_WORDS
from keelson.tables import table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = set(
    "html head body div section article main header footer nav aside form fieldset ul ol dl table thead tbody tfoot "
    "figure details blockquote".split()
)
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption pre address summary hr legend".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements whose words follow no common language: code, quotations in another language, figures.
QUOTED = {"pre", "blockquote", "table"}
#: Elements that never hold main text.
DROPPED = set("head nav footer aside script style noscript template select button textarea iframe object svg canvas dialog".split())
DROPPED_ROLES = set("navigation banner complementary contentinfo search form dialog alert alertdialog menu menubar".split())
#: Words in a class or id that mark menus, adverts, notices, sidebars and reader comments. Headings and sections of an
#: article can have such names by their topic ("related-work"), so there they only make the text doubtful.
DROPPED_NAMES = set(
    "ad ads advert advertisement advertising adsense banner sponsor sponsored promo promotion sidebar widget nav navbar "
    "navigation menu breadcrumb breadcrumbs pagination pager footer comment comments disqus respond reply replies share "
    "sharing social cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription "
    "signup login related recommended masthead copyright toolbar".split()
)
#: A whole name that says reader comments and nothing else. Those read like main text, so only the name tells.
COMMENTS = re.compile(r"(?<!\S)(comments?|reply|replies|disqus)([-_]+(list|area|section|thread|body|content|text|wrapper|container|box|\d+))*(?!\S)")
COMMON = frozenset(COMMON_WORDS)
LETTERS = re.compile(r"[^\W\d_]+")
SENTENCE_END = re.compile(r"[.!?…。！？।؟]")


class _Block(NamedTuple):
    text: str
    linked: int  # characters in links
    heading: int  # 1 to 6, or 0
    quoted: bool
    part: int
    words: int
    common: int


class _Blocks(HTMLParser):
    """Collects each block that markup does not drop.

    Each article and main element is a part of its own, without the parts inside it, and
    so is each doubtful element in them; part 0 is the rest of the page.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, bool, bool, int]] = []  # tag, and what held outside it
        self.dropped, self.link, self.article, self.part = 0, False, False, 0  # dropped: 1 by a form only, 2 for good
        self.quoted = False
        self.marked = [False]  # whether markup presents the part as main text
        self.blocks: list[_Block] = []
        self.text: list[str] = []
        self.linked, self.heading = 0, 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, whatever it holds."""
        return self.parse_bogus_comment(i, 0)

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            words = LETTERS.findall(text.lower())
            common = sum(word in COMMON for word in words)
            self.blocks.append(_Block(text, self.linked, self.heading, self.quoted, self.part, len(words), common))
            self.heading = 0
        self.text, self.linked = [], 0

    def leave(self, tag: str, through_containers: bool) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            name = self.open[k][0]
            if name == tag:
                _, self.dropped, self.link, self.quoted, self.article, self.part = self.open[k]
                del self.open[k:]
                return
            if name in CONTAINERS and not through_containers:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            self.leave("p", False)
            if tag in ("li", "dt", "dd", "tr", "td", "th"):
                self.leave(tag, False)
            if tag == "body":
                self.leave("head", True)
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        self.open.append((tag, self.dropped, self.link, self.quoted, self.article, self.part))
        self.link |= tag == "a"
        self.quoted |= tag in QUOTED
        if tag in HEADINGS:
            self.heading = int(tag[1])
        names, role, comments = self._names(attrs)
        if tag in ("article", "main") or role == "main":
            if self.dropped == 1:
                self.dropped = 0
            self.article |= tag == "article"
            self.part = len(self.marked)
            self.marked.append(True)
            if comments:
                self.dropped = 2
        elif tag in DROPPED or role in DROPPED_ROLES or (tag == "header" and not self.article):
            self.dropped = 2
        elif tag not in ("html", "body") and names & DROPPED_NAMES:
            if self.part == 0 or (comments and tag not in HEADINGS):
                self.dropped = 2
            else:
                self.part = len(self.marked)
                self.marked.append(False)
        elif tag == "form":
            self.dropped = max(self.dropped, 1)

    @staticmethod
    def _names(attrs: list[tuple[str, str | None]]) -> tuple[set[str], str, bool]:
        names, role, comments = set(), "", False
        for key, value in attrs:
            if key in ("class", "id") and value:
                value = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value).lower()
                names.update(re.split(r"[^a-z]+", re.sub(r"\b(has|with|no)[-_]+[a-z]+", "", value)))
                comments |= COMMENTS.search(value) is not None
            elif key == "role" and value:
                role = value.lower()
        return names, role, comments

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        self.leave(tag, tag in CONTAINERS)

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.text.append(data)
            if self.link:
                self.linked += len(data)


def _first_label(block: _Block, marked: bool, usual: float) -> bool | None:
    """Whether a block is main text, or None if it is too short or too unclear to tell.

    ``usual`` is the share of common words on the whole page. It lowers the share asked
    for where the page's language has few of the listed words or none. Where markup
    presents a block as main text, only a list of words speaks against it: no sentence
    ends, and fewer common words than chance explains (three standard deviations).
    """
    if block.heading:
        return None
    if block.linked > len(block.text) / 2:
        return False
    if len(block.text) < 80:
        return None
    least = min(0.1, usual / 2)
    if block.common >= least * block.words:
        return True
    expected = usual * block.words
    prose = block.quoted or SENTENCE_END.search(block.text) or block.common >= expected - 3 * expected**0.5
    return None if marked and prose else False


def main_text(html: str | None) -> str:
    """Main text of a page: its blocks in page order, an empty line between two of them.

    Character references are decoded and white space within a block becomes one space.
    All blocks of the page are judged, since text may stand beside an article as well as
    in it. Undecided blocks follow their neighbours in the same part of the page, and
    those of an article or main element are kept unless both neighbours are not. Inside
    these, an element named like a menu or an advert keeps what reads like main text. A
    NULL or empty page gives an empty text.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    blocks = parser.blocks
    unlinked = [block for block in blocks if block.linked <= len(block.text) / 2]
    usual = sum(block.common for block in unlinked) / max(1, sum(block.words for block in unlinked))
    good = [False] * len(blocks)
    parts: dict[int, list[int]] = {}
    for k, block in enumerate(blocks):
        parts.setdefault(block.part, []).append(k)
    for part, places in parts.items():
        marked = parser.marked[part]
        labels = [_first_label(blocks[k], marked, usual) for k in places]
        trusted = marked or (part > 0 and True in labels)  # a doubtful element with main text in it is one section of it
        for k, label in zip(places, _second_labels(labels, trusted)):
            good[k] = label
    return "\n\n".join(block.text for block, kept in zip(blocks, _with_headings(blocks, good)) if kept)


def _with_headings(blocks: list[_Block], good: list[bool]) -> list[bool]:
    """Keeps a heading if a block is kept before the next heading of its level or above; one with nothing under it keeps its label."""
    out, under = list(good), [None] * 7  # by level: whether a block under such a heading is kept, None if there is none
    for k in range(len(blocks) - 1, -1, -1):
        level = blocks[k].heading
        if level:
            linked = blocks[k].linked > len(blocks[k].text) / 2
            out[k] = good[k] and not linked if under[level] is None else under[level]
            under[level:] = [None] * (7 - level)
        else:
            under = [bool(kept) or good[k] for kept in under]
    return out


def _second_labels(labels: list[bool | None], edge: bool) -> list[bool]:
    """Labels for undecided blocks from the decided ones before and after; the edges count as ``edge``.

    If ``edge`` is true, one good neighbour is enough. Otherwise the nearest one decides,
    and between two equally near ones both must be good.
    """
    before, last = [], (-1, edge)
    for k, label in enumerate(labels):
        last = (k, label) if label is not None else last
        before.append(last)
    out, following = [], (len(labels), edge)
    for k in range(len(labels) - 1, -1, -1):
        following = (k, labels[k]) if labels[k] is not None else following
        (i, above), (j, below) = before[k], following
        near = above if k - i < j - k else below if j - k < k - i else above and below
        out.append(label if (label := labels[k]) is not None else above or below if edge else near)
    return out[::-1]


def with_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages``, from its whole ``html``.

    A NULL or empty page has an empty text, repeated rows are read each, an empty table
    gives no rows, and other columns are left out.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return columns.mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page and its length in characters."""
    return with_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
