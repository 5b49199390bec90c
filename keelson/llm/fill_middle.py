"""Fill-in-the-middle training texts, kept as piece tables.

A document is a list of pieces, each a span of a buffer that never changes: the text
or the sentinels. Cutting a text splits a piece, an arrangement reorders the pieces,
and the inverse order restores the text. Text is copied only to write a result out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.tables import table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: For each form, the parts in the order in which they are written, each with the sentinel before it.
ARRANGEMENTS = {
    "psm": (("prefix", PREFIX), ("suffix", SUFFIX), ("middle", MIDDLE)),
    "spm": (("suffix", SUFFIX), ("prefix", PREFIX), ("middle", MIDDLE)),
}
READING_ORDER = ("prefix", "middle", "suffix")
RESULT = (
    "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
)


class Piece(NamedTuple):
    """Bytes ``start`` to ``end`` of a buffer."""

    buffer: bytes
    start: int
    end: int


@dataclass(frozen=True)
class PieceTable:
    """A text as a sequence of pieces."""

    pieces: tuple[Piece, ...]

    @classmethod
    def of(cls, data: bytes) -> PieceTable:
        return cls((Piece(data, 0, len(data)),))

    def cut(self, *places: int) -> list[PieceTable]:
        """The tables before, between and after the byte ``places``, which ascend."""
        parts, held, at = [], [], 0
        waiting = list(places)
        for buffer, start, end in self.pieces:
            while waiting and waiting[0] <= at + end - start:
                split = start + waiting.pop(0) - at
                parts.append(PieceTable((*held, Piece(buffer, start, split))))
                held, at, start = [], at + split - start, split
            held.append(Piece(buffer, start, end))
            at += end - start
        return [*parts, PieceTable(tuple(held))]

    def __add__(self, other: PieceTable) -> PieceTable:
        return PieceTable(self.pieces + other.pieces)

    def __len__(self) -> int:
        return sum(end - start for _, start, end in self.pieces)

    def chunks(self) -> Iterator[memoryview]:
        return (memoryview(buffer)[start:end] for buffer, start, end in self.pieces)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for chunk in self.chunks():
            digest.update(chunk)
        return digest.hexdigest()

    def text(self) -> str:
        return b"".join(self.chunks()).decode()


def choose_form(doc_id: int, text: str, plain_percent: int = 10, suffix_first_percent: int = 20) -> tuple[str, int, int]:
    """Form of a document and the ends of its prefix and middle, in characters.

    The choice depends on the id and the text alone, so a rerun repeats it. A text that
    is empty or holds a sentinel stays plain, since it could not be restored.
    """
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    first, second, share, order = (int(digest[at : at + 8], 16) for at in range(0, 32, 8))
    ends = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    if not text or any(s.decode() in text for s in (PREFIX, SUFFIX, MIDDLE)) or share % 100 >= 100 - plain_percent:
        return "plain", *ends
    return ("spm" if order % 100 < suffix_first_percent else "psm"), *ends


def rearrange(text: str, form: str, prefix_end: int, middle_end: int) -> PieceTable:
    """``text`` in the order of ``form``, a sentinel before each part; a plain text as it is."""
    whole = PieceTable.of(text.encode())
    if form == "plain":
        return whole
    first = len(text[:prefix_end].encode())
    parts = dict(zip(READING_ORDER, whole.cut(first, first + len(text[prefix_end:middle_end].encode()))))
    output = PieceTable(())
    for name, sentinel in ARRANGEMENTS[form]:
        output += PieceTable.of(sentinel) + parts[name]
    return output


def restore(output: bytes, form: str) -> PieceTable:
    """The text behind a written ``output``: its parts without sentinels, back in reading order."""
    whole = PieceTable.of(output)
    if form == "plain":
        return whole
    places, at = [], 0
    for _, sentinel in ARRANGEMENTS[form]:
        start = output.index(sentinel, at)
        at = start + len(sentinel)
        places += [start, at]
    parts = dict(zip((name for name, _ in ARRANGEMENTS[form]), whole.cut(*places)[2::2]))
    restored = PieceTable(())
    for name in READING_ORDER:
        restored += parts[name]
    return restored


def fill_in_middle(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Fill-in-the-middle form of the whole ``text`` of every row.

    Gives ``doc_id``, ``n`` (characters), ``form`` (``plain``, ``psm`` or ``spm``),
    ``prefix_chars`` and ``middle_chars`` (NULL if plain), the SHA-256 of the output and of
    the text restored from it and, unless ``with_text`` is false, the output as ``text``.
    A NULL text counts as empty, a NULL id draws like the id ``None``, repeated rows give
    equal results, an empty table gives no rows, and other columns are left out.
    """

    def row(doc_id: int | None, text: str) -> tuple:
        form, prefix_end, middle_end = choose_form(doc_id, text)
        output = rearrange(text, form, prefix_end, middle_end)
        written = b"".join(output.chunks())
        lengths = (None, None) if form == "plain" else (prefix_end, middle_end - prefix_end)
        digests = output.sha256(), restore(written, form).sha256()
        return doc_id, len(text), form, *lengths, *digests, *([written.decode()] if with_text else [])

    columns = RESULT + (", text string" if with_text else "")
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in columns.split(", "))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                rows = [row(doc_id.as_py(), text.as_py()) for doc_id, text in zip(*part.columns)]
                arrays = [pa.array(values, field.type) for values, field in zip(zip(*rows), fields)]
                yield pa.RecordBatch.from_arrays(arrays, schema=fields)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(run, columns)


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of the fill-in-the-middle text of every document."""
    return fill_in_middle(table(spark, folder, "documents"), with_text=False)
