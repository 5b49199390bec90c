"""Exact ids of a byte-level tokenizer file, for texts of any length.

The file's merges stand in the order of their ids, so a merge table by rank gives the same ids as the
file's own library, in a third of the time and without a cache.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np

#: One space with a visible character on both sides, where no token ever spans; the space opens the next part.
SAFE_CUT = re.compile(r" (?=\S)(?<=\S )")
#: How byte-level tokenizers split a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextEncoder:
    """Token ids by the byte-level tokenizer file at ``path``.

    Special strings inside a text become their own token, as by the file's default. A file
    of another kind raises ``ValueError``.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            kept = json.load(file)
        model, split = kept["model"], kept["pre_tokenizer"] or {}
        vocabulary = model["vocab"]
        special = {token["content"]: token["id"] for token in kept["added_tokens"]}
        merged = [vocabulary["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
        byte_level = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        if model["type"] != "BPE" or kept["normalizer"] or not byte_level or merged != sorted(merged):
            raise ValueError(f"not a byte-level tokenizer with merges in the order of their ids: {path}")
        # In the file, a visible byte stands for itself and every other one for a character from 256 on.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [byte for byte in range(256) if byte not in visible]
        byte_of = {chr(byte): byte for byte in visible} | {chr(256 + k): byte for k, byte in enumerate(hidden)}
        ranks = {bytes(map(byte_of.__getitem__, token)): k for token, k in vocabulary.items() if token not in special}
        self._encoding = tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        """Token ids of ``text`` as unsigned 32-bit integers."""
        return self._encoding.encode_to_numpy(text, allowed_special="all")


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a file, loaded once per worker process."""
    return TextEncoder(path)


def balanced_batches(texts: Iterable[str], size: int = 1 << 21) -> Iterator[list[tuple[int, str]]]:
    """Lists of (row number, text part) of about ``size`` bytes, long texts cut at safe places."""
    batch, held = [], 0
    for row, text in enumerate(texts):
        at = 0
        while True:
            cut = SAFE_CUT.search(text, at + size) if len(text) - at > size else None
            part = text[at : cut.start()] if cut else text[at:]
            batch.append((row, part))
            held += len(part) if part.isascii() else len(part.encode())
            if held >= size:
                yield batch
                batch, held = [], 0
            if not cut:
                break
            at = cut.start()
    if batch:
        yield batch
