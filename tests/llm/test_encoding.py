"""Token ids against the tokenizer file's own library."""

from __future__ import annotations

import json
import random

import pytest

from keelson.llm import encoding, token_counts


def test_ids_equal_the_file_s_own_library():
    from tokenizers import Tokenizer

    path = token_counts.tokenizer_path()
    own, encoder = Tokenizer.from_file(path), encoding.text_encoder(path)
    rng = random.Random(2)
    parts = ["a", "ing", "The", " ", "  ", "\n", "\t", "'ll", "é", "漢", "😀", "12", ".", "<|endoftext|>", "<|endo", "\u0085", "​", "\r\n", "́"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(20_000)]
    texts += [f"a{chr(c)}b 1{chr(c)} {chr(c)}" for c in range(0x3000)] + ["a" * 50_000, " " * 50_000 + "x"]
    for text, wanted in zip(texts, own.encode_batch(texts, add_special_tokens=False)):
        assert encoder.ids(text).tolist() == wanted.ids


def test_parts_of_a_long_text_join_to_its_ids():
    encoder = encoding.text_encoder(token_counts.tokenizer_path())
    texts = ["one two  three\n four é" * 200, "", "short", "x" * 3000]
    batches = list(encoding.balanced_batches(texts, 100))
    for row, text in enumerate(texts):
        parts = [part for batch in batches for at, part in batch if at == row]
        assert "".join(parts) == text and sum((encoder.ids(p).tolist() for p in parts), []) == encoder.ids(text).tolist()
    assert len(batches) > 20


def test_other_kinds_of_files_are_refused(tmp_path):
    with open(token_counts.tokenizer_path(), encoding="utf-8") as file:
        kept = json.load(file)
    kept["model"]["merges"].reverse()
    (tmp_path / "t.json").write_text(json.dumps(kept))
    with pytest.raises(ValueError, match="byte-level"):
        encoding.TextEncoder(str(tmp_path / "t.json"))
