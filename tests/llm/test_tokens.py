"""Ids from pieces against those of the plain library call."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from rentgrid.llm.tokens import PieceEncoder

# Made up for this test: fragments whose borders a piecewise encoder could get wrong.
FRAGMENTS = [
    " ", " ", " ", " ", "\n", "\n\n\n", "  ", "\t", "\r\n", " ", "　", "\x1c", "\x85", " ", "​", "km", "Next", "word", "Word's",
    "don't", "'s", "DENİZİ.", "BİRLİĞİ,", "İ", "ß", "Σ", "ΟΔΟΣ.", "é.", "́", "é!", "1990", "3.14", "a1b2", "...", "?!", "$", "#&|", "<|endoftext|>",
    "<|endoftext|", "<|startoftext|>", "1 km", "日本語。", "🙂", "x" * 40, "\x00", "ŉ", "ǅ", "ª", "²", "_", "-", " ",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library_call(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    pick = random.Random(11)
    texts = ["".join(pick.choices(FRAGMENTS, k=pick.randint(1, 12))) for _ in range(50_000)]
    wanted = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    for text, ids, own in zip(texts, wanted, PieceEncoder(path).encode(texts)):
        assert np.frombuffer(own, "<u4").tolist() == [*ids.ids, 1], ascii(text)
