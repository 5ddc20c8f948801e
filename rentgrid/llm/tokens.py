"""Tokenisation of whole texts, with the ids of frequent pieces kept by each Python worker.

A text is encoded piece by piece (a word with its leading space). Neither supported tokenizer ever
merges across a piece's border, so the ids equal those of encoding the text at once. Texts in which
borders are less certain (special tokens, white space outside ASCII) are encoded at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

END_ID = 1
_CACHED_PIECES = 600_000
# White space outside ASCII, and separators that only Python counts as white space.
_ODD_SPACE = re.compile(r"[^\S\x20\x09-\x0d]")
_PIECE = re.compile(r" ?\S+|\s+(?!\S)|\s")
_TAIL = ".,!?*#$%&|"


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(256 + i) for i, byte in enumerate(others)}


class Pieces(dict):
    """The ids of pieces seen so far; looking up a new one encodes it, after the text `before` it."""

    def __init__(self, encode: Callable[[str], bytes], before: str = ""):
        super().__init__()
        self.encode, self.before = encode, before

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.encode(self.before + piece)
        return ids


class PieceEncoder:
    """Encodes texts to little-endian 32-bit ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.drops_spaces = not self.tokenizer.encode(" ", add_special_tokens=False).ids
        self.lowers = self._whole("Word") == self._whole("word")
        self.bare, self.spaced = Pieces(self._piece), Pieces(self._piece, " ")

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word of ASCII letters, perhaps after a space: always a single unit for the tokenizer's merges."""
        word = (word.lower() if self.lowers else word).encode().decode("latin-1").translate(self.letters)
        return b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(word)])

    def _piece(self, piece: str) -> bytes:
        """Ids of one piece; an ASCII letter and the punctuation after it are always separate tokens."""
        stem = piece.rstrip(_TAIL)
        if stem != piece and stem[-1:].isascii() and stem[-1:].isalpha():
            return (self.spaced[stem[1:]] if stem[0] == " " else self.bare[stem]) + self.bare[piece[len(stem):]]
        if piece.isascii() and piece.removeprefix(" ").isalpha():
            return self._word(piece)
        return self._whole(piece)

    def _ids(self, text: str) -> bytes:
        if any(map(text.__contains__, self.special)):
            return self._whole(text)
        words = text.split()
        if " ".join(words) != text.replace("\n", " "):
            if _ODD_SPACE.search(text):
                return self._whole(text)
            if not self.drops_spaces:
                return b"".join(map(self.bare.__getitem__, _PIECE.findall(text)))
        if self.drops_spaces:
            return b"".join(map(self.bare.__getitem__, words))
        found = []  # single spaces and line breaks between words, the common case
        for line in text.split("\n"):
            first, *others = line.split(" ")
            found += [self.bare["\n"], self.bare[first], *map(self.spaced.__getitem__, others)]
        return b"".join(found[1:])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text (null: empty), each followed by the end id."""
        end, result = END_ID.to_bytes(4, "little"), []
        for text in texts:
            if len(self.bare) + len(self.spaced) > _CACHED_PIECES:
                self.bare.clear()
                self.spaced.clear()
            result.append(self._ids(text or "") + end)
        return result


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """This process's encoder for a tokenizer file, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def tokenizer_file(name: str) -> str:
    """A tokenizer's path in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
