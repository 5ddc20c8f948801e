"""Alignment of two tokenizers over a corpus: which tokens of one cover the same bytes as tokens of the other.

The tokens of both tokenizers are rows of sparse token-by-byte matrices A and B, held as CSR arrays. The
product of A with B transposed gives every pair of overlapping tokens with the bytes that they share. Where
both tokenizers end a token they agree on a border; borders cut the tokens into groups, and the product of
the token-by-group matrices gives every pair of tokens in one group.

Neither tokenizer merges across a single space between two words, so the matrices are built for the
distinct words of some texts at a time and their results are then counted per text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rentgrid.llm.frames import small_side, stored
from rentgrid.llm.tokens import byte_letters, tokenizer_file
from rentgrid.sources.tables import read_table

_TEXTS_AT_ONCE = 1000
_WORD_BORDER = re.compile(r"(?<=\S) (?=\S)")

Rows = tuple[np.ndarray, np.ndarray]
"""A sparse 0/1 matrix: where each row's entries start (and the end), and the columns of the entries."""


def row_products(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The product of two sparse matrices, row by row: each entry of a left row adds the right row that it names.

    Returns row, column and value of every entry, sorted by row and column.
    """
    sizes = np.diff(right[0])[left[1]]
    rows = np.repeat(np.repeat(np.arange(len(left[0]) - 1), np.diff(left[0])), sizes)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    columns = right[1][np.repeat(right[0][:-1][left[1]], sizes) + within]
    width = int(columns.max(initial=0)) + 1
    entries, values = np.unique(rows * width + columns, return_counts=True)
    return entries // width, entries % width, values


def spans(ends: np.ndarray) -> Rows:
    """Token-by-byte matrix of tokens that follow each other without gaps."""
    return np.concatenate([[0], ends]), np.arange(ends[-1] if len(ends) else 0)


def members(columns: np.ndarray) -> Rows:
    """Matrix with one entry in each row."""
    return np.arange(len(columns) + 1), columns


def transposed(matrix: Rows, width: int) -> Rows:
    rows = np.repeat(np.arange(len(matrix[0]) - 1), np.diff(matrix[0]))
    return np.concatenate([[0], np.cumsum(np.bincount(matrix[1], minlength=width))]), rows[np.argsort(matrix[1], kind="stable")]


class TokenizerPair:
    """A byte-level tokenizer A and a SentencePiece tokenizer B, each encoding a text after one space."""

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        letters = {ord(letter): byte for byte, letter in byte_letters().items()}
        size_a, self.size_b = self.a.get_vocab_size(), self.b.get_piece_size()
        self.bytes_a = [(self.a.id_to_token(i) or "").translate(letters).encode("latin-1", "replace") for i in range(size_a)]
        self.bytes_b = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.size_b)))]
        self.lengths = [np.array(list(map(len, own))) for own in (self.bytes_a, self.bytes_b)]
        # The text of each id before a token of the same side, and at the end of a side.
        self.shown = [f"{i}," for i in range(max(size_a, self.size_b))]
        self.last_a, self.last_b = [f"{i}|" for i in range(size_a)], [f"{i};" for i in range(self.size_b)]

    def aligned(self, words: list[str], kind: str) -> dict[str, np.ndarray | Rows | list[str]]:
        """For each word: whether both tokenizers keep its bytes, its numbers of tokens and groups, its groups
        as text, and its links of the wanted kind as rows of `id_a * size_b + id_b`."""
        found_a = [coded.ids for coded in self.a.encode_batch_fast([f" {word}" for word in words], add_special_tokens=False)]
        found_b = self.b.encode(words, num_threads=1)
        kept = np.array([b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)) == f" {word}".encode()
                         for word, a, b in zip(words, found_a, found_b)], bool)
        # Words that do not come back have no tokens.
        found = [[ids if keep else [] for ids, keep in zip(own, kept)] for own in (found_a, found_b)]
        n_a, n_b = (np.fromiter(map(len, own), np.int64, len(words)) for own in found)
        a, b = (np.fromiter(chain.from_iterable(own), np.int64, n.sum()) for own, n in zip(found, (n_a, n_b)))
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        width = int(ends_a[-1]) if len(a) else 0

        rows, columns, _ = row_products(spans(ends_a), transposed(spans(ends_b), width))
        together = ends_a[rows] == ends_b[columns]
        borders = ends_a[rows[together]]
        group_a, group_b = np.searchsorted(borders, ends_a), np.searchsorted(borders, ends_b)
        if kind == "border":
            rows, columns = rows[together], columns[together]
        elif kind == "group":
            rows, columns, _ = row_products(members(group_a), transposed(members(group_b), len(borders)))

        word_a = np.repeat(np.arange(len(words)), n_a)
        groups = np.bincount(word_a[rows_of_last(group_a)], minlength=len(words))
        links = np.bincount(word_a[rows], minlength=len(words))
        return {"kept": kept, "n_a": n_a, "n_b": n_b, "n_groups": groups, "text": self._text(a, b, group_a, group_b, n_a + n_b),
                "links": (np.concatenate([[0], np.cumsum(links)]), a[rows] * self.size_b + b[columns])}

    def _text(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, sizes: np.ndarray) -> list[str]:
        """Each word's groups as `a1,a2|b1;a3|b2,b3;`, with the ids of A before those of B."""
        parts = np.empty(len(a) + len(b), object)
        at_a, at_b = np.arange(len(a)) + np.searchsorted(group_b, group_a), np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")
        for at, ids, group, last in ((at_a, a, group_a, self.last_a), (at_b, b, group_b, self.last_b)):
            parts[at] = [self.shown[i] for i in ids.tolist()]
            ending = rows_of_last(group)
            parts[at[ending]] = [last[i] for i in ids[ending].tolist()]
        cuts, parts = np.concatenate([[0], np.cumsum(sizes)]).tolist(), parts.tolist()
        return ["".join(parts[low:high]) for low, high in zip(cuts, cuts[1:])]


def rows_of_last(groups: np.ndarray) -> np.ndarray:
    """Positions of the last member of each group, for sorted group numbers."""
    return np.flatnonzero(np.diff(groups, append=-1))


@cache
def tokenizer_pair(path_a: str, path_b: str) -> TokenizerPair:
    """This process's pair of tokenizers, kept between tasks."""
    return TokenizerPair(path_a, path_b)


def _aligned_texts(pair: TokenizerPair, texts: list[str | None], kind: str) -> pd.DataFrame:
    words = [_WORD_BORDER.split(text) if text else [] for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(texts))
    codes, distinct = pd.factorize(np.array([*chain.from_iterable(words)], object))
    found = pair.aligned(distinct.tolist(), kind)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    lost = np.bincount(text_of[~found["kept"][codes]], minlength=len(texts)) > 0
    codes, text_of = codes[~lost[text_of]], text_of[~lost[text_of]]
    cuts = np.searchsorted(text_of, np.arange(len(texts) + 1))

    starts, links = found["links"]
    held = np.diff(starts)[codes]
    within = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
    linked = links[np.repeat(starts[codes], held) + within]
    width = int(linked.max(initial=0)) + 1
    pairs, times = np.unique(np.repeat(text_of, held) * width + linked, return_counts=True)
    bounds = np.searchsorted(pairs, np.arange(len(texts) + 1) * width)
    columns = {name: np.bincount(text_of, found[name][codes], len(texts)).astype(np.int64) for name in ("n_a", "n_b", "n_groups")}
    shown = [found["text"][i] for i in codes.tolist()]
    return pd.DataFrame(columns | {
        "groups": ["".join(shown[low:high])[:-1] for low, high in zip(cuts, cuts[1:])],
        "links": [pairs[low:high] % width for low, high in zip(bounds, bounds[1:])],
        "times": [times[low:high] for low, high in zip(bounds, bounds[1:])]})


def aligned_texts(docs: DataFrame, path_a: str, path_b: str, kind: str = "border", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Both tokenizations of each row's text, aligned: `doc_id`, numbers of tokens (`n_a`, `n_b`) and of groups,
    the `groups` as `a1,a2|b1;a3|b2,b3`, and the distinct id pairs linked in the text with how many `times`.

    A pair is stored as `id_a * size_b + id_b`, where `size_b` is the size of the second vocabulary. `kind` says what
    links two tokens: they end at the same byte ("border"), share bytes ("overlap") or lie in one group ("group").
    Null and empty texts, and texts that either tokenizer changes, have no tokens. Repeated rows and rows without an
    id are returned as they are; other columns are ignored.
    """
    def align(texts: pd.Series) -> pd.DataFrame:
        pair = tokenizer_pair(path_a, path_b)
        parts = [_aligned_texts(pair, texts.iloc[i : i + _TEXTS_AT_ONCE].tolist(), kind) for i in range(0, len(texts), _TEXTS_AT_ONCE)]
        return pd.concat(parts, ignore_index=True)

    fields = "n_a long, n_b long, n_groups long, groups string, links array<long>, times array<long>"
    return docs.select(F.col(key).alias("doc_id"), F.pandas_udf(align, fields)(text).alias("found")).select("doc_id", "found.*")


def link_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """Corpus-wide count of every linked id pair, and whether it is the highest of its second id (ties included)."""
    counts = stored(aligned.select(F.explode(F.arrays_zip("links", "times")).alias("of")).groupBy("of.links").agg(F.sum("of.times").alias("count")))
    highest = counts.groupBy((F.col("links") % size_b).alias("id_b")).agg(F.max("count").alias("highest"))
    return (counts.withColumn("id_b", F.col("links") % size_b).join(highest, "id_b")
            .select(F.col("links").alias("link"), "count", (F.col("count") == F.col("highest")).alias("best")))


def aligned_documents(spark: SparkSession, base_dir: str, path_a: str | None = None, path_b: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document, and how usual its links are in the corpus."""
    path_a, path_b = path_a or tokenizer_file("byte_bpe_50k.json"), path_b or tokenizer_file("piece_bpe_32k.model")
    groups = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2("groups", 256))
    found = aligned_texts(read_table(spark, base_dir, "documents"), path_a, path_b).withColumn("groups_sha256", groups).drop("groups")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()))
    counts = stored(link_counts(found, SentencePieceProcessor(model_file=path_b).get_piece_size()))
    own = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    links = found.select(*own, F.explode_outer(F.arrays_zip("links", "times")).alias("of")).select(*own, F.col("of.links").alias("link"), "of.times")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    return (links.join(small_side(counts), "link", "left").groupBy(*own)
            .agg(total(F.col("times")).alias("n_links"), total(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                 total(F.col("times") * F.col("count")).alias("count_sum"))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
