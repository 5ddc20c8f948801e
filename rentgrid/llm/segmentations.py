"""Several distinct random segmentations of a text into SentencePiece ids, and their decoding.

The lattice of a text is a chain of words, each with the spaces before it, since no piece has a space or line
break after another character. Forward sums over all pieces of a word give each piece's chance given where it
ends, so a segmentation is drawn exactly, from the end of the text to its start. Gumbel top-k search draws
whole segmentations without replacement: a queue holds disjoint regions of the lattice by the largest perturbed
log-probability inside, the best region yields its segmentation, and what remains of it is split at the pieces
where other segmentations first differ. A piece's probability falls with its rank in the vocabulary. Draws are
seeded by the row's key.
"""

from __future__ import annotations

import heapq
import itertools
import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rentgrid.sources.tables import read_table

_CACHED_PIECES = 4_000_000
_CHARACTERS_AT_ONCE = 100_000
_TEXT_AT_ONCE = 500_000
_WORD = re.compile(r"(?: +|\n)[^ \n]*")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    """SplitMix64: numbers `_STEP` apart become independent random ones."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _with_room(table: np.ndarray, rows: int) -> np.ndarray:
    while rows > len(table):
        table = np.concatenate([table, np.zeros_like(table)])
    return table


def _joined(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Stretches of `values`, one after the other."""
    ends = sizes.cumsum()
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _utf8_size(codes: np.ndarray) -> np.ndarray:
    return 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)


class Lattice:
    """The vocabulary, and the lattices of the words seen so far.

    A node is a place in a word where a piece can end; its pieces lie in a row, the longest first. Of each piece
    are kept the number, the node before it (-1 at the start of the word), its chance, and that of the node's others.
    A character without a piece of its own is spelled in bytes; its number is the vocabulary's size plus its code.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.text_of, self.score = [], {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.text_of.append(bytes([int(piece[3:5], 16)]))
            else:
                self.text_of.append(b"" if model.is_control(i) or model.is_unknown(i) else piece.replace("▁", " ").encode())
                if self.text_of[-1] and model.get_score(i) > -1e8:
                    self.score[piece.replace("▁", " ")] = i, -math.log(2 - model.get_score(i))
        self.byte_ids = {text: i for i, text in enumerate(self.text_of) if model.is_byte(i)}
        self.byte_score = -math.log(len(self.text_of))
        self.id_of_byte = np.array([self.byte_ids[bytes([byte])] for byte in range(256)])
        for text, i in self.byte_ids.items():
            if text.isascii():
                self.score.setdefault(text.decode(), (i, self.byte_score))
        self.text = np.frombuffer(b"".join(self.text_of), np.uint8)
        self.text_sizes = np.array([len(text) for text in self.text_of])
        self.text_starts = self.text_sizes.cumsum() - self.text_sizes
        self.longest = max(map(len, self.score))
        self._index_pieces()
        self.clear()

    def _index_pieces(self) -> None:
        """Tables for looking up many words at once: a trie of the pieces, and scores by id (last: none)."""
        self.scores, children, piece_at = np.full(len(self.text_of) + 1, -np.inf), {}, [-1]
        for piece, (number, score) in self.score.items():
            self.scores[number] = score
            state = 0
            for character in piece:
                state = children.setdefault(state << 21 | ord(character), len(piece_at))
                if state == len(piece_at):
                    piece_at.append(-1)
            piece_at[state] = number
        self.piece_at = np.array(piece_at, np.int32)
        self.steps, self.next_state = np.array(sorted(children.items()), np.int64).T.copy()

    def clear(self) -> None:
        self.index: dict[str, int] = {}  # the last node of each word
        self.first, self.n_nodes = np.zeros(1024, np.int64), 0
        self.piece, self.before = np.zeros(1024, np.int32), np.zeros(1024, np.int32)
        self.chance, self.others, self.n_pieces = np.zeros(1024), np.zeros(1024), 0

    def _matches(self, words: list[str], lengths: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers (-1: none) and log-probabilities of the pieces that end at each node, by length less one."""
        span = min(int(lengths[0]), self.longest)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        pieces = np.full((len(codes), span), -1, np.int32)
        ends, at, states = np.repeat(lengths.cumsum(), lengths), np.arange(len(codes)), np.zeros(len(codes), np.int64)
        for size in range(span):
            inside = at + size < ends[at]
            at, states = at[inside], states[inside]
            steps = states << 21 | codes[at + size]
            found = np.minimum(np.searchsorted(self.steps, steps), len(self.steps) - 1)
            known = self.steps[found] == steps
            at, states = at[known], self.next_state[found[known]]
            pieces[node[at + size], size] = self.piece_at[states]
        scores = self.scores[pieces]
        spelled = np.flatnonzero(pieces[node, 0] < 0)
        pieces[node[spelled], 0] = len(self.text_of) + codes[spelled]
        scores[node[spelled], 0] = self.byte_score * _utf8_size(codes[spelled])
        return pieces, scores

    def _add(self, words: list[str]) -> None:
        """Build the lattices of new words, given the longest first."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        counts = np.searchsorted(-lengths, -np.arange(lengths[0]))  # words that reach each place
        offsets = np.concatenate([[0], counts.cumsum()])
        places = np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)
        pieces, scores = self._matches(words, lengths, offsets[places] + np.repeat(np.arange(len(words)), lengths))
        sums = np.zeros(len(pieces))
        for place, count in enumerate(counts.tolist()):
            start, width = offsets[place], min(place, pieces.shape[1])
            values = scores[start : start + count]
            if width:
                earlier = offsets[place - width : place][::-1]
                values[:, :width] += sums[earlier + np.arange(count)[:, None]]
            top = values.max(axis=1)
            sums[start : start + count] = total = top + np.log(np.exp(values - top[:, None]).sum(axis=1))
            values -= total[:, None]

        node, column = np.nonzero(pieces[:, ::-1] >= 0)
        size = pieces.shape[1] - 1 - column
        place = np.repeat(np.arange(len(counts)), counts)[node]
        start = place - size - 1
        chance = np.exp(scores[node, size])
        first = np.searchsorted(node, np.arange(len(pieces)))
        minor = np.where(chance > 0.5, 0, chance)
        others = np.where(chance > 0.5, np.add.reduceat(minor, first)[node], 1 - chance)

        nodes, end = self.n_nodes, self.n_pieces + len(node)
        self.first = _with_room(self.first, nodes + len(pieces) + 1)
        self.first[nodes : nodes + len(pieces) + 1] = self.n_pieces + np.append(first, len(node))
        new = {"piece": pieces[node, size], "chance": chance, "others": others,
               "before": np.where(start < 0, -1, nodes + offsets[start] + node - offsets[place])}
        for name, values in new.items():
            setattr(self, name, _with_room(getattr(self, name), end))
            getattr(self, name)[self.n_pieces : end] = values
        self.index.update(zip(words, (nodes + offsets[lengths - 1] + np.arange(len(words))).tolist()))
        self.n_nodes, self.n_pieces = nodes + len(pieces), end

    def words(self, texts: list[str]) -> list[np.ndarray]:
        """The last nodes of each text's words, last word first; SentencePiece puts a space before the text."""
        split = [_WORD.findall(" " + text)[::-1] for text in texts]
        if self.n_pieces > _CACHED_PIECES:
            self.clear()
        part, room = [], _CHARACTERS_AT_ONCE
        for word in sorted(set().union(*split) - self.index.keys(), key=len, reverse=True):
            if part and len(word) > room:
                self._add(part)
                part, room = [], _CHARACTERS_AT_ONCE
            part.append(word)
            room -= len(word)
        if part:
            self._add(part)
        return [np.fromiter(map(self.index.__getitem__, words), np.int64, len(words)) for words in split]

    def pick(self, nodes: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """A piece that ends at each node, for uniform random numbers."""
        found, last = self.first[nodes], self.first[nodes + 1] - 1
        left = chances - self.chance[found]
        todo = np.flatnonzero((left >= 0) & (found < last))
        while len(todo):
            found[todo] += 1
            left[todo] -= self.chance[found[todo]]
            todo = todo[(left[todo] >= 0) & (found[todo] < last[todo])]
        return found

    def paths(self, words: list[np.ndarray], seeds: np.ndarray) -> list[np.ndarray]:
        """A random segmentation of each text, as places of its pieces in the tables, last piece first."""
        n_words = np.array([len(own) for own in words])
        number = np.arange(n_words.sum()) - np.repeat(n_words.cumsum() - n_words, n_words)
        states = _mixed(np.repeat(seeds, n_words) + number.astype(np.uint64) * _STEP)
        at, nodes, sizes, steps = np.arange(len(states)), np.concatenate(words), np.zeros(len(states), np.int64), []
        while len(at):
            states += _STEP
            found = self.pick(nodes, (_mixed(states) >> np.uint64(11)) * 2.0**-53)
            steps.append((at, found))
            sizes[at] += 1
            nodes = self.before[found]
            more = nodes >= 0
            at, nodes, states = at[more], nodes[more], states[more]
        starts = sizes.cumsum() - sizes
        path = np.zeros(sizes.sum(), np.int64)
        for step, (at, found) in enumerate(steps):
            path[starts[at] + step] = found
        return np.split(path, np.append(starts, len(path))[n_words.cumsum()[:-1]])

    def spell(self, path: np.ndarray) -> np.ndarray:
        """The ids of a segmentation, in the order of the text."""
        pieces = self.piece[path[::-1]]
        in_bytes = pieces >= len(self.text_of)
        if in_bytes.any():
            codes, sizes = pieces[in_bytes] - len(self.text_of), np.ones(len(pieces), np.int64)
            sizes[in_bytes] = _utf8_size(codes)
            pieces, in_bytes = np.repeat(pieces, sizes), np.repeat(in_bytes, sizes)
            pieces[in_bytes] = self.id_of_byte[np.frombuffer("".join(map(chr, codes.tolist())).encode(), np.uint8)]
        return pieces.astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for."""
        return _joined(self.text, self.text_starts[ids], self.text_sizes[ids]).tobytes().decode()[1:]


def _below(mass: float, bound: float, rng: np.random.Generator) -> float:
    """A Gumbel value with location `mass` (a log-probability), given that it is below `bound`."""
    value = mass - math.log(rng.exponential())
    return value if bound == math.inf else -float(np.logaddexp(-bound, -value))


def draw(lattice: Lattice, free: list[np.ndarray], rng: np.random.Generator) -> list[tuple[np.ndarray, float, float]]:
    """As many distinct segmentations of a text as `free` has, with log-probability and log inclusion score.

    `free` holds independent random segmentations; each new sample takes from one of them the words that follow
    its first difference from earlier samples. Fewer come back only if the text has fewer segmentations.
    """
    def push(path: np.ndarray, start: int, barred: list[int], mass: np.ndarray, bound: float) -> None:
        if (top := mass.max()) > -np.inf:
            total = top + math.log(np.exp(mass - top).sum())
            heapq.heappush(queue, (-_below(total, bound, rng), next(order), path, start, barred, mass))

    def open_chances(piece: int, barred: list[int]) -> tuple[int, np.ndarray]:
        """The first piece of a piece's node, and the chances there without the barred ones."""
        node = np.searchsorted(lattice.first[: lattice.n_nodes + 1], piece, side="right") - 1
        first = int(lattice.first[node])
        chances = lattice.chance[first : lattice.first[node + 1]].copy()
        chances[np.array(barred) - first] = 0
        return first, chances

    def rest(path: np.ndarray, start: int, barred: list[int]) -> np.ndarray:
        """Log-mass of what agrees with `path` before each piece and differs there."""
        other = lattice.others[path]
        if barred:
            other[start] = open_chances(path[start], [*barred, path[start]])[1].sum()
        with np.errstate(divide="ignore"):
            mass = np.log(other)
        mass[1:] += np.log(lattice.chance[path[:-1]]).cumsum()
        mass[:start] = -np.inf
        return mass

    queue: list[tuple] = []
    order, found = itertools.count(), [free[0]]
    push(free[0], 0, [], rest(free[0], 0, []), _below(0.0, math.inf, rng))
    while queue and len(found) < len(free):
        value, _, base, start, barred, mass = heapq.heappop(queue)
        weights = np.exp(mass - mass.max()).cumsum()
        at = int(np.searchsorted(weights, rng.random() * weights[-1], side="right"))
        closed = [*(barred if at == start else []), int(base[at])]
        first, chances = open_chances(base[at], closed)
        chances = chances.cumsum()
        own = [first + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))]
        while (node := lattice.before[own[-1]]) >= 0:
            own.append(int(lattice.pick(np.array([node]), rng.random(1))[0]))
        words_before = np.count_nonzero(lattice.before[base[:at]] < 0)
        onward = np.flatnonzero(lattice.before[free[len(found)]] < 0)[words_before] + 1
        path = np.concatenate([base[:at], own, free[len(found)][onward:]])
        found.append(path)
        others = mass.copy()
        others[at] = -np.inf
        push(base, start, barred, others, -value)
        push(path, at, closed, rest(path, at, closed), -value)
    limit = -queue[0][0] if queue else -math.inf
    result = []
    for path in found:
        likely = float(np.log(lattice.chance[path]).sum())
        gap = likely - limit
        result.append((path, likely, gap if gap < -30 else math.log(-math.expm1(-math.exp(min(gap, 50))))))
    return result


def sample_texts(lattice: Lattice, texts: list[str], states: np.ndarray, n: int) -> Iterator[list[tuple[np.ndarray, float, float]]]:
    """Up to `n` distinct segmentations of each text as ids, log-probability and log inclusion score."""
    words, states = lattice.words(texts), states.astype(np.uint64)
    free = [lattice.paths(words, _mixed(_mixed(states) + np.array(i, np.uint64))) for i in range(n)]
    for state, *own in zip(states.tolist(), *free):
        drawn = draw(lattice, own, np.random.Generator(np.random.PCG64(state)))
        yield [(lattice.spell(path), likely, inclusion) for path, likely, inclusion in drawn]


_lattices: dict[str, Lattice] = {}


def sample_segmentations(docs: DataFrame, model: str, count: int = 2, seed: int = 0, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """Distinct sampled segmentations of every text, one row each.

    `model` is a SentencePiece file that every executor can read. Null counts as empty, which has one
    segmentation. Equal rows get equal samples. Columns: the key, `sample`, `ids` (little-endian 32-bit),
    `log_probability`, `log_inclusion` and `decoded`, whether the ids decode to the text.
    """
    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if model not in _lattices:
            _lattices[model] = Lattice(model)
        lattice = _lattices[model]
        for batch in batches:
            texts = batch["text"].fillna("")
            for _, part in batch.assign(text=texts).groupby(texts.str.len().cumsum() // _TEXT_AT_ONCE):
                rows, drawn = [], sample_texts(lattice, part["text"].tolist(), part["state"].to_numpy(), count)
                for doc, body, samples in zip(part["key"], part["text"], drawn):
                    rows += [(doc, number, ids.tobytes(), likely, inclusion, lattice.decode(ids) == body)
                             for number, (ids, likely, inclusion) in enumerate(samples)]
                yield pd.DataFrame(rows, columns=["key", "sample", "ids", "log_probability", "log_inclusion", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(F.lit(seed), F.col(key)).alias("state"), F.col(text).alias("text"))
    return rows.mapInPandas(sample, f"key {kind}, sample int, ids binary, log_probability double, log_inclusion double, "
                                    "decoded boolean").withColumnRenamed("key", key)


def sampled_segmentations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, described by length and checksum."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = sample_segmentations(read_table(spark, base_dir, "documents"), model)
    return found.select("doc_id", "sample", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"), "log_probability", "log_inclusion", "decoded")
