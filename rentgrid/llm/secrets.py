"""Search for secrets in texts: fixed patterns, and a linear-chain conditional random field beside them.

The field tags every token of a text as the beginning of a secret, inside one, or outside, from its
shape, the neighbouring tokens and words, and features of the whole text. It learns from what the patterns
find in a bounded sample and in a few examples, so it also recognises look-alikes that no pattern covers. Secrets never span white
space, so runs without it are decoded one by one, exactly, by Viterbi; equal runs in equal places only once.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.sources.tables import read_table

KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
# A run, and what separates it from the one before.
_RUN = re.compile(r"""([\s"'`<>()\[\]{},;:=]*)([^\s"'`<>()\[\]{},;:=]+)""")
_TOKEN = re.compile(r"(?:[^\W_]|\+)+")
# Words that announce a secret whatever it looks like, and words that often stand in plain sentences.
_STRONG = "pass(?:word|wd|phrase|code)?|pwd|secret|credential"
_WEAK = "api_?key|token|key|auth|bearer"
_KEYWORD = re.compile(rf"(?i)(?<![a-z])(?:({_STRONG})|{_WEAK})s?\W*$")
_MIXED = re.compile(r"[a-z].*[A-Z0-9]|[A-Z].*[0-9]|[0-9].*[A-Za-z]")
_SHAPES = [re.compile(p) for p in (r"[0-9]+", r"[^\W\d_]+", r"[0-9a-f]+", r"[0-9A-F]+", r"[0-9A-Z]+", r"[0-9a-z]+", r".+")]
# What surrounds a run, as bits: an assignment sign, a strong keyword, a text rich in symbols, a weak keyword, a name
# and host around it as in an address; and whether the run mixes kinds of letters and digits.
_ASSIGNED, _AFTER_STRONG, _RICH, _AFTER_WEAK, _LOGIN, _MIX = 1, 2, 4, 8, 16, 32
_WIDTH = 2 * len(_SHAPES) + 22
_CACHED_RUNS = 200_000
_CHAIN = 16
_STRETCH = 4000
# Made-up texts to learn from beside a corpus, with secrets in brackets: those of one corpus may all look alike.
_PLAIN_VALUES = ("hunter22", "Xk9fQ2ab", "open-sesame-door", "OPENSESAME", "84629173", "rosebud", "a1B2.c3D4_e5")
_MIXED_VALUES = ("hunter22", "Xk9fQ2ab", "a1B2.c3D4_e5", "9f8e7d6c5b4a", "Qw7-Er8-Ty9", "zXcVbNm123")
_SIGNS = (": ", "=", ' = "')
_EXAMPLES = [f"{name}{sign}[{value}]" for name in ("password", "secret", "pwd", "passphrase") for sign in _SIGNS for value in _PLAIN_VALUES]
_EXAMPLES += [f"{name}{sign}[{value}]" for name in ("token", "api_key", "key", "auth") for sign in _SIGNS for value in _MIXED_VALUES]
_EXAMPLES += [f"{name}: Bearer [{value}]" for name in ("auth", "Authorization") for value in _MIXED_VALUES] * 3
_EXAMPLES += [f"{kind}://{user}:[{value}]@{host}" for kind, user, host in (("mysql", "root", "db.example.org/shop"), ("https", "jo", "example.org"), ("amqp", "app", "queue/x1"))
              for value in (*_PLAIN_VALUES, *_MIXED_VALUES)]
_EXAMPLES += ["Note: the secret of a good token is its key, and the author keeps the password in a safe. Open: 10:30 to 18:00.",
              "See: https://example.org/a-page/of-2024.html or write to the office (room 12b), phone: 555-0134, total = 1200.50.",
              "It was a well-known house: large, old and quiet; name = value, size: 24x36, model: AB12, date: 2024-05-17.",
              "The key: listen before you speak. Auth: required for all. A token: small, round. Keys: left, right. Donkey: grey.",
              "Write to jo@example.org: she answers. The bearer brings news; the key = practice, and a token of thanks."] * 20
_OUT, _BEGIN, _IN = range(3)
_FORBIDDEN = -1e4
Span = tuple[int, int, str, int]  # start, end, kind, start of the part to hide
Look = tuple[tuple[tuple[int, int, bool], ...], int]  # shape, length and a following @ of a run's tokens; the bits above


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns match, by start and kind."""
    found = [(m.start(), m.end(), "assign", m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), m.end(), "access", m.start()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), "hex", m.start()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _look(run: str, tokens: list[tuple[int, int]], around: int) -> Look:
    """What the field knows of a run, given where its tokens lie."""
    return tuple((next(i for i, shape in enumerate(_SHAPES) if shape.fullmatch(run, a, b)),
                  min(5, (b - a).bit_length()) + (b - a >= 24), run[b : b + 1] == "@") for a, b in tokens), around | _MIX * bool(_MIXED.search(run))


def _features(look: Look) -> np.ndarray:
    """The 0/1 features of a run's tokens."""
    tokens, around = look
    assigned, strong, rich, weak, login, mixed = ((around & bit) > 0 for bit in (_ASSIGNED, _AFTER_STRONG, _RICH, _AFTER_WEAK, _LOGIN, _MIX))
    rows = np.zeros((len(tokens), _WIDTH))
    for i, (shape, size, at) in enumerate(tokens):
        rows[i, shape] = 1
        if i:
            rows[i, len(_SHAPES) + tokens[i - 1][0]] = 1
        rest = rows[i, 2 * len(_SHAPES) :]
        rest[min(5, size)] = 1
        rest[6:] = (1, strong, assigned, strong & assigned, i == 0, len(tokens) == 1, size > 5, rich, weak, weak & mixed, weak & mixed & assigned,
                    mixed, login, login & at, login & any(t[2] for t in tokens[:i]), strong & mixed)
    return rows


def _surroundings(gap: str, run: str, before: str) -> int:
    """The bits for an assignment sign before a run, and for a login in an address (``//name:run@host``)."""
    if gap == " " or gap.rstrip(" \"'")[-1:] not in ("=", ":"):
        return 0
    return _ASSIGNED | _LOGIN * (gap == ":" and "@" in run and before.startswith("//"))


def _announces(run: str) -> int:
    """The bit that a run sets for the one after it."""
    found = _KEYWORD.search(run[-24:])
    return 0 if not found else _AFTER_STRONG if found[1] else _AFTER_WEAK


def _symbol_rich(text: str) -> bool:
    return 20 * sum(map(text.count, "#*$%&|")) > len(text)


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


class SecretTagger:
    """A conditional random field over the tokens of a run."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves
        self.states: dict[Look, list[int]] = {}
        # By what surrounds a run: its secrets, and the bit it sets for the run after it.
        self.runs: list[dict[str, tuple[list[tuple[int, int]], int]]] = [{} for _ in range(_MIX)]
        self.quiet: list[set[str]] = [set(), set()]  # runs without secrets or keywords, unless something precedes them

    def tag(self, rows: np.ndarray) -> list[int]:
        """The most likely states (Viterbi)."""
        scores, back = rows @ self.weights, []
        best = scores[0] + np.array([0, 0, _FORBIDDEN])
        for step in scores[1:]:
            options = best[:, None] + self.moves
            back.append(options.argmax(axis=0))
            best = options.max(axis=0) + step
        states = [int(best.argmax())]
        for choice in reversed(back):
            states.append(int(choice[states[-1]]))
        return states[::-1]

    def secrets_in(self, run: str, around: int) -> list[tuple[int, int]]:
        """Start and end of the secrets in a run."""
        tokens = [m.span() for m in _TOKEN.finditer(run)]
        if not tokens:
            return []
        look = _look(run, tokens, around)
        if look not in self.states:
            if len(self.states) >= _CACHED_RUNS:
                self.states.clear()
            self.states[look] = self.tag(_features(look))
        own: list[tuple[int, int]] = []
        for (a, b), state in zip(tokens, self.states[look]):
            if state == _BEGIN:
                own.append((a, b))
            elif state == _IN and own:
                own[-1] = own[-1][0], b
        return own

    def spans(self, text: str) -> list[Span]:
        """Secrets that the field finds in a text."""
        pairs, rich, keyword, hits = _RUN.findall(text), _RICH * _symbol_rich(text), 0, []
        quiet = self.quiet[rich > 0]
        for i, (gap, run) in enumerate(pairs):
            if gap == " " and run in quiet and not keyword:
                continue
            around = rich | keyword | _surroundings(gap, run, pairs[i - 1][1] if i else "")
            known = self.runs[around]
            if run not in known:
                if len(known) >= _CACHED_RUNS:
                    known.clear()
                    quiet.clear()
                known[run] = self.secrets_in(run, around), _announces(run)
            own, keyword = known[run]
            if own:
                hits.append((i, own))
            elif around == rich and not keyword:
                quiet.add(run)
        found: list[Span] = []
        ends = [0, *itertools.accumulate(len(gap) + len(run) for gap, run in pairs)] if hits else []
        for i, own in hits:
            at = ends[i] + len(pairs[i][0])
            for a, b in own:
                padding = text[at + b : at + b + 2]
                found.append((at + a, at + b + len(padding) - len(padding.lstrip("=")), "model", at + a))
        return found


def _chains(texts: list[tuple[str, list[tuple[int, int]]]]) -> Counter[tuple[Look, tuple[int, ...]]]:
    """How often runs of each look have which tags, in texts with known secrets. Long runs count in pieces."""
    chains: Counter[tuple[Look, tuple[int, ...]]] = Counter()
    for text, secrets in texts:
        rich, at, keyword, before = _RICH * _symbol_rich(text), 0, 0, ""
        for gap, run in _RUN.findall(text):
            at += len(gap)
            tokens = [m.span() for m in _TOKEN.finditer(run)]
            if tokens:
                secret = [any(start < at + b and at + a < end for start, end in secrets) for a, b in tokens]
                tags = [_OUT if not s else _IN if i and secret[i - 1] else _BEGIN for i, s in enumerate(secret)]
                looks, around = _look(run, tokens, rich | keyword | _surroundings(gap, run, before))
                for i in range(0, len(tags), _CHAIN):
                    piece = tags[i : i + _CHAIN]
                    chains[(looks[i : i + _CHAIN], around), (_BEGIN if piece[0] == _IN else piece[0], *piece[1:])] += 1
            keyword, before = _announces(run), run
            at += len(run)
    return chains


def _example(marked: str) -> tuple[str, list[tuple[int, int]]]:
    """An example's text and secret, from its text with the secret in brackets."""
    start, end = marked.find("["), marked.find("]")
    return (marked, []) if start < 0 else (marked[:start] + marked[start + 1 : end] + marked[end + 1 :], [(start, end - 1)])


def fit_tagger(texts: list[str], rounds: int = 300, rate: float = 0.1, decay: float = 0.1) -> SecretTagger:
    """Fit the field by gradient ascent (Adam) on the likelihood of the tags that the patterns imply."""
    counted = _chains([(text, [(hide, end) for _, end, _, hide in pattern_spans(text)]) for text in texts] + [*map(_example, _EXAMPLES)])
    chains = [(_features(look), tags) for look, tags in counted]
    weights, moves = np.zeros((_WIDTH, 3)), np.zeros((3, 3))
    moves[_OUT, _IN] = moves[_BEGIN, _BEGIN] = moves[_IN, _BEGIN] = _FORBIDDEN
    n, length = len(chains), max(len(tags) for _, tags in chains)
    times = np.array([*counted.values()], float)[:, None, None]
    x, y, real = np.zeros((n, length, _WIDTH)), np.zeros((n, length, 3)), np.zeros((n, length), bool)
    for i, (rows, tags) in enumerate(chains):
        x[i, : len(tags)], real[i, : len(tags)] = rows, True
        y[i, np.arange(len(tags)), tags] = 1
    seen_moves = np.einsum("nti,ntj->ij", y[:, :-1] * times, y[:, 1:])
    flat, allowed = x.reshape(-1, _WIDTH), moves > _FORBIDDEN / 2
    mean, square = np.zeros((_WIDTH + 3, 3)), np.zeros((_WIDTH + 3, 3))
    for step_no in range(1, rounds + 1):
        scores = x @ weights
        scores[:, 0, _IN] += _FORBIDDEN
        ahead, behind = np.zeros((n, length, 3)), np.zeros((n, length, 3))
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            step = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        total = _log_sum(ahead[:, -1], 1)
        expected_moves = np.zeros((3, 3))
        for t in range(length - 2, -1, -1):
            onward = moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :]
            behind[:, t] = np.where(real[:, t + 1, None], _log_sum(onward, 2), 0)
            both = np.exp(ahead[:, t, :, None] + onward - total[:, None, None])
            expected_moves += (both * real[:, t + 1, None, None] * times).sum(axis=0)
        chance = np.exp(ahead + behind - total[:, None, None]) * real[:, :, None]
        slope = np.concatenate([flat.T @ ((y - chance) * times).reshape(-1, 3) - decay * weights,
                                np.where(allowed, seen_moves - expected_moves - decay * moves, 0)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        change = rate * mean / (1 - 0.9**step_no) / (np.sqrt(square / (1 - 0.99**step_no)) + 1e-8)
        weights += change[:_WIDTH]
        moves += change[_WIDTH:]
    return SecretTagger(weights, moves)


def learn_tagger(docs: DataFrame, key: str = "doc_id", text: str = "text", training_rows: int = 400) -> SecretTagger:
    """Fit a tagger on at most `training_rows` texts with numbers or assigned keywords, chosen by a hash of the key.

    The hashes are chosen first, and of each chosen text one stretch of bounded length travels to the driver.
    """
    texts = docs.select(F.col(text).alias("text"), F.xxhash64(key).alias("order"))
    pattern = rf"[0-9]{{4}}|(?i:{_STRONG}|{_WEAK})s?[\"']? *[:=]"
    telling = F.col("text").rlike(pattern)
    last = texts.filter(telling).select("order").orderBy("order").limit(training_rows).agg(F.max("order")).first()[0]
    rows = (texts.filter(F.col("order") <= last).filter(telling)
            .orderBy("order", "text").limit(training_rows)
            .select(F.substr("text", F.greatest(F.lit(1), F.regexp_instr("text", F.lit(pattern)) - _STRETCH // 2), F.lit(_STRETCH)).alias("text"))
            .collect())
    return fit_tagger([row.text for row in rows])


def all_spans(text: str, tagger: SecretTagger) -> list[Span]:
    """Pattern spans, and the tagger's spans that touch none of them."""
    base = pattern_spans(text)
    extra = [s for s in tagger.spans(text) if not any(s[0] < b[1] and b[0] < s[1] for b in base)]
    return sorted(base + extra, key=lambda span: (span[0], KINDS.index(span[2])))


def find_secrets(text: Column, tagger: SecretTagger) -> Column:
    """Struct of `base` and `spans`: comma-joined kind:start:end in characters, by patterns alone and in all.

    Null and empty texts have none.
    """
    def listed(spans: list[Span]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for start, end, kind, _ in spans)

    @F.pandas_udf("base string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = [all_spans(text or "", tagger) for text in texts]
        return pd.DataFrame({"base": [listed([s for s in spans if s[2] != "model"]) for spans in found],
                             "spans": [listed(spans) for spans in found]})

    return find(text)


def hide_secrets(text: Column, tagger: SecretTagger, mask: str = "[hidden]") -> Column:
    """The text with each secret replaced by `mask`; names of assigned secrets stay. Null stays null."""
    @F.pandas_udf("string")
    def hide(texts: pd.Series) -> pd.Series:
        def masked(text: str | None) -> str | None:
            pieces, at = [], 0
            for _, end, _, start in sorted(all_spans(text or "", tagger), key=lambda span: span[3]):
                if start >= at:
                    pieces += [text[at:start], mask]
                at = max(at, end)
            return text if not pieces else "".join([*pieces, text[at:]])
        return texts.map(masked)

    return hide(text)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens, with counts by pattern."""
    docs = read_table(spark, base_dir, "documents")
    found = docs.select("doc_id", find_secrets(F.col("text"), learn_tagger(docs)).alias("found"))
    counts = [F.regexp_count("found.base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2("found.base", 256).alias("base_sha256"), F.col("found.spans").alias("spans"))
