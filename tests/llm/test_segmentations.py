"""Sampled segmentations: exact round trips, distinct samples, and the right frequencies."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from rentgrid.llm.segmentations import Lattice, sample_segmentations, sample_texts

# Made-up texts, some deliberately odd.
TEXTS = [None, "", " ", "a", "two words", "  a\n\n b\t", "é 🙂 中\x00", "w" * 5000, "many words here " * 500]


def test_samples_decode_to_the_text_and_differ(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = sample_segmentations(docs, model, count=3).collect()
    assert {row.doc_id for row in rows} == set(range(len(TEXTS)))
    assert all(row.decoded and row.log_inclusion <= 0 for row in rows)
    assert len({(row.doc_id, bytes(row.ids)) for row in rows}) == len(rows)
    again = sample_segmentations(docs.repartition(4), model, count=3).collect()
    assert {tuple(row) for row in rows} == {tuple(row) for row in again}
    assert not sample_segmentations(docs.limit(0), model).collect()


@pytest.fixture(scope="module")
def lattice():
    return Lattice(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def all_segmentations(lattice, text):
    """Every way to put a text together from pieces, with its probability."""
    ways = [{(): 1.0}]
    for end in range(1, len(text) + 1):
        ways.append({})
        for start in range(end):
            number, score = lattice.score.get(text[start:end], (None, 0))
            ids = (number,)
            if number is None and end - start == 1:
                ids = tuple(lattice.byte_ids[bytes([byte])] for byte in text[start].encode())
                score = lattice.byte_score * len(ids)
            if ids != (None,):
                ways[end].update({(*before, *ids): p * np.exp(score) for before, p in ways[start].items()})
    total = sum(ways[-1].values())
    return {ids: p / total for ids, p in ways[-1].items()}


def samples(lattice, text, count, seeds):
    texts = [text] * len(seeds)
    return [[(tuple(ids.tolist()), *rest) for ids, *rest in own] for own in sample_texts(lattice, texts, seeds, count)]


def test_every_segmentation_can_be_drawn(lattice):
    for text in ["rentals", "a été", "x\ny 🙂a", "中文字中文", "a    b", "\n     x "]:
        expected = all_segmentations(lattice, " " + text)
        (drawn,) = samples(lattice, text, len(expected) + 5, np.array([7]))
        assert len(drawn) == len(expected)
        assert {ids for ids, _, _ in drawn} == expected.keys()
        assert all(np.isclose(likely, np.log(expected[ids])) for ids, likely, _ in drawn)


def test_a_long_text_without_spaces_has_many_segmentations(lattice):
    (drawn,) = samples(lattice, "https://example.org/" + "longpath" * 50, 40, np.array([3]))
    assert len({ids for ids, _, _ in drawn}) == 40


def test_draws_follow_the_law_of_sampling_without_replacement(lattice):
    law, n = all_segmentations(lattice, " the so"), 20_000
    pairs = Counter((first, second) for (first, *_), (second, *_) in samples(lattice, "the so", 2, np.arange(n)))
    for first, p in law.items():
        for second, q in law.items():
            expected = 0 if first == second else p * q / (1 - p)
            assert abs(pairs[first, second] / n - expected) < 0.015
    assert sum(law[first] > 0.01 for first in law) > 1
