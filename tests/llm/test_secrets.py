"""Secrets that no fixed pattern covers, on made-up texts."""

from __future__ import annotations

import random

import pytest

from rentgrid.llm import secrets

# Made up for these tests: no credential is real.
PROSE = "The flat has two rooms, a key to the yard and a well-known view: the sea. Call 555-0199 before 18:30. "
TEXTS = [PROSE * 3, PROSE + 'token = "0f3a9bc41d5e6f7081920a3b4c5d6e7f80912233"', PROSE]


@pytest.fixture(scope="module")
def tagger():
    return secrets.fit_tagger(TEXTS)


@pytest.mark.parametrize("before, secret", [
    ("pwd: ", "Xk9fQ2ab"), ("pwd=", "Xk9fQ2ab"), ("credential: ", "correct-horse-battery-staple"), ('credentials = "', "P@ss!w0rd")])
def test_short_secrets_and_those_without_digits_are_found(tagger, before, secret):
    text = f"{PROSE}{before}{secret}"
    start = len(PROSE + before)
    assert secrets.all_spans(text, tagger) == [(start, len(text), "model", start)]


def test_prose_holds_no_secrets(tagger):
    assert not secrets.all_spans(PROSE * 2, tagger)


def test_equal_runs_are_judged_by_their_place(tagger):
    text = "a rosebud, pwd: rosebud and a rosebud"
    assert [text[a:b] for a, b, _, _ in secrets.all_spans(text, tagger)] == ["rosebud"]
    assert secrets.all_spans(text, tagger)[0][0] == text.index("rosebud and")


def test_short_secrets_are_hidden(spark, tagger):
    docs = spark.createDataFrame([(f"{PROSE}pwd: Xk9fQ2ab",)], "text string")
    assert docs.select(secrets.hide_secrets(docs.text, tagger)).first()[0] == f"{PROSE}pwd: [hidden]"


@pytest.mark.parametrize("text, secret", [
    ("The key: remember to lock the door", None), ("monkey: banana", None), ("auth: Bearer abcdEFGH1234xyz", "abcdEFGH1234xyz"),
    ("postgres://user:S3cretPw@host/db", "S3cretPw")])
def test_keywords_in_sentences_and_addresses(tagger, text, secret):
    assert [text[a:b] for a, b, _, _ in secrets.all_spans(text, tagger)] == ([secret] if secret else [])


def test_held_out_precision_and_recall(tagger):
    # Made up: names, values and sentences that the tagger has not learned from.
    pick = random.Random(3)
    found = wanted = right = 0
    for _ in range(600):
        value = "".join(pick.choices("abcdefghjkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=pick.randint(8, 20)))
        word = pick.choice(["remember", "wait", "Sunday", "blue", "nothing", "courage"])
        text, secret = pick.choice([
            (f"client_auth = {value}", value), (f"my pwd: {value} thanks", value), (f"ftp://bob:{value}@files.example.net/a", value),
            (f"Authorization: Bearer {value}", value), (f"credentials='{value}'", value), (f"the key: {word} and more", None),
            (f"turkey: {word}", None), (f"auth: {word}", None), (f"meet at 10:45, {word}: room 12b", None), (f"https://example.net/{word}/2024?page=2", None)])
        spans = [text[a:b] for a, b, _, _ in secrets.all_spans(text, tagger)]
        found, wanted, right = found + len(spans), wanted + (secret is not None), right + (secret in spans)
    assert right / found >= 0.95 and right / wanted >= 0.95, (found, wanted, right)


def test_long_runs_are_learned_in_pieces():
    run = ".".join(["ab1"] * 40)
    assert sum(len(tags) * n for (_, tags), n in secrets._chains([(run, [])]).items()) == 40
