"""Quality rules over document texts, run as a short-circuit cascade of built-in Spark functions.

Each rule's cost and rejection rate are measured on a sample, and the rules then run in order of
rejections per unit of cost; a document that one rule rejects is not tested by the costlier ones.
The order never changes which documents are rejected, only how soon and the rule that is named.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.llm.frames import let
from rentgrid.sources.tables import read_table

SPACES = " \t\n\x0b\x0c\r"
Measure = Callable[[str], Column]


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _characters(text: Column, others: str) -> Column:
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), others, "")).cast("long")


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return let(lines, lambda kept: (F.size(kept) - F.size(F.array_distinct(kept))).cast("long"))


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur at least twice in the text."""
    def covered(starts: Column) -> Column:
        first = F.struct(F.lit(0).alias("total"), F.lit(-3).alias("last"))
        return F.aggregate(
            starts, first,
            lambda seen, at: F.struct((seen.total + F.least(F.lit(3), at - seen.last)).alias("total"), at.alias("last")),
            lambda seen: seen.total.cast("long"))

    def repeated_starts(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
        return let(ordered, lambda rows: F.sort_array(F.transform(
            F.filter(rows, lambda row, i: F.coalesce(row.key == F.get(rows, i - 1).key, F.lit(False))
                     | F.coalesce(row.key == F.get(rows, i + 1).key, F.lit(False))),
            lambda row: row["at"])))

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - 2), lambda i: F.xxhash64(
        F.element_at(words, i), F.element_at(words, i + 1), F.element_at(words, i + 2)))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(let(windows, lambda keys: F.when(
        F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0).cast("long")).otherwise(
        let(repeated_starts(keys), covered))))


MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words).cast("long"),
    "word_chars": lambda text, words: F.length(F.array_join(words, "")).cast("long"),
    "n_symbols": lambda text, words: _characters(text, r"[^#*$%&|<>]+"),
    "n_capitals": lambda text, words: _characters(text, r"[^A-Z]+"),
    "n_dup_lines": lambda text, words: _duplicate_lines(text),
    "n_repeat_words": lambda text, words: _repeated_words(words),
    "n_lines": lambda text, words: F.size(F.split(F.coalesce(text, F.lit("")), "\n")).cast("long"),
}


@dataclass(frozen=True)
class Rule:
    """A named test over the text measures; true rejects the document."""

    name: str
    rejects: Callable[[Measure], Column]


RULES = (
    Rule("repeated_phrases", lambda of: 100 * of("n_repeat_words") > 50 * of("n_words")),
    Rule("repeated_lines", lambda of: 10 * of("n_dup_lines") > 4 * of("n_lines")),
    Rule("capitals", lambda of: 2 * of("n_capitals") > of("word_chars")),
    Rule("symbols", lambda of: 10 * of("n_symbols") > 3 * of("n_words")),
    Rule("too_short", lambda of: of("n_words") < 50),
)


def first_failure(rules: Sequence[Rule], of: Measure) -> Column:
    """Name of the first rule that rejects, or null; later rules are not evaluated."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(rule.rejects(of), F.lit(rule.name))
    return verdict.otherwise(F.lit(None).cast("string"))


def _lazy(text: Column, words: Column) -> Measure:
    return lambda name: MEASURES[name](text, words)


def _test(rule: Rule) -> Callable[[Column], Column]:
    return lambda words: rule.rejects(_lazy(F.col("text"), words))


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text",
                sample_rows: int = 1000, seed: int = 17) -> list[Rule]:
    """The rules by falling rejections per second, measured on about `sample_rows` random documents."""
    total = docs.count()
    if not total:
        return list(rules)
    sample = docs.select(F.col(text).alias("text")).sample(min(1.0, sample_rows / total), seed=seed).persist()
    tested = [let(words_of(F.col("text")), _test(rule)) for rule in rules]
    sample.select(*[F.count_if(test) for test in tested]).first()  # fills the cache and compiles the code
    gain = {}
    for rule, test in zip(rules, tested):
        start = time.perf_counter()
        rejected = sample.select(F.count_if(test)).first()[0]
        gain[rule.name] = rejected / (time.perf_counter() - start)
    sample.unpersist()
    return sorted(rules, key=lambda rule: -gain[rule.name])


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", sample_rows: int = 1000) -> DataFrame:
    """The rows that no rule rejects, with all their columns.

    Null and empty texts have no words, so `too_short` rejects them. Repeated rows are judged alike.
    """
    ordered = order_rules(docs, rules, text, sample_rows)
    verdict = let(words_of(docs[text]), lambda words: first_failure(ordered, _lazy(docs[text], words)))
    return docs.filter(verdict.isNull())


def quality_report(docs: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text",
                   sample_rows: int = 1000) -> DataFrame:
    """Every document's measures with the rule that rejects it (null if none does)."""
    ordered = order_rules(docs, rules, text, sample_rows)
    measures = let(words_of(F.col("text")), lambda words: F.struct(
        *[measure(F.col("text"), words).alias(name) for name, measure in MEASURES.items()]))
    measured = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).select("doc_id", measures.alias("m"))
    return measured.select("doc_id", "m.*", first_failure(ordered, lambda name: F.col("m")[name]).alias("rejected_by"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text measures and the keep-or-reject verdict of every document."""
    report = quality_report(read_table(spark, base_dir, "documents"))
    return report.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        F.col("rejected_by").isNull().alias("kept"), "rejected_by")
