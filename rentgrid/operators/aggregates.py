"""Aggregations that need more than one built-in call.

Exact percentiles are computed from value counts: rows are first reduced to one row per
(group, value) with map-side combining, then a running count over the ordered values finds the
rows at the wanted ranks. A group therefore costs memory for its distinct values only, never
for its rows, and the sort in the window spills to disk when a group is large.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def quantile_columns(counts: DataFrame, keys: Sequence[str], value: str, weight: str,
                     percentiles: Mapping[str, float], as_double: bool = True) -> tuple[DataFrame, list[Column]]:
    """Annotate value counts with running ranks and return the aggregate expressions.

    ``counts`` holds one row per group and distinct non-null ``value`` with its row count in
    ``weight``. The returned expressions, evaluated in ``groupBy(*keys).agg(...)`` on the
    annotated frame, give each percentile ``p`` interpolated linearly at position
    ``p × (n − 1)`` of the ascending values (counted from 0): exact decimals for decimal
    values, cast to doubles unless ``as_double`` is false.

    Positions are computed in integers (``p`` as an exact fraction), so each row only compares
    longs; the one decimal interpolation happens per group, after aggregation.
    """
    whole = Window.partitionBy(*keys)
    running = whole.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (counts
              .withColumn("_q_end", F.sum(weight).over(running))
              .withColumn("_q_n", F.sum(weight).over(whole))
              .withColumn("_q_start", F.col("_q_end") - F.col(weight)))
    return _with_positions(ranked, percentiles), _values_at_positions(value, percentiles, as_double)


def _with_positions(df: DataFrame, percentiles: Mapping[str, float]) -> DataFrame:
    """Add each percentile's lower position among ``_q_n`` values, and the remainder of its division."""
    for i, p in enumerate(percentiles.values()):
        share = Fraction(str(p))
        scaled = f"(CAST({share.numerator} AS BIGINT) * (_q_n - 1))"
        df = (df.withColumn(f"_q_lo{i}", F.expr(f"{scaled} div {share.denominator}"))
              .withColumn(f"_q_rem{i}", F.expr(f"{scaled} % {share.denominator}")))
    return df


def _upper_position(i: int) -> Column:
    return F.col(f"_q_lo{i}") + F.when(F.col(f"_q_rem{i}") > 0, 1).otherwise(0)


def _covers(position: Column) -> Column:
    return (F.col("_q_start") <= position) & (position < F.col("_q_end"))


def _values_at_positions(value: str, percentiles: Mapping[str, float], as_double: bool) -> list[Column]:
    exprs = []
    for i, (name, p) in enumerate(percentiles.items()):
        low, high = (F.max(F.when(_covers(at), F.col(value))) for at in (F.col(f"_q_lo{i}"), _upper_position(i)))
        result = low + (high - low) * F.max(f"_q_rem{i}") / F.lit(Fraction(str(p)).denominator)
        exprs.append((result.cast("double") if as_double else result).alias(name))
    return exprs


def value_range(number: Column) -> Column:
    """A number's range, a thousandth of a decade wide.

    The logarithm never falls as numbers grow, so ranges follow the order of the numbers.
    """
    number = number.cast("double")
    return (F.signum(number) * F.floor(F.log10(F.abs(number) + 1) * 1000)).cast("bigint")


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                      percentiles: Mapping[str, float], as_double: bool = True) -> DataFrame:
    """Exact, linearly interpolated percentiles of ``value`` per group (nulls ignored).

    Groups with NULL keys are groups of their own. Groups whose values are all NULL are absent.
    The result also carries ``n_values``, the number of non-null values of each group.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_q_rows")))
    return percentiles_of_counts(counts, keys, value, "_q_rows", percentiles, as_double)


def percentiles_of_counts(counts: DataFrame, keys: Sequence[str], value: str, weight: str,
                          percentiles: Mapping[str, float], as_double: bool = True) -> DataFrame:
    """``exact_percentiles`` from value counts, for groups too large to be ordered in one task.

    A first step counts rows in narrow value ranges and finds those that hold the wanted positions. Only values in those ranges are then ordered, each range on its own.
    """
    ranged = counts.withColumn("_q_range", value_range(F.col(value)))
    whole = Window.partitionBy(*keys)
    up_to = whole.orderBy("_q_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = (ranged.groupBy(*keys, "_q_range").agg(F.sum(weight).alias("_q_size"))
             .withColumn("_q_end", F.sum("_q_size").over(up_to)).withColumn("_q_n", F.sum("_q_size").over(whole))
             .withColumn("_q_start", F.col("_q_end") - F.col("_q_size")))
    wanted = F.lit(False)
    for i in range(len(percentiles)):
        wanted = wanted | _covers(F.col(f"_q_lo{i}")) | _covers(_upper_position(i))
    chosen = _with_positions(sizes, percentiles).where(wanted).drop("_q_end", "_q_size")
    names = [*keys, "_q_range"]
    chosen = chosen.select(*[F.col(c).alias(f"_chosen_{c}") if c in names else F.col(c) for c in chosen.columns])
    inside = (Window.partitionBy(*names).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (ranged.join(chosen, [F.col(c).eqNullSafe(F.col(f"_chosen_{c}")) for c in names])
              .withColumn("_q_end", F.col("_q_start") + F.sum(weight).over(inside))
              .withColumn("_q_start", F.col("_q_end") - F.col(weight)))
    return ranked.groupBy(*keys).agg(*_values_at_positions(value, percentiles, as_double), F.max("_q_n").alias("n_values"))


def pearson(y, x) -> Column:
    """Pearson correlation over complete pairs; NULL (never an error) when a side is constant.

    Spark's ``corr`` divides by zero under ANSI mode on a constant column, so the coefficient
    is written from the regression sums with ``try_divide``.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def decimal_mean(total: Column, count: Column, scale: int = 4) -> Column:
    """``total / count`` in exact decimal arithmetic (12 fraction digits); NULL when count is 0.

    Sums below 10^26 and counts below 10^12 keep full precision, so rounding a mean to a few
    places afterwards rounds the exact value rather than a binary approximation.
    """
    num = total.cast(DecimalType(min(38, 26 + scale), scale))
    return F.try_divide(num, F.nullif(count, F.lit(0)).cast(DecimalType(12, 0)))


def exact_mean(c, scale: int = 4) -> Column:
    """Mean of a column as an exact decimal (see ``decimal_mean``); nulls are ignored.

    ``scale`` is the number of fraction digits of the input values.
    """
    c = F.col(c) if isinstance(c, str) else c
    return decimal_mean(F.sum(c), F.count(c), scale)
