"""How far the scraped values of each month have moved from those of the month before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.functions import month_start, parse_ymd
from rentgrid.operators.aggregates import value_range
from rentgrid.sources.tables import LISTING_COLUMNS

NUMBERS = ["accommodates", "price", "availability_30", "number_of_reviews", *[c for c in LISTING_COLUMNS if c.startswith("review_scores_")]]
COMPARED = [c for c in LISTING_COLUMNS if c not in ("listing_id", "host_id", "host_name", "scraped_date")]
SERIES = ["month", "column_name"]


def _value_counts(listings: DataFrame) -> DataFrame:
    """Rows per month, column and value; numbers and texts apart, neither for cells that are blank or no number."""
    cells = (listings.where(F.trim("scraped_date") != "").withColumn("month", month_start(parse_ymd("scraped_date")))
             .unpivot("month", COMPARED, "column_name", "cell"))
    numeric = F.col("column_name").isin(NUMBERS)
    return (cells.groupBy(*SERIES, (F.col("cell") == "").alias("blank"),
                          F.when(numeric, F.col("cell").try_cast("decimal(38,10)")).alias("number"),
                          F.when(~numeric & (F.col("cell") != ""), F.col("cell")).alias("text"))
            .agg(F.count(F.lit(1)).alias("rows")))


def _with_previous_month(counts: DataFrame) -> DataFrame:
    """Each value's rows in a month (``now``) and in the closest earlier month that has any (``before``)."""
    # One row per month in all, so a single window is small.
    months = (counts.select("month").distinct()
              .withColumn("previous_month", F.lag("month").over(Window.orderBy("month"))).where("previous_month IS NOT NULL"))
    now = counts.join(months, "month").withColumn("now", F.col("rows")).withColumn("before", F.lit(0).cast("bigint"))
    earlier = counts.withColumnRenamed("month", "previous_month").join(months, "previous_month")
    before = earlier.withColumn("now", F.lit(0).cast("bigint")).withColumn("before", F.col("rows"))
    return (now.unionByName(before).groupBy(*SERIES, "previous_month", "blank", "number", "text")
            .agg(F.sum("now").alias("now"), F.sum("before").alias("before")))


def _largest_gap(numbers: DataFrame) -> DataFrame:
    """The largest distance between the shares of values up to some number, in ``now`` and in ``before``.

    Running sums first pass over narrow value ranges, then within each range, so no task orders all values of a month.
    """
    ranged = numbers.withColumn("_range", value_range(F.col("number")))
    earlier = Window.partitionBy(*SERIES).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(*SERIES, "_range").agg(F.sum("now").alias("_now"), F.sum("before").alias("_before"))
              .select(*SERIES, "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_start") for c in ("_now", "_before")]))
    inside = Window.partitionBy(*SERIES, "_range").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = ranged.join(starts, [*SERIES, "_range"]).select(
        *SERIES, ((F.col("_now_start") + F.sum("now").over(inside)) / F.col("all_now")
                  - (F.col("_before_start") + F.sum("before").over(inside)) / F.col("all_before")).alias("gap"))
    return reached.groupBy(*SERIES).agg(F.max(F.abs("gap")).alias("shift"))


def scrape_distribution_drift(listings: DataFrame) -> DataFrame:
    """Per month and scraped column: the share of blank cells, now and in the previous month, and the shift of values.

    The shift lies between 0 (equal shares) and 1 (nothing in common): for numbers the Kolmogorov-Smirnov distance, for
    texts half the summed differences of shares. It is NULL if either month has no value. Missing cells count as rows
    but as neither blank nor a value.
    """
    values = _with_previous_month(_value_counts(listings).checkpoint())
    known = F.col("number").isNotNull() | F.col("text").isNotNull()

    def share(rows: str):
        return F.try_divide(F.sum(F.when(F.col("blank"), F.col(rows)).otherwise(0)) * F.lit(100.0), F.sum(rows))

    series = values.groupBy(*SERIES, "previous_month").agg(
        share("now").alias("blank_share"), share("before").alias("previous_blank_share"),
        F.sum(F.when(known, F.col("now"))).alias("all_now"), F.sum(F.when(known, F.col("before"))).alias("all_before"))
    comparable = values.where(known).join(
        series.where("all_now > 0 AND all_before > 0").select(*SERIES, "all_now", "all_before"), SERIES)
    texts = comparable.where("text IS NOT NULL").groupBy(*SERIES).agg(
        (F.sum(F.abs(F.col("now") / F.col("all_now") - F.col("before") / F.col("all_before"))) / 2).alias("shift"))
    shifts = texts.unionByName(_largest_gap(comparable.where("number IS NOT NULL")))
    return series.join(shifts, SERIES, "left").select(
        "month", "column_name", "previous_month", "blank_share", "previous_blank_share", "shift")


# Reference SQL (DuckDB).

SCRAPE_DISTRIBUTION_DRIFT_SQL = f"""
WITH c AS (SELECT CAST(date_trunc('month', CAST(scraped_date AS DATE)) AS DATE) AS month,
                  unnest([{", ".join(f"'{c}'" for c in COMPARED)}]) AS column_name, unnest([{", ".join(COMPARED)}]) AS cell
           FROM listings_raw WHERE trim(scraped_date, ' ') <> ''),
m AS (SELECT month, lag(month) OVER (ORDER BY month) AS previous_month FROM (SELECT DISTINCT month FROM c)),
b AS (SELECT month, column_name, 100.0 * COUNT(*) FILTER (WHERE cell = '') / COUNT(*) AS blank_share FROM c GROUP BY 1, 2),
v AS (SELECT *, CASE WHEN column_name IN ({", ".join(f"'{c}'" for c in NUMBERS)}) THEN TRY_CAST(cell AS DECIMAL(38,10)) END AS number
      FROM c WHERE cell <> ''),
n AS (SELECT month, column_name, COUNT(*) AS total FROM v GROUP BY 1, 2),
s AS (SELECT v.month, v.column_name, v.number, CASE WHEN v.number IS NULL THEN v.cell END AS cell, COUNT(*) / any_value(n.total) AS share
      FROM v JOIN n USING (month, column_name) GROUP BY 1, 2, 3, 4),
d AS (SELECT m.month, s.column_name, s.number, s.cell, SUM(CASE WHEN s.month = m.month THEN s.share ELSE -s.share END) AS diff
      FROM s JOIN m ON s.month IN (m.month, m.previous_month) WHERE m.previous_month IS NOT NULL GROUP BY 1, 2, 3, 4),
k AS (SELECT *, SUM(diff) OVER (PARTITION BY month, column_name ORDER BY number) AS gap FROM d),
h AS (SELECT month, column_name, CASE WHEN MAX(number) IS NULL THEN SUM(abs(diff)) / 2 ELSE MAX(abs(gap)) END AS shift
      FROM k GROUP BY 1, 2)
SELECT m.month, b.column_name, m.previous_month, b.blank_share, p.blank_share AS previous_blank_share,
       CASE WHEN n1.total > 0 AND n2.total > 0 THEN h.shift END AS shift
FROM m JOIN b ON b.month = m.month JOIN b p ON p.month = m.previous_month AND p.column_name = b.column_name
LEFT JOIN h ON h.month = m.month AND h.column_name = b.column_name
LEFT JOIN n n1 ON n1.month = m.month AND n1.column_name = b.column_name
LEFT JOIN n n2 ON n2.month = m.previous_month AND n2.column_name = b.column_name
"""
