"""Reports by calendar month: counts, area splits and the busiest months.

Every count is a ``groupBy`` with map-side partial aggregation, so the shuffle
carries one row per (partition, group), however skewed the areas are. The
ranking windows run on those aggregates only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.parsing import signed_int
from blotter.operators.ranking import top_n_per_group

TOP_MONTHS = 3


def monthly_counts(curated: DataFrame, date_col: str = "date_rptd") -> DataFrame:
    """Rows per (year, month); unreadable dates form one (NULL, NULL) group."""
    return curated.groupBy(
        F.year(date_col).alias("year"), F.month(date_col).alias("month")
    ).agg(F.count(F.lit(1)).alias("crime_total"))


def monthly_counts_by_area(curated: DataFrame, date_col: str = "date_rptd") -> DataFrame:
    """Rows per (year, month, area as an integer); NULLs form their own groups."""
    return curated.groupBy(
        F.year(date_col).alias("year"),
        F.month(date_col).alias("month"),
        signed_int("area").alias("area"),
    ).agg(F.count(F.lit(1)).alias("crime_total"))


def rank_months(counts: DataFrame, within: list[str], n: int = TOP_MONTHS) -> DataFrame:
    """Rank (year, month) counts within each group of ``within``; keep ranks <= n."""
    # Ties go to the later month.
    ranked = top_n_per_group(
        counts, within, [F.col("crime_total").desc(), F.col("month").desc()], n
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def top_months(curated: DataFrame, n: int = TOP_MONTHS, date_col: str = "date_rptd") -> DataFrame:
    """The n busiest months of each year, ranked 1..n; sorted by year, rank.

    Rows with an unreadable date are left out; a year with fewer than n
    months has fewer rows.
    """
    counts = monthly_counts(curated, date_col).filter(F.col("year").isNotNull())
    return (
        rank_months(counts, ["year"], n)
        .select("year", "month", "crime_total", "rank")
        .orderBy("year", "rank")
    )


def top_months_by_area(curated: DataFrame, n: int = TOP_MONTHS) -> DataFrame:
    """The n busiest months of each (area, year)."""
    counts = monthly_counts_by_area(curated).filter(
        F.col("year").isNotNull() & F.col("area").isNotNull()
    )
    return rank_months(counts, ["area", "year"], n).select(
        "area", "year", "month", "crime_total", "rank"
    )


# Each year's months are gathered, at most twelve, and sorted by count and
# month together, so the later of two equal months comes first.
BUSIEST_MONTHS = """
WITH months AS (
    SELECT extract(YEAR FROM date_rptd) AS year,
           struct(count(*) AS reports, extract(MONTH FROM date_rptd) AS month) AS entry
    FROM {view}
    GROUP BY extract(YEAR FROM date_rptd), extract(MONTH FROM date_rptd)
), years AS (
    SELECT year, slice(sort_array(collect_list(entry), false), 1, {n}) AS busiest
    FROM months
    GROUP BY year
    HAVING year IS NOT NULL
)
SELECT year, place.month, place.reports AS crime_total, pos + 1 AS rank
FROM years LATERAL VIEW posexplode(busiest) AS pos, place
ORDER BY year, rank
"""


def top_months_sql(spark: SparkSession, curated: DataFrame, n: int = TOP_MONTHS) -> DataFrame:
    """:func:`top_months` answered by one Spark SQL statement over a named view.

    The view has a name of its own and is gone once the statement is planned.
    """
    view = f"reports_{uuid.uuid4().hex}"
    curated.createTempView(view)
    try:
        return spark.sql(BUSIEST_MONTHS.format(view=view, n=int(n)))
    finally:
        spark.catalog.dropTempView(view)


def area_share_by_year(curated: DataFrame) -> DataFrame:
    """Each area's share of a year's readable rows (shares of a year sum to 1)."""
    counts = (
        curated.select(F.year("date_rptd").alias("year"), signed_int("area").alias("area"))
        .filter(F.col("year").isNotNull() & F.col("area").isNotNull())
        .groupBy("year", "area")
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    year_total = F.sum("reports").over(Window.partitionBy("year"))
    return counts.withColumn("share", F.col("reports") / year_total)


# A window over the counts ranks them; a second one looks up the same offence's
# rank one calendar year before.
OFFENCE_RANKS = """
WITH offences AS (
    SELECT area, year, crm_cd, count(*) AS crime_total,
           count(*) / sum(count(*)) OVER (PARTITION BY area, year) AS share,
           row_number() OVER (PARTITION BY area, year ORDER BY count(*) DESC, crm_cd) AS rank
    FROM {view}
    WHERE area IS NOT NULL AND year IS NOT NULL
    GROUP BY area, year, crm_cd
), followed AS (
    SELECT *, max(rank) OVER (PARTITION BY area, crm_cd ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous_rank
    FROM offences
)
SELECT area, year, rank, crm_cd, crime_total, share, previous_rank
FROM followed WHERE rank <= {n}
ORDER BY area, year, rank
"""


def offence_ranking_sql(spark: SparkSession, curated: DataFrame, n: int = 3) -> DataFrame:
    """Each area's n most frequent offences per year and their ranks the year before, by one SQL statement.

    Ties go to the smaller code; ``previous_rank`` is NULL for an offence
    without reports in that area the year before.
    """
    view = f"reports_{uuid.uuid4().hex}"
    curated.select(signed_int("area").alias("area"), F.year("date_rptd").alias("year"), "crm_cd").createTempView(view)
    try:
        return spark.sql(OFFENCE_RANKS.format(view=view, n=int(n)))
    finally:
        spark.catalog.dropTempView(view)
