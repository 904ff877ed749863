"""Games and platforms: which platforms lead, how sales split by region,
rating and genre, how scores relate to sales, and sales categories.

Raw release rows may repeat exactly; every analysis counts such copies once
(one ``distinct`` shuffle at the start). Genres and names are compared after
normalisation, so case and spacing variants fall together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import normalize_text, parse_number
from marketlens.operators import band, category_breakdown, distinct_rows, keep_best, pearson, welch_columns
from marketlens.plans.common import ratio, raw, write_clean_and_quarantine

REGIONS = ("na", "eu", "jp", "other")
RECENT_FROM_YEAR = 2014
# Sales bands of one release, in millions of copies, split at these edges: [low, high).
SALES_EDGES = (0.05, 0.5, 2.0)
SALES_LABELS = ("niche", "minor", "major", "hit")


def _sales() -> Column:
    return F.col("na_sales") + F.col("eu_sales") + F.col("jp_sales") + F.col("other_sales")


SALES_COLUMNS = ("na_sales", "eu_sales", "jp_sales", "other_sales")


def _releases(spark: SparkSession, src_dir: str) -> DataFrame:
    """Raw releases with exact copies counted once, plus total ``sales``.

    Sales are figures with two decimals; they are summed as decimals so
    totals are exact and equal totals tie exactly when ranked.
    """
    rel = distinct_rows(raw(spark, src_dir, "game_releases"))
    for c in SALES_COLUMNS:
        rel = rel.withColumn(c, F.col(c).cast("decimal(18,2)"))
    return rel.withColumn("sales", _sales())


def _dsum(col: str) -> Column:
    return F.sum(col).cast("double")


def _genre(unknown: bool = True) -> Column:
    g = normalize_text("genre")
    return F.coalesce(g, F.lit("unknown")) if unknown else g


CLEAN_COLUMNS = [
    "name", "platform", "year_of_release", "genre", "na_sales", "eu_sales", "jp_sales",
    "other_sales", "total_sales", "critic_score", "user_score", "rating",
]


def clean_releases(releases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalise release rows and keep one per (name, platform, year).

    Returns (clean, quarantine). Rows without a name go to quarantine. Among
    the rows of one key the best-selling one wins; its ties are broken by the
    regional sales, scores and then genre and rating.
    """
    norm = releases.select(
        normalize_text("name").alias("name"),
        "platform",
        F.col("year_of_release").cast("int").alias("year_of_release"),
        normalize_text("genre").alias("genre"),
        "na_sales", "eu_sales", "jp_sales", "other_sales",
        _sales().alias("total_sales"),
        "critic_score",
        parse_number("user_score").alias("user_score"),
        "rating",
    )
    quarantine = releases.filter(F.col("name").isNull()).withColumn("reason", F.lit("missing name"))
    named = norm.filter(F.col("name").isNotNull())
    order = [
        (c, True) for c in ("total_sales", "na_sales", "eu_sales", "jp_sales", "critic_score", "user_score")
    ] + [("genre", False), ("rating", False)]
    clean = keep_best(named, ["name", "platform", "year_of_release"], order)
    return clean.select(*CLEAN_COLUMNS), quarantine


def game_releases_ingest(spark: SparkSession, src_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw release table and write it (and its quarantine)."""
    clean, quarantine = clean_releases(raw(spark, src_dir, "game_releases"))
    return write_clean_and_quarantine(spark, "game_releases", clean, quarantine, out_dir)


GAME_RELEASES_INGEST_SQL = """
WITH n AS (
  SELECT lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))) AS name, platform,
         CAST(year_of_release AS INTEGER) AS year_of_release,
         lower(trim(regexp_replace(genre, '\\s+', ' ', 'g'))) AS genre,
         na_sales, eu_sales, jp_sales, other_sales,
         na_sales + eu_sales + jp_sales + other_sales AS total_sales,
         critic_score, TRY_CAST(trim(user_score) AS DOUBLE) AS user_score, rating
  FROM game_releases WHERE name IS NOT NULL)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY name, platform, year_of_release ORDER BY
    total_sales DESC NULLS LAST, na_sales DESC NULLS LAST, eu_sales DESC NULLS LAST,
    jp_sales DESC NULLS LAST, critic_score DESC NULLS LAST, user_score DESC NULLS LAST,
    genre ASC NULLS LAST, rating ASC NULLS LAST) AS rn FROM n) WHERE rn = 1
"""


def releases_per_year(spark: SparkSession, src_dir: str) -> DataFrame:
    """Distinct games, distinct (game, platform) releases and sales per year."""
    rel = _releases(spark, src_dir).filter(
        F.col("name").isNotNull() & F.col("year_of_release").isNotNull()
    ).withColumn("_name", normalize_text("name"))
    return rel.groupBy(F.col("year_of_release").cast("int").alias("year_of_release")).agg(
        F.count_distinct("_name").alias("games"),
        F.count_distinct("_name", "platform").alias("releases"),
        _dsum("sales").alias("total_sales"),
    )


RELEASES_PER_YEAR_SQL = """
WITH d AS (SELECT DISTINCT * REPLACE (CAST(na_sales AS DECIMAL(18,2)) AS na_sales, CAST(eu_sales AS DECIMAL(18,2)) AS eu_sales, CAST(jp_sales AS DECIMAL(18,2)) AS jp_sales, CAST(other_sales AS DECIMAL(18,2)) AS other_sales) FROM game_releases WHERE name IS NOT NULL AND year_of_release IS NOT NULL)
SELECT CAST(year_of_release AS INTEGER) AS year_of_release,
       count(DISTINCT lower(trim(regexp_replace(name, '\\s+', ' ', 'g')))) AS games,
       count(DISTINCT (lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))), platform)) AS releases,
       sum(na_sales + eu_sales + jp_sales + other_sales) AS total_sales
FROM d GROUP BY 1
"""


def _platform_year_sales(spark: SparkSession, src_dir: str) -> DataFrame:
    rel = _releases(spark, src_dir).filter(F.col("year_of_release").isNotNull())
    return rel.groupBy("platform", F.col("year_of_release").cast("int").alias("year")).agg(
        F.sum("sales").alias("sales")
    )


def platform_lifespan(spark: SparkSession, src_dir: str) -> DataFrame:
    """First, last and peak year of every platform with its lifetime sales."""
    py = _platform_year_sales(spark, src_dir)
    agg = py.groupBy("platform").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.max(F.struct(F.col("sales"), (-F.col("year")).alias("neg_year"))).alias("_peak"),
        F.sum("sales").alias("total_sales"),
    )
    return agg.select(
        "platform", "first_year", "last_year",
        (F.col("last_year") - F.col("first_year") + 1).alias("active_years"),
        (-F.col("_peak.neg_year")).alias("peak_year"),
        F.col("_peak.sales").cast("double").alias("peak_sales"),
        F.col("total_sales").cast("double").alias("total_sales"),
    )


PLATFORM_LIFESPAN_SQL = """
WITH d AS (SELECT DISTINCT * REPLACE (CAST(na_sales AS DECIMAL(18,2)) AS na_sales, CAST(eu_sales AS DECIMAL(18,2)) AS eu_sales, CAST(jp_sales AS DECIMAL(18,2)) AS jp_sales, CAST(other_sales AS DECIMAL(18,2)) AS other_sales) FROM game_releases WHERE year_of_release IS NOT NULL),
py AS (SELECT platform, CAST(year_of_release AS INTEGER) AS year,
              sum(na_sales + eu_sales + jp_sales + other_sales) AS sales FROM d GROUP BY 1, 2),
pk AS (SELECT platform, year AS peak_year, sales AS peak_sales,
              row_number() OVER (PARTITION BY platform ORDER BY sales DESC, year) AS rn FROM py)
SELECT py.platform, min(year) AS first_year, max(year) AS last_year,
       max(year) - min(year) + 1 AS active_years, any_value(peak_year) AS peak_year,
       any_value(peak_sales) AS peak_sales, sum(sales) AS total_sales
FROM py JOIN pk ON py.platform = pk.platform AND pk.rn = 1 GROUP BY py.platform
"""


def top_platforms_by_year(spark: SparkSession, src_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best-selling platforms of each year and their share."""
    py = _platform_year_sales(spark, src_dir)
    year_w = Window.partitionBy("year")
    rank_w = year_w.orderBy(F.col("sales").desc(), F.col("platform").asc())
    ranked = py.withColumn("rank", F.row_number().over(rank_w)).withColumn(
        "share", ratio(F.col("sales"), F.sum("sales").over(year_w))
    )
    return ranked.filter(F.col("rank") <= k).select(
        F.col("year").alias("year_of_release"), "rank", "platform", F.col("sales").cast("double").alias("sales"), "share"
    )


TOP_PLATFORMS_BY_YEAR_SQL = """
WITH d AS (SELECT DISTINCT * REPLACE (CAST(na_sales AS DECIMAL(18,2)) AS na_sales, CAST(eu_sales AS DECIMAL(18,2)) AS eu_sales, CAST(jp_sales AS DECIMAL(18,2)) AS jp_sales, CAST(other_sales AS DECIMAL(18,2)) AS other_sales) FROM game_releases WHERE year_of_release IS NOT NULL),
py AS (SELECT CAST(year_of_release AS INTEGER) AS year_of_release, platform,
              sum(na_sales + eu_sales + jp_sales + other_sales) AS sales FROM d GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year_of_release ORDER BY sales DESC, platform) AS INTEGER) AS rank,
             sales / nullif(sum(sales) OVER (PARTITION BY year_of_release), 0) AS share FROM py)
SELECT year_of_release, rank, platform, sales, share FROM r WHERE rank <= 5
"""


def regional_top_segments(
    spark: SparkSession, src_dir: str, from_year: int = RECENT_FROM_YEAR, k: int = 5
) -> DataFrame:
    """Top platforms and genres of each sales region in recent years."""
    rel = _releases(spark, src_dir).filter(F.col("year_of_release") >= from_year)
    long = rel.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(r).alias("region"), F.lit(dim).alias("dimension"),
                        val.alias("value"), F.col(f"{r}_sales").alias("rs"),
                    )
                    for r in REGIONS
                    for dim, val in (("platform", F.col("platform")), ("genre", _genre(False)))
                ]
            )
        )
    ).filter(F.col("value").isNotNull())
    agg = long.groupBy("region", "dimension", "value").agg(F.sum("rs").alias("sales"))
    part = Window.partitionBy("region", "dimension")
    ranked = agg.withColumn(
        "rank", F.row_number().over(part.orderBy(F.col("sales").desc(), F.col("value").asc()))
    ).withColumn("share", ratio(F.col("sales"), F.sum("sales").over(part)))
    return ranked.filter(F.col("rank") <= k).select(
        "region", "dimension", "rank", "value", F.col("sales").cast("double").alias("sales"), "share"
    )


REGIONAL_TOP_SEGMENTS_SQL = """
WITH d AS (SELECT DISTINCT * REPLACE (CAST(na_sales AS DECIMAL(18,2)) AS na_sales, CAST(eu_sales AS DECIMAL(18,2)) AS eu_sales, CAST(jp_sales AS DECIMAL(18,2)) AS jp_sales, CAST(other_sales AS DECIMAL(18,2)) AS other_sales) FROM game_releases WHERE year_of_release >= 2014),
l AS (
  SELECT r.region, 'platform' AS dimension, platform AS value,
         CASE r.region WHEN 'na' THEN na_sales WHEN 'eu' THEN eu_sales WHEN 'jp' THEN jp_sales ELSE other_sales END AS rs
  FROM d, (VALUES ('na'), ('eu'), ('jp'), ('other')) r(region)
  UNION ALL
  SELECT r.region, 'genre', lower(trim(regexp_replace(genre, '\\s+', ' ', 'g'))),
         CASE r.region WHEN 'na' THEN na_sales WHEN 'eu' THEN eu_sales WHEN 'jp' THEN jp_sales ELSE other_sales END
  FROM d, (VALUES ('na'), ('eu'), ('jp'), ('other')) r(region) WHERE genre IS NOT NULL),
a AS (SELECT region, dimension, value, sum(rs) AS sales FROM l GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY region, dimension ORDER BY sales DESC, value) AS INTEGER) AS rank,
             sales / nullif(sum(sales) OVER (PARTITION BY region, dimension), 0) AS share FROM a)
SELECT region, dimension, rank, value, sales, share FROM r WHERE rank <= 5
"""


def rating_region_sales(spark: SparkSession, src_dir: str) -> DataFrame:
    """Releases and regional sales per age rating, with each rating's share."""
    rel = _releases(spark, src_dir)
    rating = F.upper(F.trim("rating"))
    rating = F.when(rating.isNull() | (rating == ""), F.lit("unknown")).otherwise(rating)
    long = rel.select(
        rating.alias("rating"),
        F.inline(F.array(*[F.struct(F.lit(r).alias("region"), F.col(f"{r}_sales").alias("rs")) for r in REGIONS])),
    )
    agg = long.groupBy("region", "rating").agg(
        F.count(F.lit(1)).alias("releases"), F.sum("rs").alias("sales")
    )
    return agg.withColumn(
        "share", ratio(F.col("sales"), F.sum("sales").over(Window.partitionBy("region")))
    ).select("region", "rating", "releases", F.col("sales").cast("double").alias("sales"), "share")


RATING_REGION_SALES_SQL = """
WITH d AS (SELECT DISTINCT * REPLACE (CAST(na_sales AS DECIMAL(18,2)) AS na_sales, CAST(eu_sales AS DECIMAL(18,2)) AS eu_sales, CAST(jp_sales AS DECIMAL(18,2)) AS jp_sales, CAST(other_sales AS DECIMAL(18,2)) AS other_sales) FROM game_releases),
l AS (SELECT r.region,
             CASE WHEN rating IS NULL OR trim(rating) = '' THEN 'unknown' ELSE upper(trim(rating)) END AS rating,
             CASE r.region WHEN 'na' THEN na_sales WHEN 'eu' THEN eu_sales WHEN 'jp' THEN jp_sales ELSE other_sales END AS rs
      FROM d, (VALUES ('na'), ('eu'), ('jp'), ('other')) r(region)),
a AS (SELECT region, rating, count(*) AS releases, sum(rs) AS sales FROM l GROUP BY ALL)
SELECT region, rating, releases, sales, sales / nullif(sum(sales) OVER (PARTITION BY region), 0) AS share FROM a
"""


def genre_sales_profile(spark: SparkSession, src_dir: str) -> DataFrame:
    """Releases, total, mean, median and largest sales per genre."""
    rel = _releases(spark, src_dir).withColumn("genre", _genre())
    return rel.groupBy("genre").agg(
        F.count(F.lit(1)).alias("releases"),
        _dsum("sales").alias("total_sales"),
        F.avg(F.col("sales").cast("double")).alias("mean_sales"),
        F.percentile(F.col("sales").cast("double"), 0.5).alias("median_sales"),
        F.max("sales").cast("double").alias("max_sales"),
    )


GENRE_SALES_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT * REPLACE (CAST(na_sales AS DECIMAL(18,2)) AS na_sales, CAST(eu_sales AS DECIMAL(18,2)) AS eu_sales, CAST(jp_sales AS DECIMAL(18,2)) AS jp_sales, CAST(other_sales AS DECIMAL(18,2)) AS other_sales) FROM game_releases),
g AS (SELECT coalesce(lower(trim(regexp_replace(genre, '\\s+', ' ', 'g'))), 'unknown') AS genre,
             na_sales + eu_sales + jp_sales + other_sales AS s FROM d)
SELECT genre, count(*) AS releases, sum(s) AS total_sales, avg(CAST(s AS DOUBLE)) AS mean_sales,
       quantile_cont(CAST(s AS DOUBLE), 0.5) AS median_sales, max(s) AS max_sales FROM g GROUP BY genre
"""


def score_sales_correlation(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per platform, Pearson r of critic and of user score with sales."""
    rel = _releases(spark, src_dir).withColumn("_user", parse_number("user_score"))
    n_c, r_c = pearson(F.col("critic_score"), F.col("sales"))
    n_u, r_u = pearson(F.col("_user"), F.col("sales"))
    agg = rel.groupBy("platform").agg(n_c.alias("n_c"), r_c.alias("r_c"), n_u.alias("n_u"), r_u.alias("r_u"))
    return agg.select(
        "platform",
        F.inline(
            F.array(
                F.struct(F.lit("critic").alias("score"), F.col("n_c").alias("n"), F.col("r_c").alias("r")),
                F.struct(F.lit("user").alias("score"), F.col("n_u").alias("n"), F.col("r_u").alias("r")),
            )
        ),
    )


SCORE_SALES_CORRELATION_SQL = """
WITH d AS (SELECT DISTINCT * REPLACE (CAST(na_sales AS DECIMAL(18,2)) AS na_sales, CAST(eu_sales AS DECIMAL(18,2)) AS eu_sales, CAST(jp_sales AS DECIMAL(18,2)) AS jp_sales, CAST(other_sales AS DECIMAL(18,2)) AS other_sales) FROM game_releases),
l AS (SELECT platform, s.score,
             CASE s.score WHEN 'critic' THEN critic_score ELSE TRY_CAST(trim(user_score) AS DOUBLE) END AS x,
             na_sales + eu_sales + jp_sales + other_sales AS y
      FROM d, (VALUES ('critic'), ('user')) s(score)),
a AS (SELECT platform, score, count(x) FILTER (WHERE y IS NOT NULL) AS n,
             covar_samp(x, y) AS cv, stddev_samp(x) AS sx, stddev_samp(y) FILTER (WHERE x IS NOT NULL) AS sy
      FROM l GROUP BY ALL)
SELECT platform, score, n, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN cv / (sx * sy) END AS r FROM a
"""


def _sales_category(sales: Column) -> Column:
    return band(sales, SALES_EDGES, SALES_LABELS)


def game_category_breakdown(spark: SparkSession, src_dir: str) -> DataFrame:
    """Releases, distinct games and sales per genre and sales category, with
    a subtotal for each genre, each category and everything.

    ``level`` names what a row is summed by; a column summed over holds 'all'.
    """
    rel = _releases(spark, src_dir).select(
        _genre().alias("genre"), _sales_category(F.col("sales")).alias("category"), normalize_text("name").alias("name"), "sales"
    )
    levels = F.create_map(*[F.lit(x) for x in (0, "genre_category", 1, "genre", 2, "category", 3, "total")])
    agg = category_breakdown(rel, ["genre", "category"], "name", "sales", cross=True)
    return agg.select(
        levels[F.col("rolled_up").cast("int")].alias("level"),
        F.coalesce("genre", F.lit("all")).alias("genre"), F.coalesce("category", F.lit("all")).alias("category"),
        F.col("n").alias("releases"), F.col("ids").alias("games"), F.col("total").cast("double").alias("sales"),
    )


GAME_CATEGORY_BREAKDOWN_SQL = """
WITH d AS (SELECT DISTINCT * REPLACE (CAST(na_sales AS DECIMAL(18,2)) AS na_sales, CAST(eu_sales AS DECIMAL(18,2)) AS eu_sales, CAST(jp_sales AS DECIMAL(18,2)) AS jp_sales, CAST(other_sales AS DECIMAL(18,2)) AS other_sales) FROM game_releases),
g AS (SELECT coalesce(lower(trim(regexp_replace(genre, '\\s+', ' ', 'g'))), 'unknown') AS genre,
             lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))) AS name, na_sales + eu_sales + jp_sales + other_sales AS s FROM d),
c AS (SELECT *, CASE WHEN s < 0.05 THEN 'niche' WHEN s < 0.5 THEN 'minor' WHEN s < 2 THEN 'major' WHEN s >= 2 THEN 'hit' ELSE 'unknown' END AS category FROM g)
SELECT 'genre_category' AS level, genre, category, count(*) AS releases, count(DISTINCT name) AS games, CAST(sum(s) AS DOUBLE) AS sales FROM c GROUP BY ALL
UNION ALL SELECT 'genre', genre, 'all', count(*), count(DISTINCT name), CAST(sum(s) AS DOUBLE) FROM c GROUP BY ALL
UNION ALL SELECT 'category', 'all', category, count(*), count(DISTINCT name), CAST(sum(s) AS DOUBLE) FROM c GROUP BY ALL
UNION ALL SELECT 'total', 'all', 'all', count(*), count(DISTINCT name), CAST(sum(s) AS DOUBLE) FROM c
"""


def game_sales_categories(spark: SparkSession, src_dir: str) -> DataFrame:
    """Sales category mix of each genre (niche, minor, major, hit)."""
    rel = _releases(spark, src_dir).select(_genre().alias("genre"), "sales")
    agg = rel.groupBy("genre", _sales_category(F.col("sales")).alias("category")).agg(
        F.count(F.lit(1)).alias("releases"), _dsum("sales").alias("sales")
    )
    return agg.withColumn(
        "share", ratio(F.col("releases"), F.sum("releases").over(Window.partitionBy("genre")))
    )


GAME_SALES_CATEGORIES_SQL = """
WITH d AS (SELECT DISTINCT * REPLACE (CAST(na_sales AS DECIMAL(18,2)) AS na_sales, CAST(eu_sales AS DECIMAL(18,2)) AS eu_sales, CAST(jp_sales AS DECIMAL(18,2)) AS jp_sales, CAST(other_sales AS DECIMAL(18,2)) AS other_sales) FROM game_releases),
g AS (SELECT coalesce(lower(trim(regexp_replace(genre, '\\s+', ' ', 'g'))), 'unknown') AS genre,
             na_sales + eu_sales + jp_sales + other_sales AS s FROM d),
c AS (SELECT genre, CASE WHEN s < 0.05 THEN 'niche' WHEN s < 0.5 THEN 'minor' WHEN s < 2 THEN 'major' ELSE 'hit' END AS category, s FROM g),
a AS (SELECT genre, category, count(*) AS releases, sum(s) AS sales FROM c GROUP BY ALL)
SELECT *, releases / sum(releases) OVER (PARTITION BY genre) AS share FROM a
"""

# The two comparisons of recent user scores: (name, column, sample a, sample b).
USER_SCORE_COMPARISONS = (("platform", "platform", "OR4", "VONE"), ("genre", "genre", "action", "sports"))


def user_score_welch_test(
    spark: SparkSession, src_dir: str, from_year: int = RECENT_FROM_YEAR, alpha: float = 0.05
) -> DataFrame:
    """Welch t tests of mean user score: two platforms and two genres."""
    rel = _releases(spark, src_dir).filter(F.col("year_of_release") >= from_year)
    rel = rel.withColumn("_score", parse_number("user_score")).filter(F.col("_score").isNotNull())
    keys = {"platform": F.col("platform"), "genre": normalize_text("genre")}
    aggs = []
    for name, col, a, b in USER_SCORE_COMPARISONS:
        for side, val in (("a", a), ("b", b)):
            v = F.when(keys[col] == val, F.col("_score"))
            aggs += [
                F.count(v).alias(f"{name}_n_{side}"),
                F.avg(v).alias(f"{name}_mean_{side}"),
                F.var_samp(v).alias(f"{name}_var_{side}"),
            ]
    wide = rel.agg(*aggs)
    rows = []
    for name, *_ in USER_SCORE_COMPARISONS:
        c = {k: F.col(f"{name}_{k}") for k in ("n_a", "n_b", "mean_a", "mean_b", "var_a", "var_b")}
        w = welch_columns(c["n_a"], c["n_b"], c["mean_a"], c["mean_b"], c["var_a"], c["var_b"])
        rows.append(
            F.struct(
                F.lit(name).alias("comparison"), c["n_a"].alias("n_a"), c["n_b"].alias("n_b"),
                c["mean_a"].alias("mean_a"), c["mean_b"].alias("mean_b"),
                w["t"].alias("t"), w["df"].alias("df"), w["p_value"].alias("p_value"),
                (w["p_value"] < alpha).alias("reject"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def platform_sales_trend(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per platform and year: sales, the previous calendar year's sales and
    the change, to tell growing platforms from fading ones."""
    py = _platform_year_sales(spark, src_dir)
    w = Window.partitionBy("platform").orderBy("year")
    prev_year, prev_sales = F.lag("year").over(w), F.lag("sales").over(w)
    prev = F.when(prev_year == F.col("year") - 1, prev_sales)
    out = py.select("platform", F.col("year").alias("year_of_release"), "sales", prev.alias("prev_sales"))
    return out.select(
        "platform", "year_of_release",
        F.col("sales").cast("double").alias("sales"),
        F.col("prev_sales").cast("double").alias("prev_sales"),
        (F.col("sales") - F.coalesce("prev_sales", F.lit(0))).cast("double").alias("change"),
        (ratio(F.col("sales"), F.col("prev_sales")) - 1).alias("growth"),
    )


PLATFORM_SALES_TREND_SQL = """
WITH d AS (SELECT DISTINCT * REPLACE (CAST(na_sales AS DECIMAL(18,2)) AS na_sales, CAST(eu_sales AS DECIMAL(18,2)) AS eu_sales, CAST(jp_sales AS DECIMAL(18,2)) AS jp_sales, CAST(other_sales AS DECIMAL(18,2)) AS other_sales) FROM game_releases WHERE year_of_release IS NOT NULL),
py AS (SELECT platform, CAST(year_of_release AS INTEGER) AS year_of_release, sum(na_sales + eu_sales + jp_sales + other_sales) AS sales FROM d GROUP BY 1, 2)
SELECT a.platform, a.year_of_release, a.sales, p.sales AS prev_sales, a.sales - coalesce(p.sales, 0) AS change,
       CAST(a.sales AS DOUBLE) / nullif(CAST(p.sales AS DOUBLE), 0) - 1 AS growth
FROM py a LEFT JOIN py p ON p.platform = a.platform AND p.year_of_release = a.year_of_release - 1
"""


def platform_genre_profitability(
    spark: SparkSession, src_dir: str, from_year: int = RECENT_FROM_YEAR
) -> DataFrame:
    """Per platform and genre, over releases from ``from_year`` on: releases,
    total, mean and median sales per release.

    The median says what a typical new game sells on a pair; a total made by
    a few hits does not. Pairs are ranked by median, then total sales.
    """
    rel = _releases(spark, src_dir).filter(F.col("year_of_release") >= from_year)
    agg = rel.withColumn("genre", _genre()).groupBy("platform", "genre").agg(
        F.count(F.lit(1)).alias("releases"),
        _dsum("sales").alias("total_sales"),
        F.avg(F.col("sales").cast("double")).alias("mean_sales"),
        F.percentile(F.col("sales").cast("double"), 0.5).alias("median_sales"),
    )
    # One row per platform and genre pair: a small table, ranked in one task.
    order = Window.orderBy(
        F.col("median_sales").desc(), F.col("total_sales").desc(),
        F.col("platform").asc_nulls_last(), F.col("genre").asc(),
    )
    return agg.withColumn("rank", F.row_number().over(order))


PLATFORM_GENRE_PROFITABILITY_SQL = """
WITH d AS (SELECT DISTINCT * REPLACE (CAST(na_sales AS DECIMAL(18,2)) AS na_sales, CAST(eu_sales AS DECIMAL(18,2)) AS eu_sales, CAST(jp_sales AS DECIMAL(18,2)) AS jp_sales, CAST(other_sales AS DECIMAL(18,2)) AS other_sales) FROM game_releases),
g AS (SELECT platform, coalesce(lower(trim(regexp_replace(genre, '\\s+', ' ', 'g'))), 'unknown') AS genre,
             na_sales + eu_sales + jp_sales + other_sales AS s FROM d WHERE year_of_release >= 2014),
a AS (SELECT platform, genre, count(*) AS releases, sum(s) AS total_sales, avg(CAST(s AS DOUBLE)) AS mean_sales,
             quantile_cont(CAST(s AS DOUBLE), 0.5) AS median_sales FROM g GROUP BY 1, 2)
SELECT *, row_number() OVER (ORDER BY median_sales DESC, total_sales DESC, platform ASC NULLS LAST, genre) AS rank FROM a
"""


def critic_user_score_gap(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per genre and platform, over releases with both scores: releases,
    mean critic score (0-100), mean user score on the same scale (times ten)
    and the gap, critic minus user, for where players and critics disagree."""
    rel = _releases(spark, src_dir).select(
        _genre().alias("genre"), "platform",
        F.col("critic_score").alias("_critic"), (parse_number("user_score") * 10).alias("_user"),
    ).filter(F.col("_critic").isNotNull() & F.col("_user").isNotNull())
    agg = rel.groupBy("genre", "platform").agg(
        F.count(F.lit(1)).alias("releases"),
        F.avg("_critic").alias("mean_critic"),
        F.avg("_user").alias("mean_user_x10"),
    )
    return agg.withColumn("gap", F.col("mean_critic") - F.col("mean_user_x10"))


CRITIC_USER_SCORE_GAP_SQL = """
WITH d AS (SELECT DISTINCT * FROM game_releases),
l AS (SELECT coalesce(lower(trim(regexp_replace(genre, '\\s+', ' ', 'g'))), 'unknown') AS genre, platform,
             critic_score AS c, TRY_CAST(trim(user_score) AS DOUBLE) * 10 AS u FROM d)
SELECT genre, platform, count(*) AS releases, avg(c) AS mean_critic, avg(u) AS mean_user_x10, avg(c) - avg(u) AS gap
FROM l WHERE c IS NOT NULL AND u IS NOT NULL GROUP BY 1, 2
"""


def genre_regional_preference(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per region and genre: sales, the genre's share of the region's sales,
    its share of worldwide sales, and the preference index (regional share
    over worldwide share; above 1 the region favours the genre)."""
    rel = _releases(spark, src_dir)
    long = rel.select(
        _genre().alias("genre"),
        F.inline(F.array(*[F.struct(F.lit(r).alias("region"), F.col(f"{r}_sales").alias("rs")) for r in REGIONS])),
    )
    agg = long.groupBy("region", "genre").agg(F.sum("rs").alias("sales"))
    # Region x genre rows only: the shares are windows over a small table.
    region_share = ratio(F.col("sales"), F.sum("sales").over(Window.partitionBy("region")))
    world_share = ratio(F.sum("sales").over(Window.partitionBy("genre")), F.sum("sales").over(Window.partitionBy()))
    out = agg.select(
        "region", "genre", F.col("sales").cast("double").alias("sales"),
        region_share.alias("region_share"), world_share.alias("world_share"),
    )
    return out.withColumn("preference_index", ratio("region_share", "world_share"))


GENRE_REGIONAL_PREFERENCE_SQL = """
WITH d AS (SELECT DISTINCT * REPLACE (CAST(na_sales AS DECIMAL(18,2)) AS na_sales, CAST(eu_sales AS DECIMAL(18,2)) AS eu_sales, CAST(jp_sales AS DECIMAL(18,2)) AS jp_sales, CAST(other_sales AS DECIMAL(18,2)) AS other_sales) FROM game_releases),
l AS (SELECT r.region, coalesce(lower(trim(regexp_replace(genre, '\\s+', ' ', 'g'))), 'unknown') AS genre,
             CASE r.region WHEN 'na' THEN na_sales WHEN 'eu' THEN eu_sales WHEN 'jp' THEN jp_sales ELSE other_sales END AS rs
      FROM d, (VALUES ('na'), ('eu'), ('jp'), ('other')) r(region)),
a AS (SELECT region, genre, sum(rs) AS sales FROM l GROUP BY ALL),
s AS (SELECT region, genre, sales, CAST(sales AS DOUBLE) / nullif(sum(sales) OVER (PARTITION BY region), 0) AS region_share,
             CAST(sum(sales) OVER (PARTITION BY genre) AS DOUBLE) / nullif(sum(sales) OVER (), 0) AS world_share FROM a)
SELECT *, region_share / nullif(world_share, 0) AS preference_index FROM s
"""


NEW_PLATFORM_YEARS = 5


def platform_generation_shift(spark: SparkSession, src_dir: str, years: int = NEW_PLATFORM_YEARS) -> DataFrame:
    """Per year: sales, platforms with sales, and the share of sales on
    platforms whose first year with releases lies less than ``years`` years
    back, for how fast players move to new hardware."""
    py = _platform_year_sales(spark, src_dir)
    launch = py.groupBy("platform").agg(F.min("year").alias("_launch"))
    j = py.join(launch, "platform")
    new = F.col("year") - F.col("_launch") < years
    agg = j.groupBy("year").agg(
        F.sum("sales").alias("_sales"),
        F.count(F.lit(1)).alias("platforms"),
        F.sum(F.when(new, F.col("sales"))).alias("_new"),
    )
    return agg.select(
        F.col("year").alias("year_of_release"), F.col("_sales").cast("double").alias("sales"), "platforms",
        ratio(F.coalesce("_new", F.lit(0)), F.col("_sales")).alias("new_platform_share"),
    )


PLATFORM_GENERATION_SHIFT_SQL = """
WITH d AS (SELECT DISTINCT * REPLACE (CAST(na_sales AS DECIMAL(18,2)) AS na_sales, CAST(eu_sales AS DECIMAL(18,2)) AS eu_sales, CAST(jp_sales AS DECIMAL(18,2)) AS jp_sales, CAST(other_sales AS DECIMAL(18,2)) AS other_sales) FROM game_releases WHERE year_of_release IS NOT NULL),
py AS (SELECT platform, CAST(year_of_release AS INTEGER) AS y, sum(na_sales + eu_sales + jp_sales + other_sales) AS s FROM d GROUP BY 1, 2),
l AS (SELECT platform, min(y) AS ly FROM py GROUP BY 1)
SELECT y AS year_of_release, CAST(sum(s) AS DOUBLE) AS sales, count(*) AS platforms,
       CAST(coalesce(sum(s) FILTER (WHERE y - ly < 5), 0) AS DOUBLE) / nullif(CAST(sum(s) AS DOUBLE), 0) AS new_platform_share
FROM py JOIN l ON py.platform IS NOT DISTINCT FROM l.platform GROUP BY 1
"""


def multiplatform_share(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per year: titles released (names compared after normalisation), titles
    on two or more platforms and their share, and the mean platforms per
    title, for how much publishers spread a game over platforms."""
    rel = _releases(spark, src_dir).filter(
        F.col("year_of_release").isNotNull() & F.col("name").isNotNull()
    ).select(F.col("year_of_release").cast("int").alias("year"), normalize_text("name").alias("_title"), "platform")
    per_title = rel.groupBy("year", "_title").agg(F.count_distinct("platform").alias("_platforms"))
    agg = per_title.groupBy("year").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_if(F.col("_platforms") >= 2).alias("multiplatform_titles"),
        F.avg("_platforms").alias("platforms_per_title"),
    )
    return agg.select(
        F.col("year").alias("year_of_release"), "titles", "multiplatform_titles",
        ratio("multiplatform_titles", "titles").alias("multiplatform_share"), "platforms_per_title",
    )


MULTIPLATFORM_SHARE_SQL = """
WITH d AS (SELECT DISTINCT * FROM game_releases WHERE year_of_release IS NOT NULL AND name IS NOT NULL),
t AS (SELECT CAST(year_of_release AS INTEGER) AS y, lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))) AS title,
             count(DISTINCT platform) AS k FROM d GROUP BY 1, 2)
SELECT y AS year_of_release, count(*) AS titles, count(*) FILTER (WHERE k >= 2) AS multiplatform_titles,
       (count(*) FILTER (WHERE k >= 2)) / count(*) AS multiplatform_share, avg(k) AS platforms_per_title FROM t GROUP BY 1
"""


def genre_score_trend(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per genre and year: releases with a critic score and their mean, and
    releases with a user score and their mean (0-10), for whether a genre's
    quality as judged by critics and players rises or falls."""
    rel = _releases(spark, src_dir).filter(F.col("year_of_release").isNotNull()).select(
        _genre().alias("genre"), F.col("year_of_release").cast("int").alias("year_of_release"),
        "critic_score", parse_number("user_score").alias("_user"),
    )
    return rel.groupBy("genre", "year_of_release").agg(
        F.count("critic_score").alias("critic_scored"),
        F.avg("critic_score").alias("mean_critic"),
        F.count("_user").alias("user_scored"),
        F.avg("_user").alias("mean_user"),
    )


GENRE_SCORE_TREND_SQL = """
WITH d AS (SELECT DISTINCT * FROM game_releases WHERE year_of_release IS NOT NULL),
l AS (SELECT coalesce(lower(trim(regexp_replace(genre, '\\s+', ' ', 'g'))), 'unknown') AS genre, CAST(year_of_release AS INTEGER) AS y,
             critic_score AS c, TRY_CAST(trim(user_score) AS DOUBLE) AS u FROM d)
SELECT genre, y AS year_of_release, count(c) AS critic_scored, avg(c) AS mean_critic, count(u) AS user_scored, avg(u) AS mean_user
FROM l GROUP BY 1, 2
"""
