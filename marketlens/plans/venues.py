"""Cafes and restaurants of one city: category mix, chains, ratings, bills,
opening hours and where a new venue would meet the least competition.

Rows with an equal ``venue_id`` are copies and count once. Where a job needs
real venues (the category mix, the clean table), records with the same
normalised name and address are also merged, keeping the smallest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import normalize_text
from marketlens.operators import attach_by, around, keep_best, mann_whitney, one_per_key, top_k
from marketlens.plans.common import ratio, raw, write_clean_and_quarantine

# Prefixes of the free-text price fields.
AVG_BILL_PREFIX = "Средний счёт"
COFFEE_CUP_PREFIX = "Цена чашки капучино"
# Words that together mark a venue open every day around the clock.
DAILY_WORD, ALL_HOURS_WORD = "ежедневно", "круглосуточно"
RATING_PRIOR = 10
TOP_CHAINS = 15
SITE_TOP = 10


def _venues(spark: SparkSession, src_dir: str) -> DataFrame:
    return one_per_key(raw(spark, src_dir, "venues"), ["venue_id"])


def middle_price(text: Column, prefix: str) -> Column:
    """Mid-point of a price range ('1000–1500 ₽' gives 1250) or the single
    number ('≈500', 'от 500'), for text that starts with ``prefix``."""
    nums = F.transform(F.regexp_extract_all(text, F.lit(r"(\d+)"), 1), lambda s: s.cast("double"))
    mean = F.aggregate(nums, F.lit(0.0), lambda acc, x: acc + x) / F.size(nums)
    return F.when(text.startswith(prefix) & (F.size(nums) > 0), mean)


def is_round_the_clock(hours: Column) -> Column:
    h = F.lower(hours)
    return F.coalesce(h.contains(DAILY_WORD) & h.contains(ALL_HOURS_WORD), F.lit(False))


def merge_duplicate_venues(venues: DataFrame) -> DataFrame:
    """One row per (normalised name, address): the smallest venue_id."""
    v = venues.withColumn("name_norm", normalize_text("name"))
    return keep_best(v, ["name_norm", "address"], [("venue_id", False)])


CLEAN_COLUMNS = [
    "venue_id", "name_norm", "category", "address", "street", "district", "rating", "chain", "seats",
    "price", "is_24_7", "middle_avg_bill", "middle_coffee_cup",
]


def venues_ingest(spark: SparkSession, src_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean venue table; merged duplicate records are reported
    (with the id they were merged into) in the quarantine folder."""
    v = _venues(spark, src_dir).withColumn("name_norm", normalize_text("name"))
    # The smallest id per (name, address) by an aggregate joined back null-safely,
    # not a window: a heavily repeated key is split by the join, not sorted in one task.
    keep = v.groupBy("name_norm", "address").agg(F.min("venue_id").alias("_keep_id"))
    tagged = v.join(
        keep.withColumnRenamed("name_norm", "_kn").withColumnRenamed("address", "_ka"),
        v["name_norm"].eqNullSafe(F.col("_kn")) & v["address"].eqNullSafe(F.col("_ka")),
    ).drop("_kn", "_ka")
    merged = tagged.filter(F.col("venue_id") != F.col("_keep_id")).select(
        "venue_id", F.col("_keep_id").alias("merged_into"), "name", "address", F.lit("duplicate venue").alias("reason")
    )
    kept = tagged.filter(F.col("venue_id") == F.col("_keep_id"))
    clean = kept.select(
        "venue_id", "name_norm", "category", "address",
        F.trim(F.get(F.split("address", ","), F.lit(1))).alias("street"),
        "district", "rating", "chain", "seats", "price",
        is_round_the_clock(F.col("hours")).alias("is_24_7"),
        middle_price(F.col("avg_bill"), AVG_BILL_PREFIX).alias("middle_avg_bill"),
        middle_price(F.col("avg_bill"), COFFEE_CUP_PREFIX).alias("middle_coffee_cup"),
    )
    return write_clean_and_quarantine(spark, "venues", clean, merged, out_dir)


def venue_category_mix(spark: SparkSession, src_dir: str) -> DataFrame:
    """Venues per category with market share and rank, duplicates merged."""
    v = merge_duplicate_venues(_venues(spark, src_dir))
    agg = v.groupBy("category").agg(F.count(F.lit(1)).alias("venues"))
    rank = F.row_number().over(Window.orderBy(F.col("venues").desc(), F.col("category").asc()))
    share = ratio(F.col("venues"), F.sum("venues").over(Window.partitionBy()))
    return agg.select("category", "venues", share.alias("share"), rank.alias("rank"))


VENUE_CATEGORY_MIX_SQL = """
WITH v AS (SELECT DISTINCT ON (venue_id) * FROM venues),
m AS (SELECT DISTINCT ON (lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))), address) * FROM v
      ORDER BY lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))), address, venue_id),
a AS (SELECT category, count(*) AS venues FROM m GROUP BY 1)
SELECT category, venues, venues / (SELECT count(*) FROM m) AS share,
       CAST(row_number() OVER (ORDER BY venues DESC, category) AS INTEGER) AS rank FROM a
"""


def venue_chain_share(spark: SparkSession, src_dir: str) -> DataFrame:
    """Share of chain venues and median seats per category and overall."""
    v = _venues(spark, src_dir)
    agg = v.rollup("category").agg(
        F.count(F.lit(1)).alias("venues"),
        F.count_if(F.col("chain") == 1).alias("chain_venues"),
        F.percentile("seats", 0.5).alias("median_seats"),
        F.grouping("category").alias("_g"),
    )
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("category")).alias("category"),
        "venues", "chain_venues", ratio("chain_venues", "venues").alias("chain_share"), "median_seats",
    )


VENUE_CHAIN_SHARE_SQL = """
WITH v AS (SELECT DISTINCT ON (venue_id) * FROM venues)
SELECT category, count(*) AS venues, count(*) FILTER (WHERE chain = 1) AS chain_venues,
       (count(*) FILTER (WHERE chain = 1)) / count(*) AS chain_share, quantile_cont(seats, 0.5) AS median_seats FROM v GROUP BY 1
UNION ALL
SELECT 'all', count(*), count(*) FILTER (WHERE chain = 1), (count(*) FILTER (WHERE chain = 1)) / count(*), quantile_cont(seats, 0.5) FROM v
"""


def venue_rating_profile(spark: SparkSession, src_dir: str, prior: int = RATING_PRIOR) -> DataFrame:
    """Mean, median and shrunk mean rating per category and district.

    The shrunk mean (n*mean + prior*overall)/(n + prior) pulls small groups
    toward the overall mean.
    """
    v = _venues(spark, src_dir)
    overall = v.agg(F.avg("rating")).scalar()
    agg = v.groupBy("category", "district").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"),
        F.percentile("rating", 0.5).alias("median_rating"),
    )
    return agg.withColumn(
        "shrunk_rating", (F.col("n") * F.col("mean_rating") + prior * overall) / (F.col("n") + prior)
    )


VENUE_RATING_PROFILE_SQL = """
WITH v AS (SELECT DISTINCT ON (venue_id) * FROM venues)
SELECT category, district, count(*) AS n, avg(rating) AS mean_rating, quantile_cont(rating, 0.5) AS median_rating,
       (count(*) * avg(rating) + 10 * (SELECT avg(rating) FROM v)) / (count(*) + 10) AS shrunk_rating FROM v GROUP BY 1, 2
"""


def _district_category(v: DataFrame) -> DataFrame:
    """Venues per district and category with shares and location quotient."""
    agg = v.groupBy("district", "category").agg(F.count(F.lit(1)).alias("venues"))
    district_share = ratio(F.col("venues"), F.sum("venues").over(Window.partitionBy("district")))
    overall_share = ratio(F.sum("venues").over(Window.partitionBy("category")), F.sum("venues").over(Window.partitionBy()))
    return agg.select(
        "district", "category", "venues",
        district_share.alias("district_share"), overall_share.alias("overall_share"),
    ).withColumn("location_quotient", ratio("district_share", "overall_share"))


def venue_district_profile(spark: SparkSession, src_dir: str) -> DataFrame:
    """How each category is spread over districts (location quotient)."""
    return _district_category(_venues(spark, src_dir))


VENUE_DISTRICT_PROFILE_SQL = """
WITH v AS (SELECT DISTINCT ON (venue_id) * FROM venues),
a AS (SELECT district, category, count(*) AS venues FROM v GROUP BY 1, 2),
s AS (SELECT *, venues / sum(venues) OVER (PARTITION BY district) AS district_share,
             sum(venues) OVER (PARTITION BY category) / (SELECT count(*) FROM v) AS overall_share FROM a)
SELECT *, district_share / overall_share AS location_quotient FROM s
"""


def top_chains(spark: SparkSession, src_dir: str, k: int = TOP_CHAINS) -> DataFrame:
    """The largest chains by venues with their main category and rating."""
    v = _venues(spark, src_dir).filter(F.col("chain") == 1).withColumn("chain_name", normalize_text("name"))
    per_cat = v.groupBy("chain_name", "category").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_r"))
    agg = per_cat.groupBy("chain_name").agg(
        F.sum("_n").alias("venues"),
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("category"))).alias("_main"),
        (F.sum("_r") / F.sum("_n")).alias("mean_rating"),
    )
    best = top_k(agg, [F.col("venues").desc(), F.col("chain_name").asc()], k)
    return best.select(
        "rank", F.col("chain_name").alias("chain"), "venues", F.col("_main.category").alias("main_category"), "mean_rating"
    )


TOP_CHAINS_SQL = """
WITH v AS (SELECT DISTINCT ON (venue_id) *, lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))) AS cn FROM venues WHERE venues.chain = 1),
c AS (SELECT cn, category, count(*) AS n FROM v GROUP BY 1, 2),
m AS (SELECT cn, arg_min(category, (-n, category)) AS main_category FROM c GROUP BY 1),
a AS (SELECT cn, count(*) AS venues, avg(rating) AS mean_rating FROM v GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY venues DESC, cn) AS INTEGER) AS rank, cn AS chain, venues, main_category, mean_rating
FROM a JOIN m USING (cn) ORDER BY venues DESC, cn LIMIT 15
"""


def bill_by_district(spark: SparkSession, src_dir: str) -> DataFrame:
    """Median average bill and cappuccino price per district, from free text."""
    v = _venues(spark, src_dir).select(
        "district",
        middle_price(F.col("avg_bill"), AVG_BILL_PREFIX).alias("_bill"),
        middle_price(F.col("avg_bill"), COFFEE_CUP_PREFIX).alias("_cup"),
    )
    return v.groupBy("district").agg(
        F.count(F.lit(1)).alias("venues"),
        F.count("_bill").alias("bill_venues"), F.percentile("_bill", 0.5).alias("median_bill"),
        F.count("_cup").alias("cup_venues"), F.percentile("_cup", 0.5).alias("median_cup"),
    )


BILL_BY_DISTRICT_SQL = """
WITH v AS (SELECT DISTINCT ON (venue_id) * FROM venues),
p AS (SELECT district, list_transform(regexp_extract_all(avg_bill, '(\\d+)', 1), lambda x: CAST(x AS DOUBLE)) AS nums, avg_bill FROM v),
m AS (SELECT district,
             CASE WHEN starts_with(avg_bill, 'Средний счёт') AND len(nums) > 0 THEN list_sum(nums) / len(nums) END AS bill,
             CASE WHEN starts_with(avg_bill, 'Цена чашки капучино') AND len(nums) > 0 THEN list_sum(nums) / len(nums) END AS cup FROM p)
SELECT district, count(*) AS venues, count(bill) AS bill_venues, quantile_cont(bill, 0.5) AS median_bill,
       count(cup) AS cup_venues, quantile_cont(cup, 0.5) AS median_cup FROM m GROUP BY 1
"""


def round_the_clock_share(spark: SparkSession, src_dir: str) -> DataFrame:
    """Share of venues open around the clock per category, and their rating."""
    v = _venues(spark, src_dir).withColumn("_247", is_round_the_clock(F.col("hours")))
    agg = v.groupBy("category").agg(
        F.count(F.lit(1)).alias("venues"), F.count_if("_247").alias("venues_24_7"),
        F.avg(F.when(F.col("_247"), F.col("rating"))).alias("mean_rating_24_7"),
        F.avg(F.when(~F.col("_247"), F.col("rating"))).alias("mean_rating_other"),
    )
    return agg.select(
        "category", "venues", "venues_24_7", ratio("venues_24_7", "venues").alias("share_24_7"),
        "mean_rating_24_7", "mean_rating_other",
    )


ROUND_THE_CLOCK_SHARE_SQL = """
WITH v AS (SELECT DISTINCT ON (venue_id) *, coalesce(lower(hours) LIKE '%ежедневно%' AND lower(hours) LIKE '%круглосуточно%', false) AS t FROM venues)
SELECT category, count(*) AS venues, count(*) FILTER (WHERE t) AS venues_24_7, (count(*) FILTER (WHERE t)) / count(*) AS share_24_7,
       avg(rating) FILTER (WHERE t) AS mean_rating_24_7, avg(rating) FILTER (WHERE NOT t) AS mean_rating_other FROM v GROUP BY 1
"""


def site_ranking(spark: SparkSession, src_dir: str, k: int = SITE_TOP, prior: int = RATING_PRIOR) -> DataFrame:
    """Rank (district, category) pairs for a new venue: little competition
    (low location quotient) and weak incumbents (low shrunk rating) score high.

    Pairs with no venue yet are included: the district list is crossed with
    the category vocabulary (an array of the distinct categories, exploded),
    so the grid is districts x categories, never venues x venues.
    """
    v = _venues(spark, src_dir)
    total = v.agg(F.count(F.lit(1))).scalar()
    overall = v.agg(F.avg("rating")).scalar()
    categories = v.agg(F.sort_array(F.collect_set("category"))).scalar()
    grid = v.select("district").distinct().select("district", F.explode(categories).alias("category"))
    pairs = v.groupBy("district", "category").agg(F.count(F.lit(1)).alias("_n"), F.avg("rating").alias("_mean"))
    dist_tot = v.groupBy("district").agg(F.count(F.lit(1)).alias("_dn"))
    cat_tot = v.groupBy("category").agg(F.count(F.lit(1)).alias("_cn"))
    g = grid.join(pairs, ["district", "category"], "left").join(dist_tot, "district").join(cat_tot, "category")
    n = F.coalesce(F.col("_n"), F.lit(0))
    lq = F.coalesce(ratio(ratio(n, F.col("_dn")), ratio(F.col("_cn"), total)), F.lit(0.0))
    shrunk = (n * F.coalesce(F.col("_mean"), F.lit(0.0)) + prior * overall) / (n + prior)
    scored = g.select("district", "category", n.cast("long").alias("venues"), lq.alias("lq"), shrunk.alias("shrunk_rating"))
    # The grid has one row per district and category (two small
    # vocabularies), so ranking it in one window is cheap at any data size.
    pr_lq = F.percent_rank().over(Window.orderBy("lq"))
    pr_sh = F.percent_rank().over(Window.orderBy("shrunk_rating"))
    score = F.round(0.5 * (1 - pr_lq) + 0.5 * (1 - pr_sh), 6)
    scored = scored.withColumn("score", score)
    best = top_k(scored, [F.col("score").desc(), F.col("district").asc(), F.col("category").asc()], k)
    return best.select("rank", "district", "category", "venues", "lq", "shrunk_rating", "score")


SITE_RANKING_SQL = """
WITH v AS (SELECT DISTINCT ON (venue_id) * FROM venues),
g AS (SELECT d.district, c.category FROM (SELECT DISTINCT district FROM v) d, (SELECT DISTINCT category FROM v) c),
p AS (SELECT district, category, count(*) AS n, avg(rating) AS m FROM v GROUP BY 1, 2),
dt AS (SELECT district, count(*) AS dn FROM v GROUP BY 1),
ct AS (SELECT category, count(*) AS cn FROM v GROUP BY 1),
s AS (SELECT g.district, g.category, coalesce(p.n, 0) AS venues,
             coalesce((coalesce(p.n, 0) / dn) / (cn / (SELECT count(*) FROM v)), 0) AS lq,
             (coalesce(p.n, 0) * coalesce(p.m, 0) + 10 * (SELECT avg(rating) FROM v)) / (coalesce(p.n, 0) + 10) AS shrunk_rating
      FROM g LEFT JOIN p USING (district, category) JOIN dt USING (district) JOIN ct USING (category)),
r AS (SELECT *, round(0.5 * (1 - percent_rank() OVER (ORDER BY lq)) + 0.5 * (1 - percent_rank() OVER (ORDER BY shrunk_rating)), 6) AS score FROM s)
SELECT CAST(row_number() OVER (ORDER BY score DESC, district, category) AS INTEGER) AS rank, district, category, venues, lq, shrunk_rating, score
FROM r ORDER BY score DESC, district, category LIMIT 10
"""


def venue_seat_capacity(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per district and category, duplicates merged: venues, venues with a
    known seat count, total and median seats, and the category's share of
    the district's known seats, to weigh competition by capacity rather
    than by the number of venues."""
    v = merge_duplicate_venues(_venues(spark, src_dir))
    agg = v.groupBy("district", "category").agg(
        F.count(F.lit(1)).alias("venues"),
        F.count("seats").alias("seat_venues"),
        F.sum("seats").alias("total_seats"),
        F.percentile("seats", 0.5).alias("median_seats"),
    )
    district_seats = F.sum("total_seats").over(Window.partitionBy("district"))
    return agg.withColumn("district_seat_share", ratio(F.col("total_seats"), district_seats))


VENUE_SEAT_CAPACITY_SQL = """
WITH v AS (SELECT DISTINCT ON (venue_id) * FROM venues),
m AS (SELECT DISTINCT ON (lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))), address) * FROM v
      ORDER BY lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))), address, venue_id),
a AS (SELECT district, category, count(*) AS venues, count(seats) AS seat_venues, sum(seats) AS total_seats,
             quantile_cont(seats, 0.5) AS median_seats FROM m GROUP BY 1, 2)
SELECT *, total_seats / nullif(sum(total_seats) OVER (PARTITION BY district), 0) AS district_seat_share FROM a
"""


def chain_vs_independent_profile(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per category, duplicates merged: chain and independent venues, their
    mean ratings and median middle bills, and a two-sided Mann-Whitney test
    of chain ratings against independent ones, for whether a new venue gains
    from joining a chain."""
    v = merge_duplicate_venues(_venues(spark, src_dir)).select(
        "category", "rating",
        F.when(F.col("chain") == 1, F.lit("chain")).otherwise(F.lit("independent")).alias("_kind"),
        middle_price(F.col("avg_bill"), AVG_BILL_PREFIX).alias("_bill"),
    )
    chain = F.col("_kind") == "chain"
    agg = v.groupBy("category").agg(
        F.count_if(chain).alias("chain_venues"),
        F.count_if(~chain).alias("independent_venues"),
        F.avg(F.when(chain, F.col("rating"))).alias("chain_rating"),
        F.avg(F.when(~chain, F.col("rating"))).alias("independent_rating"),
        # Bills are whole roubles: a small value domain per category.
        F.percentile(F.when(chain, F.col("_bill")), 0.5).alias("chain_median_bill"),
        F.percentile(F.when(~chain, F.col("_bill")), 0.5).alias("independent_median_bill"),
    )
    rated = v.filter(F.col("rating").isNotNull())
    mw = mann_whitney(rated, "_kind", "rating", "chain", "independent", by=["category"])
    return attach_by(agg, mw.select("category", "u", "z", "p_value"), ["category"])


def _minutes(hhmm: Column) -> Column:
    parts = F.split(hhmm, ":")
    return F.try_element_at(parts, F.lit(1)).cast("int") * 60 + F.try_element_at(parts, F.lit(2)).cast("int")


LATE_CLOSING_MINUTES = 23 * 60


def venue_late_hours_share(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per district and category, duplicates merged: venues, venues with
    opening hours, and the share of those open late: round the clock,
    closing at 23:00 or later, or closing after midnight (a closing time
    not after the opening time). Times are the first two HH:MM of the
    free-text hours."""
    v = merge_duplicate_venues(_venues(spark, src_dir))
    times = F.regexp_extract_all(F.col("hours"), F.lit(r"(\d{1,2}):(\d{2})"), 0)
    opens, closes = _minutes(F.try_element_at(times, F.lit(1))), _minutes(F.try_element_at(times, F.lit(2)))
    late = F.col("hours").isNotNull() & (
        is_round_the_clock(F.col("hours"))
        | F.coalesce((closes <= opens) | (closes >= LATE_CLOSING_MINUTES), F.lit(False))
    )
    agg = v.groupBy("district", "category").agg(
        F.count(F.lit(1)).alias("venues"),
        F.count("hours").alias("venues_with_hours"),
        F.count_if(late).alias("late_venues"),
    )
    return agg.withColumn("late_share", ratio("late_venues", "venues_with_hours"))


VENUE_LATE_HOURS_SHARE_SQL = """
WITH v AS (SELECT DISTINCT ON (venue_id) * FROM venues),
m AS (SELECT DISTINCT ON (lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))), address) * FROM v
      ORDER BY lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))), address, venue_id),
h AS (SELECT district, category, hours, regexp_extract_all(hours, '\\d{1,2}:\\d{2}') AS t FROM m),
x AS (SELECT district, category, hours,
             CAST(split_part(t[1], ':', 1) AS INTEGER) * 60 + CAST(split_part(t[1], ':', 2) AS INTEGER) AS o,
             CAST(split_part(t[2], ':', 1) AS INTEGER) * 60 + CAST(split_part(t[2], ':', 2) AS INTEGER) AS c FROM h),
a AS (SELECT district, category, count(*) AS venues, count(hours) AS venues_with_hours,
             count(*) FILTER (WHERE hours IS NOT NULL AND ((lower(hours) LIKE '%ежедневно%' AND lower(hours) LIKE '%круглосуточно%')
                                                          OR coalesce(c <= o OR c >= 1380, false))) AS late_venues
      FROM x GROUP BY 1, 2)
SELECT *, late_venues / nullif(venues_with_hours, 0) AS late_share FROM a
"""


def venue_rating_by_price_level(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per price level (NULL as 'unknown') and category, duplicates merged:
    venues, mean and median rating, for whether dearer venues are rated
    better."""
    v = merge_duplicate_venues(_venues(spark, src_dir))
    level = F.coalesce(F.lower(F.trim("price")), F.lit("unknown"))
    return v.groupBy(level.alias("price_level"), "category").agg(
        F.count(F.lit(1)).alias("venues"),
        F.avg("rating").alias("mean_rating"),
        # Ratings have one decimal between 1 and 5: a small value domain.
        F.percentile("rating", 0.5).alias("median_rating"),
    )


VENUE_RATING_BY_PRICE_LEVEL_SQL = """
WITH v AS (SELECT DISTINCT ON (venue_id) * FROM venues),
m AS (SELECT DISTINCT ON (lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))), address) * FROM v
      ORDER BY lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))), address, venue_id)
SELECT coalesce(lower(trim(price)), 'unknown') AS price_level, category, count(*) AS venues, avg(rating) AS mean_rating,
       quantile_cont(rating, 0.5) AS median_rating FROM m GROUP BY 1, 2
"""


def district_rating_gap(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per district, duplicates merged: rated venues, mean rating, the city
    mean and a z score of the district mean against it (the city standard
    deviation over the root of the district count), for where quality lags."""
    v = merge_duplicate_venues(_venues(spark, src_dir)).filter(F.col("rating").isNotNull())
    city = v.agg(F.avg("rating").alias("city_mean"), F.stddev_samp("rating").alias("_sd"))
    agg = v.groupBy("district").agg(F.count(F.lit(1)).alias("venues"), F.avg("rating").alias("mean_rating"))
    out = attach_by(agg, city, [])
    z = F.when(F.col("_sd") > 0, (F.col("mean_rating") - F.col("city_mean")) / (F.col("_sd") / F.sqrt("venues")))
    return out.select("district", "venues", "mean_rating", "city_mean", z.alias("z"))


DISTRICT_RATING_GAP_SQL = """
WITH v AS (SELECT DISTINCT ON (venue_id) * FROM venues),
m AS (SELECT DISTINCT ON (lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))), address) * FROM v
      ORDER BY lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))), address, venue_id),
r AS (SELECT * FROM m WHERE rating IS NOT NULL),
c AS (SELECT avg(rating) AS cm, stddev_samp(rating) AS sd FROM r)
SELECT district, count(*) AS venues, avg(rating) AS mean_rating, any_value(cm) AS city_mean,
       CASE WHEN any_value(sd) > 0 THEN (avg(rating) - any_value(cm)) / (any_value(sd) / sqrt(count(*))) END AS z
FROM r, c GROUP BY 1
"""


# How far guests walk to a rival, in metres.
WALKING_DISTANCE = 500


def venue_nearby_competition(spark: SparkSession, src_dir: str, radius: float = WALKING_DISTANCE) -> DataFrame:
    """For every venue, the rivals of its category within walking distance,
    their mean rating, and how far the nearest rival is, wherever it may be.
    Duplicate records are merged first, so that no venue is its own rival.
    """
    v = merge_duplicate_venues(_venues(spark, src_dir)).select("venue_id", "category", "district", "lat", "lng", "rating")
    near = around(v, radius, by="category", value="rating")
    return near.select(
        "venue_id", "category", "district", F.col("near").alias("rivals_500m"),
        F.col("near_mean").alias("rivals_rating"), F.col("nearest").alias("nearest_m"))
