"""Flat sale listings of one region: cleaning, prices by place, floor, time
and distance from the centre, time on market, seasonality, and the generic
profiles (column completeness, numeric summaries, histogram, imputation).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import (
    add_quantiles,
    attach_by,
    band,
    column_profile as profile_columns,
    correlation_pairs,
    describe_numeric,
    filter_iqr,
    fitted_values,
    grouped_quantiles,
    histogram,
    impute_by_group,
    nearest_before,
    top_k,
)
from marketlens.plans.common import ratio, raw, write_clean_and_quarantine
from marketlens.session import new_output_dir
from marketlens.sources import write_report

# The region's city, as spelt in locality_name; every other locality is 'region'.
CITY_NAME = "Невоград"
# Settlement-type prefixes removed from locality names (after 'ё' becomes 'е').
LOCALITY_PREFIXES = ("поселок городского типа ", "городской поселок ", "поселок ")
# Bands of days on market, [low, high); open listings are 'active'.
DAYS_BANDS = (("0-90", 0, 90), ("90-180", 90, 180), ("180-365", 180, 365), ("365+", 365, None))
MIN_PRICE, MIN_AREA = 100_000, 10
CEILING_RANGE = (2.0, 6.0)
CEILING_TYPO_FROM = 20.0
DESCRIBE_COLUMNS = ("last_price", "total_area", "ceiling_height", "days_exposition")
PRICE_FACTORS = ("total_area", "living_area", "kitchen_area", "rooms")
HISTOGRAM_BINS = 20


def _listings(spark: SparkSession, src_dir: str) -> DataFrame:
    return raw(spark, src_dir, "listings")


def locality(col: Column | str = "locality_name") -> Column:
    """Unified locality: lower-case, 'ё' as 'е', settlement-type prefix removed."""
    s = F.translate(F.lower(col), "ё", "е")
    prefixes = "|".join(LOCALITY_PREFIXES)
    return F.trim(F.regexp_replace(s, f"^({prefixes})", ""))


def settlement() -> Column:
    """Locality name trimmed, in lower case, with 'ё' as 'е' and without a settlement-type prefix."""
    return F.regexp_replace(F.translate(F.lower(F.trim("locality_name")), "ё", "е"), f"^({'|'.join(LOCALITY_PREFIXES)})", "")


def _with_price_and_area(listings: DataFrame) -> DataFrame:
    # NaN counts as larger than infinity.
    known = [(F.col(c) > 0) & (F.col(c) < float("inf")) for c in ("last_price", "total_area")]
    return listings.filter(known[0] & known[1])


def zone() -> Column:
    return F.when(F.col("locality_name") == CITY_NAME, F.lit("city")).otherwise(F.lit("region"))


def ppm() -> Column:
    return ratio("last_price", "total_area")


def floor_type() -> Column:
    return (
        F.when(F.col("floor") == 1, F.lit("first"))
        .when(F.col("floor") == F.col("floors_total"), F.lit("last"))
        .otherwise(F.lit("other"))
    )


def _band(value: Column, bands, null_label: str) -> Column:
    expr = F.when(value.isNull(), F.lit(null_label))
    for label, low, high in bands:
        cond = value >= low if high is None else (value >= low) & (value < high)
        expr = expr.when(cond, label)
    return expr


CLEAN_COLUMNS = [
    "listing_id", "locality", "last_price", "total_area", "price_per_m2", "rooms", "ceiling_height", "floor",
    "floors_total", "floor_type", "balcony", "is_apartment", "city_centers_nearest", "days_exposition",
    "weekday", "month", "year",
]


def listings_ingest(spark: SparkSession, src_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean listings and write them, with dropped rows and a count of rows
    dropped per reason."""
    out_dir = out_dir or new_output_dir(spark, "listings")
    l0 = _listings(spark, src_dir)
    ceiling = F.when(F.col("ceiling_height") >= CEILING_TYPO_FROM, F.col("ceiling_height") / 10).otherwise(F.col("ceiling_height"))
    lst = l0.withColumn("ceiling_height", ceiling)
    lo, hi = CEILING_RANGE
    reason = (
        F.when(F.col("last_price") < MIN_PRICE, F.lit("price too low"))
        .when(F.col("total_area") < MIN_AREA, F.lit("area too small"))
        .when(F.col("locality_name").isNull(), F.lit("no locality"))
        .when(F.col("ceiling_height").isNotNull() & ~F.col("ceiling_height").between(lo, hi), F.lit("implausible ceiling"))
    )
    tagged = lst.withColumn("reason", reason)
    dropped = tagged.filter(F.col("reason").isNotNull())
    write_report(dropped.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")), f"{out_dir}/dropped_counts")
    day = F.to_date("first_day_exposition")
    clean = tagged.filter(F.col("reason").isNull()).select(
        "listing_id", locality().alias("locality"), "last_price", "total_area", ppm().alias("price_per_m2"), "rooms",
        "ceiling_height", "floor", "floors_total", floor_type().alias("floor_type"),
        F.coalesce("balcony", F.lit(0.0)).alias("balcony"),
        F.coalesce("is_apartment", F.lit(False)).alias("is_apartment"),
        "city_centers_nearest", "days_exposition",
        (F.weekday(day) + 1).alias("weekday"), F.month(day).alias("month"), F.year(day).alias("year"),
    )
    return write_clean_and_quarantine(spark, "listings", clean, dropped, out_dir)


_LOCALITY_EXPR = ("trim(regexp_replace(replace(lower(locality_name), 'ё', 'е'), "
                 "'^(поселок городского типа |городской поселок |поселок )', ''))")

LISTINGS_INGEST_SQL = f"""
WITH l AS (SELECT * REPLACE (CASE WHEN ceiling_height >= 20 THEN ceiling_height / 10 ELSE ceiling_height END AS ceiling_height) FROM listings)
SELECT listing_id, {_LOCALITY_EXPR} AS locality, last_price, total_area, last_price / total_area AS price_per_m2, rooms, ceiling_height,
       floor, floors_total, CASE WHEN floor = 1 THEN 'first' WHEN floor = floors_total THEN 'last' ELSE 'other' END AS floor_type,
       coalesce(balcony, 0) AS balcony, coalesce(is_apartment, false) AS is_apartment, city_centers_nearest, days_exposition,
       CAST(isodow(first_day_exposition) AS INTEGER) AS weekday, CAST(month(first_day_exposition) AS INTEGER) AS month,
       CAST(year(first_day_exposition) AS INTEGER) AS year
FROM l WHERE last_price >= 100000 AND total_area >= 10 AND locality_name IS NOT NULL
  AND (ceiling_height IS NULL OR ceiling_height BETWEEN 2 AND 6)
"""


def locality_price_top10(spark: SparkSession, src_dir: str, k: int = 10) -> DataFrame:
    """The localities with most listings and their price per square metre."""
    lst = _listings(spark, src_dir).filter(F.col("locality_name").isNotNull()).select(
        locality().alias("locality"), ppm().alias("_ppm")
    )
    agg = lst.groupBy("locality").agg(F.count(F.lit(1)).alias("listings"), F.avg("_ppm").alias("mean_ppm"))
    best = top_k(agg, [F.col("listings").desc(), F.col("locality").asc()], k)
    # Medians only for the k localities kept: a k-row semi join first.
    kept = lst.join(best.select("locality"), "locality", "left_semi")
    best = add_quantiles(best, kept, ["locality"], [("median_ppm", "_ppm", 0.5)])
    return best.select("rank", "locality", "listings", "mean_ppm", "median_ppm")


LOCALITY_PRICE_TOP10_SQL = f"""
WITH a AS (SELECT {_LOCALITY_EXPR} AS locality, count(*) AS listings, avg(last_price / total_area) AS mean_ppm,
                  quantile_cont(last_price / total_area, 0.5) AS median_ppm FROM listings WHERE locality_name IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY listings DESC, locality) AS INTEGER) AS rank, * FROM a ORDER BY listings DESC, locality LIMIT 10
"""


def price_factor_correlation(spark: SparkSession, src_dir: str) -> DataFrame:
    """Pearson r of price with areas and rooms."""
    return correlation_pairs(_listings(spark, src_dir), [(f, f, "last_price") for f in PRICE_FACTORS])


PRICE_FACTOR_CORRELATION_SQL = """
WITH l AS (SELECT f.factor, CASE f.factor WHEN 'total_area' THEN total_area WHEN 'living_area' THEN living_area
                                          WHEN 'kitchen_area' THEN kitchen_area ELSE rooms END AS x, last_price AS y
           FROM listings, (VALUES ('total_area'), ('living_area'), ('kitchen_area'), ('rooms')) f(factor)),
b AS (SELECT * FROM l WHERE x IS NOT NULL AND y IS NOT NULL),
a AS (SELECT factor, count(*) AS n, covar_samp(x, y) AS c, stddev_samp(x) AS sx, stddev_samp(y) AS sy FROM b GROUP BY 1)
SELECT f.factor, coalesce(n, 0) AS n, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN c / (sx * sy) END AS r
FROM (VALUES ('total_area'), ('living_area'), ('kitchen_area'), ('rooms')) f(factor) LEFT JOIN a USING (factor)
"""


def price_by_floor_type(spark: SparkSession, src_dir: str) -> DataFrame:
    """Median price and price per m² on the first, last and other floors."""
    lst = _listings(spark, src_dir).select(floor_type().alias("floor_type"), "last_price", ppm().alias("_ppm"))
    agg = lst.groupBy("floor_type").agg(F.count(F.lit(1)).alias("listings"))
    return add_quantiles(
        agg, lst, ["floor_type"], [("median_price", "last_price", 0.5), ("median_ppm", "_ppm", 0.5)]
    )


PRICE_BY_FLOOR_TYPE_SQL = """
SELECT CASE WHEN floor = 1 THEN 'first' WHEN floor = floors_total THEN 'last' ELSE 'other' END AS floor_type, count(*) AS listings,
       quantile_cont(last_price, 0.5) AS median_price, quantile_cont(last_price / total_area, 0.5) AS median_ppm FROM listings GROUP BY 1
"""


def price_by_publication_time(spark: SparkSession, src_dir: str) -> DataFrame:
    """Median price by weekday, month and year of publication."""
    lst = _listings(spark, src_dir)
    day = F.to_date("first_day_exposition")
    units = (("weekday", F.weekday(day) + 1), ("month", F.month(day)), ("year", F.year(day)))
    long = lst.select(
        "last_price", ppm().alias("_ppm"),
        F.inline(F.array(*[F.struct(F.lit(u).alias("unit"), v.cast("int").alias("value")) for u, v in units])),
    )
    agg = long.groupBy("unit", "value").agg(F.count(F.lit(1)).alias("listings"))
    return add_quantiles(
        agg, long, ["unit", "value"], [("median_price", "last_price", 0.5), ("median_ppm", "_ppm", 0.5)]
    )


PRICE_BY_PUBLICATION_TIME_SQL = """
WITH l AS (SELECT 'weekday' AS unit, CAST(isodow(first_day_exposition) AS INTEGER) AS value, last_price, last_price / total_area AS p FROM listings
           UNION ALL SELECT 'month', CAST(month(first_day_exposition) AS INTEGER), last_price, last_price / total_area FROM listings
           UNION ALL SELECT 'year', CAST(year(first_day_exposition) AS INTEGER), last_price, last_price / total_area FROM listings)
SELECT unit, value, count(*) AS listings, quantile_cont(last_price, 0.5) AS median_price, quantile_cont(p, 0.5) AS median_ppm FROM l GROUP BY 1, 2
"""


def days_on_market_profile(spark: SparkSession, src_dir: str) -> DataFrame:
    """Listings per zone and band of days to close, with price per m² and days."""
    lst = _listings(spark, src_dir).select(
        zone().alias("zone"), _band(F.col("days_exposition"), DAYS_BANDS, "active").alias("band"),
        ppm().alias("_ppm"), "days_exposition",
    )
    agg = lst.groupBy("zone", "band").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("days_exposition").alias("mean_days")
    )
    agg = add_quantiles(
        agg, lst, ["zone", "band"], [("median_ppm", "_ppm", 0.5), ("median_days", "days_exposition", 0.5)]
    )
    share = ratio(F.col("listings"), F.sum("listings").over(Window.partitionBy("zone")))
    return agg.select("zone", "band", "listings", share.alias("zone_share"), "median_ppm", "mean_days", "median_days")


DAYS_ON_MARKET_PROFILE_SQL = """
WITH l AS (SELECT CASE WHEN locality_name = 'Невоград' THEN 'city' ELSE 'region' END AS zone,
                  CASE WHEN days_exposition IS NULL THEN 'active' WHEN days_exposition < 90 THEN '0-90' WHEN days_exposition < 180 THEN '90-180'
                       WHEN days_exposition < 365 THEN '180-365' ELSE '365+' END AS band,
                  last_price / total_area AS p, days_exposition FROM listings),
a AS (SELECT zone, band, count(*) AS listings, quantile_cont(p, 0.5) AS median_ppm, avg(days_exposition) AS mean_days,
             quantile_cont(days_exposition, 0.5) AS median_days FROM l GROUP BY 1, 2)
SELECT zone, band, listings, listings / sum(listings) OVER (PARTITION BY zone) AS zone_share, median_ppm, mean_days, median_days FROM a
"""


def city_center_price_gradient(spark: SparkSession, src_dir: str) -> DataFrame:
    """City listings' mean price and price per m² by whole km from the centre."""
    lst = _listings(spark, src_dir).filter(
        (F.col("locality_name") == CITY_NAME) & F.col("city_centers_nearest").isNotNull()
    )
    km = F.floor(F.col("city_centers_nearest") / 1000 + 0.5).cast("int")
    return lst.groupBy(km.alias("km")).agg(
        F.count(F.lit(1)).alias("listings"), F.avg("last_price").alias("mean_price"), F.avg(ppm()).alias("mean_ppm")
    )


CITY_CENTER_PRICE_GRADIENT_SQL = """
SELECT CAST(floor(city_centers_nearest / 1000 + 0.5) AS INTEGER) AS km, count(*) AS listings, avg(last_price) AS mean_price,
       avg(last_price / total_area) AS mean_ppm FROM listings WHERE locality_name = 'Невоград' AND city_centers_nearest IS NOT NULL GROUP BY 1
"""


def market_summary(spark: SparkSession, src_dir: str) -> DataFrame:
    """City, rest of region and total: listings, share closed, median price,
    area and price per m²."""
    # Each listing counts under its zone and under 'total'.
    lst = _listings(spark, src_dir).select(
        F.explode(F.array(zone(), F.lit("total"))).alias("zone"),
        "days_exposition", "last_price", "total_area", ppm().alias("_ppm"),
    )
    agg = lst.groupBy("zone").agg(
        F.count(F.lit(1)).alias("listings"),
        ratio(F.count("days_exposition"), F.count(F.lit(1))).alias("closed_share"),
    )
    specs = [("median_price", "last_price", 0.5), ("median_area", "total_area", 0.5), ("median_ppm", "_ppm", 0.5)]
    out = add_quantiles(agg, lst, ["zone"], specs)
    return out.select("zone", "listings", "closed_share", "median_price", "median_area", "median_ppm")


MARKET_SUMMARY_SQL = """
WITH l AS (SELECT CASE WHEN locality_name = 'Невоград' THEN 'city' ELSE 'region' END AS zone, * FROM listings)
SELECT zone, count(*) AS listings, count(days_exposition) / count(*) AS closed_share, quantile_cont(last_price, 0.5) AS median_price,
       quantile_cont(total_area, 0.5) AS median_area, quantile_cont(last_price / total_area, 0.5) AS median_ppm FROM l GROUP BY 1
UNION ALL
SELECT 'total', count(*), count(days_exposition) / count(*), quantile_cont(last_price, 0.5), quantile_cont(total_area, 0.5),
       quantile_cont(last_price / total_area, 0.5) FROM l
"""


# Room-count groups, [low, high): 0 (studios and open plans), 1, 2, 3, then 4 and more.
ROOM_EDGES = (1, 2, 3, 4)
ROOM_LABELS = ("0", "1", "2", "3", "4+")


def listing_price_by_rooms_zone(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per zone (city or rest of region) and room-count group: listings,
    median price, median area and median price per m²."""
    lst = _listings(spark, src_dir).select(
        zone().alias("zone"), band(F.col("rooms"), ROOM_EDGES, ROOM_LABELS).alias("rooms_group"),
        "last_price", "total_area", ppm().alias("_ppm"),
    )
    agg = lst.groupBy("zone", "rooms_group").agg(F.count(F.lit(1)).alias("listings"))
    specs = [("median_price", "last_price", 0.5), ("median_area", "total_area", 0.5), ("median_ppm", "_ppm", 0.5)]
    return add_quantiles(agg, lst, ["zone", "rooms_group"], specs)


LISTING_PRICE_BY_ROOMS_ZONE_SQL = """
WITH l AS (SELECT CASE WHEN locality_name = 'Невоград' THEN 'city' ELSE 'region' END AS zone,
                  CASE WHEN rooms IS NULL THEN 'unknown' WHEN rooms < 1 THEN '0' WHEN rooms < 2 THEN '1'
                       WHEN rooms < 3 THEN '2' WHEN rooms < 4 THEN '3' ELSE '4+' END AS rooms_group,
                  last_price, total_area, last_price / nullif(total_area, 0) AS ppm FROM listings)
SELECT zone, rooms_group, count(*) AS listings, quantile_cont(last_price, 0.5) AS median_price,
       quantile_cont(total_area, 0.5) AS median_area, quantile_cont(ppm, 0.5) AS median_ppm FROM l GROUP BY 1, 2
"""


def _nearby(col: str) -> Column:
    return F.when(F.col(col).isNull(), F.lit("unknown")).when(F.col(col) > 0, F.lit("yes")).otherwise(F.lit("no"))


def amenity_price_premium(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per zone and whether a park and a pond lie within 3 km: listings,
    median price per m² and its ratio to the zone's median, the premium
    buyers pay for green and water nearby."""
    lst = _listings(spark, src_dir).select(
        zone().alias("zone"), _nearby("parks_around3000").alias("park_nearby"),
        _nearby("ponds_around3000").alias("pond_nearby"), ppm().alias("_ppm"),
    )
    keys = ["zone", "park_nearby", "pond_nearby"]
    agg = lst.groupBy(*keys).agg(F.count(F.lit(1)).alias("listings"))
    agg = add_quantiles(agg, lst, keys, [("median_ppm", "_ppm", 0.5)])
    zone_median = grouped_quantiles(lst, ["zone"], [("_zone_ppm", "_ppm", 0.5)])
    out = attach_by(agg, zone_median, ["zone"])
    return out.select(*keys, "listings", "median_ppm", ratio("median_ppm", "_zone_ppm").alias("premium"))


AMENITY_PRICE_PREMIUM_SQL = """
WITH l AS (SELECT CASE WHEN locality_name = 'Невоград' THEN 'city' ELSE 'region' END AS zone,
                  CASE WHEN parks_around3000 IS NULL THEN 'unknown' WHEN parks_around3000 > 0 THEN 'yes' ELSE 'no' END AS park_nearby,
                  CASE WHEN ponds_around3000 IS NULL THEN 'unknown' WHEN ponds_around3000 > 0 THEN 'yes' ELSE 'no' END AS pond_nearby,
                  last_price / nullif(total_area, 0) AS p FROM listings),
z AS (SELECT zone, quantile_cont(p, 0.5) AS zp FROM l GROUP BY 1),
a AS (SELECT zone, park_nearby, pond_nearby, count(*) AS listings, quantile_cont(p, 0.5) AS median_ppm FROM l GROUP BY 1, 2, 3)
SELECT a.*, a.median_ppm / nullif(z.zp, 0) AS premium FROM a LEFT JOIN z USING (zone)
"""


# Bands of price per m² relative to the zone's median, [low, high).
PRICE_BAND_EDGES = (0.8, 1.2)
PRICE_BAND_LABELS = ("below", "typical", "above")


def listing_exposure_by_price_band(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per zone and band of price per m² against the zone's median (below
    0.8, typical, from 1.2 up): listings, share closed, and the mean and
    median days on market of closed listings, for how fast over- and
    under-priced flats sell."""
    lst = _listings(spark, src_dir).select(zone().alias("zone"), ppm().alias("_ppm"), "days_exposition")
    med = grouped_quantiles(lst, ["zone"], [("_zone_ppm", "_ppm", 0.5)])
    banded = attach_by(lst, F.broadcast(med), ["zone"]).select(  # two zones
        "zone", "days_exposition",
        band(ratio("_ppm", "_zone_ppm"), PRICE_BAND_EDGES, PRICE_BAND_LABELS).alias("price_band"),
    )
    agg = banded.groupBy("zone", "price_band").agg(
        F.count(F.lit(1)).alias("listings"),
        ratio(F.count("days_exposition"), F.count(F.lit(1))).alias("closed_share"),
        F.avg("days_exposition").alias("mean_days"),
    )
    return add_quantiles(agg, banded, ["zone", "price_band"], [("median_days", "days_exposition", 0.5)])


LISTING_EXPOSURE_BY_PRICE_BAND_SQL = """
WITH l AS (SELECT CASE WHEN locality_name = 'Невоград' THEN 'city' ELSE 'region' END AS zone,
                  last_price / nullif(total_area, 0) AS p, days_exposition FROM listings),
z AS (SELECT zone, quantile_cont(p, 0.5) AS zp FROM l GROUP BY 1),
b AS (SELECT l.zone, days_exposition,
             CASE WHEN p / nullif(zp, 0) IS NULL THEN 'unknown' WHEN p / nullif(zp, 0) < 0.8 THEN 'below'
                  WHEN p / nullif(zp, 0) < 1.2 THEN 'typical' ELSE 'above' END AS price_band
      FROM l LEFT JOIN z USING (zone))
SELECT zone, price_band, count(*) AS listings, count(days_exposition) / count(*) AS closed_share, avg(days_exposition) AS mean_days,
       quantile_cont(days_exposition, 0.5) AS median_days FROM b GROUP BY 1, 2
"""


# Bands of floors in the building, [low, high): up to 5, 6 to 9, 10 to 16, 17 and more.
HEIGHT_EDGES = (6, 10, 17)
HEIGHT_LABELS = ("1-5", "6-9", "10-16", "17+")


def listing_price_by_building_height(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per zone and band of floors in the building: listings, median price
    and median price per m², for whether flats in high-rises sell at a
    premium or a discount."""
    lst = _listings(spark, src_dir).select(
        zone().alias("zone"), band(F.col("floors_total"), HEIGHT_EDGES, HEIGHT_LABELS).alias("height_band"),
        "last_price", ppm().alias("_ppm"),
    )
    agg = lst.groupBy("zone", "height_band").agg(F.count(F.lit(1)).alias("listings"))
    specs = [("median_price", "last_price", 0.5), ("median_ppm", "_ppm", 0.5)]
    return add_quantiles(agg, lst, ["zone", "height_band"], specs)


LISTING_PRICE_BY_BUILDING_HEIGHT_SQL = """
WITH l AS (SELECT CASE WHEN locality_name = 'Невоград' THEN 'city' ELSE 'region' END AS zone,
                  CASE WHEN floors_total IS NULL THEN 'unknown' WHEN floors_total < 6 THEN '1-5' WHEN floors_total < 10 THEN '6-9'
                       WHEN floors_total < 17 THEN '10-16' ELSE '17+' END AS height_band,
                  last_price, last_price / nullif(total_area, 0) AS p FROM listings)
SELECT zone, height_band, count(*) AS listings, quantile_cont(last_price, 0.5) AS median_price, quantile_cont(p, 0.5) AS median_ppm
FROM l GROUP BY 1, 2
"""


# Bands of photos in a listing, [low, high): none, 1-9, 10-19, 20 and more.
PHOTO_EDGES = (1, 10, 20)
PHOTO_LABELS = ("0", "1-9", "10-19", "20+")


def listing_photo_effect(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per band of photos in the listing: listings, share closed, median
    days on market of closed listings and median price per m², for whether
    better-illustrated flats sell faster or dearer."""
    lst = _listings(spark, src_dir).select(
        band(F.col("total_images"), PHOTO_EDGES, PHOTO_LABELS).alias("photo_band"),
        "days_exposition", ppm().alias("_ppm"),
    )
    agg = lst.groupBy("photo_band").agg(
        F.count(F.lit(1)).alias("listings"),
        ratio(F.count("days_exposition"), F.count(F.lit(1))).alias("closed_share"),
    )
    specs = [("median_days", "days_exposition", 0.5), ("median_ppm", "_ppm", 0.5)]
    return add_quantiles(agg, lst, ["photo_band"], specs)


LISTING_PHOTO_EFFECT_SQL = """
WITH l AS (SELECT CASE WHEN total_images IS NULL THEN 'unknown' WHEN total_images < 1 THEN '0' WHEN total_images < 10 THEN '1-9'
                       WHEN total_images < 20 THEN '10-19' ELSE '20+' END AS photo_band,
                  days_exposition, last_price / nullif(total_area, 0) AS p FROM listings)
SELECT photo_band, count(*) AS listings, count(days_exposition) / count(*) AS closed_share,
       quantile_cont(days_exposition, 0.5) AS median_days, quantile_cont(p, 0.5) AS median_ppm FROM l GROUP BY 1
"""


def locality_price_growth(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per locality and year of publication: listings, median price per m²,
    the previous calendar year's median and the growth on it, for where
    prices rise fastest. The year-over-year step is a window per locality
    over its year rows only."""
    lst = _listings(spark, src_dir).filter(F.col("locality_name").isNotNull()).select(
        locality().alias("locality"), F.year("first_day_exposition").alias("year"), ppm().alias("_ppm")
    )
    agg = lst.groupBy("locality", "year").agg(F.count(F.lit(1)).alias("listings"))
    agg = add_quantiles(agg, lst, ["locality", "year"], [("median_ppm", "_ppm", 0.5)])
    w = Window.partitionBy("locality").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("median_ppm").over(w))
    out = agg.withColumn("prev_median_ppm", prev)
    return out.withColumn("growth", ratio("median_ppm", "prev_median_ppm") - 1)


LOCALITY_PRICE_GROWTH_SQL = f"""
WITH l AS (SELECT {_LOCALITY_EXPR} AS locality, CAST(year(first_day_exposition) AS INTEGER) AS year,
                  last_price / nullif(total_area, 0) AS p FROM listings WHERE locality_name IS NOT NULL),
a AS (SELECT locality, year, count(*) AS listings, quantile_cont(p, 0.5) AS median_ppm FROM l GROUP BY 1, 2)
SELECT a.*, b.median_ppm AS prev_median_ppm, a.median_ppm / nullif(b.median_ppm, 0) - 1 AS growth
FROM a LEFT JOIN a b ON b.locality = a.locality AND b.year = a.year - 1
"""


def market_seasonality(spark: SparkSession, src_dir: str) -> DataFrame:
    """Listings opened and closed per zone and calendar month, with ranks."""
    lst = _listings(spark, src_dir)
    opened = F.to_date("first_day_exposition")
    closed = F.when(
        F.col("days_exposition").isNotNull(), F.date_add(opened, F.floor("days_exposition").cast("int"))
    )
    long = lst.select(
        zone().alias("zone"),
        F.inline(F.array(F.struct(F.lit("o").alias("kind"), F.month(opened).alias("month")),
                         F.struct(F.lit("c").alias("kind"), F.month(closed).alias("month")))),
    ).filter(F.col("month").isNotNull())
    counts = long.groupBy("zone", "month").agg(
        F.count_if(F.col("kind") == "o").alias("opened"), F.count_if(F.col("kind") == "c").alias("closed")
    )
    grid = lst.select(zone().alias("zone")).distinct().select("zone", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    g = grid.join(counts, ["zone", "month"], "left").select(
        "zone", "month", F.coalesce("opened", F.lit(0)).cast("long").alias("opened"),
        F.coalesce("closed", F.lit(0)).cast("long").alias("closed"),
    )
    w = Window.partitionBy("zone")
    return g.select(
        "zone", "month", "opened", "closed",
        F.row_number().over(w.orderBy(F.col("opened").desc(), F.col("month").asc())).alias("opened_rank"),
        F.row_number().over(w.orderBy(F.col("closed").desc(), F.col("month").asc())).alias("closed_rank"),
    )


MARKET_SEASONALITY_SQL = """
WITH l AS (SELECT CASE WHEN locality_name = 'Невоград' THEN 'city' ELSE 'region' END AS zone, CAST(first_day_exposition AS DATE) AS d,
                  days_exposition FROM listings),
g AS (SELECT z.zone, CAST(m AS INTEGER) AS month FROM (SELECT DISTINCT zone FROM l) z, range(1, 13) t(m)),
o AS (SELECT zone, month(d) AS month, count(*) AS n FROM l GROUP BY 1, 2),
c AS (SELECT zone, month(d + CAST(floor(days_exposition) AS INTEGER)) AS month, count(*) AS n FROM l WHERE days_exposition IS NOT NULL GROUP BY 1, 2),
j AS (SELECT g.zone, g.month, coalesce(o.n, 0) AS opened, coalesce(c.n, 0) AS closed FROM g
      LEFT JOIN o ON o.zone = g.zone AND o.month = g.month LEFT JOIN c ON c.zone = g.zone AND c.month = g.month)
SELECT *, CAST(row_number() OVER (PARTITION BY zone ORDER BY opened DESC, month) AS INTEGER) AS opened_rank,
       CAST(row_number() OVER (PARTITION BY zone ORDER BY closed DESC, month) AS INTEGER) AS closed_rank FROM j
"""


def listing_outlier_filter(spark: SparkSession, src_dir: str) -> DataFrame:
    """Listings whose price per m² is inside their rooms group's IQR fences."""
    lst = _listings(spark, src_dir).select(
        "listing_id", F.least(F.col("rooms"), F.lit(5)).alias("rooms_group"), ppm().alias("ppm")
    )
    return filter_iqr(lst, "ppm", ["rooms_group"], few_groups=True).select("listing_id", "rooms_group", "ppm", "low", "high")


LISTING_OUTLIER_FILTER_SQL = """
WITH l AS (SELECT listing_id, least(rooms, 5) AS rooms_group, last_price / total_area AS ppm FROM listings),
q AS (SELECT rooms_group, quantile_cont(ppm, 0.25) AS q1, quantile_cont(ppm, 0.75) AS q3 FROM l GROUP BY 1)
SELECT listing_id, rooms_group, ppm, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM l JOIN q USING (rooms_group)
WHERE ppm BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""


def column_profile(spark: SparkSession, src_dir: str) -> DataFrame:
    """Rows, NULLs, NULL share and distinct values of every listings column."""
    return profile_columns(_listings(spark, src_dir))


def numeric_describe(spark: SparkSession, src_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the main measures per zone."""
    lst = _listings(spark, src_dir).withColumn("zone", zone())
    return describe_numeric(lst, DESCRIBE_COLUMNS, by=["zone"])


NUMERIC_DESCRIBE_SQL = """
WITH l AS (SELECT CASE WHEN locality_name = 'Невоград' THEN 'city' ELSE 'region' END AS zone, * FROM listings),
u AS (UNPIVOT l ON last_price, total_area, ceiling_height, days_exposition INTO NAME column_name VALUE v),
z AS (SELECT DISTINCT zone FROM l),
c AS (SELECT * FROM z, (VALUES ('last_price'), ('total_area'), ('ceiling_height'), ('days_exposition')) t(column_name)),
a AS (SELECT zone, column_name, count(v) AS n, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
             quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max FROM u GROUP BY 1, 2)
SELECT c.zone, c.column_name, coalesce(n, 0) AS n, mean, std, min, q1, median, q3, max FROM c LEFT JOIN a USING (zone, column_name)
"""


def value_histogram(spark: SparkSession, src_dir: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of days on market, empty bins included."""
    return histogram(_listings(spark, src_dir), "days_exposition", bins)


VALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT days_exposition AS x FROM listings WHERE days_exposition IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, CASE WHEN max(x) > min(x) THEN 20 ELSE 1 END AS nb FROM v),
b AS (SELECT CAST(CASE WHEN hi > lo THEN least(floor((x - lo) / ((hi - lo) / nb)) + 1, nb) ELSE 1 END AS INTEGER) AS bin, count(*) AS k
      FROM v, s GROUP BY 1),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo, hi, n, nb FROM s, range(1, 21) t(i) WHERE i <= nb AND n > 0)
SELECT g.bin, lo + (g.bin - 1) * ((hi - lo) / nb) AS low, CASE WHEN g.bin = nb THEN hi ELSE lo + g.bin * ((hi - lo) / nb) END AS high,
       coalesce(k, 0) AS n, coalesce(k, 0) / n AS share FROM g LEFT JOIN b USING (bin)
"""


def group_median_impute(spark: SparkSession, src_dir: str) -> DataFrame:
    """Missing ceiling heights filled with the locality's median, else the
    overall median."""
    lst = _listings(spark, src_dir).select("listing_id", "locality_name", "ceiling_height")
    return impute_by_group(lst, "ceiling_height", ["locality_name"]).select("listing_id", "ceiling_height", "imputed")


GROUP_MEDIAN_IMPUTE_SQL = """
WITH g AS (SELECT locality_name, quantile_cont(ceiling_height, 0.5) AS m FROM listings GROUP BY 1)
SELECT listing_id, coalesce(ceiling_height, g.m, (SELECT quantile_cont(ceiling_height, 0.5) FROM listings)) AS ceiling_height,
       ceiling_height IS NULL AS imputed
FROM listings l LEFT JOIN g ON l.locality_name IS NOT DISTINCT FROM g.locality_name
"""


def flat_valuation(spark: SparkSession, src_dir: str) -> DataFrame:
    """What each flat should cost, given its area, rooms, floor, place and year
    of publication, and the ratio of its price to that.

    A regression of the logarithm of the price, with an effect for every
    locality. Listings without a price or an area have no estimate and are left out.
    """
    flats = _with_price_and_area(_listings(spark, src_dir)).select(
        "listing_id", settlement().alias("locality"), "last_price",
        F.log("last_price").alias("_price"), F.log("total_area").alias("_area"), "rooms",
        floor_type().alias("_floor"), F.year("first_day_exposition").alias("_year"),
    )
    fit = fitted_values(flats, "_price", ["_area", "rooms"], ["_floor", "_year"], "locality")
    return fit.select(
        "listing_id", "locality", "last_price", F.exp("fitted").alias("expected_price"),
        F.exp(F.col("_price") - F.col("fitted")).alias("price_ratio"),
    )


def listing_comparables(spark: SparkSession, src_dir: str, days: int = 180, places: int = 5) -> DataFrame:
    """The most similar flats offered shortly before each flat, with their price per m².

    Similar are flats of the same locality and number of rooms with nearly the same area. Listings
    without a price or an area neither have comparables nor serve as one.
    """
    flats = _with_price_and_area(_listings(spark, src_dir)).select(
        "listing_id", settlement().alias("locality"), "rooms", "total_area",
        F.to_date("first_day_exposition").alias("published"), ppm().alias("price_per_m2"))
    return nearest_before(flats, "listing_id", "total_area", "published", ["locality", "rooms"], "price_per_m2", days, places).select(
        "listing_id", "place", F.col("other").alias("comparable_id"), F.col("gap").alias("area_gap"), "price_per_m2")


LISTING_COMPARABLES_SQL = """
WITH l AS (SELECT listing_id, rooms, total_area, last_price / total_area AS price_per_m2, CAST(first_day_exposition AS DATE) AS day,
                  regexp_replace(replace(lower(trim(locality_name)), 'ё', 'е'),
                                 '^(поселок городского типа |городской поселок |поселок )', '') AS locality
           FROM listings WHERE last_price > 0 AND total_area > 0),
p AS (SELECT a.listing_id, b.listing_id AS comparable_id, round(abs(a.total_area - b.total_area), 2) AS area_gap, b.price_per_m2, b.day
      FROM l a JOIN l b ON a.locality IS NOT DISTINCT FROM b.locality AND a.rooms = b.rooms AND a.listing_id <> b.listing_id
                       AND b.day BETWEEN a.day - 180 AND a.day),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY listing_id ORDER BY area_gap, day DESC, comparable_id) AS INTEGER) AS place FROM p)
SELECT listing_id, place, comparable_id, area_gap, price_per_m2 FROM r WHERE place <= 5
"""


def time_to_close_curve(spark: SparkSession, src_dir: str, as_of: dt.date = dt.date(2019, 5, 1)) -> DataFrame:
    """Share of flats still on the market after each number of days, per zone.

    The product-limit estimate: on every day on which a listing closed, the
    share that closes among those still watched. Listings that are open on ``as_of`` count for
    as long as they were watched, so slow sales are not underestimated. Rows are
    counted per day before anything is ordered, so the window sees as many rows as there are days.
    """
    published = F.to_date("first_day_exposition")
    watched = F.datediff(F.lit(as_of), published)
    # Compared as a fraction: a duration too long for a date is simply still open.
    is_closed = F.coalesce(F.col("days_exposition") < watched + 1, F.lit(False))
    days = _listings(spark, src_dir).filter(published < F.lit(as_of)).select(
        zone().alias("zone"), is_closed.alias("_closed"),
        F.when(is_closed, F.col("days_exposition").cast("int")).otherwise(watched).alias("days"))
    counts = days.groupBy("zone", "days").agg(F.count(F.lit(1)).alias("_all"), F.count_if("_closed").alias("closed"))
    later = Window.partitionBy("zone").orderBy(F.col("days").desc())
    counts = counts.withColumn("at_risk", F.sum("_all").over(later)).filter("closed > 0")
    left = 1 - ratio("closed", "at_risk")
    share = F.product(left).over(Window.partitionBy("zone").orderBy("days"))
    return counts.select("zone", "days", "at_risk", "closed", share.alias("share_open"))


TIME_TO_CLOSE_CURVE_SQL = """
WITH l AS (SELECT CASE WHEN locality_name = 'Невоград' THEN 'city' ELSE 'region' END AS zone,
                  date_diff('day', CAST(first_day_exposition AS DATE), DATE '2019-05-01') AS watched, trunc(days_exposition) AS d
           FROM listings WHERE CAST(first_day_exposition AS DATE) < DATE '2019-05-01'),
t AS (SELECT zone, coalesce(d <= watched, false) AS done, CASE WHEN d <= watched THEN d ELSE watched END AS days FROM l),
e AS (SELECT zone, days, count(*) AS closed FROM t WHERE done GROUP BY 1, 2),
r AS (SELECT e.*, (SELECT count(*) FROM t WHERE t.zone = e.zone AND t.days >= e.days) AS at_risk FROM e)
SELECT zone, CAST(days AS INTEGER) AS days, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY zone ORDER BY days) AS share_open FROM r
"""
