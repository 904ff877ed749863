"""Startups and their funding rounds: key metrics per company, funding by
year, sector and round type, outcomes by status, and an investment shortlist.

Rows with an equal ``funding_round_id`` are copies and count once. Round
totals are aggregated per company before they meet the company table, so a
company with very many rounds is a partial aggregate, not a hot join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import normalize_text
from marketlens.operators import add_quantiles, clean_columns, iqr_bounds, one_per_key, row_positions
from marketlens.plans.common import ratio, raw, write_clean_and_quarantine
from marketlens.session import materialize, new_output_dir
from marketlens.sources import write_report

MIN_ROUNDS_PER_YEAR = 10
SHORTLIST_MIN_ROUNDS = 3
SHORTLIST_TOP = 5
SHORTLIST_WEIGHTS = (0.5, 0.5)  # (total raised, round count)


def _rounds(spark: SparkSession, src_dir: str) -> DataFrame:
    return one_per_key(raw(spark, src_dir, "funding_rounds"), ["funding_round_id"])


def _startups(spark: SparkSession, src_dir: str) -> DataFrame:
    return raw(spark, src_dir, "startups")


def sector(col: Column | str = "category_code") -> Column:
    """Sector label: category code trimmed and lower-cased, NULL as 'unknown'."""
    return F.coalesce(F.lower(F.trim(col)), F.lit("unknown"))


def _zero_or_null(col: str = "raised_amount") -> Column:
    return F.coalesce(F.col(col) == 0, F.lit(True))


CLEAN_COLUMNS = [
    "funding_round_id", "company_id", "funded_at", "funded_year", "funding_round_type", "raised_amount",
    "pre_money_valuation", "participants", "category_code", "status",
]


def funding_rounds_ingest(spark: SparkSession, src_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean round table partitioned by year, and the quarantine
    of rounds of unknown companies or without a date."""
    companies = _startups(spark, src_dir).select(
        "company_id", sector().alias("category_code"), "status", F.lit(True).alias("_known")
    )
    r = _rounds(spark, src_dir).join(companies, "company_id", "left")
    reason = F.when(F.col("_known").isNull(), F.lit("unknown company")).when(
        F.col("funded_at").isNull(), F.lit("missing date")
    )
    tagged = r.withColumn("reason", reason)
    quarantine = tagged.filter(F.col("reason").isNotNull()).drop("_known", "category_code", "status")
    clean = tagged.filter(F.col("reason").isNull()).withColumn("funded_year", F.year("funded_at")).select(*CLEAN_COLUMNS)
    return write_clean_and_quarantine(
        spark, "funding_rounds", clean, quarantine, out_dir, partition_by=("funded_year",), shared=tagged
    )


FUNDING_ROUNDS_INGEST_SQL = """
WITH r AS (SELECT DISTINCT ON (funding_round_id) * FROM funding_rounds)
SELECT funding_round_id, company_id, funded_at, CAST(year(funded_at) AS INTEGER) AS funded_year, funding_round_type, raised_amount,
       pre_money_valuation, participants, coalesce(lower(trim(s.category_code)), 'unknown') AS category_code, s.status
FROM r JOIN startups s USING (company_id) WHERE funded_at IS NOT NULL
"""


def startups_ingest(spark: SparkSession, src_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the company table with repeated registrations merged, and for
    every ``company_id`` the one kept for it (``merged``), to join rounds by.

    Companies whose normalised names are equal are one; the smallest id is
    kept with its own values. A company without a name is merged with no other.
    """
    out_dir = out_dir or new_output_dir(spark, "startups")
    texts = ("name", "category_code", "domain")
    rows = clean_columns(_startups(spark, src_dir), text_cols=texts, null_tokens=("",)).withColumnRenamed("name", "name_norm")
    alone = F.when(F.col("name_norm").isNull(), F.col("company_id"))
    kept = rows.groupBy("name_norm", alone.alias("_alone")).agg(
        F.min(F.struct("company_id", *[c for c in rows.columns if c not in ("company_id", "name_norm")])).alias("_row"),
        F.count(F.lit(1)).alias("registrations"),
    )
    write_report(kept.select("name_norm", "_row.*", "registrations"), f"{out_dir}/clean")
    clean = spark.read.parquet(f"{out_dir}/clean").select(
        "company_id", "name_norm", "category_code", "status", "founded_at", "closed_at", "domain", "country_code", "registrations"
    )
    merged = rows.select("company_id", "name_norm").distinct().join(
        clean.select("name_norm", F.col("company_id").alias("_kept")), "name_norm", "left"
    )
    write_report(merged.select("company_id", F.coalesce("_kept", "company_id").alias("kept_company_id")), f"{out_dir}/merged")
    return clean


STARTUPS_INGEST_SQL = """
WITH s AS (SELECT * REPLACE (nullif(lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))), '') AS name,
                             nullif(lower(trim(regexp_replace(category_code, '\\s+', ' ', 'g'))), '') AS category_code,
                             nullif(lower(trim(regexp_replace(domain, '\\s+', ' ', 'g'))), '') AS domain) FROM startups),
k AS (SELECT *, count(*) OVER w AS registrations, row_number() OVER (w ORDER BY company_id) AS r FROM s
      WINDOW w AS (PARTITION BY name, CASE WHEN name IS NULL THEN company_id END))
SELECT company_id, name AS name_norm, category_code, status, founded_at, closed_at, domain, country_code, registrations FROM k WHERE r = 1
"""


def _per_company(spark: SparkSession, src_dir: str) -> DataFrame:
    r = _rounds(spark, src_dir)
    return r.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.sum(F.coalesce("raised_amount", F.lit(0.0))).alias("total_raised"),
        F.avg("raised_amount").alias("mean_round"),
        F.max("raised_amount").alias("max_round"),
        F.min("funded_at").alias("first_funded"),
        F.max("funded_at").alias("last_funded"),
    )


def startup_metrics(spark: SparkSession, src_dir: str) -> DataFrame:
    """Rounds, total, mean and largest round, first and last date and span
    per company; unfunded companies stay with zero rounds and total."""
    s = _startups(spark, src_dir).select("company_id", "category_code", "status")
    j = s.join(_per_company(spark, src_dir), "company_id", "left")
    return j.select(
        "company_id", "category_code", "status",
        F.coalesce("rounds", F.lit(0)).cast("long").alias("rounds"),
        F.coalesce("total_raised", F.lit(0.0)).alias("total_raised"),
        "mean_round", "max_round", "first_funded", "last_funded",
        F.datediff("last_funded", "first_funded").alias("span_days"),
    )


STARTUP_METRICS_SQL = """
WITH r AS (SELECT DISTINCT ON (funding_round_id) * FROM funding_rounds),
c AS (SELECT company_id, count(*) AS rounds, sum(coalesce(raised_amount, 0)) AS total_raised, avg(raised_amount) AS mean_round,
             max(raised_amount) AS max_round, min(funded_at) AS first_funded, max(funded_at) AS last_funded FROM r GROUP BY 1)
SELECT s.company_id, s.category_code, s.status, coalesce(rounds, 0) AS rounds, coalesce(total_raised, 0.0) AS total_raised,
       mean_round, max_round, first_funded, last_funded, CAST(date_diff('day', first_funded, last_funded) AS INTEGER) AS span_days
FROM startups s LEFT JOIN c USING (company_id)
"""


def funding_by_year(spark: SparkSession, src_dir: str, min_rounds: int = MIN_ROUNDS_PER_YEAR) -> DataFrame:
    """Rounds, median and total raised and zero rounds per year."""
    r = _rounds(spark, src_dir).filter(F.col("funded_at").isNotNull()).withColumn("year", F.year("funded_at"))
    agg = r.groupBy("year").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.sum("raised_amount").alias("total_raised"),
        F.count_if(_zero_or_null()).alias("zero_rounds"),
    ).filter(F.col("rounds") >= min_rounds)
    agg = add_quantiles(agg, r, ["year"], [("median_raised", "raised_amount", 0.5)])
    return agg.select(
        "year", "rounds", "median_raised", "total_raised", "zero_rounds", ratio("zero_rounds", "rounds").alias("zero_share")
    )


FUNDING_BY_YEAR_SQL = """
WITH r AS (SELECT DISTINCT ON (funding_round_id) * FROM funding_rounds WHERE funded_at IS NOT NULL)
SELECT CAST(year(funded_at) AS INTEGER) AS year, count(*) AS rounds, quantile_cont(raised_amount, 0.5) AS median_raised,
       sum(raised_amount) AS total_raised, count(*) FILTER (WHERE coalesce(raised_amount, 0) = 0) AS zero_rounds,
       (count(*) FILTER (WHERE coalesce(raised_amount, 0) = 0)) / count(*) AS zero_share
FROM r GROUP BY 1 HAVING count(*) >= 10
"""


def funding_by_sector_year(spark: SparkSession, src_dir: str) -> DataFrame:
    """Funding per sector and year with growth on the previous calendar year."""
    s = _startups(spark, src_dir).select("company_id", sector().alias("sector"))
    r = (
        _rounds(spark, src_dir).filter(F.col("funded_at").isNotNull()).join(s, "company_id")
        .withColumn("year", F.year("funded_at"))
    )
    agg = r.groupBy("sector", "year").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.sum(F.coalesce("raised_amount", F.lit(0.0))).alias("total_raised"),
    )
    agg = add_quantiles(agg, r, ["sector", "year"], [("median_raised", "raised_amount", 0.5)])
    w = Window.partitionBy("sector").orderBy("year")
    prev_year, prev_total = F.lag("year").over(w), F.lag("total_raised").over(w)
    growth = F.when((prev_year == F.col("year") - 1) & (prev_total != 0), F.col("total_raised") / prev_total - 1)
    return agg.withColumn("growth", growth)


FUNDING_BY_SECTOR_YEAR_SQL = """
WITH r AS (SELECT DISTINCT ON (funding_round_id) * FROM funding_rounds WHERE funded_at IS NOT NULL),
j AS (SELECT r.*, coalesce(lower(trim(s.category_code)), 'unknown') AS sector FROM r JOIN startups s USING (company_id)),
a AS (SELECT sector, CAST(year(funded_at) AS INTEGER) AS year, count(*) AS rounds, sum(coalesce(raised_amount, 0)) AS total_raised,
             quantile_cont(raised_amount, 0.5) AS median_raised FROM j GROUP BY 1, 2)
SELECT a.*, a.total_raised / nullif(p.total_raised, 0) - 1 AS growth FROM a LEFT JOIN a p ON p.sector = a.sector AND p.year = a.year - 1
"""


def round_type_profile(spark: SparkSession, src_dir: str) -> DataFrame:
    """Rounds, typical and total amounts, zero share and investors per round type."""
    r = _rounds(spark, src_dir)
    agg = r.groupBy("funding_round_type").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.sum("raised_amount").alias("total_raised"),
        ratio(F.count_if(_zero_or_null()), F.count(F.lit(1))).alias("zero_share"),
        F.avg("participants").alias("mean_participants"),
    )
    specs = [("median_raised", "raised_amount", 0.5), ("p90_raised", "raised_amount", 0.9)]
    agg = add_quantiles(agg, r, ["funding_round_type"], specs)
    return agg.select(
        "funding_round_type", "rounds", "median_raised", "p90_raised", "total_raised", "zero_share", "mean_participants"
    )


ROUND_TYPE_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT ON (funding_round_id) * FROM funding_rounds)
SELECT funding_round_type, count(*) AS rounds, quantile_cont(raised_amount, 0.5) AS median_raised,
       quantile_cont(raised_amount, 0.9) AS p90_raised, sum(raised_amount) AS total_raised,
       (count(*) FILTER (WHERE coalesce(raised_amount, 0) = 0)) / count(*) AS zero_share, avg(participants) AS mean_participants
FROM r GROUP BY 1
"""


def funding_outlier_bounds(spark: SparkSession, src_dir: str) -> DataFrame:
    """Interquartile fences of round size per round type and the rounds outside."""
    r = _rounds(spark, src_dir).filter(F.col("raised_amount") > 0)
    b = iqr_bounds(r, "raised_amount", ["funding_round_type"]).drop("rows")
    j = r.join(F.broadcast(b), "funding_round_type")  # one row per round type
    agg = j.groupBy("funding_round_type", "q1", "q3", "low", "high").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.count_if(F.col("raised_amount") < F.col("low")).alias("below"),
        F.count_if(F.col("raised_amount") > F.col("high")).alias("above"),
    )
    return agg.select(
        "funding_round_type", "rounds", "q1", "q3", "low", "high", "below", "above",
        ratio(F.col("below") + F.col("above"), F.col("rounds")).alias("outlier_share"),
    )


FUNDING_OUTLIER_BOUNDS_SQL = """
WITH r AS (SELECT DISTINCT ON (funding_round_id) * FROM funding_rounds WHERE raised_amount > 0),
q AS (SELECT funding_round_type, quantile_cont(raised_amount, 0.25) AS q1, quantile_cont(raised_amount, 0.75) AS q3 FROM r GROUP BY 1),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM q)
SELECT funding_round_type, count(*) AS rounds, any_value(q1) AS q1, any_value(q3) AS q3, any_value(low) AS low, any_value(high) AS high,
       count(*) FILTER (WHERE raised_amount < low) AS below, count(*) FILTER (WHERE raised_amount > high) AS above,
       (count(*) FILTER (WHERE raised_amount < low OR raised_amount > high)) / count(*) AS outlier_share
FROM r JOIN b USING (funding_round_type) GROUP BY 1
"""


def investment_shortlist(
    spark: SparkSession, src_dir: str, k: int = SHORTLIST_TOP, min_rounds: int = SHORTLIST_MIN_ROUNDS,
    weights: tuple[float, float] = SHORTLIST_WEIGHTS,
) -> DataFrame:
    """Best operating companies per sector by a weighted, min-max scaled
    score of total raised and round count."""
    s = _startups(spark, src_dir).filter(F.col("status") == "operating").select("company_id", sector().alias("sector"))
    c = _per_company(spark, src_dir).select("company_id", "rounds", "total_raised")
    e = materialize(s.join(c, "company_id").filter(F.col("rounds") >= min_rounds))
    # One row per sector; the companies themselves stay where they are until the best are picked.
    bounds = e.groupBy("sector").agg(*[f(m).alias(f"_{f.__name__}_{m}") for m in ("total_raised", "rounds") for f in (F.min, F.max)])
    e = e.join(F.broadcast(bounds), "sector")

    def scaled(col: str) -> Column:
        lo, hi = F.col(f"_min_{col}"), F.col(f"_max_{col}")
        return F.when(hi > lo, (F.col(col) - lo) / (hi - lo)).otherwise(F.lit(0.0))

    e = e.withColumn("score", F.round(weights[0] * scaled("total_raised") + weights[1] * scaled("rounds"), 6))
    rank = F.row_number().over(Window.partitionBy("sector").orderBy(F.col("score").desc(), F.col("company_id").asc()))
    return e.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "sector", "rank", "company_id", "rounds", "total_raised", "score"
    )


INVESTMENT_SHORTLIST_SQL = """
WITH r AS (SELECT DISTINCT ON (funding_round_id) * FROM funding_rounds),
c AS (SELECT company_id, count(*) AS rounds, sum(coalesce(raised_amount, 0)) AS total_raised FROM r GROUP BY 1),
e AS (SELECT coalesce(lower(trim(s.category_code)), 'unknown') AS sector, c.* FROM startups s JOIN c USING (company_id)
      WHERE s.status = 'operating' AND c.rounds >= 3),
m AS (SELECT *, min(total_raised) OVER w AS tl, max(total_raised) OVER w AS th, min(rounds) OVER w AS rl, max(rounds) OVER w AS rh
      FROM e WINDOW w AS (PARTITION BY sector)),
s AS (SELECT *, round(0.5 * CASE WHEN th > tl THEN (total_raised - tl) / (th - tl) ELSE 0 END
                   + 0.5 * CASE WHEN rh > rl THEN (rounds - rl) / (rh - rl) ELSE 0 END, 6) AS score FROM m),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY sector ORDER BY score DESC, company_id) AS INTEGER) AS rank FROM s)
SELECT sector, rank, company_id, rounds, total_raised, score FROM k WHERE rank <= 5
"""


def status_funding_profile(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per status: funded companies, median total raised and lifetime."""
    s = _startups(spark, src_dir)
    c = _per_company(spark, src_dir).select("company_id", "total_raised")
    j = s.join(c, "company_id", "left").select(
        "status", "total_raised", F.datediff("closed_at", "founded_at").alias("_life")
    )
    agg = j.groupBy("status").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count("total_raised").alias("funded"),
    )
    specs = [("median_total", "total_raised", 0.5), ("median_life_days", "_life", 0.5)]
    agg = add_quantiles(agg, j, ["status"], specs)
    return agg.select("status", "companies", "funded", ratio("funded", "companies").alias("funded_share"),
                      "median_total", "median_life_days")


STATUS_FUNDING_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT ON (funding_round_id) * FROM funding_rounds),
c AS (SELECT company_id, sum(coalesce(raised_amount, 0)) AS t FROM r GROUP BY 1)
SELECT status, count(*) AS companies, count(t) AS funded, count(t) / count(*) AS funded_share, quantile_cont(t, 0.5) AS median_total,
       quantile_cont(date_diff('day', founded_at, closed_at), 0.5) AS median_life_days
FROM startups LEFT JOIN c USING (company_id) GROUP BY 1
"""


def company_dedupe_check(spark: SparkSession, src_dir: str) -> DataFrame:
    """Names (ignoring case and spacing) registered under several company ids."""
    s = _startups(spark, src_dir).withColumn("name_norm", normalize_text("name"))
    agg = s.groupBy("name_norm").agg(
        F.count_distinct("company_id").alias("companies"),
        F.min("company_id").alias("first_id"),
        F.count_distinct("status").alias("statuses"),
    )
    return agg.filter(F.col("companies") >= 2)


COMPANY_DEDUPE_CHECK_SQL = """
SELECT lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))) AS name_norm, count(DISTINCT company_id) AS companies,
       min(company_id) AS first_id, count(DISTINCT status) AS statuses FROM startups GROUP BY 1 HAVING count(DISTINCT company_id) >= 2
"""


def country_funding_profile(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per country: companies, companies with at least one round and their
    share, total raised, and the median total raised per funded company."""
    c = _per_company(spark, src_dir).select("company_id", "total_raised")
    j = _startups(spark, src_dir).select("company_id", "country_code").join(c, "company_id", "left")
    agg = j.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count("total_raised").alias("funded"),
        F.sum("total_raised").alias("total_raised"),
    )
    agg = add_quantiles(agg, j, ["country_code"], [("median_total_funded", "total_raised", 0.5)])
    return agg.select(
        "country_code", "companies", "funded", ratio("funded", "companies").alias("funded_share"),
        "total_raised", "median_total_funded",
    )


COUNTRY_FUNDING_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT ON (funding_round_id) * FROM funding_rounds),
c AS (SELECT company_id, sum(coalesce(raised_amount, 0)) AS t FROM r GROUP BY 1)
SELECT country_code, count(*) AS companies, count(t) AS funded, count(t) / count(*) AS funded_share, sum(t) AS total_raised,
       quantile_cont(t, 0.5) AS median_total_funded
FROM startups LEFT JOIN c USING (company_id) GROUP BY 1
"""


def consecutive_rounds(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every dated round with its company's previous round (``_prev`` date,
    ``_prev_type`` and ``_prev_amount``), by funding date then round id.

    Rounds are numbered within their company by the distributed
    ``row_positions``, and each meets its predecessor by an equi-join on
    (company, position): a company with very many rounds is spread over many
    keys instead of being sorted in one task as a ``lag`` window would.
    """
    r = _rounds(spark, src_dir).filter(F.col("funded_at").isNotNull()).select(
        "company_id", "funding_round_id", "funded_at", "funding_round_type", "raised_amount"
    )
    pos = row_positions(r, ["funded_at", "funding_round_id"], by=["company_id"])
    prev = pos.select(
        F.col("company_id").alias("_pc"), (F.col("position") + 1).alias("_pp"),
        F.col("funded_at").alias("_prev"), F.col("funding_round_type").alias("_prev_type"),
        F.col("raised_amount").alias("_prev_amount"),
    )
    pairs = pos.join(prev, F.col("company_id").eqNullSafe(F.col("_pc")) & (F.col("position") == F.col("_pp")))
    return pairs.drop("_pc", "_pp")


def round_interval_profile(spark: SparkSession, src_dir: str) -> DataFrame:
    """Days between a company's consecutive funding rounds, by the type of
    the later round and over all rounds ('all'): intervals, mean and median.

    Each round meets its predecessor through :func:`consecutive_rounds`.
    """
    pairs = consecutive_rounds(spark, src_dir)
    gaps = pairs.select(
        F.explode(F.array(F.col("funding_round_type"), F.lit("all"))).alias("round_type"),
        F.datediff("funded_at", "_prev").alias("days"),
    )
    agg = gaps.groupBy("round_type").agg(F.count(F.lit(1)).alias("intervals"), F.avg("days").alias("mean_days"))
    return add_quantiles(agg, gaps, ["round_type"], [("median_days", "days", 0.5)])


ROUND_INTERVAL_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT ON (funding_round_id) * FROM funding_rounds WHERE funded_at IS NOT NULL),
o AS (SELECT *, lag(funded_at) OVER (PARTITION BY company_id ORDER BY funded_at, funding_round_id) AS prev FROM r),
g AS (SELECT funding_round_type, date_diff('day', prev, funded_at) AS d FROM o WHERE prev IS NOT NULL),
x AS (SELECT funding_round_type AS round_type, d FROM g UNION ALL SELECT 'all', d FROM g)
SELECT round_type, count(*) AS intervals, avg(d) AS mean_days, quantile_cont(d, 0.5) AS median_days FROM x GROUP BY 1
"""


def funding_round_transitions(spark: SparkSession, src_dir: str) -> DataFrame:
    """How companies move between round types: per (previous type, next
    type) the number of consecutive round pairs, its share of all pairs
    leaving the previous type, and the median days between them."""
    pairs = consecutive_rounds(spark, src_dir).select(
        F.col("_prev_type").alias("from_type"), F.col("funding_round_type").alias("to_type"),
        F.datediff("funded_at", "_prev").alias("days"),
    )
    agg = pairs.groupBy("from_type", "to_type").agg(F.count(F.lit(1)).alias("pairs"))
    # One row per pair of round types: a small table.
    share = ratio(F.col("pairs"), F.sum("pairs").over(Window.partitionBy("from_type")))
    agg = agg.withColumn("share_of_from", share)
    return add_quantiles(agg, pairs, ["from_type", "to_type"], [("median_days", "days", 0.5)])


FUNDING_ROUND_TRANSITIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (funding_round_id) * FROM funding_rounds WHERE funded_at IS NOT NULL),
o AS (SELECT *, lag(funded_at) OVER w AS prev, lag(funding_round_type) OVER w AS prev_type FROM r
      WINDOW w AS (PARTITION BY company_id ORDER BY funded_at, funding_round_id)),
g AS (SELECT prev_type AS from_type, funding_round_type AS to_type, date_diff('day', prev, funded_at) AS d FROM o WHERE prev IS NOT NULL),
a AS (SELECT from_type, to_type, count(*) AS pairs, quantile_cont(d, 0.5) AS median_days FROM g GROUP BY 1, 2)
SELECT from_type, to_type, pairs, pairs / sum(pairs) OVER (PARTITION BY from_type) AS share_of_from, median_days FROM a
"""


STATUSES = ("operating", "acquired", "closed", "ipo")


def startup_outcomes_by_cohort(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per founding year (companies with a founding date): companies and the
    share in each status (operating, acquired, closed, ipo), for how
    outcomes differ between older and younger cohorts."""
    s = _startups(spark, src_dir).filter(F.col("founded_at").isNotNull())
    st = F.lower(F.trim("status"))
    agg = s.groupBy(F.year("founded_at").alias("founded_year")).agg(
        F.count(F.lit(1)).alias("companies"),
        *[F.count_if(st == k).alias(f"_{k}") for k in STATUSES],
    )
    return agg.select(
        "founded_year", "companies", *[ratio(f"_{k}", "companies").alias(f"{k}_share") for k in STATUSES]
    )


STARTUP_OUTCOMES_BY_COHORT_SQL = """
SELECT CAST(year(founded_at) AS INTEGER) AS founded_year, count(*) AS companies,
       count(*) FILTER (WHERE lower(trim(status)) = 'operating') / count(*) AS operating_share,
       count(*) FILTER (WHERE lower(trim(status)) = 'acquired') / count(*) AS acquired_share,
       count(*) FILTER (WHERE lower(trim(status)) = 'closed') / count(*) AS closed_share,
       count(*) FILTER (WHERE lower(trim(status)) = 'ipo') / count(*) AS ipo_share
FROM startups WHERE founded_at IS NOT NULL GROUP BY 1
"""


def startup_founding_to_first_round(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per sector, over companies with a founding date and a dated round:
    companies, and the mean and median days from founding to the first
    round (negative when a round is dated before the founding), for how fast
    each sector attracts money."""
    first = _rounds(spark, src_dir).groupBy("company_id").agg(F.min("funded_at").alias("_first"))
    s = _startups(spark, src_dir).filter(F.col("founded_at").isNotNull()).select(
        "company_id", sector().alias("sector"), "founded_at"
    )
    j = s.join(first.filter(F.col("_first").isNotNull()), "company_id").select(
        "sector", F.datediff("_first", "founded_at").alias("days")
    )
    agg = j.groupBy("sector").agg(F.count(F.lit(1)).alias("companies"), F.avg("days").alias("mean_days"))
    return add_quantiles(agg, j, ["sector"], [("median_days", "days", 0.5)])


STARTUP_FOUNDING_TO_FIRST_ROUND_SQL = """
WITH r AS (SELECT DISTINCT ON (funding_round_id) * FROM funding_rounds),
f AS (SELECT company_id, min(funded_at) AS fr FROM r GROUP BY 1),
j AS (SELECT coalesce(lower(trim(s.category_code)), 'unknown') AS sector, date_diff('day', s.founded_at, f.fr) AS d
      FROM startups s JOIN f USING (company_id) WHERE s.founded_at IS NOT NULL AND f.fr IS NOT NULL)
SELECT sector, count(*) AS companies, avg(d) AS mean_days, quantile_cont(d, 0.5) AS median_days FROM j GROUP BY 1
"""


def round_size_growth(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per type of the later round, over consecutive rounds of a company
    that both raised a positive amount: pairs, and the median and mean ratio
    of the round's amount to the previous round's, for how much later rounds
    grow."""
    pairs = consecutive_rounds(spark, src_dir).filter(
        (F.col("raised_amount") > 0) & (F.col("_prev_amount") > 0)
    ).select("funding_round_type", (F.col("raised_amount") / F.col("_prev_amount")).alias("ratio"))
    agg = pairs.groupBy("funding_round_type").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("ratio").alias("mean_ratio")
    )
    return add_quantiles(agg, pairs, ["funding_round_type"], [("median_ratio", "ratio", 0.5)])


ROUND_SIZE_GROWTH_SQL = """
WITH r AS (SELECT DISTINCT ON (funding_round_id) * FROM funding_rounds WHERE funded_at IS NOT NULL),
o AS (SELECT *, lag(raised_amount) OVER (PARTITION BY company_id ORDER BY funded_at, funding_round_id) AS pa,
             row_number() OVER (PARTITION BY company_id ORDER BY funded_at, funding_round_id) AS rn FROM r),
g AS (SELECT funding_round_type, raised_amount / pa AS x FROM o WHERE rn > 1 AND raised_amount > 0 AND pa > 0)
SELECT funding_round_type, count(*) AS pairs, avg(x) AS mean_ratio, quantile_cont(x, 0.5) AS median_ratio FROM g GROUP BY 1
"""
