"""A/B experiments: validate assignments, build one row per randomised user,
and test, size and decide experiments.

The unit of analysis is the participant, never the event row: events are
joined to participants once (within the observation window after
registration) and aggregated to one row per user before any test runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import chi2_sf, look_boundaries
from marketlens.operators import (
    add_quantiles,
    contingency_chi2,
    distinct_rows,
    grouped_quantiles,
    holm_adjust,
    mann_whitney,
    proportion_ztest_columns,
    sample_size_two_proportions,
    welch_columns,
)
from marketlens.plans.common import ratio, raw
from marketlens.session import materialize, new_output_dir
from marketlens.sources import write_report

MAIN_TEST = "reco_panel_test"
WINDOW_DAYS = 14
GROUPS = ("A", "B")
FUNNEL = ("login", "product_page", "product_cart", "purchase")
CUMULATIVE_FROM, CUMULATIVE_TO = dt.date(2025, 12, 1), dt.date(2026, 1, 4)
SAMPLE_SIZE_EFFECTS = (0.01, 0.02, 0.03)
NEW_EXPERIMENT = "price_page_test"
SRM_ALPHA = 0.001
# A user who comes back later than this starts a new visit.
VISIT_GAP = "30 minutes"


def _participant_rows(spark: SparkSession, src_dir: str) -> DataFrame:
    return distinct_rows(raw(spark, src_dir, "ab_participants"))


def participants(spark: SparkSession, src_dir: str, test: str | None = MAIN_TEST) -> DataFrame:
    """Users in exactly one of groups A and B of a test (all tests if None):
    one row per (ab_test, user_id) with group_name and first_date."""
    p = _participant_rows(spark, src_dir)
    if test is not None:
        p = p.filter(F.col("ab_test") == test)
    g = F.col("group_name")
    agg = p.groupBy("ab_test", "user_id").agg(
        F.bool_or(g == "A").alias("_a"), F.bool_or(g == "B").alias("_b"),
        F.min(F.when(g.isin(*GROUPS), F.col("first_date"))).alias("first_date"),
    )
    return agg.filter(F.col("_a") != F.col("_b")).select(
        "ab_test", "user_id",
        F.when(F.col("_a"), F.lit("A")).otherwise(F.lit("B")).alias("group_name"),
        "first_date",
    )


def _events(spark: SparkSession, src_dir: str) -> DataFrame:
    return distinct_rows(raw(spark, src_dir, "ab_events"))


def in_window(event_dt: Column, first_date: Column, days: int = WINDOW_DAYS) -> Column:
    start = first_date.cast("timestamp_ntz")
    return (event_dt >= start) & (event_dt < F.date_add(first_date, days).cast("timestamp_ntz"))


def counted_events(spark: SparkSession, src_dir: str, test: str = MAIN_TEST) -> DataFrame:
    """Distinct events of the test's participants inside their window."""
    p = participants(spark, src_dir, test)
    e = _events(spark, src_dir).join(p.select("user_id", "group_name", "first_date"), "user_id")
    return e.filter(in_window(F.col("event_dt"), F.col("first_date")))


def unit_table(
    spark: SparkSession, src_dir: str, test: str = MAIN_TEST, reused: bool = False
) -> DataFrame:
    """One row per participant: event counts per step, purchases, revenue,
    and the events left out before and after the observation window.

    Participants without events get zeros. Each raw table is read once. Jobs
    that read the result several times pass ``reused`` to have it computed
    once and written to the shared checkpoint folder.
    """
    p = participants(spark, src_dir, test).select("user_id", "group_name", "first_date")
    e = _events(spark, src_dir).select("user_id", "event_dt", "event_name", "details")
    name, inside = F.col("event_name"), in_window(F.col("event_dt"), F.col("first_date"))
    early = F.col("event_dt") < F.col("first_date").cast("timestamp_ntz")
    bought = inside & (name == "purchase")
    # Prices are money: summed as decimals the total is exact whatever
    # the order of the rows, so equal spends stay exact ties.
    revenue = F.sum(F.when(bought, F.col("details").cast("decimal(18,2)"))).cast("double")
    units = p.join(e, "user_id", "left").groupBy("user_id", "group_name", "first_date").agg(
        F.count_if(inside).alias("events"),
        *[F.count_if(inside & (name == s)).alias(s) for s in FUNNEL[:3]],
        F.count_if(bought).alias("purchases"),
        F.coalesce(revenue, F.lit(0.0)).alias("revenue"),
        F.count_if(early).alias("events_before"),
        F.count_if(~inside & ~early).alias("events_after"),
    ).withColumn("converted", F.col("purchases") > 0)
    return materialize(units) if reused else units


UNIT_COLUMNS = ["user_id", "group_name", "events", "product_page", "product_cart", "purchases", "revenue", "converted"]


def ab_user_metrics(spark: SparkSession, src_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the main test's unit table and a count of the events left out
    because they fall outside a participant's window; return the unit table."""
    out_dir = out_dir or new_output_dir(spark, "ab_user_metrics")
    units = unit_table(spark, src_dir, reused=True)
    totals = {"events": "events_counted", "events_after": "events_after_window", "events_before": "events_before_start"}
    write_report(
        units.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in totals.items()]), f"{out_dir}/window_report")
    write_report(units.select(*UNIT_COLUMNS), f"{out_dir}/units")
    return spark.read.parquet(f"{out_dir}/units").select(*UNIT_COLUMNS)


# Participants of the main test and their counted events, as DuckDB CTEs.
MAIN_TEST_UNITS_CTE = """
WITH pr AS (SELECT DISTINCT * FROM ab_participants WHERE ab_test = 'reco_panel_test'),
p AS (SELECT user_id, CASE WHEN bool_or(group_name = 'A') THEN 'A' ELSE 'B' END AS group_name,
             min(first_date) FILTER (WHERE group_name IN ('A', 'B')) AS first_date
      FROM pr GROUP BY user_id HAVING bool_or(group_name = 'A') <> bool_or(group_name = 'B')),
e AS (SELECT DISTINCT * FROM ab_events),
ce AS (SELECT e.*, p.group_name FROM e JOIN p USING (user_id)
       WHERE e.event_dt >= CAST(p.first_date AS TIMESTAMP) AND e.event_dt < CAST(p.first_date AS TIMESTAMP) + INTERVAL 14 DAY),
pu AS (SELECT user_id, count(*) AS events, count(*) FILTER (WHERE event_name = 'login') AS login,
              count(*) FILTER (WHERE event_name = 'product_page') AS product_page,
              count(*) FILTER (WHERE event_name = 'product_cart') AS product_cart,
              count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
              sum(details) FILTER (WHERE event_name = 'purchase') AS revenue FROM ce GROUP BY 1),
u AS (SELECT p.user_id, p.group_name, p.first_date, coalesce(events, 0) AS events, coalesce(login, 0) AS login,
             coalesce(product_page, 0) AS product_page, coalesce(product_cart, 0) AS product_cart,
             coalesce(purchases, 0) AS purchases, coalesce(revenue, 0.0) AS revenue
      FROM p LEFT JOIN pu USING (user_id))
"""

AB_USER_METRICS_SQL = MAIN_TEST_UNITS_CTE + """
SELECT user_id, group_name, events, product_page, product_cart, purchases, revenue, purchases > 0 AS converted FROM u
"""


def ab_funnel_by_group(spark: SparkSession, src_dir: str) -> DataFrame:
    """Users reaching each funnel step per group and step-to-step conversion."""
    u = unit_table(spark, src_dir)
    reached = {
        "login": F.col("login") > 0,
        "product_page": F.col("product_page") > 0,
        "product_cart": F.col("product_cart") > 0,
        "purchase": F.col("purchases") > 0,
    }
    agg = u.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(reached[s]).alias(s) for s in FUNNEL]
    )
    long = agg.select(
        "group_name", "_n",
        F.inline(F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(s).alias("event_name"), F.col(s).alias("users"))
                           for i, s in enumerate(FUNNEL)])),
    )
    prev = F.lag("users").over(Window.partitionBy("group_name").orderBy("step"))
    return long.select(
        "group_name", "step", "event_name", "users",
        ratio("users", "_n").alias("share_of_participants"),
        F.when(F.col("step") > 1, ratio(F.col("users"), prev)).alias("step_conversion"),
    )


AB_FUNNEL_BY_GROUP_SQL = MAIN_TEST_UNITS_CTE + """,
g AS (SELECT group_name, count(*) AS n, count(*) FILTER (WHERE login > 0) AS s1, count(*) FILTER (WHERE product_page > 0) AS s2,
             count(*) FILTER (WHERE product_cart > 0) AS s3, count(*) FILTER (WHERE purchases > 0) AS s4 FROM u GROUP BY 1),
l AS (SELECT group_name, n, 1 AS step, 'login' AS event_name, s1 AS users, NULL AS prev FROM g
      UNION ALL SELECT group_name, n, 2, 'product_page', s2, s1 FROM g
      UNION ALL SELECT group_name, n, 3, 'product_cart', s3, s2 FROM g
      UNION ALL SELECT group_name, n, 4, 'purchase', s4, s3 FROM g)
SELECT group_name, step, event_name, users, users / n AS share_of_participants, users / nullif(prev, 0) AS step_conversion FROM l
"""


def ab_guardrail_metrics(spark: SparkSession, src_dir: str) -> DataFrame:
    """Guardrails of the main test per group, from the unit table:
    participants, share with any event and with any login in the window,
    and events and logins per participant. A treatment that lifts
    conversion but drives users away shows here first."""
    units = unit_table(spark, src_dir)
    return units.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("participants"),
        ratio(F.count_if(F.col("events") > 0), F.count(F.lit(1))).alias("active_share"),
        ratio(F.count_if(F.col("login") > 0), F.count(F.lit(1))).alias("login_share"),
        F.avg("events").alias("events_per_participant"),
        F.avg("login").alias("logins_per_participant"),
    )


AB_GUARDRAIL_METRICS_SQL = MAIN_TEST_UNITS_CTE + """
SELECT group_name, count(*) AS participants, count(*) FILTER (WHERE events > 0) / count(*) AS active_share,
       count(*) FILTER (WHERE login > 0) / count(*) AS login_share, avg(events) AS events_per_participant,
       avg(login) AS logins_per_participant FROM u GROUP BY 1
"""


SEGMENT_DIMENSIONS = ("device", "region")


def ab_segment_effects(spark: SparkSession, src_dir: str) -> DataFrame:
    """Conversion of B against A within each device and each region of the
    main test's participants: counts, rates, difference, z, p and Holm's
    adjusted p over all segments, to see whether one segment carries (or
    reverses) the overall effect.

    A participant's segment is taken from their assignment rows of the test
    (the smallest value if rows disagree; NULL stays its own segment).
    """
    units = unit_table(spark, src_dir).select("user_id", "group_name", "converted")
    rows = _participant_rows(spark, src_dir).filter(F.col("ab_test") == MAIN_TEST)
    attrs = rows.groupBy("user_id").agg(*[F.min(d).alias(d) for d in SEGMENT_DIMENSIONS])
    long = units.join(attrs, "user_id", "left").select(
        "group_name", "converted",
        F.inline(F.array(*[
            F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in SEGMENT_DIMENSIONS
        ])),
    )
    g, conv = F.col("group_name"), F.col("converted")
    agg = long.groupBy("dimension", "segment").agg(
        F.count_if(g == "A").alias("n_a"), F.count_if(g == "B").alias("n_b"),
        F.count_if((g == "A") & conv).alias("x_a"), F.count_if((g == "B") & conv).alias("x_b"),
    )
    z = proportion_ztest_columns(F.col("n_a"), F.col("n_b"), F.col("x_a"), F.col("x_b"))
    tests = agg.select(
        "dimension", "segment", "n_a", "n_b", "x_a", "x_b",
        *[z[k].alias(k) for k in ("rate_a", "rate_b", "diff", "z", "p_value")],
    )
    # One row per segment: a small family, adjusted in one window.
    return holm_adjust(tests)


def ab_novelty_effect(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per day since assignment (0 to 13) in the main test: participants and
    buyers of each group on that day, daily conversion and its difference B
    minus A, to see whether an early lift fades (a novelty effect) or holds.

    Purchases are reduced to (user, day) pairs before counting, so a buyer
    counts once per day.
    """
    units = unit_table(spark, src_dir)
    g = F.col("group_name")
    n = units.agg(F.count_if(g == "A").alias("participants_a"), F.count_if(g == "B").alias("participants_b"))
    buys = counted_events(spark, src_dir).filter(F.col("event_name") == "purchase").select(
        "user_id", "group_name", F.datediff(F.to_date("event_dt"), F.col("first_date")).alias("day_since")
    ).distinct()
    k = buys.groupBy("day_since").agg(F.count_if(g == "A").alias("_ba"), F.count_if(g == "B").alias("_bb"))
    days = n.select(
        F.explode(F.sequence(F.lit(0), F.lit(WINDOW_DAYS - 1))).alias("day_since"), "participants_a", "participants_b"
    )
    j = days.join(k, "day_since", "left")
    ba, bb = F.coalesce("_ba", F.lit(0)), F.coalesce("_bb", F.lit(0))
    conv_a, conv_b = ratio(ba, F.col("participants_a")), ratio(bb, F.col("participants_b"))
    return j.select(
        "day_since", "participants_a", "participants_b", ba.alias("buyers_a"), bb.alias("buyers_b"),
        conv_a.alias("conversion_a"), conv_b.alias("conversion_b"), (conv_b - conv_a).alias("diff"),
    )


AB_NOVELTY_EFFECT_SQL = MAIN_TEST_UNITS_CTE + """,
b AS (SELECT DISTINCT ce.user_id, ce.group_name, date_diff('day', p.first_date, CAST(ce.event_dt AS DATE)) AS day_since
      FROM ce JOIN p USING (user_id) WHERE ce.event_name = 'purchase'),
d AS (SELECT CAST(x AS INTEGER) AS day_since FROM range(0, 14) t(x)),
n AS (SELECT count(*) FILTER (WHERE group_name = 'A') AS na, count(*) FILTER (WHERE group_name = 'B') AS nb FROM u),
k AS (SELECT day_since, count(*) FILTER (WHERE group_name = 'A') AS ba, count(*) FILTER (WHERE group_name = 'B') AS bb FROM b GROUP BY 1)
SELECT d.day_since, na AS participants_a, nb AS participants_b, coalesce(ba, 0) AS buyers_a, coalesce(bb, 0) AS buyers_b,
       coalesce(ba, 0) / na AS conversion_a, coalesce(bb, 0) / nb AS conversion_b,
       coalesce(bb, 0) / nb - coalesce(ba, 0) / na AS diff
FROM d CROSS JOIN n LEFT JOIN k USING (day_since)
"""


def ab_revenue_per_buyer_test(spark: SparkSession, src_dir: str) -> DataFrame:
    """Welch's two-sided t test of revenue per buyer (converted participants
    only), B against A: buyers, mean revenue per buyer, difference B minus
    A, t, degrees of freedom and p. Set beside the conversion test, it tells
    a lift in how many buy from a lift in how much buyers spend."""
    buyers = unit_table(spark, src_dir).filter(F.col("converted"))
    g, r = F.col("group_name"), F.col("revenue")
    s = buyers.agg(
        F.count_if(g == "A").alias("n_a"), F.count_if(g == "B").alias("n_b"),
        F.avg(F.when(g == "A", r)).alias("mean_a"), F.avg(F.when(g == "B", r)).alias("mean_b"),
        F.var_samp(F.when(g == "A", r)).alias("_va"), F.var_samp(F.when(g == "B", r)).alias("_vb"),
    )
    # Sample B first, so t is positive when B buyers spend more.
    w = welch_columns(F.col("n_b"), F.col("n_a"), F.col("mean_b"), F.col("mean_a"), F.col("_vb"), F.col("_va"))
    return s.select(
        "n_a", "n_b", "mean_a", "mean_b", (F.col("mean_b") - F.col("mean_a")).alias("diff"),
        w["t"].alias("t"), w["df"].alias("df"), w["p_value"].alias("p_value"),
    )


def ab_page_views_test(spark: SparkSession, src_dir: str) -> DataFrame:
    """Two-sided Mann-Whitney test of product-page views per participant in
    the window, B against A, with both medians: engagement beside
    conversion. Participants without views count with zero."""
    units = unit_table(spark, src_dir).withColumn("_views", F.col("product_page").cast("double"))
    mw = mann_whitney(units, "group_name", "_views", "B", "A", medians=True)
    return mw.select(
        F.col("n_y").alias("n_a"), F.col("n_x").alias("n_b"),
        F.col("median_y").alias("median_a"), F.col("median_x").alias("median_b"),
        "u", "z", "p_value",
    )


def ab_first_purchase_delay(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per group of the main test, over participants who bought in their
    window: buyers, and the mean and median days from assignment to the
    first purchase, for whether the treatment speeds up buying."""
    buys = counted_events(spark, src_dir).filter(F.col("event_name") == "purchase")
    first = buys.groupBy("user_id", "group_name").agg(
        F.datediff(F.to_date(F.min("event_dt")), F.min("first_date")).alias("days")
    )
    agg = first.groupBy("group_name").agg(F.count(F.lit(1)).alias("buyers"), F.avg("days").alias("mean_days"))
    return add_quantiles(agg, first, ["group_name"], [("median_days", "days", 0.5)])


AB_FIRST_PURCHASE_DELAY_SQL = MAIN_TEST_UNITS_CTE + """,
b AS (SELECT ce.user_id, ce.group_name, date_diff('day', min(p.first_date), CAST(min(ce.event_dt) AS DATE)) AS d
      FROM ce JOIN p USING (user_id) WHERE ce.event_name = 'purchase' GROUP BY 1, 2)
SELECT group_name, count(*) AS buyers, avg(d) AS mean_days, quantile_cont(d, 0.5) AS median_days FROM b GROUP BY 1
"""


def ab_conversion_ztest(spark: SparkSession, src_dir: str) -> DataFrame:
    """Two-proportion z test per funnel step: does B convert better than A?"""
    units = unit_table(spark, src_dir)
    g = F.col("group_name")
    steps = (("product_page", "product_page"), ("product_cart", "product_cart"), ("purchase", "purchases"))
    aggs = [F.count_if(g == "A").alias("n_a"), F.count_if(g == "B").alias("n_b")]
    for s, c in steps:
        aggs += [F.count_if((g == "A") & (F.col(c) > 0)).alias(f"{s}_a"), F.count_if((g == "B") & (F.col(c) > 0)).alias(f"{s}_b")]
    wide = units.agg(*aggs)
    long = wide.select(
        "n_a", "n_b",
        F.inline(F.array(*[F.struct(F.lit(s).alias("step"), F.col(f"{s}_a").alias("x_a"), F.col(f"{s}_b").alias("x_b"))
                           for s, _ in steps])),
    )
    z = proportion_ztest_columns(F.col("n_a"), F.col("n_b"), F.col("x_a"), F.col("x_b"))
    return long.select("step", "n_a", "n_b", "x_a", "x_b", *[c.alias(k) for k, c in z.items()])


def ab_cumulative_metrics(
    spark: SparkSession, src_dir: str, start: dt.date = CUMULATIVE_FROM, end: dt.date = CUMULATIVE_TO
) -> DataFrame:
    """Daily cumulative conversion and average check per group.

    Each group's daily increments (new participants, first purchases,
    purchases, revenue) are aggregated first; the running sums then run over
    one row per group and day, and earlier increments are folded into the
    first day.
    """
    units = participants(spark, src_dir)
    e = counted_events(spark, src_dir).filter(F.col("event_name") == "purchase").withColumn("day", F.to_date("event_dt"))

    def clamp(c: Column) -> Column:
        return F.greatest(c, F.lit(start))

    first_buy = e.groupBy("user_id", "group_name").agg(F.min("day").alias("day"))
    inc = (
        units.select("group_name", clamp(F.col("first_date")).alias("day"), F.lit(1).alias("p"), F.lit(0).alias("b"),
                     F.lit(0).alias("n"), F.lit(0.0).alias("r"))
        .unionByName(first_buy.select("group_name", clamp(F.col("day")).alias("day"), F.lit(0).alias("p"),
                                      F.lit(1).alias("b"), F.lit(0).alias("n"), F.lit(0.0).alias("r")))
        .unionByName(e.select("group_name", clamp(F.col("day")).alias("day"), F.lit(0).alias("p"), F.lit(0).alias("b"),
                              F.lit(1).alias("n"), F.col("details").alias("r")))
    )
    daily = inc.groupBy("group_name", "day").agg(*[F.sum(c).alias(c) for c in ("p", "b", "n", "r")])
    grid = units.select("group_name").distinct().select(
        "group_name", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    )
    run = Window.partitionBy("group_name").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = grid.join(daily, ["group_name", "day"], "left").select(
        "group_name", "day",
        *[F.coalesce(F.sum(c).over(run), F.lit(0)).cast(t).alias(n)
          for c, n, t in (("p", "participants", "long"), ("b", "buyers", "long"), ("n", "purchases", "long"), ("r", "revenue", "double"))],
    )
    cum = cum.withColumn("conversion", ratio("buyers", "participants")).withColumn("avg_check", ratio("revenue", "purchases"))
    by_day = Window.partitionBy("day")
    conv_b = F.max(F.when(F.col("group_name") == "B", F.col("conversion"))).over(by_day)
    conv_a = F.max(F.when(F.col("group_name") == "A", F.col("conversion"))).over(by_day)
    return cum.withColumn("conversion_rel", ratio(conv_b, conv_a) - 1)


AB_CUMULATIVE_METRICS_SQL = MAIN_TEST_UNITS_CTE + """,
d AS (SELECT CAST(x AS DATE) AS day FROM range(DATE '2025-12-01', DATE '2026-01-05', INTERVAL 1 DAY) t(x)),
gd AS (SELECT g.group_name, d.day FROM (SELECT DISTINCT group_name FROM u) g, d),
pe AS (SELECT user_id, group_name, CAST(event_dt AS DATE) AS day, details FROM ce WHERE event_name = 'purchase'),
fb AS (SELECT user_id, group_name, min(day) AS day FROM pe GROUP BY 1, 2),
c AS (SELECT gd.group_name, gd.day,
             (SELECT count(*) FROM u WHERE u.group_name = gd.group_name AND u.first_date <= gd.day) AS participants,
             (SELECT count(*) FROM fb WHERE fb.group_name = gd.group_name AND fb.day <= gd.day) AS buyers,
             (SELECT count(*) FROM pe WHERE pe.group_name = gd.group_name AND pe.day <= gd.day) AS purchases,
             (SELECT coalesce(sum(details), 0.0) FROM pe WHERE pe.group_name = gd.group_name AND pe.day <= gd.day) AS revenue
      FROM gd),
k AS (SELECT *, buyers / nullif(participants, 0) AS conversion, revenue / nullif(purchases, 0) AS avg_check FROM c)
SELECT *, max(conversion) FILTER (WHERE group_name = 'B') OVER (PARTITION BY day)
          / nullif(max(conversion) FILTER (WHERE group_name = 'A') OVER (PARTITION BY day), 0) - 1 AS conversion_rel FROM k
"""


def _buyer_percentiles(units: DataFrame) -> DataFrame:
    """One row: buyers' 95th and 99th percentiles of purchases (``_qp``) and
    revenue (``_qr``), exact and spread over tasks."""
    buyers = units.filter(F.col("purchases") > 0)
    specs = [("_p95", "purchases", 0.95), ("_p99", "purchases", 0.99), ("_r95", "revenue", 0.95), ("_r99", "revenue", 0.99)]
    q = grouped_quantiles(buyers, [], specs)
    return q.select(F.array("_p95", "_p99").alias("_qp"), F.array("_r95", "_r99").alias("_qr"))


def ab_anomaly_users(spark: SparkSession, src_dir: str) -> DataFrame:
    """95th/99th percentile thresholds of buyers' purchases and revenue, and
    how many buyers (per group) lie above them."""
    units = unit_table(spark, src_dir, reused=True)
    buyers = units.filter(F.col("purchases") > 0)
    q = _buyer_percentiles(units)
    qp, qr = q.select("_qp").scalar(), q.select("_qr").scalar()
    aggs = [F.count(F.lit(1)).alias("buyers")]
    for m, arr in (("purchases", qp), ("revenue", qr)):
        v = F.col(m)
        aggs += [
            F.count_if(v > arr[0]).alias(f"{m}_above_p95"),
            F.count_if(v > arr[1]).alias(f"{m}_above_p99"),
            F.count_if((v > arr[1]) & (F.col("group_name") == "A")).alias(f"{m}_above_p99_a"),
            F.count_if((v > arr[1]) & (F.col("group_name") == "B")).alias(f"{m}_above_p99_b"),
        ]
    wide = buyers.agg(*aggs)
    rows = []
    for m, arr in (("purchases", qp), ("revenue", qr)):
        rows.append(F.struct(
            F.lit(m).alias("metric"), F.col("buyers").alias("buyers"),
            arr[0].alias("p95"), arr[1].alias("p99"),
            F.col(f"{m}_above_p95").alias("above_p95"), F.col(f"{m}_above_p99").alias("above_p99"),
            F.col(f"{m}_above_p99_a").alias("above_p99_a"), F.col(f"{m}_above_p99_b").alias("above_p99_b"),
        ))
    return wide.select(F.inline(F.array(*rows)))


AB_ANOMALY_USERS_SQL = MAIN_TEST_UNITS_CTE + """,
b AS (SELECT * FROM u WHERE purchases > 0),
q AS (SELECT quantile_cont(purchases, 0.95) AS pp95, quantile_cont(purchases, 0.99) AS pp99,
             quantile_cont(revenue, 0.95) AS rp95, quantile_cont(revenue, 0.99) AS rp99 FROM b)
SELECT 'purchases' AS metric, count(*) AS buyers, any_value(pp95) AS p95, any_value(pp99) AS p99,
       count(*) FILTER (WHERE purchases > pp95) AS above_p95, count(*) FILTER (WHERE purchases > pp99) AS above_p99,
       count(*) FILTER (WHERE purchases > pp99 AND group_name = 'A') AS above_p99_a,
       count(*) FILTER (WHERE purchases > pp99 AND group_name = 'B') AS above_p99_b FROM b, q
UNION ALL
SELECT 'revenue', count(*), any_value(rp95), any_value(rp99), count(*) FILTER (WHERE revenue > rp95),
       count(*) FILTER (WHERE revenue > rp99), count(*) FILTER (WHERE revenue > rp99 AND group_name = 'A'),
       count(*) FILTER (WHERE revenue > rp99 AND group_name = 'B') FROM b, q
"""


def ab_mannwhitney_raw_filtered(spark: SparkSession, src_dir: str) -> DataFrame:
    """Rank tests of purchases and revenue per participant, B against A, on
    all participants and without anomalous buyers (above the buyers' 99th
    percentile of either metric)."""
    units = unit_table(spark, src_dir, reused=True)
    q = _buyer_percentiles(units)
    qp, qr = q.select("_qp").scalar()[1], q.select("_qr").scalar()[1]
    anomalous = (F.col("purchases") > qp) | (F.col("revenue") > qr)
    base = units.withColumn("_anom", F.coalesce(anomalous, F.lit(False)))
    long = base.select(
        "group_name", "_anom",
        F.inline(F.array(F.struct(F.lit("purchases").alias("metric"), F.col("purchases").cast("double").alias("value")),
                         F.struct(F.lit("revenue").alias("metric"), F.col("revenue").alias("value")))),
    ).select(
        "group_name", "metric", "value",
        F.explode(F.when(F.col("_anom"), F.array(F.lit("raw"))).otherwise(F.array(F.lit("raw"), F.lit("filtered")))).alias("data"),
    )
    g = F.col("group_name")
    means = long.groupBy("metric", "data").agg(
        F.avg(F.when(g == "A", F.col("value"))).alias("mean_a"),
        F.avg(F.when(g == "B", F.col("value"))).alias("mean_b"),
    )
    mw = mann_whitney(long, "group_name", "value", "B", "A", by=["metric", "data"])
    return mw.join(means, ["metric", "data"]).select(
        "metric", "data", F.col("n_y").alias("n_a"), F.col("n_x").alias("n_b"), "mean_a", "mean_b",
        (ratio("mean_b", "mean_a") - 1).alias("rel_diff"), "u", "z", "p_value",
    )


def ab_sample_size(spark: SparkSession, src_dir: str, effects=SAMPLE_SIZE_EFFECTS) -> DataFrame:
    """Participants per group needed to detect each absolute lift in
    purchase conversion over the control group's observed rate."""
    units = unit_table(spark, src_dir, reused=True).filter(F.col("group_name") == "A")
    p0 = units.agg(ratio(F.count_if("converted"), F.count(F.lit(1)))).scalar()
    base = units.agg(F.count(F.lit(1)).alias("_n"))
    out = base.select(F.explode(F.array(*[F.lit(float(e)) for e in effects])).alias("effect"))
    return out.select(
        "effect", p0.alias("baseline"),
        sample_size_two_proportions(p0, F.col("effect")).alias("n_per_group"),
    )


def ab_assign(spark: SparkSession, src_dir: str, experiment: str = NEW_EXPERIMENT) -> DataFrame:
    """Repeatable 50/50 assignment of every known user by hashing.

    bucket = first 8 hex digits of md5('<experiment>:<user_id>') / 2^32; the
    group depends only on the experiment and the user id, so assignment is a
    map-only projection after the distinct.
    """
    users = raw(spark, src_dir, "ab_participants").select("user_id").distinct()
    h = F.substring(F.md5(F.concat(F.lit(f"{experiment}:"), F.col("user_id"))), 1, 8)
    bucket = F.conv(h, 16, 10).cast("double") / float(2**32)
    return users.select("user_id", bucket.alias("bucket")).withColumn(
        "group_name", F.when(F.col("bucket") < 0.5, F.lit("A")).otherwise(F.lit("B"))
    )


AB_ASSIGN_SQL = """
SELECT user_id, b AS bucket, CASE WHEN b < 0.5 THEN 'A' ELSE 'B' END AS group_name FROM (
  SELECT user_id, CAST(('0x' || substr(md5('price_page_test:' || user_id), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 AS b
  FROM (SELECT DISTINCT user_id FROM ab_participants))
"""


def _srm(n_a: Column, n_b: Column) -> tuple[Column, Column]:
    e = (n_a + n_b) / 2.0
    chi2 = F.when(e > 0, ((n_a - e) ** 2 + (n_b - e) ** 2) / e)
    return chi2, chi2_sf(chi2, F.lit(1.0))


def ab_sample_ratio_check(spark: SparkSession, src_dir: str, alpha: float = SRM_ALPHA) -> DataFrame:
    """Chi-square check per test that group sizes match an even split."""
    tests = raw(spark, src_dir, "ab_participants").select("ab_test").distinct()
    p = participants(spark, src_dir, None)
    agg = p.groupBy("ab_test").agg(
        F.count_if(F.col("group_name") == "A").alias("n_a"), F.count_if(F.col("group_name") == "B").alias("n_b")
    )
    j = tests.join(agg, "ab_test", "left").select(
        "ab_test", F.coalesce("n_a", F.lit(0)).cast("long").alias("n_a"), F.coalesce("n_b", F.lit(0)).cast("long").alias("n_b")
    )
    chi2, p_value = _srm(F.col("n_a"), F.col("n_b"))
    return j.select("ab_test", "n_a", "n_b", chi2.alias("chi2"), p_value.alias("p_value"), (p_value < alpha).alias("mismatch"))


def ab_overlap_check(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per test: users in both groups and users also in another test."""
    p = _participant_rows(spark, src_dir)
    per_user = p.groupBy("user_id").agg(F.count_distinct("ab_test").alias("_tests"))
    pt = p.groupBy("ab_test", "user_id").agg(
        (F.bool_or(F.col("group_name") == "A") & F.bool_or(F.col("group_name") == "B")).alias("_both")
    ).join(per_user, "user_id")
    agg = pt.groupBy("ab_test").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("_both").alias("both_groups"),
        F.count_if(F.col("_tests") > 1).alias("other_test"),
    )
    return agg.select(
        "ab_test", "users", "both_groups", ratio("both_groups", "users").alias("both_groups_share"),
        "other_test", ratio("other_test", "users").alias("other_test_share"),
    )


AB_OVERLAP_CHECK_SQL = """
WITH p AS (SELECT DISTINCT * FROM ab_participants),
t AS (SELECT user_id, count(DISTINCT ab_test) AS k FROM p GROUP BY 1),
pt AS (SELECT ab_test, user_id, bool_or(group_name = 'A') AND bool_or(group_name = 'B') AS in_both FROM p GROUP BY 1, 2)
SELECT ab_test, count(*) AS users, count(*) FILTER (WHERE in_both) AS both_groups, (count(*) FILTER (WHERE in_both)) / count(*) AS both_groups_share,
       count(*) FILTER (WHERE k > 1) AS other_test, (count(*) FILTER (WHERE k > 1)) / count(*) AS other_test_share
FROM pt JOIN t USING (user_id) GROUP BY 1
"""


def ab_balance_check(spark: SparkSession, src_dir: str) -> DataFrame:
    """Chi-square independence of device and region from the group, per test."""
    rows = _participant_rows(spark, src_dir)
    p = participants(spark, src_dir, None).select("ab_test", "user_id", "group_name")
    cells = rows.join(p, ["ab_test", "user_id", "group_name"]).select(
        "ab_test", "group_name", "user_id",
        F.inline(F.array(F.struct(F.lit("device").alias("covariate"), F.col("device").alias("value")),
                         F.struct(F.lit("region").alias("covariate"), F.col("region").alias("value")))),
    ).distinct()
    t = contingency_chi2(cells, "value", "group_name", by=["ab_test", "covariate"])
    ok = F.col("chi2").isNotNull()
    return t.select(
        "ab_test", "covariate", "n", F.col("n_rows").alias("n_values"), "chi2",
        (F.col("n_rows") - 1).cast("long").alias("dof"), "p_value",
        F.when(ok, F.sqrt(F.col("chi2") / F.col("n"))).alias("cramers_v"), "min_expected",
    )


def ab_evaluate(spark: SparkSession, src_dir: str, alpha: float = 0.05, srm_alpha: float = SRM_ALPHA) -> DataFrame:
    """Decide the main test: per metric effect, p, Holm-adjusted p and a
    verdict ('better', 'worse', 'inconclusive', or 'invalid' for every metric
    when the group split fails its sample-ratio check)."""
    units = unit_table(spark, src_dir, reused=True)
    g = F.col("group_name")
    s = units.agg(
        F.count_if(g == "A").alias("n_a"), F.count_if(g == "B").alias("n_b"),
        F.count_if((g == "A") & F.col("converted")).alias("x_a"), F.count_if((g == "B") & F.col("converted")).alias("x_b"),
        F.avg(F.when(g == "A", F.col("revenue"))).alias("rm_a"), F.avg(F.when(g == "B", F.col("revenue"))).alias("rm_b"),
        F.var_samp(F.when(g == "A", F.col("revenue"))).alias("rv_a"), F.var_samp(F.when(g == "B", F.col("revenue"))).alias("rv_b"),
        F.avg(F.when(g == "A", F.col("purchases"))).alias("pm_a"), F.avg(F.when(g == "B", F.col("purchases"))).alias("pm_b"),
    )
    z = proportion_ztest_columns(F.col("n_a"), F.col("n_b"), F.col("x_a"), F.col("x_b"))
    w = welch_columns(F.col("n_a"), F.col("n_b"), F.col("rm_a"), F.col("rm_b"), F.col("rv_a"), F.col("rv_b"))
    mw = mann_whitney(units.withColumn("_v", F.col("purchases").cast("double")), "group_name", "_v", "B", "A")
    mw_p = mw.select("p_value").scalar()
    _, srm_p = _srm(F.col("n_a"), F.col("n_b"))
    tests = s.select(
        srm_p.alias("_srm_p"),
        F.inline(F.array(
            F.struct(F.lit("conversion").alias("metric"), F.lit("proportion_z").alias("test"),
                     z["diff"].alias("effect"), z["p_value"].alias("p_value")),
            F.struct(F.lit("revenue").alias("metric"), F.lit("welch_t").alias("test"),
                     (F.col("rm_b") - F.col("rm_a")).alias("effect"), w["p_value"].alias("p_value")),
            F.struct(F.lit("purchases").alias("metric"), F.lit("mann_whitney_u").alias("test"),
                     (F.col("pm_b") - F.col("pm_a")).alias("effect"), mw_p.alias("p_value")),
        )),
    )
    adj = holm_adjust(tests)
    sig = F.col("p_adjusted") < alpha
    verdict = (
        F.when(F.col("_srm_p") < srm_alpha, F.lit("invalid"))
        .when(sig & (F.col("effect") > 0), F.lit("better"))
        .when(sig & (F.col("effect") < 0), F.lit("worse"))
        .otherwise(F.lit("inconclusive"))
    )
    return adj.select("metric", "test", "effect", "p_value", "p_adjusted", verdict.alias("verdict"))


def user_visits(spark: SparkSession, src_dir: str) -> DataFrame:
    """Visits of each user: events no more than 30 minutes apart, with the
    steps reached and the revenue of each visit.

    ``session_window`` sums neighbouring events before the shuffle; the numbering then sees one row per visit.
    """
    events = distinct_rows(raw(spark, src_dir, "ab_events"))
    steps = (("product_page", "product_page"), ("product_cart", "product_cart"), ("purchase", "purchases"))
    visits = events.groupBy("user_id", F.session_window("event_dt", VISIT_GAP).alias("_visit")).agg(
        F.min("event_dt").alias("started"), F.max("event_dt").alias("ended"), F.count(F.lit(1)).alias("events"),
        *[F.count_if(F.col("event_name") == step).alias(name) for step, name in steps],
        F.coalesce(F.sum(F.when(F.col("event_name") == "purchase", F.col("details"))), F.lit(0.0)).alias("revenue"),
    )
    number = F.row_number().over(Window.partitionBy("user_id").orderBy("started")).cast("long")
    return visits.select(
        "user_id", number.alias("visit_no"), "started", "ended", "events", *[name for _, name in steps], "revenue"
    )


USER_VISITS_SQL = """
WITH e AS (SELECT DISTINCT * FROM ab_events WHERE event_dt IS NOT NULL),
g AS (SELECT *, CASE WHEN event_dt <= lag(event_dt) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh FROM e
      WINDOW w AS (PARTITION BY user_id ORDER BY event_dt)),
v AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY event_dt) AS visit_no FROM g)
SELECT user_id, CAST(visit_no AS BIGINT) AS visit_no, min(event_dt) AS started, max(event_dt) AS ended, count(*) AS events,
       count(*) FILTER (WHERE event_name = 'product_page') AS product_page, count(*) FILTER (WHERE event_name = 'product_cart') AS product_cart,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases, coalesce(sum(details) FILTER (WHERE event_name = 'purchase'), 0) AS revenue
FROM v GROUP BY 1, 2
"""


def ab_aa_simulation(spark: SparkSession, src_dir: str, splits: int = 1000, alpha: float = 0.05) -> DataFrame:
    """Check that the split and the tests can be trusted: halve the control
    group at random many times and count how often the halves seem to differ.

    Nothing was changed for either half, so about ``alpha`` of the splits should be rejected. A
    user's half follows from a hash of split number and id. Each participant meets every split in one
    pass; tasks add up a few sums per split, and only those are shuffled.
    """
    units = unit_table(spark, src_dir, reused=True).filter("group_name = 'A'").select("user_id", "converted", "revenue")
    # The first hex digit tells whether the hash lies in the lower half of its range.
    first_half = F.md5(F.concat(F.lit("aa_"), F.col("split"), F.lit(":"), F.col("user_id")).cast("binary")) < "8"
    halves = units.select("*", F.explode(F.sequence(F.lit(1), F.lit(splits))).alias("split")).withColumn("_a", first_half)
    sides = {"a": F.col("_a"), "b": ~F.col("_a")}
    sums = halves.groupBy("split").agg(*[c.alias(f"{name}_{side}") for side, inside in sides.items() for name, c in {
        "n": F.count_if(inside), "x": F.count_if(inside & F.col("converted")),
        "mean": F.avg(F.when(inside, F.col("revenue"))), "var": F.var_samp(F.when(inside, F.col("revenue"))),
    }.items()])
    z = proportion_ztest_columns(*[F.col(c) for c in ("n_a", "n_b", "x_a", "x_b")])
    t = welch_columns(*[F.col(c) for c in ("n_a", "n_b", "mean_a", "mean_b", "var_a", "var_b")])
    rejected = sums.select((F.col("n_a") + F.col("n_b")).alias("n"), z["p_value"].alias("conversion"), t["p_value"].alias("revenue")).agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("participants"), *[F.count_if(F.col(m) < alpha).alias(m) for m in ("conversion", "revenue")])
    return rejected.select("participants", F.lit(splits).cast("long").alias("splits"), F.inline(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("rejected")) for m in ("conversion", "revenue")]))).select(
        "metric", "participants", "splits", "rejected", ratio("rejected", "splits").alias("false_positive_rate"))


def ab_daily_looks(spark: SparkSession, src_dir: str, alpha: float = 0.05) -> DataFrame:
    """The main test as seen on each day: conversion of both groups over the
    participants complete by then, z, the limit that z has to pass, and the decision.

    Testing anew every day with the usual limit would raise many false alarms. Here the limit of each day is such
    that all days together raise them with probability ``alpha``. Once passed, the decision stays.
    """
    units = unit_table(spark, src_dir)
    in_a, in_b, bought = F.col("group_name") == "A", F.col("group_name") == "B", F.col("converted")
    counts = {"n_a": in_a, "n_b": in_b, "x_a": in_a & bought, "x_b": in_b & bought}
    # One row per day from here on.
    daily = units.groupBy(F.date_add("first_date", WINDOW_DAYS).alias("look_date")).agg(*[F.count_if(c).alias(n) for n, c in counts.items()])
    so_far = Window.orderBy("look_date")
    looks = materialize(daily.select("look_date", *[F.sum(n).over(so_far).alias(n) for n in counts]).withColumn("participants", F.col("n_a") + F.col("n_b")))
    dates = looks.orderBy("look_date").select("look_date", "participants").collect()
    limits = look_boundaries([r.participants for r in dates], alpha)
    limits = spark.createDataFrame([(r.look_date, b) for r, b in zip(dates, limits)], "look_date date, boundary double")
    test = proportion_ztest_columns(*[F.col(n) for n in counts])
    z = F.col("z")
    first = F.min(F.when(F.abs(z) >= F.col("boundary"), F.struct("look_date", z.alias("z")))).over(so_far)
    return looks.join(limits, "look_date").select("look_date", "participants", *[test[c].alias(c) for c in ("rate_a", "rate_b", "z")], "boundary").withColumn(
        "decision", F.when(first.isNull(), "continue").when(first["z"] > 0, "better").otherwise("worse"))


def ab_daily_activity(spark: SparkSession, src_dir: str) -> DataFrame:
    """Daily events, active users, purchases and revenue per test and group."""
    p = participants(spark, src_dir, None).select("ab_test", "user_id", "group_name")
    e = _events(spark, src_dir).join(p, "user_id").withColumn("day", F.to_date("event_dt"))
    purchase = F.col("event_name") == "purchase"
    return e.groupBy("ab_test", "group_name", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_if(purchase).alias("purchases"),
        F.sum(F.when(purchase, F.col("details"))).alias("revenue"),
    )


AB_DAILY_ACTIVITY_SQL = """
WITH pr AS (SELECT DISTINCT * FROM ab_participants),
p AS (SELECT ab_test, user_id, CASE WHEN bool_or(group_name = 'A') THEN 'A' ELSE 'B' END AS group_name
      FROM pr GROUP BY 1, 2 HAVING bool_or(group_name = 'A') <> bool_or(group_name = 'B')),
e AS (SELECT DISTINCT * FROM ab_events)
SELECT ab_test, group_name, CAST(event_dt AS DATE) AS day, count(*) AS events, count(DISTINCT user_id) AS active_users,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases, sum(details) FILTER (WHERE event_name = 'purchase') AS revenue
FROM e JOIN p USING (user_id) GROUP BY 1, 2, 3
"""


def clean_participants(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Valid assignments (one group per user and test), the quarantine, and
    the tagged pairs both come from."""
    rows = distinct_rows(rows)
    g = F.col("group_name")
    per_user = rows.groupBy("user_id").agg(F.count_distinct("ab_test").alias("_tests"))
    pair = rows.groupBy("user_id", "ab_test").agg(
        F.bool_or(g == "A").alias("_a"), F.bool_or(g == "B").alias("_b"),
        F.bool_or(~g.isin(*GROUPS) | g.isNull()).alias("_bad"),
        F.min(F.struct("group_name", "first_date", "device", "region")).alias("_r"),
    ).join(per_user, "user_id")
    reason = F.when(F.col("_bad"), F.lit("unknown group")).when(F.col("_a") & F.col("_b"), F.lit("in both groups"))
    tagged = pair.withColumn("reason", reason)
    quarantine = rows.join(tagged.filter(F.col("reason").isNotNull()).select("user_id", "ab_test", "reason"), ["user_id", "ab_test"])
    clean = tagged.filter(F.col("reason").isNull()).select(
        "user_id", "ab_test", F.col("_r.group_name").alias("group_name"), F.col("_r.device").alias("device"),
        F.col("_r.region").alias("region"), F.col("_r.first_date").alias("first_date"),
        (F.col("_tests") > 1).alias("in_other_test"),
    )
    return clean, quarantine, tagged


def ab_participants_ingest(spark: SparkSession, src_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean assignment table and the quarantined pairs."""
    from marketlens.plans.common import write_clean_and_quarantine

    clean, quarantine, tagged = clean_participants(raw(spark, src_dir, "ab_participants"))
    return write_clean_and_quarantine(spark, "ab_participants", clean, quarantine, out_dir, shared=tagged)


AB_PARTICIPANTS_INGEST_SQL = """
WITH p AS (SELECT DISTINCT * FROM ab_participants),
t AS (SELECT user_id, count(DISTINCT ab_test) AS k FROM p GROUP BY 1),
g AS (SELECT user_id, ab_test, arg_min(group_name, (group_name, first_date, device, region)) AS group_name,
             arg_min(device, (group_name, first_date, device, region)) AS device,
             arg_min(region, (group_name, first_date, device, region)) AS region,
             min(first_date) AS first_date
      FROM p GROUP BY 1, 2
      HAVING NOT (bool_or(group_name = 'A') AND bool_or(group_name = 'B'))
         AND bool_and(group_name IS NOT NULL AND group_name IN ('A', 'B')))
SELECT g.user_id, ab_test, group_name, device, region, first_date, k > 1 AS in_other_test FROM g JOIN t USING (user_id)
"""
