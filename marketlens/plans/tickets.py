"""Demand for live events: orders, average check and buyer activity of a
ticket-sales service.

A valid order is counted once per order id, belongs to a known show and has
non-negative revenue. Orders in another currency are converted to roubles by
the rate in force on the order date: the rate table becomes validity
intervals ``[rate_date, next rate_date)``, each closed interval is spelled
out as one row per calendar day, and orders find their rate with an
equi-join on (currency, day). A range condition would compare every order
with every rate of its currency; the day key makes it one hash probe. The
day table grows with the calendar, not with the orders, so Spark broadcasts
it by its size estimate and falls back to a shuffled join beyond the
threshold. Orders on or after a currency's last rate date take that rate
from a table of one row per currency, which is always broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import add_quantiles, exact_quantiles, mann_whitney, one_per_key, row_positions, weekly_forecast, welch_ttest
from marketlens.plans.common import month_start, ratio, raw, write_clean_and_quarantine
from marketlens.session import materialize
from marketlens.sources import merge_rows, read_versions

AUTUMN_START = dt.date(2025, 9, 1)
SHOW_COLUMNS = ("event_type_main", "region_name", "city_name")
# Bands of a first order's revenue in roubles, [low, high).
FIRST_CHECK_BANDS = (("0-100", 0, 100), ("100-500", 100, 500), ("500-1000", 500, 1000), ("1000+", 1000, None))
# Bands of a show's order count, [low, high).
DEMAND_BANDS = (("low", 0, 10), ("mid", 10, 100), ("high", 100, None))


def _band(value: Column, bands) -> Column:
    expr = None
    for label, low, high in bands:
        cond = value >= low if high is None else (value >= low) & (value < high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def rate_intervals(fx: DataFrame) -> DataFrame:
    """Rates as validity intervals per currency: [rate_date, valid_to)."""
    w = Window.partitionBy("_ccy").orderBy("rate_date")
    return fx.select(
        F.lower("currency").alias("_ccy"), "rate_date", "nominal", "rate"
    ).withColumn("_valid_to", F.lead("rate_date").over(w))


def daily_rates(fx: DataFrame) -> DataFrame:
    """Roubles per unit for every currency and day of a closed interval."""
    iv = rate_intervals(fx).filter(F.col("_valid_to") > F.col("rate_date"))
    return iv.select(
        F.col("_ccy").alias("_ccy_o"),
        F.explode(F.sequence("rate_date", F.date_sub("_valid_to", 1))).alias("_day"),
        (F.col("rate") / F.col("nominal")).alias("_day_factor"),
    )


def latest_rates(fx: DataFrame) -> DataFrame:
    """The last published rate of each currency and its date."""
    return fx.groupBy(F.lower("currency").alias("_ccy_o")).agg(
        F.max("rate_date").alias("_last_date"),
        F.max_by(F.col("rate") / F.col("nominal"), "rate_date").alias("_last_factor"),
    )


def to_roubles(orders: DataFrame, fx: DataFrame, cols=("revenue", "total")) -> DataFrame:
    """Add ``<col>_rub`` for each money column, by the rate in force on the
    order date (NULL when no rate was published yet)."""
    o = orders.withColumn("_ccy_o", F.lower("currency_code")).withColumn(
        "_day", F.to_date("created_dt_msk")
    )
    j = o.join(daily_rates(fx), ["_ccy_o", "_day"], "left").join(
        F.broadcast(latest_rates(fx)), "_ccy_o", "left"
    )
    factor = (
        F.when(F.col("_ccy_o") == "rub", F.lit(1.0))
        .when(F.col("_day") >= F.col("_last_date"), F.col("_last_factor"))
        .otherwise(F.col("_day_factor"))
    )
    for c in cols:
        j = j.withColumn(f"{c}_rub", F.col(c) * factor)
    return j.drop("_ccy_o", "_day", "_day_factor", "_last_date", "_last_factor")


def _shows(spark: SparkSession, src_dir: str) -> DataFrame:
    return raw(spark, src_dir, "shows").select("event_id", *SHOW_COLUMNS)


def valid_orders(
    spark: SparkSession, src_dir: str, roubles: bool = True, since: dt.date | None = None
) -> DataFrame:
    """Orders once per id, of a known show, with non-negative revenue,
    joined with their show's type, region and city (and roubles).

    Rows with one order id are copies, so row filters (revenue, ``since``)
    are applied before the deduplication: they reach the Parquet scan.
    """
    orders = raw(spark, src_dir, "ticket_orders").filter(F.col("revenue") >= 0)
    if since is not None:
        orders = orders.filter(F.col("created_dt_msk") >= F.lit(since))
    v = one_per_key(orders, ["order_id"]).join(_shows(spark, src_dir), "event_id")
    if roubles:
        v = to_roubles(v, raw(spark, src_dir, "fx_rates"))
    return v


CLEAN_COLUMNS = [
    "order_id", "user_id", "created_dt_msk", "order_date", "order_month", "event_id",
    "event_type_main", "region_name", "city_name", "device_type_canonical", "service_name",
    "currency_code", "tickets_count", "revenue_rub", "total_rub",
]


def clean_orders(orders: DataFrame, shows: DataFrame, fx: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Enriched valid orders, the quarantine of orphan or negative orders,
    and their common tagged parent."""
    o = one_per_key(orders, ["order_id"]).join(
        shows.withColumn("_known", F.lit(True)), "event_id", "left"
    )
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown event"))
        .when(F.col("revenue") < 0, F.lit("negative revenue"))
    )
    tagged = o.withColumn("reason", reason)
    quarantine = tagged.filter(F.col("reason").isNotNull()).drop("_known", *SHOW_COLUMNS)
    good = to_roubles(tagged.filter(F.col("reason").isNull()), fx)
    clean = good.select(
        "order_id", "user_id", "created_dt_msk",
        F.to_date("created_dt_msk").alias("order_date"),
        month_start("created_dt_msk").alias("order_month"),
        "event_id", *SHOW_COLUMNS, "device_type_canonical", "service_name", "currency_code",
        "tickets_count", "revenue_rub", "total_rub",
    )
    return clean, quarantine, tagged


def ticket_orders_ingest(spark: SparkSession, src_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the enriched order table partitioned by month, and its quarantine."""
    clean, quarantine, tagged = clean_orders(
        raw(spark, src_dir, "ticket_orders"), _shows(spark, src_dir), raw(spark, src_dir, "fx_rates")
    )
    return write_clean_and_quarantine(
        spark, "ticket_orders", clean, quarantine, out_dir, partition_by=("order_month",), shared=tagged
    )


# Valid orders with revenue and total in roubles, as a DuckDB common table
# expression shared by the reference queries below.
VALID_ORDERS_CTE = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM ticket_orders),
fx AS (SELECT lower(currency) AS ccy, rate_date, nominal, rate FROM fx_rates),
v0 AS (SELECT o.*, s.event_type_main, s.region_name, s.city_name, CAST(o.created_dt_msk AS DATE) AS order_date,
              lower(o.currency_code) AS ccy
       FROM o JOIN shows s USING (event_id) WHERE o.revenue >= 0),
v AS (SELECT v0.*,
             CASE WHEN v0.ccy = 'rub' THEN revenue ELSE revenue * fx.rate / fx.nominal END AS revenue_rub,
             CASE WHEN v0.ccy = 'rub' THEN total ELSE total * fx.rate / fx.nominal END AS total_rub
      FROM v0 ASOF LEFT JOIN fx ON v0.ccy = fx.ccy AND v0.order_date >= fx.rate_date)
"""

TICKET_ORDERS_INGEST_SQL = VALID_ORDERS_CTE + """
SELECT order_id, user_id, created_dt_msk, order_date, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       event_id, event_type_main, region_name, city_name, device_type_canonical, service_name, currency_code,
       tickets_count, revenue_rub, total_rub FROM v
"""


def revenue_outlier_bounds(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per currency, the 99th percentile of revenue and the orders above it."""
    v = valid_orders(spark, src_dir, roubles=False)
    p99 = exact_quantiles(v, "revenue", [0.99], by=["currency_code"], names=["p99"])
    # One row per currency goes to every task, so the orders of the main currency stay where they are.
    agg = v.join(F.broadcast(p99), "currency_code").groupBy("currency_code").agg(
        F.count(F.lit(1)).alias("orders"),
        F.first("p99").alias("p99"),
        F.count_if(F.col("revenue") > F.col("p99")).alias("orders_above"),
        F.max("revenue").alias("max_revenue"),
    )
    return agg.select(
        "currency_code", "orders", "p99", "orders_above",
        ratio("orders_above", "orders").alias("share_above"), "max_revenue",
    )


REVENUE_OUTLIER_BOUNDS_SQL = VALID_ORDERS_CTE + """,
p AS (SELECT currency_code, quantile_cont(revenue, 0.99) AS p99 FROM v GROUP BY 1)
SELECT currency_code, count(*) AS orders, any_value(p99) AS p99, count(*) FILTER (WHERE revenue > p99) AS orders_above,
       (count(*) FILTER (WHERE revenue > p99)) / count(*) AS share_above, max(revenue) AS max_revenue
FROM v JOIN p USING (currency_code) GROUP BY 1
"""


def event_type_demand(spark: SparkSession, src_dir: str) -> DataFrame:
    """Events, orders, tickets, buyers and revenue per event type."""
    v = valid_orders(spark, src_dir)
    agg = v.groupBy("event_type_main").agg(
        F.count_distinct("event_id").alias("events"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("tickets_count").alias("tickets"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum("revenue_rub").alias("revenue_rub"),
    )
    # One row per event type: the total is a window sum over those rows.
    return agg.withColumn("order_share", ratio(F.col("orders"), F.sum("orders").over(Window.partitionBy())))


EVENT_TYPE_DEMAND_SQL = VALID_ORDERS_CTE + """
SELECT event_type_main, count(DISTINCT event_id) AS events, count(*) AS orders, sum(tickets_count) AS tickets,
       count(DISTINCT user_id) AS buyers, sum(revenue_rub) AS revenue_rub, count(*) / (SELECT count(*) FROM v) AS order_share
FROM v GROUP BY 1
"""


def show_sell_through(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per show: seats on sale, tickets sold, the share of seats sold and the
    mean list price of a seat.

    Offers and orders are summed per show before they meet the show table.
    """
    offers = one_per_key(raw(spark, src_dir, "show_offers"), ["offer_id"])
    priced = F.when(F.col("price").isNotNull(), F.col("seats"))
    supply = offers.groupBy("event_id").agg(
        F.sum("seats").alias("seats"), ratio(F.sum(F.col("price") * F.col("seats")), F.sum(priced)).alias("list_price")
    )
    orders = one_per_key(raw(spark, src_dir, "ticket_orders").filter(F.col("revenue") >= 0), ["order_id"])
    demand = orders.groupBy("event_id").agg(F.sum("tickets_count").alias("tickets"))
    shows = raw(spark, src_dir, "shows").select("event_id", "event_type_main", "region_name")
    tickets = F.coalesce("tickets", F.lit(0)).cast("long")
    return shows.join(supply, "event_id", "left").join(demand, "event_id", "left").select(
        "event_id", "event_type_main", "region_name", "seats", tickets.alias("tickets"),
        ratio(tickets, F.col("seats")).alias("sell_through"), "list_price",
    )


SHOW_SELL_THROUGH_SQL = """
WITH f AS (SELECT DISTINCT ON (offer_id) * FROM show_offers),
s AS (SELECT event_id, sum(seats) AS seats, sum(price * seats) / nullif(sum(seats) FILTER (WHERE price IS NOT NULL), 0) AS list_price FROM f GROUP BY 1),
o AS (SELECT DISTINCT ON (order_id) * FROM ticket_orders WHERE revenue >= 0),
d AS (SELECT event_id, sum(tickets_count) AS tickets FROM o GROUP BY 1)
SELECT event_id, event_type_main, region_name, seats, coalesce(tickets, 0) AS tickets,
       coalesce(tickets, 0) / nullif(seats, 0) AS sell_through, list_price
FROM shows LEFT JOIN s USING (event_id) LEFT JOIN d USING (event_id)
"""


def monthly_demand_by_type(spark: SparkSession, src_dir: str) -> DataFrame:
    """Each event type's share of a month's orders."""
    v = valid_orders(spark, src_dir, roubles=False)
    agg = v.groupBy(month_start("created_dt_msk").alias("month"), "event_type_main").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("tickets_count").alias("tickets")
    )
    return agg.withColumn("share", ratio(F.col("orders"), F.sum("orders").over(Window.partitionBy("month"))))


MONTHLY_DEMAND_BY_TYPE_SQL = VALID_ORDERS_CTE + """,
a AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, event_type_main, count(*) AS orders,
             sum(tickets_count) AS tickets FROM v GROUP BY 1, 2)
SELECT *, orders / sum(orders) OVER (PARTITION BY month) AS share FROM a
"""


def average_check_by_month_device(spark: SparkSession, src_dir: str) -> DataFrame:
    """Average and median check, tickets per order and revenue per ticket per
    month and device, with an 'all' device subtotal."""
    v = valid_orders(spark, src_dir).withColumn("month", month_start("created_dt_msk"))
    agg = v.rollup("month", "device_type_canonical").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue_rub").alias("revenue_rub"),
        F.sum("tickets_count").alias("_tickets"),
        F.grouping("month").alias("_gm"),
        F.grouping("device_type_canonical").alias("_gd"),
    )
    device = F.when(F.col("_gd") == 1, F.lit("all")).otherwise(F.col("device_type_canonical"))
    # A month holds a large share of all orders: its median comes from
    # prefix counts of distinct checks rather than one task's buffer.
    # Each order counts under its device and under 'all'.
    both = v.select(
        "month", "revenue_rub",
        F.explode(F.array(F.col("device_type_canonical"), F.lit("all"))).alias("device"),
    )
    medians = exact_quantiles(both, "revenue_rub", [0.5], by=["month", "device"], names=["median_check"])
    out = agg.filter(F.col("_gm") == 0).withColumn("device", device).join(medians, ["month", "device"], "left")
    return out.select(
        "month", "device",
        "orders", "revenue_rub",
        ratio("revenue_rub", "orders").alias("avg_check"),
        "median_check",
        ratio("_tickets", "orders").alias("tickets_per_order"),
        ratio("revenue_rub", "_tickets").alias("revenue_per_ticket"),
    )


AVERAGE_CHECK_BY_MONTH_DEVICE_SQL = VALID_ORDERS_CTE + """,
m AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM v)
SELECT month, device_type_canonical AS device, count(*) AS orders, sum(revenue_rub) AS revenue_rub,
       sum(revenue_rub) / count(*) AS avg_check, quantile_cont(revenue_rub, 0.5) AS median_check,
       sum(tickets_count) / count(*) AS tickets_per_order, sum(revenue_rub) / sum(tickets_count) AS revenue_per_ticket
FROM m GROUP BY 1, 2
UNION ALL
SELECT month, 'all', count(*), sum(revenue_rub), sum(revenue_rub) / count(*), quantile_cont(revenue_rub, 0.5),
       sum(tickets_count) / count(*), sum(revenue_rub) / sum(tickets_count) FROM m GROUP BY 1
"""


def daily_user_activity(spark: SparkSession, src_dir: str) -> DataFrame:
    """Daily active, new and returning buyers, orders per buyer and check."""
    v = valid_orders(spark, src_dir).withColumn("day", F.to_date("created_dt_msk"))
    first = v.groupBy("user_id").agg(F.min("day").alias("day"))
    new = first.groupBy("day").agg(F.count(F.lit(1)).alias("new_users"))
    daily = v.groupBy("day").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue_rub").alias("_rev"),
    )
    j = daily.join(new, "day", "left").withColumn("new_users", F.coalesce("new_users", F.lit(0)).cast("long"))
    return j.select(
        "day", "active_users", "new_users",
        (F.col("active_users") - F.col("new_users")).alias("returning_users"),
        "orders", ratio("orders", "active_users").alias("orders_per_user"),
        ratio("_rev", "orders").alias("avg_check"),
    )


DAILY_USER_ACTIVITY_SQL = VALID_ORDERS_CTE + """,
f AS (SELECT user_id, min(order_date) AS day FROM v GROUP BY 1),
n AS (SELECT day, count(*) AS k FROM f GROUP BY 1),
d AS (SELECT order_date AS day, count(DISTINCT user_id) AS active_users, count(*) AS orders,
             sum(revenue_rub) AS rev FROM v GROUP BY 1)
SELECT d.day, active_users, coalesce(k, 0) AS new_users, active_users - coalesce(k, 0) AS returning_users,
       orders, orders / active_users AS orders_per_user, rev / orders AS avg_check
FROM d LEFT JOIN n USING (day)
"""


def _ranked_share(agg: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Rank over one row per key (regions, operators: a small dimension)."""
    return agg.withColumn("rank", F.row_number().over(Window.orderBy(*order, F.col(key).asc())))


def region_market_share(spark: SparkSession, src_dir: str) -> DataFrame:
    """Regions ranked by orders with their order and revenue shares."""
    v = valid_orders(spark, src_dir)
    agg = v.groupBy("region_name").agg(
        F.count_distinct("event_id").alias("events"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue_rub").alias("revenue_rub"),
    )
    out = _ranked_share(agg, "region_name", [F.col("orders").desc()])
    return out.select(
        "region_name", "rank", "events", "orders", "revenue_rub",
        ratio(F.col("orders"), F.sum("orders").over(Window.partitionBy())).alias("order_share"),
        ratio(F.col("revenue_rub"), F.sum("revenue_rub").over(Window.partitionBy())).alias("revenue_share"),
    )


REGION_MARKET_SHARE_SQL = VALID_ORDERS_CTE + """,
a AS (SELECT region_name, count(DISTINCT event_id) AS events, count(*) AS orders, sum(revenue_rub) AS revenue_rub FROM v GROUP BY 1)
SELECT region_name, CAST(row_number() OVER (ORDER BY orders DESC, region_name) AS INTEGER) AS rank, events, orders, revenue_rub,
       orders / (SELECT count(*) FROM v) AS order_share, revenue_rub / (SELECT sum(revenue_rub) FROM v) AS revenue_share FROM a
"""


def service_partner_ranking(spark: SparkSession, src_dir: str) -> DataFrame:
    """Ticket operators ranked by revenue, with events, orders and check."""
    v = valid_orders(spark, src_dir)
    agg = v.groupBy("service_name").agg(
        F.count_distinct("event_id").alias("events"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue_rub").alias("revenue_rub"),
    )
    out = _ranked_share(agg, "service_name", [F.col("revenue_rub").desc_nulls_last()])
    return out.select(
        "service_name", "rank", "events", "orders", "revenue_rub",
        ratio("revenue_rub", "orders").alias("avg_check"),
    )


SERVICE_PARTNER_RANKING_SQL = VALID_ORDERS_CTE + """,
a AS (SELECT service_name, count(DISTINCT event_id) AS events, count(*) AS orders, sum(revenue_rub) AS revenue_rub FROM v GROUP BY 1)
SELECT service_name, CAST(row_number() OVER (ORDER BY revenue_rub DESC NULLS LAST, service_name) AS INTEGER) AS rank,
       events, orders, revenue_rub, revenue_rub / orders AS avg_check FROM a
"""


def _user_orders(v: DataFrame, *carry: str) -> DataFrame:
    """Per user: order count and the first order (earliest time, then id)."""
    first = F.min(F.struct("created_dt_msk", "order_id", *carry)).alias("first")
    return v.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"), first)


def first_order_return_rates(spark: SparkSession, src_dir: str) -> DataFrame:
    """Share of buyers with 2+ and 5+ orders by traits of their first order."""
    v = valid_orders(spark, src_dir, roubles=False)
    dims = (("device", "device_type_canonical"), ("event_type", "event_type_main"),
            ("region", "region_name"), ("service", "service_name"))
    users = _user_orders(v, *[c for _, c in dims])
    long = users.select(
        "orders",
        F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(f"first.{c}").alias("value")) for d, c in dims])),
    )
    agg = long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("orders") >= 2).alias("users_2"),
        F.count_if(F.col("orders") >= 5).alias("users_5"),
    )
    return agg.select(
        "dimension", "value", "users", "users_2", ratio("users_2", "users").alias("share_2"),
        "users_5", ratio("users_5", "users").alias("share_5"),
    )


FIRST_ORDER_RETURN_RATES_SQL = VALID_ORDERS_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_dt_msk, order_id) AS rn,
             count(*) OVER (PARTITION BY user_id) AS n FROM v),
f AS (SELECT * FROM r WHERE rn = 1),
l AS (SELECT 'device' AS dimension, device_type_canonical AS value, n FROM f
      UNION ALL SELECT 'event_type', event_type_main, n FROM f
      UNION ALL SELECT 'region', region_name, n FROM f
      UNION ALL SELECT 'service', service_name, n FROM f)
SELECT dimension, value, count(*) AS users, count(*) FILTER (WHERE n >= 2) AS users_2,
       (count(*) FILTER (WHERE n >= 2)) / count(*) AS share_2, count(*) FILTER (WHERE n >= 5) AS users_5,
       (count(*) FILTER (WHERE n >= 5)) / count(*) AS share_5 FROM l GROUP BY 1, 2
"""


def ticket_buyer_profiles(spark: SparkSession, src_dir: str) -> DataFrame:
    """One row per buyer: traits of the first order, and orders, tickets, spend and pace since.

    Orders before a currency's first rate count but add nothing to the spend.
    """
    v = valid_orders(spark, src_dir)
    traits = {"first_device": "device_type_canonical", "first_event_type": "event_type_main",
              "first_region": "region_name", "first_service": "service_name"}
    users = v.groupBy("user_id").agg(
        F.min(F.struct("created_dt_msk", "order_id", *traits.values())).alias("first"),
        F.max("created_dt_msk").alias("last_ts"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("tickets_count").alias("tickets"),
        F.coalesce(F.sum("revenue_rub"), F.lit(0.0)).alias("revenue_rub"),
        F.count_distinct("event_type_main").alias("event_types"),
    )
    first_ts = F.col("first.created_dt_msk")
    between = F.datediff(F.to_date("last_ts"), F.to_date(first_ts))
    return users.select(
        "user_id", first_ts.alias("first_ts"), "last_ts", *[F.col(f"first.{c}").alias(name) for name, c in traits.items()],
        "orders", "tickets", "revenue_rub", "event_types",
        F.when(F.col("orders") > 1, between / (F.col("orders") - 1)).alias("mean_gap_days"),
    )


TICKET_BUYER_PROFILES_SQL = VALID_ORDERS_CTE + """,
f AS (SELECT DISTINCT ON (user_id) * FROM v ORDER BY user_id, created_dt_msk, order_id),
u AS (SELECT user_id, max(created_dt_msk) AS last_ts, count(*) AS orders, CAST(sum(tickets_count) AS BIGINT) AS tickets,
             coalesce(sum(revenue_rub), 0) AS revenue_rub, count(DISTINCT event_type_main) AS event_types FROM v GROUP BY 1)
SELECT user_id, f.created_dt_msk AS first_ts, last_ts, f.device_type_canonical AS first_device, f.event_type_main AS first_event_type,
       f.region_name AS first_region, f.service_name AS first_service, orders, u.tickets, u.revenue_rub, event_types,
       CASE WHEN orders > 1 THEN (CAST(last_ts AS DATE) - f.order_date) / (orders - 1) END AS mean_gap_days
FROM u JOIN f USING (user_id)
"""


def return_chances(orders: DataFrame, start: dt.date, within: int = 30, history: int = 90, prior: float = 5.0) -> DataFrame:
    """Each earlier buyer's chance of ordering within ``within`` days from ``start``, and whether they did.

    Buyers are told apart by how often they ordered in the last ``history`` days, in levels that double (0, 1-2, 3-6, ...).
    A level's chance is the share that returned in the ``within`` days before ``start``, among buyers who stood
    at that level when these days began; so nothing from ``start`` on is used. ``prior`` buyers with the
    overall share are added to each level, which steadies levels that few buyers reach.
    """
    age = F.datediff(F.lit(start), F.to_date("created_dt_msk"))  # 1 on the day before the start

    def level(since: int) -> Column:
        return F.length(F.bin(F.count_if((age > since) & (age <= since + history)) + 1))

    users = materialize(orders.filter(age > -within).groupBy("user_id").agg(
        F.count_if(age > 0).alias("orders"), F.max(age <= 0).alias("returned"), level(0).alias("level"),
        F.max(age > within).alias("_known"), F.max((age > 0) & (age <= within)).alias("_came"), level(within).alias("_level"),
    ))
    levels = users.filter("_known").groupBy(F.col("_level").alias("level")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_came").alias("_hits"))
    overall = levels.agg(((F.coalesce(F.sum("_hits"), F.lit(0)) + 0.5) / (F.coalesce(F.sum("_n"), F.lit(0)) + 1)).alias("share")).scalar()
    n, hits = (F.coalesce(F.col(c), F.lit(0)) for c in ("_n", "_hits"))
    return users.filter("orders > 0").join(levels, "level", "left").select(
        "user_id", "orders", "returned", ((hits + prior * overall) / (n + prior)).alias("return_chance"))


def buyer_return_scores(spark: SparkSession, src_dir: str, start: dt.date = dt.date(2025, 10, 1)) -> DataFrame:
    """Every buyer's chance of ordering again within 30 days of ``start``, learned from the orders before."""
    return return_chances(valid_orders(spark, src_dir, roubles=False), start)


def return_rate_by_first_check(spark: SparkSession, src_dir: str) -> DataFrame:
    """Return share and median days to the second order by first-order size.

    Only the first two orders of a user are kept, before any shuffle, so a
    prolific user is no hot spot. Users whose first order has no currency
    rate belong to no band and are left out.
    """
    v = valid_orders(spark, src_dir)
    order = F.row_number().over(Window.partitionBy("user_id").orderBy("created_dt_msk", "order_id"))
    two = v.select("user_id", "created_dt_msk", "order_id", "revenue_rub").withColumn("nth", order).filter("nth <= 2")
    day = F.to_date("created_dt_msk")
    users = two.groupBy("user_id").agg(
        F.max(F.when(F.col("nth") == 1, F.col("revenue_rub"))).alias("first_check"),
        (F.count(F.lit(1)) == 2).alias("returned"),
        F.when(F.count(F.lit(1)) == 2, F.datediff(F.max(day), F.min(day))).alias("days"),
    ).withColumn("band", _band(F.col("first_check"), FIRST_CHECK_BANDS)).filter("band is not null")
    agg = users.groupBy("band").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if("returned").alias("returned"),
        F.percentile("days", 0.5).alias("median_days"),
    )
    return agg.select("band", "users", "returned", ratio("returned", "users").alias("share_returned"), "median_days")


RETURN_RATE_BY_FIRST_CHECK_SQL = VALID_ORDERS_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_dt_msk, order_id) AS rn FROM v),
u AS (SELECT f.user_id, f.revenue_rub AS rub, date_diff('day', f.order_date, s.order_date) AS days, s.user_id IS NOT NULL AS ret
      FROM r f LEFT JOIN r s ON f.user_id = s.user_id AND s.rn = 2 WHERE f.rn = 1),
b AS (SELECT CASE WHEN rub < 100 THEN '0-100' WHEN rub < 500 THEN '100-500' WHEN rub < 1000 THEN '500-1000'
                  WHEN rub >= 1000 THEN '1000+' END AS band, * FROM u)
SELECT band, count(*) AS users, count(*) FILTER (WHERE ret) AS returned, (count(*) FILTER (WHERE ret)) / count(*) AS share_returned,
       quantile_cont(days, 0.5) AS median_days FROM b WHERE band IS NOT NULL GROUP BY band
"""


def device_check_test(
    spark: SparkSession, src_dir: str, since: dt.date = AUTUMN_START, alpha: float = 0.05
) -> DataFrame:
    """One-sided Mann-Whitney test: is an autumn mobile order's revenue
    higher than a desktop one's?"""
    v = valid_orders(spark, src_dir, since=since).filter(F.col("revenue_rub").isNotNull())
    mw = mann_whitney(
        v, "device_type_canonical", "revenue_rub", "mobile", "desktop", alternative="greater", medians=True
    )
    return mw.select(
        F.col("n_x").alias("n_a"), F.col("n_y").alias("n_b"),
        F.col("median_x").alias("median_a"), F.col("median_y").alias("median_b"),
        "u", "z", "p_value", (F.col("p_value") < alpha).alias("reject"),
    )


def device_orders_per_user_test(
    spark: SparkSession, src_dir: str, since: dt.date = AUTUMN_START, alpha: float = 0.05
) -> DataFrame:
    """One-sided Welch test: do autumn mobile buyers place more orders?"""
    v = valid_orders(spark, src_dir, roubles=False, since=since)
    users = _user_orders(v, "device_type_canonical").select(
        F.col("first.device_type_canonical").alias("device"), F.col("orders").cast("double").alias("orders")
    )
    return welch_ttest(users, "device", "orders", "mobile", "desktop", alternative="greater", alpha=alpha).select(
        "n_a", "n_b", "mean_a", "mean_b", "t", "df", "p_value", "reject"
    )


def check_change_decomposition(
    spark: SparkSession, src_dir: str, split: dt.date = AUTUMN_START
) -> DataFrame:
    """Split the change in average check between two periods into a mix
    effect (shifting order shares) and a rate effect (shifting checks) per
    event type (Kitagawa's decomposition; the effects sum to the change)."""
    v = valid_orders(spark, src_dir)
    per = (F.col("created_dt_msk") >= F.lit(split)).cast("int")
    agg = v.groupBy("event_type_main").agg(
        *[F.count_if(per == p).alias(f"_n{p}") for p in (0, 1)],
        *[F.sum(F.when(per == p, F.col("revenue_rub"))).alias(f"_r{p}") for p in (0, 1)],
    )
    everything = Window.partitionBy()
    w0 = ratio(F.col("_n0"), F.sum("_n0").over(everything))
    w1 = ratio(F.col("_n1"), F.sum("_n1").over(everything))
    c0_raw, c1_raw = ratio("_r0", "_n0"), ratio("_r1", "_n1")
    c0, c1 = F.coalesce(c0_raw, c1_raw), F.coalesce(c1_raw, c0_raw)
    out = agg.select(
        "event_type_main",
        F.coalesce(w0, F.lit(0.0)).alias("w0"), F.coalesce(w1, F.lit(0.0)).alias("w1"),
        c0.alias("c0"), c1.alias("c1"),
    )
    return out.withColumn(
        "mix_effect", (F.col("w1") - F.col("w0")) * (F.col("c0") + F.col("c1")) / 2
    ).withColumn("rate_effect", (F.col("c1") - F.col("c0")) * (F.col("w0") + F.col("w1")) / 2)


CHECK_CHANGE_DECOMPOSITION_SQL = VALID_ORDERS_CTE + """,
p AS (SELECT *, CASE WHEN created_dt_msk >= TIMESTAMP '2025-09-01' THEN 1 ELSE 0 END AS per FROM v),
a AS (SELECT event_type_main, count(*) FILTER (WHERE per = 0) AS n0, count(*) FILTER (WHERE per = 1) AS n1,
             sum(revenue_rub) FILTER (WHERE per = 0) AS r0, sum(revenue_rub) FILTER (WHERE per = 1) AS r1 FROM p GROUP BY 1),
b AS (SELECT event_type_main, n0 / (SELECT count(*) FROM p WHERE per = 0) AS w0, n1 / (SELECT count(*) FROM p WHERE per = 1) AS w1,
             coalesce(r0 / nullif(n0, 0), r1 / nullif(n1, 0)) AS c0, coalesce(r1 / nullif(n1, 0), r0 / nullif(n0, 0)) AS c1 FROM a)
SELECT *, (w1 - w0) * (c0 + c1) / 2 AS mix_effect, (c1 - c0) * (w0 + w1) / 2 AS rate_effect FROM b
"""


def demand_band_impact(spark: SparkSession, src_dir: str) -> DataFrame:
    """Shows banded by order count; users, orders per user and check per band."""
    v = valid_orders(spark, src_dir)
    shows = v.groupBy("event_id").agg(F.count(F.lit(1)).alias("_n")).select(
        "event_id", _band(F.col("_n"), DEMAND_BANDS).alias("band")
    )
    agg = v.join(shows, "event_id").groupBy("band").agg(
        F.count_distinct("event_id").alias("shows"),
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue_rub").alias("_rev"),
    )
    return agg.select(
        "band", "shows", "users", "orders", ratio("orders", "users").alias("orders_per_user"),
        ratio("_rev", "orders").alias("avg_check"),
        ratio(ratio("_rev", "orders"), ratio(F.sum("_rev").over(Window.partitionBy()), F.sum("orders").over(Window.partitionBy())))
        .alias("check_ratio"),
    )


DEMAND_BAND_IMPACT_SQL = VALID_ORDERS_CTE + """,
s AS (SELECT event_id, CASE WHEN count(*) < 10 THEN 'low' WHEN count(*) < 100 THEN 'mid' ELSE 'high' END AS band FROM v GROUP BY 1)
SELECT band, count(DISTINCT event_id) AS shows, count(DISTINCT user_id) AS users, count(*) AS orders,
       count(*) / count(DISTINCT user_id) AS orders_per_user, sum(revenue_rub) / count(*) AS avg_check,
       (sum(revenue_rub) / count(*)) / (SELECT sum(revenue_rub) / count(*) FROM v) AS check_ratio
FROM v JOIN s USING (event_id) GROUP BY band
"""


def buyer_cohort_retention(spark: SparkSession, src_dir: str) -> DataFrame:
    """Monthly cohorts of buyers (month of first valid order): per cohort and
    month since it, active buyers and their share of the cohort.

    Users are reduced to (user, month) pairs and their first month before
    the cohorts are counted, so a prolific buyer is one row per month.
    """
    v = valid_orders(spark, src_dir, roubles=False)
    months = v.select("user_id", month_start("created_dt_msk").alias("month")).distinct()
    first = months.groupBy("user_id").agg(F.min("month").alias("cohort"))
    j = months.join(first, "user_id").withColumn(
        "months_since", F.months_between("month", "cohort").cast("int")
    )
    agg = j.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    return agg.select(
        "cohort", "months_since", size.alias("cohort_users"), "active_users",
        ratio(F.col("active_users"), size).alias("retention"),
    )


BUYER_COHORT_RETENTION_SQL = VALID_ORDERS_CTE + """,
m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM v),
f AS (SELECT user_id, min(month) AS cohort FROM m GROUP BY 1),
a AS (SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS active_users
      FROM m JOIN f USING (user_id) GROUP BY 1, 2)
SELECT cohort, months_since, max(active_users) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort) AS cohort_users, active_users,
       active_users / max(active_users) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort) AS retention FROM a
"""


def event_city_concentration(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per region and month: orders, cities with orders, the top city by
    orders (ties to the first name), its share of the region's orders, and
    the change of that share from the region's previous calendar month.

    Orders are counted per (region, month, city) first, so the windows run
    over those few rows, not over orders.
    """
    v = valid_orders(spark, src_dir, roubles=False).withColumn("month", month_start("created_dt_msk"))
    per_city = v.groupBy("region_name", "month", "city_name").agg(F.count(F.lit(1)).alias("orders"))
    rm = Window.partitionBy("region_name", "month")
    top = F.row_number().over(rm.orderBy(F.col("orders").desc(), F.col("city_name").asc_nulls_last()))
    ranked = per_city.select(
        "region_name", "month", "city_name", "orders",
        F.sum("orders").over(rm).alias("region_orders"),
        F.count(F.lit(1)).over(rm).alias("cities"),
        top.alias("_r"),
    ).filter(F.col("_r") == 1)
    share = ratio("orders", "region_orders")
    by_month = Window.partitionBy("region_name").orderBy("month")
    prev_share = F.when(
        F.lag("month").over(by_month) == F.add_months("month", -1), F.lag(share).over(by_month)
    )
    out = ranked.select(
        "region_name", "month",
        F.col("region_orders").alias("orders"), "cities",
        F.col("city_name").alias("top_city"), F.col("orders").alias("top_city_orders"),
        share.alias("top_city_share"), prev_share.alias("prev_top_city_share"),
    )
    return out.withColumn("share_change", F.col("top_city_share") - F.col("prev_top_city_share"))


EVENT_CITY_CONCENTRATION_SQL = VALID_ORDERS_CTE + """,
c AS (SELECT region_name, CAST(date_trunc('month', order_date) AS DATE) AS month, city_name, count(*) AS orders FROM v GROUP BY 1, 2, 3),
r AS (SELECT *, sum(orders) OVER (PARTITION BY region_name, month) AS region_orders,
             count(*) OVER (PARTITION BY region_name, month) AS cities,
             row_number() OVER (PARTITION BY region_name, month ORDER BY orders DESC, city_name ASC NULLS LAST) AS rn FROM c),
t AS (SELECT region_name, month, region_orders AS orders, cities, city_name AS top_city, orders AS top_city_orders,
             orders / region_orders AS top_city_share FROM r WHERE rn = 1)
SELECT t.*, p.top_city_share AS prev_top_city_share, t.top_city_share - p.top_city_share AS share_change
FROM t LEFT JOIN t p ON p.region_name IS NOT DISTINCT FROM t.region_name AND p.month = t.month - INTERVAL 1 MONTH
"""


def organizer_ranking(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per show organizer: shows with orders, orders, buyers, revenue in
    roubles and its share of all revenue, ranked by revenue (ties to the
    first name, NULL last).

    The organizer list grows with the catalogue, so the ranking comes from
    the distributed ``row_positions``, never a single-partition window.
    """
    org = raw(spark, src_dir, "shows").select("event_id", "organizers")
    v = valid_orders(spark, src_dir).join(org, "event_id")
    agg = v.groupBy("organizers").agg(
        F.count_distinct("event_id").alias("shows"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum("revenue_rub").alias("revenue_rub"),
    )
    keyed = agg.select(
        "*",
        F.coalesce(-F.col("revenue_rub"), F.lit(float("inf"))).alias("_neg_rev"),
        F.col("organizers").isNull().alias("_null_name"),
    )
    ranked = row_positions(keyed, ["_neg_rev", "_null_name", "organizers"], name="rank")
    total = v.agg(F.sum("revenue_rub")).scalar()
    return ranked.select(
        "rank", "organizers", "shows", "orders", "buyers", "revenue_rub",
        ratio(F.col("revenue_rub"), total).alias("revenue_share"),
    )


ORGANIZER_RANKING_SQL = VALID_ORDERS_CTE + """,
j AS (SELECT v.*, s.organizers FROM v JOIN (SELECT event_id, organizers FROM shows) s USING (event_id)),
a AS (SELECT organizers, count(DISTINCT event_id) AS shows, count(*) AS orders, count(DISTINCT user_id) AS buyers,
             sum(revenue_rub) AS revenue_rub FROM j GROUP BY 1)
SELECT row_number() OVER (ORDER BY revenue_rub DESC NULLS LAST, organizers ASC NULLS LAST) AS rank, organizers, shows, orders, buyers,
       revenue_rub, revenue_rub / (SELECT sum(revenue_rub) FROM j) AS revenue_share FROM a
"""


def show_sellout_speed(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per event type: shows with orders, and the mean and median days from
    a show's first order to the day its orders reach half of its total, a
    demand signal beside plain order counts.

    Orders are first counted per show and day, so the running total per show
    is a window over at most one row per sale day, however many orders a
    single show has.
    """
    v = valid_orders(spark, src_dir, roubles=False)
    daily = v.groupBy("event_id", "event_type_main", F.to_date("created_dt_msk").alias("day")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    show = Window.partitionBy("event_id", "event_type_main")
    running = show.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = daily.select(
        "event_id", "event_type_main", "day",
        F.min("day").over(show).alias("_first"),
        F.sum("orders").over(running).alias("_cum"),
        F.sum("orders").over(show).alias("_total"),
    )
    per_show = marked.filter(F.col("_cum") * 2 >= F.col("_total")).groupBy("event_id", "event_type_main").agg(
        F.datediff(F.min("day"), F.min("_first")).alias("days_to_half")
    )
    agg = per_show.groupBy("event_type_main").agg(
        F.count(F.lit(1)).alias("shows"), F.avg("days_to_half").alias("mean_days_to_half")
    )
    return add_quantiles(agg, per_show, ["event_type_main"], [("median_days_to_half", "days_to_half", 0.5)])


SHOW_SELLOUT_SPEED_SQL = VALID_ORDERS_CTE + """,
d AS (SELECT event_id, event_type_main, order_date AS day, count(*) AS orders FROM v GROUP BY 1, 2, 3),
m AS (SELECT *, min(day) OVER w AS f, sum(orders) OVER (w ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
             sum(orders) OVER w AS t FROM d WINDOW w AS (PARTITION BY event_id, event_type_main)),
s AS (SELECT event_id, event_type_main, date_diff('day', min(f), min(day)) AS dh FROM m WHERE c * 2 >= t GROUP BY 1, 2)
SELECT event_type_main, count(*) AS shows, avg(dh) AS mean_days_to_half, quantile_cont(dh, 0.5) AS median_days_to_half FROM s GROUP BY 1
"""


def event_type_device_mix(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per event type and month: orders, orders placed on mobile and their
    share, for where the mobile channel matters most."""
    v = valid_orders(spark, src_dir, roubles=False)
    agg = v.groupBy("event_type_main", month_start("created_dt_msk").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("device_type_canonical") == "mobile").alias("mobile_orders"),
    )
    return agg.withColumn("mobile_share", ratio("mobile_orders", "orders"))


EVENT_TYPE_DEVICE_MIX_SQL = VALID_ORDERS_CTE + """
SELECT event_type_main, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
       count(*) FILTER (WHERE device_type_canonical = 'mobile') AS mobile_orders,
       (count(*) FILTER (WHERE device_type_canonical = 'mobile')) / count(*) AS mobile_share
FROM v GROUP BY 1, 2
"""


def operator_check_by_event_type(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per ticket operator and event type: orders, revenue in roubles, the
    average and the median check, for which operators sell dearer orders
    within the same kind of event."""
    v = valid_orders(spark, src_dir)
    keys = ["service_name", "event_type_main"]
    agg = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue_rub").alias("revenue_rub"))
    agg = agg.withColumn("avg_check", ratio("revenue_rub", "orders"))
    return add_quantiles(agg, v, keys, [("median_check", "revenue_rub", 0.5)])


OPERATOR_CHECK_BY_EVENT_TYPE_SQL = VALID_ORDERS_CTE + """
SELECT service_name, event_type_main, count(*) AS orders, sum(revenue_rub) AS revenue_rub,
       sum(revenue_rub) / count(*) AS avg_check, quantile_cont(revenue_rub, 0.5) AS median_check
FROM v GROUP BY 1, 2
"""


def age_limit_demand(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per age limit of the order's show and month: orders, buyers, revenue
    in roubles and average check, for family against adult demand."""
    v = valid_orders(spark, src_dir)
    agg = v.groupBy("age_limit", month_start("created_dt_msk").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum("revenue_rub").alias("revenue_rub"),
    )
    return agg.withColumn("avg_check", ratio("revenue_rub", "orders"))


AGE_LIMIT_DEMAND_SQL = VALID_ORDERS_CTE + """
SELECT age_limit, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders, count(DISTINCT user_id) AS buyers,
       sum(revenue_rub) AS revenue_rub, sum(revenue_rub) / count(*) AS avg_check
FROM v GROUP BY 1, 2
"""


def tickets_per_order_profile(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per event type: orders, mean and median tickets per order, and the
    shares of single-ticket orders and of group orders (four tickets or
    more), for who buys: individuals or groups."""
    v = valid_orders(spark, src_dir, roubles=False)
    t = F.col("tickets_count")
    agg = v.groupBy("event_type_main").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(t).alias("mean_tickets"),
        # Tickets per order are small whole numbers: a small value domain.
        F.percentile(t, 0.5).alias("median_tickets"),
        F.count_if(t == 1).alias("_single"),
        F.count_if(t >= 4).alias("_group"),
    )
    return agg.select(
        "event_type_main", "orders", "mean_tickets", "median_tickets",
        ratio("_single", "orders").alias("single_share"), ratio("_group", "orders").alias("group_share"),
    )


TICKETS_PER_ORDER_PROFILE_SQL = VALID_ORDERS_CTE + """
SELECT event_type_main, count(*) AS orders, avg(tickets_count) AS mean_tickets, quantile_cont(tickets_count, 0.5) AS median_tickets,
       (count(*) FILTER (WHERE tickets_count = 1)) / count(*) AS single_share,
       (count(*) FILTER (WHERE tickets_count >= 4)) / count(*) AS group_share
FROM v GROUP BY 1
"""


FORECAST_START, FORECAST_DAYS = dt.date(2025, 10, 1), 28


def event_demand_forecast(spark: SparkSession, src_dir: str, start: dt.date = FORECAST_START, days: int = FORECAST_DAYS) -> DataFrame:
    """Expected orders per event type and day for four weeks, beside the
    actual orders and those of the same weekday in the last week before.

    Orders are counted per type and day first; the forecast sees only those few rows.
    """
    day = F.to_date("created_dt_msk")
    daily = materialize(valid_orders(spark, src_dir, roubles=False).filter(day < F.date_add(F.lit(start), days)).groupBy(
        "event_type_main", day.alias("day")).agg(F.count(F.lit(1)).alias("orders")))
    forecast = weekly_forecast(daily, "event_type_main", "day", "orders", start, days)
    week_before = F.date_sub(F.lit(start), 7 - F.pmod(F.datediff("day", F.lit(start)), F.lit(7)))
    last = daily.select("event_type_main", F.col("day").alias("_same"), F.col("orders").alias("last_week"))
    out = forecast.withColumn("_same", week_before).join(daily, ["event_type_main", "day"], "left").join(last, ["event_type_main", "_same"], "left")
    return out.select(
        "event_type_main", "day", F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("last_week", F.lit(0)).alias("last_week"), "forecast")


ORDER_TABLE_COLUMNS = [
    "order_id", "order_month", "created_dt_msk", "user_id", "event_id", "tickets_count", "revenue", "total", "delivery"]


def update_order_table(delivery: DataFrame, table_dir: str) -> DataFrame:
    """Bring the stored order table up to date with a delivery of new, late
    and cancelled orders, and return it.

    ``delivery`` holds orders and a column ``delivery`` that tells which one they came with. The table is kept by month
    of creation; months without delivered orders are neither read nor written.
    """
    rows = delivery.withColumn("order_month", month_start("created_dt_msk")).select(*ORDER_TABLE_COLUMNS)
    merge_rows(rows, table_dir, ["order_id"], "order_month")
    return read_versions(delivery.sparkSession, table_dir, rows.schema).select(*ORDER_TABLE_COLUMNS)
