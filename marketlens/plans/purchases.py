"""Players and in-game purchases: who buys game currency, how traits go
with paying, and how actively players buy items.

Transactions may be delivered more than once with the same id; every job
counts a transaction once (``dropDuplicates`` on the id, combined map-side).
Buyers are heavily skewed, so per-player totals are always aggregated before
they meet the players table, and one hot item never forces its rows into a
single task: its counts are partial aggregates and its quantiles sketches.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import (
    add_quantiles, attach_by, band, contingency_chi2, exact_quantiles, frequent_sequences, one_per_key, ordered_offsets, penalised_odds,
    segmented, welch_ttest,
)
from marketlens.plans.common import month_start, ratio, raw, write_clean_and_quarantine
from marketlens.session import materialize

# The item whose share of each day's purchases daily_purchase_activity tracks.
HOT_ITEM_CODE = 6010
# A frequent buyer has at least this many purchases.
FREQUENT_MIN_PURCHASES = 25
FREQUENCY_SEGMENTS = ("high", "moderate", "low")
# Purchases that a task tells apart at most, about, beside those of the tasks there always are.
TASK_PURCHASES = 250_000
# Groups that items are dealt into to count pairs. More groups shuffle each item more often, fewer leave more counts to add up.
ITEM_GROUPS = 6
# Pairs of items that a task counts, at most on average.
TASK_PAIRS = 10_000_000
PAYER_ATTRIBUTES = ("race", "character_class", "server")


def _transactions(spark: SparkSession, src_dir: str) -> DataFrame:
    return one_per_key(raw(spark, src_dir, "item_purchases"), ["transaction_id"])


def _paid(spark: SparkSession, src_dir: str) -> DataFrame:
    """Transactions with a positive amount, each once.

    Copies of a transaction are identical, so the amount filter runs before
    the deduplication and is pushed into the Parquet scan.
    """
    paid = raw(spark, src_dir, "item_purchases").filter(F.col("amount") > 0)
    return one_per_key(paid, ["transaction_id"])


def _players(spark: SparkSession, src_dir: str) -> DataFrame:
    return raw(spark, src_dir, "players")


def _is_payer() -> Column:
    return F.col("payer") == 1


CLEAN_COLUMNS = [
    "transaction_id", "player_id", "purchase_ts", "purchase_date", "purchase_month",
    "item_code", "amount", "seller_id",
]


def clean_purchases(purchases: DataFrame, players: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One row per transaction; zero-amount and orphan purchases go to the
    quarantine with a ``reason``. Returns (clean, quarantine, tagged), where
    ``tagged`` is the common parent of the two."""
    known = players.select("player_id", F.lit(True).alias("_known"))
    tx = one_per_key(purchases, ["transaction_id"]).join(known, "player_id", "left")
    reason = (
        F.when(F.col("amount") <= 0, F.lit("non-positive amount"))
        .when(F.col("_known").isNull(), F.lit("unknown player"))
    )
    tagged = tx.withColumn("reason", reason)
    quarantine = tagged.filter(F.col("reason").isNotNull()).drop("_known")
    clean = tagged.filter(F.col("reason").isNull()).select(
        "transaction_id", "player_id", "purchase_ts",
        F.to_date("purchase_ts").alias("purchase_date"),
        month_start("purchase_ts").alias("purchase_month"),
        "item_code", "amount", "seller_id",
    )
    return clean, quarantine, tagged


def item_purchases_ingest(spark: SparkSession, src_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean purchase table partitioned by month, and its quarantine."""
    clean, quarantine, tagged = clean_purchases(raw(spark, src_dir, "item_purchases"), _players(spark, src_dir))
    return write_clean_and_quarantine(
        spark, "item_purchases", clean, quarantine, out_dir, partition_by=("purchase_month",), shared=tagged
    )


ITEM_PURCHASES_INGEST_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM item_purchases)
SELECT transaction_id, player_id, purchase_ts, CAST(purchase_ts AS DATE) AS purchase_date,
       CAST(date_trunc('month', purchase_ts) AS DATE) AS purchase_month, item_code, amount, seller_id
FROM t WHERE amount > 0 AND player_id IN (SELECT player_id FROM players)
"""


def _payer_counts(df: DataFrame, *by: Column | str) -> DataFrame:
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("players"), F.count_if(_is_payer()).alias("payers")
    ).withColumn("payer_share", ratio("payers", "players"))


def payer_share_overall(spark: SparkSession, src_dir: str) -> DataFrame:
    """Players, payers and the payer share over all players."""
    return _payer_counts(_players(spark, src_dir))


PAYER_SHARE_OVERALL_SQL = """
SELECT count(*) AS players, count(*) FILTER (WHERE payer = 1) AS payers,
       (count(*) FILTER (WHERE payer = 1)) / nullif(count(*), 0) AS payer_share FROM players
"""


def payer_share_by_race(spark: SparkSession, src_dir: str) -> DataFrame:
    """Payer share per character race."""
    return _payer_counts(_players(spark, src_dir), "race")


PAYER_SHARE_BY_RACE_SQL = """
SELECT race, count(*) AS players, count(*) FILTER (WHERE payer = 1) AS payers,
       (count(*) FILTER (WHERE payer = 1)) / count(*) AS payer_share FROM players GROUP BY race
"""


def payer_share_by_class(spark: SparkSession, src_dir: str) -> DataFrame:
    """Payer share per class and server, with an 'all' server subtotal."""
    p = _players(spark, src_dir)
    agg = p.rollup("character_class", "server").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(_is_payer()).alias("payers"),
        F.grouping("character_class").alias("_gc"),
        F.grouping("server").alias("_gs"),
    )
    return agg.filter(F.col("_gc") == 0).select(
        "character_class",
        F.when(F.col("_gs") == 1, F.lit("all")).otherwise(F.col("server")).alias("server"),
        "players", "payers", ratio("payers", "players").alias("payer_share"),
    )


PAYER_SHARE_BY_CLASS_SQL = """
SELECT character_class, server, count(*) AS players, count(*) FILTER (WHERE payer = 1) AS payers,
       (count(*) FILTER (WHERE payer = 1)) / count(*) AS payer_share FROM players GROUP BY 1, 2
UNION ALL
SELECT character_class, 'all', count(*), count(*) FILTER (WHERE payer = 1),
       (count(*) FILTER (WHERE payer = 1)) / count(*) FROM players GROUP BY 1
"""


# Character level bands, [low, high): "1-9" up to "50-59", then "60+".
LEVEL_EDGES = (10, 20, 30, 40, 50, 60)
LEVEL_LABELS = ("1-9", "10-19", "20-29", "30-39", "40-49", "50-59", "60+")


def payer_level_profile(spark: SparkSession, src_dir: str) -> DataFrame:
    """Payer share per band of character level, with each band's share of
    all players and mean level: whether players who level up pay more."""
    p = _players(spark, src_dir).withColumn("level_band", band(F.col("level"), LEVEL_EDGES, LEVEL_LABELS))
    agg = p.groupBy("level_band").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(_is_payer()).alias("payers"),
        F.avg("level").alias("mean_level"),
    )
    # A handful of band rows: the all-band total is a window over them.
    total = F.sum("players").over(Window.partitionBy())
    return agg.select(
        "level_band", "players", "payers",
        ratio("payers", "players").alias("payer_share"),
        ratio(F.col("players"), total).alias("player_share"),
        "mean_level",
    )


PAYER_LEVEL_PROFILE_SQL = """
WITH b AS (SELECT CASE WHEN level IS NULL THEN 'unknown' WHEN level < 10 THEN '1-9' WHEN level < 20 THEN '10-19'
                       WHEN level < 30 THEN '20-29' WHEN level < 40 THEN '30-39' WHEN level < 50 THEN '40-49'
                       WHEN level < 60 THEN '50-59' ELSE '60+' END AS level_band, level, payer FROM players),
a AS (SELECT level_band, count(*) AS players, count(*) FILTER (WHERE payer = 1) AS payers, avg(level) AS mean_level FROM b GROUP BY 1)
SELECT level_band, players, payers, payers / players AS payer_share, players / sum(players) OVER () AS player_share, mean_level FROM a
"""


def server_payer_trend(spark: SparkSession, src_dir: str) -> DataFrame:
    """Payer share per server and month of registration, for whether players
    who joined a server later convert better or worse."""
    p = _players(spark, src_dir).withColumn("registered_month", month_start("registered_on"))
    return _payer_counts(p, "server", "registered_month")


SERVER_PAYER_TREND_SQL = """
SELECT server, CAST(date_trunc('month', registered_on) AS DATE) AS registered_month, count(*) AS players,
       count(*) FILTER (WHERE payer = 1) AS payers, (count(*) FILTER (WHERE payer = 1)) / count(*) AS payer_share
FROM players GROUP BY 1, 2
"""


def payer_attribute_chi2(spark: SparkSession, src_dir: str) -> DataFrame:
    """Chi-square test of independence of paying from race, class and server."""
    p = _players(spark, src_dir)
    long = p.select(
        "payer",
        F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in PAYER_ATTRIBUTES])),
    )
    t = contingency_chi2(long, "value", "payer", by=["attribute"])
    return t.select(
        "attribute", F.col("n_rows").alias("n_values"), "n", "chi2",
        (F.col("n_rows") - 1).cast("long").alias("dof"), "p_value", "cramers_v", "min_expected",
    )


def payer_trait_odds(spark: SparkSession, src_dir: str) -> DataFrame:
    """How race, class, server and level each go with being a payer when the
    other traits are held equal: players, payers and odds ratio per value.

    Simple shares mix the traits up: a race may only look keen to pay because it is played on
    certain servers. The odds come from a logistic regression on counts per combination of traits.
    An odds ratio above 1 means more payers than the trait's average; that of level holds for ten levels more.
    """
    combos = materialize(_players(spark, src_dir).groupBy(*PAYER_ATTRIBUTES, (F.col("level") / 10).alias("level")).agg(
        F.count(F.lit(1)).alias("players"), F.count_if(_is_payer()).alias("payers")))
    effects = penalised_odds(combos, "players", "payers", PAYER_ATTRIBUTES, ["level"]) or {}
    odds = spark.createDataFrame(
        [(trait, value, math.exp(e)) for (trait, value), e in effects.items()], "trait string, value string, odds_ratio double")
    traits = [F.struct(F.lit(t).alias("trait"), F.col(t).alias("value")) for t in PAYER_ATTRIBUTES]
    long = combos.select("players", "payers", F.inline(F.array(*traits, F.struct(F.lit("level").alias("trait"), F.lit(None).cast("string").alias("value")))))
    counts = long.groupBy("trait", "value").agg(F.sum("players").alias("players"), F.sum("payers").alias("payers"))
    return attach_by(counts, odds, ["trait", "value"]).select(
        "trait", F.when(F.col("trait") == "level", F.lit("+10")).otherwise(F.col("value")).alias("value"), "players", "payers", "odds_ratio")


def purchase_amount_stats(spark: SparkSession, src_dir: str) -> DataFrame:
    """Distribution of purchase amounts, zeros included, and zero purchases."""
    tx = _transactions(spark, src_dir)
    # The median spans the whole (largest) table: computed from prefix counts
    # of distinct amounts, not in one task.
    median = exact_quantiles(tx, "amount", [0.5], names=["m"]).select("m").scalar()
    return tx.agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("amount").alias("total_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.avg("amount").alias("mean_amount"),
        median.alias("median_amount"),
        F.stddev_samp("amount").alias("stddev_amount"),
        F.count_if(F.col("amount") == 0).alias("zero_purchases"),
    ).withColumn("zero_share", ratio("zero_purchases", "purchases"))


PURCHASE_AMOUNT_STATS_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM item_purchases)
SELECT count(*) AS purchases, sum(amount) AS total_amount, min(amount) AS min_amount,
       max(amount) AS max_amount, avg(amount) AS mean_amount, quantile_cont(amount, 0.5) AS median_amount,
       stddev_samp(amount) AS stddev_amount, count(*) FILTER (WHERE amount = 0) AS zero_purchases,
       (count(*) FILTER (WHERE amount = 0)) / count(*) AS zero_share FROM t
"""


def zero_amount_items(spark: SparkSession, src_dir: str) -> DataFrame:
    """Items bought for a zero amount, with the share of such purchases."""
    tx = _transactions(spark, src_dir)
    zero = F.col("amount") == 0
    agg = tx.groupBy("item_code").agg(
        F.count_if(zero).alias("zero_purchases"),
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct(F.when(zero, F.col("player_id"))).alias("zero_buyers"),
    )
    return agg.filter(F.col("zero_purchases") > 0).select(
        "item_code", "zero_purchases", "purchases",
        ratio("zero_purchases", "purchases").alias("zero_share"), "zero_buyers",
    )


ZERO_AMOUNT_ITEMS_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM item_purchases)
SELECT item_code, count(*) FILTER (WHERE amount = 0) AS zero_purchases, count(*) AS purchases,
       (count(*) FILTER (WHERE amount = 0)) / count(*) AS zero_share,
       count(DISTINCT player_id) FILTER (WHERE amount = 0) AS zero_buyers
FROM t GROUP BY item_code HAVING count(*) FILTER (WHERE amount = 0) > 0
"""


def item_popularity(spark: SparkSession, src_dir: str) -> DataFrame:
    """Items ranked by purchases, with purchase and buyer shares.

    The purchase total is a sum over the item rows and the buyer total a
    scalar subquery (distinct buyers do not add up over items). The rank is
    a window over one row per item (the catalogue), not over purchases.
    """
    tx = _paid(spark, src_dir)
    total_buyers = tx.agg(F.count_distinct("player_id")).scalar()
    agg = tx.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("player_id").alias("buyers")
    )
    rank = F.row_number().over(Window.orderBy(F.col("purchases").desc(), F.col("item_code").asc()))
    return agg.select(
        "item_code", rank.alias("rank"), "purchases",
        ratio(F.col("purchases"), F.sum("purchases").over(Window.partitionBy())).alias("purchase_share"),
        "buyers", ratio(F.col("buyers"), total_buyers).alias("buyer_share"),
    )


ITEM_POPULARITY_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM item_purchases WHERE amount > 0),
a AS (SELECT item_code, count(*) AS purchases, count(DISTINCT player_id) AS buyers FROM t GROUP BY 1)
SELECT item_code, CAST(row_number() OVER (ORDER BY purchases DESC, item_code) AS INTEGER) AS rank, purchases,
       purchases / (SELECT count(*) FROM t) AS purchase_share, buyers,
       buyers / (SELECT count(DISTINCT player_id) FROM t) AS buyer_share FROM a
"""


def _common_buyers(baskets: DataFrame) -> DataFrame:
    """Buyers in common for every pair of items that has any: item_code < other_item, common_buyers.

    Pairs far outnumber the items they are made of, so the items are shuffled: the catalogue
    is dealt into groups, and a task gets what players have of two groups and counts the pairs
    between them. With many pairs the players are dealt into slices too, whose counts are added up.
    """
    n = F.size("items").cast("double")
    pairs = baskets.agg(F.sum(n * (n - 1) / 2)).first()[0] or 0
    slice_tasks = ITEM_GROUPS * (ITEM_GROUPS + 1) // 2
    slices = math.ceil(pairs / slice_tasks / TASK_PAIRS) or 1

    in_group = lambda k: F.filter("items", lambda item: F.pmod(F.hash(item), F.lit(ITEM_GROUPS)) == k)
    dealt = baskets.select(
        F.pmod(F.hash("player_id"), F.lit(slices)).alias("slice"),
        F.transform(F.sequence(F.lit(0), F.lit(ITEM_GROUPS - 1)), in_group).alias("groups"))
    met = dealt.select("*", F.posexplode("groups").alias("x", "items")).filter("size(items) > 0").select(
        "slice", "x", "items", F.posexplode("groups").alias("y", "others")).filter(
        "x < y AND size(others) > 0 OR x = y AND size(items) > 1")
    task = F.expr("CAST(y * (y + 1) / 2 + x AS INT)") * slices + F.col("slice")
    met = met.select(task.alias("task"), F.expr("x = y").alias("same"), "items", "others").repartitionById(slice_tasks * slices, "task")

    made = met.select("task", "same", "others", F.explode("items").alias("item")).select(
        "task", "same", "item", F.explode("others").alias("other")).filter("NOT same OR item < other")
    counts = made.groupBy("task", "item", "other").agg(F.count(F.lit(1)).alias("common_buyers")).select(
        F.least("item", "other").alias("item_code"), F.greatest("item", "other").alias("other_item"), "common_buyers")
    if slices == 1:
        return counts
    return counts.groupBy("item_code", "other_item").agg(F.sum("common_buyers").alias("common_buyers"))


def item_cross_buyers(spark: SparkSession, src_dir: str) -> DataFrame:
    """For each ordered pair of items, the share of one item's buyers who
    also bought the other.

    Purchases are first reduced to the different items of each player, so a player
    meets at most the catalogue, however much they buy. Each pair is counted in one
    direction and turned round afterwards.
    """
    baskets = materialize(
        _paid(spark, src_dir).select("player_id", "item_code").dropna().groupBy("player_id").agg(F.collect_set("item_code").alias("items"))
    )
    pairs = _common_buyers(baskets)
    turn = F.array(
        F.struct("item_code", "other_item", "common_buyers"),
        F.struct(F.col("other_item").alias("item_code"), F.col("item_code").alias("other_item"), "common_buyers"),
    )
    buyers = baskets.select(F.explode("items").alias("item_code")).groupBy("item_code").agg(F.count(F.lit(1)).alias("buyers"))
    return pairs.select(F.inline(turn)).join(buyers, "item_code").select(
        "item_code", "other_item", "buyers", "common_buyers", ratio("common_buyers", "buyers").alias("share")
    )


ITEM_CROSS_BUYERS_SQL = """
WITH b AS (SELECT DISTINCT player_id, item_code FROM item_purchases WHERE amount > 0 AND player_id IS NOT NULL),
n AS (SELECT item_code, count(*) AS buyers FROM b GROUP BY 1)
SELECT x.item_code, y.item_code AS other_item, any_value(n.buyers) AS buyers, count(*) AS common_buyers, count(*) / any_value(n.buyers) AS share
FROM b x JOIN b y ON x.player_id = y.player_id AND x.item_code <> y.item_code JOIN n ON n.item_code = x.item_code GROUP BY 1, 2
"""


def seller_purchase_share(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per item: paid purchases, how many were bought from another player
    (a seller is named) and their share of purchases and of the amount."""
    tx = _paid(spark, src_dir)
    sold = F.col("seller_id").isNotNull()
    agg = tx.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(sold).alias("seller_purchases"),
        F.sum("amount").alias("amount"),
        F.sum(F.when(sold, F.col("amount"))).alias("_seller_amount"),
    )
    return agg.select(
        "item_code", "purchases", "seller_purchases",
        ratio("seller_purchases", "purchases").alias("seller_share"),
        "amount", ratio(F.coalesce("_seller_amount", F.lit(0.0)), F.col("amount")).alias("seller_amount_share"),
    )


SELLER_PURCHASE_SHARE_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM item_purchases WHERE amount > 0)
SELECT item_code, count(*) AS purchases, count(seller_id) AS seller_purchases, count(seller_id) / count(*) AS seller_share,
       sum(amount) AS amount, coalesce(sum(amount) FILTER (WHERE seller_id IS NOT NULL), 0) / nullif(sum(amount), 0) AS seller_amount_share
FROM t GROUP BY 1
"""


REPEAT_DAYS = 30


def item_repeat_purchase_rate(spark: SparkSession, src_dir: str, days: int = REPEAT_DAYS) -> DataFrame:
    """Per item: buyers, and the share who buy it again within ``days`` days
    of their first paid purchase of it (a second purchase on the first day
    counts), to tell habit items from one-off ones.

    Purchases are first counted per (player, item, day); the first day per
    (player, item) is an aggregate joined back to those daily rows, so a
    heavy buyer of one item costs at most one row per day.
    """
    daily = _paid(spark, src_dir).groupBy("player_id", "item_code", F.to_date("purchase_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    first = daily.groupBy("player_id", "item_code").agg(F.min("day").alias("_first"))
    j = daily.join(first, ["player_id", "item_code"])
    again = ((F.col("day") == F.col("_first")) & (F.col("n") > 1)) | (
        (F.col("day") > F.col("_first")) & (F.col("day") <= F.date_add("_first", days))
    )
    per_buyer = j.groupBy("player_id", "item_code").agg(F.bool_or(again).alias("_repeat"))
    agg = per_buyer.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if("_repeat").alias("repeat_buyers")
    )
    return agg.withColumn("repeat_rate", ratio("repeat_buyers", "buyers"))


ITEM_REPEAT_PURCHASE_RATE_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM item_purchases WHERE amount > 0),
d AS (SELECT player_id, item_code, CAST(purchase_ts AS DATE) AS day, count(*) AS n FROM t GROUP BY 1, 2, 3),
f AS (SELECT player_id, item_code, min(day) AS fd FROM d GROUP BY 1, 2),
b AS (SELECT player_id, item_code,
             bool_or((day = fd AND n > 1) OR (day > fd AND day <= fd + INTERVAL 30 DAY)) AS r
      FROM d JOIN f USING (player_id, item_code) GROUP BY 1, 2)
SELECT item_code, count(*) AS buyers, count(*) FILTER (WHERE r) AS repeat_buyers,
       (count(*) FILTER (WHERE r)) / count(*) AS repeat_rate FROM b GROUP BY 1
"""


def purchase_hour_profile(spark: SparkSession, src_dir: str) -> DataFrame:
    """Paid purchases, buyers and amount by weekday (1 = Monday) and hour of
    day, with each slot's share of all purchases, for when to run in-game
    offers."""
    tx = _paid(spark, src_dir)
    agg = tx.groupBy(
        (F.weekday("purchase_ts") + 1).alias("weekday"), F.hour("purchase_ts").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("player_id").alias("buyers"),
        F.sum("amount").alias("amount"),
    )
    # At most 7 x 24 slot rows: the all-slot total is a window over them.
    return agg.withColumn("purchase_share", ratio(F.col("purchases"), F.sum("purchases").over(Window.partitionBy())))


PURCHASE_HOUR_PROFILE_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM item_purchases WHERE amount > 0),
a AS (SELECT CAST(isodow(purchase_ts) AS INTEGER) AS weekday, CAST(hour(purchase_ts) AS INTEGER) AS hour, count(*) AS purchases,
             count(DISTINCT player_id) AS buyers, sum(amount) AS amount FROM t GROUP BY 1, 2)
SELECT *, purchases / sum(purchases) OVER () AS purchase_share FROM a
"""


def item_price_dispersion(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per item: paid purchases, quartiles of the amount paid and the share
    of purchases above three times the item's median, to spot mispriced or
    abused items. Quartiles are exact and spread over tasks, so the hot item
    (a tenth of all rows) is not gathered in one task; the medians, one row
    per item, are then joined back to the purchases."""
    tx = _paid(spark, src_dir).select("item_code", "amount")
    agg = tx.groupBy("item_code").agg(F.count(F.lit(1)).alias("purchases"))
    specs = [("q1", "amount", 0.25), ("median_amount", "amount", 0.5), ("q3", "amount", 0.75)]
    q = add_quantiles(agg, tx, ["item_code"], specs)
    high = attach_by(tx, q.select("item_code", "median_amount"), ["item_code"]).groupBy("item_code").agg(
        F.count_if(F.col("amount") > 3 * F.col("median_amount")).alias("_high")
    )
    return attach_by(q, high, ["item_code"]).select(
        "item_code", "purchases", "q1", "median_amount", "q3", ratio("_high", "purchases").alias("high_share")
    )


ITEM_PRICE_DISPERSION_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM item_purchases WHERE amount > 0),
q AS (SELECT item_code, count(*) AS purchases, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median_amount,
             quantile_cont(amount, 0.75) AS q3 FROM t GROUP BY 1),
h AS (SELECT q.item_code, count(*) FILTER (WHERE t.amount > 3 * q.median_amount) AS h
      FROM t JOIN q ON t.item_code IS NOT DISTINCT FROM q.item_code GROUP BY 1)
SELECT q.*, h.h / q.purchases AS high_share FROM q JOIN h ON q.item_code IS NOT DISTINCT FROM h.item_code
"""


def cohort_purchase_value(spark: SparkSession, src_dir: str) -> DataFrame:
    """The value curve of buyers: per cohort (month of a player's first paid
    purchase) and week since that purchase, the cohort's buyers, the amount
    spent that week and the cumulative amount per buyer so far.

    Purchases are summed per (player, day) before the first day is joined
    back, so a heavy buyer costs at most one row per day; the running total
    is a window over (cohort, week) rows only.
    """
    daily = _paid(spark, src_dir).groupBy("player_id", F.to_date("purchase_ts").alias("day")).agg(
        F.sum("amount").alias("_a")
    )
    first = daily.groupBy("player_id").agg(F.min("day").alias("_fd"))
    cohorts = first.groupBy(month_start("_fd").alias("cohort")).agg(F.count(F.lit(1)).alias("buyers"))
    j = daily.join(first, "player_id")
    weekly = j.groupBy(
        month_start("_fd").alias("cohort"), F.floor(F.datediff("day", "_fd") / 7).cast("int").alias("week")
    ).agg(F.sum("_a").alias("amount"))
    run = Window.partitionBy("cohort").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = weekly.join(cohorts, "cohort")
    return out.select(
        "cohort", "week", "buyers", "amount", ratio(F.sum("amount").over(run), F.col("buyers")).alias("cum_amount_per_buyer")
    )


COHORT_PURCHASE_VALUE_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM item_purchases WHERE amount > 0),
d AS (SELECT player_id, CAST(purchase_ts AS DATE) AS day, sum(amount) AS a FROM t GROUP BY 1, 2),
f AS (SELECT player_id, min(day) AS fd FROM d GROUP BY 1),
c AS (SELECT CAST(date_trunc('month', fd) AS DATE) AS cohort, count(*) AS buyers FROM f GROUP BY 1),
w AS (SELECT CAST(date_trunc('month', f.fd) AS DATE) AS cohort, CAST(floor(date_diff('day', f.fd, d.day) / 7) AS INTEGER) AS week,
             sum(a) AS amount FROM d JOIN f USING (player_id) GROUP BY 1, 2)
SELECT w.cohort, w.week, c.buyers, w.amount,
       sum(w.amount) OVER (PARTITION BY w.cohort ORDER BY w.week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / c.buyers AS cum_amount_per_buyer
FROM w JOIN c USING (cohort)
"""


def _per_player(spark: SparkSession, src_dir: str) -> DataFrame:
    """Paid purchases aggregated to one row per player (before any join).

    The distinct counts hold every purchase of a task several times, so the number of tasks grows with the purchases.
    """
    paid = raw(spark, src_dir, "item_purchases").filter(F.col("amount") > 0)
    tasks = spark.sparkContext.defaultParallelism + paid.count() // TASK_PURCHASES
    tx = one_per_key(paid.repartition(tasks, "transaction_id"), ["transaction_id"])
    return tx.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("amount").alias("total_amount"),
        F.min("purchase_ts").alias("first_ts"),
        F.max("purchase_ts").alias("last_ts"),
        F.count_distinct(F.to_date("purchase_ts")).alias("active_days"),
        F.count_distinct("item_code").alias("distinct_items"),
    )


def payer_purchase_gap(spark: SparkSession, src_dir: str, alpha: float = 0.05) -> DataFrame:
    """Paid purchases and amount per player, payers (real-money buyers)
    against non-payers, with Welch's two-sided t test per metric: whether
    players who buy currency also spend more of it in the game. Players
    without purchases count with zeros."""
    per = _paid(spark, src_dir).groupBy("player_id").agg(
        F.count(F.lit(1)).cast("double").alias("purchases"), F.sum("amount").alias("amount")
    )
    j = _players(spark, src_dir).select("player_id", "payer").join(per, "player_id", "left")
    long = j.select(
        "payer",
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.coalesce(m, F.lit(0.0)).alias("value")) for m in ("purchases", "amount")
        ])),
    )
    w = welch_ttest(long, "payer", "value", 1, 0, by=["metric"], alpha=alpha)
    return w.select(
        "metric", F.col("n_a").alias("payers"), F.col("n_b").alias("non_payers"),
        F.col("mean_a").alias("mean_payers"), F.col("mean_b").alias("mean_non_payers"),
        (F.col("mean_a") - F.col("mean_b")).alias("diff"), "t", "df", "p_value", "reject",
    )


def race_purchase_activity(spark: SparkSession, src_dir: str) -> DataFrame:
    """Buying activity per race: buyers, paying buyers, purchases and spend."""
    players = _players(spark, src_dir)
    per = _per_player(spark, src_dir).select("player_id", "purchases", "total_amount")
    joined = players.select("player_id", "race", "payer").join(per, "player_id", "left")
    buyer = F.col("purchases").isNotNull()
    agg = joined.groupBy("race").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(buyer).alias("buyers"),
        F.count_if(buyer & _is_payer()).alias("paying_buyers"),
        F.sum("purchases").alias("_purchases"),
        F.sum("total_amount").alias("_amount"),
    )
    return agg.select(
        "race", "players", "buyers", ratio("buyers", "players").alias("buyer_share"),
        "paying_buyers", ratio("paying_buyers", "buyers").alias("paying_buyer_share"),
        ratio("_purchases", "buyers").alias("purchases_per_buyer"),
        ratio("_amount", "_purchases").alias("mean_amount"),
        ratio("_amount", "buyers").alias("amount_per_buyer"),
    )


RACE_PURCHASE_ACTIVITY_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM item_purchases WHERE amount > 0),
pp AS (SELECT player_id, count(*) AS n, sum(amount) AS s FROM t GROUP BY 1),
j AS (SELECT p.race, p.payer, pp.n, pp.s FROM players p LEFT JOIN pp USING (player_id))
SELECT race, count(*) AS players, count(n) AS buyers, count(n) / count(*) AS buyer_share,
       count(n) FILTER (WHERE payer = 1) AS paying_buyers,
       (count(n) FILTER (WHERE payer = 1)) / nullif(count(n), 0) AS paying_buyer_share,
       sum(n) / nullif(count(n), 0) AS purchases_per_buyer, sum(s) / nullif(sum(n), 0) AS mean_amount,
       sum(s) / nullif(count(n), 0) AS amount_per_buyer
FROM j GROUP BY race
"""


def purchase_frequency_segments(
    spark: SparkSession, src_dir: str, min_purchases: int = FREQUENT_MIN_PURCHASES
) -> DataFrame:
    """Frequent buyers cut into three equal groups by mean days between
    purchases, with the payer share of each.

    The mean gap between consecutive purchase dates telescopes to
    (last date - first date) / (purchases - 1), so no per-player sort is
    needed. Positions in the gap order come from a distributed ranking.
    """
    players = _players(spark, src_dir).select("player_id", "payer")
    per = _paid(spark, src_dir).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.min(F.to_date("purchase_ts")).alias("_first"),
        F.max(F.to_date("purchase_ts")).alias("_last"),
    ).filter(F.col("purchases") >= min_purchases).join(players, "player_id")
    per = per.withColumn(
        "mean_gap", F.datediff("_last", "_first").cast("double") / (F.col("purchases") - 1)
    )
    ranked = ordered_offsets(per.withColumn("_one", F.lit(1)), ["mean_gap", "player_id"], ["_one"])
    n = F.col("_one_total")
    base, rem = F.floor(n / 3), n % 3
    size1 = base + F.when(rem > 0, 1).otherwise(0)
    size2 = base + F.when(rem > 1, 1).otherwise(0)
    pos = F.col("_one_before") + 1
    segment = (
        F.when(pos <= size1, F.lit(FREQUENCY_SEGMENTS[0]))
        .when(pos <= size1 + size2, F.lit(FREQUENCY_SEGMENTS[1]))
        .otherwise(F.lit(FREQUENCY_SEGMENTS[2]))
    )
    seg = ranked.withColumn("segment", segment)
    agg = seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(_is_payer()).alias("payers"),
        F.avg("purchases").alias("mean_purchases"),
        F.avg("mean_gap").alias("mean_gap"),
    )
    return agg.select(
        "segment", "players", "payers", ratio("payers", "players").alias("payer_share"),
        "mean_purchases", "mean_gap",
    )


PURCHASE_FREQUENCY_SEGMENTS_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM item_purchases
           WHERE amount > 0 AND player_id IN (SELECT player_id FROM players)),
pp AS (SELECT player_id, count(*) AS n,
              date_diff('day', min(CAST(purchase_ts AS DATE)), max(CAST(purchase_ts AS DATE))) / (count(*) - 1) AS g
       FROM t GROUP BY 1 HAVING count(*) >= 25),
s AS (SELECT *, ntile(3) OVER (ORDER BY g, player_id) AS b FROM pp)
SELECT CASE b WHEN 1 THEN 'high' WHEN 2 THEN 'moderate' ELSE 'low' END AS segment,
       count(*) AS players, count(*) FILTER (WHERE p.payer = 1) AS payers,
       (count(*) FILTER (WHERE p.payer = 1)) / count(*) AS payer_share, avg(n) AS mean_purchases, avg(g) AS mean_gap
FROM s JOIN players p USING (player_id) GROUP BY b
"""


def player_purchase_summary(spark: SparkSession, src_dir: str) -> DataFrame:
    """One row per player: purchases, spend, first and last purchase, active
    days and distinct items (zeros for players who never bought)."""
    players = _players(spark, src_dir).select("player_id", "race", "character_class", "payer")
    per = _per_player(spark, src_dir)
    j = players.join(per, "player_id", "left")
    return j.select(
        "player_id", "race", "character_class", "payer",
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
        "first_ts", "last_ts",
        F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"),
        F.coalesce("distinct_items", F.lit(0)).cast("long").alias("distinct_items"),
    )


PLAYER_PURCHASE_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM item_purchases WHERE amount > 0),
pp AS (SELECT player_id, count(*) AS n, sum(amount) AS s, min(purchase_ts) AS f, max(purchase_ts) AS l,
              count(DISTINCT CAST(purchase_ts AS DATE)) AS d, count(DISTINCT item_code) AS i FROM t GROUP BY 1)
SELECT p.player_id, race, character_class, payer, coalesce(n, 0) AS purchases, coalesce(s, 0.0) AS total_amount,
       f AS first_ts, l AS last_ts, coalesce(d, 0) AS active_days, coalesce(i, 0) AS distinct_items
FROM players p LEFT JOIN pp USING (player_id)
"""


def daily_purchase_activity(
    spark: SparkSession, src_dir: str, hot_item: int = HOT_ITEM_CODE
) -> DataFrame:
    """Daily purchases, buyers, amount, new buyers and the hot item's share."""
    tx = _paid(spark, src_dir).withColumn("day", F.to_date("purchase_ts"))
    first_day = tx.groupBy("player_id").agg(F.min("day").alias("day"))
    new = first_day.groupBy("day").agg(F.count(F.lit(1)).alias("new_buyers"))
    daily = tx.groupBy("day").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("player_id").alias("buyers"),
        F.sum("amount").alias("amount"),
        F.count_if(F.col("item_code") == hot_item).alias("_hot"),
    )
    return daily.join(new, "day", "left").select(
        "day", "purchases", "buyers", "amount",
        F.coalesce("new_buyers", F.lit(0)).cast("long").alias("new_buyers"),
        ratio("_hot", "purchases").alias("hot_item_share"),
    )


DAILY_PURCHASE_ACTIVITY_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) *, CAST(purchase_ts AS DATE) AS day FROM item_purchases WHERE amount > 0),
f AS (SELECT player_id, min(day) AS day FROM t GROUP BY 1),
nb AS (SELECT day, count(*) AS k FROM f GROUP BY 1)
SELECT t.day, count(*) AS purchases, count(DISTINCT player_id) AS buyers, sum(amount) AS amount,
       coalesce(any_value(nb.k), 0) AS new_buyers, (count(*) FILTER (WHERE item_code = 6010)) / count(*) AS hot_item_share
FROM t LEFT JOIN nb USING (day) GROUP BY t.day
"""


def approx_daily_buyers(spark: SparkSession, src_dir: str, rsd: float = 0.01) -> DataFrame:
    """Daily purchases (exact) and distinct buyers estimated by HyperLogLog++.

    The sketch is merged map-side, so the cost per day does not grow with the
    number of buyers; repeated rows never change it.
    """
    tx = _paid(spark, src_dir).withColumn("day", F.to_date("purchase_ts"))
    return tx.groupBy("day").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.approx_count_distinct("player_id", rsd).alias("buyers"),
    )


def approx_amount_quantiles(
    spark: SparkSession, src_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Per item, purchases and approximate amount quartiles and 99th percentile.

    ``percentile_approx`` keeps a bounded quantile sketch per item and task
    (rank error at most purchases / accuracy), so the hot item's millions of
    amounts are never gathered in one place.
    """
    tx = _paid(spark, src_dir)
    agg = tx.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "item_code", "purchases",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75", "q99"))],
    )


PLAYER_SEGMENTS = 4


def player_segments(spark: SparkSession, src_dir: str) -> DataFrame:
    """Buying players in four groups by how often, how dear and how recently
    they buy; segment 1 buys most often.

    The limits between groups follow from the data. Logarithms keep a few
    players with thousands of purchases from making up groups of their own.
    """
    tx = _paid(spark, src_dir)
    latest = tx.agg(F.to_date(F.max("purchase_ts"))).scalar()
    players = tx.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.datediff(latest, F.to_date(F.max("purchase_ts"))).alias("idle_days"))
    players = materialize(add_quantiles(players, tx, ["player_id"], [("median_amount", "amount", 0.5)]))
    traits = [F.log("purchases"), F.log("median_amount"), F.log1p("idle_days")]
    return segmented(players, traits, PLAYER_SEGMENTS).select("player_id", "purchases", "median_amount", "idle_days", "segment")


SEQUENCE_GAP_SECONDS = 7 * 24 * 3600
SEQUENCE_MIN_BUYERS, SEQUENCE_MIN_SHARE = 10, 0.05


def item_purchase_sequences(spark: SparkSession, src_dir: str) -> DataFrame:
    """Sequences of items that many players buy one after another, each at
    most a week after the one before, to time offers for the next item."""
    found = frequent_sequences(
        _paid(spark, src_dir), "player_id", "item_code", "purchase_ts", SEQUENCE_GAP_SECONDS, SEQUENCE_MIN_BUYERS, SEQUENCE_MIN_SHARE)
    return found.withColumnRenamed("actors", "buyers")
