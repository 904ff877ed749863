"""Statistical jobs checked against brute-force computations in Python."""

import math
import random
from collections import Counter, defaultdict
from statistics import NormalDist

import numpy as np
import pytest

from marketlens.operators import contingency_chi2, holm_adjust, mann_whitney, welch_ttest
from marketlens.plans import experiments, games, purchases, tickets, venues
from tests.oracle import duck


def chi2_upper(x, k):
    """Upper tail of chi-square by the series of the regularised gamma."""
    a, z = k / 2.0, x / 2.0
    if z == 0:
        return 1.0
    term = math.exp(a * math.log(z) - z - math.lgamma(a + 1))
    total, n = term, 0
    while term > 1e-17 * total:
        n += 1
        term *= z / (a + n)
        total += term
    return 1.0 - total


def brute_u(x, y):
    """Pairs with x > y plus half the ties, by enumerating all pairs."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    return float(sum((v > y).sum() + 0.5 * (v == y).sum() for v in x))


def mw_z(x, y, u, alternative):
    allv = np.concatenate([x, y])
    _, t = np.unique(allv, return_counts=True)
    n = len(allv)
    sigma = math.sqrt(len(x) * len(y) / 12 * (n + 1 - (t**3 - t).sum() / (n * (n - 1))))
    d = u - len(x) * len(y) / 2
    if alternative == "greater":
        return (d - 0.5) / sigma
    return math.copysign(max(abs(d) - 0.5, 0), d) / sigma


def test_mann_whitney_operator_matches_pairs(spark):
    rng = random.Random(7)
    rows = []
    for grp in ("g1", "g2"):
        for _ in range(300):
            rows.append((grp, rng.choice("xy"), float(rng.randint(0, 40))))
    df = spark.createDataFrame(rows, "grp string, side string, v double")
    got = {r["grp"]: r for r in mann_whitney(df, "side", "v", "x", "y", by=["grp"]).collect()}
    for grp in ("g1", "g2"):
        x = [v for g, s, v in rows if g == grp and s == "x"]
        y = [v for g, s, v in rows if g == grp and s == "y"]
        u = brute_u(x, y)
        assert got[grp]["u"] == pytest.approx(u)
        z = mw_z(np.array(x), np.array(y), u, "two-sided")
        assert got[grp]["z"] == pytest.approx(z)
        assert got[grp]["p_value"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))


def test_device_check_test_matches_pairs(spark, sf001):
    r = tickets.device_check_test(spark, sf001).collect()[0]
    rows = duck(sf001).execute(
        tickets.VALID_ORDERS_CTE + " SELECT device_type_canonical, revenue_rub FROM v "
        "WHERE created_dt_msk >= TIMESTAMP '2025-09-01' AND revenue_rub IS NOT NULL").fetchall()
    a = np.array([x for d, x in rows if d == "mobile"])
    b = np.array([x for d, x in rows if d == "desktop"])
    u = brute_u(a, b)
    z = mw_z(a, b, u, "greater")
    assert (r["n_a"], r["n_b"]) == (len(a), len(b))
    assert r["median_a"] == pytest.approx(np.median(a)) and r["median_b"] == pytest.approx(np.median(b))
    assert r["u"] == pytest.approx(u) and r["z"] == pytest.approx(z)
    assert r["p_value"] == pytest.approx(0.5 * math.erfc(z / math.sqrt(2)))
    assert r["reject"] == (r["p_value"] < 0.05)


def welch_ref(a, b):
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(va + vb)
    df = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
    return t, df


def t_two_sided_ref(t, df, steps=20000):
    """Two-sided Student t p by Simpson's rule on the density."""
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)

    def f(x):
        return c * (1 + x * x / df) ** (-(df + 1) / 2)

    h = abs(t) / steps
    s = f(0) + f(abs(t)) + sum((4 if i % 2 else 2) * f(i * h) for i in range(1, steps))
    return 1 - 2 * s * h / 3


def test_user_score_welch_matches_numpy(spark, sf001):
    rows = duck(sf001).execute(
        "SELECT DISTINCT * FROM game_releases WHERE year_of_release >= 2014").fetchall()
    got = {r["comparison"]: r for r in games.user_score_welch_test(spark, sf001).collect()}
    def score(v):
        try:
            return float(v.strip())
        except (AttributeError, ValueError):
            return None
    recs = [(r[1], (r[3] or "").strip().lower(), score(r[9])) for r in rows]
    for name, idx, a_val, b_val in (("platform", 0, "OR4", "VONE"), ("genre", 1, "action", "sports")):
        a = np.array([s for *k, s in recs if s is not None and k[idx] == a_val])
        b = np.array([s for *k, s in recs if s is not None and k[idx] == b_val])
        r = got[name]
        assert (r["n_a"], r["n_b"]) == (len(a), len(b))
        if len(a) >= 2 and len(b) >= 2:
            t, df = welch_ref(a, b)
            assert r["t"] == pytest.approx(t) and r["df"] == pytest.approx(df)
            assert r["p_value"] == pytest.approx(t_two_sided_ref(t, df), abs=1e-6)


def test_orders_per_user_welch_matches_numpy(spark, sf001):
    r = tickets.device_orders_per_user_test(spark, sf001).collect()[0]
    rows = duck(sf001).execute(tickets.VALID_ORDERS_CTE + """, w AS (SELECT * FROM v WHERE created_dt_msk >= TIMESTAMP '2025-09-01')
        SELECT arg_min(device_type_canonical, (created_dt_msk, order_id)), count(*) FROM w GROUP BY user_id""").fetchall()
    a = np.array([n for d, n in rows if d == "mobile"], float)
    b = np.array([n for d, n in rows if d == "desktop"], float)
    t, df = welch_ref(a, b)
    assert r["t"] == pytest.approx(t) and r["df"] == pytest.approx(df)
    p_two = t_two_sided_ref(t, df)
    assert r["p_value"] == pytest.approx(p_two / 2 if t >= 0 else 1 - p_two / 2, abs=1e-6)


def test_chi2_of_payer_attributes(spark, sf001):
    players = duck(sf001).execute("SELECT race, character_class, server, payer FROM players").fetchall()
    got = {r["attribute"]: r for r in purchases.payer_attribute_chi2(spark, sf001).collect()}
    for i, attr in enumerate(("race", "character_class", "server")):
        values = sorted({p[i] for p in players})
        obs = np.array([[sum(1 for p in players if p[i] == v and p[3] == k) for k in (0, 1)] for v in values], float)
        exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
        chi2 = ((obs - exp) ** 2 / exp).sum()
        r = got[attr]
        assert r["n_values"] == len(values) and r["dof"] == len(values) - 1
        assert r["chi2"] == pytest.approx(chi2)
        assert r["p_value"] == pytest.approx(chi2_upper(chi2, len(values) - 1), abs=1e-9)
        assert r["cramers_v"] == pytest.approx(math.sqrt(chi2 / obs.sum()))
        assert r["min_expected"] == pytest.approx(exp.min())


def test_chi2_single_value_is_null(spark):
    df = spark.createDataFrame([("a", 0), ("a", 1), ("a", 1)], "v string, p int")
    r = contingency_chi2(df, "v", "p").collect()[0]
    assert r["chi2"] is None and r["p_value"] is None and r["cramers_v"] is None


def units_from_sql(src):
    return duck(src).execute(experiments.MAIN_TEST_UNITS_CTE + " SELECT group_name, purchases, round(revenue, 2) FROM u").fetchall()


def test_conversion_ztest_and_sample_size(spark, sf001):
    units = units_from_sql(sf001)
    z_rows = {r["step"]: r for r in experiments.ab_conversion_ztest(spark, sf001).collect()}
    na = sum(1 for g, *_ in units if g == "A")
    nb = len(units) - na
    xa = sum(1 for g, n, _ in units if g == "A" and n > 0)
    xb = sum(1 for g, n, _ in units if g == "B" and n > 0)
    r = z_rows["purchase"]
    assert (r["n_a"], r["n_b"], r["x_a"], r["x_b"]) == (na, nb, xa, xb)
    pa, pb = xa / na, xb / nb
    pool = (xa + xb) / (na + nb)
    z = (pb - pa) / math.sqrt(pool * (1 - pool) * (1 / na + 1 / nb))
    se = math.sqrt(pa * (1 - pa) / na + pb * (1 - pb) / nb)
    assert r["z"] == pytest.approx(z) and r["p_value"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))
    assert r["ci_low"] == pytest.approx(pb - pa - 1.959964 * se, rel=1e-5)
    a, b = NormalDist().inv_cdf(0.975), NormalDist().inv_cdf(0.8)
    sizes = {round(r["effect"], 2): r for r in experiments.ab_sample_size(spark, sf001).collect()}
    for d in (0.01, 0.02, 0.03):
        p1 = pa + d
        pbar = (pa + p1) / 2
        n = math.ceil((a * math.sqrt(2 * pbar * (1 - pbar)) + b * math.sqrt(pa * (1 - pa) + p1 * (1 - p1))) ** 2 / d**2)
        assert sizes[d]["baseline"] == pytest.approx(pa) and sizes[d]["n_per_group"] == n


def test_mannwhitney_raw_filtered_matches_pairs(spark, sf001):
    units = units_from_sql(sf001)
    buyers = [(n, r) for _, n, r in units if n > 0]
    qp = np.percentile([n for n, _ in buyers], 99)
    qr = np.percentile([r for _, r in buyers], 99)
    got = {(r["metric"], r["data"]): r for r in experiments.ab_mannwhitney_raw_filtered(spark, sf001).collect()}
    for data in ("raw", "filtered"):
        keep = [u for u in units if data == "raw" or not (u[1] > qp or u[2] > qr)]
        for m, idx in (("purchases", 1), ("revenue", 2)):
            a = np.array([u[idx] for u in keep if u[0] == "A"], float)
            b = np.array([u[idx] for u in keep if u[0] == "B"], float)
            u = brute_u(b, a)
            r = got[(m, data)]
            assert (r["n_a"], r["n_b"]) == (len(a), len(b))
            assert r["u"] == pytest.approx(u)
            assert r["z"] == pytest.approx(mw_z(b, a, u, "two-sided"))
            assert r["rel_diff"] == pytest.approx(b.mean() / a.mean() - 1)


def test_holm_and_verdicts(spark, sf001):
    rows = experiments.ab_evaluate(spark, sf001).collect()
    units = units_from_sql(sf001)
    (na, ra), (nb, rb) = (
        (np.array([n for g, n, _ in units if g == k], float), np.array([r for g, _, r in units if g == k], float)) for k in "AB")
    xa, xb, pool = (na > 0).mean(), (nb > 0).mean(), (np.concatenate([na, nb]) > 0).mean()
    z = (xb - xa) / math.sqrt(pool * (1 - pool) * (1 / len(na) + 1 / len(nb)))
    rank_z = mw_z(nb, na, brute_u(nb, na), "two-sided")
    want = {
        "conversion": (xb - xa, math.erfc(abs(z) / math.sqrt(2))),
        "revenue": (rb.mean() - ra.mean(), t_two_sided_ref(*welch_ref(rb, ra))),
        "purchases": (nb.mean() - na.mean(), math.erfc(abs(rank_z) / math.sqrt(2))),
    }
    assert {r["metric"] for r in rows} == set(want)
    for r in rows:
        effect, p = want[r["metric"]]
        assert r["effect"] == pytest.approx(effect) and r["p_value"] == pytest.approx(p, abs=1e-6)
    ps = sorted((r["p_value"], r["metric"]) for r in rows)
    adj, best = {}, 0.0
    for j, (p, m) in enumerate(ps):
        best = max(best, min(1.0, (3 - j) * p))
        adj[m] = best
    srm = experiments.ab_sample_ratio_check(spark, sf001).filter("ab_test = 'reco_panel_test'").collect()[0]
    for r in rows:
        assert r["p_adjusted"] == pytest.approx(adj[r["metric"]])
        if srm["p_value"] < 0.001:
            assert r["verdict"] == "invalid"
        elif r["p_adjusted"] < 0.05:
            assert r["verdict"] == ("better" if r["effect"] > 0 else "worse")
        else:
            assert r["verdict"] == "inconclusive"


def test_holm_operator(spark):
    df = spark.createDataFrame([("a", 0.01), ("b", 0.04), ("c", 0.03), ("d", None)], "m string, p_value double")
    got = {r["m"]: r["p_adjusted"] for r in holm_adjust(df).collect()}
    assert got["d"] is None
    assert got["a"] == pytest.approx(0.03) and got["c"] == pytest.approx(0.06) and got["b"] == pytest.approx(0.06)


def test_sample_ratio_check(spark, sf001):
    sizes = {t: (a, b) for t, a, b in duck(sf001).execute("""
        WITH u AS (SELECT ab_test, bool_or(group_name = 'A') AS a, bool_or(group_name = 'B') AS b FROM ab_participants GROUP BY ab_test, user_id)
        SELECT ab_test, count(*) FILTER (WHERE a AND NOT b), count(*) FILTER (WHERE b AND NOT a) FROM u GROUP BY 1""").fetchall()}
    rows = experiments.ab_sample_ratio_check(spark, sf001).collect()
    assert {r["ab_test"]: (r["n_a"], r["n_b"]) for r in rows} == sizes
    for r in rows:
        e = (r["n_a"] + r["n_b"]) / 2
        chi2 = ((r["n_a"] - e) ** 2 + (r["n_b"] - e) ** 2) / e
        assert r["chi2"] == pytest.approx(chi2)
        assert r["p_value"] == pytest.approx(math.erfc(math.sqrt(chi2 / 2)))


def test_welch_null_when_too_small(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("b", 3.0)], "s string, v double")
    r = welch_ttest(df, "s", "v", "a", "b").collect()[0]
    assert r["t"] is None and r["p_value"] is None


def test_balance_check_matches_counts(spark, odd):
    rows = duck(odd).execute("SELECT DISTINCT ab_test, user_id, group_name, device, region FROM ab_participants").fetchall()
    groups = defaultdict(set)
    for test, user, group, *_ in rows:
        groups[test, user].add(group)
    got = {(r["ab_test"], r["covariate"]): r for r in experiments.ab_balance_check(spark, odd).collect()}
    assert set(got) == {(t, c) for t in ("reco_panel_test", "checkout_flow_test") for c in ("device", "region")}
    for (test, covariate), r in got.items():
        column = {"device": 3, "region": 4}[covariate]
        cells = {(x[1], x[column], x[2]) for x in rows if x[0] == test and x[2] in ("A", "B") and len(groups[test, x[1]] & {"A", "B"}) == 1}
        counts = Counter((value, group) for _, value, group in cells)
        obs = np.array([[counts[v, g] for g in "AB"] for v in {v for v, _ in counts}], float)
        exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
        chi2 = ((obs - exp) ** 2 / exp).sum()
        assert (r["n"], r["n_values"], r["dof"]) == (obs.sum(), len(obs), len(obs) - 1)
        assert r["chi2"] == pytest.approx(chi2) and r["min_expected"] == pytest.approx(exp.min())
        assert r["p_value"] == pytest.approx(chi2_upper(chi2, len(obs) - 1), abs=1e-9)
        assert r["cramers_v"] == pytest.approx(math.sqrt(chi2 / obs.sum()))


def test_segment_effects_match_hand_computed_z(spark, sf001):
    got = {(r["dimension"], r["segment"]): r for r in experiments.ab_segment_effects(spark, sf001).collect()}
    units = {r["user_id"]: (r["group_name"], r["converted"]) for r in experiments.unit_table(spark, sf001).collect()}
    con = duck(sf001)
    attrs = dict(((u, d), v) for u, d, v in con.sql(
        "SELECT user_id, 'device', min(device) FROM ab_participants WHERE ab_test = 'reco_panel_test' GROUP BY 1 "
        "UNION ALL SELECT user_id, 'region', min(region) FROM ab_participants WHERE ab_test = 'reco_panel_test' GROUP BY 1"
    ).fetchall())
    cells = {}
    for user, (grp, conv) in units.items():
        for dim in ("device", "region"):
            c = cells.setdefault((dim, attrs.get((user, dim))), {"A": [0, 0], "B": [0, 0]})
            c[grp][0] += 1
            c[grp][1] += int(conv)
    assert set(got) == set(cells)
    ps = []
    for key, c in cells.items():
        (n_a, x_a), (n_b, x_b) = c["A"], c["B"]
        r = got[key]
        assert (r["n_a"], r["x_a"], r["n_b"], r["x_b"]) == (n_a, x_a, n_b, x_b)
        pooled = (x_a + x_b) / (n_a + n_b)
        se = math.sqrt(pooled * (1 - pooled) * (1 / n_a + 1 / n_b)) if n_a and n_b else 0
        if se > 0:
            z = (x_b / n_b - x_a / n_a) / se
            assert r["z"] == pytest.approx(z)
            assert r["p_value"] == pytest.approx(2 * (1 - NormalDist().cdf(abs(z))), abs=1e-9)
            ps.append((r["p_value"], key))
    # Holm: the k-th smallest of m p-values is multiplied by (m - k + 1), then made monotone.
    ps.sort()
    running = 0.0
    for k, (pv, key) in enumerate(ps):
        running = max(running, min(1.0, (len(ps) - k) * pv))
        assert got[key]["p_adjusted"] == pytest.approx(running)


def test_chain_vs_independent_matches_pairs(spark, sf001):
    got = {r["category"]: r for r in venues.chain_vs_independent_profile(spark, sf001).collect()}
    merged = venues.merge_duplicate_venues(venues._venues(spark, sf001)).select("category", "chain", "rating").collect()
    cats = {r["category"] for r in merged}
    assert set(got) == cats
    for cat in cats:
        rows = [r for r in merged if r["category"] == cat]
        x = [r["rating"] for r in rows if r["chain"] == 1 and r["rating"] is not None]
        y = [r["rating"] for r in rows if r["chain"] != 1 and r["rating"] is not None]
        g = got[cat]
        assert g["chain_venues"] == sum(1 for r in rows if r["chain"] == 1)
        assert g["independent_venues"] == sum(1 for r in rows if r["chain"] != 1)
        if x:
            assert g["chain_rating"] == pytest.approx(np.mean(x))
        if x and y:
            u = brute_u(x, y)
            assert g["u"] == pytest.approx(u)
            z = mw_z(np.array(x), np.array(y), u, "two-sided")
            assert g["z"] == pytest.approx(z)
            assert g["p_value"] == pytest.approx(2 * (1 - NormalDist().cdf(abs(z))), abs=1e-9)


def test_revenue_per_buyer_welch_matches_numpy(spark, sf001):
    r = experiments.ab_revenue_per_buyer_test(spark, sf001).collect()[0]
    units = experiments.unit_table(spark, sf001).filter("converted").select("group_name", "revenue").collect()
    a = np.array([u["revenue"] for u in units if u["group_name"] == "A"], float)
    b = np.array([u["revenue"] for u in units if u["group_name"] == "B"], float)
    assert (r["n_a"], r["n_b"]) == (len(a), len(b))
    assert r["diff"] == pytest.approx(b.mean() - a.mean())
    t, df = welch_ref(b, a)
    assert r["t"] == pytest.approx(t) and r["df"] == pytest.approx(df)
    assert r["p_value"] == pytest.approx(t_two_sided_ref(t, df), abs=1e-6)


def test_payer_purchase_gap_matches_numpy(spark, sf001):
    got = {r["metric"]: r for r in purchases.payer_purchase_gap(spark, sf001).collect()}
    rows = duck(sf001).execute("""
        WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM item_purchases WHERE amount > 0),
        pp AS (SELECT player_id, count(*) AS n, sum(amount) AS a FROM t GROUP BY 1)
        SELECT p.payer, coalesce(n, 0), coalesce(a, 0) FROM players p LEFT JOIN pp USING (player_id)""").fetchall()
    for i, metric in ((1, "purchases"), (2, "amount")):
        x = np.array([r[i] for r in rows if r[0] == 1], float)
        y = np.array([r[i] for r in rows if r[0] != 1], float)
        g = got[metric]
        assert (g["payers"], g["non_payers"]) == (len(x), len(y))
        assert g["diff"] == pytest.approx(x.mean() - y.mean())
        t, df = welch_ref(x, y)
        assert g["t"] == pytest.approx(t) and g["df"] == pytest.approx(df)
        assert g["p_value"] == pytest.approx(t_two_sided_ref(t, df), abs=1e-6)


def test_page_views_rank_test_matches_pairs(spark, sf001):
    r = experiments.ab_page_views_test(spark, sf001).collect()[0]
    units = experiments.unit_table(spark, sf001).select("group_name", "product_page").collect()
    a = np.array([u["product_page"] for u in units if u["group_name"] == "A"], float)
    b = np.array([u["product_page"] for u in units if u["group_name"] == "B"], float)
    assert (r["n_a"], r["n_b"]) == (len(a), len(b))
    assert r["median_a"] == pytest.approx(np.median(a)) and r["median_b"] == pytest.approx(np.median(b))
    u = brute_u(b, a)
    assert r["u"] == pytest.approx(u)
    z = mw_z(b, a, u, "two-sided")
    assert r["z"] == pytest.approx(z)
    assert r["p_value"] == pytest.approx(2 * (1 - NormalDist().cdf(abs(z))), abs=1e-9)


def test_t_tail_is_continuous_in_large_samples(spark):
    from pyspark.sql import functions as F

    from marketlens.functions.stats import t_two_sided

    df = spark.createDataFrame([(t, n) for t in (0.5, 1.0, 3.0, -5.0) for n in (1e7, 1e7 + 1)], "t double, n double")
    rows = df.select("t", "n", t_two_sided(F.col("t"), F.col("n")).alias("p")).orderBy("t", "n").collect()
    for below, above in zip(rows[::2], rows[1::2]):
        assert below["p"] == pytest.approx(above["p"], rel=1e-8)
