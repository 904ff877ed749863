"""Regressions, neighbour searches and simulated splits against direct computations."""

import hashlib
import math

import numpy as np
import pytest

from marketlens.operators import around, fitted_values, geography, penalised_odds
from marketlens.plans import experiments, listings, purchases, venues
from tests.oracle import _close, duck


def dense_fit(y, numeric, categories):
    """Fitted values of least squares with all indicator columns spelt out."""
    x = [np.ones(len(y)), *numeric]
    x += [np.array([v == value for v in column], float) for column in categories for value in set(column)]
    x = np.column_stack(x)
    return x @ np.linalg.lstsq(x, y, rcond=1e-10)[0]


def test_fitted_values_equal_a_dense_solution(spark):
    rng = np.random.default_rng(3)
    n = 400
    town = rng.integers(0, 40, n)
    rows = [(i, float(rng.normal(3)), 7.0, int(t), ["x", "y", None][rng.integers(3)], int(t) % 2, float(rng.normal(15))) for i, t in enumerate(town)]
    # "same" never varies and "half" follows from the town: no unique fit, but unique fitted values.
    df = spark.createDataFrame(rows, "id int, a double, same double, town int, kind string, half int, y double")
    got = {r.id: r.fitted for r in fitted_values(df.repartition(5), "y", ["a", "same"], ["kind", "half"], "town").collect()}
    _, a, same, town, kind, half, y = map(list, zip(*rows))
    expected = dense_fit(np.array(y), [a, same], [town, kind, half])
    assert [got[i] for i in range(n)] == pytest.approx(expected.tolist(), abs=1e-8)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_flat_valuation(spark, request, folder):
    src = request.getfixturevalue(folder)
    rows = duck(src).execute("""
        SELECT listing_id, last_price, ln(last_price), ln(total_area), rooms,
               regexp_replace(replace(lower(trim(locality_name)), 'ё', 'е'), '^(поселок городского типа |городской поселок |поселок )', ''),
               CASE WHEN floor = 1 THEN 1 WHEN floor = floors_total THEN 2 ELSE 3 END, year(first_day_exposition)
        FROM listings WHERE last_price > 0 AND total_area > 0""").fetchall()
    ids, price, y, area, rooms, town, floor, year = zip(*rows)
    expected = np.exp(dense_fit(np.array(y), [area, rooms], [town, floor, year]))
    got = {r.listing_id: r for r in listings.flat_valuation(spark, src).collect()}
    assert {i: got[i].locality for i in ids} == dict(zip(ids, town)) and len(got) == len(ids)
    assert [got[i].expected_price for i in ids] == pytest.approx(expected.tolist(), rel=1e-7)
    assert [got[i].price_ratio for i in ids] == pytest.approx((np.array(price) / expected).tolist(), rel=1e-7)


def test_payer_trait_odds_are_the_best(spark, sf001):
    rows = purchases.payer_trait_odds(spark, sf001).collect()
    effect = {(r.trait, r.value): math.log(r.odds_ratio) for r in rows}
    traits = ("race", "character_class", "server")
    for t in traits:
        assert sum(e for (trait, _), e in effect.items() if trait == t) == pytest.approx(0, abs=1e-8)
    data = duck(sf001).execute("SELECT race, character_class, server, level, payer FROM players").fetchall()
    base = np.array([sum(effect[t, v] for t, v in zip(traits, r)) + r[3] / 10 * effect["level", "+10"] for r in data])
    payer = np.array([r[4] for r in data])
    low, high = -50.0, 50.0  # the constant that explains the number of payers
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if (1 / (1 + np.exp(-base - middle))).sum() < payer.sum() else (low, middle)
    surplus = payer - 1 / (1 + np.exp(-base - low))
    # At the best effects, each one's pull on the likelihood equals its penalty.
    for (trait, value), e in effect.items():
        inside = [r[3] / 10 if trait == "level" else r[traits.index(trait)] == value for r in data]
        assert surplus @ np.array(inside, float) == pytest.approx(e, abs=1e-6)
    counted = {r.value: (r.players, r.payers) for r in rows if r.trait == "server"}
    assert counted == {s: (sum(r[2] == s for r in data), sum(r[2] == s and r[4] for r in data)) for s in {r[2] for r in data}}


def test_no_odds_without_both_outcomes(spark):
    df = spark.createDataFrame([("a", 5, 0), ("b", 3, 0)], "t string, n long, h long")
    assert penalised_odds(df, "n", "h", ["t"]) is None
    separated = penalised_odds(df.withColumn("h", df.n * (df.t == "a").cast("int")), "n", "h", ["t"])
    assert separated["t", "a"] == pytest.approx(-separated["t", "b"]) and separated["t", "a"] > 0


def metres(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def all_pairs(points, radius):
    """id -> others within the radius, their mean value, metres to the nearest."""
    out = {}
    for i, kind, *place, value in points:
        if None in place:
            out[i] = (0, None, None)
            continue
        others = [(metres(place, q), v) for j, k, *q, v in points if j != i and k == kind and None not in q]
        near = [v for m, v in others if m <= radius]
        known = [v for v in near if v is not None]
        out[i] = (len(near), sum(known) / len(known) if known else None, min(others)[0] if others else None) if others else (0, None, None)
    return out


def same(got, expected):
    assert got.keys() == expected.keys()
    for i, row in got.items():
        assert all(map(_close, row, expected[i])), (i, row, expected[i])


def test_around_equals_all_pairs(spark):
    rng = np.random.default_rng(5)
    points = [(i, ["x", "y", None][i % 3], 55 + float(rng.normal(0, 0.02)), 37 + float(rng.normal(0, 0.02)), float(i % 5)) for i in range(150)]
    points += [(200, "x", 89.9999, 10.0, 1.0), (201, "x", 89.9999, -170.0, 2.0)]  # across the pole
    points += [(202, "y", 0.0, 179.999, 1.0), (203, "y", 0.0, -179.999, 2.0)]  # across the date line
    points += [(300 + i, "x", 55.0, 37.0, float(i)) for i in range(4)]  # one building
    points += [(400, "alone", 1.0, 1.0, 3.0), (401, "y", None, 5.0, 3.0), (402, "far", 10.0, 0.0, 1.0), (403, "far", -10.0, 180.0, 1.0)]
    out = around(spark.createDataFrame(points, "id int, kind string, lat double, lng double, v double"), 500, "kind", "v")
    assert "NestedLoop" not in (plan := out._jdf.queryExecution().toString()) and "Cartesian" not in plan
    same({r.id: (r.near, r.near_mean, r.nearest) for r in out.collect()}, all_pairs(points, 500))


def test_asking_places_are_not_sent_to_every_task(spark):
    places = spark.createDataFrame([(1, 55.0, 37.0, 1, 1, 1.0)], "_group int, lat double, lng double, _n int, _k int, _v double")
    plan = geography._neighbours(places, places, 500)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_venue_nearby_competition(spark, sf001):
    points = duck(sf001).execute("""
        WITH v AS (SELECT DISTINCT ON (venue_id) * FROM venues)
        SELECT DISTINCT ON (lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))), address) venue_id, category, lat, lng, rating FROM v
        ORDER BY lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))), address, venue_id""").fetchall()
    got = {r.venue_id: (r.rivals_500m, r.rivals_rating, r.nearest_m) for r in venues.venue_nearby_competition(spark, sf001).collect()}
    same(got, all_pairs(points, 500))


def test_simulated_splits_equal_a_loop(spark, sf001):
    splits = 60
    units = experiments.unit_table(spark, sf001).filter("group_name = 'A'").collect()
    wrong = {"conversion": 0, "revenue": 0}
    for i in range(1, splits + 1):
        sides = ([], [])
        for u in units:
            sides[int(hashlib.md5(f"aa_{i}:{u.user_id}".encode()).hexdigest()[:8], 16) / 2**32 >= 0.5].append(u)
        (na, nb), (xa, xb) = map(len, sides), (sum(u.converted for u in s) for s in sides)
        p = (xa + xb) / (na + nb)
        z = (xa / na - xb / nb) / math.sqrt(p * (1 - p) * (1 / na + 1 / nb))
        wrong["conversion"] += math.erfc(abs(z) / math.sqrt(2)) < 0.05
        (ma, va), (mb, vb) = ((np.mean(r), np.var(r, ddof=1) / len(r)) for r in ([u.revenue for u in s] for s in sides))
        # With some 200 degrees of freedom the 5 % limit of t lies between these two.
        t = abs(ma - mb) / math.sqrt(va + vb)
        assert not 1.96 < t < 1.985
        wrong["revenue"] += t > 1.97
    got = {r.metric: r for r in experiments.ab_aa_simulation(spark, sf001, splits=splits).collect()}
    assert {m: r.rejected for m, r in got.items()} == wrong
    assert all(r.participants == len(units) and r.splits == splits for r in got.values())
