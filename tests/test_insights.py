"""Insight operators against brute-force versions, exact counts and held-out data."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.rows import records
from tillroll.operators import approx as A
from tillroll.operators import basket as B
from tillroll.operators import customers as C
from tillroll.operators import forecast as FC
from tillroll.operators import patterns as PT
from tillroll.operators import prediction as PR
from tillroll.operators import products as P
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.recommend import recommend_products
from tillroll.plans import insights
from tillroll.sources.tables import sale_records
from tillroll.tasks import cooccurrence_counts


def baskets_rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    # One reseller buys every product (made-up customers and products).
    for p in range(30):
        rows.append({"user_id": "U000", "product_id": f"P{p:02d}", "total_amount": 5.0})
    for u in range(1, 60):
        for p in rnd.sample(range(30), rnd.randint(1, 6)):
            rows.append({"user_id": f"U{u:03d}", "product_id": f"P{p:02d}", "total_amount": 2.0})
            if rnd.random() < 0.2:
                rows.append({"user_id": f"U{u:03d}", "product_id": f"P{p:02d}", "total_amount": 1.0})
    rows.append({"user_id": None, "product_id": "P01", "total_amount": 1.0})
    rows.append({"user_id": "U001", "product_id": "P02", "total_amount": -1.0})
    return rows


def brute_pairs(rows, min_baskets):
    baskets = {}
    for r in rows:
        a = r["total_amount"]
        if r["user_id"] is None or r["product_id"] is None or a is None or a <= 0:
            continue
        baskets.setdefault(r["user_id"], set()).add(r["product_id"])
    n = len(baskets)
    holders = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pr for b in baskets.values() for pr in itertools.combinations(sorted(b), 2))
    out = {}
    for (a, b), c in pairs.items():
        if c >= min_baskets:
            out[(a, b)] = (c, c / n, c / holders[a], c / holders[b], c * n / (holders[a] * holders[b]))
    return out


@pytest.mark.parametrize("block_products", [2048, 7])
def test_product_pairs_match_brute_force(spark, block_products):
    rows = baskets_rows()
    df = records(spark, rows, 5)
    got = {
        (r.product_a, r.product_b): (r.pair_customers, r.support, r.confidence_ab, r.confidence_ba, r.lift)
        for r in B.product_pairs(df, min_baskets=3, block_products=block_products).collect()
    }
    expected = brute_pairs(rows, 3)
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v)


def test_exact_quantiles_match_numpy(spark):
    rnd = np.random.default_rng(3)
    values = np.concatenate([rnd.integers(0, 50, 500).astype(float), np.full(300, 7.0), rnd.normal(0, 1e4, 200)])
    df = spark.createDataFrame(
        [(("a" if i % 3 else "b"), float(v)) for i, v in enumerate(values)] + [("a", None)],
        "k string, v double",
    )
    got = {(r.k, r.p): (r.n, r.q) for r in exact_quantiles(df, ["k"], "v", [0.0, 0.1, 0.25, 0.5, 0.9, 1.0], 13).collect()}
    for key in ("a", "b"):
        vals = np.array([v for i, v in enumerate(values) if ("a" if i % 3 else "b") == key])
        for p in (0.0, 0.1, 0.25, 0.5, 0.9, 1.0):
            n, q = got[(key, p)]
            assert n == len(vals)
            assert q == pytest.approx(np.percentile(vals, p * 100), rel=1e-12, abs=1e-9)


def test_quartiles_of_one_to_four(spark):
    df = spark.createDataFrame([("x", float(v)) for v in (4, 1, 3, 2)], "k string, v double")
    got = sorted((r.p, r.q) for r in exact_quantiles(df, ["k"], "v", [0.25, 0.5, 0.75]).collect())
    assert got == [(0.25, 1.75), (0.5, 2.5), (0.75, 3.25)]


def test_sketches_within_their_bounds(spark, sf001):
    df = sale_records(spark, sf001)
    exact = {r.region: r.n for r in df.groupBy("region").agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in A.approx_distinct_customers(df).collect():
        assert abs(r.approx_customers - exact[r.region]) <= 0.05 * exact[r.region]
    valid = df.where((F.col("total_amount") > 0) & ~F.isnan("total_amount"))
    amounts = {}
    for r in valid.select("category", "total_amount").collect():
        amounts.setdefault(r.category, []).append(r.total_amount)
    for r in A.approx_amount_quartiles(df).collect():
        vals = sorted(amounts[r.category])
        assert r.sale_count == len(vals)
        slack = math.ceil(0.01 * len(vals))
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(p * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
    n = df.count()
    counts = Counter(r.product_id for r in df.select("product_id").collect() if r.product_id is not None)
    listed = {r.product_id: r.approx_count for r in A.frequent_products(df).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in listed
        if p in listed:
            assert c >= 0.009 * n and abs(listed[p] - c) <= 0.001 * n


def test_segments_cover_every_customer(spark, sf001):
    rfm = C.customer_rfm(sale_records(spark, sf001))
    seg = C.customer_segments(rfm)
    rows = seg.collect()
    assert len(rows) == rfm.count()
    assert all(1 <= r[s] <= 5 for r in rows for s in ("r_score", "f_score", "m_score"))
    assert {r.segment for r in rows} <= {name for name, _ in C.SEGMENT_RULES}
    best = max(rows, key=lambda r: r.monetary)
    assert best.m_score == 5


def test_forecast_trend_matches_least_squares(spark, sf001):
    df = sale_records(spark, sf001)
    history = sorted((r.month, r.revenue) for r in FC.monthly_revenue(df).collect())
    t = np.array([m.year * 12 + m.month - 1 for m, _ in history], dtype=float)
    y = np.array([v for _, v in history])
    slope, intercept = np.polyfit(t, y, 1)
    line, _ = FC.fit(FC.monthly_revenue(df))
    r = line.first()
    assert r.slope == pytest.approx(slope, rel=1e-6)
    assert r.intercept == pytest.approx(intercept, rel=1e-6)
    fc = FC.forecast_revenue(df).collect()
    assert [x.months_ahead for x in sorted(fc, key=lambda x: x.months_ahead)] == list(range(1, 7))
    bt = FC.backtest(df).first()
    assert bt.months == 6 and bt.mape is not None and bt.mape < 1.0


def test_weekly_rhythm_counts_every_timed_valid_sale(spark, sf001):
    df = sale_records(spark, sf001)
    cells = PT.weekly_rhythm(df).collect()
    timed = df.where((F.col("total_amount") > 0) & ~F.isnan("total_amount")).where(
        F.try_to_timestamp("created_at", F.lit(PT.CREATED_FORMAT)).isNotNull()
    ).count()
    assert sum(c.sale_count for c in cells) == timed
    assert {c.pattern for c in cells} <= {"peak", "lull", "usual"}
    lifts = PT.seasonal_categories(df).collect()
    assert all(x.lift > 0 for x in lifts)


def test_capture_latency_matches_brute_force(spark):
    import datetime as dt

    from tillroll.operators import freshness as FR

    base = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(60):
        created = base + dt.timedelta(hours=7 * i)
        lag = dt.timedelta(minutes=5 + 97 * (i % 13)) if i % 9 else dt.timedelta(days=8 + i % 3)
        text = created.strftime("%Y-%m-%dT%H:%M:%SZ") if i % 11 else ["", None, "oops"][i % 3]
        rows.append({"created_at": text, "exported_at": created + lag})
    df = records(spark, rows, 3)
    got = {r.capture_month: r for r in FR.capture_latency(df).collect()}
    expected = {}
    for r in rows:
        month = r["exported_at"].date().replace(day=1)
        try:
            created = dt.datetime.strptime(r["created_at"] or "", "%Y-%m-%dT%H:%M:%SZ")
            hours = (r["exported_at"] - created).total_seconds() / 3600
        except ValueError:
            hours = None
        expected.setdefault(month, []).append(hours)
    assert set(got) == set(expected)
    for month, hours in expected.items():
        timed = [h for h in hours if h is not None]
        row = got[month]
        assert (row.captures, row.timed) == (len(hours), len(timed))
        assert row.late_captures == sum(h >= 7 * 24 for h in timed)
        for p, value in ((50, row.median_hours), (90, row.p90_hours), (99, row.p99_hours)):
            assert value == pytest.approx(np.percentile(timed, p))


def test_catalog_takes_the_usual_spelling(spark):
    sale = lambda name, price=1.0, category="Toys", amount=1.0: {
        "product_id": "P1", "product_name": name, "unit_price": price, "category": category, "total_amount": amount,
    }
    decomposed = "Cafe\u0301"
    rows = [
        sale(decomposed), sale(" Café\n", 2.0, " toys"), sale("Mug", 2.0, "HOME"), sale("Mug", 1.0, "home"),
        sale("", math.nan, "Unknown", -1.0), sale(None, None, None, None),
        {"product_id": "P2", "product_name": " ", "unit_price": 0.0}, {"product_id": None, "product_name": "x"},
    ]
    found = {tuple(r) for r in P.product_catalog(records(spark, rows)).collect()}
    assert found == {("P1", "Café", "home", 1.0, 4, 4, 4.0), ("P2", None, None, None, 1, 0, 0.0)}


def test_suspect_amounts_at_the_limits(spark):
    amounts = [10.0, 10.0, 10.0, 100.0, 1.0, 99.0, 1.01]
    rows = [{"product_id": "P1", "quantity": 2, "total_amount": 2 * a} for a in amounts]
    rows += [{"product_id": "P2", "quantity": 1, "total_amount": a} for a in (1.0, 1.0, 1.0, 500.0)]
    found = P.suspect_amounts(records(spark, rows)).collect()
    assert sorted((r.unit_amount, r.usual_amount, r.ratio) for r in found) == [(1.0, 10.0, 0.1), (100.0, 10.0, 10.0)]


@pytest.mark.parametrize("per_partition", [250_000, 20])
def test_recommendations_match_brute_force(spark, monkeypatch, per_partition):
    monkeypatch.setattr(B, "ITEMS_PER_PARTITION", per_partition)
    rows = baskets_rows(3)
    baskets = {}
    for r in rows:
        if r["user_id"] and r["total_amount"] > 0:
            baskets.setdefault(r["user_id"], set()).add(r["product_id"])
    holders = Counter(p for b in baskets.values() for p in b)
    both = Counter(pair for b in baskets.values() for pair in itertools.permutations(b, 2))
    near = {}
    for (a, b), n in both.items():
        near.setdefault(a, []).append((-math.floor(1e6 * n / math.sqrt(holders[a] * holders[b]) + 0.5), b))
    expected = {}
    for user, basket in baskets.items():
        scores = Counter()
        for a in basket:
            scores.update({b: -s for s, b in sorted(near.get(a, []))[:7] if b not in basket})
        best = sorted((-s, p) for p, s in scores.items())[:4]
        expected |= {(user, i + 1): (p, -s) for i, (s, p) in enumerate(best)}
    items = B.basket_items(records(spark, rows, 5))
    found = recommend_products(items, keep=4, neighbours=7).collect()
    assert {(r.user_id, r.position): (r.product_id, r.score) for r in found} == expected
    assert len(found) == len(expected)


def test_pair_counts_take_memory_by_baskets_not_by_products():
    n = 6000
    baskets = pd.DataFrame({"user_id": [f"U{i // 2}" for i in range(n)], "product_id": [f"P{i:04d}" for i in range(n)]})
    tracemalloc.start()
    found = pd.concat(cooccurrence_counts(iter([baskets.assign(block_a=0, block_b=0, side=2)])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {tuple(r) for r in found.itertuples(index=False)} == {(f"P{i:04d}", f"P{i + 1:04d}", 1) for i in range(0, n, 2)}
    assert peak < 20e6


@pytest.mark.parametrize("held", [1, 7, 1 << 22])
def test_pair_counts_add_up_in_any_portions(held):
    items = pd.DataFrame([(f"U{u}", f"P{p}") for u in range(5) for p in range(u, 9)], columns=["user_id", "product_id"])
    counts = Counter()
    for rows in cooccurrence_counts(iter([items.assign(block_a=0, block_b=0, side=2)]), held):
        for a, b, n in rows.itertuples(index=False):
            counts[a, b] += n
    assert counts == {(f"P{a}", f"P{b}"): min(a, 4) + 1 for a in range(9) for b in range(a + 1, 9)}


def test_cohorts_follow_customers(spark):
    days = {"U1": ["2023-11-05", "2023-11-30", "2024-02-01"], "U2": ["2023-11-07"], "U3": ["2024-02-03", "bad"]}
    rows = [{"user_id": u, "sale_date": d, "total_amount": 1.5} for u, own in days.items() for d in own]
    found = {(str(r[0]), *r[1:]) for r in C.customer_cohorts(records(spark, rows)).collect()}
    assert found == {
        ("2023-11-01", 0, 2, 2, 1.0, 4.5), ("2023-11-01", 3, 2, 1, 0.5, 1.5), ("2024-02-01", 0, 1, 1, 1.0, 1.5),
    }


def ranked_right(scores, outcomes):
    """Share of pairs of a buyer and another in which the buyer has the higher score."""
    order = np.argsort(scores, kind="stable")
    values, inverse, counts = np.unique(np.array(scores)[order], return_inverse=True, return_counts=True)
    ranks = (np.cumsum(counts) - (counts - 1) / 2)[inverse]
    again = np.array(outcomes)[order]
    n = again.sum()
    return (ranks[again].sum() - n * (n + 1) / 2) / (n * (len(again) - n))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_purchase_prediction_on_held_out_days(spark, folder):
    data = f"{data_root()}/{folder}"
    rows = insights.purchase_prediction(spark, data).collect()
    latest = max(r.as_of for r in rows)
    before = [r for r in rows if r.as_of < latest]
    assert len({(r.as_of, r.user_id) for r in rows}) == len(rows)
    assert all(r.bought_again is None for r in rows if r.as_of == latest)
    sales = sale_records(spark, data).where(C.sale_day("sale_date") <= F.lit(before[0].as_of))
    counts = {r.user_id: r["count"] for r in sales.where("total_amount > 0").groupBy("user_id").count().collect()}
    again = [r.bought_again for r in before]
    found = ranked_right([r.probability for r in before], again)
    plain = ranked_right([counts.get(r.user_id, 0) for r in before], again)
    print(folder, found, plain, np.mean([r.probability for r in before]), np.mean(again))
    assert found >= plain - 0.02
    assert abs(np.mean([r.probability for r in before]) - np.mean(again)) < 0.15


def test_prediction_needs_no_history(spark):
    days = [("U1", "2024-01-05"), ("U2", "2024-01-20"), ("U1", "2024-02-01")]
    sales = spark.createDataFrame(days, "user_id string, sale_day string").selectExpr("user_id", "date(sale_day) AS sale_day")
    rows = PR.predict_purchases(sales, dt.date(2024, 1, 10), known=True).collect()
    assert [(r.user_id, r.probability, r.bought_again) for r in rows] == [("U1", 0.5, True)]
