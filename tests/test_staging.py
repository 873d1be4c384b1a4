"""The staging zone, the history of sale documents and the monthly cube: whatever the
order and split of the captures, stored tables equal those made at once. All sales are
made up."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from tests.rows import records
from tillroll.operators import cube as CB
from tillroll.operators import history as H
from tillroll.operators.conformed import accepted, conform
from tillroll.operators.current import latest_captures
from tillroll.plans import staging

DAY = dt.datetime(2024, 3, 1)


def captures(spark, n=160, seed=1):
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        sale = pick.randrange(n // 4)
        # Ids as the database gives them, with their time of creation in front.
        rows.append({
            "sale_id": f"{0x65E10000 + sale * 0x100000:08x}{sale:016x}" if sale % 5 else f"s{sale}",
            "user_id": pick.choice(["U1", "U2", "U3", None]),
            "region": pick.choice(["North", " north", "South", None, "Unknown"]),
            "category": pick.choice(["Home", "HOME", "Toys"]),
            "quantity": pick.choice([1, 2, 2, 2, 0, None]),
            "total_amount": pick.choice([5.0, 5.0, -2.5, 0.0, -0.0, math.nan, None]),
            "sale_date": pick.choice(["2024-01-05", "2024-02-10", "11/02/2024", "2024-02-30", None]),
            "exported_at": DAY + dt.timedelta(hours=pick.randrange(60)),
        })
    # A capture is the same wherever it is repeated.
    once = {(r["sale_id"], r["exported_at"]): r for r in rows}
    return records(spark, [*once.values(), *list(once.values())[::3]])


def in_batches(df, parts):
    dealt = df.withColumn("_batch", F.pmod(F.xxhash64("sale_id", "exported_at"), F.lit(parts)))
    return [dealt.where(F.col("_batch") == i).drop("_batch") for i in range(parts)]


def test_history_does_not_depend_on_batches(spark, scratch):
    df = captures(spark)
    whole = rows_of(H.versions(df).select(*H.HISTORY_SCHEMA.fieldNames()))
    table = os.path.join(scratch, "history")
    for batch in in_batches(df, 3):
        last = H.add_captures(spark, batch, table)
    assert_same_rows(rows_of(H.read_history(spark, table)), whole)
    assert H.add_captures(spark, in_batches(df, 3)[0], table) == last


def test_late_capture_splits_a_version(spark, scratch):
    at = lambda hour: DAY + dt.timedelta(hours=hour)
    row = lambda hour, quantity: {"sale_id": "a", "quantity": quantity, "exported_at": at(hour)}
    table = os.path.join(scratch, "history")
    H.add_captures(spark, records(spark, [row(1, 7), row(5, 7), row(9, 7)]), table)
    H.add_captures(spark, records(spark, [row(3, 8)]), table)
    history = H.read_history(spark, table)
    found = [
        (r.version, r.valid_from, r.valid_to, len(r.captured_at), r.changed, r.quantity)
        for r in history.orderBy("version").collect()
    ]
    assert found == [
        (1, at(1), at(3), 1, "", 7), (2, at(3), at(5), 1, "quantity", 8), (3, at(5), None, 2, "quantity", 7),
    ]
    seen = {h: [r.quantity for r in H.sales_at(history, at(h)).collect()] for h in (0, 1, 2, 4, 5, 99)}
    assert seen == {0: [], 1: [7], 2: [7], 4: [8], 5: [7], 99: [7]}


def test_last_versions_are_the_current_sales(spark):
    df = captures(spark, seed=4)
    last = H.versions(df).where("valid_to IS NULL").select("sale_id", "quantity", "category")
    assert_same_rows(rows_of(last), rows_of(latest_captures(df).select("sale_id", "quantity", "category")))


@pytest.mark.parametrize("parts", [1, 4])
def test_cube_does_not_depend_on_batches(spark, scratch, parts):
    df = captures(spark, seed=2)
    sales = accepted(conform(latest_captures(df))).withColumn("sale_month", F.trunc("sale_day", "month"))
    expected = rows_of(CB.monthly_cube(sales))
    table = os.path.join(scratch, "cube")
    for batch in in_batches(df, parts):
        last = CB.apply_captures(spark, batch, table)
    assert_same_rows(rows_of(CB.read_cube(spark, table)), expected)
    assert CB.apply_captures(spark, df, table) == last


def test_zones_are_apart_and_replaced(spark, sf001, scratch):
    out = os.path.join(scratch, "zones")
    for _ in range(2):
        rows = staging.conformed_sales(spark, sf001, out)
    good, bad = (spark.read.parquet(f"{out}/zone={z}") for z in ("staging", "quarantine"))
    assert good.where("problems <> ''").count() == 0 and bad.where("problems = ''").count() == 0
    assert good.count() + bad.count() == rows.count() == rows.select("sale_id").distinct().count()
    assert good.where("sale_month <> date_format(sale_day, 'yyyy-MM')").count() == 0
