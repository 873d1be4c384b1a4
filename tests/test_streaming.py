"""Streaming views give the same result however the captures are split into
batches, in whatever order they arrive, and across restarts."""

from __future__ import annotations

import datetime as dt
import math
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import records
from tillroll.operators.current import latest_captures
from tillroll.operators.reports import category_summary
from tillroll.schema import RECORD_SCHEMA
from tillroll.plans import exports, live
from tillroll.streaming import live as L


ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "double": pa.float64(),
               "boolean": pa.bool_(), "timestamp_ntz": pa.timestamp("us")}
ARROW_SCHEMA = pa.schema([(f.name, ARROW_TYPES[f.dataType.simpleString()]) for f in RECORD_SCHEMA])


def captures(spark):
    day = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(40):
        rows.append({
            "sale_id": f"s{i % 15:02d}",
            "category": [None, "Home", "home", " Home"][i % 4],
            "total_amount": [12.5, -3.0, math.nan, None, 7.25][i % 5],
            "sale_date": ["2024-02-28", "2024-02-20", "bad", "2024-02-29T10:00:00"][i % 4],
            "exported_at": day + dt.timedelta(hours=6 * i),
        })
    return records(spark, rows)


def write_split(df, folder, parts, reverse=False):
    """Write the rows as ``parts`` files in capture order (or interleaved and
    reversed), oldest file first by modification time."""
    os.makedirs(folder, exist_ok=True)
    rows = sorted((r.asDict() for r in df.collect()), key=lambda r: r["exported_at"])
    if reverse:
        chunks = [rows[i::parts] for i in range(parts)][::-1]
    else:
        chunks = [rows[i * len(rows) // parts:(i + 1) * len(rows) // parts] for i in range(parts)]
    for n, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part_{n:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(chunk, schema=ARROW_SCHEMA), path)
        stamp = time.time() - 1000 + n
        os.utime(path, (stamp, stamp))


def _plain(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def run(start, stream, out, checkpoint):
    for _ in range(2):
        queries = start(stream(), out, checkpoint, available_now=True)
        for q in queries if isinstance(queries, list) else [queries]:
            q.awaitTermination()


def test_category_totals_match_batch(spark, scratch):
    df = captures(spark)
    src = os.path.join(scratch, "src")
    write_split(df, src, 4)
    out = os.path.join(scratch, "out")
    run(L.start_category_totals, lambda: L.capture_stream(spark, src, 1), out, os.path.join(scratch, "ck"))
    got = sorted(L.read_category_totals(spark, out).collect(), key=str)
    expected = sorted(category_summary(df).collect(), key=str)
    assert got == expected


def test_current_sales_any_arrival_order(spark, scratch):
    df = captures(spark)
    expected = sorted(latest_captures(df).collect(), key=str)
    for reverse in (False, True):
        base = os.path.join(scratch, f"r{reverse}")
        write_split(df, os.path.join(base, "src"), 5, reverse=reverse)
        run(L.start_current_sales, lambda: L.capture_stream(spark, os.path.join(base, "src"), 1),
            os.path.join(base, "out"), os.path.join(base, "ck"))
        got = sorted(L.read_current_sales(spark, os.path.join(base, "out")).collect(), key=str)
        assert [_plain(r) for r in got] == [_plain(r) for r in expected]


def test_daily_revenue_on_time_and_late(spark, scratch):
    df = captures(spark)
    src = os.path.join(scratch, "src")
    write_split(df, src, 6)
    out = os.path.join(scratch, "out")
    run(L.start_daily_revenue, lambda: L.capture_stream(spark, src, 1), out, os.path.join(scratch, "ck"))
    got = {r.sale_day: (r.sale_count, r.revenue, r.late_count) for r in L.read_daily_revenue(spark, out).collect()}
    # Brute force over the same rows, by the definition of a late capture.
    expected = {}
    for r in df.collect():
        a = r.total_amount
        if a is None or math.isnan(a) or a <= 0 or r.sale_date == "bad":
            continue
        day = dt.date.fromisoformat(r.sale_date[:10])
        late = r.exported_at >= dt.datetime.combine(day + dt.timedelta(days=8), dt.time())
        n, rev, nl = expected.get(day, (0, 0.0, 0))
        expected[day] = (n + (not late), rev + (0.0 if late else a), nl + late)
    assert got == expected


def test_views_are_empty_before_any_capture(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    for start, read in [(L.start_category_totals, L.read_category_totals),
                        (L.start_current_sales, L.read_current_sales),
                        (L.start_daily_revenue, L.read_daily_revenue)]:
        base = os.path.join(scratch, start.__name__)
        run(start, lambda: L.capture_stream(spark, src, 1), os.path.join(base, "out"), os.path.join(base, "ck"))
        assert read(spark, os.path.join(base, "out")).count() == 0


def test_future_dated_sale_does_not_close_earlier_days(spark, scratch):
    days = [("a", "2024-12-31", 1), ("b", "2024-03-01", 2), ("c", "2024-03-03", 4), ("d", "2024-03-02", 5)]
    rows = [
        {"sale_id": i, "sale_date": d, "total_amount": 5.0, "exported_at": dt.datetime(2024, 3, n)}
        for i, d, n in days
    ]
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    write_split(records(spark, rows), src, 4)
    run(L.start_daily_revenue, lambda: L.capture_stream(spark, src, 1), out, os.path.join(scratch, "ck"))
    got = {str(r.sale_day): (r.sale_count, r.revenue) for r in L.read_daily_revenue(spark, out).collect()}
    assert got == {day: (1, 5.0) for _, day, _ in days}


def test_streams_read_tables_of_part_files(spark, scratch, sf001):
    for name in ("sale_records", "doc_dumps"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        table.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    jobs = [live.streaming_category_totals, live.streaming_current_sales]
    for job in [*jobs, live.streaming_daily_revenue, exports.continuous_export]:
        parts, single = job(spark, scratch), job(spark, sf001)
        assert single.count() > 0
        assert parts.exceptAll(single).count() == 0 and parts.count() == single.count()
