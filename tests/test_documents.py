"""Reading sales documents: typed coercion, id derivation, defaults."""

from __future__ import annotations

import json
import os


def docs(spark, texts):
    rows = [("dump_a.jsonl", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "dump_file string, line_no long, doc string")


def test_inferred_table_has_the_union_of_fields(spark, scratch):
    from tillroll.plans.ingest import infer_documents

    texts = [
        '{"sale_id": "S1", "total_amount": 1, "coupon_code": "X"}',
        '{"sale_id": "S2", "total_amount": 2.5, "created_at": {"$date": "2024-01-01"}}',
        '{"sale_id": "S3", "created_at": "2024-01-02", "channel": "web"}',
    ]
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    spark.createDataFrame(
        [("d.jsonl", i + 1, t) for i, t in enumerate(texts)], "dump_file string, line_no long, doc string"
    ).write.parquet(os.path.join(folder, "doc_dumps.parquet"))
    out = infer_documents(spark, folder, os.path.join(scratch, "staged"))
    assert set(out.columns) == {"sale_id", "total_amount", "coupon_code", "created_at", "channel"}
    types = dict(out.dtypes)
    assert types["total_amount"] == "double" and types["created_at"] == "string"
    rows = {r.sale_id: r for r in out.collect()}
    assert rows["S1"].total_amount == 1.0 and rows["S2"].total_amount == 2.5
    assert rows["S1"].coupon_code == "X" and rows["S3"].channel == "web"
