"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all documents that no classifier learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int
) -> tuple[DataFrame, float]:
    """Up to ``rows`` documents of each label value 0 and 1 that are not held
    out, as (doc_id, text, label), and the share of label 1 among all labelled
    documents that are not held out (one half if there are none). The choice
    depends on doc_id alone, so it is the same in every run. Null labels and
    texts are left out.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        ~held_out() & F.col("label").isin(0, 1)
    )
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    order = F.xxhash64("doc_id")
    chosen = [usable.where(F.col("label") == v).orderBy(order, "doc_id").limit(rows) for v in (0, 1)]
    small = F.broadcast(chosen[0].unionByName(chosen[1]).dropDuplicates(["doc_id"]))
    return docs.select("doc_id", "text").where("text IS NOT NULL").join(small, "doc_id"), share
