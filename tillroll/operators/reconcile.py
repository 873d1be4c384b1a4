"""Checking a written raw zone against its source.

An export can be right when it is written and wrong when it is read: files get lost in
a copy, are copied twice, are cut off or edited. The audit reads the files as they are
now and says, for each export, what no longer agrees with the documents it was made of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum
from tillroll.functions.text import csv_safe_text
from tillroll.schema import EXPORT_HEADER, SALE_COLUMNS, SALE_FIELDS
from tillroll.sources.delimited import LINE_SEP, split_records
from tillroll.sources.fs import exists


def as_exported(documents: DataFrame) -> DataFrame:
    """Normalised documents with their texts as an export writes them."""
    texts = {n: csv_safe_text(F.col(n)) for n, t in SALE_FIELDS if t.simpleString() == "string"}
    return documents.withColumns(texts)


def zone_lines(spark: SparkSession, raw_zone: str) -> DataFrame:
    """Every line below its header in the files of a raw zone, with the name of the export
    that the file belongs to: the folder right under the zone."""
    if not exists(spark, raw_zone):
        return spark.createDataFrame([], "export string, line string")
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", LINE_SEP).text(raw_zone)
    return lines.select(
        F.element_at(F.split("_metadata.file_path", "/"), -2).alias("export"), F.col("value").alias("line")
    ).where(F.col("line") != EXPORT_HEADER)


def audit_exports(spark: SparkSession, raw_zone: str, source: DataFrame) -> DataFrame:
    """Audit every export of ``raw_zone``, and every export that ``source`` names.

    ``source`` has a row for each exported document (the twenty columns, see
    :func:`as_exported`) and ``export``, the one that it belongs to. Returns per export:
    ``documents`` that belong to it; ``records`` (lines with twenty cells) and ``malformed`` (other lines); ``missing``, its
    documents without a record in it; ``repeated``, records of a sale_id beyond the first
    in the whole zone; ``altered``, records that differ from their document or have none;
    and ``revenue``, the exact sum of its records' amounts.

    Equal records are counted before they meet their document, so a record that was copied
    a million times is one row there.
    """
    lines = zone_lines(spark, raw_zone)
    whole = F.size(F.split("line", ",", -1)) == len(SALE_COLUMNS)
    per_line = lines.groupBy("export").agg(
        F.count_if(whole).alias("records"), F.count_if(~whole).alias("malformed")
    )
    records = split_records(lines.where(whole), empty_text_as_null=False, keep=["export"])
    revenue = records.groupBy("export").agg(money_sum("total_amount").alias("revenue"))

    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in SALE_COLUMNS]
    content = F.xxhash64(*texts)
    document = source.select("sale_id", F.col("export").alias("home"), content.alias("expected"))
    unlike = ~F.coalesce(F.col("content") == F.col("expected"), F.lit(False))
    of_document = Window.partitionBy("sale_id")
    found = (
        records.groupBy("sale_id", "export", content.alias("content"))
        .agg(F.count(F.lit(1)).alias("n"))
        .join(document, "sale_id", "left")
        .groupBy("sale_id", "export", "home")
        .agg(F.sum("n").alias("n"), F.sum(F.when(unlike, F.col("n")).otherwise(0)).alias("altered"))
        .withColumn("first", F.min("export").over(of_document))
        .withColumn("repeated", F.col("n") - (F.col("export") == F.col("first")).cast("int"))
    )
    compared = found.groupBy("export").agg(
        F.sum("repeated").alias("repeated"),
        F.sum("altered").alias("altered"),
        F.count_if(F.col("export") == F.col("home")).alias("present"),
    )
    wanted = document.groupBy(F.col("home").alias("export")).agg(F.count(F.lit(1)).alias("documents"))
    joined = wanted.join(per_line, "export", "full").join(revenue, "export", "full").join(
        compared, "export", "full"
    )
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return joined.select(
        "export",
        count("documents").alias("documents"),
        count("records").alias("records"),
        count("malformed").alias("malformed"),
        (count("documents") - count("present")).alias("missing"),
        count("repeated").alias("repeated"),
        count("altered").alias("altered"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )
