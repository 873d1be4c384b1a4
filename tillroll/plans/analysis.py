"""Multi-report jobs: the curated zone, the core and full analyses, the
report chosen by name, and the dashboard's page refresh.

Where several reports need rows that take work to parse, a job parses and filters them
once and stores them for its duration, since Spark does not share work across actions
on its own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import explore as X
from tillroll.operators import reports as R
from tillroll.operators.filters import valid_sales
from tillroll.operators.measures import ranking_order
from tillroll.plans.reports import CATEGORY_SUMMARY_SQL
from tillroll.session import work_dir
from tillroll.sinks.files import write_concurrently, write_delimited, write_result
from tillroll.sources.delimited import scan_raw_zone, split_records
from tillroll.sources.documents import parse_documents
from tillroll.sources.fs import staged
from tillroll.sources.tables import doc_dumps, export_lines, sale_records
from tillroll.schema import SALE_COLUMNS
from tillroll.streaming.export import export_until_done, read_exports

# Columns the curated reports read; only these are parsed and cached.
CURATED_COLUMNS = [
    "user_id", "quantity", "total_amount", "sale_date", "category", "store_id",
    "payment_method", "region", "customer_age", "customer_gender", "discount_applied",
    "discount_amount",
]
# The nine reports of the curated zone and the folder each is stored in.
CURATED_REPORTS: list[tuple[str, Callable[[DataFrame], DataFrame]]] = [
    ("category_stats", R.category_stats),
    ("top_users", R.customer_spend),
    ("region_stats", R.region_stats),
    ("payment_stats", R.payment_stats),
    ("age_analysis", R.age_analysis),
    ("gender_stats", R.gender_stats),
    ("top_stores", R.store_ranking),
    ("discount_stats", R.discount_stats),
    ("daily_stats", R.daily_stats),
]


def _stored_counts(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Rows stored in each report folder, read back from the files."""
    parts = [
        spark.read.text(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows", F.lit(path).alias("path")
        )
        for name, path in folders.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def run_curated_reports(records: DataFrame, out_dir: str, values: bool = False) -> dict[str, str]:
    """Store the nine curated reports of the valid sales in ``records`` as
    tab-separated text, each in the folder of its name; with ``values`` also all of
    them as one Parquet table of that name. Returns the folder of each."""
    spark = records.sparkSession
    needed = valid_sales(records).select(*CURATED_COLUMNS)
    with staged(needed, work_dir(spark, "valid_sales")) as valid:
        reports = {name: report(valid) for name, report in CURATED_REPORTS}
        writes = {n: partial(write_delimited, df, f"{out_dir}/{n}") for n, df in reports.items()}
        if values:
            parts = [figure_values(df, name, df.columns[0]) for name, df in reports.items()]
            table = reduce(DataFrame.unionByName, parts)
            writes["values"] = partial(write_result, table, f"{out_dir}/values")
        return write_concurrently(writes)


def curated_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, raw_zone: str | None = None
) -> DataFrame:
    """Load the comma-separated raw zone once, keep valid sales, and store the
    nine curated reports as tab-separated text. Returns each report's stored
    row count. ``raw_zone`` names a folder of export files to read instead of
    the table of export lines in ``data_dir``."""
    records = scan_raw_zone(spark, raw_zone) if raw_zone else split_records(export_lines(spark, data_dir))
    folders = run_curated_reports(records, out_dir or work_dir(spark, "curated"))
    return _stored_counts(spark, {name: folders[name] for name, _ in CURATED_REPORTS})


def collection_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take the dumped sales collection to the curated reports: export it to a
    new raw zone, then report on what that zone holds. Returns all reports in
    one table: report, group_key, measure, value."""
    out_dir = out_dir or work_dir(spark, "collection")
    raw_zone = f"{out_dir}/raw"
    export_until_done(spark, doc_dumps(spark, data_dir), raw_zone)
    folders = run_curated_reports(read_exports(spark, raw_zone), f"{out_dir}/reports", values=True)
    return spark.read.parquet(folders["values"]).toDF("report", "group_key", "measure", "value")


def run_core_analysis(records: DataFrame, out_dir: str, k: int = 10) -> dict[str, DataFrame]:
    """The category summary and the top-k product/category pairs; the summary
    is saved as Parquet."""
    summary = R.category_summary(records)
    write_result(summary, f"{out_dir}/category_analysis")
    return {
        "category_analysis": summary,
        "top_products": R.top_product_categories(records, k),
    }


def core_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the core analysis over the dumped documents (read with the fixed
    schema, no defaults). Returns both reports in one table, ``report`` naming
    each: the category summary as saved (read back) and the top product and
    category pairs."""
    out_dir = out_dir or work_dir(spark, "core")
    docs = parse_documents(doc_dumps(spark, data_dir)).select(*SALE_COLUMNS)
    reports = run_core_analysis(docs, out_dir)
    saved = spark.read.parquet(f"{out_dir}/category_analysis")
    return saved.select(F.lit("category_analysis").alias("report"), "*").unionByName(
        reports["top_products"].select(F.lit("top_products").alias("report"), "*"),
        allowMissingColumns=True,
    )


def run_full_analysis(
    records: DataFrame, out_dir: str, products: int = 15, customers: int = 25
) -> DataFrame:
    """Global statistics and four saved reports: categories, top products, top
    customers and calendar trends. Each reads only the columns it needs from the files of
    ``records``."""
    outputs = {
        "categories": R.category_detail(records),
        "top_products": R.top_products(records, products),
        "top_customers": R.active_customers(records, customers),
        "trends": R.calendar_trends(records),
        "global_stats": R.global_stats(records),
    }
    write_concurrently(
        {name: partial(write_result, df, f"{out_dir}/{name}") for name, df in outputs.items()}
    )
    return records.sparkSession.read.parquet(f"{out_dir}/global_stats")


def full_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the full analysis over the typed raw zone; returns the global
    statistics as saved."""
    return run_full_analysis(sale_records(spark, data_dir), out_dir or work_dir(spark, "full"))


NAMED_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "category": R.category_summary,
    "products": R.top_product_categories,
    "users": R.top_customers,
}


def run_named_analysis(records: DataFrame, name: str = "category", limit: int | None = None) -> DataFrame:
    """One report chosen by name: ``category``, ``products`` or ``users``.

    ``limit`` caps the input rows, taken in sale_id then capture order; by
    default there is no cap. An unknown name raises ``ValueError``.
    """
    report = NAMED_REPORTS.get(name)
    if report is None:
        raise ValueError(f"unknown report {name!r}; choose one of {sorted(NAMED_REPORTS)}")
    if limit is not None:
        records = X.head_rows(records, limit)
    return report(records)


def named_analysis(spark: SparkSession, data_dir: str, name: str = "category") -> DataFrame:
    """The report chosen by name over the sales records (category by default)."""
    return run_named_analysis(sale_records(spark, data_dir), name)


# The dashboard's figures, and the column that names the items of each.
DASHBOARD_FIGURES: list[tuple[str, Callable[[DataFrame], DataFrame], str | None]] = [
    ("overview_kpis", R.overview_kpis, None),
    ("category_share", R.category_share, "category"),
    ("top_product_revenue", R.top_product_revenue, "product_name"),
    ("daily_series", R.daily_series, "sale_day"),
    ("customer_leaderboard", R.customer_leaderboard, "user_id"),
    ("describe_numeric", X.describe_numeric, "column_name"),
]


def figure_values(figure: DataFrame, name: str, key: str | None) -> DataFrame:
    """A report as one row per item and measure: figure, item, measure, value.
    A measure that is null keeps its row."""
    measures = F.array(
        *[
            F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
            for c in figure.columns
            if c != key
        ]
    )
    item = F.col(key).cast("string") if key else F.lit("")
    return figure.select(F.lit(name).alias("figure"), item.alias("item"), F.inline(measures))


def dashboard_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure of the dashboard in one table (figure, item, measure, value):
    headline figures, category shares, top products, daily series, the whole
    customer leaderboard and the description of numeric columns. All come from
    one listing of the table's files, and each reads only the columns it needs."""
    records = sale_records(spark, data_dir)
    return reduce(
        DataFrame.unionByName,
        [figure_values(report(records), name, key) for name, report, key in DASHBOARD_FIGURES],
    )


def dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute every dashboard figure and store them as Parquet, one partition
    per figure, so that a page reads just the figures it shows. Returns the
    stored figures."""
    path = f"{out_dir or work_dir(spark, 'dashboard')}/figures"
    write_result(dashboard_figures(spark, data_dir), path, partition_by=["figure"])
    return spark.read.parquet(path).select("figure", "item", "measure", "value")


# Reference SQL (DuckDB) for the default report chosen by name.
NAMED_ANALYSIS_SQL = CATEGORY_SUMMARY_SQL