"""Grouped reports and rankings over sales records.

Each function takes a DataFrame with the sales record columns and returns a
lazy report. Reports on "valid" sales keep only positive amounts first; the
others count every row, repeated captures included, with NaN amounts taken
as null. Money totals are exact (see :mod:`tillroll.functions.money`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.bands import age_band
from tillroll.functions.dates import calendar_parts, sale_day
from tillroll.functions.money import money_count, money_sum, round_cents
from tillroll.operators import measures as M
from tillroll.operators.filters import valid_sales
from tillroll.operators.measures import grouped_report, key_order

# Decimal for re-summing report totals, which are whole ten-thousandths.
T_WIDE = "decimal(38,4)"

# Reports over valid sales, stored as tab-separated text.


def category_stats(df: DataFrame) -> DataFrame:
    """Valid sales per category with revenue, average sale, units and average units."""
    return grouped_report(
        valid_sales(df),
        ["category"],
        [M.sale_count(), M.revenue(), M.avg_sale(), M.units(), M.avg_units()],
    )


def region_stats(df: DataFrame) -> DataFrame:
    """Valid sales, revenue, average sale and distinct customers per region."""
    return grouped_report(
        valid_sales(df), ["region"], [M.sale_count(), M.revenue(), M.avg_sale(), M.customers()]
    )


def payment_stats(df: DataFrame) -> DataFrame:
    """Valid sales, revenue and average transaction per payment method."""
    return grouped_report(
        valid_sales(df), ["payment_method"], [M.sale_count(), M.revenue(), M.avg_sale()]
    )


def age_analysis(df: DataFrame) -> DataFrame:
    """Valid sales, revenue, average sale and customers per age band."""
    return grouped_report(
        valid_sales(df),
        [age_band("customer_age").alias("age_group")],
        [M.sale_count(), M.revenue(), M.avg_sale(), M.customers()],
    )


def gender_stats(df: DataFrame) -> DataFrame:
    """Valid sales, revenue, average sale and customers per gender as stored."""
    return grouped_report(
        valid_sales(df),
        [F.col("customer_gender").alias("gender")],
        [M.sale_count(), M.revenue(), M.avg_sale(), M.customers()],
    )


def discount_stats(df: DataFrame) -> DataFrame:
    """Valid sales and revenue split by the discount flag, with discounts given."""
    return grouped_report(
        valid_sales(df),
        ["discount_applied"],
        [M.sale_count(), M.revenue(), M.discount_total(), M.avg_discount()],
    )


def daily_stats(df: DataFrame) -> DataFrame:
    """Valid sales, revenue, average sale and customers per sale_date string."""
    return grouped_report(
        valid_sales(df), ["sale_date"], [M.sale_count(), M.revenue(), M.avg_sale(), M.customers()]
    )


def customer_spend(df: DataFrame) -> DataFrame:
    """Every customer's valid spend, purchases, average and items, highest first."""
    return grouped_report(
        valid_sales(df),
        ["user_id"],
        [M.revenue(), M.sale_count(), M.avg_sale(), M.units()],
        rank_by="revenue",
    )


def store_ranking(df: DataFrame) -> DataFrame:
    """Every store's valid sales, revenue, average sale and customers, highest first."""
    return grouped_report(
        valid_sales(df),
        ["store_id"],
        [M.sale_count(), M.revenue(), M.avg_sale(), M.customers()],
        rank_by="revenue",
    )


# Reports over all rows.


def category_summary(df: DataFrame) -> DataFrame:
    """Count, revenue and average sale per category, highest revenue first."""
    return grouped_report(
        df, ["category"], [M.sale_count(), M.revenue(), M.avg_sale()], rank_by="revenue"
    )


def category_detail(df: DataFrame) -> DataFrame:
    """Category summary plus the largest sale and units sold."""
    return grouped_report(
        df,
        ["category"],
        [M.sale_count(), M.revenue(), M.avg_sale(), M.max_sale(), M.units()],
        rank_by="revenue",
    )


def category_revenue(df: DataFrame) -> DataFrame:
    """Count and revenue per category, highest revenue first."""
    return grouped_report(df, ["category"], [M.sale_count(), M.revenue()], rank_by="revenue")


def category_share(df: DataFrame) -> DataFrame:
    """Revenue per non-null category and its share of the total.

    The total is a scalar subquery over the (small) grouped result, so it is
    computed once and never joined; a zero total gives null shares.
    """
    grouped = grouped_report(
        df, ["category"], [M.revenue(zero_when_empty=True)], drop_null_keys=True
    )
    total = grouped.select(F.sum(F.col("revenue").cast(T_WIDE)).cast("double")).scalar()
    return grouped.withColumn("share", F.try_divide(F.col("revenue"), total))



def top_product_categories(df: DataFrame, k: int = 10) -> DataFrame:
    """Top (product, category) pairs by revenue."""
    return grouped_report(
        df,
        ["product_name", "category"],
        [M.sale_count(), M.revenue()],
        rank_by="revenue",
        limit=k,
    )


def top_products(df: DataFrame, k: int = 10) -> DataFrame:
    """Top products by revenue with sales, units and mean sale amount."""
    return grouped_report(
        df,
        ["product_name"],
        [M.sale_count(), M.units(), M.revenue(), M.avg_sale()],
        rank_by="revenue",
        limit=k,
    )


def top_product_revenue(df: DataFrame, k: int = 5) -> DataFrame:
    """The products with the highest revenue, for a bar chart; null names left out."""
    return grouped_report(
        df,
        ["product_name"],
        [M.revenue(zero_when_empty=True)],
        rank_by="revenue",
        limit=k,
        drop_null_keys=True,
    )


def product_ranking(df: DataFrame) -> DataFrame:
    """All products ranked by revenue with their number of sales."""
    return grouped_report(
        df, ["product_name"], [M.sale_count(), M.revenue()], rank_by="revenue"
    )


def top_customers(df: DataFrame, k: int | None = 10) -> DataFrame:
    """Customers by spend with purchases and average purchase."""
    return grouped_report(
        df,
        ["user_id"],
        [M.sale_count(), M.revenue(), M.avg_sale()],
        rank_by="revenue",
        limit=k,
    )


def active_customers(df: DataFrame, k: int = 20) -> DataFrame:
    """Top customers by spend with the number of categories they bought."""
    return grouped_report(
        df,
        ["user_id"],
        [M.sale_count(), M.revenue(), M.avg_sale(), M.categories()],
        rank_by="revenue",
        limit=k,
    )


def customer_totals(df: DataFrame) -> DataFrame:
    """Spend per customer over all sales, highest first."""
    return grouped_report(df, ["user_id"], [M.revenue()], rank_by="revenue")


def customer_leaderboard(df: DataFrame, k: int | None = None) -> DataFrame:
    """Customer leaderboard with spend and average rounded to cents before ranking.

    Null customers are left out; sale_count counts non-null amounts.
    """
    exact = money_sum("total_amount")
    n = money_count("total_amount")
    out = (
        df.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(exact.alias("_sum"), n.alias("sale_count"))
        .select(
            "user_id",
            round_cents(F.coalesce(F.col("_sum"), F.lit(0.0))).alias("revenue"),
            "sale_count",
            round_cents(F.try_divide(F.col("_sum"), F.col("sale_count").cast("double"))).alias(
                "avg_sale"
            ),
        )
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("user_id").asc_nulls_last())
    )
    return out.limit(k) if k is not None else out


def report_totals(report: DataFrame, measure: str = "revenue") -> DataFrame:
    """Row count and exact total of a finished report's measure (0 when none)."""
    return report.agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.coalesce(
            F.sum(F.col(measure).cast(T_WIDE)).cast("double"), F.lit(0.0)
        ).alias("report_revenue"),
    )


# Whole-table figures.


def row_count(df: DataFrame) -> DataFrame:
    """Rows of the table."""
    return df.agg(M.sale_count())


def overview_kpis(df: DataFrame) -> DataFrame:
    """Headline figures; revenue and average are 0 rather than null, so an
    empty table gives all zeros."""
    return df.agg(
        M.sale_count(),
        M.revenue(zero_when_empty=True),
        F.coalesce(M.avg_sale(), F.lit(0.0)).alias("avg_sale"),
        M.customers(),
    )


def global_stats(df: DataFrame) -> DataFrame:
    """Sales, revenue, average and exact distinct customers, products, categories."""
    return df.agg(
        M.sale_count(),
        M.revenue(),
        M.avg_sale(),
        M.customers(),
        M.products(),
        M.categories(),
    )


# Calendar reports.


def daily_series(df: DataFrame) -> DataFrame:
    """Revenue (rounded to cents, 0 when none) and count of amounts per parsed
    day, in day order; rows without a day are left out, gaps are not filled."""
    day = sale_day("sale_date").alias("sale_day")
    return (
        df.select(day, "total_amount")
        .where(F.col("sale_day").isNotNull())
        .groupBy("sale_day")
        .agg(
            round_cents(F.coalesce(money_sum("total_amount"), F.lit(0.0))).alias("revenue"),
            money_count("total_amount").alias("sale_count"),
        )
        .orderBy("sale_day")
    )


def calendar_trends(df: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Sales, revenue and average per year, month and weekday of the sale day.

    Rows without a day form one group whose three keys are null.
    """
    keys = calendar_parts(sale_day(date_col))
    return grouped_report(
        df, keys, [M.sale_count(), M.revenue(), M.avg_sale()]
    ).orderBy(*key_order(["year", "month", "day_of_week"]))


def monthly_category_trend(df: DataFrame) -> DataFrame:
    """Sales, revenue and average per calendar month and category."""
    dated = df.withColumn("_day", sale_day("sale_date")).where(F.col("_day").isNotNull())
    return grouped_report(
        dated,
        [F.year("_day").alias("year"), F.month("_day").alias("month"), F.col("category")],
        [M.sale_count(), M.revenue(), M.avg_sale()],
    )

