"""SQL fragments for the reference SQL of the reports (DuckDB dialect).

The reports state their results as SQL over the raw tables registered as views
under their own names; the test suite runs that SQL in DuckDB and compares.
"""

# An amount with NaN taken as null.
AMOUNT = "CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END"
# Exact revenue: decimal sum of the non-null, non-NaN amounts.
REVENUE = f"CAST(sum(CAST({AMOUNT} AS DECIMAL(18,4))) AS DOUBLE)"
# Revenue divided by the number of non-null, non-NaN amounts.
AVG_SALE = f"CASE WHEN count({AMOUNT}) = 0 THEN NULL ELSE {REVENUE} / count({AMOUNT}) END"
# A valid sale has a positive, non-NaN amount.
VALID = "total_amount > 0 AND NOT isnan(total_amount)"
# The calendar day of a sale date written yyyy-mm-dd, alone or followed by T or a space.
SALE_DAY = (
    "CASE WHEN regexp_matches(sale_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$', 's') "
    "THEN TRY_CAST(substr(sale_date, 1, 10) AS DATE) END"
)
_BARE = "nullif(trim({0}, ' ' || chr(9) || chr(10) || chr(13)), '')"
_LABEL = f"nullif(lower({_BARE}), 'unknown')"
# The latest capture of each sale.
LATEST = "SELECT DISTINCT ON (sale_id) * FROM sale_records ORDER BY sale_id, exported_at DESC"
# The same, cleaned, with the problems of each.
_DAY = (
    f"COALESCE({SALE_DAY}, CASE WHEN regexp_matches(sale_date, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') "
    "THEN TRY_CAST(substr(sale_date, 7, 4) || '-' || substr(sale_date, 4, 2) || '-' || "
    "substr(sale_date, 1, 2) AS DATE) END)"
)
CONFORMED = (
    "SELECT *, concat_ws(',', CASE WHEN sale_day IS NULL THEN 'date' END, "
    "CASE WHEN total_amount IS NULL THEN 'amount' END, "
    "CASE WHEN quantity IS NULL OR quantity < 1 THEN 'quantity' END) AS problems FROM ("
    f"SELECT sale_id, user_id, product_id, store_id, {_DAY} AS sale_day, "
    + ", ".join(f"{_LABEL.format(c)} AS {c}" for c in ("category", "region", "payment_method"))
    + f", CASE WHEN lower({_BARE.format('customer_gender')}) IN ('f', 'female') THEN 'F' "
    f"WHEN lower({_BARE.format('customer_gender')}) IN ('m', 'male') THEN 'M' END AS gender, "
    f"quantity, {AMOUNT} AS total_amount, exported_at FROM ({LATEST}))"
)


def round_cents(x: str) -> str:
    """Round to cents, halves to even, on the scaled double."""
    return f"(round_even(({x}) * 100, 0) / 100)"
