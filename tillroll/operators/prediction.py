"""How likely customers are to buy again.

What customers did up to a day predicts whether they buy in the next ``HORIZON`` days. The
weights are learned one horizon earlier, where the outcome is known by that day, so no
prediction sees its own future.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON = 90
#: Customers are summed up in a grid of steps per doubling before weights are learned, so
#: what comes to the driver does not grow with their number.
STEPS = 2


def customers_at(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """What is known of each customer of ``sales`` (user_id, sale_day) on a day: the logarithms
    of their number of sales, of the days since the last one and of those since the first,
    and whether they buy in the days after it."""
    day, at = F.col("sale_day"), F.lit(as_of)
    past = day <= at
    per_customer = sales.where(day <= F.date_add(at, HORIZON)).groupBy("user_id").agg(
        F.count_if(past).alias("n"),
        F.max(F.when(past, day)).alias("last"),
        F.min(F.when(past, day)).alias("first"),
        F.bool_or(~past).alias("bought_again"),
    )
    days = lambda c: F.log1p(F.datediff(at, c)).alias(c)
    return per_customer.where(F.col("n") > 0).select(
        "user_id", F.log("n").alias("n"), days("last"), days("first"), "bought_again"
    )


def learn_weights(customers: DataFrame) -> list[float]:
    """Weights of a logistic model for ``bought_again``: a constant, then one for each of n,
    last and first. They are drawn a little towards zero, which decides them where the
    customers don't."""
    names = ["n", "last", "first"]
    level = [F.floor(F.col(c) * (STEPS / np.log(2))).alias(f"{c}_level") for c in names]
    cells = customers.groupBy(*level).agg(
        *[F.avg(c).alias(c) for c in names],
        F.count(F.lit(1)).alias("customers"),
        F.count_if("bought_again").alias("again"),
    )
    rows = np.array([[1.0, *r] for r in cells.select(*names, "customers", "again").collect()]).reshape(-1, 6)
    x, total, again = rows[:, :4], rows[:, 4], rows[:, 5]
    weights = np.zeros(4)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (again - total * chance) - weights
        curve = (x.T * (total * chance * (1 - chance))) @ x + np.eye(4)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights.tolist()


def _chance(weights: list[float]) -> Column:
    constant, n, last, first = map(F.lit, weights)
    score = constant + n * F.col("n") + last * F.col("last") + first * F.col("first")
    return 1 / (1 + F.exp(-score))


def predict_purchases(sales: DataFrame, as_of: dt.date, known: bool) -> DataFrame:
    """The chance of each customer with a sale by ``as_of`` to buy in the days after it, and
    whether they did if that is ``known``, else null."""
    weights = learn_weights(customers_at(sales, as_of - dt.timedelta(days=HORIZON)))
    outcome = F.col("bought_again") if known else F.lit(None).cast("boolean")
    return customers_at(sales, as_of).select(
        F.lit(as_of).alias("as_of"), "user_id", _chance(weights).alias("probability"),
        outcome.alias("bought_again"),
    )
