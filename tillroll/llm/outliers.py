"""Quality rules over text statistics, with robust outlier rejection.

Fixed rules reject very short and very repetitive texts. The others are judged
by how unusual their statistics are together: for each language and source, the
minimum-covariance-determinant estimate of location and scatter comes from the
most central three quarters of the documents, so junk cannot hide by shifting
the averages. Everything is DataFrame functions; each estimation step is a pair
of grouped aggregations over a narrow table.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import Stages

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: The vector's statistics, with the smallest spread that counts as one unit:
#: differences below it are noise even where most documents agree exactly.
SPREAD_FLOOR = {"size": 0.3, "length": 0.08, "symbols": 0.35, "lines": 0.35, "repeats": 0.5}
CENTRAL_SHARE = 0.75
#: Median of the chi-squared distribution with five degrees of freedom.
CHI2_MEDIAN = 4.351
#: Squared distance beyond which a vector is an outlier. Real text statistics have
#: heavier tails than a normal distribution, whose 0.9999 quantile is 26; among
#: labelled documents the good ones reach 70 and junk starts at 100.
CUTOFF = 80.0
#: A table of at most so many groups is sent to every task.
BROADCAST_GROUPS = 20_000


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without text, with counts of its words, their characters,
    symbols, repeated lines, and words in three-word windows that occur twice or
    more. Null, empty and blank texts count as zero throughout."""
    spaced = F.translate("_text", SPACES[1:], " " * 5)
    line_has_word = lambda line: F.btrim(line, F.lit(SPACES)) != ""
    rest = [c for c in docs.columns if c != "text"]
    base = (
        docs.select(*rest, F.coalesce("text", F.lit("")).alias("_text"))
        .withColumn("_words", F.array_remove(F.split(spaced, " "), ""))
        .withColumn("_lines", F.filter(F.split("_text", "\n"), line_has_word))
        .select(
            *rest,
            "_words",
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.translate("_text", SPACES, "")).cast("long").alias("word_chars"),
            (F.length("_text") - F.length(F.translate("_text", SYMBOLS, "")))
            .cast("long")
            .alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        )
    )
    window = lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2))
    hashed = base.withColumn(
        "_windows",
        F.when(F.col("n_words") < 3, F.array().cast("array<long>")).otherwise(
            F.slice(F.transform("_words", window), 1, F.greatest(F.size("_words") - 2, F.lit(1)))
        ),
    ).drop("_words")
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = hashed.withColumn(
        "_sorted",
        F.when(
            repeated,
            F.sort_array(
                F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))
            ),
        ),
    ).drop("_windows")
    same = lambda x, k: x["h"] == F.get("_sorted", k)["h"]
    marked = F.transform(
        "_sorted",
        lambda x, i: F.when(
            F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False)),
            x["at"],
        ),
    )
    starts = placed.withColumn("_starts", F.sort_array(F.array_compact(marked))).drop("_sorted")
    covered = F.transform(
        "_starts",
        lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1), at + 3) - at),
    )
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    return starts.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("_starts")


def _vector() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    share = lambda c: F.log1p(100 * F.col(c) / words)
    return {
        "size": F.log("n_words"),
        "length": F.log(F.col("word_chars") / words),
        "symbols": share("n_symbols"),
        "lines": share("n_dup_lines"),
        "repeats": share("n_repeat_words"),
    }


def _join(rows: DataFrame, groups: DataFrame, few: bool) -> DataFrame:
    return rows.join(F.broadcast(groups) if few else groups, "group")


def _distances(rows: DataFrame, names: list[str]) -> DataFrame:
    """Add the squared Mahalanobis distance, by forward substitution with the
    Cholesky factor whose entries are columns l_i_j of the row."""
    for i, name in enumerate(names):
        known = [F.col(f"l_{i}_{j}") * F.col(f"z_{j}") for j in range(i)]
        rest = F.col(name) - F.col(f"mean_{i}") - reduce(add, known, F.lit(0.0))
        rows = rows.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    return rows.withColumn(
        "distance", reduce(add, [F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(names))])
    )


def _central_estimate(rows: DataFrame, names: list[str], few: bool) -> DataFrame:
    """Mean, Cholesky factor of the covariance and log determinant of each
    group's most central rows by ``distance``."""
    limits = rows.groupBy("group").agg(
        F.percentile_approx("distance", F.lit(CENTRAL_SHARE), F.lit(10_000)).alias("limit")
    )
    central = _join(rows.select("group", "distance", *names), limits, few).where("distance <= limit")
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    groups = central.groupBy("group").agg(
        *[F.avg(n).alias(f"mean_{i}") for i, n in enumerate(names)],
        *[F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs],
    )
    for i, j in pairs:
        known = [F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)]
        rest = F.col(f"c_{i}_{j}") - reduce(add, known, F.lit(0.0))
        if i == j:
            floor = SPREAD_FLOOR[names[i]] ** 2
            entry = F.sqrt(F.greatest(rest, F.lit(0.0)) + floor)
        else:
            entry = rest / F.col(f"l_{j}_{j}")
        groups = groups.withColumn(f"l_{i}_{j}", entry)
    determinant = reduce(add, [2 * F.log(f"l_{i}_{i}") for i in range(len(names))])
    return groups.withColumn("log_determinant", determinant).drop(*[f"c_{i}_{j}" for i, j in pairs])


def robust_estimates(
    rows: DataFrame, names: list[str], stages: Stages, few: bool, most_steps: int = 12
) -> DataFrame:
    """Minimum-covariance-determinant estimate of each ``group`` of ``rows``.

    Starts from the rows nearest to the medians in units of the median absolute
    deviation, then repeats: estimate from the central rows, measure distances,
    choose the central rows anew. The determinant falls at every step; the steps
    end when no group's falls any further.
    """
    middle = lambda c: F.percentile_approx(c, F.lit(0.5), F.lit(10_000))
    medians = stages.keep(rows.groupBy("group").agg(*[middle(n).alias(f"mid_{n}") for n in names]))
    offsets = _join(rows, medians, few)
    away = lambda n: F.abs(F.col(n) - F.col(f"mid_{n}"))
    spreads = offsets.groupBy("group").agg(
        *[
            F.greatest(1.4826 * middle(away(n)), F.lit(SPREAD_FLOOR[n])).alias(f"unit_{n}")
            for n in names
        ]
    )
    scaled = [F.pow(away(n) / F.col(f"unit_{n}"), 2) for n in names]
    start = _join(offsets, spreads, few).withColumn("distance", reduce(add, scaled))
    estimate = stages.keep(_central_estimate(start, names, few))
    for _ in range(most_steps):
        measured = _distances(_join(rows, estimate, few), names)
        better = stages.keep(_central_estimate(measured, names, few))
        old = estimate.select("group", F.col("log_determinant").alias("old"))
        fall = better.join(old, "group").agg(F.max(F.col("old") - F.col("log_determinant"))).first()[0]
        estimate = better
        if fall is None or fall < 0.01:
            break
    measured = _distances(_join(rows, estimate, few), names)
    units = measured.groupBy("group").agg(
        F.greatest(middle("distance") / CHI2_MEDIAN, F.lit(1.0)).alias("unit")
    )
    return stages.keep(estimate.join(units, "group"))


def judge_quality(docs: DataFrame, least_group: int = 200) -> DataFrame:
    """Statistics and verdict for each row of ``docs``: all its columns but text,
    the counts of ``text_statistics``, base_failed (under 50 words, or over half
    of them in repeated windows), distance and kept.

    Languages and sources with fewer than ``least_group`` documents to judge are
    estimated together, by language if that gives enough, else all as one. A
    null language or source is a value of its own. Rows that fail the fixed
    rules have no distance. Columns named like an added one are replaced.
    """
    stages = Stages(docs.sparkSession, "outliers")
    names = list(SPREAD_FLOOR)
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    made += ["base_failed", "distance", "kept", "group", *names]
    inputs = docs.drop(*[c for c in made if c in docs.columns])
    for column in ("lang", "source"):
        if column not in inputs.columns:
            inputs = inputs.withColumn(column, F.lit(None).cast("string"))
    counted = text_statistics(inputs).withColumn(
        "base_failed",
        (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    )
    measured = stages.keep(counted)
    fine, coarse = F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang"))
    measured = measured.withColumn("_fine", fine)
    rows = measured.where(~F.col("base_failed")).withColumns(_vector())

    sizes = rows.groupBy("_fine", coarse.alias("_coarse")).count()
    languages = (
        sizes.where(F.col("count") < least_group)
        .groupBy("_coarse")
        .agg((F.sum("count") >= least_group).alias("enough"))
    )
    named = stages.keep(
        sizes.join(languages, "_coarse", "left").select(
            "_fine",
            F.when(F.col("count") >= least_group, F.col("_fine"))
            .when(F.col("enough"), F.col("_coarse"))
            .otherwise("")
            .alias("group"),
        )
    )
    few = named.count() <= BROADCAST_GROUPS
    lookup = F.broadcast(named) if few else named

    vectors = stages.keep(rows.join(lookup, "_fine").select("group", *names))
    estimates = robust_estimates(vectors, names, stages, few)
    judged = measured.join(lookup, "_fine", "left").join(
        F.broadcast(estimates) if few else estimates, "group", "left"
    )
    distance = F.when(~F.col("base_failed"), F.col("distance") / F.col("unit"))
    columns = [c for c in measured.columns if c in docs.columns or c in made]
    return (
        _distances(judged.withColumns(_vector()), names)
        .withColumn("distance", distance)
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF))
        .select(*columns, "distance", "kept")
    )
