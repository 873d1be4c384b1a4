"""Removing lines that many documents share, such as menus and licence notes.

Keys of lines are kept in levelled sorted runs. Documents are taken in batches
from the largest id down; a batch leaves out the keys that the runs already know
to be frequent (a merge anti-join) and adds the others as a run of its own. A
level that is full is compacted into one run of the next level. So each key is
sorted a few times, however many batches there are, and a line that is
everywhere is counted only until it is known. Everything is DataFrame functions.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import Stages
from tillroll.llm.outliers import SPACES

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A line's key: two hashes of 64 bits with different seeds.
KEY = ["key_1", "key_2"]


def _normal(line: Column) -> Column:
    """The line without outer white space, with A to Z in lower case. ASCII lines
    take a much faster way than others."""
    bare = F.btrim(line, F.lit(SPACES))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


class LineRuns:
    """Sorted runs of line keys, each with its number of documents and its largest
    doc_id. Runs are bucketed by key, so joins with them shuffle only the new side."""

    def __init__(self, stages: Stages, least_documents: int, fanout: int):
        self.stages, self.least, self.fanout = stages, least_documents, fanout
        self.spark = stages.spark
        self.levels: list[list[str]] = []
        self.made: list[str] = []

    def _write(self, run: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.made.append(name)
        (
            run.write.bucketBy(buckets, *KEY).sortBy(*KEY)
            .option("path", f"{self.stages.root}/{name}").saveAsTable(name)
        )
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)

    def _merged(self, names: list[str]) -> DataFrame:
        """Several runs as one, by merge joins: each run has a key once."""

        def merge(left: DataFrame, right: DataFrame) -> DataFrame:
            other = right.withColumnsRenamed({"documents": "more", "last": "later"})
            count = lambda c: F.coalesce(c, F.lit(0))
            return left.join(other.hint("merge"), KEY, "full").select(
                *KEY,
                (count("documents") + count("more")).alias("documents"),
                F.greatest("last", "later").alias("last"),
            )

        return reduce(merge, [self.spark.table(n) for n in names])

    def add(self, lines: DataFrame) -> None:
        """Add the lines of documents whose ids are all smaller than earlier ones."""
        found = lines.groupBy(*KEY).agg(
            F.count_distinct(F.struct("doc_id", "text_hash")).alias("documents"),
            F.max("doc_id").alias("last"),
        )
        for name in [n for level in self.levels for n in level]:
            known = self.spark.table(name).where(F.col("documents") >= self.least)
            found = found.join(known.select(*KEY).hint("merge"), KEY, "left_anti")
        self._write(found, 0)
        for level, names in enumerate(self.levels):
            if len(names) >= self.fanout:
                self.levels[level] = []
                self._write(self._merged(names), level + 1)

    def frequent(self) -> DataFrame:
        """Keys of lines that enough documents hold, with the largest doc_id."""
        names = [n for level in self.levels for n in level]
        found = self._merged(names).where(F.col("documents") >= self.least)
        kept = self.stages.keep(found.select(*KEY, "last"))
        for name in self.made:
            self.spark.sql(f"DROP TABLE {name}")
        return kept


def _without(text: str, gone: str) -> Column:
    """The text without the lines at the positions ``gone``. The lines are bound to
    a lambda variable, which splits the text once."""
    split = F.array(F.split(text, "\n", -1))
    stay = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone))
    kept = F.transform(split, lambda lines: F.transform(stay(lines), lambda i: F.get(lines, i)))
    return F.array_join(F.get(kept, F.lit(0)), "\n")


def drop_frequent_lines(
    docs: DataFrame,
    least_characters: int = 40,
    least_documents: int = 5,
    batches: int = 4,
    fanout: int = 3,
) -> DataFrame:
    """Remove lines that many ``docs`` (doc_id, text) share from all but one.

    Lines are compared without outer white space and without regard to the case of
    A to Z. Those of at least ``least_characters`` that ``least_documents`` or more
    hold stay only in the document with the largest doc_id. Returns the rows of
    ``docs`` with their new text, n_lines (before) and n_dropped; columns of those
    names are replaced. Null and empty texts are one empty line. Copies of a row count
    as one document and are treated alike; different texts count as documents of their
    own, also where they share a doc_id or have none. An id is larger than none.
    ``batches`` is into how many parts the keys are dealt for sorting.
    """
    stages = Stages(docs.sparkSession, "lines")
    rest = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.struct(*rest).alias("row"))
    split = F.transform(F.split("text", "\n", -1), _normal)
    line = F.col("line")
    lines = stages.keep(
        texts.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(split).alias("at", "line"))
        .where(F.char_length(line) >= least_characters)
        .select(
            "doc_id", "text_hash", "at",
            F.xxhash64(line).alias(KEY[0]), F.xxhash64(F.lit(1), line).alias(KEY[1]),
        )
    )
    shares = [i / batches for i in range(1, batches)]
    bounds = sorted(set(lines.approxQuantile("doc_id", shares, 0.01)) if shares else [])
    runs = LineRuns(stages, least_documents, fanout)
    part = F.lit(0)
    for bound in bounds:
        part = part + F.coalesce((F.col("doc_id") >= F.lit(int(bound))).cast("int"), F.lit(0))
    for number in range(len(bounds), -1, -1):
        runs.add(lines.where(part == number))
    frequent = runs.frequent()
    gone = (
        lines.join(frequent, KEY)
        .where(~F.col("doc_id").eqNullSafe(F.col("last")))
        .groupBy(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash"))
        .agg(F.collect_set("at").alias("gone"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.xxhash64("text") == F.col("gone_hash"))
    n_lines = (F.char_length("text") - F.char_length(F.translate("text", "\n", "")) + 1).cast("long")
    cleaned = texts.join(gone, same, "left").select(
        "row",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(_without("text", "gone")).alias("text"),
        n_lines.alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )
    return cleaned.select("row.*", "text", "n_lines", "n_dropped")
