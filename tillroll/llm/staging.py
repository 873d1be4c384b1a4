"""Intermediate tables in the cluster's shared folder, and small table helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.session import work_dir

#: Rows that a function gets at once, which bounds the memory of its arrays.
BATCH_ROWS = 2048


class Stages:
    """Writes intermediate tables as Parquet and reads them back, which cuts
    lineage and survives lost executors. ``drop`` removes a table that this
    object wrote, once nothing reads it any more."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)
        self.made: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame, compression: str = "zstd") -> DataFrame:
        path = f"{self.root}/{len(self.made)}"
        df.write.option("compression", compression).parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.made.append((table, path))
        return table

    def drop(self, table: DataFrame) -> None:
        path = next(path for made, path in self.made if made is table)
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        target.getFileSystem(conf).delete(target, True)


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[dict] | dict], schema: str
) -> DataFrame:
    """Apply ``function`` to Arrow batches of bounded size; it returns columns by name (or an
    iterator of such), which become rows of ``schema``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_ROWS):
                made = function(whole.slice(at, BATCH_ROWS))
                for columns in [made] if isinstance(made, dict) else made:
                    arrays = [pa.array(columns[f.name], type=f.type) for f in arrow]
                    yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(run, schema)


def utf8(column: pa.Array) -> list[bytes]:
    """Texts of a string column as UTF-8; a missing text is empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]
