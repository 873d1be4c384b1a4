"""A text corpus prepared for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, in
the columns it got; the last one returns packed token sequences. ``run`` writes
the result of each stage as Parquet before the next one reads it. ``data_dir``
holds the tables documents, labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.packing import pack_documents
from tillroll.llm.personal_data import fit_spans, mask_personal_data
from tillroll.llm.quality_network import keep_good
from tillroll.llm.similarity import keep_one_of_each
from tillroll.llm.staging import Stages
from tillroll.llm.tokens import tokenizer_file
from tillroll.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the byte-level quality network accepts."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts masked."""
    return mask_personal_data(docs, fit_spans(docs))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of up to 2048 ids in which related documents are neighbours."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_similar),
    ("decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    stages = Stages(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stages.keep(stage(spark, docs, data_dir))
    return docs
