"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and runs an
operator of this package over the whole table.

``documents`` has doc_id, text, lang, source and n_chars; ``labels`` marks the
quality and toxicity of some documents; ``benchmark`` has evaluation texts,
``conversations`` chat turns and ``embeddings`` vectors with their vec_id.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import benchmark_overlaps
from tillroll.llm.fill_in_middle import fill_in_middle, original_text
from tillroll.llm.labels import held_out
from tillroll.llm.outliers import judge_quality
from tillroll.llm.packing import pack_documents
from tillroll.llm.passages import remove_repeated_passages
from tillroll.llm.personal_data import find_spans, fit_spans
from tillroll.llm.quality_network import fit_quality, score_quality
from tillroll.llm.repeated_lines import drop_frequent_lines
from tillroll.llm.similarity import similar_documents
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.llm.tokens import tokenizer_file
from tillroll.llm.toxicity import fit_toxicity, score_toxicity
from tillroll.llm.whitening import fit_whitening, usable_vectors, whiten
from tillroll.session import work_dir
from tillroll.sources.tables import read_table


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = judge_quality(read_table(spark, data_dir, "documents").drop("n_chars"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(*first, "base_failed", "kept", "distance")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, read them back and return
    where each document's ids are, with their checksum."""
    docs = read_table(spark, data_dir, "documents")
    manifest = write_token_files(
        docs, work_dir(spark, "token-files"), tokenizer_file("word_bpe_49k.json"), end_id=2
    )
    read = read_token_files(manifest)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def found_benchmark_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the best overlap."""
    return benchmark_overlaps(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    groups = similar_documents(docs, shingle_words=3, similarity=Fraction(9, 10))
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 20 words or more that occur earlier."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of up to 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)
    checksum = F.crc32("ids").alias("ids_crc32")
    rest = ["doc_tokens", "sequence_id", "offset"]
    return pieces.select("doc_id", "start", "length", checksum, *rest)


def _scores(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return _scores(score_toxicity(docs, model), 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    net = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return _scores(score_quality(docs, net), 0.3)


def _listed(spans: str) -> Column:
    each = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, each), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with counts of the pattern-based kinds."""
    docs = read_table(spark, data_dir, "documents")
    found = find_spans(docs, fit_spans(docs))
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(_listed("fixed").cast("binary"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"),
    )


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example cut between lines, and digests
    of the example and of the text restored from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"), seed=7)
    return made.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        _digest(F.col("text")).alias("output_sha256"),
        _digest(original_text()).alias("restored_sha256"),
    )


def documents_without_frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that five or more documents share."""
    cleaned = drop_frequent_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", _digest(F.col("text")).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four strongest components, a row for each."""
    usable = usable_vectors(read_table(spark, data_dir, "embeddings"), "embedding")
    fitted = fit_whitening(usable)
    if fitted is None:
        return spark.createDataFrame([], WHITENED)
    shares = F.array(*[F.lit(float(share)) for share in fitted.explained])
    return whiten(usable, fitted).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )


WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, "
    "identity_error double"
)
