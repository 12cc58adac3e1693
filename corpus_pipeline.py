"""From raw documents to packed training sequences.

``run(spark, base)`` reads ``documents.parquet`` in the folder ``base`` and
applies ``STAGES`` in order.  Each stage gets what the one before kept, written
as Parquet under the shared checkpoint folder, so a lost executor repeats part
of one stage at most.  All stages but the last return the columns of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.llm import languages, overlap, packing, repeats, simhash
from harborcast.llm.queries import default_tokenizer, table
from harborcast.session import fresh_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents without a language: null texts and texts without any letter.

    If no document has a label, no language can be learnt, and all other texts pass.
    """
    model = languages.fit_languages(docs)
    if not model.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = languages.identify_languages(docs, model)
    return found.where(F.col("score") > 0).select(docs.columns)  # a label may be named like UNKNOWN


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each group of near-identical ones: that with the smallest id.

    Null ids come last.  Documents that share an id are told apart by their
    texts; of rows with the same id and text any one stays.
    """
    text = F.col("text")
    # Ids may be null or shared, so the text tells rows apart too.
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
    named = docs.withColumn("_row", row)
    groups = simhash.near_duplicates(named, shingle=3, distance=3, id_column="_row")
    first = groups.where(F.col("_row") == F.col("component_id")).select("_row")
    return named.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cuts passages of 20 words and more that occurred earlier; other texts stay as they are, and what ends up empty goes."""
    marked = repeats.mark_repeats(docs, window=20)
    cut = F.col("n_removed") > 0
    changed = {"text": F.when(cut, F.col("kept_text")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(cut, F.length("kept_text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return marked.where(~cut | (F.col("n_removed") < F.col("n_words"))).withColumns(changed).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item."""
    found = overlap.find_overlaps(docs, table(spark, base, "benchmark"), window=10)
    return found.where(~F.col("contaminated")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Places all documents' tokens in sequences of 2,048."""
    return packing.pack_pieces(packing.token_pieces(docs, default_tokenizer(), 2048), 2048)


STAGES = [
    ("known_languages", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies all stages; returns the last one's result."""
    docs = table(spark, base, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
