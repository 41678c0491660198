"""Preparing a corpus of documents for training, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the input tables. Its result is written as Parquet and read again as the next stage's documents.
All but the last return the columns of documents: doc_id, text, lang, source and n_chars, and
row_id. A doc_id may be missing or come more than once, so the first stage numbers the rows it
keeps, and later stages decide about each row by that number.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.exact_copies import exact_copies
from lendspark.llm.frames import staged
from lendspark.llm.near_copies import near_copies
from lendspark.llm.packing import pack
from lendspark.llm.repeats import remove_repeats
from lendspark.llm.toxicity import find_toxicity, learn_toxicity
from lendspark.sources.inputs import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with their row_id; those that come without one are numbered and stored."""
    if "row_id" in docs.columns:
        return docs
    return staged(docs.withColumn("row_id", F.monotonically_increasing_id()), "keyed-documents")


def _by_row(docs: DataFrame) -> DataFrame:
    """The documents under their row_id, for operators that tell documents apart by doc_id."""
    return docs.withColumns({"own_id": F.col("doc_id"), "doc_id": F.col("row_id")})


def _first_of_each(docs: DataFrame, groups: DataFrame, order: Column) -> DataFrame:
    """The one row of each group that comes first by ``order``; ``groups`` has row_id and group."""
    places = docs.select("row_id", order.alias("_order"))
    chosen = groups.join(places, "row_id").groupBy("group").agg(F.min(F.struct("_order", "row_id"))["row_id"].alias("row_id"))
    return docs.join(chosen.select("row_id"), "row_id", "left_semi").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not more likely toxic than not."""
    tagger = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    own = {c: f"own_{c}" for c in docs.columns if c not in ("doc_id", "text")}  # may be named like a result
    scored = find_toxicity(docs.withColumnsRenamed(own), tagger, carry=("text", *own.values()))
    clean = scored.where("score < 0.5").select([F.col(own.get(c, c)).alias(c) for c in docs.columns])
    return clean if "row_id" in docs.columns else clean.withColumn("row_id", F.monotonically_increasing_id())


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of equal texts, that with the largest doc_id."""
    docs = _keyed(docs)
    groups = exact_copies(_by_row(docs)).select(F.col("doc_id").alias("row_id"), F.col("keep_id").alias("group"))
    return _first_of_each(docs, groups, F.struct(F.col("doc_id").isNull(), F.bitwise_not("doc_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, that with the smallest doc_id."""
    docs = _keyed(docs)
    groups = near_copies(_by_row(docs), shingle=3, max_distance=2).select(
        F.col("doc_id").alias("row_id"), F.col("component_id").alias("group"))
    return _first_of_each(docs, groups, F.struct(F.col("doc_id").isNull(), F.col("doc_id")))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 200 bytes and more that occur elsewhere too."""
    left = remove_repeats(_by_row(_keyed(docs)), length=200, carry=("own_id", "lang", "source"))
    return left.select(F.col("own_id").alias("doc_id"), F.col("rest").alias("text"), "lang", "source",
                       F.length("rest").cast("long").alias("n_chars"), F.col("doc_id").alias("row_id"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in windows of 2048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
