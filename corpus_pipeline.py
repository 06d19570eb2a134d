"""Turns raw documents into token ids ready for training, one written table per stage.

Poor texts go first, then near-duplicates, then documents that hold benchmark
items; what is left is encoded.  Every stage reads what the stage before wrote.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import bpe, quality
from tallyframe.llm.decontamination import mark_leaks
from tallyframe.llm.jaccard_join import drop_near_duplicates
from tallyframe.llm.stored import stored
from tallyframe.sources.tables import read_table

LEAST_QUALITY = 0.5
SHINGLE_WORDS, LEAST_SIMILARITY = 5, Fraction(4, 5)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, trained on all of them, finds good."""
    scored = quality.score(docs, quality.train(docs), into="_quality")
    return scored.where(F.col("_quality") >= LEAST_QUALITY).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, LEAST_SIMILARITY)


def keep_free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    marked = mark_leaks(docs, read_table(spark, sf_dir, "benchmark"), into="_leaks")
    return marked.where(F.size("_leaks") == 0).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with its id, language and source."""
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), bpe.read_ranks()).drop("text")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", keep_free_of_benchmarks),
    ("byte-level BPE encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
