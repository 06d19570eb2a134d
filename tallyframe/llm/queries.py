"""Corpus preparation jobs over the stored tables, each run over whole tables with production settings."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import bpe, language_model, neighbours, quality, url_filter
from tallyframe.llm.decontamination import mark_leaks
from tallyframe.llm.jaccard_join import similar_groups
from tallyframe.llm.licences import find_licences
from tallyframe.llm.page_text import extract_text
from tallyframe.llm.phrases import collocations
from tallyframe.llm.stored import shared_path
from tallyframe.llm.training_order import write_training_order
from tallyframe.sources.tables import read_table

URL_RULES = (
    url_filter.Rule("net", "/", url_filter.BLOCK),
    url_filter.Rule("example.net", "/en/", url_filter.ALLOW),
    url_filter.Rule("example.com", "/de/", url_filter.BLOCK),
    url_filter.Rule("org", "/fr/", url_filter.ALLOW),
)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again; per document the token count and digests of ids and bytes."""
    ranks = bpe.read_ranks()
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    tokens = bpe.encode(documents, ranks).drop("text")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.decode(tokens, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Block or allow every stored page by the URL rules and its redirect and canonical-link aliases."""
    pages = read_table(spark, root, "pages")
    judged = url_filter.judge_urls(pages.select("page_id", "url"), url_filter.link_edges(pages), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "decided_by")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every vector whose id is divisible by 50."""
    index = neighbours.encode_vectors(read_table(spark, root, "embeddings"))
    return neighbours.nearest(index, index.where(F.col("vec_id") % 50 == 0), k=5)


def training_order(spark: SparkSession, root: str) -> DataFrame:
    """Tokenise and pack all documents, write them as shards in training order, and list where each sequence lies."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    path = shared_path(spark, "training-order")
    return write_training_order(documents, bpe.read_ranks(), path, key=20240501)[0]


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices and texts found in all documents."""
    return find_licences(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    marked = mark_leaks(documents, read_table(spark, root, "benchmark")).select("doc_id", "leaks")
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a quality model trained on them; those of at least one half are kept."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    scored = quality.score(documents, quality.train(documents)).drop("text")
    return scored.withColumn("keep", F.col("quality") >= 0.5)


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a language model trained on about six sevenths of them, chosen by document id."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    documents = documents.withColumn("held_out", held_out)
    model = language_model.train(documents.where("NOT held_out"))
    scored = language_model.score(documents, model)
    return scored.withColumn("train_tokens", F.lit(model.train_tokens).cast("long")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of all documents linked by a Jaccard similarity of at least 0.9 over three-word shingles."""
    grouped = similar_groups(read_table(spark, root, "documents"), size=3, least=Fraction(9, 10))
    smallest = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    several = smallest.where("n > 1").select("component", "least")
    return grouped.join(several, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page and its length in characters."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(read_table(spark, root, "documents"))
