"""Token totals by source, language and tokenizer version, kept up to date by batches of changes.

A batch holds inserts, revised counts and deletes.  Against the last committed
count of each document it becomes signed rows, which are summed into additive
deltas; totals are the sum of all committed deltas, so a batch costs its own
size and never a recount of the corpus.

A rollup is a folder.  Each attempt at a batch writes new files and at its end
an empty commit file named after batch and attempt.  Of attempts at one batch
that both finished, the one with the smaller name counts: a batch that is
delivered again, or whose earlier attempt failed half-way, changes the totals
once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ("source", "lang", "tokenizer")
_STATE = "doc_id long, source string, lang string, tokenizer string, n_tokens long, live boolean, batch long"
_DELTA = "source string, lang string, tokenizer string, documents long, tokens long, batch long"


def _file_system(spark: SparkSession, path: str):
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def committed(spark: SparkSession, path: str) -> dict[int, str]:
    """Committed batches and the folder name of the attempt that counts."""
    files, at = _file_system(spark, f"{path}/commits")
    if not files.exists(at):
        return {}
    names = sorted((status.getPath().getName() for status in files.listStatus(at)), reverse=True)
    return {int(batch): attempt for batch, _, attempt in (name.partition("-") for name in names)}


def _read(spark: SparkSession, path: str, kind: str, schema: str) -> DataFrame:
    folders = [f"{path}/{kind}/{attempt}" for attempt in committed(spark, path).values()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def totals(spark: SparkSession, path: str) -> DataFrame:
    """``documents`` and ``tokens`` per source, language and tokenizer version; groups left without documents are gone."""
    summed = _read(spark, path, "deltas", _DELTA).groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return summed.where("documents <> 0 OR tokens <> 0")


def apply_batch(changes: DataFrame, path: str, batch: int) -> bool:
    """Commit ``changes`` as batch number ``batch``; False, and no change, if it is committed already.

    ``changes`` has ``doc_id``, ``source``, ``lang``, ``tokenizer``,
    ``n_tokens``, ``deleted`` (boolean) and ``seq``: of several changes to one
    document and tokenizer the one with the highest ``seq`` holds, on a tie
    the largest row.  A revised count may also move a document to another
    source or language.  Deleting an unknown document changes nothing; null
    counts are zero; null ids, sources and languages are values of their own;
    further columns are ignored.  Batches come in rising order.
    """
    spark = changes.sparkSession
    done = committed(spark, path)
    if batch in done:
        return False
    if done and batch < max(done):
        raise ValueError(f"batch {batch} comes after batch {max(done)}")
    key = ("doc_id", "tokenizer")
    row = F.struct("seq", F.coalesce("deleted", F.lit(False)).alias("deleted"), F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"), "source", "lang")
    new = changes.groupBy(F.col("doc_id").cast("long").alias("doc_id"), "tokenizer").agg(F.max(row).alias("new"))
    # Only the history of changed documents is grouped; a small batch is sent to the history, not the other way round.
    changed = new.select(F.col("doc_id").alias("changed_id"), F.col("tokenizer").alias("changed_tokenizer"))
    is_changed = F.col("doc_id").eqNullSafe(F.col("changed_id")) & F.col("tokenizer").eqNullSafe(F.col("changed_tokenizer"))
    history = _read(spark, path, "state", _STATE).join(changed, is_changed, "left_semi")
    old = history.groupBy(*key).agg(F.max(F.struct("batch", "live", "n_tokens", "source", "lang")).alias("old"))
    same = F.col("n.doc_id").eqNullSafe(F.col("o.doc_id")) & F.col("n.tokenizer").eqNullSafe(F.col("o.tokenizer"))
    pairs = new.alias("n").join(old.alias("o"), same, "left").select("n.doc_id", "n.tokenizer", "new", "old")

    attempt = uuid.uuid4().hex
    state = f"{path}/state/{attempt}"
    pairs.select(
        "doc_id", "new.source", "new.lang", "tokenizer", "new.n_tokens", (~F.col("new.deleted")).alias("live"),
        F.lit(batch).cast("long").alias("batch"), "old",
    ).write.parquet(state)
    written = spark.read.parquet(state)
    added = written.where("live").select(*GROUP, F.lit(1).alias("sign"), "n_tokens")
    taken = written.where("old.live").select("old.source", "old.lang", "tokenizer", F.lit(-1).alias("sign"), "old.n_tokens")
    deltas = added.unionByName(taken).groupBy(*GROUP).agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens")
    )
    deltas.withColumn("batch", F.lit(batch).cast("long")).write.parquet(f"{path}/deltas/{attempt}")
    files, at = _file_system(spark, f"{path}/commits/{batch}-{attempt}")
    files.createNewFile(at)
    return True
