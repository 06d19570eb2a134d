"""Record linkage by name: exact lookups and a blocked fuzzy best-match join.

The fuzzy join gives each left name the right name with the highest
token-sort score, if it reaches the threshold (90 by default).  Comparing
every left name with every right name is quadratic, so candidates are found
with segment blocking (Pass-Join, Li et al., PVLDB 2011), adapted to the
insert/delete distance behind the score:

* a score of at least t% needs ``D = la + lb - 2·LCS <= (1 - t/100)(la + lb)``
  and ``t·max(la, lb) <= (200 - t)·min(la, lb)``, so for a right key of
  length ``lr`` at most ``d = floor(2·lr·(100 - t)/t)`` edits are allowed;
* the right key is cut into ``d + 1`` segments; every edit breaks at most one
  segment, so one segment appears unchanged in the left key, shifted by at
  most ``d`` positions;
* left keys emit their substrings at those positions and lengths, and an
  equi-join on a hash of (length, segment number, text) yields every
  candidate pair.

A pair's letters, counted with repeats, can differ in no more places than its
edits.  Each key therefore carries 64 parity bits of its letters; pairs whose
bits differ too much are dropped inside the join, before any name is scored.
Segments that very many right keys share, such as a common first name, are
split over several tasks.

Candidates are then scored exactly, so the result equals the brute-force
join.  All enumeration is done with Spark array expressions; only the LCS
length runs in a vectorised UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.similarity import key_lcs
from tallyframe.functions.text import normalize_name, token_sort_key
from tallyframe.session import ship_package


#: Right keys that one segment may bring to one task.
SEGMENT_KEYS = 2_000
#: Tables of split segments up to this many rows are broadcast.
_MOST_BROADCAST_ROWS = 100_000


def letter_bits(df: DataFrame, key: str, into: str) -> DataFrame:
    """Add 64 parity bits over the letters of ``key``, where the n-th repeat of a letter counts as a letter of its own.

    Two keys differ in at most as many bits as it takes insertions and
    deletions to turn one into the other.
    """
    letters = df.withColumn("_letters", F.array_sort(F.filter(F.split(key, ""), lambda c: c != "")))
    bit = "shiftleft(1L, CAST(pmod(xxhash64(c, i - array_position(_letters, c)), 64) AS INT))"
    bits = F.expr(f"aggregate(transform(_letters, (c, i) -> {bit}), 0L, (all, one) -> all ^ one)")
    return letters.withColumn(into, bits).drop("_letters")


def _split_hot(probes: DataFrame, segments: DataFrame, keys_per_part: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``part``: right keys of a frequent segment are dealt into parts, and left keys ask each part."""
    parts = F.ceil(F.count("*") / keys_per_part).cast("int").alias("parts")
    hot = segments.groupBy("segment").agg(parts).where("parts > 1").persist()
    if hot.count() <= _MOST_BROADCAST_ROWS:
        hot = F.broadcast(hot)
    own = F.pmod(F.xxhash64("_rkey"), F.coalesce("parts", F.lit(1))).cast("int").alias("part")
    segments = segments.join(hot, "segment", "left").select(*segments.columns, own)
    every = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part")
    return probes.join(hot, "segment", "left").select(*probes.columns, every), segments


def _max_edits(length: Column, threshold: int) -> Column:
    """Largest insert/delete distance a right key of ``length`` can have at ``threshold``."""
    return F.floor(length * F.lit(2 * (100 - threshold)) / F.lit(threshold)).cast("int")


def _segments_expr(length: str, edits: str) -> str:
    """SQL for the (number, start, size) of each of ``edits + 1`` near-equal segments.

    The first segments take the floor size and the last ``length mod n`` one
    more, so every segment is at least one character long.
    """
    n = f"({edits} + 1)"
    base = f"({length} div {n})"
    extra = f"({length} % {n})"
    start = f"(i * {base} + greatest(0, i - ({n} - {extra})))"
    size = f"({base} + if(i >= {n} - {extra}, 1, 0))"
    return f"transform(sequence(0, {edits}), i -> named_struct('i', i, 'start', {start}, 'size', {size}))"


def right_segments(right: DataFrame, key: str, threshold: int, *carried: str) -> DataFrame:
    """Explode each right key into its blocking segments: (key, carried, segment), the last a hash of length, number and text."""
    df = right.withColumn("_lr", F.length(key).cast("int")).filter(F.col("_lr") > 0)
    df = df.withColumn("_d", _max_edits(F.col("_lr"), threshold))
    segs = df.select(key, *carried, "_lr", F.explode(F.expr(_segments_expr("_lr", "_d"))).alias("s"))
    return segs.select(key, *carried, F.expr(f"xxhash64(_lr, s.i, substring({key}, s.start + 1, s.size))").alias("segment"))


def left_probes(left: DataFrame, key: str, threshold: int, *carried: str) -> DataFrame:
    """Every segment a left key must offer to meet the right keys that are near enough.

    Of the segments that edits leave whole, one has at most as many edits
    before it as segments, and the same holds after it.  So segment ``i`` of
    ``d + 1`` need only be looked for where it is shifted by at most ``i``
    from the start and at most ``d - i`` from the end, and where both shifts
    together are no more than the edits that the two lengths allow.
    """
    lo_num, hi_num = threshold, 200 - threshold
    df = left.withColumn("_la", F.length(key).cast("int")).filter(F.col("_la") > 0)
    df = df.withColumn("_lo", F.ceil(F.col("_la") * F.lit(lo_num) / F.lit(hi_num)).cast("int"))
    df = df.withColumn("_hi", F.floor(F.col("_la") * F.lit(hi_num) / F.lit(lo_num)).cast("int"))
    by_length = df.select(key, *carried, "_la", F.explode(F.sequence("_lo", "_hi")).alias("lr"))
    by_length = by_length.withColumn("_d", _max_edits(F.col("lr"), threshold)).withColumn("_longer", F.col("_la") - F.col("lr"))
    by_length = by_length.withColumn("_edits", F.expr(f"(_la + lr) * {100 - threshold} div 100"))
    segs = by_length.select("*", F.explode(F.expr(_segments_expr("lr", "_d"))).alias("s"))
    first = F.expr("CAST(greatest(0, s.start + greatest(-s.i, _longer - (_d - s.i), -((_edits - _longer) div 2))) AS INT)")
    last = F.expr("CAST(least(_la - s.size, s.start + least(s.i, _longer + (_d - s.i), (_edits + _longer) div 2)) AS INT)")
    spans = segs.select(key, *carried, "lr", "s", first.alias("_first"), last.alias("_last")).filter("_first <= _last")
    hashes = f"transform(sequence(_first, _last), q -> xxhash64(lr, s.i, substring({key}, q + 1, s.size)))"
    return spans.select(key, *carried, F.explode(F.array_distinct(F.expr(hashes))).alias("segment"))


def fuzzy_best_match(
    left: DataFrame,
    left_id: str,
    left_name: str,
    right: DataFrame,
    right_id: str,
    right_name: str,
    threshold: int = 90,
    keys_per_part: int = SEGMENT_KEYS,
) -> DataFrame:
    """Each left row with its best right row by token-sort score, if at least ``threshold``.

    Ties go to the lowest ``right_id``; a right row may serve many left rows.
    Returns ``(left_id, right_id, score)`` for every left row, nulls when
    nothing reaches the threshold.
    """
    ship_package(left.sparkSession)
    lk = left.select(left_id, token_sort_key(F.col(left_name)).alias("_lkey"))
    rk = (
        right.filter(F.col(right_name).isNotNull())
        .select(right_id, token_sort_key(F.col(right_name)).alias("_rkey"))
        .groupBy("_rkey")
        .agg(F.min(right_id).alias("_rid"))
    )
    left_keys = letter_bits(lk.select("_lkey").filter(F.col("_lkey").isNotNull()).distinct(), "_lkey", "_lbits")
    probes = left_probes(left_keys, "_lkey", threshold, "_lbits")
    segments = right_segments(letter_bits(rk, "_rkey", "_rbits"), "_rkey", threshold, "_rbits", "_rid")
    probes, segments = _split_hot(probes, segments, keys_per_part)
    total = F.length("_lkey") + F.length("_rkey")
    near = F.bit_count(F.col("_lbits").bitwiseXOR(F.col("_rbits"))) * 100 <= (100 - threshold) * total
    # A few names make very many probes, which Spark cannot foresee and would broadcast.
    pairs = probes.join(segments.hint("merge"), ["segment", "part"]).where(near).select("_lkey", "_rkey", "_rid").distinct()
    scored = pairs.withColumn("_lcs", key_lcs(F.col("_lkey"), F.col("_rkey")))
    scored = scored.filter(F.lit(200) * F.col("_lcs") >= F.lit(threshold) * total)
    scored = scored.withColumn("score", F.lit(200.0) * F.col("_lcs") / total)
    best = scored.groupBy("_lkey").agg(
        F.min_by(F.struct(F.col("_rid"), F.col("score")), F.struct(-F.col("score"), F.col("_rid"))).alias("_best")
    )
    out = lk.join(best, "_lkey", "left")
    return out.select(left_id, F.col("_best._rid").alias(right_id), F.col("_best.score").alias("score"))


def lookup_value(left: DataFrame, left_id: str, left_name: str, right: DataFrame, right_id: str, right_name: str, value: str) -> DataFrame:
    """Attach the value of the lowest-id right row with an equal normalised name; unmatched rows stay."""
    rk = (
        right.filter(F.col(right_name).isNotNull())
        .select(right_id, value, normalize_name(F.col(right_name)).alias("_norm"))
        .groupBy("_norm")
        .agg(F.min_by(F.struct(F.col(right_id), F.col(value)), F.col(right_id)).alias("_hit"))
    )
    lk = left.select(left_id, normalize_name(F.col(left_name)).alias("_norm"))
    out = lk.join(rk, "_norm", "left")
    return out.select(left_id, F.col("_hit").getField(right_id).alias(right_id), F.col("_hit").getField(value).alias(value))
