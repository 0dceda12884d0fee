"""Mixing sources to target weights by budgets of words.

Each source gets a budget, its documents are put in a hash-random order, and the budget is spent along that
order: whole passes over the source first, then a part of one more pass, cut where the budget ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.llm.columns import fresh, running_total, words
from caseflow.session import lineage_cut

#: Ranges of the random key that are summed independently of each other.
KEY_RANGES = 1024


def source_budgets(sizes: DataFrame, source: str, size: str, weights: Sequence[float], share: float,
                   most_repeats: float) -> DataFrame:
    """Each source's total size and budget: columns ``source``, ``source_size`` and ``target``.

    Sources in code point order, null last, take ``weights`` in turn. They divide ``share`` times the total
    size by weight. No budget exceeds ``most_repeats`` times its source's size; what is above goes to the
    others by weight. Filling sources in order of size per weight settles that in one pass: the largest level
    at which a source stays below its limit is the level of it and of all after it. One row per source.
    """
    total, place, limit, weight, left, open_weight, level = fresh(
        "total", "place", "limit", "weight", "left", "open", "level")
    sources = sizes.groupBy(source).agg(F.sum(size).alias("source_size"))
    everything = Window.partitionBy(F.lit(0))
    in_turn = F.element_at(F.array(*map(F.lit, map(float, weights))), F.col(place) % len(weights) + 1)
    sources = sources.withColumns({
        total: F.sum("source_size").over(everything),
        place: F.row_number().over(everything.orderBy(F.col(source).asc_nulls_last())) - 1,
        limit: F.col("source_size") * float(most_repeats),
    }).withColumn(weight, in_turn)
    by_limit = everything.orderBy(F.col(limit) / F.col(weight), place)
    sources = sources.withColumns({
        left: F.col(total) * float(share) - F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        open_weight: F.sum(weight).over(by_limit.rowsBetween(0, Window.unboundedFollowing)),
    })
    own = F.col(left) / F.col(open_weight)
    sources = sources.withColumn(level, F.max(F.when(own * F.col(weight) <= F.col(limit), own)).over(everything))
    target = F.least(F.col(limit), F.coalesce(F.col(level) * F.col(weight), F.col(limit)))
    return sources.select(source, "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, key: str, source: str, size: str, weights: Sequence[float] = (3, 1, 2),
                share: float = 1.5, most_repeats: float = 2, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken``: how much of each row the mix takes, repeats counted.

    ``size`` is a column of whole numbers. The rows' ``taken`` sum to their source's rounded target exactly;
    only the row at the cut is taken in part. The order depends on ``key`` and ``seed`` alone, so reruns
    agree. Rows of size 0 are never taken. Null sources form one source. Repeated rows are rows of their own, and columns
    named like the new ones are replaced. ``docs`` is read more than once and
    should be stored or cheap to compute.
    """
    same, chance, bucket, before, rest = fresh("source", "chance", "bucket", "before", "rest")
    docs = docs.drop("source_size", "target", "taken")
    budgets = source_budgets(docs, source, size, weights, share, most_repeats).withColumnRenamed(source, same)
    docs = docs.withColumn(chance, F.xxhash64(key, F.lit(seed)))
    docs = docs.withColumn(bucket, F.shiftrightunsigned(chance, 64 - (KEY_RANGES - 1).bit_length()))
    docs = running_total(docs, [source], bucket, [chance, key, size], size, before)
    docs = docs.join(budgets, F.col(source).eqNullSafe(F.col(same)))
    passes = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    docs = docs.withColumn(rest, F.round("target").cast("long") - passes * F.col("source_size"))
    part = F.greatest(F.lit(0), F.least(F.col(size), F.col(rest) - F.col(before)))
    taken = (passes * F.col(size) + part).cast("long")
    return docs.withColumn("taken", taken).drop(same, chance, bucket, before, rest)


def repeat_documents(docs: DataFrame, mixed: DataFrame, key: str, size: str, taken: str = "taken") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mixed`` takes it, always whole.

    The row at a source's cut is kept if half of it is taken. Rows with equal keys are taken equally often.
    """
    same, times = fresh("key", "times")
    counts = mixed.groupBy(F.col(key).alias(same)).agg(F.round(F.sum(taken) / F.nullif(F.sum(size), F.lit(0))).cast("int").alias(times))
    docs = docs.join(counts.where(F.col(times) > 0), F.col(key).eqNullSafe(F.col(same)))
    return docs.withColumn(times, F.explode(F.array_repeat(F.lit(1), F.col(times)))).drop(same, times)


def word_counts(docs: DataFrame, name: str) -> DataFrame:
    """Add each text's number of words; 0 for null."""
    return docs.withColumn(name, F.size(words(docs["text"])).cast("long"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with weights 3, 1, 2 in turn."""
    docs = word_counts(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text"), "size")
    docs = lineage_cut(docs.drop("text"))
    return mix_sources(docs, "doc_id", "source", "size").select("doc_id", "size", "source_size", "target", "taken")
