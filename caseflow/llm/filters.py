"""Audit of document filters: what each one removes in every order in which they could be applied.

A document is removed by the first filter in an order that it fails. The orders in which this is one filter at one
step begin alike, so in lexicographic order they follow each other: the Lehmer code of the beginning gives the rank
where they start, and the filters still to come give their number. Each set of failed filters therefore adds its
document count at a few ranks and takes it off at others; running sums over the ranks give all orders at once, without
applying any.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.llm.columns import bound, fresh, words

#: The filters of :func:`failed_filters`.
FILTERS = "ABCDE"


def removal_changes(n: int) -> list[tuple[int, int, int, int]]:
    """Where the orders that remove a document begin and end, as (mask, step, rank, 1 or -1).

    Bit ``i`` of ``mask`` says that the document fails filter ``i`` of ``n``. Ranks count the orders of all filters
    lexicographically from 0, steps count from 1.
    """
    changes = []
    for step in range(1, n + 1):
        covered = math.factorial(n - step)
        for beginning in itertools.permutations(range(n), step):
            smaller = [f - sum(g < f for g in beginning[:i]) for i, f in enumerate(beginning)]
            start = sum(digit * math.factorial(n - 1 - i) for i, digit in enumerate(smaller))
            later = [1 << f for f in range(n) if f not in beginning]
            for failed in itertools.product(*((0, bit) for bit in later)):
                mask = sum(failed) | 1 << beginning[-1]
                changes += [(mask, step, start, 1), (mask, step, start + covered, -1)]
    return changes


def audit_filters(rows: DataFrame, filters: str, losses: Sequence[str] = (), part: str = "part", count: str | None = None) -> DataFrame:
    """What every filter removes at every step of every order, for each part of a table.

    ``filters`` names one boolean column by each of its letters: true where a row fails the filter, null where it
    passes. ``losses`` names boolean columns of rows whose removal is to be counted apart, and ``count`` a column with the
    number of documents that a row stands for (default: 1). Null parts form one part.

    Returns one row for each part, ``filter_order`` (all orders of the letters) and ``step`` (from 1; its filter is that
    letter), with ``kept`` after this step, ``removed`` here, ``redundant`` (failing the filter, removed earlier),
    ``unique_fails`` (failing no other filter), ``<loss>_lost`` for each loss (removed here), and ``shapley``: removals by
    the filter summed over all orders. Rows are counted for each set of failed filters before any shuffle; after that, a
    part has a bounded number of rows. An empty table gives no rows.
    """
    n = len(filters)
    mask = sum(F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(filters))
    one = F.col(count) if count else F.lit(1)
    lost = [f"{name}_lost" for name in losses]
    sums = [F.sum(one).alias("removed"), *(F.sum(F.when(F.col(x), one).otherwise(0)).alias(y) for x, y in zip(losses, lost))]
    counts = rows.groupBy(F.col(part).alias("part"), mask.alias("mask")).agg(*sums)
    orders = ["".join(order) for order in itertools.permutations(filters)]
    steps = F.explode(F.sequence(F.lit(1), F.lit(n)))
    every = counts.groupBy("part").agg(F.sum("removed").alias("documents"))
    every = every.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank")).select("*", steps.alias("step"))
    # A few thousand rows at most, whatever the tables hold.
    changes = rows.sparkSession.createDataFrame(removal_changes(n), "mask int, step int, rank int, sign int")
    changed = counts.join(F.broadcast(changes), "mask").select(
        "part", "step", "rank", *((F.col(c) * F.col("sign")).alias(c) for c in ["removed", *lost]))
    whole = every.unionByName(changed, allowMissingColumns=True).repartition("part").groupBy("part", "step", "rank").agg(
        F.max("documents").alias("documents"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ["removed", *lost]))
    over_ranks = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    whole = whole.select("part", "step", "rank", "documents", *(F.sum(c).over(over_ranks).alias(c) for c in ["removed", *lost]))
    # The changes after the last rank only close the sums.
    whole = whole.where(F.col("rank") < len(orders)).withColumn("filter_order", F.element_at(F.lit(orders), F.col("rank") + 1))
    whole = whole.withColumn("filter", F.substring("filter_order", F.col("step"), 1))
    so_far = Window.partitionBy("part", "rank").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    # As the first filter one removes all that fail it, as the last only those that fail no other.
    same = Window.partitionBy("part", "filter")
    return whole.select(
        F.col("part").alias(part), "filter_order", "step", (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        (F.max("removed").over(same) - F.col("removed")).alias("redundant"), F.min("removed").over(same).alias("unique_fails"),
        *lost, F.sum("removed").over(same).alias("shapley"))


def failed_filters(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add columns ``A`` to ``D``, true where a text fails a filter, and ``text_sha256``; null texts are empty.

    A: under 100 words. B: under 80 % of the words are distinct. C: over 10 % of the characters are capitals from A to Z.
    D: holds any of ``#$%&*|``. Columns of these names are replaced. Adds no shuffle.
    """
    content = F.coalesce(text, F.lit(""))
    capitals = F.char_length(F.regexp_replace(content, "[^A-Z]+", ""))
    few = bound(words(content), lambda w: F.struct(
        (F.size(w) < 100).alias("A"), (100 * F.size(F.array_distinct(w)) < 80 * F.size(w)).alias("B")))
    counted, = fresh("counted")
    return docs.withColumn(counted, few).withColumns({
        "A": F.col(counted)["A"], "B": F.col(counted)["B"], "C": 100 * capitals > 10 * F.char_length(content),
        "D": content.rlike("[#$%&*|]"), "text_sha256": F.unhex(F.sha2(content, 256))}).drop(counted)


def count_copies(rows: DataFrame, text: str, order: str, keep: Sequence[str]) -> DataFrame:
    """Counts of rows that are alike in ``keep``, apart for first texts and later copies.

    Returns ``keep``, ``copy`` (false for the first row, by ``order`` with null first, of those equal in ``text``) and
    ``documents``. Rows equal in ``order`` too count as copies of each other. A text of any number of copies is counted
    before the shuffle.
    """
    alike = rows.groupBy(text, *keep).agg(F.count("*").alias("n"), F.min(F.struct(order)).alias("first"))
    earliest = F.row_number().over(Window.partitionBy(text).orderBy("first", *keep)) == 1
    alike = alike.withColumn("leads", earliest.cast("long"))
    apart = F.array(F.struct(F.lit(False).alias("copy"), F.col("leads").alias("documents")),
                    F.struct(F.lit(True).alias("copy"), (F.col("n") - F.col("leads")).alias("documents")))
    return alike.select(*keep, F.inline(apart)).groupBy(*keep, "copy").agg(F.sum("documents").alias("documents"))


def audited_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of five filters over all documents by language: those of :func:`failed_filters`, and E: a text that a
    document with a smaller id has too. Good and toxic documents, by their labels, are counted apart."""
    docs = failed_filters(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "A", "B", "C", "D", "text_sha256")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counted = count_copies(docs.join(labels, "doc_id", "left"), "text_sha256", "doc_id", ["part", "A", "B", "C", "D", "good", "toxic"])
    return audit_filters(counted.withColumnRenamed("copy", "E"), FILTERS, ["good", "toxic"], count="documents")
