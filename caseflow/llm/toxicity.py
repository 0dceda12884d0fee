"""A toxicity classifier over character n-grams, scaled by naive Bayes log-count ratios.

The share of toxic and of other documents that hold an n-gram gives its log-count ratio. A logistic regression
learns weights for the ratios of the n-grams that a document holds. Both learn from bounded numbers of labelled
documents, drawn by hashes; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.words import chunks, text_bytes
from caseflow.session import lineage_cut

#: Lengths of n-grams in bytes, and the number of hash places they share.
GRAMS, PLACES = (4, 6), 1 << 18
#: N-grams that tell most keep a weight; the regression learns from at most so many documents.
FEATURES, SAMPLE = 1024, 20_000
#: About so many labelled documents train a model. This bounds the table of labels that is sent to every task.
TRAINING = 50_000


class ToxicityModel(NamedTuple):
    """``place`` maps a hash place to its weight's number (0: no weight); ``weights`` starts with a 0."""

    place: np.ndarray
    weights: np.ndarray
    bias: float


def gram_places(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each n-gram length, the hash places of all n-grams of a byte string, wherever texts end."""
    small = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)  # ASCII letters in lower case
    for n in GRAMS:
        value = np.zeros(max(0, len(data) - n + 1), np.uint64)
        for i in range(n):
            value = value << np.uint64(8) | small[i : i + len(value)]
        value = (value + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        yield n, (value >> np.uint64(64 - (PLACES - 1).bit_length())).astype(np.int32)


def held_places(column: pa.Array, place: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's row and the distinct positive values of ``place`` over its n-grams; null texts have none."""
    data, offsets = text_bytes(column)
    seen = np.zeros(int(place.max()) + 1, bool)
    for row, end in chunks(offsets):
        part, at = data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        hits = []
        for n, places in gram_places(part):
            numbers = place[places]
            where = np.flatnonzero(numbers)
            hits.append((n, where, numbers[where]))
        for i in range(end - row):
            for n, where, numbers in hits:
                a, b = np.searchsorted(where, (at[i], max(at[i], at[i + 1] - n + 1)))
                seen[numbers[a:b]] = True
            found = np.flatnonzero(seen)
            seen[found] = False
            yield row + i, found


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers of toxic and other documents for each hash place, summed over a task."""
    counts, every = np.zeros((2, PLACES + 1), np.int64), np.arange(1, PLACES + 1, dtype=np.int32)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for row, found in held_places(batch.column("text"), every):
            counts[int(toxic[row]), found] += 1
    used = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_pydict({"place": used - 1, "other": counts[0, used], "toxic": counts[1, used]})


def fit_toxicity(labelled: DataFrame, features: int = FEATURES, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from columns ``text`` and ``toxic`` (0 or 1); rows with a null label are left out.

    Log-count ratios come from all rows. The ``features`` places that set toxic documents apart most clearly
    get weights, fitted on at most ``sample`` rows chosen by a hash of the text. Without labels of both kinds,
    every score is the share of toxic rows (0.5 without rows).
    """
    labelled = labelled.where("toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    totals = dict(labelled.groupBy("toxic").count().collect())
    n, p = totals.get(0, 0), totals.get(1, 0)
    place = np.zeros(PLACES, np.int32)
    if not n or not p:
        return ToxicityModel(place, np.zeros(1), float(np.log((p + 0.5) / (n + 0.5))) if n != p else 0.0)
    counts = labelled.mapInArrow(_count_grams, "place long, other long, toxic long").groupBy("place").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    pos, neg = (F.col("toxic") + 0.5) / (p + 1), (F.col("other") + 0.5) / (n + 1)
    ratio = F.log(pos / neg)
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("other") + 0.5))
    chosen = counts.select("place", ratio.alias("ratio"), F.abs(ratio / error).alias("clear")).orderBy(F.desc("clear"), "place").limit(features).collect()
    place[[r["place"] for r in chosen]] = np.arange(1, len(chosen) + 1)
    ratios = np.array([0.0, *(r["ratio"] for r in chosen)])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [found.tolist() for _, found in held_places(batch.column("text"), place)]
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic"), "held": pa.array(held, pa.list_(pa.int16()))})

    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * sample / (n + p)
    rows = labelled.where(chance).mapInArrow(describe, "toxic int, held array<short>").limit(2 * sample).toArrow()
    held = rows.column("held").combine_chunks()
    x = np.zeros((len(rows), len(ratios)), np.float32)
    x[np.repeat(np.arange(len(rows)), held.value_lengths().to_numpy()), held.flatten().to_numpy()] = 1
    return ToxicityModel(place, *_regression(x * ratios.astype(np.float32), rows.column("toxic").to_numpy(), ratios))


def _regression(x: np.ndarray, y: np.ndarray, ratios: np.ndarray, penalty: float = 1e-2, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression, by gradient descent with momentum on standardized columns."""
    middle, spread = x.mean(0), x.std(0) + 1e-3
    x = (x - middle) / spread
    w, b, speed, lift = np.zeros(x.shape[1], np.float32), float(np.log((y.mean() + 1e-3) / (1.001 - y.mean()))), 0.0, 0.0
    rate = 4 / max(1.0, float(np.linalg.norm(x[:2000], 2) ** 2 / max(1, len(x[:2000]))))
    for _ in range(steps):
        miss = (1 / (1 + np.exp(-np.clip(x @ w + b, -30, 30))) - y).astype(np.float32)
        speed = 0.9 * speed - 0.1 * rate * (x.T @ miss / len(y) + penalty * w)
        lift = 0.9 * lift - 0.1 * rate * float(miss.mean())
        w, b = w + speed, b + lift
    w = w / spread
    return (w * ratios).astype(np.float64), float(b - middle @ w)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add (or replace) column ``name``: the probability, 0 to 1, that each whole text is toxic.

    Null texts score as empty ones. Adds no shuffle.
    """
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, weights, bias = shared.value
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            sums = np.array([weights[found].sum() for _, found in held_places(column, place)]) + bias
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(sums, -500, 500))))], names=[*batch.schema.names, name])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def is_held_out(key: Column) -> Column:
    """Whether a document's label is kept from training, by a checksum of its id: one in four."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def labelled_documents(docs: DataFrame, labels: DataFrame, most: int = TRAINING) -> DataFrame:
    """Texts with labels, about ``most`` of them, drawn by a hash of ``doc_id``; texts are not shuffled."""
    share = min(1.0, most / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.join(F.broadcast(drawn), "doc_id")


def toxic_documents(spark: SparkSession, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity of every document by a model of those whose labels aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic").where(~is_held_out(F.col("doc_id")))
    model = fit_toxicity(lineage_cut(labelled_documents(docs, labels)))
    docs = score_toxicity(docs, model).withColumn("held_out", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)))
    return docs.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
