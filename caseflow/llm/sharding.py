"""Dealing records to weighted shards by rendezvous hashing.

Every shard draws a score from the record's key and its own number; the record goes to the shard with the
best score. A new shard can only win records for itself, and a removed one gives its records to the others,
so a change of the shard count moves no more records than it must.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.columns import fresh, running_total, text_size

#: Ranges of key hashes that number a shard's records independently of each other.
SLOT_BUCKETS = 512


def shard_of(keys: Sequence[Column], weights: Sequence[float]) -> Column:
    """The shard, from 0, of a record with these key columns; a shard's share is in proportion to its weight.

    A null key is a key like any other. Shards of weight 0 get nothing.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be above 0")
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            draw = F.shiftrightunsigned(F.xxhash64(*keys, F.lit(shard)), 11).cast("double")
            score = -F.log((draw + 0.5) / float(1 << 53)) / float(weight)
            scores.append(F.struct(score.alias("score"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*scores))["shard"]


def assign_shards(df: DataFrame, keys: Sequence[str], weights: Sequence[float], name: str = "shard") -> DataFrame:
    """Add each row's shard as column ``name``; rows with equal keys share a shard. Adds no shuffle."""
    return df.withColumn(name, shard_of([df[k] for k in keys], weights))


def number_slots(df: DataFrame, shard: str, order: Sequence[str], name: str = "slot",
                 buckets: int = SLOT_BUCKETS) -> DataFrame:
    """Add column ``name``: each row's place in its shard, from 0 without gaps.

    Places follow a hash of the ``order`` columns, then these columns. Each shard is numbered in ``buckets``
    parts at once. Rows equal in all ``order`` columns get adjacent places in any order.
    """
    bucket, one = fresh("bucket", "one")
    df = df.withColumns({bucket: F.pmod(F.xxhash64(*(df[c] for c in order)), F.lit(buckets)), one: F.lit(1)})
    return running_total(df, [shard], bucket, order, one, name).drop(bucket, one)


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """All documents dealt by ``doc_id`` to equal shards, with their sizes, checksums and places.

    ``grown_shard`` is the shard with one more shard in use. Null texts count as empty.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (text_size(F.col("text")) + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    docs = assign_shards(docs, ["doc_id"], [1.0] * shards)
    docs = number_slots(docs, "shard", ["doc_id", "text_crc32", "size"])
    docs = assign_shards(docs, ["doc_id"], [1.0] * (shards + 1), "grown_shard")
    return docs.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
