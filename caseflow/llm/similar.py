"""Joining documents whose word n-grams overlap: MinHash banding, then exact verification.

Documents with equal n-gram sets are joined at once by a fingerprint. Of each set, one document draws MinHash
values; equal bands of them link candidates, and linked candidates form groups. Within a group, all pairs are
verified on the full n-gram sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.components import connected_components
from caseflow.llm.words import Words, hashed_words, mix, window_hashes, windows_inside
from caseflow.session import lineage_cut

#: N-grams per verification block, and documents.
BLOCK_GRAMS, BLOCK_DOCS = 2_000_000, 1_500
_HASH_BITS = 44


def banding(similarity: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """Numbers of bands and of rows in each: the most rows with which pairs of this similarity reach the recall."""
    best = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows <= most_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("this recall needs more hashes")
    return best


def gram_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text in a chunk: row numbers, rising, and hashes.

    A text of fewer words has one n-gram, all its words.
    """
    first = windows_inside(words.bounds, n)
    rows, grams = [np.searchsorted(words.bounds, first, "right") - 1], [window_hashes(words.hashes, n)[first]]
    counts = np.diff(words.bounds)
    for few in range(1, n):
        short = np.flatnonzero(counts == few)
        rows.append(short)
        grams.append(window_hashes(words.hashes, few)[words.bounds[short]])
    keys = np.concatenate(rows).astype(np.uint64) << np.uint64(_HASH_BITS) | np.concatenate(grams) >> np.uint64(64 - _HASH_BITS)
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return (keys >> np.uint64(_HASH_BITS)).astype(np.int64), keys & np.uint64((1 << _HASH_BITS) - 1)


def _signer(n: int, bands: int, rows: int, seed: int = 1):
    """A task's function that gives each text's fingerprint, number of n-grams and band hashes."""
    random = np.random.default_rng(seed)
    factors = random.integers(0, 1 << 31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 1 << 32, bands * rows, np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for words in hashed_words(batch.column("text")):
                row, grams = gram_sets(words, n)
                if not len(row):
                    continue
                starts = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
                mixed = mix(grams)
                small = (mixed >> np.uint64(32)).astype(np.uint32)
                out = np.zeros((len(starts), bands), np.uint64)
                for k in range(bands * rows):
                    least = np.minimum.reduceat(small * factors[k] + shifts[k], starts)
                    out[:, k // rows] = mix(out[:, k // rows] * np.uint64(31) + least + np.uint64(k))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids[row[starts] + words.first_row], "print": np.add.reduceat(mixed, starts).view(np.int64),
                    "print2": np.add.reduceat(mix(mixed), starts).view(np.int64), "n_grams": np.diff(np.append(starts, len(row))),
                    "bands": pa.FixedSizeListArray.from_arrays(pa.array(out.ravel().view(np.int64)), bands).cast(pa.list_(pa.int64()))})

    return sign


def _gram_lister(n: int):
    """A task's function that gives each text's n-gram set."""
    def list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text")):
                row, grams = gram_sets(words, n)
                starts = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]])) if len(row) else np.empty(0, np.int64)
                sets = pa.ListArray.from_arrays(pa.array(np.append(starts, len(row)).astype(np.int32)), pa.array(grams.view(np.int64)))
                own = batch.take(pa.array(row[starts] + words.first_row))
                yield pa.RecordBatch.from_arrays([*(own.column(c) for c in ("doc_id", "copies", "part", "group", "left", "right")), sets],
                                                 names=["doc_id", "copies", "part", "group", "left", "right", "grams"])

    return list_grams


def linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets have at least this Jaccard similarity, as a matrix; none with itself."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = max(64, (1 << 22) // len(sets))
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, (start, start + width))
        held = np.zeros((len(sets), min(width, int(shared.sum()) - start)), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        both += held @ held.T
    sizes = np.array([len(s) for s in sets], np.float64)
    out = both >= similarity * (sizes[:, None] + sizes[None, :] - both) - 1e-6
    np.fill_diagonal(out, False)
    return out


def _verifier(similarity: float):
    """A task's function that verifies groups: each document's smallest linked document and number of links."""
    def settle(rows: list[dict]) -> Iterator[tuple[int, int, int]]:
        rows = list({r["doc_id"]: r for r in rows}.values())  # a repeated row counts once
        links = linked([r["grams"] for r in rows], similarity)
        if rows[0]["left"] != rows[0]["right"]:  # pairs inside a block are verified with that block
            part = np.array([r["part"] for r in rows])
            links &= part[:, None] != part[None, :]
        ids, copies = np.array([r["doc_id"] for r in rows]), np.array([r["copies"] for r in rows])
        least = ids
        while True:
            near = np.minimum(least, np.where(links, least[None, :], np.iinfo(np.int64).max).min(1))
            if (near == least).all():
                break
            least = near
        return zip(ids.tolist(), least.tolist(), (links @ copies).tolist())

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, key, done = [], None, []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("doc_id", "copies", "part", "group", "left", "right")]
            for i, values in enumerate(zip(*columns)):
                row = dict(zip(("doc_id", "copies", "part", "group", "left", "right"), values))
                if values[3:] != key:
                    if group:
                        done += settle(group)
                    group, key = [], values[3:]
                group.append(row | {"grams": batch.column("grams")[i].values.to_numpy()})
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), names=["doc_id", "near", "links"]) if done else _nothing()
            done = []
        if group:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*settle(group)))), names=["doc_id", "near", "links"])

    return verify


def _nothing() -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 3, names=["doc_id", "near", "links"])


def similar_documents(docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.999) -> DataFrame:
    """Join documents whose sets of word n-grams have at least this Jaccard similarity.

    ``docs`` has ``doc_id`` (whole numbers) and ``text``. Returns ``doc_id``, ``class_id`` and ``n_links``: how
    many other documents are linked to this one. Classes are the connected components of the links, named by
    their smallest ``doc_id``. ``recall`` is the least chance that a pair right at the threshold is found; the
    number of bands follows from it. Texts without words, null ones too, link to nothing. Rows of one
    ``doc_id`` should be equal. Large groups are verified in pairs of blocks, each a task of bounded size.
    """
    bands, rows = banding(similarity, recall)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    signed = lineage_cut(docs.mapInArrow(_signer(n, bands, rows), "doc_id long, print long, print2 long, n_grams long, bands array<long>"))
    same = ["print", "print2", "n_grams"]
    firsts = signed.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    firsts = lineage_cut(firsts)
    banded = firsts.select("first", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("first").alias("leader"), F.max("first").alias("last")).where("leader < last").drop("last")
    groups = connected_components(banded.join(leaders, "band").where("first != leader").select("first", "leader"))
    members = groups.join(firsts.select(F.col("first").alias("node"), "copies", "n_grams"), "node")
    sizes = members.groupBy("component").agg(F.greatest(F.ceil(F.sum("n_grams") / BLOCK_GRAMS), F.ceil(F.count("*") / BLOCK_DOCS)).alias("parts"))
    members = members.join(sizes, "component").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts"))).select(
        F.col("node").alias("doc_id"), "copies", "part", F.col("component").alias("group"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    members = members.withColumns({"left": F.least("part", "other"), "right": F.greatest("part", "other")}).drop("other")
    sets = docs.join(members, "doc_id").mapInArrow(
        _gram_lister(n), "doc_id long, copies long, part long, group long, left long, right long, grams array<long>")
    block = ["group", "left", "right"]
    links = lineage_cut(sets.repartition(*block).sortWithinPartitions(*block).mapInArrow(_verifier(similarity), "doc_id long, near long, links long"))
    classes = connected_components(links.select("doc_id", "near"))
    counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    firsts = (firsts.select(*same, "copies", F.col("first").alias("node")).join(classes, "node", "left")
              .join(counts.withColumnRenamed("doc_id", "node"), "node", "left"))
    found = signed.select("doc_id", *same).join(firsts, same).select(
        "doc_id", F.coalesce("component", "node").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return docs.select("doc_id").distinct().join(found.distinct(), "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
