"""Best-fit packing: documents are laid into as few training sequences of equal length as possible.

How well documents can be packed depends only on how many pieces of each length there are. Spark counts these;
the counts, one per possible length however many documents there are, are searched for a plan: a list of
fillings, each with the number of sequences that are filled this way. Spark then numbers the pieces of each length,
and the number tells a piece its place in the plan.

The search completes one sequence at a time, around the longest piece that is left. It tries the undominated
fillings only: those in which no chosen pieces could make way for a longer one. It gives up a branch when the space
that must be wasted shows that it can't beat the best plan known, which is at first, and after every branching,
a best-fit packing of what is left.
"""

from __future__ import annotations

import collections
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.bpe import tokenizer_definition
from caseflow.llm.columns import fresh
from caseflow.llm.encoder import encoder_of
from caseflow.llm.sharding import number_slots
from caseflow.llm.words import chunks, text_bytes
from caseflow.session import lineage_cut

#: Tokens in a sequence.
CAPACITY = 2048
#: Piece lengths that the search looks at, summed over its branches, before it returns the best plan known. It bounds
#: the time spent on saving the last sequences; plans hold every piece at any number.
SEARCH_LENGTHS = 100_000
#: Ways to fill one sequence that are looked at before the least wasteful is tried.
FILLINGS = 500


class Filling(NamedTuple):
    """Sequences that are filled alike: their number, and how many pieces of each length each of them holds."""

    times: int
    pieces: dict[int, int]


def fewest_sequences(left: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences for ``left[n]`` pieces of each length ``n``, from the space that must be wasted.

    Pieces over half a sequence need one each. For any length ``k``, the pieces of at least ``k`` that are no
    longer than half fit only beside those of at most ``capacity - k``; what doesn't fit there needs more.
    """
    lengths = np.arange(capacity + 1)
    half = capacity // 2
    number, tokens = np.cumsum(left), np.cumsum(left * lengths)
    k = lengths[: half + 1]
    beside = number[capacity - k] - number[half]
    room = beside * capacity - (tokens[capacity - k] - tokens[half])
    small = tokens[half] - np.concatenate([[0], tokens[:half]])
    return int(number[-1] - number[half] + max(0, (-((room - small) // capacity)).max()))


def best_fit(left: np.ndarray, capacity: int) -> list[Filling]:
    """Put the pieces, longest first, where they leave the least space."""
    open_: dict[int, list[Filling]] = {}
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        for room in sorted(r for r in open_ if r >= length):
            fits = room // length
            while count and open_.get(room):
                times, pieces = open_[room].pop()
                each = min(fits, count)
                filled = min(times, count // each)
                if filled < times:
                    open_[room].append(Filling(times - filled, pieces))
                open_.setdefault(room - each * length, []).append(Filling(filled, pieces | {length: each}))
                count -= filled * each
            if not count:
                break
        fits = capacity // length
        for each, times in ((fits, count // fits), (count % fits, 1)):
            if each and times:
                open_.setdefault(capacity - each * length, []).append(Filling(times, {length: each}))
    return [filling for same in open_.values() for filling in same]


def _replaceable(pieces: dict[int, int], room: int, left: np.ndarray) -> bool:
    """Whether a longer piece that is left could take the place of some of the chosen ones, the free room included."""
    sums = 1
    for length, copies in pieces.items():
        for _ in range(copies):
            sums |= sums << length
    reachable = (total for total in range(1, sums.bit_length()) if sums >> total & 1)
    return any(left[total + (total in pieces) : total + room + 1].any() for total in reachable)


def fillings(left: np.ndarray, capacity: int) -> Iterator[dict[int, int] | None]:
    """The undominated ways to fill a sequence around the longest piece left, long pieces first; None for dominated ones."""
    first = int(np.flatnonzero(left)[-1])
    rest = left.copy()
    rest[first] -= 1

    def complete(room: int, longest: int, chosen: dict[int, int]) -> Iterator[dict[int, int] | None]:
        fitting = np.flatnonzero(rest[1 : min(room, longest) + 1])[::-1] + 1
        if not len(fitting):
            yield None if rest[1 : room + 1].any() or _replaceable(chosen, room, rest) else chosen
        for length in fitting.tolist():
            rest[length] -= 1
            yield from complete(room - length, length, chosen | {length: chosen.get(length, 0) + 1})
            rest[length] += 1

    for chosen in complete(capacity - first, first, {}):
        yield chosen if chosen is None else chosen | {first: chosen.get(first, 0) + 1}


def _branches(left: np.ndarray, capacity: int) -> Iterator[Filling]:
    """Fillings for the longest piece left, least waste first, each as often as the pieces last and then once."""
    found = [f for f in itertools.islice(fillings(left, capacity), FILLINGS) if f]
    for pieces in sorted(found, key=lambda f: -sum(length * copies for length, copies in f.items())):
        most = min(int(left[length]) // copies for length, copies in pieces.items())
        for times in {most: 0, 1: 0}:
            yield Filling(times, pieces)


def plan_fillings(counts: dict[int, int], capacity: int = CAPACITY, effort: int = SEARCH_LENGTHS) -> list[Filling]:
    """Fillings that hold ``counts[n]`` pieces of each length ``n`` in as few sequences as the search finds."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    size = lambda plan: sum(filling.times for filling in plan)
    best, least = best_fit(left, capacity), fewest_sequences(left, capacity)
    chosen: list[Filling] = []

    def take(filling: Filling, sign: int) -> None:
        for length, copies in filling.pieces.items():
            left[length] -= sign * copies * filling.times

    branches = [_branches(left, capacity)]
    while branches and size(best) > least and effort > 0:
        filling = next(branches[-1], None)
        if filling:
            take(filling, 1)
            chosen.append(filling)
            effort -= 1 + np.count_nonzero(left)
            whole = chosen + best_fit(left, capacity)
            if size(whole) < size(best):
                best = whole
            if left.any() and size(chosen) + fewest_sequences(left, capacity) < size(best):
                branches.append(_branches(left, capacity))
                continue
        else:
            branches.pop()
        if chosen:
            take(chosen.pop(), -1)
    return best


def cut_documents(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text", end_id: int = 0,
                  capacity: int = CAPACITY) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens: the key, ``piece``, ``start``, ``length`` and ``tokens``.

    A document is its text's token ids and then ``end_id``; null texts are empty. Only documents longer than a
    sequence are cut, and then all pieces but the first are full. ``piece`` counts from 0, ``start`` is the number of
    the document's tokens before it, and ``tokens`` are its ids as little-endian unsigned 32-bit numbers.
    ``definition`` is the content of a tokenizer file with a byte-level BPE model. Other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    docs = docs.select(key, text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder_of(shared).encode
        for batch in batches:
            for begin, end in chunks(text_bytes(batch.column(1))[1]):
                rows, pieces = [], []
                for row, value in enumerate(batch.column(1).slice(begin, end - begin).to_pylist(), begin):
                    ids = np.append(encode(value or ""), end_id).astype("<u4")
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                    for piece, (a, b) in enumerate(itertools.pairwise(cuts)):
                        rows.append(row)
                        pieces.append((piece, a, b - a, ids[a:b].tobytes()))
                new = [pa.array(values, kind) for values, kind in
                       zip(zip(*pieces), (pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *new],
                                                 names=[key, "piece", "start", "length", "tokens"])

    kind = T.StructType([T.StructField(key, docs.schema[key].dataType), *T.StructType.fromDDL(
        "piece int, start long, length long, tokens binary").fields])
    return docs.mapInArrow(cut, kind)


def pack_pieces(pieces: DataFrame, key: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the sequence that a piece goes into and the number of tokens before it there.

    ``pieces`` has the columns of :func:`cut_documents` or more; columns that are named like new ones are replaced.
    Lengths go from 1 to ``capacity``. Sequences have no gaps and end early if their pieces do. The pieces are stored
    in the shared checkpoint folder once, then shuffled once. Rows with equal keys and pieces are packed
    like others. The driver gets one count for each length.
    """
    pieces = lineage_cut(pieces.drop("sequence_id", "offset"))
    plan = plan_fillings({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}, capacity)
    slots, first_of, sequence = [], collections.Counter(), 0
    for times, filling in plan:
        offset = 0
        for length, copies in sorted(filling.items(), reverse=True):
            slots.append((length, first_of[length], times, sequence, offset))
            first_of[length] += times * copies
            offset += length * copies
        sequence += times
    slots = np.array(sorted(slots), np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(slots)
    slot, = fresh("slot")
    numbered = number_slots(pieces, "length", [key, "piece"], slot)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, times, sequences, offsets = shared.value.T
        starts = (lengths << 48) + firsts
        for batch in batches:
            length, number = (batch.column(batch.schema.get_field_index(n)).to_numpy() for n in ("length", slot))
            at = np.searchsorted(starts, (length << 48) + number, "right") - 1
            copy, which = np.divmod(number - firsts[at], times[at])
            columns = [c for c, n in zip(batch.columns, batch.schema.names) if n != slot]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequences[at] + which), pa.array(offsets[at] + copy * length)],
                                             names=[*(n for n in batch.schema.names if n != slot), "sequence_id", "offset"])

    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return numbered.mapInArrow(place, T.StructType([*pieces.schema.fields, *added]))


def join_pieces(packed: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id`` and all its ``tokens`` in order, as :func:`cut_documents` writes them."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "tokens")))
    tokens = F.aggregate(parts, F.lit(b""), lambda joined, part: F.concat(joined, part["tokens"]))
    return packed.groupBy("sequence_id").agg(tokens.alias("tokens"))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its token ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pieces = cut_documents(docs, tokenizer_definition(tokenizer))
    pieces = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return pack_pieces(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
