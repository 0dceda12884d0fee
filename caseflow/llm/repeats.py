"""Removing passages that an earlier document already holds, with suffix automata.

A suffix automaton holds every passage of the reference texts put into it, and tells for each word of a text
how long a passage ending there it has seen. To spread one reference over many automata, each window of words
is dealt by its anchor, the smallest hash of its short word runs: equal windows have equal anchors. Only
windows whose anchor occurs in several documents are dealt at all. Each shard meets its passages in document
order, so that its automaton always holds just what earlier documents said.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.llm.words import Words, hashed_words, mix, window_hashes, windows_inside

#: Words in a run that can be an anchor.
ANCHOR = 5
#: Anchors in more documents than this are common phrases; their windows are dealt one by one.
COMMON = 1000


class SuffixAutomaton:
    """All passages of the sequences added so far."""

    def __init__(self) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]

    def _state(self, length: int, steps: dict[int, int], link: int) -> int:
        self.lengths.append(length)
        self.steps.append(steps)
        self.links.append(link)
        return len(self.links) - 1

    def _split(self, state: int, symbol: int, target: int) -> int:
        """The state for passages of ``target`` that are just one symbol longer than those of ``state``."""
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        copy = self._state(self.lengths[state] + 1, dict(self.steps[target]), self.links[target])
        self.links[target] = copy
        while state >= 0 and self.steps[state].get(symbol) == target:
            self.steps[state][symbol] = copy
            state = self.links[state]
        return copy

    def add(self, sequence: Sequence[int]) -> None:
        last = 0
        for symbol in sequence:
            known = self.steps[last].get(symbol)
            if known is not None:
                last = self._split(last, symbol, known)
                continue
            new, state = self._state(self.lengths[last] + 1, {}, 0), last
            while state >= 0 and symbol not in self.steps[state]:
                self.steps[state][symbol] = new
                state = self.links[state]
            if state >= 0:
                self.links[new] = self._split(state, symbol, self.steps[state][symbol])
            last = new

    def matches(self, sequence: Sequence[int]) -> Iterator[int]:
        """For each symbol, the length of the longest known passage that ends there."""
        state, length = 0, 0
        for symbol in sequence:
            while state and symbol not in self.steps[state]:
                state = self.links[state]
                length = self.lengths[state]
            if symbol in self.steps[state]:
                state = self.steps[state][symbol]
                length += 1
            yield length


def _anchors(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and anchors of all windows of ``n`` words that lie in one text. Anchors are even numbers."""
    runs = window_hashes(words.hashes, min(ANCHOR, n))
    first = windows_inside(words.bounds, n)
    least = runs[: max(0, len(words.hashes) - n + 1)].copy()
    for i in range(1, n - min(ANCHOR, n) + 1):
        np.minimum(least, runs[i : i + len(least)], out=least)
    return first, least[first] & ~np.uint64(1)


def _list_anchors(n: int):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for words in hashed_words(batch.column("text")):
                first, anchor = _anchors(words, n)
                row = np.searchsorted(words.bounds, first, "right") - 1
                new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])[: len(row)]
                yield pa.RecordBatch.from_pydict({"anchor": anchor[new].view(np.int64), "doc_id": ids[row[new] + words.first_row]})

    return anchors


def _cut_passages(n: int):
    """A task's function that gives, for each text, the passages whose windows share a wanted anchor."""
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("anchors")
            for words in hashed_words(batch.column("text")):
                rows = wanted.slice(words.first_row, len(words.bounds) - 1)
                marks = np.unique(rows.flatten().to_numpy(zero_copy_only=False)).view(np.uint64)
                first, anchor = _anchors(words, n)
                common = np.isin(anchor, marks[marks % 2 == 1] - np.uint64(1))
                keep = common | np.isin(anchor, marks[marks % 2 == 0])
                first, anchor, common = first[keep], anchor[keep], common[keep]
                if not len(first):
                    continue
                anchor = np.where(common, mix(anchor ^ window_hashes(words.hashes, n)[first]), anchor)
                row = np.searchsorted(words.bounds, first, "right") - 1
                starts = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (first[1:] != first[:-1] + 1) | (row[1:] != row[:-1])]))
                sizes = np.diff(np.append(starts, len(first))) + n - 1
                ends = np.cumsum(sizes)
                places = np.arange(ends[-1]) + np.repeat(first[starts] - ends + sizes, sizes)
                symbols = (words.hashes[places] >> np.uint64(32)).astype(np.uint32).tobytes()
                content = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer((np.append(0, ends) * 4).astype(np.int32)), pa.py_buffer(symbols)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[starts].view(np.int64)), pa.array(ids[row[starts] + words.first_row]),
                     pa.array((first[starts] - words.bounds[row[starts]]).astype(np.int32)), content], names=["anchor", "doc_id", "start", "words"])

    return passages


class _Shard:
    """The passages with one anchor, met in document order."""

    def __init__(self, n: int):
        self.n, self.automaton, self.doc = n, None, None
        self.known: set[bytes] = set()
        self.current: list[bytes] = []
        self.outside: list[bytes] = []  # known, but not yet in the automaton: identical passages don't need it

    def seen(self, doc: int, content: bytes) -> list[tuple[int, int]]:
        """Spans of words in the passage that lie in windows of earlier documents. Then the passage is noted."""
        if doc != self.doc:
            self.outside += self.current
            self.known.update(self.current)
            self.current, self.doc = [], doc
        if content in self.known:
            return [(0, len(content) // 4)]
        self.current.append(content)
        if not self.known:
            return []
        self.automaton = self.automaton or SuffixAutomaton()
        for earlier in self.outside:
            self.automaton.add(np.frombuffer(earlier, np.uint32).tolist())
        self.outside = []
        spans: list[tuple[int, int]] = []
        for last, length in enumerate(self.automaton.matches(np.frombuffer(content, np.uint32).tolist())):
            if length >= self.n:
                start = last + 1 - self.n
                if spans and start <= spans[-1][1]:
                    start = spans.pop()[0]
                spans.append((start, last + 1))
        return spans


def _match_passages(n: int):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, shard = None, None
        for batch in batches:
            found = []
            for key, doc, start, content in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc_id", "start", "words"))):
                if key != anchor:
                    anchor, shard = key, _Shard(n)
                found += [(doc, start + a, start + b) for a, b in shard.seen(doc, content)]
            columns = list(zip(*found)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32())],
                                             names=["doc_id", "start", "end"])

    return match


def _numbered(docs: DataFrame) -> DataFrame:
    """Ids and texts, in one form for all joins by id, so that Spark shuffles the texts once."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")


def repeated_spans(docs: DataFrame, n: int = 13) -> DataFrame:
    """Spans of words, ``start`` to ``end`` exclusive, in runs of ``n`` words that a smaller ``doc_id`` holds too.

    Spans of one document may overlap; together they cover just the repeated runs. ``doc_id`` must be unique.
    """
    docs = _numbered(docs)
    anchors = docs.mapInArrow(_list_anchors(n), "anchor long, doc_id long")
    same = Window.partitionBy("anchor")
    shared = anchors.select("doc_id", "anchor", F.min("doc_id").over(same).alias("least"), F.max("doc_id").over(same).alias("most"),
                            F.count("*").over(same).alias("n")).where("least < most")
    mark = F.col("anchor") + (F.col("n") > COMMON).cast("long")
    wanted = shared.groupBy("doc_id").agg(F.collect_set(mark).alias("anchors"))
    passages = docs.join(wanted, "doc_id").mapInArrow(_cut_passages(n), "anchor long, doc_id long, start int, words binary")
    return passages.repartition("anchor").sortWithinPartitions("anchor", "doc_id").mapInArrow(_match_passages(n), "doc_id long, start int, end int")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, removed, kept = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words = (text.as_py() or "").encode().split()  # of bytes, split() knows just the separators meant here
            totals.append(len(words))
            edges = spans.values if spans.is_valid else None
            if edges is not None and len(edges):
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, edges.field("start").to_numpy(), 1)
                np.add.at(depth, edges.field("end").to_numpy(), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                         names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, n: int = 13) -> DataFrame:
    """Take out every word in a run of ``n`` words that also occurs in a document with a smaller ``doc_id``.

    Runs are judged on the input, not on what is left. Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the other words joined by single spaces. Null and blank texts have no words. Repeats within
    a document stay. Rows without a ``doc_id`` are left out.
    """
    spans = repeated_spans(docs, n).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return _numbered(docs).join(spans, "doc_id", "left").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string")


def unrepeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones: word counts and a checksum of the text."""
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
