"""Byte-level BPE encoding and decoding without replaying merges.

A word's tokens are found from left to right: take the longest token that matches, keep it if it is
compatible with the token before it, else try the next shorter match, and step back when none is left. Two
tokens are compatible if BPE would keep them apart when it meets their joined bytes; a sequence whose
neighbours are all compatible is exactly what the merges produce. Decoding looks up each id's bytes in one
string of all tokens by an offset table.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.words import chunks, text_bytes

#: How byte-level BPE divides a text into words before merging.
WORD_PATTERN = r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of encoded words, and of judged token pairs, that a worker remembers; beyond them it starts over.
CACHE_BYTES = 64 << 20
#: What one remembered word or pair takes besides its content.
ENTRY_BYTES = 240
#: Texts are encoded and decoded in groups of about this many bytes, so that a batch of long ones stays small.
GROUP_BYTES = 1 << 20


def printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in vocabulary files: printable ones for themselves, others from 256."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class BpeTables:
    """What encoding and decoding need of a vocabulary: matches, merges, splits, offsets and special tokens.

    ``definition`` is the content of a tokenizer file with a byte-level BPE model. Inside, tokens are numbered
    in merge order: single bytes, then merged tokens.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, as_byte = spec["model"], printable_bytes()
        if model["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError("the file must define a byte-level BPE model without a normalizer")
        plain = lambda token: bytes(as_byte[c] for c in token)
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        pieces = [c for c, _ in sorted(as_byte.items(), key=lambda x: x[1])]
        number = {c: i for i, c in enumerate(pieces)}
        self.splits = [(i, i) for i in range(len(pieces))]
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = number[left], number[right]
            number[left + right] = self.merged[pair] = len(pieces)
            self.splits.append(pair)
            pieces.append(left + right)
        self.ids = [model["vocab"][p] for p in pieces]
        self.lengths = [len(plain(p)) for p in pieces]
        self.matches = ahocorasick.Automaton()
        for i, p in enumerate(pieces):
            self.matches.add_word(plain(p).decode("latin-1"), i)
        self.matches.make_automaton()
        #: The next shorter token that begins like each token, or -1.
        self.shorter = [self._longest_beginning(plain(p)[:-1].decode("latin-1")) for p in pieces]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        texts = {self.ids[i]: plain(p) for i, p in enumerate(pieces)} | {i: t.encode() for t, i in self.special.items()}
        ordered = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.offsets = np.cumsum([0, *map(len, ordered)])
        self.bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self.apart: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def _longest_beginning(self, text: str) -> int:
        """The longest token that ``text`` begins with, or -1."""
        for n in range(len(text), 0, -1):
            if text[:n] in self.matches:
                return self.matches.get(text[:n])
        return -1

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE keeps two tokens apart in their joined bytes.

        Undo the merges that made them, latest first. If at any time the pieces that touch have a merge that
        comes before the merge undone last, BPE would have joined them across the border.
        """
        a, b, undone = left, right, len(self.splits)
        while (joined := self.merged.get((a, b), undone)) >= undone and (a > 255 or b > 255):
            # Equal merges run from left to right, so on a tie the right-hand token is undone first.
            if a > b:
                undone, a = a, self.splits[a][1]
            else:
                undone, b = b + 1, self.splits[b][0]
        if len(self.apart) * ENTRY_BYTES >= CACHE_BYTES:
            self.apart.clear()
        self.apart[left, right] = joined >= undone
        return joined >= undone

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one word's tokens."""
        end, lengths, shorter, apart = len(word), self.lengths, self.shorter, self.apart
        longest = [-1] * (end + 1)
        for last, token in self.matches.iter(word.decode("latin-1")):
            longest[last + 1 - lengths[token]] = token  # later matches from the same start are longer
        tokens: list[int] = []
        dead: set[int] = set()
        at, before, token = 0, -1, longest[0]
        while at < end:
            while token >= 0:
                if at + lengths[token] not in dead:
                    if before < 0:
                        break
                    fits = apart.get((before, token))
                    if fits or fits is None and self.compatible(before, token):
                        break
                token = shorter[token]
            if token >= 0:
                tokens.append(token)
                at += lengths[token]
                before, token = token, longest[at]
            else:
                dead.add(at)
                last = tokens.pop()
                at -= lengths[last]
                before, token = tokens[-1] if tokens else -1, shorter[last]
        return [self.ids[t] for t in tokens]

    def _remember(self, word: str) -> bytes:
        found = np.array(self.encode_word(word.encode()), np.int32).tobytes()
        size = ENTRY_BYTES + 4 * len(word) + len(found)
        if self.known_bytes + size > CACHE_BYTES:
            self.known.clear()
            self.known_bytes = 0
        if size <= CACHE_BYTES // 64:  # a very long word hardly comes again
            self.known[word] = found
            self.known_bytes += size
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text's tokens as 32-bit integers in a byte string."""
        out, known = [], self.known
        parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text) if self.special else [text]
        for i, part in enumerate(parts):
            if i % 2:
                out.append(np.int32(self.special[part]).tobytes())
            else:
                out += [known.get(w) or self._remember(w) for w in regex.findall(WORD_PATTERN, part)]
        return b"".join(out)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """Texts of runs of ids; ``ends`` are the runs' ends in ``ids``. Bytes that are no UTF-8 become U+FFFD."""
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        stops = np.cumsum(sizes)
        data = self.bytes[np.arange(int(stops[-1]) if len(stops) else 0) + np.repeat(starts - stops + sizes, sizes)].tobytes()
        cuts = np.concatenate([[0], stops])[np.concatenate([[0], ends])]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:])]


def _tables(shared) -> BpeTables:
    """The tables of a broadcast definition, built once per worker process: its later tasks get the same object."""
    if "tables" not in shared.value:
        shared.value["tables"] = BpeTables(shared.value["definition"])
    return shared.value["tables"]


def tokenizer_definition(tokenizer: str | None = None) -> str:
    """The content of a tokenizer file, by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, definition: str, text: str = "text", name: str = "token_ids",
                 decoded: str | None = None) -> DataFrame:
    """Add (or replace) column ``name``: the ids of each whole text's tokens; none for null and empty texts.

    ``definition`` is the content of a tokenizer file with a byte-level BPE model. The strings of its special
    tokens are encoded as these tokens. ``decoded`` names a further column for the texts that the ids decode to;
    the same workers make it, which takes half the memory of :func:`decode_ids` after this. Adds no shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    added = {name: T.ArrayType(T.IntegerType())} | ({decoded: T.StringType()} if decoded else {})
    docs = docs.drop(*added)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _tables(shared)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            for start, end in chunks(text_bytes(column)[1], GROUP_BYTES):
                codes = [tables.encode(t or "") for t in column.slice(start, end - start).to_pylist()]
                ends = np.cumsum([0, *(len(c) // 4 for c in codes)], dtype=np.int32)
                ids = np.frombuffer(b"".join(codes), np.int32)
                new = [pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))]
                if decoded:
                    new.append(pa.array(tables.decode(ids, ends[1:]), pa.string()))
                rows = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*rows.columns, *new], names=[*rows.schema.names, *added])

    return docs.mapInArrow(encode, T.StructType([*docs.schema.fields, *(T.StructField(k, v) for k, v in added.items())]))


def decode_ids(docs: DataFrame, definition: str, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """Add (or replace) column ``name``: the text of each row's ids, special tokens included.

    Null and empty lists give an empty text. Bytes that are no valid UTF-8 become U+FFFD. Adds no shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    docs = docs.drop(name)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _tables(shared)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            ends = np.cumsum([0, *column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)])
            tokens = column.flatten().to_numpy(zero_copy_only=False)
            for start, end in chunks(ends, GROUP_BYTES // 4):
                texts = tables.decode(tokens[ends[start] : ends[end]], ends[start + 1 : end + 1] - ends[start])
                rows = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=[*rows.schema.names, name])

    return docs.mapInArrow(decode, T.StructType([*docs.schema.fields, T.StructField(name, T.StringType())]))


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's number of tokens, with checksums of its ids and of the text they decode to."""
    definition = tokenizer_definition(tokenizer)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    docs = encode_texts(docs, definition, decoded="decoded")
    joined = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return docs.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
