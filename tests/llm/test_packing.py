"""Packing documents into sequences: the plan against all packings, and the documents read back."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from caseflow.llm import encoder, packing
from caseflow.llm.bpe import tokenizer_definition
from tests.conftest import spark
from tests.llm.rows import documents, nothing, texts


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """The least number of sequences by trying every place for every piece."""
    best = len(lengths)

    def place(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for r in {room: at for at, room in enumerate(rooms) if room >= lengths[i]}.values():
            place(i + 1, [*rooms[:r], rooms[r] - lengths[i], *rooms[r + 1 :]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_plans_are_as_short_as_any():
    rng, saved = random.Random(3), 0
    for _ in range(150):
        capacity = rng.choice([20, 50, 100])
        lengths = tuple(sorted((rng.randint(capacity // 6, capacity * 2 // 3) for _ in range(rng.randint(1, 11))), reverse=True))
        counts = collections.Counter(lengths)
        plan = packing.plan_fillings(counts, capacity)
        held = collections.Counter()
        for times, pieces in plan:
            assert sum(n * k for n, k in pieces.items()) <= capacity
            held.update({n: k * times for n, k in pieces.items()})
        assert held == counts
        left = np.bincount(lengths, minlength=capacity + 1)
        used = sum(f.times for f in plan)
        assert packing.fewest_sequences(left, capacity) <= used == fewest(lengths, capacity)
        saved += sum(f.times for f in packing.best_fit(left, capacity)) - used
    assert saved > 0  # the search beats best fit alone


def test_plans_for_many_pieces_stay_short():
    counts = {n: 10**9 + n for n in range(1, 2049)}
    plan = packing.plan_fillings(counts, effort=10_000)
    used, tokens = sum(f.times for f in plan), sum(n * c for n, c in counts.items())
    assert used * 2048 < 1.001 * tokens and len(plan) < 10_000


def test_documents_read_back_from_their_sequences(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts())}
    pieces = packing.cut_documents(documents(spark, "piece tokens sequence_id"), tokenizer_definition(), capacity=300)
    packed = packing.pack_pieces(pieces, capacity=300)
    sequences = {r.sequence_id: np.frombuffer(r.tokens, "<u4").tolist() for r in packing.join_pieces(packed).collect()}
    found, used = collections.defaultdict(list), collections.Counter()
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(found[r.doc_id]) and (r.piece == 0 or r.length == 300)
        found[r.doc_id] += sequences[r.sequence_id][r.offset : r.offset + r.length]
        used[r.sequence_id] += r.length
    assert found == ids
    assert used == {i: len(s) for i, s in sequences.items()} and max(used.values()) <= 300
    total = sum(map(len, ids.values()))
    assert len(sequences) == pytest.approx(total / 300, abs=1)


def test_repeated_rows_and_empty_tables(spark):
    twice = documents(spark).union(documents(spark)).selectExpr("IF(doc_id > 3, NULL, doc_id) AS doc_id", "text")
    packed = packing.pack_pieces(packing.cut_documents(twice, tokenizer_definition()))
    places = [(r.sequence_id, r.offset) for r in packed.collect()]
    assert len(places) == len(set(places)) and packed.where("doc_id IS NULL AND piece = 0").count() == 2 * (len(texts()) - 4)
    assert packing.pack_pieces(packing.cut_documents(nothing(spark), tokenizer_definition())).count() == 0


def test_texts_that_the_compiled_encoder_refuses():
    texts_encoder = encoder.TextEncoder(tokenizer_definition())
    text = "\n" * 3_000_000 + " end<|endoftext|>"
    assert texts_encoder.encode(text).tobytes() == texts_encoder.tables.encode(text)
