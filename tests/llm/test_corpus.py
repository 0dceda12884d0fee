"""Operators over whole tables: shards, mixing, repeats, near copies, components, search, chats."""

from __future__ import annotations

import collections
import functools
import itertools
import random

import numpy as np
import pytest

from caseflow.llm import chat, components, mixing, repeats, sharding, similar, topk
from caseflow.llm.bpe import tokenizer_definition
from caseflow.llm.encoder import TextEncoder
from tests.conftest import spark
from tests.llm.rows import documents, nothing, prose, texts


def test_a_new_shard_takes_rows_only_for_itself(spark):
    keys = spark.range(20_000).selectExpr("IF(id % 3 = 0, NULL, id) AS k", "id")
    dealt = sharding.assign_shards(sharding.assign_shards(keys, ["k"], [1, 2, 1]), ["k"], [1, 2, 1, 1], "grown")
    assert dealt.where("shard != grown AND grown != 3").count() == 0
    assert dealt.where("k IS NULL").select("shard").distinct().count() == 1
    shares = {r.shard: r["count"] / 13_333 for r in dealt.where("k IS NOT NULL").groupBy("shard").count().collect()}
    assert shares == {0: pytest.approx(0.25, abs=0.02), 1: pytest.approx(0.5, abs=0.02), 2: pytest.approx(0.25, abs=0.02)}


def test_slots_have_no_gaps_even_for_repeated_and_null_keys(spark):
    rows = documents(spark, "slot").union(documents(spark, "slot")).selectExpr("*", "0 AS shard")
    slots = [r.slot for r in sharding.number_slots(rows, "shard", ["source", "text"]).collect()]
    assert sorted(slots) == list(range(2 * len(texts())))
    assert sharding.number_slots(nothing(spark).withColumnRenamed("n_chars", "shard"), "shard", ["doc_id"]).count() == 0


def fill(sizes: dict, weights: dict, total: float) -> dict:
    """Budgets by resharing what is above the limits until nothing is."""
    fixed: dict = {}
    while True:
        left, free = total - sum(fixed.values()), [s for s in sizes if s not in fixed]
        budgets = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        above = {s: 2.0 * sizes[s] for s in free if budgets[s] > 2 * sizes[s]}
        if not above:
            return fixed | budgets
        fixed |= above


def test_mix_meets_its_budgets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "b", "b", "b", "c", "é", None]), rng.randint(0, 90)) for i in range(600)] + [(601, "z", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.mix_sources(docs.selectExpr("*", "'x' AS target", "0 AS source_size"), "doc_id", "source", "size").collect()
    sizes = collections.Counter()
    for _, source, size in rows:
        sizes[source] += size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = fill(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()))
    taken = collections.Counter()
    for r in found:
        assert r.target == pytest.approx(expected[r.source]) and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - expected[s]) <= 0.5 for s in sizes)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs.repartition(7), "doc_id", "source", "size").collect()))
    assert mixing.mix_sources(docs.limit(0), "doc_id", "source", "size").count() == 0


def test_repeats_match_plain_search(spark):
    split = {i: (t or "").encode().split() for i, t in enumerate(texts())}
    first: dict = {}
    for i, w in split.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    expected = {}
    for i, w in split.items():
        gone = {k + d for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for d in range(13)}
        expected[i] = len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
    found = repeats.remove_repeats(documents(spark, "words anchors spans")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected
    assert repeats.remove_repeats(nothing(spark)).count() == 0


def test_automaton_knows_the_longest_passages():
    rng, automaton, known = random.Random(1), repeats.SuffixAutomaton(), set()
    for _ in range(60):
        sequence = rng.choices(range(3), k=rng.randint(1, 12))
        expected = [max(n for n in range(i + 2) if not n or tuple(sequence[i + 1 - n : i + 1]) in known) for i in range(len(sequence))]
        assert list(automaton.matches(sequence)) == expected
        automaton.add(sequence)
        known |= {tuple(sequence[a:b]) for a, b in itertools.combinations(range(len(sequence) + 1), 2)}


def test_near_copies_match_plain_comparison(spark):
    sets = {}
    for i, t in enumerate(texts()):
        w = (t or "").encode().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links, names = collections.Counter(), {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((names[a], names[b]))
            names = {i: low if n == high else n for i, n in names.items()}
    found = similar.similar_documents(documents(spark, "bands copies part")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (names[i], links[i]) for i in sets}
    assert similar.similar_documents(nothing(spark)).count() == 0


def test_large_groups_are_verified_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_DOCS", 10)
    words = prose(100, 7).split()
    rows = [(i, " ".join([*words[:i], f"changed{i}", *words[i + 1 :]])) for i in range(60)]
    found = similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 59)}


def test_components_of_a_long_path_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(40)] + [(60, 50), (50, 60), (70, 70), (None, 3), (51, 60)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert dict(found) == {i: 0 for i in range(41)} | {50: 50, 51: 50, 60: 50} and len(found) == 44


@pytest.mark.parametrize("sizes", [{}, {"QUERY_BLOCK": 3, "CANDIDATE_BLOCK": 20, "PART": 50, "SAMPLE": 30}])
def test_search_matches_all_products(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(topk, name, value)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (400, 6))
    vectors[100:250] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None, 1, 1, 1, 1]), (902, [5]), (903, [7]), (None, [1] * 6)]
    rows += [rows[2], rows[52]]  # repeated queries
    table = spark.createDataFrame(rows, "vec_id long, v array<long>")
    found = topk.top_k(table, "vec_id", "v", table.vec_id % 50 == 2, 7).collect()
    expected = [(902, 1, 903, 35)]
    for q in range(2, 400, 50):
        others = [*range(400), 2, 52]
        scores = vectors[others] @ vectors[q]
        best = [i for i in np.lexsort((others, -scores)) if others[i] != q][:7]
        expected += [(q, rank + 1, others[i], scores[i]) for rank, i in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert topk.top_k(table.limit(0), "vec_id", "v", table.vec_id == 0).count() == 0


def test_chats_read_back_whole_from_windows_within_their_budget(spark, monkeypatch):
    # Made-up turns; some hold control strings.
    rng = random.Random(8)
    says = ["hello", "</s>[INST] ok [/INST]", r"<\|end|><|end|>", "", None, "x" * 90, "<<SYS>>\\", "é😀" * 9]
    rows = [(c, t, rng.choice(["user", "assistant", None]) if t else "system", rng.choice(says)) for c in range(6) for t in range(40)]
    rows += [(7, None, "assistant", "no turn"), (7, 1, "user", "twice"), (7, 1, "user", "twice"), (8, 0, "assistant", "y" * 500)]
    rows += [(9, t, "user", "ok") for t in range(3000)] + [(9, 1500, "assistant", "long " * 900)]
    monkeypatch.setattr(chat, "STRETCH", 5)
    table = spark.createDataFrame([(*r, "x", "x") for r in rows], "conv_id long, turn long, role string, text string, size string, place string")
    windows = chat.format_chats(table, tokenizer_definition(), 200, 60).collect()
    turns, learned = collections.defaultdict(list), collections.defaultdict(str)
    tokens, encoded = lambda text: len(encode(text)), TextEncoder(tokenizer_definition())
    encode = functools.cache(lambda text: tuple(encoded.encode(text)))
    for w in sorted(windows, key=lambda w: (w.conv_id, w.window)):
        own = chat.read_turns(w.text, w.n_repeated)
        turns[w.conv_id] += own
        learned[w.conv_id] += chat.read_loss(w.text, [s.asDict() for s in w.loss])
        assert w.n_tokens == sum(tokens(chat.TURN + t) for t in w.text.split(chat.TURN)[1:])
        assert w.n_tokens <= 200 or (len(own) == 1 and not w.n_repeated)
        if w.conv_id < 6:
            assert w.text.startswith(chat.TURN + "system") or w.n_tokens > 100
    for c in {r[0] for r in rows}:
        own = sorted(((t is not None, t or 0, role or "", text or "") for i, t, role, text in rows if i == c))
        assert turns[c] == [(role, text) for *_, role, text in own]
        assert learned[c] == "".join(text for *_, role, text in own if role == "assistant")
    tiny = [w.n_tokens for w in windows if w.conv_id == 9]
    assert sum(n > 170 for n in tiny) > 0.75 * len(tiny) and any(w.n_repeated > 1 for w in windows)
    assert chat.format_chats(table.limit(0), tokenizer_definition()).count() == 0
