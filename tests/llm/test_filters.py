"""The filter audit against applying all filters one by one in every order."""

from __future__ import annotations

import collections
import itertools
import random

from caseflow.llm import filters
from tests.conftest import spark
from tests.llm.rows import prose, texts


def applied(rows: list[tuple], letters: str) -> dict:
    """The audit of (part, failed letters, good, toxic) rows by removing them step by step."""
    out, shapley = {}, collections.Counter()
    for part in {r[0] for r in rows}:
        own = [r[1:] for r in rows if r[0] == part]
        for order in map("".join, itertools.permutations(letters)):
            left = own
            for step, f in enumerate(order, 1):
                gone, stay = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                out[part, order, step] = [
                    len(stay), len(gone), sum(f in r[0] for r in own) - len(gone), sum(r[0] == {f} for r in own),
                    sum(bool(r[1]) for r in gone), sum(bool(r[2]) for r in gone), f]
                shapley[part, f] += len(gone)
                left = stay
    return {k: (*v[:-1], shapley[k[0], v[-1]]) for k, v in out.items()}


def as_dict(found) -> dict:
    rows = found.collect()
    assert len(rows) == len({r[:3] for r in rows})
    return {tuple(r[:3]): tuple(r[3:]) for r in rows}


def test_audit_matches_all_orders(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["x", "y", None]), *(rng.choice([True, False, None]) for _ in range(6))) for _ in range(400)]
    table = spark.createDataFrame(rows, "part string, p boolean, q boolean, r boolean, s boolean, good boolean, toxic boolean")
    expected = applied([(r[0], {c for c, failed in zip("pqrs", r[1:]) if failed}, *r[5:]) for r in rows], "pqrs")
    assert as_dict(filters.audit_filters(table, "pqrs", ["good", "toxic"])) == expected
    assert filters.audit_filters(table.limit(0), "pqrs").count() == 0


def test_audit_of_documents(spark, tmp_path):
    rng = random.Random(6)
    own = [*texts(), *texts()[:4], prose(99, 5), prose(100, 5), "$ " + prose(130, 6), prose(110, 7).upper(), "A" + "b" * 9, "AB" + "c" * 8, "é|"]
    order = rng.sample(range(len(own)), len(own))
    docs = [(i, own[i], rng.choice(["en", "fr", None, ""])) for i in order]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, len(own), 2)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").selectExpr("*", "1 AS part", "2 AS A", "3 AS good").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    marks, rows = {i: (q == 1, t == 1) for i, q, t in labels}, []
    for i, text, lang in docs:
        text = text or ""
        words = text.encode().split()
        failed = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                  "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text),
                  "E": any((t or "") == text for t in own[:i])}
        rows.append((lang or "", {f for f, yes in failed.items() if yes}, *marks.get(i, (False, False))))
    assert as_dict(filters.audited_documents(spark, str(tmp_path))) == applied(rows, "ABCDE")


def test_repeated_and_null_keys_count_as_copies(spark):
    rows = spark.createDataFrame([(None, "t"), (1, "t"), (1, "t"), (2, "u"), (2, "u"), (3, None)], "id int, text string")
    found = filters.count_copies(rows.withColumn("k", rows.text), "text", "id", ["k"]).where("documents > 0")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([("t", False, 1), ("t", True, 2), ("u", False, 1), ("u", True, 1), (None, False, 1)], key=str)
