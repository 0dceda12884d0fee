"""Small documents made up for the tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def prose(n: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(n))


def texts() -> list[str | None]:
    base, long = prose(120), prose(30_000, 9)
    words = base.split()
    near = " ".join([*words[:60], "changed", *words[61:]])
    return [
        base, base, near, prose(40, 1) + "\n" + base, None, "", " \t\n ", "one", "one", "two words", "same same " * 80,
        long, long + " end", "é中文 😀 x\x85y " + prose(60, 2), prose(60, 3) + ". " + " ".join(words[20:50]), prose(55, 4) + ".",
    ]


def documents(spark: SparkSession, extra: str = "") -> DataFrame:
    """All texts, with null languages and sources and, if asked for, clashing extra columns."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", None if t is None else len(t))
            for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.selectExpr("*", *(f"'x' AS {c}" for c in extra.split()))


def nothing(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
