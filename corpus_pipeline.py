"""From raw documents to token ids: clean, drop near copies, mask credentials, mix sources, tokenize.

``run(spark, folder)`` applies all stages to ``documents.parquet`` in the folder. Each stage takes what the one
before it kept and stored, and returns the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import bpe, mixing, quality, secrets, similar
from caseflow.llm.columns import fresh, words
from caseflow.session import lineage_cut, require_checkpoint_dir


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that break one."""
    scored = quality.score_quality(docs).where("kept")
    return _with_length(scored.withColumn("text", F.col("clean_text"))).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near copies, the document with the smallest id.

    Rows without an id, or with one that other rows have too, count as documents of their own: of near copies
    one stays, with an id if any has one, and different texts all stay. Of rows with one id and no words, one stays.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        firsts = similar.similar_documents(docs).where("doc_id = class_id").select("doc_id")
        return docs.join(firsts, "doc_id", "left_semi").select(docs.columns)
    row, wordless = fresh("row", "wordless")
    rows = lineage_cut(docs.withColumn(row, F.monotonically_increasing_id()))
    classes = similar.similar_documents(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "class_id")
    ids = rows.select(row, "doc_id", (F.col("doc_id").isNotNull() & (F.size(words(F.col("text"))) == 0)).alias(wordless))
    same = F.when(F.col(wordless), F.col("doc_id")).otherwise(F.col("class_id"))
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", row))
    firsts = ids.join(classes, row).groupBy(wordless, same.alias("same")).agg(first.alias("first")).select(f"first.{row}")
    return rows.join(firsts, row, "left_semi").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked."""
    return _with_length(secrets.mask_secrets(docs)).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: never, once or twice."""
    sizes = lineage_cut(mixing.word_counts(docs.select("doc_id", "source", "text"), "size").drop("text"))
    mixed = mixing.mix_sources(sizes, "doc_id", "source", "size")
    return mixing.repeat_documents(docs, mixed, "doc_id", "size").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text; ``exact`` says whether they decode to the text again."""
    docs = bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), bpe.tokenizer_definition(), decoded="decoded")
    return docs.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids",
                       (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near copies", keep_one_of_each),
    ("secrets", hide_secrets),
    ("source mix", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages; each result but the last is stored in the shared checkpoint folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{require_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        if number:
            docs.write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
        docs = stage(spark, docs, sf_dir)
    return docs
