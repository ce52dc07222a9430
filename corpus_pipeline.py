"""Prepare a corpus for training: clean, deduplicate, redact, mix and tokenise ``documents``.

Each stage takes all rows that the one before it kept. All but the last return the columns of
``documents``, so that a stage can be left out or run on its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import bpe, near_duplicates, quality_rules, secret_scan, source_mixing
from cartwise.llm.components import checkpointed


def _spare_name(docs: DataFrame) -> str:
    """A column name longer than any in ``docs``."""
    return "_" * (1 + max(map(len, docs.columns)))


def _apply(operator: Callable[[DataFrame], DataFrame], docs: DataFrame, *needed: str) -> tuple[DataFrame, dict[str, Column]]:
    """The result of ``operator`` on the ``needed`` columns, and how to get all columns of ``docs`` from it.

    The other columns travel inside one, so that none of them is taken for a column that the operator adds.
    """
    others = [c for c in docs.columns if c not in needed]
    packed = _spare_name(docs)
    result = operator(docs.select(*needed, F.struct(F.lit(0).alias(packed), *others).alias(packed)))
    return result, {c: F.col(c) if c in needed else F.col(packed)[c] for c in docs.columns}


def _columns(columns: dict[str, Column], text: Column | None = None) -> list[Column]:
    """``columns`` by name; with a new text, its length is kept in step."""
    if text is not None:
        columns = columns | {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in columns else {})
    return [column.alias(name) for name, column in columns.items()]


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop failing lines, and documents that fail the rules. Null and empty texts fail."""
    cleaned, columns = _apply(quality_rules.clean_lines, docs, "text")
    return cleaned.where("kept").select(*_columns(columns, F.col("clean_text")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near duplicates.

    Every row counts as a document of its own: different texts with one ``doc_id`` all stay, as do those
    without one, which only give way to near duplicates that have one. Of repeated rows one stays.
    """
    row = _spare_name(docs)
    # numbers depend on how the files are split, so they are stored with the rows
    rows = checkpointed(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = near_duplicates.near_duplicates(rows, shingle_words=5, similarity=0.8, doc_id=row).select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row].alias(row)
    kept = rows.select("doc_id", row).join(groups, row).groupBy("component_id").agg(first).select(row)
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    model = secret_scan.train_randomness(secret_scan.labelled_tokens(docs))
    found, columns = _apply(lambda d: secret_scan.find_secrets(d, model), docs, "text")
    return found.select(*_columns(columns, secret_scan.redact(F.col("text"), F.col("spans"))))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    mixed, columns = _apply(source_mixing.mix_sources, docs, "doc_id", "source", "text")
    copy = _spare_name(docs)
    copies = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(copy)
    return mixed.where("copies > 0").select(*_columns(columns), copies).drop(copy)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document of the mix."""
    return bpe.encode_texts(docs).select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_dedup", keep_one_of_each),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each returns is written below the checkpoint folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="corpus-")
    folder = f"{folder}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
