"""Compare the word use of all sources of each language, exactly.

Terms that occur equally often in a source share a level, and each level keeps the numbers of its terms as
bits. Two levels of different sources have as many terms in common as the AND of their bits has ones, so the
divergence of two sources is summed over pairs of levels instead of terms; the terms that a source lacks are
the complement of its levels. Terms are numbered from the most frequent on, so that most blocks of terms have
few levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.components import checkpointed
from cartwise.llm.text_arrays import Texts, slices
from cartwise.operators.ordinals import with_ordinal

#: Letters and bytes of other scripts, A-Z in lower case; all else parts terms.
_TERM_BYTES = np.full(256, 32, np.uint8)
_TERM_BYTES[97:123] = _TERM_BYTES[65:91] = np.arange(97, 123)
_TERM_BYTES[128:] = np.arange(128, 256)
#: 64-bit words of a block of terms.
WORDS = 4
#: Sources in a bin, about; each two bins of a language are compared in a task of their own.
BIN = 32
_SLICE_BYTES = 8 << 20


def _count(part: pa.RecordBatch) -> pa.RecordBatch:
    texts = Texts.of(part.column("text"))
    texts.data = _TERM_BYTES[texts.data]
    words = texts.words()
    offsets = np.concatenate(([0], np.cumsum(words.ends - words.starts)))
    letters = np.ascontiguousarray(texts.data[texts.data != 32])
    found = pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    n = len(found.dictionary) + 1
    # the empty term has number 0 and stands in each text, no time
    keys, times = np.unique(words.owner() * n + found.indices.to_numpy() + 1, return_counts=True)
    keys, times = np.concatenate((keys, np.arange(len(texts)) * n)), np.concatenate((times, np.zeros(len(texts), np.int64)))
    group = part.column("group").dictionary_encode()
    pairs, at = np.unique(group.indices.to_numpy()[keys // n].astype(np.int64) * n + keys % n, return_inverse=True)
    terms = pa.concat_arrays([pa.array([""], pa.large_string()), found.dictionary]).take(pa.array(pairs % n)).cast(pa.string())
    times, in_texts = np.bincount(at, times, len(pairs)).astype(np.int64), np.bincount(at, minlength=len(pairs))
    return pa.RecordBatch.from_arrays(
        [group.dictionary.take(pa.array(pairs // n)), terms, pa.array(times), pa.array(in_texts)], ["group", "term", "times", "texts"])


def term_counts(docs: DataFrame) -> DataFrame:
    """Rows ``lang, source, term, times, texts`` of ``docs (lang, source, text)``, all without nulls.

    Terms are runs of letters and of all characters beyond ASCII, A-Z in lower case. An empty term has the
    number of texts of its lang and source, so that groups without terms are there too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_count, slices(batch, "text", _SLICE_BYTES))

    group = F.struct("lang", "source")
    named = docs.select(F.to_json(group).alias("group"), "text")
    counted = named.mapInArrow(count, "group string, term string, times long, texts long").groupBy("group", "term").agg(
        F.sum("times").alias("times"), F.sum("texts").alias("texts"))
    return counted.select(F.from_json("group", "lang string, source string").alias("g"), "term", "times", "texts").select("g.*", "term", "times", "texts")


def _chance(times: str | int, total: str) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus 1."""
    return F.expr(f"1 + (CAST({times} AS DECIMAL(20, 0)) + 2) * 1000000000 div (CAST({total} AS DECIMAL(20, 0)) + 2 * n_terms)")


def _compare(rows: pa.Table) -> pa.Table:
    """Rows ``lang, source, item, value`` for each two sources that meet here, over one block of terms.

    Each source has a row with the levels of its terms in the block.
    """
    n, one = len(rows), {c: rows[c][0].as_py() for c in ("lang", "block", "low", "high", "n_terms")}
    levels = rows["levels"].combine_chunks()
    owner = np.repeat(np.arange(n), levels.value_lengths().to_numpy())
    p, bits = levels.flatten().flatten()
    sets = bits.flatten().to_numpy().view(np.uint64).reshape(-1, WORDS)

    in_block = np.clip(one["n_terms"] - 64 * (WORDS * one["block"] + np.arange(WORDS)), 0, 64)
    lacking = np.tile(np.array([(1 << int(k)) - 1 for k in in_block], np.uint64), (n, 1))
    np.bitwise_and.at(lacking, owner, ~sets)
    order = np.argsort(np.concatenate((owner, np.arange(n))), kind="stable")
    sets, p = np.concatenate((sets, lacking))[order], np.concatenate((p.to_numpy(), rows["p_lacking"].to_numpy()))[order]
    starts = np.concatenate(([0], np.cumsum(levels.value_lengths().to_numpy() + 1)))

    value = np.zeros((n, n), np.int64)
    for a in range(n):
        own = slice(starts[a], starts[a + 1])
        joint = np.zeros((starts[a + 1] - starts[a], len(p)), np.int64)
        for w in range(WORDS):
            joint += np.bitwise_count(sets[own, None, w] & sets[:, w])
        value[a] = np.add.reduceat((joint * ((p[own, None] - p) ** 2 // (p[own, None] + p))).sum(axis=0), starts[:-1])
    bins, (a, b) = rows["bin"].to_numpy(), np.nonzero(~np.eye(n, dtype=bool))
    meet = (np.minimum(bins[a], bins[b]) == one["low"]) & (np.maximum(bins[a], bins[b]) == one["high"])
    a, b, source = a[meet], b[meet], rows["source"].combine_chunks()
    return pa.table({"lang": pa.array([one["lang"]] * len(a), pa.string()), "source": source.take(pa.array(a)),
                     "item": source.take(pa.array(b)), "value": value[a, b]})


def audit_sources(docs: DataFrame, least_texts: int = 10, top_terms: int = 10,
                  text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Rows ``lang, source, part, item, value, rank``: how far each source is from the others of its language.

    Only terms in at least ``least_texts`` texts of the language count. Where p and q are a term's smoothed
    shares in two groups, it adds ``(p - q)^2 / (p + q)``, rounded down. In part ``pair`` the item is another
    source and the value the sum over all terms; in part ``term`` the item is one of the ``top_terms`` terms
    that set the source apart most from its whole language. Ties go by item. Null texts, languages and sources
    count as empty ones, repeated rows as further texts; other columns are ignored.
    """
    columns = zip((text, lang, source), ("text", "lang", "source"), strict=True)
    counts = checkpointed(term_counts(docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in columns))))
    terms = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("times").alias("in_lang"), F.sum("texts").alias("texts")).where(
        F.col("texts") >= least_texts).drop("texts")
    terms = checkpointed(with_ordinal(terms, ["lang", F.desc("in_lang"), "term"], "place"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("in_lang").alias("lang_total"), F.min("place").alias("first"))
    kept = counts.join(terms, ["lang", "term"])
    totals = kept.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    groups = checkpointed(counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0))
    kept = kept.join(groups, ["lang", "source"]).withColumn("p", _chance("times", "total"))

    ranked = lambda: Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    telling = kept.withColumn("q", _chance("in_lang", "lang_total")).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    telling = telling.withColumn("rank", F.row_number().over(ranked())).where(F.col("rank") <= top_terms)

    number = F.col("place") - F.col("first")
    bits = F.array(*(F.bit_or(F.expr(f"IF(number div 64 % {WORDS} = {w}, shiftleft(1L, int(number % 64)), 0L)")) for w in range(WORDS)))
    levels = checkpointed(kept.withColumn("number", number).groupBy(
        "lang", F.expr(f"number div {64 * WORDS}").alias("block"), "source", "times").agg(F.any_value("p").alias("p"), bits.alias("bits")))
    levels = levels.groupBy("lang", "block", "source").agg(F.collect_list(F.struct("p", "bits")).alias("levels"))

    # every source has a row in every block of its language, also without levels
    bins = groups.groupBy("lang").agg(F.ceil(F.count("*") / BIN).alias("bins"))
    placed = groups.where("n_terms > 0").join(bins, "lang").select(
        "lang", "source", "n_terms", _chance(0, "total").alias("p_lacking"), F.expr("pmod(xxhash64(source), bins)").alias("bin"),
        F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("other"),
        F.expr(f"sequence(0, (n_terms - 1) div {64 * WORDS})").alias("blocks")).withColumn("block", F.explode("blocks")).drop("blocks")
    blocks = placed.join(levels, ["lang", "block", "source"], "left").withColumns({
        "levels": F.coalesce("levels", F.array().cast(levels.schema["levels"].dataType)), "low": F.least("bin", "other"), "high": F.greatest("bin", "other")})
    sums = blocks.groupBy("lang", "block", "low", "high").applyInArrow(_compare, "lang string, source string, item string, value long").groupBy(
        "lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source <> item").join(sums, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    return pairs.withColumn("rank", F.row_number().over(ranked())).unionByName(telling)


def audit_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return audit_sources(spark.read.parquet(f"{sf_dir}/documents.parquet").select("lang", "source", "text"))
