"""Remove passages that an earlier document already has, word for word.

Hashes of all windows of ``WINDOW`` words are compared in buckets, which gives the stretches that documents
share with an earlier one. The words of those stretches are fetched from the earlier document and compiled
into Aho-Corasick automata, one for each slice of documents; these find every occurrence in the texts.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.components import checkpointed
from cartwise.llm.text_arrays import Texts, add_columns, slices, windows

WINDOW = 13
#: Bytes of text whose windows one bucket holds, about.
BUCKET_BYTES = 6 << 20
#: Texts and passages that one automaton serves.
AUTOMATON_BYTES = 1 << 20
_PACKED = "bucket int, n int, packed binary"


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit values as planes of bytes, which compress well."""
    planes = np.stack(columns).astype("<i8").view(np.uint8).reshape(len(columns), -1, 8)
    return pa.compress(np.ascontiguousarray(planes.transpose(0, 2, 1)).tobytes(), "zstd", asbytes=True)


def _unpack(table: pa.Table, width: int) -> np.ndarray:
    out = []
    for n, packed in zip(table["n"].to_pylist(), table["packed"].to_pylist(), strict=True):
        raw = np.frombuffer(pa.decompress(packed, n * width * 8, "zstd", asbytes=True), np.uint8)
        out.append(np.ascontiguousarray(raw.reshape(width, 8, n).transpose(0, 2, 1)).view("<i8").reshape(width, n))
    return np.concatenate(out, axis=1)


def _dealt(bucket: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row per bucket with its part of the columns."""
    order = np.argsort(bucket.astype(np.int32), kind="stable")
    names, first = np.unique(bucket[order], return_index=True)
    ends = np.append(first[1:], len(order))
    packed = [_pack(*(c[order[a:b]] for c in columns)) for a, b in zip(first, ends, strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.int32()), pa.array(ends - first, pa.int32()), pa.array(packed, pa.binary())], ["bucket", "n", "packed"])


def shared_stretches(docs: DataFrame, buckets: int) -> DataFrame:
    """Rows ``doc_id, source, start, n``: ``n`` words from word ``start`` of ``source`` recur in the later ``doc_id``."""

    def hashed(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = Texts.of(part.column("text")).words()
                values, starts = windows(words.hashes(), words.first, WINDOW)
                if len(values):
                    owner = np.searchsorted(words.first, starts, "right") - 1
                    ids = part.column("doc_id").to_numpy(zero_copy_only=False)[owner]
                    yield _dealt(values % np.uint64(buckets), [(values >> np.uint64(16)).view(np.int64), ids, starts - words.first[owner]])

    def seen_before(table: pa.Table) -> pa.Table:
        value, doc, place = _unpack(table, 3)
        order = np.lexsort((place, doc, value))
        value, doc, place = value[order], doc[order], place[order]
        new = np.concatenate(([True], value[1:] != value[:-1]))
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = np.flatnonzero(doc[first] < doc)
        if not len(later):
            return pa.Table.from_batches([], pa.schema([("bucket", pa.int32()), ("n", pa.int32()), ("packed", pa.binary())]))
        source = first[later]
        inside = np.lexsort((place[later], doc[later]))
        later, source = later[inside], source[inside]
        return pa.Table.from_batches([_dealt(doc[later] % buckets, [doc[later], doc[source], place[source] - place[later], place[later]])])

    def joined(table: pa.Table) -> pa.Table:
        doc, source, shift, place = _unpack(table, 4)
        order = np.lexsort((place, shift, source, doc))
        doc, source, shift, place = doc[order], source[order], shift[order], place[order]
        new = np.ones(len(doc), bool)
        new[1:] = (np.diff(doc) != 0) | (np.diff(source) != 0) | (np.diff(shift) != 0) | (np.diff(place) != 1)
        first = np.flatnonzero(new)
        counts = np.diff(np.append(first, len(doc))) + WINDOW - 1
        return pa.table({"doc_id": doc[first], "source": source[first], "start": (place + shift)[first], "n": counts})

    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    found = known.mapInArrow(hashed, _PACKED).groupBy("bucket").applyInArrow(seen_before, _PACKED)
    return found.groupBy("bucket").applyInArrow(joined, "doc_id long, source long, start long, n long")


def _passages(batch: pa.RecordBatch) -> dict[str, list]:
    """Words of each wanted stretch of a text, as one text each."""
    out = []
    for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist(), strict=True):
        words = text.encode().split()
        out.append([{"start": w["start"], "n": w["n"], "words": b" ".join(words[w["start"]:w["start"] + w["n"]]).decode()} for w in wanted])
    return {"passages": out}


def _keep(batch: pa.RecordBatch) -> dict[str, list]:
    """Words left of each text once all passages of the slice that start in an earlier document are gone."""
    ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
    automaton = ahocorasick.Automaton()
    for passages in batch.column("repeats").to_pylist():
        for one in passages or ():
            key = f" {one['words']} "
            automaton.add_word(key, (min(one["source"], automaton.get(key, (one["source"], 0))[0]), len(key)))
    if len(automaton):
        automaton.make_automaton()
    counts, removed, kept = [], [], []
    for doc_id, text, repeats in zip(ids, texts, batch.column("repeats").to_pylist(), strict=True):
        words = (text or "").encode().split()
        left = words
        if repeats:
            line = f" {b' '.join(words).decode()} "
            ends = np.cumsum([len(w.decode()) + 1 for w in words])  # places of the spaces behind the words
            change = np.zeros(len(words) + 1, np.int64)
            hits = [(end - size + 1, end) for end, (source, size) in automaton.iter(line) if source < doc_id]
            if hits:
                low, high = np.array(hits).T
                np.add.at(change, np.searchsorted(ends, low, "right"), 1)
                np.add.at(change, np.searchsorted(ends, high) + 1, -1)
            left = [w for w, covered in zip(words, np.cumsum(change), strict=False) if not covered]
        counts.append(len(words))
        removed.append(len(words) - len(left))
        kept.append(b" ".join(left).decode())
    return {"n_words": counts, "n_removed": removed, "kept_text": kept}


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Rows ``doc_id, n_words, n_removed, kept_text``, one for each row of ``docs (doc_id, text)``.

    A word goes if it lies in a run of ``WINDOW`` words that a document with a smaller ``doc_id`` also has;
    runs are judged on the texts as given. Kept words are joined by one space. Null and empty texts have no
    words. Rows with a null ``doc_id`` keep all words and take none from others. Rows that repeat a
    ``doc_id`` are one document.
    """
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    stretches = checkpointed(shared_stretches(docs, max(16, size // BUCKET_BYTES)))
    wanted = stretches.select("source", "start", "n").distinct().groupBy("source").agg(
        F.collect_list(F.struct("start", "n")).alias("wanted")).withColumnRenamed("source", "doc_id")
    known = docs.where("doc_id IS NOT NULL")  # in both joins, so that the texts are shuffled once
    sources = add_columns(known.join(wanted, "doc_id"), _passages, "passages array<struct<start: long, n: long, words: string>>").select(
        F.col("doc_id").alias("source"), F.inline("passages"))
    repeats = stretches.join(sources, ["source", "start", "n"]).groupBy("doc_id").agg(
        F.collect_set(F.struct("source", "words")).alias("repeats"))
    unknown = docs.where("doc_id IS NULL").withColumn("repeats", F.lit(None).cast(repeats.schema["repeats"].dataType))
    return add_columns(known.join(repeats, "doc_id", "left").union(unknown), _keep, "n_words long, n_removed long, kept_text string",
                       limit=AUTOMATON_BYTES).select("doc_id", "n_words", "n_removed", "kept_text")


def deduplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words removed from every document, and a digest of those kept."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
