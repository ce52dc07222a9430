"""Rearrange texts so that a model learns to fill in their middle, and put them back in order.

Each text is cut into prefix, middle and suffix between tokens: words with the white space before them. All
texts of an Arrow batch lie on end in one byte array. Where a part begins, an array of differences notes how
much further than the part before it moves; the running sum gives every byte its place in the output, and one
assignment scatters them. Reading the bytes back from those places restores the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.text_arrays import Texts, add_columns

#: Marks that open the parts; a text that holds one of them is left as it is.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = 0, 1, 2
FORMS = ("plain", "psm", "spm")


def _found(data: np.ndarray, mark: bytes) -> np.ndarray:
    """Places of a three-byte mark."""
    at = np.flatnonzero(data[:-2] == mark[0]) if len(data) > 2 else np.zeros(0, np.int64)
    return at[(data[at + 1] == mark[1]) & (data[at + 2] == mark[2])]


def _moved(starts: np.ndarray, targets: np.ndarray, n: int) -> np.ndarray:
    """New place of each of ``n`` bytes, from the start and new start of each part, parts in order."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, np.diff(targets - starts, prepend=0))  # empty parts share their start with the next
    return np.arange(n) + np.cumsum(steps[:n])


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    text = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
    return text.cast(pa.string())


def _characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return total[ends] - total[starts]


def _rearrange(batch: pa.RecordBatch, text: str, draws: str) -> dict[str, pa.Array | np.ndarray]:
    texts = Texts.of(batch.column(text))
    data, first, last = texts.data, texts.offsets[:-1], texts.offsets[1:]
    words = texts.words()
    n_words = np.diff(words.first)
    ends = np.concatenate(([0], words.ends))  # the word before words.first[i] is not of text i, so it is never read
    after_words = np.where(n_words > 0, ends[words.first[1:]], first)
    n = n_words + (after_words < last)
    one, two, changes, turned = (draw.to_numpy(zero_copy_only=False) for draw in batch.column(draws).flatten())
    one, two = one % (n + 1), two % (n + 1)

    def cut(units: np.ndarray) -> np.ndarray:
        """Byte behind the given number of tokens; the last token may be white space alone."""
        inside = ends[words.first[:-1] + np.minimum(units, n_words)]
        return np.where(units == 0, first, np.where(units > n_words, last, inside))

    low, high = cut(np.minimum(one, two)), cut(np.maximum(one, two))
    marked = np.zeros(len(texts), bool)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        at = _found(data, mark)
        owner = np.searchsorted(texts.offsets, at, "right") - 1
        marked[owner[at + 3 <= texts.offsets[owner + 1]]] = True  # not across two texts
    form = np.where((first == last) | marked | ~changes, PLAIN, np.where(turned, SPM, PSM))

    out = np.concatenate(([0], np.cumsum(last - first + 9 * (form != PLAIN))))
    begin, prefix, middle, suffix = out[:-1], low - first, high - low, last - high
    to_prefix = begin + np.choose(form, [0, 3, 6 + suffix])
    to_middle = np.choose(form, [begin + prefix, begin + 9 + prefix + suffix, begin + 9 + prefix + suffix])
    to_suffix = begin + np.choose(form, [prefix + middle, 6 + prefix, 3])
    places = _moved(np.stack((first, low, high), 1).ravel(), np.stack((to_prefix, to_middle, to_suffix), 1).ravel(), len(data))
    laid = np.empty(out[-1], np.uint8)
    laid[places] = data
    changed = form != PLAIN
    for target, mark in ((to_prefix, PREFIX), (to_middle, MIDDLE), (to_suffix, SUFFIX)):
        laid[target[changed, None] + np.arange(-3, 0)] = np.frombuffer(mark, np.uint8)
    sizes = [pa.array(_characters(data, a, b), mask=~changed) for a, b in ((first, low), (low, high))]
    return {"n_tokens": n, "form": pa.array(FORMS).take(pa.array(form)), "output": _strings(laid, out),
            "prefix_chars": sizes[0], "middle_chars": sizes[1]}


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_tokens, form, output, prefix_chars, middle_chars`` to each row of ``docs``.

    ``rate`` percent of the texts are rearranged: ``suffix_first`` percent of these to suffix, prefix, middle
    (``spm``), the others to prefix, suffix, middle (``psm``). The rest, empty and null texts, and texts that
    hold a mark are ``plain``. Cuts and forms are drawn from ``seed`` and ``doc_id`` alone, so that repeated
    rows and reruns agree; a null ``doc_id`` draws as an empty one. Columns with these names are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring(digest, 8 * k - 7, 8), 16, 10).cast("long")
    draws = "_" * (1 + max(map(len, docs.columns)))  # longer than any name there, so it replaces none
    drawn = docs.withColumn(draws, F.struct(
        draw(1).alias("one"), draw(2).alias("two"), (draw(3) % 100 < rate).alias("changes"), (draw(4) % 100 < suffix_first).alias("turned")))
    schema = "n_tokens long, form string, output string, prefix_chars long, middle_chars long"
    return add_columns(drawn, lambda batch: _rearrange(batch, text, draws), schema, text).drop(draws)


def _restore(batch: pa.RecordBatch, output: str, form: str) -> dict[str, pa.Array]:
    texts = Texts.of(batch.column(output))
    data, first, last = texts.data, texts.offsets[:-1], texts.offsets[1:]
    kind = batch.column(form).dictionary_encode()
    names = kind.dictionary.to_pylist()
    form = np.array([*map(FORMS.index, names), PLAIN])[kind.indices.fill_null(len(names)).to_numpy(zero_copy_only=False)]
    changed = np.flatnonzero(form != PLAIN)
    # a rearranged text holds each mark once, behind its own start
    parts = np.zeros((3, len(texts)), np.int64) + first
    for k, mark in enumerate((PREFIX, MIDDLE, SUFFIX)):
        at = _found(data, mark)
        parts[k, changed] = at[np.searchsorted(at, first[changed])] + 3
    prefix, middle, suffix = parts
    psm = form == PSM
    size = np.where(form == PLAIN, last - first, np.where(psm, suffix - 3, middle - 3) - prefix)
    n_middle = np.where(form == PLAIN, 0, last - middle)
    n_suffix = np.where(form == PLAIN, 0, np.where(psm, middle, prefix) - 3 - suffix)
    offsets = np.concatenate(([0], np.cumsum(size + n_middle + n_suffix)))
    begin = offsets[:-1]
    starts = np.stack((begin, begin + size, begin + size + n_middle), 1).ravel()
    places = _moved(starts, np.stack((prefix, middle, suffix), 1).ravel(), offsets[-1])
    return {"restored": _strings(data[places], offsets)}


def restore_texts(rows: DataFrame, output: str = "output", form: str = "form") -> DataFrame:
    """Add ``restored``, the text that each ``output`` of ``form`` was made from; a null form counts as plain."""
    return add_columns(rows, lambda batch: _restore(batch, output, form), "restored string", output)


def rearrange_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of all rearranged documents and of the texts restored from them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    rows = restore_texts(fill_in_middle(docs).drop("text"))
    digest = lambda name: F.sha2(F.col(name), 256).alias(f"{name}_sha256")
    return rows.select("doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars", digest("output"), digest("restored"))
