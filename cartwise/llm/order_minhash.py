"""Text fingerprints that follow edit distance: order MinHash over short runs of text.

Every run of three units is numbered among its equals and hashed into one of ``PARTS`` parts. Each part
keeps its two smallest runs in the order they have in the text, so moved text changes it as edited text does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.text_arrays import Spans, Texts, add_columns, mix, occurs_again, windows

PARTS = 64
#: A unit is a word of up to this many bytes, or a piece of a longer one, this long on average.
UNIT_BYTES = 8
_LOOK_BACK = 4
_RUN = 3
_NONE = "----"


def _units(texts: Texts) -> Spans:
    """Words, the long ones cut wherever the bytes before a place say so.

    A character put into a text without spaces thus changes the pieces around it and no later ones.
    """
    words = texts.words()
    data = texts.data.astype(np.uint32)
    n = max(len(data) - _LOOK_BACK, 0)
    before = np.zeros(n, np.uint32)
    for k in range(_LOOK_BACK):
        before |= data[k:k + n] << np.uint32(8 * k)
    cuts = np.flatnonzero(before * np.uint32(0x9E3779B1) < np.uint32((1 << 32) // UNIT_BYTES)) + _LOOK_BACK
    if len(words):
        word = np.maximum(np.searchsorted(words.starts, cuts, "right") - 1, 0)
        start, end = words.starts[word], words.ends[word]
        cuts = cuts[(end - start > UNIT_BYTES) & (cuts - start >= _LOOK_BACK) & (cuts < end)]
    else:
        cuts = cuts[:0]
    starts = np.sort(np.concatenate((words.starts, cuts)), kind="stable")
    ends = np.sort(np.concatenate((words.ends, cuts)), kind="stable")
    return Spans(texts.data, starts, ends, np.searchsorted(starts, texts.offsets))


def _numbered(runs: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Runs hashed with their number among equal runs of the same text."""
    own = runs ^ mix(owner.astype(np.uint64))
    again = np.flatnonzero(occurs_again(own))
    order = again[np.argsort(own[again], kind="stable")]
    same = np.concatenate(([False], own[order][1:] == own[order][:-1])) if len(order) else np.zeros(0, bool)
    at = np.arange(len(order))
    number = np.zeros(len(runs), np.uint64)
    number[order] = at - np.maximum.accumulate(np.where(same, 0, at)) if len(order) else 0
    return mix(runs + number * np.uint64(0x9E3779B97F4A7C15))


def fingerprints(column: pa.Array) -> list[str]:
    """``PARTS`` groups of four hex digits for each text; a part without runs is ``----``."""
    texts = Texts.of(column)
    units = _units(texts)
    hashes = units.hashes()
    runs, starts = windows(hashes, units.first, _RUN)
    short = np.flatnonzero(np.repeat(np.diff(units.first) < _RUN, np.diff(units.first)))
    runs, starts = np.concatenate((runs, hashes[short])), np.concatenate((starts, short))
    owner = np.searchsorted(units.first, starts, "right") - 1
    order = np.argsort(starts, kind="stable")
    runs, starts, owner = runs[order], starts[order], owner[order]
    values = _numbered(runs, owner)

    group = owner * PARTS + (values % np.uint64(PARTS)).astype(np.int64)
    order = np.argsort((group.astype(np.uint64) << np.uint64(36)) | (values >> np.uint64(28)))
    group, values, starts = group[order], values[order], starts[order]
    least = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if len(group) else np.zeros(0, np.int64)
    second = np.minimum(least + 1, max(len(group) - 1, 0))
    paired = group[second] == group[least]
    paired &= second > least
    a, b = values[least], np.where(paired, values[second], 0)
    swapped = paired & (starts[second] < starts[least])
    pair = mix(np.where(swapped, b, a) * np.uint64(0x5851F42D4C957F2D) + np.where(swapped, a, b))
    parts = np.full(len(texts) * PARTS, _NONE, "U4")
    parts[group[least]] = [f"{p:04x}" for p in (pair >> np.uint64(48)).tolist()]
    return ["".join(one) for one in parts.reshape(-1, PARTS).tolist()]


def add_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text`` to each row as column ``name``, which replaces one of that name.

    Equal texts have equal fingerprints, so repeated rows do too. Null and empty texts have no runs, so all their
    parts are ``----``. Texts of any length are read whole.
    """
    return add_columns(docs, lambda b: {name: fingerprints(b.column(text))}, f"`{name}` string", text)


def likeness(a: str, b: str) -> Column:
    """Share of equal parts among those that either fingerprint has, 0 to 1; 1 if neither has any."""
    parts = f"transform(sequence(0, {PARTS - 1}), i -> struct(substr({a}, 4 * i + 1, 4) AS a, substr({b}, 4 * i + 1, 4) AS b))"
    used = f"size(filter({parts}, p -> p.a <> '{_NONE}' OR p.b <> '{_NONE}'))"
    same = f"size(filter({parts}, p -> p.a = p.b AND p.a <> '{_NONE}'))"
    return F.expr(f"CASE WHEN {a} = {b} THEN 1.0D ELSE {same} / CAST({used} AS DOUBLE) END")
