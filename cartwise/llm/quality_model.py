"""Quality score of texts: a generalised additive model with pairwise interactions.

Cyclic boosting visits one feature after the other and fits a shallow tree to what is still unexplained.
The trees of a feature add up to a table with one value per bin; pairs of features get a table over both
bins. A text's score is the sum of its bins' values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.components import checkpointed
from cartwise.llm.quality_rules import LineRules, judge
from cartwise.llm.text_arrays import Texts, add_columns, counts

FEATURES = ("log_words", "word_length", "symbols", "repeated_words", "repeated_lines", "lost_text",
            "capitals", "exclamations", "digits", "stops")


def features(column: pa.Array) -> list[np.ndarray]:
    """One array of ``FEATURES`` per text; all but the first two are shares, 0 for empty texts."""
    texts, found = Texts.of(column), judge(column, LineRules())
    data, bounds = texts.data, (texts.offsets[:-1], texts.offsets[1:])
    words, chars = np.maximum(found["n_words"], 1), np.maximum(found["word_chars"], 1)
    lines = np.maximum(np.diff(texts.lines().first), 1)
    table = np.column_stack((
        np.log1p(found["n_words"]), found["word_chars"] / words, found["n_symbols"] / chars,
        found["n_repeat_words"] / words, found["n_dup_lines"] / lines, found["lost_chars"] / chars,
        counts((data >= 65) & (data <= 90), *bounds) / chars, counts(data == ord("!"), *bounds) / words,
        counts((data >= 48) & (data <= 57), *bounds) / chars, counts(data == ord("."), *bounds) / words))
    return list(table)


@dataclass
class AdditiveModel:
    """Bin edges of each feature, and tables by feature or pair of features."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins, total = self.bins(x), np.full(len(x), self.base)
        for where, table in self.tables.items():
            total += table[tuple(bins[:, k] for k in where)]
        return 1 / (1 + np.exp(-total))


def _cut(slope: np.ndarray, weight: np.ndarray, low: int, high: int) -> int | None:
    """Bin before which ``low`` to ``high`` is best split."""
    if high - low < 2:
        return None
    g, h = np.cumsum(slope[low:high]), np.cumsum(weight[low:high])
    gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1)
    return low + 1 + int(np.argmax(gain))


def _tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values per bin of a tree of depth two."""
    cuts, n = {0, len(slope)}, len(slope)
    root = _cut(slope, weight, 0, n)
    if root:
        cuts |= {root, _cut(slope, weight, 0, root) or 0, _cut(slope, weight, root, n) or n}
    cuts, out = sorted(cuts), np.zeros(n)
    for a, b in zip(cuts, cuts[1:], strict=False):
        out[a:b] = slope[a:b].sum() / (weight[a:b].sum() + 1)
    return out


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values per pair of bins of a tree that first splits the first feature, then the second in each half."""
    root, out = _cut(slope.sum(1), weight.sum(1), 0, len(slope)) or len(slope), np.zeros(slope.shape)
    for rows in (slice(0, root), slice(root, len(slope))):
        out[rows] = _stump(slope[rows].sum(0), weight[rows].sum(0))
    return out


def _stump(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    at, out = _cut(slope, weight, 0, len(slope)) or len(slope), np.zeros(len(slope))
    for part in (slice(0, at), slice(at, len(slope))):
        out[part] = slope[part].sum() / (weight[part].sum() + 1)
    return out


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 60, pairs: int = 4, rate: float = 0.2, n_bins: int = 32) -> AdditiveModel:
    """Boost all single features in turn, then the pairs that explain most of the rest.

    Without samples the model scores 0.5.
    """
    quantiles = np.linspace(0, 1, n_bins + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(x[:, k], quantiles)) if len(x) else np.zeros(0) for k in range(len(FEATURES))])
    if not len(x):
        return model
    rows, share = model.bins(x), (y.sum() + 1) / (len(y) + 2)
    model.base = float(np.log(share / (1 - share)))
    total = np.full(len(x), model.base)

    def step(where: tuple[int, ...], apply: bool = True) -> float:
        shape = tuple(len(model.edges[k]) + 1 for k in where)
        at = np.ravel_multi_index(tuple(rows[:, k] for k in where), shape)
        chance = 1 / (1 + np.exp(-total))
        slope = np.bincount(at, y - chance, np.prod(shape)).reshape(shape)
        weight = np.bincount(at, chance * (1 - chance), np.prod(shape)).reshape(shape)
        values = rate * (_tree if len(where) == 1 else _pair_tree)(slope, weight)
        if apply:
            model.tables[where] = model.tables.get(where, 0) + values
            np.add(total, values.ravel()[at], out=total)
        return float((slope * values).sum())

    for _ in range(rounds):
        for k in range(len(FEATURES)):
            step((k,))
    best = sorted(combinations(range(len(FEATURES)), 2), key=lambda p: -step(p, apply=False))[:pairs]
    for _ in range(rounds // 2):
        for pair in best:
            step(pair)
    return model


def sample_labels(labels: DataFrame, rows: int) -> DataFrame:
    """The ``rows`` labels whose ids have the lowest hashes, or all if there are fewer.

    Higher hashes are left out before the rest is ordered, so that no partition sends ``rows`` rows of its
    own. The margin, ten standard deviations and more, makes sure that enough are left.
    """
    share = min(1.0, (rows + 10 * rows ** 0.5 + 100) / max(1, labels.count()))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    return labels.where(draw <= min(int(share * 2**63), 2**63 - 1)).orderBy(draw, "doc_id").limit(rows)


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, text: str = "text") -> DataFrame:
    """Rows ``doc_id, score`` for each row of ``docs``; the model learns from ``labels (doc_id, quality)``.

    At most ``sample_rows`` labelled rows, picked by a hash of their id, go to the driver for training; all
    texts are scored. Null and empty texts are scored by their features, which are 0. Null labels are left out.
    """
    described = checkpointed(add_columns(
        docs.select("doc_id", text), lambda b: {"features": features(b.column(text))}, "features array<double>", text).drop(text))
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = described.join(sample_labels(known, sample_rows), "doc_id").orderBy("doc_id").collect()
    x = np.array([r["features"] for r in sample]).reshape(len(sample), len(FEATURES))
    model = fit(x, np.array([r["quality"] for r in sample], float))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(rows))], ["doc_id", "score"])

    return described.mapInArrow(run, described.select("doc_id").schema.add("score", "double"))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document. A fourth of the ids is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality").where(~held_out)
    return score_quality(docs, labels).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
