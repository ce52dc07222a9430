"""Near-duplicate texts from bottom-k sketches of their word shingles.

One hash function orders all shingles; a text's sketch is its ``SKETCH`` smallest values. Inverted lists
of short runs of neighbouring sketch values propose pairs, the sketch of a pair's union estimates their
similarity, and the full shingle sets of the remaining pairs decide.

Values that two sets share and that stand side by side in the sorted union also stand side by side in
both sketches. Sets of up to ``SKETCH`` shingles with a similarity of 0.8 always have such a run of three
values in common (of two, for sets of four or five); for larger sets the odds of having none are under one
in a million. Smaller sets are only that similar when they are equal.

A list first links its members through its first text only. Copies that each differ from the first one, and
texts made from one frame or from shared clauses, can miss each other that way. So lists that still hold several
components are looked at again. First each member meets a few others at random, which joins groups of copies with
few comparisons. Then every member is compared with all those of other components; long lists are cut into
blocks, and each two blocks meet in a task of their own. ``marks`` of a set tell close to exactly how many
shingles two sets do not share, so that hardly any pair becomes a row without being linked afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.components import checkpointed, connected_components
from cartwise.llm.text_arrays import Texts, add_columns, mix, windows

SKETCH = 48
#: Sets of up to this many shingles are kept whole.
WHOLE = 96
#: Members in a block of a long list, about.
BLOCK = 2048
#: Members that meet at random, about.
MEETING = 32
#: Pairs that are compared at a time.
_PAIRS = 1 << 14
#: Bits of the first marks; one in so many shingles that two sets do not share goes unseen in the other's.
_FLIPS = 2048
LEAST_SIMILARITY = 0.8
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle values of each text on end, and where each text's begin.

    A text with fewer words than ``size`` has one shingle, all its words; one without words has none.
    """
    texts = Texts.of(column)
    texts.data = _LOWER[texts.data]
    words = texts.words()
    hashes, n_words = words.hashes(), np.diff(words.first)
    values, starts = windows(hashes, words.first, size)
    owner = np.searchsorted(words.first, starts, "right") - 1
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    whole = np.array([_sequence(hashes[words.first[i]:words.first[i + 1]]) for i in short], np.uint64)
    values, owner = np.concatenate((values, whole)), np.concatenate((owner, short))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _sequence(hashes: np.ndarray) -> int:
    total = len(hashes)
    for h in hashes.tolist():
        total = (total * 0x5851F42D4C957F2D + h + 1) % (1 << 64)
    return total


def _marks(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Bits of each set, in words; a shingle that two sets do not share changes one bit of each kind at most.

    In the first ``_FLIPS`` bits every shingle flips one. The last 256 hold a bit of the smallest shingle of each
    of 256 parts, so that of very large sets, too, similar ones differ in few bits.
    """
    n = len(first) - 1
    out = np.empty((n, (_FLIPS + 256) // 64), np.int64)
    for low in range(0, n, 512):
        high = min(low + 512, n)
        some = values[first[low]:first[high]]
        owner = np.repeat(np.arange(high - low), np.diff(first[low:high + 1]))
        flips = np.bincount(owner * _FLIPS + (some % np.uint64(_FLIPS)).astype(np.int64), minlength=_FLIPS * (high - low)) & 1
        least = np.zeros(256 * (high - low), np.uint8)
        part = owner * 256 + (some & np.uint64(255)).astype(np.int64)
        least[part[::-1]] = (some[::-1] >> np.uint64(8)) & np.uint64(1)  # the smallest is written last
        bits = np.concatenate((flips.astype(np.uint8).reshape(-1, _FLIPS), least.reshape(-1, 256)), axis=1)
        out[low:high] = np.packbits(bits, axis=1).view(np.int64)
    return out


def _sketches(column: pa.Array, size: int) -> dict[str, np.ndarray | list]:
    values, first = shingle_sets(column, size)
    sets = [values[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)))
    other = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(0x9E3779B97F4A7C15)), dtype=np.uint64)))
    return {
        "n_shingles": np.diff(first),
        "set_a": (total[first[1:]] - total[first[:-1]]).view(np.int64),
        "set_b": (other[first[1:]] - other[first[:-1]]).view(np.int64),
        # halved, so that Spark's signed numbers keep the order of the hashes
        "sketch": [(one[:SKETCH if len(one) > WHOLE else WHOLE] >> np.uint64(1)).view(np.int64) for one in sets],
        "marks": list(_marks(values, first)),
    }


def _runs(sketch: str | Column, n: str) -> Column:
    """Hashes of the runs of neighbouring values that a text is listed under."""
    lengths = F.expr(f"filter(array(2, 3), r -> ({n} IN (4, 5) AND r = 2) OR ({n} > 4 AND r = 3))")
    return F.flatten(F.transform(lengths, lambda r: F.transform(
        F.sequence(F.lit(1), F.size(sketch) - r + 1), lambda at: F.xxhash64(F.slice(sketch, at, r)))))


def _similar(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""

    def compare(batch: pa.RecordBatch) -> dict[str, list]:
        left, first_left = shingle_sets(batch.column("text"), size)
        right, first_right = shingle_sets(batch.column("other_text"), size)
        linked = []
        for i in range(batch.num_rows):
            a, b = left[first_left[i]:first_left[i + 1]], right[first_right[i]:first_right[i + 1]]
            both = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(both > 0 and 100 * both >= percent * (len(a) + len(b) - both))
        return {"linked": linked}

    # Each side asks for its text in one join, so that the texts are shuffled once.
    sides = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id")).join(texts, "doc_id")
    text_of = {side: F.min(F.when(F.col("doc_id") == F.col(side), F.col("text"))) for side in ("a", "b")}
    both = sides.groupBy("a", "b").agg(text_of["a"].alias("text"), text_of["b"].alias("other_text"))
    return add_columns(both, compare, "linked boolean", limit=1 << 20).where("linked").select("a", "b")


def _close_pairs(rows: pa.Table, percent: int, one_each: bool) -> Iterator[pa.RecordBatch]:
    """Pairs ``a, b`` of rows with one ``spot`` and different components whose marks allow them to be similar.

    With ``one_each`` a row is only paired with the first of those before it.
    """
    spot, component, size = (rows[c].to_numpy() for c in ("spot", "component", "n_shingles"))
    marks = rows["marks"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(spot), -1)
    ids = rows["doc_id"].combine_chunks()
    at = np.arange(len(spot))
    after = np.searchsorted(spot, spot, "right") - at - 1
    total = np.concatenate(([0], np.cumsum(after)))
    odds = (100 - percent) / 200
    most = 256 * odds + 6 * (256 * odds * (1 - odds)) ** 0.5  # six standard errors above what is expected
    low = 0
    while low < len(at):
        high = max(low + 1, int(np.searchsorted(total, total[low] + _PAIRS, "right")) - 1)
        a = np.repeat(at[low:high], after[low:high])
        b = a + 1 + np.arange(len(a)) - (total[a] - total[low])
        low = high
        fits = (component[a] != component[b]) & (100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b]))
        a, b = a[fits], b[fits]
        # sets of a and b shingles with a similarity of s differ in (1 - s) / (1 + s) * (a + b) of them
        differ = (100 - percent) * (size[a] + size[b]) // (100 + percent)
        fits = np.bitwise_count(marks[a, -4:] ^ marks[b, -4:]).sum(axis=1) <= np.minimum(differ, most)
        a, b, differ = a[fits], b[fits], differ[fits]
        fits = np.bitwise_count(marks[a, :-4] ^ marks[b, :-4]).sum(axis=1) <= differ
        if one_each:
            a, b = a[fits], b[fits]
            b, fits = np.unique(b, return_index=True)
            a = a[fits]
            fits = np.ones(len(a), bool)
        if fits.any():
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(a[fits])), ids.take(pa.array(b[fits]))], ["a", "b"])


def _mixed_lists(leaders: DataFrame, components: DataFrame) -> DataFrame:
    """Rows ``key, doc_id, component, members`` of the lists that hold several components."""
    placed = leaders.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.xxhash64(F.coalesce("component", "doc_id")))
    lists = placed.select("doc_id", "component", F.explode(_runs(F.slice("sketch", 1, SKETCH), "n_shingles")).alias("key"))
    mixed = lists.groupBy("key").agg(
        F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return checkpointed(lists.join(mixed.select("key", "members"), "key"))


def _chance_meetings(leaders: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Some pairs ``a, b`` of different components that may be similar: one for each member of a meeting at most.

    Groups of copies share many lists, so one in eight lists will do here; the second look takes all.
    """
    lists = _mixed_lists(leaders, components).where("pmod(xxhash64(key, 1), 8) = 0")
    spot = F.xxhash64("key", F.expr(f"pmod(xxhash64(doc_id, key), ceil(members / {MEETING}))"))
    return _compared(lists.select("doc_id", "component", spot.alias("spot")), leaders, percent, one_each=True)


def _second_look(leaders: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a, b`` of different components that share a list and may be similar by their marks."""
    lists = _mixed_lists(leaders, components)
    # Members of a long list's largest component are not compared with each other, so their blocks never meet.
    largest = lists.where(F.col("members") > BLOCK).groupBy("key", "component").count().groupBy("key").agg(
        F.max_by("component", "count").alias("largest"), F.max("count").alias("n_largest"))
    spread = lists.join(largest, "key", "left").withColumns({
        "others": F.ceil((F.col("members") - F.coalesce("n_largest", F.lit(0))) / BLOCK),
        "blocks": F.ceil(F.coalesce("n_largest", F.lit(0)) / BLOCK)})
    own = F.expr("IF(component <=> largest, others + pmod(xxhash64(doc_id), blocks), pmod(xxhash64(doc_id), others))")
    meets = F.expr("""transform(filter(sequence(0L, others + blocks - 1), other -> least(own, other) < others),
        other -> xxhash64(key, least(own, other), greatest(own, other)))""")
    return _compared(spread.withColumn("own", own).select("doc_id", "component", F.explode(meets).alias("spot")), leaders, percent)


def _compared(spots: DataFrame, leaders: DataFrame, percent: int, one_each: bool = False) -> DataFrame:
    """Distinct pairs of ``_close_pairs`` over all ``spots (doc_id, component, spot)``."""
    rows = spots.join(leaders.select("doc_id", "n_shingles", "marks"), "doc_id").repartition("spot").sortWithinPartitions("spot")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            spot = rows["spot"].to_numpy()
            whole = int(np.searchsorted(spot, spot[-1])) if len(spot) else 0  # the last spot may go on
            yield from _close_pairs(rows.slice(0, whole), percent, one_each) if whole else ()
            rest = rows.slice(whole)
        if rest is not None and len(rest):
            yield from _close_pairs(rest, percent, one_each)

    ids = leaders.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(compare, f"a {ids}, b {ids}").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _confirmed(pairs: DataFrame, leaders: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """The similar ones of ``pairs``: by their sketches if these are whole, else by estimate and then by their texts."""
    percent = round(100 * similarity)
    sketches = leaders.select("doc_id", "n_shingles", "sketch")
    pairs = pairs.join(sketches.toDF("a", "n_a", "sketch_a"), "a").join(sketches.toDF("b", "n_b", "sketch_b"), "b")
    whole = F.greatest("n_a", "n_b") <= WHOLE
    shared = F.size(F.array_intersect("sketch_a", "sketch_b"))
    sure = 100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared)
    pairs = checkpointed(pairs.where(F.when(whole, sure).otherwise(_may_be_similar(similarity))).select("a", "b", whole.alias("whole")))
    return pairs.where("whole").select("a", "b").union(_similar(pairs.where("NOT whole"), docs, size, percent))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = LEAST_SIMILARITY,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows ``doc_id, n_shingles, component_id, kept``, one for each row of ``docs``.

    Texts are linked when the Jaccard similarity of their shingle sets reaches ``similarity`` (0.8 or more);
    ``component_id`` is the smallest ``doc_id`` that links lead to, and that document is kept. Texts with
    equal sets are one class and take part once. Empty and null texts are linked with nothing. Repeated
    rows of one ``doc_id`` get equal results; a null ``doc_id`` is never kept.
    """
    if similarity < LEAST_SIMILARITY:
        raise ValueError(f"sketches find similarities of {LEAST_SIMILARITY} and more, not {similarity}")
    percent = round(100 * similarity)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = "n_shingles long, set_a long, set_b long, sketch array<long>, marks array<long>"
    sketched = checkpointed(add_columns(docs, lambda b: _sketches(b.column("text"), shingle_words), schema, limit=1 << 20).drop("text"))

    same = ["set_a", "set_b", "n_shingles"]
    # equal sets have equal sketches and marks, so any member's will do
    leaders = sketched.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("doc_id"), F.any_value("sketch").alias("sketch"), F.any_value("marks").alias("marks")).where("doc_id IS NOT NULL")
    leaders = checkpointed(leaders)
    members = sketched.select("doc_id", *same).join(leaders.select(F.col("doc_id").alias("class_id"), *same), same)

    lists = leaders.select("doc_id", F.explode(_runs(F.slice("sketch", 1, SKETCH), "n_shingles")).alias("key"))
    heads = lists.groupBy("key").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head < last")
    pairs = lists.join(heads, "key").where("doc_id <> head").select(F.col("doc_id").alias("a"), F.col("head").alias("b")).distinct()
    links = _confirmed(pairs, leaders, docs, shingle_words, similarity)
    joined = members.where("doc_id <> class_id").select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))
    components = connected_components(links.union(joined))
    found = _confirmed(_chance_meetings(leaders, components, percent), leaders, docs, shingle_words, similarity)
    components = connected_components(found.union(components))
    found = _confirmed(_second_look(leaders, components, percent), leaders, docs, shingle_words, similarity)
    components = connected_components(found.union(components))
    return sketched.select("doc_id", "n_shingles").join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(False)).alias("kept"),
    )


def _may_be_similar(similarity: float) -> Column:
    """Estimate from the bottom of the union of two sketches, less six standard errors."""
    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    slack = 6 * (similarity * (1 - similarity) / SKETCH) ** 0.5
    sizes = F.least("n_a", "n_b") >= F.lit(similarity) * F.greatest("n_a", "n_b") - 1e-6
    return sizes & (shared >= F.size(union) * F.lit(similarity - slack))


def link_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of all documents by two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=2)
