"""Find secrets in texts with fixed patterns and character Markov models, with DataFrame functions only.

Two models hold how often a character follows another in random strings and in ordinary identifiers.
The log-likelihood ratio of a long token under both tells whether it looks random.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kind, pattern, group that must have the least length, and that length. A match that is too short is
#: dropped as a whole; the search goes on behind it.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
KINDS = ("assign", "access", "hex", "random")
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
SPANS = "array<struct<start: bigint, kind_no: int, kind: string, end: bigint, value: string>>"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of each pair of ASCII characters, at ``128 * first + second``."""

    ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Mean ratio of the token's character pairs; above 0 it looks random."""
        table = F.from_json(F.lit(json.dumps(self.ratios)), "array<double>")
        code = lambda at: F.ascii(F.substr(token, at, F.lit(1)))
        total = F.aggregate(
            F.sequence(F.lit(2), F.length(token)), F.lit(0.0),
            lambda sum_, at: sum_ + F.get(table, code(at - 1) * 128 + code(at)))
        return total / (F.length(token) - 1)


def _character_class(code: int) -> str:
    """Digits, capitals and small letters are classes; any other character is one of its own."""
    c = chr(code)
    return "0" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c


def _chances(seen: dict[int, int], used: set[int]) -> dict[int, float]:
    """How likely each character follows another, by pair.

    A fifth of the weight rests on the classes of both characters, so that two letters which the samples
    never have side by side do not outweigh the rest of a token.
    """
    firsts, steps, leaves = Counter(), Counter(), Counter()
    for pair, n in seen.items():
        a, b = divmod(pair, 128)
        firsts[a] += n
        steps[_character_class(a), _character_class(b)] += n
        leaves[_character_class(a)] += n
    sizes = Counter(map(_character_class, used))
    out = {}
    for pair in range(128 * 128):
        a, b = divmod(pair, 128)
        ca, cb = _character_class(a), _character_class(b)
        by_class = (steps[ca, cb] + 1) / (leaves[ca] + len(sizes) + 1) / max(1, sizes[cb])
        out[pair] = 0.8 * seen.get(pair, 0) / firsts[a] + 0.2 * by_class if firsts[a] else by_class
    return out


def train_randomness(samples: DataFrame) -> RandomnessModel:
    """Fit both models to ``samples (token, is_random)``; tokens are ASCII, nulls are ignored.

    The driver sees one count per pair of characters. Without samples every ratio is 0.
    """
    at = F.explode(F.sequence(F.lit(1), F.length("token") - 1)).alias("at")
    pairs = samples.where("length(token) > 1").select("is_random", "token", at).select(
        "is_random", (F.ascii(F.expr("substr(token, at, 1)")) * 128 + F.ascii(F.expr("substr(token, at + 1, 1)"))).alias("pair"))
    seen = {True: {}, False: {}}
    for row in pairs.groupBy("is_random", "pair").count().collect():
        seen[bool(row["is_random"])][row["pair"]] = row["count"]
    used = {c for one in seen.values() for pair in one for c in divmod(pair, 128)}
    random, ordinary = _chances(seen[True], used), _chances(seen[False], used)
    return RandomnessModel(tuple(round(math.log(random[pair] / ordinary[pair]), 4) for pair in range(128 * 128)))


def _matches(text: Column, pattern: str, kind: str, group: int, least: int) -> Column:
    """Spans of all matches, in code points: matches and the text between them, laid end to end."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.zip_with(F.slice(between, F.lit(1), F.size(found)), F.arrays_zip(found.alias("hit"), values.alias("value")), lambda gap, m: F.struct(
        F.length(gap).alias("gap"), F.length(m["hit"]).alias("hit"), m["value"].alias("value")))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(None).cast(SPANS).alias("spans"))
    empty = F.array().cast(SPANS)
    walked = F.aggregate(steps, start.withField("spans", empty), lambda acc, step: F.struct(
        (acc["at"] + step["gap"] + step["hit"]).alias("at"),
        F.when(F.length(step["value"]) >= least, F.concat(acc["spans"], F.array(F.struct(
            (acc["at"] + step["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), F.lit(kind).alias("kind"),
            (acc["at"] + step["gap"] + step["hit"]).alias("end"), step["value"].alias("value"))))).otherwise(acc["spans"]).alias("spans")))
    return F.when(F.rlike(text, F.lit(pattern)), walked["spans"]).otherwise(empty)


def labelled_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """Samples from the texts themselves: values that the patterns find, and ordinary identifiers.

    Identifiers are long tokens of letters, and runs of four words joined in the ways that addresses, file
    names and variables join them, every third with a number.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    secret = F.concat(*(F.transform(_matches(whole, *_args(p)), lambda s: s["value"]) for p in PATTERNS))
    plain = F.regexp_extract_all(whole, F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z]{12,}(?![A-Za-z0-9+/_=-])"), F.lit(0))
    runs = F.regexp_extract_all(whole, F.lit(r"(?<![^\x20\n])[A-Za-z]{2,}(?:\x20[A-Za-z]{2,}){3}(?![^\x20\n])"), F.lit(0))
    joiner = lambda k: F.element_at(F.array(*map(F.lit, "-_/")), (k % 3 + 1).cast("int"))
    number = lambda k: F.when(k % 9 < 3, F.concat(joiner(k), (k * 37 % 2100).cast("string"))).otherwise("")
    joined = F.transform(runs, lambda run, k: F.concat(F.translate(run, " ", "-"), number(k)))
    joined = F.transform(joined, lambda run, k: F.replace(run, F.lit("-"), joiner(k)))
    return docs.select(F.explode(F.array(
        F.struct(secret.alias("tokens"), F.lit(True).alias("is_random")),
        F.struct(F.concat(plain, joined).alias("tokens"), F.lit(False).alias("is_random")))).alias("s")).select(
        F.explode("s.tokens").alias("token"), "s.is_random")


def _args(pattern: tuple) -> tuple:
    kind, regex, group, least = pattern
    return regex, kind, group, least


def find_secrets(docs: DataFrame, model: RandomnessModel, text: str = "text", least_score: float = 0.5) -> DataFrame:
    """Add ``spans``, all secrets of each text in order, to each row of ``docs``.

    A span has start, end (exclusive, in code points), kind and value. Patterns give the kinds assign,
    access and hex; long tokens outside those spans that score ``least_score`` or more give random. Null
    and empty texts have none. Equal texts get equal spans. A column named ``spans`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    fixed = F.concat(*(_matches(whole, *_args(p)) for p in PATTERNS))
    scanned = docs.drop(*(c for c in docs.columns if c.lower() in ("spans", "_fixed", "_tokens"))).withColumns(
        {"_fixed": fixed, "_tokens": _matches(whole, TOKEN, "random", 0, 20)})
    random = F.filter("_tokens", lambda t: ~F.exists("_fixed", lambda f: (f["start"] < t["end"]) & (t["start"] < f["end"])) & (
        model.score(t["value"]) >= least_score))
    return scanned.withColumn("spans", F.array_sort(F.concat("_fixed", random))).drop("_fixed", "_tokens")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans are cut once."""
    done = F.aggregate(spans, F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out")), lambda acc, s: F.when(
        s["end"] <= acc["at"], acc).otherwise(F.struct(F.greatest(s["end"], acc["at"]).alias("at"), F.concat(
            acc["out"], F.substr(text, (acc["at"] + 1).cast("int"), F.greatest(s["start"] - acc["at"], F.lit(0)).cast("int")),
            F.when(s["start"] >= acc["at"], F.concat(F.lit("<"), s["kind"], F.lit(">"))).otherwise("")).alias("out"))))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(done["out"], F.substr(text, (done["at"] + 1).cast("int"))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of their spans, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, train_randomness(labelled_tokens(docs)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"), count("random"))
