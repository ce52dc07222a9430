"""Find personal data in texts, and the words that give it away, with DataFrame functions only.

Fixed patterns find addresses, card and phone numbers. Each distinct value is an entity to protect. Removing
it is not enough where a word nearby points to it: how much a word tells about an entity is their pointwise
mutual information, estimated from the texts in which the two stand close together, as a share of the
information that the entity holds by itself. Words above a threshold are findings too.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.components import checkpointed

#: Kind and pattern. A match is tried from the start of a run of its characters only, as later starts would
#: fail or give a part of it; ``\G`` is the end of the match before.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
SPANS = "array<struct<start: bigint, kind_no: int, kind: string, end: bigint, value: string>>"
TERM = r"[\p{L}\p{N}]{3,}"


@dataclass(frozen=True)
class Disclosure:
    """When a word counts as giving an entity away."""

    #: Share of the entity's information that the word holds.
    least_share: float = 0.8
    #: Different texts that must have both; one text alone cannot tell a link from a coincidence.
    least_texts: int = 3
    #: Code points on each side of an entity in which words count as close.
    reach: int = 60


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _holds(kind: str, match: Column) -> Column:
    """Whether a match of the pattern is one of its kind."""
    if kind == "ip":
        return F.rlike(match, F.lit(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}$"))
    if kind == "card":
        return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str, kind: str, holds: Callable[[Column], Column]) -> Column:
    """Spans of the matches that hold, in code points: matches and the text between them, laid end to end."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"), found.alias("hit"))
    empty = F.array().cast(SPANS)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("spans"))

    def step(done: Column, one: Column) -> Column:
        begin, end = done["at"] + one["gap"], done["at"] + one["gap"] + F.coalesce(F.length(one["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), F.lit(kind).alias("kind"),
                        end.alias("end"), one["hit"].alias("value"))
        return F.struct(end.alias("at"), F.when(one["hit"].isNotNull() & holds(one["hit"]), F.concat(
            done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return F.when(F.rlike(text, F.lit(pattern)), F.aggregate(steps, start, step)["spans"]).otherwise(empty)


def _fixed(text: Column) -> Column:
    return F.concat(*(_matches(text, pattern, kind, lambda m, kind=kind: _holds(kind, m)) for kind, pattern in PATTERNS.items()))


def _close_terms(text: Column, span: Column, reach: int) -> Column:
    """Distinct lower-case words that stand whole within reach of a span."""
    low = F.greatest(span["start"] - reach, F.lit(0))
    before = F.substr(text, (low + 1).cast("int"), (span["start"] - low).cast("int"))
    after = F.substr(text, (span["end"] + 1).cast("int"), F.lit(reach))
    before = F.when(low > 0, F.regexp_replace(before, r"^[\p{L}\p{N}]+", "")).otherwise(before)
    after = F.when(F.length(after) == reach, F.regexp_replace(after, r"[\p{L}\p{N}]+$", "")).otherwise(after)
    return F.array_distinct(F.regexp_extract_all(F.lower(F.concat(before, F.lit(" "), after)), F.lit(TERM), F.lit(0)))


def revealing_terms(found: DataFrame, docs: DataFrame, text: str, rule: Disclosure) -> DataFrame:
    """Rows ``text_key, terms``: words of a text that give away an entity they stand close to.

    ``found`` holds the rows with ``_fixed`` spans. Equal texts count once, so that copies prove nothing.
    """
    entity = lambda s: F.xxhash64(s["kind"], F.when(s["kind"].isin("card", "phone"), _digits(s["value"])).otherwise(F.lower(s["value"])))
    close = found.select("text_key", F.explode(F.transform("_fixed", lambda s: F.struct(
        entity(s).alias("entity"), F.concat(F.array(F.lit("")), _close_terms(F.col(text), s, rule.reach)).alias("terms")))).alias("c"))
    close = checkpointed(close.select("text_key", "c.entity", F.explode("c.terms").alias("term")).distinct())

    # the empty word stands for the entity itself, and for the number of texts
    together = close.groupBy("entity", "term").agg(F.count("*").alias("n_both")).where(f"n_both >= {int(rule.least_texts)}")
    alone = together.where("term = ''").select("entity", F.col("n_both").alias("n_entity"))
    words = F.concat(F.array(F.lit("")), F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))))
    texts = docs.where(F.col(text) != "").select(text).distinct().select(F.explode(words).alias("term"))
    seen = texts.groupBy("term").agg(F.count("*").alias("n_term"))
    total = checkpointed(seen.join(together.select("term").distinct(), "term", "left_semi"))
    n = (total.where("term = ''").first() or {"n_term": 0})["n_term"]
    told = F.log(F.lit(float(n)) * F.col("n_both") / (F.col("n_term") * F.col("n_entity")))
    telling = together.where("term <> ''").join(total, "term").join(alone, "entity").where(
        told >= rule.least_share * F.log(F.lit(float(n)) / F.col("n_entity"))).where(F.col("n_entity") < n)
    return close.join(telling.select("entity", "term"), ["entity", "term"], "left_semi").groupBy("text_key").agg(
        F.collect_set("term").alias("terms"))


def find_personal_data(docs: DataFrame, rule: Disclosure = Disclosure(), text: str = "text") -> DataFrame:
    """Add ``spans``, all findings of each text in order, to each row of ``docs``.

    A span has start, end (exclusive, in code points), kind and value. Patterns give the kinds email, ip, card
    and phone; term marks each place outside them of a word that gives an entity of this text away. Null and
    empty texts have none. Equal texts get equal spans, whatever the other columns hold. A column named
    ``spans`` is replaced; other columns stay as they are.
    """
    docs = docs.drop(*(c for c in docs.columns if c.lower() == "spans"))
    fixed = _fixed(F.coalesce(F.col(text), F.lit("")))
    plain = docs.where(F.size(fixed) == 0).withColumn("spans", F.array().cast(SPANS))
    found = checkpointed(docs.select(F.struct(*docs.columns).alias("_row"), F.col(text).alias("_text"), F.xxhash64(text).alias("text_key"),
                                     fixed.alias("_fixed")).where(F.size("_fixed") > 0))
    terms = revealing_terms(found, docs.select(F.col(text).alias("_text")), "_text", rule)
    outside = lambda t: ~F.exists("_fixed", lambda f: (f["start"] < t["end"]) & (t["start"] < f["end"]))
    placed = F.filter(_matches(F.col("_text"), TERM, "term", lambda m: F.array_contains("terms", F.lower(m))), outside)
    spans = F.array_sort(F.when(F.col("terms").isNull(), F.col("_fixed")).otherwise(F.concat("_fixed", placed)))
    marked = found.join(terms, "text_key", "left").select("_row", spans.alias("spans"))
    return plain.unionByName(marked.select("_row.*", "spans"))


def sanitise(text: Column, spans: Column) -> Column:
    """The text without its findings.

    Entities become their kind in angle brackets. Of revealing words, capitalised ones become ``<name>`` and
    numbers ``<number>``; the others have nothing more general and go.
    """
    word = lambda s: F.when(F.rlike(s["value"], F.lit(r"^\p{Lu}")), "<name>").when(F.rlike(s["value"], F.lit(r"^\p{N}+$")), "<number>").otherwise("")
    general = lambda s: F.when(s["kind"] == "term", word(s)).otherwise(F.concat(F.lit("<"), s["kind"], F.lit(">")))
    piece = lambda start, end: F.substr(text, (start + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("out"))
    done = F.aggregate(spans, begin, lambda d, s: F.when(s["end"] <= d["at"], d).otherwise(F.struct(
        s["end"].alias("at"), F.concat(d["out"], F.array(
            piece(d["at"], s["start"]), F.when(s["start"] >= d["at"], general(s)).otherwise(""))).alias("out"))))
    rest = F.substr(text, (done["at"] + 1).cast("int"))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(F.array_join(done["out"], ""), rest))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts by pattern, a digest of their spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, PATTERNS), F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"), count("term"))
