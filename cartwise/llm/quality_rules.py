"""Line-first cleaning: judge every line, drop the failing ones, then reject texts that lost too much."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cartwise.llm.text_arrays import Texts, add_columns, counts, mix, occurs_again, sums, windows

SYMBOLS = b"#*$%&|<>"
#: Phrases of license, cookie and navigation lines.
BOILERPLATE = (
    "all rights reserved", "licensed under the", "terms of use", "terms of service", "privacy policy",
    "cookie policy", "accept cookies", "uses cookies", "subscribe to our", "sign up for our", "log in to",
    "skip to content", "click here", "read more", "back to top", "javascript is disabled",
)
_PHRASE = rf"\b(?:{'|'.join(BOILERPLATE)})\b"


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of the line's or text's own size."""

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_symbol_share: float = 0.1       # of a line's word characters
    max_exclaimed_share: float = 0.3    # "!" per word
    max_separator_share: float = 0.25   # "|" per word
    min_line_words: int = 3             # shorter lines are not judged by shares
    min_prose_words: int = 20           # a boilerplate phrase fails any shorter line
    max_phrase_share: float = 0.1       # of a longer line's word characters, in boilerplate phrases
    max_lost_share: float = 0.5         # of a text's word characters


METRICS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines_removed long, lost_chars long, base_failed boolean, kept boolean"
)


def _class(data: np.ndarray, members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table[data]


def _occurred_before(keys: np.ndarray) -> np.ndarray:
    """Whether each key has an equal one before it."""
    order = np.argsort(keys, kind="stable")
    before = np.zeros(len(keys), bool)
    before[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return before


def judge(column: pa.Array, rules: LineRules) -> dict[str, np.ndarray | pa.Array]:
    """Metrics, verdict and cleaned text of each text of an Arrow column."""
    texts = Texts.of(column)
    data, words, lines = texts.data, texts.words(), texts.lines()
    n_words = np.diff(words.first)
    hashes = words.hashes()

    keys, starts = windows(hashes, words.first, 3)
    owner = words.owner()
    again = occurs_again(keys ^ mix(owner[starts].astype(np.uint64)))
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[starts[again] + k] = True
    n_repeat = sums(covered, words.first[:-1], words.first[1:])

    symbols = _class(data, SYMBOLS)
    line_words = np.searchsorted(words.starts, lines.ends) - np.searchsorted(words.starts, lines.starts)
    spoken = line_words > 0
    line_owner = lines.owner()
    before = _occurred_before(lines.hashes() ^ mix(line_owner.astype(np.uint64)))
    repeated = before & spoken

    uncounted = ((data & 0xC0) == 0x80) | _class(data, b" \t\n\v\f\r")
    line_chars = lines.ends - lines.starts - counts(uncounted, lines.starts, lines.ends)
    judged = line_words >= rules.min_line_words
    bad = repeated.copy()
    bad |= judged & (counts(symbols, lines.starts, lines.ends) > rules.max_symbol_share * line_chars)
    bad |= judged & (counts(data == ord("!"), lines.starts, lines.ends) > rules.max_exclaimed_share * line_words)
    bad |= judged & (counts(data == ord("|"), lines.starts, lines.ends) > rules.max_separator_share * line_words)
    phrase = re.compile(_PHRASE.encode(), re.IGNORECASE)
    suspects = pc.match_substring_regex(column.fill_null(""), _PHRASE, ignore_case=True)
    for i in np.flatnonzero(suspects.to_numpy(zero_copy_only=False)):
        for k in range(lines.first[i], lines.first[i + 1]):
            found = b"".join(phrase.findall(data[lines.starts[k]:lines.ends[k]].tobytes())).replace(b" ", b"")
            bad[k] |= bool(found) and (
                line_words[k] < rules.min_prose_words or len(found) > rules.max_phrase_share * line_chars[k])

    per_text = lines.first[:-1], lines.first[1:]
    word_chars = sums(line_chars, *per_text)
    lost = sums(line_chars * bad, *per_text)
    base_failed = (n_words < rules.min_words) | (n_repeat > rules.max_repeat_share * n_words)
    return {
        "n_words": n_words, "word_chars": word_chars,
        "n_symbols": counts(symbols, texts.offsets[:-1], texts.offsets[1:]),
        "n_dup_lines": sums(repeated, *per_text), "n_repeat_words": n_repeat,
        "n_lines_removed": sums(bad, *per_text), "lost_chars": lost,
        "base_failed": base_failed, "kept": ~base_failed & (lost <= rules.max_lost_share * word_chars),
        "clean_text": _without(column, texts, lines, bad),
    }


def _without(column: pa.Array, texts: Texts, lines, bad: np.ndarray) -> pa.Array:
    """The texts without their bad lines; null stays null."""
    last = np.zeros(len(lines), bool)
    last[lines.first[1:] - 1] = True
    lengths = lines.ends + ~last - lines.starts  # with the line's own break
    keep = np.repeat(~bad, lengths)
    sizes = sums(np.where(bad, 0, lengths), lines.first[:-1], lines.first[1:])
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
    clean = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(texts.data[keep]))
    return pc.if_else(pc.is_valid(column), clean, None).cast(pa.string())


def clean_lines(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text") -> DataFrame:
    """Add the metrics, ``kept`` and ``clean_text`` (the text without its failing lines) to each row.

    A line fails if it repeats an earlier line of its text, is short and holds a boilerplate phrase, is
    longer and made of such phrases for too large a part, or has too many symbols, exclamation marks or
    ``|`` separators. A text is rejected if it has too few words, if too
    many of its words lie in repeated three-word windows, or if the failing lines hold too much of it.
    Null and empty texts have no words and are rejected. Rows never influence each other, so repeated
    rows get equal results. Columns named like an added one are replaced.
    """
    return add_columns(docs, lambda batch: judge(batch.column(text), rules), METRICS + ", clean_text string", text)


def rate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule metrics and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines_removed", "lost_chars",
    )
