"""Byte-pair encoding by backtracking, and decoding from a table of token bytes.

An Aho-Corasick automaton finds the longest token at every place of a piece of text. Taken from left to
right, such tokens are the ones that merging gives as long as each pair of neighbours is compatible: no
merge across their border comes before the merges inside them. Where a pair is not, the encoder tries the
next shorter token or steps back, and never tries a border twice.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.text_arrays import add_columns

PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Pieces that a task remembers the tokens of before it forgets them all.
REMEMBERED = 600_000


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable ones for themselves, others from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class BytePairCoder:
    """Encoder and decoder of one byte-level vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str) -> None:
        file = json.loads(vocabulary)
        letters = _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        ids = file["model"]["vocab"]
        self.bytes_of = {i: raw(token) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        table = self.bytes_of | {i: t.encode() for t, i in self.special.items()}
        lengths = np.zeros(max(table) + 1, np.int64)
        lengths[list(table)] = [len(t) for t in table.values()]
        self.lengths, self.starts = lengths, np.concatenate(([0], np.cumsum(lengths)[:-1]))
        self.flat = np.frombuffer(b"".join(table.get(i, b"") for i in range(len(lengths))), np.uint8)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        # Merge k makes the token of order k; single bytes come before all merges.
        self.order = dict.fromkeys(self.bytes_of, -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for k, pair in enumerate(file["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            whole = ids[left + right]
            self.merged[ids[left], ids[right]] = k
            if whole not in self.parts:
                self.parts[whole], self.order[whole] = (ids[left], ids[right]), k
        self.automaton = ahocorasick.Automaton()
        for i, token in self.bytes_of.items():
            self.automaton.add_word(token.decode("latin-1"), (i, len(token) - 1))
        self.automaton.make_automaton()
        self.forget()

    def forget(self) -> None:
        self.compatible: dict[tuple[int, int], bool] = {}
        self.known: dict[str, int] = {}
        self.known_ids: list[int] = []
        self.known_ends: list[int] = [0]

    def _fit(self, a: int, b: int) -> bool:
        """Whether merging leaves ``a`` and ``b`` side by side; undoes the latest merge beside the border."""
        pair, before = (a, b), len(self.merged)
        fits = self.compatible.get(pair)
        while fits is None:
            across = self.merged.get((a, b))
            if across is not None and across < before:
                fits = False
            elif a not in self.parts and b not in self.parts:
                fits = True
            elif self.order[a] > self.order[b]:
                before, a = self.order[a], self.parts[a][1]
            else:
                # On the right, an equal merge is later: merging goes from left to right.
                before, b = self.order[b] + 1, self.parts[b][0]
        self.compatible[pair] = fits
        return fits

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        found = list(self.automaton.iter(piece.decode("latin-1")))
        longest = [(0, 0)] * len(piece)
        for end, (token, more) in found:
            longest[end - more] = token, end + 1  # shorter ones come first
        out, place, last = [], 0, None
        while place < len(piece):
            token, place = longest[place]
            if last is not None and not self.compatible.get((last, token)) and not self._fit(last, token):
                return self._search(piece, found)
            out.append(token)
            last = token
        return out

    def _search(self, piece: bytes, found: list[tuple[int, tuple[int, int]]]) -> list[int]:
        """Token ids of a piece whose longest tokens don't all fit, from all tokens found in it."""
        at: list[list[int]] = [[] for _ in piece]
        for end, (token, more) in found:
            at[end - more].append(token)
        out: list[int] = []
        place, dead = 0, set()
        tries = [list(at[0])]
        while place < len(piece):
            while tries[-1]:
                token = tries[-1].pop()
                end = place + len(self.bytes_of[token])
                if end not in dead and (not out or self._fit(out[-1], token)):
                    out.append(token)
                    place = end
                    tries.append(list(at[end]) if end < len(piece) else [])
                    break
            else:
                dead.add(place)
                tries.pop()
                place -= len(self.bytes_of[out.pop()])
        return out

    def _number(self, piece: str) -> int:
        """Number of a piece among the known ones."""
        number = self.known[piece] = len(self.known)
        self.known_ids += [self.special[piece]] if piece in self.special else self.encode_piece(piece.encode())
        self.known_ends.append(len(self.known_ids))
        return number

    def _pieces(self, text: str) -> list[str]:
        if not self.special_pattern or not self.special_pattern.search(text):
            return PIECE.findall(text)
        parts = self.special_pattern.split(text)
        return [p for part in parts for p in ([part] if part in self.special else PIECE.findall(part))]

    def encode(self, texts: list[str | None]) -> pa.Array:
        """Lists of token ids; null texts count as empty. Special tokens in a text get their own id."""
        known, number = self.known, self._number
        numbers, sizes = [], []
        for text in texts:
            pieces = self._pieces(text or "")
            numbers += [number(p) if (n := known.get(p)) is None else n for p in pieces]
            sizes.append(len(pieces))
        ends = np.array(self.known_ends)
        numbers = np.array(numbers, np.int64)
        counts = ends[numbers + 1] - ends[numbers]
        ids = np.array(self.known_ids, np.int32)[_ranges(ends[numbers], counts)]
        offsets = np.concatenate(([0], np.cumsum(counts)))[np.concatenate(([0], np.cumsum(sizes)))]
        if len(known) + len(self.compatible) > REMEMBERED:
            self.forget()
        return pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(ids, pa.int32()))

    def decode(self, lists: pa.Array) -> list[str]:
        """Texts of lists of ids; bytes that are no UTF-8 become replacement characters."""
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        counts = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        lengths = self.lengths[ids]
        data = self.flat[_ranges(self.starts[ids], lengths)].tobytes()
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:], strict=False)]


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, on end."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


@lru_cache(maxsize=2)
def _coder(vocabulary: str) -> BytePairCoder:
    return BytePairCoder(vocabulary)


def _shared_vocabulary(spark: SparkSession, path: str | None):
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of each text, to each row of ``docs``.

    ``vocabulary`` is a file on the driver, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``. Null and
    empty texts have no tokens; a column named ``ids`` is replaced.
    """
    shared = _shared_vocabulary(docs.sparkSession, vocabulary)
    return add_columns(docs, lambda b: {"ids": _coder(shared.value).encode(b.column(text).to_pylist())}, "ids array<int>", text)


def decode_ids(docs: DataFrame, vocabulary: str | None = None, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each row's token ids; null gives the empty text."""
    shared = _shared_vocabulary(docs.sparkSession, vocabulary)
    fields = docs.drop("decoded").schema.add("decoded", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                columns = [part.column(f.name) for f in fields[:-1]] + [pa.array(_coder(shared.value).decode(part.column(ids)), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, fields.names)

    return docs.mapInArrow(run, fields)


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), "ids")
    return decode_ids(encoded).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
