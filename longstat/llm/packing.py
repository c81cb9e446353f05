"""Packing of tokenized documents into training sequences.

Only lengths matter to a packing, and there are at most as many as a sequence
has tokens.  So the documents are tokenized and counted by length on the
cluster, the packing is planned from that bounded histogram, and each document
finds its place in the plan by its rank among those of the same length.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from longstat.llm.common import stored

# How byte-level BPE of this family splits a text before merging
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset.  A document is its token ids and ``end_id``.  Longer
    ones are cut into full sequences, of which only the first piece may be
    shorter.  A NULL text counts as empty and is just ``end_id``.  Rows that
    repeat a doc_id are packed one by one.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(content)
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(_ids(encoding, content, text.as_py() or ""), end_id).astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    length = end - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:end].tobytes()), part, seen[length]))
                    seen[length] += 1
                    start = end
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"],
            )

    pieces = stored(documents.select("doc_id", "text").mapInArrow(cut, PIECES), "pieces")
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _Places(best_two_fit(histogram, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.of(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(sequence), pa.array(offset)],
                [*kept, "sequence_id", "offset"],
            )

    return (
        pieces.join(ranks, ["part", "length"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("earlier")).alias("rank"))
        .mapInArrow(
            place,
            "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
        )
    )


def best_two_fit(histogram: dict[int, int], capacity: int) -> list[tuple[int, Counter[int]]]:
    """Plan sequences for ``histogram`` (length: count): how often to repeat which lengths.

    A sequence takes the longest document left and then, again and again, the
    longest that still fits.  Its shortest document then gives way to the two
    unpacked ones that fill the widened gap best, if they fill more than it
    did.  A plan is repeated while all its lengths last, so there are few.
    """
    left = {length: n for length, n in histogram.items() if n}
    plans = []
    while left:
        lengths = sorted(left)
        plan: Counter[int] = Counter()
        gap = _fill(plan, lengths, left, capacity)
        shortest = min(plan)
        if gap and (pair := _best_pair(lengths, left, plan, gap + shortest)) and sum(pair) > shortest:
            plan[shortest] -= 1
            plan.update(pair)
            plan = +plan
            _fill(plan, lengths, left, gap + shortest - sum(pair))
        repeats = min(left[length] // n for length, n in plan.items())
        for length, n in plan.items():
            left[length] -= n * repeats
            if not left[length]:
                del left[length]
        plans.append((repeats, plan))
    return plans


def _fill(plan: Counter[int], lengths: list[int], left: dict[int, int], gap: int) -> int:
    """Add the longest unpacked lengths that fit, one after the other; returns the gap that stays."""
    for length in reversed(lengths[: bisect_right(lengths, gap)]):
        if times := min(gap // length, left[length] - plan[length]):
            plan[length] += times
            gap -= length * times
    return gap


def _best_pair(lengths: list[int], left: dict[int, int], plan: Counter[int], gap: int) -> tuple[int, int] | None:
    """The two unpacked lengths with the largest sum within ``gap``."""
    free = [length for length in lengths if left[length] > plan[length]]
    best, low, high = None, 0, len(free) - 1
    while low <= high:
        total = free[low] + free[high]
        if total > gap:
            high -= 1
            continue
        if (low < high or left[free[low]] - plan[free[low]] > 1) and (best is None or total > sum(best)):
            best = (free[low], free[high])
        low += 1
    return best


class _Places:
    """Finds the sequence and the offset of the nth document of a length."""

    def __init__(self, plans: list[tuple[int, Counter[int]]]) -> None:
        used: Counter[int] = Counter()
        rows, sequence = [], 0
        for repeats, plan in plans:
            offset = 0
            for length, n in plan.items():
                rows.append((length, used[length], n, sequence, offset))
                used[length] += repeats * n
                offset += length * n
            sequence += repeats
        columns = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.length, self.first, self.n, self.sequence, self.offset = columns.T

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = lambda a, b: a * (1 << 48) + b
        at = np.searchsorted(key(self.length, self.first), key(length, rank), "right") - 1
        nth, within = np.divmod(rank - self.first[at], self.n[at])
        return self.sequence[at] + nth, self.offset[at] + within * length


def _ids(encoding: tiktoken.Encoding, content: str, text: str) -> np.ndarray | list[int]:
    try:
        return encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its pattern gives up at about a million blanks in a row
        return _tokenizer(content).encode(text, add_special_tokens=False).ids


@cache
def _tokenizer(content: str) -> Tokenizer:
    return Tokenizer.from_str(content)


@cache
def _encoding(content: str) -> tiktoken.Encoding:
    """The tokenizer of a JSON file, run by the faster of the two libraries that read its vocabulary.

    In such a vocabulary ids follow the order of the merges, and each byte is
    written as one printable character: itself, or else the next one from U+0100.
    """
    tokenizer = json.loads(content)
    special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    vocabulary = tokenizer["model"]["vocab"]
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items() if token not in special}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
