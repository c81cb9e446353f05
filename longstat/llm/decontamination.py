"""Removal of documents that contain benchmark passages, small edits included.

Spaced seeds are word patterns with gaps: a mask says which of a few neighbouring
words must agree and which may differ.  Every benchmark item is indexed by the
hashes of its seeds.  Where a document has the same hash, the words around the
hit are aligned and compared, so a passage is found despite substituted words.
Items too short for seeds are looked up whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MASKS = ("11111", "1101011", "1110101", "11010011")  # 1: the word counts
SPAN = max(map(len, MASKS))
LEAST_WORDS = 12  # of an overlap; a shorter item must be there in full
MISMATCH = 4  # matches that outweigh a substituted word: at least 80 % of an overlap agree
INDEX_WORDS = 2_000_000  # of benchmark text that executors hold at once; more is searched for in turns

WORD = re.compile(r"\w+")


class SeedIndex:
    """Spaced seeds of a set of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        """Items of fewer than ``SPAN`` words are found by a hash of all their words, without edits."""
        split = [(item_id, WORD.findall(text.lower())) for item_id, text in items if text]
        split = [(item_id, words) for item_id, words in split if words]
        self.numbers = {word: i for i, word in enumerate(sorted({w for _, words in split for w in words}), 1)}
        self.item_ids = [item_id for item_id, _ in split]
        self.first = np.cumsum([0, *(len(words) + SPAN for _, words in split)])
        self.words = np.zeros(self.first[-1] + SPAN, np.int32)
        for start, (_, words) in zip(self.first, split, strict=False):
            self.words[start : start + len(words)] = self._numbered(words)
        self.seeds, self.whole = [], []
        for mask in MASKS:
            places, hashes = _seeds(self.words, mask)
            order = np.argsort(hashes, kind="stable")
            self.seeds.append((hashes[order], places[order]))
        for length in sorted({len(words) for _, words in split if len(words) < SPAN}):
            starts = np.array([start for start, (_, words) in zip(self.first, split, strict=False) if len(words) == length])
            hashes = _hashes(self.words, starts, range(length))
            order = np.argsort(hashes, kind="stable")
            self.whole.append((length, hashes[order], starts[order]))

    def _numbered(self, words: list[str]) -> np.ndarray:
        get = self.numbers.get
        return np.fromiter((get(word, 0) for word in words), np.int32, len(words))

    def overlaps(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item_id, first word, words) of the longest overlap with each item, words counted in the text."""
        if not text:
            return []
        found = self._numbered(WORD.findall(text.lower()))
        padded = np.concatenate([found, np.zeros(SPAN, np.int32)])
        diagonals: set[tuple[int, int]] = set()  # item and where its first word would lie in the text
        searches = [(*_seeds(padded, mask), *seeds) for mask, seeds in zip(MASKS, self.seeds, strict=True)]
        searches += [(*_seeds(padded, "1" * length), *items) for length, *items in self.whole]
        for at, own, hashes, places in searches:
            low, high = np.searchsorted(hashes, own, "left"), np.searchsorted(hashes, own, "right")
            for i in np.flatnonzero(high > low):
                hits = places[low[i] : high[i]]
                items = np.searchsorted(self.first, hits, "right") - 1
                diagonals.update(zip(items.tolist(), (at[i] - hits + self.first[items]).tolist(), strict=True))
        best: dict[int, tuple[int, int]] = {}
        for item, shift in diagonals:
            words = self.words[self.first[item] : self.first[item + 1] - SPAN]
            begin, end = max(0, -shift), min(len(words), len(found) - shift)
            equal = words[begin:end] == found[begin + shift : end + shift]
            if len(words) < SPAN and not equal.all():
                continue
            start, length = _overlap(equal, min(LEAST_WORDS, len(words)))
            if length > best.get(item, (0, 0))[1]:
                best[item] = (begin + shift + start, length)
        return [(self.item_ids[item], *place) for item, place in sorted(best.items())]


def _seeds(words: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Places where all words of the mask are benchmark words, and the hashes there."""
    offsets = [i for i, digit in enumerate(mask) if digit == "1"]
    last = max(0, len(words) - SPAN + 1)
    known = words > 0
    places = np.flatnonzero(np.logical_and.reduce([known[i : i + last] for i in offsets]))
    return places, _hashes(words, places, offsets)


def _hashes(words: np.ndarray, places: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    hashes = np.zeros(len(places), np.uint64)
    for i in offsets:
        hashes = (hashes ^ words[places + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _overlap(equal: np.ndarray, least: int) -> tuple[int, int]:
    """Start and length of the longest stretch of at least ``least`` words of which four in five agree, or (0, 0).

    Ends of which no more than half agree are left off where enough words remain.
    """
    if len(equal) < least:
        return 0, 0
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -MISMATCH))])
    starts = np.searchsorted(-np.minimum.accumulate(total), -total)  # the first from where matches outweigh mismatches
    lengths = np.arange(len(total)) - starts
    end = int(lengths.argmax())
    start, length = int(starts[end]), int(lengths[end])
    if length < least:
        return 0, 0
    total = np.concatenate([[0], np.cumsum(np.where(equal[start:end], 1, -1))])
    gain = total - np.minimum.accumulate(total)
    last = int(gain.argmax())
    first = int(total[: last + 1].argmin())
    return (start + first, last - first) if last - first >= least else (start, length)


def _indexes(benchmark: DataFrame) -> Iterator[SeedIndex]:
    """Indexes over all items, each of a bounded number of words."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    turns = -(-words // INDEX_WORDS)
    for turn in range(turns):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(turns)) == turn)
        yield SeedIndex([(row["item_id"], row["text"]) for row in part.distinct().collect()])


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per contaminated document and item: doc_id, item_id, first_word, n_words.

    Words are runs of letters and digits, compared without case.  An overlap has
    at least ``LEAST_WORDS`` words, or the whole item, and at least four of five
    words agree; of an item under ``SPAN`` words, all.  Clean documents, NULL and empty texts give no row.
    """
    schema = "doc_id long, item_id long, first_word long, n_words long"
    found = documents.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (doc_id, *overlap)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                    for overlap in shared.value.overlaps(text.as_py())
                ]
                columns = list(zip(*rows, strict=True)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "first_word", "n_words"]
                )

        found = found.union(documents.select("doc_id", "text").mapInArrow(search, schema))
    return found


def without_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents``, unchanged, whose text overlaps no benchmark item."""
    for index in _indexes(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not shared.value.overlaps(text.as_py()) for text in batch.column("text")], pa.bool_()))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents
