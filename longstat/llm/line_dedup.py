"""Removal of lines that repeat earlier lines of the corpus, small edits included.

Lines are sets of words, and an exact similarity join over the distinct sets
finds those of which at least 80 % agree; the later line goes.  Words are ordered
by rarity, so lines that are similar share one of their few rarest ones.  Lines
with such a word meet in one task, where filters on length, position and a sketch
of the whole set leave few pairs; those are verified on their full sets.

Hashing and pairing work on arrays within tasks; Spark deals out the work and
joins, groups and stores what moves between tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from longstat.functions.dealing import ROWS_PER_TASK
from longstat.functions.joins import broadcast_checked, is_small
from longstat.llm.common import stored
from longstat.llm.prefix_join import SIMILAR, close_pairs, similar_pairs

CLASS_BITS = 18  # words are counted in 2**18 classes, whose counts order them by rarity
SLICES = 256  # of the counts, summed apart
HASH_BITS = 56  # of a word; its rarity lies above them
SKETCH, SHORT = ("sketch", "sketch1", "sketch2", "sketch3"), 60  # lines of more words need more than 64 bits to differ
SKETCH_BITS = 512  # that stand for a line in the last filter before full sets are moved
PIECE_BYTES = 1 << 20  # of a text that are split into words at a time
BLOCK_WORDS = 1 << 20  # after which lines are handed on
BLOCK_PAIRS = 1 << 20  # after which pairs are handed on
BROADCAST_LINES = 4_000_000  # line numbers sent to every task, 4 bytes each

BLANK = re.compile(rb"[ \t-\r]")
MIX = np.uint64(0xD6E8FEB86659FD93)
PAIRS = "a struct<doc_id: long, line: int>, b struct<doc_id: long, line: int>, bits int"


class Lines(NamedTuple):
    """Lines that have words: row of the text, number in it, and sorted distinct words from ``starts`` up to the next start."""

    rows: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    words: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.words))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """The lines to remove: doc_id and lines, the sorted numbers (from 0) of a document's lines.

    Lines end at a line feed and words at ASCII white space; case does not
    count.  Lines are ordered by doc_id, then number.  A line goes if an earlier
    one has the same set of words or a similar one, whether or not that one stays.
    Blank lines stay.  Rows that repeat a doc_id share their line numbers; rows
    without doc_id or text have no lines.
    """
    texts = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    rarity = documents.sparkSession.sparkContext.broadcast(_rarity(texts))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines in _line_sets(batch.column(1), rarity.value):
                sizes = lines.sizes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(lines.rows)),
                        pa.array(lines.numbers.astype(np.int32)),
                        *(pa.array(key.view(np.int64)) for key in _keys(lines)),
                        pa.array(sizes.astype(np.int32)),
                        *(pa.array(part.view(np.int64)) for part in _short_sketches(lines, sizes)),
                        _lists(lines.words, lines.starts, sizes - -(-sizes * SIMILAR // 100) + 1),
                    ],
                    ["doc_id", "line", "key", "key2", "size", *SKETCH, "prefix"],
                )

    lines = texts.mapInArrow(prefixes, f"doc_id long, line int, key long, key2 long, size int, {' long, '.join(SKETCH)} long, prefix array<long>")
    counted = Observation()
    lines = stored(lines.observe(counted, F.sum(F.size("prefix")).alias("rows")), "lines")
    # a task holds all its rows at once, so their number must not grow with the corpus
    tasks = max(-(-(counted.get["rows"] or 0) // ROWS_PER_TASK), documents.sparkSession.sparkContext.defaultParallelism)
    # lines with equal sets: all but the first go, and only the first is compared with others
    repeated = lines.groupBy("key", "key2").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"))
    repeated = stored(repeated.where("n > 1").select("key", "key2", "first"), "repeated-sets")
    copies = lines.join(broadcast_checked(repeated), ["key", "key2"]).where(F.struct("doc_id", "line") != F.col("first"))
    copies = stored(copies.select("doc_id", "line"), "copied-lines")
    sets = lines.drop("key", "key2").join(broadcast_checked(copies), ["doc_id", "line"], "left_anti")
    rows = sets.select("doc_id", "line", "size", *SKETCH, F.posexplode("prefix").alias("pos", "element"))

    # then each line with the two that look most similar, and if they are not, with all that do
    first = rows.repartition(tasks, "element").mapInArrow(_any_pairs, PAIRS).groupBy("a")
    first = first.agg(F.slice(F.sort_array(F.collect_set(F.struct("bits", "b"))), 1, 2).alias("closest"))
    first = stored(first.select("a", F.explode("closest.b").alias("b")), "candidates")
    gone = _similar(first, texts, rarity)
    undecided = first.select(F.col("a").alias("id")).distinct().join(gone, "id", "left_anti")
    undecided = stored(undecided.select("id.*", F.lit(True).alias("undecided")), "undecided-lines")
    if not undecided.isEmpty():
        marked = sets.join(broadcast_checked(undecided), ["doc_id", "line"], "left")
        elements = stored(marked.where("undecided").select(F.explode("prefix").alias("element")).distinct(), "undecided-words")
        rest = marked.select("doc_id", "line", "size", *SKETCH, F.posexplode("prefix").alias("pos", "element"), "undecided")
        rest = rest.join(broadcast_checked(elements), "element", "left_semi").repartition(tasks, "element")
        rest = stored(rest.mapInArrow(_all_pairs, PAIRS).select("a", "b").distinct().join(first, ["a", "b"], "left_anti"), "candidates")
        gone = gone.union(_similar(rest, texts, rarity))
    return copies.union(gone.select("id.*")).groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` with ``text`` freed of repeated lines.

    A text that consists of nothing else is dropped with its row; rows whose
    text was empty or NULL before stay.
    """
    gone = repeated_lines(documents).select("doc_id", F.col("lines").alias("__gone"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("__gone", i))
    text = F.when(F.col("__gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return (
        documents.join(gone, "doc_id", "left")
        .withColumn("text", text)
        .where(F.col("__gone").isNull() | (F.trim(F.col("text"), F.lit(" \n\r\t")) != ""))
        .select(*documents.columns)
    )


def removal_report(documents: DataFrame, by: str = "source") -> DataFrame:
    """What ``without_repeated_lines`` would take out, per value of ``by`` (NULL is one of them).

    Bytes are those of the removed lines in UTF-8, line ends left out.  Documents
    without text have no lines.
    """
    lines = F.split("text", "\n")
    of_gone = F.transform("lines", lambda i: F.octet_length(F.get(lines, i)).cast("long"))
    joined = documents.select("doc_id", "text", F.col(by).alias("by")).join(repeated_lines(documents), "doc_id", "left")
    count = lambda value: F.coalesce(F.sum(F.coalesce(value.cast("long"), F.lit(0))), F.lit(0))
    return joined.groupBy(F.col("by").alias(by)).agg(
        F.count("*").alias("n_documents"),
        count(F.col("lines").isNotNull()).alias("n_changed_documents"),
        count(F.when(F.col("text").isNotNull(), F.size(lines))).alias("n_lines"),
        count(F.when(F.col("lines").isNotNull(), F.size("lines"))).alias("n_removed_lines"),
        count(F.octet_length("text")).alias("n_bytes"),
        count(F.aggregate(of_gone, F.lit(0).cast("long"), lambda total, n: total + n)).alias("n_removed_bytes"),
    )


def _similar(pairs: DataFrame, texts: DataFrame, rarity) -> DataFrame:
    """The later lines (a) of the pairs that are similar, as id."""

    def wanted_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines in _line_sets(batch.column(1), rarity.value, batch.column(2)):
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(lines.rows)),
                        pa.array(lines.numbers.astype(np.int32)),
                        _lists(lines.words, lines.starts, lines.sizes()),
                        _sketches(lines),
                    ],
                    ["doc_id", "line", "elements", "sketch"],
                )

    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().select("id.*"), "line-ids")
    wanted = ids.groupBy("doc_id").agg(F.collect_list("line").alias("wanted"))
    wanted = F.broadcast(wanted) if is_small(ids, BROADCAST_LINES) else wanted
    sets = texts.join(wanted, "doc_id").select("doc_id", "text", "wanted")
    sets = sets.mapInArrow(wanted_sets, "doc_id long, line int, elements array<long>, sketch array<long>")
    sets = stored(sets.select(F.struct("doc_id", "line").alias("id"), "elements", "sketch"), "line-sets")
    close = close_pairs(pairs, sets.select("id", F.size("elements").alias("size"), "sketch"))
    return stored(similar_pairs(close, sets).select(F.col("a").alias("id")).distinct(), "similar-lines")


def _any_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row, an earlier line that may be similar, if one with the same word does."""
    if found := list(batches):
        rows = pa.Table.from_batches(found)
        yield from _close_pairs(rows, np.ones(len(rows), bool), every=False)


def _all_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row of an undecided line, all earlier lines that may be similar."""
    if found := list(batches):
        rows = pa.Table.from_batches(found)
        yield from _close_pairs(rows, rows.column("undecided").is_valid().to_numpy(), every=True)


def _close_pairs(rows: pa.Table, later: np.ndarray, every: bool) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of lines that share a word and pass all filters, with the bits in which their sketches differ.

    a is among ``later``, b is earlier.  Rows are sorted by word and size, and each looks at its neighbours on either
    side until the word changes or the sizes differ too much.  Pairs leave in blocks, since a common word gives many.
    """
    columns = [rows.column(name).to_numpy() for name in ("element", "size", "doc_id", "line", "pos", *SKETCH)]
    order = np.lexsort((columns[1], columns[0]))
    element, size, doc_id, line, pos, *sketch = (column[order] for column in columns)
    sketch = np.stack(sketch).view(np.uint64)
    folded = np.bitwise_xor.reduce(sketch, 0)
    size, left = size.astype(np.int64), size - pos  # from the shared word on, the shorter rest bounds what is common
    open_rows, paired, found, n = np.flatnonzero(later[order]), np.zeros(len(element), bool), [], 0

    def block() -> pa.RecordBatch:
        *pair, bits = np.concatenate(found, 1)
        ids = [pa.StructArray.from_arrays([pa.array(doc_id[i]), pa.array(line[i])], ["doc_id", "line"]) for i in pair]
        return pa.RecordBatch.from_arrays([*ids, pa.array(bits.astype(np.int32))], ["a", "b", "bits"])

    for side in (-1, 1):
        at, distance = open_rows, 0
        while len(at):
            distance += side
            at = at[(at + distance >= 0) & (at + distance < len(element))]
            to = at + distance
            near = (element[at] == element[to]) & (np.minimum(size[at], size[to]) * 100 >= np.maximum(size[at], size[to]) * SIMILAR)
            at, to = at[near], to[near]
            both = size[at] + size[to]
            bits = np.bitwise_count(folded[at] ^ folded[to]).astype(np.int64)  # each word that only one line has flips one
            long = np.flatnonzero(np.minimum(size[at], size[to]) > SHORT)
            bits[long] = np.bitwise_count(sketch[:, at[long]] ^ sketch[:, to[long]]).sum(0, np.int64)
            close = (np.minimum(left[at], left[to]) * (100 + SIMILAR) >= both * SIMILAR) & (bits * (100 + SIMILAR) <= both * (100 - SIMILAR))
            close &= (doc_id[to] < doc_id[at]) | ((doc_id[to] == doc_id[at]) & (line[to] < line[at]))
            found.append(np.stack([at[close], to[close], bits[close]]))
            n += found[-1].shape[1]
            if n >= BLOCK_PAIRS:
                yield block()
                found, n = [], 0
            paired[at[close]] = True
            at = at if every else at[~close]
        open_rows = open_rows if every else open_rows[~paired[open_rows]]
    if n:
        yield block()


def _rarity(texts: DataFrame) -> np.ndarray:
    """How common the words of each class are, on a logarithmic scale from 0 to 126."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CLASS_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, words in _words(text.as_py()):
                    np.add.at(counts, _classes(words), 1)
        parts = [part.astype("<i8").tobytes() for part in np.split(counts, SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "counts"])

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py(), "<i8") for part in table.column("counts"))
        scaled = np.minimum(126, 4 * np.log2(total + 1)).astype(np.uint8)
        return pa.table({"slice": pa.array([key[0].as_py()], pa.int32()), "scaled": pa.array([scaled.tobytes()], pa.binary())})

    slices = texts.select("text").mapInArrow(count, "slice int, counts binary").groupBy("slice").applyInArrow(add, "slice int, scaled binary")
    table = b"".join(row["scaled"] for row in slices.orderBy("slice").collect())
    return np.frombuffer(table or bytes(1 << CLASS_BITS), np.uint8).astype(np.int64)


def _classes(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - CLASS_BITS)).astype(np.int64)


def _words(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The text's words as hashes, each with the number of its line, a piece of the text at a time."""
    data = text.lower().encode("utf-8", "replace")
    start = number = 0
    while start < len(data):
        blank = BLANK.search(data, start + PIECE_BYTES)
        end = blank.start() if blank else len(data)
        lines = [line.split() for line in data[start:end].split(b"\n")]
        sizes = np.fromiter(map(len, lines), np.int64, len(lines))
        words = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(lines)), np.uint64, sizes.sum())
        yield np.repeat(np.arange(number, number + len(lines)), sizes), words
        number += len(lines) - 1  # the next piece goes on with the last line
        start = end


def _line_sets(texts: pa.Array, rarity: np.ndarray, chosen: pa.ListArray | None = None) -> Iterator[Lines]:
    """The lines that have words, or of each text those with the ``chosen`` numbers, in blocks of whole texts."""
    at, words, n = [], [], 0
    for row, text in enumerate(texts):
        for numbers, found in _words(text.as_py()):
            if chosen is not None:
                wanted = np.isin(numbers, chosen[row].values.to_numpy())
                numbers, found = numbers[wanted], found[wanted]
            at.append(row << 32 | numbers)
            words.append(found)
            n += len(found)
        if n > BLOCK_WORDS or (n and row == len(texts) - 1):
            yield _sets(np.concatenate(at), np.concatenate(words), rarity)
            at, words, n = [], [], 0


def _sets(at: np.ndarray, words: np.ndarray, rarity: np.ndarray) -> Lines:
    """Lines of distinct words, as numbers that order them by rarity, ties by hash."""
    numbers = rarity[_classes(words)] << HASH_BITS | (words & np.uint64((1 << HASH_BITS) - 1)).astype(np.int64)
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(numbers)], strict=True):
        numbers[start:end].sort()
    new = np.diff(numbers, prepend=-1) != 0
    new[starts] = True
    sizes = np.add.reduceat(new.astype(np.int64), starts)
    return Lines(at[starts] >> 32, at[starts] & 0xFFFFFFFF, np.cumsum(sizes) - sizes, numbers[new])


def _keys(lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each line's set, the same for the same set."""
    once = _mixed(lines.words.view(np.uint64))
    return np.add.reduceat(once, lines.starts), np.add.reduceat(_mixed(once + MIX), lines.starts)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def _short_sketches(lines: Lines, sizes: np.ndarray) -> np.ndarray:
    """Four times 64 bits for each line, as in ``_sketches``; those of short lines are folded into the first."""
    bits = np.left_shift(np.uint64(1), lines.words.view(np.uint64) & np.uint64(63))
    part = np.where(np.repeat(sizes, sizes) > SHORT, lines.words >> 6 & 3, 0)
    return np.stack([np.bitwise_xor.reduceat(np.where(part == i, bits, np.uint64(0)), lines.starts) for i in range(len(SKETCH))])


def _sketches(lines: Lines) -> pa.ListArray:
    """For each line, bits that say whether an odd number of its words falls on each; long lines need more than 64."""
    line = np.repeat(np.arange(len(lines.starts)), lines.sizes())
    bits = np.zeros((len(lines.starts), SKETCH_BITS), np.uint8)
    np.bitwise_xor.at(bits, (line, lines.words & (SKETCH_BITS - 1)), 1)
    packed = np.packbits(bits, 1).view(np.int64)
    return pa.ListArray.from_arrays(np.arange(len(packed) + 1, dtype=np.int32) * packed.shape[1], pa.array(packed.ravel()))


def _lists(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """For each start, a list of the first ``sizes`` values from there."""
    ends = np.cumsum(sizes)
    taken = values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
    return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(taken.view(np.int64)))
