"""Similarity joins over documents and lines against all-pairs comparison."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import xxhash

from longstat.llm import line_dedup
from longstat.llm.components import connected_components
from longstat.llm.line_dedup import repeated_lines, without_repeated_lines
from longstat.llm.ngram_join import near_duplicates, one_per_group
from tests.llm.rows import documents, edited, variants, words

LOWER = {i: i + 32 for i in range(65, 91)}


def shingles(parts: list[str]) -> frozenset:
    return frozenset(tuple(parts[i : i + 5]) for i in range(max(1, len(parts) - 4))) if parts else frozenset()


def similar(a: frozenset, b: frozenset) -> bool:
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def crowd(seed: int) -> list[tuple[int, str]]:
    """Many variants of one text, of which some are linked through others only."""
    rng = random.Random(seed)
    base = " ".join(words(rng, 70))
    return [(2000 + i, edited(rng, base, rng.choice([0, 1, 1, 2, 3, 4]))) for i in range(60)]


def components(sets: dict[int, frozenset]) -> dict[int, int]:
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[a] > label[b] and similar(sets[a], sets[b]):
                    label[a], changed = label[b], True
    return label


def test_components_are_those_of_all_similar_pairs(spark):
    rows = variants(15) + crowd(16)
    sets = {i: shingles([w for w in (t or "").translate(LOWER).replace("\n", " ").replace("\t", " ").split(" ") if w]) for i, t in rows}
    expected = components(sets)
    table = documents(spark, rows)
    found = near_duplicates(table).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == {(i, len(s), expected[i]) for i, s in sets.items()}
    assert len(found) == len(rows)
    kept = one_per_group(table)
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, c in expected.items() if i == c)


def test_repeated_and_missing_ids(spark):
    text = "one two three four five six"
    found = near_duplicates(documents(spark, [(4, text), (4, text), (4, "other"), (None, text), (9, text)])).collect()
    assert sorted(tuple(r) for r in found if r["doc_id"]) == [(4, 1, 4), (4, 2, 4), (4, 2, 4), (9, 2, 4)]
    assert [tuple(r) for r in found if not r["doc_id"]] == [(None, 2, None)]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_later_similar_lines_go(spark):
    rows = [(i, None if t is None else t.replace(" ", "\n", i % 3)) for i, t in variants(17) + crowd(18)]
    sets = {(i, n): frozenset(line.lower().encode().split()) for i, t in rows if t for n, line in enumerate(t.split("\n"))}
    gone: dict[int, list[int]] = {}
    for (i, n), s in sorted(sets.items()):
        if any(similar(s, other) for at, other in sets.items() if at < (i, n)):
            gone.setdefault(i, []).append(n)
    table = documents(spark, rows)
    assert {r["doc_id"]: r["lines"] for r in repeated_lines(table).collect()} == gone
    expected = {}
    for i, text in rows:
        left = text if i not in gone else "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone[i])
        if i not in gone or left.strip():
            expected[i] = left
    cleaned = without_repeated_lines(table)
    assert cleaned.columns == table.columns
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == expected
    assert without_repeated_lines(documents(spark, [])).count() == 0


def test_edited_lines_and_other_white_space(spark):
    line = words(random.Random(19), 60)
    line = list(dict.fromkeys(line))[:20]
    texts = ["\n".join(["first", " ".join(line)]), " ".join([*line[:9], "replaced", *line[10:]]), "\t".join(line) + "\r\nnew here", "First\r\n\r\nlast"]
    found = without_repeated_lines(documents(spark, list(enumerate(texts)))).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {0: texts[0], 2: "new here", 3: "\r\nlast"}


def test_pairs_of_similar_lines_pass_the_filters(spark):
    rng = random.Random(20)
    texts = [edited(rng, " ".join(words(rng, n)), 0) for n in (9, 12, 30, 200) for _ in range(25)]
    texts += [edited(rng, text, rng.choice([1, 1, len(text.split()) // 10])) for text in texts * 3]
    sets = [frozenset(text.encode().split()) for text in texts]
    gone = {i for i, s in enumerate(sets) if any(similar(s, other) for other in sets[:i])}
    found = repeated_lines(documents(spark, [(0, "\n".join(texts))])).collect()
    assert len(gone) > 200 and set(found[0]["lines"]) == gone


@pytest.mark.parametrize("piece", [1, 10, 1000])
def test_long_texts_are_split_in_pieces(monkeypatch, piece):
    rng = random.Random(piece)
    text = "".join(w + rng.choice([" ", "\n", "\r\n", "\t ", "\n\n"]) for w in words(rng, 500))
    monkeypatch.setattr(line_dedup, "PIECE_BYTES", piece)
    found = [(n, w) for numbers, hashes in line_dedup._words(text) for n, w in zip(numbers.tolist(), hashes.tolist(), strict=True)]
    assert found == [(n, xxhash.xxh3_64_intdigest(w)) for n, line in enumerate(text.encode().split(b"\n")) for w in line.split()]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (301, 300), (300, 301)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100), 300: 300, 301: 300}


def test_pairs_under_a_common_word_leave_in_blocks(monkeypatch):
    n = 40
    same = {"line": pa.int32(), "size": pa.int32(), "pos": pa.int32(), "element": pa.int64(), **dict.fromkeys(line_dedup.SKETCH, pa.int64())}
    columns = {name: pa.array([5 if name == "size" else 0] * n, kind) for name, kind in same.items()}
    rows = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(n), pa.int64()), **columns, "undecided": pa.array([True] * n)})
    monkeypatch.setattr(line_dedup, "BLOCK_PAIRS", 100)
    blocks = list(line_dedup._all_pairs(iter([rows])))
    found = sorted((row["a"]["doc_id"], row["b"]["doc_id"]) for block in blocks for row in block.to_pylist())
    assert found == [(a, b) for a in range(n) for b in range(a)]
    assert max(len(block) for block in blocks) < 100 + n
    closest = [row["a"]["doc_id"] for block in line_dedup._any_pairs(iter([rows])) for row in block.to_pylist()]
    assert sorted(closest) == list(range(1, n))


def test_lines_are_compared_by_as_many_tasks_as_their_words_need(spark, monkeypatch):
    rng = random.Random(17)
    table = documents(spark, [(i, "\n".join(" ".join(words(rng, 12)) for _ in range(4))) for i in range(40)] + [(90, "a b c d e f"), (91, "A b c d e f")])
    expected = sorted(repeated_lines(table).collect())
    dealt, frame = [], type(table)
    repartition = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda self, n, *by: dealt.append(n) or repartition(self, n, *by))
    monkeypatch.setattr(line_dedup, "ROWS_PER_TASK", 20)
    assert sorted(repeated_lines(table).collect()) == expected
    assert expected and min(dealt) >= 160 * 3 // 20
