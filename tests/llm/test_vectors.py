"""Whitening and compression of vectors against direct computation."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from longstat.llm import queries
from longstat.llm.feast import count_above, largest_eigenpairs
from longstat.llm.vector_codes import SlicedCodebook, encode_vectors, learn_codebooks
from longstat.llm.whitening import whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, code string, n int"


def rows(seed: int, n: int = 120, width: int = 16) -> list[tuple]:
    """Clustered vectors with repeated ones, among NULL and non-finite ones and short ones."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((5, width)) * 0.3
    made = [(i, (centres[i % 5] + rng.standard_normal(width) * 0.05 * np.arange(1, width + 1)).astype("f4").tolist(), i % 4 or None) for i in range(n)]
    made += [(500, None, 1), (501, [math.nan] * width, 1), (502, [math.inf] + [0.0] * (width - 1), 2), (503, [None] * width, 3)]
    made += [(504, [], 7), (505, [1.0, -1.0], 7), (506, made[0][1], 8), (3, made[1][1], None)]
    return [(*row, "kept", 0) for row in made]


def usable(table: list[tuple], width: int = 16) -> list[tuple[int, np.ndarray, int | None]]:
    fine = [(i, v, label) for i, v, label, *_ in table if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    return [(i, np.array([*v, *[0.0] * (width - len(v))], "f4").astype(float), label) for i, v, label in fine]


def matrices() -> list[np.ndarray]:
    rng = np.random.default_rng(4)
    turned = lambda values: (q := np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]) @ np.diag(values) @ q.T
    made = [np.eye(5) * 3, turned([7.0] * 6 + [1.0, 2.0, 0.0]), turned(10.0 ** -np.arange(12)), turned(np.linspace(1, 2, 40)), np.array([[4.0]])]
    return [(m + m.T) / 2 for m in made]


@pytest.mark.parametrize("matrix", matrices())
def test_eigenpairs_are_the_largest(matrix):
    all_values = np.linalg.eigvalsh(matrix)[::-1]
    values, vectors = largest_eigenpairs(matrix, 8)
    assert values == pytest.approx(all_values[: len(values)], abs=1e-13 * all_values[0])
    assert len(values) == min(8, (all_values > 1e-12 * all_values[0]).sum())
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * all_values[0]
    for point in (-1.0, 0.55 * all_values[0], 2 * all_values[0]):
        assert count_above(matrix, point) == (all_values > point).sum()


def test_whitened_components(spark):
    table = rows(5)
    x = np.floor(1024 * np.array([v for _, v, _ in usable(table)])).astype(int) + 100_000
    n, covariance = len(x), np.cov(x.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    expected = defaultdict(list)
    for (i, *_), row in zip(usable(table), x, strict=True):
        deviation = sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(0), strict=True))
        expected[i].append((deviation, (row - x.mean(0)) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])))
    found = defaultdict(dict)
    for r in whitened_embeddings(spark.createDataFrame(table, SCHEMA).repartition(3)).collect():
        found[r["vec_id"], r["deviation"]][r["component"]] = r
        assert r["n"] == n
        assert r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum())
    assert sorted(found) == sorted((i, d) for i, known in expected.items() for d, _ in known)
    signs = np.sign([found[1, expected[1][0][0]][c + 1]["whitened"] * expected[1][0][1][c] for c in range(8)])
    for i, known in expected.items():
        for deviation, whitened in known:
            assert [found[i, deviation][c]["whitened"] for c in range(1, 9)] == pytest.approx(list(signs * whitened), abs=1e-9)


def test_whitening_without_variance(spark):
    assert whitened_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitened_embeddings(spark.createDataFrame([(1, [1.0, 2.0], 0, "", 0)] * 3, SCHEMA)).count() == 0
    line = whitened_embeddings(spark.createDataFrame([(i, [float(i), 2.0], 0, "", 0) for i in range(3)], SCHEMA)).collect()
    assert [(r["component"], r["explained"]) for r in line] == [(1, 1.0)] * 3


def test_slices_hold_the_nearest_entry():
    rng = np.random.default_rng(6)
    for entries in (rng.integers(-50, 50, (16, 4)), rng.integers(0, 2, (64, 3)), rng.integers(-9, 9, (1, 2))):
        points = rng.integers(-60, 60, (300, entries.shape[1]))
        distances = np.square(points[:, None] - entries).sum(2)
        book = SlicedCodebook(entries)
        index, least = book.nearest(points)
        assert (index == distances.argmin(1)).all() and (least == distances.min(1)).all()
    fewer = SlicedCodebook(rng.integers(-900, 900, (16, 4)))
    assert np.bitwise_count(fewer.candidates(fewer.entries + 1)).mean() < 12


def plain_codes(table: list[tuple]) -> tuple[list[tuple], list[int]]:
    """Codes and errors by full comparison, and all codebook entries."""
    vectors = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in usable(table)]
    start = sorted(vectors, key=lambda v: v[:2])[:16]
    codes, errors, flat = defaultdict(str), defaultdict(int), []
    for part in range(8):
        cut = [v[2 * part : 2 * part + 2] for _, v, _ in vectors]
        book = [v[2 * part : 2 * part + 2] for _, v, _ in start]
        far = lambda v, entry: sum((a - b) ** 2 for a, b in zip(v, entry, strict=True))
        nearest = lambda v, book: min(range(len(book)), key=lambda k: (far(v, book[k]), k))
        for _ in range(6):
            members = defaultdict(list)
            for v in cut:
                members[nearest(v, book)].append(v)
            book = [[sum(c) // len(c) for c in zip(*members[k], strict=True)] if k in members else entry for k, entry in enumerate(book)]
        for row, v in enumerate(cut):
            codes[row] += f"{nearest(v, book):02x}"
            errors[row] += min(far(v, entry) for entry in book)
        flat += [x for entry in book for x in entry]
    return [(i, codes[row], errors[row], label) for row, (i, _, label) in enumerate(vectors)], flat


def test_codes_are_those_of_full_comparison(spark):
    table = rows(7)
    expected, entries = plain_codes(table)
    vectors = spark.createDataFrame(table, SCHEMA).repartition(3)
    codebooks = learn_codebooks(vectors)
    assert codebooks.ravel().tolist() == entries
    found = encode_vectors(vectors, codebooks)
    assert found.columns == ["vec_id", "label", "n", "code", "error"]
    order = lambda row: tuple(str(x) for x in row)
    assert sorted(((r["vec_id"], r["code"], r["error"], r["label"]) for r in found.collect()), key=order) == sorted(expected, key=order)


def test_few_or_no_vectors(spark):
    for table in ([], rows(8)[120:], rows(8)[:3]):
        vectors = spark.createDataFrame(table, SCHEMA)
        assert encode_vectors(vectors, learn_codebooks(vectors)).count() == len(usable(table))


def test_errors_by_label(spark, tmp_path):
    table = rows(9)
    spark.createDataFrame(table, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    expected, _ = plain_codes(table)
    of_label = defaultdict(int)
    for _, _, error, label in expected:
        of_label[label] += error
    found = queries.embedding_codes(spark, str(tmp_path)).collect()
    assert sorted((r["vec_id"], r["code"], r["error"], r["label_error"]) for r in found) == sorted((i, c, e, of_label[label]) for i, c, e, label in expected)
    assert {len(r["codebooks_sha256"]) for r in found} == {64}
