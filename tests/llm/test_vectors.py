"""Whitening and compression of vectors against plain versions, on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marketlake.llm.vector_codes import compress_vectors, nearest
from marketlake.llm.vectors import on_grid
from marketlake.llm.whitening import leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n string, code int, error string"


def rows_of(seed: int, count: int, size: int):
    """Vectors of unequal variance, with exact copies, a repeated key and unusable rows."""
    draw = np.random.default_rng(seed)
    found = (draw.standard_normal((count, size)) * np.linspace(2, 0.2, size)).astype(np.float32)
    found[count // 2: count // 2 + count // 3] = found[3]
    rows = [(i, [float(x) for x in v], [None, 1, 2][i % 3], "x", 1, "y") for i, v in enumerate(found)]
    rows.append((5, rows[7][1], 1, None, None, None))
    broken = [None, [], [None] * size, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1)]
    return rows, [(1000 + i, v, None, None, None, None) for i, v in enumerate(broken)]


def test_whitening_agrees_with_a_dense_decomposition(spark):
    good, broken = rows_of(1, 300, 24)
    table = on_grid(spark.createDataFrame(good + broken, SCHEMA), "embedding", steps=64, origin=1_000_000)
    found = whiten(table).toPandas()
    x = np.floor(64 * np.array([r[1] for r in good])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    centre = (fit - 1_000_000).mean(0)
    values, axes = np.linalg.eigh(np.cov((fit - 1_000_000).T, bias=True))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    assert len(found) == 16 * len(good) and (found.n == n).all() and found.identity_error.max() < 1e-10
    expected = {}
    for row, whole in zip(good, x):
        whitened = (whole - 1_000_000 - centre) @ axes / np.sqrt(values)
        deviation = sum(int(d) ** 2 for d in n * whole - total)
        for i in range(16):
            expected.setdefault((row[0], i + 1), []).append((deviation, abs(whitened[i]), values[i] / values_sum(fit)))
    for (key, component), part in found.groupby(["vec_id", "component"]):
        got = sorted(zip(part.deviation, part.whitened.abs(), part.explained))
        assert np.allclose(np.array(got, float), np.array(sorted(expected[key, component]), float), rtol=1e-8, atol=1e-8)
        assert [g[0] for g in got] == [e[0] for e in sorted(expected[key, component])]


def values_sum(fit) -> float:
    return np.trace(np.cov((fit - 1_000_000).T, bias=True))


def test_whitening_of_few_or_equal_vectors(spark):
    schema = "vec_id long, embedding array<long>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [4, 4]), (2, [4, 4])], schema)).count() == 0
    line = whiten(spark.createDataFrame([(1, [0, 5]), (2, [2, 5]), (3, [2, 5])], schema)).collect()
    assert sorted((r.vec_id, r.component, abs(round(r.whitened, 9)), r.explained) for r in line) == [
        (1, 1, 1, 1), (2, 1, 1, 1), (3, 1, 1, 1)]
    with pytest.raises(ValueError, match="between 1 and 2 entries"):
        whiten(spark.createDataFrame([(1, [0]), (2, [2, 5])], schema))


def test_deviations_beyond_64_bits_are_null(spark):
    rows = [(1, [0, 0]), (2, [2**33, 1])]
    assert {r.deviation for r in whiten(spark.createDataFrame(rows, "vec_id long, embedding array<long>")).collect()} == {None}


@pytest.mark.parametrize("size, count", [(150, 5), (40, 16), (3, 3)])
def test_search_finds_the_largest_eigenvalues_of_large_matrices(size, count):
    """Also with restarts, close eigenvalues and a repeated one."""
    draw = np.random.default_rng(size)
    values = np.sort(draw.uniform(1, 1.2, size))[::-1].copy()
    values[1] = values[0]
    turn = np.linalg.qr(draw.standard_normal((size, size)))[0]
    matrix = turn * values @ turn.T
    found, axes = leading_eigenpairs(lambda columns: matrix @ columns, size, count)
    assert np.allclose(found, values[:count], rtol=1e-13)
    assert np.abs(matrix @ axes - axes * found).max() < 1e-12
    assert np.allclose(axes.T @ axes, np.eye(count), atol=1e-13)


def test_codes_agree_with_an_exhaustive_search(spark):
    good, broken = rows_of(2, 400, 12)
    table = on_grid(spark.createDataFrame(good + broken, SCHEMA).repartition(3), "embedding", steps=1024)
    codes, books = compress_vectors(table, parts=3, entries=32, rounds=3)
    x = np.floor(1024 * np.array([r[1] for r in good])).astype(np.int64)
    order = sorted(range(len(good)), key=lambda i: (good[i][0], x[i].tolist()))
    parts = x.reshape(len(x), 3, 4)
    plain = parts[order[:32]].transpose(1, 0, 2).copy()

    def assign():
        apart = ((parts.transpose(1, 0, 2)[:, :, None] - plain[:, None]) ** 2).sum(-1)
        return apart.argmin(-1), apart.min(-1)

    for _ in range(3):
        index, _ = assign()
        for p in range(3):
            for e in range(32):
                own = parts[index[p] == e, p]
                if len(own):
                    plain[p, e] = own.sum(0) // len(own)
    index, errors = assign()
    assert (books == plain).all()
    expected = sorted((r[0], bytes(index[:, i].tolist()), int(errors[:, i].sum())) for i, r in enumerate(good))
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in codes.collect()) == expected
    assert codes.columns == ["vec_id", "label", "n", "code", "error"]


def test_nearest_entry_prefers_the_lowest_index():
    draw = random.Random(3)
    entries = np.array([[draw.randint(-3, 3) for _ in range(3)] for _ in range(40)])
    parts = np.array([[draw.randint(-5, 5) for _ in range(3)] for _ in range(500)])
    apart = ((parts[:, None] - entries[None]) ** 2).sum(-1)
    index, distance = nearest(parts, entries)
    assert (index == apart.argmin(1)).all() and (distance == apart.min(1)).all()
    with pytest.raises(ValueError, match="too large"):
        nearest(np.array([[2**40, 0]]), entries[:, :2])


def test_codes_of_an_empty_table(spark):
    codes, books = compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<long>"))
    assert codes.count() == 0 and books.size == 0
