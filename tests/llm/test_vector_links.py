"""The range join of vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from urbanflow.llm import vector_links


def links_of_all_pairs(rows: list[tuple], least: float) -> list[tuple]:
    """``(key, number of links, smallest key of the group)`` of each row."""
    def unit(v):
        v = np.array([np.nan if x is None else x for x in v or [0.0]], float)
        if not np.isfinite(v).all() or not v.any():
            return None
        v = v / np.abs(v).max()  # so that tiny components have squares
        return v / np.linalg.norm(v)

    units = [unit(v) for _, v, _ in rows]
    linked = [[i != j and a is not None and b is not None and len(a) == len(b) and rows[i][2] == rows[j][2] is not None
               and a @ b >= least for j, b in enumerate(units)] for i, a in enumerate(units)]
    found = []
    for i, (key, _, _) in enumerate(rows):
        group, more = {i}, [i]
        while more:
            more = [j for k in more for j in range(len(rows)) if linked[k][j] and j not in group]
            group.update(more)
        found.append((key, sum(linked[i]), min([rows[j][0] for j in group if rows[j][0] is not None], default=None)))
    return found


@pytest.mark.parametrize("part_bytes", [vector_links.PART_BYTES, 300])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(vector_links, "PART_BYTES", part_bytes)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 6))
    close = [(centres[i % 12] + rng.normal(scale=0.12, size=6)).tolist() for i in range(150)]
    copies = [close[0]] * 40 + [[2 * x for x in close[1]]] * 3
    vectors = close + copies + rng.normal(size=(60, 6)).tolist() + [[1.0, 2.0], [1.0, 2.1], [1e-200, 2e-200]]
    rows = [(i, v, i % 3 if i < 150 else 0) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [], 1), (902, [0.0] * 6, 1), (903, [1.0, None] * 3, 1), (904, [float("nan")] * 6, 1),
             (905, [float("inf")] + [1.0] * 5, 1), (906, close[3], None), (907, close[3], None), (None, close[4], 1), rows[7]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    found = sorted(map(tuple, vector_links.linked_vectors(table, least_cosine=0.98).collect()), key=str)
    assert found == sorted(links_of_all_pairs(rows, 0.98), key=str)
    assert max(n for _, n, _ in found) > 40


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_links.linked_vectors(empty).collect() == []
