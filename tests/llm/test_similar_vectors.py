import numpy as np
import pytest

from payforge.llm import similar_vectors
from payforge.llm.similar_vectors import linked_vectors


def brute_force(rows):
    valid = {k: np.array(v, dtype=float) for k, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    near = lambda x, y: len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.9
    links = {k: {j for j in valid if j != k and k in valid and near(valid[k], valid[j])} for k, _ in rows}
    least = {k: k for k in links}
    for _ in links:
        new = {k: min([least[k], *(least[j] for j in js)]) for k, js in links.items()}
        if new == least:
            break
        least = new
    return {k: (len(links[k]), least[k]) for k in links}


@pytest.mark.parametrize("tile", [40, 8192])
def test_links_and_components_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(similar_vectors, "TILE_BYTES", tile * 8 * 8)
    monkeypatch.setattr(similar_vectors, "BLOCK", 1000)
    monkeypatch.setattr(similar_vectors, "SAMPLE", 60)
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=8) for _ in range(60)]
    for spread in (0.02, 0.1, 0.3, 0.6):  # tight and loose groups
        middle = rng.normal(size=8)
        vectors += [middle / np.linalg.norm(middle) + spread * rng.normal(size=8) / 3 for _ in range(60)]
    vectors += [vectors[5]] * 50 + [-vectors[5], 1e-3 * vectors[5]]
    rows = [(int(k), [float(np.float32(x)) for x in v]) for k, v in zip(rng.permutation(len(vectors)) * 3, vectors)]
    nan, inf = float("nan"), float("inf")
    rows += [(5001 + i, v) for i, v in enumerate([None, [], [0.0] * 8, [nan] * 8, [1.0, inf] * 4, [1.0, None] * 4, [1.0, 2.0], [2.0, 4.0]])]
    df = spark.createDataFrame([(k, v, "x") for k, v in rows], "vec_id long, embedding array<float>, n_links string").repartition(3)
    got = {r.vec_id: r for r in linked_vectors(df).collect()}
    assert {k: (r.n_links, r.component_id) for k, r in got.items()} == brute_force(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_no_usable_vector(spark):
    df = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, linked_vectors(df).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert linked_vectors(df.limit(0)).isEmpty()
