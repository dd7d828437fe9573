"""Near-duplicate vectors against a comparison of all pairs, over made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tickwell.llm.spherical_caps import cap_codes, near_vectors

SCHEMA = "vec_id long, embedding array<double>, node int, x string"


def around(rng, centre: np.ndarray, n: int, spread: float) -> np.ndarray:
    return centre + spread * rng.normal(size=(n, len(centre))) / np.sqrt(len(centre))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(8)
    strangers, centres = rng.normal(size=(300, 24)), rng.normal(size=(3, 24))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    tight, loose, pairs = around(rng, centres[0], 150, 0.1), around(rng, centres[1], 40, 0.33), around(rng, strangers[0], 2, 0.2)
    vectors = np.concatenate([strangers, tight, loose, pairs, 1e200 * tight[:2], 1e-200 * tight[2:3], tight[:1], tight[:1]])
    vectors = vectors[rng.permutation(len(vectors))]
    made = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)]
    odd = [(900, None, 1, "x"), (901, [0.0] * 24, 1, "x"), (902, [], 1, "x"), (903, [None] * 24, 1, "x"), (904, [float("nan")] * 24, 1, "x")]
    odd += [(905, [1.0, 2.0], 1, "x"), (906, [1.0, 2.0], 1, "x"), (907, [3.0], 1, "x"), (None, tight[5].tolist(), 1, "x"), (None, None, 1, "x"), made[7], made[7]]
    return made + odd


def all_pairs(rows: list[tuple], cosine: float) -> list[tuple]:
    links: list[list[int]] = [[] for _ in rows]
    sound = [bool(v) and all(c is not None and np.isfinite(c) for c in v) and any(v) for _, v, *_ in rows]
    units = [np.array(v) / max(map(abs, v)) if s else None for (_, v, *_), s in zip(rows, sound, strict=True)]
    units = [u if u is None else u / np.linalg.norm(u) for u in units]
    for i, one in enumerate(units):
        links[i] = [j for j, other in enumerate(units) if i != j and one is not None and other is not None and len(one) == len(other) and one @ other >= cosine]
    group: dict[int, int] = {}
    for start in range(len(rows)):
        waiting = [start]
        while waiting:
            at = waiting.pop()
            if at not in group:
                group[at] = start
                waiting += links[at]
    least: dict[int, int | None] = {}
    for i, g in group.items():
        ids = [x for x in (least.get(g), rows[i][0]) if x is not None]
        least[g] = min(ids) if ids else None
    return sorted(((rows[i][0], len(links[i]), least[group[i]], rows[i][0] == least[group[i]]) for i in range(len(rows))), key=str)


@pytest.mark.parametrize("cosine", [0.9, 0.8])
def test_matches_all_pairs(spark, rows, cosine):
    found = near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), cosine, recall=0.9999)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == all_pairs(rows, cosine)


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_codes_list_exactly_the_filters_passed():
    rng = np.random.default_rng(2)
    code = cap_codes(100_000, 16, 0.9, 0.5)[0]
    units = rng.normal(size=(20, 16))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    one, other = (units @ block for block in code.blocks)
    sums = (one[:, :, None] + other[:, None, :]).reshape(len(units), -1)
    assert {tuple(p) for p in np.argwhere(sums >= code.height)} == set(zip(*(x.tolist() for x in code.passed(units)), strict=True))
