"""Near vectors of few dimensions against comparing all pairs."""

import numpy as np
import pytest

from meterline.llm.embedding_dedup import near_vectors


@pytest.mark.parametrize("size", [1, 4, 9])
def test_short_vectors_equal_all_pairs(spark, size):
    vectors = np.random.default_rng(size).standard_normal((150, size))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    reach = near.copy()
    while ((wider := reach @ near) != reach).any():
        reach = wider
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    found = near_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label long")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (near[i].sum() - 1, reach[i].argmax()) for i in range(len(rows))}
