"""Links of embeddings where most have none, against brute force."""

import numpy as np

from meterline.llm import similar_vectors


def test_isolated_pairs_are_found_beside_a_large_family(spark):
    rng = np.random.default_rng(3)
    single = rng.normal(size=(1000, 32))
    aside = rng.normal(size=single.shape)
    aside -= single * (np.sum(aside * single, axis=1) / np.sum(single**2, axis=1))[:, None]
    # The second vector of each pair lies at a cosine of 0.951.
    aside *= (np.tan(np.arccos(0.951)) * np.linalg.norm(single, axis=1) / np.linalg.norm(aside, axis=1))[:, None]
    vectors = np.concatenate((single, single + aside, rng.normal(size=32) + rng.normal(size=(400, 32)) * 0.05))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors.link_vectors(rows).collect()}
    assert [found[i][0] for i in range(2400)] == ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()
    assert all(found[i][1] == found[i + 1000][1] == i for i in range(1000))


def test_a_longer_vector_affects_only_itself(spark):
    vectors = [[1.0, 0.0], [1.0, 0.01], [1.0, 0.0, 0.0], [1.0, 0.01, 0.0], [1.0, 0.0, 0.0, 0.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors.link_vectors(rows).collect()}
    assert found == {0: (1, 0), 1: (1, 0), 2: (1, 2), 3: (1, 2), 4: (0, 4)}
