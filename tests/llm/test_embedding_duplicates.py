"""Vector links against a comparison of all pairs."""

import numpy as np

from sitewright.llm import embedding_duplicates
from sitewright.llm.embedding_duplicates import embedding_components, link_vectors
from sitewright.llm.tables import read_table
from tests.conftest import sf_dir


def plain(vectors):
    good = {i: np.array(v, float) for i, v in vectors.items() if v and None not in v}
    good = {i: v / np.linalg.norm(v) for i, v in good.items() if np.isfinite(v).all() and v.any()}
    ids = sorted(good)
    near = np.array([good[i] for i in ids]) @ np.array([good[i] for i in ids]).T >= 0.95
    component = np.arange(len(ids))
    while True:
        least = np.where(near, component, len(ids)).min(1)
        if (least == component).all():
            break
        component = least
    out = {i: (i, 0, i, True) for i in vectors}
    for n, i in enumerate(ids):
        out[i] = (i, int(near[n].sum()) - 1, ids[component[n]], component[n] == n)
    return set(out.values())


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_embeddings(spark):
    table = read_table(spark, sf_dir("0.1"), "embeddings")
    assert rows(embedding_components(spark, sf_dir("0.1"))) == plain({r.vec_id: r.embedding for r in table.collect()})


def test_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", 7)  # components of several blocks
    random = np.random.default_rng(2)
    centre = random.standard_normal(8)
    vectors = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] + [1.0] * 7, [float("inf")] * 8]
    vectors += [(centre + 0.1 * random.standard_normal(8)).tolist() for _ in range(40)]
    vectors += [centre.tolist()] * 5 + [(-3 * centre).tolist()] * 2 + random.standard_normal((60, 8)).tolist()
    vectors = dict(enumerate(vectors, 3))
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], "vec_id long, embedding array<double>, id int")
    assert rows(link_vectors(table)) == plain(vectors)
    assert link_vectors(table.limit(0)).count() == 0
    assert rows(link_vectors(table.where("vec_id = 3"))) == {(3, 0, 3, True)}


def test_tight_groups_with_links_between_them(spark):
    # each vector has more links inside its group than its list holds; links also join the two groups
    random = np.random.default_rng(5)
    a, b, *_ = np.linalg.qr(random.standard_normal((64, 2)))[0].T
    centres = [a, 0.965 * a + (1 - 0.965 ** 2) ** 0.5 * b]
    vectors = [(centre + 0.007 * random.standard_normal(64)).tolist() for centre in centres for _ in range(30)]
    vectors = dict(enumerate(vectors + random.standard_normal((50, 64)).tolist()))
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    expected = plain(vectors)
    assert {component for i, _, component, _ in expected if i < 60} == {0}
    assert rows(link_vectors(table)) == expected


def test_pairs_beside_a_large_group(spark, monkeypatch):
    # the group brings 99 % of all links; small groups of compared vectors miss many of the pairs at first
    monkeypatch.setattr(embedding_duplicates, "GROUP", 4)
    monkeypatch.setattr(embedding_duplicates, "PLANES", 1)
    random = np.random.default_rng(6)
    centre, others = random.standard_normal(64), random.standard_normal((50, 64))
    vectors = [centre + 0.05 * random.standard_normal(64) for _ in range(100)]
    vectors += [vector + 0.2 * random.standard_normal(64) for vector in others for _ in range(2)]
    vectors = {i: vector.tolist() for i, vector in enumerate(vectors)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    assert rows(link_vectors(table)) == plain(vectors)
