"""Hard negatives against scoring every pair."""

import numpy as np

from clickpulse.llm import negatives


def test_packed_products_are_exact():
    rng = np.random.default_rng(3)
    for size, top in ((1, 2), (7, 300), (64, 256), (64, 1 << 20), (3, 1 << 30)):
        a, b = rng.integers(-top, top, size=(5, size)), rng.integers(-top, top, size=(11, size))
        assert (negatives.packed_products(a, b) == a @ b.T).all()
    zeros = np.zeros((2, 4), dtype=int)
    assert (negatives.packed_products(zeros, zeros) == 0).all()


def brute_force(rows, is_anchor):
    rows = sorted({(i, label, tuple(w)) for i, label, w in rows if None not in (i, label, w)})
    found = set()
    for anchor, label, weights in filter(lambda row: is_anchor(row[0]), rows):
        ranked = sorted((-int(np.dot(weights, w)), i, other) for i, other, w in rows if i != anchor and len(w) == len(weights))
        for score, positive, _ in [row for row in ranked if row[2] == label][:5]:
            within = [row for row in ranked if row[2] != label and 30 * -score <= 100 * -row[0] <= 90 * -score][:10]
            found |= {(anchor, positive, rank + 1, i, -score, -own) for rank, (own, i, _) in enumerate(within)}
    return found


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "SHARD", 40)
    monkeypatch.setattr(negatives, "BLOCK", 6)
    monkeypatch.setattr(negatives, "AT_ONCE", 4)
    rng = np.random.default_rng(4)
    rows = [(n, int(rng.integers(3)), rng.integers(-3, 5, size=5).tolist()) for n in range(160)]
    rows += [rows[10], (160, None, [1] * 5), (170, 1, None), (180, 1, [2, 3]), (181, 1, [2, 2]), (182, 0, [1, 1]), (190, 7, [1] * 5)]
    table = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, label int, weights array<long>, rank int")
    got = [tuple(row) for row in negatives.hard_negatives(table, table.where("vec_id % 10 = 0")).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, lambda i: i % 10 == 0)
    assert negatives.hard_negatives(table.limit(0), table.limit(0)).count() == 0


def test_broken_vectors_have_no_steps(spark):
    vectors = spark.createDataFrame([(1, [0.5, -0.001]), (2, [float("nan"), 1.0]), (3, None), (4, [None, 1.0]), (5, [])],
                                    "vec_id long, embedding array<float>")
    got = vectors.select("vec_id", negatives.whole_steps(vectors["embedding"])).collect()
    assert [row[1] for row in got] == [[128, -1], None, None, None, None]
