import numpy as np
from pyspark.sql import functions as F

from rulestream.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_recall_and_exact_scores(spark):
    r = np.random.default_rng(7)
    x = r.normal(size=(1500, 16)).astype(np.float32)
    x[200:500] = x[200]  # many equal vectors
    rows = [(k, v.tolist(), "clash") for k, v in enumerate(x)]
    rows += [(5000, None, ""), (5020, [0.0] * 16, ""), (5040, [float("nan")] * 16, ""), (5060, [None] * 16, ""), (None, [1.0] * 16, "")]
    found = nearest(spark.createDataFrame(rows, SCHEMA), F.col("id") % 20 == 0, k=10).collect()
    x = x.astype(float)
    hits = 0
    for q in range(0, 1500, 20):
        own = sorted((f for f in found if f.query_id == q), key=lambda f: f.rank)
        scores = x @ x[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -np.round(scores, 9)))[:10]
        hits += len(set(best.tolist()) & {f.vec_id for f in own})
        assert [f.rank for f in own] == list(range(1, 11))
        assert [(-f.score, f.vec_id) for f in own] == sorted((-f.score, f.vec_id) for f in own)
    assert len(found) == 750 and hits >= 0.9 * 750


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0], ""), (1, [2.0, 1.0], "")], SCHEMA)
    assert [tuple(r) for r in nearest(one, F.col("id") % 20 == 0).collect()] == [(0, 1, 1, 4.0)]
    assert nearest(one.limit(0), F.col("id") % 20 == 0).count() == 0
