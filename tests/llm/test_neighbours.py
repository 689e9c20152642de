import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm.neighbours import embedding_neighbours, nearest

SCHEMA = "vec_id long, embedding array<float>, vector string, level int, keys int"


def exact(rows, queries, k=10):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], np.float64)
    for q in queries:
        scores = np.sqrt(((vectors - vectors[ids == q][0]) ** 2).sum(1))
        order = [i for i in np.lexsort((ids, scores)) if ids[i] != q][:k]
        yield q, [(int(ids[i]), float(scores[i])) for i in order]


def by_query(frame):
    found = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    return found


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_recall_on_whole_table(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    found = by_query(embedding_neighbours(spark, folder))
    wanted = dict(exact(rows, [i for i, _ in rows if i % 100 == 0]))
    assert found.keys() == wanted.keys() and all(len(v) == 10 for v in found.values())
    hits = [len({i for i, _ in found[q]} & {i for i, _ in w}) / 10 for q, w in wanted.items()]
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize("size", [1, 6, 12, 50])
def test_small_tables_are_searched_whole(spark, size):
    rng = np.random.default_rng(size)
    rows = [(i, np.float32(rng.normal(size=16)).tolist()) for i in range(size)]
    found = by_query(nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 5 == 0))
    for query, wanted in exact(rows, range(0, size, 5)):
        assert [i for i, _ in found.get(query, [])] == [i for i, _ in wanted]


def test_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=3).round(1).tolist()) for i in range(40)] + [(i, [1.0, 2.0, 3.0]) for i in range(100, 160)]
    odd = [(200, None), (201, [0.0] * 3), (202, [1.0, None, 2.0]), (203, [float("nan")] * 3), (204, [float("inf")] * 3),
           (205, [1.0]), (206, [])]
    frame = spark.createDataFrame([(i, v, "x", 1, 2) for i, v in rows + odd + rows[:3]], SCHEMA)
    found = by_query(nearest(frame, F.col("vec_id") % 10 == 0, effort=100.0))
    single = [(i, np.float32(v).tolist()) for i, v in rows]
    for query, wanted in exact(single, [i for i, _ in rows if i % 10 == 0]):
        assert [i for i, _ in found.pop(query)] == [i for i, _ in wanted]
    assert not found
    assert nearest(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0
