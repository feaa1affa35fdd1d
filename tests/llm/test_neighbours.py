import numpy as np

from airpicture.llm import neighbours


def test_neighbours_against_brute_force(spark):
    chance = np.random.default_rng(9)
    vectors = chance.normal(size=(900, 12)).astype(np.float32)
    vectors[100:140] = vectors[0]  # equal vectors: the smaller id wins
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12), (904, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 10 = 0"), shard_rows=300).collect()
    exact = vectors.astype(float)
    unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 900, 10):
        scores = unit @ unit[query]
        scores[query] = -2
        best = np.lexsort((np.arange(900), -np.round(scores, 12)))[:5].tolist()
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
        assert np.allclose([s for _, _, s in mine], scores[[i for _, i, _ in mine]])
        hits += len(set(best) & {i for _, i, _ in mine})
    assert hits >= 0.97 * 5 * 90
    assert max(r.query_id for r in found) < 900


def test_repeated_rows_take_no_places(spark):
    chance = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(chance.normal(size=(40, 6)))]
    once = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    twice = once.unionByName(once)
    answers = [sorted(map(tuple, neighbours.nearest(t, t.where("vec_id % 10 = 0")).collect())) for t in (once, twice)]
    assert answers[0] == answers[1] and len(answers[0]) == 20


def test_query_blocks_are_not_gathered_on_the_driver(spark):
    rows = [(i, [float(i % 7 + 1), float(i)]) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    plan = neighbours.nearest(table, table.where("vec_id % 10 = 0"), shard_rows=50)._jdf.queryExecution().toString()
    assert "BroadcastExchange" not in plan
