import numpy as np

from ipmlens.llm.topk import top_k


def test_equals_brute_force_with_ties_and_bad_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.normal(0, 0.2, 8).tolist() for i in range(200)}
    for i in range(40, 60):
        vectors[i] = vectors[0]
    bad = {300: None, 301: [None] * 8, 302: [float("nan")] * 8, 303: [float("inf")] + [0.0] * 7}
    table = spark.createDataFrame(list({**vectors, **bad}.items()), "vec_id long, embedding array<float>")
    whole = {i: np.floor(np.float32(v).astype(float) * 256).astype(int) for i, v in vectors.items()}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        order = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(order)]
    for block in (1000, 2):
        got = top_k(table, table.where("vec_id % 50 = 0"), query_block=block).collect()
        assert sorted(map(tuple, got)) == want


def test_few_candidates_and_empty_tables(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [-1.0]), (2, [0.5])], "vec_id long, embedding array<double>")
    got = top_k(table, table.where("vec_id = 0")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 2, 256 * 128), (0, 2, 1, -256 * 256)]
    assert top_k(table, table.limit(0)).collect() == [] and top_k(table.limit(0), table).collect() == []


def test_a_repeated_query_is_asked_once(spark):
    table = spark.createDataFrame([(i, [float(i)]) for i in range(1, 9)], "vec_id long, embedding array<double>")
    again = spark.createDataFrame([(1, [1.0]), (1, [1.0]), (1, [2.0]), (1, None), (1, [None])], table.schema)
    for block in (1000, 1):
        got = sorted(top_k(table, again, query_block=block).collect())
        assert [(r.rank, r.vec_id, r.score) for r in got] == [(n, 9 - n, (9 - n) * 256 * 256) for n in range(1, 6)]
