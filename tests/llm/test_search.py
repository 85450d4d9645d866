import numpy as np

from routelens.llm import search


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 24)).round(1)
    vectors[700:900] = vectors[700]  # a large group of ties
    vectors[:, 3] *= 40  # one term outweighs the others
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [None] * 24), (2040, [float("nan")] * 24), (2060, [float("inf")] * 24), (2080, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)
    table = table.select("vec_id", search.integer_vector(table["embedding"]).alias("vector"))
    got = search.top_k(table, table.where("vec_id % 20 = 0"), 20).collect()
    whole = np.floor(vectors * 64).astype(np.int64)
    wanted = set()
    for q in range(0, 1500, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:20]
        wanted |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in got} == wanted and len(got) == len(wanted)


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (2, [1])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in search.top_k(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 11)]
    assert search.top_k(table.where("false"), table.where("false")).count() == 0


def test_blocks_are_searched_separately_and_merged(spark, monkeypatch):
    monkeypatch.setattr(search, "CANDIDATES", 7)
    monkeypatch.setattr(search, "QUERIES", 3)
    table = spark.createDataFrame([(i, [i % 11, -i % 7]) for i in range(100)], "vec_id long, vector array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in search.top_k(table, table, 5).collect()}
    for q in range(100):
        scores = sorted((-(q % 11) * (i % 11) - (-q % 7) * (-i % 7), i) for i in range(100) if i != q)
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in scores[:5]]


def test_many_vector_lengths_and_repeated_queries(spark):
    rows = [(2 * n + i, [n] * n) for n in range(1, 1100) for i in (0, 1)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {r.query_id: (r.vec_id, r["rank"]) for r in search.top_k(table, table).collect()}
    assert found == {i: (i ^ 1, 1) for i, _ in rows}
    small = spark.createDataFrame([(i, [i, 1]) for i in range(9)], "vec_id long, vector array<long>")
    asked = small.where("vec_id = 3")
    got = search.top_k(small, asked.union(asked).union(asked), 5).collect()
    assert [(r["rank"], r.vec_id) for r in got] == [(1, 8), (2, 7), (3, 6), (4, 5), (5, 4)]
