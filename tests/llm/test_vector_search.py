"""Largest inner products against all products."""

import random

import pytest

from chirpline.llm.vector_search import largest_products


@pytest.mark.parametrize("scale,bucket", [(64, 4096), (3, 16), (2**26, 64)])
def test_equals_all_products(spark, scale, bucket):
    draw = random.Random(bucket)
    centres = [[draw.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    rows = []
    for i in range(400):
        centre, stretch = draw.choice(centres), draw.choice([0.2, 1, 1, 5])
        rows.append((i, [int(scale * stretch * (x + draw.gauss(0, 0.1))) for x in centre]))
    rows += [(i, rows[0][1]) for i in range(400, 470)] + [(500, [0] * 12), (501, [1, 2]), (502, [3, 4]), (503, [])]
    odd = [(600, None), (None, [1] * 12), (601, [None] + [1] * 11)]
    vectors = spark.createDataFrame(rows + odd, "id long, vector array<long>")
    found = largest_products(vectors.where("id % 5 = 0 or id > 499"), vectors, 7, bucket).collect()
    expected = set()
    for q, own in rows:
        if q % 5 == 0 or q > 499:
            scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in rows if i != q and len(v) == len(own))
            expected |= {(q, rank, i, min(-s, 2**63 - 1)) for rank, (s, i) in enumerate(scores[:7], 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_empty_tables(spark):
    vectors = spark.createDataFrame([(1, [1, 2]), (2, [1, 2])], "id long, vector array<long>")
    assert largest_products(vectors.limit(0), vectors).count() == 0
    assert largest_products(vectors, vectors.limit(0)).count() == 0


def test_repeated_ids(spark):
    """Copies count once; other vectors of the same id are results of their own, and join in as queries."""
    rows = [(1, [3, 0]), (1, [3, 0]), (2, [2, 1]), (2, [2, 1]), (2, [1, 9]), (3, [1, 1])] * 3
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    found = largest_products(vectors.where("id < 3"), vectors, 3)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 6), (1, 2, 2, 3), (1, 3, 3, 3), (2, 1, 3, 10), (2, 2, 1, 6), (2, 3, 1, 3)]


def test_spreads_without_broadcasts(spark):
    """With every join a shuffle, the buckets of one dimension meet the queries in several tasks, with the same results."""
    rows = [(i, [i % 91 - 45, i % 17, i % 5]) for i in range(3000)]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    queries = vectors.where("id % 100 = 0")
    expected = sorted(map(tuple, largest_products(queries, vectors, 5, 64).collect()))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        result = largest_products(queries, vectors, 5, 64)
        assert sorted(map(tuple, result.collect())) == expected
        plan = result._jdf.queryExecution().executedPlan().toString()
        seen = [line for line in plan.splitlines() if "SortMergeJoin" in line or "ShuffledHashJoin" in line]
        assert seen and all("deal" in line for line in seen)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_copies_of_queries_stay_off_the_driver(spark):
    """However small the files look, the copied blocks of queries are not broadcast."""
    vectors = spark.createDataFrame([(i, [i % 91 - 45, i % 17]) for i in range(300)], "id long, vector array<long>")
    plan = largest_products(vectors.where("id % 20 = 0"), vectors, 5, 64)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
