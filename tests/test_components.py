import random

from dropwise.operators.components import connected_components


def test_long_chains_and_stars_are_one_component(spark):
    chain = [(i, i + 1) for i in range(300)]
    random.Random(1).shuffle(chain)
    star = [(1000 + i, 1000) for i in range(1, 200)]
    edges = spark.createDataFrame(chain + star + [(5000, 5000), (None, 7), (9001, 9000)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(301), 0), **dict.fromkeys(range(1000, 1200), 1000), 9000: 9000, 9001: 9000}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
