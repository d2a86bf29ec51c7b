"""Connected components on shapes that need many steps or have ties."""

import random

from shelfscan.operators.graph import connected_components


def labels(spark, nodes, edges):
    frame = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                                 spark.createDataFrame(edges, "src string, dst string"))
    return {r.node: r.label for r in frame.collect()}


def test_long_shuffled_chain_is_one_family(spark):
    codes = [f"{i:04d}" for i in range(400)]
    chain = codes[:]
    random.Random(5).shuffle(chain)
    found = labels(spark, codes + ["9999"], list(zip(chain, chain[1:])))
    assert {found[c] for c in codes} == {"0000"}
    assert found["9999"] == "9999"


def test_repeated_links_self_links_and_no_links(spark):
    found = labels(spark, ["a", "b", "c"], [("b", "a"), ("a", "b"), ("b", "a"), ("c", "c")])
    assert found == {"a": "a", "b": "a", "c": "c"}
    assert labels(spark, ["x"], []) == {"x": "x"}
