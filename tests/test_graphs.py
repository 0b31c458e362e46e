"""Test the graph operators on long chains, cycles and star graphs."""

from pyspark.sql.functions import expr

from kinrank.operators.graphs import connected_components, follow_links

CHAIN_LENGTH = 700


def test_follow_links_resolves_long_chain_in_logarithmic_iterations(spark):
    links = {node: node - 1 if node else None for node in range(CHAIN_LENGTH)}
    cycles = {-1: -1, -2: -3, -3: -4, -4: -2, -5: -2, -6: -5}
    orphans = {-7: -999, -8: -7, -9: -8}
    nodes_df = spark.createDataFrame(
        list((links | cycles | orphans).items()), "node long, link long"
    )
    chains = follow_links(
        nodes_df.selectExpr("*", "if(node % 300 = 5, node, NULL) AS mark"), ["mark"]
    )

    expected = {
        node: ("rooted", node + 1, node - (node - 5) % 300)
        for node in range(5, CHAIN_LENGTH)
    }
    expected |= {node: ("rooted", node + 1, None) for node in range(5)}
    expected |= dict.fromkeys(cycles, ("loop", None, None))
    expected |= dict.fromkeys(orphans, ("orphan", None, None))
    actual = {
        row.node: (row.outcome, row.length, row.mark) for row in chains.nodes.collect()
    }
    assert actual == expected
    assert len(chains.jumps) == CHAIN_LENGTH.bit_length()

    children_df = nodes_df.filter("node > 0").selectExpr("link AS node", "1L AS below")
    sum_expr = expr("sum(below) AS below")
    totals_df = chains.spread(children_df, lambda df: df.groupBy("node").agg(sum_expr))
    assert dict(totals_df.collect()) == {
        node: CHAIN_LENGTH - 1 - node for node in range(CHAIN_LENGTH - 1)
    }


def test_connected_components_separates_chain_star_and_pair(spark):
    chain = [(f"chain {i}", f"chain {i + 1}") for i in range(200)]
    star = [("star hub", f"star {i}") for i in range(100)]
    edges = [*chain, *star, ("pair ", "pair b")]
    edges_df = spark.createDataFrame(
        edges + [edge[::-1] for edge in edges], ["node", "neighbour"]
    )
    labels = connected_components(edges_df).collect()
    assert len(labels) == 201 + 101 + 2
    assert len({row.component for row in labels}) == 3
    assert all(row.node.split()[0] == row.component.split()[0] for row in labels)
