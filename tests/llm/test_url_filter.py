"""Tests for URL rules on hand-written cases and propagated scores against the exact solution."""

import random
from collections import defaultdict
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest

from kinrank.llm import queries, recipe
from kinrank.llm.url_filter import (
    PropagationConfig,
    UrlRule,
    extract_host_links,
    host_scores,
    classify_urls,
)
from tests.helpers import assert_same_rows, data_dir, fetch, get_physical_plan
from tests.llm.corpus import table, with_conflicting_columns


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def test_rule_matching_and_edge_case_rows(spark):
    cases = {
        "https://M.Example.ORG/es/x?q#f": (
            "m.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.org?x=/y": ("a.org", "", None, "allow"),
        "x://com/de/\n://b/": ("com", "/de/\n://b/", "com/de/", "block"),
        "://Ä.net/" + "p" * 100_000: ("Ä.net", "/" + "p" * 100_000, None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [
        (None, url, html) for url in cases for html in (None, "", "", "<a " * 100_000)
    ]
    classified_df = classify_urls(
        with_conflicting_columns(make_pages_df(spark, rows), "host", "verdict"),
        recipe.URL_RULES,
    )
    assert_same_rows(
        [row[1:5] for row in classified_df.collect()],
        [cases[url] for _, url, _ in rows],
    )
    assert "Python" not in get_physical_plan(classified_df)


def test_extracts_links_between_hosts(spark):
    html = """<A class=x HREF='HTTP://B.test/x'><a href="//c.test"><a href=https://d.test>
        <a href="/local"><a href="http://a.test/self"><a data-href="http://no.test">
        <!-- <a href="http://no.test"> --><script>'<a href="http://no.test">'</script>"""
    links_df = extract_host_links(
        make_pages_df(spark, [(1, "http://a.test/", html)] * 2 + [(2, None, html)])
    )
    assert_same_rows(links_df.collect(), [("a.test", f"{name}.test") for name in "bcd"])


def test_trust_propagates_forward_and_distrust_backward(spark):
    links = {
        "good": ["endorsed"],
        "endorsed": [],
        "bad": ["victim"],
        "victim": [],
        "farm": ["bad"],
        "feeder": ["farm"],
        "loner": [],
    }
    rows = [
        (
            n,
            f"http://{host}.test/",
            "".join(f'<a href="http://{dst}.test">' for dst in links[host]),
        )
        for n, host in enumerate(links)
    ]
    rules = [UrlRule("allow", "good.test"), UrlRule("block", "bad.test")]
    classified_rows = classify_urls(make_pages_df(spark, rows), rules).collect()
    assert {r.host[:-5] for r in classified_rows if r.verdict == "block"} == {
        "bad",
        "farm",
        "feeder",
    }
    assert {r.host[:-5] for r in classified_rows if r.trust} == {"good", "endorsed"}


def test_aggregates_small_scores_after_high_fan_out(spark):
    farms, fans = ([f"{name}{n}" for n in range(250)] for name in ("farm", "fan"))
    links = {"bad": [], "feeder": farms, "good": fans, "endorsed": []}
    links |= dict.fromkeys(farms, ["bad"]) | dict.fromkeys(fans, ["endorsed"])
    rows = [
        (
            n,
            f"http://{host}.test/",
            "".join(f'<a href="http://{dst}.test">' for dst in links[host]),
        )
        for n, host in enumerate(links)
    ]
    rules = [UrlRule("allow", "good.test"), UrlRule("block", "bad.test")]
    results_by_host = {
        row.host[:-5]: row
        for row in classify_urls(make_pages_df(spark, rows), rules).collect()
    }
    assert results_by_host["feeder"].distrust == pytest.approx(0.15 * 0.85**2)
    assert results_by_host["endorsed"].trust == pytest.approx(0.15 * 0.85**2)
    assert results_by_host["feeder"].verdict == "block"


def test_residual_on_cyclic_graph_is_well_below_margin(spark):
    edges = [edge for n in range(250) for edge in (("hub", str(n)), (str(n), "hub"))]
    seeds = [("hub", 0.0, 1.0)]
    scores = host_scores(
        table(spark, edges, origin=pa.string(), destination=pa.string()),
        table(
            spark, seeds, host=pa.string(), trust=pa.float64(), distrust=pa.float64()
        ),
    ).collect()
    # The graph has no dangling nodes, so the exact scores sum to the seed score.
    assert (
        0 <= 1 - sum(row.distrust for row in scores) < PropagationConfig().margin / 100
    )


def test_scores_match_exact_pagerank_on_graph_with_hub(spark_at_scale):
    rng, num_hosts = random.Random(1), 40
    edges = {
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(120)
    }
    seeds = [(str(n), float(n % 5 == 0), (n % 7 == 1) / 2) for n in range(num_hosts)]
    scores = host_scores(
        table(
            spark_at_scale,
            [tuple(map(str, edge)) for edge in edges],
            origin=pa.string(),
            destination=pa.string(),
        ),
        table(
            spark_at_scale,
            seeds,
            host=pa.string(),
            trust=pa.float64(),
            distrust=pa.float64(),
        ),
        PropagationConfig(damping=0.2, tolerance=1e-3),
    ).collect()
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    for column, matrix in [(1, adjacency), (2, adjacency.T)]:
        transition = matrix.T / np.maximum(matrix.sum(axis=1), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - 0.2 * transition, [0.8 * seed[column] for seed in seeds]
        )
        actual = {int(row.host): row[column] for row in scores}
        assert (
            np.abs(expected - [actual.get(n, 0) for n in range(num_hosts)]).max() < 1e-3
        )


def test_empty_table_and_no_rules(spark):
    assert classify_urls(make_pages_df(spark, []), []).collect() == []


def test_report_on_sample_pages(spark):
    rule_results = []
    votes_by_host = defaultdict(list)
    for page_id, url in fetch(data_dir("sf0.01"), "SELECT page_id, url FROM pages"):
        _, host, path, *_ = urlsplit(url)
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in recipe.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule, verdict = max(
            matching_rules, key=lambda match: len(match[0]), default=(None, None)
        )
        rule_results.append((page_id, host, path, rule, verdict))
        votes_by_host[host].append({"block": 1, "allow": -1, None: 0}[verdict])
    # The sample pages have no cross-host links, so each host's scores depend only on its own pages.
    blocked_hosts = {
        host for host, votes in votes_by_host.items() if 0.15 * np.mean(votes) > 0.02
    }
    assert_same_rows(
        [row[:5] for row in queries.url_verdicts(spark, data_dir("sf0.01")).collect()],
        [
            (*row, verdict or ("block" if row[1] in blocked_hosts else "allow"))
            for *row, verdict in rule_results
        ],
    )
