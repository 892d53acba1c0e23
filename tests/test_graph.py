"""Tests for connected components and shortest paths against a plain Python breadth-first search."""

import random
from collections import defaultdict

import pytest

from tests.support import assert_same_rows, collect_sorted_rows
from txnrisk.operators import graph
from txnrisk.schemas import LONG, TEXT, build_schema
from txnrisk.sources import files
from txnrisk.sources.tables import create_local_dataframe
from txnrisk.workspace import get_shared_folder

MEMBERSHIPS = build_schema(node=LONG, group=TEXT)


def make_skewed_memberships(chain_length: int) -> list[tuple]:
    """Build a randomly ordered chain, one skewed group with a third of the nodes, and some small groups."""
    rng = random.Random(8)
    nodes = rng.sample(range(-200, 400), 600)
    chain = [
        (nodes[link + offset], f"link {link}")
        for link in range(chain_length)
        for offset in (0, 1)
    ]
    skewed_group = [(node, "kiosk") for node in nodes[400:]]
    return sorted(
        {
            *chain,
            *skewed_group,
            *(
                (rng.choice(nodes[250:420]), f"home {rng.randrange(80)}")
                for _ in range(90)
            ),
        }
    )


def distances_from(source: int, memberships: list[tuple]) -> dict[int, int]:
    nodes_by_group = defaultdict(set)
    for node, group in memberships:
        nodes_by_group[group].add(node)
    distances, frontier, hops = {}, {source}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier = (
            set().union(
                *(nodes for nodes in nodes_by_group.values() if nodes & frontier)
            )
            - distances.keys()
        )
        hops += 1
    return distances


def test_connected_components_handles_long_chain_and_skewed_group(spark):
    memberships = make_skewed_memberships(chain_length=120)
    component_ids = {
        node: min(distances_from(node, memberships))
        for node in {node for node, _ in memberships}
    }
    result_df = graph.connected_components(
        create_local_dataframe(spark, memberships, MEMBERSHIPS)
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [pair for pair in component_ids.items() if pair[0] != pair[1]],
    )


@pytest.mark.parametrize("source_count", [0, 60])
def test_nearest_sources_picks_fewest_hops_then_lowest_id(spark, source_count):
    memberships = make_skewed_memberships(chain_length=8)
    sources = random.Random(9).sample(range(-200, 400), source_count)
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, hops in distances_from(source, memberships).items():
            candidates_by_node[node].append((hops, source))

    result_df = graph.nearest_sources(
        create_local_dataframe(spark, memberships, MEMBERSHIPS),
        create_local_dataframe(spark, zip(sources), build_schema(node=LONG)),
    )

    assert_same_rows(
        collect_sorted_rows(result_df),
        [(node, *min(candidates)) for node, candidates in candidates_by_node.items()],
    )


def test_graph_searches_clean_up_intermediate_files(spark):
    memberships_df = create_local_dataframe(
        spark, make_skewed_memberships(4), MEMBERSHIPS
    )
    shared_dir = get_shared_folder(spark)
    initial_entry_count = len(files.list_folder(spark, shared_dir))
    sources_df = memberships_df.filter("node < 0").select("node").distinct()
    results = [
        graph.connected_components(memberships_df),
        graph.nearest_sources(memberships_df, sources_df),
    ]
    assert len(files.list_folder(spark, shared_dir)) == initial_entry_count + 2 and all(
        result.count() for result in results
    )
