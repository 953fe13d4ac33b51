"""Tests that connected components of players match a naive reference, even for long chains."""

import random
from collections import Counter, defaultdict

import pytest

from matchcast.operators.components import connected_components
from matchcast.plans.crawl_starts import PROPOSALS, propose_crawl_starts
from matchcast.schemas import LONG, record
from matchcast.sources.literals import create_local_df
from matchcast.sources.table import Table
from tests import by_hand
from tests.support import assert_rows_equal, select_columns, read_input_rows


def compute_expected_groups(cliques):
    groups = {}
    for clique in cliques:
        merged = set(clique).union(*(groups.get(member, ()) for member in clique))
        groups |= dict.fromkeys(merged, merged)
    return groups


def test_connected_components_handles_long_chain_hub_and_cycles(spark):
    nodes = random.Random(1).sample(range(1000), 1000)
    edges = [
        *zip(nodes[:300], nodes[1:301]),
        *((nodes[-1], node) for node in nodes[400:]),
    ]
    edges += [
        (nodes[350], nodes[350]),
        (nodes[351], nodes[352]),
        (nodes[352], nodes[351]),
    ]
    component_ids = {
        node: min(group) for node, group in compute_expected_groups(edges).items()
    }
    components_df = connected_components(
        create_local_df(spark, edges, record(one=LONG, other=LONG))
    )
    assert sorted(components_df.collect()) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_proposes_player_with_most_pending_matches_per_unseeded_group(
    request, tmp_path, tables
):
    dataset = request.getfixturevalue(tables)
    seed_players = set(
        by_hand.resolve_seed_players(
            read_input_rows(dataset, "crawl_starts"),
            read_input_rows(dataset, "accounts"),
        )
    )
    stored_match_ids = {
        row["match_id"] for row in read_input_rows(dataset, "ranked_matches")
    }
    pending_match_players = defaultdict(set)
    for puuid, games in by_hand.get_recent_matches(
        read_input_rows(dataset, "match_payloads"), 10**9
    ).items():
        for game in games:
            header = game["gameCreation"], game["gameDuration"], game["gameVersion"]
            if (
                game["queueId"] == 420
                and None not in header
                and game["id"] not in stored_match_ids
            ):
                pending_match_players[game["id"]].add(puuid)
    pending_counts = Counter(
        puuid for players in pending_match_players.values() for puuid in players
    )
    expected = []
    for group in map(
        set,
        {
            frozenset(group)
            for group in compute_expected_groups(
                pending_match_players.values()
            ).values()
        },
    ):
        proposed_seed = (
            None
            if group & seed_players
            else min(group, key=lambda player: (-pending_counts[player], player))
        )
        group_fields = {
            "group_id": min(group),
            "group_players": len(group),
            "group_matches": sum(
                players <= group for players in pending_match_players.values()
            ),
            "has_start": proposed_seed is None,
        }
        expected += [
            {
                "puuid": player,
                "n_open": pending_counts[player],
                "proposed": player == proposed_seed,
            }
            | group_fields
            for player in group
        ]
    inputs = (
        dataset.crawl_starts,
        dataset.accounts,
        dataset.match_payloads,
        dataset.ranked_matches,
    )
    assert_rows_equal(propose_crawl_starts(*inputs, tmp_path), expected)
    expected_proposals = select_columns(
        [row for row in expected if row["proposed"]], *PROPOSALS.schema.names
    )
    assert_rows_equal(
        Table(dataset.spark, tmp_path, PROPOSALS).read(), expected_proposals
    )
