"""Test SimHash fingerprints, tiled Hamming search and connected components against brute force."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from gaugelake.llm import queries
from gaugelake.llm.dedup import hamming_tiles, simhash
from gaugelake.llm.dedup.components import connected_components
from gaugelake.sources.literals import literal_table
from tests.comparing import sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import collect_sorted_by_id, create_text_df, prose


def clustered_fingerprints(seed):
    """Generate signed 64-bit fingerprints, about a third within a few bits of one cluster centre."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    centres += [centres[-1]] * 20
    bit_flips = (rng.sample(range(64), rng.randint(0, 3)) for _ in range(900))
    values = {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    return {value - (value >> 63 << 64) for value in values}


def test_fingerprints_and_components_match_brute_force(spark, odd):
    fingerprints = list(map(brute_force.fingerprint, odd.column("text")))
    min_doc_ids = dict(zip(reversed(fingerprints), reversed(odd.column("doc_id"))))
    groups = brute_force.components(
        fingerprints, brute_force.close_pairs(set(fingerprints), 2)
    )
    component_ids = {
        value: min(map(min_doc_ids.get, group)) for group in groups for value in group
    }
    assert any(len(group) > 1 for group in groups)
    result = collect_sorted_by_id(
        queries.near_copy_components(spark, odd.folder), "fingerprint", "component_id"
    )
    assert result == [(f"{value:016x}", component_ids[value]) for value in fingerprints]


@pytest.mark.parametrize(("radius", "tile_size"), [(0, 512), (2, 512), (2, 4), (4, 16)])
def test_hamming_pairs_match_brute_force(spark, radius, tile_size):
    values = clustered_fingerprints(radius)
    df = literal_table(spark, zip(values), "fingerprint long")
    pairs = sorted_rows(hamming_tiles.find_hamming_pairs(df, radius, tile_size))
    assert set(map(frozenset, pairs)) == brute_force.close_pairs(values, radius)


def test_skewed_bucket_is_split_into_bounded_tiles(spark):
    outside_first_band = [bit for bit in range(63) if bit % 3]
    values = {
        sum(1 << bit for bit in bits) for bits in combinations(outside_first_band, 2)
    }
    tiles_df = hamming_tiles._build_tiles(
        literal_table(spark, zip(values), "fingerprint long"), 2, 32
    )
    sizes = [len(tile.members) for tile in tiles_df.collect()]
    assert sum(sizes) == 3 * len(values) and max(sizes) <= 2 * 32


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_splitting_skewed_buckets_into_sub_bands_preserves_all_pairs(spark, radius):
    values = clustered_fingerprints(radius)
    df = literal_table(spark, zip(values), "fingerprint long")
    pairs = sorted_rows(
        hamming_tiles.find_hamming_pairs(df, radius, tile_size=4, crowd_size=8)
    )
    assert set(map(frozenset, pairs)) == brute_force.close_pairs(values, radius)


def test_shared_band_does_not_cause_all_pairs_comparison(spark):
    outside_first_band = sum(1 << bit for bit in range(63) if bit % 3)
    bits = xxhash64("id").bitwiseAND(outside_first_band).alias("fingerprint")
    groups_df = hamming_tiles._assign_candidate_groups(
        spark.range(50_000).select(bits), 2, hamming_tiles.SKEW_THRESHOLD
    )
    sizes_df = groups_df.groupBy("mask", "bits").count()
    max_size, total = sizes_df.agg(F.max("count"), F.sum("count")).first()
    assert max_size < 50 and total == 5 * 50_000


def test_prunes_tile_pairs_with_popcount_difference_above_radius(spark):
    keys = [(0, 0, 30, 0), (0, 0, 32, 0), (0, 0, 33, 0), (0, 1, 31, 0)]
    schema = "tile struct<band: long, cell: long, population: int, slot: long>"
    pairs_df = hamming_tiles._build_tile_pairs(
        literal_table(spark, zip(keys), schema), radius=2
    )
    popcounts = sorted_rows(
        pairs_df.selectExpr("one_tile.population AS a", "other_tile.population AS b")
    )
    assert popcounts == [(30, 30), (30, 32), (31, 31), (32, 32), (32, 33), (33, 33)]


def test_long_chain_and_star_each_become_one_component(spark):
    edges = [(n, n + 1) for n in range(200)] + [
        (-5, leaf) for leaf in range(1000, 1100)
    ]
    edges += [(501, 500), (500, 501)]
    edges_df = literal_table(spark, edges, "one long, other long")
    members = defaultdict(set)
    for node, root in sorted_rows(connected_components(edges_df)):
        members[root].add(node)
    nodes = {node for edge in edges for node in edge}
    assert set(map(frozenset, members.values())) == brute_force.components(nodes, edges)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text, other = prose(1, 30_000), prose(2, 50)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (None, other),
    ]
    deduped_df = simhash.drop_near_duplicates(
        create_text_df(spark, [*rows, (8, None), (9, " ")])
    )
    assert sorted_rows(deduped_df) == [(None, other), (3, f"{text} more"), (8, None)]
