"""Find all pairs of 64-bit fingerprints within a Hamming radius by exact, tiled comparison.

A tile is a bounded array of fingerprints with the same population count (popcount). Two tiles are
compared exhaustively using XOR and popcount, unless their popcounts differ by more than the radius.

Pruning by popcount alone would leave a third of all pairs to compare, so the bits are also split
into ``radius + 1`` bands. Two fingerprints within the radius must match in at least one band. Each
band hash-partitions the fingerprints into cells by its bits, and only tiles in the same cell are
compared. This introduces no false negatives.

Millions of near-duplicates of one text may match in an entire band. The bits that vary within such
a skewed group are recursively split into bands until few comparisons remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    struct,
    transform,
    xxhash64,
)

from gaugelake.llm.common import arrays
from gaugelake.llm.common.tasks import Columns, map_batches, store
from gaugelake.operators.lookups import join_lookup

TILE_SIZE = 512
# Above this group size, pairwise comparison costs more than repartitioning the group.
SKEW_THRESHOLD = 16_384
# The most common popcount covers a tenth of all fingerprints, so a cell sized for this many tiles
# rarely needs two tiles for one popcount.
_TILES_PER_CELL = 8
_BUCKET_KEY = ["band", "cell", "population"]
_GROUP_KEY = ["mask", "bits"]


def find_hamming_pairs(
    fingerprints: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    crowd_size: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Return pairs (``one``, ``other``) of distinct ``fingerprint`` values within ``radius`` bits.

    A pair may appear more than once. ``tile_size`` and the skew threshold ``crowd_size`` affect how
    the work is partitioned, but not which pairs are found.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be between 0 and 63 bits")
    distinct_fingerprints = store(fingerprints.select("fingerprint").distinct())
    tiles = store(_build_tiles(distinct_fingerprints, radius, tile_size, crowd_size))
    pairs = _build_tile_pairs(tiles.drop("members"), radius)
    for side in ("one", "other"):
        members = tiles.select(
            col("tile").alias(f"{side}_tile"), col("members").alias(side)
        )
        pairs = pairs.join(members, f"{side}_tile")
    repartitioned = pairs.repartition("one_tile", "other_tile").select("one", "other")
    return map_batches(
        repartitioned, partial(_compare_tiles, radius), "one long, other long"
    )


def _assign_candidate_groups(
    fingerprints: DataFrame, radius: int, crowd_size: int
) -> DataFrame:
    """Assign fingerprints to (``mask``, ``bits``) groups; any two within ``radius`` share one."""
    n_bands = radius + 1
    fingerprint = col("fingerprint")
    masks = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    signed_masks = [
        lit(mask).cast("long")
        for mask in np.array(masks, np.uint64).view("i8").tolist()
    ]
    banded = fingerprints.select(
        fingerprint, posexplode(array(*signed_masks)).alias("band", "mask")
    )
    varying_bits = bit_or(fingerprint).bitwiseXOR(bit_and(fingerprint)).alias("varying")
    # Splitting replicates a group per band, so it only pays if bands have enough bits to shrink it.
    is_splittable = bit_count("varying") >= n_bands * (n_bands**2).bit_length()
    finalized = []
    while True:
        banded = banded.withColumn("bits", fingerprint.bitwiseAND(col("mask")))
        group_stats = banded.groupBy(*_GROUP_KEY).agg(
            count("*").alias("size"), varying_bits
        )
        skewed_groups = group_stats.filter((col("size") > crowd_size) & is_splittable)
        skewed_groups = store(
            skewed_groups.select(*_GROUP_KEY, _refine_masks(n_bands).alias("finer"))
        )
        if skewed_groups.isEmpty():
            return reduce(DataFrame.unionByName, finalized, banded)
        joined = store(join_lookup(banded, skewed_groups, _GROUP_KEY, "left"))
        finalized.append(joined.filter(col("finer").isNull()).drop("finer"))
        banded = joined.select(fingerprint, "band", explode("finer").alias("mask"))


def _refine_masks(n_bands: int) -> Column:
    """Distribute the ``varying`` bits round-robin across ``n_bands`` copies of ``mask``."""
    all_bits = array(
        *(shiftleft(lit(1).cast("long"), position) for position in range(64))
    )
    varying_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(col("varying")) != 0)

    def build_band_mask(band: Column) -> Column:
        band_bits = F.filter(varying_bits, lambda _, index: index % n_bands == band)
        return aggregate(band_bits, col("mask"), lambda mask, bit: mask.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(n_bands - 1)), build_band_mask)


def _build_tiles(
    fingerprints: DataFrame,
    radius: int,
    tile_size: int,
    crowd_size: int = SKEW_THRESHOLD,
) -> DataFrame:
    grouped = _assign_candidate_groups(fingerprints, radius, crowd_size)
    fingerprint = col("fingerprint")
    n_cells = grouped.count() // ((radius + 1) * _TILES_PER_CELL * tile_size) + 1
    bucketed = grouped.select(
        fingerprint,
        "band",
        pmod(xxhash64(*_GROUP_KEY), lit(n_cells)).alias("cell"),
        bit_count(fingerprint).alias("population"),
    )
    tile_counts = store(
        bucketed.groupBy(*_BUCKET_KEY).agg(ceil(count("*") / tile_size).alias("slots"))
    )
    slot = pmod(F.hash(fingerprint), col("slots")).alias("slot")
    return (
        join_lookup(bucketed, tile_counts, _BUCKET_KEY)
        .groupBy(struct(*_BUCKET_KEY, slot).alias("tile"))
        .agg(collect_list(fingerprint).alias("members"))
    )


def _build_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return each unordered pair of same-cell tiles whose popcounts are within ``radius``."""
    popcount = col("tile.population")
    target_popcount = explode(sequence(popcount, popcount + radius)).alias("population")
    left = tiles.select(
        col("tile").alias("one_tile"), "tile.band", "tile.cell", target_popcount
    )
    right = tiles.select(
        col("tile").alias("other_tile"), *(f"tile.{name}" for name in _BUCKET_KEY)
    )
    return left.join(right, _BUCKET_KEY).filter(col("one_tile") <= col("other_tile"))


def _compare_tiles(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        sides = (arrays.flatten_list_array(batch[side]) for side in ("one", "other"))
        for left, right in zip(
            *(np.split(values, offsets[1:-1]) for values, offsets in sides)
        ):
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            matches = np.flatnonzero((distances <= radius) & (distances > 0))
            if len(matches):
                yield left[matches // len(right)], right[matches % len(right)]
