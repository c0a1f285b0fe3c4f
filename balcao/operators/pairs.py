"""Exact co-occurrence counts for item pairs in multiple baskets, avoiding pair explosion in very large baskets."""

from pyspark.sql import DataFrame, Observation

from balcao.functions.expressions import named
from balcao.operators.joins import lookup
from balcao.storage.scratch import checkpoint_eagerly, materialise

# Baskets with more items than this are "wide": only items that share two of them are paired, in blocks of this size.
BLOCK_SIZE = 64


class Baskets:
    """Baskets of any size. ``lines`` has one row per ``basket`` and ``item``, and is scanned several times."""

    def __init__(self, lines: DataFrame, block_size: int = BLOCK_SIZE) -> None:
        self.lines = lines
        self._block_size = block_size
        observation = Observation()
        sizes = (
            lines.groupBy("basket")
            .agg(*named(size="count(*)"))
            .observe(observation, *named(baskets="count(*)"))
        )
        self._wide = checkpoint_eagerly(sizes.filter(f"size > {block_size}"))
        self.count: int = observation.get["baskets"]

    def repeated_pairs(self, excluded_items: DataFrame | None = None) -> DataFrame:
        """Return the pairs ``item_a < item_b`` that co-occur in at least two baskets, with the count in ``shared``.

        Pairs containing any ``item`` in ``excluded_items`` are omitted.
        """
        lines = (
            self.lines
            if excluded_items is None
            else lookup(self.lines, excluded_items, "item", "left_anti")
        )
        if self._wide.isEmpty():
            counts = _count_pairs(_pairs_in_small_baskets(lines))
        else:
            counts = _count_pairs_with_wide_baskets(
                lines, materialise(self._wide), self._block_size
            )
        return counts.filter("shared >= 2")


def _count_pairs_with_wide_baskets(
    lines: DataFrame, wide_baskets: DataFrame, block_size: int
) -> DataFrame:
    """Compute exact counts for a superset of the pairs that co-occur in at least two baskets.

    Such a pair occurs in a narrow basket or in two wide ones. Its wide baskets are counted afterwards, by probing
    those of the item that has fewer. A single basket containing the whole catalog therefore adds no candidate pairs.
    """
    narrow = lookup(lines, wide_baskets, "basket", "left_anti")
    wide = lookup(lines.select("basket", "item"), wide_baskets, "basket", "inner")
    degrees = materialise(wide.groupBy("item").agg(*named(degree="count(*)")))
    wide = materialise(lookup(wide, degrees, "item"))
    narrow_pairs = _pairs_in_small_baskets(narrow).selectExpr("*", "1L AS shared")
    candidates = materialise(
        _sum_pair_counts(
            narrow_pairs.union(
                generate_candidate_pairs(wide, block_size).selectExpr("*", "0L")
            )
        )
    )

    probes = candidates
    for side in "ab":
        probes = lookup(
            probes,
            degrees.selectExpr(f"item AS item_{side}", f"degree AS of_{side}"),
            f"item_{side}",
            "inner",
        )
    probes = probes.selectExpr(
        "item_a",
        "item_b",
        "if(of_a <= of_b, item_a, item_b) AS rarer",
        "if(of_a <= of_b, item_b, item_a) AS item",
    )
    probe_baskets = lookup(
        probes, wide.selectExpr("item AS rarer", "basket"), "rarer", "inner"
    )
    wide_pairs = lookup(
        probe_baskets, wide.select("basket", "item"), ["basket", "item"], "left_semi"
    )
    return _sum_pair_counts(
        candidates.union(wide_pairs.selectExpr("item_a", "item_b", "1L"))
    )


def generate_candidate_pairs(
    lines: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return a superset of the item pairs sharing two baskets, possibly with duplicates (Chiba and Nishizeki, 1985).

    ``lines`` must include the basket's ``size`` and the item's ``degree`` (its basket count). Two items in two baskets
    form a 4-cycle in the item-basket graph, which is enumerated from its highest-degree vertex. Traversal only passes
    through lower-degree vertices, so very large baskets and very frequent items are never expanded.
    """
    other_items = lines.selectExpr("basket", "item AS other", "degree AS other_degree")
    item_pairs = (
        lookup(lines.filter("degree > size"), other_items, "basket", "inner")
        .filter("other_degree < degree OR other_degree = degree AND other < item")
        .selectExpr("least(item, other) AS item_a", "greatest(item, other) AS item_b")
    )
    other_baskets = lines.selectExpr("item", "basket AS other", "size AS other_size")
    overlaps = materialise(
        lookup(lines.filter("size >= degree"), other_baskets, "item", "inner")
        .filter("other_size < size OR other_size = size AND other < basket")
        .select("basket", "other", "size", "item")
    )
    # When a basket's overlaps are largely redundant, it is cheaper to pair all of their items as a single group.
    baskets_to_merge = (
        overlaps.groupBy("basket", "size", "other")
        .agg(*named(work="pow(count(*), 2)"))
        .groupBy("basket", "size")
        .agg(*named(at_once="sum(work) > pow(size, 2)"))
        .filter("at_once")
        .select("basket", "at_once")
    )
    group_key = (
        "named_struct('basket', basket, 'other', if(at_once, basket, other)) AS basket"
    )
    groups = checkpoint_eagerly(
        lookup(overlaps, baskets_to_merge, "basket")
        .selectExpr(group_key, "item")
        .distinct()
    )
    return (
        _count_pairs(item_pairs)
        .filter("shared >= 2")
        .drop("shared")
        .union(_pairs_in_blocks(groups, block_size))
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(*named(shared="count(*)"))


def _sum_pair_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("item_a", "item_b").agg(*named(shared="sum(shared)"))


def _explode_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return (
        df.selectExpr(f"explode({left_col}) AS item_a", right_col)
        .selectExpr("item_a", f"explode({right_col}) AS item_b")
        .filter("item_a < item_b")
    )


def _pairs_in_small_baskets(lines: DataFrame) -> DataFrame:
    """Generate pairs from baskets that are known to contain at most one block of items."""
    baskets = (
        lines.groupBy("basket")
        .agg(*named(items="collect_list(item)"))
        .filter("size(items) > 1")
    )
    return _explode_pairs(baskets, "items", "items")


def _pairs_in_blocks(lines: DataFrame, block_size: int) -> DataFrame:
    """Generate pairs from groups of any size, using a block-wise self-join to spread each group across tasks."""
    block_counts = lines.groupBy("basket").agg(
        *named(blocks=f"ceil(count(*) / {block_size})")
    )
    blocks = (
        lookup(lines, block_counts, "basket")
        .groupBy("basket", "blocks", *named(block="pmod(xxhash64(item), blocks)"))
        .agg(*named(items="collect_list(item)"))
    )
    replicated_blocks = blocks.selectExpr(
        "basket", "items AS visiting", "explode(sequence(0L, blocks - 1)) AS block"
    )
    return _explode_pairs(
        replicated_blocks.join(blocks, ["basket", "block"]), "visiting", "items"
    )
