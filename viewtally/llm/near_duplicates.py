"""Cluster near-duplicate documents using a Chosen Path similarity join.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each tree node samples
its own MinHash tokens and splits its documents by their values, so similar documents tend to share a path.
Small nodes are compared exhaustively, and independent trees make false negatives unlikely.

Only connected components are needed, not all edges, which keeps large duplicate clusters tractable. Identical
shingle sets are deduplicated up front. Large nodes are first compared within hash buckets, which connects most
near duplicates. After that, only unconnected pairs count towards a node's size. If those are too similar for
branching to separate them, the node is compared exhaustively in tiles, once across all trees.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.grouping import explode_range
from viewtally.llm import shingles
from viewtally.llm.frames import (
    doc_id,
    input_column,
    input_columns,
    text_bytes,
    unwrap_rows,
    with_working_columns,
)
from viewtally.llm.shingles import SKETCH_TOKENS
from viewtally.llm.tasks import map_texts
from viewtally.operators.components import connected_components
from viewtally.operators.lookup import Lookup
from viewtally.operators.skew import aggregate_for_skew_join
from viewtally.session import Scratch, checkpoint

# Expected number of child nodes shared by a pair at the similarity threshold.
_EXPECTED_CHILDREN = 1.6
_MAX_DEPTH = 32
_PROBE_TOKENS = 16
# Shingles per unit of document weight. Weighting long documents bounds the memory used by a leaf.
_SHINGLES_PER_WEIGHT = 2048
_MIN_FULL_LEAF_SIZE = 4


@dataclass(frozen=True)
class SearchConfig:
    """Settings for matching sets of `shingle_words`-word shingles with Jaccard similarity of at least `percent`.

    `recall` is the minimum probability of finding a pair exactly at that threshold. `leaf_size` is the number of
    documents that one task compares exhaustively.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.99999
    leaf_size: int = 256

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.leaf_size < 2
            or not 0 < self.recall < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"{self} is out of range")
        if self._miss_chance(math.inf) >= (1 - self.recall) / 2:
            raise ValueError(
                f"no number of trees gives a recall of {self.recall} at {self.percent}% similarity"
            )

    @property
    def branches(self) -> int:
        return math.ceil(100 * _EXPECTED_CHILDREN / self.percent)

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching sketch tokens for a candidate pair; uses 1% of the false-negative budget."""
        probabilities = shingles.agreement_probabilities(self.percent / 100)
        return int(np.searchsorted(np.cumsum(probabilities), (1 - self.recall) / 100))

    @property
    def trees(self) -> int:
        return next(
            trees for trees in count(1) if self._miss_chance(trees) <= 1 - self.recall
        )

    def _miss_chance(self, trees: float) -> float:
        """Return the false-negative rate. To be found, a pair must share a root token and a path to maximum depth."""
        similarity = self.percent / 100
        agreement = np.arange(SKETCH_TOKENS + 1) / SKETCH_TOKENS
        survival_prob = 1
        for _ in range(_MAX_DEPTH):
            survival_prob = 1 - (1 - agreement * survival_prob) ** self.branches
        survival_prob[: self.least_agreement] = 0
        return float(
            shingles.agreement_probabilities(similarity)
            @ (1 - similarity * survival_prob) ** trees
        )


def find_near_duplicate_clusters(
    docs: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Assign each row to a cluster, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the cluster, and `kept` is true if that is the row's own id.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size has one
    shingle. A null or blank text has none and matches nothing. Every edge is verified against the full
    shingle sets of the complete texts, and the similarity threshold is inclusive.

    Rows with the same id are treated as one document with the edges of all its texts; each row is returned.
    Rows with a null id are not clustered: `component_id` is null and `kept` is true. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(doc_id(), text_bytes().alias("text"))
    summarise = partial(
        shingles.summaries, size=search.shingle_words, trees=search.trees
    )
    summary = map_texts(spark, F.col("text"), summarise, shingles.SUMMARY).alias(
        "summary"
    )
    with Scratch(spark, "near-duplicates") as scratch:
        summaries = scratch.store(
            texts.select("doc_id", summary).select("doc_id", "summary.*")
        )
        by_digest = summaries.dropna().groupBy(
            "digest", "n_shingles", "sketch", "roots"
        )
        sets_df = scratch.store(
            by_digest.agg(
                F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id")
            )
        )

        # Linking each exact duplicate to its smallest id also merges the clusters of an id with several texts.
        duplicate_sets = sets_df.filter("doc_id < last_id").select(
            "digest", F.col("doc_id").alias("other_id")
        )
        duplicate_edges = summaries.join(duplicate_sets, "digest").select(
            "doc_id", "other_id"
        )
        components = _find_components(
            sets_df, duplicate_edges, texts, search, scratch
        ).toDF("doc_id", "component")
        component = F.coalesce("component", "doc_id")
        clusters = summaries.select("doc_id", "n_shingles").join(
            components, "doc_id", "left"
        )
        kept = F.col("component").isNull()
        return checkpoint(
            clusters.select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                kept.alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one unchanged row per cluster from `find_near_duplicate_clusters`, plus all rows with a null id.

    The row with the smallest id is kept, with ties broken by the sort order of `text`.
    """
    clusters = find_near_duplicate_clusters(docs, search).filter(
        F.col("doc_id").isNotNull()
    )
    duplicate_ids = (
        clusters.groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .select("doc_id", "kept")
    )
    lookup = Lookup(duplicate_ids, ["doc_id"], repeated=F.count_if("kept"))
    df = with_working_columns(docs, doc_id=doc_id())
    unique_df = unwrap_rows(lookup.join(df, "left_anti"))
    if not lookup.figures["repeated"]:
        return unique_df
    row = F.struct(*input_columns(df))
    first = F.min_by(row, F.struct(input_column("text"), row.cast("string"))).alias(
        "first"
    )
    return unique_df.union(
        unwrap_rows(
            lookup.join(df)
            .filter("kept")
            .groupBy("doc_id")
            .agg(first)
            .select("first.*")
        )
    )


def _find_components(
    sets_df: DataFrame,
    copies: DataFrame,
    texts: DataFrame,
    search: SearchConfig,
    scratch: Scratch,
) -> DataFrame:
    max_weight = max(1, search.leaf_size // _MIN_FULL_LEAF_SIZE)
    weight = F.least(
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_WEIGHT), F.lit(max_weight)
    ).alias("weight")
    roots = sets_df.select("doc_id", weight, F.explode("roots").alias("node"))
    sizes = aggregate_for_skew_join(
        roots, ["node"], members=F.count("*"), load=F.sum("weight")
    ).filter("members > 1")
    members = roots.join(sizes.drop("members"), "node").join(
        sets_df.select("doc_id", "n_shingles", "sketch"), "doc_id"
    )
    members = scratch.store(members)

    leaf = F.xxhash64("node", _hash_bucket(F.ceil(F.col("load") / search.leaf_size)))
    bucketed = members.withColumns({"leaf": leaf, "label": F.col("doc_id")})
    components = connected_components(_links(bucketed, texts, search).union(copies))

    large_node_members = members.filter(F.col("load") > search.leaf_size).drop("load")
    if large_node_members.isEmpty():
        return components
    labelled = large_node_members.join(
        components.toDF("doc_id", "label"), "doc_id", "left"
    )
    terminal_members = _split_large_nodes(
        labelled.withColumn("label", F.coalesce("label", "doc_id")), search, scratch
    )
    tiles = _tile_nodes(
        scratch.store(_merge_large_nodes(terminal_members, search.leaf_size)),
        search.leaf_size,
    )
    new_edges = scratch.store(_links(tiles, texts, search))
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def _split_large_nodes(
    members: DataFrame, search: SearchConfig, scratch: Scratch
) -> DataFrame:
    """Split large nodes level by level and return the terminal nodes' members, pruning single-cluster nodes."""
    columns, terminal_dfs = members.columns, []
    for depth in count(1):
        can_split = _should_branch(search) & F.lit(depth < _MAX_DEPTH)
        level = scratch.store(
            members.join(
                _find_unresolved_nodes(members).withColumn("branches", can_split),
                "node",
            )
        )
        terminal_dfs.append(level.filter("NOT branches"))
        if level.filter("branches").isEmpty():
            return reduce(DataFrame.union, terminal_dfs)
        branch_hash = F.xxhash64("node", "branch")
        token = F.substring(
            "sketch", F.pmod(branch_hash, F.lit(SKETCH_TOKENS)).cast("int") + 1, 1
        )
        branched = level.filter("branches").withColumn(
            "branch", explode_range(search.branches)
        )
        members = branched.withColumn("node", F.xxhash64(branch_hash, token)).select(
            columns
        )


def _find_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Return multi-cluster nodes with their largest cluster (`main`), remaining load (`others`) and `similarity`.

    Typical similarity is estimated from a few hash-sampled cluster pairs, each compared on a different sketch slice.
    """
    clusters = members.groupBy("node", "label").agg(
        F.sum("weight").alias("load"), F.min("sketch").alias("sketch")
    )
    starts = range(1, SKETCH_TOKENS, _PROBE_TOKENS)
    probes = [
        (
            F.substring("sketch", pos, _PROBE_TOKENS),
            F.xxhash64("node", "label", F.lit(pos)),
        )
        for pos in starts
    ]
    left, right = (
        F.concat(*[agg_fn(band, sort_key) for band, sort_key in probes])
        for agg_fn in (F.min_by, F.max_by)
    )
    main = F.max(F.struct("load", "label"))
    nodes = aggregate_for_skew_join(
        clusters,
        ["node"],
        main=main,
        others=F.sum("load") - main["load"],
        one=left,
        other=right,
    )
    positions = F.sequence(F.lit(1), F.lit(SKETCH_TOKENS))
    matching_positions = F.filter(
        positions,
        lambda pos: F.substring("one", pos, 1) == F.substring("other", pos, 1),
    )
    similarity = F.array_size(matching_positions) / SKETCH_TOKENS
    return nodes.filter("others > 0").select(
        "node", "main", "others", similarity.alias("similarity")
    )


def _should_branch(search: SearchConfig) -> Column:
    """Return whether branching down to small nodes is expected to replicate fewer rows than tiling the node."""
    num_tiles = F.col("others") / search.leaf_size
    collision_prob = F.least(F.greatest(F.sqrt("similarity"), F.lit(0.01)), F.lit(0.9))
    num_levels = F.ceil(F.log(num_tiles) / -F.log(collision_prob))
    growth_factor = F.greatest(
        F.pow(search.branches * collision_prob, num_levels), F.lit(1)
    )
    return (num_tiles > 1) & (search.branches * num_levels * growth_factor < num_tiles)


def _merge_large_nodes(ends: DataFrame, leaf_size: int) -> DataFrame:
    """Merge large nodes that share a main cluster, since they are the same neighbourhood reached by different paths."""
    is_large = F.col("main.load") + F.col("others") > leaf_size
    node = F.when(is_large, F.xxhash64("main.label")).otherwise(F.col("node"))
    return ends.select(
        node.alias("node"), "doc_id", "label", "weight", "n_shingles", "sketch"
    ).distinct()


def _tile_nodes(members: DataFrame, leaf_size: int) -> DataFrame:
    """Split nodes into hash buckets and create a `leaf` per bucket pair, unless both are in the main cluster."""
    other_buckets, main_buckets = (
        F.ceil(F.col(load_col) / leaf_size) for load_col in ("others", "main.load")
    )
    in_main = F.col("label") == F.col("main.label")
    bucket = F.when(in_main, other_buckets + _hash_bucket(main_buckets)).otherwise(
        _hash_bucket(other_buckets)
    )
    num_partners = F.when(in_main, other_buckets).otherwise(
        other_buckets + main_buckets
    )
    partner = F.explode(F.array_remove(F.sequence(F.lit(0), num_partners - 1), bucket))
    paired = members.join(_find_unresolved_nodes(members), "node").withColumn(
        "partner", partner
    )
    return paired.withColumn(
        "leaf",
        F.xxhash64("node", F.least(bucket, "partner"), F.greatest(bucket, "partner")),
    )


def _hash_bucket(num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("node", "doc_id"), num_buckets)


def _links(leaves: DataFrame, texts: DataFrame, search: SearchConfig) -> DataFrame:
    """Return verified edges between the labels of similar documents in a leaf. Only candidate texts are shuffled."""
    sketches = leaves.select(
        "leaf", "doc_id", "label", "n_shingles", "sketch"
    ).repartition("leaf")
    compare = partial(
        shingles.plausible_groups,
        percent=search.percent,
        least_agreement=search.least_agreement,
    )
    groups = sketches.sortWithinPartitions("leaf").mapInArrow(
        compare, "doc_id bigint, label bigint, group bigint"
    )
    candidate_texts = (
        Lookup(groups.distinct(), ["doc_id"]).join(texts).repartition("group")
    )
    verify = partial(
        shingles.confirmed_links, size=search.shingle_words, percent=search.percent
    )
    return candidate_texts.sortWithinPartitions("group", "label").mapInArrow(
        verify, "doc_id bigint, other_id bigint"
    )
