"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings (Rong et al., 2013).

Identical sets are first deduplicated to one representative. The representatives are partitioned into size-bounded
blocks that co-locate near duplicates. A set is replicated only to the blocks with which it shares a prefix shingle
under the frequency ordering, where ``tiles`` applies the remaining filters and verifies the candidates. Pairs of
sets are never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.bundles import BUNDLE_BYTES
from payrisk.llm.components import EDGE_SCHEMA, connected_components
from payrisk.llm.groups import get_num_salts, apply_per_group, with_group_aggregates
from payrisk.llm.shingles import build_ordered_shingle_sets
from payrisk.llm.tiles import Tile
from payrisk.sources.scratch import store, temporary_tables

# Fixed overhead, in shingles, added to each set's weight to bound the number of sets in a block.
SET_OVERHEAD = 64


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are tokenized by ``words``. A text with fewer than ``width`` words is a single shingle; a text that is null
    or has no words matches nothing. Rows sharing a ``doc_id`` form one node with the edges of all their texts, and
    rows with a null id are excluded from matching. Only ``doc_id`` and the full ``text`` are read, and empty input
    gives an empty result.

    The other settings affect performance only. A shingle is frequent if it occurs in ``crowd`` documents.
    """

    width: int = 5
    threshold: float = 0.8
    n_orders: int = 3
    crowd: int = 128
    block_shingles: int = 2**19
    bundle_bytes: int = BUNDLE_BYTES

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self._ratio <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id connected to it).

        Members of large families are first compared with one leader each. Verified matches are connected through
        that leader and need no pairwise comparison; all other candidate pairs are compared.
        """
        with temporary_tables(docs.sparkSession) as materialize:
            sets, distinct, n_blocks = self._sets(docs, materialize)
            leader_edges = materialize(self._follow_leaders(distinct, sets, n_blocks))
            labelled = distinct.join(
                leader_edges.withColumnRenamed("other", "leader"), "id", "left"
            )
            tile_members = self._meetings(
                materialize(self._in_units(labelled, n_blocks))
            )
            edges = self._compare(tile_members, sets, Tile.spanning_links, EDGE_SCHEMA)
            components = connected_components(
                edges.union(leader_edges).union(_build_duplicate_edges(sets))
            )
            rows = sets.join(
                components.withColumnRenamed("id", "doc_id"), "doc_id", "left"
            )
            component_id = F.coalesce("component_id", "doc_id").alias("component_id")
            return store(
                rows.select("doc_id", F.col("size").alias("n_shingles"), component_id)
            )

    def links(self, docs: DataFrame) -> DataFrame:
        """Return the similar pairs as ``doc_id``, a smaller ``other_id`` and their ``similarity``.

        Documents with identical sets are paired only with the smallest id among them, which represents them in all
        other pairs. The number of pairs is still quadratic in the size of a near-duplicate cluster.
        """
        with temporary_tables(docs.sparkSession) as materialize:
            sets, distinct, n_blocks = self._sets(docs, materialize)
            leaderless = distinct.withColumn("leader", F.lit(None).cast("long"))
            tile_members = self._meetings(
                materialize(self._in_units(leaderless, n_blocks))
            )
            pairs = self._compare(
                tile_members,
                sets,
                Tile.all_links,
                f"{EDGE_SCHEMA}, n_common long, n_union long",
            )
            pairs = pairs.select(
                "id",
                "other",
                (F.col("n_common") / F.col("n_union")).alias("similarity"),
            )
            pairs = pairs.union(
                _build_duplicate_edges(sets).withColumn("similarity", F.lit(1.0))
            ).where("id <> other")
            by_pair = pairs.groupBy(
                F.col("id").alias("doc_id"), F.col("other").alias("other_id")
            )
            return store(by_pair.agg(F.max("similarity").alias("similarity")))

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near duplicates, keeping all columns of the rows whose id is null or the smallest in its component."""
        duplicates = self.components(docs).where("component_id < doc_id")
        return docs.join(
            duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti"
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _sets(
        self, docs: DataFrame, materialize: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame, int]:
        """Return all shingle sets, the distinct matchable sets with a representative ``id``, and their block count."""
        sets = materialize(
            build_ordered_shingle_sets(
                docs, self.width, self._ratio, self.crowd, self.bundle_bytes
            )
        )
        by_set = sets.where(F.size("prefix") > 0).groupBy(
            "fingerprint", "size", "n_lonely", "n_rare", "family"
        )
        distinct = materialize(
            by_set.agg(F.min("doc_id").alias("id"), F.first("prefix").alias("prefix"))
        )
        (total_weight,) = distinct.agg(F.sum(F.col("size") + SET_OVERHEAD)).first()
        return sets, distinct, (total_weight or 0) // self.block_shingles + 1

    def _follow_leaders(
        self, distinct: DataFrame, sets: DataFrame, n_blocks: int
    ) -> DataFrame:
        """Return verified edges from sets to their leaders.

        Among the sets sharing a frequent prefix shingle, the leader has the lowest fraction of rare shingles.
        """
        leader_rank = F.struct((F.col("n_rare") / F.col("size")).alias("oddness"), "id")
        frequent_postings = _build_prefix_postings(distinct).where("position >= n_rare")
        candidates = with_group_aggregates(
            frequent_postings, ["shingle"], "id", best=(F.min, leader_rank)
        )
        followers = (
            candidates.groupBy("id")
            .agg(F.min("best")["id"].alias("leader"))
            .where("id <> leader")
        )
        salt = F.pmod(F.xxhash64("id"), F.lit(max(n_blocks, get_num_salts(distinct))))
        pairs = followers.withColumn("block", F.xxhash64("leader", salt))
        members = pairs.select(
            "block", F.posexplode(F.array("id", "leader")).alias("side", "id")
        ).distinct()
        members = members.withColumns(
            {"other_block": F.bitwise_not("block"), "label": F.col("id")}
        )
        verified_edges = self._compare(members, sets, Tile.links_to_leader, EDGE_SCHEMA)
        return verified_edges.groupBy("id").agg(F.min("other").alias("other"))

    def _in_units(self, labelled: DataFrame, n_blocks: int) -> DataFrame:
        """Partition the sets into blocks with id ``unit + piece``.

        A large group with the same leader forms one multi-block unit, which can be pruned as a whole. Every other
        unit is a single block, holding either one split of a large family or several small families.
        """
        grouped = labelled.withColumn("group", F.coalesce("leader", "family"))
        weighted = with_group_aggregates(
            grouped, ["group"], "id", weight=(F.sum, F.col("size") + SET_OVERHEAD)
        )
        n_splits = F.ceil(F.col("weight") / self.block_shingles)
        salted = weighted.withColumns(
            {"n_pieces": n_splits, "piece": F.pmod(F.xxhash64("id"), n_splits)}
        )
        is_small = F.col("weight") < self.block_shingles // 8
        is_leader_unit = ~is_small & F.col("leader").isNotNull()
        unit = F.when(is_small, F.pmod(F.xxhash64("group"), F.lit(n_blocks))).when(
            is_leader_unit, F.xxhash64("group")
        )
        return salted.withColumns(
            {
                "label": F.coalesce("leader", "id"),
                "unit": F.shiftright(
                    F.xxhash64(unit.otherwise(F.xxhash64("group", "piece"))), 1
                ),
                "piece": F.when(is_leader_unit, F.col("piece")).otherwise(0),
                "n_pieces": F.when(is_leader_unit, F.col("n_pieces")).otherwise(1),
            }
        )

    def _meetings(self, blocked_sets: DataFrame) -> DataFrame:
        """Assign each set to one tile per block that may contain a similar set with a different label."""
        # Positional filter: the number of shingles left at the first shared one bounds the size of the other set.
        t = self._ratio
        suffix_size = F.col("size") - F.col("position")
        max_match_size = F.floor(
            suffix_size * (t.numerator + t.denominator) / t.numerator
        ) - F.col("size")
        postings = _build_prefix_postings(blocked_sets).withColumn(
            "reach", max_match_size
        )

        common_label = F.when(F.min("label") == F.max("label"), F.min("label"))
        aggregates = [
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            common_label.alias("label"),
        ]
        units = postings.groupBy("shingle", "unit", "n_pieces").agg(*aggregates)
        unit_list = F.collect_list(
            F.struct("unit", "n_pieces", "size", "reach", "label")
        ).alias("hosts")
        per_shingle = (
            units.groupBy("shingle")
            .agg(unit_list)
            .where("size(hosts) > 1 OR hosts[0].label IS NULL")
        )
        per_block = per_shingle.withColumn(
            "own", F.explode(_expand_block_ids(F.col("hosts")))
        )

        def may_match(unit: Column) -> Column:
            passes_size_filter = (unit["size"] <= F.col("reach")) & (
                F.col("size") <= unit["reach"]
            )
            return passes_size_filter & ~unit["label"].eqNullSafe(F.col("label"))

        probes = postings.withColumn("own", F.col("unit") + F.col("piece")).join(
            per_block, ["shingle", "own"]
        )
        targets = F.array_distinct(
            F.flatten(F.collect_set(_expand_block_ids(F.filter("hosts", may_match))))
        )
        routed = (
            probes.groupBy("id", "label", "own")
            .agg(targets.alias("hosts"))
            .withColumn("host", F.explode("hosts"))
        )
        tile_key = [
            F.least("own", "host").alias("block"),
            F.greatest("own", "host").alias("other_block"),
        ]
        return routed.select(
            *tile_key,
            (F.col("own") > F.col("host")).cast("int").alias("side"),
            "id",
            "label",
        )

    def _compare(
        self,
        members: DataFrame,
        sets: DataFrame,
        func: Callable[[Tile], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Join the tile members to their shingles and apply ``func`` to each tile."""
        ratio, n_orders = self._ratio, self.n_orders
        matchable = sets.where(F.length("shared") > 0).select(
            F.col("doc_id").alias("id"), "size", "n_lonely", "shared"
        )
        tiles = members.join(matchable, "id").groupBy("block", "other_block")
        return apply_per_group(
            tiles,
            lambda left, right, rows: func(Tile(rows, left == right, ratio, n_orders)),
            schema,
        )


def _build_prefix_postings(sets: DataFrame) -> DataFrame:
    """Return one row per prefix shingle, with its ``position`` in the full set."""
    exploded = sets.select(
        "*", F.posexplode("prefix").alias("position", "shingle")
    ).drop("prefix")
    return exploded.withColumn("position", F.col("position") + F.col("n_lonely"))


def _expand_block_ids(units: Column) -> Column:
    return F.flatten(
        F.transform(
            units,
            lambda unit: F.sequence(unit["unit"], unit["unit"] + unit["n_pieces"] - 1),
        )
    )


def _build_duplicate_edges(sets: DataFrame) -> DataFrame:
    """Return edges from each document to the representative of its shingle set."""
    matchable = sets.where(F.size("prefix") > 0).select(
        F.col("doc_id").alias("id"), "fingerprint"
    )
    return with_group_aggregates(
        matchable, ["fingerprint"], "id", other=(F.min, "id")
    ).select("id", "other")
