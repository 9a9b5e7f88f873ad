"""Item co-occurrence graph, with edges weighted by the number of shared baskets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    ceil,
    col,
    conv,
    count,
    explode,
    floor,
    getbit,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    substr,
    xxhash64,
)

from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.frames import summarise, union_all
from tallyhouse.operators.joins import join_dimension, hint_shuffle_join, pinned
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import materialize_table

# A hub with at least this many items in one page (bitmap bucket) encodes them as a 4 KiB bitmap instead of rows.
DENSE_PAGE = 256

# Edges of high-degree items are salted into partitions of at most roughly this size to avoid skew.
EDGES_PER_PART = 100_000

_ITERATIONS_PER_CHECKPOINT = 4


class BasketGraph:
    """Co-occurrence graph that stores small baskets as pairwise edges and large ones as hubs with a spoke per item.

    Hubs avoid a quadratic number of edges, keeping the graph's size linear in the input.
    """

    def __init__(self, baskets: Baskets):
        is_multi_item = col("size") > 1
        nodes = summarise(
            baskets.members().filter(is_multi_item),
            ["item"],
            strength=F.sum(col("size") - 1),
        )
        self._nodes = materialize_table(nodes)
        both_directions = [
            struct(col(src).alias("item"), col(dst).alias("neighbour"))
            for src, dst in ("ab", "ba")
        ]
        directed_pairs = baskets.small_pairs().select(
            "baskets", inline(array(*both_directions))
        )
        edges = join_dimension(
            directed_pairs, hint_shuffle_join(self._nodes), "item", "left"
        )
        transition_prob = (col("baskets") / col("strength")).alias("share")
        salt = pmod(xxhash64("neighbour"), _num_edge_partitions()).alias("part")
        self._edges = materialize_table(
            edges.select("item", salt, "neighbour", transition_prob)
        )
        self._spokes = None
        if baskets.large is not None:
            self._spokes = materialize_table(
                join_dimension(
                    baskets.large.filter(is_multi_item),
                    hint_shuffle_join(self._nodes),
                    "item",
                )
            )

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """Return the weighted PageRank ``score`` of each ``item``, starting from a uniform distribution.

        The edges are shuffled once. Each iteration shuffles the scores to the edge partitions, with no broadcasts.
        """
        uniform_score = 1 / max(self._nodes.count(), 1)
        scores = self._nodes.withColumn("score", lit(uniform_score))
        updated_score = (1 - damping) * uniform_score + damping * F.sum("flow")
        num_partitions = min(
            get_shuffle_partitions(scores.sparkSession),
            max(2, self._edges.count() // EDGES_PER_PART),
        )
        with pinned(self._edges, ["item", "part"], num_partitions) as edges:
            for remaining in reversed(range(iterations)):
                contribs = union_all(self._flows(edges, scores), self._nodes)
                scores = summarise(
                    contribs, ["item"], strength=F.max("strength"), score=updated_score
                )
                if (
                    self._spokes is not None
                    or remaining % _ITERATIONS_PER_CHECKPOINT == 0
                ):
                    scores = materialize_table(scores)
        return scores.drop("strength")

    def degrees(self) -> DataFrame:
        """Return the exact degree of each ``item`` as ``neighbours``."""
        if self._spokes is None:
            return summarise(self._edges, ["item"], neighbours=count("*"))
        # An item in only one basket has a degree equal to its strength, so it needs no distinct count.
        in_single_basket = col("strength") == col("size") - 1
        spokes = self._spokes.filter(~in_single_basket).select("basket", "item")
        hub_items = self._spokes.select("item").distinct()
        return union_all(
            summarise(
                join_dimension(self._edges, hub_items, "item", "left_anti"),
                ["item"],
                neighbours=count("*"),
            ),
            self._spokes.filter(in_single_basket).select(
                "item", col("strength").alias("neighbours")
            ),
            # Subtract one because an item is counted as its own neighbour through its hubs.
            summarise(self._reached(spokes), ["item"], neighbours=F.sum("reached") - 1),
        )

    def _reached(self, spokes: DataFrame) -> DataFrame:
        """Return partial counts of the distinct items that share a hub or an edge with each ``item`` in ``spokes``."""
        members = self._spokes.select("basket", col("item").alias("neighbour"))
        edges = join_dimension(
            self._edges.select("item", "neighbour"),
            spokes.select("item").distinct(),
            "item",
            "left_semi",
        )

        def build_neighbour_pairs(hub_members: DataFrame) -> DataFrame:
            return union_all(
                edges,
                join_dimension(spokes, hub_members, "basket").select(
                    "item", "neighbour"
                ),
            ).distinct()

        if self._spokes.filter(col("size") >= DENSE_PAGE).isEmpty():
            return build_neighbour_pairs(members).withColumn("reached", lit(1))
        bit_positions = with_row_number(self._nodes, [-col("strength"), "item"]).select(
            col("item").alias("neighbour"),
            bitmap_bucket_number("pos").alias("page"),
            bitmap_bit_position("pos").alias("bit"),
        )
        bit_positions = materialize_table(bit_positions)
        page_keys = ["basket", "page"]
        members = materialize_table(join_dimension(members, bit_positions, "neighbour"))
        dense_pages = summarise(members, page_keys, filled=count("*")).filter(
            col("filled") >= DENSE_PAGE
        )
        hub_bitmaps = summarise(
            join_dimension(members, dense_pages, page_keys, "left_semi"),
            page_keys,
            bitmap=bitmap_construct_agg("bit"),
        )
        item_bitmaps = summarise(
            join_dimension(spokes, hub_bitmaps, "basket"),
            ["item", "page"],
            bitmap=bitmap_or_agg("bitmap"),
        )
        sparse_pairs = join_dimension(
            build_neighbour_pairs(
                join_dimension(members, dense_pages, page_keys, "left_anti")
            ),
            bit_positions,
            "neighbour",
        )
        bitmap_byte = conv(
            F.hex(substr("bitmap", floor(col("bit") / 8) + 1, lit(1))), 16, 10
        ).cast("int")
        is_in_bitmap = getbit(bitmap_byte, col("bit") % 8).eqNullSafe(1)
        return union_all(
            item_bitmaps.select("item", bitmap_count("bitmap").alias("reached")),
            join_dimension(sparse_pairs, item_bitmaps, ["item", "page"], "left")
            .filter(~is_in_bitmap)
            .select("item", lit(1).alias("reached")),
        )

    def _flows(self, edges: DataFrame, scores: DataFrame) -> DataFrame:
        """Return the unaggregated PageRank contributions (``flow``) that each ``item`` receives from its neighbours."""
        salted_scores = scores.select(
            "item",
            "score",
            explode(sequence(lit(0), _num_edge_partitions() - 1)).alias("part"),
        )
        edge_contribs = edges.join(
            hint_shuffle_join(salted_scores), ["item", "part"]
        ).select(
            col("neighbour").alias("item"), (col("score") * col("share")).alias("flow")
        )
        if self._spokes is None:
            return edge_contribs
        spoke_contribs = join_dimension(
            self._spokes, hint_shuffle_join(scores.drop("strength")), "item"
        )
        spoke_contribs = spoke_contribs.withColumn(
            "given", col("score") / col("strength")
        )
        with_hub_totals = join_dimension(
            spoke_contribs,
            hint_shuffle_join(
                summarise(spoke_contribs, ["basket"], pool=F.sum("given"))
            ),
            "basket",
        )
        return union_all(
            edge_contribs,
            with_hub_totals.select("item", (col("pool") - col("given")).alias("flow")),
        )


def _num_edge_partitions() -> Column:
    """Return the number of salted partitions for an item's edges, using ``strength`` as an upper bound on their count."""
    return ceil(col("strength") / EDGES_PER_PART)
