"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.operators.frames import summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.storage.scratch import materialize_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component ``label`` of every ``node`` connected to another node by the edges ``(a, b)``.

    Each iteration orders the nodes by a new hash and contracts those with the same representative. This shrinks
    every component by a constant fraction, so a chain converges in a logarithmic number of iterations, and
    each iteration processes fewer edges than the last. A label is one of the component's nodes.
    """
    mappings = []
    while not (edges := materialize_table(_normalize_edges(edges))).isEmpty():
        representatives = _label_by_min_hash(edges, salt=len(mappings))
        mappings.append(
            materialize_table(_relabel_nodes(representatives, "label", representatives))
        )
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        )
    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "label", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order the endpoints so that ``a < b``, and deduplicate."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _label_by_min_hash(edges: DataFrame, salt: int) -> DataFrame:
    """Label each node with the lowest-hash node among itself and its neighbours."""
    endpoints = [
        struct(xxhash64(lit(salt), side).alias("draw"), col(side).alias("node"))
        for side in "ab"
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return summarise(candidates, ["node"], label=F.min("offer")["node"])


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = join_dimension(
        df, labels.select("node", "label").toDF(column, "followed"), column, "left"
    )
    return joined.withColumn(column, coalesce("followed", column)).drop("followed")
