"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.sources.workspace import materialize

_JOINS_PER_PLAN = 8


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.toDF(column, "_label")
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("_label", column))
        .select(*df.columns)
    )


def connected_components(edges: DataFrame, ordered_passes: int = 0) -> DataFrame:
    """Return (node, component) rows for a two-column edge list, identifying each component by one of its nodes.

    Each pass maps every node to the node with the lowest hash among itself and its neighbours, then relabels
    the edges. This is expected to remove a constant fraction of the nodes regardless of graph shape, so a
    chain of n nodes takes about log n passes over a shrinking edge list. Nodes with only self-loops are
    omitted.

    The first ``ordered_passes`` passes compare node IDs instead of hashes. This contracts a star centred on
    its lowest node in one pass, but makes little progress on a chain.
    """
    edges = materialize(edges.toDF("a", "b").filter("a <> b").distinct())
    labels = edges.toDF("node", "component").limit(0)
    mappings = []
    while not edges.isEmpty():
        nodes = F.array("a", "b")
        candidates = edges.select(F.explode(nodes).alias("node"), "a", "b").select(
            "node", F.explode(nodes).alias("to")
        )
        priority = (
            F.col("to")
            if len(mappings) < ordered_passes
            else F.xxhash64(F.lit(len(mappings)), "to")
        )
        mapping = materialize(
            candidates.groupBy("node").agg(F.min_by("to", priority).alias("component"))
        )
        contracted = _relabel(_relabel(edges, "a", mapping), "b", mapping).filter(
            "a <> b"
        )
        edges = materialize(
            contracted.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
        mappings.append(mapping)

    for join_count, mapping in enumerate(reversed(mappings), start=1):
        labels = _relabel(mapping, "component", labels)
        if join_count % _JOINS_PER_PLAN == 0:
            labels = materialize(labels)
    return labels
