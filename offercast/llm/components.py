"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from offercast.llm.batches import map_batches
from offercast.session import ROWS_PER_KEY
from offercast.sizing import prepare_lookup_table
from offercast.sources.folders import stage


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return a lookup table from each `node` in the (`left`, `right`) edges to `label`, its component's smallest id.

    Contracts the graph recursively by relabeling each node to the lowest-hash node among itself and its neighbors.
    Each round removes a constant fraction of the nodes on average, even for long chains and large stars, and uses
    only aggregations with map-side combine. Once the remaining edges fit in one task, union-find resolves them.
    """
    edges = stage(edges.filter(F.col("left") != F.col("right")).select("left", "right"))
    if edges.count() <= ROWS_PER_KEY.get(edges.sparkSession):
        return prepare_lookup_table(
            map_batches(edges.coalesce(1), _union_find, "node long, label long")
        )

    min_hash_node = least(
        *(
            struct(xxhash64(lit(seed), col), F.col(col).alias("id"))
            for col in edges.columns
        )
    )
    candidates = edges.select(
        explode(array("left", "right")).alias("node"), min_hash_node.alias("offer")
    )
    labels = prepare_lookup_table(
        candidates.groupBy("node").agg(F.min("offer")["id"].alias("label"))
    )
    relabeled = relabel(relabel(edges, "left", labels), "right", labels)
    contracted = relabeled.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )

    components = stage(
        relabel(labels, "label", connected_components(contracted.distinct(), seed + 1))
    )
    min_node_ids = prepare_lookup_table(components.groupBy("label").agg(F.min("node")))
    return prepare_lookup_table(relabel(components, "label", min_node_ids))


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map `column` through a two-column lookup table, leaving unmatched values unchanged."""
    joined = df.join(
        labels.toDF("_old", "_new"), F.col(column) == F.col("_old"), "left"
    )
    return joined.withColumn(column, coalesce("_new", column)).drop("_old", "_new")


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for batch in batches:
        for edge in zip(
            batch["left"].to_pylist(), batch["right"].to_pylist(), strict=True
        ):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
    if nodes := list(parents):
        yield pa.record_batch(
            {"node": nodes, "label": [find_root(node) for node in nodes]}
        )
