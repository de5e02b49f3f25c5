"""Connected components of a graph given as an edge list."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridops.session import checkpoint

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` of the edges (`a`, `b`) with the smallest node in its `component`.

    Each task contracts its partition of the edges into star graphs around local roots. Roots that share a
    node form a smaller graph, which is solved recursively until it fits in one partition. No task holds more
    than about `EDGES_PER_TASK` edges, regardless of component size or node degree.
    """

    def find_local_roots(batches):
        frames = list(batches)
        if not frames:
            return
        endpoints, nodes = pd.factorize(pd.concat(frames).to_numpy().ravel(), sort=True)
        a = endpoints[0::2]
        b = endpoints[1::2]
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pd.DataFrame({"a": nodes, "b": nodes[root]})

    edges = checkpoint(
        edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        ).distinct()
    )
    num_partitions = math.ceil(edges.count() / EDGES_PER_TASK)
    partitioned = (
        edges.repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    local_roots = partitioned.mapInPandas(find_local_roots, edges.schema).toDF(
        "node", "root"
    )
    if num_partitions <= 1:
        return local_roots.toDF("node", "component")

    local_roots = checkpoint(local_roots)
    min_roots = checkpoint(
        local_roots.groupBy("node").agg(F.min("root").alias("least"))
    )
    root_edges = (
        local_roots.join(min_roots, "node")
        .where("root != least")
        .select("root", "least")
        .toDF("a", "b")
    )
    root_components = connected_components(root_edges).withColumnRenamed(
        "node", "least"
    )
    component = F.coalesce("component", "least").alias("component")
    return checkpoint(
        min_roots.join(root_components, "least", "left").select("node", component)
    )
