"""Connected components of a graph with string or numeric node ids."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from rxlists.operators.common.joins import salted_join
from rxlists.sources.scratch import materialize, stage_as_parquet

# Number of Arrow batches of edges that a task contracts at a time.
BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots have no row of their own. Each task first contracts its edges locally, which resolves any
    component contained in a single chunk. The rest are resolved by alternating large-star and
    small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The
    number of iterations grows only logarithmically with path length.
    """
    src, dst = edges.columns
    edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize(
        _contract_locally(edges.filter("node != root").distinct()).distinct()
    )
    while not _is_star_forest(edges):
        edges = stage_as_parquet(_small_star(materialize(_large_star(edges))))
    return edges


def _contract_locally(edges: DataFrame) -> DataFrame:
    """Replace each bounded chunk of sorted edges with star graphs that connect the same nodes."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            endpoints = pa.Table.from_batches(chunk).columns
            nodes = pc.unique(
                pa.chunked_array(endpoints[0].chunks + endpoints[1].chunks)
            ).sort()
            src, dst = (pc.index_in(column, nodes).to_numpy() for column in endpoints)
            roots = np.arange(len(nodes))
            while (src != dst).any():
                np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                src, dst = roots[src], roots[dst]
            star_edges = pa.record_batch({"node": nodes, "root": nodes.take(roots)})
            yield star_edges.filter(roots != np.arange(len(nodes)))

    sorted_edges = edges.repartitionByRange("root", "node").sortWithinPartitions("root")
    return sorted_edges.mapInArrow(contract_partition, edges.schema)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root points to another root."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "name"))
    node_stats = endpoints.groupBy("name").agg(
        count_if(col("end") == 0).alias("n_roots"), F.max("end").alias("is_root")
    )
    return node_stats.filter("n_roots + is_root > 1").isEmpty()


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("node", "root")
    joined = salted_join(
        edges, min_neighbours, ["root"], spread_by=["node"], how="left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(edges, _lowest_neighbours(edges), ["node"], spread_by=["root"])
    child_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(
        child_node.alias("node"), col("lowest").alias("root")
    ).distinct()
