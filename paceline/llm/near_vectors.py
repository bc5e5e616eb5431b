"""Near copies among embeddings: vectors that point nearly the same way, and their groups.

Equal vectors are one node. Nodes are dealt out to shards of bounded size, and each shard
gets a small-world graph of its own. Then all vectors search one graph after the other:
a graph is small enough to broadcast, so the vectors are read where they lie and never
shuffled. A search only has to reach a group of linked nodes. All nodes of that group are
then compared in double precision, so a group of any size is counted whole, and groups
that are narrow enough to be linked throughout take no comparison of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.components import components
from paceline.llm.postings import bucket_count
from paceline.llm.tables import id_key, own_id, read_corpus_table, staged
from paceline.llm.vector_graph import NEIGHBOURS, Graph
from paceline.session import new_output_dir, path_join
from paceline.sources.store import write_table

#: Numbers in the vectors of a shard.
SHARD_VALUES = 1 << 20
#: Copies from which on a vector is hot: there are few such vectors, so their nodes are broadcast.
HOT_COPIES = 1 << 16
#: Searches that go through a graph together, and vectors compared at once.
SEARCHED, COMPARED = 1024, 4096

FOUND = "node long, other long, links long"


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1 with a digest that tells them apart; null where a vector has no direction."""
    for batch in batches:
        digests, units = [], []
        for values in batch["vector"].to_pylist():
            vector = np.array(values or [], float)
            largest = np.abs(vector).max(initial=0)
            if not 0 < largest < np.inf:  # also false if a component is null or not a number
                digests.append(None)
                units.append(None)
                continue
            vector = vector / largest
            units.append(vector / np.sqrt(vector @ vector))
            digests.append(blake2b(units[-1].tobytes(), digest_size=16).digest())
        yield pa.record_batch([batch["id"], pa.array(digests, pa.binary()), pa.array(units, pa.list_(pa.float64()))], names=["id", "digest", "unit"])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _connected(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The least node that links between a and b reach from each node."""
    least = np.arange(size)
    while True:
        lower = np.minimum(least[a], least[b])
        new = least.copy()
        np.minimum.at(new, a, lower)
        np.minimum.at(new, b, lower)
        new = new[new]
        if (new == least).all():
            return least
        least = new


def _graph(shard: pa.Table, cosine: float) -> pa.Table:
    """A shard as one row: its nodes group by group, and the graph over them."""
    units, nodes, sizes = _matrix(shard["unit"]), shard["node"].to_numpy(), shard["size"].to_numpy()
    order = np.random.default_rng(0).permutation(np.argsort(nodes))
    units, nodes, sizes = units[order], nodes[order], sizes[order]
    graph = Graph.build(units.astype(np.float32))
    a, b = np.repeat(np.arange(len(units)), graph.layers[0].shape[1]), graph.layers[0].ravel()
    a, b = a[b >= 0], b[b >= 0]
    linked = np.concatenate([np.zeros(0, bool), *((units[a[k : k + COMPARED]] * units[b[k : k + COMPARED]]).sum(1) >= cosine for k in range(0, len(a), COMPARED))])
    groups = _connected(a[linked], b[linked], len(units))
    recall = graph.audit(cosine, groups)
    columns = {"nodes": nodes, "sizes": sizes, "groups": groups, "units": units}
    columns = {name: pa.array([values.tobytes()]) for name, values in columns.items()}
    columns["layers"] = pa.array([[layer.astype(np.int32).tobytes() for layer in graph.layers]])
    return pa.table(columns | {"dims": [units.shape[1]], "width": [graph.width], "recall": [recall]})


GRAPHS = "nodes binary, sizes binary, groups binary, units binary, layers array<binary>, dims long, width long, recall double"


class Shard:
    """A shard's graph, and the members of each of its groups."""

    def __init__(self, row: dict):
        self.nodes, self.sizes, self.groups = (np.frombuffer(row[name], np.int64) for name in ("nodes", "sizes", "groups"))
        self.units = np.frombuffer(row["units"]).reshape(len(self.nodes), -1)
        layers = [np.frombuffer(layer, np.int32).reshape(-1, NEIGHBOURS).astype(np.int64) for layer in row["layers"]]
        self.graph = Graph(self.units.astype(np.float32), layers, row["width"])
        self.members = np.argsort(self.groups, kind="stable")
        self.starts = np.searchsorted(self.groups[self.members], np.arange(len(self.nodes) + 1))
        self.places = np.argsort(self.nodes)

    def own_group(self, nodes: np.ndarray) -> np.ndarray:
        """The group of nodes that are in this shard, -1 for others."""
        place = self.places[np.searchsorted(self.nodes, nodes, sorter=self.places).clip(max=len(self.nodes) - 1)]
        return np.where(self.nodes[place] == nodes, self.groups[place], -1)

    def reached(self, nodes: np.ndarray, units: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the groups that their searches reach, each pair once."""
        rows, groups = [np.arange(len(nodes))], [self.own_group(nodes)]
        for start in range(0, len(units), SEARCHED):
            queries = units[start : start + SEARCHED].astype(np.float32)
            if self.graph.width >= len(self.units):
                row, found = np.nonzero(queries @ self.graph.vectors.T >= cosine - 1e-4)
            else:
                ids, likeness = self.graph.search(queries, self.graph.width)
                row, place = np.nonzero(likeness >= cosine - 1e-4)
                found = ids[row, place]
            rows.append(row + start)
            groups.append(self.groups[found])
        pairs = np.unique(np.stack([np.concatenate(groups), np.concatenate(rows)]), axis=1)
        groups, rows = pairs[:, pairs[0] >= 0]
        return rows, groups

    def links(self, group: int, units: np.ndarray, cosine: float) -> np.ndarray:
        """How many vectors of a group each of the given ones is linked with.

        With the angles of both to one member known, most links follow from the triangle
        inequality; only vectors in between are compared.
        """
        members = self.members[self.starts[group] : self.starts[group + 1]]
        pivot, reach = self.units[members[0]], np.arccos(cosine)
        angle, own = (np.arccos((x @ pivot).clip(-1, 1)) for x in (self.units[members], units))
        order = np.argsort(angle)
        members, angle = members[order], angle[order]
        sizes = self.sizes[members]
        sure, possible = np.searchsorted(angle, reach - own - 1e-6), np.searchsorted(angle, reach + own + 1e-6)
        found = np.append(0, np.cumsum(sizes))[sure]
        for start in range(0, len(units), SEARCHED):
            part = slice(start, start + SEARCHED)
            for first in range(sure[part].min(), possible[part].max(), COMPARED):
                columns = np.arange(first, min(first + COMPARED, possible[part].max()))
                linked = units[part] @ self.units[members[columns]].T >= cosine
                found[part] += (linked & (columns >= sure[part, None])) @ sizes[columns]
        return found


def _found(batches: Iterator[pa.RecordBatch], shard, cosine: float) -> Iterator[pa.RecordBatch]:
    shard = Shard(shard.value)
    for batch in batches:
        if not batch.num_rows:
            continue
        nodes, units = batch["node"].to_numpy(), _matrix(batch["unit"])
        rows, groups = shard.reached(nodes, units, cosine)
        starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])[: len(groups)])
        links = [shard.links(groups[a], units[rows[a:b]], cosine) for a, b in zip(starts, np.append(starts[1:], len(groups)))]
        links = np.concatenate([np.zeros(0, np.int64), *links])
        some = links > 0
        yield pa.record_batch([pa.array(nodes[rows[some]]), pa.array(shard.nodes[groups[some]]), pa.array(links[some])], names=["node", "other", "links"])


def similar_vectors(
    vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding", shard_values: int = SHARD_VALUES
) -> DataFrame:
    """Link vectors whose cosine is at least `cosine`, and group what links join.

    Searches can miss links; each shard widens them until an audit against its own vectors
    finds at least 98 %. No pair below the threshold is linked.

    Returns one row per input row: the id column, n_links (other rows linked directly),
    component_id (the smallest id that links reach, its own included) and kept (whether that
    is its own). A vector that is null, empty or zero, or that has a null or non-finite
    component, links with nothing, and so do vectors of different lengths. Rows that
    repeat a vector are linked. A row without an id counts as the last; a group of such rows
    alone has a null component_id. Other columns are not read.
    """
    if not 0 < cosine <= 1:
        raise ValueError("cosine must be above 0 and at most 1")
    spark = vectors.sparkSession
    rows = vectors.select(id_key(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    units = staged(rows.mapInArrow(_units, "id long, digest binary, unit array<double>"), "unit-vectors")
    nodes = units.where("digest is not null").groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("size"), F.first("unit").alias("unit"))
    nodes = nodes.withColumn("dims", F.size("unit")).repartition(bucket_count(spark), "digest")
    nodes = staged(nodes.withColumn("node", F.monotonically_increasing_id()), "vector-nodes")

    shards = nodes.groupBy("dims").agg(F.ceil(F.count("*") * F.col("dims") / shard_values).alias("shards"))
    dealt = nodes.join(shards, "dims").select("dims", F.pmod(F.xxhash64("digest"), "shards").alias("shard"), "node", "size", "unit")
    dealt = dealt.repartition(bucket_count(spark), "dims", "shard")
    graphs = staged(dealt.groupBy("dims", "shard").applyInArrow(lambda shard: _graph(shard, cosine), GRAPHS), "vector-graphs")
    folder = new_output_dir(spark, "vector-links")
    for k, row in enumerate(graphs.toLocalIterator()):
        shard = spark.sparkContext.broadcast(row.asDict())
        queries = nodes.where(F.col("dims") == row.dims).select("node", "unit")
        write_table(queries.mapInArrow(partial(_found, shard=shard, cosine=cosine), FOUND), path_join(folder, f"shard={k}"))
        shard.unpersist()
    write_table(spark.createDataFrame([], FOUND), path_join(folder, "shard=-1"))
    found = spark.read.schema(FOUND).parquet(folder)

    roots = components(found.select(F.col("node").alias("a"), F.col("other").alias("b"))).withColumnRenamed("root", "group")
    # Each search finds its own vector and its copies too.
    totals = found.groupBy("node").agg((F.sum("links") - 1).alias("n_links"))
    named = nodes.select("node", "digest", "id", "size").join(totals, "node").join(roots, "node", "left").withColumn("group", F.coalesce("group", "node"))
    first = named.groupBy("group").agg(F.min("id").alias("component"))
    named = staged(named.join(first, "group").select("digest", "size", "n_links", "component"), "vector-groups")

    own = units.select("id", "digest")
    hot = own.join(F.broadcast(named.where(F.col("size") >= HOT_COPIES).drop("size")), "digest", "left")
    rest = hot.where("component is null").select("id", "digest").join(named.where(F.col("size") < HOT_COPIES).drop("size"), "digest", "left")
    every = hot.where("component is not null").unionByName(rest).withColumn("component", F.coalesce("component", "id"))
    kept = (F.col("component") == F.col("id")).alias("kept")
    return every.select(own_id("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own_id("component").alias("component_id"), kept)


def similar_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near copies and its group, at a cosine of 0.9."""
    return similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))
