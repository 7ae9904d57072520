"""Groups of documents that are linked by near-equal shingle sets.

Documents link when the intersection of their word-shingle sets holds at least
``percent`` % of the union. PartEnum signatures bring every linked pair into a
common signature group. The groups are joined into candidate clusters, and
each cluster's sets are compared exactly. The result is the same as that of
comparing all pairs; no pairs are written out.

Long passages that many documents share put unrelated sets into one signature
group. Small sketches tell most of them apart before groups are joined, so
clusters stay close to the true groups at any size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.shingles import may_link, parity_sketch, same_length, set_hash, shingle_sets, signatures
from starmart.llm.storage import stored
from starmart.llm.words import slices

CLUSTER_LIMIT = 4000  # sets that one task compares; larger clusters are split
PIVOTS = 200  # sets of a large cluster that all its others meet in one round


def shingle_table(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_id (null for an empty set) and sketch of each row."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                yield pa.record_batch([
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([np.uint64(set_hash(s)).astype(np.int64) if len(s) else None for s in sets], pa.int64()),
                    pa.array([parity_sketch(s) for s in sets], pa.binary())],
                    ["doc_id", "n_shingles", "set_id", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n_shingles long, set_id long, sketch binary")


def signature_table(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row (doc_id, signature) for each signature of each document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                signed = [signatures(s, percent).view(np.int64) for s in shingle_sets(part.column("text"), size)]
                ids = np.repeat(np.asarray(part.column("doc_id")), [len(s) for s in signed])
                yield pa.record_batch([pa.array(ids, pa.int64()),
                                       pa.array(np.concatenate(signed or [np.zeros(0, np.int64)]))],
                                      ["doc_id", "signature"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, signature long")


def candidate_edges(docs: DataFrame, table: DataFrame, size: int, percent: int, limit: int) -> DataFrame:
    """Edges (a, b) between set_ids that connect all linked sets, and few others.

    Rows travel with their doc_id, which compresses well. Signatures with the
    same documents count once, and one document stands for all with its set. Groups of more than ``limit`` documents are
    joined without a look at the sketches.
    """
    same = Window.partitionBy("signature")
    groups = (signature_table(docs, size, percent)
              .select("doc_id", F.count("*").over(same).alias("n"),
                      F.bit_xor(F.xxhash64("doc_id")).over(same).alias("group"))
              .where("n > 1").distinct())
    sets = table.where("set_id is not null").groupBy("set_id").agg(
        F.min_by(F.struct("doc_id", "n_shingles", "sketch"), "doc_id").alias("first")).select("set_id", "first.*")
    members = stored(groups.join(sets, "doc_id").select("group", "n", "set_id", "n_shingles", "sketch"), "candidates")

    def joined(sets: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        ids, sizes = np.array([s[0] for s in sets]), np.array([s[1] for s in sets])
        sketches = same_length([s[2] for s in sets])

        def near(pivot: int) -> tuple[np.ndarray, np.ndarray]:
            linked = may_link(sizes, sketches, pivot, percent)
            return linked, linked

        return pa.record_batch([pa.array(ids), pa.array(ids[merged(len(ids), near)])], ["a", "b"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            found = []
            for group, *member in zip(*(column.to_pylist() for column in batch.columns)):
                if group != current and held:
                    found.append(joined(held))
                    held = []
                current = group
                held.append(member)
            yield from pa.Table.from_batches(found).combine_chunks().to_batches() if found else []
        if held:
            yield joined(held)

    near = (members.where(F.col("n") <= limit).repartition("group").sortWithinPartitions("group")
            .select("group", "set_id", "n_shingles", "sketch").mapInArrow(rows, "a long, b long"))
    large = members.where(F.col("n") > limit).select("group", "set_id")
    return near.unionByName(large.join(large.groupBy("group").agg(F.min("set_id").alias("b")), "group")
                            .select(F.col("set_id").alias("a"), "b"))


def merged(n: int, links: Callable[[int], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` sets, the index of the first set of its linked group.

    ``links`` tells which sets link with a given one, and how close each is.
    Pairs inside one group need no comparison, and of two groups only one has
    to meet the rest. So all sets outside the largest group take a turn as
    pivot, and groups that hang together are settled after a few turns.
    """
    group, waiting, pivot = np.arange(n), np.ones(n, bool), 0
    first = True
    while True:
        linked, closeness = links(pivot)
        waiting[pivot] = False
        joined = np.isin(group, group[linked])
        group[joined] = group[joined].min()
        left = np.flatnonzero(waiting & (group != np.bincount(group).argmax()))
        if not len(left):
            return group
        pivot = int(np.where(waiting, closeness, -1).argmax()) if first else int(left[0])
        first = False


def links_from(pivot: int, flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, n: int,
               percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which sets link with set ``pivot``, and how many elements each shares with it."""
    mark = np.zeros(n, bool)
    mark[flat[starts[pivot]:starts[pivot] + sizes[pivot]]] = True
    shared = np.add.reduceat(mark[flat], starts, dtype=np.int64)
    return shared * 100 >= percent * (sizes + sizes[pivot] - shared), shared


def link_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each non-empty set, the index of the first set of its linked group."""
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])

    def exact(pivot: int) -> tuple[np.ndarray, np.ndarray]:
        linked, shared = links_from(pivot, flat, starts, sizes, len(values), percent)
        return linked, shared / (sizes + sizes[pivot] - shared)

    return merged(len(sets), exact)


def _compare_clusters(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Linked groups (set_id, root) within clusters (cluster, set_id, text), one task each."""

    def solved(cluster: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        ids = np.array([i for i, _ in cluster])
        root = ids[link_groups([s for _, s in cluster], percent)]
        return pa.record_batch([pa.array(ids), pa.array(root)], ["a", "b"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            for part in slices(batch, "text"):
                for key, i, s in zip(part.column("cluster").to_pylist(), part.column("set_id").to_pylist(),
                                     shingle_sets(part.column("text"), size)):
                    if key != current and held:
                        yield solved(held)
                        held = []
                    current = key
                    held.append((i, s))
        if held:
            yield solved(held)

    return (members.repartition("cluster").sortWithinPartitions("cluster", "set_id")
            .select("cluster", "set_id", "text").mapInArrow(rows, "a long, b long"))


def _meet_pivots(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) of members to pivots within blocks (cluster, block, pivot, set_id, text).

    A block's pivots come first and stay in memory; its other rows stream past.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, sets, known = None, [], [], None
        for batch in batches:
            for part in slices(batch, "text"):
                found = []
                for key, pivot, i, s in zip(zip(part.column("cluster").to_pylist(), part.column("block").to_pylist()),
                                            part.column("pivot").to_pylist(), part.column("set_id").to_pylist(),
                                            shingle_sets(part.column("text"), size)):
                    if key != block:
                        block, ids, sets, known = key, [], [], None
                    if pivot:
                        ids.append(i)
                        sets.append(s)
                        continue
                    if not ids:
                        continue
                    if known is None:
                        known, at = np.unique(np.concatenate(sets), return_inverse=True)
                        sizes = np.array([len(x) for x in sets])
                        holds = np.zeros((len(known) + 1, len(ids)), np.uint8)
                        holds[at, np.repeat(np.arange(len(ids)), sizes)] = 1
                    at = np.searchsorted(known, s)
                    at[known[np.minimum(at, len(known) - 1)] != s] = len(known)
                    shared = holds[at].sum(0, dtype=np.int64)
                    linked = shared * 100 >= percent * (len(s) + sizes - shared)
                    found += [(i, ids[j]) for j in np.flatnonzero(linked)]
                yield pa.record_batch([pa.array([x for x, _ in found], pa.int64()),
                                       pa.array([x for _, x in found], pa.int64())], ["a", "b"])

    keys = ["cluster", "block"]
    return (members.repartition(*keys).sortWithinPartitions(*keys, F.desc("pivot"))
            .select(*keys, "pivot", "set_id", "text").mapInArrow(rows, "a long, b long"))


def _compare_large_clusters(members: DataFrame, size: int, percent: int, limit: int) -> DataFrame:
    """The same for clusters (with their count) too large for one task, in rounds.

    A cluster is cut into blocks. Each round sends some pivots of the cluster
    to all its blocks. Members outside the cluster's largest group take their
    turn as pivots until none is left; near copies hang together after the
    first round.
    """
    blocks = F.ceil(F.col("count") / limit)
    members = stored(members.select("cluster", "set_id", "text", blocks.alias("blocks"),
                                    F.expr("pmod(xxhash64(set_id), ceil(count / {}))".format(limit)).alias("block")),
                     "large-clusters")
    links = members.select(F.col("set_id").alias("a"), F.col("set_id").alias("b"))
    group = members.select("cluster", "set_id", F.col("set_id").alias("root"), F.lit(False).alias("done"))
    while True:
        sizes = group.groupBy("cluster", "root").count()
        largest = sizes.groupBy("cluster").agg(F.max_by("root", F.struct("count", "root")).alias("largest"))
        turn = Window.partitionBy("cluster").orderBy("set_id")
        pivots = stored(group.join(largest, "cluster").where("not done and root <> largest")
                        .withColumn("_turn", F.row_number().over(turn)).where(F.col("_turn") <= PIVOTS)
                        .select("set_id"), "pivots")
        if pivots.isEmpty():
            return links
        sent = (members.join(pivots, "set_id")
                .withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))).withColumn("pivot", F.lit(True)))
        met = _meet_pivots(sent.unionByName(members.withColumn("pivot", F.lit(False))), size, percent)
        links = stored(links.unionByName(met), "links")
        roots = connected_components(links).withColumnRenamed("node", "set_id")
        done = pivots.select("set_id", F.lit(True).alias("now"))
        group = stored(group.drop("root").join(roots, "set_id", "left").join(done, "set_id", "left")
                       .select("cluster", "set_id", F.coalesce("root", "set_id").alias("root"),
                               (F.col("done") | F.col("now").isNotNull()).alias("done")), "groups")


def link_documents(docs: DataFrame, size: int = 3, percent: int = 90,
                   cluster_limit: int = CLUSTER_LIMIT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id that links reach, the document's own
    included. Documents without words link with nothing. Further columns of
    ``docs`` are ignored; doc_id identifies a row. Sets are identified by
    64-bit hashes.
    """
    table = stored(shingle_table(docs, size), "shingles")
    edges = candidate_edges(docs, table, size, percent, cluster_limit)
    clusters = connected_components(edges).toDF("set_id", "cluster")

    first = table.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    counted = clusters.join(clusters.groupBy("cluster").count(), "cluster").join(first, "set_id")
    members = docs.select("doc_id", "text").join(counted, "doc_id").dropDuplicates(["set_id"])
    members = stored(members.select("cluster", "set_id", "text", "count"), "clusters")
    links = _compare_clusters(members.where(F.col("count") <= cluster_limit), size, percent)
    large = members.where(F.col("count") > cluster_limit)
    if not large.isEmpty():
        split = connected_components(_compare_large_clusters(large, size, percent, cluster_limit))
        links = links.unionByName(split.toDF("a", "b"))
    links = stored(links.toDF("set_id", "root"), "links")

    grouped = table.select("doc_id", "n_shingles", "set_id").join(links, "set_id", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "set_id"))
    smallest = (grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id")))
    return grouped.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets overlap by 90 % or more."""
    return link_documents(spark.read.parquet(f"{root}/documents.parquet"))
