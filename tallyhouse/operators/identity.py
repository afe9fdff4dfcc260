"""Identity resolution: group user ids that are linked through shared sessions."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    min_by,
    nullif,
    xxhash64,
)

from tallyhouse.domain import NO_SESSION
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.inputs import create_empty_df
from tallyhouse.sources.scratch import materialize

# Approximate number of edges a task holds in memory at a time.
EDGES_PER_CHUNK = 1_000_000


def linked_users(cleaned: DataFrame) -> DataFrame:
    """Return each user's group id (the group's smallest user id), group size and shared session count.

    Events are first reduced to distinct user-session pairs. Each user is then linked to the session's
    smallest user id rather than to every other user, so the edge count is linear in the session's users.
    """
    nullable_session_id = nullif(col("session_id"), lit(NO_SESSION)).alias("session_id")
    user_sessions = materialize(
        cleaned.select("user_id", nullable_session_id).distinct(), "user-sessions"
    )
    valid_user_sessions = user_sessions.filter(isnotnull("session_id"))
    shared_sessions = (
        valid_user_sessions.groupBy("session_id")
        .agg(F.min("user_id").alias("anchor"), F.count("*").alias("users"))
        .filter(col("users") > 1)
    )
    edges = materialize(
        salted_join(valid_user_sessions, shared_sessions, ["session_id"])
        .groupBy("user_id", "anchor")
        .agg(F.count("*").alias("sessions")),
        "ties",
    )
    members = connected_components(edges.select("user_id", "anchor")).withColumnRenamed(
        "node", "user_id"
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        user_sessions.select("user_id")
        .unionByName(edges, allowMissingColumns=True)
        .unionByName(
            salted_join(members, groups, ["component"]), allowMissingColumns=True
        )
        .groupBy("user_id")
        .agg(
            coalesce(F.max("group_id"), "user_id").alias("group_id"),
            coalesce(F.max("group_size"), lit(1)).alias("group_size"),
            coalesce(F.sum("sessions"), lit(0)).alias("shared_sessions"),
        )
    )


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` in a two-column bigint edge list with a representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration assigns random
    priorities, merges every node into the minimum-priority node reachable within a single edge chunk,
    and relabels the edges. On average an iteration removes a constant fraction of the nodes, even on a
    long path, so the iteration count is logarithmic. Each iteration is materialized, so losing an
    executor means recomputing at most one.
    """
    edges = edges.toDF("a", "b")
    node_mappings = []
    for seed in count():
        if edges.isEmpty():
            break
        node_mapping = materialize(
            _find_local_representatives(edges, seed, edges_per_chunk), "merges"
        )
        node_mappings.append(node_mapping)
        relabelled = edges
        for endpoint in ("a", "b"):
            relabelled = salted_join(
                relabelled,
                node_mapping.toDF(endpoint, f"new_{endpoint}"),
                [endpoint],
                sample=edges,
            )
        contracted = relabelled.filter("new_a != new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = materialize(contracted.distinct(), "edges")

    labels = (
        node_mappings.pop()
        if node_mappings
        else create_empty_df(
            edges.sparkSession, {"node": "bigint", "component": "bigint"}
        )
    )
    for node_mapping in reversed(node_mappings):
        resolved = salted_join(
            node_mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = materialize(
            resolved.select("node", coalesce("final", "component").alias("component")),
            "labels",
        )
    return labels


def _find_local_representatives(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Map each node to the minimum-priority node reachable within any single edge chunk."""

    # Nested so that Spark serializes these functions with the task and executors don't need this package.
    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, priority_a, priority_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        priorities, first_idx, ranks = np.unique(
            np.r_[priority_a, priority_b], return_index=True, return_inverse=True
        )
        nodes = np.r_[a, b][first_idx]
        root = np.arange(len(first_idx))
        left, right = np.split(ranks, 2)
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != root[root]).any():
                root = root[root]
            left, right = root[left], root[right]
        return pa.record_batch(
            {"node": nodes, "root": nodes[root], "priority": priorities[root]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, edge_count = [], 0
        for batch in batches:
            for offset in range(0, batch.num_rows, edges_per_chunk):
                chunk.append(batch.slice(offset, edges_per_chunk))
                edge_count += chunk[-1].num_rows
                if edge_count >= edges_per_chunk:
                    yield contract_chunk(chunk)
                    chunk, edge_count = [], 0
        if chunk:
            yield contract_chunk(chunk)

    # For a given seed, xxhash64 is collision-free on 64-bit integers, so node priorities are unique.
    return (
        edges.select(
            "a",
            "b",
            *(
                xxhash64(lit(seed), endpoint).alias(f"priority_{endpoint}")
                for endpoint in ("a", "b")
            ),
        )
        .mapInArrow(contract_partition, "node bigint, root bigint, priority bigint")
        .groupBy("node")
        .agg(min_by("root", "priority").alias("component"))
    )
