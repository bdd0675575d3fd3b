"""Graph algorithms for finding fraud rings (connected components) and tracing stolen funds between accounts."""

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.functions.numbers import to_cents, from_cents
from riskloom.operators.frames import aggregate, union_all
from riskloom.operators.joins import (
    SALT_COLUMN,
    detect_hot_key_predicates,
    lookup_join,
    salted_join,
    with_salt,
)
from riskloom.sources.scratch import Staged, bucketed, materialise

# Number of Arrow batches of edges that a task merges at a time, which bounds its memory use.
BATCHES_PER_MERGE = 100
# Compact the per-hop tables into one whenever this many accumulate.
HOPS_PER_COMPACTION = 8
# Parent and ring lookups are about as large as the other side of the join and change on every iteration.
# Broadcasting would send them all through the driver, so lookups above this size are shuffled instead.
BROADCAST_BYTES = 256 * 1024


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges, preserving connectivity: link each account to its local component's smallest."""
    for chunk in batched(batches, BATCHES_PER_MERGE):
        edges = pa.Table.from_batches(chunk)
        accounts = pc.unique(
            pa.chunked_array(edges["account"].chunks + edges["parent"].chunks)
        ).sort()
        endpoints = np.stack(
            [
                pc.index_in(edges[column], accounts).to_numpy()
                for column in ("account", "parent")
            ]
        )
        root = np.arange(len(accounts))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        non_roots = np.flatnonzero(root != np.arange(len(accounts)))
        yield pa.record_batch(
            {
                "account": accounts.take(non_roots),
                "parent": accounts.take(root[non_roots]),
            }
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each account has at most one parent and every parent is a root."""
    endpoints = edges.selectExpr(
        "posexplode(array(parent, account)) AS (is_child, name)"
    )
    degrees = aggregate(
        endpoints, ["name"], "sum(is_child) AS parents", "count(*) AS uses"
    )
    return degrees.filter("parents > 0 AND uses > 1").isEmpty()


def _run_star_contraction(edges: DataFrame, exit_stack: ExitStack) -> DataFrame:
    """Run one large-star and one small-star step. Staged data is released when `exit_stack` closes."""

    def stage(df: DataFrame) -> Staged:
        return exit_stack.enter_context(Staged(df, small_bytes=BROADCAST_BYTES))

    # Large-star: redirect each edge from its parent to that parent's smallest parent.
    grandparents = stage(
        aggregate(edges, ["account AS parent"], "min(parent) AS lowest")
    )
    joined = lookup_join(edges, grandparents, ["parent"], "left")
    large_star_edges = stage(
        joined.selectExpr("account", "coalesce(lowest, parent) AS parent")
    ).rows
    # Small-star: keep only each account's smallest parent, and attach its other parents to that one.
    min_parents = stage(
        aggregate(large_star_edges, ["account"], "min(parent) AS lowest")
    )
    child_expr = "IF(parent = lowest, account, parent) AS account"
    return lookup_join(large_star_edges, min_parents, ["account"]).selectExpr(
        child_expr, "lowest AS parent"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (a, b), map each non-root `account` to a `parent`, the smallest account name in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and the iteration count is logarithmic in
    component size. A hub's neighbours are never collected: each step is a min aggregation and a join.
    """
    parent_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS account", "least(a, b) AS parent"
    )
    with ExitStack() as iteration_stack:
        while True:
            contracted = Staged(
                parent_edges.distinct()
                .mapInArrow(_contract_local_edges, parent_edges.schema)
                .distinct()
            )
            iteration_stack.close()
            if _is_star_forest(contracted.rows):
                return contracted.rows
            parent_edges = _run_star_contraction(
                iteration_stack.enter_context(contracted).rows, iteration_stack
            )


def fraud_rings(transactions: DataFrame) -> DataFrame:
    """Return every account involved in a fraud, with its ring (connected component) and that ring's totals."""
    frauds = materialise(
        transactions.filter("is_fraud = 1").selectExpr(
            "name_orig AS a", "name_dest AS b", f"{to_cents('amount')} AS cents"
        )
    )
    # Attribute each fraud to its sender only, to avoid double counting within a ring.
    endpoints = frauds.selectExpr(
        "stack(2, a, 1, cents, b, 0, 0D) AS (account, frauds, cents)"
    )
    account_totals = aggregate(
        endpoints, ["account"], "sum(frauds) AS frauds", "sum(cents) AS cents"
    )
    members = materialise(
        account_totals.join(
            connected_components(frauds).hint("merge"), "account", "left"
        ).selectExpr(
            "account", "coalesce(parent, account) AS ring_id", "frauds", "cents"
        )
    )
    ring_totals = aggregate(
        members,
        ["ring_id"],
        "count(*) AS ring_accounts",
        "sum(frauds) AS ring_frauds",
        f"{from_cents('sum(cents)')} AS ring_amount",
    )
    staged_totals = Staged(ring_totals, small_bytes=BROADCAST_BYTES)
    enriched = lookup_join(
        members.select("account", "ring_id"), staged_totals, ["ring_id"]
    )
    return enriched.select(
        "account", "ring_id", "ring_accounts", "ring_frauds", "ring_amount"
    )


def _aggregate_reached_accounts(transfers: DataFrame, hops: int) -> DataFrame:
    return aggregate(
        transfers,
        ["name_dest AS account"],
        f"{hops} AS hops",
        "min(step) AS first_step",
    )


def _merge_reached_accounts(reached: list[DataFrame]) -> DataFrame:
    return aggregate(
        union_all(reached),
        ["account"],
        "min(hops) AS hops",
        "min(first_step) AS first_step",
    )


def _next_frontier(
    outgoing_edges: DataFrame, reached: list[DataFrame], hops: int
) -> Staged:
    """Return accounts reached for the first time or at an earlier step. Only the candidates' history is read."""
    with Staged(_aggregate_reached_accounts(outgoing_edges, hops)) as candidates:
        history = union_all(reached).join(candidates.for_join(), "account", "left_semi")
        joined = candidates.rows.join(
            aggregate(history, ["account"], "min(first_step) AS known"),
            "account",
            "left",
        )
        return Staged(
            joined.filter("known IS NULL OR first_step < known").drop("known")
        )


def trace_fraud_funds(transactions: DataFrame) -> DataFrame:
    """Find every account reachable from a fraudulent transfer through transfers in non-decreasing time order.

    `hops` is the shortest path length and `first_step` is the earliest arrival over all paths. Each iteration
    expands the frontier (accounts just reached for the first time or at an earlier step) by one transfer,
    until it is empty. Transfers are bucketed once, with hub accounts salted, so an iteration shuffles
    only its frontier and skips transfers that precede the frontier's earliest arrival.
    """
    transfers = transactions.filter("type = 'TRANSFER'").withColumnRenamed(
        "name_orig", "account"
    )
    (is_hub,) = detect_hot_key_predicates(transfers, ["account"])
    seed_accounts = _aggregate_reached_accounts(
        transfers.filter("is_fraud = 1"), hops=1
    )
    salted = with_salt(
        transfers.select("account", "name_dest", "step").distinct(), is_hub
    )
    with bucketed(
        salted, ["account", SALT_COLUMN], "step"
    ) as edges, ExitStack() as exit_stack:
        frontier, reached = Staged(seed_accounts), []
        for hops in count(2):
            if len(reached) == HOPS_PER_COMPACTION:
                compacted = Staged(_merge_reached_accounts(reached))
                exit_stack.close()
                reached = [exit_stack.enter_context(compacted).rows]
            reached.append(exit_stack.enter_context(frontier).rows)
            earliest_step = frontier.rows.selectExpr("min(first_step)").first()[0]
            if earliest_step is None:
                return Staged(_merge_reached_accounts(reached)).rows
            candidate_edges = edges.filter(f"step >= {earliest_step}")
            if frontier.is_small:
                outgoing_edges = candidate_edges.join(frontier.for_join(), "account")
            else:
                outgoing_edges = salted_join(
                    candidate_edges, frontier.rows, ["account"], is_hub
                )
            frontier = _next_frontier(
                outgoing_edges.filter("step >= first_step"), reached, hops
            )
