"""Near-duplicate detection: MinHash buckets generate candidate pairs, which are verified on the full shingle sets.

Documents with identical sets are first collapsed into one *node*, so exact duplicates add no further cost.
Buckets are never self-joined. Instead, each pass compares a few *pivots* with all bucket members and then
removes them, until no bucket could still connect two components. A cluster of near duplicates merges around
its first pivots. A cluster that only shares a template is pruned by counting how many of each member's
shingles occur outside its component. Both optimisations are exact: no match within a bucket is lost.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import (
    ROW_KEY,
    TEXT,
    ProtectedColumns,
    make_text_udf,
    with_row_key,
)
from riskloom.llm.minhash import SIGNATURE_TYPE, MinHash
from riskloom.llm.reach import compute_overlap_bounds
from riskloom.llm.verification import confirmed_links
from riskloom.operators.frames import aggregate, empty_dataframe, top_per_group
from riskloom.operators.graph import connected_components
from riskloom.operators.joins import lookup_join
from riskloom.session import task_count_for_workload
from riskloom.sources.scratch import Staged

# The first pass uses a few pivots; later passes use as many as fit in a task's memory.
# Passes continue until all candidates are resolved, so these limits do not affect recall.
FIRST_PIVOTS, MAX_PIVOTS = 32, 1_000
MAX_PIVOT_SHINGLES = 1_000_000
MIN_BLOCK_MEMBERS = 256
EDGES_PER_TASK = (200_000, 1_000_000)

_FIRST_ROW_KEY = [f"first.{name}" for name in ROW_KEY]


class _ComponentFinder:
    """Finds the connected components of the verified matches within buckets.

    A member is a node in a bucket of `n` nodes, with its shingle set `size`, current `component` and `reach`:
    an upper bound on the number of shingles it shares with any unresolved node in another component.
    """

    def __init__(self, shingle_sets: DataFrame, percent: int, exit_stack: ExitStack):
        self._percent, self._scratch = percent, exit_stack
        self._sets = self._stage(shingle_sets).rows
        self._found = empty_dataframe(
            shingle_sets.sparkSession, "node long, component long"
        )
        self._n_links = 0

    def components(self, buckets: DataFrame) -> DataFrame:
        """Given (bucket, node, size) rows, return the `component` of each node connected to one with a smaller id."""
        members = self._undecided(
            buckets.selectExpr("*", "size AS reach", "node AS component")
        )
        members = self._pass(members, FIRST_PIVOTS)
        if not members.isEmpty():
            members = self._undecided(self._with_reach(members))
        while not members.isEmpty():
            members = self._pass(members, MAX_PIVOTS)
        return self._found

    def _stage(self, rows: DataFrame) -> Staged:
        return self._scratch.enter_context(Staged(rows))

    def _could_link(self, other_size: str) -> str:
        """Build a SQL predicate for whether a member's overlap bound allows a match with a set of the given size."""
        return f"100 * reach >= {self._percent} * (size + {other_size} - reach)"

    def _undecided(self, members: DataFrame) -> DataFrame:
        """Return the members that could still match another component.

        `outsider` flags members that are not in their bucket's largest component.
        """
        component_stats = aggregate(
            members, ["bucket", "component"], "count(*) AS n", "min(size) AS smallest"
        )
        agg_exprs = (
            "count(*) AS parts",
            "max_by(component, n) AS largest",
            "min(smallest) AS smallest",
            "sum(n) AS n",
        )
        with Staged(
            aggregate(component_stats, ["bucket"], *agg_exprs).filter("n > 1")
        ) as bucket_stats:
            joined = lookup_join(members.drop("n"), bucket_stats, ["bucket"], uses="n")
            candidates = joined.filter(f"parts > 1 AND {self._could_link('smallest')}")
            flagged = candidates.withColumn("outsider", F.expr("component != largest"))
            return self._stage(flagged.drop("parts", "largest", "smallest")).rows

    def _pass(self, members: DataFrame, n_pivots: int) -> DataFrame:
        """Compare each bucket's pivots with all its members and return the unresolved non-pivot members."""
        # Central members produce the most matches, and only outsiders keep a bucket unresolved.
        ranked = top_per_group(
            members, ["bucket", "outsider"], "size - reach, node", n_pivots
        )
        pivots = self._stage(
            ranked.filter(f"position = 1 OR position * size <= {MAX_PIVOT_SHINGLES}")
        )
        non_pivots = members.join(pivots.for_join(), ["bucket", "node"], "left_anti")

        n_blocks = f"ceil(n / {max(MIN_BLOCK_MEMBERS, 2 * n_pivots)})"
        cols = ("bucket", "node", "component")
        replicated = pivots.rows.selectExpr(
            *cols, f"explode(sequence(0, {n_blocks} - 1)) AS block", "true AS is_pivot"
        )
        salted = non_pivots.selectExpr(
            *cols, f"pmod(xxhash64(node), {n_blocks}) AS block", "false AS is_pivot"
        )
        self._merge(
            confirmed_links(
                replicated.union(salted).join(self._sets.drop("component"), "node"),
                self._percent,
            )
        )

        updated = non_pivots.drop("component").join(self._found, "node", "left")
        return self._undecided(
            updated.withColumn("component", F.coalesce("component", "node"))
        )

    def _merge(self, edges: DataFrame) -> None:
        with Staged(edges) as new_edges:
            if n_new_edges := new_edges.rows.count():
                self._n_links += n_new_edges
                n_tasks = task_count_for_workload(
                    edges.sparkSession, self._n_links, *EDGES_PER_TASK
                )
                all_edges = new_edges.rows.union(self._found).coalesce(n_tasks)
                self._found = connected_components(all_edges).toDF("node", "component")

    def _with_reach(self, members: DataFrame) -> DataFrame:
        """Tighten each node's overlap bound and prune nodes that cannot meet the similarity threshold."""
        # The shingle sets of resolved nodes are no longer needed.
        self._sets = self._stage(
            self._sets.join(members.select("node", "component").distinct(), "node")
        ).rows
        with_bounds = members.drop("reach").join(
            compute_overlap_bounds(self._sets), "node"
        )
        return self._stage(with_bounds.filter(self._could_link("reach"))).rows


def _deduplicate_by_key(keyed_docs: DataFrame) -> DataFrame:
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(ROW_KEY)} ORDER BY {ROW_KEY[0]})"
    )
    return keyed_docs.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")


def _components(keyed_docs: DataFrame, nodes: DataFrame, method: MinHash) -> DataFrame:
    """Bucket nodes by LSH band, compute full shingle sets for those that collide, and find connected components."""
    with ExitStack() as stack:
        banded = nodes.selectExpr("explode(bands) AS band", "node", "size")
        with Staged(
            aggregate(banded, ["band"], "count(*) AS n", "min(node) AS bucket").filter(
                "n > 1"
            )
        ) as collisions:
            # Near duplicates collide in most bands. Keying buckets by their smallest node id merges those into one.
            members = (
                lookup_join(banded, collisions, ["band"], uses="n")
                .select("bucket", "node", "size")
                .distinct()
            )
            buckets = stack.enter_context(Staged(members)).rows

        candidates = nodes.join(buckets.select("node").distinct(), "node").select(
            "node", *_FIRST_ROW_KEY
        )
        texts = _deduplicate_by_key(
            keyed_docs.select(*ROW_KEY, "text").join(
                candidates.hint("shuffle_hash"), ROW_KEY
            )
        )
        shingles = make_text_udf(method.shingle_sets, "array<long>")(F.expr(TEXT))
        return _ComponentFinder(
            texts.select("node", shingles.alias("shingles")), method.percent, stack
        ).components(buckets)


def _first_row_per_digest(
    keyed_docs: DataFrame, signatures: DataFrame, method: MinHash
) -> Staged:
    """Map each shingle set `digest` to the `first` row of its duplicate group."""
    agg_exprs = (
        "min(itself) AS first",
        "any_value(n_shingles) AS size",
        "any_value(bands) AS bands",
        "count(*) AS n",
    )
    distinct_sets = aggregate(signatures, ["digest"], *agg_exprs)
    with Staged(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    ) as nodes:
        joined = nodes.rows.join(
            _components(keyed_docs, nodes.rows, method), "node", "left"
        )
        assignments = joined.selectExpr(
            "digest", "first", "n", "coalesce(component, node) AS component"
        )
        with Staged(
            aggregate(
                assignments, ["component"], "min(first) AS first", "count(*) AS sets"
            )
        ) as first_rows:
            with_first_row = lookup_join(
                assignments.drop("first"), first_rows, ["component"], uses="sets"
            )
            return Staged(with_first_row.select("digest", "first", "n"))


def _assign_duplicate_groups(keyed_docs: DataFrame, method: MinHash) -> DataFrame:
    """Return each row's `doc_id` and `n_shingles`, with the id and row key of its group's `first` row."""
    signature = make_text_udf(method.signatures, SIGNATURE_TYPE)(F.expr(TEXT))
    row_ref = F.expr(
        f"struct(doc_id IS NULL AS nameless, doc_id, {', '.join(ROW_KEY)}) AS itself"
    )
    signatures = Staged(
        keyed_docs.select(row_ref, signature.alias("signature")).select(
            "itself", "signature.*"
        )
    ).rows
    joined = lookup_join(
        signatures.drop("bands"),
        _first_row_per_digest(keyed_docs, signatures, method),
        ["digest"],
        uses="n",
    )
    return joined.selectExpr(
        "itself.doc_id", "n_shingles", "IF(n_shingles > 0, first, itself) AS first"
    )


def near_duplicate_groups(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and
    `kept` (whether that is the row's own id).

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle forms
    a single shingle, long texts are not truncated, and a null or empty text has no shingles and
    matches nothing. The similarity threshold is inclusive.

    Rows are matched on text alone, so duplicate rows get identical results. A group's id is null only
    if all its members have null ids. Other columns are ignored. Empty input returns no rows.
    """
    return _assign_duplicate_groups(
        with_row_key(docs.select("doc_id", "text")), method
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one full row, the one with the smallest id, from each group in `near_duplicate_groups`."""
    protected = ProtectedColumns(docs)
    keyed_docs = with_row_key(protected.rows)
    first_keys = (
        _assign_duplicate_groups(keyed_docs, method).select(*_FIRST_ROW_KEY).distinct()
    )
    return protected.restore(
        _deduplicate_by_key(
            keyed_docs.join(first_keys.hint("shuffle_hash"), ROW_KEY, "left_semi")
        ).drop(*ROW_KEY)
    )
