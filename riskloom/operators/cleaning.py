"""Validate rows against the published table's constraints and apply corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.errors import SchemaError
from riskloom.functions.ledger import (
    ID_BIT_MASK,
    ID_BITMAP_BUCKET,
    IS_VALID,
    VIOLATIONS,
    null_if_non_finite_money,
)
from riskloom.operators.frames import aggregate
from riskloom.sources.schemas import LEDGER_COLUMNS, PAYMENT_COLUMNS
from riskloom.sources.scratch import Staged, materialise

ID_RANGE_BITS = 40


def valid_rows(ledger: DataFrame) -> DataFrame:
    """Return the rows that satisfy the published table's constraints, unchanged."""
    return ledger.filter(IS_VALID)


def rejected_rows(ledger: DataFrame) -> DataFrame:
    """Return the invalid rows with their `violations`, using the first violation as the `reason`."""
    return ledger.filter(f"NOT ({IS_VALID})").selectExpr(
        "*", f"{VIOLATIONS} AS violations", "violations[0] AS reason"
    )


def nullify_non_finite_money(ledger: DataFrame) -> DataFrame:
    """Replace NaN and infinite monetary values with null, matching how all raw data reports treat them."""
    return ledger.selectExpr(
        *(
            f"{null_if_non_finite_money(column)} AS {column}"
            for column in LEDGER_COLUMNS
        )
    )


def require_unique_ids(ledger: DataFrame) -> None:
    """Raise `SchemaError` with an example id if any transaction id is duplicated."""
    buckets = aggregate(
        ledger,
        [f"{ID_BITMAP_BUCKET} AS run"],
        f"count(transaction_id) - bit_count(bit_or({ID_BIT_MASK})) AS repeats",
    )
    duplicate_count, bucket = (
        buckets.filter("repeats > 0").selectExpr("sum(repeats)", "min(run)").first()
    )
    if duplicate_count:
        id_counts = aggregate(
            ledger.filter(f"{ID_BITMAP_BUCKET} = {bucket}"),
            ["transaction_id"],
            "count(*) AS uses",
        )
        example_id = id_counts.filter("uses > 1").first().transaction_id
        raise SchemaError(
            f"{duplicate_count:,} rows repeat a transaction id, for example {example_id}."
        )


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each transaction, breaking ties by the highest correction id.

    Taking a maximum makes the result independent of arrival order, batching and redelivery.
    """
    latest_expr = (
        f"max(struct(issued_at, correction_id, {', '.join(PAYMENT_COLUMNS)})) AS newest"
    )
    return aggregate(corrections, ["transaction_id"], latest_expr).select(
        "transaction_id", "newest.*"
    )


def apply_corrections(target: DataFrame, corrections: Staged) -> DataFrame:
    """Upsert the output of `latest_corrections` into a table that tracks `correction_id` and `issued_at` per row.

    A row is replaced only by a newer correction. If the corrections are small enough to broadcast, the target
    is not shuffled. Otherwise it is scanned once, by a full outer join that also finds the rows to insert.
    """
    update_columns = ("issued_at", "correction_id", *PAYMENT_COLUMNS)
    updates = corrections.for_join().selectExpr(
        "transaction_id", f"struct({', '.join(update_columns)}) AS offer"
    )
    is_newer = "(offer.issued_at, offer.correction_id) > (issued_at, correction_id)"

    def apply_updates(df: DataFrame, condition: str) -> DataFrame:
        return df.withColumns(
            {
                name: F.expr(f"IF({condition}, offer.{name}, {name})")
                for name in update_columns
            }
        ).drop("offer")

    if not corrections.is_small:
        updates = updates.withColumnRenamed("transaction_id", "offer_id")
        joined = target.join(updates, F.expr("transaction_id = offer_id"), "full")
        merged = apply_updates(
            joined, f"{is_newer} OR (transaction_id IS NULL AND offer IS NOT NULL)"
        )
        return merged.withColumn(
            "transaction_id", F.expr("coalesce(transaction_id, offer_id)")
        ).drop("offer_id")
    updated = apply_updates(target.join(updates, "transaction_id", "left"), is_newer)
    matched_ids = target.select("transaction_id").join(
        updates, "transaction_id", "left_semi"
    )
    return updated.unionByName(
        corrections.rows.join(matched_ids, "transaction_id", "left_anti"),
        allowMissingColumns=True,
    )


def unused_id_range(ids: DataFrame) -> int:
    """Return the start of a range of 2^40 transaction ids that contains none of `ids`.

    The first range is reserved for the source system, so its future ids cannot collide with those allocated here.
    """
    used_ranges = materialise(
        ids.selectExpr(
            f"shiftright(transaction_id, {ID_RANGE_BITS}) AS number"
        ).distinct()
    )
    candidate_ranges = (
        used_ranges.filter("number >= 0")
        .selectExpr("number + 1")
        .union(ids.sparkSession.range(1, 2))
    )
    return (
        candidate_ranges.toDF("number")
        .subtract(used_ranges)
        .selectExpr("min(number)")
        .first()[0]
        << ID_RANGE_BITS
    )
