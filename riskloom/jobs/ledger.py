"""Ledger ingestion jobs: load CSV deliveries, run quality checks, publish the table and apply incremental updates."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame

from riskloom.operators import cleaning, exploration, ingest, quality
from riskloom.operators.frames import union_all
from riskloom.sources.schemas import LEDGER_SCHEMA, LEDGER_COLUMNS
from riskloom.sources.scratch import Staged, materialise
from riskloom.sources.store import Store
from riskloom.sources.tables import require_columns

CLEAN = "clean_ledger"
CLEANING_REPORT = "cleaning_report.json"
TRANSACTIONS = "transactions"
PUBLISH_REPORT = "publish_report.json"
REJECTED_CORRECTIONS = "rejected_corrections"
# Lineage columns for rows written by a correction or a later delivery. They make both operations idempotent.
LINEAGE_SCHEMA = (
    "correction_id bigint, issued_at timestamp_ntz, file_name string, line_no bigint"
)


def ingest_deliveries(lines: DataFrame, store: Store) -> DataFrame:
    """Load CSV lines into the clean ledger and return every loaded row with its `reason` for exclusion, if any.

    Also writes the excluded rows, the rejected files and the cleaning report.
    """
    headers = materialise(ingest.check_headers(lines))
    loaded = ingest.load_payments(lines, headers)
    store.write_all(
        {
            CLEAN: loaded.filter("reason IS NULL").drop("reason"),
            "excluded_rows.csv": loaded.filter("reason IS NOT NULL"),
            "refused_files.json": headers.filter("NOT is_valid").select(
                *ingest.FILE_REPORT_COLUMNS
            ),
        }
    )
    store.write(CLEANING_REPORT, ingest.cleaning_report(loaded))
    return loaded


def check_quality(ledger: DataFrame, store: Store) -> DataFrame:
    """Write all data quality reports for a raw ledger and return the summary."""
    require_columns(ledger, LEDGER_COLUMNS)
    store.write_document("schema.json", json.dumps(quality.schema_report(ledger)))
    reports = {
        "quality_summary.json": quality.quality_summary(ledger),
        "fraud_by_type.json": exploration.raw_fraud_by_type(ledger),
        "account_prefixes.json": quality.account_prefix_crosstab(ledger),
        "balance_consistency.json": quality.balance_consistency(ledger),
        "flag_against_label.json": quality.flag_crosstab(ledger),
    }
    return store.write_all(reports)["quality_summary.json"]


def publish(ledger: DataFrame, store: Store) -> DataFrame:
    """Overwrite the transaction table with the valid rows of `ledger` and quarantine the invalid ones.

    The table is also registered as the `transactions` temp view.
    """
    require_columns(ledger, LEDGER_COLUMNS)
    df = ledger.select(*LEDGER_COLUMNS)
    cleaning.require_unique_ids(df)
    outputs = {
        TRANSACTIONS: cleaning.valid_rows(df),
        "quarantine": cleaning.rejected_rows(df),
    }
    table = store.write_all(outputs)[TRANSACTIONS]
    table.createOrReplaceTempView(TRANSACTIONS)
    store.write(PUBLISH_REPORT, table.selectExpr("count(*) AS published_rows"))
    return table


def read_with_lineage(store: Store) -> DataFrame:
    """Read the transaction table with its `LINEAGE_SCHEMA` columns, which are null for rows unchanged since publishing."""
    store.require(TRANSACTIONS, "publish")
    return store.read(TRANSACTIONS, f"{LEDGER_SCHEMA}, {LINEAGE_SCHEMA}")


def open_transactions(store: Store) -> DataFrame:
    """Read the transaction table's ledger columns and register them as the `transactions` temp view."""
    table = read_with_lineage(store).select(*LEDGER_COLUMNS)
    table.createOrReplaceTempView(TRANSACTIONS)
    return table


def _replace_table(store: Store, df: DataFrame) -> DataFrame:
    store.write(TRANSACTIONS, df)
    open_transactions(store)
    return read_with_lineage(store)


def merge_corrections(corrections: DataFrame, store: Store) -> DataFrame:
    """Upsert a batch of corrections into the transaction table, and return it with each row's `correction_id`.

    The merge is committed atomically, so an interrupted run leaves either the old table or the new one.
    """
    table = read_with_lineage(store)
    require_columns(corrections, ("correction_id", "issued_at", *LEDGER_COLUMNS))
    rejected = cleaning.rejected_rows(corrections)
    if store.is_current(REJECTED_CORRECTIONS, since=PUBLISH_REPORT):
        rejected = rejected.unionByName(
            store.read(REJECTED_CORRECTIONS, rejected.schema)
        )
    store.write(REJECTED_CORRECTIONS, rejected.distinct())
    with Staged(
        cleaning.latest_corrections(cleaning.valid_rows(corrections))
    ) as latest:
        return _replace_table(store, cleaning.apply_corrections(table, latest)).select(
            *LEDGER_COLUMNS, "correction_id"
        )


def append_deliveries(
    lines: DataFrame, store: Store, reserved: Iterable[DataFrame] = ()
) -> DataFrame:
    """Ingest CSV lines, append the valid payments not yet in the transaction table, and return the table.

    Payments are keyed by file name and line number, so redelivering a file adds nothing. New rows get ids
    unused by the table and the `reserved` DataFrames. Invalid rows are written to `rejected_deliveries`.
    """
    table = read_with_lineage(store)
    cleaned = ingest_deliveries(lines, store).filter("reason IS NULL").drop("reason")
    store.write("rejected_deliveries", cleaning.rejected_rows(cleaned))
    new_rows = cleaning.valid_rows(cleaned).join(
        table.filter("file_name IS NOT NULL"), ["file_name", "line_no"], "left_anti"
    )
    if new_rows.isEmpty():
        return table
    id_offset = cleaning.unused_id_range(
        union_all(df.select("transaction_id") for df in (table, *reserved))
    )
    rekeyed = new_rows.selectExpr(
        f"{id_offset} + transaction_id AS transaction_id", "* EXCEPT (transaction_id)"
    )
    return _replace_table(store, table.unionByName(rekeyed, allowMissingColumns=True))
