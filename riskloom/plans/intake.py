"""Ledger ingestion, validation and corrections."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import analytics, ledger
from riskloom.operators import cleaning, ingest
from riskloom.plans.inputs import TREE_MODEL, load_fraud_model, read_raw_ledger
from riskloom.sources.deliveries import read_deliveries
from riskloom.sources.store import Store
from riskloom.sources.tables import read_as_stored, read_table


def ledger_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered CSV file's header against the ledger schema before loading."""
    return ingest.check_headers(read_deliveries(spark, data_dir)).select(
        *ingest.FILE_REPORT_COLUMNS
    )


def ingest_ledger_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV deliveries by column name, assign row IDs, and write the cleaned ledger with an audit report."""
    return ledger.ingest_deliveries(
        read_deliveries(spark, data_dir), Store(spark, output_dir)
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered rows that ingestion would accept and reject, without publishing anything."""
    lines = read_deliveries(spark, data_dir)
    return ingest.cleaning_report(
        ingest.parse_payments(ingest.data_lines(lines, ingest.check_headers(lines)))
    )


def ledger_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger row that fails the table's constraints, with all of its violations."""
    return cleaning.rejected_rows(read_raw_ledger(spark, data_dir)).select(
        "transaction_id", "reason", "violations"
    )


def publish_ledger_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the published transaction table with the valid ledger rows, and quarantine the invalid ones."""
    return ledger.publish(
        read_as_stored(spark, data_dir, "ledger_rows"), Store(spark, output_dir)
    )


def merge_ledger_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving labels, corrected rows and missing payments, publishing the table first if needed."""
    store = Store(spark, output_dir)
    if not store.is_current(ledger.PUBLISH_REPORT):
        publish_ledger_table(spark, data_dir, store.root)
    return ledger.merge_corrections(
        read_table(spark, data_dir, "ledger_corrections"), store
    )


def refresh_ledger_analytics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = TREE_MODEL,
) -> DataFrame:
    """Apply corrections and CSV deliveries to the stored table, then query and score it.

    Returns fraud, corrected row, delivered row and alert totals per transaction type. The refresh is idempotent.
    """
    store = Store(spark, output_dir)
    bundle = load_fraud_model(spark, data_dir, model)
    merge_ledger_corrections(spark, data_dir, store.root)
    reserved_id_sources = read_raw_ledger(spark, data_dir), read_table(
        spark, data_dir, "ledger_corrections"
    )
    ledger.append_deliveries(
        read_deliveries(spark, data_dir), store, reserved_id_sources
    )
    return analytics.refresh_analytics(store, bundle)
