"""Tests that a refresh shares table scans and matches standalone query results. All payments are synthetic."""

import pytest
from pyspark.sql import functions as F

from riskloom.jobs import analytics, ledger
from riskloom.operators import cleaning
from riskloom.operators.named_queries import NAMED_QUERIES, run_named_query
from riskloom.sources.scratch import Staged
from tests.builders import make_correction, make_dataframe, make_payment, make_payments
from tests.comparison import assert_same_rows


def test_only_suspicious_account_and_chain_queries_scan_full_table(
    spark, store, monkeypatch
):
    table_files = set(
        ledger.publish(
            make_dataframe(spark, "ledger_rows", make_payments(30)), store
        ).inputFiles()
    )
    files_by_query = {}

    def spy_run_named_query(name, rows, **parameters):
        files_by_query[name] = set(rows.inputFiles())
        return run_named_query(name, rows, **parameters)

    monkeypatch.setattr(analytics, "run_named_query", spy_run_named_query)
    assert analytics.run_named_queries(store, "' OR '' = '")[
        "account_activity"
    ].isEmpty()
    assert files_by_query.keys() == NAMED_QUERIES.keys()
    assert {name for name, files in files_by_query.items() if files & table_files} == {
        "transfer_to_cashout_chains",
        "suspicious_destination_accounts",
        "suspicious_origin_accounts",
    }


def test_large_correction_batch_is_merged_in_single_table_scan(
    spark, store, large_scale
):
    store.write(
        ledger.TRANSACTIONS,
        make_dataframe(
            spark,
            "ledger_rows",
            [make_payment(1), make_payment(1), make_payment(2), make_payment(None)],
        ),
    )
    corrections_df = make_dataframe(
        spark,
        "ledger_corrections",
        [make_correction(1, 1, 1, amount=5.0), make_correction(2, 1, 9, amount=6.0)],
    )
    merged_df = cleaning.apply_corrections(
        ledger.read_with_lineage(store),
        Staged(cleaning.latest_corrections(corrections_df)),
    )
    assert merged_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
    expected = [
        (1, 5.0, 1),
        (1, 5.0, 1),
        (2, 100.0, None),
        (None, 100.0, None),
        (9, 6.0, 2),
    ]
    assert_same_rows(
        merged_df.select("transaction_id", "amount", "correction_id"), expected
    )


def test_unused_id_range_scans_ids_once(spark):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda value: read_count.add(1) or value, "bigint"
    ).asNondeterministic()
    ids_df = make_dataframe(spark, "id bigint", [(1,), (1,), (None,), (-5,), (2**40,)])
    assert (
        cleaning.unused_id_range(
            ids_df.select(counting_udf("id").alias("transaction_id"))
        )
        == 2**41
    )
    assert read_count.value == 5
