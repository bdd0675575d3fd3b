"""Tests for ledger ingestion, data quality checks, publishing and corrections."""

import gzip
import json

import pytest

from riskloom.__main__ import main
from riskloom.errors import SchemaError
from riskloom.jobs import ledger
from riskloom.operators.named_queries import (
    NAMED_QUERIES,
    get_query_descriptions,
    run_named_query,
)
from riskloom.plans.fraud_analysis import fraud_rate_by_type
from riskloom.plans.fraud_scoring import score_ledger
from riskloom.plans.intake import (
    cleaning_report,
    ingest_ledger_files,
    refresh_ledger_analytics,
)
from tests.builders import (
    CSV_HEADER,
    make_correction,
    csv_line,
    make_dataframe,
    edge_case_corrections,
    edge_case_ledger,
    make_payment,
    make_payments,
)
from tests.comparison import assert_same_rows


def test_csv_files_are_loaded_by_header_and_audited(spark, store, tmp_path):
    input_dir = tmp_path / "deliveries"
    input_dir.mkdir()
    lines = [
        CSV_HEADER,
        csv_line(make_payment()),
        "",
        csv_line(make_payment(amount=0.0)),
        "1,TRANSFER",
    ]
    (input_dir / "a.csv").write_text("\r\n".join(lines))
    reversed_column_lines = [
        ",".join(reversed(line.split(",")))
        for line in (CSV_HEADER, csv_line(make_payment(amount=7.0)))
    ]
    (input_dir / "b.csv.gz").write_bytes(
        gzip.compress("\n".join(reversed_column_lines).encode())
    )
    (input_dir / "c.csv").write_text("step,type\n1,TRANSFER\n")
    (input_dir / "notes.txt").write_text("not a delivery")

    ingested_df = ingest_ledger_files(spark, str(input_dir), store.root).select(
        "transaction_id", "line_no", "amount", "reason"
    )
    assert_same_rows(
        ingested_df,
        [
            (1, 2, 100.0, None),
            (2, 4, 0.0, "zero_amount"),
            (3, 5, None, "malformed"),
            (4, 2, 7.0, None),
        ],
    )
    assert_same_rows(
        store.read(ledger.CLEAN).select("transaction_id", "amount"),
        [(1, 100.0), (4, 7.0)],
    )
    assert_same_rows(
        store.read("excluded_rows.csv").select("transaction_id", "reason"),
        [("2", "zero_amount"), ("3", "malformed")],
    )
    assert store.read("refused_files.json").first().file_name.endswith("c.csv")
    expected_counts = {
        "input_rows": 4,
        "output_rows": 2,
        "malformed_rows": 1,
        "zero_amount_rows": 1,
    }
    assert json.loads(store.read_document(ledger.CLEANING_REPORT)) == expected_counts


def test_quality_checks_report_issues_without_dropping_rows(spark, store):
    rows = [
        make_payment(1, is_fraud=1),
        make_payment(2),
        make_payment(3),
        make_payment(4, amount=0.0, is_fraud=1),
        make_payment(5, step=800, amount=None),
    ]
    summary_df = ledger.check_quality(
        make_dataframe(spark, "ledger_rows", rows).selectExpr("*", "'app' AS channel"),
        store,
    )
    metrics = {row.metric: row.value for row in summary_df.collect()}
    expected = {
        "rows": 5,
        "amount": 1,
        "duplicate_rows": 1,
        "imbalance_ratio": 1.5,
        "zero_amount": 1,
        "step_out_of_range": 1,
    }
    assert len(metrics) == 25 and expected.items() <= metrics.items()
    schema = json.loads(store.read_document("schema.json"))
    assert (
        schema["unexpected_columns"] == ["channel"]
        and schema["column_types"]["amount"] == "double"
    )
    for report in (
        "fraud_by_type",
        "account_prefixes",
        "balance_consistency",
        "flag_against_label",
    ):
        assert store.is_current(f"{report}.json")


@pytest.mark.parametrize("job", [ledger.check_quality, ledger.publish])
def test_missing_column_fails_before_any_write(spark, store, job, tmp_path):
    with pytest.raises(SchemaError, match="missing: amount"):
        job(
            make_dataframe(spark, "ledger_rows", [make_payment()]).drop("amount"), store
        )
    assert not list(tmp_path.iterdir())


def test_publish_rejects_duplicate_transaction_ids(spark, store):
    with pytest.raises(SchemaError, match="for example 7"):
        ledger.publish(
            make_dataframe(
                spark,
                "ledger_rows",
                [make_payment(7), make_payment(7, amount=0.0), make_payment(8)],
            ),
            store,
        )
    assert not store.is_current(ledger.TRANSACTIONS)


def test_publish_is_idempotent(spark, store):
    rows = edge_case_ledger()
    for _ in range(2):
        ledger.publish(make_dataframe(spark, "ledger_rows", rows), store)
    published = spark.table("transactions").collect()
    quarantined = store.read("quarantine").collect()
    assert sorted(row.transaction_id for row in published + quarantined) == sorted(
        row["transaction_id"] for row in rows
    )
    assert all(row.reason for row in quarantined)
    assert json.loads(store.read_document(ledger.PUBLISH_REPORT)) == {
        "published_rows": len(published)
    }


def test_merge_corrections_is_independent_of_order_and_batching(spark, store):
    base_df = make_dataframe(spark, "ledger_rows", [make_payment(1), make_payment(2)])
    ledger.publish(base_df, store)
    stale_corrections = [make_correction(99, 0, 1, amount=99.0)]
    for batch in (
        edge_case_corrections()[2:],
        stale_corrections,
        edge_case_corrections(),
    ):
        merged_df = ledger.merge_corrections(
            make_dataframe(spark, "ledger_corrections", batch), store
        )
    expected = [(1, 3.0, 3), (2, 100.0, None), (10**12, 100.0, 6), (2**40, 100.0, 7)]
    assert_same_rows(
        merged_df.select("transaction_id", "amount", "correction_id"), expected
    )
    assert_same_rows(
        store.read("transactions").select("transaction_id", "amount", "correction_id"),
        expected,
    )
    assert_same_rows(
        store.read("rejected_corrections").select("correction_id"), [(4,), (5,), (8,)]
    )

    ledger.publish(base_df, store)
    assert_same_rows(ledger.open_transactions(store), base_df)


def test_named_queries_have_descriptions_and_bind_parameters(spark):
    assert get_query_descriptions().keys() == NAMED_QUERIES.keys()
    assert all(
        "." not in description for description in get_query_descriptions().values()
    )
    ledger_df = make_dataframe(
        spark,
        "ledger_rows",
        [
            make_payment(3, name_orig="C2", name_dest="C2"),
            make_payment(1, step=2),
            make_payment(2, name_dest="C9"),
        ],
    )
    history = run_named_query("account_activity", ledger_df, account="C2").collect()
    assert [(row.transaction_id, row.direction) for row in history] == [
        (3, "sent"),
        (1, "received"),
    ]
    assert run_named_query(
        "account_activity", ledger_df, account="' OR '' = '"
    ).isEmpty()
    rates_by_type = run_named_query(
        "fraud_rate_by_type", make_dataframe(spark, "ledger_rows", make_payments(90))
    ).collect()
    assert rates_by_type == sorted(rates_by_type, key=lambda row: -row.fraud_rate_pct)
    with pytest.raises(KeyError, match="dataset_overview"):
        run_named_query("unheard_of", ledger_df)


def test_cli_runs_stages_and_sql(spark, store, tmp_path, capsys):
    (tmp_path / "a.csv").write_text(
        "\n".join([CSV_HEADER, *map(csv_line, make_payments(30))])
    )
    assert main(["stage", "publish", str(tmp_path), store.root]) == 1
    assert "Run the 'ingest' stage first" in capsys.readouterr().err
    assert (
        main(
            [
                "run",
                "ingest_ledger_files",
                str(tmp_path),
                "--output",
                store.root,
                "--show",
                "0",
            ]
        )
        == 0
    )
    assert main(["stage", "publish", str(tmp_path), store.root, "--show", "0"]) == 0
    assert (
        main(
            [
                "sql",
                store.root,
                "SELECT 'n=' || count(*) FROM transactions WHERE transaction_id > :id",
                "--set",
                "id=7",
            ]
        )
        == 0
    )
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert "n=23" in stdout and "rebuild_fraud_system" in stdout
