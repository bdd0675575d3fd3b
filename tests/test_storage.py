"""Tests for atomic output replacement and staging in the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from riskloom.errors import MissingInputError, SchemaError
from riskloom.plans.inputs import read_prompts, read_raw_ledger
from riskloom.session import broadcast_limit
from riskloom.sources import files
from riskloom.sources.scratch import Staged, get_checkpoint_dir
from tests.builders import make_dataframe, make_payment
from tests.comparison import assert_same_rows
from tests.settings import changed_settings


@pytest.mark.parametrize("name", ["table", "table.json", "table.csv"])
def test_output_is_overwritten_and_round_trips(spark, store, name):
    rows = [(' a, "b" ', 0.1 + 0.2), ("ü\\", None), (None, 1e7)]
    df = make_dataframe(spark, "text string, number double", rows)
    store.write(name, df.limit(1))
    assert_same_rows(store.write(name, df), rows)
    assert_same_rows(store.read(name, df.schema), rows)


def test_interrupted_write_keeps_previous_version_current(spark, store):
    def fail_mid_write(output_dir: str) -> None:
        Path(output_dir).mkdir()
        Path(output_dir, "part-0.parquet").write_text("cut off")
        raise InterruptedError

    store.write("table", spark.range(3))
    with pytest.raises(InterruptedError):
        store.save("table", fail_mid_write)
    assert store.read("table").count() == 3


def test_output_is_stale_after_source_is_rewritten(store):
    for name in ("source", "derived"):
        store.write_document(name, "{}")
    assert store.is_current("derived", since="source")
    store.write_document("source", '{"text": "${x} it\'s"}')
    assert store.read_document("source").strip() == '{"text": "${x} it\'s"}'
    with pytest.raises(MissingInputError, match="Run the 'derive' stage first"):
        store.require("derived", "derive", since="source")


def test_staged_files_stay_in_checkpoint_dir_until_released(spark):
    with Staged(spark.range(5)) as staged:
        staged_files = staged.rows.inputFiles()
        assert staged.is_small and all(
            get_checkpoint_dir(spark).removeprefix("file:") in path
            for path in staged_files
        )
    assert not any(files.exists(spark, path) for path in staged_files)


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("10485760b", 10 * 2**20), ("64MB", 2**26), ("1g", 2**30)],
)
def test_broadcast_limit_matches_session_config(spark, setting, limit):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert broadcast_limit(spark) == limit


def test_error_lists_all_missing_tables(spark, tmp_path):
    with pytest.raises(MissingInputError, match="injection_prompts, jailbreak_prompts"):
        read_prompts(spark, str(tmp_path))


def test_read_ignores_extra_columns_and_rejects_missing_columns(spark, tmp_path):
    df = make_dataframe(spark, "ledger_rows", [make_payment()])
    df.selectExpr("1 AS extra", *reversed(df.columns)).write.parquet(
        f"{tmp_path}/wider/ledger_rows.parquet"
    )
    df.drop("is_fraud").write.parquet(f"{tmp_path}/narrower/ledger_rows.parquet")
    assert_same_rows(read_raw_ledger(spark, f"{tmp_path}/wider"), df)
    with pytest.raises(SchemaError, match="missing: is_fraud"):
        read_raw_ledger(spark, f"{tmp_path}/narrower")
