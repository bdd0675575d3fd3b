"""Streaming jobs that process all available input files and then stop.

Rerunning a job with the same `output_dir` processes only the files that have arrived since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.inputs import (
    PROMPT_MODEL,
    TREE_MODEL,
    load_fraud_model,
    load_prompt_model,
)
from riskloom.sources.store import Store
from riskloom.sources.tables import stream_table
from riskloom.streaming.ledger import ChainAlertDetector, DailyFraud, MuleWatchlist
from riskloom.streaming.runner import await_all
from riskloom.streaming.serving import PromptScreening, RequestScoring, ScoreMonitor


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model: str = TREE_MODEL,
) -> DataFrame:
    """Validate and score each incoming request once."""
    bundle = load_fraud_model(spark, data_dir, model)
    job = RequestScoring(Store(spark, output_dir))
    await_all(
        job.start(
            stream_table(spark, data_dir, "scoring_requests", files_per_batch), bundle
        )
    )
    return job.predictions.read()


def stream_screen_prompts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model: str = PROMPT_MODEL,
) -> DataFrame:
    """Screen each incoming prompt once, and maintain hourly counts per action."""
    bundle = load_prompt_model(spark, data_dir, model)
    job = PromptScreening(Store(spark, output_dir))
    await_all(
        job.start(
            stream_table(spark, data_dir, "prompt_requests", files_per_batch), bundle
        )
    )
    return job.hourly.read()


def stream_daily_fraud(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily transaction and fraud totals per transaction type."""
    job = DailyFraud(Store(spark, output_dir))
    await_all(job.start(stream_table(spark, data_dir, "ledger_rows", files_per_batch)))
    return job.totals.read()


def stream_chain_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit an alert once a transfer and a cash-out with the same amount and hour have both arrived."""
    job = ChainAlertDetector(Store(spark, output_dir))
    await_all(job.start(stream_table(spark, data_dir, "ledger_rows", files_per_batch)))
    return job.alerts.read()


def stream_mule_watchlist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a watchlist of accounts that have received at least two fraudulent transactions."""
    job = MuleWatchlist(Store(spark, output_dir))
    await_all(job.start(stream_table(spark, data_dir, "ledger_rows", files_per_batch)))
    return job.watchlist.read()


def stream_score_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily score distributions and alert rates per model version."""
    job = ScoreMonitor(Store(spark, output_dir))
    await_all(
        job.start(stream_table(spark, data_dir, "fraud_score_log", files_per_batch))
    )
    return job.daily.read()
