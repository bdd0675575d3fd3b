"""Streaming jobs for model inference and monitoring."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.models.fraud_bundle import FraudBundle
from riskloom.models.prompt_bundle import PromptBundle
from riskloom.operators import monitoring, scoring, screening
from riskloom.operators.frames import aggregate
from riskloom.operators.requests import REJECTED_COLUMNS, validate_requests
from riskloom.sources.scratch import materialise
from riskloom.sources.store import Store
from riskloom.streaming import runner
from riskloom.streaming.batch_log import BatchLog


class RequestScoring:
    """Appends one row to `predictions` per valid scoring request, and routes invalid requests to `rejected`."""

    def __init__(self, store: Store):
        self._store = store
        score_ddl = "in_model_scope boolean, fraud_score double, risk_level string, model_version string"
        self.predictions = BatchLog(
            store,
            "predictions",
            f"request_id bigint, transaction_ref string, {score_ddl}",
        )
        rejected_ddl = "request_id bigint, received_at timestamp_ntz, body string, problems array<string>"
        self.rejected = BatchLog(store, "rejected_requests", rejected_ddl)

    def start(
        self, requests: DataFrame, model: FraudBundle, interval: str | None = None
    ) -> list[StreamingQuery]:
        deduplicated_df = runner.deduplicate_stream(requests, ["request_id"])
        return [
            runner.start(
                deduplicated_df,
                self._store,
                "request_scoring",
                partial(self._take, model),
                interval,
            )
        ]

    def _take(self, model: FraudBundle, requests: DataFrame, batch_id: int) -> None:
        with runner.cached(validate_requests(requests)) as validated_df:
            scores = scoring.score_payments(validated_df.filter("accepted"), model)
            self.predictions.put(
                scores.select(
                    "request_id", "transaction_ref", *scoring.PREDICTION_COLUMNS
                ),
                batch_id,
            )
            self.rejected.put(
                validated_df.filter("NOT accepted").select(*REJECTED_COLUMNS), batch_id
            )


class PromptScreening:
    """Appends one row to `decisions` per prompt, omitting its text, and maintains `hourly` metrics per action."""

    HOUR = ("day", "hour", "action")

    def __init__(self, store: Store):
        self._store = store
        decision_ddl = """request_id bigint, received_at timestamp_ntz, chars int, p_safe double, p_injection double,
            p_jailbreak double, classification string, risk_score double, action string, model_version string"""
        self.decisions = BatchLog(store, "decisions", decision_ddl)
        hourly_ddl = "day date, hour int, action string, requests bigint, mean_risk double, max_risk double"
        self.hourly = BatchLog(store, "hourly_actions", hourly_ddl, key=self.HOUR)

    def start(
        self, requests: DataFrame, model: PromptBundle, interval: str | None = None
    ) -> list[StreamingQuery]:
        # Checkpoint the terms to isolate the stream from later changes to the bundle table.
        model = replace(model, terms=materialise(model.terms))
        deduplicated_df = runner.deduplicate_stream(requests, ["request_id"])
        return [
            runner.start(
                deduplicated_df,
                self._store,
                "prompt_screening",
                partial(self._take, model),
                interval,
            )
        ]

    def _take(self, model: PromptBundle, requests: DataFrame, batch_id: int) -> None:
        with runner.cached(requests):
            decisions_df = self.decisions.put(
                screening.screen_prompts(requests, model), batch_id
            )
        updates_df = decisions_df.selectExpr(
            "date(received_at) AS day",
            "hour(received_at) AS hour",
            "action",
            "1L AS requests",
            "risk_score AS mean_risk",
            "risk_score AS max_risk",
            "true AS is_new",
        )
        merged_df = aggregate(
            updates_df.unionByName(
                self.hourly.read(before=batch_id).selectExpr("*", "false AS is_new")
            ),
            self.HOUR,
            "sum(mean_risk * requests) / sum(requests) AS mean_risk",
            "max(max_risk) AS max_risk",
            "sum(requests) AS requests",
            "any(is_new) AS changed",
        )
        self.hourly.put(merged_df.filter("changed").drop("changed"), batch_id)


class ScoreMonitor:
    """Maintains the `daily` score distribution and alert rate for each model version."""

    def __init__(self, store: Store):
        self._store = store
        metrics_ddl = "scores bigint, alerts bigint, alert_rate double, mean_score double, histogram array<bigint>"
        self.daily = BatchLog(
            store,
            "daily_scores",
            f"model_version string, day date, {metrics_ddl}",
            key=["model_version", "day"],
        )

    def start(
        self, score_log: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        scores = runner.deduplicate_stream(
            monitoring.dated_scores(score_log), ["model_version", "transaction_id"]
        )
        return [
            runner.start(
                monitoring.daily_score_stats(scores),
                self._store,
                "score_monitor",
                self.daily.put,
                interval,
            )
        ]
