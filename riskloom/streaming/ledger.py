"""Streaming jobs that process incoming ledger rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.ledger import LAST_STEP
from riskloom.operators import accounts, analysis, chains, cleaning
from riskloom.operators.frames import aggregate, collect_at_most
from riskloom.operators.joins import lookup_join
from riskloom.sources.schemas import LEDGER_SCHEMA
from riskloom.sources.scratch import Staged
from riskloom.sources.store import Store
from riskloom.streaming import runner
from riskloom.streaming.batch_log import BatchLog
from riskloom.streaming.partitioned_log import PartitionedLog


class DailyFraud:
    """Maintains transaction and fraud `totals` per day and type, and routes invalid rows to `quarantine`."""

    def __init__(self, store: Store):
        self._store = store
        metrics_ddl = "transactions bigint, fraud bigint, total_amount double, fraud_amount double"
        self.totals = BatchLog(
            store,
            "daily_fraud",
            f"day int, type string, {metrics_ddl}",
            key=["day", "type"],
        )
        self.quarantine = BatchLog(
            store,
            "invalid_rows",
            f"{LEDGER_SCHEMA}, violations array<string>, reason string",
        )

    def start(
        self, ledger: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        totals_df = analysis.daily_totals_by_type(cleaning.valid_rows(ledger))
        return [
            runner.start(
                totals_df, self._store, "daily_fraud", self.totals.put, interval
            ),
            runner.start(
                cleaning.rejected_rows(ledger),
                self._store,
                "invalid_rows",
                self.quarantine.put,
                interval,
            ),
        ]


class MuleWatchlist:
    """Maintains a `watchlist` of recipients of two or more fraudulent transactions.

    State is kept for all recipients, so totals include transactions from before they were watchlisted.
    """

    def __init__(self, store: Store):
        self._store = store
        schema = """name_dest string, fraud_received bigint, legitimate_received bigint, fraud_amount_received double,
            first_fraud_step int, last_fraud_step int"""
        self.watchlist = BatchLog(store, "mule_watchlist", schema, key=["name_dest"])

    def start(
        self, ledger: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        watchlist_df = accounts.mule_watchlist(cleaning.valid_rows(ledger))
        return [
            runner.start(
                watchlist_df,
                self._store,
                "mule_watchlist",
                self.watchlist.put,
                interval,
            )
        ]


class ChainAlertDetector:
    """Upserts one row into `alerts` for each transfer that matches a cash-out on amount and hour.

    A stream-stream join would emit every matching pair. Instead, the legs are partitioned by hour, and each
    micro-batch reads only the affected partitions and re-aggregates only the affected join keys.
    """

    def __init__(self, store: Store):
        self._store = store
        leg_ddl = "transaction_id bigint, step int, amount double"
        self._legs = PartitionedLog(
            store,
            "chain_legs",
            f"{leg_ddl}, is_transfer boolean, account string",
            "step",
        )
        match_ddl = "cashouts bigint, first_cashout_id bigint, account_linked boolean"
        self.alerts = BatchLog(
            store, "chain_alerts", f"{leg_ddl}, {match_ddl}", key=["transaction_id"]
        )

    def start(
        self, ledger: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        legs = chains.chain_legs(cleaning.valid_rows(ledger)).drop("is_fraud")
        return [runner.start(legs, self._store, "chain_alerts", self._take, interval)]

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with Staged(batch_df) as legs:
            step_counts = dict(
                collect_at_most(
                    aggregate(legs.rows, ["step"], "count(*)"), LAST_STEP, "steps"
                )
            )
            self._legs.put(legs.rows, step_counts, batch_id)
            if batch_id == 0:
                self._alert(legs.rows, batch_id)
                return
            with Staged(legs.rows.select(*chains.CHAIN_KEY).distinct()) as keys:
                prior_df = lookup_join(
                    self._legs.read(step_counts, before=batch_id),
                    keys,
                    chains.CHAIN_KEY,
                    "left_semi",
                )
                self._alert(legs.rows.unionByName(prior_df), batch_id)

    def _alert(self, legs: DataFrame, batch_id: int) -> None:
        with Staged(chains.cashout_totals(legs)) as totals, Staged(
            chains.linked_accounts(legs)
        ) as linked_accounts:
            self.alerts.put(
                chains.chain_alerts(legs, totals, linked_accounts), batch_id
            )
