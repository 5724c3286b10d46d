"""Alert on critical and high-risk exposures from audit observations that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.audits.checks import (
    CRITICAL,
    HIGH,
    RUN_KEY,
    classify_observations,
    is_confirmed,
    is_sign_in,
    requires_sign_in,
)
from trastienda.operators.joins import lookup_join
from trastienda.sinks.merged_tables import AppendOnlyTable
from trastienda.streaming.job import StreamJob
from trastienda.streaming.ledger import DeduplicationStore

ALERT_COLUMNS = ("observation_id", *RUN_KEY, "test_id", "risk_level", "observed_at")

# Consecutive run IDs share a shard, so a batch of recent runs scans little history.
_RUN_SHARD_EXPR = "pmod(run_id div 65536, 4096)"


class AuditAlertStream(StreamJob):
    """Appends an alert once a confirmed high-severity check and its run's sign-in have both arrived.

    Evidence is dropped before anything is persisted, so no table contains passwords or tokens.
    """

    inputs = ("audit_observations",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._ledger = DeduplicationStore(
            spark, f"{folder}/confirmed", "shard", "run_id", ["observation_id"]
        )
        month = F.trunc(F.col("observed_at").cast("date"), "month")
        self._alerts = AppendOnlyTable(
            spark, f"{folder}/alerts", month, "observation_id"
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _prepare(self, observations: DataFrame) -> DataFrame:
        is_severe = requires_sign_in() & F.col("risk_level").isin(CRITICAL, HIGH)
        return (
            classify_observations(observations)
            .where(is_confirmed() & (is_sign_in() | is_severe))
            .select(*ALERT_COLUMNS, "suite", F.expr(_RUN_SHARD_EXPR).alias("shard"))
        )

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        confirmed = self._ledger.admit(batch, batch_id).marked()
        sign_ins = (
            confirmed.where(is_sign_in())
            .groupBy(*RUN_KEY, "suite")
            .agg(F.bool_and("is_new").alias("just_signed_in"))
        )
        alerts = (
            lookup_join(
                confirmed.where(~is_sign_in()), sign_ins, [*RUN_KEY, "suite"], "inner"
            )
            .where(F.col("is_new") | F.col("just_signed_in"))
            .select(*ALERT_COLUMNS)
        )
        self._alerts.merge(batch_id, alerts)
