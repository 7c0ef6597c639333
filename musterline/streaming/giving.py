"""Streaming job that adds supporters to a major-giver segment as their gifts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.operators.gifts import is_gift
from musterline.operators.ordered import with_preceding_sum
from musterline.schemas import DONATIONS_TABLE, SUPPORTER_KEY
from musterline.sources.scratch import materialize
from musterline.streaming.job import StreamJob
from musterline.streaming.tables import KeyedTable, DeduplicatedEventLog

MAJOR_GIVER_THRESHOLD_CENTS = 50_000

_GIVER_KEY_DDL = "nonprofit_id bigint, supporter_id bigint"
_GIFT_DDL = "donated_at timestamp, donation_id bigint, amount_cents bigint"
_GIFT_ORDER = ["donated_at", "donation_id"]


class MajorGiverStream(StreamJob):
    """Tracks givers whose running total reaches ``threshold``, and the gift that qualified each.

    A late gift can only move the qualifying point earlier. The state per giver is therefore their
    total plus the ``leading`` gifts, those up to and including the qualifying gift, of which there
    are at most ``threshold``.
    """

    name = "major_givers"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None = None,
        threshold: int = MAJOR_GIVER_THRESHOLD_CENTS,
    ) -> None:
        super().__init__(spark, data_dir, work_dir)
        self.threshold = threshold
        self.gifts = DeduplicatedEventLog(
            spark,
            f"{self.folder}/gifts",
            f"{_GIVER_KEY_DDL}, {_GIFT_DDL}, received_at timestamp",
            ["donation_id"],
            "received_at",
        )
        self.givers = KeyedTable(
            spark,
            f"{self.folder}/givers",
            f"{_GIVER_KEY_DDL}, total_cents bigint, leading array<struct<{_GIFT_DDL}>>",
            SUPPORTER_KEY,
            bucketed=True,
        )
        self.admitted = KeyedTable(
            spark,
            f"{self.folder}/admitted",
            f"{_GIVER_KEY_DDL}, donation_id bigint, entered_at timestamp, total_cents bigint",
            SUPPORTER_KEY,
        )

    def source(self, session: SparkSession) -> DataFrame:
        return self.tables.stream(DONATIONS_TABLE, session).filter(is_gift())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_gifts, _ = self.gifts.admit(batch_df, batch_id)
        prior_state = materialize(self.givers.read(batch_id, new_gifts))
        givers = self.givers.upsert(
            self._advance(prior_state, new_gifts.drop("received_at")), batch_id
        )
        qualifying_gift = F.element_at("leading", -1)
        self.admitted.upsert(
            givers.filter(F.col("total_cents") >= self.threshold).withColumns(
                {
                    "donation_id": qualifying_gift.donation_id,
                    "entered_at": qualifying_gift.donated_at,
                }
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.admitted.read()

    def _advance(self, prior_state: DataFrame, new_gifts: DataFrame) -> DataFrame:
        """Merge ``new_gifts`` into their givers' ``prior_state`` and return the updated state."""
        gifts = new_gifts.withColumn("total_cents", F.col("amount_cents")).unionByName(
            prior_state.select(*SUPPORTER_KEY, F.inline("leading")),
            allowMissingColumns=True,
        )
        leading_gift = F.when(
            F.col("before") < self.threshold, F.struct(*_GIFT_ORDER, "amount_cents")
        )
        return (
            with_preceding_sum(
                gifts, SUPPORTER_KEY, _GIFT_ORDER, "amount_cents", "before"
            )
            .unionByName(prior_state.drop("leading"), allowMissingColumns=True)
            .groupBy(SUPPORTER_KEY)
            .agg(
                F.sum("total_cents").alias("total_cents"),
                F.sort_array(F.collect_list(leading_gift)).alias("leading"),
            )
        )


def stream_giving_threshold(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    threshold: int = MAJOR_GIVER_THRESHOLD_CENTS,
) -> DataFrame:
    """Process all available donations and return the supporters who have qualified so far."""
    return MajorGiverStream(spark, data_dir, work_dir, threshold).catch_up()
