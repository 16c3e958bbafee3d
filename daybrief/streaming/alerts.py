"""Active alerts on hourly views, raised and cleared as events arrive or go missing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from daybrief.functions.counts import count_views
from daybrief.functions.time import event_hour
from daybrief.operators.alerts import detect_week_over_week_alerts
from daybrief.storage.batches import SnapshotTable
from daybrief.streaming.live_table import LiveTable

VIEWS_SCHEMA = "event_hour timestamp_ntz, views bigint"
ALERTS_SCHEMA = (
    f"{VIEWS_SCHEMA}, views_week_ago bigint, change_pct double, direction string"
)


class WeekOverWeekAlerts(LiveTable):
    """Alerts for the hours in a date range whose views changed by 50% or more week over week.

    The running counts are one value per hour, small enough for Spark's state store. Each batch writes all counts
    and re-evaluates the alerts, which clears any alert invalidated by late-arriving rows. Alerts are also evaluated
    at the start of every run, because no batch arrives during a total outage.
    """

    def __init__(
        self, spark: SparkSession, path: str, first_date: date, last_date: date
    ) -> None:
        super().__init__(path)
        self.first_date = first_date
        self.last_date = last_date
        self.views = SnapshotTable(spark, f"{path}/views", VIEWS_SCHEMA)
        self.alerts = SnapshotTable(spark, f"{path}/alerts", ALERTS_SCHEMA)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.views.awaits(batch_id):
            self.views.write(batch_df, batch_id)
            self.judge()
        else:
            # Spark commits its streaming state only if the batch is consumed.
            batch_df.write.format("noop").mode("overwrite").save()

    def judge(self) -> None:
        """Recompute the alerts from the stored view counts and write a new snapshot."""
        alerts_df = detect_week_over_week_alerts(
            self.views.read(), self.first_date, self.last_date
        )
        self.alerts.write(alerts_df, (self.alerts.last_batch() or 0) + 1)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        if self.views.last_batch() is not None:
            self.judge()
        return (
            super()
            ._writer(stream_df.groupBy(event_hour()).agg(count_views()))
            .outputMode("complete")
        )
