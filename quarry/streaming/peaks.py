"""Keep each year's worst day current as daily means arrive on the daily topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.air_quality import daily_means_of, yearly_peaks
from quarry.streaming.sinks import start, versioned_sink

PEAK_SCHEMA = "topic string, year string, day string, mean int"


def peak_stream(daily_messages: DataFrame) -> DataFrame:
    """Streaming (topic, year) peaks; the aggregate is a maximum, so replays change nothing."""
    return yearly_peaks(daily_means_of(daily_messages))


def run_peaks(daily_messages: DataFrame, checkpoint: str, output: str, drain: bool = True, interval_ms: int | None = None) -> StreamingQuery:
    """Write the peaks of the years each batch changed; the newest row per key is current."""
    writer = (
        peak_stream(daily_messages)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(versioned_sink(output))
    )
    return start(writer, drain, interval_ms)
