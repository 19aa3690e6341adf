"""The whole air-quality service: station files in, each year's worst day out.

Three streaming queries work hand in hand. The first publishes the lines of
station files to the reading topics, the second publishes the means of
complete days to the daily topics, and the third keeps each year's worst day.
What cannot be used on the way is kept with its reason.

The service runs until it is asked to stop, or until all input is used. Either
way it goes on from there when started again with the same checkpoint folder.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions import encode_int32_be
from quarry.plans import stream_path
from quarry.plans.air_quality import DAILY_PATTERN, READING_PATTERN, complete_days, daily_messages, publishable, station_line_rejects
from quarry.session import scratch_path
from quarry.sources.tables import make_folder, read_stored_table, replace_table, table_versions
from quarry.sources.topics import as_messages, kafka_source_options, read_topic_stream, subscribe, write_topic
from quarry.streaming import daily, peaks
from quarry.streaming.sinks import latest_rows, start, write_batch_once


@dataclass(frozen=True)
class Topics:
    """Topics that match ``pattern``, in the topic service (``kafka``) or in a folder of files."""

    path: str
    pattern: str
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)

    def stream(self, spark: SparkSession, batch_limit: int | None) -> DataFrame:
        """All messages from the earliest on; ``batch_limit`` bounds a batch: files of a folder, messages of the service."""
        if self.fmt == "kafka":
            limit = {"maxOffsetsPerTrigger": batch_limit} if batch_limit else {}
            messages = read_topic_stream(spark, self.path, self.fmt, kafka_source_options(self.pattern, {**limit, **self.options}))
        else:
            make_folder(spark, self.path)  # a stream cannot start without it
            messages = read_topic_stream(spark, self.path, self.fmt, self.options, batch_limit)
        return subscribe(messages, self.pattern)

    def send(self, messages: DataFrame, batch: str) -> None:
        """Publish one batch. In a folder a repeated batch is written once; the topic service may get it again."""
        if self.fmt == "kafka":
            write_topic(messages, self.path, self.fmt, self.options)
        else:
            write_batch_once(messages, self.path, batch)


class Service:
    """Streaming queries that start, stop and fail together.

    ``stages`` start the queries. They run side by side or, to ``drain`` the
    input, one after the other, as each needs all that the one before it wrote.
    """

    def __init__(self, stages: Sequence[Callable[[], list[StreamingQuery]]], drain: bool) -> None:
        self.stages, self.drain = stages, drain
        self.stopping = threading.Event()

    def stop(self) -> None:
        """Ask the service to stop; ``run`` returns once the batches that are running have ended."""
        self.stopping.set()

    def run(self) -> None:
        """Run until the input is drained or ``stop`` is called. An error in one query ends all."""
        if self.drain:
            for stage in self.stages:
                if not self.stopping.is_set():
                    self._watch(stage())
        else:
            self._watch([query for stage in self.stages for query in stage()])

    def _watch(self, queries: list[StreamingQuery]) -> None:
        try:
            while any(query.isActive for query in queries) and not self.stopping.wait(0.2):
                failed = next((query for query in queries if query.exception()), None)
                if failed:
                    break
            asked = [_progress(query) for query in queries]
            for query, before in zip(queries, asked, strict=True):
                while self.stopping.is_set() and query.isActive and query.status["isTriggerActive"] and _progress(query) == before:
                    time.sleep(0.05)
        finally:
            for query in queries:
                if query.isActive:
                    query.stop()
        for query in queries:
            if query.exception():
                raise query.exception()


def _progress(query: StreamingQuery) -> tuple | None:
    last = query.lastProgress
    return last and (last["batchId"], last["timestamp"])


def _identity(spark: SparkSession, table: str) -> str:
    """A name that stays the same as long as the checkpoints beside it do."""
    if not table_versions(spark, table):
        replace_table(spark.createDataFrame([(uuid.uuid4().hex[:12],)], "id string"), table)
    return read_stored_table(spark, table).first()[0]


def air_quality_service(
    lines: DataFrame,
    readings: Topics,
    means: Topics,
    checkpoint_root: str,
    output_root: str,
    drain: bool = False,
    interval_ms: int | None = None,
    batch_limit: int | None = None,
) -> Service:
    """The service over a stream of station ``lines`` (file_name, line_no, line).

    ``output_root`` receives the yearly peaks (``peaks``), the lines that
    cannot be published (``line_rejects``) and the messages that are no
    readings (``reading_rejects``). Each query handles what is new every
    ``interval_ms`` milliseconds, or at once. ``batch_limit`` bounds what one
    batch reads; the rest waits for the next.

    Topics in folders get each batch exactly once, also if it is repeated after
    a crash. The topic service may get the last batch before a crash again.
    """
    spark, root, output = lines.sparkSession, checkpoint_root.rstrip("/"), output_root.rstrip("/")
    identity = _identity(spark, f"{root}/identity")

    def query(rows: DataFrame, name: str, mode: str, sink: Callable[[DataFrame, str, int], None]) -> StreamingQuery:
        writer = rows.writeStream.outputMode(mode).option("checkpointLocation", f"{root}/{name}")
        return start(writer.foreachBatch(lambda batch, number: sink(batch, f"{identity}-{number:012d}", number)), drain, interval_ms)

    def publish_lines(batch: DataFrame, name: str, number: int) -> None:
        rows = publishable(batch)
        readings.send(as_messages(rows, F.col("topic"), encode_int32_be(F.col("key")), F.encode("value", "UTF-8"), number), name)
        write_batch_once(station_line_rejects(batch), f"{output}/line_rejects", name)

    def publish_means(batch: DataFrame, name: str, number: int) -> None:
        messages = daily_messages(complete_days(batch))
        means.send(as_messages(messages, *map(F.col, ("topic", "key", "value")), number), name)

    def day_queries() -> list[StreamingQuery]:
        messages = readings.stream(spark, batch_limit)
        return [
            query(daily.state_stream(messages), "means", "update", publish_means),
            daily.run_rejects(messages, f"{root}/reading_rejects", f"{output}/reading_rejects", drain, interval_ms),
        ]

    return Service(
        [
            lambda: [query(lines, "lines", "append", publish_lines)],
            day_queries,
            lambda: [peaks.run_peaks(means.stream(spark, batch_limit), f"{root}/peaks", f"{output}/peaks", drain, interval_ms)],
        ],
        drain,
    )


def station_line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The lines of raw station files as they arrive. A stream does not number them, so ``line_no`` is NULL."""
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(path).select(F.col("_metadata.file_name").alias("file_name"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))


def worst_days(spark: SparkSession, output_root: str) -> DataFrame:
    """The worst day of each year and topic that a service has found so far."""
    return latest_rows(spark, f"{output_root.rstrip('/')}/peaks", peaks.PEAK_SCHEMA, ["topic", "year"])


def air_quality_service_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service over the stored station lines until all are used, and return each year's worst day."""
    lines = spark.readStream.schema("file_name string, line_no long, line string").parquet(stream_path(data_dir, "station_lines"))
    readings, means = Topics(scratch_path(spark, "readings"), READING_PATTERN), Topics(scratch_path(spark, "means"), DAILY_PATTERN)
    output = scratch_path(spark, "service")
    air_quality_service(lines, readings, means, scratch_path(spark, "ckpt"), output, drain=True).run()
    return worst_days(spark, output)
