"""Command-line entry points for the whole jobs.

    python -m quarry house-report INPUT OUTPUT_DIR
    python -m quarry salary-report SJ16 SJ17 SF17 OUTPUT
    python -m quarry publish-stations INPUT TOPIC_PATH [--topic NAME] [--rejects PATH]
    python -m quarry daily-means INPUT_TOPICS OUTPUT_TOPIC GROUP [--pattern P] [--interval-ms N]
                                  --checkpoint DIR --output DIR [--drain] [--files-per-batch N]
    python -m quarry air-quality-service STATION_FILES READING_TOPICS DAILY_TOPICS --checkpoint DIR --output DIR
                                  [--drain] [--interval-ms N] [--batch-limit N] [--readings-format kafka] [--means-format kafka]
    python -m quarry yearly-peaks TOPIC_PATH OUTPUT [--topic NAME]
    python -m quarry value-houses INPUT MODEL_TABLE OUTPUT [--stored-model]
    python -m quarry audit-means READING_TOPICS DAILY_TOPICS OUTPUT CORRECTION_TOPIC
    python -m quarry episodes DAILY_TOPICS OUTPUT [--limit N]
    python -m quarry load-titles INPUT TABLE
    python -m quarry build-documents SOURCE_TABLE TARGET_TABLE
    python -m quarry genre-top DOCUMENT_TABLE OUTPUT

The topic jobs read and write Kafka with ``--format kafka`` and options such as
``--option kafka.bootstrap.servers=host:9092``; topic paths are then topic names.
The continuous jobs stop their queries when they get SIGTERM; the next run
resumes after the last batch that was completed. The service finishes the
running batches first.

Paths may be any file system Spark can reach; run under spark-submit on a cluster.
"""

from __future__ import annotations

import argparse
import signal
import sys

from quarry.session import build_session


def _topic_options(job: argparse.ArgumentParser) -> None:
    job.add_argument("--format", choices=("parquet", "kafka"), default="parquet")
    job.add_argument("--option", action="append", default=[], type=lambda text: tuple(text.split("=", 1)), metavar="NAME=VALUE")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="quarry")
    p.add_argument("--master", default=None)
    sub = p.add_subparsers(dest="job", required=True)
    s = sub.add_parser("house-report")
    s.add_argument("input")
    s.add_argument("output_dir")
    s = sub.add_parser("salary-report")
    s.add_argument("sj16")
    s.add_argument("sj17")
    s.add_argument("sf17")
    s.add_argument("output")
    s = sub.add_parser("publish-stations")
    s.add_argument("input")
    s.add_argument("topic_path")
    s.add_argument("--topic", default=None)
    s.add_argument("--rejects", default=None)
    _topic_options(s)
    s = sub.add_parser("daily-means")
    s.add_argument("input_topics")
    s.add_argument("output_topic")
    s.add_argument("group")
    s.add_argument("--pattern", default=None)
    s.add_argument("--interval-ms", type=int, default=None)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--drain", action="store_true")
    s.add_argument("--files-per-batch", type=int, default=None)
    _topic_options(s)
    s = sub.add_parser("air-quality-service")
    s.add_argument("station_files")
    s.add_argument("reading_topics")
    s.add_argument("daily_topics")
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--drain", action="store_true")
    s.add_argument("--interval-ms", type=int, default=None)
    s.add_argument("--batch-limit", type=int, default=None)
    s.add_argument("--readings-format", choices=("parquet", "kafka"), default="parquet")
    s.add_argument("--means-format", choices=("parquet", "kafka"), default="parquet")
    s.add_argument("--option", action="append", default=[], type=lambda text: tuple(text.split("=", 1)), metavar="NAME=VALUE")
    s = sub.add_parser("yearly-peaks")
    s.add_argument("topic_path")
    s.add_argument("output")
    s.add_argument("--topic", default=None)
    _topic_options(s)
    s = sub.add_parser("value-houses")
    s.add_argument("input")
    s.add_argument("model_table")
    s.add_argument("output")
    s.add_argument("--stored-model", action="store_true", help="value the houses with the stored model instead of fitting a new one")
    s = sub.add_parser("audit-means")
    s.add_argument("reading_topics")
    s.add_argument("daily_topics")
    s.add_argument("output")
    s.add_argument("correction_topic")
    _topic_options(s)
    s = sub.add_parser("episodes")
    s.add_argument("daily_topics")
    s.add_argument("output")
    s.add_argument("--limit", type=int, default=None)
    _topic_options(s)
    s = sub.add_parser("load-titles")
    s.add_argument("input")
    s.add_argument("table")
    s = sub.add_parser("build-documents")
    s.add_argument("source_table")
    s.add_argument("target_table")
    s = sub.add_parser("genre-top")
    s.add_argument("document_table")
    s.add_argument("output")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master, app_name=f"quarry-{args.job}")
    if args.job == "house-report":
        from quarry.plans.houses import run_report_job_on_files

        run_report_job_on_files(spark, args.input, args.output_dir)
    elif args.job == "salary-report":
        from quarry.plans.salaries import run_report_job

        run_report_job(spark, args.sj16, args.sj17, args.sf17).write.mode("errorifexists").json(args.output)
    elif args.job == "publish-stations":
        from quarry.plans.air_quality import run_publish_job

        run_publish_job(spark, args.input, args.topic_path, args.topic, args.rejects, args.format, dict(args.option))
    elif args.job == "daily-means":
        from quarry.plans.air_quality import READING_PATTERN
        from quarry.streaming.jobs import run_air_quality_job

        job = run_air_quality_job(
            spark,
            args.input_topics,
            args.pattern or READING_PATTERN,
            args.output_topic,
            args.group,
            args.interval_ms,
            args.checkpoint,
            args.output,
            args.format,
            dict(args.option),
            args.drain,
            args.files_per_batch,
        )
        signal.signal(signal.SIGTERM, lambda *_: job.stop())
        job.finish()
    elif args.job == "air-quality-service":
        from quarry.plans.air_quality import DAILY_PATTERN, READING_PATTERN
        from quarry.streaming.service import Topics, air_quality_service, station_line_stream

        options = dict(args.option)
        service = air_quality_service(
            station_line_stream(spark, args.station_files, args.batch_limit),
            Topics("" if args.readings_format == "kafka" else args.reading_topics, READING_PATTERN, args.readings_format, options),
            Topics("" if args.means_format == "kafka" else args.daily_topics, DAILY_PATTERN, args.means_format, options),
            args.checkpoint,
            args.output,
            args.drain,
            args.interval_ms,
            args.batch_limit,
        )
        signal.signal(signal.SIGTERM, lambda *_: service.stop())
        service.run()
    elif args.job == "yearly-peaks":
        from quarry.plans.air_quality import ANY_TOPIC, exact_topic, run_yearly_peak_job

        pattern = exact_topic(args.topic) if args.topic else ANY_TOPIC
        run_yearly_peak_job(spark, args.topic_path, args.output, pattern, args.format, dict(args.option))
    elif args.job == "value-houses":
        from quarry.plans.valuation import run_revaluation_job_on_files, run_valuation_job_on_files

        run = run_revaluation_job_on_files if args.stored_model else run_valuation_job_on_files
        run(spark, args.input, args.model_table, args.output)
    elif args.job == "audit-means":
        from quarry.plans.air_quality_audit import run_mean_audit_job

        run_mean_audit_job(
            spark, args.reading_topics, args.daily_topics, args.output, args.correction_topic, fmt=args.format, options=dict(args.option)
        )
    elif args.job == "episodes":
        from quarry.plans.air_quality_audit import POLLUTED_ABOVE, run_episode_job

        limit = POLLUTED_ABOVE if args.limit is None else args.limit
        run_episode_job(spark, args.daily_topics, args.output, limit, fmt=args.format, options=dict(args.option))
    elif args.job == "load-titles":
        from quarry.plans.titles import run_load_job_on_files

        run_load_job_on_files(spark, args.input, args.table)
    elif args.job == "build-documents":
        from quarry.plans.titles import run_document_job

        run_document_job(spark, args.source_table, args.target_table)
    elif args.job == "genre-top":
        from quarry.plans.titles import run_genre_top_job

        run_genre_top_job(spark, args.document_table, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
