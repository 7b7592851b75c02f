"""Command line: run a job over a tables folder and write its outputs.

    python -m recordflow run word_count --tables /data/topics --out /data/out
    python -m recordflow stream word_count --source /data/inbox --out /data/wc
    python -m recordflow list

``run`` executes a batch job with its sinks; ``stream`` runs a streaming job
until all available files are processed (rerun it to resume from its
checkpoint).  Spark settings come from ``spark-submit``/``--conf`` as usual.
"""

from __future__ import annotations

import argparse
import json

from recordflow.plans import codec_jobs, offset_jobs, output_jobs, report_jobs, routing_jobs, table_jobs, text_jobs
from recordflow.session import build_session
from recordflow.streaming import jobs as stream_jobs
from recordflow.streaming.holds import merge_updates_stream
from recordflow.streaming.jobs import StreamSource

# Batch jobs with their own sinks: (spark, tables_dir, out_root).
RUN = {
    "copy_records": text_jobs.copy_records_job,
    "uppercase_values": text_jobs.uppercase_values_job,
    "split_lines": text_jobs.split_lines_job,
    "word_count": text_jobs.word_count_job,
    "running_count": text_jobs.running_count_job,
    "word_count_updates": text_jobs.word_count_updates_job,
    "latest_uppercase_updates": text_jobs.latest_uppercase_updates_job,
    "shared_output_topic": text_jobs.shared_output_topic_job,
    "latest_uppercase": table_jobs.latest_uppercase_job,
    "latest_lines": table_jobs.latest_lines_job,
    "process_by_key": table_jobs.process_by_key_job,
    "uppercase_table": table_jobs.uppercase_table_job,
    "word_count_resumed": offset_jobs.word_count_resumed_job,
    "resume_uppercase_table": offset_jobs.resume_uppercase_table_job,
    "route_by_parity": routing_jobs.route_by_parity_job,
    "route_by_parity_encoded": routing_jobs.route_by_parity_encoded_job,
    "format_records": routing_jobs.format_records_job,
    "decode_records": codec_jobs.decode_records_job,
    "route_raw_by_parity": codec_jobs.route_raw_by_parity_job,
    "publish_job_outputs": output_jobs.publish_job_outputs_job,
    "repartition_topic": output_jobs.repartition_topic_job,
    "hourly_topic_metrics": report_jobs.hourly_topic_metrics_job,
}

# Streaming jobs: (spark, StreamSource, out_root).
STREAM = {
    "copy_records": (stream_jobs.copy_stream, "text_records"),
    "uppercase_values": (stream_jobs.uppercase_stream, "text_records"),
    "split_lines": (stream_jobs.split_stream, "text_records"),
    "word_count": (stream_jobs.word_count_stream, "text_records"),
    "running_count": (stream_jobs.running_count_stream, "text_records"),
    "route_by_parity": (stream_jobs.route_parity_stream, "int_records"),
    "latest_uppercase": (stream_jobs.latest_uppercase_stream, "text_records"),
    "uppercase_table": (stream_jobs.uppercase_table_stream, "text_records"),
    "process_by_key": (stream_jobs.process_by_key_stream, "text_records"),
    "merge_table_updates": (merge_updates_stream, "text_records"),
}


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="recordflow")
    sub = ap.add_subparsers(dest="cmd", required=True)
    r = sub.add_parser("run", help="run a batch job")
    r.add_argument("job", choices=sorted(RUN))
    r.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    r.add_argument("--out", required=True, help="output root folder")
    r.add_argument("--broker", help="host:port of a broker to publish to instead (publish_job_outputs only; not tested against a broker)")
    s = sub.add_parser("stream", help="run a streaming job over a folder of files")
    s.add_argument("job", choices=sorted(STREAM))
    s.add_argument("--source", required=True, help="folder the stream reads")
    s.add_argument("--glob", default=None, help="only read file names matching this glob")
    s.add_argument("--max-files-per-trigger", type=int, default=None)
    s.add_argument("--every", default=None,
                   help="keep running, one micro-batch per interval (e.g. '30 seconds')")
    s.add_argument("--out", required=True, help="output root; holds the checkpoint too")
    sub.add_parser("list", help="list jobs")
    args = ap.parse_args(argv)
    if args.cmd == "list":
        print(json.dumps({"run": sorted(RUN), "stream": sorted(STREAM)}, indent=1))
        return
    spark = build_session(f"recordflow-{args.job}")
    if args.cmd == "run":
        result = RUN[args.job](spark, args.tables, args.out, **({"broker": args.broker} if args.broker else {}))
        if result is not None and not hasattr(result, "schema"):
            print(json.dumps(result, default=str))
    else:
        fn, table = STREAM[args.job]
        src = StreamSource(args.source, table=table, glob=args.glob,
                           max_files_per_trigger=args.max_files_per_trigger, every=args.every)
        query = fn(spark, src, args.out)
        if args.every:
            query.awaitTermination()


if __name__ == "__main__":
    main()
