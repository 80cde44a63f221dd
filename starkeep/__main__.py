"""Run one job from the command line.

    spark-submit -m starkeep JOB DATA_DIR [--out PATH] [--show N]
    python -m starkeep JOB DATA_DIR --show 20

``DATA_DIR`` is the folder holding the input tables.  With ``--out`` the
result is written there as Parquet; otherwise ``--show`` rows are printed.

    spark-submit -m starkeep keep-star TOPIC --out TARGET [--kafka SERVERS]

keeps the star in ``TARGET`` current until it is stopped: from the topic folder
``TOPIC``, or from the Kafka topic of that name when ``--kafka`` names servers.
"""

from __future__ import annotations

import argparse
import inspect

from starkeep import jobs
from starkeep.session import build_session
from starkeep.sources.topic import read_kafka_stream, read_topic_stream
from starkeep.streaming.star_job import run_star_stream

KEEP_STAR = "keep-star"


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
        and name not in ("topic_records",)
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starkeep", description="Run a starkeep job.")
    parser.add_argument("job", choices=[*job_names(), KEEP_STAR])
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None)
    parser.add_argument("--kafka", help="keep-star: bootstrap servers of the topic")
    parser.add_argument("--report-violations", action="store_true", help="keep-star: list rows too long for the target and go on")
    args = parser.parse_args(argv)
    if args.job == KEEP_STAR and not args.out:
        parser.error("keep-star needs --out")
    spark = build_session(args.master)
    if args.job == KEEP_STAR:
        topic = args.data_dir
        records = read_kafka_stream(spark, args.kafka, topic) if args.kafka else read_topic_stream(spark, topic)
        violations = "report" if args.report_violations else "fail"
        run_star_stream(records, args.out, f"{args.out}/_checkpoint", on_violation=violations).awaitTermination()
        return
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
