"""Command line: ``python -m quaisense.streaming STREAM FEED_DIR OUT_DIR [--every INTERVAL]``.

Starts one stream over a feed folder.  Results, checkpoint and, where bad
lines are kept, ``quarantine`` lie below OUT_DIR; started again with the same
folders, a stream goes on where it stopped.  Without ``--every`` it takes the
files that are there and ends.
"""

from __future__ import annotations

import argparse

from quaisense.streaming import feed_stream

STREAMS = {
    "ingest": lambda spark, feed, out, **o: feed_stream.start_ingest(spark, feed, f"{out}/readings", f"{out}/quarantine", f"{out}/checkpoint", **o),
    "alerts": lambda spark, feed, out, **o: feed_stream.start_alert_stream(spark, feed, f"{out}/alerts", f"{out}/quarantine", f"{out}/checkpoint", **o),
    "station_stats": lambda spark, feed, out, **o: feed_stream.start_station_stats(spark, feed, f"{out}/stations", f"{out}/checkpoint", **o),
    "hourly_alerts": lambda spark, feed, out, **o: feed_stream.start_hourly_alerts(spark, feed, f"{out}/hours", f"{out}/checkpoint", **o),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quaisense.streaming", description=__doc__)
    parser.add_argument("stream", choices=[*STREAMS, "co2_scores"])
    parser.add_argument("feed_dir", help="folder into which gateways drop files")
    parser.add_argument("out_dir", help="folder for results and checkpoint")
    parser.add_argument("--every", help="go on and look for new files at this interval, such as '1 minute'")
    parser.add_argument("--max-files", type=int, help="most files in a batch")
    parser.add_argument("--model", help="folder of the saved linear CO2 model, for co2_scores")
    parser.add_argument("--master", help="Spark master, such as local[*]; default: the deployment's")
    args = parser.parse_args(argv)
    if args.stream == "co2_scores" and not args.model:
        parser.error("co2_scores needs --model")

    from quaisense.session import build_session

    spark = build_session(master=args.master)
    options = {"max_files_per_trigger": args.max_files, "trigger": {"processingTime": args.every} if args.every else None}
    if args.stream == "co2_scores":
        query = feed_stream.start_co2_scores(spark, args.feed_dir, args.model, f"{args.out_dir}/scores", f"{args.out_dir}/checkpoint", **options)
    else:
        query = STREAMS[args.stream](spark, args.feed_dir, args.out_dir, **options)
    query.awaitTermination()


if __name__ == "__main__":
    main()
