"""Start the live matching job: two topics in, match documents out.

    spark-submit --packages ... pairline/start.py --brokers broker:9092 --orders shop.orders.v1 \
        --payments shop.payments.v1 --database shop --collection matches --checkpoint s3a://bucket/matching

Credentials come from the caller's environment and are never printed: KAFKA_USERNAME and KAFKA_PASSWORD for the
brokers, MONGODB_URI for the document store. Without --brokers the topics are folders of landed records; without
--database the matches go to the folder that --collection names.

A match is written once --lateness has passed since its payment. Records that come later than that are set aside, and
`pairline.streaming.live.merge_late` corrects the matches by them.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql.streaming import StreamingQuery

from pairline.session import build_session
from pairline.sources.documents import DocumentSink
from pairline.sources.topics import TopicSource
from pairline.streaming.jobs import LATENESS, finish_input
from pairline.streaming.live import run_live


def arguments(given: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Match orders with payments as they arrive.")
    parser.add_argument("--orders", required=True, help="order topic, or folder of landed records")
    parser.add_argument("--payments", required=True, help="payment topic, or folder of landed records")
    parser.add_argument("--collection", required=True, help="document collection, or folder for the matches")
    parser.add_argument("--checkpoint", required=True, help="shared folder for offsets and pending orders")
    parser.add_argument("--brokers", help="Kafka bootstrap servers")
    parser.add_argument("--database", help="database of the collection")
    parser.add_argument("--from", dest="start", default="latest", choices=("latest", "earliest"), help="where a first start begins")
    parser.add_argument("--max-records", type=int, help="most records that a batch takes from each topic")
    parser.add_argument("--lateness", default=LATENESS, help="how long a match waits for older records")
    parser.add_argument("--patience", help="how long to wait for a topic that is behind the other; by default as long as --lateness")
    parser.add_argument("--every", default="10 seconds", help="time between batches")
    parser.add_argument("--once", action="store_true", help="match all that is there, then stop")
    return parser.parse_args(given)


def source(args: argparse.Namespace, topic: str, environment: Mapping[str, str]) -> TopicSource:
    if not args.brokers:
        return TopicSource.table(topic, max_per_trigger=args.max_records)
    return TopicSource.kafka(args.brokers, topic, environment.get("KAFKA_USERNAME"), environment.get("KAFKA_PASSWORD"),
                             args.start, args.max_records)


def sink(args: argparse.Namespace, environment: Mapping[str, str]) -> DocumentSink:
    if not args.database:
        return DocumentSink(path=args.collection)
    return DocumentSink.mongodb(environment["MONGODB_URI"], args.database, args.collection)


def main(given: Sequence[str] | None = None) -> None:
    args = arguments(given)
    spark = build_session()
    sources = tuple(replace(source(args, topic, os.environ), closing=f"{args.checkpoint}/closing/{name}")
                    for name, topic in (("orders", args.orders), ("payments", args.payments)))

    def start(trigger: dict) -> StreamingQuery:
        return run_live(spark, *sources, sink(args, os.environ), args.checkpoint, lateness=args.lateness, patience=args.patience, trigger=trigger)

    if args.once:
        finish_input(spark, sources, lambda: start({"availableNow": True}), args.lateness)
    else:
        start({"processingTime": args.every}).awaitTermination()


if __name__ == "__main__":
    main()
