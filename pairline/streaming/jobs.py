"""Streaming jobs: the live matcher and the streams beside it.

Each ``run_*`` function starts a query from topic sources to a sink and
returns the running query; the checkpoint keeps offsets and pending orders, so
a stopped query resumes where it left off. The named jobs at the end run a
query once over the landed tables (``availableNow``), wait for it to finish,
and return what it wrote, so a bounded run can be compared with the batch
jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairline.operators.audit import documents, outcome_rows
from pairline.operators.decode import decode_records
from pairline.operators.matching import EVENT_COLUMNS, resolve
from pairline.operators.tag import tagged_feed
from pairline.plans.feeds import ORDER_FEED, PAYMENT_FEED
from pairline.session import scratch_path
from pairline.sources.documents import DocumentSink, upsert_documents, write_documents
from pairline.sources.topics import IDENTITY, TopicSource, close_topics, read_records_stream
from pairline.spec import MATCH_COLUMNS, ORDER_SCHEMA, ORDERS_AND_PAYMENTS, PAYMENT_SCHEMA, TAGGED_COLUMNS, MatchSpec
from pairline.streaming.matcher import CREATED, PROCESSING, RECORD, match_stream, with_clock

AUDIT_COLUMNS = ("topic", "partition", "offset", "kind", "order_id", "at", "outcome", "order_partition", "order_offset")
# How far behind a topic's latest record another may arrive: on a live broker, and in a landed table, whose files come
# in any order.
LATENESS = "10 minutes"
LANDED_LATENESS = "7 days"
ALL_OUTCOMES = ("accepted", "extra_order", "duplicate_order", "matched", "extra_payment", "orphan_payment", "expired")


def decoded_stream(spark: SparkSession, orders: TopicSource, payments: TopicSource, clock: str = PROCESSING,
                   lateness: str = LATENESS) -> DataFrame:
    """Both topics read as streams, decoded with the fixed schemas and tagged (copies not removed).

    Each topic has its own watermark on the clock column ``t``, so time passes at the pace of the slower one.
    """
    o = decode_records(read_records_stream(spark, orders), ORDER_SCHEMA, keep=("topic",))
    p = decode_records(read_records_stream(spark, payments), PAYMENT_SCHEMA, keep=("topic",))
    return tagged_feed(with_clock(o, clock, lateness), with_clock(p, clock, lateness), extra=("t",))


def usable(spec: MatchSpec) -> Column:
    """True for events with a key and a clock. Written as one condition on the clock, so that Spark does not filter
    records before the watermark has seen their time."""
    return F.when(F.col("t").isNotNull(), F.col(spec.key).isNotNull()).otherwise(False)


def outcome_stream(spark: SparkSession, orders: TopicSource, payments: TopicSource,
                   spec: MatchSpec = ORDERS_AND_PAYMENTS, clock: str = RECORD,
                   emit: tuple[str, ...] = ("matched",), lateness: str = LATENESS) -> DataFrame:
    """The matcher's output stream over two topics; events with no key or clock never enter it."""
    return match_stream(decoded_stream(spark, orders, payments, clock, lateness).where(usable(spec)), spec, clock, emit)


def matches_of(outcomes: DataFrame) -> DataFrame:
    """Match documents from the matcher's output."""
    return outcomes.where(F.col("outcome") == "matched").select(
        "order_id", "order_date", "created_at", "customer_id", "order_amount", "payment_id", "payment_date",
        "payment_amount")


def _write(df: DataFrame, path: str, checkpoint: str, trigger: dict | None, query_name: str | None = None,
           format: str = "parquet") -> StreamingQuery:
    writer = df.writeStream.outputMode("append").format(format).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(path)


def run_matching(spark: SparkSession, orders: TopicSource, payments: TopicSource, out: str | DocumentSink,
                 checkpoint: str, spec: MatchSpec = ORDERS_AND_PAYMENTS, clock: str = RECORD, lateness: str = LATENESS,
                 trigger: dict | None = None) -> StreamingQuery:
    """Start the matching stream: append match documents to ``out``, a document sink or a parquet folder."""
    sink = DocumentSink(path=out) if isinstance(out, str) else out
    if clock == PROCESSING:
        return _run_on_wall_clock(decoded_stream(spark, orders, payments), sink, checkpoint, spec, trigger)
    docs = matches_of(outcome_stream(spark, orders, payments, spec, clock, ("matched",), lateness))
    return write_documents(docs, sink, checkpoint, trigger=trigger or {"availableNow": True})


def _run_on_wall_clock(feed: DataFrame, sink: DocumentSink, checkpoint: str, spec: MatchSpec, trigger: dict | None) -> StreamingQuery:
    """The matching stream whose orders expire once they have waited for the ttl on the machines' clock.

    A batch is matched as a whole, after the orders that earlier ones left pending, so no id needs a call of its own. What
    stays pending is kept beside the offsets in ``checkpoint``; a batch that runs again replaces what it wrote.
    """
    spark, first = feed.sparkSession, F.timestamp_micros(F.lit(0))
    due = F.timestamp_micros(F.unix_micros(F.current_timestamp()) + F.lit(spec.ttl_micros).cast("bigint"))

    def step(batch: DataFrame, number: int) -> None:
        events, pending = batch.where(usable(spec)).select(*EVENT_COLUMNS), None
        if number:
            pending = spark.read.parquet(f"{checkpoint}/pending/{(number - 1) % 2}")
            pending = pending.where(F.col("due").isNull() | (F.col("due") > F.current_timestamp()))
            # A pending order was there before all new events, also before those with an earlier time.
            events = events.unionByName(pending.withColumn("t", first).select(*EVENT_COLUMNS))
        resolved = outcome_rows(resolve(events, spec.with_ttl(None))).persist()
        upsert_documents(documents(resolved).select("_id", *MATCH_COLUMNS), sink, number)
        left = resolved.where((F.col("outcome") == "accepted") & ~F.col("paid")).select(*EVENT_COLUMNS)
        if pending is None:
            left = left.withColumn("due", due)
        else:
            left = left.join(pending.select(*IDENTITY, F.col("due").alias("_due"), F.lit(True).alias("_waited")), IDENTITY, "left")
            left = left.select(*EVENT_COLUMNS, F.when(F.col("_waited"), F.col("_due")).otherwise(due).alias("due"))
        left.write.mode("overwrite").parquet(f"{checkpoint}/pending/{number % 2}")
        resolved.unpersist()

    return (feed.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def run_audit(spark: SparkSession, orders: TopicSource, payments: TopicSource, out: str, checkpoint: str,
              spec: MatchSpec = ORDERS_AND_PAYMENTS, lateness: str = LATENESS,
              trigger: dict | None = None) -> StreamingQuery:
    """Start the audit stream: every event's outcome, every expiry, and records without a key."""
    feed = decoded_stream(spark, orders, payments, RECORD, lateness)
    outcomes = match_stream(feed.where(usable(spec)), spec, RECORD, ALL_OUTCOMES).select(*AUDIT_COLUMNS)
    invalid = (
        feed.where(~usable(spec) & F.col("topic").isNotNull())
        .dropDuplicatesWithinWatermark(IDENTITY)
        .select("topic", "partition", "offset", "kind", "order_id", F.col("arrived_at").alias("at"),
                F.lit("invalid").alias("outcome"), F.lit(None).cast("int").alias("order_partition"),
                F.lit(None).cast("bigint").alias("order_offset"))
    )
    return _write(outcomes.unionByName(invalid), out, checkpoint, trigger)


def run_outcomes(spark: SparkSession, orders: TopicSource, payments: TopicSource, out: str, checkpoint: str,
                 emit: tuple[str, ...], spec: MatchSpec = ORDERS_AND_PAYMENTS, lateness: str = LATENESS,
                 trigger: dict | None = None) -> StreamingQuery:
    """Start a stream publishing the matcher's rows with the given outcomes (for example expiries)."""
    return _write(outcome_stream(spark, orders, payments, spec, RECORD, emit, lateness), out, checkpoint, trigger)


def run_landing_dedup(spark: SparkSession, sources: list[TopicSource], out: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Pass broker records on once: copies sharing (topic, partition, offset) are dropped however late.

    The identities already passed on are kept in the checkpointed state (use
    the RocksDB state store for large topics).
    """
    streams = [read_records_stream(spark, s) for s in sources]
    records = streams[0]
    for s in streams[1:]:
        records = records.unionByName(s)
    return _write(records.dropDuplicates(IDENTITY), out, checkpoint, trigger)


def run_decoded_events(spark: SparkSession, orders: TopicSource, payments: TopicSource, out: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Land both topics continuously as one decoded, tagged event table, each record once."""
    feed = decoded_stream(spark, orders, payments).dropDuplicates(IDENTITY).select(*TAGGED_COLUMNS)
    return _write(feed, out, checkpoint, trigger)


def run_running_counts(spark: SparkSession, audit_path: str, out_table: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep running totals per outcome over an audit table as it grows; each batch replaces ``out_table``."""
    audit = spark.readStream.schema(spark.read.parquet(audit_path).schema).parquet(audit_path)
    counts = audit.groupBy("outcome").agg(F.count(F.lit(1)).alias("events"))

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out_table)

    return (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).foreachBatch(publish).start())


def run_hourly_matches(spark: SparkSession, matches_path: str, out_table: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Matches and paid amount per hour of payment arrival, as a tumbling-window aggregate.

    ``matches_path`` holds match documents with the payment's ``paid_at``.
    The result is kept in complete mode (one small row per hour), so no
    match is ever dropped as late; each batch replaces ``out_table``.
    """
    m = spark.readStream.schema(spark.read.parquet(matches_path).schema).parquet(matches_path)
    hourly = m.groupBy(F.window("paid_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.coalesce(F.sum(F.col("payment_amount").cast("bigint")), F.lit(0).cast("bigint")).alias("paid"))

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                     F.col("matches").cast("bigint").alias("matches"), "paid").write.mode("overwrite").parquet(out_table)

    return (hourly.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).foreachBatch(publish).start())


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait for a bounded (``availableNow``) query to end; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def finish_input(spark: SparkSession, sources: tuple[TopicSource, ...], start: Callable[[], StreamingQuery],
                 lateness: str = LANDED_LATENESS) -> None:
    """Run a bounded query over landed topics to the end of its input, then once more on the same checkpoint after the
    topics' closing records, which release the last events."""
    finish(start())
    close_topics(spark, sources, lateness)
    finish(start())


def late_records_dropped(query: StreamingQuery) -> int:
    """How many records of the query's recent batches were behind the watermark: late ones, and copies."""
    return sum(op.get("numRowsDroppedByWatermark", 0) for p in query.recentProgress for op in p["stateOperators"])


def drain(query: StreamingQuery) -> StreamingQuery:
    """Stop a query with a processing-time trigger once it has taken all available input; raise its error if it failed."""
    query.processAllAvailable()
    query.stop()
    return query


# Named jobs over the landed tables of a folder.


def _sources(folder: str, root: str | None = None) -> tuple[TopicSource, TopicSource]:
    """The landed topics; with ``root``, a folder of the run's own, they can be closed."""
    found = (TopicSource.landed(folder, ORDER_FEED), TopicSource.landed(folder, PAYMENT_FEED))
    return tuple(replace(s, closing=root and f"{root}/closing/{i}") for i, s in enumerate(found))


def paid_orders_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The matching stream over both topics; returns the match documents it appended."""
    root = scratch_path(spark, "paid_orders_stream")
    src = _sources(folder, root)
    finish_input(spark, src, lambda: run_matching(spark, *src, f"{root}/matches", f"{root}/checkpoint", lateness=LANDED_LATENESS))
    return spark.read.parquet(f"{root}/matches").select(*MATCH_COLUMNS)


def audit_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The audit stream: each event's outcome as handled and each expiry once its deadline passed."""
    root = scratch_path(spark, "audit_stream")
    src = _sources(folder, root)
    finish_input(spark, src, lambda: run_audit(spark, *src, f"{root}/audit", f"{root}/checkpoint", lateness=LANDED_LATENESS))
    return spark.read.parquet(f"{root}/audit").select(*AUDIT_COLUMNS)


def expired_orders_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted order as it expires unpaid."""
    root = scratch_path(spark, "expired_orders_stream")
    src = _sources(folder, root)
    finish_input(spark, src, lambda: run_outcomes(spark, *src, f"{root}/expired", f"{root}/checkpoint", ("expired",), lateness=LANDED_LATENESS))
    return spark.read.parquet(f"{root}/expired").select(
        "order_id", "partition", "offset", "opened_at", F.col("at").alias("expired_at"), "customer_id",
        F.col("order_amount").alias("amount"))


def orphan_payments_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment that finds no live order, as it arrives."""
    root = scratch_path(spark, "orphan_payments_stream")
    src = _sources(folder, root)
    finish_input(spark, src, lambda: run_outcomes(spark, *src, f"{root}/orphans", f"{root}/checkpoint", ("orphan_payment",), lateness=LANDED_LATENESS))
    return spark.read.parquet(f"{root}/orphans").select(
        "partition", "offset", "arrived_at", "order_id", "payment_id", F.col("payment_amount").alias("amount"))


def outcome_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals per outcome over the audit stream, as they stand after the whole input."""
    root = scratch_path(spark, "outcome_counts_stream")
    src = _sources(folder, root)
    finish_input(spark, src, lambda: run_audit(spark, *src, f"{root}/audit", f"{root}/checkpoint", lateness=LANDED_LATENESS))
    finish(run_running_counts(spark, f"{root}/audit", f"{root}/counts", f"{root}/counts_checkpoint"))
    return spark.read.parquet(f"{root}/counts").select("outcome", F.col("events").cast("bigint").alias("events"))


def hourly_match_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Matches and paid amount per hour of payment arrival, from the matching stream."""
    root = scratch_path(spark, "hourly_match_counts_stream")
    src = _sources(folder, root)
    outcomes = outcome_stream(spark, *src, emit=("matched",), lateness=LANDED_LATENESS)
    docs = outcomes.where(F.col("outcome") == "matched").select(
        *[c if c != "payment_amount" else "payment_amount" for c in
          ("order_id", "payment_id", "payment_amount")], F.col("at").alias("paid_at"))
    finish_input(spark, src, lambda: _write(docs, f"{root}/matches", f"{root}/checkpoint", None))
    finish(run_hourly_matches(spark, f"{root}/matches", f"{root}/hourly", f"{root}/hourly_checkpoint"))
    return spark.read.parquet(f"{root}/hourly")


def landing_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Both topics streamed onward with re-landed copies dropped."""
    root = scratch_path(spark, "landing_dedup_stream")
    finish(run_landing_dedup(spark, list(_sources(folder)), f"{root}/records", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/records").select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def decoded_events_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Both topics landed continuously as one decoded, tagged event table."""
    root = scratch_path(spark, "decoded_events_stream")
    finish(run_decoded_events(spark, *_sources(folder), f"{root}/events", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/events").select(*TAGGED_COLUMNS)


def pending_orders_live(spark: SparkSession, folder: str) -> DataFrame:
    """The pending orders the matching stream holds in its checkpointed state after the whole input."""
    root = scratch_path(spark, "pending_orders_live")
    src = _sources(folder, root)
    finish_input(spark, src, lambda: run_matching(spark, *src, f"{root}/matches", f"{root}/checkpoint", lateness=LANDED_LATENESS))
    return read_pending_state(spark, f"{root}/checkpoint")


def read_pending_state(spark: SparkSession, checkpoint: str, spec: MatchSpec = ORDERS_AND_PAYMENTS) -> DataFrame:
    """Pending orders from a matching stream's checkpoint, read without touching the running query."""
    state = spark.read.format("statestore").load(checkpoint)
    v = F.col("value")
    if "groupState" in state.select("value.*").columns:
        v = F.col("value.groupState")
    rows = state.select(F.col("key").getField(spec.key).alias("order_id"), v.alias("s")).where(F.col("s.t").isNotNull())
    ttl = spec.ttl_micros or 0
    return rows.select(
        "order_id", F.col("s.order_date").alias("order_date"), F.col("s.created_at").alias("created_at"),
        F.col("s.customer_id").alias("customer_id"), F.col("s.amount").alias("amount"),
        F.timestamp_micros(F.col("s.t") + F.lit(ttl)).alias("deadline"))


def match_out_of_order_stream(spark: SparkSession, folder: str, lateness: str = "15 minutes") -> DataFrame:
    """Matching on producer time with an allowed lateness: early payments are buffered, not lost."""
    root = scratch_path(spark, "match_out_of_order_stream")
    src = _sources(folder, root)
    finish_input(spark, src, lambda: run_matching(spark, *src, f"{root}/matches", f"{root}/checkpoint", clock=CREATED,
                                                  lateness=lateness), lateness)
    return spark.read.parquet(f"{root}/matches").select(*MATCH_COLUMNS)


def matches_processing_time_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The matching stream as first deployed: orders expire on the processing machines' wall clock."""
    root = scratch_path(spark, "matches_processing_time_stream")
    q = run_matching(spark, *_sources(folder), f"{root}/matches", f"{root}/checkpoint", clock=PROCESSING,
                     trigger={"processingTime": "1 second"})
    drain(q)
    return spark.read.parquet(f"{root}/matches").select(*MATCH_COLUMNS)
