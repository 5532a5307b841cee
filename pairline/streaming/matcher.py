"""The live matcher: the consume-once rules as a stateful streaming operator.

Events are grouped by key with ``applyInPandasWithState``. The state of a key
is its pending order, if any; a key with nothing pending keeps no state. Each
call concatenates all of the key's rows of the micro-batch, sorts them in
handling order (clock, orders before payments, arrival, partition, offset),
drops repeated records and applies the rules once, so a chunk boundary inside
the batch cannot change the result.

Clocks:

* ``record`` (default): the broker timestamp. Events are buffered in state
  until the watermark, the latest time of the slower topic less the allowed
  lateness, has passed them. They are then handled in time order, so results
  do not depend on how records were dealt into micro-batches. Spark drops
  records behind the watermark: copies of handled ones, and late ones, which
  :func:`pairline.streaming.jobs.late_records_dropped` counts.
* ``processing``: the machines' wall clock, as the job was first deployed: an
  order stays pending until a processing-time timer of ``ttl`` fires, and a
  payment matches whatever is still pending.
* ``created``: the same on the producers' created_at, so a payment sent
  shortly before its order still finds it.

Every row the operator emits has the columns of :data:`OUTPUT_SCHEMA`; the
jobs in :mod:`pairline.streaming.jobs` select what they publish.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pairline.functions.clock import event_time
from pairline.spec import ORDERS_AND_PAYMENTS, MatchSpec

RECORD = "record"
PROCESSING = "processing"
CREATED = "created"

OUTPUT_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, kind STRING, order_id STRING, at TIMESTAMP, outcome STRING, "
    "order_partition INT, order_offset BIGINT, order_date STRING, created_at STRING, customer_id STRING, "
    "order_amount INT, payment_id STRING, payment_date STRING, payment_amount INT, arrived_at TIMESTAMP, "
    "opened_at TIMESTAMP"
)

STATE_SCHEMA = (
    "t LONG, topic STRING, partition INT, offset BIGINT, arrived LONG, order_date STRING, created_at STRING, "
    "customer_id STRING, amount INT, due LONG, buffered STRING"
)

_OUT_COLS = [c.strip().split(" ")[0] for c in OUTPUT_SCHEMA.split(",")]

# The state function runs in Python workers; ship this module's code with it
# so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Columns the operator reads from each event row.
INPUT_COLUMNS = ("order_id", "kind", "topic", "partition", "offset", "arrived_at", "t", "order_date", "created_at",
                 "customer_id", "amount", "payment_id", "payment_date")


def _ts(us):
    return None if us is None else pd.Timestamp(int(us), unit="us")


def _out_row(ev: dict, outcome: str, at_us: int, pend: dict | None, opened_us: int | None = None) -> dict:
    row = {c: None for c in _OUT_COLS}
    row.update(
        topic=ev["topic"], partition=ev["partition"], offset=ev["offset"], kind=ev["kind"], order_id=ev["order_id"],
        at=_ts(at_us), outcome=outcome, arrived_at=_ts(ev["arrived"]),
    )
    if ev["kind"] == "payment":
        row.update(payment_id=ev["payment_id"], payment_date=ev["payment_date"], payment_amount=ev["amount"])
    else:
        row.update(order_date=ev["order_date"], created_at=ev["created_at"], customer_id=ev["customer_id"],
                   order_amount=ev["amount"])
    if pend is not None:
        row.update(order_date=pend["order_date"], created_at=pend["created_at"], customer_id=pend["customer_id"],
                   order_amount=pend["amount"], opened_at=_ts(pend["t"]))
        if outcome == "matched":
            row.update(order_partition=pend["partition"], order_offset=pend["offset"])
    if opened_us is not None:
        row["opened_at"] = _ts(opened_us)
    return row


def _events(pdfs: Iterator[pd.DataFrame]) -> list[dict]:
    frames = [p for p in pdfs if len(p)]
    if not frames:
        return []
    df = pd.concat(frames, ignore_index=True)
    out = []
    for r in df.itertuples(index=False):
        amount = r.amount
        out.append({
            "order_id": r.order_id, "kind": r.kind, "topic": r.topic, "partition": int(r.partition),
            "offset": int(r.offset), "arrived": int(pd.Timestamp(r.arrived_at).value // 1000),
            "t": int(pd.Timestamp(r.t).value // 1000), "order_date": r.order_date, "created_at": r.created_at,
            "customer_id": r.customer_id, "amount": None if pd.isna(amount) else int(amount),
            "payment_id": r.payment_id, "payment_date": r.payment_date,
        })
    return out


def _order_key(e: dict):
    return (e["t"], 0 if e["kind"] == "order" else 1, e["arrived"], e["partition"], e["offset"], e["topic"])


def _pending_from_state(state: GroupState) -> dict | None:
    if not state.exists:
        return None
    (t, topic, partition, offset, arrived, order_date, created_at, customer_id, amount, due, buffered) = state.get
    if t is None:
        return None
    return {"t": int(t), "topic": topic, "partition": partition, "offset": offset, "arrived": arrived,
            "order_date": order_date, "created_at": created_at, "customer_id": customer_id,
            "amount": None if amount is None or pd.isna(amount) else int(amount), "due": due}


def _buffer_from_state(state: GroupState) -> list[dict]:
    if not state.exists:
        return []
    buffered = state.get[-1]
    return json.loads(buffered) if buffered else []


def make_state_function(spec: MatchSpec, clock: str, emit: tuple[str, ...]):
    """The per-key state function; ``emit`` names the outcomes to output."""
    ttl_us = spec.ttl_micros
    opening = spec.opening
    wanted = set(emit)

    def walk(events: list[dict], pend: dict | None, out: list[dict]) -> dict | None:
        seen = set()
        last_match_t = None
        for e in sorted(events, key=_order_key):
            ident = (e["topic"], e["partition"], e["offset"])
            if ident in seen:
                continue
            seen.add(ident)
            t = e["t"]
            if pend is not None and clock != PROCESSING and ttl_us is not None and t > pend["t"] + ttl_us:
                if "expired" in wanted:
                    out.append(_out_row(pend_event(pend), "expired", pend["t"] + ttl_us, pend, pend["t"]))
                pend = None
            live = pend is not None
            if e["kind"] == opening:
                if live:
                    outcome = "extra_order" if t == pend["t"] else "duplicate_order"
                    if outcome in wanted:
                        out.append(_out_row(e, outcome, t, None))
                else:
                    pend = dict(e)
                    if "accepted" in wanted:
                        out.append(_out_row(e, "accepted", t, None, t))
            else:
                if live:
                    if "matched" in wanted:
                        out.append(_out_row(e, "matched", t, pend))
                    pend = None
                    last_match_t = t
                else:
                    outcome = "extra_payment" if t == last_match_t else "orphan_payment"
                    if outcome in wanted:
                        out.append(_out_row(e, outcome, t, None))
        return pend

    def pend_event(pend: dict) -> dict:
        return {"topic": pend["topic"], "partition": pend["partition"], "offset": pend["offset"], "kind": opening,
                "order_id": pend.get("order_id"), "arrived": pend["arrived"], "order_date": pend["order_date"],
                "created_at": pend["created_at"], "customer_id": pend["customer_id"], "amount": pend["amount"]}

    def save(state: GroupState, pend: dict | None, buffer: list[dict], watermark_ms: int | None) -> None:
        if pend is None and not buffer:
            state.remove()
            return
        p = pend or {}
        now = state.getCurrentProcessingTimeMs() if clock == PROCESSING else 0
        if clock == PROCESSING and ttl_us is not None and p.get("due") is None:
            p["due"] = now + ttl_us // 1000
        state.update((p.get("t"), p.get("topic"), p.get("partition"), p.get("offset"), p.get("arrived"),
                      p.get("order_date"), p.get("created_at"), p.get("customer_id"), p.get("amount"), p.get("due"),
                      json.dumps(buffer) if buffer else None))
        if clock == PROCESSING:
            if ttl_us is not None:
                state.setTimeoutDuration(max(1, int(p["due"]) - now))
            return
        due = []
        if pend is not None and ttl_us is not None:
            due.append((pend["t"] + ttl_us) // 1000)
        if buffer:
            due.append(min(b["t"] for b in buffer) // 1000)
        if due:
            at = min(due)
            if watermark_ms is not None:
                at = max(at, watermark_ms + 1)
            state.setTimeoutTimestamp(int(at))

    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (order_id,) = key
        out: list[dict] = []
        pend = _pending_from_state(state)
        if pend is not None:
            pend["order_id"] = order_id
        events = _events(pdfs)
        watermark_ms = None
        if clock != PROCESSING:
            try:
                watermark_ms = state.getCurrentWatermarkMs()
            except Exception:
                watermark_ms = None
        if clock != PROCESSING:
            # Release buffered events the watermark has passed; later ones wait.
            buffer = _buffer_from_state(state) + events
            wm_us = None if watermark_ms is None else watermark_ms * 1000
            ready = [b for b in buffer if wm_us is not None and b["t"] <= wm_us]
            rest = [b for b in buffer if not (wm_us is not None and b["t"] <= wm_us)]
            pend = walk(ready, pend, out)
            if pend is not None and ttl_us is not None and wm_us is not None and pend["t"] + ttl_us < wm_us:
                if "expired" in wanted:
                    out.append(_out_row(pend_event(pend), "expired", pend["t"] + ttl_us, pend, pend["t"]))
                pend = None
            save(state, pend, rest, watermark_ms)
        elif state.hasTimedOut and not events:
            if pend is not None and "expired" in wanted:
                out.append(_out_row(pend_event(pend), "expired", pend["t"] + (ttl_us or 0), pend, pend["t"]))
            state.remove()
        else:
            pend = walk(events, pend, out)
            save(state, pend, [], watermark_ms)
        if out:
            yield pd.DataFrame(out, columns=_OUT_COLS)

    return fn


def match_stream(events: DataFrame, spec: MatchSpec = ORDERS_AND_PAYMENTS, clock: str = RECORD,
                 emit: tuple[str, ...] = ("matched",), lateness: str = "0 seconds") -> DataFrame:
    """Apply the matching rules to a stream of events with a key and a clock ``t``.

    ``events`` carries :data:`INPUT_COLUMNS` (``t`` a TIMESTAMP). Rows with a
    NULL key or clock must be removed before. Unless the clock is
    ``processing``, the stream must already have a watermark on ``t``: set it
    with :func:`with_clock` on each topic before they are combined, so that
    the slower topic holds the stream's time back. Returns a stream
    with :data:`OUTPUT_SCHEMA`, one row per handled event whose outcome is in
    ``emit`` (plus ``expired`` rows when asked).
    """
    timeout = GroupStateTimeout.ProcessingTimeTimeout if clock == PROCESSING else GroupStateTimeout.EventTimeTimeout
    stream = events.select(*INPUT_COLUMNS)
    return stream.groupBy(spec.key).applyInPandasWithState(
        make_state_function(spec, clock, emit), OUTPUT_SCHEMA, STATE_SCHEMA, "append", timeout)


def with_clock(feed: DataFrame, clock: str, lateness: str = "0 seconds") -> DataFrame:
    """Add the clock column ``t`` for ``clock`` to a decoded, tagged feed, with its watermark.

    The watermark (the clock's latest value less ``lateness``) is taken over
    every record of the feed, so keyless records advance time too.
    """
    if clock == CREATED:
        feed = feed.withColumn("t", event_time("created_at"))
    else:
        feed = feed.withColumn("t", F.col("arrived_at"))
    if clock == PROCESSING:
        return feed
    return feed.withWatermark("t", lateness)
