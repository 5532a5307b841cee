"""A sequential reference walk of the matching rules, one event at a time, for tests.

It shares no logic with the window formulation: it keeps the state of each key
in a dictionary and applies the rules to each event in handling order.
"""

from __future__ import annotations

from collections import defaultdict


def walk(events, ttl_us, as_of_us=None):
    """events: dicts with order_id, kind, t (micros), tie (micros), partition, offset, topic, rec (any).

    Returns (outcomes, expired): outcomes maps (topic, partition, offset) to
    (outcome, paired order key or None); expired lists the keys of expired
    accepted orders with their deadline.
    """
    seen = set()
    by_key = defaultdict(list)
    for e in events:
        ident = (e["topic"], e["partition"], e["offset"])
        if ident in seen:
            continue
        seen.add(ident)
        by_key[e["order_id"]].append(e)
    outcomes = {}
    accepted = []
    for _, evs in by_key.items():
        evs.sort(key=lambda e: (e["t"], 0 if e["kind"] == "order" else 1, e["tie"], e["partition"], e["offset"]))
        pending = None
        last_match_t = None
        for e in evs:
            ident = (e["topic"], e["partition"], e["offset"])
            live = pending is not None and (ttl_us is None or e["t"] <= pending["t"] + ttl_us)
            if e["kind"] == "order":
                if live:
                    outcomes[ident] = ("extra_order" if e["t"] == pending["t"] else "duplicate_order", None)
                else:
                    pending = dict(e, matched=False)
                    accepted.append(pending)
                    outcomes[ident] = ("accepted", None)
            else:
                if live:
                    outcomes[ident] = ("matched", (pending["topic"], pending["partition"], pending["offset"]))
                    pending["matched"] = True
                    pending = None
                    last_match_t = e["t"]
                else:
                    pending = None
                    outcomes[ident] = ("extra_payment" if e["t"] == last_match_t else "orphan_payment", None)
    expired = []
    if ttl_us is not None and as_of_us is not None:
        for a in accepted:
            if not a["matched"] and a["t"] + ttl_us < as_of_us:
                expired.append(((a["topic"], a["partition"], a["offset"]), a["t"] + ttl_us))
    return outcomes, expired
