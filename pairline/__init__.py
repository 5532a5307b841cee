"""pairline: correlate keyed events, such as orders and their payments, on Spark.

The library decodes JSON broker records, suppresses landing copies, pairs each
pending order with its first payment under consume-once rules with an expiry,
and reports the outcome of every event as tables. Everything runs as Spark
DataFrame or Structured Streaming jobs; sources and sinks are a format plus
options, so the same jobs run on Kafka and a document store or on files.
"""

from pairline.spec import ORDERS_AND_PAYMENTS, MatchSpec

__all__ = ["MatchSpec", "ORDERS_AND_PAYMENTS"]
