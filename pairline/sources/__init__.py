"""Sources and sinks: broker topics, landed topic tables, the match document collection."""

from pairline.sources.topics import TopicSource, distinct_records, read_records, read_records_stream

__all__ = [
    "TopicSource",
    "distinct_records",
    "read_records",
    "read_records_stream",
]
