"""Reading broker records, live from Kafka or landed as tables.

Both forms give the Kafka source's columns: key, value, topic, partition,
offset, timestamp, timestampType. A landed table may hold the same record
twice (a re-landed copy shares topic, partition and offset); jobs remove such
copies with :func:`distinct_records` or inside their own keyed pass.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

IDENTITY = ["topic", "partition", "offset"]


@dataclass(frozen=True)
class TopicSource:
    """Where one topic's records come from.

    ``format`` is ``"kafka"`` for a live broker or a file format (``"parquet"``)
    for a landed table at ``path``. ``options`` go to the reader unchanged; for
    Kafka they carry ``kafka.bootstrap.servers``, ``subscribe`` and the SASL
    settings. Secrets live in ``secret_options`` and are never printed.
    ``max_per_trigger`` caps the records a micro-batch takes from the topic.
    ``closing`` is a folder for the record that ends a bounded input; see
    :func:`close_topics`.
    """

    format: str = "parquet"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    secret_options: dict[str, str] = field(default_factory=dict, repr=False)
    max_per_trigger: int | None = None
    closing: str | None = None

    @staticmethod
    def kafka(bootstrap: str, topic: str, username: str | None = None, password: str | None = None,
              starting_offsets: str = "latest", max_per_trigger: int | None = None) -> "TopicSource":
        """A Kafka topic over SASL_SSL with PLAIN credentials when a user name is given."""
        opts = {"kafka.bootstrap.servers": bootstrap, "subscribe": topic, "startingOffsets": starting_offsets}
        secret: dict[str, str] = {}
        if username is not None:
            opts["kafka.security.protocol"] = "SASL_SSL"
            opts["kafka.sasl.mechanism"] = "PLAIN"
            secret["kafka.sasl.jaas.config"] = (
                "org.apache.kafka.common.security.plain.PlainLoginModule required "
                f"username='{username}' password='{password}';"
            )
        return TopicSource("kafka", None, opts, secret, max_per_trigger)

    @staticmethod
    def table(path: str, format: str = "parquet", max_per_trigger: int | None = None) -> "TopicSource":
        """A landed topic table (a folder of files) with the broker columns."""
        return TopicSource(format, path, {}, {}, max_per_trigger)

    @staticmethod
    def landed(folder: str, name: str, format: str = "parquet", max_per_trigger: int | None = None) -> "TopicSource":
        """The landed table ``name.<format>`` in ``folder``, beside other tables: one file, or a folder of files.

        The path is written as a pattern, because a stream reads a plain path only if it is a folder.
        """
        return TopicSource(format, f"{folder.rstrip('/')}/{name}.{{{format}}}", {}, {}, max_per_trigger)

    def reader_options(self, streaming: bool) -> dict[str, str]:
        opts = dict(self.options)
        opts.update(self.secret_options)
        if streaming and self.max_per_trigger:
            if self.format == "kafka":
                opts["maxOffsetsPerTrigger"] = str(self.max_per_trigger)
            else:
                opts["maxFilesPerTrigger"] = str(self.max_per_trigger)
        return opts


def read_records(spark: SparkSession, source: TopicSource) -> DataFrame:
    """A topic as a batch DataFrame of broker records."""
    options = source.reader_options(False)
    if options.get("startingOffsets") == "latest":
        options["startingOffsets"] = "earliest"
    reader = spark.read.format(source.format).options(**options)
    if source.format == "kafka":
        return reader.load()
    return reader.schema(RECORD_SCHEMA).load(source.path)


def read_records_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """A topic as a streaming DataFrame of broker records."""
    reader = spark.readStream.format(source.format).options(**source.reader_options(True))
    records = reader.load() if source.format == "kafka" else reader.schema(RECORD_SCHEMA).load(source.path)
    if source.closing is None:
        return records
    spark.createDataFrame([], RECORD_SCHEMA).write.mode("append").parquet(source.closing)
    return records.union(spark.readStream.schema(RECORD_SCHEMA).parquet(source.closing))


def close_topics(spark: SparkSession, sources: tuple[TopicSource, ...], lateness: str) -> None:
    """Tell streams over landed topics that the input has ended, by a last record without key or topic in each.

    It is later than all others by the allowed lateness, so that the stream's time reaches the latest of them.
    """
    latest = [read_records(spark, s).agg(F.max("timestamp").alias("timestamp")) for s in sources]
    end = latest[0]
    for other in latest[1:]:
        end = end.union(other)
    last = end.agg((F.max("timestamp") + F.expr(f"INTERVAL {lateness}") + F.expr("INTERVAL 1 millisecond")).alias("timestamp"))
    for source in sources:
        created = F.to_json(F.struct(F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("created_at")))
        known = {"timestamp": F.col("timestamp"), "value": created.cast("binary")}
        columns = [known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA]
        last.where("timestamp is not null").select(*columns).write.mode("append").parquet(source.closing)


def write_in_files(records: DataFrame, path: str, most: int) -> None:
    """Add records to a landed topic in files of at most ``most`` records, oldest first, in one parallel write.

    A stream that reads one such file at a time (``max_per_trigger=1``) takes no more records in any batch.
    """
    dealt = records.repartitionByRange("timestamp", "partition", "offset").sortWithinPartitions("timestamp", "partition", "offset")
    dealt.write.option("maxRecordsPerFile", most).mode("append").parquet(path)
    date_files(records.sparkSession, path)


def date_files(spark: SparkSession, path: str) -> None:
    """Date a landed topic's files in the order of their first records.

    Streams read files by their date, and files that were written side by side have dates in any order. Stores that
    don't let dates be set keep theirs.
    """
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    files = spark.read.schema(RECORD_SCHEMA).parquet(path).groupBy(F.col("_metadata.file_path").alias("file")).agg(first)
    names = [row.file for row in files.orderBy("first").select("file").collect()]
    hadoop, settings = spark._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    store, begin = hadoop.Path(path).getFileSystem(settings), int(time.time() * 1000) - len(names)
    for place, name in enumerate(names):
        store.setTimes(hadoop.Path(spark._jvm.java.net.URI(name)), begin + place, -1)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: re-landed copies, which share topic, partition and offset, count once."""
    return records.dropDuplicates(IDENTITY)


def table_path(folder: str, name: str) -> str:
    """The landed table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"
