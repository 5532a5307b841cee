"""The start module: options for the brokers and the document store, and a run over landed records."""

from pairline.plans import matching
from pairline.spec import MATCH_COLUMNS
from pairline.start import arguments, main, sink, source

COMMON = ["--orders", "orders", "--payments", "payments", "--checkpoint", "c", "--collection", "matches"]
# Made-up credentials for the test.
ENVIRONMENT = {"KAFKA_USERNAME": "reader", "KAFKA_PASSWORD": "not-a-secret", "MONGODB_URI": "mongodb://me:not-a-secret@host"}


def test_broker_and_store_options():
    args = arguments([*COMMON, "--brokers", "b:9092", "--database", "shop", "--max-records", "50"])
    orders, documents = source(args, args.orders, ENVIRONMENT), sink(args, ENVIRONMENT)
    options = orders.reader_options(True)
    assert (options["subscribe"], options["kafka.bootstrap.servers"]) == ("orders", "b:9092")
    assert (options["maxOffsetsPerTrigger"], options["kafka.security.protocol"]) == ("50", "SASL_SSL")
    assert "not-a-secret" in options["kafka.sasl.jaas.config"]
    assert documents.all_options()["spark.mongodb.connection.uri"] == ENVIRONMENT["MONGODB_URI"]
    assert "not-a-secret" not in f"{orders}{documents}"


def test_run_over_landed_records(spark, small, tmp_path):
    for name in ("order_feed", "payment_feed"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}")
    main(["--orders", f"{tmp_path}/order_feed", "--payments", f"{tmp_path}/payment_feed", "--once",
          "--collection", f"{tmp_path}/matches", "--checkpoint", f"{tmp_path}/checkpoint"])
    found = spark.read.parquet(f"{tmp_path}/matches").select(*MATCH_COLUMNS)
    known = matching.paid_orders(spark, small)
    assert found.exceptAll(known).isEmpty() and known.exceptAll(found).isEmpty()
