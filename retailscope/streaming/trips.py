"""Shopping trips kept up to date as sales lines land, however late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailscope.operators import cleaning, consumers, trips
from retailscope.sources import storage
from retailscope.streaming.history import BATCH, BUCKET, History, buckets_of, customer_bucket
from retailscope.streaming.jobs import run_batches, write_batch


def _merged(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy("CustomerID", "day", "TransactionID", BUCKET).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), *[F.sum(c).cast(baskets.schema[c].dataType).alias(c) for c in ("lines", "units", "revenue")]
    )


def start_shopping_trips(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True, pause_days: int = 7
) -> StreamingQuery:
    """Per batch: work out again all trips of the customers that it has purchases of.

    A late line can so open a trip, extend one, or join two into one. Each batch
    stores its baskets and publishes the trips of its customers under its id; a
    replayed batch overwrites both.
    """
    history = History(lines.sparkSession, storage.join(out_dir, "baskets"), _merged)

    def handle(batch: DataFrame, batch_id: int) -> None:
        bought = trips.basket_days(consumers.purchases_only(cleaning.clean_transactions(batch)))
        stored = history.write(bought.select("*", customer_bucket()), batch_id)
        touched = history.read(stored, batch_id, buckets_of(stored)).join(stored.select("CustomerID").distinct(), "CustomerID", "left_semi")
        write_batch(trips.shopping_trips(touched.drop(BUCKET), pause_days), storage.join(out_dir, "trips"), batch_id)

    return run_batches(lines.writeStream.foreachBatch(handle), checkpoint_dir, available_now)


def read_shopping_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """All current trips: those that the latest batch of each customer published."""
    published = spark.read.parquet(storage.join(out_dir, "trips"))
    latest = published.groupBy("CustomerID").agg(F.max(BATCH).alias(BATCH))
    return published.join(latest, ["CustomerID", BATCH], "left_semi").drop(BATCH)
