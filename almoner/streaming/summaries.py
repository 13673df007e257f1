"""Streams that keep one summary per key, and what is read from such summaries.

A streaming aggregation holds a summary per key and hands on those that a micro-batch changed. They
are written to a folder of that batch, so a batch that is run again after a stop replaces its own
rows. The summaries are built from earliest, latest and summed values, which come out the
same in whatever batches the files arrive. State grows with the keys: on a cluster, choose the
RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.columns import MONEY, is_valid_amount
from almoner.operators.cleaning import valid_gifts
from almoner.sources.tables import read_if_exists
from almoner.streaming.ingest import read_stream


def follow(summaries: DataFrame, path: str, checkpoint: str) -> None:
    """Drain what has arrived for a streaming aggregation and write the summaries that changed."""
    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    query = (summaries.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest(spark: SparkSession, path: str, keys: list[str], empty: DataFrame) -> DataFrame:
    """The newest summary of every key; ``empty`` has the columns, for a stream that wrote nothing yet."""
    written = read_if_exists(spark, path)
    if written is None:
        return spark.createDataFrame([], empty.schema)
    values = [c for c in empty.columns if c not in keys]
    return written.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_latest")).select(*keys, "_latest.*")


def stream_gift_payments(spark: SparkSession, source: str, path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per gift its first valid delivery, and when the first attempt and the first successful payment landed.

    Of deliveries that landed together the greatest amount counts, then the smallest donor id.
    """
    donations = read_stream(spark, source, "donations", max_files_per_trigger).filter(is_valid_amount("amount"))
    delivery = F.struct(F.col("file_landed_at").alias("landed_at"), -F.col("amount"), F.col("donor_id").isNull(), "donor_id", "amount")
    payments = read_stream(spark, source, "transactions", max_files_per_trigger)
    paid = F.lower(F.trim("status")) == "success"
    events = donations.select("donation_id", delivery.alias("gift")).unionByName(
        payments.select("donation_id", F.col("file_landed_at").alias("tried_at"), F.when(paid, F.col("file_landed_at")).alias("paid_at")),
        allowMissingColumns=True)
    summaries = (events.filter(F.col("donation_id").isNotNull()).groupBy("donation_id")
                 .agg(F.min("gift").alias("gift"), F.min("tried_at").alias("tried_at"), F.min("paid_at").alias("paid_at"))
                 .select("donation_id", "gift.donor_id", "gift.amount", "gift.landed_at", "tried_at", "paid_at"))
    follow(summaries, path, checkpoint)
    return latest(spark, path, ["donation_id"], summaries)


def stream_donor_arrivals(spark: SparkSession, source: str, path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per donor and day of arrival the number and sum of valid dated gifts, and the latest day of a gift among them."""
    gifts = valid_gifts(read_stream(spark, source, "donations", max_files_per_trigger))
    summaries = (gifts.filter(F.col("donor_id").isNotNull() & F.col("donation_date").isNotNull())
                 .groupBy("donor_id", F.to_date("file_landed_at").alias("day"))
                 .agg(F.count(F.lit(1)).alias("gifts"), F.sum(F.col("amount").cast(MONEY)).alias("money"),
                      F.max(F.to_date("donation_date")).alias("last_gift")))
    follow(summaries, path, checkpoint)
    return latest(spark, path, ["donor_id", "day"], summaries)
