"""A file-backed message topic, and conversions to and from the Kafka connector's schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.sources.paths import Location
from haulwatt.sources.schemas import HUB_MESSAGE_SCHEMA, to_ddl
from haulwatt.sources.tables import PARQUET_OPTIONS

_SEQUENCE_HEADER = "sequence_number"


class Topic:
    """A file-backed topic of messages with ``sequence_number``, ``enqueued_at``, ``message_key`` and ``body``.

    Messages with the same key are ordered by enqueue time, then by sequence number. ``retained`` holds
    older messages from the same topic that are stored elsewhere.
    """

    def __init__(self, location: Location, retained: DataFrame | None = None):
        self.location = location
        self.retained = retained

    def send(self, messages_df: DataFrame) -> Column:
        """Append messages that have a key and sequence number. Extra columns are stored as headers.

        Returns their enqueue time, which is strictly later than that of all previous messages.
        """
        min_enqueue_micros = F.unix_micros(F.max("enqueued_at")) + 1
        enqueue_micros = (
            self.read()
            .agg(F.greatest(F.unix_micros(F.current_timestamp()), min_enqueue_micros))
            .first()[0]
        )
        enqueued_at = F.timestamp_micros(F.lit(enqueue_micros))
        writer = messages_df.withColumn("enqueued_at", enqueued_at).write.options(
            **PARQUET_OPTIONS
        )
        writer.mode("append").parquet(self.location.path)
        return enqueued_at

    def read(
        self,
        since: Column | datetime | None = None,
        headers: dict[str, str] | None = None,
    ) -> DataFrame:
        """Read messages enqueued at or after ``since``. ``headers`` maps header columns to include to their types."""
        paths = [self.location.literal] if self.location.exists() else []
        messages_df = self.location.spark.read.schema(
            to_ddl({**HUB_MESSAGE_SCHEMA, **(headers or {})})
        ).parquet(*paths)
        if self.retained is not None:
            messages_df = messages_df.unionByName(
                self.retained, allowMissingColumns=True
            )
        return filter_enqueued_since(messages_df, since)

    def follow(
        self,
        since: Column | datetime | None = None,
        max_bytes_per_trigger: int = 1 << 30,
    ) -> DataFrame:
        """Stream messages enqueued at or after ``since`` directly from the topic directory, excluding ``retained``."""
        self.location.make_folder()
        reader = self.location.spark.readStream.schema(
            to_ddl(HUB_MESSAGE_SCHEMA)
        ).option("maxBytesPerTrigger", max_bytes_per_trigger)
        return filter_enqueued_since(reader.parquet(self.location.literal), since)

    def read_in_order(self, since: Column | datetime | None = None) -> DataFrame:
        """Read messages sorted by key, then by send order."""
        return self.read(since).orderBy("message_key", "enqueued_at", "sequence_number")


def filter_enqueued_since(
    messages_df: DataFrame, since: Column | datetime | None
) -> DataFrame:
    """Filter a batch or stream to messages enqueued at or after ``since``, if given."""
    return (
        messages_df
        if since is None
        else messages_df.filter(F.col("enqueued_at") >= F.lit(since))
    )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert a batch or stream from Spark's Kafka connector to hub messages.

    When read with ``includeHeaders``, the sequence number comes from the header set by :func:`to_kafka`, which
    preserves per-key ordering. Without that header it falls back to the offset. Both are unique only per key.
    """
    sequence_number = F.col("offset")
    if "headers" in kafka_df.columns:
        header = F.get(
            F.filter("headers", lambda header: header["key"] == _SEQUENCE_HEADER), 0
        )
        sequence_number = F.coalesce(
            header["value"].cast("string").try_cast("long"), sequence_number
        )
    return kafka_df.select(
        sequence_number.alias("sequence_number"),
        F.col("timestamp").alias("enqueued_at"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("body"),
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink.

    Multiple tasks can write the same key, so the sequence number is sent as a header to restore per-key ordering.
    """
    sequence_number = F.col("sequence_number").cast("string").cast("binary")
    header = F.struct(
        F.lit(_SEQUENCE_HEADER).alias("key"), sequence_number.alias("value")
    )
    return messages_df.select("message_key", "body", F.array(header)).toDF(
        "key", "value", "headers"
    )
