"""Streaming sources for raw messages: a Kafka topic or a landing folder of message files."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborspark.scaling.ordered import Ordered, row_number
from harborspark.tables import RAW_MESSAGES

BROKER_ORDER = ("received_at", "partition", "offset")


@dataclass(frozen=True)
class Topic:
    """A Kafka topic keyed by sensor, read from the earliest offset.

    Requires Spark's Kafka connector on the classpath. The topic should use broker timestamps
    (``message.timestamp.type=LogAppendTime``), which become the records' arrival time.
    """

    bootstrap_servers: str
    name: str
    max_batch_messages: int = 10_000_000
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, tasks: int) -> dict[str, str]:
        """Return the connector options. ``tasks`` sets ``minPartitions`` to split hot partitions."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.max_batch_messages),
            "minPartitions": str(tasks),
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic's messages. :func:`number` assigns ``seq`` later, per micro-batch."""
        options = self.reader_options(spark.sparkContext.defaultParallelism)
        return decode_records(
            spark.readStream.format("kafka").options(**options).load()
        )


@dataclass(frozen=True)
class FileSource:
    """A folder of files with the schema of the raw message table.

    Each micro-batch reads all new files, so a delivery is never split across batches. Stage a
    delivery elsewhere, then move its folder in. Deliveries must arrive in ``seq`` order.
    """

    location: str
    file_format: str = "parquet"

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the folder's messages."""
        reader = spark.readStream.format(self.file_format).schema(RAW_MESSAGES.ddl)
        return reader.option("recursiveFileLookup", True).load(self.location)


def decode_records(records: DataFrame) -> DataFrame:
    """Decode Kafka records into raw messages.

    A value that is not valid UTF-8 is hex-encoded with a ``hex:`` prefix, so it is quarantined
    intact instead of passing validation with replacement characters.
    """
    utf8_value = F.try_validate_utf8(F.col("value").cast("string"))
    return records.select(
        F.make_valid_utf8(F.col("key").cast("string")).alias("msg_key"),
        F.coalesce(utf8_value, F.concat(F.lit("hex:"), F.hex("value"))).alias(
            "payload"
        ),
        F.col("timestamp").alias("received_at"),
        "partition",
        "offset",
    )


def number(messages: DataFrame, last_seq: int) -> DataFrame:
    """Assign ``seq`` to a batch of decoded records in arrival order, continuing from ``last_seq``.

    Offsets are ordered only within a partition, and a container's sensors span several partitions.
    """
    numbered = (
        Ordered.by(messages, [], BROKER_ORDER).with_columns(seq=row_number()).rows
    )
    return numbered.withColumn("seq", F.col("seq") + last_seq)
