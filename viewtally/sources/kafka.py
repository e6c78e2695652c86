"""Datasets backed by Kafka topics. Requires the Spark Kafka connector on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from viewtally import schemas
from viewtally.functions.text import parse_audience_message
from viewtally.sources.datasets import Dataset, get_max_batch_bytes
from viewtally.sources.tables import conform_to_schema

# Estimated record size for converting the byte limit, since the Kafka source limits batches by record count.
RECORD_BYTES = 64
# Spark cannot set a record's timestamp, so these columns are sent as headers, in decimal epoch microseconds.
TIME_HEADERS = ("event_ts", "arrived_at")

# The column used as the Kafka record value. Typed rows are written through an `AvroDataset`.
VALUE_COLUMNS = {
    schemas.JSON_LOG: "payload",
    schemas.AVRO_LOG: "payload",
    schemas.AUDIENCE_MESSAGES: "message",
}


@dataclass(frozen=True)
class KafkaDataset(Dataset):
    """A dataset backed by a Kafka topic. Writes are at-least-once, so a restarted job may repeat its last batch."""

    topic: str
    schema: str
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.schema not in VALUE_COLUMNS:
            raise ValueError(
                f"topic {self.topic} needs a schemaId to carry rows of {self.schema}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.decode(self._load(spark.read))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return self.decode(self._load(spark.readStream))

    def in_portions(self, spark: SparkSession) -> "KafkaDataset":
        max_records = max(1, get_max_batch_bytes(spark) // RECORD_BYTES)
        return replace(
            self, options={"maxOffsetsPerTrigger": str(max_records), **self.options}
        )

    def append(self, df: DataFrame, idempotency_key: str | None = None) -> bool:
        self.encode(df).write.format("kafka").options(
            topic=self.topic, **self.options
        ).save()
        return True

    def decode(self, records: DataFrame) -> DataFrame:
        """Convert Kafka records to the dataset's schema. Missing time headers default to the record timestamp."""
        log = records.select(
            F.col("partition").alias("log_partition"),
            F.col("offset").alias("log_offset"),
            *[
                F.coalesce(_decode_time_header(name), "timestamp").alias(name)
                for name in TIME_HEADERS
            ],
            F.col("key").alias("record_key"),
            F.col("value").alias(VALUE_COLUMNS[self.schema]),
        )
        if self.schema == schemas.AUDIENCE_MESSAGES:
            log = log.withColumns(
                parse_audience_message(F.col("message").cast("string"))
            )
        return conform_to_schema(log, self.schema)

    def encode(self, df: DataFrame) -> DataFrame:
        key, value = (
            F.col(name).cast("binary")
            for name in ("record_key", VALUE_COLUMNS[self.schema])
        )
        headers = [
            _encode_time_header(name) for name in TIME_HEADERS if name in df.columns
        ]
        header_array = F.array(*headers).cast(
            "array<struct<key: string, value: binary>>"
        )
        return df.select(
            key.alias("key"), value.alias("value"), header_array.alias("headers")
        )

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        options = {
            "startingOffsets": "earliest",
            **self.options,
            "subscribe": self.topic,
            "includeHeaders": "true",
        }
        return reader.format("kafka").options(**options).load()


def _encode_time_header(name: str) -> Column:
    return F.struct(F.lit(name), F.unix_micros(name).cast("string").cast("binary"))


def _decode_time_header(name: str) -> Column:
    header = F.try_element_at(
        F.filter("headers", lambda header: header["key"] == name), F.lit(-1)
    )
    return F.timestamp_micros(header["value"].cast("string").try_cast("bigint"))
