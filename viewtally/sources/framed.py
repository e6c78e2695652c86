"""Typed datasets stored as framed Avro messages in a Kafka topic or in files."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally import schemas
from viewtally.functions.avro import LONG, STRING, encode_message
from viewtally.operators.decoding import decode_avro
from viewtally.sources.datasets import Dataset
from viewtally.sources.tables import conform_to_schema

# The columns of each message type, in Avro field order.
AVRO_FIELDS = {
    schemas.EVENTS: ["group_id", "mac"],
    schemas.CLIENTS: ["client_id", "mac"],
    schemas.ENRICHED_EVENTS: ["clientmac", "iptvmac", "clientid"],
    schemas.AUDIENCE_RECORDS: ["channel", "audience", "window_start", "window_end"],
}
# Field types for the schemas whose fields are not all nullable strings.
AVRO_TYPES = {schemas.AUDIENCE_RECORDS: [STRING, LONG, STRING, STRING]}


@dataclass(frozen=True)
class AvroDataset(Dataset):
    """A dataset that serialises rows of `schema` as Avro in the binary log `messages`.

    A corrupt message fails the read unless `skip_damaged` is set. A null message is not corrupt: it is
    a tombstone in the client log and is ignored in the other logs. Audience messages are keyed by
    channel and use the window start as their event time.
    """

    messages: Dataset
    schema: str
    schema_id: int
    skip_damaged: bool = False

    def __post_init__(self):
        if self.schema not in AVRO_FIELDS:
            raise ValueError(f"there is no Avro record for rows of {self.schema}")

    def read(self, spark: SparkSession) -> DataFrame:
        return self.decode(self.messages.read(spark))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return self.decode(self.messages.read_stream(spark))

    def in_portions(self, spark: SparkSession) -> "AvroDataset":
        return replace(self, messages=self.messages.in_portions(spark))

    def append(self, df: DataFrame, idempotency_key: str | None = None) -> bool:
        return self.messages.append(self.encode(df), idempotency_key)

    def create(self, spark: SparkSession) -> None:
        self.messages.create(spark)

    def decode(self, log: DataFrame) -> DataFrame:
        fields = AVRO_FIELDS[self.schema]
        status = F.col("status")
        decoded = decode_avro(
            log,
            self.schema_id,
            fields,
            not self.skip_damaged,
            AVRO_TYPES.get(self.schema),
        )
        if self.schema != schemas.CLIENTS:
            return conform_to_schema(decoded.filter(status == "ok"), self.schema)
        client = F.when(status == "ok", F.struct(*fields))
        return conform_to_schema(
            decoded.filter(status.isin("ok", "empty")).withColumn("client", client),
            self.schema,
        )

    def encode(self, df: DataFrame) -> DataFrame:
        fields = AVRO_FIELDS[self.schema]
        client = F.col("client")
        if self.schema == schemas.CLIENTS:
            payload = F.when(
                client.isNotNull(),
                encode_message(self.schema_id, [client[name] for name in fields]),
            )
        else:
            payload = encode_message(
                self.schema_id,
                [F.col(name) for name in fields],
                AVRO_TYPES.get(self.schema),
            )
        if self.schema == schemas.AUDIENCE_RECORDS:
            start, end = (
                F.timestamp_millis(F.col(bound).cast("bigint"))
                for bound in ("window_start", "window_end")
            )
            null_record_id = dict.fromkeys(schemas.RECORD_ID, F.lit(None))
            df = df.withColumns(
                {
                    **null_record_id,
                    "event_ts": start,
                    "arrived_at": end,
                    "record_key": F.col("channel"),
                }
            )
        return conform_to_schema(df.withColumn("payload", payload), schemas.AVRO_LOG)


def message_hex() -> Column:
    return F.lower(F.hex("payload")).alias("message_hex")


def hex_encode_messages(messages: DataFrame) -> DataFrame:
    """Hex-encode the payloads of a binary log for inspection."""
    return messages.select(*schemas.RECORD_ID, "record_key", message_hex())
