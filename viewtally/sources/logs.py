"""Names, schemas and readers for the service's tables, stored under a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from viewtally import schemas
from viewtally.sources.datasets import FileDataset

EVENTS = "tv_events"
RAW_EVENTS = "tv_event_json"
AVRO_EVENTS = "tv_event_avro"
CLIENTS = "client_log"
RAW_CLIENTS = "client_json"
DEVICE_SETS = "device_sets"
AUDIENCE_REQUESTS = "audience_requests"

LOGS = (EVENTS, RAW_EVENTS, AVRO_EVENTS, CLIENTS, RAW_CLIENTS)

SCHEMAS = {
    EVENTS: schemas.EVENTS,
    RAW_EVENTS: schemas.JSON_LOG,
    AVRO_EVENTS: schemas.AVRO_LOG,
    CLIENTS: schemas.CLIENTS,
    RAW_CLIENTS: schemas.JSON_LOG,
    DEVICE_SETS: schemas.DEVICE_SETS,
    AUDIENCE_REQUESTS: schemas.AUDIENCE_REQUESTS,
}


def dataset(data_dir: str, table: str) -> FileDataset:
    return FileDataset(f"{data_dir}/{table}.parquet", SCHEMAS[table])


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return dataset(data_dir, table).read(spark)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, EVENTS)


def clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, CLIENTS)
