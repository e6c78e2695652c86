"""Test helpers for building small logs and comparing results against DuckDB."""

import io
import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtally import schemas
from viewtally.sources import logs

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MONDAY = datetime(2025, 3, 3, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return MONDAY + timedelta(seconds=seconds)


def record(
    offset: int,
    seconds: float,
    key: str | None,
    partition: int = 0,
    arrived: float | None = None,
) -> dict:
    arrived_at = at(seconds if arrived is None else arrived)
    return {
        "log_partition": partition,
        "log_offset": offset,
        "event_ts": at(seconds),
        "arrived_at": arrived_at,
        "record_key": key,
    }


def make_event(
    offset: int, seconds: float, channel: str | None, mac: str | None, **record_kwargs
) -> dict:
    return {
        **record(offset, seconds, record_kwargs.pop("key", mac), **record_kwargs),
        "group_id": channel,
        "mac": mac,
    }


def client(
    offset: int,
    key: str | None,
    client_id: str | None,
    seconds: float = 0,
    **record_kwargs,
) -> dict:
    return {
        **record(offset, seconds, key, **record_kwargs),
        "client": {"client_id": client_id, "mac": key},
    }


def deletion(offset: int, key: str, seconds: float = 0, **record_kwargs) -> dict:
    return {**record(offset, seconds, key, **record_kwargs), "client": None}


def raw(
    offset: int, payload: str | bytes | None, seconds: float = 0, key: str | None = None
) -> dict:
    return {**record(offset, seconds, key), "payload": payload}


def arrow(records: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))


def create_df(
    spark: SparkSession, records: list[dict], schema: str = schemas.EVENTS
) -> DataFrame:
    return spark.createDataFrame(arrow(records, schema), schema)


def deliver(
    source_dir: Path, records: list[dict], schema: str = schemas.EVENTS
) -> None:
    """Atomically add a Parquet file to a streaming source directory, so a running query never reads a partial file."""
    source_dir.mkdir(parents=True, exist_ok=True)
    temp_file = source_dir / ".unfinished"
    filename = f"{len(list(source_dir.iterdir()))}.parquet"
    pq.write_table(arrow(records, schema), temp_file)
    temp_file.rename(source_dir / filename)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all source tables to `data_dir` as Parquet; those missing from `tables` are written empty."""
    for name, schema in logs.SCHEMAS.items():
        pq.write_table(
            arrow(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True), key=repr
    )


def same(actual: list[tuple], expected) -> bool:
    return Counter(actual) == Counter(map(tuple, expected))


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    most_rows_fetched: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Capture task metrics for a `with` block from a dedicated event log; they are populated when the block exits."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", attempt_id, log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "events").read_bytes().splitlines():
            if task_metrics := json.loads(line).get("Task Metrics"):
                metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
                metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                shuffle_rows_read = task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                metrics.most_rows_fetched = max(
                    metrics.most_rows_fetched, shuffle_rows_read
                )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view per table, plus `viewing` for events with a non-null channel and device."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in logs.SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    connection.execute(
        "CREATE VIEW viewing AS SELECT *, group_id AS channel FROM tv_events "
        "WHERE group_id IS NOT NULL AND mac IS NOT NULL"
    )
    return connection


def execute_sql(data_dir: str, sql: str, **dataframes: DataFrame) -> list[tuple]:
    """Run `sql` in DuckDB against the source tables and `dataframes`, each registered under its keyword name."""
    connection = connect_duckdb(data_dir)
    for name, df in dataframes.items():
        connection.register(name, df.toArrow())
    return connection.execute(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns and rows as `sql`, including duplicates; doubles are rounded to 9 decimals."""
    connection = connect_duckdb(data_dir)
    connection.register("actual", df.toArrow())
    connection.execute(f"CREATE TABLE expected AS {sql}")
    assert connection.table("expected").columns == df.columns
    columns = ", ".join(
        f'"{name}"::DECIMAL(30, 9)' if dtype == "double" else f'"{name}"'
        for name, dtype in df.dtypes
    )

    def diff_rows(left: str, right: str) -> list[tuple]:
        return connection.execute(
            f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right} LIMIT 5"
        ).fetchall()

    assert {
        "extra": diff_rows("actual", "expected"),
        "missing": diff_rows("expected", "actual"),
    } == {"extra": [], "missing": []}


def encode_varint(number: int) -> bytes:
    """Encode a signed integer as an Avro zigzag varint."""
    value = (number << 1) ^ (number >> 63)
    encoded = bytearray()
    while value > 0x7F:
        encoded.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*encoded, value])


def avro_message(schema_id: int, *fields: str | None) -> bytes:
    encoded = [
        (
            b"\x00"
            if text is None
            else b"\x02" + encode_varint(len(text.encode())) + text.encode()
        )
        for text in fields
    ]
    return b"\x00" + schema_id.to_bytes(4, "big") + b"".join(encoded)
