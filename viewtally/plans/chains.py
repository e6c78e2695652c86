"""End-to-end pipelines over a data directory, built by chaining named jobs through their datasets."""

from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from viewtally.plans.config import DEFAULT_SCHEMAS, Config
from viewtally.plans.jobs import complete_jobs
from viewtally.schemas import EVENT_SCHEMA_ID
from viewtally.session import new_shared_path
from viewtally.sources import logs
from viewtally.sources.framed import hex_encode_messages


def chain_config(
    output_dir: str, jobs: Mapping | None = None, **bindings: Mapping[str, Any]
) -> Config:
    """Bind every dataset to a subdirectory of `output_dir`, applying any overrides in `bindings`."""
    datasets = {
        dataset_id: {"location": f"{output_dir}/{dataset_id}"}
        for dataset_id in DEFAULT_SCHEMAS
    }
    datasets["audience"]["schema"] = "audience_windows"
    for dataset_id, binding in bindings.items():
        datasets[dataset_id].update(binding)
    return Config(datasets, jobs or {}, checkpoints=f"{output_dir}/checkpoints")


def raw_to_audience(spark: SparkSession, config: Config) -> DataFrame:
    """Incrementally update the audience counts from the raw events."""
    complete_jobs(spark, ["event_normalise"], config)
    return _read_audience(spark, config)


def raw_to_enriched(spark: SparkSession, config: Config) -> DataFrame:
    """Incrementally update the enriched events from the raw event and client feeds."""
    complete_jobs(spark, ["client_normalise", "event_normalise"], config)
    complete_jobs(spark, ["event_enrich"], config)
    return config.dataset("enriched_events").read(spark)


def _read_audience(spark: SparkSession, config: Config) -> DataFrame:
    complete_jobs(spark, ["audience_count"], config)
    return config.dataset("audience").read(spark)


def _table_binding(data_dir: str, table: str) -> dict[str, Any]:
    return {"location": logs.dataset(data_dir, table).location}


def _one_off_config(
    spark: SparkSession, pipeline_name: str, **bindings: Mapping[str, Any]
) -> Config:
    """Build the config for a one-off pipeline that runs in a new directory and is never resumed."""
    return replace(
        chain_config(new_shared_path(spark, pipeline_name), **bindings), one_off=True
    )


def run_raw_to_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute final per-minute audience counts from raw JSON events."""
    config = _one_off_config(
        spark, "raw-to-audience", raw_events=_table_binding(data_dir, logs.RAW_EVENTS)
    )
    return raw_to_audience(spark, config)


def run_raw_to_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise both raw JSON feeds and enrich the events with client data."""
    config = _one_off_config(
        spark,
        "raw-to-enriched",
        raw_events=_table_binding(data_dir, logs.RAW_EVENTS),
        raw_clients=_table_binding(data_dir, logs.RAW_CLIENTS),
    )
    return raw_to_enriched(spark, config).drop("arrived_at", "record_key")


def run_raw_to_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw JSON events into framed Avro messages keyed by device, and return them hex-encoded."""
    config = _one_off_config(
        spark,
        "raw-to-avro",
        raw_events=_table_binding(data_dir, logs.RAW_EVENTS),
        events={"schemaId": EVENT_SCHEMA_ID},
    )
    complete_jobs(spark, ["event_normalise"], config)
    return hex_encode_messages(config.dataset("events").messages.read(spark))


def run_avro_to_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute final per-minute audience counts directly from the Avro feed, skipping corrupt messages."""
    binding = {
        **_table_binding(data_dir, logs.AVRO_EVENTS),
        "schemaId": EVENT_SCHEMA_ID,
        "skipDamaged": True,
    }
    return _read_audience(
        spark, chain_config(new_shared_path(spark, "avro-to-audience"), events=binding)
    )


def run_five_minute_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audience job by name with five-minute windows and a 30-second grace period."""
    settings = {
        "audience_count": {"windowSizeMs": "300000", "windowGracePeriodMs": "30000"}
    }
    config = chain_config(
        new_shared_path(spark, "five-minute-audience"),
        settings,
        events=_table_binding(data_dir, logs.EVENTS),
    )
    return _read_audience(spark, config)
