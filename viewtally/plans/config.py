"""Deployment configuration: dataset and table locations, and job settings."""

import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from viewtally import schemas
from viewtally.sources.datasets import Dataset, FileDataset
from viewtally.sources.framed import AvroDataset
from viewtally.sources.kafka import KafkaDataset

# Schemas for the built-in jobs' datasets, used unless a binding overrides them.
DEFAULT_SCHEMAS = {
    "raw_events": schemas.JSON_LOG,
    "raw_clients": schemas.JSON_LOG,
    "events": schemas.EVENTS,
    "clients": schemas.CLIENTS,
    "rejected_events": schemas.QUARANTINE,
    "rejected_clients": schemas.QUARANTINE,
    "enriched_events": schemas.ENRICHED_EVENTS,
    "audience": schemas.AUDIENCE_MESSAGES,
    "sliding_audience": schemas.AUDIENCE_WINDOWS,
    "first_events": schemas.FIRST_EVENTS,
    "unique_events": schemas.JSON_LOG,
    "visits": schemas.VISITS,
}

NAMED_SCHEMAS = {
    "audience_messages": schemas.AUDIENCE_MESSAGES,
    "audience_records": schemas.AUDIENCE_RECORDS,
    "audience_windows": schemas.AUDIENCE_WINDOWS,
}

BINDING_KEYS = {"location", "format", "schema", "options", "schemaId", "skipDamaged"}


class ConfigError(ValueError):
    """Raised when the configuration is invalid."""

    @classmethod
    def unknown(cls, kind: str, name: str, choices: Iterable[str]) -> "ConfigError":
        return cls(
            f"unknown {kind} '{name}'; the known ones are: {', '.join(sorted(choices)) or 'none'}"
        )


@dataclass(frozen=True)
class Config:
    """Inputs, outputs and runtime settings for jobs.

    `datasets` binds ids to a `location`, and optionally a `format`, `schema` and `options`. With a
    `schemaId` the rows are stored as framed Avro messages, and `skipDamaged` lets readers skip
    corrupt ones. `tables` holds the paths of the tables that jobs update in place.

    `jobs` holds settings by job name, and `spark` holds the session config. Streaming jobs store
    their checkpoints under `checkpoints`, and run continuously only if a trigger `interval` is set.
    `one_off` runs are never resumed, so their partition count need not be sized for long-term use.
    """

    datasets: Mapping[str, Mapping[str, Any]]
    jobs: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    tables: Mapping[str, str] = field(default_factory=dict)
    spark: Mapping[str, str] = field(default_factory=dict)
    checkpoints: str | None = None
    interval: str | None = None
    one_off: bool = False

    def __post_init__(self):
        for dataset_id in self.datasets:
            self.dataset(dataset_id)

    @classmethod
    def from_file(cls, path: str) -> "Config":
        try:
            with open(path, "rb") as file:
                return cls(**tomllib.load(file))
        except (OSError, TypeError, ValueError) as error:
            raise ConfigError(f"{path}: {error}") from error

    def dataset(self, dataset_id: str) -> Dataset:
        if dataset_id not in self.datasets:
            raise ConfigError.unknown("dataset", dataset_id, self.datasets)
        binding = self.datasets[dataset_id]
        if unknown_keys := binding.keys() - BINDING_KEYS:
            raise ConfigError.unknown(
                "dataset property", min(unknown_keys), BINDING_KEYS
            )
        if not binding.get("location"):
            raise ConfigError(f"dataset '{dataset_id}' has no location")
        schema = binding.get("schema") or DEFAULT_SCHEMAS.get(dataset_id)
        if not schema:
            raise ConfigError(
                f"dataset '{dataset_id}' needs a schema, being none of: {', '.join(DEFAULT_SCHEMAS)}"
            )

        schema = NAMED_SCHEMAS.get(schema, schema)
        if "schemaId" not in binding:
            return _build_dataset(binding, schema)
        messages = _build_dataset(binding, schemas.AVRO_LOG)
        return AvroDataset(
            messages,
            schema,
            int(binding["schemaId"]),
            binding.get("skipDamaged", False),
        )

    def table(self, table_id: str) -> str:
        if not self.tables.get(table_id):
            raise ConfigError.unknown("table", table_id, self.tables)
        return self.tables[table_id]


def _build_dataset(binding: Mapping[str, Any], schema: str) -> Dataset:
    location = binding["location"]
    options = binding.get("options", {})
    if binding.get("format") == "kafka":
        return KafkaDataset(location, schema, options)
    return FileDataset(location, schema, binding.get("format", "parquet"), options)
