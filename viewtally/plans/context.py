"""Job definition and runtime context."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewtally.plans.config import Config, ConfigError
from viewtally.sources.datasets import Dataset
from viewtally.streaming.runner import RunConfig


@dataclass(frozen=True)
class JobContext:
    """Context for one job run. `settings` holds the job's defaults merged with config overrides, as strings."""

    spark: SparkSession
    name: str
    config: Config
    settings: Mapping[str, str]

    def dataset(self, dataset_id: str) -> Dataset:
        return self.config.dataset(dataset_id)

    def read(self, dataset_id: str) -> DataFrame:
        return self.dataset(dataset_id).read(self.spark)

    def stream(self, dataset_id: str) -> DataFrame:
        """Read a dataset as a stream in which each micro-batch contains all new data."""
        return self.dataset(dataset_id).read_stream(self.spark)

    def portions(self, dataset_id: str) -> DataFrame:
        """Read a dataset as a stream of size-limited micro-batches, with no ordering guarantee."""
        return self.dataset(dataset_id).in_portions(self.spark).read_stream(self.spark)

    def number(self, setting: str) -> int:
        raw_value = self.settings[setting]
        try:
            return int(raw_value)
        except ValueError:
            raise ConfigError(
                f"{self.name}: {setting} must be a whole number, not '{raw_value}'"
            ) from None

    @property
    def progress(self) -> str | None:
        """The job's checkpoint directory, if a checkpoint location is configured."""
        return (
            self.config.checkpoints
            and f"{self.config.checkpoints}/{self.name.replace(':', '.')}"
        )

    @property
    def run(self) -> RunConfig:
        if not self.progress:
            raise ConfigError(
                f"{self.name} is a streaming job and needs a 'checkpoints' location"
            )
        return RunConfig(self.progress, self.config.interval, self.config.one_off)


@dataclass(frozen=True)
class Job:
    """A job's entry point and default settings.

    `start` returns a streaming job's query, or None once a batch job completes. `defaults` lists every
    supported setting.
    """

    start: Callable[[JobContext], StreamingQuery | None]
    defaults: Mapping[str, str | int] = field(default_factory=dict)
