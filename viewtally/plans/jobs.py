"""Start a job by name, with its datasets and settings from a configuration."""

import pkgutil
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewtally.plans.built_in import JOBS
from viewtally.plans.config import Config, ConfigError
from viewtally.plans.context import Job, JobContext


def find_job(name: str, registry: Mapping[str, Job] = JOBS) -> Job:
    """Look up a job in `registry`, or import a custom `Job` given as 'package.module:attribute'."""
    if name in registry:
        return registry[name]
    if ":" not in name:
        raise ConfigError.unknown("job", name, registry)
    try:
        job = pkgutil.resolve_name(name)
    except (ImportError, AttributeError, ValueError) as error:
        raise ConfigError(f"unknown job '{name}': {error}") from error
    if not isinstance(job, Job):
        raise ConfigError(f"'{name}' is not a Job")
    return job


def start_job(
    spark: SparkSession, name: str, config: Config, registry: Mapping[str, Job] = JOBS
) -> StreamingQuery | None:
    """Start a streaming job and return its query, or run a batch job to completion."""
    job = find_job(name, registry)
    overrides = config.jobs.get(name, {})
    if unknown_jobs := [
        job_name
        for job_name in config.jobs
        if job_name not in registry and ":" not in job_name
    ]:
        raise ConfigError.unknown("job", min(unknown_jobs), registry)
    if unknown_keys := sorted(overrides.keys() - job.defaults.keys()):
        raise ConfigError(
            f"{name} has no setting {', '.join(unknown_keys)}; it has: {', '.join(sorted(job.defaults))}"
        )
    settings = {key: str(value) for key, value in {**job.defaults, **overrides}.items()}
    return job.start(JobContext(spark, name, config, settings))


def complete_jobs(
    spark: SparkSession,
    names: list[str],
    config: Config,
    registry: Mapping[str, Job] = JOBS,
) -> None:
    """Run jobs to completion, with streaming queries running concurrently. If one fails, stop the others."""
    queries = []
    try:
        for name in names:
            queries.append(start_job(spark, name, config, registry))
        active_queries = list(filter(None, queries))
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in filter(None, queries):
            query.stop()
