"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the
`labels` and `benchmark` tables. Every stage except the last preserves its input columns, regardless of
their names. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm import packing, queries
from viewtally.llm.decontamination import drop_contaminated
from viewtally.llm.near_duplicates import drop_near_duplicates
from viewtally.llm.quality import drop_low_quality, fit_quality_model
from viewtally.llm.repeats import remove_repeats
from viewtally.session import Scratch, new_shared_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Null text is treated as empty; with no labels, all rows are kept."""
    return drop_low_quality(
        docs, fit_quality_model(docs, queries.training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row per cluster of exact or near duplicates. Rows with no words or a null ID are not clustered."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in earlier documents, drop fully duplicated documents, and recompute `n_chars`."""
    trimmed_df = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return trimmed_df
    char_count = F.length("text").cast(docs.schema["n_chars"].dataType)
    return trimmed_df.withColumn("n_chars", F.coalesce(char_count, "n_chars"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token `ids` and packed position. Null or empty text yields only the EOS ID."""
    chunks = packing.chunk_documents(
        docs,
        queries.vocabulary_path(queries.PACKING_VOCABULARY),
        queries.PACKING_END_ID,
    )
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids"))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each as Parquet. The final output stays in the shared directory."""
    *cleaning_stages, (final_stage_name, final_stage) = STAGES
    docs = queries.table(spark, sf_dir, "documents")
    output_path = new_shared_path(spark, final_stage_name)
    with Scratch(spark, "corpus") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)
