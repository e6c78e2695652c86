"""Run each operator with its production settings over the full tables in a data directory.

The directory contains `documents` (doc_id, text), `labels` (doc_id, quality), `benchmark` (item_id, text),
`pages` (page_id, url) and `embeddings` (vec_id, embedding), each as `<name>.parquet`. These reports
return checksums instead of large outputs. Queries expressible in SQL have a `<name>.sql` next to this module.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm import packing, quality
from viewtally.llm.decontamination import match_benchmark
from viewtally.llm.frames import text_bytes
from viewtally.llm.licenses import scan_licenses
from viewtally.llm.near_duplicates import SearchConfig, find_near_duplicate_clusters
from viewtally.llm.neighbours import nearest_neighbours
from viewtally.llm.repeats import find_repeats
from viewtally.llm.sharding import assign_shards
from viewtally.llm.token_store import read_tokens, write_tokens
from viewtally.llm.url_filter import ALLOW, BLOCK, classify_urls
from viewtally.session import new_shared_path

# Host, path and verdict.
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 0
STORE_VOCABULARY = "byte_bpe_50k.json"
STORE_END_ID = 2
SHARDS = 16
FOLDS = 5
NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(folder, name)


def held_out() -> Column:
    """Return a predicate for the held-out fold, whose labels are reserved for evaluating the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labels").filter(~held_out())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and the closest match."""
    matched = match_benchmark(
        _read_texts(spark, data_dir), table(spark, data_dir, "benchmark")
    )
    closest = F.array_min(
        F.transform("matches", lambda match: F.struct(match["edits"], match["item_id"]))
    )
    closest = closest.cast("struct<edits: int, item_id: bigint>")
    return matched.select(
        "doc_id",
        (F.array_size("matches") > 0).alias("contaminated"),
        F.array_size("matches").alias("n_items"),
        closest["item_id"].alias("closest_item"),
        closest["edits"].alias("fewest_edits"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applied URL rule and verdict for each page. Pages that match no rule are allowed."""
    values = [F.lit(value) for rule in URL_RULES for value in rule]
    rules = spark.range(1, numPartitions=1).select(
        F.stack(F.lit(len(URL_RULES)), *values)
    )
    return classify_urls(
        table(spark, data_dir, "pages"), rules.toDF("host", "path", "verdict")
    ).select("page_id", "host", "path", "rule", "verdict")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in a packed sequence of 2,048 tokens."""
    vocabulary = vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    pieces = packing.chunk_documents(
        _read_texts(spark, data_dir), vocabulary, PACKING_END_ID
    )
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary licence with its Dice coefficient (null if none), and all detected licences."""
    primary = F.get("licenses", 0)
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        primary["license"].alias("license"),
        primary["dice"].alias("dice"),
        F.array_distinct("licenses.license").alias("licenses"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a model trained without the labels of the held-out fold."""
    docs = _read_texts(spark, data_dir)
    scored = quality.score_quality(
        docs, quality.fit_quality_model(docs, training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store to the shared folder, then read it back and report on each document."""
    folder = new_shared_path(spark, "tokens")
    vocabulary = vocabulary_path(STORE_VOCABULARY, tokenizer_dir)
    write_tokens(_read_texts(spark, data_dir), folder, vocabulary, STORE_END_ID)
    return read_tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of nearly equal byte size."""
    sharded = assign_shards(
        _read_texts(spark, data_dir).withColumn("text_crc32", F.crc32(text_bytes())),
        SHARDS,
    )
    # Size-balanced sharding makes no guarantee about where rows move when a shard is added.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50 or more bytes of an earlier one, with a digest of the rest."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return find_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        (F.octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.array_size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linked at 80% Jaccard similarity of four-word shingles."""
    return find_near_duplicate_clusters(
        _read_texts(spark, data_dir), SearchConfig(shingle_words=4)
    )


def closest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by cosine similarity for every fiftieth embedding."""
    embeddings = table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        embeddings,
        NEIGHBOURS,
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")
