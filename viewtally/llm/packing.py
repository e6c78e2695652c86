"""Pack tokenised documents into as few training sequences as possible, splitting only oversized documents.

Spark computes a histogram of chunk lengths, `packing_plan` turns it into slots, and the
n-th chunk of each length is assigned to the n-th slot of that length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.llm.frames import (
    doc_id,
    input_columns,
    unwrap_rows,
    with_working_columns,
)
from viewtally.llm.packing_plan import Layout, plan_sequences
from viewtally.llm.tokens import ID_TYPE, token_ids
from viewtally.operators.lookup import Lookup
from viewtally.session import checkpoint, get_parallelism

CAPACITY = 2048

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each document, append `end_id` and split into chunks of `capacity` tokens; the last may be shorter.

    Each chunk has `doc_id`, its index `piece`, its `start` token offset in the document, its `length`, and
    its token `ids` as little-endian uint32 values. A null or empty text produces one chunk containing only
    `end_id`. Duplicate rows and rows with a null id are processed normally. Other columns are ignored.
    """
    encoded = docs.select(
        doc_id(), token_ids(docs.sparkSession, tokenizer_path, end_id).alias("ids")
    )
    num_tokens = (F.octet_length("ids") / ID_TYPE.itemsize).cast("bigint")
    starts = F.posexplode(F.sequence(F.lit(0), num_tokens - 1, F.lit(capacity))).alias(
        "piece", "start"
    )
    start_byte = (F.col("start") * ID_TYPE.itemsize + 1).cast("int")
    return encoded.select("*", starts).select(
        "doc_id",
        "piece",
        "start",
        F.least(num_tokens - F.col("start"), F.lit(capacity)).alias("length"),
        F.substring("ids", start_byte, capacity * ID_TYPE.itemsize).alias("ids"),
    )


def pack(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence; both start at 0 and leave no gaps.

    Only `length` is required. Other columns are preserved, except that existing result columns are replaced,
    and their values determine the order of equal-length chunks. Duplicate rows each get their own slot. Rows
    whose length is null or outside 1 to `capacity` cannot be packed and get nulls.
    """
    spark = chunks.sparkSession
    length = F.col("length").cast("bigint")
    df = checkpoint(
        with_working_columns(
            chunks, length=F.when(length.between(1, capacity), length).otherwise(0)
        )
    )

    # Lengths can be heavily skewed, so rank within salted buckets and then add each bucket's cumulative offset.
    df = df.withColumn("lot", _row_hash(df.select(input_columns(df))))
    df = df.withColumn("lane", F.pmod("lot", F.lit(get_parallelism(spark))))
    bucket_counts = df.groupBy("length", "lane").count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_counts = checkpoint(bucket_counts.withColumn("before", bucket_offset))
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("lot")) - 1
    )
    ranked = df.withColumn("rank", rank_in_bucket).join(
        bucket_counts, ["length", "lane"]
    )
    ranked = ranked.select(
        *input_columns(df), "length", (F.col("before") + F.col("rank")).alias("rank")
    )

    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in (
        bucket_counts.filter(F.col("length") > 0)
        .groupBy("length")
        .sum("count")
        .collect()
    ):
        histogram[size] = count
    placement_lookup = Lookup(_places(spark, plan_sequences(histogram)), ["length"])
    rank = F.col("rank")
    assigned = placement_lookup.join(
        ranked, "left", (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
    )
    return unwrap_rows(
        assigned,
        sequence_id=F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        offset=F.expr("first_offset + (rank - first_rank) % per_sequence * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus its chunks' `doc_ids` and `offsets` for attention masks."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(chunks)
    )
    assembled = sequences.select("sequence_id", ids, "pieces.doc_id", "pieces.offset")
    return assembled.toDF("sequence_id", "ids", "doc_ids", "offsets")


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns. Columns containing maps are cast to strings because Spark cannot hash maps."""
    return F.xxhash64(
        *[
            F.col(name).cast("string") if "map<" in dtype else name
            for name, dtype in df.dtypes
        ]
    )


def _places(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Build the placement table: one row per run of each layout, with the range of chunk ranks assigned to it."""
    placements, next_rank, sequence_id = [], {}, 0
    for runs, repeats in layouts:
        offset = 0
        for length, count in runs:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + count * repeats
            placements.append(
                (length, first_rank, next_rank[length], count, sequence_id, offset)
            )
            offset += length * count
        sequence_id += repeats
    columns = np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return spark.createDataFrame(
        pa.table(dict(zip(_PLACEMENT_COLUMNS, columns, strict=True)))
    )
