"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from collections.abc import Sequence

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "_salt",
    "content",
    "start",
    "rank",
    "range",
    "group",
    "node",
    "count",
    "lot",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t",
    "word",
    "two  words\n",
    "Ünïcödé ÉTÉ 東京\u00a0 \u2003 x\u3000\ny 🙂🙂 \u0301e",
    "nul\x00byte \x1c \x1f! <|endoftext|>  <|endoftext|> isn't 12345",
    "x" * 5_000,
]


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply `num_edits` random word insertions, deletions or substitutions to the text."""
    tokens = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = rng.choice(
            [[], words(rng, 1), [*words(rng, 1), tokens[index]]]
        )
    return " ".join(tokens)


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns with conflicting names, plus a map column, which Spark cannot hash, sort or group by."""
    tags = F.create_map(F.lit("made"), F.lit("up"))
    return df.withColumns(
        {
            "tags": tags,
            **{name: F.lit(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]},
        }
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    rows = result.toArrow().select(CONFLICTING_COLUMNS).to_pylist()
    assert rows and all(name == value for row in rows for name, value in row.items())


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def fetch_sql_rows(data_dir: str, table_name: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
    )
    return connection.execute(sql).fetchall()


def reference_token_ids(
    path: str, texts: Sequence[str | None], eos_id: int
) -> list[bytes]:
    """Encode each full text directly with the tokenizer and return its IDs plus EOS as little-endian uint32 bytes."""
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, eos_id], "<u4").tobytes() for encoding in encodings
    ]
