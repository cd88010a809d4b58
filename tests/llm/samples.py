"""Helpers for building small test corpora. All generated text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc row page size group order position count digest key offset id label copies leads found"
    " between lines path spans first_id identity source_key n_docs span section address"
    " _salt _pieces _block _id _origin"
).split()


def table(spark, rows, schema=DOCS_SCHEMA):
    schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def preserves_conflicting_columns(rows):
    return all(
        row[name] == name for row in rows for name in [*CONFLICTING_COLUMNS, "a.b"]
    )


def prose(seed, n_words, vocabulary=100_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text, n_edits, rng, vocabulary=100_000):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"e{rng.randrange(vocabulary)}"
    return " ".join(words)


def read_stored_rows(data_dir, table_name, *columns):
    records = pq.read_table(
        data_dir / f"{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in records]


def nulls_last(value):
    return value is None, value or 0
