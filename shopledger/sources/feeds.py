"""Reading raw feeds.

A feed is bound by column name to its declared schema: a missing column is an error,
extra columns are ignored, and values are cast to the declared types. Selecting by name
keeps column pruning and filter pushdown into the Parquet scan intact.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shopledger.sources.schemas import FEEDS, OPTIONAL_COLUMNS
from shopledger.sources.tables import CSV_READ_OPTIONS, resolve_snapshot


class MissingColumnError(ValueError):
    """A feed lacks a column its declared schema needs."""


def bind_schema(df: DataFrame, schema: StructType, name: str = "feed") -> DataFrame:
    """Select the declared columns by name and cast them to the declared types.

    Columns that no model uses (OPTIONAL_COLUMNS) are NULL where a feed lacks them.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present | OPTIONAL_COLUMNS]
    if missing:
        raise MissingColumnError(f"{name}: missing column(s) {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        col = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None,
                 name: str = "feed") -> DataFrame:
    """Read Parquet (file or folder) and bind it to a declared schema when one is given."""
    df = spark.read.parquet(path)
    return bind_schema(df, schema, name) if schema is not None else df


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             name: str = "feed", multi_line: bool = True) -> DataFrame:
    """Scan a CSV folder or file with a header.

    An empty field is NULL, a quoted empty field is empty text. Without ``multi_line``, values
    can't span lines, and Spark can split large files over tasks.

    With a schema, every column is read as text and then cast by name, so a file whose
    columns come in another order still binds correctly and a bad date raises. Without
    one, types are inferred.
    """
    path = resolve_snapshot(spark, path) or path
    options = dict(CSV_READ_OPTIONS, multiLine=str(multi_line).lower())
    if schema is None:
        return spark.read.options(**options, inferSchema="true").csv(path)
    raw = spark.read.options(**options).csv(path)
    return bind_schema(text_columns(raw, schema), schema, name)


def text_columns(raw: DataFrame, schema: StructType) -> DataFrame:
    """CSV columns as text; empty text is kept only in columns that will stay text."""
    kept = {f.name for f in schema.fields if f.dataType == StringType()}
    return raw.select(*[F.col(c) if c in kept else F.nullif(F.col(c), F.lit("")).alias(c) for c in raw.columns])


@dataclass(frozen=True)
class FeedSource:
    """A folder holding one ``<name>.parquet`` (or ``<name>.csv`` folder) per feed."""

    root: str
    fmt: str = "parquet"
    multi_line: bool = True  # CSV values may span lines

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.{self.fmt}")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        schema = FEEDS.get(name)
        if self.fmt == "csv":
            return read_csv(spark, self.path(name), schema, name, self.multi_line)
        return read_parquet(spark, self.path(name), schema, name)


def read_feed(spark: SparkSession, source, name: str) -> DataFrame:
    """Read one feed from a folder path or a :class:`FeedSource`."""
    src = source if isinstance(source, FeedSource) else FeedSource(str(source))
    return src.read(spark, name)


def read_feeds(spark: SparkSession, source, names=("shop_orders", "tax_transactions",
                                                    "fulfillment_costs", "refunds")) -> dict:
    """Read several feeds of one source into a dict keyed by feed name."""
    return {n: read_feed(spark, source, n) for n in names}
