"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import materialize
from tidemark.sources.tables import table_path

#: A side of a join is broadcast only when it was counted and has at most this many rows.
BROADCAST_ROWS = 300_000
#: Bytes that a Python worker gets at once.
BATCH_BYTES = 4 << 20


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back."""
    return materialize(df)


def stored_links(df: DataFrame) -> DataFrame:
    """``stored`` for tables of ids and links, which are small beside the corpus: one file a core."""
    return stored(df.coalesce(df.sparkSession.sparkContext.defaultParallelism))


def sized(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` (a stored table) marked for broadcast if it has at most ``limit`` rows.

    Beyond that it is returned as it is and joins shuffle both sides.
    """
    return F.broadcast(df) if df.count() <= limit else df


def map_batches(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with batches of about BATCH_BYTES at most, however long the texts are.

    The setting stays in the session, since batches are made when the result is asked for.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(function, schema)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def without_ids(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``documents`` whose ``doc_id`` is not in the stored table ``dropped``.

    Rows with a null id stay.
    """
    dropped = sized(dropped.select(F.col("doc_id").alias("dropped")))
    return documents.join(dropped, documents["doc_id"] == dropped["dropped"], "left_anti")
