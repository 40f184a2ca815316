"""Shared helpers for reading a document table and deriving its common columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.sources.dataset import Dataset
from againcast.sources.tables import read_table
from againcast.validation import require_columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return read_table(spark, Dataset(spark, data_dir).path(table))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    require_columns(docs, ["doc_id", "text"], "The corpus")
    return docs.select(doc_id(), sanitized_text().alias("text"))


def row_key() -> Column:
    """Return a 128-bit hash of a row's ID and text, to distinguish rows with duplicate or null IDs."""
    id_str = F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat_ws(":", id_str, sanitized_text()))).alias("row_key")


def row_sort_key() -> Column:
    """Return a sort key that orders rows by ID, nulls last, breaking ties on the ``row_key`` column."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")


def hash_to_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)
