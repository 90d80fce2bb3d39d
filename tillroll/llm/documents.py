"""Column expressions shared by all operators for reading and identifying documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the document text, treating null as an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build a non-null join key shared only by rows with the same id and text.

    The key sorts by id, with null ids last.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"),
        F.col("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("identity")


def pack_documents(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest each document in a `row` struct so that helper `columns` can be added without name collisions."""
    return docs.select(F.struct("*").alias("row"), *columns)


def unpack_documents(packed_docs: DataFrame, **updates: Column) -> DataFrame:
    """Restore the documents nested by `pack_documents`, replacing or adding the columns in `updates`."""
    row = F.col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return packed_docs.select(row.alias("row")).select("row.*")
