"""Apply vectorised functions to a DataFrame in size-bounded chunks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.arrays import slice_by_weight
from tillroll.llm.documents import text_or_empty

CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 64

Columns = Sequence[pa.Array | np.ndarray | list]


def valid_utf8_text() -> Column:
    """Return the document text with invalid UTF-8 bytes converted to replacement characters."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def text_bytes(rows: pa.RecordBatch) -> np.ndarray:
    """Estimate each row's size as the byte length of its `text` plus a fixed overhead."""
    return pc.binary_length(rows["text"]).to_numpy() + ROW_BYTES


def table_builder(schema: str) -> Callable[[Columns], pa.Table]:
    """Return a function that builds an Arrow table with the names and types Spark expects for `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.Table.from_arrays(list(columns), schema=arrow_schema)


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    limit: int = CHUNK_BYTES,
    weigh: Callable[[pa.RecordBatch], np.ndarray] = text_bytes,
) -> DataFrame:
    """Apply `func` to each chunk of `rows`. A chunk, sized by `weigh`, exceeds `limit` by at most one row."""
    to_table = table_builder(schema)

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in slice_by_weight(weigh(batch), limit):
                yield from to_table(func(batch[chunk_slice])).to_batches()

    return rows.mapInArrow(process_chunks, schema)


def apply_text_udf(
    func: Callable[[pa.Array], Columns], schema: str, limit: int = CHUNK_BYTES
) -> Column:
    """Apply `func` to document texts in chunks and return its output columns as a struct."""
    to_table = table_builder(schema)

    @F.arrow_udf(schema)
    def process_chunks(texts: pa.Array) -> pa.Array:
        chunk_slices = slice_by_weight(
            text_bytes(pa.record_batch({"text": texts})), limit
        )
        return (
            pa.concat_tables(
                to_table(func(texts[chunk_slice])) for chunk_slice in chunk_slices
            )
            .to_struct_array()
            .combine_chunks()
        )

    return process_chunks(valid_utf8_text())


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Return each document's `doc_id` and the columns that `func` computes from its text."""
    return map_chunks(
        docs.select(F.col("doc_id").cast("long"), valid_utf8_text()),
        lambda chunk: [chunk["doc_id"], *func(chunk["text"])],
        f"doc_id BIGINT, {schema}",
        limit,
    )
