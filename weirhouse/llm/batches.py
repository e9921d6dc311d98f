"""Apply vectorized functions to a text column in chunks, without splitting individual texts.

Worker memory usage scales with the chunk size (or the longest text, if larger) and is independent of
partition size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema

from weirhouse.llm.columns import empty_if_null, with_fields
from weirhouse.session import configure
from weirhouse.sources.tables import as_struct

CHUNK_BYTES = 1 << 20

Columns = Sequence[pa.Array | np.ndarray | Sequence]


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for Python workers by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(empty_if_null(text))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )


def _iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    boundaries = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def annotate(
    df: DataFrame, text: Column | str, fields: str, func: Callable[[pa.Array], Columns]
) -> DataFrame:
    """Add the columns in `fields`, computed by `func` with one value per text. Only the text is sent to Python."""
    configure(df.sparkSession)
    schema = to_arrow_schema(as_struct(fields))

    @arrow_udf(as_struct(fields))
    def annotate_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_record_batch(func(texts[chunk]), schema).to_struct_array()
                for chunk in _iter_chunk_slices(texts)
            ]
        )

    return with_fields(df, annotate_batch(sanitize_text(text)))


def map_chunks(
    df: DataFrame, fields: str, func: Callable[[pa.RecordBatch], Iterable[Columns]]
) -> DataFrame:
    """Apply `func` to each chunk and return its output rows, e.g. partial counts. Requires a `text` column."""
    configure(df.sparkSession)
    schema = to_arrow_schema(as_struct(fields))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunk_slices(batch["text"]):
                yield from (
                    to_record_batch(columns, schema) for columns in func(batch[chunk])
                )

    return df.withColumn("text", sanitize_text("text")).mapInArrow(
        process_batches, fields
    )
