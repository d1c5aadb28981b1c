"""Adding columns to a caller's table, whatever other columns it has."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Tasks work on this much text at a time, plus one document, since their arrays are many times its size.
_SLICE_BYTES = 2 * 2**20


def text_of(column: str) -> Column:
    """A text column with null as empty and bytes that are not UTF-8 replaced."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a temporary column that ``rows`` does not have."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name


def row_key(*columns: str) -> Column:
    """A 128-bit digest to join results back on. Unlike an id, it is never null and never names two contents."""
    return struct(
        xxhash64(*columns).alias("high"), xxhash64(lit("low"), *columns).alias("low")
    )


def left_join_column(
    rows: DataFrame, key: Column, results: DataFrame, name: str
) -> DataFrame:
    """Add the second column of ``results`` as ``name``, where its first equals ``key``, and null elsewhere."""
    spare = unique_column_name(rows, "row_key")
    joined = rows.join(results.toDF(spare, name), key == col(spare), "left")
    return joined.drop(spare)


def text_slices(texts: pa.Array) -> list[slice]:
    """Cut a batch into runs of rows with a bounded amount of text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    firsts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // _SLICE_BYTES, prepend=-1)
    ).tolist()
    return [slice(first, end) for first, end in zip(firsts, [*firsts[1:], len(texts)])]


def with_arrow_columns(
    docs: DataFrame,
    fields: str,
    work: Callable,
    text: str,
    *more: Column,
    setup: Callable | None = None,
) -> DataFrame:
    """Add the columns ``fields``, computed where the rows are read and with no shuffle.

    ``work`` takes Arrow arrays of the texts and of any ``more`` columns, and returns one sequence per field.
    If there is a ``setup``, it runs once per task and its result is passed first.
    """
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = partial(work, setup()) if setup else work
        for batch in batches:
            inputs = batch.flatten()
            for part in text_slices(inputs[0]):
                results = run(*[column[part] for column in inputs])
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, arrow_fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    found = unique_column_name(docs, "found")
    result = arrow_udf(compute, schema)(struct(text_of(text), *more))
    # Behind a generator, the function is not copied into filters on its result and so runs only once.
    with_result = docs.withColumn(found, explode(array(result)))
    return with_result.withColumns(
        {name: col(found)[name] for name in schema.names}
    ).drop(found)
