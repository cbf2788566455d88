"""Apply a user-defined row-level function on the executors."""

import decimal
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RowHook = Callable[[dict[str, Any]], Mapping[str, Any] | tuple]


def map_rows(
    df: DataFrame, hook: RowHook, schema: StructType | str | None = None
) -> DataFrame:
    """Apply `hook` to each row, producing exactly one output row per input row.

    The hook takes a dict and returns a mapping keyed by column name or a tuple in `schema` order.
    `schema` defaults to the input schema. Rows are transferred as Arrow batches, bypassing pandas,
    which would coerce a column of large integers to floats if it contained a null.
    """
    output_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema or df.schema
    )
    column_names = output_schema.names
    arrow_schema = to_arrow_schema(output_schema)
    # Python's default precision of 28 digits is too low for the product of two Spark decimals.
    precision = 2 * 38

    def to_record(result: Mapping[str, Any] | tuple) -> dict[str, Any]:
        if isinstance(result, Mapping):
            return {name: result[name] for name in column_names}
        return dict(zip(column_names, result, strict=True))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with decimal.localcontext(prec=precision):
                records = [to_record(hook(row)) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return df.mapInArrow(map_batches, output_schema)
