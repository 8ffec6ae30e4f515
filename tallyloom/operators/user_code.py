"""Arrow UDF wrappers for applying Python functions per value, per row or per group.

Prefer built-in Spark functions where possible. Module-level functions must be importable on the executors; lambdas
and nested functions are serialized with the job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallyloom.functions.names import ColumnLike, as_column, as_columns
from tallyloom.sources.literals import Schema, to_struct_type


def _apply_arrow_udf(
    func: Callable[[Any], Any], return_type: DataType | str, input_col: Column
) -> Column:
    spark_type = (
        DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    )
    arrow_type = to_arrow_type(spark_type)

    def process_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            [None if value is None else func(value) for value in values.to_pylist()],
            arrow_type,
        )

    return arrow_udf(process_batch, spark_type)(input_col)


def apply_per_value(
    func: Callable[[Any], Any], return_type: DataType | str, column: ColumnLike
) -> Column:
    """Apply ``func`` to each value of a column. Null inputs return null without calling ``func``."""
    return _apply_arrow_udf(func, return_type, as_column(column))


def apply_per_row(
    func: Callable[[dict[str, Any]], Any],
    return_type: DataType | str,
    columns: Sequence[str],
) -> Column:
    """Apply ``func`` to each row, passed as a dict of ``columns`` with nulls as ``None``."""
    return _apply_arrow_udf(func, return_type, struct(*as_columns(columns)))


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    result_schema: Schema,
) -> DataFrame:
    """Apply ``func`` to each group as a pandas DataFrame and union the results.

    An arbitrary function cannot be split across tasks, so choose keys such that every group fits in one task's
    memory. Integer columns are passed as nullable ``Int64`` to avoid losing precision.
    """
    schema = to_struct_type(result_schema)
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        pdf = group.to_pandas(
            types_mapper=lambda arrow_type: (
                pd.Int64Dtype() if pa.types.is_integer(arrow_type) else None
            )
        )
        return pa.Table.from_pandas(func(pdf), arrow_schema, preserve_index=False)

    return df.groupBy(as_columns(keys)).applyInArrow(process_group, schema)
