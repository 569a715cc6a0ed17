"""Helpers for columns whose names and types come from user-supplied files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, explode, lit, raise_error, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

ColumnTypes = dict[str, DataType]


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a helper column name that doesn't collide with existing columns, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def column_types(df: DataFrame) -> ColumnTypes:
    return {field.name: field.dataType for field in df.schema}


def is_text(data_type: DataType) -> bool:
    return isinstance(data_type, StringType)


def is_numeric(data_type: DataType) -> bool:
    return isinstance(data_type, NumericType)


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (FloatType, DoubleType))


def is_temporal(data_type: DataType) -> bool:
    return isinstance(data_type, (TimestampNTZType, TimestampType, DateType))


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so Spark won't inline it downstream.

    Pushing a filter below a projection inlines the expression at every reference to the column,
    so it can be evaluated many times. Filters on a generator's output aren't pushed below it.
    """
    return explode(array(expr))


def cast_lossless(df: DataFrame, name: str, data_type: DataType) -> Column:
    """Cast a column, failing the job if a non-null value would become null or be truncated."""
    value = named(name)
    source_type = df.schema[name].dataType
    if source_type == data_type:
        return value
    converted = value.try_cast(data_type)
    is_lossless = converted.isNotNull()
    if is_numeric(source_type) and is_numeric(data_type):
        is_lossless &= converted == value
    error_prefix = lit(
        f"column {name} should hold {data_type.simpleString()} but has: "
    )
    cast_error = raise_error(concat(error_prefix, value.cast("string")))
    return (
        when(is_lossless | value.isNull(), converted).otherwise(cast_error).alias(name)
    )
