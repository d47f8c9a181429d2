"""Column selection, schema alignment and type widening."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ledgerline.functions.names import (
    deduplicate_names,
    named,
    sanitise_name,
    quote_identifier,
)

MAX_DECIMAL_DIGITS = 38
BIGINT_AS_DECIMAL = DecimalType(19, 0)


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def drop_denied_columns(
    df: DataFrame, denylist: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Drop columns that must not be exported from the source. Raise ``ValueError`` if a key column is denylisted."""
    denied_keys = {key.lower() for key in keys} & {name.lower() for name in denylist}
    if denied_keys:
        raise ValueError(f"key columns cannot be denied: {sorted(denied_keys)}")
    return df.drop(*denylist)


def normalise_column_names(df: DataFrame, prefix: str = "") -> DataFrame:
    """Normalise column names to lower-case letters, digits and underscores."""
    return df.toDF(
        *deduplicate_names(prefix + sanitise_name(name) for name in df.columns)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to ``schema``, matching names case-insensitively. Missing columns are null."""
    source_fields = {field.name.lower(): field for field in df.schema}

    def conform_column(target: StructField):
        source = source_fields.get(target.name.lower())
        if source and (source.name, source.dataType) == (target.name, target.dataType):
            return quote_identifier(target.name)
        return (
            (named(source.name) if source else F.lit(None))
            .cast(target.dataType)
            .alias(target.name)
        )

    return df.select(*map(conform_column, schema))


def wider_type(left: DataType, right: DataType) -> DataType:
    """Return a common type for both inputs, widening numeric and temporal types and falling back to string."""
    dtypes = (left, right)
    if left.simpleString() == right.simpleString() or isinstance(right, NullType):
        return left
    if isinstance(left, NullType):
        return right
    if all(isinstance(dtype, IntegralType) for dtype in dtypes):
        return LongType() if LongType() in dtypes else IntegerType()
    if all(isinstance(dtype, IntegralType | DecimalType) for dtype in dtypes):
        decimals = [
            dtype if isinstance(dtype, DecimalType) else BIGINT_AS_DECIMAL
            for dtype in dtypes
        ]
        scale = max(dtype.scale for dtype in decimals)
        precision = scale + max(dtype.precision - dtype.scale for dtype in decimals)
        return (
            DecimalType(precision, scale)
            if precision <= MAX_DECIMAL_DIGITS
            else StringType()
        )
    if all(isinstance(dtype, NumericType) for dtype in dtypes):
        return DoubleType()
    if all(
        isinstance(dtype, DateType | TimestampNTZType | TimestampType)
        for dtype in dtypes
    ):
        return TimestampType() if TimestampType() in dtypes else TimestampNTZType()
    return StringType()


def wider_schema(left: StructType, right: StructType) -> StructType:
    """Merge two schemas, widening the fields of ``left`` as needed and appending those found only in ``right``."""
    fields: dict[str, StructField] = {}
    for field in [*left, *right]:
        existing = fields.get(field.name.lower(), field)
        fields[field.name.lower()] = StructField(
            existing.name, wider_type(existing.dataType, field.dataType)
        )
    return StructType(list(fields.values())).toNullable()


def with_common_types(
    left_df: DataFrame, right_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Align the column order and types of two DataFrames for comparison. Their column names must match."""
    unmatched_columns = set(left_df.columns) ^ set(right_df.columns)
    if unmatched_columns:
        raise ValueError(
            f"these columns are in only one of the tables: {sorted(unmatched_columns)}"
        )
    schema = wider_schema(left_df.schema, right_df.schema)
    return conform_to_schema(left_df, schema), conform_to_schema(right_df, schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
