"""General-purpose expressions for columns of any type."""

import json
from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ledgerline.functions.names import named
from ledgerline.functions.times import microsecond_text


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def string_array_literal(strings: Iterable[str]) -> Column:
    """Build a string array literal, passing all elements to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(list(strings))), "array<string>")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def last_wins_map(keys: Column, values: Column) -> Column:
    """Zip two arrays into a map, dropping null keys and extra values. The last value wins for duplicate keys."""
    pairs = F.zip_with(
        keys,
        values,
        lambda key, value: F.struct(key.alias("key"), value.alias("value")),
    )
    sorted_by_key = F.sort_array(
        F.transform(
            pairs, lambda pair, index: F.struct(pair["key"], index, pair.alias("pair"))
        )
    )

    def build_deduplicated_map(sorted_pairs: Column) -> Column:
        def is_last_for_key(pair: Column, index: Column) -> Column:
            return pair["key"].isNotNull() & ~pair["key"].eqNullSafe(
                F.get(sorted_pairs, index + 1)["key"]
            )

        return F.map_from_entries(F.filter(sorted_pairs, is_last_for_key))

    is_valid_map = (F.size(F.array_distinct(F.array_compact(keys))) == F.size(keys)) & (
        F.size(values) == F.size(keys)
    )
    return F.when(is_valid_map, F.map_from_arrays(keys, values)).otherwise(
        evaluate_once(sorted_by_key["pair"], build_deduplicated_map)
    )


def display_text(value: Column, data_type: DataType) -> Column:
    """Format a value for reports: timestamps with six fractional digits, anything else cast to string."""
    is_timestamp = isinstance(data_type, TimestampNTZType | TimestampType)
    return microsecond_text(value) if is_timestamp else value.cast("string")


def row_hashes(columns: StructType) -> tuple[Column, Column]:
    """Compute two independent 64-bit hashes of a row.

    Spark's hash skips nulls, so null flags are included to distinguish ``(null, 'a')`` from ``('a', null)``.
    """
    values = [
        _with_structure_metadata(named(column.name), column.dataType)
        for column in columns
    ]
    hash_inputs = [*values, *(named(name).isNull() for name in columns.names)]
    return F.xxhash64(F.lit(1), *hash_inputs), F.xxhash64(F.lit(2), *hash_inputs)


def deterministic_uniform(key: Column, seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on key and seed, so it is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)


def _with_structure_metadata(value: Column, data_type: DataType) -> Column:
    """Annotate a nested value with the lengths and null flags that Spark's hash ignores. Map entry order has no effect."""

    def with_null_flag(child: Column, child_type: DataType) -> Column:
        return F.struct(_with_structure_metadata(child, child_type), child.isNull())

    if isinstance(data_type, StructType):
        return F.struct(
            *(with_null_flag(value[field.name], field.dataType) for field in data_type)
        )
    if isinstance(data_type, ArrayType):
        return F.struct(
            F.array_size(value),
            F.transform(
                value, lambda element: with_null_flag(element, data_type.elementType)
            ),
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        entries = F.transform(
            F.map_entries(value),
            lambda entry: _with_structure_metadata(entry, entry_type),
        )
        return F.struct(F.array_size(F.map_keys(value)), F.sort_array(entries))
    return value
