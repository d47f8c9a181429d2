"""Truncate values that exceed the depth limit of Spark's JSON parser, so the rest of the document can be parsed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import find_all

# Spark's parser fails beyond 1,000 levels. Leave headroom for the few levels a reader may add.
MAX_DEPTH = 990
TOO_DEEP_PLACEHOLDER = "nested_too_deeply"
# Matches everything up to and including the next bracket outside a string.
NEXT_BRACKET_PATTERN = r'(?s)\G(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")*+[\[\]{}]'


def truncate_deep_values(text: Column) -> Column:
    """Replace each JSON array or object nested deeper than :data:`MAX_DEPTH` with the string :data:`TOO_DEEP_PLACEHOLDER`.

    Return null if there is nothing to replace. The removed content is not validated.
    """

    def make_state(depth: Column, offset: Column, boundaries: Column) -> Column:
        return F.struct(
            depth.alias("depth"),
            offset.alias("read"),
            boundaries.cast("array<int>").alias("cuts"),
        )

    def update_state(acc: Column, chunk: Column) -> Column:
        is_opening = chunk.endswith("[") | chunk.endswith("{")
        offset = acc.read + F.length(chunk)
        crosses_limit = acc.depth + is_opening.cast("int") == MAX_DEPTH + 1
        boundaries = F.when(
            crosses_limit, F.array_append(acc.cuts, offset - is_opening.cast("int"))
        ).otherwise(acc.cuts)
        return make_state(
            acc.depth + F.when(is_opening, 1).otherwise(-1), offset, boundaries
        )

    def build_truncated_text(acc: Column) -> Column:
        boundaries = F.array_append(acc.cuts, F.length(text))
        start_indices = F.sequence(F.lit(0), F.size(boundaries) - 2, F.lit(2))
        parts = F.transform(
            start_indices,
            lambda i: F.substring(
                text, boundaries[i] + 1, boundaries[i + 1] - boundaries[i]
            ),
        )
        return F.when(
            F.size(acc.cuts) > 1, F.array_join(parts, f'"{TOO_DEEP_PLACEHOLDER}"')
        )

    return F.aggregate(
        find_all(text, NEXT_BRACKET_PATTERN),
        make_state(F.lit(0), F.lit(0), F.lit([0])),
        update_state,
        build_truncated_text,
    )
