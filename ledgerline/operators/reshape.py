"""Explode nested values into rows and expand map keys into columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.documents import (
    decode_string,
    is_json_container,
    parse_document,
    tokens,
)
from ledgerline.functions.names import deduplicate_names, quote_identifier
from ledgerline.functions.nesting import MAX_DEPTH, truncate_deep_values
from ledgerline.functions.oversized import is_oversized_document
from ledgerline.functions.values import evaluate_once
from ledgerline.session import get_parallelism

COPIES_PER_BATCH = 10_000


def with_computed(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column, evaluating it only once per row.

    With a plain ``withColumn``, predicate pushdown duplicates the expression for every later filter on the column.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def with_document(
    df: DataFrame, text: Column, name: str = "document", prune: bool = True
) -> DataFrame:
    """Parse ``text`` as JSON into a variant column, which is null for invalid JSON.

    Enables the session setting that allows duplicate JSON keys; the last value is used.
    Values exceeding Spark's nesting limit are replaced with the string ``nested_too_deeply``. If ``prune`` is false,
    the whole document is null instead.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    document = parse_document(text)
    if prune:
        pruned = F.when(
            F.octet_length(text) > 2 * MAX_DEPTH, truncate_deep_values(text)
        )
        document = F.coalesce(document, evaluate_once(pruned, parse_document))
    return with_computed(df, name, document)


def explode_numbered(
    df: DataFrame, items: Column, pos_col: str, item_col: str, keep_empty: bool = False
) -> DataFrame:
    """Explode an array into one row per element, with its 1-based position.

    With ``keep_empty``, rows with a null or empty array are retained with nulls in both new columns.
    """
    generator = F.posexplode_outer if keep_empty else F.posexplode
    return df.select("*", generator(items).alias(pos_col, item_col)).withColumn(
        pos_col, F.col(pos_col) + 1
    )


def repeat_rows(df: DataFrame, count: str) -> DataFrame:
    """Replicate each row by its ``count`` column, which must be at least 1. Scans the input twice.

    Large counts are split into batches and repartitioned before exploding to avoid task skew.
    """
    is_small = F.col(count) <= COPIES_PER_BATCH
    remaining = F.sequence(F.col(count), F.lit(1), F.lit(-COPIES_PER_BATCH))
    batches = (
        df.filter(~is_small)
        .withColumn(count, F.explode(remaining))
        .repartition(get_parallelism(df.sparkSession))
    )
    bounded = df.filter(is_small).unionByName(
        batches.withColumn(count, F.least(count, F.lit(COPIES_PER_BATCH)))
    )
    return bounded.withColumn(count, F.explode(F.sequence(F.lit(1), count))).drop(count)


def collect_distinct_names(
    df: DataFrame, names: Column, first: Sequence[str] = ()
) -> list[str]:
    """Collect schema field names from an array column: ``first``, then the other distinct names in sorted order."""
    distinct_names = {
        name for (name,) in df.select(F.explode(names)).distinct().collect()
    }
    return [*first, *sorted(distinct_names.difference(first))]


def map_to_columns(df: DataFrame, map_col: str, first: Sequence[str] = ()) -> DataFrame:
    """Replace a map column with one column per distinct key. Keys in ``first`` are always included and come first."""
    return widen(df, map_col, collect_distinct_names(df, F.map_keys(map_col), first))


def widen(df: DataFrame, map_col: str, keys: Sequence[str]) -> DataFrame:
    """Replace a map column with one column for each of the given keys.

    Call this as late as possible: a map stores only the keys present in a row, while a wide row pays for every key.
    """
    names = deduplicate_names(keys, taken=df.columns)
    # There may be thousands of columns, and SQL strings need only one JVM call each. Hex keys need no escaping.
    exprs = (
        f"{quote_identifier(map_col)}[string(x'{key.encode().hex()}')] AS {quote_identifier(name)}"
        for key, name in zip(keys, names)
    )
    return df.selectExpr(
        *(quote_identifier(name) for name in df.columns if name != map_col), *exprs
    )


def is_valid_json(text: Column, document_col: str = "document") -> Column:
    """Check whether the text passed to :func:`with_document` is valid JSON, even if it was too large to parse."""
    is_parsed = F.col(document_col).isNotNull()
    return is_parsed | is_oversized_document(F.when(~is_parsed, text))


def flatten_json(df: DataFrame, json_col: str) -> DataFrame:
    """Flatten each JSON object or array in ``json_col`` into one row per key or scalar value, depth first.

    In valid JSON, token order matches depth-first order, so no tree traversal is needed.
    """
    text, token = F.col(json_col), F.col("_token")
    valid_df = with_document(
        df.filter(is_json_container(text)), text, prune=False
    ).filter(is_valid_json(text))
    token_kind = (
        F.when(token.endswith(":"), "key")
        .when(token.startswith('"'), "string")
        .when(token.isin("true", "false"), "boolean")
        .when(token == "null", "null")
        .otherwise("number")
    )
    token_columns = {
        "token_kind": token_kind,
        "text_value": F.when(token.startswith('"'), decode_string(token)).when(
            token_kind == "boolean", token
        ),
        "number_value": F.when(token_kind == "number", token).cast("double"),
    }
    tokens_df = explode_numbered(valid_df, tokens(text), "token_no", "_token")
    return tokens_df.withColumns(token_columns).drop(json_col, "document", "_token")
