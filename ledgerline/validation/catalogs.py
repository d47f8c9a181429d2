"""Compare the column catalogs of a source and a warehouse. Table and column names must match exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import null_if_empty
from ledgerline.sources.warehouse import Warehouse

# Names of the internal metadata columns and tables that loaders add to the warehouse.
METADATA_MARKER = "_sdc_"
METADATA_TABLES = ("_sdc_rejected",)

TYPE_ATTRIBUTES = ("type", "length", "scale")


def base_type(data_type: Column) -> Column:
    """Return the lowercase type name without parameters, e.g. ``numeric`` for ``NUMERIC (10, 2)``."""
    return F.lower(F.trim(F.substring_index(data_type, "(", 1)))


def type_parameter(data_type: Column, index: int) -> Column:
    """Return the type parameter at a zero-based index as a string, or null if it is missing or empty."""
    return null_if_empty(
        F.trim(F.get(F.split(F.regexp_extract(data_type, r"\(([^)]*)", 1), ","), index))
    )


def normalise_column_metadata(
    catalog: DataFrame, source: str, target: str
) -> DataFrame:
    """Normalise the type, length and scale of both systems' columns to a common format.

    The source reports sizes in separate columns, while the warehouse embeds them in the type string.
    """
    is_source = F.col("system_name") == source
    data_type = F.col("data_type")
    is_replicated = (F.col("system_name") == target) & ~F.col("col_name").contains(
        METADATA_MARKER
    )
    length = F.when(
        base_type(data_type) == "integer", F.col("numeric_precision")
    ).otherwise(F.col("max_chars"))
    return catalog.filter(is_source | is_replicated).select(
        "system_name",
        "tbl_name",
        "col_name",
        base_type(data_type).alias("type"),
        F.when(is_source, length.cast("string"))
        .otherwise(type_parameter(data_type, 0))
        .alias("length"),
        F.when(is_source, F.col("numeric_scale").cast("string"))
        .otherwise(type_parameter(data_type, 1))
        .alias("scale"),
    )


def compare_column_metadata(columns: DataFrame, source: str, target: str) -> DataFrame:
    """Return one row per column in either system, with the metadata from both and the most severe mismatch."""

    def select_system(system: str) -> DataFrame:
        system_df = columns.filter(F.col("system_name") == system).drop("system_name")
        return system_df.withColumnsRenamed(
            {attr: f"{system}_{attr}" for attr in TYPE_ATTRIBUTES}
        )

    differs = {
        attr: F.col(f"{source}_{attr}") != F.col(f"{target}_{attr}")
        for attr in TYPE_ATTRIBUTES
    }
    status = (
        F.when(F.col(f"{target}_type").isNull(), f"{source}_only")
        .when(F.col(f"{source}_type").isNull(), f"{target}_only")
        .when(differs["type"], "type_differs")
        .when(differs["length"] | differs["scale"], "size_differs")
        .otherwise("same")
    )
    return (
        select_system(source)
        .join(select_system(target), ["tbl_name", "col_name"], "full")
        .withColumn("verdict", status)
    )


def check_columns(
    catalog: DataFrame, warehouse: Warehouse, source: str, target: str
) -> DataFrame:
    """Write the normalised metadata to ``column_metadata`` and return the comparison results."""
    with warehouse.transaction() as txn:
        metadata_df = txn.replace(
            "column_metadata", normalise_column_metadata(catalog, source, target)
        )
    return compare_column_metadata(metadata_df, source, target)


def find_unmatched_tables(
    catalog: DataFrame,
    source: str,
    target: str,
    excluded: Sequence[str] = METADATA_TABLES,
) -> DataFrame:
    """Return the tables that exist in only one system, with that system's name and their column count."""
    filtered_df = catalog.filter(
        F.col("system_name").isin(source, target) & ~F.col("tbl_name").isin(*excluded)
    )
    tables_df = filtered_df.groupBy("tbl_name").agg(
        F.count_if(F.col("system_name") == source).alias("in_source"),
        F.count("*").alias("column_count"),
    )
    only_in = F.when(F.col("in_source") == 0, target).when(
        F.col("in_source") == F.col("column_count"), source
    )
    return tables_df.select(
        "tbl_name", only_in.alias("only_in"), "column_count"
    ).dropna()
