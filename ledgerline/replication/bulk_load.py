"""Load a folder of optionally compressed delimited files into a staging table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerline.sources.delimited import DelimitedFormat
from ledgerline.sources.warehouse import Warehouse


def bulk_load(warehouse: Warehouse, settings: Mapping[str, str]) -> DataFrame:
    """Overwrite the staging table ``settings["stage_object"]`` with the records in ``settings["folder"]``.

    ``settings["columns"]`` is a DDL schema, such as ``id bigint, note string``; ``delimiter``, ``quote``,
    ``time_format`` and ``header_lines`` define the file format. Nothing is inferred. A malformed record
    fails the load and leaves the staging table unchanged.
    """
    records = DelimitedFormat.from_settings(settings).read(
        warehouse.spark, settings["folder"], settings["columns"]
    )
    with warehouse.transaction() as txn:
        return txn.replace(settings["stage_object"], records)
