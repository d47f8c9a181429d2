import uuid
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.replication.provision import month_partition, provision
from ledgerline.sources.systems import CatalogDatabase
from tests.support import day, rows

RIDES_SCHEMA = "`ride.no` smallint, fare decimal(5,2), booked date"


@pytest.fixture
def catalog(spark, tmp_path):
    return CatalogDatabase(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "ops' catalogue")
    )


def test_provision_registers_tables_and_is_idempotent(spark, catalog, table):
    rides = table(RIDES_SCHEMA, (1, Decimal("1.25"), date(2024, 1, 2)), (2, None, None))
    sources = {"rides": rides, "idle": table("x double")}
    partitions = {"rides": {"month": month_partition(F.col("booked"))}}
    assert provision(catalog, sources, partitions)[0] == ("rides", True, 2, 2)
    metadata = rows(catalog.describe())
    assert (
        provision(catalog, sources, partitions)[0] == ("rides", False, 2, 2)
        and rows(catalog.describe()) == metadata
    )
    assert catalog.table_names() == ["idle", "rides", "stage_idle", "stage_rides"]
    assert metadata[1:5] == [
        ("rides", "booked", 3, "timestamp_ntz", False, 2, 2, 1),
        ("rides", "fare", 2, "decimal(38,6)", False, 2, 2, 1),
        ("rides", "month", 4, "string", True, 2, 2, 2),
        ("rides", "ride.no", 1, "bigint", False, 2, 2, 2),
    ]
    january_df = spark.sql(
        f"SELECT * FROM {catalog.database}.rides WHERE month = '2024-01'"
    )
    assert rows(january_df) == [(1, Decimal("1.25"), day(2), "2024-01")]


def test_provision_does_not_overwrite_existing_table(catalog, table):
    provision(catalog, {"t": table("id int", 1)})
    assert not provision(catalog, {"t": table("id int", 2, 3)})[0].passed
    with pytest.raises(ValueError, match="other columns"):
        provision(catalog, {"t": table("id string", "x")})
    assert rows(catalog.read("t")) == [(1,)]


@pytest.mark.parametrize(
    "kind", ["boolean", "array<int>", "decimal(10,7)", "decimal(33,0)"]
)
def test_unsupported_type_fails_before_database_is_created(spark, catalog, table, kind):
    with pytest.raises(ValueError, match="no type for odd"):
        provision(catalog, {"fine": table("id int"), "t": table(f"odd {kind}")})
    assert not spark.catalog.databaseExists(catalog.database)
