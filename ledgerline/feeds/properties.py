"""Flatten property documents and search results into tables."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.feeds.responses import ARRIVAL_ORDER, entries
from ledgerline.functions import documents
from ledgerline.functions.documents import (
    elements,
    field,
    integer_at,
    number_at,
    text_at,
)
from ledgerline.functions.text import find_all, lower_case
from ledgerline.functions.values import last_wins_map
from ledgerline.operators.latest import latest_row, newer_than
from ledgerline.operators.reshape import (
    explode_numbered,
    map_to_columns,
    with_computed,
    with_document,
)
from ledgerline.session import run_concurrently, materialise
from ledgerline.sources import files
from ledgerline.sources.delimited import DelimitedFormat
from ledgerline.sources.warehouse import Warehouse

# Mapping from output column to history event field, and the placeholder for missing fields.
EVENT_FIELDS = {
    "price": "price",
    "event_description": "eventDescription",
    "mls_description": "mlsDescription",
    "event_date": "eventDate",
    "event_date_string": "eventDateString",
}
NOT_AVAILABLE = "NA"
MILES_PER_DEGREE = 69.2


def parse_property_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed ``document`` and its ``property_id``, which is null for invalid responses."""
    parsed = with_document(responses, F.col("body"))
    return with_computed(
        parsed, "property_id", integer_at(F.col("document"), "$.payload.propertyId")
    )


def get_latest_response_per_request(responses: DataFrame) -> DataFrame:
    """Return the latest valid response and its property ID for each requested address."""
    valid_df = (
        parse_property_responses(responses)
        .dropna(subset="property_id")
        .select("request", *ARRIVAL_ORDER, "property_id")
    )
    return latest_row(valid_df, ["request"], ARRIVAL_ORDER).drop("fetched_at")


def attributes(responses: DataFrame) -> DataFrame:
    """Return each property's address and public-record attributes. Record values take precedence, even when null."""
    return _get_latest_per_property(
        parse_property_responses(responses), _attribute_columns()
    ).drop(*ARRIVAL_ORDER)


def store_school_ratings(
    responses: DataFrame, warehouse: Warehouse, grades: Sequence[str] = ()
) -> DataFrame:
    """Write and return each property's school ratings, with ``g<grade>`` and ``p<grade>`` columns per grade range.

    Columns for ``grades`` are always included, even if those grades are absent from the data.
    """
    latest = materialise(
        _get_latest_per_property(
            parse_property_responses(responses), {"schools": _extract_schools()}
        )
    )
    with warehouse.transaction() as txn:
        return txn.replace("school_ratings", _pivot_ratings_by_grade(latest, grades))


def upsert_property_tables(responses: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the house, transaction, attribute and school tables in one commit to avoid orphaned child rows.

    A property is updated only if its document is newer than the stored one. Addresses with invalid responses are
    written to ``property_failures``.
    """
    columns = {
        "address": F.col("request"),
        "events": _extract_events(),
        "schools": _extract_schools(),
        **_attribute_columns(),
    }
    parsed = parse_property_responses(responses)
    key_cols = ["property_id"]
    with warehouse.transaction() as txn:
        latest = _get_latest_per_property(parsed, columns)
        if txn.has("houses"):
            latest = newer_than(
                latest, txn.read("houses"), "property_id", ARRIVAL_ORDER
            )
        latest = materialise(latest)
        events = explode_numbered(
            latest, F.col("events"), "event_no", "event", keep_empty=True
        )
        tables = {
            "houses": latest.select(*key_cols, "address", *ARRIVAL_ORDER),
            "property_transactions": events.select(
                *key_cols, "event_no", "event.*"
            ).fillna({"event_no": 0}),
            "property_attributes": latest.drop(
                "address", "events", "schools", *ARRIVAL_ORDER
            ),
            "property_schools": _pivot_ratings_by_grade(latest),
        }
        run_concurrently(
            txn.spark, lambda name: txn.upsert(name, tables[name], key_cols), tables
        )
        failures = parsed.filter(F.col("property_id").isNull()).select(
            "response_id", F.col("request").alias("address")
        )
        txn.upsert("property_failures", failures, ["response_id"])


def export_search_results(responses: DataFrame, output_dir: str) -> DataFrame:
    """Export all listed properties as delimited files with one column per JSON key, and return the typed fields."""
    entry = F.col("entry")
    results = materialise(
        entries(responses, "$.properties").select(
            "response_id",
            "entry_no",
            integer_at(entry, "$.id").alias("property_id"),
            text_at(entry, "$.address").alias("address"),
            integer_at(entry, "$.price").alias("price"),
            integer_at(entry, "$.beds", "int").alias("beds"),
            number_at(entry, "$.latitude").alias("latitude"),
            number_at(entry, "$.longitude").alias("longitude"),
            text_at(entry, "$.broker").alias("broker"),
            F.try_variant_get(entry, "$", "map<string,string>").alias("all_fields"),
        )
    )
    flattened = map_to_columns(
        results.select("response_id", "entry_no", "all_fields"), "all_fields"
    )
    DelimitedFormat().write(flattened, files.new_subfolder(output_dir, "search"))
    return results.drop("all_fields")


def get_listed_locations(responses: DataFrame) -> DataFrame:
    """Return the distinct ``latitude`` and ``longitude`` pairs of the properties in search results."""
    coordinates = (
        number_at(F.col("entry"), f"$.{axis}").alias(axis)
        for axis in ("latitude", "longitude")
    )
    return entries(responses, "$.properties").select(*coordinates).dropna().distinct()


def build_search_grid(
    locations: DataFrame, radius_miles: float = 10, step_degrees: float = 0.04
) -> DataFrame:
    """Build a square grid extending at least ``radius_miles`` around each location. Overlaps are not merged."""
    radius_steps = math.ceil(radius_miles / (step_degrees * MILES_PER_DEGREE))
    offsets = F.sequence(F.lit(-radius_steps), F.lit(radius_steps))
    origins = locations.select(
        F.col("latitude").alias("start_latitude"),
        F.col("longitude").alias("start_longitude"),
    )
    return (
        origins.withColumn("lat_step", F.explode(offsets))
        .withColumn("lon_step", F.explode(offsets))
        .withColumn(
            "latitude", F.col("start_latitude") + F.col("lat_step") * step_degrees
        )
        .withColumn(
            "longitude", F.col("start_longitude") + F.col("lon_step") * step_degrees
        )
    )


def _get_latest_per_property(
    parsed: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Return ``columns`` from each property's latest document, projecting first to avoid shuffling response bodies."""
    projections = (expr.alias(name) for name, expr in columns.items())
    versions = parsed.dropna(subset="property_id").select(
        "property_id", *ARRIVAL_ORDER, *projections
    )
    return latest_row(versions, ["property_id"], ARRIVAL_ORDER)


def _attribute_columns() -> dict[str, Column]:
    def get_attribute(key: str) -> Column:
        sections = ("basicInfo", "addressInfo")
        return F.coalesce(
            *(
                field(F.col("document"), f"$.payload.publicRecordsInfo.{section}.{key}")
                for section in sections
            )
        )

    return {
        **{
            key: text_at(get_attribute(key))
            for key in ("street", "city", "state", "zip", "origin")
        },
        "beds": integer_at(get_attribute("beds"), data_type="int"),
        "baths": number_at(get_attribute("baths")),
        "year_built": integer_at(get_attribute("yearBuilt"), data_type="int"),
        "total_sq_ft": integer_at(get_attribute("totalSqFt"), data_type="int"),
    }


def _extract_events() -> Column:
    def parse_event(event: Column) -> Column:
        raw_values = {
            name: documents.raw_text_at(event, f"$.{json_key}")
            for name, json_key in EVENT_FIELDS.items()
        }
        return F.struct(
            *(
                F.coalesce(value, F.lit(NOT_AVAILABLE)).alias(name)
                for name, value in raw_values.items()
            )
        )

    quoted_document = documents.parse_document(documents.quote_numbers(F.col("body")))
    return F.transform(
        elements(quoted_document, "$.payload.propertyHistoryInfo.events"), parse_event
    )


def _extract_schools() -> Column:
    def parse_ratings(school: Column) -> Column:
        return F.struct(
            F.array_join(
                find_all(lower_case(text_at(school, "$.gradeRanges")), r"(?U)\S+"), "_"
            ).alias("grade"),
            integer_at(school, "$.greatSchoolsRating", "int").alias("g"),
            integer_at(school, "$.parentRating", "int").alias("p"),
        )

    return F.transform(
        elements(
            F.col("document"),
            "$.payload.schoolsAndDistrictsInfo.servingThisHomeSchools",
        ),
        parse_ratings,
    )


def _pivot_ratings_by_grade(latest: DataFrame, grades: Sequence[str] = ()) -> DataFrame:
    def build_column_names(prefix: str) -> Column:
        return F.transform(
            "schools.grade", lambda grade: F.concat(F.lit(prefix), grade)
        )

    rating_arrays = latest.select(
        "property_id",
        F.concat(build_column_names("g"), build_column_names("p")).alias("names"),
        F.concat("schools.g", "schools.p").alias("values"),
    )
    ratings = rating_arrays.select(
        "property_id", last_wins_map(F.col("names"), F.col("values")).alias("ratings")
    )
    return map_to_columns(
        ratings,
        "ratings",
        first=[prefix + grade for grade in grades for prefix in "gp"],
    )
