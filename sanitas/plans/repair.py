"""Location repair: coordinates from the address, then city and zip from the coordinates.

Two sources of answers are supported: a gazetteer table of address points, and stored
answers of a hosted geocoder. In both cases only the distinct damaged keys are looked
up, the answers are joined back to the damaged rows only, and only null cells are
filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sanitas.functions.text import strip_ws
from sanitas.operators.filters import all_present, any_null
from sanitas.operators.geo import fill_from, nearest_within
from sanitas.operators.relational import exact_lookup

REPAIR_RADIUS_M = 5.0
UNKNOWN_ZIP = "0"


def forward_eligible() -> Column:
    return any_null(["latitude", "longitude"]) & all_present(["address", "city", "state"])


def reverse_eligible() -> Column:
    return any_null(["city", "zip"]) & all_present(["latitude", "longitude"])


def geocode_addresses(rows: DataFrame, points: DataFrame) -> DataFrame:
    """Per distinct (address, city, state, zip) with address, city and state present: the
    matching point with the smallest point_id (zip must match unless null)."""
    keys = rows.where(all_present(["address", "city", "state"]))
    return exact_lookup(keys, points, ["address", "city", "state"], "zip", "point_id", ["latitude", "longitude"])


def reverse_geocode_points(rows: DataFrame, points: DataFrame, radius_m: float = REPAIR_RADIUS_M) -> DataFrame:
    """Per distinct coordinate pair: the nearest point within ``radius_m``."""
    return nearest_within(rows, points, radius_m, values=["address", "city", "state", "zip"])


def damaged() -> Column:
    """Rows that may need a repair: a coordinate, the city or the zip is missing."""
    return any_null(["latitude", "longitude", "city", "zip"])


def repair_locations(rows: DataFrame, points: DataFrame, radius_m: float = REPAIR_RADIUS_M) -> DataFrame:
    """Fill null coordinates from the gazetteer by address, then null city and zip from
    the nearest point to the (possibly repaired) coordinates. Nothing is overwritten.

    Intact rows pass through without a shuffle; only the damaged rows are joined to the
    two lookups, and each lookup is computed once over their distinct keys. A damaged
    row that is not eligible for a step cannot match that step's lookup (its key has a
    null part, or the cells it would fill are already set), so no per-step split is
    needed."""
    intact = rows.where(~damaged())
    todo = rows.where(damaged())
    found = geocode_addresses(todo.where(forward_eligible()), points)
    todo = fill_from(todo, found, ["address", "city", "state", "zip"],
                     {"latitude": "latitude", "longitude": "longitude"})
    near = nearest_within(todo.where(reverse_eligible()), points, radius_m, values=["city", "zip"])
    todo = fill_from(todo, near, ["latitude", "longitude"], {"city": "city", "zip": "zip"})
    return intact.unionByName(todo)


def before_after_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per column: input row count and non-null cells before and after a repair."""
    cols = before.columns
    b = before.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(f"b_{i}") for i, c in enumerate(cols)])
    a = after.agg(*[F.count(F.col(c)).alias(f"a_{i}") for i, c in enumerate(cols)])
    # Two one-row aggregates stacked and folded into one row.
    both = b.unionByName(a, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ["_n"] + [f"b_{i}" for i in range(len(cols))] + [f"a_{i}" for i in range(len(cols))]])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col("_n").cast("bigint").alias("n_rows"),
                        F.col(f"b_{i}").cast("bigint").alias("n_before"), F.col(f"a_{i}").cast("bigint").alias("n_after"))
               for i, c in enumerate(cols)]
    return both.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


# Stored geocoder answers -------------------------------------------------------------

_COMPONENT = T.StructType([
    T.StructField("long_name", T.StringType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("types", T.ArrayType(T.StringType())),
])
RESPONSE_SCHEMA = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("address_components", T.ArrayType(_COMPONENT)),
        T.StructField("formatted_address", T.StringType()),
        T.StructField("geometry", T.StructType([
            T.StructField("location", T.StructType([T.StructField("lat", T.DoubleType()),
                                                     T.StructField("lng", T.DoubleType())])),
            T.StructField("location_type", T.StringType()),
        ])),
        T.StructField("types", T.ArrayType(T.StringType())),
    ]))),
    T.StructField("status", T.StringType()),
])


def _chosen(responses: DataFrame, kind: str, keys: list[str]) -> DataFrame:
    """Per query: the number of responses and the first result of the chosen one (the
    latest OK response, ties by largest response_id). Only chosen bodies are parsed."""
    picked = (responses.where(F.col("request_kind") == kind).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.max(F.when(F.col("status") == "OK", F.struct("fetched_at", "response_id", "response_json"))).alias("_c")))
    parsed = F.from_json(F.col("_c.response_json"), RESPONSE_SCHEMA)
    return picked.withColumn("_first", F.get(parsed["results"], 0))


def geocode_from_responses(responses: DataFrame) -> DataFrame:
    """Per forward query text: coordinates and location type of the chosen first result."""
    c = _chosen(responses, "geocode", ["query_address"])
    return c.select("query_address", F.col("n_responses").cast("bigint").alias("n_responses"),
                    F.col("_first.geometry.location.lat").alias("latitude"),
                    F.col("_first.geometry.location.lng").alias("longitude"),
                    F.col("_first.geometry.location_type").alias("location_type"))


def first_component(components: Column, kind: str) -> Column:
    """Short name of the first address component tagged with ``kind``, else null."""
    return F.get(F.filter(components, lambda c: F.array_contains(c["types"], kind)), 0)["short_name"]


def reverse_geocode_from_responses(responses: DataFrame) -> DataFrame:
    """Per reverse query point: address parts unpacked from the chosen first result."""
    c = _chosen(responses, "reverse_geocode", ["query_latitude", "query_longitude"])
    comps = F.col("_first.address_components")
    number, route = first_component(comps, "street_number"), first_component(comps, "route")
    address = F.when(number.isNull() & route.isNull(), F.lit(None).cast("string")).otherwise(
        strip_ws(F.concat_ws(" ", number, route)))
    return c.select("query_latitude", "query_longitude", address.alias("address"),
                    first_component(comps, "locality").alias("city"),
                    first_component(comps, "administrative_area_level_1").alias("state"),
                    first_component(comps, "postal_code").alias("zip"))


def query_text() -> Column:
    """Geocoder query text: address, city, state and zip (``0`` when unknown) joined by spaces."""
    return F.concat_ws(" ", F.col("address"), F.col("city"), F.col("state"), F.coalesce(F.col("zip"), F.lit(UNKNOWN_ZIP)))


def geocoder_queries(rows: DataFrame) -> DataFrame:
    """Distinct query texts of rows that miss a coordinate, with their row counts."""
    return rows.where(forward_eligible()).groupBy(query_text().alias("query_address")).agg(
        F.count(F.lit(1)).alias("n_rows"))


def repair_locations_from_responses(rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Repair as with the gazetteer, but from stored answers: coordinates by exact query
    text, then city and zip by exact query point. Filled values keep the answers' case."""
    cols = rows.columns
    intact = rows.where(~damaged())
    todo = rows.where(damaged()).withColumn("_query", F.when(forward_eligible(), query_text()))
    # Answers to a missing query text or point must not match rows that have none.
    answers = (geocode_from_responses(responses).where(F.col("query_address").isNotNull())
               .select(F.col("query_address").alias("_query"), "latitude", "longitude"))
    todo = fill_from(todo, answers, ["_query"], {"latitude": "latitude", "longitude": "longitude"}).select(*cols)
    places = (reverse_geocode_from_responses(responses)
              .where(F.col("query_latitude").isNotNull() & F.col("query_longitude").isNotNull())
              .select(F.col("query_latitude").alias("latitude"), F.col("query_longitude").alias("longitude"),
                      "city", "zip"))
    todo = fill_from(todo, places, ["latitude", "longitude"], {"city": "city", "zip": "zip"})
    return intact.unionByName(todo)
