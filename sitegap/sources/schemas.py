"""Declared schemas of the inputs and outputs; nothing is inferred from the data."""

from pyspark.sql import types as T

ATTRIBUTES = T.StructType([T.StructField(n, T.StringType()) for n in (
    "price_range", "wifi", "outdoor_seating", "takeout", "delivery", "alcohol", "parking")])
HOURS = T.StructType([T.StructField(n, T.StringType()) for n in (
    "monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")])

# Business listings as parsed from the JSON-lines dump.
PLACES = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.LongType()),
    T.StructField("attributes", ATTRIBUTES),
    T.StructField("categories", T.StringType()),
    T.StructField("hours", HOURS),
])

# The ten columns the analysis keeps from a listing.
ANALYSIS_COLUMNS = ["business_id", "name", "latitude", "longitude", "stars", "review_count",
                    "categories", "postal_code", "city", "state"]

# New state of a listing carried by a change.
CHANGE_RECORD = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.LongType()),
    T.StructField("categories", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
])

PLACE_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("record", CHANGE_RECORD),
])

ARCHIVE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("archive_id", T.LongType()),
    T.StructField("archive_path", T.StringType()),
    T.StructField("member_index", T.IntegerType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

POSTAL_PLACE = T.StructType([
    T.StructField("place_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("state_abbreviation", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])
POSTAL_LOOKUP = T.StructType([
    T.StructField("zip_code", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("places", T.ArrayType(POSTAL_PLACE)),
])

# Fixed leading columns of the wide rent file; one DOUBLE column per month follows.
RENT_FIXED = T.StructType([
    T.StructField("region_id", T.LongType()),
    T.StructField("size_rank", T.LongType()),
    T.StructField("region_name", T.LongType()),
    T.StructField("region_type", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("metro", T.StringType()),
    T.StructField("county_name", T.StringType()),
])

# One market: a (cell, cuisine) pair with at least one clean listing.
MARKETS = T.StructType([
    T.StructField("cell_id", T.StringType()),
    T.StructField("cuisine_type", T.StringType()),
    T.StructField("competitor_count", T.LongType()),
    T.StructField("avg_rating", T.DoubleType()),
    T.StructField("total_reviews", T.LongType()),
    T.StructField("dominant_zip", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# Scored markets, in export order.
SCORES = T.StructType([
    T.StructField("cell_id", T.StringType()),
    T.StructField("cuisine_type", T.StringType()),
    T.StructField("competitor_count", T.LongType()),
    T.StructField("avg_rating", T.DoubleType()),
    T.StructField("total_reviews", T.LongType()),
    T.StructField("rent_index", T.DoubleType()),
    T.StructField("void_score", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("dominant_zip", T.StringType()),
])
SCORE_COLUMNS = [f.name for f in SCORES.fields]
