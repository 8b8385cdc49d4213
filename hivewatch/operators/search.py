"""Inventory search: the searchable table and field, text, date, distance and multi-valued predicates.

Text fields are indexed as lower-cased word tokens and locations as numeric
coordinates once, in ``search_table``; the predicates then run as plain filters.
On a written searchable table, radius search first applies a latitude band, which
reaches the Parquet scan as a pushed range filter, before the exact haversine test.
"""

from __future__ import annotations

import functools
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hivewatch.functions.geo import haversine_km, latitude_band, parse_latlon
from hivewatch.functions.text import term_tokens, word_tokens
from hivewatch.functions.time import instant_lit
from hivewatch.schemas import METADATA_COLUMNS, METADATA_KEY

TEXT_FIELDS = {"vendor_id": "vendor_tokens", "maintenance_history": "maintenance_tokens"}
LIST_FIELDS = ("floor", "sensor_type", "deployment_date", "wing", "hive", "geolocation")


def search_table(metadata: DataFrame) -> DataFrame:
    """The searchable inventory: the 11 columns, word tokens of vendor and notes, and ``lat``/``lon``.

    Coordinates are null unless the location has exactly one comma and two in-range
    decimal numbers.
    """
    coords = parse_latlon("geolocation")
    return metadata.select(
        *METADATA_COLUMNS,
        word_tokens("vendor_id").alias("vendor_tokens"),
        word_tokens("maintenance_history").alias("maintenance_tokens"),
        coords.getField("lat").alias("lat"), coords.getField("lon").alias("lon"))


def _with_coords(df: DataFrame) -> DataFrame:
    if "lat" in df.columns and "lon" in df.columns:
        return df
    coords = parse_latlon("geolocation")
    return df.withColumns({"lat": coords.getField("lat"), "lon": coords.getField("lon")})


def search_field(df: DataFrame, equals: dict[str, str] | None = None) -> DataFrame:
    """Rows whose named columns equal the given values exactly; a null never matches; no filter keeps all."""
    for column, value in (equals or {}).items():
        df = df.where(F.col(column) == F.lit(value))
    return df


def search_geo_radius(df: DataFrame, lat: float, lon: float, km: float) -> DataFrame:
    """Rows within ``km`` great-circle kilometres of ``(lat, lon)``, with ``distance_km``.

    Rows without valid coordinates never match.  A larger radius never loses a row.
    """
    stored_coords = "lat" in df.columns and "lon" in df.columns
    rows = _with_coords(df)
    if stored_coords:
        # On a searchable table the band reaches the Parquet scan as a pushed range filter.
        rows = rows.where(latitude_band(F.col("lat"), lat, km))
    distance = haversine_km(F.col("lat"), F.col("lon"), lat, lon)
    return rows.withColumn("distance_km", distance).where(F.col("distance_km") <= F.lit(float(km)))


def search_text(df: DataFrame, field: str, term: str) -> DataFrame:
    """Rows whose ``field`` (vendor or notes) holds every word token of ``term``, case-insensitively.

    Whole tokens only: no stemming or stop words, accents matter.  A term without tokens,
    or null text, matches nothing.
    """
    tokens_col = TEXT_FIELDS[field]
    tokens = F.col(tokens_col) if tokens_col in df.columns else word_tokens(field)
    wanted = term_tokens(term)
    return df.where((F.size(wanted) > 0) & (F.size(F.array_except(wanted, tokens)) == 0))


def search_date_range(df: DataFrame, field: str, lo: datetime | None = None,
                      hi: datetime | None = None) -> DataFrame:
    """Rows whose date ``field`` is non-null and within the inclusive, optional bounds."""
    cond = F.col(field).isNotNull()
    if lo is not None:
        cond = cond & (F.col(field) >= instant_lit(lo))
    if hi is not None:
        cond = cond & (F.col(field) <= instant_lit(hi))
    return df.where(cond)


def search_limit(rows: DataFrame, n: int, order=METADATA_KEY) -> DataFrame:
    """The first ``n`` hits by the inventory key (text by code point); planned as a top-k,
    so each task keeps only ``n`` rows before the final merge."""
    return rows.orderBy(*order).limit(n)


def search_multivalued(metadata: DataFrame, equals: dict[str, str] | None = None) -> DataFrame:
    """One document per sensor: sorted distinct values of the location fields, and the greatest
    non-null value of the others.  ``equals`` matches a document if each named list contains
    the value.  The per-sensor lists hold distinct values only and merge map-side."""
    docs = metadata.groupBy("sensor_id").agg(
        F.max("vendor_id").alias("vendor_id"),
        F.max("manufacture_date").alias("manufacture_date"),
        F.max("maintenance_history").alias("maintenance_history"),
        F.max("retirement_date").alias("retirement_date"),
        *[F.sort_array(F.collect_set(c)).alias(c) for c in LIST_FIELDS])
    for column, value in (equals or {}).items():
        docs = docs.where(F.array_contains(F.col(column), F.lit(value)))
    return docs


def search_compound(df: DataFrame, *, term: tuple[str, str] | None = None,
                    equals: dict[str, str] | None = None,
                    radius: tuple[float, float, float] | None = None,
                    date_range: tuple[str, datetime | None, datetime | None] | None = None,
                    n: int | None = None) -> DataFrame:
    """All given predicates at once (text term, exact fields, radius, date range), capped at ``n``
    hits by the inventory key.  Cheap exact predicates run first; Catalyst merges them into
    one filter."""
    rows = search_field(df, equals)
    if date_range is not None:
        rows = search_date_range(rows, *date_range)
    if term is not None:
        rows = search_text(rows, *term)
    if radius is not None:
        rows = search_geo_radius(rows, *radius)
    else:
        rows = rows.withColumn("distance_km", F.lit(None).cast("double"))
    rows = rows.select(*METADATA_COLUMNS, "distance_km")
    return search_limit(rows, n) if n is not None else rows


def saved_searches(df: DataFrame, searches: dict[str, dict]) -> DataFrame:
    """Every hit of every named search: its name, the row's key and the distance.

    Each search holds the keyword arguments of ``search_compound``, and filters the table on
    its own, so that its bounds reach the scan.
    """
    found = [search_compound(df, **predicates).select(F.lit(name).alias("search"), *METADATA_KEY, "distance_km")
             for name, predicates in searches.items()]
    return functools.reduce(DataFrame.union, found)
