"""Existing files taken over: estimated venues, artist and venue pairs, and
saved lookup caches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import clean
from encore.operators.clean import ISO_LOCAL, country_of, to_decimal, truncate_long, with_address_key
from encore.operators.load import assign_dense_ids, first_by, venue_key_expr


def cleaned(rows: DataFrame) -> DataFrame:
    """All text trimmed, with null tokens as NULL."""
    return rows.select("ord", *[clean(c).alias(c) for c in rows.columns if c != "ord"])


def whole_number(c: str) -> Column:
    return truncate_long(F.regexp_replace(c, ",", ""))


def estimated_venues(rows: DataFrame) -> DataFrame:
    """Rows of an estimated venue file in the store's types, with their key."""
    flag = F.lower("multi_tenant_flag")
    return cleaned(rows).select(
        venue_key_expr().alias("venue_key"), "ord", F.coalesce("name", F.lit("Unknown")).alias("name"), "address", "city",
        F.col("state_province").alias("region"), country_of(F.col("state_province")).alias("country"), "zip_code",
        to_decimal(F.col("lat")).alias("lat"), to_decimal(F.col("lon")).alias("lon"), "phone", "website", "facebook", "instagram",
        "venue_type", "categories", "genres", "age_restriction", to_decimal(F.col("rating")).alias("rating"), "description",
        "booking_info", "upcoming_events", whole_number("capacity").alias("capacity_known"),
        whole_number("estimated_capacity").alias("capacity_estimated"), whole_number("estimated_capacity_low").alias("capacity_low"),
        whole_number("estimated_capacity_high").alias("capacity_high"), "estimation_method", "confidence",
        to_decimal(F.col("building_area_sqft")).alias("building_area_sqft"),
        F.when(flag == "true", True).when(flag == "false", False).alias("multi_tenant"),
        F.col("source_province_search").alias("source_query"),
        F.when(F.col("scraped_at").rlike(ISO_LOCAL), F.col("scraped_at").try_cast("timestamp_ntz")).alias("scraped_at"))


def paired_artists(rows: DataFrame) -> DataFrame:
    """Artists of a file of artist and venue pairs, with the catalog id that
    an artist URL ends with."""
    last = F.substring_index(F.substring_index("spotify_url", "/", -1), "?", 1)
    named = cleaned(rows).withColumn("name", F.coalesce("scraped_artist", "spotify_name")).where("name IS NOT NULL")
    return named.select(
        "name", F.when(F.contains("spotify_url", F.lit("/artist/")) & (F.trim(last) != ""), last).alias("spotify_id"), "ord",
        "spotify_url", "spotify_name", truncate_long(F.col("lastfm_listeners")).alias("lastfm_listeners"),
        truncate_long(F.col("lastfm_playcount")).alias("lastfm_playcount"), "lastfm_tags",
        F.col("venue_name").alias("source_venue_name"), F.col("venue_city").alias("city"), F.lit("CA").alias("country"),
        F.lit("low").alias("geo_confidence"))


def not_stored(rows: DataFrame, keys: list[str], store: DataFrame | None = None) -> DataFrame:
    """The first row of each key that the store lacks, with ids after the
    store's largest.  NULLs in keys are equal."""
    firsts, start = first_by(rows, keys, ["ord"], rows.columns), 0
    if store is not None:
        known = store.select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        firsts = firsts.join(known, same, "left_anti")
        start = store.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    return assign_dense_ids(firsts, "ord", start).select("id", *rows.columns)


def cache_records(files: DataFrame, cache: str, record: str) -> DataFrame:
    """Rows (key, value, ord, position) of a cache's files; bodies that are
    no JSON object give none."""
    bodies = files.where(F.col("cache") == cache).select("ord", F.from_json("body", "map<string,string>").alias("m"))
    return bodies.select("ord", F.posexplode("m").alias("position", "key", "value")).select(
        "key", F.from_json("value", record).alias("value"), "ord", (-F.col("position")).alias("position"))


def cached_locations(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Position and building of each venue with an address, from saved caches
    alone.  Of a key's records the first file's counts, and in it the last."""
    venues = with_address_key(raw).select("ord", "address_key").where("address_key IS NOT NULL")
    points = first_by(cache_records(files, "geocode", "lat double, lon double"), ["key"], ["ord", "position"], ["value"])
    points = points.select(F.col("key").alias("address_key"), "value.lat", "value.lon")
    prints = cache_records(files, "footprint", "raw_area_sqft double, adj_area_sqft double, mt_flag boolean, levels double")
    place = F.split("key", "_")
    prints = prints.select(F.get(place, F.lit(0)).try_cast("double").alias("lat"), F.get(place, F.lit(1)).try_cast("double").alias("lon"),
                           "value", "ord", "position").where("lat IS NOT NULL AND lon IS NOT NULL")
    prints = first_by(prints, ["lat", "lon"], ["ord", "position"], ["value"]).withColumn("found", F.lit(True))
    return venues.join(points, "address_key", "left").join(prints, ["lat", "lon"], "left").select(
        "ord", "address_key", "lat", "lon", F.coalesce("found", F.lit(False)).alias("measured"), "value.raw_area_sqft",
        "value.adj_area_sqft", F.coalesce("value.mt_flag", F.lit(False)).alias("multi_tenant"),
        F.col("value.levels").cast("int").alias("levels"))


def cache_hits(located: DataFrame) -> DataFrame:
    """How many venues the caches located and measured, and how many not."""
    return located.agg(F.count("lat").alias("located"), F.count_if(F.col("lat").isNull()).alias("not_located"),
                       F.count_if("measured").alias("measured"), F.count_if(~F.col("measured")).alias("not_measured"))
