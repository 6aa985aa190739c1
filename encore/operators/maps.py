"""Map venue import: stored map responses to venue rows with provenance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.load import first_by
from encore.sources import responses as R

MAP_VENUE_COLUMNS = ["source_key", "area", "name", "venue_type", "categories", "lat", "lon",
                     "address", "city", "region", "country", "zip_code", "phone", "email",
                     "website", "source", "source_query"]


def map_venue_candidates(responses: DataFrame, areas: DataFrame) -> DataFrame:
    """Music-venue elements with venue fields, one row per occurrence."""
    els = R.map_elements(responses).where(R.music_venue_filter())
    return R.map_venue_fields(els, areas)


def import_map_venues(responses: DataFrame, areas: DataFrame,
                      provenance: DataFrame | None = None) -> DataFrame:
    """New map venues: each ``osm:<type>/<id>`` key once, from its first
    occurrence by (ord, position), skipping keys already in ``provenance``
    (a table with a ``natural_key`` column)."""
    cands = map_venue_candidates(responses, areas)
    cols = MAP_VENUE_COLUMNS + ["facebook", "instagram", "cuisine", "hours", "raw_tags", "ord"]
    firsts = first_by(cands, ["source_key"], ["ord", "position"], cols)
    if provenance is not None:
        firsts = firsts.join(
            provenance.select(F.col("natural_key").alias("source_key")).where("source_key IS NOT NULL"),
            "source_key", "left_anti")
    return firsts


def provenance_records(imported: DataFrame, run_id: int | None = None) -> DataFrame:
    """One provenance row per imported map venue, holding its raw tags."""
    return imported.select(
        F.lit(run_id).cast("long").alias("run_id"), F.lit("osm").alias("source"),
        F.lit("venue").alias("entity_type"), F.col("source_key").alias("natural_key"),
        F.col("raw_tags").alias("payload"))


def ingest_report(responses: DataFrame, imported: DataFrame) -> DataFrame:
    """Per area and in total: responses, failed bodies, kept elements
    fetched, keys added and skipped (fetched minus added)."""
    resp = responses.groupBy("area").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(R.parse("body", R.MAP_BODY)["elements"].isNull()).alias("failed"))
    fetched = (R.map_elements(responses).where(R.music_venue_filter())
               .groupBy("area").agg(F.count(F.lit(1)).alias("fetched")))
    added = imported.groupBy("area").agg(F.count(F.lit(1)).alias("added"))
    per_area = (resp.join(fetched, "area", "left").join(added, "area", "left")
                .select("area", "responses", "failed",
                        F.coalesce("fetched", F.lit(0)).alias("fetched"),
                        F.coalesce("added", F.lit(0)).alias("added")))
    out = per_area.rollup("area").agg(*[F.sum(c).cast("long").alias(c)
                                        for c in ["responses", "failed", "fetched", "added"]])
    return out.select("area", "responses", "failed", "fetched", "added",
                      (F.col("fetched") - F.col("added")).alias("skipped"))


LEGACY_TEXT_COLUMNS = ["name", "city", "region", "address", "phone", "website", "categories", "genres"]


def venue_union(profiles: DataFrame, map_venues: DataFrame, fill: str = "NA",
                keep: list[str] | None = None) -> DataFrame:
    """Stack scraped and map venues by column name into the legacy directory
    layout.  Duplicates stay; absent or NULL text becomes ``fill``; capacity
    stays NULL when unknown.  ``keep`` columns (present in both) lead."""
    keep = keep or []
    p = profiles.select(*keep, *[F.col(c) for c in ["name", "city", "address", "phone", "website",
                                                    "categories", "genres", "capacity"]],
                        F.col("state_province").alias("region"), F.lit("profiles").alias("origin"))
    m = map_venues.select(*keep, "name", "city", "region", "address", "phone", "website", "categories",
                          F.lit("map").alias("origin"))
    stacked = p.unionByName(m, allowMissingColumns=True)
    return stacked.select(*keep, *[F.coalesce(F.col(c), F.lit(fill)).alias(c) for c in LEGACY_TEXT_COLUMNS],
                          F.col("capacity").cast("long").alias("capacity"), "origin")
