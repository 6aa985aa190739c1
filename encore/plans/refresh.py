"""Refreshing the profile directory from a later capture.

The capture's result pages list the profiles that exist now.  Compared with
the stored venues, each profile is new, still listed, or gone.  Absence only
counts where the capture read a region in full: one failed result page could
have listed the venue, so such regions leave their venues unchecked.

New profiles inside the configured cities are appended as raw venue rows,
failed pages are set aside with their reason, and a report counts the venues
of each status by region.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import rules
from encore.functions.text import clean, strip, url_key
from encore.operators.clean import in_city_scope_expr
from encore.operators.load import first_by
from encore.session import scratch_path
from encore.sources import pages as P


@dataclass
class Refresh:
    venues: DataFrame
    new_rows: DataFrame
    rejects: DataFrame
    report: DataFrame
    root: str


def stored_profiles(raw_venues: DataFrame) -> DataFrame:
    """link_key and search region of each stored profile, by its first row."""
    key = F.coalesce(clean("normalized_profile_url"), url_key("profile_url"))
    rows = raw_venues.select(key.alias("link_key"), "ord", clean("source_province_search").alias("stored_region"))
    return first_by(rows.where("link_key IS NOT NULL"), ["link_key"], ["ord"], ["link_key", "stored_region"])


def regions_read(pages: DataFrame) -> DataFrame:
    """Regions whose result pages all arrived."""
    good = (F.col("status") == 200) & (strip("html") != "")
    return (pages.where("kind = 'results' AND region IS NOT NULL").groupBy("region")
            .agg(F.min(F.coalesce(good, F.lit(False))).alias("whole")).where("whole").select(F.col("region").alias("stored_region"), "whole"))


def listed_profiles(pages: DataFrame, host: str) -> DataFrame:
    """link_key of each profile on a result page, with the region of the page
    that lists it first.  Links are judged by their keys, so case, trailing
    slashes and queries make no difference."""
    links = P.result_anchors(pages).withColumn("link_key", url_key("href"))
    last = F.substring_index("link_key", "/", -1)
    profiles = links.where(F.contains("link_key", F.lit(host)) & F.contains("link_key", F.lit("/venues/")) & ~last.isin(P.NON_PROFILE_SLUGS))
    return first_by(profiles, ["link_key"], ["ord", "position"], ["link_key", "region"])


def compare(pages: DataFrame, raw_venues: DataFrame, host: str = rules.DIRECTORY_HOST) -> DataFrame:
    """link_key, status and region of each profile that is listed or stored."""
    listed = listed_profiles(pages, host).withColumn("listed", F.lit(True))
    stored = stored_profiles(raw_venues).withColumn("stored", F.lit(True))
    both = listed.join(stored, "link_key", "full").join(regions_read(pages), "stored_region", "left")
    status = (F.when(F.col("stored").isNull(), "new").when(F.col("listed"), "listed")
              .when(F.col("whole"), "gone").otherwise("unchecked"))
    return both.select("link_key", status.alias("status"), F.when(F.col("stored").isNull(), F.col("region")).otherwise(F.col("stored_region")).alias("region"))


def run(spark: SparkSession, pages: DataFrame, raw_venues: DataFrame, host: str = rules.DIRECTORY_HOST,
        root: str | None = None) -> Refresh:
    """Compare the capture ``pages`` with the stored rows and write the result
    under ``root`` (a new folder by default)."""
    root = root or scratch_path(spark, "directory-refresh")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    compared = save(compare(pages, raw_venues, host), "compared")
    profiles = save(P.profiles_of(pages, compared.where("status = 'new'"), host), "new-profiles")
    filled = profiles.select(F.col("normalized_profile_url").alias("link_key"), "name", "city", "website")
    venues = save(compared.join(filled, "link_key", "left"), "venues")
    counts = [F.count_if(F.col("status") == s).alias(s) for s in ("new", "listed", "gone", "unchecked")]
    return Refresh(venues, save(profiles.where(in_city_scope_expr()), "new-rows"), save(P.reject_records(pages), "rejects"),
                   save(venues.groupBy("region").agg(*counts), "report"), root)
