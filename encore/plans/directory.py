"""The legacy directory rebuild: stack the scraped and map venue tables,
give dense ids in input order, link artist mentions to venues by exact
name, and overwrite the directory's two tables.

"Overwrite" means a new version folder per run; the directory's readers
take the latest version, so a run that fails half way leaves the previous
version intact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import artists as A
from encore.operators import maps as M
from encore.operators.load import assign_dense_ids
from encore.session import scratch_path


@dataclass
class Directory:
    venues: DataFrame
    mentions: DataFrame
    root: str


def rebuild(spark: SparkSession, profiles: DataFrame, map_venues: DataFrame, raw_venues: DataFrame,
            root: str | None = None) -> Directory:
    """``profiles`` are typed raw venue rows, ``map_venues`` imported map
    venues; mentions come from ``raw_venues``' event lists."""
    root = root or scratch_path(spark, "directory")
    # Profiles come first in input order, then map venues in theirs.
    p = assign_dense_ids(profiles, "ord", 0)
    n_profiles = p.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    m = assign_dense_ids(map_venues, "ord", n_profiles, then=("source_key",))
    venues = M.venue_union(p, m, keep=["id"])
    vpath = f"{root}/venues"
    venues.write.mode("errorifexists").parquet(vpath)
    stored = spark.read.parquet(vpath)
    links = A.link_mentions_to_venues(A.event_mentions(raw_venues),
                                      stored.select("id", "name"))
    mpath = f"{root}/mentions"
    links.write.mode("errorifexists").parquet(mpath)
    return Directory(stored, spark.read.parquet(mpath), root)
