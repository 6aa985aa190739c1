"""The whole venue build: load estimated venues and venue-artist pairs into
the stores, flag ticketing ties, fill contact details for the largest
venues, and store each stage's table with a run log.

Each stage writes a new table version under the output folder and the next
stage reads it back, so a lost executor costs one stage, never the run, and
no stage overwrites the path it reads.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import rules
from encore.operators import artists as A
from encore.operators import signals as S
from encore.operators import store as ST
from encore.session import scratch_path
from encore.sources.tables import Tables

DEFAULT_AS_OF = dt.datetime(2026, 1, 1)
CONTACT_FIELDS = ["email", "year_established", "owner", "owner_confidence"]


@dataclass
class VenueBuild:
    venues: DataFrame
    artists: DataFrame
    runs: DataFrame
    root: str


def run(spark: SparkSession, tables: Tables, estimated: DataFrame, pairs: DataFrame,
        venue_store: DataFrame | None = None, artist_store: DataFrame | None = None,
        as_of: dt.datetime = DEFAULT_AS_OF, top_n: int = rules.TOP_VENUES, homepages: bool = True,
        root: str | None = None) -> VenueBuild:
    """Run the venue build.  ``estimated`` is the estimation run's venue
    table, ``pairs`` the validated venue-artist pairs."""
    root = root or scratch_path(spark, "venue-build")
    log = ST.RunLog("venues")
    pages = tables.web_pages

    def save(df: DataFrame, name: str) -> DataFrame:
        path = f"{root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    state = {}

    def added(table: str, before: DataFrame | None) -> int:
        return state[table].count() - (0 if before is None else before.count())

    def load_venues():
        new = ST.insert_new(ST.conform_estimated_venues(estimated), venue_store, "venue_key", as_of,
                            ST.VENUE_STORE_COLUMNS)
        merged = new if venue_store is None else ST.typed(venue_store, ST.VENUE_STORE_COLUMNS).unionByName(new)
        state["venues"] = save(merged, "venues-loaded")
        return added("venues", venue_store)

    def load_artists():
        rows = A.artists_from_pairs(pairs)
        new = A.new_artists(rows, artist_store)
        ided = _artist_ids(new, artist_store, as_of)
        merged = ided if artist_store is None else artist_store.unionByName(ided, allowMissingColumns=True)
        state["artists"] = save(merged, "artists-loaded")
        return added("artists", artist_store)

    def flag():
        v = state["venues"]
        ev = S.store_ticketing_evidence(v, pages if homepages else None)
        flagged = v.drop("ticketing_affiliated", "ticketing_evidence").join(ev, "id", "left") \
            .withColumn("ticketing_affiliated", F.coalesce("ticketing_affiliated", F.lit(False)))
        state["venues"] = save(ST.typed(flagged, ST.VENUE_STORE_COLUMNS), "venues-flagged")
        return state["venues"].where("ticketing_affiliated").count()

    def enrich():
        v = state["venues"]
        top = S.largest_with_website(v, top_n)
        found = S.contact_enrichment(top.select(F.col("id").alias("ord"), "website"), S.contact_pages_of(top, pages))
        found = found.select(F.col("ord").alias("id"), *CONTACT_FIELDS)
        filled = S.fill_empty(v, found, "id", CONTACT_FIELDS)
        state["venues"] = save(ST.typed(filled, ST.VENUE_STORE_COLUMNS), "venues-enriched")
        counts = found.agg(*[F.count(c).alias(c) for c in CONTACT_FIELDS[:3]]).first()
        return sum(counts)

    log.step("venue_load", load_venues, rows_in=estimated)
    log.step("artist_load", load_artists, rows_in=pairs)
    log.step("ticketing_filter", flag, notes="full pass" + ("" if homepages else ", no homepages"))
    log.step("website_contacts", enrich, notes=f"top {top_n} by capacity_high")
    runs = save(log.to_df(spark), "runs")
    return VenueBuild(state["venues"], state["artists"], runs, root)


def _artist_ids(new: DataFrame, store: DataFrame | None, as_of: dt.datetime) -> DataFrame:
    from encore.operators.load import assign_dense_ids
    start = 0 if store is None else store.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    ided = assign_dense_ids(new, "ord", start, then=("position",))
    t = ST.as_of_literal(as_of)
    return ST.typed(ided.withColumn("created_at", t).withColumn("updated_at", t),
                    ST.ARTIST_EXPORT_COLUMNS + ["created_at"])
