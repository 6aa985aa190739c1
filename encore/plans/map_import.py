"""The whole map import: parse the stored map responses of each area, keep
music venues, insert each map element once (keys already in the provenance
table are skipped), append one provenance record per new key, and report
fetched, added, skipped and failed responses per area."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from encore.operators import maps as M
from encore.session import scratch_path
from encore.sources.tables import Tables


@dataclass
class MapImport:
    venues: DataFrame
    provenance: DataFrame
    report: DataFrame
    root: str


def run(spark: SparkSession, tables: Tables, provenance: DataFrame | None = None, run_id: int | None = None,
        dry_run: bool = False, root: str | None = None) -> MapImport:
    """Import map venues.  With ``dry_run`` nothing is written and only the
    report is meaningful."""
    imported = M.import_map_venues(tables.poi_responses, tables.areas, provenance)
    report = M.ingest_report(tables.poi_responses, imported)
    if dry_run:
        return MapImport(imported, M.provenance_records(imported, run_id), report, "")
    root = root or scratch_path(spark, "map-import")
    imported.write.mode("errorifexists").parquet(f"{root}/venues")
    venues = spark.read.parquet(f"{root}/venues")
    new_prov = M.provenance_records(venues, run_id)
    new_prov.write.mode("errorifexists").parquet(f"{root}/provenance")
    prov = spark.read.parquet(f"{root}/provenance")
    all_prov = prov if provenance is None else provenance.unionByName(prov)
    M.ingest_report(tables.poi_responses, venues).write.mode("errorifexists").parquet(f"{root}/report")
    return MapImport(venues, all_prov, spark.read.parquet(f"{root}/report"), root)
