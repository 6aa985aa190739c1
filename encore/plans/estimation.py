"""The whole capacity estimation run: raw venue rows to located, measured
venues with an estimated capacity, bounds, method and confidence, plus the
run's report tables.

The venue frame feeds the medians, the training rows and the cascade, so it
is checkpointed once to the shared checkpoint folder; the estimated table is
written to a fresh path under that folder and read back, so the report
stages read the stored table instead of recomputing the spatial join and the
model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import capacity as K
from encore.operators import model as MD
from encore.operators.clean import ingest_raw_venues
from encore.session import checkpoint_root, scratch_path
from encore.sources.tables import RAW_VENUE_COLUMNS, Tables

# Columns the estimator adds to the typed raw venue columns.
ESTIMATE_EXTRA_COLUMNS = [
    "province", "venue_type", "capacity_known", "capacity_hint", "lat", "lon", "geocoded",
    "raw_area_sqft", "adj_area_sqft", "multi_tenant", "levels", "heuristic_capacity",
    "estimate", "low", "high", "method", "confidence",
]


@dataclass
class EstimationRun:
    venues: DataFrame
    report: DataFrame
    provinces: DataFrame
    metrics: DataFrame | None
    path: str


def run(spark: SparkSession, tables: Tables, footprints: DataFrame | None = None,
        out_path: str | None = None, quantile_rounds: int = MD.ROUNDS,
        with_metrics: bool = False, frame: DataFrame | None = None,
        models: MD.CapacityModels | None = None) -> EstimationRun:
    """Estimate every raw venue row and store the result at ``out_path``
    (a fresh folder under the checkpoint root by default).  A caller that
    already holds the venue frame and fitted models passes them in."""
    checkpoint_root(spark)
    raw = tables.raw_venues
    if frame is None:
        frame = K.venue_frame(raw, tables.geocodes, tables.buildings, footprints).checkpoint()
    medians = K.capacity_medians(frame)
    train = K.training_rows(frame)
    if models is None:
        models = MD.fit_models(train, quantile_rounds=quantile_rounds)
    est = K.estimate_cascade(frame, medians, MD.model_intervals(models, frame))
    typed = ingest_raw_venues(raw)
    venues = typed.join(est.select("ord", *ESTIMATE_EXTRA_COLUMNS), "ord") \
        .select("ord", *RAW_VENUE_COLUMNS, *ESTIMATE_EXTRA_COLUMNS)
    path = out_path or scratch_path(spark, "estimated-venues")
    venues.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    K.estimation_report(stored, K.METHODS).write.mode("errorifexists").parquet(f"{path}-report")
    K.top_provinces(stored).write.mode("errorifexists").parquet(f"{path}-provinces")
    report, provinces = spark.read.parquet(f"{path}-report"), spark.read.parquet(f"{path}-provinces")
    metrics = MD.cross_validate(train) if with_metrics else None
    return EstimationRun(stored, report, provinces, metrics, path)
