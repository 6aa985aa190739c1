"""The capacity model: features, boosted trees on log capacity, quantile
models for interval bounds, cross-validation and guarded intervals.

The point model minimises squared error on the logarithm of capacity, the
models of the 10th and 90th percentile the pinball loss.  They are fitted side
by side, as are the folds of a cross-validation (see ``boosting``).

Trees fit their own training rows too well for quantiles to hold elsewhere, so
the bounds are moved by what rows outside the training folds were missed by
(Romano and others, "Conformalized quantile regression", 2019).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.boosting import SAMPLE_ROWS, Settings, Trees, fit_all, predict_all
from encore.operators.load import assign_dense_ids

# Numeric model inputs, in order, and the categories that are one-hot encoded.
NUM_FEATURES = [
    "log_area", "heuristic_capacity", "n_genres", "n_categories", "log_desc_len",
    "has_website", "has_phone", "premium_booking", "n_events", "age_restricted",
    "city_tier", "capacity_hint",
]
CAT_FEATURES = ["venue_type", "province"]
# Trees cannot take NULL; every real feature value is >= 0, so a missing one
# becomes -1 and still gets a branch of its own.
MISSING_VALUE = -1.0
BLANK_CATEGORY = "(blank)"

ROUNDS = 250
QUANTILES = (0.10, 0.90)
MIN_TRAIN_ROWS = 2
MAX_FOLDS = 5
# Guards on model output, in people.
MIN_MID = 10.0
MIN_LOW = 5.0
LOW_FALLBACK = 0.65
HIGH_FALLBACK = 1.55


def model_inputs(frame: DataFrame) -> DataFrame:
    """Venue frame with the model's numeric inputs filled and categories
    made safe for indexing (a blank province becomes a named category)."""
    area = F.col("adj_area_sqft")
    cols = {
        "log_area": F.when(area > 0, F.log1p(area)),
        "heuristic_capacity": F.col("heuristic_capacity"),
        "capacity_hint": F.col("capacity_hint"),
    }
    out = frame
    for c in NUM_FEATURES:
        v = cols.get(c, F.col(c))
        out = out.withColumn(c, F.coalesce(v.cast("double"), F.lit(MISSING_VALUE)))
    for c in CAT_FEATURES:
        v = F.coalesce(F.col(c), F.lit(""))
        out = out.withColumn(c, F.when(v == "", BLANK_CATEGORY).otherwise(v))
    return out


def feature_stages() -> list:
    """Index and one-hot encode the categories (unseen values encode as all
    zeros), then assemble one vector."""
    idx = [f"{c}_idx" for c in CAT_FEATURES]
    hot = [f"{c}_hot" for c in CAT_FEATURES]
    return [
        StringIndexer(inputCols=CAT_FEATURES, outputCols=idx, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=idx, outputCols=hot, handleInvalid="error", dropLast=True),
        VectorAssembler(inputCols=NUM_FEATURES + hot, outputCol="features", handleInvalid="keep"),
    ]


def feature_matrix(frame: DataFrame, train: DataFrame) -> DataFrame:
    """Every venue's model features as one numeric array, encoded with the
    categories seen in ``train``."""
    x = model_inputs(frame)
    enc = Pipeline(stages=feature_stages()).fit(model_inputs(train))
    out = enc.transform(x)
    return out.select("ord", *NUM_FEATURES, *CAT_FEATURES,
                      vector_to_array("features").alias("features"))


def encoded(encoder: PipelineModel, frame: DataFrame, *columns: str | Column) -> DataFrame:
    """key (the row's ord) and features of each row, with further columns."""
    return encoder.transform(model_inputs(frame)).select(F.col("ord").alias("key"), vector_to_array("features").alias("features"), *columns)


def log_capacity() -> Column:
    return F.log1p(F.col("capacity_known").cast("double")).alias("label")


@dataclass
class CapacityModels:
    """The fitted trees by name (``predicted``, ``q10`` and ``q90``), and by how
    much the logarithms of the bounds are moved apart."""
    encoder: PipelineModel | None
    trees: dict[str, Trees]
    n_train: int
    widening: float = 0.0


def fit_models(train: DataFrame, rounds: int = ROUNDS, quantile_rounds: int = ROUNDS, quantiles: bool = True,
               point: bool = True, sample: int = SAMPLE_ROWS) -> CapacityModels:
    """Point model and, when asked, both quantile models, each from at most
    ``sample`` training rows.  Below two rows there is no model."""
    n = train.count()
    if n < MIN_TRAIN_ROWS:
        return CapacityModels(None, {}, n)
    encoder = Pipeline(stages=feature_stages()).fit(model_inputs(train))
    models = [Settings("predicted", rounds)] if point else []
    if quantiles:
        models += [Settings(name, quantile_rounds, q) for name, q in zip(("q10", "q90"), QUANTILES)]
    rows = encoded(encoder, train, F.lit(None).cast("int").alias("fold"), log_capacity())
    trees, widening = fit_all(rows, models, sample), 0.0
    if quantiles:
        y, held = F.log1p("capacity_known"), held_out_predictions(train, quantile_rounds, True, sample)
        missed = F.greatest(F.col("f10") - y, y - F.col("f90"))
        widening = held.agg(F.percentile_approx(missed, QUANTILES[1] - QUANTILES[0], 10_000)).first()[0]
    return CapacityModels(encoder, trees, n, widening)


def predict(models: CapacityModels, frame: DataFrame, names: list[str]) -> DataFrame:
    """ord and the named predictions in people, e^f - 1, for venues with a
    positive footprint; no rows if a named model is missing."""
    if not all(n in models.trees for n in names):
        return frame.sparkSession.createDataFrame([], ", ".join(["ord bigint", *(f"{n} double" for n in names)]))
    rows = encoded(models.encoder, frame.where(F.col("adj_area_sqft") > 0))
    moved = {"q10": -models.widening, "q90": models.widening}
    return predict_all(rows, {n: models.trees[n] for n in names}).select(
        F.col("key").alias("ord"), *[F.expm1(F.col(n) + moved.get(n, 0.0)).alias(n) for n in names])


def predict_point(models: CapacityModels, frame: DataFrame) -> DataFrame:
    return predict(models, frame, ["predicted"])


def predict_quantiles(models: CapacityModels, frame: DataFrame) -> DataFrame:
    return predict(models, frame, ["q10", "q90"])


def guarded_interval(mid: Column, low: Column, high: Column) -> tuple[Column, Column, Column]:
    """Estimate and bounds from a prediction and optional quantile bounds:
    mid at least 10; a missing or crossing low becomes 0.65 mid, a missing
    or crossing high 1.55 mid; low at least 5; high at least low."""
    m = F.greatest(mid, F.lit(MIN_MID))
    lo = F.when(low.isNull() | (low > m), m * LOW_FALLBACK).otherwise(low)
    hi = F.when(high.isNull() | (high < m), m * HIGH_FALLBACK).otherwise(high)
    lo = F.greatest(lo, F.lit(MIN_LOW))
    hi = F.greatest(hi, lo)
    return m, lo, hi


def model_intervals(models: CapacityModels, frame: DataFrame) -> DataFrame:
    """ord, mid, low and high for every venue the point model scores."""
    if "q10" in models.trees:
        rows = predict(models, frame, ["predicted", "q10", "q90"])
    else:
        rows = predict_point(models, frame).select("*", *[F.lit(None).cast("double").alias(n) for n in ("q10", "q90")])
    mid, lo, hi = guarded_interval(F.col("predicted"), F.col("q10"), F.col("q90"))
    return rows.select("ord", mid.alias("mid"), lo.alias("low"), hi.alias("high"))


def fold_of(rank: Column, n: int, k: int) -> Column:
    """0-based contiguous fold of a 1-based rank: the first n % k folds hold
    one row more."""
    q, m = n // k, n % k
    r = rank - 1
    big = m * (q + 1)
    return F.when(r < big, F.floor(r / (q + 1))).otherwise(m + F.floor((r - big) / max(q, 1))).cast("int")


def held_out_predictions(train: DataFrame, rounds: int = ROUNDS, quantiles: bool = False, sample: int = SAMPLE_ROWS) -> DataFrame | None:
    """Each training row as models see it that never learned from its fold:
    ord, fold, capacity_known, capacity_hint and predictions of log capacity
    (``f``, or ``f10`` and ``f90``).  There are k = min(5, max(2, n // 4))
    folds, contiguous by ord.  None below two rows."""
    n = train.count()
    if n < MIN_TRAIN_ROWS:
        return None
    k = min(MAX_FOLDS, max(2, n // 4))
    folded = assign_dense_ids(train, "ord", 0, "_rank").withColumn("fold", fold_of(F.col("_rank"), n, k)).checkpoint()
    encoder = Pipeline(stages=feature_stages()).fit(model_inputs(folded))
    rows = encoded(encoder, folded, "fold", log_capacity())
    kinds = {"f10": QUANTILES[0], "f90": QUANTILES[1]} if quantiles else {"f": None}
    trees = fit_all(rows, [Settings(f"{name}_{i}", rounds, q, leave_out=i) for name, q in kinds.items() for i in range(k)], sample)
    # Every model scores every row; of these, the one that didn't see the row counts.
    own = [F.element_at(F.array(*[f"{name}_{i}" for i in range(k)]), F.col("fold") + 1).alias(name) for name in kinds]
    scored = predict_all(rows, trees).withColumnRenamed("key", "ord")
    return folded.select("ord", "fold", "capacity_known", "capacity_hint").join(scored, "ord").select(
        "ord", "fold", "capacity_known", "capacity_hint", *own)


def percent_error(predicted: Column, actual: Column) -> Column:
    """Mean absolute error in percent of the actual capacity."""
    return 100 * F.avg(F.abs(predicted - actual) / F.greatest(actual, F.lit(1.0)))


def cross_validate(train: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """rmse and mape pool held-out predictions in people; r2 is the mean of
    the folds' R squared on log capacity."""
    held = held_out_predictions(train, rounds)
    if held is None:
        return train.sparkSession.createDataFrame([(train.count(), 0, None, None, None)],
                                                  "n_rows bigint, folds int, rmse double, mape double, r2 double")
    y, f = F.col("capacity_known").cast("double"), F.col("f")
    residual, spread = F.sum((F.log1p(y) - f) ** 2), F.var_pop(F.log1p(y)) * F.count("*")
    people = F.expm1(f)
    folds = held.groupBy("fold").agg(F.count("*").alias("n"), F.sum((people - y) ** 2).alias("squares"), percent_error(people, y).alias("mape"),
                                     F.when(spread > 0, 1 - residual / spread).alias("r2"))
    return folds.agg(F.sum("n").alias("n_rows"), F.count("*").cast("int").alias("folds"), F.sqrt(F.sum("squares") / F.sum("n")).alias("rmse"),
                     (F.sum(F.col("mape") * F.col("n")) / F.sum("n")).alias("mape"), F.avg("r2").alias("r2"))
