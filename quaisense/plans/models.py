"""CO2 model jobs: category encoding, feature vectors, three regressors and their fit."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaisense import schema as S
from quaisense.operators import models
from quaisense.plans.exposure import CLEAN_READINGS_SQL, HOUR_SQL
from quaisense.plans.common import clean_readings, source_fingerprint, write_table
from quaisense.session import job_dir
from quaisense.sources.tables import table_path

_TRAIN_SQL = f"SELECT *, {HOUR_SQL} AS hour FROM ({CLEAN_READINGS_SQL}) WHERE {HOUR_SQL} IS NOT NULL"
_STACKED_SQL = " UNION ALL ".join(
    f"SELECT reading_id, ingested_at, '{c}' AS column_name, {c} AS value FROM train"
    for c in ["station", "line", "weather", "weekday", "crowding"]
)
_INDEX_SQL = f"""
train AS ({_TRAIN_SQL}),
stacked AS ({_STACKED_SQL}),
idx AS (
  SELECT column_name, value, count(*) AS rows,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS INTEGER) AS category_index
  FROM stacked GROUP BY column_name, value
)"""
CATEGORY_INDEXES_SQL = f"WITH {_INDEX_SQL} SELECT column_name, value, rows, category_index FROM idx"
CATEGORY_ONE_HOT_SQL = f"""
WITH {_INDEX_SQL},
widths AS (SELECT column_name, CAST(count(*) AS INTEGER) AS width FROM idx GROUP BY column_name)
SELECT s.reading_id, s.ingested_at, s.column_name, w.width, i.category_index AS hot_position
FROM stacked s JOIN idx i USING (column_name, value) JOIN widths w USING (column_name)
"""


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.with_valid_hour(clean_readings(spark, data_dir))


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbering of each categorical column's values by descending frequency."""
    return models.category_indexes(_train(spark, data_dir))


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot slot and block width of every training row's categorical values."""
    return models.one_hot_positions(encoding(spark, data_dir), _train(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vector (as an array) and label of every training row."""
    return _vectors(encoding(spark, data_dir), _train(spark, data_dir))


def _vectors(spec: models.FeatureSpec, train: DataFrame) -> DataFrame:
    return models.feature_vectors(spec, models.numbered(spec, train))


# Of the categories as text, only the station is shown beside predictions.
_UNUSED = [c for c in S.CATEGORY_COLUMNS if c != "station"]

_encodings: dict[tuple[str, str, str], models.FeatureSpec] = {}
_encodings_lock = threading.Lock()


def encoding(spark: SparkSession, data_dir: str) -> models.FeatureSpec:
    """Encoding of the training rows, fitted once per session and source version."""
    src = table_path(data_dir, "air_readings")
    key = (spark.sparkContext.applicationId, src, source_fingerprint(spark, src))
    with _encodings_lock:
        if key not in _encodings:
            _encodings[key] = models.fit_features(_train(spark, data_dir))
    return _encodings[key]


_features: dict[tuple[str, str, str], tuple[models.FeatureSpec, str]] = {}
_features_lock = threading.Lock()


def features(spark: SparkSession, data_dir: str) -> tuple[models.FeatureSpec, DataFrame]:
    """Encoding and feature table (category numbers and numeric features) of the training
    rows, written once per session and source version; every model trains on this table."""
    src = table_path(data_dir, "air_readings")
    key = (spark.sparkContext.applicationId, src, source_fingerprint(spark, src))
    with _features_lock:
        if key not in _features:
            spec = encoding(spark, data_dir)
            path = job_dir(spark, "co2_features")
            write_table(models.numbered(spec, _train(spark, data_dir)).drop(*_UNUSED), path)
            _features[key] = spec, path
    spec, path = _features[key]
    return spec, spark.read.parquet(path)


_linear_models: dict[tuple[str, str, str], models.LinearCO2Model] = {}
_linear_lock = threading.Lock()


def linear_model(spark: SparkSession, data_dir: str) -> models.LinearCO2Model:
    """The least-squares CO2 model of the landing readings, fitted once per
    session and source version (its coefficients are a few hundred numbers)."""
    src = table_path(data_dir, "air_readings")
    key = (spark.sparkContext.applicationId, src, source_fingerprint(spark, src))
    with _linear_lock:
        if key not in _linear_models:
            _linear_models[key] = models.fit_linear(*features(spark, data_dir))
    return _linear_models[key]


def _predictions(scored: DataFrame) -> DataFrame:
    return scored.select("reading_id", "ingested_at", models.LABEL, "prediction")


def co2_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares CO2 predictions for the training rows."""
    prepared = features(spark, data_dir)[1]
    return _predictions(prepared.withColumn("prediction", linear_model(spark, data_dir).prediction()))


def co2_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5 regression tree CO2 predictions for the training rows."""
    spec, prepared = features(spark, data_dir)
    return _predictions(models.fit_tree(spec, prepared).transform(prepared))


def co2_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-tree random forest CO2 predictions for the training rows."""
    spec, prepared = features(spark, data_dir)
    return _predictions(models.fit_forest(spec, prepared).transform(prepared))


_SCORED = ["reading_id", "ingested_at", "station", "time_text", models.LABEL]
_reports: dict[tuple[str, str, str], str] = {}
_reports_lock = threading.Lock()


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three models' in-sample predictions, a column for each, trained and written
    once per session and source version; later jobs (fit metrics, the batch report)
    read the written table instead of training again."""
    src = table_path(data_dir, "air_readings")
    key = (spark.sparkContext.applicationId, src, source_fingerprint(spark, src))
    with _reports_lock:
        if key not in _reports:
            spec, prepared = features(spark, data_dir)
            scored = models.score_models(spec, prepared, prepared)
            path = job_dir(spark, "co2_models")
            write_table(scored.select(*_SCORED, *S.MODEL_NAMES), path)
            _reports[key] = path
    return spark.read.parquet(_reports[key])


def co2_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three models' predictions for every training row (features prepared once)."""
    return models.prediction_report(prediction_table(spark, data_dir), _SCORED)


def model_fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample RMSE and R squared per model."""
    return models.fit_metrics(co2_models(spark, data_dir)).orderBy(F.col("model"))


def co2_holdout_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The three regressors tested on readings they have not seen.

    Trains on the earlier dates, about 80 % of the rows, and predicts the
    later ones.  Writes ``predictions``, which is returned, and ``errors``
    (RMSE and mean absolute error per model) below ``out_dir`` (default: a
    fresh folder below the shared folder).  Without a date late enough both
    are empty.
    """
    out = out_dir or job_dir(spark, "co2_holdout")
    columns = ["reading_id", "ingested_at", "reading_date", models.LABEL]
    rows = _train(spark, data_dir)
    cutoff = models.holdout_cutoff(rows)
    if cutoff is None:
        none = rows.where(F.lit(False)).select(F.lit("").alias("model"), *columns, F.lit(0.0).alias("prediction"))
        write_table(none, f"{out}/predictions")
    else:
        train = rows.where(F.col("reading_date") < F.lit(cutoff))
        spec = models.fit_features(train)
        write_table(models.numbered(spec, rows).drop(*S.CATEGORY_COLUMNS), f"{out}/features")
        prepared = spark.read.parquet(f"{out}/features")
        earlier = F.col("reading_date") < F.lit(cutoff)
        scored = models.score_models(spec, prepared.where(earlier), prepared.where(~earlier))
        write_table(models.prediction_report(scored, columns), f"{out}/predictions")
    report = spark.read.parquet(f"{out}/predictions")
    write_table(models.holdout_errors(report), f"{out}/errors")
    return report
