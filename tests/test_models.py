"""CO2 models: encoding against SQL, the linear fit against numpy least
squares, and the laws every tree and forest fit must obey."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaisense.operators import models
from quaisense.plans import models as plans
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize(
    "job,sql",
    [(plans.category_indexes, plans.CATEGORY_INDEXES_SQL), (plans.category_one_hot, plans.CATEGORY_ONE_HOT_SQL)],
    ids=["category_indexes", "category_one_hot"],
)
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_encoding_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    cols, rows = duck(data_dir, sql)
    assert_same_rows(job(spark, data_dir), cols, rows)


def _frame(df):
    return df.toPandas()


def test_feature_vectors_layout(spark, sf_small):
    idx = plans.category_indexes(spark, sf_small).toPandas()
    widths = idx.groupby("column_name").size().to_dict()
    fv = _frame(plans.feature_vectors(spark, sf_small))
    width = sum(widths.values()) + 4
    assert all(len(f) == width for f in fv.features)
    onehot = _frame(plans.category_one_hot(spark, sf_small))
    first = onehot[(onehot.column_name == "station")].merge(fv, on=["reading_id", "ingested_at"])
    for _, r in first.head(50).iterrows():
        block = r.features[: widths["station"]]
        assert block[r.hot_position] == 1.0 and sum(block) == 1.0


def test_linear_is_least_squares(spark, sf_small):
    fv = _frame(plans.feature_vectors(spark, sf_small))
    x = np.hstack([np.ones((len(fv), 1)), np.array(fv.features.tolist())])
    beta, *_ = np.linalg.lstsq(x, fv.label.values, rcond=None)
    expected = fv[["reading_id", "ingested_at"]].assign(expected=x @ beta)
    got = _frame(plans.co2_linear(spark, sf_small)).merge(expected, on=["reading_id", "ingested_at"])
    assert len(got) == len(fv)
    assert np.abs(got.prediction - got.expected).max() < 1e-6
    assert abs(got.prediction.mean() / got.co2_ppm.mean() - 1) < 1e-9


def test_linear_fit_with_missing_stations(spark):
    """Rows without a station have only the intercept; lines that hang on the station leave the fit exact."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(300):
        station = int(rng.integers(0, 12))
        rows.append((
            i, f"s{station}" if station else None, f"l{station % 3}", str(rng.choice(["rain", "sun"])), "Lundi", "Faible",
            int(rng.integers(0, 24)), *rng.normal(50, 9, 3).tolist(), 300 + 10.0 * station + float(rng.normal()),
        ))
    train = spark.createDataFrame(
        rows,
        "reading_id long, station string, line string, weather string, weekday string, crowding string, "
        "hour int, pm_ugm3 double, noise_db double, humidity_pct double, co2_ppm double",
    )
    spec = models.fit_features(train.where("station is not null"))
    prepared = models.prepare(spec, train)
    x = np.array([r[0].toArray() for r in prepared.select("features").collect()])
    x = np.hstack([np.ones((len(x), 1)), x])
    y = np.array([r[-1] for r in rows])
    expected = x @ np.linalg.lstsq(x, y, rcond=None)[0]
    model = models.fit_linear(spec, prepared)
    got = {r["reading_id"]: r["prediction"] for r in model.transform(train).collect()}
    assert np.abs(np.array([got[i] for i in range(300)]) - expected).max() < 1e-6


def test_tree_laws(spark, sf_small):
    df = _frame(plans.co2_tree(spark, sf_small))
    assert df.prediction.nunique() <= 32
    leaf_means = df.groupby("prediction").co2_ppm.mean()
    assert np.allclose(leaf_means.index.values, leaf_means.values, rtol=1e-9)
    assert abs(df.prediction.mean() - df.co2_ppm.mean()) < 1e-6 * abs(df.co2_ppm.mean())
    assert ((df.prediction - df.co2_ppm) ** 2).mean() < df.co2_ppm.var(ddof=0)


def test_forest_laws(spark, sf_small):
    df = _frame(plans.co2_forest(spark, sf_small))
    assert df.prediction.min() >= df.co2_ppm.min() and df.prediction.max() <= df.co2_ppm.max()
    assert ((df.prediction - df.co2_ppm) ** 2).mean() < df.co2_ppm.var(ddof=0)


def test_fit_metrics_laws(spark, sf_small):
    metrics = {r["model"]: r for r in plans.model_fit_metrics(spark, sf_small).collect()}
    assert set(metrics) == {"LinearRegression", "DecisionTree", "RandomForest"}
    train = plans._train(spark, sf_small)
    crowd = train.groupBy("crowding").agg(F.avg("co2_ppm").alias("m"))
    baseline = (
        train.join(crowd, "crowding").agg(F.sqrt(F.avg((F.col("co2_ppm") - F.col("m")) ** 2))).first()[0]
    )
    assert metrics["LinearRegression"]["rmse"] <= baseline + 1e-9
    for r in metrics.values():
        assert 0 < r["r2"] < 1


def test_holdout_scores(spark, sf_small, scratch_dir):
    df = _frame(plans.co2_holdout_scores(spark, sf_small, f"{scratch_dir}/out"))
    train = _frame(plans._train(spark, sf_small).select("reading_date", "co2_ppm"))
    cutoff = df.reading_date.min()
    dates = sorted(train.reading_date.unique())
    enough = [d for d in dates if (train.reading_date < d).sum() >= 0.8 * len(train)]
    assert cutoff == enough[0]
    assert (df.groupby("model").size() == (train.reading_date >= cutoff).sum()).all() and df.model.nunique() == 3
    seen = train[train.reading_date < cutoff].co2_ppm
    trees = df[df.model != "LinearRegression"].prediction
    assert trees.between(seen.min() - 1e-6, seen.max() + 1e-6).all()
    assert df[df.model == "DecisionTree"].prediction.nunique() <= 32
    errors = _frame(spark.read.parquet(f"{scratch_dir}/out/errors")).set_index("model")
    for name, part in df.groupby("model"):
        assert errors.mae[name] == pytest.approx((part.prediction - part.co2_ppm).abs().mean())


def test_no_holdout_without_a_late_date(spark):
    rows = spark.sql("SELECT DATE'2024-01-01' + CAST(id > 6 AS INT) AS reading_date FROM range(10)")
    assert models.holdout_cutoff(rows) is None
    assert str(models.holdout_cutoff(rows, train_percent=70)) == "2024-01-02"


def test_encodings_need_no_feature_table(spark, sf_small, monkeypatch):
    monkeypatch.setattr(plans, "features", None)
    assert plans.category_one_hot(spark, sf_small).count() == 5 * plans.feature_vectors(spark, sf_small).count()


def test_models_train_without_long_vectors(spark, sf_small):
    spec, table = plans.features(spark, sf_small)
    assert "features" not in table.columns
    assert {f"{c}_idx" for c in spec.labels} <= set(table.columns)


def test_models_are_scored_in_one_pass(spark, sf_small):
    wide = plans.prediction_table(spark, sf_small)
    assert wide.count() == plans._train(spark, sf_small).count()
    assert plans.co2_models(spark, sf_small).count() == 3 * wide.count()
