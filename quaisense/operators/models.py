"""CO2 regression on reading features: a linear model, a tree and a forest.

Training rows are the landing readings kept once per copy, complete (no
null, no NaN) and with a valid hour.  Features are five one-hot blocks
(station, line, weather, weekday, crowding) followed by hour, particles,
noise and humidity, unscaled.

Category numbers are computed as a DataFrame aggregate - per column, values
by descending row count, ties by code point - and handed to MLlib as fixed
label arrays, so the numbering does not depend on library tie rules.  Each
one-hot block has k slots for k training values; an unseen or null value
scores as an all-zero block.

The three regressors share one table of category numbers and numeric features;
none of them needs the long vectors.  The
one-hot blocks each sum to one (and rare values can repeat another column),
so the linear design is singular; iterative solvers then stop short of the
least-squares fit.  The linear model is therefore solved exactly from the
covariance of the features, which the tasks sum up (see :func:`fit_linear`).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler, VectorSlicer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaisense import schema as S
from quaisense.functions.columns import hour_of_day
from quaisense.operators import trees

NUMERIC_FEATURES = ["hour", "pm_ugm3", "noise_db", "humidity_pct"]
LABEL = "co2_ppm"
FOREST_TREES = 50


def with_valid_hour(cleaned: DataFrame) -> DataFrame:
    """Cleaned readings with a valid hour, as an ``hour`` column: the rows models train on."""
    return cleaned.withColumn("hour", hour_of_day("time_text")).where(F.col("hour").isNotNull())


def category_indexes(train: DataFrame, columns: list[str] = S.CATEGORY_COLUMNS) -> DataFrame:
    """``(column_name, value, rows, category_index)``: per column, values
    numbered 0..k-1 by descending training rows, ties by code point."""
    stacked = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("e")
    ).select("e.column_name", "e.value")
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.withColumn("category_index", (F.row_number().over(w) - 1).cast("int"))


@dataclass
class FeatureSpec:
    """Fitted encoding: label arrays per categorical column and the pipeline."""

    labels: dict[str, list[str]]
    pipeline: PipelineModel

    @property
    def widths(self) -> dict[str, int]:
        return {c: len(v) for c, v in self.labels.items()}

    @property
    def width(self) -> int:
        return sum(self.widths.values()) + len(NUMERIC_FEATURES)


def fit_features(train: DataFrame, columns: list[str] = S.CATEGORY_COLUMNS) -> FeatureSpec:
    """Fit the encoding on the training rows.

    Only the label arrays (one entry per distinct category value) reach the
    driver, as with any MLlib indexer.
    """
    idx = category_indexes(train, columns)
    collected = idx.select("column_name", "value", "category_index").collect()
    labels = {c: [] for c in columns}
    for r in sorted(collected, key=lambda r: (r["column_name"], r["category_index"])):
        labels[r["column_name"]].append(r["value"])
    # One single-column model per column: the multi-column form pads shorter
    # label arrays with nulls in its output metadata.
    indexers = [
        StringIndexerModel.from_labels(labels[c], inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
        for c in columns
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in columns],
        outputCols=[f"{c}_vec" for c in columns],
        dropLast=True,
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in columns] + NUMERIC_FEATURES, outputCol="_features_raw", handleInvalid="error"
    )
    # With "keep", each encoded block has k + 1 slots, the last one for unseen
    # values; slicing it away leaves k slots and an all-zero unseen block.
    keep, pos = [], 0
    for c in columns:
        k = len(labels[c])
        keep += list(range(pos, pos + k))
        pos += k + 1
    keep += list(range(pos, pos + len(NUMERIC_FEATURES)))
    slicer = VectorSlicer(inputCol="_features_raw", outputCol="features", indices=keep)
    pipeline = Pipeline(stages=[*indexers, encoder, assembler, slicer]).fit(train)
    return FeatureSpec(labels=labels, pipeline=pipeline)


def prepare(spec: FeatureSpec, rows: DataFrame) -> DataFrame:
    """``rows`` with their category numbers and ``features``; the vectors in between are not kept."""
    return spec.pipeline.transform(rows).drop("_features_raw", *[f"{c}_vec" for c in spec.labels])


def numbered(spec: FeatureSpec, rows: DataFrame) -> DataFrame:
    """``rows`` with their category numbers ``*_idx``; unseen and null values have the number after the last."""
    return PipelineModel(spec.pipeline.stages[: len(spec.labels)]).transform(rows)


def feature_vectors(spec: FeatureSpec, rows: DataFrame) -> DataFrame:
    """``(reading_id, ingested_at, features array<double>, label)`` of :func:`numbered` rows."""
    zero, blocks = F.lit(0.0), []
    for c, k in spec.widths.items():
        at = F.col(f"{c}_idx").cast("int")
        blocks += [F.array_repeat(zero, at), F.array_repeat(F.lit(1.0), F.when(at < k, 1).otherwise(0)), F.array_repeat(zero, k - 1 - at)]
    numbers = F.array(*[F.col(c).cast("double") for c in NUMERIC_FEATURES])
    return rows.select("reading_id", "ingested_at", F.concat(*blocks, numbers).alias("features"), F.col(LABEL).alias("label"))


def one_hot_positions(spec: FeatureSpec, train: DataFrame) -> DataFrame:
    """Per training row and categorical column: block width and hot slot."""
    indexed = numbered(spec, train)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(spec.widths[c]).cast("int").alias("width"),
            F.col(f"{c}_idx").cast("int").alias("hot_position"),
        )
        for c in spec.labels
    ]
    return indexed.select("reading_id", "ingested_at", F.explode(F.array(*entries)).alias("e")).select(
        "reading_id", "ingested_at", "e.column_name", "e.width", "e.hot_position"
    )


@dataclass
class LinearCO2Model:
    """Least-squares CO2 model: intercept, one coefficient per one-hot slot
    (an unseen or null category contributes 0) and one per numeric feature."""

    spec: FeatureSpec
    intercept: float
    block_coefficients: dict[str, list[float]]
    numeric_coefficients: list[float]

    def prediction(self) -> Column:
        """Prediction as a column expression over the ``*_idx`` and numeric columns."""
        expr = F.lit(self.intercept)
        for c, coefs in self.block_coefficients.items():
            table = F.array(*[F.lit(float(v)) for v in [*coefs, 0.0]])
            expr = expr + F.element_at(table, (F.col(f"{c}_idx").cast("int") + 1))
        for name, coef in zip(NUMERIC_FEATURES, self.numeric_coefficients):
            expr = expr + F.lit(float(coef)) * F.col(name)
        return expr

    def transform(self, rows: DataFrame) -> DataFrame:
        """Score rows (batch or streaming) with ``prediction``."""
        return numbered(self.spec, rows).withColumn("prediction", self.prediction())

    def _indexers(self) -> PipelineModel:
        return PipelineModel(self.spec.pipeline.stages[: len(self.spec.labels)])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model below ``path``, a new folder."""
        rows = [("intercept", 0, self.intercept)]
        rows += [(c, i, v) for c, block in self.block_coefficients.items() for i, v in enumerate(block)]
        rows += [(c, 0, v) for c, v in zip(NUMERIC_FEATURES, self.numeric_coefficients)]
        spark.createDataFrame(rows, "feature string, position int, coefficient double").coalesce(1).write.parquet(f"{path}/coefficients")
        self._indexers().save(f"{path}/categories")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearCO2Model:
        """The model that :meth:`save` wrote; it scores, but has no feature pipeline to train with."""
        indexers = PipelineModel.load(f"{path}/categories")
        labels = {stage.getInputCol(): list(stage.labels) for stage in indexers.stages}
        found: dict[str, list[float]] = {}
        for r in spark.read.parquet(f"{path}/coefficients").orderBy("feature", "position").collect():
            found.setdefault(r["feature"], []).append(r["coefficient"])
        return cls(
            spec=FeatureSpec(labels=labels, pipeline=indexers),
            intercept=found["intercept"][0],
            block_coefficients={c: found.get(c, []) for c in labels},
            numeric_coefficients=[found[c][0] for c in NUMERIC_FEATURES],
        )


def scoreable(readings: DataFrame) -> DataFrame:
    """Readings whose hour and four numeric features are present and not NaN, with the ``hour``."""
    rows = with_valid_hour(readings)
    for c in NUMERIC_FEATURES[1:]:
        rows = rows.where(F.col(c).isNotNull() & ~F.isnan(c))
    return rows


def fit_linear(spec: FeatureSpec, rows: DataFrame, rcond: float = 1e-10) -> LinearCO2Model:
    """Exact least squares with an intercept and no penalty, fitted to :func:`numbered` rows.

    The widest one-hot block, the stations, is eliminated first: all other
    columns and the label are taken as differences from their means over the
    rows of the same station, which leaves the fit of the others unchanged.
    The rows are read twice, for these means and for the products of the
    differences.  Tasks add both up and hand over their sums alone, so no row
    is shuffled.  The driver receives one matrix as wide as the other columns
    and a line of means per station, and solves the standardised normal
    equations.  Each station's own coefficient follows from its means.

    The one-hot blocks make the design singular, so the minimum-norm solution
    is taken; its fitted values are the unique least-squares fit.  The
    intercept is that of training rows without a station, or the average over
    all rows if there are none, so an unseen station scores as an average one.
    """
    block = max(spec.widths, key=spec.widths.get)
    places, at = {}, 0
    for c, k in spec.widths.items():
        places[c] = range(at, at + k)
        at += k
    others = [i for i in range(spec.width) if i not in places[block]]
    groups = spec.widths[block] + 1
    widths = {c: k for c, k in spec.widths.items() if c != block}
    used = rows.select(*[F.col(f"{c}_idx").cast("int").alias(c) for c in spec.widths], *NUMERIC_FEATURES, LABEL)

    def design(part: pd.DataFrame) -> np.ndarray:
        """The other columns and the label."""
        out, begin = np.zeros((len(part), len(others) + 1)), 0
        for c, k in widths.items():
            known = np.flatnonzero(part[c] < k)
            out[known, begin + part[c].to_numpy()[known]] = 1.0
            begin += k
        out[:, begin:] = part[[*NUMERIC_FEATURES, LABEL]].to_numpy(float)
        return out

    def station_sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total = np.zeros(groups), np.zeros((groups, len(others) + 1))
        for part in parts:
            own, order = part[block].to_numpy(), np.argsort(part[block].to_numpy(), kind="stable")
            found, begin = np.unique(own[order], return_index=True)
            n += np.bincount(own, minlength=len(n))
            total[found] += np.add.reduceat(design(part)[order], begin)
        seen = np.flatnonzero(n)
        yield pd.DataFrame({"category": seen, "rows": n[seen], "total": list(total[seen])})

    summed = used.mapInPandas(station_sums, "category int, rows double, total array<double>")
    summed = summed.select("category", "rows", F.posexplode("total").alias("at", "total"))
    summed = summed.groupBy("category", "at").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total")).toPandas()
    counts, means = np.zeros(groups), np.zeros((groups, len(others) + 1))
    counts[summed["category"]] = summed["rows"]
    means[summed["category"], summed["at"]] = summed["total"] / summed["rows"]

    def products(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(others) + 1, len(others) + 1))
        for part in parts:
            within = design(part) - means[part[block]]
            total += within.T @ within
        yield pd.DataFrame({"at": np.arange(total.size), "total": total.ravel()})

    found = used.mapInPandas(products, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).toPandas()
    spread = np.zeros((len(others) + 1) ** 2)
    spread[found["at"]] = found["total"]
    spread = spread.reshape(len(others) + 1, -1)
    sd = np.sqrt(np.diag(spread))
    corr = spread / np.where(sd > 0, sd, 1.0) / np.where(sd > 0, sd, 1.0)[:, None]
    p = len(others)
    live = sd[:p] > 1e-12 * sd[:p].max()
    beta = np.zeros(spec.width)
    if sd[p] > 0 and live.any():
        gamma, *_ = np.linalg.lstsq(corr[:p, :p][np.ix_(live, live)], corr[:p, p][live], rcond=rcond)
        beta[np.array(others)[live]] = gamma * sd[p] / sd[:p][live]

    # What the other columns leave of the label, on average, in each category.
    effects = means @ np.r_[-beta[others], 1.0]
    intercept = effects[-1] if counts[-1] else float(np.average(effects, weights=counts))
    beta[list(places[block])] = np.where(counts[:-1] > 0, effects[:-1] - intercept, 0.0)
    return LinearCO2Model(
        spec=spec,
        intercept=float(intercept),
        block_coefficients={c: [float(v) for v in beta[list(own)]] for c, own in places.items()},
        numeric_coefficients=[float(v) for v in beta[at:]],
    )


def fit_tree(spec: FeatureSpec, prepared: DataFrame, seed: int = 42) -> trees.Forest:
    return _grow(spec, prepared, seed, [1])[0]


def fit_forest(spec: FeatureSpec, prepared: DataFrame, seed: int = 42, num_trees: int = FOREST_TREES) -> trees.Forest:
    return _grow(spec, prepared, seed, [num_trees])[0]


def _grow(spec: FeatureSpec, prepared: DataFrame, seed: int, sizes: list[int]) -> list[trees.Forest]:
    categories = {f"{c}_idx": k for c, k in spec.widths.items()}
    return trees.grow_all(prepared, categories, NUMERIC_FEATURES, LABEL, sizes=sizes, depth=5, bins=32, seed=seed)


def score_models(spec: FeatureSpec, train: DataFrame, rows: DataFrame, seed: int = 42) -> DataFrame:
    """Fit the three regressors to ``train`` and score ``rows``, one column per model; both are numbered.

    ``train`` is read several times, so pass a written or persisted table.  The tree
    and the forest, those of :func:`fit_tree` and :func:`fit_forest`, grow together.
    """
    scored = rows.withColumn("LinearRegression", fit_linear(spec, train).prediction())
    for name, grown in zip(("DecisionTree", "RandomForest"), _grow(spec, train, seed, [1, FOREST_TREES])):
        scored = grown.transform(scored, name)
    return scored


def prediction_report(scored: DataFrame, columns: list[str]) -> DataFrame:
    """``model``, the given columns and ``prediction``: a row for every model and scored row."""
    each = F.array(*[F.struct(F.lit(name).alias("model"), F.col(name).alias("prediction")) for name in S.MODEL_NAMES])
    return scored.select(*columns, F.explode(each).alias("_each")).select("_each.model", *columns, "_each.prediction")


def holdout_cutoff(rows: DataFrame, train_percent: int = 80) -> date | None:
    """The earliest reading date with ``train_percent`` % of the rows dated
    before it; None if there is none.  The window runs over one row per date."""
    daily = rows.groupBy("reading_date").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("reading_date").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("reading_date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = daily.select("reading_date", F.sum("n").over(earlier).alias("before"), F.sum("n").over(every).alias("total"))
    return counted.where(F.col("before") * 100 >= F.col("total") * train_percent).agg(F.min("reading_date")).first()[0]


def holdout_errors(report: DataFrame) -> DataFrame:
    """Root mean squared and mean absolute error per model (``model, rows, rmse, mae``)."""
    miss = F.col("prediction") - F.col(LABEL)
    return report.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(miss * miss)).alias("rmse"), F.avg(F.abs(miss)).alias("mae")
    )


def fit_metrics(report: DataFrame) -> DataFrame:
    """In-sample RMSE and R squared per model (``model, rows, rmse, r2``)."""
    stats = report.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("prediction") - F.col(LABEL)) ** 2).alias("sse"),
        F.avg(LABEL).alias("mean"),
        F.var_pop(LABEL).alias("var"),
    )
    return stats.select(
        "model",
        "rows",
        F.sqrt(F.col("sse") / F.col("rows")).alias("rmse"),
        (F.lit(1.0) - F.col("sse") / (F.col("var") * F.col("rows"))).alias("r2"),
    )
