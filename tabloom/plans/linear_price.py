"""Equipment prices from a robust linear model.

The logarithm of the price is a linear function of the eighteen numeric features and of
indicators for the main attribute and the attribute combination, fitted with a Huber loss.
A combination that no sale had gets no indicator, so its price rests on the other inputs.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models import persistence as P
from ..operators.metrics import huber_loss
from ..session import stable_path, work_path
from ..sources.tables import read_table
from . import equipment as E
from .common import fingerprint, log, materialize

CATEGORIES = ["main_attrs", "combo_key"]
PENALTY = 0.01
ROWS_PER_PART = 250_000


def model_rows(rows: DataFrame, *keep: str) -> DataFrame:
    """The model's inputs; a missing number counts as 0."""
    numbers = [F.coalesce(c, F.lit(0.0)).alias(name) for name, c in E.numeric_features(rows).items()]
    return rows.select(*keep, *CATEGORIES, *numbers)


def model_features(rows: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """The fitted steps from the inputs to ``features``, and the stored ``(label, features)``.

    The regression passes over these a hundred times.  They are stored without a description of
    each feature, as every task would have to read the names of all combinations.
    """
    indexes, flags = ([f"{c}_{kind}" for c in CATEGORIES] for kind in ("index", "flags"))
    steps = Pipeline(stages=[
        # an unseen name gets the last index, which the encoder leaves without an indicator
        StringIndexer(inputCols=CATEGORIES, outputCols=indexes, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexes, outputCols=flags),
        VectorAssembler(inputCols=E.NUMERIC_FEATURES, outputCol="numbers"),
        StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True),
        VectorAssembler(inputCols=["scaled", *flags], outputCol="features")]).fit(rows)
    return steps, materialize(steps.transform(rows).select("label", "features").withMetadata("features", {}))


def _fit(rows: DataFrame, penalty: float) -> PipelineModel:
    steps, features = model_features(rows)
    prices = LinearRegression(loss="huber", regParam=penalty, maxIter=100, tol=1e-4).fit(features)
    return PipelineModel([*steps.stages, prices])


def fit_prices(rows: DataFrame, penalty: float = PENALTY) -> tuple[PipelineModel, dict]:
    """The model fitted on all ``rows``, and the error of one fitted without the held-out sales.

    ``rows`` are ``model_rows`` with ``sale_id`` and ``label``.
    """
    split, parts = E.split_sales(rows), math.ceil(rows.count() / ROWS_PER_PART)
    if parts > 1:
        # few tasks would do for a single pass, but not for a hundred
        split = split.repartition(max(parts, rows.sparkSession.sparkContext.defaultParallelism))
    split = materialize(split)
    trial = _fit(split.where("split = 'train'"), penalty)
    held_out = trial.transform(split.where("split = 'validation'"))
    loss = held_out.agg(F.avg(huber_loss(F.col("label") - F.col("prediction")))).first()[0]
    baseline = E.huber_baseline(rows).first()["huber"]
    return _fit(rows, penalty), {"validation_huber": loss, "baseline_huber": baseline}


def fit_or_load_prices(rows: DataFrame, folder: str, penalty: float = PENALTY
                       ) -> tuple[PipelineModel, dict, bool]:
    """Model, errors, and whether they were loaded; other sales or settings get a new model."""
    spark = rows.sparkSession
    path = f"{folder}/{fingerprint(rows)}-{penalty}"
    version = P.latest_complete(spark, path)
    if version:
        return PipelineModel.load(f"{version}/model"), P.read_json(spark, f"{version}/errors"), True
    model, errors = fit_prices(rows, penalty)
    version = P.new_version(path)
    model.write().save(f"{version}/model")
    P.write_json(spark, f"{version}/errors", errors)
    P.mark_complete(spark, version)
    return model, errors, False


def priced_requests(model: PipelineModel, requests: DataFrame, encoders: E.Encoders) -> DataFrame:
    """``(request_id, status, price)`` for every request.

    ``bad_date`` and ``undeclared`` requests get no price; ``unseen`` ones have an attribute
    or a combination that no sale had, and are priced without it.
    """
    coded = encoders.encode(E.date_parts(requests)).withColumn(
        "unusable", F.when(F.col("pay_ts").isNull(), "bad_date")
        .when(F.col("main_code").isNull() | F.col("combo_code").isNull(), "undeclared"))
    found = model.transform(model_rows(coded, "request_id", "unusable"))
    unseen = F.lit(False)
    for name, labels in zip(CATEGORIES, model.stages[0].labelsArray):
        unseen = unseen | (F.col(f"{name}_index") == len(labels))
    status = F.coalesce("unusable", F.when(unseen, "unseen").otherwise("ok"))
    price = F.when(F.col("unusable").isNull(), F.expm1("prediction"))
    return found.select("request_id", status.alias("status"), price.alias("price"))


def equip_linear_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the crawled sales, or load the model of the same sales, and price every request."""
    sales = E.valid_sales(spark, data_dir).withColumn("label", F.log1p("price"))
    rows = materialize(model_rows(sales, "sale_id", "label"))
    model, errors, _ = fit_or_load_prices(rows, stable_path(spark, "linear-price"))
    log.info("Huber loss of log prices: %s", errors)
    priced = priced_requests(model, read_table(spark, data_dir, "price_requests"),
                             E.Encoders(read_table(spark, data_dir, "attr_ranges")))
    path = work_path(spark, "linear-prices")
    priced.write.parquet(path)
    return spark.read.parquet(path)
