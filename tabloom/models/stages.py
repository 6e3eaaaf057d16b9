"""Spark ML stages: standardizer, indicators and network classifier.

They fit, transform, save and load like Spark's own, alone or inside a ``Pipeline``.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param import TypeConverters as To
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
                             MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.encoding import indicator_columns, observed_levels
from ..operators.scaling import ScalerModel, fit_scaler
from .mlp import MLPSpec
from .persistence import read_arrays, write_arrays
from .trainer import TrainConfig, Trainer, score


def _param(name: str, doc: str, converter=None) -> Param:
    return Param(Params._dummy(), name, doc, converter or To.identity)


class _Stage(Params):
    """Sets parameters by keyword; what a subclass declares in ``defaults`` may be left out."""

    defaults: dict = {}

    def __init__(self, **values):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**values)

    def __getitem__(self, name: str):
        return self.getOrDefault(name)


class _Scaling(_Stage):
    inputCols = _param("inputCols", "numeric columns", To.toListString)
    outputCols = _param("outputCols", "columns for the standardized values", To.toListString)
    ddof = _param("ddof", "0 for the population deviation, 1 for the sample deviation", To.toInt)
    defaults = {"ddof": 0}


class StandardizerModel(_Scaling, Model, DefaultParamsReadable, DefaultParamsWritable):
    """Subtracts the mean and divides by the deviation; nulls stay, equal values become 0."""

    means = _param("means", "fitted means; not a number without values", To.toListFloat)
    deviations = _param("deviations", "fitted deviations", To.toListFloat)

    @classmethod
    def of(cls, scaler: ScalerModel, output_cols: list[str], ddof: int = 0) -> "StandardizerModel":
        means, sds = ([math.nan if v is None else v for v in values] for values in (scaler.means, scaler.sds))
        return cls(inputCols=scaler.features, outputCols=output_cols, ddof=ddof, means=means, deviations=sds)

    def _transform(self, df: DataFrame) -> DataFrame:
        means, sds = ([None if math.isnan(v) else v for v in self[name]] for name in ("means", "deviations"))
        scaler = ScalerModel(self["inputCols"], means, sds)
        return df.withColumns({out: scaler.scaled(c, F.col(c))
                               for c, out in zip(self["inputCols"], self["outputCols"])})


class Standardizer(_Scaling, Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits means and deviations in one pass."""

    def _fit(self, df: DataFrame) -> StandardizerModel:
        return StandardizerModel.of(fit_scaler(df, self["inputCols"], self["ddof"]), self["outputCols"], self["ddof"])


class _Flags(_Stage):
    inputCols = _param("inputCols", "categorical columns", To.toListString)
    dropFirst = _param("dropFirst", "leave out each column's lowest level", To.toBoolean)
    defaults = {"dropFirst": True}


class IndicatorsModel(_Flags, Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a 0/1 column ``<column>_<level>`` per level; nulls and other values give all zeros."""

    levels = _param("levels", "per column, its levels in order")

    def _columns(self) -> dict:
        return {name: flag for c, levels in zip(self["inputCols"], self["levels"])
                for name, flag in indicator_columns(c, levels, self["dropFirst"]).items()}

    @property
    def output_cols(self) -> list[str]:
        return list(self._columns())

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self._columns())


class Indicators(_Flags, Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Collects each column's levels, of which there may be up to ``encoding.MAX_LEVELS``."""

    def _fit(self, df: DataFrame) -> IndicatorsModel:
        return IndicatorsModel(inputCols=self["inputCols"], dropFirst=self["dropFirst"],
                               levels=[observed_levels(df, c) for c in self["inputCols"]])


class _Classifying(_Stage):
    inputCols = _param("inputCols", "features; nulls count as 0", To.toListString)
    probabilityCol = _param("probabilityCol", "column for the probability of class 1", To.toString)
    predictionCol = _param("predictionCol", "column for the predicted class", To.toString)
    defaults = {"probabilityCol": "probability", "predictionCol": "prediction"}

    def features(self):
        return F.array(*[F.coalesce(F.col(c).cast("float"), F.lit(0.0).cast("float")) for c in self["inputCols"]])


class _ModelWriter(MLWriter):
    def __init__(self, model: "NetworkClassifierModel"):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        write_arrays(self.sparkSession, f"{path}/state", {"state": self.model.state})


class _ModelReader(MLReader):
    def load(self, path: str) -> "NetworkClassifierModel":
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = NetworkClassifierModel()
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        model.state = read_arrays(self.sparkSession, f"{path}/state")["state"]
        return model


class NetworkClassifierModel(_Classifying, Model, MLReadable, MLWritable):
    """Adds the probability of class 1, and the class: 1 if its output is strictly larger."""

    network = _param("network", "the network's layers and options as JSON", To.toString)
    state: np.ndarray

    def _transform(self, df: DataFrame) -> DataFrame:
        scored = score(df.withColumn("_features", self.features()), MLPSpec.from_json(self["network"]), self.state,
                       x_col="_features", keep=df.columns, out_col="_outputs")
        zero, one = F.col("_outputs")[0], F.col("_outputs")[1]
        return scored.withColumns({
            self["probabilityCol"]: 1 / (1 + F.exp(zero - one)),
            self["predictionCol"]: F.when(one > zero, 1).otherwise(0).cast("int")}).drop("_outputs")

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class NetworkClassifier(_Classifying, Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Trains a network with two outputs by Adam on cross-entropy."""

    idCol = _param("idCol", "unique numbers of the rows, which fix their order", To.toString)
    labelCol = _param("labelCol", "classes 0 and 1", To.toString)
    hidden = _param("hidden", "sizes of the hidden layers", To.toListInt)
    epochs = _param("epochs", "passes over the rows", To.toInt)
    batchSize = _param("batchSize", "rows per step", To.toInt)
    learningRate = _param("learningRate", "rate of the optimizer", To.toFloat)
    balanced = _param("balanced", "weigh classes by n / (2 n_class)", To.toBoolean)
    seed = _param("seed", "seed of first weights and row order", To.toInt)
    defaults = _Classifying.defaults | {"hidden": [20], "epochs": 50, "batchSize": 32, "learningRate": 1e-3,
                                        "balanced": True, "seed": 42}

    def network(self, class_weights: list[float] | None) -> MLPSpec:
        return MLPSpec(dense_dim=len(self["inputCols"]), hidden=list(self["hidden"]), out_dim=2, loss="ce",
                       optimizer="adam", lr=self["learningRate"], class_weights=class_weights)

    def class_weights(self, df: DataFrame) -> list[float]:
        n = {r[0]: r["count"] for r in df.groupBy(self["labelCol"]).count().collect()}
        return [sum(n.values()) / (2 * n[c]) if c in n else 1.0 for c in (0, 1)]

    def rows(self, df: DataFrame, fold: str = "NULL") -> DataFrame:
        return df.select(F.col(self["idCol"]).alias("key"), F.expr(fold).cast("int").alias("fold"),
                         self.features().alias("x"),
                         F.col(self["labelCol"]).cast("double").alias("y"))

    def config(self, **options) -> TrainConfig:
        return TrainConfig(epochs=self["epochs"], batch_size=self["batchSize"], seed=self["seed"], **options)

    def model(self, spec: MLPSpec, state: np.ndarray) -> NetworkClassifierModel:
        model = NetworkClassifierModel(network=spec.to_json(), **{
            name: self[name] for name in ("inputCols", "probabilityCol", "predictionCol")})
        model.state = state
        return model

    def _fit(self, df: DataFrame) -> NetworkClassifierModel:
        spec = self.network(self.class_weights(df) if self["balanced"] else None)
        trainer = Trainer(df.sparkSession, {0: spec}, {0: None}, self.config())
        return self.model(spec, trainer.run(trainer.prepare(self.rows(df))).states[0])
