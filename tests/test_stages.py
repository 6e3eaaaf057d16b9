"""Spark ML stages: saving, reloading and scoring inside a pipeline, and their live use."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from tabloom.models.stages import Indicators, NetworkClassifier, Standardizer
from tabloom.plans import signal as S
from tabloom.plans import signal_model as SM
from tabloom.session import work_path


@pytest.fixture(scope="module")
def readings(spark):
    return spark.range(400).select(
        F.col("id").alias("key"), (F.col("id") % 17).cast("double").alias("level"), F.lit(5.0).alias("same"),
        F.when(F.col("id") % 50 != 0, F.col("id") % 3).alias("kind"),
        (F.col("id") % 17 > 11).cast("long").alias("label"))


def test_a_pipeline_scores_the_same_after_saving(spark, readings):
    pipeline = Pipeline(stages=[
        Standardizer(inputCols=["level", "same"], outputCols=["a", "b"]), Indicators(inputCols=["kind"]),
        NetworkClassifier(inputCols=["a", "b", "kind_1", "kind_2"], idCol="key", labelCol="label", epochs=20,
                          learningRate=0.01)])
    path = work_path(spark, "pipelines")
    pipeline.save(f"{path}/unfitted")
    model = Pipeline.load(f"{path}/unfitted").fit(readings)
    model.save(f"{path}/fitted")
    loaded = PipelineModel.load(f"{path}/fitted")
    want = {r["key"]: r for r in model.transform(readings).collect()}
    got = {r["key"]: r for r in loaded.transform(readings.repartition(7)).collect()}
    assert got == want and [s.uid for s in loaded.stages] == [s.uid for s in model.stages]
    assert sum(r["prediction"] == r["label"] for r in want.values()) > 390
    assert all((r["probability"] > 0.5) == (r["prediction"] == 1) for r in want.values())
    levels = [r["level"] for r in want.values()]
    mean = sum(levels) / len(levels)
    sd = math.sqrt(sum((v - mean) ** 2 for v in levels) / len(levels))
    assert all(math.isclose(r["a"], (r["level"] - mean) / sd, abs_tol=1e-12) and r["b"] == 0 for r in want.values())
    assert {(r["kind"], r["kind_1"], r["kind_2"]) for r in want.values()} == {
        (None, 0, 0), (0, 0, 0), (1, 1, 0), (2, 0, 1)}


def test_the_best_candidate_is_fitted_and_saved(spark, sf_tiny):
    settings, folder = SM.SignalSettings(epochs=6), work_path(spark, "selection")
    rows = SM.select_model(spark, S.read_table(spark, sf_tiny, "signal_readings"), settings, folder).collect()
    n_train = S.signal_stratified_split(spark, sf_tiny).where("split = 'train'").count()
    assert len(rows) == 4 and {r["n"] for r in rows} == {n_train}
    best = [r for r in rows if r["chosen"]]
    assert len(best) == 1 and best[0]["f1"] == max(r["f1"] for r in rows) > 0
    for r in rows:
        total = r["precision"] + r["recall"]
        assert math.isclose(r["f1"], 2 * r["precision"] * r["recall"] / total if total else 0)
    assert SM.load_classifier(spark, folder).stages[-1].state.size > 0
