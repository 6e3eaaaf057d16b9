"""Signal classifier: cross-validation, final fit, test predictions and metrics.

The classifier has one hidden layer of 20 ReLU units and two logits, trained with
class-weighted cross-entropy (weights fitted once on the whole training part) by Adam.
Missing standardized measurements enter the network as 0, the fitted mean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models.persistence import latest_complete, mark_complete, new_version
from ..models.stages import IndicatorsModel, NetworkClassifier, StandardizerModel
from ..models.trainer import Trainer
from ..operators.metrics import binary_metrics, cv_summary_all
from ..operators.ranking import hash_rank
from ..operators.splits import shuffled_kfold
from ..session import published_path
from ..sources.tables import read_table
from . import signal as S
from .common import fingerprint, materialize, progress_path, report

HIDDEN = 20
EPOCHS = 50
LEARNING_RATE = 1e-3


@dataclass
class SignalSettings:
    epochs: int = EPOCHS
    batch_size: int = S.BATCH_SIZE
    lr: float = LEARNING_RATE
    hidden: int = HIDDEN
    seed: int = S.SEED
    folds: int = S.N_FOLDS
    rows_per_shard: int = 1 << 18


@dataclass
class SignalRun:
    history: DataFrame        # fold, epoch, train_loss, val_loss, train_acc, val_acc
    rollup: DataFrame         # epoch, rollup_loss, train_loss of the final fit
    predictions: DataFrame    # reading_id, ispoor, p_poor, predicted
    metrics: DataFrame        # n, accuracy, precision, recall, f1


_RUNS: dict = {}


@dataclass
class TrainingData:
    """The two parts of the refined readings, and the fitted stages that make their features."""

    features: PipelineModel
    classifier: NetworkClassifier
    train: DataFrame   # with features and fold
    test: DataFrame


def training_data(refined: DataFrame, st: SignalSettings) -> TrainingData:
    flags = IndicatorsModel(inputCols=S.CATEGORIES, levels=list(S.category_levels().values()))
    scaled = [f"{c}_scaled" for c in S.MEASUREMENTS]
    features = PipelineModel([StandardizerModel.of(S.fit_signal_scaler(refined), scaled), flags])
    classifier = NetworkClassifier(
        inputCols=scaled + flags.output_cols, idCol="reading_id", labelCol="ispoor", hidden=[st.hidden],
        epochs=st.epochs, batchSize=st.batch_size, learningRate=st.lr, seed=st.seed,
        probabilityCol="p_poor", predictionCol="predicted")
    split, _, _ = S.split_refined(refined, st.seed)
    data = materialize(features.transform(refined).join(split.select("reading_id", "split"), "reading_id"))
    train = materialize(shuffled_kfold(data.filter(F.col("split") == "train"), "reading_id", st.folds, st.seed))
    return TrainingData(features, classifier, train, data.filter(F.col("split") == "test"))


def save_classifier(model: PipelineModel, folder: str) -> PipelineModel:
    """Save to a new version below ``folder``, which counts once it is complete."""
    version = new_version(folder)
    model.save(f"{version}/model")
    mark_complete(SparkSession.active(), version)
    return model


def load_classifier(spark: SparkSession, folder: str) -> PipelineModel | None:
    version = latest_complete(spark, folder)
    return PipelineModel.load(f"{version}/model") if version else None


def run_signal_job(spark: SparkSession, readings: DataFrame, settings: SignalSettings,
                   refined_path: str, model_folder: str | None = None) -> SignalRun:
    """Refine, publish, featurize, split, cross-validate, refit and score the test part.

    The classifier and its features are saved in ``model_folder`` if that holds none.
    """
    refined = materialize(S.publish_refined(spark, readings, refined_path))
    report("signal label counts", S.label_counts(refined))
    data = training_data(refined, settings)
    spec = data.classifier.network(data.classifier.class_weights(data.train))

    # models 0..k-1 are the cross-validation folds (model f learns from the others and is
    # evaluated on fold f); model k is the final fit on the whole training part
    k = settings.folds
    trainer = Trainer(spark, dict.fromkeys(range(k + 1), spec), {**{f: f for f in range(k)}, k: None},
                      data.classifier.config(rows_per_shard=settings.rows_per_shard))
    state = trainer.run(trainer.prepare(data.classifier.rows(data.train, "fold")))
    hist = [(h["model"], h["epoch"], h["train_loss"], h["val_loss"], h["train_acc"],
             h["val_acc"]) for h in state.history if h["model"] < k]
    history = spark.createDataFrame(hist, "fold int, epoch int, train_loss double, "
                                    "val_loss double, train_acc double, val_acc double")
    rollup = spark.createDataFrame(
        [(h["epoch"], h["rollup_loss"], h["train_loss"]) for h in state.history
         if h["model"] == k], "epoch int, rollup_loss double, train_loss double")

    network = data.classifier.model(spec, state.states[k])
    if model_folder is not None and latest_complete(spark, model_folder) is None:
        save_classifier(PipelineModel([*data.features.stages, network]), model_folder)
    predictions = materialize(network.transform(data.test).select("reading_id", "ispoor", "p_poor", "predicted"))
    metrics = binary_metrics(predictions, "ispoor", "predicted").select(
        "n", "accuracy", "precision", "recall", "f1")
    report("signal test metrics", metrics)
    return SignalRun(materialize(history), materialize(rollup), predictions, metrics)


def signal_run(spark: SparkSession, data_dir: str,
               settings: SignalSettings | None = None) -> SignalRun:
    """Run the whole job once per session and set of readings; later calls reuse it."""
    settings = settings or SignalSettings()
    readings = read_table(spark, data_dir, "signal_readings")
    key = (spark.sparkContext.applicationId, fingerprint(readings), repr(settings))
    if key not in _RUNS:
        _RUNS[key] = run_signal_job(
            spark, readings, settings, published_path(spark, "signal-job-refined", data_dir),
            progress_path(spark, data_dir, "signal_readings", "signal-classifier"))
    return _RUNS[key]


def saved_classifier(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The classifier saved for the readings of a folder, with its features; trained when there is none."""
    folder = progress_path(spark, data_dir, "signal_readings", "signal-classifier")
    model = load_classifier(spark, folder)
    if model is None:
        run_signal_job(spark, read_table(spark, data_dir, "signal_readings"), SignalSettings(),
                       published_path(spark, "signal-job-refined", data_dir), folder)
        model = load_classifier(spark, folder)
    return model


CANDIDATES = [(weighted, rate) for weighted in (True, False) for rate in (0.001, 0.01)]


def select_model(spark: SparkSession, readings: DataFrame, settings: SignalSettings,
                 model_folder: str) -> DataFrame:
    """Compare the candidates by the F1 of the poor class over the labels of all folds together.

    All candidates' folds train in one job.  The best one, of equal ones the first, is then
    fitted on the whole training part and saved in ``model_folder``.
    """
    data = training_data(materialize(S.refine(readings)), settings)
    weights, k = data.classifier.class_weights(data.train), settings.folds
    specs = {}
    for c, (weighted, rate) in enumerate(CANDIDATES):
        spec = data.classifier.copy({data.classifier.learningRate: rate}).network(weights if weighted else None)
        specs.update((c * k + f, spec) for f in range(k))
    trainer = Trainer(spark, specs, {m: m % k for m in specs},
                      data.classifier.config(rows_per_shard=settings.rows_per_shard))
    history = trainer.run(trainer.prepare(data.classifier.rows(data.train, "fold"))).history

    rows = []
    for c, (weighted, rate) in enumerate(CANDIDATES):
        last = [h for h in history if h["model"] // k == c and h["epoch"] == settings.epochs]
        poor, predicted, both = (sum(h["val_ones"][i] for h in last) for i in range(3))
        precision, recall = both / predicted if predicted else 0.0, both / poor if poor else 0.0
        f1 = 2 * precision * recall / (precision + recall) if both else 0.0
        rows.append((weighted, rate, sum(h["n_val"] for h in last), precision, recall, f1))
    best = max(range(len(rows)), key=lambda i: (rows[i][-1], -i))
    chosen = data.classifier.copy({data.classifier.learningRate: rows[best][1], data.classifier.balanced: rows[best][0]})
    save_classifier(PipelineModel([*data.features.stages, chosen.fit(data.train)]), model_folder)
    return spark.createDataFrame(
        [(*r, i == best) for i, r in enumerate(rows)], "weighted boolean, learning_rate double, n long, "
        "precision double, recall double, f1 double, chosen boolean")


def signal_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_model(spark, read_table(spark, data_dir, "signal_readings"), SignalSettings(),
                        published_path(spark, "signal-selected-classifier", data_dir))


def signal_poor_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_run(spark, data_dir).predictions


def signal_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_run(spark, data_dir).history


def signal_cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cv_summary_all(signal_run(spark, data_dir).history,
                          ["train_loss", "val_loss", "train_acc", "val_acc"])


def signal_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_run(spark, data_dir).metrics


def signal_epoch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per epoch of the final fit: batch losses (class-weighted mean within each batch)
    averaged by batch row counts, next to the batch-free weighted loss after the epoch."""
    return signal_run(spark, data_dir).rollup


def signal_prediction_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows of the test set: a dense index in a seeded order of reading_id."""
    pred = signal_run(spark, data_dir).predictions
    ranked = hash_rank(pred, "reading_id", (S.SEED, "series"), rank_col="sample_index")
    return ranked.select(F.col("sample_index").cast("long"), "reading_id",
                         F.col("ispoor").alias("label"), F.col("predicted").alias("prediction"))


def signal_rule_vs_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold rule and the classifier scored on the same held-out readings.

    One row per method ('rule', 'model'): n, accuracy, precision, recall, F1 for the
    poor class, so the learned model can be judged against the simple rule.
    """
    pred = signal_run(spark, data_dir).predictions
    refined = S.refine(read_table(spark, data_dir, "signal_readings"))
    rows = pred.join(refined.select("reading_id", *S.MEASUREMENTS), "reading_id").withColumn(
        "rule", S.rule_prediction())
    model = binary_metrics(rows, "ispoor", "predicted").withColumn("method", F.lit("model"))
    rule = binary_metrics(rows, "ispoor", "rule").withColumn("method", F.lit("rule"))
    cols = ["method", "n", "accuracy", "precision", "recall", "f1"]
    return rule.select(*cols).unionByName(model.select(*cols))
