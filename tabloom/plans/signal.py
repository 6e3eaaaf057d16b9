"""Radio signal quality job: refine logged readings, build features, split, classify.

Readings are logged with re-sent copies (same ``reading_id``) and many readings share a
measurement key ``(rsrp, rsrq, snr, rat, CID)``.  The refined table keeps one reading
per key, the first logged one, and everything downstream (scaling, splits, folds,
class weights, the classifier) works on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.dedupe import dedupe_first
from ..operators.encoding import indicator_columns
from ..operators.metrics import binary_logit_loss, binary_metrics
from ..operators.scaling import ScalerModel, fit_scaler, moments_frame
from ..operators.splits import assign_batches, shuffled_kfold, stratified_split
from ..session import published_path
from ..sources.tables import SIGNAL_READINGS, read_table
from ..sources.text_io import read_csv, write_csv
from .common import materialize, report

KEY = ["rsrp", "rsrq", "snr", "rat", "CID"]
MEASUREMENTS = ["rsrp", "rsrq", "snr"]
CATEGORIES = ["rat", "CID"]
REFINED_COLUMNS = ["reading_id", *KEY, "ispoor"]
SEED = 42
TEST_SHARE = 0.2
N_FOLDS = 5
BATCH_SIZE = 32

REFINED_SCHEMA = SIGNAL_READINGS.__class__(
    [f for f in SIGNAL_READINGS.fields if f.name in REFINED_COLUMNS])


# ----------------------------------------------------------------------------- refine

def refine(readings: DataFrame) -> DataFrame:
    """One reading per measurement key (null equals null): the smallest ``reading_id``.

    Re-sent copies share a ``reading_id`` and are whole-row copies, so they collapse in
    the same aggregate.
    """
    return dedupe_first(readings, KEY, "reading_id", REFINED_COLUMNS)


def label_counts(refined: DataFrame) -> DataFrame:
    """Refined readings per non-null label, most frequent first."""
    return (refined.filter(F.col("ispoor").isNotNull()).groupBy("ispoor")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .orderBy(F.desc("n_rows"), F.asc("ispoor")))


def publish_refined(spark: SparkSession, readings: DataFrame, path: str) -> DataFrame:
    """Write the refined readings as a header CSV folder, then reread it with its schema."""
    write_csv(refine(readings), path)
    return read_csv(spark, path, REFINED_SCHEMA)


def refined_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refined table, checkpointed so repeated passes do not redo the aggregate."""
    return materialize(refine(read_table(spark, data_dir, "signal_readings")))


def signal_refine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the readings, publish them as CSV, reread them and report label counts."""
    path = published_path(spark, "signal-refined", data_dir)
    refined = publish_refined(spark, read_table(spark, data_dir, "signal_readings"), path)
    report("signal label counts", label_counts(refined))
    return refined


def signal_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_counts(refine(read_table(spark, data_dir, "signal_readings")))


def conflicting_labels(readings: DataFrame) -> DataFrame:
    """Measurement keys whose readings disagree on the label, with the label kept.

    Counts are of distinct ``reading_id``, so re-sent copies count once: they are grouped
    first, which also splits a hot key.
    """
    rid, y = F.col("reading_id"), F.col("ispoor")
    single = readings.groupBy(*KEY, "reading_id").agg(
        F.max(y == 1).alias("poor"), F.max(y == 0).alias("ok"),
        F.min(F.struct(rid.alias("r"), y.alias("y"))).alias("_kept"))
    grouped = single.groupBy(*KEY).agg(
        F.count("reading_id").alias("n_readings"), F.count_if("poor").alias("n_poor"),
        F.count_if("ok").alias("n_ok"), F.min("_kept").alias("_kept"))
    return grouped.filter((F.col("n_poor") > 0) & (F.col("n_ok") > 0)).select(
        *KEY, F.col("n_readings").cast("long"), F.col("n_poor").cast("long"),
        F.col("n_ok").cast("long"), F.col("_kept.r").alias("kept_reading_id"),
        F.col("_kept.y").alias("kept_label"))


def signal_conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicting_labels(read_table(spark, data_dir, "signal_readings"))


# --------------------------------------------------------------------------- features

def fit_signal_scaler(refined: DataFrame) -> ScalerModel:
    return fit_scaler(refined, MEASUREMENTS, ddof=0)


def signal_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    refined = refine(read_table(spark, data_dir, "signal_readings"))
    return moments_frame(refined, MEASUREMENTS, ddof=0).select("feature", "n", "mean", "sd")


def category_levels() -> dict[str, list]:
    """Both flags are 0 or 1 by definition, whichever values the readings at hand have."""
    return {c: [0, 1] for c in CATEGORIES}


def featurize(refined: DataFrame, scaler: ScalerModel, levels: dict[str, list],
              keep: tuple[str, ...] = ()) -> DataFrame:
    """Standardized measurements plus drop-first indicators of ``rat`` and ``CID``."""
    cols = [F.col("reading_id"), *map(F.col, keep)]
    cols += [scaler.scaled(c, F.col(c)).alias(c) for c in MEASUREMENTS]
    for c in CATEGORIES:
        cols += [v.alias(k) for k, v in indicator_columns(c, levels[c], drop_first=True).items()]
    cols.append(F.col("ispoor"))
    return refined.select(*cols)


def feature_names(levels: dict[str, list]) -> list[str]:
    names = list(MEASUREMENTS)
    for c in CATEGORIES:
        names += list(indicator_columns(c, levels[c], drop_first=True))
    return names


def signal_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    refined = refined_readings(spark, data_dir)
    return featurize(refined, fit_signal_scaler(refined), category_levels())


# ----------------------------------------------------------------------------- splits

def split_refined(refined: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE):
    """Stratified split by label; returns (frame with ``split``, class counts, quotas)."""
    return stratified_split(refined, "reading_id", "ispoor", test_share, seed)


def signal_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    split, _, _ = split_refined(refined_readings(spark, data_dir))
    return split.select("reading_id", "ispoor", "split")


def signal_train_fit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of both parts of the split, standardized by the training readings only."""
    split, _, _ = split_refined(refined_readings(spark, data_dir))
    scaler = fit_signal_scaler(split.where("split = 'train'"))
    features = featurize(split, scaler, category_levels(), keep=("split",))
    return features.select("reading_id", "split", *features.columns[2:])


def class_weights(train: DataFrame, label: str = "ispoor") -> DataFrame:
    """Balanced weights ``m / (k m_c)`` from the training rows (one row per label)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    everything = Window.partitionBy()
    return counts.select(
        F.col(label), F.col("n_rows").cast("long"),
        (F.sum("n_rows").over(everything)
         / (F.count(F.lit(1)).over(everything) * F.col("n_rows"))).cast("double")
        .alias("weight"))


def training_part(refined: DataFrame, seed: int = SEED) -> DataFrame:
    split, _, _ = split_refined(refined, seed)
    return materialize(split.filter(F.col("split") == "train").drop("split"))


def signal_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_weights(training_part(refined_readings(spark, data_dir))).orderBy("ispoor")


def signal_kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_part(refined_readings(spark, data_dir))
    return shuffled_kfold(train, "reading_id", N_FOLDS, SEED).select("reading_id", "fold")


def signal_batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_part(refined_readings(spark, data_dir))
    plan = assign_batches(train, "reading_id", BATCH_SIZE, epoch=1, seed=SEED)
    return plan.select("reading_id", F.lit(1).cast("int").alias("epoch"), "batch")


# ------------------------------------------------------------------ rule-based checks

def rule_prediction() -> F.Column:
    """Threshold rule: poor when rsrp < -110 or rsrq < -16 or snr < 0 (null: not met)."""
    def met(c):
        return F.coalesce(c, F.lit(False))
    poor = (met(F.col("rsrp") < -110) | met(F.col("rsrq") < -16) | met(F.col("snr") < 0))
    return F.when(poor, 1).otherwise(0)


def signal_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    refined = refine(read_table(spark, data_dir, "signal_readings"))
    scored = refined.withColumn("_pred", rule_prediction())
    return binary_metrics(scored, "ispoor", "_pred", with_counts=True)


def weighted_cross_entropy(rows: DataFrame, z0, z1, label: str = "ispoor") -> DataFrame:
    """Class-weighted (``w_c = n / (2 n_c)``) and plain mean cross-entropy, one row.

    Rolled up per class first (two rows), then combined, so no weight table is joined.
    """
    per_class = rows.withColumn("_loss", binary_logit_loss(z0, z1, F.col(label))).groupBy(
        label).agg(F.count(F.lit(1)).alias("n_c"), F.sum("_loss").alias("s_c"))
    total = per_class.agg(F.sum("n_c").alias("n"), F.collect_list(
        F.struct("n_c", "s_c")).alias("parts"))
    # w_c = n / (2 n_c): sum(w_y loss) = sum_c n s_c / (2 n_c), sum(w_y) = n * k / 2
    weighted_num = F.aggregate("parts", F.lit(0.0),
                               lambda acc, p: acc + F.col("n") * p["s_c"] / (2 * p["n_c"]))
    weighted_den = F.col("n") * F.size("parts") / 2.0
    plain = F.aggregate("parts", F.lit(0.0), lambda acc, p: acc + p["s_c"]) / F.col("n")
    return total.select(F.col("n").cast("long"), (weighted_num / weighted_den).alias("weighted"),
                        plain.alias("plain"))


def signal_weighted_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    refined = refine(read_table(spark, data_dir, "signal_readings"))
    rows = refined.filter(F.col("rsrp").isNotNull() & F.col("ispoor").isNotNull())
    z1 = (F.lit(-110.0) - F.col("rsrp").cast("double")) / 5.0
    return weighted_cross_entropy(rows, F.lit(0.0), z1)


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables (registered as views under their names) that
# state what the queries above return; tests compare the two.

_REFINED_CTE = """refined AS (
  SELECT min(reading_id) AS reading_id, rsrp, rsrq, snr, rat, CID,
         arg_min(ispoor, reading_id) AS ispoor
  FROM signal_readings GROUP BY rsrp, rsrq, snr, rat, CID)"""

REFINED_READINGS_SQL = f"WITH {_REFINED_CTE} SELECT * FROM refined"

LABEL_COUNTS_SQL = f"""WITH {_REFINED_CTE}
SELECT ispoor, count(*) AS n_rows FROM refined WHERE ispoor IS NOT NULL
GROUP BY ispoor ORDER BY n_rows DESC"""

CONFLICTING_LABELS_SQL = """
SELECT rsrp, rsrq, snr, rat, CID,
       count(DISTINCT reading_id) AS n_readings,
       count(DISTINCT CASE WHEN ispoor = 1 THEN reading_id END) AS n_poor,
       count(DISTINCT CASE WHEN ispoor = 0 THEN reading_id END) AS n_ok,
       min(reading_id) AS kept_reading_id, arg_min(ispoor, reading_id) AS kept_label
FROM signal_readings GROUP BY rsrp, rsrq, snr, rat, CID
HAVING count(DISTINCT CASE WHEN ispoor = 1 THEN reading_id END) > 0
   AND count(DISTINCT CASE WHEN ispoor = 0 THEN reading_id END) > 0"""

SCALER_FIT_SQL = f"""WITH {_REFINED_CTE}
SELECT 'rsrp' AS feature, count(rsrp) AS n, avg(rsrp) AS mean, stddev_pop(rsrp) AS sd FROM refined
UNION ALL SELECT 'rsrq', count(rsrq), avg(rsrq), stddev_pop(rsrq) FROM refined
UNION ALL SELECT 'snr', count(snr), avg(snr), stddev_pop(snr) FROM refined"""

FEATURE_TABLE_SQL = f"""WITH {_REFINED_CTE},
s AS (SELECT avg(rsrp) m1, coalesce(nullif(stddev_pop(rsrp), 0), 1) s1,
             avg(rsrq) m2, coalesce(nullif(stddev_pop(rsrq), 0), 1) s2,
             avg(snr) m3, coalesce(nullif(stddev_pop(snr), 0), 1) s3 FROM refined)
SELECT reading_id, (rsrp - m1) / s1 AS rsrp, (rsrq - m2) / s2 AS rsrq, (snr - m3) / s3 AS snr,
       CASE WHEN rat = 1 THEN 1 ELSE 0 END AS rat_1, CASE WHEN CID = 1 THEN 1 ELSE 0 END AS CID_1,
       ispoor
FROM refined, s"""

_SPLIT_CTE = f"""{_REFINED_CTE},
counts AS (SELECT ispoor, count(*) AS n_c FROM refined GROUP BY ispoor),
tot AS (SELECT sum(n_c) AS n, CAST(ceil(sum(n_c) / 5.0) AS BIGINT) AS t FROM counts),
base AS (SELECT ispoor, n_c, (t * n_c) // n AS q0, (t * n_c) % n AS r, t FROM counts, tot),
extra AS (SELECT ispoor, q0, row_number() OVER (ORDER BY r DESC, ispoor) AS o,
                 t - sum(q0) OVER () AS leftover FROM base),
quota AS (SELECT ispoor, q0 + CASE WHEN o <= leftover THEN 1 ELSE 0 END AS q FROM extra),
ranked AS (SELECT r.*, row_number() OVER (PARTITION BY r.ispoor ORDER BY
             ('0x' || substr(md5('42:stratified:' || CAST(reading_id AS VARCHAR)), 1, 15))::BIGINT,
             reading_id) - 1 AS rk FROM refined r),
split AS (SELECT ranked.*, CASE WHEN rk < q THEN 'test' ELSE 'train' END AS split
          FROM ranked JOIN quota USING (ispoor)),
train AS (SELECT * FROM split WHERE split = 'train')"""

STRATIFIED_SPLIT_SQL = f"WITH {_SPLIT_CTE} SELECT reading_id, ispoor, split FROM split"

TRAIN_FIT_FEATURES_SQL = f"""WITH {_SPLIT_CTE},
s AS (SELECT avg(rsrp) m1, coalesce(nullif(stddev_pop(rsrp), 0), 1) s1,
             avg(rsrq) m2, coalesce(nullif(stddev_pop(rsrq), 0), 1) s2,
             avg(snr) m3, coalesce(nullif(stddev_pop(snr), 0), 1) s3 FROM train)
SELECT reading_id, split, (rsrp - m1) / s1 AS rsrp, (rsrq - m2) / s2 AS rsrq,
       (snr - m3) / s3 AS snr, CASE WHEN rat = 1 THEN 1 ELSE 0 END AS rat_1,
       CASE WHEN CID = 1 THEN 1 ELSE 0 END AS CID_1, ispoor
FROM split, s"""

CLASS_WEIGHTS_SQL = f"""WITH {_SPLIT_CTE},
c AS (SELECT ispoor, count(*) AS n_rows FROM train GROUP BY ispoor)
SELECT ispoor, n_rows, sum(n_rows) OVER () / (count(*) OVER () * n_rows) AS weight FROM c"""

KFOLD_ASSIGNMENT_SQL = f"""WITH {_SPLIT_CTE},
m AS (SELECT count(*) AS m, count(*) // 5 AS q, count(*) % 5 AS rem FROM train),
rk AS (SELECT reading_id, row_number() OVER (ORDER BY
         ('0x' || substr(md5('42:kfold:' || CAST(reading_id AS VARCHAR)), 1, 15))::BIGINT,
         reading_id) - 1 AS r FROM train)
SELECT reading_id, CAST(CASE WHEN r < (q + 1) * rem THEN r // (q + 1)
                             ELSE rem + (r - (q + 1) * rem) // q END AS INTEGER) AS fold
FROM rk, m"""

BATCH_PLAN_SQL = f"""WITH {_SPLIT_CTE}
SELECT reading_id, 1 AS epoch, (row_number() OVER (ORDER BY
         ('0x' || substr(md5('42:batch:1:' || CAST(reading_id AS VARCHAR)), 1, 15))::BIGINT,
         reading_id) - 1) // 32 AS batch
FROM train"""

RULE_METRICS_SQL = f"""WITH {_REFINED_CTE},
p AS (SELECT ispoor AS y, CASE WHEN coalesce(rsrp < -110, false) OR coalesce(rsrq < -16, false)
                               OR coalesce(snr < 0, false) THEN 1 ELSE 0 END AS p
      FROM refined WHERE ispoor IS NOT NULL),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp,
             count(*) FILTER (WHERE y <> 1 AND p = 1) AS fp,
             count(*) FILTER (WHERE y = 1 AND p <> 1) AS fn,
             count(*) FILTER (WHERE y <> 1 AND p <> 1) AS tn FROM p)
SELECT n, tp, fp, fn, tn,
       coalesce((tp + tn) / nullif(n, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM c"""

WEIGHTED_CROSS_ENTROPY_SQL = f"""WITH {_REFINED_CTE},
r AS (SELECT ispoor AS y, (-110.0 - rsrp) / 5.0 AS z1 FROM refined
      WHERE rsrp IS NOT NULL AND ispoor IS NOT NULL),
l AS (SELECT y, greatest(z1, 0) + ln(1 + exp(-abs(z1))) - CASE WHEN y = 1 THEN z1 ELSE 0 END
             AS loss FROM r),
c AS (SELECT y, count(*) AS n_c, sum(loss) AS s_c FROM l GROUP BY y),
w AS (SELECT y, n_c, s_c, sum(n_c) OVER () / (2.0 * n_c) AS w FROM c)
SELECT sum(n_c) AS n, sum(w * s_c) / sum(w * n_c) AS weighted, sum(s_c) / sum(n_c) AS plain
FROM w"""
