"""Equipment price job: ingest crawled trades, encode attributes, build features.

A trade carries a main attribute and up to three auxiliary slots.  The declared
vocabularies come from the ``attr_ranges`` dimension table; a trade's attribute
combination ``main_slot1_slot2_slot3`` is label-encoded against every legal
combination of the declared names, and one-hot positions are taken over the codes that
valid trades actually carry.  The model-side jobs live in :mod:`tabloom.plans.pricing`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import composite_key, parse_literal_z_timestamp, zero_if_missing
from ..operators.metrics import huber_loss
from ..operators.scaling import ScalerModel, fit_scaler, moments_frame
from ..operators.splits import assign_batches, holdout_split
from ..session import work_path
from ..sources.tables import EQUIP_SALES, read_table
from .common import broadcast_if_small, materialize

SLOTS = ["agg_added_first", "agg_added_second", "agg_added_third"]
SLOT_VALUES = [f"{s}_value" for s in SLOTS]
SLOT_LABELS = ["first", "second", "third"]
STORED_COLUMNS = [f.name for f in EQUIP_SALES.fields]

# The eighteen numeric features, in model input order.
NUMERIC_FEATURES = [
    "repair_num", "year", "month", "day", "added_attr_num", "equip_level", "serverid",
    "sale_days", "kindid", "main_attrs_value", "v1", "v2", "v3", "level_sq", "value_sq",
    "level_x_value", "level_x_count", "value_x_count",
]
SEED = 42
VALIDATION_SHARE = 0.2
BATCH_SIZE = 128


# ------------------------------------------------------------------------ vocabulary

@dataclass
class Vocabulary:
    """Declared attribute names (bounded by the dimension table) and their codes."""

    main: list[str]
    assist: list[str]          # includes '' (the empty slot)

    @property
    def slot_names(self) -> list[str]:
        return [a for a in self.assist if a != ""]

    @property
    def n_combinations(self) -> int:
        s = len(self.slot_names)
        return len(self.main) * (1 + s + s * s + s * s * s)


def load_vocabulary(attr_ranges: DataFrame) -> Vocabulary:
    rows = attr_ranges.select("kind", "attr").distinct().collect()
    main = sorted({r["attr"] for r in rows if r["kind"] == "main"})
    assist = sorted({r["attr"] for r in rows if r["kind"] == "assist"} | {""})
    return Vocabulary(main, assist)


def vocabulary_frame(attr_ranges: DataFrame) -> DataFrame:
    """(kind, attr, code): code is the code-point rank within the kind's vocabulary."""
    names = attr_ranges.filter(F.col("kind").isin("main", "assist")).select("kind", "attr")
    empty = attr_ranges.select(F.lit("assist").alias("kind"), F.lit("").alias("attr")).limit(1)
    w = Window.partitionBy("kind").orderBy("attr")
    return (names.unionByName(empty).distinct()
            .withColumn("code", (F.row_number().over(w) - 1).cast("int")))


def equip_attr_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary_frame(read_table(spark, data_dir, "attr_ranges"))


def combination_frame(attr_ranges: DataFrame) -> DataFrame:
    """Every legal (main, slot1, slot2, slot3) with its key and code-point rank.

    Slots fill left to right and may repeat a name.  The enumeration expands arrays of
    the declared names (one row per main name), so its size is fixed by the vocabulary.
    """
    names = attr_ranges.groupBy().agg(
        F.array_sort(F.collect_set(F.when(F.col("kind") == "main", F.col("attr")))).alias("mains"),
        F.array_sort(F.collect_set(F.when(F.col("kind") == "assist", F.col("attr")))).alias("s"))
    s = F.col("s")

    def tup(a, b, c):
        return F.named_struct(F.lit("slot1"), a, F.lit("slot2"), b, F.lit("slot3"), c)

    def typed(arr):
        return arr.cast("array<struct<slot1:string,slot2:string,slot3:string>>")

    e = F.lit("")
    zero = typed(F.array(tup(e, e, e)))
    one = typed(F.transform(s, lambda a: tup(a, e, e)))
    two = typed(F.flatten(F.transform(s, lambda a: F.transform(s, lambda b: tup(a, b, e)))))
    three = typed(F.flatten(F.transform(s, lambda a: F.flatten(
        F.transform(s, lambda b: F.transform(s, lambda c: tup(a, b, c)))))))
    slots = names.select(F.explode("mains").alias("main_attr"),
                         F.concat(zero, one, two, three).alias("tuples"))
    combos = slots.select("main_attr", F.explode("tuples").alias("t")).select(
        "main_attr", "t.slot1", "t.slot2", "t.slot3")
    combos = combos.withColumn("combo_key", F.concat_ws(
        "_", "main_attr", "slot1", "slot2", "slot3"))
    w = Window.orderBy("combo_key")
    return combos.withColumn("code", (F.row_number().over(w) - 1).cast("int")).select(
        "combo_key", "main_attr", "slot1", "slot2", "slot3", "code")


def equip_combination_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return combination_frame(read_table(spark, data_dir, "attr_ranges"))


# ---------------------------------------------------------------------- encoded sales

def combo_key_of(main: Column, slots: list[Column]) -> Column:
    """``main_s1_s2_s3``; a null name is written 'None' so it can never match."""
    return composite_key([main, *slots])


def slots_legal(vocab: Vocabulary) -> Column:
    """Each slot a declared auxiliary name or '', and no filled slot after an empty one."""
    allowed = [F.lit(a) for a in vocab.assist]
    s1, s2, s3 = (F.col(c) for c in SLOTS)
    named = F.lit(True)
    for c in (s1, s2, s3):
        named = named & F.coalesce(c.isin(*allowed), F.lit(False))
    ordered = ~(((s1 == "") & (s2 != "")) | ((s2 == "") & (s3 != "")))
    return named & F.coalesce(ordered, F.lit(False))


class Encoders:
    """Label encoders for the main attribute and the attribute combination."""

    def __init__(self, attr_ranges: DataFrame):
        self.vocab = load_vocabulary(attr_ranges)
        spark = attr_ranges.sparkSession
        main = [(a, i) for i, a in enumerate(self.vocab.main)]
        self.main_codes = spark.createDataFrame(main, "attr string, main_code int")
        combos = combination_frame(attr_ranges).select(
            "combo_key", F.col("code").alias("combo_code"))
        self.combo_codes = broadcast_if_small(combos, n_rows=self.vocab.n_combinations)

    def encode(self, df: DataFrame, main_col: str = "main_attrs") -> DataFrame:
        """Add ``combo_key``, ``main_code`` and ``combo_code`` (null when undeclared)."""
        keyed = df.withColumn("combo_key", combo_key_of(
            F.col(main_col), [F.col(c) for c in SLOTS]))
        with_main = keyed.join(F.broadcast(self.main_codes),
                               keyed[main_col] == self.main_codes["attr"], "left").drop("attr")
        return with_main.join(self.combo_codes, "combo_key", "left")


def unique_sales(sales: DataFrame) -> DataFrame:
    """Re-delivered trades repeat the whole row; keep one row per ``sale_id``."""
    return sales.dropDuplicates(["sale_id"])


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_sales(read_table(spark, data_dir, "equip_sales"))


def category_codes(sales: DataFrame, encoders: Encoders) -> DataFrame:
    return encoders.encode(sales).select(
        "sale_id", "main_attrs", "combo_key", "main_code", "combo_code")


def equip_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = Encoders(read_table(spark, data_dir, "attr_ranges"))
    return category_codes(load_sales(spark, data_dir), enc)


def unknown_categories(coded: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Rows the encoders reject, with the reason: 'main', 'combo' or 'both'."""
    bad = coded.filter(F.col("main_code").isNull() | F.col("combo_code").isNull())
    legal = slots_legal(vocab)
    reason = (F.when(F.col("main_code").isNotNull(), F.lit("combo"))
              .when(legal, F.lit("main")).otherwise(F.lit("both")))
    return bad.withColumn("reason", reason)


def equip_unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    ranges = read_table(spark, data_dir, "attr_ranges")
    enc = Encoders(ranges)
    coded = enc.encode(load_sales(spark, data_dir))
    return unknown_categories(coded, enc.vocab).select(
        "sale_id", "main_attrs", "combo_key", "reason")


def date_parts(df: DataFrame, text_col: str = "pay_date") -> DataFrame:
    ts = parse_literal_z_timestamp(F.col(text_col))
    return df.withColumn("pay_ts", ts).withColumns({
        "year": F.year("pay_ts"), "month": F.month("pay_ts"), "day": F.dayofmonth("pay_ts")})


def equip_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_parts(load_sales(spark, data_dir)).select(
        "sale_id", "pay_date", "pay_ts", "year", "month", "day")


# --------------------------------------------------------------------------- ingest

def validate_sales(sales: DataFrame, encoders: Encoders) -> DataFrame:
    """Deduplicated trades with parsed time, codes and an array of failure reasons."""
    coded = encoders.encode(date_parts(unique_sales(sales)))
    checks = [
        (F.col("pay_ts").isNull(), "bad_pay_date"),
        (F.col("main_code").isNull(), "undeclared_main_attr"),
        (~slots_legal(encoders.vocab), "illegal_slots"),
        (F.col("price").isNull(), "missing_price"),
    ]
    # joined lists, because Spark compiles these but interprets a filter with all that it reads
    none = F.array().cast("array<string>")
    reasons = F.concat(*[F.when(c, F.array(F.lit(r))).otherwise(none) for c, r in checks])
    return coded.withColumn("reasons", reasons)


VALID_COLUMNS = ["sale_id", "serverid", "pay_ts", "main_attrs", "combo_key", "price"]


def ingest_sales(sales: DataFrame, attr_ranges: DataFrame, valid_path: str,
                 quarantine_path: str) -> DataFrame:
    """Validate trades, write valid ones and the quarantine, return the reread valid table.

    The valid table keeps every stored column plus ``pay_ts``, ``year``/``month``/``day``,
    ``combo_key`` and the two codes, so feature jobs read it without touching the raw
    crawl again.  Both writes overwrite, so a rerun adds nothing.
    """
    # both outputs come from one validation pass; a lost cached block is recomputed
    # from the durable input
    checked = validate_sales(sales, Encoders(attr_ranges)).persist()
    valid = checked.filter(F.size("reasons") == 0).drop("reasons")
    quarantine = checked.filter(F.size("reasons") > 0).select(*STORED_COLUMNS, "reasons")
    valid.write.mode("overwrite").parquet(valid_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    checked.unpersist()
    spark = sales.sparkSession
    return spark.read.parquet(valid_path)


def quarantine_reasons(checked: DataFrame) -> DataFrame:
    """Quarantined trades per failure reason (a trade counts once per reason it has)."""
    bad = checked.filter(F.size("reasons") > 0)
    return (bad.select("sale_id", F.explode("reasons").alias("reason")).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("n_sales")).orderBy(F.desc("n_sales"), "reason"))


def equip_quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trades the ingest rejects for each validation reason."""
    checked = validate_sales(read_table(spark, data_dir, "equip_sales"),
                             Encoders(read_table(spark, data_dir, "attr_ranges")))
    return quarantine_reasons(checked)


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid trades with all columns of the valid table, without writing it."""
    checked = validate_sales(read_table(spark, data_dir, "equip_sales"),
                             Encoders(read_table(spark, data_dir, "attr_ranges")))
    return checked.filter(F.size("reasons") == 0).drop("reasons")


def equip_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = ingest_sales(read_table(spark, data_dir, "equip_sales"),
                         read_table(spark, data_dir, "attr_ranges"),
                         work_path(spark, "equip-valid"), work_path(spark, "equip-quarantine"))
    return valid.select(*VALID_COLUMNS)


# ------------------------------------------------------------------------- features

def numeric_features(df: DataFrame) -> dict[str, Column]:
    """The eighteen numeric features (as double) of rows with stored columns and dates."""
    d = {c: F.col(c).cast("double") for c in
         ("repair_num", "year", "month", "day", "added_attr_num", "equip_level", "serverid",
          "sale_days", "kindid", "main_attrs_value")}
    d["v1"], d["v2"], d["v3"] = (zero_if_missing(F.col(c)) for c in SLOT_VALUES)
    lv, val, cnt = d["equip_level"], d["main_attrs_value"], d["added_attr_num"]
    d.update({"level_sq": lv * lv, "value_sq": val * val, "level_x_value": lv * val,
              "level_x_count": lv * cnt, "value_x_count": val * cnt})
    return {name: d[name] for name in NUMERIC_FEATURES}


def feature_rows(valid: DataFrame, id_col: str = "sale_id", with_label: bool = True) -> DataFrame:
    cols = [F.col(id_col)] + [c.alias(n) for n, c in numeric_features(valid).items()]
    if with_label:
        cols.append(F.log1p(F.col("price")).alias("label"))
    return valid.select(*cols)


def equip_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_rows(valid_sales(spark, data_dir))


def fit_equip_scaler(features: DataFrame) -> ScalerModel:
    return fit_scaler(features, NUMERIC_FEATURES, ddof=0)


def equip_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return moments_frame(feature_rows(valid_sales(spark, data_dir)), NUMERIC_FEATURES, 0)


def long_format(df: DataFrame, id_col: str, features: list[str]) -> DataFrame:
    """Unpivot feature columns to (id, feature, value) rows."""
    return df.unpivot([id_col], features, "feature", "value").select(
        id_col, "feature", F.col("value").cast("double"))


def scaled_features(features: DataFrame, scaler: ScalerModel) -> DataFrame:
    return scaler.transform(features.select("sale_id", *NUMERIC_FEATURES))


def equip_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = materialize(feature_rows(valid_sales(spark, data_dir)))
    scaled = scaled_features(feats, fit_equip_scaler(feats))
    return long_format(scaled, "sale_id", NUMERIC_FEATURES)


@dataclass
class IndicatorLayout:
    """Observed main and combination codes; their ranks are the one-hot positions."""

    main_codes: list[int]
    combo_codes: list[int]

    @property
    def width(self) -> int:
        return len(self.main_codes) + len(self.combo_codes)

    def to_dict(self) -> dict:
        return {"main_codes": self.main_codes, "combo_codes": self.combo_codes}

    @classmethod
    def from_dict(cls, d: dict) -> "IndicatorLayout":
        return cls(list(d["main_codes"]), list(d["combo_codes"]))

    def position_frames(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        m = spark.createDataFrame([(c, i) for i, c in enumerate(self.main_codes)],
                                  "main_code int, main_index int")
        off = len(self.main_codes)
        c = spark.createDataFrame([(code, off + i) for i, code in enumerate(self.combo_codes)],
                                  "combo_code int, combo_index int")
        return m, c

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``main_index`` and ``combo_index`` (null for a code never observed).

        Both position tables are bounded by the declared vocabulary size.
        """
        m, c = self.position_frames(df.sparkSession)
        return (df.join(F.broadcast(m), "main_code", "left")
                .join(broadcast_if_small(c, n_rows=len(self.combo_codes)), "combo_code", "left"))


def fit_layout(valid: DataFrame) -> IndicatorLayout:
    """Distinct codes of the valid trades (bounded by the vocabulary), sorted."""
    codes = valid.select("main_code", "combo_code").distinct().collect()
    return IndicatorLayout(*(sorted({r[i] for r in codes}) for i in (0, 1)))


def equip_indicator_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = materialize(valid_sales(spark, data_dir).select("sale_id", "main_code", "combo_code"))
    layout = fit_layout(valid)
    return layout.attach(valid).select(
        "sale_id", "main_index", "combo_index", F.lit(layout.width).alias("width"))


def split_sales(valid: DataFrame, seed: int = SEED) -> DataFrame:
    return holdout_split(valid, "sale_id", VALIDATION_SHARE, seed,
                         names=("train", "validation"))


def equip_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = materialize(valid_sales(spark, data_dir).select("sale_id"))
    return split_sales(valid).select("sale_id", "split")


def equip_train_fit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs of every valid sale, fitted on the training part of the holdout split.

    ``scaled`` holds the standardized features in order; the positions of codes that no
    training sale has are null.
    """
    valid = materialize(valid_sales(spark, data_dir))
    rows = materialize(valid.join(split_sales(valid.select("sale_id")), "sale_id"))
    train = rows.where("split = 'train'")
    scaler, layout = fit_equip_scaler(feature_rows(train)), fit_layout(train)
    scaled = F.array(*[scaler.scaled(name, c) for name, c in numeric_features(rows).items()])
    return layout.attach(rows).select(
        "sale_id", "split", scaled.alias("scaled"), "main_index", "combo_index",
        F.lit(layout.width).alias("width"), F.log1p("price").alias("label"))


def equip_batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_sales(materialize(valid_sales(spark, data_dir).select("sale_id")))
    train = materialize(split.filter(F.col("split") == "train"))
    plan = assign_batches(train, "sale_id", BATCH_SIZE, epoch=1, seed=SEED)
    return plan.select("sale_id", F.lit(1).cast("int").alias("epoch"), "batch")


# ---------------------------------------------------------------- coverage reports

def equip_unobserved_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    ranges = read_table(spark, data_dir, "attr_ranges")
    combos = combination_frame(ranges)
    observed = valid_sales(spark, data_dir).select(F.col("combo_code").alias("code")).distinct()
    n_slots = sum(F.when(F.col(c) != "", 1).otherwise(0) for c in ("slot1", "slot2", "slot3"))
    return combos.join(observed, "code", "left_anti").select(
        "combo_key", "code", "main_attr", n_slots.cast("int").alias("n_slots"))


def equip_combo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    coded = category_codes(load_sales(spark, data_dir),
                           Encoders(read_table(spark, data_dir, "attr_ranges")))
    counts = coded.filter(F.col("combo_code").isNotNull()).groupBy("combo_key", "combo_code").agg(
        F.count(F.lit(1)).alias("n_sales"))
    total = Window.partitionBy()
    return counts.withColumn("share", F.col("n_sales") / F.sum("n_sales").over(total)).orderBy(
        F.desc("n_sales"), F.asc("combo_code"))


def equip_main_attr_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = load_vocabulary(read_table(spark, data_dir, "attr_ranges"))
    sales = load_sales(spark, data_dir).filter(F.col("main_attrs").isNotNull())
    counts = sales.groupBy("main_attrs").agg(F.count(F.lit(1)).alias("n_sales"))
    return counts.withColumn("declared", F.col("main_attrs").isin(*vocab.main)).orderBy(
        F.desc("n_sales"), F.asc("main_attrs"))


def value_range_violations(sales: DataFrame, attr_ranges: DataFrame) -> DataFrame:
    """Checked (slot, attr, value) triples outside the declared range at that level."""
    checked = [F.struct(F.lit("main").alias("slot"), F.lit("main").alias("kind"),
                        F.col("main_attrs").alias("attr"),
                        F.col("main_attrs_value").alias("value"))]
    for label, name, value in zip(SLOT_LABELS, SLOTS, SLOT_VALUES):
        checked.append(F.struct(F.lit(label).alias("slot"), F.lit("assist").alias("kind"),
                                F.col(name).alias("attr"), F.col(value).alias("value")))
    values = sales.select("sale_id", F.col("equip_level").alias("level"),
                          F.explode(F.array(*checked)).alias("c")).select(
        "sale_id", "level", "c.slot", "c.kind", "c.attr", "c.value")
    values = values.filter(F.col("attr").isNotNull() & (F.col("attr") != "")
                           & F.col("value").isNotNull() & (F.col("value") != 0))
    ranges = broadcast_if_small(attr_ranges.select("attr", "kind", "level", "min", "max"))
    joined = values.join(ranges, ["attr", "kind", "level"], "inner")
    return joined.filter((F.col("value") < F.col("min")) | (F.col("value") > F.col("max"))).select(
        "sale_id", "slot", "attr", "level", "value", "min", "max")


def equip_value_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_range_violations(load_sales(spark, data_dir),
                                  read_table(spark, data_dir, "attr_ranges"))


def huber_baseline(features: DataFrame, delta: float = 1.0) -> DataFrame:
    """Huber loss and MSE of the per-(main attribute, level) mean label.

    Group means come from a partial hash aggregate, so a hot group is combined
    map-side; the small group table goes to the rows, which stay where they are.  Rows
    without a level or attribute are a group like any other.
    """
    means = broadcast_if_small(features.groupBy("main_attrs", "equip_level").agg(
        F.avg("label").alias("_pred")).withColumnsRenamed({"main_attrs": "_main", "equip_level": "_level"}))
    joined = features.join(means, F.col("main_attrs").eqNullSafe(F.col("_main"))
                           & F.col("equip_level").eqNullSafe(F.col("_level")))
    r = F.col("label") - F.col("_pred")
    return joined.agg(F.count(F.lit(1)).alias("n"), F.avg(huber_loss(r, delta)).alias("huber"),
                      F.avg(r * r).alias("mse"))


def equip_huber_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return huber_baseline(materialize(valid_sales(spark, data_dir).select(
        "main_attrs", "equip_level", F.log1p("price").alias("label"))))


# ----------------------------------------------------------------------- requests

def request_status(requests: DataFrame, encoders: Encoders, layout: IndicatorLayout) -> DataFrame:
    """Requests with parsed dates, codes, one-hot positions and a scoring status."""
    coded = layout.attach(encoders.encode(date_parts(requests)))
    status = (F.when(F.col("pay_ts").isNull(), F.lit("bad_date"))
              .when(F.col("main_code").isNull() | F.col("combo_code").isNull(),
                    F.lit("undeclared"))
              .when(F.col("main_index").isNull(), F.lit("unobserved_main"))
              .when(F.col("combo_index").isNull(), F.lit("unobserved_combo"))
              .otherwise(F.lit("ok")))
    return coded.withColumn("status", status)


def equip_unscorable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = Encoders(read_table(spark, data_dir, "attr_ranges"))
    layout = fit_layout(valid_sales(spark, data_dir))
    req = request_status(read_table(spark, data_dir, "price_requests"), enc, layout)
    return req.filter(F.col("status") != "ok").select(
        "request_id", "combo_key", F.col("status").alias("reason"))


def equip_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = materialize(feature_rows(valid_sales(spark, data_dir)))
    scaler = fit_equip_scaler(feats)
    requests = date_parts(read_table(spark, data_dir, "price_requests")).filter(
        F.col("pay_ts").isNotNull())
    rows = feature_rows(requests, id_col="request_id", with_label=False)
    return long_format(scaler.transform(rows), "request_id", NUMERIC_FEATURES)


# ------------------------------------------------------------------------- upsert

ROWS_PER_BUCKET = 1 << 20


def merge_by_key(spark: SparkSession, target_path: str, batch: DataFrame, key: str,
                 latest_col: str) -> DataFrame:
    """Merge ``batch`` into the table that ``create_bucketed_table`` wrote to ``target_path``.

    Only the buckets the batch touches are read, merged (known keys replaced by the batch
    row with the latest ``latest_col``, new keys inserted) and rewritten with dynamic
    partition overwrite, so untouched buckets stay as they are.  Applying a batch twice is
    a no-op.
    """
    target = spark.read.parquet(target_path)
    buckets = target.select("buckets").first()["buckets"]
    cols = [c for c in batch.columns if c not in ("buckets", "bucket")]
    latest = batch.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(latest_col)).alias("_r"))
    latest = materialize(_with_bucket(latest.select("_r.*"), key, buckets))
    touched = [r[0] for r in latest.select("bucket").distinct().collect()]
    current = target.filter(F.col("bucket").isin(touched))
    merged = current.join(latest.select(key), key, "left_anti").unionByName(latest)
    merged = materialize(merged)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("buckets", "bucket").parquet(target_path))
    return spark.read.parquet(target_path)


def _with_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumns({"buckets": F.lit(buckets), "bucket": F.pmod(F.hash(key), F.lit(buckets))})


def create_bucketed_table(df: DataFrame, path: str, key: str,
                          rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
    """Write ``df`` in buckets by a hash of ``key``, as many as its size asks for."""
    buckets = max(16, -(-df.count() // rows_per_bucket))
    _with_bucket(df, key, buckets).write.mode("overwrite").partitionBy("buckets", "bucket").parquet(path)


UPSERT_CUTOFF = "2024-07-01 00:00:00"


def equip_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the target from trades crawled before the cutoff, merge the later crawl."""
    sales = read_table(spark, data_dir, "equip_sales")
    cutoff = F.lit(UPSERT_CUTOFF).cast("timestamp_ntz")
    target = unique_sales(sales.filter(F.col("crawled_at") < cutoff))
    batch = sales.filter(F.col("crawled_at") >= cutoff)
    path = work_path(spark, "equip-sales-target")
    create_bucketed_table(target, path, "sale_id")
    merged = merge_by_key(spark, path, batch, "sale_id", "crawled_at")
    return merged.select(*STORED_COLUMNS)


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables (registered as views under their names) that
# state what the queries above return; tests compare the two.

_BASE_CTE = r"""
vocab_main AS (SELECT DISTINCT attr FROM attr_ranges WHERE kind = 'main'),
vocab_assist AS (SELECT DISTINCT attr FROM attr_ranges WHERE kind = 'assist'
                 UNION SELECT ''),
main_codes AS (SELECT attr, CAST(row_number() OVER (ORDER BY attr) - 1 AS INTEGER) AS main_code
               FROM vocab_main),
combos AS (SELECT m.attr AS main_attr, a.attr AS slot1, b.attr AS slot2, c.attr AS slot3
           FROM vocab_main m, vocab_assist a, vocab_assist b, vocab_assist c
           WHERE NOT (a.attr = '' AND b.attr <> '') AND NOT (b.attr = '' AND c.attr <> '')),
keys AS (SELECT main_attr || '_' || slot1 || '_' || slot2 || '_' || slot3 AS combo_key,
                main_attr, slot1, slot2, slot3 FROM combos),
combo_codes AS (SELECT *, CAST(row_number() OVER (ORDER BY combo_key) - 1 AS INTEGER) AS code
                FROM keys),
sales AS (SELECT * FROM equip_sales QUALIFY row_number() OVER (PARTITION BY sale_id) = 1),
dated AS (SELECT *, CASE WHEN regexp_full_match(pay_date,
                   '(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})Z')
                 THEN try_strptime(pay_date, '%Y-%m-%dT%H:%M:%SZ') END AS pay_ts FROM sales),
coded AS (SELECT d.*, coalesce(d.main_attrs, 'None') || '_' || coalesce(d.agg_added_first, 'None')
                 || '_' || coalesce(d.agg_added_second, 'None') || '_'
                 || coalesce(d.agg_added_third, 'None') AS combo_key,
                 mc.main_code, cc.code AS combo_code
          FROM dated d LEFT JOIN main_codes mc ON mc.attr = d.main_attrs
          LEFT JOIN combo_codes cc ON cc.combo_key = coalesce(d.main_attrs, 'None') || '_'
               || coalesce(d.agg_added_first, 'None') || '_' || coalesce(d.agg_added_second, 'None')
               || '_' || coalesce(d.agg_added_third, 'None')),
legal AS (SELECT c.*, (coalesce(agg_added_first IN (SELECT attr FROM vocab_assist), false)
                  AND coalesce(agg_added_second IN (SELECT attr FROM vocab_assist), false)
                  AND coalesce(agg_added_third IN (SELECT attr FROM vocab_assist), false)
                  AND coalesce(NOT ((agg_added_first = '' AND agg_added_second <> '')
                                    OR (agg_added_second = '' AND agg_added_third <> '')), false))
                  AS slots_ok FROM coded c),
valid AS (SELECT * FROM legal WHERE pay_ts IS NOT NULL AND main_code IS NOT NULL AND slots_ok
          AND price IS NOT NULL),
feats AS (SELECT sale_id, main_attrs,
     CAST(repair_num AS DOUBLE) AS repair_num, CAST(year(pay_ts) AS DOUBLE) AS year,
     CAST(month(pay_ts) AS DOUBLE) AS month, CAST(day(pay_ts) AS DOUBLE) AS day,
     CAST(added_attr_num AS DOUBLE) AS added_attr_num, CAST(equip_level AS DOUBLE) AS equip_level,
     CAST(serverid AS DOUBLE) AS serverid, CAST(sale_days AS DOUBLE) AS sale_days,
     CAST(kindid AS DOUBLE) AS kindid, CAST(main_attrs_value AS DOUBLE) AS main_attrs_value,
     coalesce(CAST(agg_added_first_value AS DOUBLE), 0) AS v1,
     coalesce(CAST(agg_added_second_value AS DOUBLE), 0) AS v2,
     coalesce(CAST(agg_added_third_value AS DOUBLE), 0) AS v3,
     CAST(equip_level AS DOUBLE) * equip_level AS level_sq,
     CAST(main_attrs_value AS DOUBLE) * main_attrs_value AS value_sq,
     CAST(equip_level AS DOUBLE) * main_attrs_value AS level_x_value,
     CAST(equip_level AS DOUBLE) * added_attr_num AS level_x_count,
     CAST(main_attrs_value AS DOUBLE) * added_attr_num AS value_x_count,
     ln(1 + price) AS label FROM valid)"""

_FEATURES = ", ".join(NUMERIC_FEATURES)

ATTR_VOCABULARY_SQL = f"""WITH {_BASE_CTE}
SELECT 'main' AS kind, attr, main_code AS code FROM main_codes
UNION ALL
SELECT 'assist', attr, CAST(row_number() OVER (ORDER BY attr) - 1 AS INTEGER) FROM vocab_assist"""

COMBINATION_KEYS_SQL = f"WITH {_BASE_CTE} SELECT combo_key, main_attr, slot1, slot2, slot3, code " \
    "FROM combo_codes"

CATEGORY_CODES_SQL = f"WITH {_BASE_CTE} SELECT sale_id, main_attrs, combo_key, main_code, " \
    "combo_code FROM coded"

UNKNOWN_CATEGORIES_SQL = f"""WITH {_BASE_CTE}
SELECT sale_id, main_attrs, combo_key,
       CASE WHEN main_code IS NOT NULL THEN 'combo' WHEN slots_ok THEN 'main' ELSE 'both' END
       AS reason
FROM legal WHERE main_code IS NULL OR combo_code IS NULL"""

DATE_PARTS_SQL = f"""WITH {_BASE_CTE}
SELECT sale_id, pay_date, pay_ts, CAST(year(pay_ts) AS INTEGER) AS year,
       CAST(month(pay_ts) AS INTEGER) AS month, CAST(day(pay_ts) AS INTEGER) AS day FROM dated"""

SALES_INGEST_SQL = f"WITH {_BASE_CTE} SELECT sale_id, serverid, pay_ts, main_attrs, combo_key, " \
    "price FROM valid"

NUMERIC_FEATURES_SQL = f"WITH {_BASE_CTE} SELECT sale_id, {_FEATURES}, label FROM feats"

SCALER_FIT_SQL = f"WITH {_BASE_CTE} " + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {i} AS position, count({f}) AS n, avg({f}) AS mean, "
    f"stddev_pop({f}) AS sd FROM feats" for i, f in enumerate(NUMERIC_FEATURES))

_STATS_CTE = ", stats AS (SELECT " + ", ".join(
    f"avg({f}) AS m_{f}, coalesce(nullif(stddev_pop({f}), 0), 1) AS s_{f}"
    for f in NUMERIC_FEATURES) + " FROM feats)"

SCALED_FEATURES_SQL = f"WITH {_BASE_CTE}{_STATS_CTE} " + " UNION ALL ".join(
    f"SELECT sale_id, '{f}' AS feature, ({f} - m_{f}) / s_{f} AS value FROM feats, stats"
    for f in NUMERIC_FEATURES)

_LAYOUT_CTE = """, m_obs AS (SELECT main_code, CAST(row_number() OVER (ORDER BY main_code) - 1
                                                   AS INTEGER) AS main_index
                   FROM (SELECT DISTINCT main_code FROM valid)),
c_obs AS (SELECT combo_code, CAST(row_number() OVER (ORDER BY combo_code) - 1 AS INTEGER)
                 + (SELECT count(*) FROM m_obs) AS combo_index
          FROM (SELECT DISTINCT combo_code FROM valid)),
width AS (SELECT CAST((SELECT count(*) FROM m_obs) + (SELECT count(*) FROM c_obs) AS INTEGER) AS width)"""

INDICATOR_POSITIONS_SQL = f"""WITH {_BASE_CTE}{_LAYOUT_CTE}
SELECT sale_id, main_index, combo_index, width
FROM valid JOIN m_obs USING (main_code) JOIN c_obs USING (combo_code), width"""

_SPLIT_CTE = """, ranked AS (SELECT sale_id, row_number() OVER (ORDER BY
       ('0x' || substr(md5('42:holdout:' || CAST(sale_id AS VARCHAR)), 1, 15))::BIGINT, sale_id) - 1
       AS r FROM valid),
split AS (SELECT sale_id, CASE WHEN r < (SELECT CAST(ceil(count(*) / 5.0) AS BIGINT) FROM valid)
                               THEN 'validation' ELSE 'train' END AS split FROM ranked)"""

HOLDOUT_SPLIT_SQL = f"WITH {_BASE_CTE}{_SPLIT_CTE} SELECT sale_id, split FROM split"

BATCH_PLAN_SQL = f"""WITH {_BASE_CTE}{_SPLIT_CTE}
SELECT sale_id, 1 AS epoch, (row_number() OVER (ORDER BY
       ('0x' || substr(md5('42:batch:1:' || CAST(sale_id AS VARCHAR)), 1, 15))::BIGINT, sale_id) - 1)
       // 128 AS batch
FROM split WHERE split = 'train'"""

UNOBSERVED_COMBINATIONS_SQL = f"""WITH {_BASE_CTE}
SELECT combo_key, code, main_attr,
       CAST((slot1 <> '')::INT + (slot2 <> '')::INT + (slot3 <> '')::INT AS INTEGER) AS n_slots
FROM combo_codes WHERE code NOT IN (SELECT combo_code FROM valid)"""

COMBO_COUNTS_SQL = f"""WITH {_BASE_CTE}
SELECT combo_key, combo_code, count(*) AS n_sales, count(*) / sum(count(*)) OVER () AS share
FROM coded WHERE combo_code IS NOT NULL GROUP BY combo_key, combo_code
ORDER BY n_sales DESC, combo_code"""

MAIN_ATTR_COUNTS_SQL = f"""WITH {_BASE_CTE}
SELECT main_attrs, count(*) AS n_sales, main_attrs IN (SELECT attr FROM vocab_main) AS declared
FROM sales WHERE main_attrs IS NOT NULL GROUP BY main_attrs ORDER BY n_sales DESC, main_attrs"""

VALUE_RANGE_VIOLATIONS_SQL = f"""WITH {_BASE_CTE},
checked AS (
  SELECT sale_id, 'main' AS slot, 'main' AS kind, main_attrs AS attr, equip_level AS level,
         main_attrs_value AS value FROM sales
  UNION ALL SELECT sale_id, 'first', 'assist', agg_added_first, equip_level, agg_added_first_value FROM sales
  UNION ALL SELECT sale_id, 'second', 'assist', agg_added_second, equip_level, agg_added_second_value FROM sales
  UNION ALL SELECT sale_id, 'third', 'assist', agg_added_third, equip_level, agg_added_third_value FROM sales)
SELECT c.sale_id, c.slot, c.attr, c.level, c.value, r.min, r.max
FROM checked c JOIN attr_ranges r ON r.attr = c.attr AND r.kind = c.kind AND r.level = c.level
WHERE c.attr IS NOT NULL AND c.attr <> '' AND c.value IS NOT NULL AND c.value <> 0
  AND (c.value < r.min OR c.value > r.max)"""

HUBER_BASELINE_SQL = f"""WITH {_BASE_CTE},
g AS (SELECT main_attrs, equip_level, avg(label) AS pred FROM feats GROUP BY ALL),
r AS (SELECT f.label - g.pred AS r FROM feats f JOIN g USING (main_attrs, equip_level))
SELECT count(*) AS n, avg(CASE WHEN abs(r) < 1 THEN 0.5 * r * r ELSE abs(r) - 0.5 END) AS huber,
       avg(r * r) AS mse FROM r"""

_REQUEST_CTE = r""", req AS (SELECT q.*, CASE WHEN regexp_full_match(pay_date,
                   '(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})Z')
                 THEN try_strptime(pay_date, '%Y-%m-%dT%H:%M:%SZ') END AS pay_ts,
       coalesce(q.main_attrs, 'None') || '_' || coalesce(q.agg_added_first, 'None') || '_'
       || coalesce(q.agg_added_second, 'None') || '_' || coalesce(q.agg_added_third, 'None')
       AS combo_key FROM price_requests q),
req_coded AS (SELECT r.*, mc.main_code, cc.code AS combo_code FROM req r
              LEFT JOIN main_codes mc ON mc.attr = r.main_attrs
              LEFT JOIN combo_codes cc ON cc.combo_key = r.combo_key)"""

UNSCORABLE_REQUESTS_SQL = f"""WITH {_BASE_CTE}{_LAYOUT_CTE}{_REQUEST_CTE}
SELECT request_id, combo_key, reason FROM (
  SELECT request_id, combo_key,
         CASE WHEN pay_ts IS NULL THEN 'bad_date'
              WHEN main_code IS NULL OR combo_code IS NULL THEN 'undeclared'
              WHEN main_code NOT IN (SELECT main_code FROM m_obs) THEN 'unobserved_main'
              WHEN combo_code NOT IN (SELECT combo_code FROM c_obs) THEN 'unobserved_combo'
         END AS reason FROM req_coded) WHERE reason IS NOT NULL"""

REQUEST_FEATURES_SQL = f"""WITH {_BASE_CTE}{_STATS_CTE}{_REQUEST_CTE},
rf AS (SELECT request_id,
     CAST(repair_num AS DOUBLE) AS repair_num, CAST(year(pay_ts) AS DOUBLE) AS year,
     CAST(month(pay_ts) AS DOUBLE) AS month, CAST(day(pay_ts) AS DOUBLE) AS day,
     CAST(added_attr_num AS DOUBLE) AS added_attr_num, CAST(equip_level AS DOUBLE) AS equip_level,
     CAST(serverid AS DOUBLE) AS serverid, CAST(sale_days AS DOUBLE) AS sale_days,
     CAST(kindid AS DOUBLE) AS kindid, CAST(main_attrs_value AS DOUBLE) AS main_attrs_value,
     coalesce(CAST(agg_added_first_value AS DOUBLE), 0) AS v1,
     coalesce(CAST(agg_added_second_value AS DOUBLE), 0) AS v2,
     coalesce(CAST(agg_added_third_value AS DOUBLE), 0) AS v3,
     CAST(equip_level AS DOUBLE) * equip_level AS level_sq,
     CAST(main_attrs_value AS DOUBLE) * main_attrs_value AS value_sq,
     CAST(equip_level AS DOUBLE) * main_attrs_value AS level_x_value,
     CAST(equip_level AS DOUBLE) * added_attr_num AS level_x_count,
     CAST(main_attrs_value AS DOUBLE) * added_attr_num AS value_x_count
     FROM req WHERE pay_ts IS NOT NULL)
""" + " UNION ALL ".join(
    f"SELECT request_id, '{f}' AS feature, ({f} - m_{f}) / s_{f} AS value FROM rf, stats"
    for f in NUMERIC_FEATURES)

SALES_UPSERT_SQL = """SELECT * FROM equip_sales
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY crawled_at DESC) = 1"""

QUARANTINE_REASONS_SQL = f"""WITH {_BASE_CTE},
r AS (SELECT sale_id, 'bad_pay_date' AS reason FROM legal WHERE pay_ts IS NULL
      UNION ALL SELECT sale_id, 'undeclared_main_attr' FROM legal WHERE main_code IS NULL
      UNION ALL SELECT sale_id, 'illegal_slots' FROM legal WHERE NOT slots_ok
      UNION ALL SELECT sale_id, 'missing_price' FROM legal WHERE price IS NULL)
SELECT reason, count(*) AS n_sales FROM r GROUP BY reason ORDER BY n_sales DESC, reason"""
