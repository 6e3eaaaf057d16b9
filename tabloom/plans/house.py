"""House price job: clean and stack the sold and listed houses, build features, folds.

Sold houses (``house_sales``, with ``SalePrice``) and listed houses (``house_listings``)
are featurized together: numeric columns are standardized with the sample deviation of
both tables and missing values become 0; every string column becomes one indicator per
observed level plus a missing-value indicator.  The regressor jobs live in
:mod:`tabloom.plans.house_model`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ranking import key_rank
from ..operators.scaling import fit_scaler, moments_frame
from ..operators.splits import contiguous_kfold
from ..session import work_path
from ..sources.tables import HOUSE_SALES, read_table
from ..sources.text_io import MISSING_TOKENS, is_missing, null_missing_tokens
from .common import broadcast_if_small, materialize

ID = "Id"
LABEL = "SalePrice"
ORIGINS = {"house_sales": "train", "house_listings": "test"}
N_FOLDS = 5


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name != "origin"]


def numeric_columns(df: DataFrame) -> list[str]:
    """Non-string columns other than the id and the label (integer codes included)."""
    return [f.name for f in df.schema.fields
            if not isinstance(f.dataType, T.StringType) and f.name not in (ID, LABEL, "origin")]


# ------------------------------------------------------------------------ profiling

def missing_values(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, n_rows, n_missing) for every column, one pass."""
    strings = set(_string_columns(df))
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(df.columns):
        miss = is_missing(F.col(c)) if c in strings else F.col(c).isNull()
        aggs.append(F.count_if(miss).alias(f"m{i}"))
    rows = ", ".join(f"'{c}', m{i}" for i, c in enumerate(df.columns))
    return df.agg(*aggs).selectExpr(
        f"'{table_name}' AS table_name", "n_rows",
        f"stack({len(df.columns)}, {rows}) AS (column_name, n_missing)").select(
        "table_name", "column_name", F.col("n_rows").cast("long"),
        F.col("n_missing").cast("long"))


def house_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [missing_values(read_table(spark, data_dir, t), t) for t in ORIGINS]
    return parts[0].unionByName(parts[1])


def schema_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Column positions, Spark SQL types and roles, with the table's row count."""
    spark = df.sparkSession
    meta = []
    for pos, f in enumerate(df.schema.fields):
        if pos == 0:
            role = "id"
        elif f.name == LABEL:
            role = "label"
        elif isinstance(f.dataType, T.StringType):
            role = "categorical"
        else:
            role = "numeric"
        meta.append((table_name, f.name, pos, f.dataType.simpleString(), role))
    schema = "table_name string, column_name string, position int, data_type string, role string"
    n_rows = df.count()
    return spark.createDataFrame(meta, schema).withColumn("n_rows", F.lit(n_rows).cast("long"))


def house_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schemas as stored in the files, not as declared for reading them."""
    parts = [schema_profile(spark.read.parquet(f"{data_dir}/{t}.parquet"), t) for t in ORIGINS]
    return parts[0].unionByName(parts[1])


# --------------------------------------------------------------------- clean / stack

def stack_tables(sold: DataFrame, listed: DataFrame) -> DataFrame:
    """Union by name with an ``origin`` tag; listed houses get a null ``SalePrice``."""
    return (sold.withColumn("origin", F.lit("train"))
            .unionByName(listed.withColumn("origin", F.lit("test")), allowMissingColumns=True))


def clean_tables(sold: DataFrame, listed: DataFrame) -> DataFrame:
    stacked = stack_tables(sold, listed)
    cleaned = null_missing_tokens(stacked, tokens=MISSING_TOKENS)
    cols = ["origin"] + [f.name for f in HOUSE_SALES.fields]
    return cleaned.select(*cols)


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_tables(read_table(spark, data_dir, "house_sales"),
                        read_table(spark, data_dir, "house_listings"))


def house_clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean both tables, write the typed rows as Parquet and return the written table."""
    path = work_path(spark, "house-clean")
    load_clean(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stacked_positions(stacked: DataFrame, n_train: int | None = None) -> DataFrame:
    """Add ``position``: train rows by Id first, then test rows by Id (dense, 0-based)."""
    if n_train is None:
        n_train = stacked.filter(F.col("origin") == "train").count()
    ranked = key_rank(stacked, [ID], rank_col="_r", by=["origin"])
    offset = F.when(F.col("origin") == "test", F.lit(n_train)).otherwise(F.lit(0))
    return ranked.withColumn("position", (F.col("_r") + offset).cast("long")).drop("_r")


def house_stacked_table(spark: SparkSession, data_dir: str) -> DataFrame:
    stacked = stack_tables(read_table(spark, data_dir, "house_sales"),
                           read_table(spark, data_dir, "house_listings"))
    return stacked_positions(stacked).select(ID, "origin", "position")


def last_positions(stacked: DataFrame, start: int, stop: int | None) -> DataFrame:
    """The rows at positions ``start`` to ``stop``, both counted from the end (negative), with
    their ``position``; as many as there are."""
    n = stacked.count()
    order = [F.desc(F.col("origin") == "test"), F.desc(ID)]
    last = stacked.orderBy(*order).limit(-start)
    back = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order))
    return last.withColumn("position", (F.lit(n) - back).cast("long")).filter(
        F.col("position") < n + (stop or 0))


def house_stacked_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    stacked = stack_tables(read_table(spark, data_dir, "house_sales"),
                           read_table(spark, data_dir, "house_listings"))
    return last_positions(stacked, -4, -1).select(
        "position", ID, "origin", "Zone", "LotArea").orderBy("position")


def total_sf(df: DataFrame) -> Column:
    """Basement + first + second floor; null when any part is null."""
    return F.col("TotalBsmtSF") + F.col("FirstFlrSF") + F.col("SecondFlrSF")


def house_total_sf(spark: SparkSession, data_dir: str) -> DataFrame:
    stacked = stack_tables(read_table(spark, data_dir, "house_sales"),
                           read_table(spark, data_dir, "house_listings"))
    return stacked.select(ID, "origin", total_sf(stacked).alias("TotalSF"))


# ------------------------------------------------------------------------- features

def with_total_sf(clean: DataFrame) -> DataFrame:
    return clean.withColumn("TotalSF", total_sf(clean))


def house_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    table = with_total_sf(load_clean(spark, data_dir))
    return moments_frame(table, numeric_columns(table), ddof=1).select("feature", "n", "mean", "sd")


def observed_levels_frame(clean: DataFrame) -> DataFrame:
    """(column_name, level, feature, position) per observed level, plus ``_nan`` rows."""
    strings = _string_columns(clean)
    pairs = ", ".join(f"'{c}', `{c}`" for c in strings)
    values = clean.selectExpr(f"stack({len(strings)}, {pairs}) AS (column_name, level)")
    levels = values.filter(F.col("level").isNotNull()).distinct()
    ranked = key_rank(levels, ["level"], rank_col="position", by=["column_name"]).withColumn(
        "position", F.col("position").cast("int"))
    names = clean.sparkSession.createDataFrame([(c,) for c in strings], "column_name string")
    n_levels = ranked.groupBy("column_name").agg(F.count(F.lit(1)).alias("k"))
    nan_rows = names.join(n_levels, "column_name", "left").select(
        "column_name", F.lit(None).cast("string").alias("level"),
        F.coalesce(F.col("k"), F.lit(0)).cast("int").alias("position"))
    out = ranked.unionByName(nan_rows)
    feature = F.concat(F.col("column_name"), F.lit("_"),
                       F.coalesce(F.col("level"), F.lit("nan")))
    return out.select("column_name", "level", feature.alias("feature"), "position")


def house_observed_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return observed_levels_frame(load_clean(spark, data_dir))


def model_inputs(clean: DataFrame) -> tuple[DataFrame, int, int]:
    """Features of every house as a network reads them, and how many there are of each kind.

    ``x`` holds the standardized numeric features, and ``idx`` for each categorical column the
    position of its one indicator that is 1, among the indicators of all columns.  So a column
    may have any number of levels.
    """
    table = with_total_sf(clean)
    scaler = fit_scaler(table, numeric_columns(table), ddof=1)
    levels = materialize(observed_levels_frame(clean))
    sizes = {r["column_name"]: r["count"] for r in levels.groupBy("column_name").count().collect()}
    x = F.array(*[scaler.scaled(c, F.col(c), zero_sd_as_one=False, fill=0.0).cast("float")
                  for c in scaler.features])
    rows, width = table.withColumn("x", x), 0
    strings = _string_columns(clean)
    for i, c in enumerate(strings):
        places = levels.filter(F.col("column_name") == c).select(
            F.col("level").alias(f"_level{i}"), (F.col("position") + width).alias(f"_at{i}"))
        # a column has few levels, so a shuffle by them would leave most houses to a few tasks
        rows = rows.join(broadcast_if_small(places, n_rows=sizes[c]), F.col(c).eqNullSafe(F.col(f"_level{i}")))
        width += sizes[c]
    idx = F.array(*[F.col(f"_at{i}") for i in range(len(strings))])
    return rows.select(ID, "origin", LABEL, "x", idx.alias("idx")), len(scaler.features), width


def long_features(wide: DataFrame, names: list[str]) -> DataFrame:
    """One row per house and feature; names are data, so any character may stand in them."""
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(f"x{i}").cast("double")
                               .alias("value")) for i, name in enumerate(names)])
    return wide.select(ID, F.inline(pairs))


def feature_rows(clean: DataFrame, fitted_on: DataFrame | None = None) -> DataFrame:
    """``(Id, feature, value)`` for every house and feature, for any number of levels.

    Means, deviations and levels come from the houses in ``fitted_on``, by default all; a level
    that none of them has leaves the indicators of its column at 0.
    """
    fitted_on = clean if fitted_on is None else fitted_on
    table = with_total_sf(clean)
    scaler = fit_scaler(with_total_sf(fitted_on), numeric_columns(table), ddof=1)
    scaled = [scaler.scaled(c, F.col(c), zero_sd_as_one=False, fill=0.0).alias(f"x{i}")
              for i, c in enumerate(scaler.features)]
    texts = clean.select(ID, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"))
        for c in _string_columns(clean)])))
    flags = texts.join(observed_levels_frame(fitted_on), "column_name").select(
        ID, "feature", F.col("text").eqNullSafe(F.col("level")).cast("double").alias("value"))
    return long_features(table.select(ID, *scaled), scaler.features).unionByName(flags)


def house_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_rows(materialize(load_clean(spark, data_dir)))


def house_train_fit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of all houses, fitted on the sold ones, so that listings influence no other row."""
    clean = materialize(load_clean(spark, data_dir))
    return feature_rows(clean, clean.where("origin = 'train'"))


# ----------------------------------------------------------------------------- folds

def sold_folds(sold: DataFrame, k: int = N_FOLDS) -> DataFrame:
    return contiguous_kfold(sold, [ID], k)


def house_contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sold_folds(read_table(spark, data_dir, "house_sales")).select(ID, "fold")


def fold_baselines(folded: DataFrame) -> DataFrame:
    """Per fold, error of predicting the other folds' mean price.

    Means and variances per fold are all that is needed: the squared distances of values to
    ``c`` add up to ``n * (variance + (mean - c)**2)``.  Prices that are missing or not positive
    have no logarithm and take no part in the log errors.
    """
    price, log_price = F.col(LABEL), F.when(F.col(LABEL) > 0, F.log(LABEL))
    sums = materialize(folded.groupBy("fold").agg(
        F.count(F.lit(1)).alias("rows"), *[f(c).alias(f"{name}_{kind}") for kind, c in
                                           (("price", price), ("log", log_price))
                                           for name, f in (("n", F.count), ("mean", F.avg), ("var", F.var_pop))]))

    def squares(kind: str, to: Column) -> Column:
        """Added up over the rows of a fold; 0 for a fold without values."""
        return F.coalesce(F.col(f"n_{kind}") * (F.col(f"var_{kind}") + (F.col(f"mean_{kind}") - to) ** 2), F.lit(0.0))

    others = sums.alias("a").join(sums.alias("b"), F.col("a.fold") != F.col("b.fold"))
    preds = others.groupBy("a.fold").agg(
        (F.sum(F.col("b.n_price") * F.col("b.mean_price")) / F.sum("b.n_price")).alias("pred")).toDF("i", "pred")
    pairs = preds.join(sums).withColumn("own", F.col("fold") == F.col("i"))  # a row per pair of folds
    log_pred = F.log(F.greatest("pred", F.lit(1.0)))

    def mean(kind: str, to: Column, own: Column) -> Column:
        return F.try_divide(F.sum(F.when(own, squares(kind, to))), F.sum(F.when(own, F.col(f"n_{kind}"))))

    own = F.col("own")
    return pairs.groupBy(F.col("i").cast("int").alias("fold")).agg(
        F.sum(F.when(~own, F.col("rows"))).alias("n_train"), F.sum(F.when(own, F.col("rows"))).alias("n_val"),
        F.first("pred").alias("pred"), F.sqrt(mean("log", log_pred, ~own)).alias("train_log_rmse"),
        F.sqrt(mean("log", log_pred, own)).alias("val_log_rmse"),
        mean("price", F.col("pred"), own).alias("val_mse")).orderBy("fold")


def house_fold_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_baselines(sold_folds(read_table(spark, data_dir, "house_sales")))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables (registered as views under their names) that
# state what the queries above return; tests compare the two.

_ALL_COLUMNS = [f.name for f in HOUSE_SALES.fields]
_STRING_COLUMNS = [f.name for f in HOUSE_SALES.fields if isinstance(f.dataType, T.StringType)]
_NUMERIC_COLUMNS = [c for c in _ALL_COLUMNS if c not in _STRING_COLUMNS and c not in (ID, LABEL)]
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _clean_select(table: str, origin: str, with_label: bool) -> str:
    cols = []
    for c in _ALL_COLUMNS:
        if c == LABEL and not with_label:
            cols.append(f"CAST(NULL AS DOUBLE) AS {c}")
        elif c in _STRING_COLUMNS:
            cols.append(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}")
        else:
            cols.append(c)
    return f"SELECT '{origin}' AS origin, {', '.join(cols)} FROM {table}"


_CLEAN_CTE = (f"clean AS ({_clean_select('house_sales', 'train', True)} UNION ALL "
              f"{_clean_select('house_listings', 'test', False)})")

CLEAN_TABLES_SQL = f"WITH {_CLEAN_CTE} SELECT * FROM clean"


def _missing_select(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        cond = f"{c} IS NULL OR {c} IN ({_TOKENS})" if c in _STRING_COLUMNS else f"{c} IS NULL"
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
                     f"count(*) FILTER (WHERE {cond}) AS n_missing FROM {table}")
    return " UNION ALL ".join(parts)


MISSING_VALUES_SQL = (_missing_select("house_sales", _ALL_COLUMNS) + " UNION ALL "
                      + _missing_select("house_listings", [c for c in _ALL_COLUMNS if c != LABEL]))

SCHEMA_PROFILE_SQL = """
SELECT c.table_name, c.column_name, CAST(c.ordinal_position - 1 AS INTEGER) AS position,
       CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'VARCHAR' THEN 'string' ELSE lower(c.data_type) END AS data_type,
       CASE WHEN c.ordinal_position = 1 THEN 'id' WHEN c.column_name = 'SalePrice' THEN 'label'
            WHEN c.data_type = 'VARCHAR' THEN 'categorical' ELSE 'numeric' END AS role,
       n.n_rows
FROM information_schema.columns c
JOIN (SELECT 'house_sales' AS table_name, count(*) AS n_rows FROM house_sales
      UNION ALL SELECT 'house_listings', count(*) FROM house_listings) n USING (table_name)
WHERE c.table_name IN ('house_sales', 'house_listings')"""

_STACKED_CTE = """stacked AS (
  SELECT *, row_number() OVER (ORDER BY CASE origin WHEN 'train' THEN 0 ELSE 1 END, Id) - 1
         AS position
  FROM (SELECT 'train' AS origin, Id, Zone, LotArea FROM house_sales
        UNION ALL SELECT 'test', Id, Zone, LotArea FROM house_listings))"""

STACKED_TABLE_SQL = f"WITH {_STACKED_CTE} SELECT Id, origin, position FROM stacked"

STACKED_PREVIEW_SQL = f"""WITH {_STACKED_CTE}
SELECT position, Id, origin, Zone, LotArea FROM stacked
WHERE position >= (SELECT count(*) FROM stacked) - 4 AND position < (SELECT count(*) FROM stacked) - 1
ORDER BY position"""

TOTAL_SF_SQL = """
SELECT Id, 'train' AS origin, TotalBsmtSF + FirstFlrSF + SecondFlrSF AS TotalSF FROM house_sales
UNION ALL
SELECT Id, 'test', TotalBsmtSF + FirstFlrSF + SecondFlrSF FROM house_listings"""

_FEATURES_CTE = f"{_CLEAN_CTE}, feat AS (SELECT *, TotalBsmtSF + FirstFlrSF + SecondFlrSF AS " \
    "TotalSF FROM clean)"
_SCALED = [*_NUMERIC_COLUMNS, "TotalSF"]

SCALER_FIT_SQL = f"WITH {_FEATURES_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS sd FROM feat"
    for c in _SCALED)

def _levels_cte(fitted_on: str) -> str:
    return ", vals AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS level FROM clean WHERE {fitted_on}"
        for c in _STRING_COLUMNS) + """),
lv AS (SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level)
                                       - 1 AS INTEGER) AS position
       FROM (SELECT DISTINCT column_name, level FROM vals WHERE level IS NOT NULL)),
names AS (SELECT DISTINCT column_name FROM vals),
levels AS (SELECT column_name, level, column_name || '_' || level AS feature, position FROM lv
           UNION ALL
           SELECT n.column_name, NULL, n.column_name || '_nan',
                  CAST(coalesce((SELECT count(*) FROM lv WHERE lv.column_name = n.column_name), 0)
                       AS INTEGER) FROM names n)"""


OBSERVED_LEVELS_SQL = f"WITH {_CLEAN_CTE}{_levels_cte('true')} SELECT * FROM levels"


def _feature_table_sql(fitted_on: str) -> str:
    moments = ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in _SCALED)
    return (
        f"WITH {_FEATURES_CTE}{_levels_cte(fitted_on)}, st AS (SELECT {moments} FROM feat WHERE {fitted_on}) "
    ) + " UNION ALL ".join(
        f"SELECT Id, '{c}' AS feature, coalesce(({c} - m_{c}) / nullif(s_{c}, 0), 0) AS value "
        f"FROM feat, st" for c in _SCALED) + " UNION ALL " + " UNION ALL ".join(
        f"SELECT f.Id, l.feature, CASE WHEN l.level IS NULL THEN CAST(f.{c} IS NULL AS DOUBLE) "
        f"ELSE CAST(coalesce(f.{c} = l.level, false) AS DOUBLE) END FROM feat f JOIN levels l "
        f"ON l.column_name = '{c}'" for c in _STRING_COLUMNS)


FEATURE_TABLE_SQL = _feature_table_sql("true")
TRAIN_FIT_FEATURES_SQL = _feature_table_sql("origin = 'train'")

_FOLDS_CTE = """folds AS (
  SELECT Id, SalePrice, CAST((row_number() OVER (ORDER BY Id) - 1)
                             // (SELECT count(*) // 5 FROM house_sales) AS INTEGER) AS fold
  FROM house_sales QUALIFY fold < 5)"""

CONTIGUOUS_FOLDS_SQL = f"WITH {_FOLDS_CTE} SELECT Id, fold FROM folds"

FOLD_BASELINES_SQL = f"""WITH {_FOLDS_CTE},
preds AS (SELECT i.fold AS i, avg(f.SalePrice) AS pred
          FROM (SELECT DISTINCT fold FROM folds) i JOIN folds f ON f.fold <> i.fold GROUP BY i.fold),
sq AS (SELECT p.i, p.pred, f.fold = p.i AS is_val,
              (ln(CASE WHEN p.pred < 1 THEN 1 ELSE p.pred END) - ln(f.SalePrice)) ** 2 AS sl,
              (p.pred - f.SalePrice) ** 2 AS se FROM preds p, folds f)
SELECT CAST(i AS INTEGER) AS fold, count(*) FILTER (WHERE NOT is_val) AS n_train,
       count(*) FILTER (WHERE is_val) AS n_val, any_value(pred) AS pred,
       sqrt(avg(sl) FILTER (WHERE NOT is_val)) AS train_log_rmse,
       sqrt(avg(sl) FILTER (WHERE is_val)) AS val_log_rmse,
       avg(se) FILTER (WHERE is_val) AS val_mse
FROM sq GROUP BY i ORDER BY fold"""


def level_counts(clean: DataFrame) -> DataFrame:
    """Houses per categorical column and level (missing as a null level), most frequent
    first within each column; shows rare levels and near-constant columns."""
    strings = _string_columns(clean)
    pairs = ", ".join(f"'{c}', `{c}`" for c in strings)
    values = clean.selectExpr(f"stack({len(strings)}, {pairs}) AS (column_name, level)")
    return (values.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n_houses"))
            .orderBy("column_name", F.desc("n_houses"), F.asc_nulls_first("level")))


def house_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_counts(load_clean(spark, data_dir))


LEVEL_COUNTS_SQL = f"""WITH {_CLEAN_CTE}, vals AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS level FROM clean" for c in _STRING_COLUMNS) + """)
SELECT column_name, level, count(*) AS n_houses FROM vals GROUP BY ALL
ORDER BY column_name, n_houses DESC, level NULLS FIRST"""
