"""House cleaning, profiling, feature and fold tables against DuckDB statements."""

import math

import pytest

from tabloom.models.mlp import MLPSpec
from tabloom.models.trainer import TrainConfig, Trainer
from tabloom.plans import house as H

from .conftest import assert_same_rows, duck_for

CASES = [
    ("house_clean_tables", H.CLEAN_TABLES_SQL, False),
    ("house_missing_values", H.MISSING_VALUES_SQL, False),
    ("house_schema_profile", H.SCHEMA_PROFILE_SQL, False),
    ("house_stacked_table", H.STACKED_TABLE_SQL, False),
    ("house_stacked_preview", H.STACKED_PREVIEW_SQL, True),
    ("house_total_sf", H.TOTAL_SF_SQL, False),
    ("house_scaler_fit", H.SCALER_FIT_SQL, False),
    ("house_observed_levels", H.OBSERVED_LEVELS_SQL, False),
    ("house_feature_table", H.FEATURE_TABLE_SQL, False),
    ("house_train_fit_features", H.TRAIN_FIT_FEATURES_SQL, False),
    ("house_contiguous_folds", H.CONTIGUOUS_FOLDS_SQL, False),
    ("house_fold_baselines", H.FOLD_BASELINES_SQL, True),
    ("house_level_counts", H.LEVEL_COUNTS_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql, ordered):
    data_dir = request.getfixturevalue(which)
    got = getattr(H, name)(spark, data_dir)
    want = duck_for(data_dir).execute(sql).df()
    assert_same_rows(got, want, ordered=ordered)


def test_model_inputs_are_the_feature_table(spark, sf_small):
    """Written out as indicators, the positions give the features of the table."""
    clean = H.load_clean(spark, sf_small)
    inputs, dense, width = H.model_inputs(clean)
    rows = inputs.toPandas()
    table = H.feature_rows(clean).toPandas()
    per_house = table[table.value != 0].groupby("Id")
    levels = H.observed_levels_frame(clean).toPandas()
    assert width == len(levels) and dense == table.feature.nunique() - width
    sizes = levels.groupby("column_name").size()
    strings = [c for c in clean.columns if c in sizes.index]
    names = {}
    for i, c in enumerate(strings):
        for r in levels[levels.column_name == c].itertuples():
            names[int(sizes[strings[:i]].sum()) + r.position] = r.feature
    flags = {i: set(g.feature) & set(names.values()) for i, g in per_house}
    assert len(rows) == clean.count()
    assert all({names[k] for k in r.idx} == flags[r.Id] for r in rows.itertuples())


def test_looking_up_levels_leaves_the_houses_in_place(spark):
    """A shuffle by a column with two levels would give all houses to two tasks."""
    houses = spark.range(100).selectExpr(
        "id AS Id", "if(id % 10 = 0, 'test', 'train') AS origin", "if(id % 7 = 0, null, concat('z', id % 2)) AS Zone",
        "double(id) AS TotalBsmtSF", "double(1) AS FirstFlrSF", "double(2) AS SecondFlrSF", "double(100) AS SalePrice")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")   # as for tables of which Spark doesn't know that they are small
    try:
        inputs, _, width = H.model_inputs(houses)
        plan = inputs._jdf.queryExecution().executedPlan().toString()
        found = {r["Id"]: r["idx"] for r in inputs.collect()}
    finally:
        spark.conf.set(threshold, before)
    assert "hashpartitioning" not in plan
    assert width == 3 and found == {i: [2 if i % 7 == 0 else i % 2] for i in range(100)}


def test_baselines_leave_out_prices_without_a_logarithm(spark):
    """Their rows once lowered the log error."""
    rows = [(0, 2.0), (0, 8.0), (0, 0.0), (0, None), (1, 4.0), (1, 4.0)]
    folded = spark.createDataFrame(rows, "fold int, SalePrice double")
    found = {r["fold"]: r for r in H.fold_baselines(folded).collect()}
    assert (found[0]["n_train"], found[0]["n_val"], found[0]["pred"]) == (2, 4, 4.0)
    assert math.isclose(found[0]["val_log_rmse"], math.log(2))
    assert math.isclose(found[1]["train_log_rmse"],
                        math.sqrt(sum(math.log(v * 0.3) ** 2 for v in (2, 8)) / 2))


def test_a_column_of_the_network_may_have_20000_levels(spark):
    houses = spark.range(20_000).selectExpr(
        "id AS Id", "if(id % 10 = 0, 'test', 'train') AS origin", "concat('z', id) AS Zone",
        "double(id % 7) AS TotalBsmtSF", "double(1) AS FirstFlrSF", "double(2) AS SecondFlrSF",
        "double(100 + id % 7) AS SalePrice")
    inputs, dense, width = H.model_inputs(houses)
    assert width == 20_001
    spec = MLPSpec(dense_dim=dense, sparse_width=width, hidden=[2], loss="mse", weight_decay=0.1, lr=0.01)
    trainer = Trainer(spark, {0: spec}, {0: None}, TrainConfig(epochs=2, batch_size=256))
    rows = inputs.selectExpr("Id AS key", "CAST(null AS INT) AS fold", "x", "idx", "SalePrice AS y")
    history = trainer.run(trainer.prepare(rows.where("origin = 'train'"))).history
    assert history[0]["n_train"] == 18_000 and history[1]["train_loss"] < history[0]["train_loss"]
