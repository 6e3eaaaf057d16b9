"""Cases that once gave wrong answers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tabloom.functions.columns import parse_literal_z_timestamp
from tabloom.plans import equipment, house, signal
from tabloom.sources.tables import read_table


def test_a_trailing_newline_is_another_layout(spark):
    df = spark.createDataFrame([("2024-7-6T4:40:4Z",), ("2024-7-6T4:40:4Z\n",)], "t string")
    found = [r[0] for r in df.select(parse_literal_z_timestamp(F.col("t"))).collect()]
    assert found[0] is not None and found[1] is None


def test_signal_indicators_do_not_depend_on_the_data(spark):
    df = spark.createDataFrame([(1, -90, -10, 5, 0, 0, 0), (2, -80, -11, 6, 0, 0, 1)],
                               "reading_id long, rsrp long, rsrq long, snr long, rat long, "
                               "CID long, ispoor long")
    found = signal.featurize(df, signal.fit_signal_scaler(df), signal.category_levels())
    assert found.columns == ["reading_id", "rsrp", "rsrq", "snr", "rat_1", "CID_1", "ispoor"]


def test_feature_names_may_hold_any_character(spark):
    names = ["a\\nb", "it's", "`x`"]
    wide = spark.createDataFrame([(1, 1.0, 0.0, 2.0)], "Id long, x0 double, x1 double, x2 double")
    assert {r.feature: r.value for r in house.long_features(wide, names).collect()} == dict(
        zip(names, [1.0, 0.0, 2.0]))


def test_features_fitted_on_training_readings(spark, sf_tiny):
    rows = signal.signal_train_fit_features(spark, sf_tiny).where("split = 'train'").toPandas()
    for column in signal.MEASUREMENTS:
        values = rows[column].dropna()
        assert abs(values.mean()) < 1e-9 and np.isclose(values.std(ddof=0), 1)


def test_a_column_may_have_any_number_of_levels(spark):
    houses = spark.range(20_000).selectExpr(
        "id AS Id", "'train' AS origin", "concat('z', id) AS Zone", "double(id) AS TotalBsmtSF",
        "double(1) AS FirstFlrSF", "double(2) AS SecondFlrSF", "double(3) AS SalePrice")
    found = house.feature_rows(houses).where("Id = 5").toPandas()
    assert len(found) == 20_000 + 1 + 4
    flags = found[found.feature.str.startswith("Zone_")]
    assert flags[flags.value == 1].feature.tolist() == ["Zone_z5"]


def test_equipment_features_are_fitted_on_training_sales(spark, sf_tiny):
    rows = equipment.equip_train_fit_features(spark, sf_tiny).toPandas().set_index("sale_id")
    sales = equipment.valid_sales(spark, sf_tiny)
    raw = equipment.feature_rows(sales).toPandas().set_index("sale_id").loc[rows.index]
    codes = sales.select("sale_id", "main_code", "combo_code").toPandas().set_index("sale_id").loc[rows.index]
    train = (rows["split"] == "train").to_numpy()
    assert train.sum() == len(rows) - -(-len(rows) // 5)
    x = raw[equipment.NUMERIC_FEATURES].to_numpy(float)
    sd = x[train].std(axis=0)
    assert np.allclose(np.array(rows.scaled.tolist()), (x - x[train].mean(axis=0)) / np.where(sd == 0, 1, sd))
    before = 0
    for code, index in (("main_code", "main_index"), ("combo_code", "combo_index")):
        places = {c: before + i for i, c in enumerate(sorted(set(codes[code][train])))}
        before += len(places)
        assert [places.get(c) for c in codes[code]] == [None if np.isnan(i) else i for i in rows[index]]
    assert set(rows.width) == {before} and np.allclose(rows.label, raw.label)
