"""The linear price model: better than group means, saved once, prices for every request."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabloom.plans import equipment as E
from tabloom.plans import linear_price as L
from tabloom.session import checkpoint_frame, work_path
from tabloom.sources.tables import read_table


def test_prices_every_request(spark, sf_small):
    requests = read_table(spark, sf_small, "price_requests")
    priced = L.equip_linear_pricing(spark, sf_small)
    assert priced.count() == requests.count() == priced.select("request_id").distinct().count()
    assert priced.where("price IS NULL AND status IN ('ok', 'unseen')").count() == 0
    assert priced.where("price IS NOT NULL AND status NOT IN ('ok', 'unseen')").count() == 0
    refused = E.equip_unscorable_requests(spark, sf_small).select("request_id", F.when(
        F.col("reason").startswith("unobserved"), "unseen").otherwise(F.col("reason")))
    found = priced.where("status <> 'ok'").select("request_id", "status")
    assert found.exceptAll(refused).count() == 0 and refused.exceptAll(found).count() == 0


def test_beats_group_means_and_is_loaded_again(spark, sf_small):
    sales = E.valid_sales(spark, sf_small).withColumn("label", F.log1p("price"))
    rows = checkpoint_frame(L.model_rows(sales, "sale_id", "label"))
    folder = work_path(spark, "prices")
    _, errors, loaded = L.fit_or_load_prices(rows, folder)
    assert not loaded and errors["validation_huber"] < errors["baseline_huber"]
    assert L.fit_or_load_prices(rows, folder)[1:] == (errors, True)
    assert not L.fit_or_load_prices(rows.where("sale_id % 3 > 0"), folder)[2]


def test_the_regression_reads_features_without_their_names(spark):
    rows = spark.createDataFrame([(i, float(i % 7), f"m{i % 3}", f"m{i % 3}-c{i}") for i in range(50)],
                                 "sale_id long, label double, main_attrs string, combo_key string")
    rows = rows.select("*", *[F.lit(1.0).alias(name) for name in E.NUMERIC_FEATURES])
    steps, features = L.model_features(rows)
    assert steps.transform(rows).schema["features"].metadata and not features.schema["features"].metadata
    assert features.count() == 50 and features.first()["features"].size == len(E.NUMERIC_FEATURES) + 3 + 50
