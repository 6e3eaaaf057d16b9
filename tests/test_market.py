"""Comparable sales and price trends against DuckDB statements that pair every row."""

import pytest
from pyspark.sql import functions as F

from tabloom.operators.running import running_totals
from tabloom.plans import market as M

from .conftest import assert_same_rows, duck_for

CASES = [
    ("equip_comparable_sales", M.COMPARABLE_SALES_SQL),
    ("equip_price_trend", M.PRICE_TREND_SQL),
    ("house_comparable_sales", M.COMPARABLE_HOUSES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(M, name)(spark, data_dir), duck_for(data_dir).execute(sql).df())


def test_running_totals_across_blocks(spark):
    rows = spark.range(100).select(F.lit("a").alias("k"), "id", F.lit(1).alias("n"),
                                   (F.col("id") % 7).alias("m"))
    got = running_totals(rows, ["k"], F.floor(F.col("id") / 9), ["id"], ["n"], ["m"]).collect()
    assert all((r["n_upto"], r["m_upto"]) == (r["id"] + 1, min(r["id"], 6)) for r in got)


def test_nearest_houses_with_ties_and_few_candidates(spark):
    # made-up houses: six of one size, and a zone with a single sale
    sold = spark.createDataFrame(
        [(i, "A", 5, 100.0, float(i)) for i in range(6)] + [(9, "B", 5, 70.0, 9.0)],
        "Id long, Zone string, Quality long, TotalSF double, SalePrice double")
    listed = spark.createDataFrame([(20, "A", 5, 90.0), (21, "B", 5, 900.0), (22, None, 5, 90.0)],
                                   "Id long, Zone string, Quality long, TotalSF double")
    got = M.comparable_houses(sold, listed).orderBy("Id", "rank").collect()
    assert [(r["Id"], r["rank"], r["sold_id"], r["sf_gap"]) for r in got] == [
        (20, 1, 0, 10.0), (20, 2, 1, 10.0), (20, 3, 2, 10.0), (21, 1, 9, 830.0)]


def _sales(spark):
    """Made-up sales, some without a level or kind."""
    rows = [(1, "might", 60, 1, "2024-01-02", 10.0), (2, "might", None, 1, "2024-01-03", 20.0),
            (3, "might", None, 1, "2024-01-04", 40.0), (4, "might", 60, None, "2024-01-05", 30.0)]
    return spark.createDataFrame(rows, "sale_id long, main_attrs string, equip_level long, kindid long, "
                                       "at string, price double").withColumn("pay_ts", F.to_timestamp_ntz("at"))


def test_requests_without_a_level_or_kind_have_no_comparable_sales(spark):
    asked = spark.createDataFrame([(1, "might", None, 1), (2, "might", 60, None), (3, "might", 60, 1)],
                                  "request_id long, main_attrs string, equip_level long, kindid long")
    asked = asked.withColumn("requested_at", F.lit("2024-01-05 12:00:00").cast("timestamp_ntz"))
    found = M.comparable_sales(asked, _sales(spark)).orderBy("request_id").collect()
    assert [(r["n_comparable"], r["sale_id"]) for r in found] == [(0, None), (0, None), (1, 1)]


def test_sales_without_a_level_count_in_trend_and_baseline(spark):
    trend = M.price_trend(_sales(spark)).collect()
    assert {(r["equip_level"], r["n_sales"], r["median_price"]) for r in trend} == {(60, 2, 20.0), (None, 2, 30.0)}
    rows = _sales(spark).withColumn("label", F.col("price"))
    assert M.E.huber_baseline(rows).first()["n"] == 4
