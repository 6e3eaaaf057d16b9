"""Evidence beside model prices: comparable sales of equipment and houses, and price trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.running import running_totals
from ..sources.tables import read_table
from . import equipment as E
from . import house as H
from .common import materialize

COMPARABLE_BY = ["main_attrs", "equip_level", "kindid"]
TREND_BY = ["month", "main_attrs", "equip_level"]
N_HOUSES = 3
SF_BLOCK = 50  # square feet whose floor areas are ranked together


def comparable_sales(requests: DataFrame, valid: DataFrame) -> DataFrame:
    """For each request, how many earlier sales are comparable, and the latest of them.

    Comparable sales have the request's main attribute, level and kind.  Sales and requests
    are put on one time line per such group and each request takes the running count and
    the running latest sale, so no request is paired with every sale of its group.  Sales
    that lack one of the three are comparable with nothing.
    """
    valid = valid.dropna(subset=COMPARABLE_BY)
    sale = F.struct("pay_ts", "sale_id", "price")
    sales = valid.select(*COMPARABLE_BY, F.col("pay_ts").alias("at"), F.lit(1).alias("n"),
                         sale.alias("latest"), F.lit(None).cast("long").alias("request_id"))
    asked = requests.select(*COMPARABLE_BY, F.col("requested_at").alias("at"), F.lit(0).alias("n"),
                            F.lit(None).cast(sales.schema["latest"].dataType).alias("latest"),
                            "request_id")
    # at the same moment the request (n = 0) comes first: only sales before it count
    line = running_totals(materialize(sales.unionByName(asked)), COMPARABLE_BY,
                          F.to_date("at"), ["at", "n"], sums=["n"], maxima=["latest"])
    return line.where("n = 0").select(
        "request_id", F.col("n_upto").cast("long").alias("n_comparable"), "latest_upto.sale_id",
        "latest_upto.pay_ts", "latest_upto.price")


def equip_comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparable_sales(read_table(spark, data_dir, "price_requests"),
                            E.valid_sales(spark, data_dir))


def price_trend(valid: DataFrame) -> DataFrame:
    """Exact median price per month, main attribute and level, and its change in a month.

    Prices are counted first; the median is where the running count passes the middle.
    """
    prices = materialize(
        valid.withColumn("month", F.trunc(F.to_date("pay_ts"), "month"))
        .groupBy(*TREND_BY, "price").agg(F.count(F.lit(1)).alias("n")))
    block = F.floor(8 * F.log1p(F.greatest("price", F.lit(0.0))))
    counted = running_totals(prices, TREND_BY, block, ["price"], sums=["n"])
    sizes = prices.groupBy(*[F.col(c).alias(f"_{c}") for c in TREND_BY]).agg(F.sum("n").alias("n_sales"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in TREND_BY]

    def at(place: str):
        return F.max(F.when(F.expr(f"n_upto >= {place} AND n_upto - n < {place}"), F.col("price")))

    medians = counted.join(sizes, same).groupBy(*TREND_BY, "n_sales").agg(
        ((at("(n_sales + 1) DIV 2") + at("n_sales DIV 2 + 1")) / 2).alias("median_price"))
    months = Window.partitionBy("main_attrs", "equip_level").orderBy("month")
    is_next = F.lag("month").over(months) == F.add_months("month", -1)
    before = F.when(is_next, F.lag("median_price").over(months))
    return medians.select(*TREND_BY, "n_sales", "median_price",
                          (F.try_divide("median_price", before) - 1).alias("change"))


def equip_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_trend(E.valid_sales(spark, data_dir))


def comparable_houses(sold: DataFrame, listed: DataFrame, n: int = N_HOUSES) -> DataFrame:
    """For each listed house, the ``n`` sold houses nearest in floor area, of the same zone and
    quality; ties go to the smaller id.

    The floor areas sold in a group are numbered, each with its ``n`` smallest ids.  The
    nearest houses then are among the ``n`` areas up to the listing's and the ``n`` above it,
    so a listing meets a few rows whatever the size of its group.
    """
    by = ["Zone", "Quality"]
    same_area = Window.partitionBy(*by, "TotalSF").orderBy("Id")
    areas = (sold.where("Zone IS NOT NULL AND Quality IS NOT NULL AND TotalSF IS NOT NULL")
             .withColumn("nth", F.row_number().over(same_area)).where(F.col("nth") <= n)
             .groupBy(*by, "TotalSF").agg(F.collect_list(F.struct("Id", "SalePrice")).alias("houses"))
             .withColumn("n", F.lit(1)))
    wanted = (listed.where("Zone IS NOT NULL AND Quality IS NOT NULL AND TotalSF IS NOT NULL")
              .select("Id", *by, "TotalSF", F.lit(0).alias("n")))
    # at the same area the sold houses come first
    line = materialize(running_totals(
        materialize(areas.unionByName(wanted, allowMissingColumns=True)).withColumn("later", -F.col("n")),
        by, F.floor(F.col("TotalSF") / SF_BLOCK), ["TotalSF", "later"], sums=["n"]))
    numbered = line.where("n = 1").select(*by, F.col("n_upto").alias("place"),
                                          F.col("TotalSF").alias("sold_sf"), "houses")
    near = F.sequence(F.col("n_upto") - (n - 1), F.col("n_upto") + n)
    pairs = (line.where("n = 0").select("Id", *by, "TotalSF", F.explode(near).alias("place"))
             .join(numbered, [*by, "place"]).withColumn("house", F.explode("houses")))
    gap = F.abs(F.col("sold_sf") - F.col("TotalSF"))
    nearest = Window.partitionBy("Id").orderBy("sf_gap", "sold_id")
    return (pairs.select("Id", F.col("house.Id").alias("sold_id"), gap.alias("sf_gap"),
                         "house.SalePrice")
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= n)
            .select("Id", "rank", "sold_id", "sf_gap", "SalePrice"))


def house_comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    houses = H.with_total_sf(H.load_clean(spark, data_dir))
    return comparable_houses(houses.where("origin = 'train'"), houses.where("origin = 'test'"))


# ------------------------------------------------------------------ reference SQL

COMPARABLE_SALES_SQL = f"""WITH {E._BASE_CTE}
SELECT r.request_id, count(v.sale_id) AS n_comparable,
       max_by(v.sale_id, (v.pay_ts, v.sale_id)) AS sale_id, max(v.pay_ts) AS pay_ts,
       max_by(v.price, (v.pay_ts, v.sale_id)) AS price
FROM price_requests r LEFT JOIN valid v ON v.main_attrs = r.main_attrs
     AND v.equip_level = r.equip_level AND v.kindid = r.kindid AND v.pay_ts < r.requested_at
GROUP BY r.request_id"""

PRICE_TREND_SQL = f"""WITH {E._BASE_CTE},
months AS (SELECT CAST(date_trunc('month', pay_ts) AS DATE) AS month, main_attrs, equip_level,
                  count(*) AS n_sales, median(price) AS median_price FROM valid GROUP BY ALL)
SELECT m.*, CASE WHEN b.median_price <> 0 THEN m.median_price / b.median_price - 1 END AS change
FROM months m LEFT JOIN months b ON b.main_attrs IS NOT DISTINCT FROM m.main_attrs
     AND b.equip_level IS NOT DISTINCT FROM m.equip_level AND b.month = m.month - INTERVAL 1 MONTH"""

COMPARABLE_HOUSES_SQL = f"""WITH
sold AS (SELECT *, TotalBsmtSF + FirstFlrSF + SecondFlrSF AS sf FROM house_sales
         WHERE Zone NOT IN {H.MISSING_TOKENS}),
listed AS (SELECT *, TotalBsmtSF + FirstFlrSF + SecondFlrSF AS sf FROM house_listings)
SELECT l.Id, CAST(row_number() OVER (PARTITION BY l.Id ORDER BY abs(s.sf - l.sf), s.Id) AS INTEGER)
             AS rank, s.Id AS sold_id, abs(s.sf - l.sf) AS sf_gap, s.SalePrice
FROM listed l JOIN sold s ON s.Zone = l.Zone AND s.Quality = l.Quality AND s.sf IS NOT NULL
     AND l.sf IS NOT NULL
QUALIFY rank <= 3"""
