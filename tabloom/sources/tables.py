"""Declared schemas of the job inputs and a loader that applies them.

Reading with a declared schema keeps types fixed however the files were produced, and
lets the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SIGNAL_READINGS = _schema(
    ("reading_id", _L), ("received_at", _TS), ("measured_at", _TS), ("rsrp", _L),
    ("rsrq", _L), ("snr", _L), ("rat", _L), ("CID", _L), ("ispoor", _L))

_EQUIP_ATTRS = (
    ("repair_num", _L), ("added_attr_num", _L), ("equip_level", _L), ("serverid", _L),
    ("sale_days", _L), ("kindid", _L), ("main_attrs", _S), ("main_attrs_value", _L),
    ("agg_added_first", _S), ("agg_added_first_value", _L), ("agg_added_second", _S),
    ("agg_added_second_value", _L), ("agg_added_third", _S), ("agg_added_third_value", _L),
    ("pay_date", _S))

EQUIP_SALES = _schema(("sale_id", _L), *_EQUIP_ATTRS, ("price", _D), ("crawled_at", _TS))
PRICE_REQUESTS = _schema(("request_id", _L), *_EQUIP_ATTRS, ("requested_at", _TS))
ATTR_RANGES = _schema(("attr", _S), ("kind", _S), ("level", _L), ("min", _L), ("max", _L))

_HOUSE_FEATURES = (
    ("Zone", _S), ("LotArea", _D), ("Street", _S), ("Alley", _S), ("Utility", _S),
    ("BuiltYear", _L), ("Quality", _L), ("Heating", _S), ("CentralAir", _S),
    ("TotalBsmtSF", _D), ("FirstFlrSF", _D), ("SecondFlrSF", _D), ("FullBath", _L),
    ("GarageCars", _D), ("Fence", _S), ("SaleCond", _S))
HOUSE_SALES = _schema(("Id", _L), *_HOUSE_FEATURES, ("SalePrice", _D))
HOUSE_LISTINGS = _schema(("Id", _L), *_HOUSE_FEATURES)

CACHE_FILES = _schema(("path", _S), ("length", _L), ("modified_at", _TS),
                      ("content", T.BinaryType()))
FILE_MANIFEST = _schema(("file_name", _S), ("sha1", _S))

SCHEMAS: dict[str, T.StructType] = {
    "signal_readings": SIGNAL_READINGS,
    "equip_sales": EQUIP_SALES,
    "price_requests": PRICE_REQUESTS,
    "attr_ranges": ATTR_RANGES,
    "house_sales": HOUSE_SALES,
    "house_listings": HOUSE_LISTINGS,
    "cache_files": CACHE_FILES,
    "file_manifest": FILE_MANIFEST,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema when one is known."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
