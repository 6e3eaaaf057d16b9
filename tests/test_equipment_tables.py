"""Equipment feature, coverage and ingest tables against DuckDB statements."""

import pytest

from tabloom.plans import equipment as E
from tabloom.sources.tables import read_table

from .conftest import assert_same_rows, duck_for

CASES = [
    ("equip_attr_vocabulary", E.ATTR_VOCABULARY_SQL, False),
    ("equip_combination_keys", E.COMBINATION_KEYS_SQL, False),
    ("equip_category_codes", E.CATEGORY_CODES_SQL, False),
    ("equip_unknown_categories", E.UNKNOWN_CATEGORIES_SQL, False),
    ("equip_date_parts", E.DATE_PARTS_SQL, False),
    ("equip_sales_ingest", E.SALES_INGEST_SQL, False),
    ("equip_numeric_features", E.NUMERIC_FEATURES_SQL, False),
    ("equip_scaler_fit", E.SCALER_FIT_SQL, False),
    ("equip_scaled_features", E.SCALED_FEATURES_SQL, False),
    ("equip_indicator_positions", E.INDICATOR_POSITIONS_SQL, False),
    ("equip_holdout_split", E.HOLDOUT_SPLIT_SQL, False),
    ("equip_batch_plan", E.BATCH_PLAN_SQL, False),
    ("equip_unobserved_combinations", E.UNOBSERVED_COMBINATIONS_SQL, False),
    ("equip_combo_counts", E.COMBO_COUNTS_SQL, True),
    ("equip_main_attr_counts", E.MAIN_ATTR_COUNTS_SQL, True),
    ("equip_value_range_violations", E.VALUE_RANGE_VIOLATIONS_SQL, False),
    ("equip_huber_baseline", E.HUBER_BASELINE_SQL, False),
    ("equip_unscorable_requests", E.UNSCORABLE_REQUESTS_SQL, False),
    ("equip_request_features", E.REQUEST_FEATURES_SQL, False),
    ("equip_sales_upsert", E.SALES_UPSERT_SQL, False),
    ("equip_quarantine_reasons", E.QUARANTINE_REASONS_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql, ordered):
    data_dir = request.getfixturevalue(which)
    got = getattr(E, name)(spark, data_dir)
    want = duck_for(data_dir).execute(sql).df()
    assert_same_rows(got, want, ordered=ordered)


def test_validation_matches_each_date_once_and_is_compiled(spark, sf_tiny, capsys):
    sales, ranges = (read_table(spark, sf_tiny, t) for t in ("equip_sales", "attr_ranges"))
    E.validate_sales(sales, E.Encoders(ranges)).select("pay_ts", "reasons").explain()
    plan = capsys.readouterr().out
    assert plan.count("RLIKE(") == 1 and "regexp_extract" not in plan
    assert "filter(array(" not in plan
