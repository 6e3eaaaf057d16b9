"""Signal job tables against DuckDB statements of the same results."""

import pytest

from tabloom.plans import signal as S

from .conftest import assert_same_rows, duck_for

CASES = [
    ("signal_label_counts", S.LABEL_COUNTS_SQL, True),
    ("signal_conflicting_labels", S.CONFLICTING_LABELS_SQL, False),
    ("signal_scaler_fit", S.SCALER_FIT_SQL, False),
    ("signal_feature_table", S.FEATURE_TABLE_SQL, False),
    ("signal_train_fit_features", S.TRAIN_FIT_FEATURES_SQL, False),
    ("signal_stratified_split", S.STRATIFIED_SPLIT_SQL, False),
    ("signal_class_weights", S.CLASS_WEIGHTS_SQL, False),
    ("signal_kfold_assignment", S.KFOLD_ASSIGNMENT_SQL, False),
    ("signal_batch_plan", S.BATCH_PLAN_SQL, False),
    ("signal_rule_metrics", S.RULE_METRICS_SQL, False),
    ("signal_weighted_cross_entropy", S.WEIGHTED_CROSS_ENTROPY_SQL, False),
    ("signal_refine_readings", S.REFINED_READINGS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql, ordered):
    data_dir = request.getfixturevalue(which)
    got = getattr(S, name)(spark, data_dir)
    want = duck_for(data_dir).execute(sql).df()
    assert_same_rows(got, want, ordered=ordered)


def test_split_laws(spark, sf_small):
    split = S.signal_stratified_split(spark, sf_small).toPandas()
    n = len(split)
    t = -(-n // 5)
    assert (split.split == "test").sum() == t
    again = S.signal_stratified_split(spark, sf_small).toPandas()
    assert split.sort_values("reading_id").split.tolist() == \
        again.sort_values("reading_id").split.tolist()


def test_fold_sizes(spark, sf_small):
    folds = S.signal_kfold_assignment(spark, sf_small).toPandas()
    m = len(folds)
    sizes = folds.groupby("fold").size().sort_index().tolist()
    q, r = divmod(m, 5)
    assert sizes == [q + 1] * r + [q] * (5 - r)
