"""Whole signal and house jobs: row counts, consistency between outputs, quality floors."""

import math

from tabloom.operators.splits import stratified_quotas
from tabloom.plans import signal as S
from tabloom.plans import signal_model as SM


def test_signal_job(spark, sf_small):
    run = SM.signal_run(spark, sf_small)
    pred = run.predictions.toPandas()
    refined = S.refine(S.read_table(spark, sf_small, "signal_readings")).toPandas()
    counts = refined.groupby("ispoor").size().to_dict()
    quotas = stratified_quotas(counts, 0.2)
    assert pred.groupby("ispoor").size().to_dict() == {k: v for k, v in quotas.items() if v}
    assert ((pred.p_poor > 0.5) == (pred.predicted == 1)).all()
    majority = max(pred.ispoor.mean(), 1 - pred.ispoor.mean())
    accuracy = (pred.ispoor == pred.predicted).mean()
    assert accuracy >= majority - 0.02
    hist = run.history.toPandas()
    assert len(hist) == 250 and set(hist.fold) == set(range(5))
    assert hist[["train_acc", "val_acc"]].stack().between(0, 1).all()
    assert (hist[["train_loss", "val_loss"]] >= 0).all().all()
    summary = {r["metric"]: r for r in SM.signal_cv_summary(spark, sf_small).collect()}
    assert math.isclose(summary["val_acc"]["mean"], hist.val_acc.mean(), rel_tol=1e-9)
    assert math.isclose(summary["val_acc"]["sd"], hist.val_acc.std(ddof=0), rel_tol=1e-9)
    m = SM.signal_test_metrics(spark, sf_small).first()
    assert m["n"] == len(pred) and math.isclose(m["accuracy"], accuracy)
    series = SM.signal_prediction_series(spark, sf_small).toPandas()
    assert sorted(series.sample_index) == list(range(len(pred)))
    both = {r["method"]: r for r in SM.signal_rule_vs_model(spark, sf_small).collect()}
    assert math.isclose(both["model"]["accuracy"], accuracy)
    assert both["rule"]["n"] == both["model"]["n"] == len(pred)
