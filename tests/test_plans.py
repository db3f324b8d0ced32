"""Plan properties that matter at scale, read from the physical plans."""

from __future__ import annotations

import pytest

from conftest import sf_dir
from pricewise.operators import models, regression
from pricewise.plans import export, files, forecast, lookup
from pricewise.sources.tables import read_price_lines

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s, d: lookup.recommend_all_targets(s, d),
    lambda s, d: lookup.recommend_web_job(s, d),
    lambda s, d: lookup.clean_requests(s, d),
    lambda s, d: forecast.linear_fits(s, d),
    lambda s, d: files.bars_upsert(s, d),
    lambda s, d: export.index_forecast_drift(s, d),
])
def test_no_cartesian_products_or_row_udfs(spark, build):
    plan = _plan(build(spark, sf_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_models_are_fitted_without_python(spark):
    samples = regression.samples(regression.regression_bars(read_price_lines(spark, sf_dir("sf0.001"))))
    plan = _plan(models.fitted_models(samples))
    assert "Pandas" not in plan and "Python" not in plan and "Arrow" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan