"""Plan shape: the feature bank is one shuffle by series and never leaves the JVM; profiles go column by column."""

import pytest

from tidecast.plans import demand, profiles


@pytest.mark.parametrize(
    "job",
    [demand.demand_lag_features, demand.demand_rolling_means, demand.demand_triangular_means,
     demand.demand_ewm_features, demand.noisy_lag_features],
)
def test_feature_jobs_use_one_exchange_and_no_python(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "FlatMapGroupsInPandas" not in plan


def test_a_profile_holds_one_columns_values_at_a_time(spark, sf001):
    plan = profiles.table_profile(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Expand" not in plan
