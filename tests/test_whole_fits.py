"""Check that tuned tree models train on all input rows, without downsampling."""

import pytest

from wardlens.plans.study import FULL_SEARCHES


@pytest.mark.parametrize("model", ["forest", "boosted"])
def test_search_and_refit_train_on_all_rows(spark, model):
    train_df = spark.range(150_000).selectExpr(
        "int(id % 2) as label", "array(double(id)) as features"
    )
    assert FULL_SEARCHES[model].learner.instances(train_df).count() == 150_000
