"""The served model is replaced only by one with higher accuracy on new holdout matches."""

import pytest
from matchcast.models.settings import BoostingConfig
from matchcast.plans.model_data import champion_rates, model_dataset, rate_lookup
from matchcast.queries import models
from tests.support import accuracy, collect_dicts

GUESSING = BoostingConfig(1, depth=0)
LEARNING = BoostingConfig(20)


def test_promotes_only_if_accuracy_improves_on_edge_case_data(spark, odd):
    rows = collect_dicts(
        models.promote_model(spark, odd.folder, BoostingConfig(3, depth=2))
    )
    old_acc, new_acc = (
        accuracy([r | {"prob": r[col]} for r in rows])
        for col in ("old_prob", "new_prob")
    )
    assert {row["promoted"] for row in rows} == {new_acc > old_acc}
