"""The whole overview run and the return model."""

from readerlens.plans import audience
from readerlens.plans.overview import site_overview_reports


def test_return_model_beats_chance_on_held_out_users(spark, sf01):
    """Held-out users (a fifth, by id hash) are ranked better than chance."""
    rows = {(r.kind, r.name): r.value for r in audience.predict_user_return(spark, sf01).collect()}
    assert rows[("metric", "new_visitors")] > 1000
    assert rows[("metric", "auc_held_out")] > 0.6
    assert ("coefficient", "first_week_days") in rows
