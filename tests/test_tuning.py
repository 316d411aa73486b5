"""Scores of recommender settings on an earlier week."""

from __future__ import annotations

import pytest

from retailrec import config
from retailrec.plans import popularity, tuning


def test_country_scores_equal_the_backtest_of_that_week(spark, sf0001, scratch):
    earlier = tuning.EarlierWeek(spark, sf0001, options=config.Options(train_end=config.VALIDATION_START))
    scores = tuning.country_scores(earlier, [(1.0, 7), (0.3, 31)]).where("window_days = 31").first()
    replayed = popularity.popularity_backtest(spark, sf0001, output_dir=f"{scratch}/backtest")
    week = replayed.where("week_start = '2025-05-25' and model = 'decayed'").first()
    assert scores.n_evaluated == week.n_pairs
    assert (scores.precision_at_k, scores.recall_at_k) == pytest.approx((week.precision_at_k, week.recall_at_k))
