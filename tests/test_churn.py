"""The churn score ranks users it hasn't learned from."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from splitbook.operators import learning as L
from splitbook.plans.pipeline import Layers


def test_ranks_held_out_users_better_than_idle_days(spark, sf1):
    layers = Layers(spark, sf1)
    last = L.last_active_day(layers.activities)
    dates = [last - dt.timedelta(L.CHURN_DAYS * k) for k in range(1, L.CHURN_PAST_DATES + 1)]
    signals = L.churn_signals(layers.activities, layers.entries, dates).cache()
    held_out = F.pmod(F.xxhash64("username"), F.lit(3)) == 0
    scored = L.churn_model(signals.filter(~held_out)).transform(signals.filter(held_out))

    def area(column):
        return BinaryClassificationEvaluator(labelCol="lost", rawPredictionCol=column).evaluate(scored)

    assert area("rawPrediction") > area("log_days_inactive") + 0.02


def test_scores_only_active_users(spark, sf001):
    layers = Layers(spark, sf001)
    rows = L.churn_risk(layers.activities, layers.entries).collect()
    assert rows
    assert all(0 <= r["churn_score"] <= 1 and 0 <= r["days_inactive"] < L.CHURN_HISTORY_DAYS for r in rows)


def test_empty_log_gives_no_rows(spark, sf001):
    layers = Layers(spark, sf001)
    assert L.churn_risk(layers.activities.limit(0), layers.entries).isEmpty()
