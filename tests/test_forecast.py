"""Forecasts of closing against the share of closed questions."""

import datetime as dt
import math

import pytest
from pyspark.ml import PipelineModel

from tagpulse.plans import analysis, forecast

SCHEMA = "id string, creation_date timestamp, closed_date timestamp, user_id int, tags array<string>"


def base_loss(known, cutoff):
    rows = [(r.creation_date.replace(tzinfo=dt.timezone.utc), r.label) for r in known.collect()]
    old = [y for t, y in rows if t <= cutoff - dt.timedelta(days=30)]
    share = sum(old) / len(old)
    new = [y for t, y in rows if t >= cutoff]
    return -sum(math.log(share if y else 1 - share) for y in new) / len(new)


def test_stored_questions(spark, small, scratch):
    questions = analysis.question_latest(spark, small)
    rows, loss = forecast.run_close_forecast(questions, f"{scratch}/model")
    assert loss <= 1.05 * base_loss(forecast.known_when_asked(questions), forecast.CUTOFF)
    assert rows.count() == questions.where("creation_date >= '2019-01-01'").count()
    assert rows.where("close_probability <= 0 or close_probability >= 1").count() == 0
    again = forecast.forecast(PipelineModel.load(f"{scratch}/model"), rows.drop("close_probability"))
    assert forecast.log_loss(again) == pytest.approx(loss)


def test_tags_that_tell(spark, scratch):
    # Questions made up for the test: those on one tag are closed after a day, others never or after 31 days.
    day = dt.timedelta(days=1)
    rows = []
    for i in range(600):
        asked = dt.datetime(2018, 6, 1) + i * day
        closed = asked + day if i % 3 == 0 else asked + 31 * day if i % 3 == 1 else None
        rows.append((str(i), asked, closed, i % 7, ["off-topic" if i % 3 == 0 else "sql"] if i % 10 else []))
    questions = spark.createDataFrame(rows, SCHEMA)
    _, loss = forecast.run_close_forecast(questions, f"{scratch}/model")
    assert loss < 0.7 * base_loss(forecast.known_when_asked(questions), forecast.CUTOFF)


def test_without_a_choice_of_outcomes(spark, scratch):
    one = spark.createDataFrame([("a", dt.datetime(2019, 5, 1), None, 1, ["x"])], SCHEMA)
    assert forecast.run_close_forecast(one, scratch)[0].first().close_probability == 0.5
    assert forecast.run_close_forecast(one.limit(0), scratch)[1] is None
