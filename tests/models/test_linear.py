import pytest
from pyspark.sql import functions as F

from reelmart.models.linear import LinearModel, fit_probability, fit_value
from reelmart.operators.frames import create_literal_df
from tests.support.results import collect_rows

SCHEMA = "x double, constant double, y double, weight bigint"


def fit_and_predict(spark, fit_fn, rows, label):
    train_df = create_literal_df(
        spark, [(x, 1.0, y, weight) for x, y, weight in rows], SCHEMA
    )
    model = fit_fn(train_df, ["x", "constant"], label)
    assert LinearModel.from_table(model.to_table(spark)) == model
    return collect_rows(
        train_df.select(model.score() if fit_fn is fit_value else model.probability())
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(0, 0, 3), (0, 1, 1), (1, 0, 1), (1, 1, 3)], [0.25, 0.25, 0.75, 0.75]),
        (
            [(0, 0, 9 * 10**6), (0, 1, 10**6), (1, 0, 10**6), (1, 1, 10**6)],
            [0.1, 0.1, 0.5, 0.5],
        ),
        ([(0, 0, 3), (0, 1, 1)], [0.25, 0.25]),
        ([(0, 0, 1), (1, 1, 1)], [0, 1]),
        ([(0, 1, 1), (1, 1, 1)], [0.75, 0.75]),
    ],
    ids=["weighted", "heavily weighted", "nothing varies", "separable", "one outcome"],
)
def test_fit_probability_predicts_expected_probabilities(spark, rows, expected):
    predictions = fit_and_predict(spark, fit_probability, rows, F.col("y") > 0)
    assert predictions == pytest.approx(expected, abs=0.02)


@pytest.mark.parametrize(
    "rows",
    [
        [(0, 1, 1), (2, 5, 1)],
        [(0, 2, 1), (1, 2, 1)],
        [(0, 0, 1), (1, 0, 1)],
        [(3, 7, 1)],
    ],
    ids=["line", "flat", "zero", "one row"],
)
def test_fit_value_recovers_training_labels(spark, rows):
    predictions = fit_and_predict(spark, fit_value, rows, F.col("y"))
    assert predictions == pytest.approx([y for _, y, _ in rows], abs=0.02)
