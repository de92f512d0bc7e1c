import random

import pytest

from reelmart.operators.frames import create_literal_df
from reelmart.sources.scratch import materialize


@pytest.fixture(scope="session")
def lopsided(spread_out):
    """Return a skewed 900-row DataFrame: over half have team `big`, and over half have score 7."""
    rng = random.Random(3)
    rows = [
        (
            key,
            "big" if rng.random() < 0.6 else rng.choice(["a", "b", "c", "é", "😀"]),
            7 if rng.random() < 0.6 else rng.randrange(-20, 20),
            rng.choice([None, None, rng.randrange(-1000, 1000)]),
        )
        for key in rng.sample(range(-450, 450), 900)
    ]
    df = create_literal_df(
        spread_out, rows, "key bigint, team string, score bigint, value bigint"
    )
    return materialize(df.repartition(3))
