import random

import pytest

from reelmart.operators.chains import resolve_final_keys
from reelmart.operators.frames import create_literal_df
from tests.support.results import collect_by_key

KEY_CHANGE_CASES = {
    "swap through a spare key": [(1, 9), (2, 1), (9, 2)],
    "back where it began": [(1, 2), (2, 3), (3, 1)],
    "an earlier move is not followed": [(2, 3), (1, 2)],
    "long chain": [(key, key + 1) for key in range(70)],
    "reused keys": [
        tuple(random.Random(seq).sample(range(30), 2)) for seq in range(120)
    ],
}


@pytest.mark.parametrize("moves", KEY_CHANGE_CASES.values(), ids=KEY_CHANGE_CASES)
def test_final_keys_match_sequential_replay_of_key_changes(spark, moves):
    key_mapping = {old: old for old, _ in moves}
    for old, new in moves:
        key_mapping = {
            original: new if current == old else current
            for original, current in key_mapping.items()
        }
    changelog = [(seq, *change) for seq, change in enumerate(moves)][::-1]

    resolved_df = resolve_final_keys(
        create_literal_df(
            spark, changelog, "seq bigint, old_key bigint, new_key bigint"
        )
    )

    assert collect_by_key(resolved_df, "old_key", "new_key") == {
        original: final for original, final in key_mapping.items() if original != final
    }
