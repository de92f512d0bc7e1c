import random

import pytest

from reelmart.operators.frames import create_literal_df
from reelmart.operators.top_k import top_k_unseen_items
from tests.support.results import collect_rows


@pytest.mark.parametrize("k", [1, 4])
def test_top_k_unseen_items_matches_linear_scan_of_each_ranking(spread_out, k):
    rng = random.Random(k)
    rankings = {"long": rng.sample(range(40), 40), "short": [3, 1]}
    seen = {user: rng.sample(range(45), user) for user in range(46)}
    seen[46], seen[47] = rankings["long"][:38], rankings["long"][::2]
    ranking_rows = [
        (name, item, rank)
        for name in rankings
        for rank, item in enumerate(rankings[name], 1)
    ]
    user_rows = [
        (user, name, len(items)) for user, items in seen.items() for name in rankings
    ]
    seen_rows = [(user, item) for user, items in seen.items() for item in items]

    top_k_df = top_k_unseen_items(
        create_literal_df(
            spread_out, ranking_rows, "chart string, item int, place bigint"
        ),
        create_literal_df(
            spread_out, user_rows, "reader int, chart string, seen_count bigint"
        ),
        create_literal_df(spread_out, seen_rows, "reader int, item int"),
        reader="reader",
        chart="chart",
        item="item",
        k=k,
    )

    assert sorted(collect_rows(top_k_df, "reader", "chart", "position", "item")) == [
        (user, name, position, item)
        for user, name, _ in user_rows
        for position, item in enumerate(
            [i for i in rankings[name] if i not in seen[user]][:k], 1
        )
    ]
