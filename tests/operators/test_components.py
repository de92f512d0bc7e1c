import random
from itertools import pairwise

from reelmart.operators.components import connected_components
from reelmart.operators.frames import create_literal_df
from tests.support.results import collect_by_key


def test_long_chains_and_large_stars_resolve_to_minimum_node_id(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *pairwise(range(300, 400)),
        *((n, 1200) for n in range(399, 1200)),
    ]
    edges_df = create_literal_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    expected = {
        node: 0 if node < 300 else 300 for node in range(1201) if node not in (0, 300)
    }
    assert collect_by_key(connected_components(edges_df), "node", "parent") == expected
