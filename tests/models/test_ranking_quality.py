from pyspark.sql import functions as F

from reelmart.models.quality import compute_ranking_metrics
from reelmart.operators.frames import create_literal_df
from tests.support.results import collect_rows


def test_auc_distinguishes_near_equal_scores_and_counts_ties_as_half(spread_out):
    rows = [(0.5, False), (0.5 + 1e-12, True), (0.5 + 1e-12, False), (7.0, True)]
    scored_df = create_literal_df(spread_out, rows, "score double, outcome boolean")
    assert collect_rows(
        compute_ranking_metrics(scored_df, F.col("score"), F.col("outcome"))
    ) == [(4, 2, 0.875)]
