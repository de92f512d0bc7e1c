import numpy as np
import pytest

from reelmart import read_published
from reelmart.models.customer_clusters import rfm_clusters
from reelmart.plans.rfm_sql import RFM_SEGMENTS
from tests.support.results import (
    assert_same_rows,
    run_duckdb_query,
    collect_by_key,
    collect_rows,
)


def test_clusters_are_compact_and_numbered_by_descending_spend(spark, sample, output):
    rows = np.array(collect_rows(rfm_clusters(spark, sample, output)), dtype=float)
    _, recency, frequency, spend, cluster = rows.T
    features = np.column_stack([recency, np.log1p(frequency), np.log1p(spend.clip(0))])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    cluster_masks = [cluster == cluster_id for cluster_id in range(1, 7)]

    inertia = sum(
        ((features[mask] - features[mask].mean(axis=0)) ** 2).sum()
        for mask in cluster_masks
    )
    assert inertia <= 0.25 * (features**2).sum()
    mean_spend = [spend[mask].mean() for mask in cluster_masks]
    assert mean_spend == sorted(mean_spend, reverse=True)
    centroids_df = read_published(spark, output)["centres"].orderBy("cluster")
    assert collect_rows(centroids_df, "customers") == [
        mask.sum() for mask in cluster_masks
    ]
    assert collect_rows(centroids_df, "recency_days") == pytest.approx(
        [recency[mask].mean() for mask in cluster_masks]
    )


def test_all_scored_customers_are_clustered_with_contiguous_ids(spark, any_tables):
    clustered_df = rfm_clusters(spark, any_tables)
    rfm_df = clustered_df.drop("cluster")
    assert_same_rows(
        rfm_df, run_duckdb_query(any_tables, RFM_SEGMENTS).select(rfm_df.columns)
    )
    cluster_ids = sorted(set(collect_rows(clustered_df, "cluster")))
    assert cluster_ids == [1, 2, 3, 4, 5, 6][: len(cluster_ids)]


def test_identical_customers_share_a_cluster_in_small_datasets(spark, shop):
    for amount in ("1.00", "9.00", "1.00"):
        shop.rental(amount, customer_id=shop.add("renter"))
    clusters = collect_by_key(
        rfm_clusters(spark, shop.write()), "customer_id", "cluster"
    )
    assert clusters == {1: 2, 2: 1, 3: 2}
