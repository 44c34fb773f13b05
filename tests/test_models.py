"""Test the ML jobs: exact results against brute force, and model quality on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from martline.banking.queries import chargeback_risk_scores
from martline.banking.risk import score_chargeback_risk
from martline.banking.sql import OPERATIONS_TO_SCORE
from martline.counters import segments
from martline.counters.queries import product_recommendations, user_taste_segments
from martline.counters.sql import BOUGHT_QUANTITIES, EARLIER_PURCHASES, LATER_PURCHASES
from tests.support import assert_matches_sql, fetch


def get_products_by_user(folder, purchases_sql):
    return {user: set(products) for user, products in fetch(purchases_sql, folder)}


def get_validated_recommendations(spark, folder):
    """Return recommended products by user, asserting they are unpurchased, complete and ranked."""
    purchased = get_products_by_user(folder, EARLIER_PURCHASES)
    known_products = set().union(*purchased.values())
    rows_by_user = defaultdict(list)
    for row in sorted(product_recommendations(spark, folder).collect()):
        rows_by_user[row.user_id].append(row)
    assert rows_by_user.keys() <= purchased.keys()
    recommended = {
        user: {row.product_id for row in rows_by_user[user]} for user in purchased
    }
    for user, rows in rows_by_user.items():
        assert (
            recommended[user] <= known_products
            and not recommended[user] & purchased[user]
        )
        assert (
            len(rows)
            == len(recommended[user])
            == min(10, len(known_products) - len(purchased[user]))
        )
        assert [row.rec_rank for row in rows] == list(range(1, len(rows) + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.product_id))
        assert all(math.isfinite(row.score) for row in rows)
    return recommended


def test_recommendations_handle_edge_case_orders(spark, awkward_tables):
    assert any(get_validated_recommendations(spark, awkward_tables).values())


def test_recommendations_beat_popularity_baseline_on_holdout(spark, large_tables):
    recommended = get_validated_recommendations(spark, large_tables)
    purchased = get_products_by_user(large_tables, EARLIER_PURCHASES)
    holdout = get_products_by_user(large_tables, LATER_PURCHASES)
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    hits = baseline_hits = 0
    for user in purchased.keys() & holdout.keys():
        top_products = bestsellers[: len(purchased[user]) + 10]
        unpurchased = [
            product for product in top_products if product not in purchased[user]
        ]
        hits += len(holdout[user] & recommended[user])
        baseline_hits += len(holdout[user].intersection(unpurchased[:10]))
    assert hits > 3 * baseline_hits > 0


def compute_unexplained_variance_ratio(spark, folder):
    """Validate each user's row and return the ratio of within-segment to total profile variance."""
    purchases = {
        (user, category): n for user, category, n in fetch(BOUGHT_QUANTITIES, folder)
    }
    quantities = pd.Series(purchases).unstack(fill_value=0)
    profiles = quantities.div(quantities.sum(axis=1), axis=0)
    users = (
        user_taste_segments(spark, folder).toPandas().set_index("user_id").sort_index()
    )

    squared_distances = (
        (profiles - profiles.groupby(users["segment"]).transform("mean")) ** 2
    ).sum(axis=1)
    assert users["total_quantity"].to_dict() == quantities.sum(axis=1).to_dict()
    assert users["distance"].tolist() == pytest.approx(
        (squared_distances**0.5).tolist(), abs=1e-7
    )
    assert users["segment"].between(0, 7).all()
    assert users["segment"].groupby(profiles.apply(tuple, axis=1)).nunique().max() == 1
    return squared_distances.sum() / ((profiles - profiles.mean()) ** 2).sum().sum()


def test_segments_explain_enough_profile_variance(spark, large_tables):
    assert compute_unexplained_variance_ratio(spark, large_tables) < 0.75


def test_centroid_distances_are_exact_on_edge_case_rows(spark, awkward_tables):
    assert compute_unexplained_variance_ratio(spark, awkward_tables) < 1


def test_segments_separate_users_by_rare_categories(spark):
    users = range(64)
    common = [(f"u{user}", f"common {n}", 1) for user in users for n in range(150)]
    rare = [(f"u{user}", f"rare {user % 32}", 1_000) for user in users]
    schema = "user_id string, category_id string, quantity long"
    rows = segments.taste_segments(
        spark.createDataFrame(common + rare, schema), 32
    ).collect()
    assert len({row.segment for row in rows}) == 32
    assert max(row.distance for row in rows) < 1e-6


def test_risk_scores_exceed_auc_threshold_on_holdout(spark, large_tables):
    scored = (
        chargeback_risk_scores(spark, large_tables)
        .select("risk", "charged_back")
        .toPandas()
    )
    labels = scored["charged_back"]
    concordant_pairs = (
        scored["risk"].rank()[labels].sum() - labels.sum() * (labels.sum() + 1) / 2
    )
    roc_auc = concordant_pairs / (labels.sum() * (~labels).sum())
    assert roc_auc > 0.72


def test_risk_scores_cover_edge_case_rows_without_label_leakage(awkward):
    transactions = awkward.read("bank_transactions")
    cutoff = date(2022, 11, 1)
    scored = score_chargeback_risk(transactions, cutoff)
    assert_matches_sql(scored.drop("risk"), OPERATIONS_TO_SCORE, awkward.folder)

    chargebacks = scored.select(*scored.columns[:3], lit("chargeback").alias("status"))
    rescored = score_chargeback_risk(
        transactions.unionByName(chargebacks, allowMissingColumns=True), cutoff
    )
    risks = [row.risk for row in sorted(scored.collect())]
    assert risks and all(0 <= risk <= 1 for risk in risks)
    assert [row.risk for row in sorted(rescored.collect())] == pytest.approx(
        risks, abs=1e-6
    )


@pytest.mark.parametrize(
    "job", [product_recommendations, user_taste_segments, chargeback_risk_scores]
)
def test_ml_jobs_return_no_rows_for_empty_tables(spark, empty_tables, job):
    assert job(spark, empty_tables).isEmpty()
