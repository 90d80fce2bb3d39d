"""Evaluate models against simple baselines on a holdout period and check for data leakage."""

import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, connect_duckdb
from tests.samples import make_df, make_sale, make_transactions_df
from tillroll.models import forecast, recommendations, repeat_purchase, segments
from tillroll.models.votes import compute_top_k_votes
from tillroll.plans import inputs
from tillroll.plans.learning import queries
from tillroll.plans.statements import load_statement
from tillroll.sources.scratch import Scratch
from tillroll.sources.tables import SnapshotTable


def perturb_last_days(transactions_df, days: int):
    """Replace amounts, products and customers in the last `days` days with dummy values."""
    max_invoice_date = transactions_df.agg(F.max("invoice_date")).first()[0]
    is_recent = F.datediff(F.lit(max_invoice_date.date()), "invoice_date") < days
    replacements = {
        "total_amount": F.lit(Decimal("999.00")),
        "stock_code": "NEW",
        "customer_id": "newcomer",
    }
    return transactions_df.withColumns(
        {
            name: F.when(is_recent, value).otherwise(F.col(name))
            for name, value in replacements.items()
        }
    )


def area_under_roc(scores, labels) -> float:
    positives = scores[labels][:, None]
    negatives = scores[~labels][None, :]
    return ((positives > negatives) + (positives == negatives) / 2).mean()


def test_segments_are_more_compact_than_spend_quintiles(spark, medium_data):
    segments_df = queries.customer_segments(spark, medium_data).orderBy("monetary")
    expected_sql = f"SELECT customer_id, recency_days, frequency, monetary FROM ({load_statement('customer_rfm')})"
    assert_rows_equal(
        segments_df.drop("segment_no"),
        connect_duckdb(medium_data).sql(expected_sql).fetchall(),
    )

    segments_pdf = segments_df.toPandas()
    features = np.log1p(segments_pdf[list(segments.MEASURES)].clip(lower=0).to_numpy())
    features = (features - features.mean(0)) / features.std(0)

    def compute_squared_distances(labels):
        centroids = np.array([features[labels == label].mean(0) for label in range(5)])
        distances = ((features[:, None] - centroids) ** 2).sum(2)
        return distances[np.arange(len(features)), labels], distances.min(1)

    assigned_distances, nearest_distances = compute_squared_distances(
        segments_pdf.segment_no.to_numpy()
    )
    assert np.mean(assigned_distances <= nearest_distances) >= 0.95
    assert (
        assigned_distances.sum()
        <= compute_squared_distances(np.arange(len(features)) * 5 // len(features))[
            0
        ].sum()
    )


@pytest.mark.parametrize("kinds", [1, 5])
def test_identical_customers_share_a_segment_and_no_segment_is_empty(
    spark, tmp_path, kinds
):
    amounts = ["-3.00", "1.00", "1.01", "50.00", "9000.00"][:kinds] + ["-3.00"] * 40
    sales_df = make_transactions_df(
        spark,
        [
            make_sale(str(n), "A", amount, customer_id=str(n))
            for n, amount in enumerate(amounts)
        ],
    )
    segments_df = segments.segment_customers(sales_df, f"{tmp_path}/model")
    assert segments_df.select("monetary", "segment_no").distinct().count() == kinds
    assert segments_df.select("segment_no").distinct().count() == kinds
    saved_model = PipelineModel.load(f"{tmp_path}/model")
    assert_rows_equal(
        saved_model.transform(segments_df.drop("segment_no")).select(
            segments_df.columns
        ),
        segments_df.collect(),
    )


def test_repeat_purchase_beats_recency_baseline_without_leakage(
    spark, medium_data, tmp_path
):
    transactions_df = inputs.stored(spark, medium_data)
    scored_df, metrics = repeat_purchase.backtest(transactions_df, f"{tmp_path}/model")
    expected_sql = """
        SELECT customer_id, min(age) FILTER (age >= 0), count(DISTINCT invoice_no) FILTER (age >= 0),
               sum(total_amount) FILTER (age >= 0), bool_or(age < 0)
        FROM (SELECT *, max(sale_date) OVER () - 90 - sale_date AS age FROM ({}))
        GROUP BY customer_id HAVING max(age) >= 0"""
    assert_rows_equal(
        scored_df.drop("probability"),
        connect_duckdb(medium_data)
        .sql(expected_sql.format(load_statement("purchases")))
        .fetchall(),
    )

    scored_pdf = scored_df.toPandas()
    labels = scored_pdf.bought_again.to_numpy()
    probabilities = scored_pdf.probability.to_numpy()
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(probabilities, labels), abs=0.001
    )
    assert metrics.area_under_roc > area_under_roc(
        -scored_pdf.recency_days.to_numpy(), labels
    )
    assert abs(probabilities.mean() - labels.mean()) < 0.1

    perturbed_df, _ = repeat_purchase.backtest(
        perturb_last_days(transactions_df, 90), f"{tmp_path}/blind"
    )
    probabilities_by_run = [
        dict(df.select("customer_id", "probability").collect())
        for df in (perturbed_df, scored_df)
    ]
    assert probabilities_by_run[0] == pytest.approx(probabilities_by_run[1], abs=1e-6)


def test_repeat_purchase_returns_scores_with_insufficient_history(spark, tmp_path):
    sales_df = make_transactions_df(
        spark,
        [
            make_sale("1", "A", day=-100),
            make_sale("2", "A", day=-120, customer_id="18"),
            make_sale("3", "A"),
        ],
    )
    scored_df, _ = repeat_purchase.backtest(sales_df, f"{tmp_path}/model")
    recent, lapsed = scored_df.orderBy("customer_id").collect()
    assert recent.bought_again and not lapsed.bought_again
    assert 0 < lapsed.probability < recent.probability < 1


def test_forecast_beats_flat_baseline_without_leakage(spark, large_data):
    transactions_df = inputs.stored(spark, large_data)
    forecast_df, metrics = forecast.backtest(transactions_df)
    assert metrics.forecast_error < metrics.baseline_error
    perturbed_df, _ = forecast.backtest(
        perturb_last_days(transactions_df, forecast.HORIZON_DAYS)
    )
    assert_rows_equal(
        perturbed_df.drop("actual_revenue"),
        forecast_df.drop("actual_revenue").collect(),
    )


def test_forecast_covers_four_weeks_for_each_country_in_training_data(spark):
    sales = [
        make_sale("1", "A", "56.00", day=-28),
        make_sale("2", "A", "-9.00", day=-90, country=""),
        make_sale("3", "A", "7.00"),
    ]
    sales += [
        make_sale("4", "A", country="Peru"),
        make_sale("5", "A", day=50, country=None),
        make_sale("6", "A", day=None),
    ]
    forecast_df, _ = forecast.backtest(make_transactions_df(spark, sales))
    agg_exprs = (
        F.count("*"),
        F.sum("actual_revenue"),
        F.max("baseline_revenue"),
        F.min("forecast_revenue") >= 0,
    )
    assert_rows_equal(
        forecast_df.groupBy("country").agg(*agg_exprs),
        [("France", 28, 7.0, 2.0, True), ("", 28, 0.0, 0.0, True)],
    )


def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, medium_data, tmp_path
):
    transactions_df = inputs.stored(spark, medium_data)
    output_table = SnapshotTable(spark, tmp_path)
    metrics = recommendations.backtest(transactions_df, output_table)
    recommended_rows = output_table.read().orderBy("rank_no").collect()

    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    buyers_by_item = defaultdict(set)
    history_sql = "SELECT customer_id, stock_code, max(sale_date) OVER () - sale_date < 90 FROM ({})"
    for customer, code, is_holdout in (
        connect_duckdb(medium_data)
        .sql(history_sql.format(load_statement("purchases")))
        .fetchall()
    ):
        (holdout_items if is_holdout else train_items)[customer].add(code)
        if not is_holdout:
            buyers_by_item[code].add(customer)
    popularity_ranking = sorted(
        buyers_by_item, key=lambda code: (-len(buyers_by_item[code]), code)
    )
    hits = popularity_hits = 0
    for customer, purchased_codes in train_items.items():
        popular_codes = [
            code for code in popularity_ranking if code not in purchased_codes
        ][:10]
        customer_rows = [row for row in recommended_rows if row.customer_id == customer]
        assert [row.rank_no for row in customer_rows] == list(
            range(1, len(popular_codes) + 1)
        )
        assert len({row.stock_code for row in customer_rows} - purchased_codes) == len(
            customer_rows
        )
        assert all(
            row.score >= next_row.score
            for row, next_row in zip(customer_rows, customer_rows[1:])
        )
        hits += sum(row.stock_code in holdout_items[customer] for row in customer_rows)
        popularity_hits += len(holdout_items[customer].intersection(popular_codes))
    assert metrics == recommendations.RecommendationMetrics(hits, popularity_hits)
    assert hits > popularity_hits

    recommendations.backtest(perturb_last_days(transactions_df, 90), output_table)
    assert_rows_equal(output_table.read(), recommended_rows)


def test_recommends_remaining_products_when_most_are_already_purchased(spark, tmp_path):
    sales = [make_sale("1", f"P{n}", day=-100) for n in range(30)] + [
        make_sale("2", "LAST", day=-100, customer_id="18")
    ]
    output_table = SnapshotTable(spark, tmp_path)
    recommendations.backtest(
        make_transactions_df(spark, [*sales, make_sale("3", "LATE")]), output_table
    )
    assert_rows_equal(
        output_table.read().where("customer_id = '17'").select("rank_no", "stock_code"),
        [(1, "LAST")],
    )
    assert output_table.read().where("customer_id = '18'").count() == 10


def compute_votes(spark, items_by_customer, rules, k, **options):
    """Run `compute_top_k_votes` on each customer's purchased items and collect the result."""
    purchases = [
        (customer, item, len(items))
        for customer, items in items_by_customer.items()
        for item in items
    ]
    purchases = make_df(spark, "customer_id INT, place BIGINT, owned BIGINT", purchases)
    rules = make_df(spark, "voter BIGINT, place BIGINT, weight BIGINT", rules)
    with Scratch(spark) as scratch:
        return compute_top_k_votes(purchases, rules, k, scratch, **options).collect()


def test_pruned_votes_give_same_top_k_as_brute_force(spark):
    rng, items = random.Random(3), range(1, 61)
    items_by_customer = {
        customer: rng.sample(items, rng.choice([1, 2, 3, 8, 25, 58]))
        for customer in range(300)
    }
    rules = [
        (
            antecedent,
            consequent,
            rng.choice([0, 1, 2, 2, rng.randint(1, 300) // consequent]),
        )
        for antecedent in items
        for consequent in rng.sample(items, rng.choice([0, 2, 9, 60]))
        if consequent != antecedent
    ]

    def get_top_k(votes):
        scores_by_customer = defaultdict(Counter)
        for customer, item, weight in votes:
            if weight and item not in items_by_customer[customer]:
                scores_by_customer[customer][item] += weight
        return {
            customer: sorted(scores.items(), key=lambda pair: (-pair[1], pair))[:4]
            for customer, scores in scores_by_customer.items()
        }

    all_votes = [
        (customer, *vote)
        for customer, purchased in items_by_customer.items()
        for antecedent, *vote in rules
        if antecedent in purchased
    ]
    assert get_top_k(
        compute_votes(spark, items_by_customer, rules, 4, first_tier=2, wide_range=30)
    ) == get_top_k(all_votes)


def test_best_seller_votes_are_pruned_to_top_k(spark):
    """Without pruning, 2,000 buyers and 50,000 neighbours would produce 100 million votes."""
    rules = [(0, item, 10**6 // item) for item in range(1, 50_001)]
    votes = compute_votes(spark, dict.fromkeys(range(2000), [0]), rules, 3)
    assert_rows_equal(
        votes,
        [
            (customer, item, weight)
            for customer in range(2000)
            for _, item, weight in rules[:3]
        ],
    )
