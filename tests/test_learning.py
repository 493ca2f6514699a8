"""Tests for ML models and frequent itemsets against reference implementations or held-out data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, fetch_sql_rows, get_physical_plan
from tests.samples import sale, create_sales_df
from tillroll.analytics import queries, recommendations
from tillroll.analytics.baskets import frequent_sets
from tillroll.analytics.customer_models import repeat_probabilities, segment_customers
from tillroll.analytics.regression import forecast_revenue
from tillroll.operators import joins
from tillroll.operators.joins import build_lookup
from tillroll.operators.staging import stage_sales

CUSTOMER_LINES_SQL = (
    "FROM ($staged_warehouse) WHERE order_date NOTNULL AND customer_id <> 'ANONYMOUS'"
)


def staged(spark, rows):
    return stage_sales(create_sales_df(spark, rows))


def test_frequent_itemsets_match_set_intersection_search(spark, data_dir):
    orders_by_product = defaultdict(set)
    items_sql = "SELECT order_id, product_name FROM ($staged_warehouse) WHERE product_name NOTNULL"
    for order, product in fetch_sql_rows(data_dir, items_sql):
        orders_by_product[product].add(order)
    baskets = set().union(*orders_by_product.values())
    expected = {}

    def extend_itemset(prefix, orders, candidates):
        for index, product in enumerate(candidates):
            common_orders, itemset = orders & orders_by_product[product], (
                *prefix,
                product,
            )
            if len(common_orders) >= max(4, math.ceil(len(baskets) / 2000)):
                support = len(common_orders) / len(baskets)
                lift = support / math.prod(
                    len(orders_by_product[name]) / len(baskets) for name in itemset
                )
                if prefix:
                    approx_lift = pytest.approx(lift, rel=1e-12)
                    expected[itemset] = (
                        len(itemset),
                        len(common_orders),
                        support,
                        approx_lift,
                    )
                extend_itemset(itemset, common_orders, candidates[index + 1 :])

    extend_itemset((), baskets, sorted(orders_by_product))
    actual = queries.frequent_baskets(spark, data_dir).collect()
    assert {tuple(row.products): row[1:] for row in actual} == expected
    assert len(actual) == len(expected)


def test_frequent_itemsets_count_basket_containing_every_product(spark):
    single_item_df = spark.range(6_000).selectExpr(
        "string(id) order_id", "string(id % 1500) product_name"
    )
    full_basket_df = single_item_df.withColumn("order_id", lit("giant"))
    pairs_df = spark.range(6).selectExpr("'pair' || (id div 2)", "string(id % 2)")
    itemsets_df = frequent_sets(single_item_df.union(full_basket_df).union(pairs_df))
    assert [(row.products, row.basket_count) for row in itemsets_df.collect()] == [
        (["0", "1"], 4)
    ]


def test_forecast_matches_numpy_least_squares(spark, data_dir):
    sales = fetch_sql_rows(
        data_dir,
        """
        SELECT category, order_date, coalesce($exact_revenue, 0)::DOUBLE
        FROM ($staged_warehouse) WHERE order_date NOTNULL GROUP BY ALL
        """,
    )
    expected = {}
    for category in {row[0] for row in sales}:
        start_date = min(row[1] for row in sales)
        num_days = (max(row[1] for row in sales) - start_date).days + 1
        days = np.arange(num_days + 28)
        design = np.column_stack([days, np.eye(7)[days % 7]])
        series = np.zeros(num_days)
        for _, day, amount in (row for row in sales if row[0] == category):
            series[(day - start_date).days] = amount
        predictions = design @ np.linalg.lstsq(design[:num_days], series, rcond=None)[0]
        for day in range(num_days, num_days + 28):
            expected[category, start_date + timedelta(day)] = predictions[day]
    actual = {
        row[:2]: row[2] for row in queries.revenue_forecast(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, rel=1e-9, abs=1e-6)


@pytest.mark.parametrize("last_day, rows", [("2024-01-13", 0), ("2024-01-14", 28)])
def test_forecast_requires_two_weeks_of_history(spark, last_day, rows):
    assert (
        forecast_revenue(staged(spark, [sale("2024-01-01"), sale(last_day)])).count()
        == rows
    )


def measures_sql(held_out_days):
    return f"""
        WITH lines AS (
            SELECT *, max(order_date) OVER () - {held_out_days} AS cutoff {CUSTOMER_LINES_SQL}
        )
        SELECT customer_id, cutoff - max(order_date), count(DISTINCT order_id), sum(quantity),
               customer_id IN (SELECT customer_id FROM lines WHERE order_date > cutoff)
        FROM lines WHERE order_date <= cutoff GROUP BY customer_id, cutoff
    """


def test_repeat_probabilities_match_newtons_method(spark, data_dir):
    rows = queries.repeat_purchase_model(spark, data_dir).collect()
    assert_same_rows(
        (row[:5] for row in rows), fetch_sql_rows(data_dir, measures_sql(90))
    )
    if not rows:
        return
    design = np.array([[1, *np.log1p(row[1:4])] for row in rows])
    labels = np.array([row.bought_again for row in rows])
    weights = np.zeros(4)
    ridge = np.diag([0, 0.01, 0.01, 0.01]) * len(rows)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probs * (1 - probs)) @ design + ridge
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - labels) + ridge @ weights
        )
    assert [row.probability for row in rows] == pytest.approx(probs.tolist(), abs=1e-6)


@pytest.mark.parametrize("last_buyer, probability", [("C-1", 1.0), ("C-2", 0.0)])
def test_repeat_probability_equals_label_for_single_class_data(
    spark, last_buyer, probability
):
    staged_df = staged(
        spark, [sale("2024-01-01"), sale("2024-12-01", customer_id=last_buyer)]
    )
    result_df = repeat_probabilities(staged_df).select("customer_id", "probability")
    assert_same_rows(result_df, [("C-1", probability)])


def squared_distances(points, centroids):
    return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)


def best_k_means_cost(points):
    costs = []
    for seed in range(10):
        rng = np.random.default_rng(seed)
        centroids = [points[seed]]
        while len(centroids) < 5:
            min_sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids.append(
                rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
            )
        for _ in range(100):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = [
                points[labels == segment].mean(axis=0) for segment in set(labels)
            ]
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def test_segmentation_cost_is_close_to_best_of_ten_k_means_runs(spark, data_dir):
    rows = queries.customer_segments(spark, data_dir).collect()
    expected_features = fetch_sql_rows(data_dir, measures_sql(0))
    assert_same_rows((row[:4] for row in rows), (row[:4] for row in expected_features))
    if not rows:
        return
    points, segments = np.log1p([row[1:4] for row in rows]), np.array(
        [row.segment for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(5))
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})

    distances = squared_distances(
        points, [points[segments == i].mean(axis=0) for i in range(5)]
    )
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert distances[np.arange(len(rows)), segments].sum() <= 1.25 * best_k_means_cost(
        points
    )


@pytest.mark.parametrize("kinds", [1, 3, 5, 6])
def test_segment_count_equals_distinct_feature_vectors_up_to_five(spark, kinds):
    identical_sales = [sale(customer_id=f"same-{i}", quantity=1) for i in range(300)]
    distinct_sales = [
        sale(customer_id=f"C-{units}", quantity=units) for units in range(2, kinds + 1)
    ]
    segments = {
        row.segment
        for row in segment_customers(
            staged(spark, identical_sales + distinct_sales)
        ).collect()
    }
    assert segments == set(range(min(kinds, 5)))


def split_purchases_at_cutoff(data_dir):
    """Return each customer's products as training (up to the cutoff) and holdout (after) sets."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    purchases_sql = f"""
        SELECT customer_id, product_name, order_date <= max(order_date) OVER () - 90
        {CUSTOMER_LINES_SQL} AND product_name NOTNULL
    """
    for customer, product, in_training in fetch_sql_rows(data_dir, purchases_sql):
        (train if in_training else holdout)[customer].add(product)
    return train, holdout


def collect_and_check_recommendations(result_df, purchases):
    recs = defaultdict(list)
    catalogue = set().union(*purchases.values())
    for customer, position, product in sorted(result_df.collect()):
        recs[customer].append(product)
        assert position == len(recs[customer])
    assert set(recs) <= set(purchases)
    for customer, purchased in purchases.items():
        recommended = set(recs[customer])
        assert (
            len(recommended)
            == len(recs[customer])
            == min(10, len(catalogue) - len(purchased))
        )
        assert recommended <= catalogue and not recommended & purchased
    return recs


def test_recommends_ten_unpurchased_products_per_customer(spark, data_dir):
    collect_and_check_recommendations(
        queries.product_recommendations(spark, data_dir),
        split_purchases_at_cutoff(data_dir)[0],
    )


def test_recommends_long_tail_product_over_60k_more_popular_products(spark):
    reseller_exprs = (
        "concat('reseller-', id % 12) AS customer_id",
        "string(id div 12) AS product_name",
    )
    niche_df = spark.range(1, 10 * 8).selectExpr(
        "concat('fan-', id % 10)", "concat('niche-', id div 10)"
    )
    purchases_df = spark.range(12 * 60_000).selectExpr(*reseller_exprs).union(niche_df)
    purchases_df = purchases_df.selectExpr(
        "*", "'A-1' AS order_id", "DATE'2024-01-08' AS order_date"
    )
    top_rec_df = recommendations.recommend(purchases_df).filter(
        "customer_id = 'fan-0' AND position = 1"
    )
    assert [row.product_name for row in top_rec_df.collect()] == ["niche-0"]


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    rng = np.random.default_rng(1)
    num_components = recommendations.NUM_COMPONENTS
    product_probs = rng.dirichlet([0.5] * 1500, num_components)
    mixture_weights = np.vstack(
        [rng.dirichlet([alpha] * num_components, 20) for alpha in (0.01, 0.1, 10)]
    )
    products = [f"P-{n}" for n in range(1500)]
    customers = [f"C-{n}" for n in range(60)]
    rankings = np.argsort(-mixture_weights @ product_probs)

    def build_factor_lookup(prefix, factors, **columns):
        columns |= {
            f"{prefix}_{component}": values for component, values in enumerate(factors)
        }
        return build_lookup(spark.createDataFrame(pa.table(columns)))

    fitted_model = (
        build_factor_lookup("taste", np.log(product_probs), product_name=products),
        build_factor_lookup(
            "share", mixture_weights.T, customer_id=customers, owned=[1] * 60
        ),
    )
    monkeypatch.setattr(recommendations, "_fit", lambda *_: fitted_model)
    purchases = {
        "customer_id": customers,
        "product_name": [products[ranking[0]] for ranking in rankings],
    }
    purchases_df = spark.createDataFrame(pa.table(purchases))
    purchases_df = purchases_df.selectExpr(
        "*", "'A-1' AS order_id", "DATE'2024-01-08' AS order_date"
    )
    expected = [
        (customer, position, products[ranking[position]])
        for customer, ranking in zip(customers, rankings)
        for position in range(1, 11)
    ]
    assert_same_rows(recommendations.recommend(purchases_df), expected)


def generate_purchases(spark, customers, products):
    return spark.range(customers * 8).selectExpr(
        f"concat('C-', id % {customers}) AS customer_id",
        f"concat('P-', pmod(hash(id), {products})) AS product_name",
        "DATE'2024-01-08' AS order_date",
    )


def test_small_model_avoids_per_iteration_join_and_candidate_explode(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 20_000)
    monkeypatch.setattr(
        joins, "_salted_join", lambda *_: pytest.fail("purchases were shuffled")
    )
    recs_df = recommendations.recommend(
        generate_purchases(spark, customers=3000, products=40)
    )
    assert "Generate" not in get_physical_plan(recs_df)
    assert recs_df.count() == 3000 * 10


def test_recommendations_are_unchanged_when_model_is_too_large_to_broadcast(
    spark, monkeypatch
):
    purchases_df = generate_purchases(spark, customers=200, products=150)
    expected = recommendations.recommend(purchases_df).collect()
    monkeypatch.setattr(recommendations.PurchaseHistories, "gather", lambda *_: None)
    assert_same_rows(recommendations.recommend(purchases_df), expected)


def test_recommendations_beat_popularity_baseline_on_holdout(spark, large_data):
    train, holdout = split_purchases_at_cutoff(large_data)
    recs = collect_and_check_recommendations(
        queries.product_recommendations(spark, large_data), train
    )
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    targets = {
        customer: (holdout[customer] & buyer_counts.keys()) - purchased
        for customer, purchased in train.items()
    }
    targets = {customer: relevant for customer, relevant in targets.items() if relevant}
    hits = sum(
        not relevant.isdisjoint(recs[customer])
        for customer, relevant in targets.items()
    )
    baseline_hits = sum(
        not relevant.isdisjoint(
            [product for product in popular if product not in train[customer]][:10]
        )
        for customer, relevant in targets.items()
    )
    assert len(targets) >= 2000 and hits >= 1.15 * baseline_hits
