"""Test that models beat their baselines on holdout data, avoid data leakage, and handle edge cases."""

import datetime
import math
import random
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.models.categories import CategoryModel, product_category_model
from tallyhouse.models.demand import demand_forecast, forecast_demand
from tallyhouse.models.recommendations import product_recommendations
from tallyhouse.models.repeat_purchase import (
    FEATURES,
    QUARTER_START,
    build_repeat_purchase_examples,
    repeat_purchase_model,
)
from tallyhouse.models.return_risk import (
    SCORING_START_DATE,
    ReturnRiskModel,
    build_return_examples,
    return_risk_model,
)
from tallyhouse.models.risk import score_risk
from tallyhouse.models.run_failure import build_failure_examples, run_failure_model
from tallyhouse.models.saving import load_model
from tallyhouse.models.segments import customer_segments
from tallyhouse.models.shipment_delay import build_delay_examples, shipment_delay_model
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.tables import (
    ORDERS,
    PRODUCTS,
    READINGS,
    RETURNS,
    RUNS,
    SCHEMAS,
    SHIPMENTS,
    read_table,
    read_tables,
    table_path,
)
from tests.support import (
    assert_same_rows,
    at,
    create_dataframe,
    in_order,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

COMMON_CTES_SQL = r"""
    WITH records AS (
        SELECT *, if(regexp_full_match(order_date, '\d{4}-\d\d-\d\d'), try_cast(order_date AS DATE), NULL) AS day
    FROM shop_orders
    ),
    orders AS (FROM records WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)),
    products AS (FROM shop_products WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)),
    shipments AS (FROM shop_shipments WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id))
"""

# Maps each classifier to its minimum ROC AUC and the SQL for its ground-truth labels.
CLASSIFIERS = {
    return_risk_model: (
        0.65,
        "SELECT id, EXISTS (FROM shop_returns r WHERE r.order_id = o.id) FROM orders o WHERE day >= '2025-03-01'",
    ),
    shipment_delay_model: (
        0.64,
        r"""
        SELECT s.id, status IS DISTINCT FROM 'delivered'
            AND NOT regexp_full_match(coalesce(late, '0'), '\s*(null|false|-?0(\.0+|e0)?|""|\[\s*\]|\{\s*\})\s*')
        FROM shipments s JOIN orders o ON o.id = s.order_id WHERE day >= '2025-03-01'
        """,
    ),
    repeat_purchase_model: (
        0.78,
        """
        SELECT customer_id, bool_or(day BETWEEN '2025-04-01' AND '2025-06-30') FROM records
        WHERE customer_id IS NOT NULL GROUP BY 1 HAVING min(day) < '2025-04-01'
        """,
    ),
    run_failure_model: (
        0.62,
        "SELECT run_id, error_text IS NOT NULL FROM job_runs WHERE ended_at IS NOT NULL AND started_at >= '2025-06-26'",
    ),
}


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def get_validated_scores(spark, classifier, data_dir):
    scored_pdf = classifier(spark, data_dir).toPandas()
    keys, labels, scores = (scored_pdf[column] for column in scored_pdf)
    assert in_order(zip(keys, labels)) == in_order(
        run_sql(data_dir, COMMON_CTES_SQL + CLASSIFIERS[classifier][1])
    )
    assert scores.between(0, 1).all()
    return labels, scores


@pytest.mark.parametrize("classifier", CLASSIFIERS)
def test_classifier_meets_min_auc_on_holdout(spark, large_dir, classifier):
    assert (
        compute_roc_auc(*get_validated_scores(spark, classifier, large_dir))
        >= CLASSIFIERS[classifier][0]
    )


@pytest.mark.parametrize("classifier", CLASSIFIERS)
def test_classifier_scores_all_edge_case_rows(spark, awkward_dir, classifier):
    get_validated_scores(spark, classifier, awkward_dir)


def test_models_accept_empty_tables(spark, empty_dir):
    models = [
        *CLASSIFIERS,
        product_category_model,
        demand_forecast,
        product_recommendations,
        customer_segments,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(lambda model: model(spark, empty_dir).collect(), models)
        )


@pytest.mark.parametrize("quantities", [[1], [1, 1], [1, 2, 2]])
def test_segment_count_is_capped_by_distinct_feature_vectors(
    spark, tmp_path, quantities
):
    orders = [
        (seq, None, f"c{seq}", 1, quantity, "2025-01-30")
        for seq, quantity in enumerate(quantities)
    ]
    data_dir = write_tables(
        tmp_path, shop_orders=orders, shop_products=[{"id": 1, "price": 1}]
    )
    segments = collect_sorted_rows(customer_segments(spark, data_dir), "segment")
    assert len(segments) == len(quantities) and len(set(segments)) == len(
        set(quantities)
    )


def test_reloaded_classifier_reproduces_scores(spark, sample_dir, out):
    expected = collect_sorted_rows(return_risk_model(spark, sample_dir, out))
    holdout_df = build_return_examples(Feeds.from_folder(spark, sample_dir)).where(
        col("order_day") >= SCORING_START_DATE
    )
    assert_same_rows(
        collect_sorted_rows(
            ReturnRiskModel.load(spark, out).score(holdout_df),
            "order_id",
            "returned",
            "risk",
        ),
        expected,
    )


@pytest.mark.parametrize(
    "classifier", [shipment_delay_model, repeat_purchase_model, run_failure_model]
)
def test_reloaded_pipeline_reproduces_scores(spark, awkward_dir, out, classifier):
    feeds = Feeds.from_folder(spark, awkward_dir)
    scored_df = classifier(spark, awkward_dir, out)
    examples = {
        shipment_delay_model: build_delay_examples(feeds),
        repeat_purchase_model: build_repeat_purchase_examples(
            feeds.orders, lit(QUARTER_START)
        ),
        run_failure_model: build_failure_examples(
            *read_tables(spark, awkward_dir, RUNS, READINGS)
        ),
    }
    rescored_df = score_risk(
        load_model(spark, out),
        examples[classifier].join(scored_df, scored_df.columns[0], "left_semi"),
    )
    assert_same_rows(
        collect_sorted_rows(rescored_df, *scored_df.columns[:2], "risk"),
        collect_sorted_rows(scored_df),
    )


@pytest.mark.parametrize("classifier", [return_risk_model, shipment_delay_model])
def test_holdout_labels_do_not_leak_into_risk_scores(
    spark, sample_dir, tmp_path, classifier
):
    holdout_rows = run_sql(
        sample_dir, COMMON_CTES_SQL + "SELECT id FROM orders WHERE day >= '2025-03-01'"
    )
    holdout_ids = pa.array([order_id for (order_id,) in holdout_rows])
    for name in SCHEMAS:
        table = pq.read_table(table_path(sample_dir, name))
        if name == RETURNS:
            table = table.filter(pc.invert(pc.is_in(table["order_id"], holdout_ids)))
        if name == SHIPMENTS and classifier is shipment_delay_model:
            late = pc.if_else(
                pc.is_in(table["order_id"], holdout_ids), "true", table["late"]
            )
            table = table.drop_columns("late").append_column("late", late)
        pq.write_table(table, table_path(tmp_path, name))
    original, relabeled = (
        collect_sorted_rows(classifier(spark, data_dir))
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert [row[1] for row in original] != [row[1] for row in relabeled]
    assert [row[2] for row in original] == pytest.approx(
        [row[2] for row in relabeled], abs=1e-4
    )


def test_repeat_purchase_features_exclude_target_quarter(spark, sample_dir):
    orders_df = read_table(spark, sample_dir, ORDERS)
    features = [
        collect_sorted_rows(
            build_repeat_purchase_examples(input_df, lit(QUARTER_START)),
            "customer_id",
            *FEATURES,
        )
        for input_df in (
            orders_df,
            orders_df.where(col("order_date") < str(QUARTER_START)),
        )
    ]
    assert_same_rows(*features)


def test_failure_features_use_deduplicated_readings_from_first_five_seconds(spark):
    runs_df = create_dataframe(spark, RUNS, [(1, "tidy", at(0), at(60), None)])
    in_window = [(1, 1, at(0), 10.0, 1000), (2, 1, at(5), 30.0, 5000)]
    ignored = [
        in_window[0],
        (3, 1, at(5.000001), 900.0, 10**9),
        (4, 1, at(-1), 900.0, 10**9),
    ]
    features = [
        collect_sorted_rows(
            build_failure_examples(runs_df, create_dataframe(spark, READINGS, rows))
        )
        for rows in (in_window, in_window + ignored)
    ]
    assert_same_rows(*features)
    assert features[0] != collect_sorted_rows(
        build_failure_examples(
            runs_df, create_dataframe(spark, READINGS, in_window[:1])
        )
    )


def test_category_model_meets_min_accuracy(spark, sample_dir):
    predictions_pdf = product_category_model(spark, sample_dir).toPandas()
    holdout_pdf = predictions_pdf.dropna(subset="known_category")
    assert (
        len(holdout_pdf) >= 100
        and (holdout_pdf.known_category == holdout_pdf.predicted_category).mean() >= 0.7
    )


def test_predicted_categories_come_from_training_set(spark, awkward_dir):
    query = "SELECT id, lower(regexp_replace(trim(category, ' '), ' +', ' ', 'g')) FROM products"
    products = run_sql(awkward_dir, COMMON_CTES_SQL + query)
    training_set = {
        (key, category)
        for key, category in products
        if key % 5 and category is not None
    }
    predictions = collect_sorted_rows(product_category_model(spark, awkward_dir))
    assert [row[:2] for row in predictions] == in_order(set(products) - training_set)
    assert {row[2] for row in predictions} <= {category for _, category in training_set}


def test_category_model_trains_and_persists_with_high_cardinality_labels(
    spark, tmp_path, out
):
    names = [
        f"kind{key // 3} part" if key < 300 else f"kind{key // 3}"
        for key in range(9000)
    ]
    products = [
        {"id": key, "name": name, "category": f"Kind {key // 3}"}
        for key, name in enumerate(names)
    ]
    predictions = collect_sorted_rows(
        product_category_model(
            spark, write_tables(tmp_path, shop_products=products), out
        )
    )
    assert len(predictions) == 1800 and all(
        label == predicted for _, label, predicted in predictions
    )
    new_products_df = create_dataframe(
        spark,
        "product_id bigint, product_name string, price double",
        [(1, "Kind77!", 2.0), (2, None, None)],
    )
    new_predictions_df = CategoryModel.load(spark, out).predict(new_products_df)
    assert collect_sorted_rows(
        new_predictions_df, "product_id", "predicted_category"
    ) == [(1, "kind 77"), (2, "kind 1002")]


def test_segments_have_low_inertia_and_match_reloaded_model(spark, sample_dir, out):
    segments_df = customer_segments(spark, sample_dir, out)
    rfm_query = """
        SELECT customer_id, DATE '2025-06-30' - max(day), count(DISTINCT day), sum(quantity * price)::DOUBLE
        FROM records JOIN products p ON p.id = product_id
        WHERE customer_id IS NOT NULL AND quantity > 0 AND price > 0 AND day <= '2025-06-30' GROUP BY 1
    """
    assert_same_rows(
        collect_sorted_rows(segments_df.drop("segment")),
        run_sql(sample_dir, COMMON_CTES_SQL + rfm_query),
    )
    segments_pdf = segments_df.toPandas()
    features = np.log1p(segments_pdf[["recency_days", "order_days", "total_spent"]])
    features = (features - features.mean()) / features.std()
    inertia = (
        ((features - features.groupby(segments_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(segments_pdf.segment) == set(range(5))
    assert inertia <= 0.35 * (features**2).to_numpy().sum()
    predictions_df = load_model(spark, out).transform(segments_df.drop("segment"))
    assert collect_sorted_rows(
        predictions_df, "customer_id", "segment"
    ) == collect_sorted_rows(segments_df, "customer_id", "segment")


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    query = """
        SELECT (category, day), sum(quantity) FROM records JOIN products p ON p.id = product_id
        WHERE quantity > 0 AND category IS NOT NULL AND day IS NOT NULL GROUP BY 1
    """
    units = Counter(dict(run_sql(large_dir, COMMON_CTES_SQL + query)))
    last_week_keys = [
        (category, day)
        for category, day in units
        if "2025-05-27" <= str(day) < "2025-06-03"
    ]
    baseline = Counter(
        {
            (category, day.weekday()): units[category, day]
            for category, day in last_week_keys
        }
    )
    forecast = collect_sorted_rows(demand_forecast(spark, large_dir))
    assert len(forecast) == 28 * len(
        {category for category, day in units if str(day) < "2025-06-03"}
    )
    assert all(actual == units[category, day] for category, day, actual, _ in forecast)
    error = sum(abs(actual - predicted) for *_, actual, predicted in forecast)
    assert error < sum(
        abs(actual - baseline[category, day.weekday()])
        for category, day, actual, _ in forecast
    )


def test_forecast_beats_baseline_for_bulk_and_single_unit_categories(spark, tmp_path):
    rng = random.Random(0)
    days = [
        datetime.date(2025, 6, 30) - datetime.timedelta(offset)
        for offset in reversed(range(120))
    ]
    units = {
        (key, day): rng.randint(*bounds)
        for key, bounds in [(1, (280, 320)), (2, (400, 600))]
        for day in days
    }
    orders = [
        {"product_id": 2, "quantity": units[2, day], "order_date": str(day)}
        for day in days
    ]
    orders += [
        {"product_id": 1, "quantity": 1, "order_date": str(day)}
        for day in days
        for _ in range(units[1, day])
    ]
    products = [{"id": key, "category": str(key)} for key in (1, 2)]
    forecast = collect_sorted_rows(
        demand_forecast(
            spark, write_tables(tmp_path, shop_orders=orders, shop_products=products)
        )
    )
    baseline = {
        (str(key), day.weekday()): units[key, day]
        for key in (1, 2)
        for day in days[-35:-28]
    }
    for category in "12":
        category_rows = [
            (day, actual, predicted)
            for name, day, actual, predicted in forecast
            if name == category
        ]
        error = sum(abs(actual - predicted) for _, actual, predicted in category_rows)
        assert error < sum(
            abs(actual - baseline[category, day.weekday()])
            for day, actual, _ in category_rows
        )


def test_forecast_ignores_orders_in_forecast_horizon(spark, awkward_dir):
    orders_df, products_df = read_tables(spark, awkward_dir, ORDERS, PRODUCTS)
    forecasts = [
        collect_sorted_rows(
            forecast_demand(input_df, products_df),
            "category",
            "order_day",
            "forecast_units",
        )
        for input_df in (orders_df, orders_df.where(col("order_date") < "2025-06-03"))
    ]
    assert_same_rows(*forecasts)
    assert forecasts[0] and all(0 <= units < math.inf for *_, units in forecasts[0])


def get_validated_recommendations(spark, data_dir):
    query = """
        SELECT DISTINCT customer_id, product_id, day < '2025-04-01' FROM records
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0 AND day IS NOT NULL
    """
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, product, is_train in run_sql(data_dir, COMMON_CTES_SQL + query):
        (train if is_train else holdout)[customer].add(product)
    for customer, rank, product in collect_sorted_rows(
        product_recommendations(spark, data_dir)
    ):
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])
    candidates = set().union(*train.values())
    assert set(recommendations) <= set(train)
    for customer, purchased in train.items():
        assert len((set(recommendations[customer]) & candidates) - purchased) == min(
            10, len(candidates) - len(purchased)
        )
    return train, holdout, recommendations


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    train, holdout, recommendations = get_validated_recommendations(spark, sample_dir)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: [product for product in popular if product not in purchased][:10]
        for customer, purchased in train.items()
    }

    def count_hits(products_by_customer):
        return sum(
            len(holdout[customer].intersection(products))
            for customer, products in products_by_customer.items()
        )

    assert count_hits(recommendations) >= 1.3 * count_hits(baseline)


def test_recommends_fewer_than_ten_only_when_candidates_are_exhausted(
    spark, awkward_dir
):
    train, _, recommendations = get_validated_recommendations(spark, awkward_dir)
    assert any(len(recommendations[customer]) < 10 for customer in train)
