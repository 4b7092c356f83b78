"""Tests for model quality on holdout data and for data leakage during training."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring, when

from chaintally.analytics.activity import count_hourly_transfers
from chaintally.learning import classification, queries
from chaintally.learning.forecast import forecast_last_week
from chaintally.learning.retention import predict_return
from chaintally.learning.segments import segment_addresses
from chaintally.learning.unusual import score_transfers
from chaintally.marts.models import read_transfers
from chaintally.schemas import ADDRESS_LABEL
from chaintally.sources.tables import read_table
from tests.builders import (
    ALICE,
    BOB,
    CAROL,
    MONDAY,
    address,
    at,
    make_dataframe,
    transfer,
)
from tests.support import data_folder, collect_dicts, collect_sorted_tuples

parametrize_scale_factors = pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])


def test_classifier_beats_majority_class_baseline(spark):
    classified_df = queries.classify_addresses(spark, data_folder("sf0.1"))
    test_rows = collect_sorted_tuples(
        classified_df.filter("role = 'test'"), "known_label", "predicted_label"
    )
    accuracy = np.mean([actual == predicted for actual, predicted in test_rows])
    baseline_accuracy = Counter(actual for actual, _ in test_rows).most_common(1)[0][
        1
    ] / len(test_rows)
    assert len(test_rows) >= 200 and accuracy >= baseline_accuracy + 0.1
    assert classification.compute_holdout_accuracy(classified_df) == pytest.approx(
        accuracy
    )
    assert classified_df.filter("predicted_label IS NULL").isEmpty()


def test_holdout_labels_do_not_affect_predictions(spark):
    data_dir = data_folder("sf0.01")
    transfers_df = read_transfers(spark, data_dir)
    labels_df = read_table(spark, data_dir, "address_labels")
    is_holdout = substring("address", -1, 1).isin(*classification.HOLDOUT_SUFFIXES)
    relabeled_df = labels_df.withColumn(
        "label", when(is_holdout, "made up").otherwise(col("label"))
    )
    original_predictions, relabeled_predictions = (
        collect_sorted_tuples(
            classification.classify_addresses(transfers_df, df),
            "address",
            "predicted_label",
        )
        for df in (labels_df, relabeled_df)
    )
    assert original_predictions == relabeled_predictions


@pytest.mark.parametrize(
    ("labelled", "prediction"), [(address(0x10), None), (ALICE, "bot")]
)
def test_prediction_is_constant_with_fewer_than_two_training_classes(
    spark, labelled, prediction
):
    label_row = {"address": labelled, "label": "bot", "labeled_at": MONDAY}
    labels_df = make_dataframe(spark, [label_row], ADDRESS_LABEL)
    transfers_df = make_dataframe(spark, [transfer(1, ALICE, address(0x10))])
    classified_df = classification.classify_addresses(transfers_df, labels_df)
    assert (
        collect_sorted_tuples(classified_df, "predicted_label") == [(prediction,)] * 2
    )


def test_classifier_learns_two_classes_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    payers, merchants = (
        [address(16 * n + last_digit) for n in range(20)] for last_digit in (5, 6)
    )
    transfers_df = make_dataframe(
        spark, [transfer(n, *pair) for n, pair in enumerate(zip(payers, merchants))]
    )
    true_labels = dict.fromkeys(payers, "personal") | dict.fromkeys(
        merchants, "merchant"
    )
    label_rows = [
        {"address": key, "label": true_labels[key], "labeled_at": MONDAY}
        for key in true_labels
    ]
    labels_df = make_dataframe(spark, label_rows[5:-5], ADDRESS_LABEL)
    classified_df = classification.classify_addresses(transfers_df, labels_df)
    assert (
        dict(collect_sorted_tuples(classified_df, "address", "predicted_label"))
        == true_labels
    )


@parametrize_scale_factors
def test_segments_are_compact_and_converged(spark, size):
    rows = collect_sorted_tuples(
        queries.segment_addresses(spark, data_folder(size)).drop("address")
    )
    log_features = np.log1p(np.array(rows, dtype=float)[:, :4])
    segments = np.array(rows)[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.9
    assert (
        squared_distances[np.arange(len(rows)), segments].sum()
        <= 0.45 * (points**2).sum()
    )


def test_segmentation_handles_fewer_distinct_points_than_segments(spark):
    symmetric_df = make_dataframe(
        spark, [transfer(1, ALICE, BOB), transfer(2, BOB, ALICE)]
    )
    assert collect_sorted_tuples(segment_addresses(symmetric_df)) == [
        (ALICE, 1, 1, 1, 1, 0),
        (BOB, 1, 1, 1, 1, 0),
    ]
    fan_out_df = make_dataframe(
        spark, [transfer(1, ALICE, BOB), transfer(2, ALICE, CAROL)]
    )
    segments = dict(
        collect_sorted_tuples(segment_addresses(fan_out_df), "address", "segment")
    )
    assert segments[BOB] == segments[CAROL] != segments[ALICE]


@pytest.mark.parametrize(("size", "error_ratio"), [("sf0.01", 1), ("sf0.1", 0.8)])
def test_forecast_beats_training_mean_baseline(spark, size, error_ratio):
    counts = [
        count
        for _, count in collect_sorted_tuples(
            count_hourly_transfers(read_transfers(spark, data_folder(size)))
        )
    ]
    rows = collect_sorted_tuples(
        queries.forecast_hourly_transfers(spark, data_folder(size))
    )
    actual, forecast = np.array([row[1:] for row in rows]).T
    assert list(actual) == counts[-168:] and forecast.min() >= 0
    baseline_mae = abs(actual - np.mean(counts[:-168])).mean()
    assert abs(actual - forecast).mean() < error_ratio * baseline_mae


def test_forecast_excludes_holdout_week_from_training(spark):
    history = [transfer(hour, time=at(hours=hour)) for hour in range(170)]
    burst = [transfer(f"burst-{n}", time=at(hours=100)) for n in range(50)]
    forecast_df = forecast_last_week(make_dataframe(spark, history + burst))
    assert collect_sorted_tuples(forecast_df, "forecast_count") == [(1.0,)] * 168
    assert forecast_last_week(make_dataframe(spark, history[:168])).isEmpty()


@parametrize_scale_factors
def test_retained_senders_rank_above_churned(spark, size):
    predictions_df = queries.predict_sender_return(spark, data_folder(size))
    rows = collect_sorted_tuples(predictions_df, "sent_again", "probability")
    retained, churned = (
        np.array([p for sent_again, p in rows if sent_again is label])
        for label in (True, False)
    )
    assert all(0 <= probability <= 1 for _, probability in rows)
    assert (np.sign(retained[:, None] - churned).mean() + 1) / 2 >= 0.6


@pytest.mark.parametrize("days", [10, 14])
def test_retained_senders_rank_above_churned_with_short_history(spark, days):
    transfers_df = read_transfers(spark, data_folder("sf0.1"))
    recent_df = transfers_df.filter(col("block_timestamp") >= at(days=35 - days))
    rows = collect_sorted_tuples(predict_return(recent_df), "sent_again", "probability")
    retained, churned = (
        np.array([p for sent_again, p in rows if sent_again is label])
        for label in (True, False)
    )
    assert (np.sign(retained[:, None] - churned).mean() + 1) / 2 >= 0.6


def test_transfers_after_cutoff_do_not_affect_probabilities(spark):
    rng = Random(6)
    history = [
        transfer(n, address(rng.randrange(60)), time=at(days=n % 21))
        for n in range(200)
    ]
    low_activity = [transfer("last", address(1), time=at(days=27))]
    high_activity = low_activity + [
        transfer(f"later-{n}", address(n), time=at(days=22)) for n in range(90)
    ]
    low_df, high_df = (
        predict_return(make_dataframe(spark, history + future))
        for future in (low_activity, high_activity)
    )
    assert dict(
        collect_sorted_tuples(low_df, "sender", "probability")
    ) == pytest.approx(dict(collect_sorted_tuples(high_df, "sender", "probability")))
    earlier_counts = Counter(row["from_address"] for row in history)
    assert (
        dict(collect_sorted_tuples(low_df, "sender", "earlier_count")) == earlier_counts
    )
    assert collect_sorted_tuples(low_df.filter("sent_again"), "sender") == [
        (address(1),)
    ]


def test_return_probability_defaults_to_half_with_insufficient_history(spark):
    transfers_df = make_dataframe(
        spark, [transfer(1, time=MONDAY), transfer(2, BOB, time=at(days=7))]
    )
    assert collect_sorted_tuples(predict_return(transfers_df)) == [
        (ALICE, 1, False, 0.5)
    ]


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    rng = Random(7)

    def make_transfer(event_id, sender: int, **overrides) -> dict:
        sender_defaults = {
            "receiver": address(100 + sender),
            "amount": int(10 ** (6 + sender % 4) * rng.uniform(0.8, 1.2)),
            "time": at(days=rng.randrange(28), hours=sender + rng.randrange(2)),
        }
        return transfer(event_id, address(sender), **sender_defaults | overrides)

    rows = [
        make_transfer(f"{sender}-{n}", sender)
        for sender in range(1, 9)
        for n in range(80)
    ]
    rows += [
        make_transfer("amount", 4, amount=10**9),
        make_transfer("hour", 2, time=at(hours=15)),
    ]
    rows += [
        make_transfer("counterparty", 3, receiver=CAROL),
        make_transfer("newcomer", 10),
    ]

    scored_rows = sorted(
        collect_dicts(score_transfers(make_dataframe(spark, rows))),
        key=lambda row: -row["score"],
    )
    assert len(scored_rows) == len(rows) and scored_rows[-1]["score"] >= 0
    assert {(row["event_id"], row["main_reason"]) for row in scored_rows[:3]} == {
        (reason, reason) for reason in ("amount", "hour", "counterparty")
    }


def test_detects_anomalies_in_repeat_payments_and_from_new_senders(spark):
    rows = [transfer(n) for n in range(80)] + [
        transfer("fresh", address(1), amount=10**12)
    ]
    rows += [transfer(event_id, receiver=CAROL) for event_id in ("once", "twice")]
    anomalies_df = score_transfers(make_dataframe(spark, rows)).filter("score > 3")
    reasons = dict(collect_sorted_tuples(anomalies_df, "event_id", "main_reason"))
    assert reasons == {
        "once": "counterparty",
        "twice": "counterparty",
        "fresh": "receiver",
    }
