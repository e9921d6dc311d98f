"""Check jobs that have no single exact result against their error bounds or their accuracy on held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from uuid import UUID

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_rows, to_sorted_rows, run_sql
from tests.tables import log, write_tables
from weirhouse.cards import sql as cards_sql
from weirhouse.cards.spend_model import card_high_spend_model
from weirhouse.listening import sql as listening_sql
from weirhouse.listening.audience import active_listeners_approx
from weirhouse.listening.ingest import clickstream_file_compaction
from weirhouse.listening.recommendations import recommend, track_recommendations
from weirhouse.listening.tracks import heavy_tracks_approx
from weirhouse.monitoring import sql as monitoring_sql
from weirhouse.monitoring.topics import message_lag_quantiles
from weirhouse.operators.quantiles import estimate_quantiles
from weirhouse.sales import sql as sales_sql
from weirhouse.sales.maintenance import order_items_preview
from weirhouse.sales.reports import order_value_quantiles
from weirhouse.sales.segments import client_segments
from weirhouse.sources.tables import create_literal_df


@pytest.fixture(params=["medium", "awkward", "empty"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def values_by_group(sql: str, data_dir: str) -> dict[tuple, list]:
    groups = defaultdict(list)
    for *group, value in to_sorted_rows(run_sql(sql, data_dir)):
        groups[tuple(group)].append(value)
    return groups


def assert_near_quantiles(values: list, estimates: dict[float, object]) -> None:
    for quantile, estimate in estimates.items():
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.005 * len(values) + 1
        assert min_rank <= max_rank, f"{estimate} is not in the data"
        assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    assert list(estimates.values()) == sorted(estimates.values())


def test_order_value_quantiles(spark, data_dir):
    groups = values_by_group(sales_sql.ORDER_VALUES, data_dir)
    result = to_sorted_rows(order_value_quantiles(spark, data_dir))
    assert [(month, count) for month, count, *_ in result] == [
        (*group, len(values)) for group, values in groups.items()
    ]
    for month, _, *estimates in result:
        assert_near_quantiles(groups[(month,)], dict(zip((0.5, 0.9, 0.99), estimates)))


def test_message_lag_quantiles(spark, data_dir):
    groups = values_by_group(monitoring_sql.MESSAGE_LAGS, data_dir)
    result = to_sorted_rows(message_lag_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == list(groups)
    for topic, day, count, *estimates, max_lag in result:
        assert (count, max_lag) == (len(groups[topic, day]), groups[topic, day][-1])
        assert_near_quantiles(
            groups[topic, day], dict(zip((0.5, 0.95, 0.99), estimates))
        )


def test_quantiles_preserve_decimal_precision(spark):
    value = Decimal("12345678901234567890.01")
    df = create_literal_df(spark, [(1, value)], "month int, value decimal(38,2)")
    assert_rows(
        estimate_quantiles(df, ["month"], "value", {"median": 0.5}), [(1, value)]
    )


def test_active_listeners_are_within_five_percent(spark, data_dir):
    result = to_sorted_rows(active_listeners_approx(spark, data_dir))
    exact_rows = to_sorted_rows(run_sql(listening_sql.ACTIVE_LISTENERS, data_dir))
    assert [row[:3] for row in result] == [row[:3] for row in exact_rows]
    for approx, exact in zip(result, exact_rows):
        assert all(
            estimate >= 1 and abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(approx[3:], exact[3:])
        )


def test_finds_all_heavy_hitter_tracks(spark, data_dir):
    exact = dict(to_sorted_rows(run_sql(listening_sql.TRACK_PLAY_COUNTS, data_dir)))
    total = sum(exact.values())
    result = to_sorted_rows(heavy_tracks_approx(spark, data_dir))
    assert {track for track, *_ in result} >= {
        track for track, count in exact.items() if 200 * count >= total
    }
    for track, estimate, total_plays in result:
        assert total_plays == total
        assert exact[track] >= 0.004 * total
        assert abs(estimate - exact[track]) <= 0.001 * total


def test_finds_heavy_hitter_tracks_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    tracks = [*range(10, 60_000), *[1] * 2_000, *[2] * 320, *[3] * 150]
    random.Random(0).shuffle(tracks)
    plays = [
        {"event_params": {"event_type_id": 1, "uuid_track": str(UUID(int=track))}}
        for track in tracks
    ]
    data_dir = write_tables(
        tmp_path, {"topic_messages": log("listening", plays)}, files=3
    )
    result = to_sorted_rows(heavy_tracks_approx(spark, data_dir))
    assert [UUID(track).int for track, *_ in result] == [1, 2]
    for (_, estimate, total), exact in zip(result, [2_000, 320]):
        assert total == len(tracks)
        assert exact <= estimate <= exact + 0.001 * total


@pytest.mark.parametrize("data", ["small", "awkward", "empty"])
def test_compaction_preserves_rows_per_date_and_meets_target_file_size(
    spark, data_dirs, data
):
    report_df = clickstream_file_compaction(spark, data_dirs[data], rows_per_file=15)
    contents_df = report_df.drop("files_before", "files_after")
    assert_matches_sql(
        contents_df, listening_sql.CLICKSTREAM_DATE_CONTENTS, data_dirs[data]
    )
    for row in report_df.collect():
        min_files = math.ceil(row.row_count / 15)
        assert row.files_before >= row.batches
        assert (
            row.files_after == 1
            if min_files == 1
            else min_files <= row.files_after <= 2 * min_files
        )


def test_preview_returns_up_to_fifty_source_rows(spark, data_dir):
    source_rows = Counter(to_sorted_rows(run_sql("FROM raw_order_items", data_dir)))
    preview_rows = Counter(to_sorted_rows(order_items_preview(spark, data_dir)))
    assert preview_rows <= source_rows
    assert preview_rows.total() == min(50, source_rows.total())


def test_segment_client_profiles_match_reference_sql(spark, data_dir):
    segments_df = client_segments(spark, data_dir)
    assert_matches_sql(segments_df.drop("segment"), sales_sql.CLIENT_PROFILES, data_dir)
    assert {segment for *_, segment in to_sorted_rows(segments_df)} <= set(range(5))


def test_segments_explain_most_of_the_variance(spark, data_dirs):
    _, orders, revenue, recency, segments = np.array(
        to_sorted_rows(client_segments(spark, data_dirs["medium"])), dtype=float
    ).T
    features = np.column_stack([np.log(orders), np.log1p(revenue), recency])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    inertia = sum(
        features[segments == segment].var(axis=0).sum() * (segments == segment).sum()
        for segment in range(5)
    )
    assert inertia <= 0.45 * (features**2).sum()


def test_spend_model_scores_every_held_out_card(spark, data_dir):
    scored_df = card_high_spend_model(spark, data_dir)
    assert_matches_sql(
        scored_df.drop("probability"), cards_sql.CARD_HIGH_SPEND_LABELS, data_dir
    )
    assert all(0 < probability < 1 for *_, probability in to_sorted_rows(scored_df))


@pytest.mark.parametrize(("data", "least_area"), [("medium", 0.58), ("large", 0.72)])
def test_spend_model_meets_min_auc_on_held_out_cards(
    spark, data_dirs, data, least_area
):
    scored = to_sorted_rows(card_high_spend_model(spark, data_dirs[data]))
    positives, negatives = (
        np.array([prob for _, label, prob in scored if label is target])
        for target in (True, False)
    )
    area_under_curve = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert area_under_curve >= least_area


def split_plays(data_dir: str) -> tuple[dict[str, set], dict[str, set], Counter]:
    """Return each user's tracks before and after the training cutoff, and the training play count per track."""
    train_tracks = defaultdict(set)
    test_tracks = defaultdict(set)
    play_counts = Counter()
    for user, track, played_at in to_sorted_rows(
        run_sql(listening_sql.USER_PLAYS, data_dir)
    ):
        if played_at < datetime(2024, 8, 8):
            train_tracks[user].add(track)
            play_counts[track] += 1
        else:
            test_tracks[user].add(track)
    return train_tracks, test_tracks, play_counts


def test_recommendations_are_complete_ranked_and_exclude_played_tracks(spark, data_dir):
    train_tracks, _, play_counts = split_plays(data_dir)
    recs = defaultdict(list)
    for user, *entry in to_sorted_rows(track_recommendations(spark, data_dir)):
        recs[user].append(entry)
    assert recs.keys() <= train_tracks.keys()
    for user, played in train_tracks.items():
        unplayed = play_counts.keys() - played
        scores = [score for *_, score in recs[user]]
        assert [rank for rank, *_ in recs[user]] == list(
            range(1, min(10, len(unplayed)) + 1)
        )
        assert len({track for _, track, _ in recs[user]} & unplayed) == len(scores)
        assert scores == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_baseline_and_are_deterministic(
    spark, data_dirs
):
    train_tracks, test_tracks, play_counts = split_plays(data_dirs["medium"])
    baseline = sorted(play_counts, key=lambda track: (-play_counts[track], track))
    baseline_hits = [
        user
        for user, played in train_tracks.items()
        if test_tracks[user] & set([t for t in baseline if t not in played][:10])
    ]
    recs = to_sorted_rows(track_recommendations(spark, data_dirs["medium"]))
    assert len(
        {user for user, _, track, _ in recs if track in test_tracks[user]}
    ) > 1.3 * len(baseline_hits)
    assert to_sorted_rows(track_recommendations(spark, data_dirs["medium"])) == recs


def test_recommends_remaining_track_when_user_has_played_all_others(spark):
    plays = [("collector", f"t{i}") for i in range(2500)] + [
        ("newcomer", "t0"),
        ("newcomer", "rare"),
    ]
    recs_df = recommend(create_literal_df(spark, plays, "user_id string, track string"))
    assert_rows(
        recs_df.where("user_id = 'collector'").select("list_rank", "track"),
        [(1, "rare")],
    )
