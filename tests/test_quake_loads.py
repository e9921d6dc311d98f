"""Test fetching and loading the earthquake feed, using local files to stub the API. All events are synthetic."""

import json
from datetime import UTC, date, datetime

import pytest

from tests.compare import assert_matches_sql, assert_rows
from weirhouse.quakes import sql
from weirhouse.quakes.landing import (
    FeedBackfill,
    LandingZone,
    http_response_source,
    file_response_source,
)
from weirhouse.quakes.loads import (
    QuakeDetails,
    RegionalQuakes,
    StrongCounts,
    quake_region_enrichment,
)
from weirhouse.sources.tables import create_literal_df

NOW = datetime(2024, 8, 15)


def day(number: int) -> date:
    return date(2024, 8, number)


def make_geojson(*event_ids: str) -> str:
    properties = {
        "time": int(datetime(2024, 8, 1, tzinfo=UTC).timestamp()) * 1000,
        "mag": 5.1,
        "place": None,
    }
    return json.dumps(
        {
            "features": [
                {"id": event_id, "properties": properties} for event_id in event_ids
            ]
        },
        indent=1,
    )


@pytest.fixture
def zone(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "documents"))


@pytest.fixture
def land(spark, zone):
    def land_responses(*responses: tuple[str, int, str]) -> None:
        rows = [
            (1, network, day(number), 200, body) for network, number, body in responses
        ]
        schema = "fetch_id bigint, network string, feed_date date, http_status int, body string"
        zone.land(create_literal_df(spark, rows, schema), day(1), day(9))

    return land_responses


def test_backfill_cursor_stops_before_failed_day_and_next_run_resumes_there(
    spark, tmp_path
):
    def stub_response(number: int, body: str) -> None:
        (tmp_path / f"us-{day(number)}-{day(number + 1)}.json").write_text(body)

    def run_backfill() -> object:
        source = http_response_source(
            f"{tmp_path.as_uri()}/{{network}}-{{start}}-{{end}}.json", connections=2
        )
        return backfill.run(
            source,
            create_literal_df(spark, [("us",)], "network string"),
            day(1),
            day(4),
            NOW,
        )

    backfill = FeedBackfill(spark, str(tmp_path / "feed"))
    for number, body in (
        (1, make_geojson("a")),
        (2, make_geojson()),
        (4, make_geojson("b", "c")),
    ):
        stub_response(number, body)
    assert_rows(run_backfill(), [("us", 3, 1, 3, day(2))])
    assert_rows(backfill.failures.read(), [("us", day(3), NOW)])

    stub_response(1, make_geojson("changed after it was loaded"))
    stub_response(3, make_geojson("d"))
    assert_rows(run_backfill(), [("us", 3, 0, 3, day(4))])
    assert_rows(
        backfill.zone.features(backfill.zone.days(), []).select("id"),
        [("a",), ("b",), ("c",), ("d",)],
    )


def test_backfill_ingests_saved_response_files(spark, tmp_path):
    (tmp_path / "events_2024-08-01.json").write_text(make_geojson("a", "b"))
    source = file_response_source(spark, f"{tmp_path}/*.json", "us")
    networks_df = create_literal_df(spark, [("us",)], "network string")
    report_df = FeedBackfill(spark, str(tmp_path / "feed")).run(
        source, networks_df, day(1), day(2), NOW
    )
    assert_rows(report_df, [("us", 1, 1, 2, day(1))])


def test_document_is_stored_verbatim_and_overwrites_only_its_previous_version(
    zone, land, tmp_path
):
    land(("us", 1, make_geojson("old")), ('"eu"}', 1, make_geojson("other")))
    land(("us", 1, make_geojson("new")), ('"eu"}', 1, "cut off {"))
    assert_rows(
        zone.features([day(1)], []).select("network", "id"),
        [("us", "new"), ('"eu"}', "other")],
    )
    assert any(
        make_geojson("other") in file.read_text()
        for file in tmp_path.glob("documents/*/*/part-*")
    )


def test_rerun_overwrites_rows_and_counts_only_for_reloaded_days(
    spark, zone, land, tmp_path
):
    details = QuakeDetails(spark, str(tmp_path / "details"))
    counts = StrongCounts(spark, str(tmp_path / "counts"))

    def load_days(*day_numbers: int) -> int:
        counts.load(zone, days := list(map(day, day_numbers)))
        return details.load(zone, days, NOW)

    land(
        ("us", 1, make_geojson("a", "b")),
        ("us", 2, make_geojson("c")),
        ("us", 3, make_geojson("withdrawn")),
    )
    assert load_days(1, 2, 3) == 4
    land(("us", 1, make_geojson("a")), ("us", 3, make_geojson()))
    assert load_days(1, 3) == 1
    assert load_days(8) == 0
    assert_rows(details.read().select("id"), [("a",), ("c",)])
    assert_rows(counts.read(), [("other", 2)])


def test_third_enrichment_run_appends_no_rows(spark, data_dirs, zone, tmp_path):
    quake_region_enrichment(spark, data_dirs["awkward"], target=str(tmp_path))
    quakes = RegionalQuakes(spark, str(tmp_path / "quakes"))
    quakes.load(zone, data_dirs["awkward"])
    assert_matches_sql(quakes.read(), sql.QUAKE_REGION_ENRICHMENT, data_dirs["awkward"])
