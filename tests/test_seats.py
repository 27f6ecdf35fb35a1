"""Tests for hall maps, prices and availability, using small synthetic polls."""

import random
from bisect import bisect_left, bisect_right

import pytest

from houselights.plans.seats.current import adjacent_free_seats, zone_sell_through
from houselights.plans.seats.drawings import seat_map_extract, seat_positions_redraw
from houselights.plans.seats.hall import CSV_OPTIONS, seat_positions_load
from houselights.plans.seats.hall_map import hall_map_price_bands, price_band_legend
from houselights.plans.seats.history import request_time_availability
from houselights.plans.seats.polls import is_free
from houselights.plans.seats.priced import (
    Responses,
    build_priced_seats,
    seat_poll_audit,
    with_status,
)
from houselights.plans.seats.raw_polls import seats_from_raw_payloads
from houselights.plans.seats.traffic import PERCENTILES, approx_price_quantiles
from houselights.plans.tasks.seats_task import seats_task_run
from tests.support import (
    PipelineHarness,
    multiset,
    timestamp_at_hour,
    mark,
    page,
    payload,
    price,
    make_request,
    collect_rows,
    seat,
    stages_run,
    zone,
)


@pytest.fixture
def hall(site):
    """Land a poll with three valid seats and one seat per rejection reason, plus a later poll."""
    seats = [seat(1), seat(1), seat(2, 4), seat(3, zone_id=2), seat(7, seat_row=None)]
    seats += [
        seat(4, zone_id=None),
        seat(5, zone_id=3),
        seat(6, zone_id=4),
        seat(1, polled=1, performance_id=2),
    ]
    prices = [
        price(30.0),
        price(20.5),
        price(5.0, is_enabled=None),
        price(float("-inf")),
        price(float("nan")),
    ]
    return site.land(
        seat_polls=seats,
        zone_prices=[
            *prices,
            price(9.0, 2, is_enabled=False),
            price(9.0, 3),
            price(9.0, 4),
        ],
        zone_listings=[
            zone("Slips"),
            zone("Balcony"),
            zone("Balcony Boxes", 2),
            zone("BALCONY", 4),
        ],
        seat_map_marks=[
            mark("seat-1-A-1", "Amphitheatre", "10", "1"),
            mark("seat-1-A-1", "Amphitheatre", "9", "8"),
            mark("seat-2-A-1", "Amphitheatre"),
            *[
                mark(f"seat-{number}-A-1", "Balcony", "3", "4")
                for number in range(2, 8)
            ],
        ],
        api_payloads=[
            payload(
                "seat_statuses",
                [
                    {"Id": 0, "StatusCode": "FREE"},
                    {"Id": 0, "StatusCode": "X"},
                    {"Id": 4},
                ],
            )
        ],
    )


@pytest.mark.parametrize("hot_rows", [100, 1], ids=["even polls", "a hot poll"])
def test_seats_use_lowest_price_and_first_zone_name_with_a_position(
    hall, monkeypatch, hot_rows
):
    monkeypatch.setattr("houselights.plans.tasks.seats_task.HOT_KEY_ROWS", hot_rows)
    columns = (
        "seat_name",
        "zone_name",
        "x",
        "y",
        "price",
        "status_label",
        "is_available",
    )
    assert collect_rows(hall.run(seats_task_run), *columns) == multiset(
        ("A1", "Slips", 9.0, 8.0, 20.5, "0 (FREE)", True),
        ("A2", "Balcony", 3.0, 4.0, 20.5, "4 (None)", False),
        ("A3", "Balcony Boxes", 3.0, 4.0, None, "Not enabled", True),
    )
    assert collect_rows(hall.stored("reports/available_seats")) == multiset(
        (1, timestamp_at_hour(0), 2)
    )
    assert collect_rows(hall.stored("reports/polls_without_prices")) == multiset(
        (2, timestamp_at_hour(1))
    )


@pytest.fixture
def unbroadcast(spark, tmp_path):
    """Return a harness with auto-broadcast disabled, so joins shuffle as they do with many venues."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return PipelineHarness(session, tmp_path)


def test_seats_are_shuffled_once_and_written_to_few_files(unbroadcast):
    polls = [
        {"performance_id": 5000 * n, "polled": hours}
        for n in range(6)
        for hours in range(20)
    ]
    seats = [seat(number, **poll) for poll in polls for number in range(100)]
    unbroadcast.land(
        seat_polls=seats,
        zone_prices=[price(10.0, **poll) for poll in polls],
        zone_listings=[zone("Balcony", polled=poll["polled"]) | poll for poll in polls],
        seat_map_marks=[mark(f"seat-{number}-A-1", "Balcony") for number in range(100)],
        api_payloads=[payload("seat_statuses", [{"Id": 0, "StatusCode": "FREE"}])],
    )
    unbroadcast.run(seat_positions_load)
    with stages_run(unbroadcast.spark) as stages:
        stored_df = unbroadcast.run(seats_task_run)

    assert collect_rows(stored_df, "status_label") == {"0 (FREE)": len(seats)}
    assert (
        len(seats)
        <= sum(stage.shuffleWriteRecords() for stage in stages)
        < 1.5 * len(seats)
    )
    num_partitions = 2 * unbroadcast.spark.sparkContext.defaultParallelism
    assert len(unbroadcast.files("seats")) < 6 + num_partitions


def test_partitioned_joins_match_plain_joins_on_edge_cases(unbroadcast, monkeypatch):
    # Performance 1 and its last poll are both hot keys. Performance IDs >= 20000 have no seats.
    monkeypatch.setattr("houselights.plans.tasks.seats_task.HOT_KEY_ROWS", 20)
    monkeypatch.setattr("houselights.operators.parts.PART_ROWS", 5)
    polls = [{"performance_id": 1, "polled": hours} for hours in range(5)]
    polls += [
        {"performance_id": number, "polled": 0} for number in (-9000, 2, 9000, None)
    ]
    priced_polls = polls + [
        {"performance_id": 20_000 * n, "polled": 0} for n in range(1, 20)
    ]
    edge_cases = [
        {},
        {},
        {"status": None},
        {"venue_id": 2},
        {"venue_id": 3},
        {"venue_id": None},
    ]
    edge_cases += [{"zone_id": None}, {"seat_row": None}, {"section_id": None}]
    unbroadcast.land(
        seat_polls=[
            *[
                seat(1, **poll, **overrides)
                for poll in [*polls, {"polled": 9}]
                for overrides in edge_cases
            ],
            *[seat(1, polled=4)] * 30,
        ],
        zone_prices=[price(10.0 + poll["polled"], **poll) for poll in priced_polls],
        zone_listings=[
            zone("Balcony", polled=poll["polled"]) | poll for poll in priced_polls
        ],
        seat_map_marks=[
            mark("seat-1-A-1", "Balcony", str(n)) | {"venue_id": n} for n in (1, 2)
        ],
        api_payloads=[payload("seat_statuses", [{"Id": 0, "StatusCode": "FREE"}])],
    )
    stored_rows = collect_rows(unbroadcast.run(seats_task_run))

    reference_df = build_priced_seats(
        Responses.landed(unbroadcast.work), unbroadcast.stored("seat_positions")
    )
    assert stored_rows == collect_rows(
        with_status(reference_df, unbroadcast.stored("seat_statuses"), is_free())
    )
    assert stored_rows.total() == 8 * 4
    unpriced_df = unbroadcast.stored("reports/polls_without_prices")
    assert collect_rows(unpriced_df) == multiset(
        (1, timestamp_at_hour(9)), (None, timestamp_at_hour(0))
    )


def test_stored_positions_are_reused_and_available_statuses_are_configurable(hall):
    hall.run(seat_positions_load)
    hall.land(seat_map_marks=[mark("seat-2-A-1", "Balcony", "0", "0")])
    seats_df = hall.run(seats_task_run, available_statuses=[4])
    assert collect_rows(seats_df.where("is_available"), "seat_name", "x") == multiset(
        ("A2", 3.0)
    )


def test_audit_accounts_for_every_seat(hall):
    assert collect_rows(hall.run(seat_poll_audit).drop("polled_at")) == multiset(
        (1, 7, 1, 1, 1, 1, 3), (2, 1, 1, 0, 0, 0, 0)
    )


def test_hall_map_shows_only_latest_poll(hall):
    hall_map_df = hall.run(hall_map_price_bands)
    assert collect_rows(
        hall_map_df, "seat_name", "price_label", "colour_no", "symbol"
    ) == multiset(
        ("A1", "£20", 2, "circle-open"),
        ("A2", "£20", 2, "circle-open"),
        ("A3", "Not available", 0, "circle"),
    )
    basket_map_df = hall.run(hall_map_price_bands, available_statuses=[4])
    assert collect_rows(
        basket_map_df.where("symbol = 'circle-open'"), "seat_name"
    ) == multiset("A2")

    hall.land(seat_polls=[seat(1, polled=5)])
    assert hall.run(hall_map_price_bands).isEmpty()
    assert hall.run(zone_sell_through).isEmpty()


def test_price_bands_beyond_palette_size_have_no_colour(site):
    site.land(
        zone_prices=[
            price(float(amount))
            for amount in (*range(100, 116), 10.9, 10.5, 10.5, 10, 5)
        ]
    )
    low_bands_df = site.run(price_band_legend).where("max_price < 100")
    assert collect_rows(
        low_bands_df, "price_label", "min_price", "max_price", "colour_no"
    ) == multiset(("£10", 10.0, 10.9, 18), ("£5", 5.0, 5.0, None))


def test_positions_resolve_icon_seat_names_and_round_trip_through_csv(site):
    site.land(
        seat_polls=[seat(7, seat_row="Old"), seat(7, polled=1, seat_row="Box 30")],
        seat_map_marks=[
            mark("syos-custom-icon-007", ' "Pit", left\n'),
            mark("syos-other", ""),
            mark("seat", None),
            mark("seat-13-A-1", "Pit", "1e3"),
            mark(None, "Pit"),
            mark("Text", "A"),
        ],
    )
    positions_df = site.run(seat_positions_load)
    assert collect_rows(positions_df) == multiset(
        (1, ' "Pit", left\n', "Box 307", 5.9, 7.35),
        (1, "", None, 5.9, 7.35),
        (1, None, "", 1.0, 2.0),
    )
    exported_df = site.spark.read.options(**CSV_OPTIONS).csv(
        str(site.store / "seat_positions_csv"), positions_df.schema
    )
    assert collect_rows(exported_df) == collect_rows(positions_df)
    assert collect_rows(site.stored("reports/unsound_marks"), "mark_id") == multiset(
        "seat-13-A-1", None
    )


def test_marks_are_extracted_only_from_seat_map_zones(site):
    html = """
        <g id="Balcony"><circle id="outside" class="seat" cx="0" cy="0"/></g>
        <div id='seatmap'><svg><circle id="no zone" class="seat" cx="0" cy="0"/>
        <g id="Grand-Tier"><g>
            <circle cy='2' class="taken seat" id="c" cx="01.0"/>
            <ellipse id="e" class="seat" cx="3" cy="4"></ellipse>
            <g id="g" class="seat" transform="scale(2) translate(5,  6)"><path class="seat"/></g>
            <g id="no comma" class="seat" transform="translate(5 6) rotate(1,2)"></g>
            <circle id="killed" class="seat seat--killed-x" cx="0" cy="0"/>
            <circle class="seats" cx="0" cy="0"/>
            <rect id="r" class="seat" cx="0" cy="0"/><!-- <circle class="seat" cx="0" cy="0"/> -->
        </g></g><circle id="after" class="seat" cx="0" cy="0"/></svg></div>
        <text class="st6 st4 st5 st3"
            transform="matrix(1 0 0 1 -7.5 8)"><tspan>A</tspan> &amp; B</text>
        <text class="st3 st4 st5" transform="matrix(1 0 0 1 0 0)">12</text>
        <text class="st3 st4 st5" transform="matrix(0.7 0.7 -0.7 0.7 0 0)">Tilted</text>
        <text class="st3 st4" transform="matrix(1 0 0 1 0 0)">Plain</text>"""
    site.land(
        site_pages=[
            page("seat_map", "a", html),
            page("seat_map", "a", None),
            page("production", "b", html),
        ]
    )

    assert collect_rows(
        site.run(seat_map_extract), "mark_id", "zone_name", "cx", "cy"
    ) == multiset(
        ("c", "Grand Tier", "01.0", "2"),
        ("e", "Grand Tier", "3", "4"),
        ("g", "Grand Tier", "5", "6"),
        ("Text", "A & B", "-7.5", "8"),
    )


def test_new_seat_map_overwrites_only_zones_it_contains(hall):
    def make_seat_map(x):
        circle = f'<circle id="seat-2-A-1" class="seat" cx="{x}" cy="1"/>'
        return f'<div id="seatmap"><g id="Balcony">{circle}</g></div>'

    hall.land(
        site_pages=[
            page("seat_map", "a", make_seat_map(70), fetched=1),
            page("seat_map", "a", make_seat_map(60)),
            page("seat_map", "b", "<h1>Try later</h1>") | {"venue_id": 2},
        ],
        seat_map_marks=[
            mark("Text", "A"),
            mark("seat-1-B-1", "Balcony") | {"venue_id": 2},
        ],
    )
    balcony_df = hall.run(seat_positions_redraw).where("zone_name = 'Balcony'")

    assert collect_rows(balcony_df, "venue_id", "seat_name", "x") == multiset(
        (1, "A2", 70.0), (2, "B1", 1.0)
    )
    assert collect_rows(hall.stored("label_positions"), "label_text") == multiset("A")
    assert collect_rows(hall.run(seats_task_run), "seat_name", "x") == multiset(
        ("A1", 9.0), ("A2", 70.0)
    )

    amphitheatre_html = make_seat_map(80).replace("Balcony", "Amphitheatre")
    newer_pages = page("seat_map", "a", amphitheatre_html, 2), page(
        "seat_map", "a", "<h1>Try later</h1>", 3
    )
    updated_df = (
        hall.land(site_pages=newer_pages)
        .run(seat_positions_redraw)
        .where("venue_id = 1")
    )
    assert collect_rows(updated_df, "zone_name", "x") == multiset(
        ("Balcony", 70.0), ("Amphitheatre", 80.0)
    )


def test_incomplete_raw_polls_are_rejected_with_a_reason(site):
    bodies = {
        "seats": [
            {"Id": 1, "SeatRow": row, "SeatNumber": "1", "ZoneId": zone_id}
            for row, zone_id in (("A", 1), ("B", 2), ("C", 2))
        ],
        "prices": [
            {"ZoneId": 1, "Price": 5, "Enabled": False},
            {"ZoneId": 2, "Price": 8, "Enabled": True},
        ],
        "zone_ids": [
            {"Zone": {"Id": zone_id, "ZoneGroup": {"AliasDescription": name}}}
            for zone_id, name in ((1, "Pit"), (2, None), (2, "Box"))
        ],
        "price_types": [],
    }
    polls = [bodies, bodies | {"prices": []}, bodies | {"price_types": "<html>"}]
    site.land(
        api_payloads=[
            payload(kind, body, fetch_hour, performance_id=1)
            for fetch_hour, poll in enumerate(polls)
            for kind, body in poll.items()
        ]
    )

    assert collect_rows(site.run(seats_from_raw_payloads)) == multiset(
        (1, 1, timestamp_at_hour(0), 1, None, "B1", None, 8.0, False)
    )
    assert collect_rows(site.stored("reports/refused_polls"), "refusal") == multiset(
        "no prices", "no readable price_types"
    )


def test_requests_use_latest_poll_as_of_request_time(site):
    site.land(
        seat_polls=[
            seat(1, 0, 1),
            seat(1, 0, 1),
            seat(2, 4, 1),
            seat(3, None, 1),
            seat(1, 5, 50),
        ],
        task_requests=[
            make_request(1, "1", requested_at=timestamp_at_hour(0.9)),
            make_request(
                2, "01", requested_at=timestamp_at_hour(1), status_filter="4, 0, 4"
            ),
            make_request(
                3,
                "1",
                requested_at=timestamp_at_hour(49),
                status_filter=",".join(map(str, range(-19, 1))),
            ),
            make_request(4, "1", requested_at=timestamp_at_hour(900)),
        ],
    )
    availability_df = site.run(request_time_availability)
    assert collect_rows(
        availability_df, "request_id", "polled_at", "available_count"
    ) == multiset(
        (1, None, None),
        (2, timestamp_at_hour(1), 2),
        (3, timestamp_at_hour(1), 1),
        (4, timestamp_at_hour(50), 0),
    )


def test_blocks_split_at_unavailable_and_non_numeric_seats(site):
    seats = [
        seat(0),
        seat(1),
        seat(2),
        seat(3, 5),
        seat(4),
        seat(5, seat_number="5a"),
        seat(6),
        seat(7),
    ]
    site.land(
        seat_polls=[*seats, seat(70, seat_number="07", zone_id=2)],
        zone_prices=[price(10.0), price(4.0, 2)],
    )
    assert collect_rows(
        site.run(adjacent_free_seats), "first_number", "last_number", "total_price"
    ) == multiset((1, 2, 20.0), (6, 7, 14.0))


def test_quantile_rank_error_is_within_one_percent(site):
    rng = random.Random(3)
    price_by_zone = {
        zone_id: round(rng.lognormvariate(4, 1), 2) for zone_id in range(5000)
    }
    seats = [
        seat(number, rng.choice([0, 0, 5, None]), zone_id=rng.randrange(5200))
        for number in range(20_000)
    ]
    site.land(
        seat_polls=seats,
        zone_prices=[
            price(amount, zone_id) for zone_id, amount in price_by_zone.items()
        ],
    )
    site.land(seat_polls=seats[:3000])
    sorted_prices = sorted(
        price_by_zone[row["zone_id"]]
        for row in seats
        if row["seat_status_id"] == 0 and row["zone_id"] in price_by_zone
    )

    quantiles = site.run(approx_price_quantiles).orderBy("percent_point").collect()
    assert [(row.percent_point, row.value_count) for row in quantiles] == [
        (percentile, len(sorted_prices)) for percentile in PERCENTILES
    ]
    for row in quantiles:
        target_rank = len(sorted_prices) * row.percent_point / 100
        tolerance = len(sorted_prices) / 100
        assert row.price in sorted_prices
        assert (
            bisect_left(sorted_prices, row.price) - tolerance
            <= target_rank
            <= bisect_right(sorted_prices, row.price) + tolerance
        )
