"""Test each report, audit and profile query on synthetic trips against hand-calculated results.

The default trip is vendor 1 from zone 1 to 2 (both North), on Tuesday 2023-01-10 at 08:00 for
600 seconds and 2 miles, paid by card with a fare and total of 15.50.
"""

from datetime import date, datetime

import pytest

from meterlake.catalog import all_queries
from tests.builders import LOOKUPS, trip, write_dataset

JAN, FEB, MAR = "2023-01", "2023-02", "2023-03"
at = datetime.fromisoformat
DEFAULT_TRIP_KEY = (1, at("2023-01-10 08:00"), at("2023-01-10 08:10"), 1, 2)


@pytest.fixture
def check(spark, tmp_path):
    """Run a query on trips and assert that its rows, filtered by `where`, match in any order."""

    def assert_query_result(
        query_name: str, trips: list[dict], *expected: tuple, where: str = "true"
    ) -> None:
        result_df = all_queries()[query_name](
            spark, write_dataset(tmp_path, trip_records=trips)
        )
        unmatched_rows = [tuple(row) for row in result_df.filter(where).collect()]
        for row in expected:
            expected_row = tuple(
                pytest.approx(x) if isinstance(x, float) else x for x in row
            )
            assert expected_row in unmatched_rows
            unmatched_rows.remove(expected_row)
        assert unmatched_rows == []

    return assert_query_result


def make_trips_from_zones(
    *zones: int | None, pickup: str = "2023-01-10 08:00"
) -> list[dict]:
    return [trip(pickup, pulocationid=zone) for zone in zones]


def test_top_zones_group_by_name_and_rank_nulls_last(check):
    trips = make_trips_from_zones(1, 2, 4, 5, 6, 77, 77, 77, None)
    expected = (
        (1, "North", "Market", 2),
        (2, "", " Ünter ", 1),
        (3, "Unknown", "n/a", 1),
    )
    check("top_pickup_zones", trips, *expected)


def test_tip_by_hour_averages_tip_percentages_of_card_trips(check):
    fares_and_tips = [(10, 5), (100, 10), (10, None)]
    trips = [trip(fare_amount=fare, tip_amount=tip) for fare, tip in fares_and_tips]
    trips += [
        trip(payment_type=2, tip_amount=9),
        trip("2023-01-10 23:59:59", tip_amount=None),
    ]
    check("tip_by_hour", trips, (8, 30.0, 3), (23, None, 1))


def test_vendor_revenue_groups_by_vendor_name(check):
    trips = [trip(vendorid=1), trip(vendorid=2, total_amount=4.5)]
    trips += [trip(vendorid=vendor, total_amount=None) for vendor in (3, 9, None)]
    check("vendor_revenue", trips, ("Acme", 2, 20.0), ("Unknown", 3, None))


def test_weekend_comparison_uses_pickup_day_and_counts_minute_boundaries(check):
    friday_night = trip("2023-01-13 23:59:59", 2)
    monday = trip("2023-01-16 00:00:01", 58)
    trips = [friday_night, monday | {"fare_amount": 4.5}]
    trips += [trip("2023-01-14"), trip("2023-01-15 23:55")]
    check("weekend_comparison", trips, (False, 2, 10.0, 0.5), (True, 2, 15.5, 10.0))


def test_monthly_trend_counts_only_valid_trips(check):
    invalid = [
        trip(trip_distance=100),
        trip(seconds=0),
        trip("2023-02-01", year_month=JAN),
    ]
    trips = [
        trip(),
        trip(),
        trip(fare_amount=2),
        *invalid,
        trip("2023-03-01", fare_amount=0),
    ]
    check("monthly_trend", trips, (JAN, 3, 11.0))


def test_borough_flows_default_missing_boroughs_to_unknown(check):
    trips = [
        *make_trips_from_zones(1, 1, 2, 4, 6, 77, None),
        trip(dolocationid=3, total_amount=None),
    ]
    flows = ("North", "North", 3, 46.5, 0.75), ("North", "South", 1, None, 0.25)
    check("borough_flow_matrix", trips, *flows, ("Unknown", "North", 4, 62.0, 1.0))


def test_travel_times_interpolate_percentiles_and_compute_speed_from_totals(check):
    trips = [
        *[trip(seconds=60 * minutes) for minutes in (5, 10, 15, 30)],
        trip(dolocationid=None),
    ]
    check("route_travel_times", trips, (1, 2, 4, 12.5, 25.5, 8.0))


def test_top_routes_break_ties_by_zone_and_are_limited_to_five(check):
    trips = [
        trip(dolocationid=zone) for zone in (9, 9, 6, 5, 4, 3, 2, None, None, None)
    ]
    ranked = enumerate([(9, 2), (2, 1), (3, 1), (4, 1), (5, 1)], start=1)
    check(
        "top_routes_per_borough",
        trips,
        *[(JAN, "North", rank, 1, *row) for rank, row in ranked],
    )


def test_heatmap_averages_over_calendar_occurrences_of_each_weekday(check):
    trips = [trip(), trip(), trip("2023-01-17 08:59")]
    cells = ("North", 2, 8, 3, 1.5), ("North", 3, 8, 0, 0.0)
    check(
        "demand_heatmap",
        trips,
        *cells,
        where="pickup_hour = 8 AND day_of_week IN (2, 3)",
    )


def test_revenue_cube_distinguishes_null_vendor_from_grand_total(check):
    trips = [trip(tip_amount=2), trip(vendorid=None, tip_amount=None)]
    vendor_subtotals = (5, None, 1, None, 1, 15.5, 2.0), (
        5,
        None,
        None,
        None,
        1,
        15.5,
        None,
    )
    grand_total = (7, None, None, None, 2, 31.0, 2.0)
    check(
        "revenue_cube",
        trips,
        *vendor_subtotals,
        grand_total,
        where="rolled_up IN (5, 7)",
    )


def test_zone_ranks_allow_ties_and_compare_only_to_previous_month(check):
    trips = make_trips_from_zones(1, 1, 2, 2, 3) + make_trips_from_zones(
        3, 3, pickup="2023-02-01"
    )
    trips += make_trips_from_zones(3, pickup="2023-04-01")
    ranks = [(JAN, 1, 2, 1), (JAN, 2, 2, 1), (JAN, 3, 1, 3), ("2023-04", 3, 1, 1)]
    check(
        "zone_rank_changes",
        trips,
        *[(*r, None, None) for r in ranks],
        (FEB, 3, 2, 1, 3, 2.0),
    )


def test_payment_mix_counts_null_as_other(check):
    trips = [trip(payment_type=code) for code in (1, 1, 0, 9, None)]
    check("payment_mix_by_month", trips, (JAN, "North", 5, 0.4, 0.0, 0.2, 0.4))


def test_tip_drilldown_computes_mean_median_and_fare_weighted_percentages(check):
    trips = [
        trip(fare_amount=fare, tip_amount=tip)
        for fare, tip in [(1, 4), (10, 2), (9, 0)]
    ]
    trips += [trip(tip_amount=None), trip(pulocationid=None, dolocationid=3)]
    expected = (8, False, 3, 140.0, 20.0, 30.0), (8, True, 1, 0.0, 0.0, 0.0)
    check("early_tip_drilldown", trips, *expected)


def test_trip_within_airport_counts_in_both_directions(check):
    intra_zone = trip(
        pulocationid=3, dolocationid=3, tolls_amount=None, airport_fee=1.25
    )
    trips = [
        intra_zone,
        trip(dolocationid=3, fare_amount=4.5, tolls_amount=6),
        trip(pulocationid=5),
    ]
    name = LOOKUPS["zone_lookup"][2][2]
    expected = (JAN, 3, "from", name, 1, 15.5, 0.0, 1.25), (
        JAN,
        3,
        "to",
        name,
        2,
        10.0,
        6.0,
        1.25,
    )
    check("airport_traffic", trips, *expected)


def test_distance_bands_round_down(check):
    miles_and_fares = [(0.5, 4), (2, 10), (2.5, 11), (2.5, 20), (2.999, 9)]
    trips = [
        trip(trip_distance=miles, fare_amount=fare) for miles, fare in miles_and_fares
    ]
    check(
        "fare_by_distance_band",
        trips,
        (0, 1, 0.2, 4.0, 8.0),
        (2, 4, 1.0, 10.5, 50 / 9.999),
    )


def test_daily_trend_fills_missing_dates_and_resets_running_total_monthly(check):
    trips = [trip("2023-01-25"), trip("2023-01-25"), trip("2023-02-01")]
    expected = (1, date(2023, 1, 26), 0, 1.0, None, 2), (
        1,
        date(2023, 2, 1),
        1,
        1 / 7,
        2,
        1,
    )
    check(
        "daily_zone_demand_trend", trips, *expected, where="day(trip_date) IN (26, 1)"
    )


def test_unusual_demand_flags_only_days_strictly_outside_bounds(check):
    counts = {1: 24, 2: 24, 3: 24, 29: 9, 30: 10, 31: 2}
    trips = [
        trip(f"2023-01-{day:02d}")
        for day, count in counts.items()
        for _ in range(count)
    ]
    high_day = ("North", date(2023, 1, 30), 10, 6.0, "high")
    check(
        "unusual_demand_days",
        trips,
        high_day,
        ("North", date(2023, 1, 31), 2, 6.0, "low"),
    )


def test_concurrency_can_peak_at_midnight_and_adjacent_trips_do_not_overlap(check):
    trips = [
        trip(),
        trip("2023-01-10 08:10"),
        trip("2023-01-10 23:55"),
        trip("2023-01-11 23:50"),
    ]
    peaks = (date(2023, 1, 10), 1, at("2023-01-10 08:00")), (
        date(2023, 1, 11),
        1,
        at("2023-01-11"),
    )
    check("peak_concurrent_trips", trips, *peaks)


def test_occupied_time_is_split_by_hour_and_truncated_at_month_end(check):
    trips = [trip("2023-01-31 22:30", 7200, fare_amount=40), trip("2023-01-31 22:50")]
    expected = (at("2023-01-31 22:00"), 2, 2400.0, 25.5), (
        at("2023-01-31 23:00"),
        1,
        3600.0,
        20.0,
    )
    check("occupied_time_by_hour", trips, *expected)


def test_net_flow_counts_pickups_and_dropoffs_in_their_respective_hours(check):
    trips = [trip("2023-01-10 23:55", dolocationid=1), trip(dolocationid=None)]
    expected = (
        (1, 0, 0, 1, 1, 1),
        (1, 7, 0, 0, 0, 1),
        (1, 8, 1, 0, -1, 0),
        (1, 23, 1, 0, -1, -1),
    )
    check("zone_net_flow", trips, *expected, where="hour_of_day IN (0, 7, 8, 23)")


def test_wait_of_exactly_600_seconds_counts_as_within_ten_minutes(check):
    trips = [trip(seconds=seconds) for seconds in (599.5, 600, 1200, 1201)]
    trips.append(trip("2023-01-10 08:20", pulocationid=2, dolocationid=None))
    check("dropoff_to_next_pickup", trips, (2, 8, 4, 3, 2, 1200.5 / 3))


def test_pickups_exactly_300_seconds_apart_are_shareable(check):
    trips = [trip("2023-01-31 23:58")] * 2 + [trip("2023-02-01 00:03")]
    trips += [
        trip("2023-02-01 00:08:00.000001"),
        trip("2023-02-01 00:03", dolocationid=3),
    ]
    check("shareable_trips", trips, (1, 5, 3, 3))


def test_unaccepted_codes_use_exact_matching_and_ignore_nulls(check):
    trips = [
        trip(payment_type=7, ratecodeid=1.5),
        trip(payment_type=7, store_and_fwd_flag="n"),
    ]
    trips.append(trip(payment_type=None, ratecodeid=None, store_and_fwd_flag=None))
    numeric_codes = (JAN, "payment_type", 7.0, None, 2), (
        JAN,
        "ratecodeid",
        1.5,
        None,
        1,
    )
    check(
        "unaccepted_codes",
        trips,
        *numeric_codes,
        (JAN, "store_and_fwd_flag", None, "n", 1),
    )


def test_out_of_month_row_is_duplicate_only_if_all_columns_match(check):
    in_month_trip = trip(tip_amount=None)
    trips = [
        in_month_trip,
        in_month_trip,
        in_month_trip | {"year_month": MAR},
        trip(year_month=MAR),
    ]
    trips.append(trip("2023-02-01", year_month=JAN))
    check("out_of_month_pickups", trips, (MAR, JAN, 2, 2, 1), (JAN, FEB, -1, 1, 0))


def test_feed_gaps_must_exceed_two_hours(check):
    times = ["2023-01-31 21:00", "2023-01-31 23:00", "2023-02-01 01:00:00.5"]
    trips = [*map(trip, times), trip("2023-02-01", vendorid=None)]
    check("vendor_feed_gaps", trips, (1, at(times[1]), at(times[2]), 7200.5))


def test_duplicate_keys_distinguish_exact_duplicates_from_key_collisions(check):
    trips = [
        trip(),
        trip(),
        trip(fare_amount=9),
        *[trip(vendorid=None)] * 2,
        trip(seconds=601),
    ]
    key_collision = (*DEFAULT_TRIP_KEY, JAN, 3, 2, "different_trips", 9.0, 15.5)
    exact_duplicate = (
        None,
        *DEFAULT_TRIP_KEY[1:],
        JAN,
        2,
        1,
        "exact_repeat",
        15.5,
        15.5,
    )
    check("duplicate_trip_keys", trips, key_collision, exact_duplicate)


def test_orphan_foreign_keys_are_counted_per_column(check):
    trips = [
        trip(pulocationid=77, payment_type=9),
        *make_trips_from_zones(77, None, pickup="2023-03-01"),
    ]
    orphans = ("pickup_location_id", 77, 2, JAN, MAR), ("payment_type", 9, 1, JAN, JAN)
    check("orphan_foreign_keys", trips, *orphans)


def test_layer_reconciliation_rounds_double_amounts_to_cents(check):
    trips = [trip(total_amount=0.125), trip(total_amount=1.005)]
    trips += [
        trip(vendorid=None, total_amount=None),
        trip(fare_amount=-1, total_amount=-0.375),
    ]
    check("layer_reconciliation", trips, (JAN, 4, 1, 3, 2, 75, -38, 113, 113))


def test_refund_matches_at_most_one_trip(check):
    trips = [
        trip(),
        trip(),
        trip(fare_amount=-15.5, year_month=MAR),
        trip(fare_amount=-7.75),
    ]
    trips += [trip(vendorid=None, fare_amount=fare) for fare in (4, -4, -4)]
    check("refund_matching", trips, (JAN, 3, 2, 3500, 1950, 1550))


def test_total_mismatches_are_signed(check):
    trips = [
        trip(extra=None),
        trip(total_amount=16),
        trip(tip_amount=2),
        trip(total_amount=None),
    ]
    check("total_amount_mismatch", trips, (JAN, 1, 3, 2, -150, 200))


def test_fare_outliers_are_strictly_outside_3_iqr_bounds_and_require_20_trips_per_route(
    check,
):
    fares = [6.99, 7, *[10] * 8, *[11] * 8, 14, 14.01]
    trips = [trip(fare_amount=fare) for fare in fares]
    trips += [trip(fare_amount=fare, dolocationid=3) for fare in fares[1:]]
    outliers = (*DEFAULT_TRIP_KEY, 699, 1000, 1100, "low"), (
        *DEFAULT_TRIP_KEY,
        1401,
        1000,
        1100,
        "high",
    )
    check("fare_outliers_by_route", trips, *outliers)


def test_metadata_is_imputed_by_route_with_global_fallback(check):
    trips = [trip(passenger_count=count, ratecodeid=None) for count in (3, 2)]
    trips += [trip(dolocationid=3, passenger_count=5, ratecodeid=4)] * 2
    trips.append(trip(payment_type=0, passenger_count=None, ratecodeid=None))
    check("impute_missing_metadata", trips, (*DEFAULT_TRIP_KEY, 2.0, 4.0, True, True))


def test_monthly_profile_statistics_ignore_nulls(check):
    trips = [trip(fare_amount=fare) for fare in (3, 4, 13)]
    trips.append(trip(seconds=0, fare_amount=0, trip_distance=-2, passenger_count=0))
    trips.append(trip(fare_amount=None, trip_distance=None, passenger_count=None))
    check(
        "profile_raw_months",
        trips,
        (JAN, 5, 0.0, 13.0, 5.0, 3.5, -2.0, 2.0, 1.0, 1, 1, 1, 1),
    )


def test_column_profile_compares_strings_exactly_and_numbers_by_value(check):
    trips = [trip(store_and_fwd_flag=flag, extra=-0.0) for flag in ("n", "", None)] + [
        trip()
    ]
    columns = (JAN, "extra", "double", 4, 0, 1), (
        JAN,
        "store_and_fwd_flag",
        "string",
        4,
        1,
        3,
    )
    check(
        "column_profile",
        trips,
        *columns,
        where="column_name IN ('extra', 'store_and_fwd_flag')",
    )


def test_payment_segments_include_negative_revenue(check):
    trip_with_nulls = trip(
        payment_type=None, ratecodeid=None, fare_amount=None, total_amount=None
    )
    refund = trip(payment_type=None, fare_amount=0, total_amount=-10)
    trips = [trip(total_amount=30), trip_with_nulls, refund]
    segments = (1, 1, 0, 0, 0, 15.5, 0.0, 1.5), (None, 2, 1, 0, 0, 0.0, 0.5, -0.5)
    check("payment_segment_profile", trips, *segments)


def test_revenue_share_is_null_when_total_revenue_sums_to_zero(check):
    amounts = [cents / 100 for cents in range(1, 420_000, 7)]
    trips = [trip(total_amount=amount) for amount in amounts]
    trips += [
        trip(total_amount=-amount, payment_type=4) for amount in reversed(amounts)
    ]
    segments = [(code, 60_000, 0, 0, 0, 15.5, 0.0, None) for code in (1, 4)]
    check("payment_segment_profile", trips, *segments)


def test_rule_impact_counts_single_rule_failures_and_nulls(check):
    trips = [trip(), trip(trip_distance=100), trip(fare_amount=None, trip_distance=0)]
    trips.append(trip() | {"tpep_pickup_datetime": None})
    multi_rule_failures = [
        (JAN, rule, 1, 1, 0, 0.25) for rule in ("duration", "month", "fare")
    ]
    check(
        "cleaning_rule_impact",
        trips,
        *multi_rule_failures,
        (JAN, "distance", 2, 0, 1, 0.5),
    )


def test_drift_is_ks_statistic_against_previous_calendar_month(check):
    daily_fares = {
        "2023-01-01": (1, 2, 3, 4),
        "2023-02-01": (3, 9, None),
        "2023-04-01": (5,),
    }
    trips = [
        trip(day, fare_amount=fare)
        for day, fares in daily_fares.items()
        for fare in fares
    ]
    drift = (FEB, "fare_amount", 2, 4, 0.5), (FEB, "trip_distance", 3, 4, 0.0)
    check("distribution_drift", trips, *drift)
