"""Test the sequence and itinerary analyses on schedules small enough to verify by hand."""

from flightlake.analytics import hubs, network, rebooking, trends, variance
from tests.rows import collect_row_counts, create_clean_flights_df, make_flight


def make_flight_leg(route: str, departure_hhmm: str = "0800", **overrides) -> dict:
    origin, destination = (letter * 3 for letter in route)
    airports = {"origin_airport": origin, "destination_airport": destination}
    return make_flight(scheduled_departure=departure_hhmm, **airports, **overrides)


def test_congestion_counts_departures_within_30_minutes(spark):
    flights = [
        make_flight_leg("AB", "2330", day=7),
        make_flight_leg("AB", "2400", day=7),
        make_flight_leg("AB", "0031", day=8),
    ]
    congestion_df = hubs.departure_congestion(create_clean_flights_df(spark, flights))
    assert set(collect_row_counts(congestion_df, "nearby_departures", "flights")) == {
        (1, 2),
        (0, 1),
    }


def test_connection_requires_30_minute_actual_layover(spark):
    inbound = make_flight_leg("AH", "0800", arrival_delay=30)
    ineligible = [
        make_flight_leg("HB", "0944"),
        make_flight_leg("HB", "1201"),
        make_flight_leg("HB", "1000", airline="B6"),
    ]
    made = [
        make_flight_leg("HB", "1000"),
        make_flight_leg("HB", "0945", departure_delay=15),
        make_flight_leg("HB", "1200"),
    ]
    missed = [make_flight_leg("HB", "0959"), make_flight_leg("HB", "1100", cancelled=1)]
    risk_df = hubs.missed_connection_risk(
        create_clean_flights_df(spark, [inbound, *ineligible, *made, *missed])
    )
    assert risk_df.collect() == [("HHH", "AA", 5, 2, 40)]


def test_connections_require_schedule_but_allow_null_outcomes(spark):
    null_outcomes = dict.fromkeys(
        ["departure_delay", "arrival_delay", "cancelled", "diverted"]
    )
    duplicates = [
        make_flight_leg("AH", "2300", **null_outcomes),
        make_flight_leg("HB", "0100", day=2, **null_outcomes),
    ] * 2
    unscheduled = [
        make_flight_leg("AH", None),
        make_flight_leg("HB", None),
        make_flight_leg("AH", "2300", scheduled_time=None),
    ]
    risk_df = hubs.missed_connection_risk(
        create_clean_flights_df(spark, duplicates + unscheduled)
    )
    assert risk_df.collect() == [("HHH", "AA", 4, 0, 0)]


def test_itinerary_adds_connection_only_when_faster(spark):
    durations = {"AB": 60, "BC": 60, "AC": 165, "CD": 10, "AD": 221}
    flights = [
        make_flight_leg(route, scheduled_time=minutes)
        for route, minutes in durations.items()
    ]
    itineraries_df = network.fastest_itineraries(
        create_clean_flights_df(spark, flights)
    )
    from_aaa_df = itineraries_df.filter("origin_airport = 'AAA'").drop("origin_airport")
    assert set(collect_row_counts(from_aaa_df)) == {
        ("BBB", 60, 1),
        ("CCC", 165, 1),
        ("DDD", 220, 2),
    }


def test_earliest_arrival_and_fewest_legs_can_come_from_different_itineraries(spark):
    flights = [
        make_flight_leg("HA", "0600", elapsed_time=60, departure_delay=15),
        make_flight_leg("AB", "0800", elapsed_time=60),
        make_flight_leg("AC", "0759", elapsed_time=60),
        make_flight_leg("HB", "2330", elapsed_time=60),
    ]
    reachable_df = network.same_day_reachability(
        create_clean_flights_df(spark, flights), hub="HHH"
    )
    assert set(collect_row_counts(reachable_df.drop("flight_date"))) == {
        ("AAA", 435, 1),
        ("BBB", 540, 1),
    }


def test_day_without_flights_ends_disruption_spell_but_not_late_streak(spark):
    delays = {"departure_delay": 15, "arrival_delay": 15}
    flights = [make_flight(day=day, **delays) for day in (1, 2, 4, 6)] + [
        make_flight(day=5)
    ]
    flights_df = create_clean_flights_df(spark, flights)
    spells_df = trends.airport_disruption_spells(flights_df, min_flights=1).orderBy(
        "start_date"
    )
    assert [row.spell_days for row in spells_df.collect()] == [2, 1, 1]
    [late_flight] = trends.chronically_late_flights(flights_df, min_days=5).collect()
    assert late_flight[-3:] == (5, 4, 3)


def test_rebooks_cancelled_flight_on_next_actual_departure(spark):
    flights = [
        make_flight_leg("AB", departure_hhmm, cancelled=1)
        for departure_hhmm in ("0800", "0800", "0801")
    ]
    flights += [
        make_flight_leg("BA", cancelled=1),
        make_flight_leg("AB", "0900", diverted=1),
    ]
    flights += [make_flight_leg("AB", month=3, airline="ZZ")]
    flights += [
        make_flight_leg("AB", "0700", departure_delay=60, flight_number=n)
        for n in (None, 7, 8)
    ]
    rebookings_df = rebooking.rebook_cancelled_flights(
        create_clean_flights_df(spark, flights)
    )
    assert collect_row_counts(
        rebookings_df, "next_airline", "next_flight_number", "wait_min"
    ) == {
        ("AA", 7, 0): 2,
        ("ZZ", 1, 59 * 24 * 60 - 1): 1,
        (None, None, None): 1,
    }


def test_variance_between_and_within_airlines(spark):
    # The group means are 1 and 7, so the sum of squares is 36 between groups and 4 within groups.
    delays = [("AA", 0), ("AA", 2), ("BB", 6), ("BB", 8)]
    flights_df = create_clean_flights_df(
        spark,
        [make_flight(airline=code, arrival_delay=delay) for code, delay in delays],
    )
    stats_by_factor = {
        row.factor: row[1:]
        for row in variance.delay_variance_by_factor(flights_df).collect()
    }
    assert stats_by_factor["airline"] == (4, 2, 90, 18) and stats_by_factor[
        "month"
    ] == (4, 1, 0, None)
