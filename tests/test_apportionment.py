"""Apportionment of seats against a plain seat-by-seat count, on made-up populations."""

from __future__ import annotations

import random
from fractions import Fraction

from censuskit.plans import reports
from tests.panels import panel, unit


def seat_by_seat(people, house):
    seats = dict.fromkeys(people, 1)
    for _ in range(house - len(people)):
        # Squares of the claims, as exact fractions; of equal ones the first state in the alphabet wins.
        winner = min(people, key=lambda s: (-Fraction(people[s] ** 2, seats[s] * (seats[s] + 1)), s))
        seats[winner] += 1
    return seats


def test_seats_equal_a_count_seat_by_seat(spark):
    rng = random.Random(3)
    censuses = {year: {f"{a}{b}": rng.choice([0, 500, 1_000, rng.randrange(40_000_000)]) for a in "ABCDE" for b in "KLM"} for year in (2000, 2010, 2020)}
    del censuses[2010]["AK"]
    rows = [unit(f"{y}-{s}-1", y, s, 40, s, n) for y, people in censuses.items() for s, n in people.items()]
    rows += [unit("2010-DC-1", 2010, "DC", 40, "DC", 10**9), unit("2010-BK-2", 2010, "BK", 50, "County", 10**9), unit("2010-BK-3", 2010, "BK", 40, "BK", None)]
    want = {y: seat_by_seat(people, 200) for y, people in censuses.items()}
    got = reports.house_apportionment(panel(spark, rows), house=200).collect()
    assert {(r.year, r.state_abbr): r.seats for r in got} == {(y, s): n for y, seats in want.items() for s, n in seats.items()}
    assert all(r.people_per_seat == r.population / r.seats for r in got)
    assert all(r.seats_change == (r.seats - want[r.year - 10][r.state_abbr] if r.state_abbr in want.get(r.year - 10, {}) else None) for r in got)


def test_two_states_share_three_seats(spark):
    rows = [unit("2000-AL-1", 2000, "AL", 40, "Alabama", 300), unit("2000-AK-1", 2000, "AK", 40, "Alaska", 100)]
    assert {r.state_abbr: r.seats for r in reports.house_apportionment(panel(spark, rows), house=3).collect()} == {"AL": 2, "AK": 1}
