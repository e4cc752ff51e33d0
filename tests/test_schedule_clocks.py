"""Turn links, clock offsets and airborne peaks against plain step-by-step versions."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from contrail.operators.clock_offsets import airport_clock_offsets
from contrail.operators.silver import silver_flights
from contrail.plans import jobs
from contrail.plans.inputs import Inputs

CARRIED = ("CRS_ELAPSED_TIME", "TAXI_OUT", "AIR_TIME")


def minutes(hhmm: float) -> float:
    return hhmm // 100 * 60 + hhmm % 100


def half_day(x: float) -> float:
    return (x + 720) % 1440 - 720


def change(f) -> float:
    return half_day(minutes(f.CRS_ARR_TIME) - minutes(f.CRS_DEP_TIME) - f.CRS_ELAPSED_TIME)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, silver_flights(Inputs(spark, folder).base, carry=CARRIED).collect()


def known(f, *names) -> bool:
    return all(f[n] is not None for n in names)


def test_turn_links(spark, data):
    folder, flights = data
    ends = defaultdict(lambda: ([], []))
    for f in flights:
        if known(f, "AIRLINE_CODE", "FL_DATE", "ORIGIN_AIRPORT_CODE", "DEST_AIRPORT_CODE", "CRS_DEP_TIME", "CRS_ARR_TIME", "CRS_ELAPSED_TIME"):
            dep = minutes(f.CRS_DEP_TIME)
            number = (f.FL_NUMBER is not None, f.FL_NUMBER or 0)
            for kind, at, airport, other in ((0, dep + f.CRS_ELAPSED_TIME + change(f), f.DEST_AIRPORT_CODE, f.ORIGIN_AIRPORT_CODE), (1, dep, f.ORIGIN_AIRPORT_CODE, f.DEST_AIRPORT_CODE)):
                day = f.FL_DATE + dt.timedelta(days=at // 1440)
                ends[f.AIRLINE_CODE, airport, day][kind].append((at % 1440, number, other, f.FL_NUMBER))
    wanted = Counter()
    for place, (arrivals, departures) in ends.items():
        free, taken = sorted(arrivals), {}
        for d in sorted(departures):
            i = next((i for i, a in enumerate(free) if i not in taken and a[0] + 45 <= d[0]), None)
            if i is not None:
                taken[i] = d
        for i, a in enumerate(free):
            d = taken.get(i, (None,) * 4)
            wanted[(*place, a[0], a[3], a[2], d[0], d[3], d[2])] += 1
    links = jobs.aircraft_turn_links(spark, folder)
    assert Counter(map(tuple, links.collect())) == wanted
    assert sum(n for row, n in wanted.items() if row[6] is not None) > 0


def offsets_of(flights) -> dict[str, tuple[str, float]]:
    """Link pairs one by one, from the most votes on, and measure along the links."""
    votes = defaultdict(Counter)
    for f in flights:
        if known(f, "ORIGIN_AIRPORT_CODE", "DEST_AIRPORT_CODE", "CRS_DEP_TIME", "CRS_ARR_TIME", "CRS_ELAPSED_TIME") and f.ORIGIN_AIRPORT_CODE != f.DEST_AIRPORT_CODE:
            pair = (f.ORIGIN_AIRPORT_CODE, f.DEST_AIRPORT_CODE)
            votes[min(pair), max(pair)][change(f) if pair[0] < pair[1] else half_day(-change(f))] += 1
    best = {pair: min((-n, lead) for lead, n in found.items()) for pair, found in votes.items()}
    clock = {a: {a: 0.0} for pair in best for a in pair}
    for (lo, hi), (_, lead) in sorted(best.items(), key=lambda x: (x[1][0], x[0])):
        if clock[lo] is not clock[hi]:
            shift = clock[lo][lo] + lead - clock[hi][hi]
            clock[lo].update({a: c + shift for a, c in clock[hi].items()})
            for a in list(clock[hi]):
                clock[a] = clock[lo]
    return {a: (min(group), half_day(group[a] - group[min(group)])) for a, group in clock.items()}


def test_clock_offsets(spark, data):
    folder, flights = data
    got = {r.AIRPORT_CODE: (r.ANCHOR_CODE, r.CLOCK_OFFSET_MIN) for r in jobs.airport_clock_offsets(spark, folder).collect()}
    assert got == offsets_of(flights)


def schedule(spark, rows):
    return spark.createDataFrame(rows, "ORIGIN_AIRPORT_CODE string, DEST_AIRPORT_CODE string, CRS_DEP_TIME int, CRS_ARR_TIME double, CRS_ELAPSED_TIME double")


def test_clock_offsets_of_long_chains_and_conflicts(spark):
    rng, rows = random.Random(3), []
    names = [f"{chr(65 + i % 26)}{i:02d}" for i in range(40)]
    for a, b in [*zip(names, names[1:30]), *((rng.choice(names), rng.choice(names[:30])) for _ in range(60))]:
        rows += [(a, b, 100 * rng.randrange(24), 100.0 * rng.randrange(24), 60.0)] * rng.randrange(1, 4)
    frame = schedule(spark, rows)
    got = {r.AIRPORT_CODE: (r.ANCHOR_CODE, r.CLOCK_OFFSET_MIN) for r in airport_clock_offsets(frame).collect()}
    assert got == offsets_of(frame.collect())
    assert airport_clock_offsets(frame.limit(0)).count() == 0


def test_offsets_explain_a_schedule_without_conflicts(spark):
    rng, zone = random.Random(5), {f"X{i}": 60 * (i % 9) for i in range(25)}
    rows = []
    for _ in range(200):
        a, b = rng.sample(sorted(zone), 2)
        dep, length = rng.randrange(1440), rng.randrange(30, 900)
        arr = (dep + length + zone[b] - zone[a]) % 1440
        rows.append((a, b, dep // 60 * 100 + dep % 60, float(arr // 60 * 100 + arr % 60), float(length)))
    frame = schedule(spark, rows)
    got = {r.AIRPORT_CODE: r.CLOCK_OFFSET_MIN for r in airport_clock_offsets(frame).collect()}
    assert all(half_day(got[f.DEST_AIRPORT_CODE] - got[f.ORIGIN_AIRPORT_CODE]) == change(f) for f in frame.collect())


def test_airborne_peaks(spark, data):
    folder, flights = data
    clocks, flown = offsets_of(flights), defaultdict(list)
    for f in flights:
        if known(f, "AIRLINE_CODE", "FL_DATE", "CRS_DEP_TIME", "DEP_DELAY", "TAXI_OUT", "AIR_TIME") and f.AIR_TIME > 0 and f.ORIGIN_AIRPORT_CODE in clocks:
            start = f.FL_DATE.toordinal() * 1440 + minutes(f.CRS_DEP_TIME) + f.DEP_DELAY + f.TAXI_OUT - clocks[f.ORIGIN_AIRPORT_CODE][1]
            for day in range(int(start // 1440), int(-(-(start + f.AIR_TIME) // 1440))):
                flown[f.AIRLINE_CODE, dt.date.fromordinal(day)].append((max(start - day * 1440, 0.0), start + f.AIR_TIME - day * 1440))
    wanted = set()
    for key, spans in flown.items():
        count, minute = max((sum(a <= t < b for a, b in spans), -t) for t, _ in spans)
        wanted.add((*key, len(spans), count, -minute))
    rows = jobs.airborne_peaks(spark, folder).collect()
    assert set(map(tuple, rows)) == wanted and len(rows) == len(wanted)


def test_missed_connections(spark, data):
    folder, flights = data
    seconds, wanted = defaultdict(list), defaultdict(lambda: [0, 0])
    firsts = [f for f in flights if known(f, "AIRLINE_CODE", "FL_DATE", "ORIGIN_AIRPORT_CODE", "DEST_AIRPORT_CODE", "CRS_DEP_TIME", "CRS_ARR_TIME", "CRS_ELAPSED_TIME")]
    leaves = lambda f: f.FL_DATE.toordinal() * 1440 + minutes(f.CRS_DEP_TIME)
    for f in firsts:
        seconds[f.AIRLINE_CODE, f.ORIGIN_AIRPORT_CODE].append(f)
    for f in firsts:
        arrives = leaves(f) + f.CRS_ELAPSED_TIME + change(f)
        for s in seconds[f.AIRLINE_CODE, f.DEST_AIRPORT_CODE]:
            if 45 <= leaves(s) - arrives <= 180 and s.DEST_AIRPORT_CODE != f.ORIGIN_AIRPORT_CODE:
                count = wanted[f.AIRLINE_CODE, f.ORIGIN_AIRPORT_CODE, f.DEST_AIRPORT_CODE, s.DEST_AIRPORT_CODE]
                count[0] += 1
                count[1] += 1 in (f.CANCELLED, s.CANCELLED, f.DIVERTED) or leaves(s) + (s.DEP_DELAY or 0) < arrives + (f.ARR_DELAY or 0)
    got = {tuple(r)[:4]: [r.CONNECTIONS, r.BROKEN] for r in jobs.missed_connections(spark, folder).collect()}
    assert got == wanted and (wanted or "odd" not in folder)
