"""Taxis underway, shared rides and changed deliveries, each against a brute force over few rows with many ties."""

import datetime as dt
import math
import random
from collections import Counter, deque

from pyspark.sql import functions as F

from tripmart.feeds import FEEDS
from tripmart.plans import fleet, redeliveries, waiting

START = dt.datetime(2019, 3, 1, 22, 0)


def silver_rows(spark, trips):
    day, clock = lambda t: t.date(), lambda t: t.strftime("%H:%M:%S")
    rows = [(v, day(a), clock(a), day(b), clock(b), pu, do) for v, a, b, pu, do in trips]
    return spark.createDataFrame(rows, "vendor_id int, pickup_date date, pickup_time string, dropoff_date date, dropoff_time string, pickup_location_id int, dropoff_location_id int").repartition(3)


def made_trips(seed, n, step, span):
    rng = random.Random(seed)
    trips = []
    for _ in range(n):
        begin = START + dt.timedelta(seconds=rng.randrange(0, span, step))
        trips.append((rng.choice([1, 2, None]), begin, begin + dt.timedelta(seconds=rng.choice([-5, 0, 1, 600, 3600, 7200, 86400, 86401])), rng.choice([1, 1, 2]), rng.choice([1, 2])))
    return trips + trips[: n // 5]


def test_peak_fleet_equals_a_count_of_every_second(spark):
    trips = made_trips(1, 40, 300, 200_000) + [(1, START + dt.timedelta(days=20), START + dt.timedelta(days=20, hours=5), 1, 1), (1, dt.datetime(1969, 12, 31, 23, 30), dt.datetime(1970, 1, 1, 0, 10), 1, 1)]
    underway = Counter()
    for _, begin, end, *_ in set(trips):
        seconds = int((end - begin).total_seconds())
        if 1 <= seconds <= 86400:
            first = int((begin - dt.datetime(1970, 1, 1)).total_seconds())
            underway.update(range(first, first + seconds))
    hours = {}
    for second, n in underway.items():
        hours.setdefault(second // 3600 * 3600, []).append((n, -second))
    at = lambda s: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
    expected = {at(h): (max(v)[0], at(-max(v)[1]), sum(n for n, _ in v) / 3600) for h, v in hours.items()}
    got = {r.hour_start: (r.peak_trips, r.peak_at, r.avg_trips) for r in fleet.peak_fleet(silver_rows(spark, trips)).collect()}
    assert got.keys() == expected.keys()
    for hour, (peak, when, average) in expected.items():
        assert got[hour][:2] == (peak, when) and math.isclose(got[hour][2], average)
    assert fleet.peak_fleet(silver_rows(spark, trips).limit(0)).collect() == []


def most_pairs(times, wait):
    """Largest number of pairs at most ``wait`` apart, by trying every choice for the first trip."""
    if len(times) < 2:
        return 0
    first, rest = times[0], times[1:]
    return max([most_pairs(rest, wait)] + [1 + most_pairs(rest[:i] + rest[i + 1 :], wait) for i, t in enumerate(rest) if t - first <= wait])


def test_shared_rides_equal_the_best_matching(spark):
    wait = 300
    midnight = dt.timedelta(hours=2)
    trips = made_trips(2, 60, 200, 40_000) + [(1, START + midnight + dt.timedelta(seconds=s), START + dt.timedelta(days=3), 7, 7) for s in (-500, -200, 0, 86_300, 86_500, 172_800)]
    groups = {}
    for _, begin, _, pu, do in set(trips):
        groups.setdefault((pu, do), []).append(int((begin - START).total_seconds()))
    expected = {}
    for (pu, _), times in groups.items():
        times.sort()
        near = sum(any(i != j and abs(a - b) <= wait for j, b in enumerate(times)) for i, a in enumerate(times))
        # A matching never spans a gap, so each stretch is matched on its own.
        stretches, saved = [[times[0]]], 0
        for a, b in zip(times, times[1:]):
            stretches.append([b]) if b - a > wait else stretches[-1].append(b)
        saved = sum(most_pairs(s, wait) if len(s) < 10 else len(s) // 2 for s in stretches)
        total = expected.setdefault(pu, [0, 0, 0])
        for i, n in enumerate((len(times), near, saved)):
            total[i] += n
    got = {r.pickup_location_id: [r.trips, r.shareable, r.saved_trips] for r in fleet.shared_rides(silver_rows(spark, trips), wait).collect()}
    assert got == expected and got[7][2] == 2
    wider = {r.pickup_location_id: r.saved_trips for r in fleet.shared_rides(silver_rows(spark, trips), 3000).collect()}
    assert all(wider[z] >= row[2] for z, row in got.items())


def test_compared_deliveries_pair_up_repeated_lines(spark):
    feed = FEEDS["coords"]
    rng = random.Random(3)
    nan = float("nan")
    line = lambda: (rng.choice(["CMT", "cmt", None]), START, START, rng.choice([1, None]), 1.0, rng.choice([nan, 0.0]), 2.0, 1, "N", 3.0, 4.0, "CSH", 5.0, 0.0, 0.5, 0.0, 0.0, rng.choice([10.1, 10.2, nan, None]))
    files = {"a/x.csv": [line() for _ in range(40)], "b/x.csv": [line() for _ in range(33)], "c/x.csv": [], "a/y.csv": [line()]}
    schema = ", ".join(f"{c} {feed.types[c].simpleString()}" for c in feed.layout) + ", source_file string"
    trips = spark.createDataFrame([(*r, f) for f, rows in files.items() for r in rows], schema).repartition(3)
    arrived = {"a/x.csv": 1, "b/x.csv": 2, "c/x.csv": 2, "a/y.csv": 1}
    inventory = spark.createDataFrame([("coords", f, dt.datetime(2014, 1, d)) for f, d in arrived.items()], "feed string, file_path string, arrived_at timestamp")
    got = {r.file_path: r for r in redeliveries.compare_deliveries(trips, redeliveries.successive_deliveries(inventory), feed).collect()}
    assert {(f, r.previous_path) for f, r in got.items()} == {("b/x.csv", "a/x.csv"), ("c/x.csv", "b/x.csv")}
    for path, r in got.items():
        old, new = (Counter(map(repr, files[f])) for f in (r.previous_path, path))
        unchanged = sum((old & new).values())
        trip = lambda text: repr([text.split(", ")[0], text.split(", ")[-13]])  # vendor and longitude are all that differs between trips here
        left = [Counter(), Counter()]
        for side, rows in zip(left, (old - new, new - old)):
            for text, n in rows.items():
                side[trip(text)] += n
        corrected = sum((left[0] & left[1]).values())
        total = lambda f: sum(round(100 * t[-1]) for t in files[f] if t[-1] is not None and t[-1] == t[-1])
        assert (r.unchanged, r.corrected) == (unchanged, corrected)
        assert r.unchanged + r.corrected + r.removed == r.previous_rows == len(files[r.previous_path])
        assert r.unchanged + r.corrected + r.added == r["rows"] == len(files[path])
        assert round(100 * r.total_change) == total(path) - total(r.previous_path)


def waits_one_by_one(trips, wait):
    """Dropoffs, pickups, served pickups and their waits per zone, followed event by event."""
    events, queues, zones = [], {}, {}
    for _, begin, end, pickup, dropoff in set(trips):
        if 1 <= (end - begin).total_seconds() <= 86400:
            events += [(begin, 1, pickup), (end, 0, dropoff)]
    for at, is_pickup, zone in sorted(events):
        queue, row = queues.setdefault(zone, deque()), zones.setdefault(zone, [0, 0, 0, 0])
        row[is_pickup] += 1
        if not is_pickup:
            queue.append(at)
            continue
        while queue and (at - queue[0]).total_seconds() > wait:
            queue.popleft()
        if queue:
            row[2] += 1
            row[3] += int((at - queue.popleft()).total_seconds())
    return zones


def test_taxi_waits_equal_a_queue_followed_event_by_event(spark):
    served = []
    for seed, wait, stretch in ((3, 1800, 86400), (4, 1800, 2000), (5, 7200, 600), (6, 600, 3600), (6, 0, 700)):
        trips = made_trips(seed, 400, 300, 100_000) + [(1, START, START + dt.timedelta(seconds=60), 7, 8)]
        expected = waits_one_by_one(trips, wait)
        got = {r.location_id: r for r in waiting.taxi_waits(silver_rows(spark, trips), wait, stretch).collect()}
        assert got.keys() == expected.keys()
        for zone, (dropoffs, pickups, taken, waited) in expected.items():
            shares = (taken / dropoffs if dropoffs else None, waited / taken if taken else None)
            assert tuple(got[zone])[1:] == (dropoffs, pickups, taken, *shares)
        served.append(sum(r[2] for r in expected.values()))
    assert min(served) > 0
    assert waiting.taxi_waits(silver_rows(spark, trips).limit(0)).collect() == []
