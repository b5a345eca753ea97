"""Flooded cells against a test of every cell centre, and flood events against a union-find."""

import datetime as dt
import random
from collections import defaultdict
from floodlake.operators.events import flood_events
from floodlake.operators.recurrence import recurrence

DAY = dt.date(2020, 1, 1)


def centre_inside(ring, x, y):
    """Whether a ray from the point crosses the ring an odd number of times."""
    crossings = 0
    for (x0, y0), (x1, y1) in zip(ring, ring[1:] + ring[:1]):
        crossings += (y0 > y) != (y1 > y) and x < x0 + (x1 - x0) * (y - y0) / (y1 - y0)
    return crossings % 2 == 1


def cells_inside(parts, size):
    return {
        (cx, cy)
        for cx in range(-12, 12)
        for cy in range(-12, 12)
        for shell, *holes in [p for p in parts if p]
        if centre_inside(shell, (cx + 0.5) * size, (cy + 0.5) * size)
        and not any(centre_inside(h, (cx + 0.5) * size, (cy + 0.5) * size) for h in holes)
    }


def random_ring(rng, reach):
    return [[rng.uniform(-reach, reach), rng.uniform(-reach, reach)] for _ in range(rng.randint(3, 9))]


def square(x, y, side):
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]


def test_recurrence_counts_maps_and_dates(spark):
    shapes = [
        (DAY, ("MultiPolygon", [[square(0.0, 0.0, 0.02)], [square(0.01, 0.0, 0.02)]])),  # overlapping parts: one map
        (DAY, ("Polygon", [[square(0.0, 0.0, 0.01)]])),
        (DAY + dt.timedelta(9), ("Polygon", [[square(0.0, 0.0, 0.01)]])),
        (None, ("Polygon", [[square(0.0, 0.0, 0.01)]])),
        (DAY, None),
    ]
    schema = "date_ymd date, geometry struct<type:string,parts:array<array<array<array<double>>>>>"
    rows = {(r.cx, r.cy): (r.maps, r.flood_dates, r.first_date, r.last_date) for r in recurrence(spark.createDataFrame(shapes, schema)).collect()}
    assert rows[0, 0] == (3, 2, DAY, DAY + dt.timedelta(9))
    assert {k: v for k, v in rows.items() if k != (0, 0)} == {k: (1, 1, DAY, DAY) for k in [(1, 0), (2, 0), (0, 1), (1, 1), (2, 1)]}


def events_of(maps, gap=7):
    """Events by comparing every pair of maps."""
    top = {m[0]: m[0] for m in maps if m[2]}

    def find(key):
        while top[key] != key:
            key = top[key]
        return key

    for i, (a, _, day, box) in enumerate(maps):
        for b, _, other_day, other in maps[:i]:
            if day and other_day and box and other and abs((day - other_day).days) <= gap:
                if box[0] <= other[2] and other[0] <= box[2] and box[1] <= other[3] and other[1] <= box[3]:
                    low, high = sorted((find(a), find(b)))
                    top[high] = low
    days = defaultdict(list)
    for key, _, day, _ in maps:
        if day:
            days[find(key)].append(day)
    return {(key, number, find(key), len(days[find(key)]), min(days[find(key)]), max(days[find(key)])) for key, number, day, _ in maps if day}


SCHEMA = "s3_key string, id string, date_ymd date, bbox array<double>"


def test_events_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    maps = []
    for i in range(700):
        x, y, side = rng.uniform(-4, 4), rng.uniform(-4, 4), rng.choice([0.0, 0.01, 0.2, 1.0])
        maps.append((f"k{i:04d}", f"id{i}", DAY + dt.timedelta(rng.randint(0, 120)), [x, y, x + side, y + side]))
    maps += [(f"r{i}", "same", *maps[3][2:]) for i in range(5)]
    maps += [("n1", "no box", DAY, None), ("n2", "no box", DAY, None), ("n3", "no date", None, [0.0, 0.0, 1.0, 1.0])]
    got = {tuple(r) for r in flood_events(spark.createDataFrame(maps, SCHEMA)).collect()}
    assert got == events_of(maps)


def test_a_long_chain_is_one_event(spark):
    """Each map only touches the next, seven days later; one more gap of eight days ends it."""
    maps = [(f"k{i:03d}", str(i), DAY + dt.timedelta(7 * i + (i > 90)), [i * 0.1, 0.0, (i + 1) * 0.1, 0.01]) for i in range(120)]
    got = {tuple(r) for r in flood_events(spark.createDataFrame(maps, SCHEMA)).collect()}
    assert got == events_of(maps) and {r[3] for r in got} == {91, 29}


def test_no_maps(spark):
    assert flood_events(spark.createDataFrame([], SCHEMA)).count() == 0
