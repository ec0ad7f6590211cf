"""Tight groups and nearby places against plain definitions."""

import math
import random
from itertools import combinations

import pytest

from cobasket.operators.nearby import nearby_shared


def _peeled(edges):
    """{(k, vertex, smallest vertex of its group, size)} by dropping one weak edge after the other."""
    edges, rows, k = {frozenset(e) for e in edges}, set(), 3
    while True:
        weak = True
        while weak:
            near = {}
            for a, b in edges:
                near.setdefault(a, set()).add(b)
                near.setdefault(b, set()).add(a)
            weak = {e for e in edges if len(set.intersection(*(near[v] for v in e))) < k - 2}
            edges -= weak
        if not edges:
            return rows
        left = set(near)
        while left:
            group, todo = set(), [min(left)]
            while todo:
                v = todo.pop()
                if v not in group:
                    group.add(v)
                    todo += near[v]
            rows |= {(k, v, min(group), len(group)) for v in group}
            left -= group
        k += 1


def test_nearby_places_anywhere_on_the_globe(spark):
    """Also at a pole, across the date line and at one and the same spot."""
    rng = random.Random(3)
    centres = [(90.0, 0.0), (-90.0, 77.0), (0.0, 180.0), (36.1, -115.2)]
    places = {}
    for i in range(60):
        lat, lon = centres[i % 4]
        lat = max(-90.0, min(90.0, lat + rng.uniform(-0.004, 0.004)))
        lon += rng.uniform(-180, 180) if abs(lat) > 89 else rng.uniform(-0.004, 0.004)
        places[f"p{i:02d}"] = lat, (lon + 180) % 360 - 180
    places["same"] = places["p03"]
    held = {f"u{u}": rng.sample(sorted(places), 25) for u in range(12)}

    def point(place):
        lat, lon = map(math.radians, place)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)

    expected = {}
    for a, b in combinations(sorted(places), 2):
        metres = 2 * 6_371_000 * math.asin(min(1, math.dist(point(places[a]), point(places[b])) / 2))
        shared = sum(a in items and b in items for items in held.values())
        if metres <= 500 and shared:
            expected[a, b] = pytest.approx(metres, abs=0.01), shared
    found = nearby_shared(
        spark.createDataFrame([(u, i) for u, items in held.items() for i in items], "basket_id string, item string"),
        spark.createDataFrame([(i, *at) for i, at in places.items()], "item string, latitude double, longitude double"),
        500.0).collect()
    assert len(found) == len(expected) > 50
    assert {(r.item_a, r.item_b): (r.distance_m, r.shared) for r in found} == expected
