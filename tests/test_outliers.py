"""Outliers of made-up zip codes against clustering that compares all points."""

import math
import random
from collections import Counter

from curata.jobs import quality
from curata.sources.raw import RAW_SCHEMAS


def apart(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def plain(points):
    """For each distinct point of one zip code: its copies, the points near it, and whether it is an outlier."""
    near = {a: [b for b in points if apart(a, b) <= 5] for a in points}
    sizes = {a: sum(points[b] for b in near[a]) for a in points}
    dense, clusters = {a for a in points if sizes[a] >= 4}, []
    while dense:
        cluster, queue = set(), [dense.pop()]
        while queue:
            at = queue.pop()
            cluster.add(at)
            queue += (new := dense.intersection(near[at]))
            dense -= new
        clusters.append(cluster)
    most = max((sum(points[a] for a in c) for c in clusters), default=0)
    main = {a for c in clusters if sum(points[a] for a in c) == most for a in c}
    return {a: (points[a], sizes[a], main.isdisjoint(near[a]) if clusters else None) for a in points}


def test_outliers_equal_those_of_all_comparisons(spark, scratch):
    rng, rows, want = random.Random(15), [], {}
    for zip_code, (lat, lng) in {"1": (-23.5, -46.6), "2": (89.99, 10.0), "3": (0.0, 179.99), "4": (52.0, 13.0), "5": (60.0, 5.0)}.items():
        points = Counter()
        for _ in range({"4": 3}.get(zip_code, 60)):
            middle = rng.choice([0, 0, 0, 0.2])
            at = lng + (rng.gauss(0, 0.03) + middle) / math.cos(math.radians(min(lat, 80)))
            point = (min(round(lat + rng.gauss(0, 0.03) + middle, 4), 90.0), round(at - 360 * (at > 180), 4))
            points[point] += rng.choice([1, 1, 3])
        rows += [(zip_code, str(a), str(b), "town", "ST") for a, b in points.elements()]
        want |= {(zip_code, str(a), str(b)): found for (a, b), found in plain(points).items()}
    rows += [("1", None, "5", "town", "ST"), ("1", "91", "5", "town", "ST"), ("1", "1,5", "5", "town", "ST")]
    spark.createDataFrame(rows, RAW_SCHEMAS["raw_geolocation"]).write.parquet(f"{scratch}/raw_geolocation.parquet")
    found = quality.run_geolocation_outliers(spark, scratch).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == want and len(found) == len(want)
    assert {r["is_outlier"] for r in found} == {True, False, None}
