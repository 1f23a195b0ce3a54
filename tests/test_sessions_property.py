"""Two-level sessions equal a brute-force sessionizer on random tracks."""

import random

import pytest

from roadwatch.operators.sessions import sessionize


def _brute(rows, gap):
    by_key = {}
    for k, t, p, s in rows:
        by_key.setdefault(k, []).append((t, p, s))
    out = []
    for k, points in by_key.items():
        points.sort()
        current = None
        for t, p, s in points:
            if current is None or t - current[1] > gap:
                if current is not None:
                    out.append((k, *current))
                current = [t, t, p, p, s, s, 0]
            current[1] = t
            current[2], current[3] = min(current[2], p), max(current[3], p)
            current[4], current[5] = min(current[4], s), max(current[5], s)
            current[6] += 1
        out.append((k, *current))
    return sorted((k, *map(int, v)) for k, *v in out)


@pytest.mark.parametrize("seed,chunk", [(1, 1), (2, 50), (3, 121), (4, 600), (5, 10**6)])
def test_sessions_match_brute_force(spark, seed, chunk):
    rng = random.Random(seed)
    rows = []
    # A hot key reporting densely with exact 120 s and 121 s gaps and repeats.
    t = -500
    for _ in range(600):
        t += rng.choice([0, 1, 30, 60, 120, 121, 300])
        rows.append((0, t, rng.randint(0, 10**6), rng.randint(52, 56)))
    rows += rows[:20]
    for k in range(1, 60):
        for _ in range(rng.randint(1, 12)):
            rows.append((k, rng.randint(-300, 3000), rng.randint(-5, 5), rng.randint(40, 70)))
    df = spark.createDataFrame(
        [(k % 7, k // 7, 0, t, p, s) for k, t, p, s in rows],
        "vid int, xway int, dir int, time int, pos int, seg int",
    )
    got = sessionize(df, gap_s=120, chunk_s=chunk).collect()
    got = sorted(
        (r.vid + 7 * r.xway, r.time1, r.time2, r.pos_min, r.pos_max, r.seg_min, r.seg_max,
         r.n_reports)
        for r in got
    )
    assert got == _brute(rows, 120)
