"""Lasting shifts in monthly counts, against every possible split and on made-up reports."""

from __future__ import annotations

import math
import random
from datetime import date
from fractions import Fraction

import numpy as np
from blotter.plans.shifts import level_runs, level_shifts_by_area


def splits(start, n, shortest):
    yield [start]
    for later in range(start + shortest, n - shortest + 1):
        for rest in splits(later, n, shortest):
            yield [start, *rest]


def best_split(series, shortest):
    def cost(starts):
        runs = [series[a:b] for a, b in zip(starts, [*starts[1:], len(series)])]
        return sum(sum(x * x for x in run) - Fraction(sum(run) ** 2, len(run)) for run in runs)

    noise = sum((a - b) ** 2 for a, b in zip(series, series[1:])) / (len(series) - 1) / 2
    whole = {}
    for starts in splits(0, len(series), shortest):
        whole[len(starts)] = min(whole.get(len(starts), (math.inf,)), (cost(starts), starts))
    return min((float(c) + 4 * noise * math.log(len(series)) * (k - 1), k, starts) for k, (c, starts) in whole.items())[2]


def test_runs_equal_the_best_of_all_splits():
    draw = random.Random(5)
    found = set()
    for _ in range(150):
        levels = [draw.choice([0, 5, 40]) for _ in range(4)]
        series = [levels[i // 4] + draw.randint(0, 2) for i in range(draw.randint(4, 16))]
        runs = level_runs(np.array(series), 2)
        assert runs == best_split(series, 2), series
        found.add(len(runs))
    assert len(found) > 2
    assert level_runs(np.array([0, 0, 9, 9, 9]), 3) == [0]
