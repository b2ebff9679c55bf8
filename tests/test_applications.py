"""Bursts and bundles of terms against brute force."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from fundscope.operators.bursts import burst_runs


def test_bursts_are_the_cheapest_choice():
    rng = np.random.default_rng(1)
    for _ in range(150):
        gains, entry = rng.choice([-2.0, -1.0, 0.0, 1.0, 2.5], 9), 1.5
        choices = []
        for states in itertools.product((0, 1), repeat=9):
            starts = sum(s and not b for s, b in zip(states, (0, *states)))
            choices.append((-(np.dot(states, gains) - entry * starts), sum(states)))
        runs = burst_runs(gains, entry)
        assert (-(sum(w for *_, w in runs) - entry * len(runs)), sum(b - a + 1 for a, b, _ in runs)) == min(choices)


def _links(applications) -> Counter:
    links = Counter()
    for own in applications:
        for a, b in itertools.permutations(sorted(set(own) - {None}), 2):
            links[a, b] += 1
    return links


def _modularity(links: Counter, group: dict) -> float:
    total, inside, sizes = sum(links.values()), 0, Counter()
    for (a, b), n in links.items():
        inside += n * (group[a] == group[b])
        sizes[group[a]] += n
    return inside / total - sum((k / total) ** 2 for k in sizes.values())


def _one_by_one(links: Counter, seed: int) -> float:
    """Modularity after moving one member at a time, level by level, in random order."""
    import random

    rng, best = random.Random(seed), {a: a for a, _ in links}
    total, own, groups = sum(links.values()), links, {a: a for a, _ in links}
    while True:
        near, size = defaultdict(Counter), Counter()
        for (a, b), n in own.items():
            near[a][b] += n
            size[a] += n
        c, sums, moved, again = {a: a for a in near}, Counter(size), False, True
        while again:
            again = False
            for a in rng.sample(sorted(near), len(near)):
                inside = Counter()
                for b, n in near[a].items():
                    if b != a:
                        inside[c[b]] += n
                sums[c[a]] -= size[a]
                target = max([c[a], *inside], key=lambda g: (round(inside[g] - size[a] * sums[g] / total, 9), g == c[a]))
                again, moved = again or target != c[a], moved or target != c[a]
                c[a] = target
                sums[target] += size[a]
        best = {a: c[g] for a, g in groups.items()}
        if not moved:
            return _modularity(links, best)
        groups, merged = best, Counter()
        for (a, b), n in own.items():
            merged[c[a], c[b]] += n
        own = merged
