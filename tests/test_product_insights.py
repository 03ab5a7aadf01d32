"""Alike names, price periods, demand levels and communities against plain Python."""

import datetime
import random
from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from orderlake.operators import communities, demand
from orderlake.plans.reports import curated_from
from orderlake.operators.analytics import order_day
from orderlake.functions.numbers import decimal_number
from tests.compare import same_rows

DAY = datetime.timedelta(days=1)


@pytest.fixture(scope="module")
def curated(spark, odd_dir):
    return curated_from(spark, odd_dir).cache()


@pytest.fixture(scope="module")
def rows(curated):
    return curated.select("OrderNumber", "ProductName", order_day(curated).alias("day"), "OrderQuantity", decimal_number("UnitPrice").alias("price")).collect()


def edits(a, b, most=2):
    """Edit distance, or more than ``most``."""
    if abs(len(a) - len(b)) > most:
        return most + 1
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
        if min(row) > most:
            return most + 1
    return row[-1]


def plain_levels(units):
    """``units`` of successive days: index of the first day of each level."""
    shifts = {}
    for i in range(56, len(units) - 55):
        one, two = units[i - 56 : i], units[i : i + 56]
        spread = sum(56 * sum(x * x for x in w) - sum(w) ** 2 for w in (one, two))
        if 56 * (sum(two) - sum(one)) ** 2 > 25 * spread:
            shifts[i] = abs(sum(two) - sum(one))
    return [0] + [i for i, d in shifts.items() if all((d, -i) >= (e, -j) for j, e in shifts.items() if abs(i - j) < 56)]


def test_demand_levels(spark):
    rng = random.Random(6)
    start, lines, expected = datetime.date(2020, 1, 1), [], []
    plans = {"flat": [5] * 300, "up": [3] * 150 + [9] * 130, "twice": [8] * 100 + [2] * 90 + [7] * 120, "short": [1] * 20, "step": [1] * 60 + [2] * 60}
    for name, plan in plans.items():
        units = [u if name == "step" else max(0, u + rng.randint(-1, 1)) for u in plan]
        units[0], units[-1] = units[0] or 1, units[-1] or 1
        for i, u in enumerate(units):
            day = start + i * DAY
            lines += [(name, f"{day.month}/{day.day}/{day.year}", q) for q in ([u - 1, 1] if i % 7 == 0 else [u]) if q or i % 2]
        starts = plain_levels(units)
        for a, b in zip(starts, [*starts[1:], len(units)]):
            expected.append((name, start + a * DAY, start + (b - 1) * DAY, sum(units[a:b]) / (b - a)))
    lines += [(None, "1/1/2020", 4), ("flat", "TBD", 4), ("flat", "1/5/2020", None)]
    found = demand.demand_levels(spark.createDataFrame(lines, "ProductName string, Orderdate string, OrderQuantity int"))
    ok, why = same_rows(found.collect(), expected)
    assert ok, why
    assert Counter(r[0] for r in expected) == {"flat": 1, "up": 2, "twice": 3, "short": 1, "step": 2}


def plain_communities(rows):
    baskets = defaultdict(set)
    for order, name in rows:
        if order is not None and name is not None:
            baskets[order].add(name)
    count = Counter(n for b in baskets.values() for n in b)
    pairs = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    links = defaultdict(dict)
    for (a, b), n in pairs.items():
        if n >= 2 and n * len(baskets) >= 2 * count[a] * count[b]:
            links[a][b] = links[b][a] = n
    label = {n: n for n in count}
    for _ in range(20):
        after = {}
        for name in label:
            weight = Counter()
            for other, w in links[name].items():
                weight[label[other]] += w
            top = [x for x, w in weight.items() if w == max(weight.values())]
            after[name] = label[name] if label[name] in top or not top else min(top)
        if after == label:
            break
        label = after
    groups = defaultdict(list)
    for name, x in label.items():
        groups[x].append(name)
    return [(name, min(groups[x]), len(groups[x])) for name, x in label.items()]


def test_communities(spark):
    rng = random.Random(9)
    kinds = [[f"{k}{i}" for i in range(6)] for k in "abcd"]
    rows = []
    for order in range(400):
        kind = rng.choice(kinds)
        names = rng.sample(kind, 3) + rng.sample([n for k in kinds for n in k], rng.randint(0, 1)) + (["cap"] if rng.random() < 0.5 else [])
        rows += [(f"SO{order}", n) for n in names]
    rows += [(None, "a1"), ("SO1", None), ("SO999", "alone")]
    found = communities.product_communities(spark.createDataFrame(rows, "OrderNumber string, ProductName string")).collect()
    ok, why = same_rows(found, plain_communities(rows))
    assert ok, why
    assert {frozenset(r.ProductName for r in found if r.community == k + "0") for k in "abcd"} == {frozenset(k) for k in kinds}
