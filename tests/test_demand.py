"""Supply forecasts, association rules and waits against plain calculations on made-up orders."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from cartlens.operators import demand
from cartlens.plans.demand_reports import forecast_supply


def test_rules_equal_counting_all_sets(spark):
    rng = random.Random(1)
    baskets = [{p for p in range(12) if rng.random() < 0.9 / (p + 1)} | {99} for _ in range(230)]
    lines = [(i, p) for i, basket in enumerate(baskets) for p in basket for _ in range(1 + (p == 3))]
    found = demand.association_rules(spark.createDataFrame(lines, "order_id long, product_id long").repartition(3), 20)

    def share(items):
        return sum(set(items) <= b for b in baskets) / len(baskets)

    expected = {}
    for size in range(2, 8):
        for items in combinations(sorted({p for b in baskets for p in b}), size):
            if 20 * round(share(items) * len(baskets)) >= len(baskets):
                for one in items:
                    others = [p for p in items if p != one]
                    confidence = share(items) / share(others)
                    values = (share(items) * len(baskets), share(items), confidence, confidence / share([one]))
                    expected[",".join(map(str, others)), one] = pytest.approx(values)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == expected
    assert demand.association_rules(spark.createDataFrame([], "order_id long, product_id long")).collect() == []


def plain_waits(orders, lines, department):
    by_user = defaultdict(list)
    for order_id, user, number, gap in orders:
        by_user[user].append((number, order_id, gap))
    basket = defaultdict(set)
    for order_id, product in lines:
        basket[order_id].add(product)
    out = []
    for own in by_user.values():
        own = sorted(own, key=lambda o: o[:2])
        while own and not basket[own[-1][1]]:
            own.pop()
        for i, (_, order_id, _) in enumerate(own):
            for product in basket[order_id] & department.keys():
                day, finished = 0.0, False
                for _, later, gap in own[i + 1 :]:
                    if gap is None or gap != gap or gap < 0:
                        break
                    if gap >= 30:
                        day += 30
                        break
                    day += gap
                    if product in basket[later]:
                        finished = True
                        break
                out.append((department[product], day, finished))
    return sorted(out)


def test_waits_and_survival(spark):
    rng = random.Random(4)
    orders = [
        (u * 50 + n, u, n - n % 3 // 2, rng.choice([1.0, 2.0, 7.0, 30.0, None, float("nan"), -1.0, 0.0, 3.0, 4.0]))
        for u in range(40) for n in range(1, rng.randint(2, 14))
    ]
    lines = [(o[0], rng.randint(1, 6)) for o in orders if rng.random() < 0.8 for _ in range(4)] + [(99_999, 1)]
    department = {1: 1, 2: 1, 3: 2, 4: 2, 5: 2}
    waits = demand.purchase_waits(
        spark.createDataFrame(orders, "order_id long, user_id long, order_number int, days_since_prior_order double"),
        spark.createDataFrame(lines, "order_id long, product_id long"),
        spark.createDataFrame(list(department.items()), "product_id long, department_id int"),
    )
    expected = plain_waits(orders, lines, department)
    assert sorted(map(tuple, waits.collect())) == expected
    curves = {(r["department_id"], r["day"]): r for r in demand.survival_curves(waits).collect()}
    assert set(curves) == {(d, day) for d, day, finished in expected if finished}
    for d in (1, 2):
        left = 1.0
        for day in sorted(day for dep, day in curves if dep == d):
            at_risk = sum(w[0] == d and w[1] >= day for w in expected)
            left *= 1 - expected.count((d, day, True)) / at_risk
            row = curves[d, day]
            assert (row["at_risk"], row["survival"]) == (at_risk, pytest.approx(left))


def test_supply_forecast_matches_known_orders(spark, mid_dir):
    rows = forecast_supply(spark, mid_dir).toPandas()
    assert not rows.duplicated(["department_id", "order_dow"]).any() and (rows["expected_lines"] >= 0).all()
    sums = rows.groupby("department_id")[["backtest_lines", "actual_lines"]].sum()
    assert (sums["backtest_lines"] - sums["actual_lines"]).abs().sum() <= 0.1 * sums["actual_lines"].sum()


def test_expected_lines_of_small_histories(spark):
    orders = [(1, 1, 0), (2, 1, None), (3, 2, 0), (4, 3, 0), (5, 9, 2)]
    orders = spark.createDataFrame(orders, "order_id long, user_id long, order_dow int")
    lines = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (2, 8)], "order_id long, department_id int")
    asked = spark.createDataFrame([(10, 1, 0), (11, 5, None)], "order_id long, user_id long, order_dow int")
    found = {(r["order_dow"], r["department_id"]): r["expected"] for r in demand.expected_lines(asked, orders, lines).collect()}
    s, w = demand.SHOPPER_PRIOR, demand.WEEKDAY_PRIOR
    assert found[0, 7] == pytest.approx((3 + s * (2 + w * 1.5) / (1 + w)) / (2 + s))
    assert found[None, 8] == pytest.approx((1 + w * 0.5) / (1 + w))


def test_waits_count_repeated_lines_once_without_a_shuffle_for_them(spark, capsys):
    orders = [(1, 7, 1, None), (2, 7, 2, 5.0)]
    waits = demand.purchase_waits(
        spark.createDataFrame(orders, "order_id long, user_id long, order_number int, days_since_prior_order double"),
        spark.createDataFrame([(1, 3)] * 3 + [(2, 3)] * 2, "order_id long, product_id long"),
        spark.createDataFrame([(3, 9)], "product_id long, department_id int"),
    )
    assert sorted(map(tuple, waits.collect())) == [(9, 0.0, False), (9, 5.0, True)]
    waits.explain()
    assert not re.search(r"hashpartitioning\(order_id#\d+L, product_id", capsys.readouterr().out)
