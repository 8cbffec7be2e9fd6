"""Recommendations and lookups in long histories; all rows are made up."""

import datetime as dt
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starloom.operators.lookup import lookup_in_history, lookup_version
from starloom.operators.matching import best_items, open_visits
from starloom.plans.planning import recommend_items


def test_recommendations_follow_taste_and_beat_the_most_popular(spark):
    chance = random.Random(4)
    taste = {c: c % 4 for c in range(160)}  # four groups of customers, each with 15 items of its own
    bought = {c: {(t, i) for i in chance.sample(range(15), 8)} for c, t in taste.items()}
    held_out = {c: chance.choice(sorted(items)) for c, items in bought.items()}
    bought[500] = {(g, i) for g in range(4) for i in range(15)}  # has everything
    seen = [(c, *item) for c, items in bought.items() for item in items if held_out.get(c) != item]
    purchases = spark.createDataFrame([*seen, *seen[:50], (None, 1, 1), (1, None, 1)], "customer long, seller long, product long")
    customers = spark.createDataFrame([(c,) for c in (*bought, 900)], "customer long")
    got = {}
    for r in recommend_items(purchases, customers, "customer", ["seller", "product"]).orderBy("rank").collect():
        got.setdefault(r.customer, []).append((r.seller, r.product))
    assert set(got) == {*taste, 900} and all(len(items) == len(set(items)) == 10 for items in got.values())
    assert not any((c, *item) in set(seen) for c, items in got.items() for item in items)
    popular = [item for item, _ in Counter(s[1:] for s in seen).most_common()]
    own = {c: {s[1:] for s in seen if s[0] == c} for c in taste}
    hits = sum(held_out[c] in got[c] for c in taste)
    baseline = sum(held_out[c] in [i for i in popular if i not in own[c]][:10] for c in taste)
    assert hits > 0.9 * len(taste) > 2 * baseline


def test_best_items_equal_those_of_all_pairs(spark):
    chance = np.random.default_rng(5)
    items = (chance.normal(size=(300, 4)) / np.arange(1, 301)[:, None] ** 0.3).astype(np.float32)
    people = chance.normal(size=(60, 4)).astype(np.float32)
    people[7] = 0
    bought = {(u, int(i)) for u in range(60) for i in chance.choice(300, 295 if u == 3 else 20, replace=False)}
    frames = [spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "id int, features array<float>") for v in (people, items)]
    got = {}
    for r in best_items(*frames, spark.createDataFrame(sorted(bought), "user_key int, item_key int"), 6, head=20, part=50).collect():
        assert (r.user_key, r.item_key) not in bought
        assert abs(r.score - people[r.user_key] @ items[r.item_key]) < 1e-5
        got.setdefault(r.user_key, {})[r.item_key] = r.score
    for u, x in enumerate(people):
        want = sorted((float(x @ v) for i, v in enumerate(items) if (u, i) not in bought), reverse=True)[:6]
        assert np.allclose(sorted(got[u].values(), reverse=True)[:6], want, atol=1e-5)
    assert len(got[3]) == 5


def test_customers_meet_only_items_that_can_beat_what_was_found(spark):
    people = spark.createDataFrame([(1, 1.0), (2, 1.0), (3, 0.0), (4, 1.0)], "user_key int, length double")
    found = spark.createDataFrame([(1, 9, 0.9), (1, 8, 0.6), (2, 9, 0.3), (2, 8, 0.2), (3, 9, 0.0), (3, 8, 0.0), (4, 9, 0.9)],
                                  "user_key int, item_key int, score float")
    parts = spark.createDataFrame([(1, 0.5), (2, 0.1)], "part long, longest double")
    got = sorted((r.user_key, r.part) for r in open_visits(people, found, parts, 2).collect())
    assert got == [(2, 1), (4, 1), (4, 2)]  # customer 4 has found one item only


def test_no_purchases_give_no_recommendations(spark):
    purchases = spark.createDataFrame([], "customer long, product long")
    got = recommend_items(purchases, spark.createDataFrame([(1,)], "customer long"), "customer", ["product"])
    assert got.count() == 0 and got.columns == ["customer", "rank", "product", "score"]


def test_lookup_in_history_equals_the_range_join(spark):
    start, chance = dt.date(2020, 1, 1), random.Random(2)
    versions = []
    for key in range(8):
        days = sorted(chance.sample(range(1000), chance.choice([1, 3, 400])))
        for a, b in zip(days, [*days[1:], 1001]):
            end = b if chance.random() < 0.9 else (a + b) // 2  # some versions end before the next one starts
            versions.append((len(versions), key, start + dt.timedelta(a), start + dt.timedelta(end), f"v{a}"))
    facts = [(i, chance.choice([None, *range(10)]), dt.datetime(2020, 1, 1) + dt.timedelta(hours=chance.randrange(-99, 25_000)))
             for i in range(3_000)]
    dimension = spark.createDataFrame(versions, "row_key long, k long, start_date date, end_date date, name string")
    asked = spark.createDataFrame([*facts, (-1, 1, None)], "id long, customer long, at timestamp_ntz").withColumn("name", F.lit("own"))
    args = (asked, dimension, ["customer"], ["k"], "at", "found", [("name", "version_name")])
    one, other = (sorted(map(str, f(*args).select("id", "customer", "at", "name", "found", "version_name").collect()))
                  for f in (lookup_version, lookup_in_history))
    assert one == other and len(one) == 3_001
