"""Recommendations against scores of every user and item, and on users with a hidden liking."""

import random
from collections import defaultdict

import pytest

from eventide.plans import tastes

SCHEMA = "user_id string, item_id string, category_id string, interest double"


def every_score(rows, n, prior):
    """The same ranking from the scores of all pairs."""
    users, items, category = defaultdict(dict), defaultdict(int), {}
    for user, item, kind, interest in rows:
        users[user][item] = interest
        items[item] += 1
        category[item] = min(kind, category.get(item, kind))
    sizes, total = defaultdict(int), sum(items.values())
    for item, count in items.items():
        sizes[category[item]] += count
    out = {}
    for user, opened in users.items():
        taste = defaultdict(float)
        for item, interest in opened.items():
            taste[category[item]] += interest
        score = lambda i: (taste[category[i]] * items[i] / sizes[category[i]] + prior * items[i] / total) / (sum(opened.values()) + prior)
        best = sorted((i for i in items if i not in opened), key=lambda i: (-round(score(i), 12), i))[:n]
        out[user] = [(i, pytest.approx(score(i))) for i in best]
    return out


def ranked(df):
    out = defaultdict(list)
    for r in sorted(df.collect(), key=lambda r: (r.user_id, r.rnk)):
        out[r.user_id].append((r.item_id, r.score))
    return out


def made_up(rng, n_users, n_items, kinds):
    """Invented users who open items of two categories more than others."""
    rows = {}
    for user in range(n_users):
        liked = rng.sample(range(kinds), 2)
        for _ in range(rng.randrange(1, 15)):
            item = min(rng.randrange(n_items), rng.randrange(n_items))
            if item % kinds in liked or rng.random() < 0.2:
                rows[f"u{user}", f"i{item}"] = (f"u{user}", f"i{item}", f"c{item % kinds}", float(rng.randrange(1, 5)))
    return list(rows.values())


@pytest.mark.parametrize("prior", [0.5, 20.0])
def test_equals_scores_of_all_pairs(spark, prior):
    rows = made_up(random.Random(3), 40, 50, 6)
    got = ranked(tastes.recommended(spark.createDataFrame(rows, SCHEMA), 4, prior))
    expected = {u: best for u, best in every_score(rows, 4, prior).items() if best}
    assert {u: [s for _, s in best] for u, best in got.items()} == {u: [s for _, s in best] for u, best in expected.items()}


def test_finds_items_held_back(spark):
    """One item of each user is held back; tastes find it more often than the most opened items do."""
    rng = random.Random(8)
    rows = made_up(rng, 500, 300, 15)
    by_user = defaultdict(list)
    for row in rows:
        by_user[row[0]].append(row)
    hidden = {user: rng.choice(own)[1] for user, own in by_user.items() if len(own) > 2}
    learnt = spark.createDataFrame([r for r in rows if hidden.get(r[0]) != r[1]], SCHEMA)
    hits = lambda prior: sum(hidden[u] in [i for i, _ in best] for u, best in ranked(tastes.recommended(learnt, 10, prior)).items() if u in hidden)
    assert hits(20.0) > 1.5 * hits(1e12)


def test_whole_table(spark, sf001):
    out = tastes.item_recommendations(spark, sf001)
    events = tastes.behavior_events(spark, sf001, "user_id", "item_id")
    assert out.join(events, ["user_id", "item_id"]).count() == 0
    per_user = out.groupBy("user_id").count()
    assert per_user.where("count <> 10").count() == 0
    assert per_user.count() == events.select("user_id").distinct().count()


def test_no_rows(spark):
    assert tastes.recommended(spark.createDataFrame([], SCHEMA)).collect() == []
