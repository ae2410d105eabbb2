"""What users like, learnt from their behaviour, and what to show them next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.ranking import top_n
from eventide.operators.sequence import materialize
from eventide.plans.journeys import behavior_events

#: How much each action says about a user's taste; anything else counts as a view.
INTEREST = {"fav": 2.0, "cart": 3.0, "buy": 4.0}


def free_ranks(taken: str, n: int) -> Column:
    """The first ``n`` numbers from 1 on that the array ``taken`` doesn't hold."""
    return F.slice(F.array_except(F.sequence(F.lit(1), F.size(taken) + n), F.col(taken)), 1, n)


def recommended(opened: DataFrame, n: int = 10, prior: float = 20.0) -> DataFrame:
    """The ``n`` items each user is most likely to like among those they haven't opened.

    ``opened`` has a row (user_id, item_id, category_id, interest) per user and item. A user's taste is their
    interest by category, drawn towards everybody's as if they had shown ``prior`` more of it; within a
    category, items are liked as often as users open them. So the score is the chance that the item
    is the user's next. The best of a category is its most opened item that is new to the user. A user's categories
    are compared by that item first, and only the ``n`` best of them can hold more of the ``n`` best items: one
    fewer with each place. Of other categories, only the ``n`` most opened new items matter.
    """
    items = opened.groupBy("item_id").agg(F.min("category_id").alias("category_id"), F.count("*").alias("users"))
    by_category, by_user = Window.partitionBy("category_id"), Window.partitionBy("user_id")
    best_first = [F.desc("users"), F.asc("item_id")]
    items = items.withColumn("in_category", F.sum("users").over(by_category)).withColumn("rank", F.row_number().over(by_category.orderBy(*best_first)))
    items = materialize(items)
    total = items.agg(F.sum("users")).first()[0] or 1
    most = opened.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    # As many rows as one user has opened, and n more.
    popular = items.orderBy(*best_first).limit(n + most).withColumn("place", F.row_number().over(Window.orderBy(*best_first)))
    popular = materialize(popular)

    places = items.select("item_id", "category_id", "rank").join(popular.select("item_id", "place"), "item_id", "left")
    own = opened.select("user_id", "item_id", "interest").join(places, "item_id")
    tastes = own.groupBy("user_id", "category_id").agg(F.sum("interest").alias("taste"), F.collect_list("rank").alias("ranks"), F.collect_list("place").alias("places"))
    tastes = materialize(tastes.withColumn("shown", F.sum("taste").over(by_user)).withColumn("free", free_ranks("ranks", n)).drop("ranks"))

    likes = F.col("taste") * F.col("users") / F.col("in_category") + F.lit(prior / total) * F.col("users")
    score, order = likes / (F.col("shown") + prior), [F.desc("score"), F.asc("item_id")]
    near = tastes.drop("places").withColumn("rank", F.col("free")[0]).join(items, ["category_id", "rank"])
    near = top_n(near.withColumn("score", score), ["user_id"], order, n, "nth")
    near = near.select("user_id", "category_id", "taste", "shown", F.explode(F.slice("free", F.lit(1), n + 1 - F.col("nth"))).alias("rank"))
    near = near.join(items, ["category_id", "rank"])

    users = tastes.groupBy("user_id").agg(F.first("shown").alias("shown"), F.flatten(F.collect_list("places")).alias("places"))
    far = users.select("user_id", "shown", F.explode(free_ranks("places", n)).alias("place")).join(F.broadcast(popular), "place")
    far = far.join(tastes, ["user_id", "category_id"], "left_anti").withColumn("taste", F.lit(0.0))

    columns = ["user_id", "item_id", "category_id", "score"]
    ranked = top_n(near.withColumn("score", score).select(*columns).union(far.withColumn("score", score).select(*columns)), ["user_id"], order, n)
    return ranked.withColumn("rnk", F.col("rnk").cast("int"))


def item_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Ten items for each user that they haven't opened yet, the likeliest first."""
    events = behavior_events(spark, data_dir, "user_id", "item_id", "category_id", "behavior")
    interest = F.lit(1.0)
    for action, weight in INTEREST.items():
        interest = F.when(F.col("behavior") == action, weight).otherwise(interest)
    opened = events.groupBy("user_id", "item_id").agg(F.min("category_id").alias("category_id"), F.max(interest).alias("interest"))
    return recommended(materialize(opened), n)
