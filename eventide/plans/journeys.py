"""What users went on to do: purchase funnels, visits, installs and the clicks behind them, orders and their payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import bucket_index
from eventide.operators.prefix import prefix_aggregate
from eventide.operators.ranking import top_n
from eventide.operators.sequence import materialize
from eventide.operators.windows import tumble
from eventide.plans.behavior import BEHAVIOR_INGEST_SQL
from eventide.sources.parsers import accepted, parse_behavior
from eventide.sources.tables import read_table


def behavior_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return accepted(parse_behavior(read_table(spark, data_dir, "behavior_lines"), columns=list(columns)))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: users who viewed, who then added to the cart, and who then bought.

    Each user's lines in a category are reduced to a few times before anything is joined.
    """
    keys = ["category_id", "user_id"]
    events = behavior_events(spark, data_dir, *keys, "behavior", "ts")
    at = lambda kind: F.when(F.col("behavior") == kind, F.col("ts"))
    users = events.groupBy(*keys).agg(F.min(at("pv")).alias("viewed"), F.max(at("buy")).alias("bought")).where("viewed IS NOT NULL")
    carts = events.where("behavior = 'cart'").select(*keys, F.col("ts").alias("cart")).distinct()
    first = carts.join(users, keys).where("cart >= viewed").groupBy(*keys).agg(F.min("cart").alias("carted"))
    joined = users.join(first, keys, "left")
    return joined.groupBy("category_id").agg(
        F.count("*").alias("viewers"), F.count("carted").alias("carters"), F.count_if(F.col("bought") >= F.col("carted")).alias("buyers")
    )


def next_items(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """For each item, the ``n`` items that its viewers most often open next.

    A user's views are followed hour by hour, with the last view of earlier hours carried in,
    so that a very active user is spread over many tasks.
    """
    views = behavior_events(spark, data_dir, "line_no", "user_id", "item_id", "behavior", "ts").where("behavior = 'pv'")
    order = ["ts", "line_no", "item_id"]
    steps = prefix_aggregate(
        views, order, {"before": (F.struct(*order), "max")}, keys=["user_id"], bucket=bucket_index(F.col("ts"), "1 hour")
    ).select(F.col("before.item_id").alias("item_id"), F.col("item_id").alias("next_item_id"))
    counts = steps.where("item_id <> next_item_id").groupBy("item_id", "next_item_id").agg(F.count("*").alias("cnt"))
    ranked = top_n(counts, ["item_id"], [F.desc("cnt"), F.asc("next_item_id")], n)
    return ranked.select("item_id", "next_item_id", "cnt", F.col("rnk").cast("int").alias("rnk"))


def shared_buyers(baskets: DataFrame, part_items: int = 1000) -> DataFrame:
    """Users who bought both of two items: item_id < other_id, with the number of buyers of each and of both.

    ``baskets`` has a row (user_id, item_id, n_buyers) per user and item. Large baskets are cut
    into parts of about ``part_items``, and each part is compared with the basket in its own task.
    """
    parts = baskets.groupBy("user_id").agg(F.ceil(F.count("*") / part_items).alias("parts"))
    sized = baskets.join(parts, "user_id")
    left = sized.withColumn("part", F.pmod(F.xxhash64("item_id"), "parts"))
    right = sized.select("user_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("item_id").alias("other_id"), F.col("n_buyers").alias("n_other"))
    pairs = left.join(right, ["user_id", "part"]).where("item_id < other_id")
    return pairs.groupBy("item_id", "other_id").agg(F.max("n_buyers").alias("n_buyers"), F.max("n_other").alias("n_other"), F.count("*").alias("buyers"))


def bought_together(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """For each item, the ``n`` other items that its buyers most often also bought.

    Only items with several buyers are paired in full. An item with one buyer shares that buyer at
    most, so that of a basket only its ``n`` + 1 least bought items can rank in such pairs.
    """
    buys = materialize(behavior_events(spark, data_dir, "user_id", "item_id", "behavior").where("behavior = 'buy'").select("user_id", "item_id").distinct())
    baskets = materialize(buys.join(buys.groupBy("item_id").agg(F.count("*").alias("n_buyers")), "item_id"))
    pairs = shared_buyers(baskets.where("n_buyers > 1"))
    mirrored = pairs.select(F.col("other_id").alias("item_id"), F.col("item_id").alias("other_id"), F.col("n_other").alias("n_buyers"), F.col("n_buyers").alias("n_other"), "buyers")
    rarest = top_n(baskets, ["user_id"], [F.asc("n_buyers"), F.asc("item_id")], n + 1)
    rarest = rarest.select("user_id", F.col("item_id").alias("other_id"), F.col("n_buyers").alias("n_other"))
    single = baskets.join(rarest, "user_id").where("item_id <> other_id AND (n_buyers = 1 OR n_other = 1)")
    found = pairs.unionByName(mirrored).unionByName(single.select(*pairs.columns[:-1], F.lit(1).cast("bigint").alias("buyers")))
    either = F.col("n_buyers") + F.col("n_other") - F.col("buyers")
    ranked = top_n(found.withColumn("either", either), ["item_id"], [F.desc("buyers"), F.asc("either"), F.asc("other_id")], n)
    return ranked.select("item_id", F.col("other_id").alias("other_item_id"), "buyers", (F.col("buyers") / F.col("either")).alias("similarity"), F.col("rnk").cast("int").alias("rnk"))


def user_visits(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's visits: lines no more than the gap apart, with their items and purchases.

    A session ends just after its gap, so that a line exactly the gap later still belongs to it.
    """
    events = behavior_events(spark, data_dir, "user_id", "item_id", "behavior", "ts")
    visit = F.session_window("ts", f"{gap_minutes} minutes 1 microsecond")
    return (
        events.groupBy("user_id", visit.alias("visit"))
        .agg(
            F.min("ts").alias("visit_start"),
            F.max("ts").alias("visit_end"),
            F.count("*").alias("n_events"),
            F.size(F.collect_set("item_id")).cast("bigint").alias("n_items"),
            F.count_if(F.col("behavior") == "buy").alias("n_buys"),
        )
        .drop("visit")
    )


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every install with the user's last click before it, however long ago.

    A user's rows are looked at hour by hour, and the last click of earlier hours is carried
    in, so that a very active user is spread over many tasks.
    """
    rows = read_table(spark, data_dir, "app_marketing").where("behavior IN ('CLICK', 'INSTALL')")
    rows = rows.withColumn("hour", F.floor(F.unix_micros("ts") / 3_600_000_000)).withColumn("installs", F.col("behavior") == "INSTALL")
    rows = rows.withColumn("click", F.when(~F.col("installs"), F.struct("ts", "seq", "channel")))
    hours = rows.groupBy("user_id", "hour").agg(F.max("click").alias("last"))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("user_id", "hour", F.max("last").over(earlier).alias("carried"))
    so_far = Window.partitionBy("user_id", "hour").orderBy("ts", "installs").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("own", F.max("click").over(so_far)).where("installs").join(hours, ["user_id", "hour"])
    credited = found.withColumn("credited", F.coalesce("own", "carried"))
    return credited.select(
        F.col("seq").alias("install_seq"),
        "user_id",
        F.col("ts").alias("install_ts"),
        F.col("credited.seq").alias("click_seq"),
        F.col("credited.ts").alias("click_ts"),
        F.col("credited.channel").alias("channel"),
    )


def hourly_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per hour of creation: how many, how many paid and cancelled since, median seconds to payment."""
    at = lambda kind: F.when(F.col("event_type") == kind, F.col("ts"))
    orders = read_table(spark, data_dir, "order_events").groupBy("order_id").agg(
        F.min(at("create")).alias("created"), F.max(at("cancel")).alias("cancel"), F.collect_set(at("pay")).alias("pays")
    )
    orders = orders.where("created IS NOT NULL").withColumn("pay", F.array_min(F.filter("pays", lambda p: p >= F.col("created"))))
    waited = (F.unix_micros("pay") - F.unix_micros("created")) / 1_000_000
    return tumble(orders, "1 hour", "created").groupBy("window_start", "window_end").agg(
        F.count("*").alias("orders"),
        F.count("pay").alias("paid"),
        F.count_if(F.col("cancel") >= F.col("created")).alias("cancelled"),
        F.percentile(waited, F.lit(0.5)).alias("median_pay_s"),
    )


# --- Reference statements (DuckDB) used by the tests -------------------------------------------

_EVENTS = f"WITH events AS (SELECT * FROM ({BEHAVIOR_INGEST_SQL.strip().rstrip(';')}) WHERE is_valid)"

PURCHASE_FUNNEL_SQL = f"""
{_EVENTS}, viewed AS (SELECT category_id, user_id, min(ts) AS t FROM events WHERE behavior = 'pv' GROUP BY ALL),
carted AS (SELECT e.category_id, e.user_id, min(e.ts) AS t FROM events e JOIN viewed v USING (category_id, user_id)
           WHERE behavior = 'cart' AND e.ts >= v.t GROUP BY ALL),
bought AS (SELECT DISTINCT e.category_id, e.user_id FROM events e JOIN carted c USING (category_id, user_id)
           WHERE behavior = 'buy' AND e.ts >= c.t)
SELECT category_id, count(*) AS viewers, count(c.t) AS carters, count(b.user_id) AS buyers
FROM viewed LEFT JOIN carted c USING (category_id, user_id) LEFT JOIN bought b USING (category_id, user_id) GROUP BY 1
"""

USER_VISITS_SQL = f"""
{_EVENTS}, marked AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS opens FROM events WINDOW w AS (PARTITION BY user_id ORDER BY ts, line_no)),
numbered AS (SELECT *, sum(opens::int) OVER (PARTITION BY user_id ORDER BY ts, line_no) AS visit FROM marked)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS n_events, count(DISTINCT item_id) AS n_items,
       count(*) FILTER (behavior = 'buy') AS n_buys
FROM numbered GROUP BY user_id, visit
"""

INSTALL_ATTRIBUTION_SQL = """
SELECT i.seq AS install_seq, i.user_id, i.ts AS install_ts, c.seq AS click_seq, c.ts AS click_ts, c.channel
FROM app_marketing i LEFT JOIN app_marketing c ON c.user_id = i.user_id AND c.behavior = 'CLICK' AND c.ts <= i.ts
WHERE i.behavior = 'INSTALL'
QUALIFY row_number() OVER (PARTITION BY i.seq ORDER BY c.ts DESC NULLS LAST, c.seq DESC NULLS LAST) = 1
"""

HOURLY_ORDER_REPORT_SQL = """
WITH made AS (SELECT order_id, min(ts) AS t FROM order_events WHERE event_type = 'create' GROUP BY 1),
after AS (SELECT m.order_id, m.t, min(e.ts) FILTER (event_type = 'pay') AS paid, min(e.ts) FILTER (event_type = 'cancel') AS cancelled
          FROM made m JOIN order_events e ON e.order_id = m.order_id AND e.ts >= m.t GROUP BY ALL)
SELECT time_bucket(INTERVAL 1 HOUR, t) AS window_start, time_bucket(INTERVAL 1 HOUR, t) + INTERVAL 1 HOUR AS window_end,
       count(*) AS orders, count(paid) AS paid, count(cancelled) AS cancelled,
       quantile_cont((epoch_us(paid) - epoch_us(t)) / 1e6, 0.5) AS median_pay_s
FROM after GROUP BY ALL
"""

NEXT_ITEMS_SQL = f"""
WITH views AS (SELECT * FROM ({BEHAVIOR_INGEST_SQL}) WHERE is_valid AND behavior = 'pv'),
steps AS (
  SELECT item_id, lead(item_id) OVER (PARTITION BY user_id ORDER BY ts, line_no, item_id) AS next_item_id FROM views),
counts AS (SELECT item_id, next_item_id, count(*) AS cnt FROM steps WHERE item_id <> next_item_id GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY cnt DESC, next_item_id) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= 3
"""

BOUGHT_TOGETHER_SQL = f"""
{_EVENTS}, buys AS (SELECT DISTINCT user_id, item_id FROM events WHERE behavior = 'buy'),
items AS (SELECT item_id, count(*) AS n FROM buys GROUP BY 1),
pairs AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS buyers
          FROM buys a JOIN buys b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL)
SELECT p.*, buyers / (i.n + o.n - buyers) AS similarity,
       CAST(row_number() OVER (PARTITION BY p.item_id ORDER BY buyers DESC, i.n + o.n - buyers, other_item_id) AS INTEGER) AS rnk
FROM pairs p JOIN items i ON i.item_id = p.item_id JOIN items o ON o.item_id = p.other_item_id
QUALIFY rnk <= 3
"""
