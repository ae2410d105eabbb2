"""What the corpus jobs share on the Spark side: stored intermediates, files, skew-safe lookups, components."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import job_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once into the cluster's shared folder and read it back.

    The result no longer depends on the plan behind it, so it is computed once and a
    lost executor costs only a reread.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, name: str, key: str) -> tuple[DataFrame, int]:
    """Like ``stored``, in as many buckets of ``key`` as the session has shuffle partitions; also their number.

    Joins with rows repartitioned by ``key`` to that number then leave the stored rows where they are.
    """
    spark, path = df.sparkSession, job_folder(df.sparkSession, name)
    table, buckets = os.path.basename(path).replace("-", "_"), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", path).option("compression", "zstd").saveAsTable(table)
    out = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the catalog's entry only; the files stay
    return out, buckets


def map_arrow(df: DataFrame, fn: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from fn(batch)

    return df.mapInArrow(run, schema)


def spread(files: DataFrame) -> DataFrame:
    """A small list of files or blocks dealt to as many tasks as shuffles have, so that they are read in parallel.

    Adaptive execution merges small partitions, but not where their number is given.
    """
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def open_filesystem(uri: str):
    """The Arrow file system and path of a folder given as a plain path or as a URI."""
    from pyarrow import fs

    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(uri)
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, row_id: str, total: int) -> DataFrame:
    """Left join of ``groups`` (unique ``key``, row count ``size``) to ``rows`` that no hot key can overload.

    At most 1000 keys can each hold a thousandth of ``total`` rows, so those groups are
    broadcast; rows they settle leave the shuffled join under keys of their own.
    """
    values = [c for c in groups.columns if c != key]
    heavy = groups.where(F.col(size) * 1000 >= total)
    light = groups.where(F.col(size) * 1000 < total)
    hot = heavy.select(F.col(key).alias("_hot_key"), F.struct(*values).alias("_hot"))
    cold = light.select(F.col(key).cast("string").alias("_cold_key"), F.struct(*values).alias("_cold"))
    joined = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
    spread = F.when(F.col("_hot_key").isNull() & F.col(key).isNotNull(), F.col(key).cast("string"))
    joined = joined.withColumn("_join_key", F.coalesce(spread, F.concat(F.lit("row "), F.col(row_id).cast("string"))))
    joined = joined.join(cold, F.col("_join_key") == F.col("_cold_key"), "left")
    picked = [F.coalesce(F.col("_hot")[v], F.col("_cold")[v]).alias(v) for v in values]
    return joined.select(*[rows[c] for c in rows.columns], *picked)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b long): one row (node, component) per node, component = smallest node.

    Alternating large-star and small-star steps; every step groups with partial
    aggregation and its edges are stored, so neither the driver nor one task
    holds a component. Self-loops keep lone nodes. Nulls are not allowed.
    """

    def hooked(both: DataFrame) -> DataFrame:
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        return both.join(smallest, "a")

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    before = None
    while (now := state(links)) != before and now[0]:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = hooked(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = hooked(large)
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b")))
        links = stored(small.where("a <> b").distinct(), "links")
    roots = links.groupBy("a").agg(F.min("b").alias("b"))
    return nodes.join(roots, nodes["node"] == roots["a"], "left").select("node", F.coalesce("b", "node").alias("component"))
