"""Two-pass external shuffle of a corpus into equal-sized shards, using only built-in Spark functions.

The first pass partitions the records into memory-sized buckets by a seeded hash. The second applies a Fisher-Yates
shuffle to each bucket. Concatenated, the buckets form a uniformly random permutation of the whole table, which is
then split into shards. There is no global sort, and each record crosses the network once.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cardsift.functions.ratios import sum_counts
from cardsift.llm.arrays import let, power_of_two_strides
from cardsift.llm.records import to_keyed_records, join_deduplicated_records
from cardsift.operators.lookup import bytes_of, join_lookup
from cardsift.operators.relational import union_by_name
from cardsift.sources import files
from cardsift.sources.scratch import materialize

BUCKET_BYTES = 256 * 2**20
BUCKET_ROWS = 100_000

_MIN_BUCKETS = 32
_MAX_TASKS = 200_000
_COPIES_PER_TASK = 10_000


def fisher_yates(items: Column, seed: Column) -> Column:
    """Shuffle a non-empty array: for each `step` from last to first, swap element `step` with one at or before it.

    Spark arrays are immutable, and copying one for each swap would take quadratic time. The swaps are instead
    resolved through their dependencies (Shun et al., 2015): each step reads the value written by the previous step
    with the same target, which is the value that was at that step's own index, and so on.
    """

    def make_swap(target: Column, step: Column) -> Column:
        return struct(target.alias("target"), step.alias("step"))

    def get_target(step: Column) -> Column:
        return pmod(xxhash64(seed, step), step + 1).cast("int")

    def link_dependencies(swaps: Column) -> Column:
        def link_to_previous(swap: Column, i: Column) -> Column:
            neighbour = get(swaps, i + 1)
            previous = when(neighbour["target"] == swap["target"], neighbour["step"])
            return struct(
                swap["step"].alias("step"),
                swap["target"].alias("target"),
                previous.alias("previous"),
            )

        return transform(swaps, link_to_previous)

    def resolve_origins(links: Column) -> Column:
        """Use pointer jumping to find the original index of the element at each position just before its step runs."""
        self_links = F.filter(links, lambda link: link["target"] == link["step"])
        parents = transform(
            self_links, lambda link: coalesce(link["previous"], link["step"])
        )
        return aggregate(
            power_of_two_strides(items),
            parents,
            lambda acc, _: transform(acc, lambda parent: get(acc, parent)),
        )

    def gather(links: Column, origins: Column) -> Column:
        swap_links = sort_array(
            F.filter(links, lambda link: link["target"] == get_target(link["step"]))
        )
        permutation = transform(
            swap_links,
            lambda link: coalesce(get(origins, link["previous"]), link["target"]),
        )
        return transform(permutation, lambda i: get(items, i))

    # Each step also gets a self-swap, whose dependency link identifies the element at the step's own index.
    steps = sequence(lit(0), size(items) - 1)
    nontrivial_swaps = F.filter(
        transform(steps, lambda step: make_swap(get_target(step), step)),
        lambda s: s["target"] < s["step"],
    )
    swaps = sort_array(
        concat(nontrivial_swaps, transform(steps, lambda step: make_swap(step, step)))
    )
    return let(
        let(swaps, link_dependencies),
        lambda links: let(
            resolve_origins(links), lambda origins: gather(links, origins)
        ),
    )


def _explode_duplicates(
    unique_rows: DataFrame, duplicates: DataFrame | None
) -> DataFrame:
    """Emit one numbered row per copy, so duplicates are bucketed independently. Skewed keys are split across tasks."""
    one = lit(1).cast("long")
    numbered = unique_rows.withColumn("copy", one)
    if duplicates is None:
        return numbered
    copy_ranges = duplicates.withColumn(
        "first", explode(sequence(one, "copies", lit(_COPIES_PER_TASK)))
    )
    range_end = least("copies", col("first") + _COPIES_PER_TASK - 1)
    copies = copy_ranges.repartition("key", "first").withColumn(
        "copy", explode(sequence("first", range_end))
    )
    return numbered.unionByName(copies.drop("copies", "first"))


def _assign_random_buckets(df: DataFrame, n_buckets: int, seed: int) -> DataFrame:
    """Add a unique row id, `ticket`, and a `bucket` chosen by a seeded hash."""
    bucket = pmod(xxhash64(lit(seed), "key", "copy"), lit(n_buckets))
    return df.withColumns({"bucket": bucket, "ticket": struct("key", "copy")}).drop(
        "key", "copy"
    )


def _assign_global_positions(row_ids: DataFrame, seed: int) -> DataFrame:
    """Randomly permute the row ids within each bucket and assign each its global `position`."""
    buckets = row_ids.groupBy("bucket").agg(
        sort_array(collect_list("ticket")).alias("tickets")
    )
    # This unpartitioned window has only one row per bucket.
    start_offset = F.sum("count").over(Window.orderBy("bucket")) - col("count")
    offsets = (
        row_ids.groupBy("bucket").count().select("bucket", start_offset.alias("first"))
    )
    shuffled = fisher_yates(col("tickets"), xxhash64(lit(seed), "bucket"))
    exploded = buckets.join(offsets, "bucket").select(
        "bucket", "first", posexplode(shuffled).alias("place", "ticket")
    )
    return exploded.select(
        "bucket", "ticket", (col("first") + col("place")).alias("position")
    )


def shuffle_into_shards(
    rows: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows in random order, each with a `shard` and a `slot` within it, both 0-based and consecutive.

    Shard row counts differ by at most one. The order depends on the row contents, `seed` and `bucket_bytes`, not on
    input order, partitioning or the cluster. `rows` is scanned twice: once to size the buckets and once to fill
    them. A bucket holds at most about `bucket_bytes` bytes or `BUCKET_ROWS` rows.

    Any column may be null. Duplicate rows are kept and shuffled independently, at the cost of a third scan.
    Existing `shard` or `slot` columns are replaced. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    records = to_keyed_records(rows.drop("shard", "slot"))
    record_bytes = bytes_of(col("record"), records.schema["record"].dataType)
    key_stats = materialize(
        records.groupBy("key").agg(
            count("*").alias("copies"), F.sum(record_bytes).alias("bytes")
        )
    )
    n_keys, n_rows, n_bytes = key_stats.agg(
        count("*"), sum_counts("copies"), sum_counts("bytes")
    ).first()
    n_buckets = max(
        _MIN_BUCKETS, math.ceil(n_bytes / bucket_bytes), math.ceil(n_rows / BUCKET_ROWS)
    )

    unique_keys = key_stats.filter(col("copies") == 1).select("key")
    if n_keys == n_rows:
        row_ids = _explode_duplicates(unique_keys, None)
        records = _explode_duplicates(records, None)
    else:
        duplicate_keys = key_stats.filter(col("copies") > 1).select("key", "copies")
        row_ids = _explode_duplicates(unique_keys, duplicate_keys)
        records = _explode_duplicates(
            join_lookup(records, duplicate_keys, ["key"], "left_anti"),
            join_deduplicated_records(records, duplicate_keys),
        )

    # Union records and positions to co-partition them by bucket. A join would hash-partition them by `ticket` instead.
    combined = union_by_name(
        _assign_random_buckets(records, n_buckets, seed),
        _assign_global_positions(
            _assign_random_buckets(row_ids, n_buckets, seed), seed
        ),
    )
    n_tasks = min(n_buckets, _MAX_TASKS)
    combined = combined.withColumn(
        "task", expr(f"int(bucket * {n_tasks} div {n_buckets})")
    ).repartitionById(n_tasks, "task")
    position = F.max("position").over(Window.partitionBy("task", "ticket"))
    positioned = combined.withColumn("position", position).filter(
        col("record").isNotNull()
    )

    positioned = positioned.withColumn(
        "shard", expr(f"position * {n_shards} div {max(n_rows, 1)}")
    )
    slot = expr(f"position - (shard * {n_rows} + {n_shards - 1}) div {n_shards}")
    result = positioned.select("record.*", col("shard").cast("int"), slot.alias("slot"))
    return result.sortWithinPartitions("shard", "slot")


def write_shards(
    rows: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the result of `shuffle_into_shards` as Parquet to the new directory `path`, and return the written rows.

    Each shard is a `shard=N` partition directory, whose rows are in slot order when its files are read in name order.
    The output directory is published atomically.
    """
    spark = rows.sparkSession
    shuffled = shuffle_into_shards(rows, n_shards, seed, bucket_bytes)
    files.publish(
        spark,
        files.qualify_path(spark, path),
        shuffled.write.partitionBy("shard").parquet,
    )
    return spark.read.schema(shuffled.schema).parquet(path)
