"""Split buckets of documents into tiles: groups small enough to compare within one task.

A *member* is a row with ``home`` (its bucket key), ``doc_id``, ``text_id`` and ``n_shingles``.
These functions replicate members into tiles, identified by the ``group`` column. Text is not
shuffled during tiling; ``with_texts`` joins it in once the tiles are assigned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from whenabouts.partitioning import skewed_join
from whenabouts.sources.scratch import materialize

# Composite key of a text. It includes the text hash because rows with the same id may differ.
TEXT_KEY = ["doc_id", "text_id"]
# Target documents per batch. A batch holds fewer if they average more than SHINGLES_EACH shingles.
BATCH_DOCUMENTS, SHINGLES_EACH = 256, 1024
# One in this many documents is also assigned to a second tile, to connect the tiles of a bucket.
OVERLAP_INTERVAL = 8
# Logarithm base for size classes: members of a class are within this factor of each other in size.
SIZE_CLASS_BASE = 1.02
# Maximum multiplier on the number of candidate batches when there are few probes.
MAX_SPREAD = 16


def hot_bucket_members(members: DataFrame, batch_size: int) -> DataFrame:
    """Return the texts in *hot* buckets (larger than one batch), each with up to two bucket keys in ``homes``.

    The first is the text's smallest hot bucket, whose members are most similar to it. Some also get a random one.
    """
    hot_buckets = materialize(_batch_counts(members, batch_size).where("batches > 1"))
    sample_hash = xxhash64(lit("second crowd"), *TEXT_KEY)
    smallest_bucket = F.min(struct("batches", "home"))["home"]
    random_bucket = when(
        pmod(sample_hash, lit(OVERLAP_INTERVAL // 2)) == 0,
        min_by("home", xxhash64("home", sample_hash)),
    )
    bucket_keys = array_distinct(array_compact(array(smallest_bucket, random_bucket)))
    return (
        skewed_join(members, hot_buckets, "home")
        .groupBy(*TEXT_KEY, "n_shingles")
        .agg(bucket_keys.alias("homes"))
    )


def overlapping_tiles(members: DataFrame, batch_size: int) -> DataFrame:
    """Randomly split each bucket into batch-sized tiles, assigning some members to two tiles."""
    with_counts = skewed_join(members, _batch_counts(members, batch_size), "home")
    overlap_tile = when(
        _deterministic_randint(lit(OVERLAP_INTERVAL), "is bridge") == 0,
        _deterministic_randint("batches", "bridge"),
    )
    tiles = array_distinct(
        array_compact(array(_deterministic_randint("batches", "tile"), overlap_tile))
    )
    return with_counts.withColumn("tile", explode(tiles)).withColumn(
        "group", xxhash64("home", "tile")
    )


def all_tiles(members: DataFrame, batch_size: int) -> DataFrame:
    """Split each bucket into batches, and create a tile for every ``batch`` and every pair of batches.

    Members also need a ``reach`` column, and are dropped if every shingle set in their bucket is larger than it.
    """
    min_sizes = members.groupBy("home").agg(F.min("n_shingles").alias("least"))
    members = materialize(
        skewed_join(members, min_sizes, "home").where("least <= reach")
    )
    batch_counts = materialize(_batch_counts(members, batch_size))
    batched = skewed_join(members, batch_counts, "home").withColumn(
        "batch", _deterministic_randint("batches", "batch")
    )
    return _pair_batches(batched, expr("sequence(0L, batches - 1)"))


def summarise_unmerged_buckets(members: DataFrame) -> DataFrame:
    """Return the largest component (``main``) and size ``classes`` of each bucket with multiple ``component_id`` values."""
    component_sizes = members.groupBy("home", "component_id").count().groupBy("home")
    main_components = component_sizes.agg(
        expr("max(struct(count, component_id)).component_id AS main"),
        expr("count(*) AS n"),
    )
    size_bounds = F.min("n_shingles").alias("least"), F.max("reach").alias("most")
    size_classes = members.groupBy("home", _size_class()).agg(*size_bounds)
    classes_by_bucket = size_classes.groupBy("home").agg(
        expr("collect_list(struct(size_class, least, most)) AS classes")
    )
    return main_components.where("n > 1").drop("n").join(classes_by_bucket, "home")


def remaining_tiles(members: DataFrame, batch_size: int) -> DataFrame:
    """Build tiles covering all pairs that could still merge two components within a bucket.

    Members need the columns of ``summarise_unmerged_buckets`` and ``reach``, the largest set size they
    can match in the bucket. Each member outside the main component is a *probe* (flagged by ``seeks``),
    compared only with size classes where it and some candidate can be within each other's ``reach``.
    A few probes are cheap to replicate, so their candidates are spread over many small tiles instead
    of one full tile that would run in a single task.
    """
    candidates = members.select("*", _size_class(), lit(False).alias("seeks"))
    compatible_classes = expr(
        "filter(classes, c -> c.least <= reach AND n_shingles <= c.most).size_class"
    )
    probes = members.where("component_id != main").select(
        "*", explode(compatible_classes), lit(True)
    )

    is_probe = col("seeks")
    join_keys = ["home", "size_class"]
    combined = candidates.union(probes).drop("classes")
    min_probe_sizes = (
        combined.where(is_probe)
        .groupBy(join_keys)
        .agg(F.min("n_shingles").alias("least"))
    )
    combined = materialize(
        skewed_join(combined, min_probe_sizes, join_keys).where(
            is_probe | expr("least <= reach")
        )
    )
    spread = greatest(lit(1), least(lit(MAX_SPREAD), batch_size / count_if(is_probe)))
    batch_counts = combined.groupBy(join_keys).agg(
        _num_batches(is_probe, batch_size).alias("seekers"),
        _num_batches(~is_probe, batch_size, spread).alias("others"),
    )
    batch_id = when(is_probe, _deterministic_randint("seekers", "batch")).otherwise(
        -1 - _deterministic_randint("others", "batch")
    )
    batched = skewed_join(combined, batch_counts, join_keys).withColumn(
        "batch", batch_id
    )
    partner_batches = expr(
        "IF(seeks, sequence(-others, -1L), sequence(0L, seekers - 1))"
    )
    return _pair_batches(
        batched.withColumn("home", xxhash64(*join_keys)), partner_batches
    )


def with_texts(tiles: DataFrame, texts: DataFrame, *extra_columns: str) -> DataFrame:
    """Join tile members to their texts, returning ``group, doc_id, text`` and ``extra_columns``."""
    joined = skewed_join(
        tiles.select("group", *TEXT_KEY, *extra_columns),
        texts.select(*TEXT_KEY, "text"),
        TEXT_KEY,
    )
    return joined.drop("text_id")


def _num_batches(
    condition: Column, batch_size: int, spread: Column | int = 1
) -> Column:
    """Return an aggregate of the batches needed for members matching ``condition``. A batch fits any four members."""
    weight = greatest(
        lit(1), least(col("n_shingles") / SHINGLES_EACH, lit(batch_size / 4))
    )
    return ceil(F.sum(when(condition, weight).otherwise(0)) * spread / batch_size)


def _batch_counts(members: DataFrame, batch_size: int) -> DataFrame:
    return members.groupBy("home").agg(
        _num_batches(lit(True), batch_size).alias("batches")
    )


def _size_class() -> Column:
    return floor(log(SIZE_CLASS_BASE, "n_shingles")).alias("size_class")


def _pair_batches(batched: DataFrame, partner_batches: Column) -> DataFrame:
    tile_id = xxhash64("home", least("batch", "partner"), greatest("batch", "partner"))
    return batched.withColumn("partner", explode(partner_batches)).withColumn(
        "group", tile_id
    )


def _deterministic_randint(upper_bound: Column | str, salt: str) -> Column:
    """Return a deterministic pseudorandom integer in ``[0, upper_bound)`` for each bucket member."""
    return pmod(xxhash64(lit(salt), "home", *TEXT_KEY), upper_bound)
