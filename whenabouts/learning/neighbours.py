"""Nearest-neighbour search for articles that cover the same years.

An article's timeline is its vector of scores by year, and timelines are compared by cosine similarity.
Comparing all articles that share a year would be quadratic in the most-mentioned decade, so identical
timelines are deduplicated and the search runs in two phases:

1. *Candidate generation.* Timelines are sorted by weighted MinHash under several seeds, and each is
   compared with those that sort near it. The cost per timeline is constant, and most neighbours are found.
2. *Verification.* Each year has a posting list of nearby timelines, by descending affinity. A query scans
   the lists of its own years, doubling the depth at each step. The affinities at that depth bound the
   similarity of every unseen timeline, and the search stops once that bound is low enough (based on the
   threshold algorithm of Fagin, Lotem and Naor, 2003). Good candidates leave little or nothing to scan.

Neither pairs nor posting lists are materialised. A timeline is shuffled as its tally, once for each band of
years it overlaps. Each task builds its band's posting lists and compares them with the queries as matrices.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_position,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from whenabouts.functions.arrays import let
from whenabouts.functions.years import era_sign, floor_to
from whenabouts.learning.cosines import CANDIDATES_SCHEMA, TallyBatch, top_k_candidates
from whenabouts.operators.dating import Kernel, drop_undated, kernels, score_years
from whenabouts.operators.ordered import look_back, top_per_group, with_range_blocks
from whenabouts.partitioning import bloom_filter_predicate, skewed_join
from whenabouts.sources.scratch import materialize, materialize_with_metrics

GUARANTEE, EXACT = 0.9, 1.0

ORDERINGS = 8
HASHES_PER_ORDERING = 3
# Timelines are compared in pages. Page sizes for a MinHash ordering and (approximately) for a band's posting lists.
ORDERING_PAGE, LIST_PAGE = 32, 2**17
# A tile is one unit of work: PAGES_PER_TILE ordering pages, or one band page with about READERS_PER_TILE queries.
PAGES_PER_TILE, READERS_PER_TILE = 64, 2**16
BAND_YEARS = 16
# Histogram buckets for a posting list's affinities, so that only buckets containing a level boundary need sorting.
GRADES = 2**8
INITIAL_SEARCH_DEPTH = 16
# Depth doublings scanned per pass. The results of one pass may let a search skip later ones.
STEPS_PER_PASS = 8


def find_nearest_timelines(
    tallies: DataFrame,
    radius: int,
    count: int = 5,
    reach: int = INITIAL_SEARCH_DEPTH,
    guarantee: float = GUARANTEE,
) -> DataFrame:
    """Return ``article_id, neighbour_id, place, similarity``, with the exact cosine similarity of each pair.

    For every article and rank, the similarity is at least ``guarantee`` times the best possible one.
    ``EXACT`` therefore finds the true neighbours, up to ties, and 0 skips verification. ``reach`` is
    the initial scan depth of a posting list and does not affect the guarantee.
    """
    return TimelineIndex(tallies, radius, count).nearest(reach, guarantee)


class TimelineIndex:
    """A similarity index over distinct timelines, each identified by the lowest ID among its articles.

    A timeline's *affinity* for a year is its cosine similarity to a single mention of that year.
    The similarity of two timelines is the sum of one's affinities for the years the other mentions,
    each multiplied by that year's *weight* in the other.

    Attributes:
        pairs_scored: Number of similarities computed by all searches so far.
    """

    def __init__(self, tallies: DataFrame, radius: int, count: int) -> None:
        self.count, self.pairs_scored = count, 0
        dated = materialize(
            drop_undated(tallies).select("article_id", "era", "year_counts")
        )
        timelines = materialize(
            dated.groupBy("era", "year_counts").agg(
                F.min("article_id").alias("timeline")
            )
        )
        self._articles = materialize(
            skewed_join(dated, timelines, ["era", "year_counts"])[
                "article_id", "timeline"
            ]
        )
        # Keeping count + 1 articles per timeline leaves enough neighbours even after excluding a self-match.
        top_members = top_per_group(self._articles, "timeline", count + 1, "article_id")
        self._members = materialize(
            top_members.groupBy("timeline").agg(
                collect_list("article_id").alias("members")
            )
        )
        self._overlaps = _overlaps(kernels(radius)["centre"])
        self._vectors = materialize(
            _unit_vectors(
                _repartition_for_compute(timelines, 0, "timeline"), self._overlaps
            )
        )
        self._tallies = self._vectors["timeline", "years", "counts", "square"]

    def nearest(
        self, reach: int = INITIAL_SEARCH_DEPTH, guarantee: float = GUARANTEE
    ) -> DataFrame:
        if reach < 1 or not 0 <= guarantee <= 1:
            raise ValueError(
                "the reach must be positive, and the guarantee between 0 and 1"
            )
        top_k = self._guesses()
        return self._by_article(
            self._proven(top_k, reach, guarantee) if guarantee else top_k
        )

    def _guesses(self) -> DataFrame:
        """Return MinHash candidates as ``timeline, neighbour_id, similarity``, including a timeline's own articles."""
        self_matches = self._members.selectExpr(
            "timeline", "explode(members) AS neighbour_id", "1D AS similarity"
        )
        page_assignments = _ranks_by_min_hash(self._vectors).selectExpr(
            "timeline", f"rank div {ORDERING_PAGE} AS page"
        )
        queries = self._members.where(size("members") <= self.count).selectExpr(
            "timeline", "0D AS to_beat"
        )
        entries = page_assignments.join(
            self._tallies.join(queries, "timeline", "left"), "timeline"
        )
        overlaps, count = self._overlaps, self.count

        def score_tile(tile: pa.Table) -> pa.Table:
            tallies = TallyBatch(tile, overlaps)
            is_query = tile["to_beat"].is_valid().to_numpy()
            pages = (
                (rows[is_query[rows]], rows)
                for rows in _group_indices_by_key(tile["page"].to_numpy())
            )
            return top_k_candidates(
                tallies, tallies, pages, tile["to_beat"].to_numpy(), count
            )

        tiles = _repartition_for_compute(
            entries.withColumn("tile", expr(f"page div {PAGES_PER_TILE}")), 0, "tile"
        )
        return self._improved(
            self_matches,
            tiles.groupBy("tile").applyInArrow(score_tile, CANDIDATES_SCHEMA),
        )

    def _proven(self, top_k: DataFrame, reach: int, guarantee: float) -> DataFrame:
        levels = _build_posting_levels(self._vectors, reach)
        threshold = expr(f"IF(count(*) > {self.count}, min(similarity), 0D) AS to_beat")
        # Stop at the first step where the lowest-ranked neighbour meets the guarantee against any unseen timeline.
        meets_guarantee = transform(
            "bounds", lambda bound: guarantee * bound <= col("to_beat")
        )
        searches = _plan_searches(self._vectors, levels)
        steps_done = 0
        while True:
            searches = searches.drop("to_beat").join(
                top_k.groupBy("timeline").agg(threshold), "timeline"
            )
            searches = searches.withColumn(
                "steps", array_position(meets_guarantee, True) - 1
            )
            searches, metrics = materialize_with_metrics(
                searches.where(col("steps") > steps_done), most=F.max("steps")
            )
            if not metrics["most"]:
                return top_k
            steps = least("steps", lit(steps_done + STEPS_PER_PASS))
            scans = searches.select(
                "timeline",
                "to_beat",
                steps.alias("steps"),
                explode("reads").alias("read"),
            )
            scan = col("read")
            from_level = _levels_covered(scan, lit(steps_done)).alias("done")
            to_level = _levels_covered(scan, "steps").alias("due")
            pending = scans.select(
                "timeline", "to_beat", "read.year", from_level, to_level
            ).where("done < due")
            top_k = self._improved(top_k, self._read_lists(pending, levels))
            steps_done += STEPS_PER_PASS
            if metrics["most"] <= steps_done:
                return top_k

    def _read_lists(self, scans: DataFrame, levels: DataFrame) -> DataFrame:
        """Scan levels ``(done, due]`` for each ``timeline`` and ``year``, returning ``CANDIDATES_SCHEMA`` rows."""
        overlaps = self._overlaps
        count = self.count
        max_distance = max(self._overlaps)

        def score_tile(requests: pa.Table, page: pa.Table) -> pa.Table:
            queries = TallyBatch(requests, overlaps)
            entries = TallyBatch(page, overlaps)
            years, from_level, to_level = (
                requests[name].to_numpy() for name in ("year", "done", "due")
            )

            def slice_postings(
                year_rows: np.ndarray,
            ) -> list[tuple[np.ndarray, np.ndarray]]:
                postings, affinity = entries.list_of(years[year_rows[0]])
                starts = requests["starts"].take(year_rows).drop_null()[0].as_py()
                ends = [0]
                for start in starts[1:]:
                    low, high = (
                        np.searchsorted(-affinity, -start["head"], side)
                        for side in ("left", "right")
                    )
                    ends.append(
                        low
                        + np.searchsorted(
                            entries.names[postings[low:high]], start["timeline"]
                        )
                    )
                ends.append(len(postings))
                groups = (
                    year_rows[rows]
                    for rows in _group_indices_by_key(
                        from_level[year_rows] * len(ends) + to_level[year_rows]
                    )
                )
                return [
                    (
                        rows,
                        postings[ends[from_level[rows[0]]] : ends[to_level[rows[0]]]],
                    )
                    for rows in groups
                ]

            comparisons = (
                pair
                for year_rows in _group_indices_by_key(years)
                for pair in slice_postings(year_rows)
            )
            return top_k_candidates(
                queries, entries, comparisons, requests["to_beat"].to_numpy(), count
            )

        def year_to_band(year: Column) -> Column:
            return floor_to(year, BAND_YEARS)

        def get_nearby_bands(year: Column) -> Column:
            return sequence(
                year_to_band(year - max_distance),
                year_to_band(year + max_distance),
                lit(BAND_YEARS),
            )

        scans = materialize(scans.withColumn("band", year_to_band(col("year"))))
        bands = array_distinct(flatten(transform("years", get_nearby_bands)))
        banded_tallies = self._tallies.withColumn("band", explode(bands))
        parts = scans.groupBy("band").agg(
            ceil(F.count("*") / READERS_PER_TILE).alias("parts")
        )
        pages = banded_tallies.groupBy("band").agg(
            ceil(F.count("*") / LIST_PAGE).alias("pages")
        )
        sizes, metrics = materialize_with_metrics(
            parts.join(pages, "band"), tiles=expr("zeroifnull(sum(parts * pages))")
        )
        tile_keys = ["band", "part", "page"]
        tally_cols = self._tallies.columns
        requests = skewed_join(
            skewed_join(scans, sizes, "band"), self._tallies, "timeline"
        ).selectExpr(
            "*",
            "pmod(xxhash64(timeline), parts) AS part",
            "explode(sequence(0, pages - 1)) AS page",
        )
        # Attach a year's level boundaries to just one of its requests per tile.
        scan_groups = skewed_join(scans, sizes, "band").groupBy(
            "year", expr("pmod(xxhash64(timeline), parts)")
        )
        boundaries = scan_groups.agg(F.min("timeline").alias("timeline")).join(
            levels, "year"
        )["year", "timeline", "starts"]
        requests = requests.join(
            materialize(boundaries), ["year", "timeline"], "left"
        ).drop("parts", "pages")
        entries = skewed_join(banded_tallies, sizes, "band").selectExpr(
            *tally_cols,
            "band",
            "explode(sequence(0, parts - 1)) AS part",
            "pmod(xxhash64(timeline), pages) AS page",
        )
        # Both sides share lineage, so re-alias their columns to avoid ambiguous references in the cogroup.
        left, right = (
            _repartition_for_compute(
                side.toDF(*side.columns), metrics["tiles"], *tile_keys
            )
            for side in (requests, entries)
        )
        return (
            left.groupBy(tile_keys)
            .cogroup(right.groupBy(tile_keys))
            .applyInArrow(score_tile, CANDIDATES_SCHEMA)
        )

    def _improved(self, top_k: DataFrame, candidates: DataFrame) -> DataFrame:
        """Expand ``CANDIDATES_SCHEMA`` rows to articles and merge them into the current top neighbours."""
        candidates, metrics = materialize_with_metrics(
            candidates, pairs=zeroifnull(F.sum("pairs"))
        )
        self.pairs_scored += metrics["pairs"]
        candidates = (
            candidates.where("pairs IS NULL")
            .drop("pairs")
            .repartition("timeline")
            .distinct()
        )
        candidates = top_per_group(
            candidates, "timeline", self.count + 1, desc("similarity"), "other"
        )
        expanded = skewed_join(
            candidates, self._members.withColumnRenamed("timeline", "other"), "other"
        ).selectExpr("timeline", "explode(members) AS neighbour_id", "similarity")
        merged = (
            top_k.union(expanded)
            .groupBy("timeline", "neighbour_id")
            .agg(F.max("similarity").alias("similarity"))
        )
        new_top_k = top_per_group(
            merged, "timeline", self.count + 1, desc("similarity"), "neighbour_id"
        )
        return materialize(new_top_k.drop("place"))

    def _by_article(self, top_k: DataFrame) -> DataFrame:
        ranked = expr(
            "sort_array(collect_list(struct(similarity, neighbour_id)), false) AS ranked"
        )
        neighbours_sql = f"slice(filter(ranked, entry -> entry.neighbour_id != article_id), 1, {self.count})"
        return (
            skewed_join(
                self._articles, top_k.groupBy("timeline").agg(ranked), "timeline"
            )
            .selectExpr("article_id", f"posexplode({neighbours_sql}) AS (at, entry)")
            .selectExpr(
                "article_id",
                "entry.neighbour_id",
                "at + 1 AS place",
                "entry.similarity",
            )
        )


def _repartition_for_compute(df: DataFrame, n_tiles: int, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data with an explicit partition count, so that AQE cannot coalesce it."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(shuffle_partitions, n_tiles // 16), *keys)


def _group_indices_by_key(keys: np.ndarray) -> list[np.ndarray]:
    """Return the row indices for each distinct key."""
    order = np.argsort(keys, kind="stable")
    return (
        np.split(order, np.flatnonzero(np.diff(keys[order])) + 1) if len(keys) else []
    )


def _overlaps(kernel: Kernel) -> Kernel:
    """Return the kernel's autocorrelation: the dot product of two single-mention timelines, keyed by distance."""
    overlaps: Counter[int] = Counter()
    for offset, weight in kernel.items():
        overlaps.update(
            {
                offset - other_offset: weight * other_weight
                for other_offset, other_weight in kernel.items()
            }
        )
    return {distance: float(overlap) for distance, overlap in overlaps.items()}


def _unit_vectors(tallies: DataFrame, overlaps: Kernel) -> DataFrame:
    """Return each ``timeline`` with its ``affinities`` by ascending year and its weighted ``mentions``.

    The signed ``years``, their ``counts`` and the squared norm ``square`` encode the same vector compactly.
    """
    kernel_norm_sq = f"{overlaps[0]!r}D"
    signed = transform(
        "year_counts",
        lambda entry: entry.withField("year", entry["year"] * era_sign(col("era"))),
    )
    # Sorting scores and mentions together puts each mention directly after its year's score.
    merged_sql = """sort_array(concat(
        transform(scores, y -> struct(y.year AS year, 0L AS n, y.score AS score)),
        transform(tally, y -> struct(y.year AS year, bigint(y.n) AS n, 0D AS score))))"""

    def extract_mentions(entries: Column) -> Column:
        def attach_score(entry: Column, idx: Column) -> Column:
            return when(
                entry["n"] > 0, entry.withField("score", entries[idx - 1]["score"])
            )

        return array_compact(transform(entries, attach_score))

    affinity = f"y.score / sqrt(square * {kernel_norm_sq}) AS affinity"
    return (
        score_years(tallies, overlaps)
        .withColumn("tally", signed)
        .withColumn("mentions", let(expr(merged_sql), extract_mentions))
        .withColumn(
            "square",
            expr("aggregate(mentions, 0D, (total, y) -> total + y.n * y.score)"),
        )
        .selectExpr(
            "timeline",
            "mentions.year AS years",
            "mentions.n AS counts",
            "square",
            f"transform(scores, y -> struct(y.year, {affinity})) AS affinities",
            f"transform(mentions, y -> struct(y.year, {affinity}, y.n / sqrt(square / {kernel_norm_sq}) AS weight)) AS mentions",
        )
    )


def _ranks_by_min_hash(vectors: DataFrame) -> DataFrame:
    """Return ``timeline, rank`` for each MinHash ordering, with ranks numbered consecutively across orderings."""

    def build_min_hash_sql(ordering: int, hash_no: int) -> str:
        """Build SQL that samples a year in proportion to its squared affinity, with draws shared by all timelines."""
        exponential_draw = f"-ln((shiftrightunsigned(xxhash64({ordering}, {hash_no}, year), 11) + 1) / {2**53}D)"
        return f"min_by(year, {exponential_draw} / (affinity * affinity))"

    signatures = [
        struct(
            [
                expr(build_min_hash_sql(ordering, hash_no))
                for hash_no in range(HASHES_PER_ORDERING)
            ]
        )
        for ordering in range(ORDERINGS)
    ]
    entries = materialize(
        vectors.select("timeline", inline("affinities"))
        .groupBy("timeline")
        .agg(array(signatures).alias("keys"))
        .selectExpr("timeline", "posexplode(keys) AS (ordering, key)")
        .withColumn("tie", xxhash64("ordering", "timeline"))
    )
    sort_keys = ["ordering", "key", "tie"]
    blocks = with_range_blocks(entries, *sort_keys)
    ranked = look_back(
        blocks, by=[], blocks=["block"], order=sort_keys, totals={"rank": lit(1)}
    )
    return materialize(ranked.select("timeline", "rank"))


def _build_posting_levels(vectors: DataFrame, reach: int) -> DataFrame:
    """Return each ``year`` with its level ``starts``: each level's first ``timeline`` and its affinity as ``head``.

    Posting lists are sorted by descending affinity. Level 1 holds the first ``reach`` timelines, and each
    later level doubles the depth.
    """

    def level_sql(rank: str) -> str:
        return f"IF({rank} < 0, 0, length(bin(2 * (({rank}) div {reach}))))"

    entries = vectors.select("timeline", inline("affinities"))
    entries = entries.withColumn("grade", expr(f"int(affinity * {GRADES})"))
    rank_offset = F.sum("size").over(
        Window.partitionBy("year").orderBy(desc("grade"))
    ) - col("size")
    histogram = (
        entries.groupBy("year", "grade")
        .agg(F.count("*").alias("size"))
        .withColumn("above", rank_offset)
    )
    bucket_id = xxhash64("year", "grade")
    start_buckets = histogram.where(
        f"{level_sql('above - 1')} < {level_sql('above + size - 1')}"
    ).withColumn("cell", bucket_id)
    start_buckets, metrics = materialize_with_metrics(start_buckets, cells=F.count("*"))
    candidates = (
        entries.withColumn("cell", bucket_id)
        .where(bloom_filter_predicate(start_buckets, "cell", metrics["cells"]))
        .drop("cell")
    )
    sort_keys = ["distance", "timeline"]
    bucket_keys = ["year", "grade"]
    blocks = with_range_blocks(
        candidates.withColumn("distance", -col("affinity")).drop("affinity"),
        "year",
        *sort_keys,
    )
    ranked = look_back(
        blocks,
        by=bucket_keys,
        blocks=["block"],
        order=sort_keys,
        totals={"place": lit(1)},
    )
    level_starts = skewed_join(ranked, start_buckets, bucket_keys).where(
        f"{level_sql('above + place - 1')} < {level_sql('above + place')}"
    )
    start = expr(
        f"struct({level_sql('above + place')} AS level, -distance AS head, timeline)"
    )
    return materialize(
        level_starts.groupBy("year").agg(
            sort_array(collect_list(start)).alias("starts")
        )
    )


def _plan_searches(vectors: DataFrame, levels: DataFrame) -> DataFrame:
    """Return each timeline's scans (``reads``, one per mentioned year) and its ``bounds`` after 0, 1, 2 ... steps.

    A scan holds the ``heads`` of its posting list, the highest affinity at each level. It is deferred by
    ``delay`` steps if its year contributes little to the timeline. After the last step nothing remains unseen.
    """
    heads = levels.selectExpr("year", "starts.head AS heads")
    scan = expr(
        "struct(year, weight, affinity, heads, int(-log(4, weight * affinity)) AS delay)"
    )
    mentions = skewed_join(
        vectors.select("timeline", inline("mentions")), heads, "year"
    )
    steps = expr(
        "sequence(0, array_max(transform(reads, read -> read.delay + size(read.heads))) - 1)"
    )
    searches = mentions.groupBy("timeline").agg(
        sort_array(collect_list(scan)).alias("reads")
    )
    return searches.withColumn(
        "bounds", array_append(transform(steps, _cosine_upper_bound), 0.0)
    )


def _levels_covered(scan: Column, steps: Column | str) -> Column:
    """Return the number of posting list levels scanned after ``steps`` steps.

    Levels ranked above the query's own entry do not tighten the bound, so they are deferred until the scan passes it.
    """
    level = least(
        greatest(steps, scan["delay"]) - scan["delay"], size(scan["heads"])
    ).cast("int")
    return when(
        zeroifnull(get(scan["heads"], level)) < scan["affinity"], level
    ).otherwise(0)


def _cosine_upper_bound(steps: Column) -> Column:
    """Return an upper bound on the cosine similarity of any timeline still unseen after ``steps`` steps.

    The scanned years make up ``share`` of the query's squared norm and add at most ``gain`` to an unseen timeline's
    similarity. That uses part of the timeline's unit norm, and only the remainder can match the other years.
    """

    def weighted_sum(term: Callable[[Column], Column]) -> Column:
        active_scans = F.filter("reads", lambda scan: _levels_covered(scan, steps) > 0)
        return aggregate(
            active_scans, lit(0.0), lambda acc, scan: acc + scan["weight"] * term(scan)
        )

    def compute_bound(sums: Column) -> Column:
        share, gain = sums[0], sums[1]
        residual_norm_sq = 1 - zeroifnull(try_divide(gain * gain, share))
        return gain + sqrt(greatest((1 - share) * residual_norm_sq, lit(0.0)))

    share = weighted_sum(lambda scan: scan["affinity"])
    gain = weighted_sum(
        lambda scan: zeroifnull(get(scan["heads"], _levels_covered(scan, steps)))
    )
    return let(array(share, gain), compute_bound)
