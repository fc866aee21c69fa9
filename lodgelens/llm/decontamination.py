"""Detect benchmark contamination in training documents by approximate n-gram matching.

An *overlap* is a window of terms that matches a benchmark item with at most a few substitutions.
A spaced seed hashes the terms at a mask's 1 positions and ignores those at its 0 positions. The
masks are chosen so that at least one fits in the window while avoiding every substitution.
Joining both sides on their seeds therefore finds every overlap, and comparing the terms around each
hit removes false positives.
See Kucherov, Noé and Roytberg, "Multiseed lossless filtration", 2005.

Documents are checked against a Bloom filter of the benchmark's seeds during the scan, so only
candidate matches are materialized or shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.llm.bloom import BlockedBloomFilter
from lodgelens.llm.expressions import let, terms
from lodgelens.llm.storage import store, stored_result
from lodgelens.llm.tables import split_by_possible_match, select_texts
from lodgelens.operators.joins import lookup_join, null_safe_join

_FILTER_BITS_PER_SEED = 64
"""Keeps the false positive rate under one in a million, as nearly every probed seed is absent."""


def _mask_positions(mask: str) -> list[int]:
    return [i for i, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and seed masks, validated on construction to detect every overlap."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self) -> None:
        for mismatches in map(
            set, combinations(range(self.window), self.substitutions)
        ):
            if not any(
                mismatches.isdisjoint(
                    shift + offset for offset in _mask_positions(mask)
                )
                for mask in self.masks
                for shift in range(self.window - len(mask) + 1)
            ):
                raise ValueError(
                    f"The masks miss windows that are changed at {sorted(mismatches)}."
                )

    @property
    def shortest(self) -> int:
        """The minimum number of terms needed to produce a seed."""
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """The maximum offset, in terms, of a seed from the start of a window containing it."""
        return self.window - self.shortest


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop documents that overlap the benchmark, preserving all columns of ``docs``.

    Duplicate rows are kept or dropped together. Rows with a null ``doc_id`` are indistinguishable,
    so they are all dropped if any of them has an overlap.
    """
    overlaps_df = benchmark_overlaps(docs, benchmark, seeds)
    candidates_df, unmatched_df = split_by_possible_match(docs, overlaps_df)
    clean_df = null_safe_join(
        candidates_df, overlaps_df.select("doc_id"), ["doc_id"], "anti"
    )
    return unmatched_df.union(clean_df).select("doc.*")


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each row's ``doc_id`` with a ``contaminated`` flag, the matching ``item_ids``, and
    the number of terms in its ``longest_overlap``."""
    overlap_stats_df = (
        benchmark_overlaps(docs, benchmark, seeds)
        .groupBy(F.col("doc_id").alias("found_id"))
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max(F.col("end") - F.col("start")).alias("longest"),
        )
    )
    return (
        docs.select("doc_id")
        .join(overlap_stats_df, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
        .select(
            "doc_id",
            F.col("longest").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.zeroifnull("longest").alias("longest_overlap"),
        )
    )


@stored_result
def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the document spans that match each ``item_id``, merging overlapping windows.

    Spans are zero-based term ranges from ``start`` (inclusive) to ``end`` (exclusive). Terms are
    case-insensitive runs of letters and digits. Items shorter than the window must match exactly
    and in full. Items shorter than every mask are ignored, since ordinary text would match them.
    If several items have the same context around a hit, the smallest id is reported. Null and empty
    texts never match, and duplicate rows count once.
    """
    item_seeds_df = store(
        _explode_seeds(benchmark.select("item_id", "text"), seeds)
        .groupBy(
            "seed",
            _seed_context(seeds).alias("item_context"),
            F.least("n_terms", F.lit(seeds.window)).alias("length"),
        )
        .agg(F.min("item_id").alias("item_id"))
    )
    candidates_df = store(
        BlockedBloomFilter(item_seeds_df, "seed", _FILTER_BITS_PER_SEED)
        .probe(_explode_seeds(select_texts(docs), seeds), "seed", "likely")
        .filter("likely")
        .select("doc_id", "position", "seed", _seed_context(seeds).alias("context"))
    )
    matches_df = (
        lookup_join(candidates_df, item_seeds_df, ["seed"])
        .select(
            "doc_id",
            "item_id",
            "length",
            F.explode(_verified_starts(seeds)).alias("start"),
        )
        .selectExpr("doc_id", "item_id", "start", "start + length AS end")
        .distinct()
    )
    window_spec = Window.partitionBy("doc_id", "item_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches_df.withColumn("opens", F.col("start") >= prev_max_end)
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy("doc_id", "item_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def _explode_seeds(texts: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return one row per ``position`` and mask, with its ``seed`` and null-padded term hashes."""

    def null_padding(n: int) -> Column:
        return F.array_repeat(F.lit(None).cast("bigint"), n)

    def hash_seed(mask_index: int, mask: str) -> Column:
        masked_hashes = (
            F.get("hashes", F.col("position") + (seeds.reach + i))
            for i in _mask_positions(mask)
        )
        in_bounds = F.col("position") + len(mask) <= F.col("n_terms")
        return F.when(in_bounds, F.xxhash64(F.lit(mask_index), *masked_hashes))

    hashes = F.transform(terms("text"), lambda term: F.xxhash64(term))
    padded = F.concat(null_padding(seeds.reach), hashes, null_padding(seeds.window))
    return (
        texts.withColumn("hashes", padded)
        .withColumn("n_terms", F.size("hashes") - (seeds.reach + seeds.window))
        .withColumn("position", F.explode_outer(F.sequence(F.lit(0), "n_terms")))
        .withColumn(
            "seed",
            F.explode(F.array(*map(hash_seed, range(len(seeds.masks)), seeds.masks))),
        )
        .filter(F.col("seed").isNotNull())
    )


def _seed_context(seeds: SpacedSeeds) -> Column:
    """Return the term hashes spanning all windows that can contain the seed at ``position``."""
    return F.slice("hashes", F.col("position") + 1, seeds.reach + seeds.window)


def _verified_starts(seeds: SpacedSeeds) -> Column:
    """Return the start positions of windows around a hit that are within the substitution limit."""
    length = F.col("length")
    max_cost = F.when(length == seeds.window, seeds.substitutions).otherwise(0)
    out_of_bounds_cost = F.lit(seeds.substitutions + 1)
    mismatch_costs = F.zip_with(
        "context",
        "item_context",
        lambda left, right: F.coalesce((left != right).cast("int"), out_of_bounds_cost),
    )

    def sum_costs(costs: Column, shift: Column) -> Column:
        return F.aggregate(
            F.slice(costs, shift + 1, length), F.lit(0), lambda acc, x: acc + x
        )

    shifts = F.sequence(F.lit(0), F.lit(seeds.reach))
    valid_shifts = let(
        mismatch_costs,
        lambda costs: F.filter(
            shifts, lambda shift: sum_costs(costs, shift) <= max_cost
        ),
    )
    return F.transform(
        valid_shifts, lambda shift: F.col("position") - seeds.reach + shift
    )
