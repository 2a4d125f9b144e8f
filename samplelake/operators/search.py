"""Search both strands of contigs for a panel of sequences by joining on short seeds (k-mers).

Contigs are probed only every ``stride`` bases, and each pattern is indexed at ``stride`` consecutive
offsets, so every occurrence is hit by exactly one probe. To allow ``n`` mismatches, a pattern is split into
``n + 1`` segments and each is indexed, because at least one must match exactly. A pattern of at most ``n`` bases
cannot be split this way and is compared with each distinct substring of its length instead. No occurrence is missed.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, length, upper

from samplelake.functions.sequences import reverse_complement_column
from samplelake.operators.frames import union_all
from samplelake.workspace import repartition_evenly

# Each segment uses the longest seed that fits in two thirds of its length, leaving the rest for the stride.
SEED_LENGTHS = (24, 13, 8, 4, 2, 1, 0)

# The stride is reduced to keep the seed index within this many rows. A larger index uses a shuffle join.
MAX_BROADCAST_SEEDS = 4_000_000


class SeedTier(NamedTuple):
    """Probe settings for the patterns with seed length ``k``. ``reach`` is the length of the longest one."""

    k: int
    stride: int
    reach: int


# Placeholder tier for a panel without seeds. It probes each contig only once.
_NOOP_TIER = SeedTier(1, 2**31 - 1, 1)


@dataclass(frozen=True)
class Panel:
    """Query sequences indexed for searching.

    ``patterns`` has the panel's own columns plus ``strand`` and ``pattern``. ``seeds`` adds each ``seed``
    and its ``offset`` in the pattern.
    """

    patterns: DataFrame
    seeds: DataFrame
    tiers: list[SeedTier]
    mismatches: int
    fits_broadcast: bool

    @classmethod
    def of(
        cls,
        sequences: DataFrame,
        mismatches: int = 0,
        broadcast_seeds: int = MAX_BROADCAST_SEEDS,
    ) -> "Panel":
        """Index the non-empty ``bases`` of ``sequences``, upper-cased, allowing up to ``mismatches`` mismatches."""
        patterns = (
            sequences.filter("bases != ''")
            .withColumns(
                {
                    "bases": upper("bases"),
                    "reverse": reverse_complement_column(upper("bases")),
                }
            )
            .selectExpr(
                "*",
                "stack(2, '+', binary(bases), '-', binary(reverse)) AS (strand, pattern)",
            )
            .filter("strand = '+' OR bases != reverse")
            .drop("bases", "reverse")
        )
        segment_length = f"int(length(pattern) div {mismatches + 1})"
        seed_length_cases = " ".join(
            f"WHEN {k} <= ceil({segment_length} * 2 / 3) THEN {k}" for k in SEED_LENGTHS
        )
        segments = patterns.selectExpr(
            "*", f"{segment_length} AS piece", f"CASE {seed_length_cases} END AS k"
        )

        tier_stats = (
            segments.groupBy("k")
            .agg(F.min("piece"), F.max(length("pattern")), F.count("*"))
            .collect()
        )
        num_segments = (mismatches + 1) * sum(count for *_, count in tier_stats)
        max_broadcast_stride = broadcast_seeds // max(num_segments, 1)
        tiers = [
            SeedTier(k, min(shortest - k + 1, max_broadcast_stride or longest), longest)
            for k, shortest, longest, _ in tier_stats
        ] or [_NOOP_TIER]

        stride_cases = " ".join(f"WHEN {tier.k} THEN {tier.stride}" for tier in tiers)
        seeds = (
            segments.selectExpr("*", f"explode(sequence(0, {mismatches})) AS n")
            .selectExpr(
                "*",
                f"explode(sequence(n * piece, n * piece + CASE k {stride_cases} END - 1)) AS offset",
            )
            .selectExpr(
                *patterns.columns, "substring(pattern, offset + 1, k) AS seed", "offset"
            )
        )
        return cls(
            patterns, seeds, tiers, mismatches, fits_broadcast=max_broadcast_stride > 0
        )

    def candidates(self, contigs: DataFrame) -> DataFrame:
        """Return candidate matches: the 1-based ``start``, the substring (``stretch``), ``seed`` and ``offset``.

        ``contigs`` must have binary ``bases``; its other columns are passed through. Each contig also yields one
        sentinel row with a null ``start``, so that callers see every contig in a single scan. For patterns too
        short to have a seed, a contig yields each distinct substring once, at its first ``start``.
        """
        seeded = self._seeded_candidates(
            contigs, [tier for tier in self.tiers if tier.k] or [_NOOP_TIER]
        )
        return union_all(
            [
                seeded,
                *(
                    _short_substring_candidates(contigs, tier.reach)
                    for tier in self.tiers
                    if not tier.k
                ),
            ]
        )

    def _seeded_candidates(
        self, contigs: DataFrame, seeded_tiers: list[SeedTier]
    ) -> DataFrame:
        passthrough_cols = _passthrough_columns(contigs)
        tiers_sql = ", ".join(f"struct{tuple(tier)}" for tier in seeded_tiers)
        probes = (
            contigs.selectExpr(
                "*", f"inline(array({tiers_sql}, NULL)) AS (k, stride, reach)"
            )
            .selectExpr(
                "*",
                "explode_outer(sequence(0, greatest(length(bases) - k, 0), stride)) AS probe",
            )
            .selectExpr(
                *passthrough_cols,
                "probe",
                f"coalesce(substring(bases, probe + 1, k), {_salted_sentinel_key_sql(passthrough_cols)}) AS seed",
                "greatest(probe - reach, 0) AS origin",
                "substring(bases, greatest(probe - reach, 0) + 1, 2 * reach) AS context",
            )
        )
        seeds = self.seeds.filter("length(seed) > 0")
        seed_index = seeds.selectExpr(
            "seed", "offset", "length(pattern) AS length"
        ).distinct()
        return (
            probes.join(
                (
                    broadcast(seed_index)
                    if self.fits_broadcast
                    else seed_index.hint("merge")
                ),
                "seed",
                "left",
            )
            .filter(
                "probe IS NULL OR probe - offset BETWEEN 0 AND origin + length(context) - length"
            )
            .selectExpr(
                *passthrough_cols,
                "bigint(probe - offset + 1) AS start",
                "substring(context, probe - offset - origin + 1, length) AS stretch",
                "seed",
                "offset",
            )
        )

    def exact_matches(
        self, contigs: DataFrame, keep_contigs: bool = False
    ) -> DataFrame:
        """Return every exact pattern match. ``keep_contigs`` adds a row with null match columns for each contig."""
        candidates = (
            self.candidates(contigs)
            .drop("seed", "offset")
            .withColumnRenamed("stretch", "pattern")
        )
        candidates = candidates.withColumn(
            "pattern",
            expr(
                f"coalesce(pattern, {_salted_sentinel_key_sql(_passthrough_columns(contigs))})"
            ),
        )
        matches = candidates.join(
            self.patterns, "pattern", "left" if keep_contigs else "inner"
        )
        return matches.filter("strand IS NOT NULL OR start IS NULL").drop("pattern")

    def near_patterns(self, candidates: DataFrame) -> DataFrame:
        """Return the patterns within the mismatch limit of each distinct ``stretch``, with their ``mismatches``.

        The same few substrings recur across genomes, so they are deduplicated before comparison. Edit
        distance never exceeds Hamming distance and is much cheaper to compute here, so it is used as a prefilter.
        """
        substrings = (
            candidates.filter("stretch IS NOT NULL")
            .select("seed", "offset", "stretch")
            .distinct()
        )
        mismatch_sql = "substring(pattern, i, 1) != substring(stretch, i, 1)"
        return (
            repartition_evenly(substrings, "stretch")
            .join(self.seeds, ["seed", "offset"])
            .filter("length(stretch) = length(pattern)")
            .filter(
                f"levenshtein(string(stretch), string(pattern), {self.mismatches}) >= 0"
            )
            .drop("seed", "offset")
            .distinct()
            .selectExpr(
                "*",
                f"size(filter(sequence(1, length(pattern)), i -> {mismatch_sql})) AS mismatches",
            )
            .filter(f"mismatches <= {self.mismatches}")
            .drop("pattern")
        )


def _short_substring_candidates(contigs: DataFrame, max_length: int) -> DataFrame:
    """Return each contig's distinct substrings of up to ``max_length`` bases as candidates with an empty seed."""
    return (
        contigs.filter("length(bases) > 0")
        .selectExpr(
            "*", f"explode(sequence(1, least(length(bases), {max_length}))) AS length"
        )
        .selectExpr("*", "explode(sequence(1, length(bases) - length + 1)) AS start")
        .groupBy(
            *_passthrough_columns(contigs),
            expr("substring(bases, start, length) AS stretch"),
        )
        .agg(expr("bigint(min(start)) AS start"))
        .selectExpr("*", "binary('') AS seed", "0 AS offset")
    )


def _passthrough_columns(contigs: DataFrame) -> list[str]:
    return [name for name in contigs.columns if name != "bases"]


def _salted_sentinel_key_sql(columns: list[str]) -> str:
    """Return SQL for a salted join key that matches no upper-case pattern and avoids the skew of a null key."""
    return f"binary(concat('none', xxhash64(0, {', '.join(columns) or 0})))"
