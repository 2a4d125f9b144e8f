"""Pairwise SNP distances within clusters of near-identical genomes, as used in outbreak tracing.

Sites are aligned by their flanking sequence across all members of a cluster, so no reference genome is needed and
sequence present in only some members is also compared. Each genome is then reduced to its bases at the variable sites.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, expr

from samplelake.functions.kmers import sorted_distinct
from samplelake.functions.sites import CALL_DTYPE, Sites, count_substitutions
from samplelake.names import SAMPLE
from samplelake.operators.joins import join_null_safe
from samplelake.operators.tasks import flat_map_rows
from samplelake.sources.fasta import parse_contig_sequences, filter_genome_files
from samplelake.workspace import materialize, repartition_evenly, task_count

# Each cluster is hash-partitioned into slices of roughly this many genomes.
GENOMES_PER_SLICE = 32


def compute_snp_distances(
    files: DataFrame, clusters: DataFrame, slice_genomes: int = GENOMES_PER_SLICE
) -> DataFrame:
    """Count the ``snps`` between each pair of genomes in a cluster, ignoring insertions and deletions.

    Output size is quadratic in cluster size. Each pair of slices is processed as a separate group (a tile).
    """
    members = clusters.filter("cluster_size > 1").withColumn(
        "slices", ceil(col("cluster_size") / slice_genomes)
    )
    members = members.selectExpr(
        SAMPLE, "cluster_id", "slices", f"pmod(xxhash64({SAMPLE}), slices) AS slice"
    )
    genomes = materialize(
        members.join(filter_genome_files(files).select(SAMPLE, "body"), SAMPLE)
    )

    def call_bases(
        sample: str,
        cluster_id: str,
        num_slices: int,
        slice_id: int,
        body: bytes,
        keys: list[int] | None,
    ):
        calls = (
            Sites(parse_contig_sequences(body)).calls(np.array(keys)).tobytes()
            if keys
            else b""
        )
        return [(sample, cluster_id, num_slices, slice_id, calls)]

    with_sites = join_null_safe(
        genomes, _find_variable_sites(genomes), ["cluster_id"], "left"
    )
    schema = (
        f"{SAMPLE} string, cluster_id string, slices long, slice long, calls binary"
    )
    base_calls = materialize(
        flat_map_rows(repartition_evenly(with_sites, SAMPLE), call_bases, schema)
    )
    tiles = base_calls.selectExpr("*", "explode(sequence(0, slices - 1)) AS other")
    tiles = tiles.selectExpr(
        "*", "least(slice, other) AS low", "greatest(slice, other) AS high"
    )
    schema = "cluster_id string, sample_a string, sample_b string, snps int"
    return _repartition_and_group(tiles, "cluster_id", "low", "high").applyInArrow(
        _compute_tile_distances, schema
    )


def _repartition_and_group(df: DataFrame, *keys: str):
    return df.repartition(task_count(df.sparkSession), *keys).groupBy(*keys)


def _find_variable_sites(genomes: DataFrame) -> DataFrame:
    """Return the sorted ``keys`` of each cluster's variable sites, deduplicating per slice before the shuffle."""
    slice_sites = _repartition_and_group(genomes, "cluster_id", "slice").applyInArrow(
        _merge_slice_sites, "cluster_id string, site long"
    )
    sites = slice_sites.groupBy("cluster_id", expr("site div 4 AS key")).agg(
        expr("min(site) < max(site) AS varies")
    )
    return materialize(
        sites.filter("varies")
        .groupBy("cluster_id")
        .agg(expr("sort_array(collect_list(key)) AS keys"))
    )


def _merge_slice_sites(members: pa.Table) -> pa.Table:
    """Return a slice's distinct sites, each packed as a key and a base.

    If the slice is the whole cluster, only the variable sites are returned.
    """
    packed_sites = np.empty(0, np.int64)
    for body in set(members["body"].to_pylist()):
        sites = Sites(parse_contig_sequences(body))
        packed_sites = sorted_distinct(
            np.concatenate([packed_sites, sites.keys << 2 | sites.bases])
        )
    if members["slices"][0].as_py() == 1:
        variant_indices = np.flatnonzero(np.diff(packed_sites >> 2) == 0)
        packed_sites = packed_sites[np.union1d(variant_indices, variant_indices + 1)]
    return pa.table(
        {
            "cluster_id": pa.repeat(members["cluster_id"][0], len(packed_sites)),
            "site": packed_sites,
        }
    )


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    genomes = tile.sort_by(SAMPLE).to_pylist()
    calls = [np.frombuffer(genome["calls"], CALL_DTYPE) for genome in genomes]
    pairs = [
        (i, j)
        for j, genome_b in enumerate(genomes)
        for i, genome_a in enumerate(genomes[:j])
        if genome_a["slice"] != genome_b["slice"] or genome_b["low"] == genome_b["high"]
    ]
    return pa.table(
        {
            "cluster_id": pa.repeat(tile["cluster_id"][0], len(pairs)),
            "sample_a": pa.array([genomes[i][SAMPLE] for i, _ in pairs], pa.string()),
            "sample_b": pa.array([genomes[j][SAMPLE] for _, j in pairs], pa.string()),
            "snps": pa.array(
                [count_substitutions(calls[i], calls[j]) for i, j in pairs], pa.int32()
            ),
        }
    )
