"""Build a small snapshot of edge-case rows. All values and file corruption are synthetic.

Values are sampled from small pools so that ties, duplicates, nulls and near-matches occur in every combination.
"""

import gzip
import hashlib
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import reverse_complement
from tests.support import (
    FIXED_TIMESTAMP,
    make_gzipped_fasta,
    mutate_bases,
    random_bases,
    substitute_bases,
)

SAMPLES = [f"SAMX{number}" for number in range(40)]
EDGE_CASE_IDS = [
    None,
    "",
    "sam",
    "samx1",
    "SAMX1 ",
    " SAMX2",
    "SAMX3,SAMX4",
    "ſAMX5",
    "SAMXé+%20",
    "ERR1",
    "SAM/../X",
]
RUNS = [None, "", "R1", "r1", "R2", "R3"]
DATASETS = [None, "", "r1", "r2", "r6", "R6"]
NOTES = [
    *(None, "", "NULL", "\\N", " padded ", 'a "b", c', '"', '""', "back\\"),
    *("two\nlines", "cr\r\nlf", "\r", "#", "再検査 🧫"),
]
STUDIES = [None, "", "S1", "S2", "S3"]
PLATFORMS = [None, "SHORT_PAIRED", "SHORT_SINGLE", "LONG_READ"]
COMPLETENESS = [None, math.nan, 89.9, 90.0, 99.0]
CONTAMINATION = [None, math.nan, 0.0, -0.0, 5.0, 5.1]
SPECIES = [
    *["Alpha one"] * 12,
    *(
        None,
        "",
        " ",
        "alpha one",
        "Alpha_one",
        " Alpha  one",
        "Alpha two",
        "Alpha",
        "Bêta d'eux",
        "BÊTA D'EUX",
    ),
    *(
        'Gamma sp. "a/b, c"',
        "Salmonella diarizonae",
        "salmonella diarizonae",
        "Sarcina perfringens",
    ),
]
LINEAGES = [None, "", "p;c;o;f;g", "p;c", "p;;o;f;g;extra", "q; c;o;f;g"]
PROFILES = [
    *(None, "", "1,1,1,1,1,1", "1,1,1,1,1,1,1\n"),
    *("1,1,~1,1,1,1,1", "1,-,1,1,1,1,1", "1, 1,1,1,1,1,1", "1,1,1,1,1,1,١"),
    *(
        "1,1,1,1,1,1,1",
        "01,1,1,1,1,1,1",
        "1,1,1,1,1,1,12",
        "1,1,1,1,1,2,12",
        "1,3,1,1,4,2,12",
        "9,9,9,9,9,9,9",
    )
    * 3,
]
SCHEMES = [None, "a", "a", "a", "a b", "B"]

_START = datetime(2023, 2, 28, 23, 59, 59, 999999, tzinfo=UTC)
TIMES = [
    None,
    *(
        _START + timedelta(hours=hours, microseconds=micros)
        for hours in (0, 168, 720)
        for micros in (0, 1)
    ),
    datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    datetime(1970, 1, 2, tzinfo=UTC),
]


def write_edge_case_snapshot(
    reference_snapshot: str, folder: Path, seed: int = 1
) -> str:
    """Write edge-case tables using the schemas from ``reference_snapshot``."""
    for name, rows in _edge_case_tables(random.Random(seed)).items():
        schema = pq.read_schema(f"{reference_snapshot}/{name}.parquet")
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_empty_snapshot(reference_snapshot: str, folder: Path) -> str:
    """Write empty tables using the schemas from ``reference_snapshot``."""
    for name in _edge_case_tables(random.Random(0)):
        pq.write_table(
            pq.read_schema(f"{reference_snapshot}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _edge_case_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_rows(count: int, *pools: list, num_duplicates: int = 8) -> list[tuple]:
        rows = [tuple(rng.choice(pool) for pool in pools) for _ in range(count)]
        return rows + rng.sample(rows, num_duplicates)

    ids = SAMPLES + EDGE_CASE_IDS + [None]
    digests = [
        None,
        "",
        hashlib.md5(b"").hexdigest().upper(),
        "ab",
        "AB",
        *(f"d{n}" for n in range(400)),
    ]
    abundances = [None, math.nan, 0.0, -0.0, 4.9, 5.0, 50.0, 50.0, 90.0]
    lengths = [None, 0, -1, 1000, 1000, 1001, 1004, 1010, 2**40]
    chained_runs = [
        (f"SAMC{n + offset}", f"LINK{n}", *[None] * 8)
        for n in range(12)
        for offset in (0, 1)
    ]
    excluded_species_rows = [
        (f"SAMP{n}", "R1", name, None, 1.0, 1.0)
        for n in (1, 2)
        for name in (None, SPECIES[-1])
    ]
    run_pools = (
        RUNS,
        DATASETS,
        STUDIES,
        PLATFORMS,
        [None, 1],
        [None, 0, 2**40],
        digests,
        TIMES,
        TIMES,
    )
    run_results = generate_rows(
        500,
        ids[25:],
        RUNS,
        [None, math.nan, 50.5],
        [None, True, False],
        SCHEMES,
        PROFILES,
        TIMES,
    )
    run_results = [(i, *row) for i, row in enumerate(run_results)]

    alleles = _alleles(rng)
    remote_files = _remote_files(
        rng, {name: bases.upper() for name, *_, bases in alleles}
    )
    local_files, registry = _local_files(rng, remote_files)
    return {
        "assembly": generate_rows(
            70, ids, DATASETS, SPECIES + ["ALPHA ONE strain 9"], [None, "PASS"], NOTES
        ),
        "assembly_stats": generate_rows(
            80, ids, lengths, [None, 0, 2000, 2001], [None, 4999, 5000, 5000], NOTES
        ),
        "checkm2": generate_rows(
            80, ids, COMPLETENESS, CONTAMINATION, [None, 1e-9, math.inf], DATASETS
        ),
        "run": generate_rows(150, ids + ["SAMP1"] * 3, *run_pools) + chained_runs,
        "sylph": generate_rows(
            260, ids, RUNS[:4], SPECIES, LINEAGES, abundances, [None, 99.5]
        )
        + excluded_species_rows,
        "requests": [
            (900 - 3 * i, *row)
            for i, row in enumerate(generate_rows(120, ids + EDGE_CASE_IDS, TIMES))
        ],
        "remote_files": [
            (name, body, FIXED_TIMESTAMP) for name, body in remote_files.items()
        ],
        "local_files": [
            (name, body, FIXED_TIMESTAMP) for name, body in local_files.items()
        ],
        "genomes": registry,
        "run_results": run_results + run_results[::9],
        "scheme_alleles": alleles,
        "scheme_profiles": [
            ("a.7", "a", "Alpha one", 7, [1] * 7),
            ("a.10", "a", None, 10, [1] * 7),
            ("a.3", "a", "", 3, [1, 1, 1, 1, 1, 1, 12]),
            ("a.4", "a", "", 4, [1] * 6),
            ("B.1", "B", "Alpha one", 1, [9] * 7),
        ],
    }


def _alleles(rng: random.Random) -> list[tuple]:
    alleles = []
    for locus in range(1, 8):
        reference = random_bases(rng, 25 + 9 * locus)
        variants = [
            reference,
            mutate_bases(rng, reference, 1).lower(),
            mutate_bases(rng, reference, 3),
        ]
        alleles += [
            (f"a.{locus}_{number}", "a", locus, number, bases)
            for number, bases in enumerate(variants, 1)
        ]
    edge_case_sequences = [
        "",
        "GAATTC",
        "ACGTNACGTACGTTGCA",
        "AAAAAAAA",
        "TG",
        alleles[0][-1],
        "CCGGATATTACG",
    ]
    return alleles + [
        (f"B.{locus}_1", "B", locus, 1, bases)
        for locus, bases in enumerate(edge_case_sequences, 2)
    ]


def _remote_files(rng: random.Random, alleles: dict[str, str]) -> dict[str, bytes]:
    genes = [alleles[f"a.{locus}_1"] for locus in range(1, 8)]
    contig_a, contig_b = (
        random_bases(rng, 90).join(contig_genes)
        for contig_genes in (genes[:4], genes[4:])
    )
    valid_gzip = make_gzipped_fasta(contig_a, contig_b)
    plain_fasta = gzip.decompress(valid_gzip)
    bodies = [
        valid_gzip,
        valid_gzip,
        make_gzipped_fasta(reverse_complement(contig_b).lower(), "", contig_a, width=7),
        gzip.compress(plain_fasta[:100]) + gzip.compress(plain_fasta[100:]),
        gzip.compress(plain_fasta.replace(b"\n", b" \r\n\n")),
        make_gzipped_fasta(contig_a, contig_b, contig_b),
        make_gzipped_fasta(
            contig_a, alleles["a.1_2"], reverse_complement(alleles["a.1_3"])
        ),
        make_gzipped_fasta(
            substitute_bases(genes[1], [0]),
            substitute_bases(genes[2], [5, 40]),
            substitute_bases(genes[3], [1, 30, 60]),
        ),
        make_gzipped_fasta(
            genes[4][:-1] + "N", genes[5][:30], genes[5][30:], genes[6][1:]
        ),
        make_gzipped_fasta("TTACGTNACGTACGTTGCAGAATTCAAAAAAAAAA-*RY"),
        make_gzipped_fasta("NNNN"),
        make_gzipped_fasta("NNNN"),
        make_gzipped_fasta("C"),
        gzip.compress(b">"),
        gzip.compress(b">"),
        gzip.compress(b">x first\nAC>GT\n>x\tsecond\nACGT\n> nameless\n A C\n"),
        gzip.compress(">é\nACGTÉ\n".encode()),
        b"",
        b"\x1f",
        plain_fasta,
        valid_gzip[:-20],
        valid_gzip[:-8] + bytes(4) + valid_gzip[-4:],
        valid_gzip + bytes(3),
        gzip.compress(b""),
        gzip.compress(b"\n" + plain_fasta),
    ]
    mutated_sequence = random_bases(rng, 1200)
    while len(bodies) < len(SAMPLES) - 3:
        mutated_sequence = mutate_bases(
            rng, mutated_sequence, rng.choice([1, 2, 3, 6, 9])
        )
        bodies.append(make_gzipped_fasta(mutated_sequence[: rng.randint(1150, 1200)]))
    files = {f"{sample}.fa.gz": body for sample, body in zip(SAMPLES, bodies)}
    edge_case_names = (
        "samx1.fa.gz",
        "sam.fa.gz",
        "SAMX1 .fa.gz",
        "SAMXé+%20.fa.gz",
        "SAMP1.fa.gz",
        "ERR1.fa.gz",
    )
    files |= {
        name: make_gzipped_fasta(random_bases(rng, 300)) for name in edge_case_names
    }
    return files | {
        "SAMX39.fa.gz.tmp": valid_gzip,
        "SAMX38.FA.GZ": valid_gzip,
        "notes.txt": b"text",
    }


def _local_files(
    rng: random.Random, remote_files: dict[str, bytes]
) -> tuple[dict[str, bytes], list[tuple]]:
    files = {"md5_SAMP1.sh": b"true", "SAMX37.fa.gz": make_gzipped_fasta("ACGT")}
    registry = []
    for name, body in remote_files.items():
        digest = hashlib.md5(body).hexdigest()
        if rng.random() < 0.6:
            files[name] = rng.choice([body, body, body, b"", body[:10]])
        if rng.random() < 0.6:
            sidecar_contents = [
                f"{digest}\n",
                f"\v {digest.upper()}\r\n",
                "",
                f"{digest}  {name}\n",
            ]
            files[f"{name}.md5"] = rng.choice(sidecar_contents).encode()
        if rng.random() < 0.6 and name.endswith(".fa.gz"):
            path = rng.choice([f"outputs/genomes/{name}"] * 2 + [f"old/{name}", None])
            recorded_digest = rng.choice(
                [digest, digest, digest.upper(), "", None, "stale"]
            )
            registry.append((name.removesuffix(".fa.gz"), path, recorded_digest))
    return files | {"SAMP1.fa.gz": b"", "SAMP1.fa.gz.md5": b"x\n"}, registry
