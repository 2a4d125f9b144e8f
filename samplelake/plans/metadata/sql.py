"""Reference DuckDB SQL for the metadata queries."""

_TABLES = ("assembly", "assembly_stats", "checkm2", "run", "sylph")

IS_VALID_ID = "coalesce(starts_with(lower(sample_accession), 'sam'), false)"
ASSEMBLED_SAMPLES = (
    "SELECT DISTINCT sample_accession FROM assembly WHERE sample_accession IS NOT NULL"
)
IS_HIGH_QUALITY = (
    "completeness >= 90 AND NOT isnan(completeness) AND contamination <= 5"
)

SAMPLE_SPECIES = """
SELECT sample_accession, species FROM sylph
WHERE sample_accession IS NOT NULL AND species IS NOT NULL AND NOT isnan(abundance)
QUALIFY row_number() OVER (PARTITION BY sample_accession ORDER BY abundance DESC, species) = 1
"""

SOURCE_VALIDATION = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, row_count, invalid_rows,
           row_count - invalid_rows - clean_rows AS repeated_rows, clean_rows
    FROM (SELECT count(*) AS row_count, count(*) FILTER (NOT {IS_VALID_ID}) AS invalid_rows,
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} WHERE {IS_VALID_ID})) AS clean_rows
          FROM {table})
    """ for table in _TABLES)

_KEYS_BY_TABLE = " UNION ALL ".join(
    f"SELECT sample_accession, '{table}' AS source FROM {table}" for table in _TABLES
)

JOIN_COVERAGE = f"""
WITH counts AS (
    SELECT sample_accession, count(*) FILTER (source = 'assembly') AS assembly_rows,
           count(*) FILTER (source = 'assembly_stats') AS stats_rows,
           count(*) FILTER (source = 'checkm2') AS checkm2_rows,
           count(*) FILTER (source = 'run') AS run_rows, count(*) FILTER (source = 'sylph') AS sylph_rows
    FROM ({_KEYS_BY_TABLE}) GROUP BY 1)
SELECT *,
       assembly_rows * greatest(stats_rows, 1) * greatest(checkm2_rows, 1) * greatest(run_rows, 1)
           * greatest(sylph_rows, 1) AS wide_rows,
       CASE WHEN assembly_rows = 0 THEN 'dropped' WHEN wide_rows > 1 THEN 'multiplied'
            ELSE 'incomplete' END AS finding,
       CASE WHEN assembly_rows = 0 THEN
           (SELECT min(a.sample_accession) FROM assembly a
            WHERE lower(trim(a.sample_accession, ' ')) = lower(trim(counts.sample_accession, ' ')))
       END AS likely_key
FROM counts WHERE [assembly_rows, stats_rows, checkm2_rows, run_rows, sylph_rows] != [1, 1, 1, 1, 1]
"""

CONFLICTING_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, sample_accession, '{column}' AS column_name,
           count(DISTINCT [{column}]) AS distinct_values, count(*) AS row_count
    FROM {table} WHERE sample_accession IS NOT NULL GROUP BY sample_accession HAVING distinct_values > 1
    """
    for table, columns in {
        "assembly": ("dataset", "scientific_name", "asm_filter", "note"),
        "assembly_stats": ("total_length", "contigs", "n50", "note"),
        "checkm2": ("completeness", "contamination", "coding_density", "dataset"),
    }.items()
    for column in columns
)

LINKED_SAMPLES = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.sample_accession AS source, b.sample_accession AS target
    FROM run a JOIN run b ON a.run_accession = b.run_accession
    WHERE a.run_accession != '' AND a.sample_accession != b.sample_accession
    UNION
    SELECT a.sample_accession, b.sample_accession
    FROM run a JOIN run b ON lower(a.fastq_md5) = lower(b.fastq_md5)
    WHERE lower(a.fastq_md5) NOT IN ('', md5('')) AND a.sample_accession != b.sample_accession),
reach(origin, target) AS (
    SELECT source, source FROM links GROUP BY source HAVING source < min(target)
    UNION
    SELECT origin, links.target FROM reach JOIN links ON reach.target = links.source WHERE origin < links.target)
SELECT target AS sample_accession, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY target
"""

SAMPLE_SUMMARY = f"""
WITH sizes AS (
    FROM assembly_stats
    QUALIFY row_number() OVER (PARTITION BY sample_accession ORDER BY n50 DESC, total_length DESC) = 1),
scores AS (
    FROM (SELECT sample_accession, dataset, if(isnan(completeness), NULL, completeness) AS completeness,
                 if(isnan(contamination), NULL, contamination) AS contamination FROM checkm2)
    QUALIFY row_number() OVER (PARTITION BY sample_accession
                               ORDER BY dataset DESC, completeness DESC, contamination) = 1),
runs AS (SELECT sample_accession, count(DISTINCT run_accession) AS runs FROM run GROUP BY 1)
SELECT sample_accession, a.dataset, total_length, n50, completeness, contamination,
       coalesce(runs.runs, 0) AS runs, species
FROM (SELECT sample_accession, max(dataset) AS dataset FROM assembly GROUP BY 1) a
LEFT JOIN sizes USING (sample_accession) LEFT JOIN scores USING (sample_accession)
LEFT JOIN runs USING (sample_accession) LEFT JOIN ({SAMPLE_SPECIES}) USING (sample_accession)
WHERE sample_accession IS NOT NULL
"""

RUN_SPECIES = """
SELECT r.sample_accession, r.run_accession, listings, first_loaded_at, count(DISTINCT species) AS species_count,
       first(species ORDER BY abundance DESC, species) FILTER (NOT isnan(abundance)) AS top_species,
       max(abundance) FILTER (NOT isnan(abundance)) AS top_abundance
FROM (SELECT sample_accession, run_accession, count(*) AS listings, min(loaded_at) AS first_loaded_at
      FROM run GROUP BY ALL) r
LEFT JOIN (FROM sylph WHERE species IS NOT NULL) y
  ON r.sample_accession IS NOT DISTINCT FROM y.sample_accession
 AND r.run_accession IS NOT DISTINCT FROM y.run_accession
GROUP BY ALL
"""

SEQUENCING_DEPTH = """
WITH runs AS (
    SELECT sample_accession, max(base_count) AS bases FROM run
    WHERE sample_accession IS NOT NULL AND run_accession IS NOT NULL GROUP BY sample_accession, run_accession)
SELECT *, CASE WHEN total_length > 0 THEN total_bases / total_length END AS depth
FROM (SELECT sample_accession, count(*) AS runs, sum(bases)::BIGINT AS total_bases FROM runs GROUP BY 1)
LEFT JOIN (SELECT sample_accession, max(total_length) AS total_length FROM assembly_stats GROUP BY 1)
USING (sample_accession)
"""

NAME_VARIANTS = """
SELECT *, first(species) OVER (PARTITION BY folded ORDER BY row_count DESC, species) AS preferred,
       folded IN ('salmonella diarizonae', 'sarcina perfringens')
           AND species NOT IN ('Salmonella diarizonae', 'Sarcina perfringens') AS escapes_exclusion
FROM (SELECT species, trim(regexp_replace(lower(species), '[ _]+', ' ', 'g'), ' ') AS folded,
             count(*) AS row_count
      FROM sylph WHERE species IS NOT NULL GROUP BY species)
QUALIFY count(*) OVER (PARTITION BY folded) > 1
"""

TAXON_RANK_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{level}' AS taxon_level, nullif({taxon_expr}, '') AS taxon, count(*) AS row_count,
           count(DISTINCT run_accession) AS runs, count(DISTINCT sample_accession) AS samples
    FROM sylph GROUP BY 2
    """
    for level, taxon_expr in {
        "phylum": "string_split(lineage, ';')[1]",
        "class": "string_split(lineage, ';')[2]",
        "order": "string_split(lineage, ';')[3]",
        "family": "string_split(lineage, ';')[4]",
        "genus": "string_split(lineage, ';')[5]",
        "species": "species",
    }.items()
)

MONTHLY_GROWTH = f"""
SELECT species, month, count(*) AS new_samples,
       (sum(count(*)) OVER (PARTITION BY species ORDER BY month))::BIGINT AS total_samples
FROM (SELECT sample_accession, date_trunc('month', make_timestamp(epoch_us(min(released_at))))::DATE AS month
      FROM run WHERE sample_accession IS NOT NULL AND released_at IS NOT NULL GROUP BY 1)
LEFT JOIN ({SAMPLE_SPECIES}) USING (sample_accession)
GROUP BY species, month
"""

MIXED_RUNS = """
WITH calls AS (
    SELECT sample_accession, run_accession, species, max(abundance) AS abundance FROM sylph
    WHERE sample_accession IS NOT NULL AND run_accession IS NOT NULL AND species IS NOT NULL
      AND abundance >= 5 AND NOT isnan(abundance)
    GROUP BY ALL),
ranked AS (
    SELECT sample_accession, run_accession, list(species ORDER BY abundance DESC, species) AS names,
           list(abundance ORDER BY abundance DESC) AS shares
    FROM calls GROUP BY ALL HAVING count(*) > 1)
SELECT sample_accession, run_accession, len(names) AS species_count, names[1] AS main_species,
       names[2] AS second_species, shares[2] AS second_abundance,
       split_part(names[1], ' ', 1) = split_part(names[2], ' ', 1) AS same_genus
FROM ranked
"""

DECLARED_VS_OBSERVED = f"""
SELECT sample_accession, scientific_name, species,
       CASE WHEN declared[1] IS NULL OR observed[1] IS NULL THEN 'unknown'
            WHEN declared[1] != observed[1] THEN 'different'
            WHEN declared[2] = observed[2] THEN 'same_species' ELSE 'same_genus' END AS verdict
FROM (SELECT DISTINCT sample_accession, scientific_name, species,
             regexp_extract_all(lower(scientific_name), '[^ ]+') AS declared,
             regexp_extract_all(lower(species), '[^ ]+') AS observed
      FROM assembly LEFT JOIN ({SAMPLE_SPECIES}) USING (sample_accession) WHERE sample_accession IS NOT NULL)
"""

SPECIES_COOCCURRENCE = """
WITH found AS (
    SELECT *, count(*) OVER (PARTITION BY species) AS samples
    FROM (SELECT DISTINCT sample_accession, species FROM sylph
          WHERE sample_accession IS NOT NULL AND species IS NOT NULL))
SELECT a.species AS species_a, b.species AS species_b, count(*) AS samples_both,
       a.samples AS samples_a, b.samples AS samples_b,
       count(*) * (SELECT count(DISTINCT sample_accession) FROM found) / (a.samples * b.samples) AS lift
FROM found a JOIN found b ON a.sample_accession = b.sample_accession AND a.species < b.species
GROUP BY a.species, b.species, a.samples, b.samples HAVING count(*) >= 2
"""

QC_VERDICTS = f"""
WITH worst AS (
    SELECT *, concat_ws(',', CASE WHEN completeness < 90 THEN 'completeness' END,
                        CASE WHEN contamination > 5 THEN 'contamination' END,
                        CASE WHEN contigs > 2000 THEN 'contigs' END,
                        CASE WHEN n50 < 5000 THEN 'n50' END) AS failed_rules
    FROM ({ASSEMBLED_SAMPLES})
    LEFT JOIN (SELECT sample_accession, min(if(isnan(completeness), NULL, completeness)) AS completeness,
                      max(if(isnan(contamination), NULL, contamination)) AS contamination FROM checkm2 GROUP BY 1)
    USING (sample_accession)
    LEFT JOIN (SELECT sample_accession, max(contigs) AS contigs, min(n50) AS n50 FROM assembly_stats GROUP BY 1)
    USING (sample_accession))
SELECT sample_accession,
       CASE WHEN failed_rules != '' THEN false
            WHEN completeness + contamination + contigs + n50 IS NOT NULL THEN true END AS passed_qc,
       failed_rules
FROM worst
"""

BEST_GENOMES = f"""
WITH best AS (
    FROM checkm2 WHERE NOT isnan(completeness) AND NOT isnan(contamination)
    QUALIFY row_number() OVER (PARTITION BY sample_accession ORDER BY completeness DESC, contamination) = 1)
SELECT species,
       (row_number() OVER (PARTITION BY species
                           ORDER BY completeness DESC, contamination, sample_accession))::INTEGER AS position,
       sample_accession, completeness, contamination
FROM best JOIN ({ASSEMBLED_SAMPLES}) USING (sample_accession) JOIN ({SAMPLE_SPECIES}) USING (sample_accession)
QUALIFY position <= 10
"""

SIZE_OUTLIERS = f"""
WITH centred AS (
    SELECT sample_accession, species, total_length,
           median(total_length::DOUBLE) OVER (PARTITION BY species) AS median_length
    FROM (SELECT sample_accession, max(total_length) AS total_length FROM assembly_stats
          WHERE total_length > 0 GROUP BY 1)
    JOIN ({SAMPLE_SPECIES}) USING (sample_accession)
    QUALIFY count(*) OVER (PARTITION BY species) >= 10)
SELECT *, median(abs(total_length - median_length)) OVER (PARTITION BY species) AS mad
FROM centred QUALIFY abs(total_length - median_length) > 5 * mad
"""

STUDY_QUALITY = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY study_accession, species)
              / count(species) OVER (PARTITION BY study_accession) AS share
    FROM (SELECT DISTINCT study_accession, sample_accession FROM run
          WHERE study_accession IS NOT NULL AND sample_accession IS NOT NULL)
    LEFT JOIN (SELECT sample_accession, max(CASE WHEN {IS_HIGH_QUALITY} THEN 1 ELSE 0 END) AS good
               FROM checkm2 GROUP BY 1) USING (sample_accession)
    LEFT JOIN ({SAMPLE_SPECIES}) USING (sample_accession))
SELECT study_accession, count(*) AS samples, count(good) AS scored, avg(good) AS high_quality_share,
       count(DISTINCT species) AS species_count,
       0 - avg(CASE WHEN species IS NOT NULL THEN ln(share) END) AS diversity
FROM members GROUP BY 1
"""

RELEASE_SUMMARY = f"""
WITH samples AS (
    SELECT *, min(dataset) OVER (PARTITION BY species) AS debut
    FROM (SELECT sample_accession, min(dataset) AS dataset FROM assembly WHERE dataset IS NOT NULL GROUP BY 1)
    JOIN ({QC_VERDICTS}) USING (sample_accession) LEFT JOIN ({SAMPLE_SPECIES}) USING (sample_accession))
SELECT dataset, count(*) AS new_samples, count(*) FILTER (samples.passed_qc) AS passed_qc,
       count(*) FILTER (NOT samples.passed_qc) AS failed_qc, count(DISTINCT species) AS species_count,
       count(DISTINCT species) FILTER (dataset = debut) AS new_species
FROM samples GROUP BY dataset
"""

EXACT_SPECIES_SAMPLES = """
SELECT species, dataset, count(DISTINCT sample_accession) AS samples
FROM assembly JOIN sylph USING (sample_accession) WHERE dataset IS NOT NULL AND species IS NOT NULL
GROUP BY GROUPING SETS ((species, dataset), (species))
"""

SORTED_METRICS = f"""
SELECT species, metric, list(value ORDER BY value) AS sorted_values
FROM (UNPIVOT assembly_stats ON total_length, contigs, n50 INTO NAME metric VALUE value)
JOIN ({SAMPLE_SPECIES}) USING (sample_accession) GROUP BY ALL
"""
