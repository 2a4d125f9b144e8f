"""DuckDB SQL that produces the expected results of the catalogue queries."""

EXCLUDED_SPECIES_LIST = "('Salmonella diarizonae', 'Sarcina perfringens')"

_WIDE_TABLE_TEMPLATE = """
SELECT a.sample_accession, a.dataset, a.scientific_name, a.asm_filter, a.note AS note_x,
       s.total_length, s.contigs, s.n50, s.note AS note_y,
       c.completeness, c.contamination, c.coding_density, c.dataset AS dataset_checkm2,
       r.run_accession, r.dataset AS dataset_run, r.study_accession, r.platform, r.read_count,
       r.base_count, r.fastq_md5, r.released_at, r.loaded_at,
       y.run_accession AS run_accession_sylph, y.species, y.lineage, y.abundance, y.ani
FROM (FROM assembly WHERE {rows}) a
LEFT JOIN assembly_stats s ON a.sample_accession IS NOT DISTINCT FROM s.sample_accession
LEFT JOIN (FROM checkm2 WHERE {rows}) c ON a.sample_accession IS NOT DISTINCT FROM c.sample_accession
LEFT JOIN (FROM run WHERE {rows}) r ON a.sample_accession IS NOT DISTINCT FROM r.sample_accession
LEFT JOIN sylph y ON a.sample_accession IS NOT DISTINCT FROM y.sample_accession
"""

WIDE_TABLE = _WIDE_TABLE_TEMPLATE.format(rows="true")
PREVIOUS_WIDE_TABLE = _WIDE_TABLE_TEMPLATE.format(rows="dataset IS DISTINCT FROM 'r6'")
CURATED_WIDE_TABLE = f"FROM ({WIDE_TABLE}) WHERE species IS NULL OR species NOT IN {EXCLUDED_SPECIES_LIST}"
CURATED_SPECIES_COUNTS = (
    f"SELECT species, count(*) AS count FROM ({CURATED_WIDE_TABLE}) GROUP BY ALL"
)

RANKED_SPECIES_COUNTS = f"""
SELECT species, count(*) AS count, rank() OVER (ORDER BY count(*) DESC) AS count_rank
FROM ({WIDE_TABLE}) GROUP BY species
"""

TAXON_COUNTS_BY_TABLE = f"""
SELECT table_name, species AS taxon, count(*) AS count
FROM (SELECT 'atb_tables' AS table_name, species FROM ({WIDE_TABLE})
      UNION ALL SELECT 'sylph', species FROM sylph
      UNION ALL SELECT 'scheme_profiles', species FROM scheme_profiles)
GROUP BY ALL
"""

GENUS_COUNTS = f"""
SELECT nullif(regexp_extract(species, '^ *([^ ]*)', 1), '') AS genus, count(*) AS count,
       count(DISTINCT sample_accession) AS samples, count(DISTINCT species) AS species_count
FROM ({WIDE_TABLE}) GROUP BY 1 HAVING count(*) >= 5
"""

ROWS_AND_SAMPLES_PER_SPECIES = f"""
SELECT species, count(*) AS row_count, count(DISTINCT sample_accession) AS samples
FROM ({WIDE_TABLE}) GROUP BY ALL
"""

RARE_SPECIES_LOSSES = f"""
WITH wide AS ({WIDE_TABLE}),
rare AS (SELECT species FROM wide WHERE species IS NOT NULL GROUP BY 1 HAVING count(DISTINCT sample_accession) < 5)
SELECT sample_accession, count(*) AS rows_before, count(rare.species) AS rows_deleted,
       count(*) = count(rare.species) AS sample_lost
FROM wide LEFT JOIN rare ON wide.species = rare.species
GROUP BY 1 HAVING count(rare.species) > 0
"""

CHANGED_SAMPLES = f"""
WITH earlier AS ({PREVIOUS_WIDE_TABLE}), later AS ({WIDE_TABLE}),
tagged AS (
    SELECT sample_accession, 'before' AS kind FROM earlier
    UNION ALL SELECT sample_accession, 'after' FROM later
    UNION ALL SELECT sample_accession, 'added' FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL SELECT sample_accession, 'removed' FROM (FROM earlier EXCEPT ALL FROM later)),
totals AS (
    SELECT sample_accession,
           count(*) FILTER (kind = 'before') AS rows_before, count(*) FILTER (kind = 'after') AS rows_after,
           count(*) FILTER (kind = 'added') AS rows_added, count(*) FILTER (kind = 'removed') AS rows_removed
    FROM tagged GROUP BY 1)
SELECT sample_accession,
       CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'changed' END AS change,
       rows_before, rows_after, rows_added, rows_removed
FROM totals WHERE rows_added > 0 OR rows_removed > 0
"""

EMPTY_RUN_STATS = """
SELECT DISTINCT sample_accession, run_accession, NULL::DOUBLE AS gc_content, NULL::BOOLEAN AS passed_qc,
       NULL::VARCHAR AS mlst_st, NULL::VARCHAR AS mlst_alleles
FROM run
"""

DATA_DICTIONARY = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, (cid + 1)::INTEGER AS ordinal, name AS column_name,
           CASE WHEN type = 'VARCHAR' THEN 'string' ELSE lower(split_part(type, ' ', 1)) END AS data_type,
           (SELECT count(*) FROM {table}) AS row_count, null_count
    FROM pragma_table_info('{table}')
    JOIN (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME name VALUE null_count)
    USING (name)
    """
    for table in ("assembly", "assembly_stats", "checkm2", "run", "sylph", "genomes")
)

ASSEMBLIES_WITH_MEASUREMENTS = """
SELECT a.* EXCLUDE (note), a.note AS note_x, s.total_length, s.contigs, s.n50, s.note AS note_y
FROM assembly a LEFT JOIN assembly_stats s ON a.sample_accession IS NOT DISTINCT FROM s.sample_accession
"""

ASSEMBLIES_WITH_RUNS = """
SELECT a.*, r.run_accession, r.dataset AS dataset_run, r.* EXCLUDE (sample_accession, run_accession, dataset)
FROM assembly a LEFT JOIN run r ON a.sample_accession IS NOT DISTINCT FROM r.sample_accession
"""

SAMPLE_COUNTS_BY_TABLE = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, sample_accession, count(*) AS count FROM {table} GROUP BY ALL"
    for table in ("assembly", "assembly_stats", "checkm2", "run", "sylph")
)

ASSEMBLIES = "SELECT * FROM assembly"
MEASUREMENTS = "SELECT * FROM assembly_stats"
RUNS = "SELECT * FROM run"
DISTINCT_RUNS = "SELECT DISTINCT * FROM run"
RUN_KEYS = "SELECT sample_accession, run_accession FROM run"
DISTINCT_RUN_KEYS = "SELECT DISTINCT sample_accession, run_accession FROM run"
FILTERED_SPECIES_CALLS = f"SELECT * FROM sylph WHERE species IS NULL OR species NOT IN {EXCLUDED_SPECIES_LIST}"
CALLS_PER_SPECIES = "SELECT species, count(*) AS count FROM sylph GROUP BY species"
CALLS_PER_COMMON_SPECIES = f"{CALLS_PER_SPECIES} HAVING count(*) >= 5"
RANKED_CALLS_PER_SPECIES = f"SELECT *, rank() OVER (ORDER BY count DESC) AS count_rank FROM ({CALLS_PER_SPECIES})"
