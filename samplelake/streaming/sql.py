"""DuckDB reference SQL for the final output tables of the streaming queries."""

from samplelake.plans.catalogue.sql import WIDE_TABLE
from samplelake.plans.metadata.sql import IS_VALID_ID
from samplelake.plans.registry.sql import NON_EMPTY_REMOTE_FILES, FILE_PATH_EXPR

FINAL_SPECIES_COUNTS = (
    f"SELECT species, count(*) AS count FROM ({WIDE_TABLE}) GROUP BY species"
)

UNPROCESSED_RUNS = """
SELECT DISTINCT sample_accession, run_accession,
       EXISTS (FROM run_results d WHERE d.sample_accession = run.sample_accession) AS sample_has_results
FROM run ANTI JOIN run_results USING (sample_accession, run_accession)
WHERE platform IN ('SHORT_PAIRED', 'SHORT_SINGLE') AND sample_accession IS NOT NULL AND run_accession IS NOT NULL
"""

RUN_INTAKE = """
SELECT make_timestamp(epoch_us(released_at))::DATE AS release_day, platform, count(*) AS listings,
       coalesce(sum(base_count), 0)::BIGINT AS total_bases,
       count(*) FILTER (loaded_at > released_at + INTERVAL 168 HOURS) AS late_listings
FROM (SELECT DISTINCT * FROM run WHERE released_at IS NOT NULL) GROUP BY ALL
"""

LATEST_RESULTS = """
SELECT sample_accession, run_accession, result_id, gc_content, passed_qc, scheme, mlst_alleles, finished_at
FROM run_results WHERE sample_accession IS NOT NULL AND run_accession IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sample_accession, run_accession
                           ORDER BY finished_at DESC NULLS LAST, result_id DESC) = 1
"""

RESULT_TURNAROUND = """
SELECT DISTINCT result_id, loaded_at, sample_accession, run_accession,
       (epoch_us(finished_at) - epoch_us(loaded_at)) // 1000000 AS wait_seconds
FROM run JOIN run_results USING (sample_accession, run_accession)
WHERE finished_at BETWEEN loaded_at AND loaded_at + INTERVAL 720 HOURS
"""

REQUESTED_GENOMES = f"""
SELECT sample_accession, {FILE_PATH_EXPR} AS file_path, md5, count(*) AS request_count, max(seq) AS last_seq,
       first(requested_at ORDER BY seq DESC) AS last_requested_at
FROM requests JOIN ({NON_EMPTY_REMOTE_FILES}) USING (sample_accession) WHERE {IS_VALID_ID} GROUP BY ALL
"""
