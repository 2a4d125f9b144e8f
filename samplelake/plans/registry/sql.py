"""DuckDB SQL equivalents of the registry queries."""

from samplelake.plans.catalogue.sql import EXCLUDED_SPECIES_LIST
from samplelake.plans.metadata.sql import (
    ASSEMBLED_SAMPLES,
    IS_HIGH_QUALITY,
    SAMPLE_SPECIES,
    IS_VALID_ID,
)

_GENOME_FILES_TEMPLATE = """
SELECT file_name[:-7] AS sample_accession, octet_length(body) AS size_bytes, md5(body) AS md5
FROM {folder} WHERE ends_with(file_name, '.fa.gz')
"""
_UPSERT_TEMPLATE = """
WITH updates AS ({updates}) FROM updates UNION ALL FROM genomes ANTI JOIN updates USING (sample_accession)
"""

FILE_CHECKSUMS = _GENOME_FILES_TEMPLATE.format(folder="remote_files")
NON_EMPTY_REMOTE_FILES = f"{FILE_CHECKSUMS} AND size_bytes > 0"
FILE_PATH_EXPR = "'outputs/genomes/' || sample_accession || '.fa.gz'"

_LOCAL_FILES = _GENOME_FILES_TEMPLATE.format(folder="local_files")
_NON_EMPTY_LOCAL_FILES = f"{_LOCAL_FILES} AND size_bytes > 0"
_REQUESTED_SAMPLES = (
    f"SELECT DISTINCT sample_accession FROM requests WHERE {IS_VALID_ID}"
)
_URL_EXPR = "'https://genomes.example/' || sample_accession || '.fa.gz'"

SIDECAR_DIGESTS = r"""
SELECT file_name[:-11] AS sample_accession, regexp_replace(decode(body), '^[\s\v]+|[\s\v]+$', '', 'g') AS md5
FROM local_files WHERE ends_with(file_name, '.fa.gz.md5')
"""

VALIDATED_REQUESTS = (
    f"SELECT seq, sample_accession, {IS_VALID_ID} AS valid FROM requests"
)
DOWNLOAD_MANIFEST = f"SELECT sample_accession, {_URL_EXPR} AS url, {FILE_PATH_EXPR} AS file_path FROM ({_REQUESTED_SAMPLES})"
PENDING_DOWNLOADS = f"FROM ({_REQUESTED_SAMPLES}) ANTI JOIN ({_NON_EMPTY_LOCAL_FILES}) USING (sample_accession)"

REQUESTS_WITH_CHECKSUMS = f"""
SELECT seq, sample_accession, md5 FROM requests LEFT JOIN ({SIDECAR_DIGESTS}) USING (sample_accession)
WHERE {IS_VALID_ID}
"""

REGISTRY_AFTER_UPSERT = _UPSERT_TEMPLATE.format(
    updates=f"SELECT DISTINCT sample_accession, {FILE_PATH_EXPR} AS file_path, md5 FROM ({REQUESTS_WITH_CHECKSUMS})"
)

REGISTRY_AFTER_FETCH = _UPSERT_TEMPLATE.format(updates=f"""
    SELECT sample_accession, {FILE_PATH_EXPR} AS file_path, coalesce(l.md5, r.md5) AS md5
    FROM ({_REQUESTED_SAMPLES}) LEFT JOIN ({_NON_EMPTY_LOCAL_FILES}) l USING (sample_accession)
    LEFT JOIN ({NON_EMPTY_REMOTE_FILES}) r USING (sample_accession) WHERE coalesce(l.md5, r.md5) IS NOT NULL
    """)

REGISTRY_AFTER_SIDECAR_IMPORT = _UPSERT_TEMPLATE.format(updates=f"""
    SELECT sample_accession, {FILE_PATH_EXPR} AS file_path, sidecar.md5
    FROM ({_REQUESTED_SAMPLES}) JOIN ({_NON_EMPTY_LOCAL_FILES}) USING (sample_accession)
    LEFT JOIN ({SIDECAR_DIGESTS}) sidecar USING (sample_accession)
    """)

DOWNLOAD_PLAN = f"""
SELECT seq, sample_accession, CASE WHEN {IS_VALID_ID} THEN {_URL_EXPR} END AS url,
       CASE WHEN {IS_VALID_ID} THEN {FILE_PATH_EXPR} END AS file_path,
       CASE WHEN NOT {IS_VALID_ID} THEN 'reject' WHEN size_bytes > 0 THEN 'keep'
            WHEN seq = min(seq) OVER (PARTITION BY sample_accession) THEN 'fetch' ELSE 'repeat' END AS action
FROM requests LEFT JOIN ({_NON_EMPTY_LOCAL_FILES}) USING (sample_accession)
"""

FETCH_STATUS = f"""
SELECT sample_accession,
       CASE WHEN l.size_bytes > 0 THEN 'present' WHEN r.size_bytes > 0 THEN 'fetched' ELSE 'failed' END AS status,
       coalesce(l.size_bytes, r.size_bytes) AS size_bytes
FROM ({_REQUESTED_SAMPLES}) LEFT JOIN ({_NON_EMPTY_LOCAL_FILES}) l USING (sample_accession)
LEFT JOIN ({NON_EMPTY_REMOTE_FILES}) r USING (sample_accession)
"""

REGISTRY_AUDIT = f"""
SELECT sample_accession, f.md5 AS file_md5,
       CASE WHEN g.sample_accession IS NULL THEN 'unregistered' WHEN f.md5 IS NULL THEN 'missing_file'
            WHEN coalesce(g.md5, '') = '' THEN 'no_digest' WHEN lower(g.md5) != f.md5 THEN 'mismatch'
            WHEN file_path IS DISTINCT FROM {FILE_PATH_EXPR} THEN 'wrong_path' ELSE 'ok' END AS status,
       lower(sidecar.md5) = f.md5 AS sidecar_ok
FROM genomes g FULL JOIN ({_NON_EMPTY_LOCAL_FILES}) f USING (sample_accession)
LEFT JOIN ({SIDECAR_DIGESTS}) sidecar USING (sample_accession)
"""

FOLDER_SYNC = f"""
SELECT sample_accession,
       CASE WHEN r.md5 IS NULL THEN 'no_source' WHEN r.md5 = l.md5 THEN 'kept' ELSE 'replaced' END AS action,
       l.md5 AS old_md5, coalesce(r.md5, l.md5) AS new_md5,
       r.md5 IS NOT NULL AND g.sample_accession IS NOT NULL AND g.md5 IS DISTINCT FROM r.md5 AS registry_changed
FROM ({_LOCAL_FILES}) l LEFT JOIN ({NON_EMPTY_REMOTE_FILES}) r USING (sample_accession)
LEFT JOIN genomes g USING (sample_accession)
"""

REGISTERED_COHORT = f"""
SELECT sample_accession, CASE WHEN md5 IS NULL THEN 'unavailable' ELSE 'registered' END AS status,
       CASE WHEN md5 IS NOT NULL THEN {FILE_PATH_EXPR} END AS file_path, md5
FROM ({ASSEMBLED_SAMPLES})
SEMI JOIN (FROM checkm2 WHERE {IS_HIGH_QUALITY}) USING (sample_accession)
ANTI JOIN (FROM sylph WHERE species IN {EXCLUDED_SPECIES_LIST}) USING (sample_accession)
LEFT JOIN ({NON_EMPTY_REMOTE_FILES}) USING (sample_accession)
WHERE {IS_VALID_ID}
"""

REGISTRY_COVERAGE = f"""
SELECT species, count(*) AS samples, count(g.sample_accession) AS registered,
       count(size_bytes) FILTER (g.sample_accession IS NULL) AS fetchable,
       coalesce(sum(size_bytes) FILTER (g.sample_accession IS NULL), 0)::BIGINT AS fetch_bytes
FROM ({ASSEMBLED_SAMPLES}) LEFT JOIN ({SAMPLE_SPECIES}) USING (sample_accession)
LEFT JOIN genomes g USING (sample_accession) LEFT JOIN ({NON_EMPTY_REMOTE_FILES}) USING (sample_accession)
GROUP BY species
"""

PURGE_LOSSES = f"""
SELECT p.sample_accession,
       (SELECT count(*) FROM run WHERE run.sample_accession = p.sample_accession) AS run_rows,
       (SELECT count(*) FROM genomes WHERE genomes.sample_accession = p.sample_accession) AS registry_rows,
       count(file_name) AS deleted_files, coalesce(sum(octet_length(body)), 0)::BIGINT AS freed_bytes
FROM (SELECT sample_accession, sample_accession || unnest(['.fa.gz', '.fa.gz.md5']) AS name
      FROM (SELECT sample_accession FROM sylph WHERE species IN {EXCLUDED_SPECIES_LIST} AND sample_accession IS NOT NULL
            EXCEPT SELECT sample_accession FROM sylph WHERE species NOT IN {EXCLUDED_SPECIES_LIST})) p
LEFT JOIN local_files ON file_name = name
GROUP BY p.sample_accession
"""
