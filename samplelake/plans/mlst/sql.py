"""Reference DuckDB SQL for the queries on delivered allele profiles."""

_IS_COMPLETE_PROFILE = (
    "scheme IS NOT NULL AND regexp_full_match(mlst_alleles, '[0-9]+(,[0-9]+){6}')"
)

_SEQUENCE_TYPES = """
SELECT scheme, array_to_string(alleles, ',') AS mlst_alleles, min(st) AS st FROM scheme_profiles GROUP BY ALL
"""

_ORDER_BY_LATEST = "ORDER BY finished_at DESC NULLS LAST, result_id DESC"

MERGED_RUN_STATS = f"""
SELECT sample_accession, run_accession, gc_content, passed_qc, st::VARCHAR AS mlst_st, mlst_alleles
FROM (SELECT r.sample_accession, r.run_accession,
             first(gc_content {_ORDER_BY_LATEST}) FILTER (gc_content IS NOT NULL) AS gc_content,
             first(passed_qc {_ORDER_BY_LATEST}) FILTER (passed_qc IS NOT NULL) AS passed_qc,
             first(mlst_alleles {_ORDER_BY_LATEST}) FILTER (mlst_alleles IS NOT NULL) AS mlst_alleles,
             first(scheme {_ORDER_BY_LATEST}) FILTER (mlst_alleles IS NOT NULL) AS scheme
      FROM (SELECT DISTINCT sample_accession, run_accession FROM run) r
      LEFT JOIN run_results d ON r.sample_accession IS NOT DISTINCT FROM d.sample_accession
                             AND r.run_accession IS NOT DISTINCT FROM d.run_accession
      GROUP BY ALL)
LEFT JOIN ({_SEQUENCE_TYPES}) USING (scheme, mlst_alleles)
"""

_LATEST_PROFILES = f"""
FROM run_results WHERE sample_accession IS NOT NULL AND {_IS_COMPLETE_PROFILE}
QUALIFY row_number() OVER (PARTITION BY sample_accession {_ORDER_BY_LATEST}) = 1
"""

LOCUS_DIVERSITY = f"""
WITH calls AS (
    SELECT *, count(*) OVER (PARTITION BY scheme, locus, allele) AS alike,
           count(*) OVER (PARTITION BY scheme, locus) AS total
    FROM (SELECT scheme, unnest(range(1, 8))::INTEGER AS locus, unnest(string_split(mlst_alleles, ',')) AS allele
          FROM ({_LATEST_PROFILES})))
SELECT scheme, locus, count(*) AS samples, count(DISTINCT allele) AS alleles,
       first(allele ORDER BY alike DESC, allele) AS commonest_allele,
       sum(total - alike) / nullif(sum(total - 1), 0) AS diversity
FROM calls GROUP BY scheme, locus
"""

SEQUENCE_TYPE_FREQUENCIES = f"""
WITH latest AS ({_LATEST_PROFILES})
SELECT scheme, mlst_alleles, st, count(*) AS samples, count(*) / sum(count(*)) OVER (PARTITION BY scheme) AS share
FROM latest LEFT JOIN ({_SEQUENCE_TYPES}) USING (scheme, mlst_alleles) GROUP BY scheme, mlst_alleles, st
"""

DISCORDANT_SAMPLES = f"""
WITH typed AS (SELECT DISTINCT * FROM run_results WHERE sample_accession IS NOT NULL AND {_IS_COMPLETE_PROFILE}),
votes AS (
    SELECT sample_accession, scheme, locus, allele, count(*) AS votes, max(result_id) AS latest
    FROM (SELECT *, unnest(range(7)) AS locus, unnest(string_split(mlst_alleles, ',')) AS allele FROM typed)
    GROUP BY ALL),
loci AS (
    SELECT sample_accession, scheme, locus, count(*) AS alleles,
           first(allele ORDER BY votes DESC, latest DESC) AS winner
    FROM votes GROUP BY ALL)
FROM (SELECT sample_accession, scheme, count(*) AS deliveries, count(DISTINCT mlst_alleles) AS profiles
      FROM typed GROUP BY ALL HAVING profiles > 1)
JOIN (SELECT sample_accession, scheme, (count(*) FILTER (alleles > 1))::INTEGER AS differing_loci,
             string_agg(winner, ',' ORDER BY locus) AS consensus
      FROM loci GROUP BY ALL) USING (sample_accession, scheme)
"""
