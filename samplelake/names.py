"""Names and defaults shared by all jobs."""

SAMPLE = "sample_accession"
RUN = "run_accession"
RUN_KEY = (SAMPLE, RUN)

# Metadata tables of a release, in join order.
SOURCE_TABLES = ("assembly", "assembly_stats", "checkm2", "run", "sylph")

# Persisted tables maintained by the jobs.
WIDE_TABLE = "atb_tables"
RUN_STATS_TABLE = "nf_stats"
REGISTRY_TABLE = "genomes"
ALLELES_TABLE = "scheme_alleles"
PROFILES_TABLE = "scheme_profiles"

RUN_STATS_SCHEMA = (
    "sample_accession string, run_accession string, gc_content double, passed_qc boolean, "
    "mlst_st string, mlst_alleles string"
)
REGISTRY_SCHEMA = "sample_accession string, file_path string, md5 string"

# Species excluded by default during curation.
EXCLUDED_SPECIES = ("Salmonella diarizonae", "Sarcina perfringens")

GENOME_SUFFIX = ".fa.gz"
SIDECAR_SUFFIX = ".md5"
GENOME_FOLDER = "outputs/genomes"
