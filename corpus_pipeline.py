"""Turn a snapshot's documents into tokenized training text.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the snapshot containing the labels and the
benchmark, and processes the full output of the previous stage. Every stage except the last preserves the
columns of ``docs``. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from samplelake.llm import bpe
from samplelake.llm.corpus import stage, utf8_bytes
from samplelake.llm.decontamination import drop_contaminated
from samplelake.llm.passages import remove_repeated_passages
from samplelake.llm.queries import toxicity_model
from samplelake.llm.simhash import drop_near_duplicates
from samplelake.llm.toxicity import drop_toxic
from samplelake.sources.snapshot import read_table


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the snapshot's labels. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that duplicate earlier ones, update ``n_chars``, and drop rows left without any words.

    Rows with no removed passages are returned unchanged, even if their text is null or blank.
    """
    row_without_text = struct("*").withField("text", lit("")).alias("row")
    deduplicated_df = remove_repeated_passages(
        docs.select("doc_id", "text", row_without_text)
    )
    is_modified = size("removed_spans") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_modified, text_length).otherwise(col("row.n_chars"))
        )
    return (
        deduplicated_df.filter(~is_modified | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share an n-gram with the snapshot's benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded``, a flag for whether the ids decode to the original text.

    Null text produces no tokens. Existing columns with these three names are overwritten.
    """
    round_trip_df = bpe.round_trip(docs, bpe.load_vocabulary())
    return round_trip_df.withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "decoded": col("decoded") == utf8_bytes(),
        }
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", remove_contaminated_documents),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
