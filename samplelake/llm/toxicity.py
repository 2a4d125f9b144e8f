"""Score toxicity from the clauses matched by a weighted finite-state grammar.

The grammar is fixed; see ``grammar``. Training learns three things from labelled documents: additional insult
stems (word prefixes that are far more frequent in toxic documents), an allowlist of harmless words that share
those prefixes, and logistic regression coefficients that map the matched weight to a score.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exp,
    explode,
    expr,
    length,
    lit,
    log1p,
    struct,
    xxhash64,
)

from samplelake.llm.arrays import TokenizedTexts, hashed
from samplelake.llm.corpus import (
    document_key,
    map_batches,
    stage,
    utf8_bytes,
    make_scalar_udf,
    with_struct_fields,
)
from samplelake.llm.grammar import WORD_TO_SYMBOL, ClauseScorer, tokenize

TOXICITY_THRESHOLD = 0.7

# A stem is learned if its rate in toxic documents exceeds RATE_RATIO times its rate in clean ones, with a
# log-likelihood ratio of at least MIN_EVIDENCE. Only the top MAX_STEMS are considered, which bounds model size.
STEM_LENGTHS = (3, 12)
RATE_RATIO = 4.0
MIN_EVIDENCE = 12.0
MAX_STEMS = 5_000

# A word with a learned stem is allowlisted if it does not exceed RATE_RATIO itself and occurs in at least
# MIN_CLEAN_USES clean documents, so a single mislabelled document cannot allowlist it. A model keeps the
# MAX_HARMLESS_WORDS most frequent ones.
MIN_CLEAN_USES = 2
MAX_HARMLESS_WORDS = 50_000

# MinHash signature length. Examples that share any value are near-duplicates, and only the first is trained on.
NUM_DEDUP_HASHES = 4

# Strength of the L2 regularization towards the default coefficients.
L2_PENALTY = 0.05

MATCHES_SCHEMA = "n_tokens long, n_clauses long, weight double, worst_weight double, worst_clause string"


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted insult stems, logistic coefficients for ``_feature_columns``, and an allowlist of harmless words.

    The default model uses only the grammar's built-in vocabulary, and flags a short text with one targeted insult.
    """

    stems: dict[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = (-5.0, 2.0, 2.0)
    harmless: frozenset[str] = frozenset()


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``matches``, a struct with the total clause weight and the top-weighted clause.

    Only ``text`` is read, and it is never truncated. A null or empty text gets the same score as any other text
    with no matches. Rows are scored independently, and other columns are preserved unless an output column
    overwrites them.
    """
    matched = _with_matches(documents, model)
    logit = sum(
        coefficient * feature
        for coefficient, feature in zip(model.coefficients, _feature_columns())
    )
    return matched.withColumn("score", 1 / (1 + exp(-logit)))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``documents`` that score below ``threshold``, unchanged."""
    rows = documents.select("text", struct("*").alias("row"))
    return score_toxicity(rows, model).filter(col("score") < threshold).select("row.*")


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents, sampled by a hash of their id.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Null ids and labels are skipped, and an id with
    conflicting labels is treated as toxic. Returns the default model unless both classes are present.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) > 0 AS toxic"))
    )
    sampled = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = _deduplicate_examples(
        documents.select("doc_id", "text").join(broadcast(sampled), "doc_id"),
        max_examples,
    )
    if examples.select("toxic").distinct().count() < 2:
        return ToxicityModel()
    model = _learn_lexicon(examples)
    rows = (
        _with_matches(examples, model)
        .select(col("toxic").cast("double"), *_feature_columns())
        .collect()
    )
    rows = np.array(sorted(map(tuple, rows)))
    return replace(model, coefficients=_fit_logistic(rows[:, 1:], rows[:, 0]))


def _with_matches(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    scorer = ClauseScorer(model.stems, model.harmless)
    match_udf = make_scalar_udf(
        documents.sparkSession, partial(_match_text, scorer), MATCHES_SCHEMA
    )
    return documents.withColumn("matches", match_udf(utf8_bytes()))


def _match_text(scorer: ClauseScorer, text: bytes) -> tuple:
    tokens = tokenize(text)
    clauses = list(scorer.clauses(tokens))
    max_weight, start, stop = max(
        clauses, key=lambda clause: clause[0], default=(0.0, 0, 0)
    )
    return (
        len(tokens),
        len(clauses),
        sum(clause[0] for clause in clauses),
        max_weight,
        " ".join(tokens[start:stop]),
    )


def _feature_columns() -> list[Column]:
    """Return the intercept, the log matched weight, and the log weight per 100 tokens (smoothed for short texts)."""
    weight = col("matches.weight")
    return [
        lit(1.0),
        log1p(weight),
        log1p(100 * weight / (col("matches.n_tokens") + 20)),
    ]


def _deduplicate_examples(examples: DataFrame, limit: int) -> DataFrame:
    """Drop near-duplicate examples, so that the words of a heavily duplicated text are not all learned as insults."""

    def compute_minhash(text: bytes) -> tuple[list[int]]:
        words = TokenizedTexts([text])
        shingles = words.shingles(max(1, min(5, len(words.hashes))))
        return (
            [
                hashed([shingles], seed).view(np.int64).min(initial=2**63 - 1)
                for seed in range(NUM_DEDUP_HASHES)
            ],
        )

    minhash_udf = make_scalar_udf(
        examples.sparkSession, compute_minhash, "sketch array<long>"
    )
    examples = stage(
        with_struct_fields(
            examples.withColumn("key", document_key()), minhash_udf(utf8_bytes())
        )
    )
    minhashes = (
        examples.select("key", "toxic", "sketch")
        .distinct()
        .orderBy(xxhash64("key"))
        .limit(limit)
    )
    minhashes = minhashes.select("key", "toxic", explode("sketch").alias("mark"))
    minhashes = minhashes.withColumn(
        "first", F.min("key").over(Window.partitionBy("toxic", "mark"))
    )
    canonical_keys = (
        minhashes.groupBy("key")
        .agg(expr("every(key = first) AS original"))
        .filter("original")
    )
    return stage(
        examples.join(broadcast(canonical_keys), "key", "left_semi")
        .select("toxic", "text")
        .distinct()
    )


def _learn_lexicon(examples: DataFrame) -> ToxicityModel:
    """Learn insult stems and harmless words from ``examples`` and return a model with the default coefficients."""

    def count_words(labels: list[bool], texts: list[bytes]) -> Iterator[list]:
        counts_by_label = {False: Counter(), True: Counter()}
        for toxic, text in zip(labels, texts):
            counts_by_label[toxic].update(
                set(tokenize(text)).difference(WORD_TO_SYMBOL)
            )
        for toxic, counts in counts_by_label.items():
            yield [[toxic] * len(counts), list(counts), list(counts.values())]

    word_counts = map_batches(
        examples.select("toxic", utf8_bytes()),
        count_words,
        "toxic boolean, word string, uses long",
    )
    aggregations = [
        expr("sum(if(toxic, uses, 0)) AS in_toxic"),
        expr("sum(if(toxic, 0, uses)) AS in_clean"),
    ]
    word_counts = stage(word_counts.groupBy("word").agg(*aggregations))
    toxic_total, clean_total = word_counts.agg(
        F.sum("in_toxic"), F.sum("in_clean")
    ).first()
    if not toxic_total or not clean_total:
        return ToxicityModel()

    min_length, max_length = STEM_LENGTHS
    stems_sql = f"transform(sequence({min_length}, least(length(word) + 1, {max_length})), size -> left(word || ' ', size))"
    stemmed = word_counts.filter(length("word") >= min_length).withColumn(
        "stem", explode(expr(stems_sql))
    )
    count_ratio_threshold = RATE_RATIO * toxic_total / clean_total
    candidates = (
        stemmed.groupBy("stem")
        .agg(F.sum("in_toxic").alias("seen"), F.sum("in_clean").alias("elsewhere"))
        .withColumn("allowed", (col("elsewhere") + 1) * count_ratio_threshold)
        .filter("seen > allowed")
        .selectExpr(
            "stem",
            "1 - allowed / seen AS weight",
            "seen * ln(seen / allowed) - seen + allowed AS evidence",
        )
        .filter(col("evidence") >= MIN_EVIDENCE)
        .orderBy(desc("evidence"), length("stem").desc(), "stem")
    )
    stem_weights = {}
    for stem, weight, _ in candidates.limit(MAX_STEMS).collect():
        if not any(
            stem.startswith(other) or other.startswith(stem) for other in stem_weights
        ):
            stem_weights[stem] = weight

    harmless = (
        stemmed.filter(
            col("stem").isin(list(stem_weights)) & (col("in_clean") >= MIN_CLEAN_USES)
        )
        .filter(col("in_toxic") <= (col("in_clean") + 1) * count_ratio_threshold)
        .orderBy(desc("in_clean"), "word")
    )
    return ToxicityModel(
        stem_weights,
        harmless=frozenset(
            row.word for row in harmless.limit(MAX_HARMLESS_WORDS).collect()
        ),
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit an L2-regularized logistic regression using Newton's method with step halving."""
    prior = np.array(ToxicityModel().coefficients)

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return np.sum(
            np.logaddexp(0, logits) - labels * logits
        ) + L2_PENALTY / 2 * np.sum((coefficients - prior) ** 2)

    fitted = prior
    for _ in range(50):
        probabilities = (1 + np.tanh(features @ fitted / 2)) / 2
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + L2_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(
            hessian,
            features.T @ (probabilities - labels) + L2_PENALTY * (fitted - prior),
        )
        while loss(fitted - step) > loss(fitted) + 1e-9:
            step /= 2
        fitted = fitted - step
    return tuple(fitted.tolist())
