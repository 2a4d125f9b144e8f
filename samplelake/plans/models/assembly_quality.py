"""Predict manual QC verdicts and missing completeness scores from assembly metrics."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    max_by,
    percentile_approx,
)

from samplelake.functions.values import nan_to_null
from samplelake.names import SAMPLE
from samplelake.operators.counts import exact_medians
from samplelake.operators.joins import join_null_safe
from samplelake.plans.metadata.quality import QualityThresholds, get_worst_metrics
from samplelake.plans.metadata.samples import aggregate_by_sample, get_dominant_species
from samplelake.plans.models.holdout import filter_training_rows, with_holdout
from samplelake.workspace import materialize

# Knots of the piecewise linear features. Values are clipped to the outer knots to limit the effect of outliers.
COMPLETENESS_KNOTS = (50, 85, 95, 100)
CONTAMINATION_KNOTS = (0, 3, 7, 20)
LOG_CONTIGS_KNOTS = (0, 1.5, 2, 2.5, 3, 4)
LOG_N50_KNOTS = (2.5, 3.5, 4, 5, 7)
RELATIVE_LENGTH_KNOTS = (0.2, 0.6, 0.85, 0.95, 1.05, 1.5)

L2_PENALTY = 1e-3

# Prior weight, in assemblies, of the global median when smoothing a species' median length.
PRIOR_ASSEMBLIES = 0.25


def predict_verdicts(
    assembly: DataFrame,
    assembly_stats: DataFrame,
    checkm2: DataFrame,
    deliveries: DataFrame,
) -> DataFrame:
    """Predict each assembled sample's ``pass_probability`` by logistic regression on its worst metrics.

    The ``label`` is the sample's latest manual QC verdict.
    """
    thresholds = QualityThresholds()
    features = [
        *_piecewise_linear_features("completeness", COMPLETENESS_KNOTS),
        *_piecewise_linear_features("contamination", CONTAMINATION_KNOTS),
        *_piecewise_linear_features("log10(contigs)", LOG_CONTIGS_KNOTS),
        *_piecewise_linear_features("log10(n50)", LOG_N50_KNOTS),
        f"completeness < {thresholds.min_completeness}",
        f"contamination > {thresholds.max_contamination}",
    ]
    labels = aggregate_by_sample(
        deliveries.filter("passed_qc IS NOT NULL"),
        max_by("passed_qc", "result_id").alias("label"),
    )
    samples = _with_features(
        get_worst_metrics(assembly, assembly_stats, checkm2).join(
            labels, SAMPLE, "left"
        ),
        features,
    )

    passed_count, training_count = (
        filter_training_rows(samples).selectExpr("count_if(label)", "count(*)").first()
    )
    if 0 < passed_count < training_count:
        log_odds = _fit_linear_predictor("binomial", samples)
        probability = 1 / (1 + exp(-log_odds))
    else:
        probability = lit((passed_count + 1) / (training_count + 2))
    return samples.select(
        SAMPLE, "label", "held_out", probability.alias("pass_probability")
    )


def estimate_completeness(
    assembly_stats: DataFrame, checkm2: DataFrame, sylph: DataFrame
) -> DataFrame:
    """Compute a completeness ``estimate`` by linear regression for each sample with assembly statistics.

    The main feature is the assembly's length relative to the median of its species, which for a rare species
    is shrunk towards the global median. The ``label`` is the sample's lowest completeness score.
    """
    sizes = aggregate_by_sample(
        assembly_stats,
        *(F.max(name).alias(name) for name in ("total_length", "contigs", "n50")),
    )
    labels = aggregate_by_sample(
        checkm2, F.min(nan_to_null("completeness")).alias("label")
    )
    metrics = materialize(
        sizes.join(get_dominant_species(sylph), SAMPLE, "left").join(
            labels, SAMPLE, "left"
        )
    )
    classified = metrics.filter("species IS NOT NULL AND total_length > 0")
    global_median = (
        classified.agg(percentile_approx("total_length", 0.5)).first()[0] or 0
    )
    smoothed_median = (
        col("size") * col("median") + PRIOR_ASSEMBLIES * global_median
    ) / (col("size") + PRIOR_ASSEMBLIES)
    species_medians = exact_medians(classified, "species", "total_length").withColumn(
        "median", smoothed_median
    )

    relative_length = "nullif(total_length, 0) / median"
    contiguity = [
        *_piecewise_linear_features("log10(contigs)", LOG_CONTIGS_KNOTS),
        *_piecewise_linear_features("log10(n50)", LOG_N50_KNOTS),
    ]
    # Contiguity is more informative when the relative length is missing, so add interaction terms for that case.
    features = [
        *_piecewise_linear_features(relative_length, RELATIVE_LENGTH_KNOTS),
        *contiguity,
    ]
    features += [
        f"if({relative_length} IS NULL, {feature}, NULL)" for feature in contiguity
    ]
    samples = _with_features(
        join_null_safe(metrics, species_medians, ["species"], "left"), features
    )

    clipped_samples = samples.withColumn(
        "label", expr("if(label IS NULL, NULL, least(greatest(label, 0), 100))")
    )
    min_label, max_label = (
        filter_training_rows(clipped_samples)
        .agg(F.min("label"), F.max("label"))
        .first()
    )
    if min_label == max_label:
        estimate = lit(100.0 if min_label is None else min_label)
    else:
        estimate = _fit_linear_predictor("gaussian", clipped_samples)
    clipped_estimate = least(greatest(estimate, lit(0.0)), lit(100.0))
    return samples.select(
        SAMPLE, "label", "held_out", clipped_estimate.alias("estimate")
    )


def _piecewise_linear_features(value: str, knots: tuple[float, ...]) -> list[str]:
    """Return SQL expressions for a piecewise linear basis of ``value``, plus a missing-value indicator."""
    ramps = [
        f"least(greatest({value}, {low}), {high}) - {low}"
        for low, high in zip(knots, knots[1:])
    ]
    return [*ramps, f"{value} IS NULL"]


def _with_features(samples: DataFrame, features: list[str]) -> DataFrame:
    values = ", ".join(f"coalesce(double({feature}), 0)" for feature in features)
    return materialize(
        with_holdout(
            samples.selectExpr(SAMPLE, "label", f"array({values}) AS features")
        )
    )


def _fit_linear_predictor(family: str, samples: DataFrame) -> Column:
    """Fit a GLM in a few passes over the training rows and return its linear predictor as a column expression."""
    vectors = array_to_vector(col("features")).alias("features")
    training = filter_training_rows(samples).select(
        col("label").cast("double"), vectors
    )
    model = GeneralizedLinearRegression(
        family=family, regParam=L2_PENALTY, tol=1e-3
    ).fit(training)
    weights = model.coefficients.toArray().tolist()
    terms = (f"{weight!r}D * features[{index}]" for index, weight in enumerate(weights))
    return expr(" + ".join([f"{model.intercept!r}D", *terms]))
