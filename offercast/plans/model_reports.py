"""Evaluation reports for models and for the upstream scores that serve as their baseline."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    try_divide,
    unix_date,
    when,
)

from offercast.functions.conditions import count_true
from offercast.functions.literals import literal_array
from offercast.functions.numbers import predicted_label
from offercast.ml.logistic import fit_logistic
from offercast.ml.models import Model, score, score_models
from offercast.ml.selection import MAX_FEATURES, PART_COLUMN, LabelledRows
from offercast.operators.imputation import SKETCH_ACCURACY, FillValues
from offercast.operators.metrics import (
    METRICS,
    classification_metrics,
    confusion_counts,
    with_metrics,
)
from offercast.operators.numbering import with_cumulative_offsets
from offercast.operators.panel import (
    SpineJoin,
    get_months_to_read,
    prepare_panel,
    prepare_spine,
)
from offercast.plans.training import evaluate_models
from offercast.schemas import (
    LABEL,
    OBLIGATION_KEY,
    SOURCE_SCHEMAS,
    UPSTREAM_PROBABILITIES,
    FeatureSpec,
)
from offercast.sizing import join_summary, materialize_summary
from offercast.sources.folders import stage

DECILES = tuple(range(10, 100, 10))

_MIN_TRAINING_ROWS = 3
# Probabilities equal to this many decimal places differ only because of floating-point summation order.
_ROUNDING_DECIMALS = 13


def evaluation_report(df: DataFrame, models: Mapping[int, Model]) -> DataFrame:
    """Return each model's family, confusion counts and metrics on the labelled rows."""
    families = map_from_arrays(
        literal_array(models, "bigint"),
        literal_array((model.family for model in models.values()), "string"),
    )
    metrics_df = evaluate_models(df, models)
    return metrics_df.select(
        "model_id",
        families[col("model_id")].alias("model_family"),
        *metrics_df.columns[1:],
    )


def metrics_by_group(
    df: DataFrame, model: Model, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the model's metrics per group, weighted by each group's label distribution."""
    extra_aggs = [
        count_if(col(LABEL) == 1).alias("positives"),
        avg("probability").alias("mean_probability"),
    ]
    metrics_df = classification_metrics(score(df, model), group_cols, extra_aggs)
    return metrics_df.select(
        *group_cols, "row_count", "positives", "mean_probability", *METRICS
    )


def calibration(
    df: DataFrame, models: Mapping[int, Model], num_bands: int = 10
) -> DataFrame:
    """Compare predicted and observed positive rates per model and equal-width probability `band` (1-based)."""
    band = (
        (least(floor(col("probability") * num_bands), lit(num_bands - 1)) + 1)
        .cast("int")
        .alias("band")
    )
    return (
        score_models(df, models, [LABEL])
        .groupBy("model_id", band)
        .agg(
            count("*").alias("row_count"),
            avg("probability").alias("mean_probability"),
            avg(LABEL).alias("observed_share"),
        )
    )


def threshold_curve(
    df: DataFrame, model: Model, percents: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute offer counts, confusion counts and metrics when predicting 1 above each `threshold_percent`.

    Rows are pre-aggregated by the number of thresholds they exceed, so only the counts are exploded per threshold.
    """
    percents = sorted(percents)
    num_exceeded = count_true(
        col("probability") > percent / 100 for percent in percents
    ).alias("exceeded")
    counts_df = score(df, model).groupBy(LABEL, num_exceeded).count()
    pairs_df = counts_df.select(
        "*",
        posexplode(literal_array(percents, "int")).alias("place", "threshold_percent"),
    )
    predictions_df = pairs_df.withColumn(
        "prediction", (col("exceeded") > col("place")).cast("int")
    )
    offered_rows = F.sum(col("prediction") * col("count")).alias("offered_rows")
    return with_metrics(
        predictions_df.groupBy("threshold_percent").agg(
            offered_rows, *confusion_counts(col("count"))
        )
    )


def discrimination(df: DataFrame, models: Mapping[int, Model]) -> DataFrame:
    """Compute ROC AUC, Gini and the KS statistic per model. All are null if only one class is present.

    `auc` is the probability that a positive ranks above a negative, with ties counting half; `gini` is 2 * auc - 1.
    `ks` is the maximum distance between the two classes' cumulative distributions. The metrics are exact: counts
    per distinct probability are accumulated over range partitions, so no task sorts more than its own partition.
    """
    counts = {
        name: count_if(col(LABEL) == label).alias(name)
        for label, name in enumerate(("zeros", "ones"))
    }
    level = F.round("probability", _ROUNDING_DECIMALS).alias("level")
    levels_df = stage(
        score_models(df, models, [LABEL])
        .groupBy("model_id", level)
        .agg(*counts.values())
    )
    offsets_df = with_cumulative_offsets(
        levels_df,
        ["model_id", "level"],
        **{f"{name}_before": col(name) for name in counts},
    )

    totals_df = materialize_summary(
        levels_df.groupBy("model_id").agg(
            *(F.sum(name).alias(f"all_{name}") for name in counts)
        )
    )
    running_totals = {
        f"{name}_through": F.sum(f"all_{name}").over(Window.orderBy("model_id"))
        for name in counts
    }
    offsets_df = join_summary(
        offsets_df,
        materialize_summary(totals_df.withColumns(running_totals)),
        ["model_id"],
    )
    fractions = {}
    for name in counts:
        count_above = col(f"{name}_through") - col(f"{name}_before") - col(name)
        fractions[f"{name}_here"] = try_divide(name, f"all_{name}")
        fractions[f"{name}_so_far"] = 1 - try_divide(count_above, f"all_{name}")
    auc = F.sum(col("ones_here") * (col("zeros_so_far") - col("zeros_here") / 2))
    return (
        offsets_df.withColumns(fractions)
        .groupBy("model_id")
        .agg(
            F.sum(col("zeros") + col("ones")).alias("row_count"),
            auc.alias("auc"),
            (2 * auc - 1).alias("gini"),
            F.max(F.abs(col("zeros_so_far") - col("ones_so_far"))).alias("ks"),
        )
    )


def missing_source_impact(
    df: DataFrame, model: Model, fill_values: FillValues
) -> DataFrame:
    """Evaluate the model with each source's features replaced in turn by `fill_values`, in a single pass.

    `changed_rows` counts the predictions that flip. The row with a null `missing_source` is the baseline
    with all features present.
    """
    feature_sources = {
        name: source
        for source, schema in SOURCE_SCHEMAS.items()
        for name in schema.names
        if name in fill_values
    }
    scenarios = explode(lit([None, *sorted(set(feature_sources.values()))]))
    scenarios_df = df.withColumn(
        "_complete", predicted_label(model.probability())
    ).withColumn("missing_source", scenarios)
    imputed_cols = {
        name: when(col("missing_source") == source, fill_values[name]).otherwise(
            col(name)
        )
        for name, source in feature_sources.items()
    }
    extra_aggs = [
        F.sum("prediction").alias("offered_rows"),
        count_if(col("prediction") != col("_complete")).alias("changed_rows"),
    ]
    metrics_df = classification_metrics(
        score(scenarios_df.withColumns(imputed_cols), model),
        ["missing_source"],
        extra_aggs,
    )
    return metrics_df.select(
        "missing_source", "row_count", "offered_rows", "changed_rows", *METRICS
    )


def upstream_benchmark(spine_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Compute monthly metrics for each upstream probability used as a standalone classifier."""
    labels_df = prepare_spine(spine_df.filter(col(LABEL).isin(0, 1)), "period")
    panel_df = prepare_panel(
        scores_df,
        OBLIGATION_KEY,
        "cutoff",
        UPSTREAM_PROBABILITIES,
        get_months_to_read(labels_df, scores_df),
    )
    joined_df = (
        SpineJoin(labels_df, "inner").with_panel(panel_df, OBLIGATION_KEY).rows()
    )
    long_df = joined_df.unpivot(
        ["period", LABEL], list(UPSTREAM_PROBABILITIES), "score_name", "chance"
    )
    valid_df = long_df.filter(col("chance").between(0, 1)).withColumn(
        "prediction", predicted_label(col("chance"))
    )
    return classification_metrics(valid_df, ["score_name", "period"]).select(
        "score_name", "period", "row_count", *METRICS
    )


def backtest(
    df: DataFrame, spec: FeatureSpec, max_features: int = MAX_FEATURES
) -> DataFrame:
    """Evaluate each month of a materialized DataFrame with a logistic model trained only on earlier months.

    The models for all months share the same training passes and are then applied in a single pass.
    """
    dataset = LabelledRows(df.withColumn(PART_COLUMN, unix_date("period")), spec)
    train_windows, label_counts = {}, Counter()
    for index, month in enumerate(dataset.parts):
        if len(label_counts) == 2 and label_counts.total() >= _MIN_TRAINING_ROWS:
            train_windows[month] = dataset.parts[:index]
        label_counts += dataset.count_labels([month])
    training_sets = dataset.training_sets(list(train_windows.values()), max_features)
    models = fit_logistic(
        [(training_set, max_features) for training_set in training_sets]
    )

    def select_by_month(values: Iterable[Column | int], data_type: str) -> Column:
        cases = (
            when(col(PART_COLUMN) == month, value)
            for month, value in zip(train_windows, values, strict=True)
        )
        return coalesce(*cases, lit(None)).cast(data_type)

    scored_df = dataset.rows.filter(
        col(PART_COLUMN).isin(list(train_windows))
    ).withColumn(
        "probability",
        select_by_month((model.probability() for model in models), "double"),
    )
    metrics_df = classification_metrics(
        scored_df.withColumn("prediction", predicted_label(col("probability"))),
        ["period", PART_COLUMN],
        [avg("probability").alias("mean_probability")],
    )
    selected_cols = (
        literal_array((column.name for column in model.columns), "string")
        for model in models
    )
    return metrics_df.select(
        "period",
        select_by_month(
            (training_set.labels.total() for training_set in training_sets), "bigint"
        ).alias("train_rows"),
        col("row_count").alias("test_rows"),
        select_by_month(selected_cols, "array<string>").alias("selected_columns"),
        "mean_probability",
        "accuracy",
        "weighted_f1",
    )


def probability_percentiles(
    df: DataFrame, models: Mapping[int, Model], percentiles: Sequence[int] = DECILES
) -> DataFrame:
    """Compute approximate percentiles of each model's probabilities over an imputed batch."""
    quantiles = percentile_approx(
        "probability", [percent / 100 for percent in percentiles], SKETCH_ACCURACY
    )
    stats_df = (
        score_models(df, models)
        .groupBy("model_id")
        .agg(count("*").alias("row_count"), quantiles.alias("at"))
    )
    pairs = inline(arrays_zip(literal_array(percentiles, "int"), "at")).alias(
        "percentile", "probability"
    )
    return stats_df.select("*", pairs).select(
        "model_id", "percentile", "row_count", "probability"
    )
