"""Classification metrics, optionally grouped, for DataFrames with a binary ``exited`` and a ``churn_probability``."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_last, max_by

from holdfast.customers import KEY_COLUMN, LABEL_COLUMN, filter_labelled_customers
from holdfast.functions.numeric import (
    bin_index,
    count_edges_below,
    index_to_label,
    ratio_or_zero,
)
from holdfast.functions.sql import to_column_map, double, to_aliased_columns, sql_struct
from holdfast.models.base import PROBABILITY_COLUMN
from holdfast.operators.frames import aggregate_rows, melt, with_group_totals
from holdfast.operators.joins import broadcast_if_small, salted_join
from holdfast.operators.running import running
from holdfast.sources.storage import checkpoint_table

# Models are evaluated at a fixed threshold, regardless of the one used in production.
EVALUATION_THRESHOLD = 0.5
MAX_ACCURACY_GAP = 0.1
FAIRNESS_AGE_GROUP = index_to_label(
    bin_index("age", (0, 35, 50, 65, 100)), ("young", "middle", "senior", "elder")
)

# Minimum metric value for each grade; anything lower is graded "poor".
ACCURACY_GRADES = {"excellent": 0.8, "good": 0.7, "fair": 0.6}
DETECTION_GRADES = {"excellent": 0.7, "good": 0.5}

# Each score band is sorted in a single task, so the number of bands scales with the input to limit their size.
ROWS_PER_BAND = 50_000

_CLASS_COUNTS = {
    "positives": f"count_if({LABEL_COLUMN} = 1)",
    "negatives": f"count_if({LABEL_COLUMN} = 0)",
}
_BAND_SUMS = {name: f"sum({name})" for name in (*_CLASS_COUNTS, "extra_wins")}
_RATES = {
    "accuracy": ratio_or_zero("tp + tn", "tp + fp + fn + tn"),
    "precision_score": ratio_or_zero("tp", "tp + fp"),
    "recall_score": ratio_or_zero("tp", "tp + fn"),
    "f1_score": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
    "specificity": ratio_or_zero("tn", "tn + fp"),
}


def _confusion_count_exprs(
    positives: str, negatives: str, threshold: float
) -> dict[str, str]:
    predicted_positive = f"{PROBABILITY_COLUMN} > {double(threshold)}"
    return {
        "tp": f"sum(IF({predicted_positive}, {positives}, 0))",
        "fp": f"sum(IF({predicted_positive}, {negatives}, 0))",
        "fn": f"sum(IF({predicted_positive}, 0, {positives}))",
        "tn": f"sum(IF({predicted_positive}, 0, {negatives}))",
    }


def _row_confusion_count_exprs(threshold: float) -> dict[str, str]:
    return _confusion_count_exprs(
        f"int({LABEL_COLUMN} <=> 1)", f"int({LABEL_COLUMN} <=> 0)", threshold
    )


def join_latest_labels(predictions: DataFrame, customers: DataFrame) -> DataFrame:
    """Join valid logged predictions to each customer's latest known label."""
    latest_labels = (
        filter_labelled_customers(customers)
        .groupBy("customer_id")
        .agg(max_by(LABEL_COLUMN, KEY_COLUMN).alias(LABEL_COLUMN))
    )
    valid_predictions = predictions.filter(
        f"model_version IS NOT NULL AND {PROBABILITY_COLUMN} BETWEEN 0 AND 1"
    )
    return salted_join(
        valid_predictions.filter("customer_id IS NOT NULL"),
        latest_labels,
        ["customer_id"],
    )


def count_labels_by_score_band(
    scored_df: DataFrame,
    attributes: Sequence[str],
    threshold: float = EVALUATION_THRESHOLD,
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per score and combination of ``attributes``, partitioned by ``band``.

    Bands are score ranges with similar row counts, and no band spans ``threshold``. The other band boundaries affect
    performance only.
    """
    counts = checkpoint_table(
        scored_df.groupBy(*attributes, PROBABILITY_COLUMN).agg(
            *to_aliased_columns(**_CLASS_COUNTS)
        )
    )
    num_bands = counts.count() // ROWS_PER_BAND + 1
    quantiles = [band / num_bands for band in range(1, num_bands)]
    edges = (
        counts.approxQuantile(
            PROBABILITY_COLUMN, quantiles, relativeError=0.1 / num_bands
        )
        if quantiles
        else []
    )
    splits = sorted({-math.inf, *edges, math.nextafter(threshold, math.inf), math.inf})
    banded_df = Bucketizer(
        splits=splits,
        inputCol=PROBABILITY_COLUMN,
        outputCol="band",
        handleInvalid="keep",
    ).transform(counts)
    return banded_df.withColumns(
        to_column_map(band="coalesce(int(band), -1)")
    ).repartitionById(len(splits) - 1, "band")


def _merge_score_bands(counts: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Aggregate to one row per band and group, treating all of its scores as tied at their maximum.

    ``extra_wins`` corrects the AUC numerator for the actual score order within the band.
    """
    cumulative_window = f"OVER (PARTITION BY {', '.join(['band', *group_columns])} ORDER BY {PROBABILITY_COLUMN} DESC)"
    # Pairs with tied scores appear in both products and cancel out.
    auc_correction = f"negatives / 2 * sum(positives) {cumulative_window} - positives / 2 * sum(negatives) {cumulative_window}"
    agg_columns = to_aliased_columns(
        **{PROBABILITY_COLUMN: f"max({PROBABILITY_COLUMN})"}, **_BAND_SUMS
    )
    return (
        counts.withColumns(to_column_map(extra_wins=auc_correction))
        .groupBy("band", *group_columns)
        .agg(*agg_columns)
    )


def _compute_curve_points(
    scored_df: DataFrame,
    group_columns: Sequence[str],
    agg_exprs: Mapping[str, str] = _CLASS_COUNTS,
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score, with running totals in descending score order."""
    counts = scored_df.groupBy(*group_columns, PROBABILITY_COLUMN).agg(
        *to_aliased_columns(**agg_exprs)
    )
    running_sums = {
        "point_no": "1",
        "positives_so_far": "positives",
        "negatives_so_far": "negatives",
    }
    return running(counts, group_columns, [desc(PROBABILITY_COLUMN)], sums=running_sums)


def classification_metrics(
    scored_df: DataFrame,
    group_columns: Sequence[str] = (),
    threshold: float = EVALUATION_THRESHOLD,
    banded: bool = False,
) -> DataFrame:
    """Compute confusion counts, derived rates (0 if undefined) and the exact ``roc_auc`` (null for a single class).

    If ``banded`` is true, ``scored_df`` must hold the pre-aggregated counts from ``count_labels_by_score_band`` for
    the same threshold.
    """
    u_statistic = "sum(negatives * (positives_so_far - positives / 2))"
    if banded:
        points = _compute_curve_points(
            _merge_score_bands(scored_df, group_columns), group_columns, _BAND_SUMS
        )
        u_statistic += " + sum(extra_wins)"
    else:
        points = _compute_curve_points(scored_df, group_columns)
    roc_auc = f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives))"
    return (
        points.groupBy(*group_columns)
        .agg(
            *to_aliased_columns(
                cases="sum(positives + negatives)",
                churners="sum(positives)",
                **_confusion_count_exprs("positives", "negatives", threshold),
                roc_auc=roc_auc,
            )
        )
        .withColumns(to_column_map(**_RATES))
    )


def rank_models_by_auc(scored_df: DataFrame, model: str) -> DataFrame:
    """Compute metrics per model and assign ``auc_rank`` by descending AUC."""
    metrics = classification_metrics(scored_df, [model])
    columns = (
        model,
        "cases",
        "churners",
        "accuracy",
        "precision_score",
        "recall_score",
        "f1_score",
        "roc_auc",
    )
    ranked_df = running(
        metrics.select(*columns),
        [],
        [desc_nulls_last("roc_auc"), model],
        sums={"place": "1"},
    )
    return ranked_df.selectExpr(*columns, "int(place) AS auc_rank")


def compute_roc_pr_curves(
    scored_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute the ROC and precision-recall curves for each group, with one point per distinct score."""
    points = _compute_curve_points(scored_df, group_columns)
    class_totals = points.groupBy(*group_columns).agg(
        *to_aliased_columns(churners="sum(positives)", stayers="sum(negatives)")
    )
    return points.join(
        broadcast_if_small(checkpoint_table(class_totals)), list(group_columns)
    ).selectExpr(
        *group_columns,
        "point_no",
        f"{PROBABILITY_COLUMN} AS threshold",
        "positives_so_far AS tp",
        "negatives_so_far AS fp",
        "try_divide(positives_so_far, churners) AS true_positive_rate",
        "try_divide(negatives_so_far, stayers) AS false_positive_rate",
        "positives_so_far / (positives_so_far + negatives_so_far) AS precision_score",
        "churners / (churners + stayers) AS prevalence",
    )


def calibration_bins(
    scored_df: DataFrame, group_columns: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed churn rate for each non-empty, right-closed score bin."""
    bin_no = count_edges_below(
        PROBABILITY_COLUMN, [edge / bins for edge in range(1, bins)]
    )
    return scored_df.groupBy(*group_columns, *to_aliased_columns(bin_no=bin_no)).agg(
        *to_aliased_columns(
            cases="count(*)",
            mean_probability=f"avg({PROBABILITY_COLUMN})",
            churn_fraction=f"avg({LABEL_COLUMN})",
        )
    )


def compute_confusion_matrix(
    scored_df: DataFrame,
    group_columns: Sequence[str] = (),
    threshold: float = EVALUATION_THRESHOLD,
) -> DataFrame:
    """Return one row per group and confusion matrix cell, with the cell's share of its actual class."""
    cell_specs = {
        "tn": (0, 0, "tn + fp"),
        "fp": (0, 1, "tn + fp"),
        "fn": (1, 0, "fn + tp"),
        "tp": (1, 1, "fn + tp"),
    }
    cells = [
        sql_struct(
            actual=str(actual),
            predicted=str(predicted),
            cases=cell,
            class_share=f"try_divide({cell}, {class_total})",
        )
        for cell, (actual, predicted, class_total) in cell_specs.items()
    ]
    counts = scored_df.groupBy(*group_columns).agg(
        *to_aliased_columns(**_row_confusion_count_exprs(threshold))
    )
    return counts.selectExpr(*group_columns, f"inline(array({', '.join(cells)}))")


def build_evaluation_report(
    scored_df: DataFrame,
    group_columns: Sequence[str] = (),
    threshold: float = EVALUATION_THRESHOLD,
) -> DataFrame:
    """Compute confusion counts, derived rates, per-class score statistics and grades in a single aggregation."""
    score_stat_exprs = {
        f"{class_name}_{statistic}": f"{statistic}(IF({LABEL_COLUMN} = {label}, {PROBABILITY_COLUMN}, NULL))"
        for class_name, label in (("churner", 1), ("stayer", 0))
        for statistic in ("mean", "min", "max")
    }

    def build_grade_expr(metric: str, cutoffs: dict[str, float]) -> str:
        when_clauses = " ".join(
            f"WHEN {metric} >= {double(cutoff)} THEN '{grade}'"
            for grade, cutoff in cutoffs.items()
        )
        return f"CASE {when_clauses} ELSE 'poor' END"

    grade_exprs = {
        "accuracy_grade": build_grade_expr("accuracy", ACCURACY_GRADES),
        "precision_grade": build_grade_expr("precision_score", DETECTION_GRADES),
        "recall_grade": build_grade_expr("recall_score", DETECTION_GRADES),
    }
    count_exprs = _row_confusion_count_exprs(threshold)
    return (
        scored_df.groupBy(*group_columns)
        .agg(*to_aliased_columns(**count_exprs, **score_stat_exprs))
        .select(
            *group_columns,
            *count_exprs,
            *to_aliased_columns(**_RATES),
            *score_stat_exprs,
        )
        .withColumns(to_column_map(**grade_exprs))
    )


def sweep_thresholds(
    scored_df: DataFrame, threshold_pcts: Sequence[int] = (50, 60, 70, 80, 90)
) -> DataFrame:
    """Count predicted positives, true positives, false positives and false negatives at each threshold.

    ``flipped`` is the number of predictions that changed from the previous threshold.
    """
    conditions = {
        pct: f"{PROBABILITY_COLUMN} >= {double(pct / 100)}"
        for pct in sorted(threshold_pcts)
    }
    row_exprs = [
        {
            "threshold_pct": str(pct),
            "flagged": f"count_if({condition})",
            "caught": f"count_if({condition} AND {LABEL_COLUMN} = 1)",
            "false_alarms": f"count_if({condition} AND {LABEL_COLUMN} = 0)",
            "missed": f"count_if(NOT {condition} AND {LABEL_COLUMN} = 1)",
            "flipped": (
                f"count_if({prev_condition}) - count_if({condition})"
                if prev_condition
                else "bigint(NULL)"
            ),
        }
        for (pct, condition), prev_condition in zip(
            conditions.items(), [None, *conditions.values()]
        )
    ]
    return aggregate_rows(scored_df, row_exprs)


def fairness_by_group(
    scored_df: DataFrame, max_gap: float = MAX_ACCURACY_GAP
) -> DataFrame:
    """Compute metrics by gender, country and age group.

    An attribute is flagged as a ``concern`` if the accuracy gap between its groups exceeds ``max_gap``.
    """
    attributes = ["gender", "geography", "age_group"]
    # Unpivot after partitioning by band so that all attributes share the same shuffles.
    group_counts = melt(
        count_labels_by_score_band(
            scored_df.withColumns(to_column_map(age_group=FAIRNESS_AGE_GROUP)),
            attributes,
        ),
        attributes,
        keep=["band", PROBABILITY_COLUMN, *_CLASS_COUNTS],
        data_type="string",
        name="attribute",
        value="group_name",
        keep_partitioning=True,
    ).filter("group_name IS NOT NULL")
    group_metrics = classification_metrics(
        group_counts, ["attribute", "group_name"], banded=True
    )
    return (
        with_group_totals(
            group_metrics, ["attribute"], accuracy_gap="max(accuracy) - min(accuracy)"
        )
        .selectExpr(
            "attribute",
            "group_name",
            "cases AS customers",
            "churners / cases AS base_rate",
            "(tp + fp) / cases AS prediction_rate",
            "accuracy",
            "precision_score",
            "recall_score",
            "coalesce(roc_auc, 0D) AS roc_auc",
            "accuracy_gap",
        )
        .withColumns(to_column_map(concern=f"accuracy_gap > {double(max_gap)}"))
    )
