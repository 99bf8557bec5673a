"""Queries that cluster customers and profile the saved segments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from holdfast.customers import (
    KEY_COLUMN,
    NON_BINARY_NUMERIC_FEATURES,
    filter_labelled_customers,
)
from holdfast.models.linear import load_model
from holdfast.operators import distributions, segments
from holdfast.operators.exploration import group_profile
from holdfast.plans import analysis, preparation
from holdfast.session import run_concurrently
from holdfast.sources.exports import RECORD_KEYS, exports_from_table
from holdfast.sources.tables import read_customers, read_table
from holdfast.sources.workspace import Workspace


def _load_customers_and_segmentation(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, segments.Segmentation]:
    customers = read_customers(spark, data_dir)
    return customers, segments.Segmentation.from_centers(
        customers, read_table(spark, data_dir, "segment_centers")
    )


def _assign_saved_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, segmentation = _load_customers_and_segmentation(spark, data_dir)
    return segmentation.assign(customers)


def kmeans_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Fit k-means with ``k`` clusters and return each customer's cluster and squared distance to its centroid."""
    customers = read_customers(spark, data_dir)
    assignments = segments.find_segments(customers, k).assign(customers)
    return assignments.selectExpr(
        KEY_COLUMN, "int(segment_id) AS segment_id", "squared_distance"
    )


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia and silhouette scores for k from 2 to 10, and flag the best k."""
    return segments.trial_table(
        spark,
        segments.try_segment_counts(read_customers(spark, data_dir), range(2, 11)),
    )


def segment_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Segment customers using the best k, save the model and reports, and return the assignments."""
    return analysis.segment(
        read_customers(spark, data_dir),
        Workspace.at(spark, root, "segment"),
        [KEY_COLUMN],
    )


def segment_new_customers(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = NON_BINARY_NUMERIC_FEATURES,
    root: str | None = None,
) -> DataFrame:
    """Fit segments on the customer table's ``features``, then assign accepted export records with the saved model."""
    workspace = Workspace.at(spark, root, "segment")
    exports = exports_from_table(read_table(spark, data_dir, "customer_files"))
    jobs = [
        lambda: preparation.load_exports(exports, workspace),
        lambda: analysis.segment(
            read_customers(spark, data_dir), workspace, [KEY_COLUMN], features=features
        ),
    ]
    load_result, _ = run_concurrently(spark, jobs)
    new_customers = (
        exports.records().limit(0)
        if load_result.failures
        else workspace.read_table("interim")
    )

    chosen_k = workspace.read_summary("segmentation")["segments"]
    output_exprs = (
        "int(segment_id) AS segment_id",
        "squared_distance",
        f"{chosen_k} AS chosen_k",
    )
    training_assignments = workspace.read_table("segments")
    new_assignments = analysis.assign_segments(new_customers, workspace, RECORD_KEYS)
    return training_assignments.selectExpr(
        "'fitted' AS origin",
        f"{KEY_COLUMN} AS origin_id",
        "0L AS line_no",
        *output_exprs,
    ).union(new_assignments.selectExpr("'delivered'", *RECORD_KEYS, *output_exprs))


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of each saved segment."""
    return segments.silhouettes(*_load_customers_and_segmentation(spark, data_dir))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, churn rate and feature means of each saved segment."""
    return segments.profiles(_assign_saved_segments(spark, data_dir))


def segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the country and gender distribution of each saved segment."""
    return segments.category_mix(_assign_saved_segments(spark, data_dir))


def segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the non-binary numeric features in each saved segment."""
    box_stats = distributions.compute_box_plot_stats(
        _assign_saved_segments(spark, data_dir),
        NON_BINARY_NUMERIC_FEATURES,
        array("segment_id"),
    )
    return box_stats.withColumnRenamed("cohort", "segment_id")


def segment_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bin histograms of the non-binary numeric features in each saved segment."""
    histograms = distributions.compute_histograms(
        _assign_saved_segments(spark, data_dir),
        NON_BINARY_NUMERIC_FEATURES,
        array("segment_id"),
        bins=20,
    )
    return histograms.withColumnRenamed("cohort", "segment_id")


def segment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled customers and churners per saved segment, with feature means relative to the highest segment mean."""
    return group_profile(
        filter_labelled_customers(_assign_saved_segments(spark, data_dir)),
        "segment_id",
        {feature: feature for feature in NON_BINARY_NUMERIC_FEATURES},
    )


def segment_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend marketing actions for each customer based on their segment's profile."""
    assignments = _assign_saved_segments(spark, data_dir)
    actions = segments.recommended_actions(segments.profiles(assignments))
    return segments.with_segment_facts(assignments, actions).select(
        KEY_COLUMN, "action_code", "segment_id"
    )


def segment_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize at-risk customers and their balances by saved segment."""
    return segments.risk_by_segment(
        _assign_saved_segments(spark, data_dir),
        load_model(read_table(spark, data_dir, "model_terms")),
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project customers and saved segment centroids onto the first two principal components."""
    customers, segmentation = _load_customers_and_segmentation(spark, data_dir)
    return segments.principal_plane(customers, KEY_COLUMN, segmentation)
