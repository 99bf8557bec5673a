"""Listing, trend and drift queries over the prediction log."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, lit

from holdfast.customers import NUMERIC_FEATURES
from holdfast.functions.time import utc_date
from holdfast.models.base import PROBABILITY_COLUMN
from holdfast.operators import distributions, drift, listings, trends
from holdfast.operators.correlation import compute_correlations
from holdfast.plans import logs, monitoring
from holdfast.sources.payloads import parse_logged_payloads
from holdfast.sources.tables import read_customers, read_table, stream_table
from holdfast.sources.workspace import Workspace
from holdfast.streaming import aggregates

FIRST_LOAD_CUTOFF = datetime(2025, 4, 1, 12, tzinfo=UTC)

_SERVING_METRICS = ("served_predictions", "churn_rate")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def _load_recent_rollup(
    spark: SparkSession, data_dir: str, days: int, as_of: date | None, root: str | None
) -> DataFrame:
    """Read the workspace's rollup for the lookback window, backfilling those dates if the table does not exist."""
    workspace = Workspace.at(spark, root, "rollup")
    if not logs.rollup_table(workspace).exists():
        predictions = _log(spark, data_dir)
        end_date = (
            as_of
            or predictions.selectExpr(utc_date("max(ts)")).first()[0]
            or date.today()
        )
        start = datetime.combine(end_date - timedelta(days=days), time.min, UTC)
        end = datetime.combine(end_date, time.max, UTC)
        logs.log_predictions(
            predictions.filter(col("ts").between(start, end)), workspace
        )
    return logs.recent_metrics(workspace, days, as_of)


def page_scores(spark: SparkSession, data_dir: str, page: int = 3) -> DataFrame:
    """Return one page of high-risk predicted churners, ordered by descending churn probability."""
    return listings.paginate_scores(
        _log(spark, data_dir), risk_level="High", will_churn=True, page=page
    )


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent predictions."""
    return listings.get_latest_predictions(_log(spark, data_dir))


def scores_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate logged predictions by country, gender and date."""
    return trends.scores_by_dimension(_log(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of the logged churn probabilities."""
    scores = listings.filter_scores(_log(spark, data_dir))
    return distributions.compute_histograms(
        scores, [PROBABILITY_COLUMN], array(lit("all")), 20
    ).drop(*distributions.SERIES_KEY_COLUMNS)


def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each numeric payload feature and the predicted churn probability."""
    payloads = parse_logged_payloads(_log(spark, data_dir), NUMERIC_FEATURES)
    correlations = compute_correlations(
        payloads, [(feature, PROBABILITY_COLUMN) for feature in NUMERIC_FEATURES]
    )
    return correlations.selectExpr("column_a AS feature", "pairs", "correlation")


def day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction metrics per calendar day, zero-filling days without predictions."""
    return trends.fill_missing_dates(trends.daily_rollup(_log(spark, data_dir)))


def daily_trend(
    spark: SparkSession,
    data_dir: str,
    days: int = 7,
    as_of: date | None = None,
    root: str | None = None,
) -> DataFrame:
    """Return daily prediction metrics for the lookback window from the stored rollup, newest first."""
    return trends.daily_trend(_load_recent_rollup(spark, data_dir, days, as_of, root))


def rollup_range(
    spark: SparkSession,
    data_dir: str,
    days: int = 30,
    as_of: date | None = None,
    root: str | None = None,
) -> DataFrame:
    """Return the stored rollup rows in the lookback window, including counts per risk level."""
    rollup = _load_recent_rollup(spark, data_dir, days, as_of, root)
    return rollup.drop(*_SERVING_METRICS, "last_load").orderBy(desc("log_date"))


def period_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics and overall totals for the last 30 days of predictions."""
    return trends.daily_metrics_with_total(trends.look_back(_log(spark, data_dir)))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the last 30 days of predictions by risk level."""
    return trends.risk_counts(trends.look_back(_log(spark, data_dir)))


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, compare the predicted churn rate of the last seven active days with the previous seven."""
    return trends.period_over_period(trends.daily_rollup(_log(spark, data_dir)))


def upsert_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = FIRST_LOAD_CUTOFF,
    root: str | None = None,
) -> DataFrame:
    """Upsert the daily rollup in two incremental loads: predictions created before ``cutoff``, then the rest."""
    predictions = _log(spark, data_dir)
    workspace = Workspace.at(spark, root, "loads")
    is_before_cutoff = (col("created_at") < lit(cutoff)).eqNullSafe(True)
    logs.load_predictions(predictions.filter(is_before_cutoff), workspace, load_id=1)
    logs.load_predictions(predictions.filter(~is_before_cutoff), workspace, load_id=2)
    return logs.daily_metrics(workspace).drop(*_SERVING_METRICS)


def daily_metrics_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the daily rollup from the prediction stream, including all late-arriving records."""
    predictions = stream_table(spark, data_dir, "prediction_log")
    rollup = aggregates.daily_metrics(
        predictions, Workspace.at(spark, root, "rollup")
    ).catch_up()
    return rollup.drop(*_SERVING_METRICS, "last_load")


def positive_share_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute the hourly share of predicted churners from the prediction stream, flagging unusual or high values."""
    predictions = stream_table(spark, data_dir, "prediction_log")
    return aggregates.churn_shares(
        predictions, Workspace.at(spark, root, "shares")
    ).catch_up()


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly drift (PSI) for each payload feature, using the customer table as the baseline."""
    return monitoring.weekly_drift(
        read_customers(spark, data_dir),
        monitoring.weekly_payloads(_log(spark, data_dir)),
    )


def correlation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pairwise feature correlations between the customer table and the logged payloads."""
    payloads = parse_logged_payloads(_log(spark, data_dir), NUMERIC_FEATURES)
    return drift.compare_correlations(
        read_customers(spark, data_dir), payloads, NUMERIC_FEATURES
    )
