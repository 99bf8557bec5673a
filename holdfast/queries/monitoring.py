"""Queries that monitor the scoring service using its access log, host samples and alert calls."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import alert_rules, alerts, hosts, throttle, traffic
from holdfast.plans import logs
from holdfast.plans.monitoring import weekly_report
from holdfast.sources.tables import read_table, stream_table
from holdfast.sources.workspace import Workspace
from holdfast.streaming import aggregates, revisions
from holdfast.streaming.job import StreamJob


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job_factory: Callable[[DataFrame, Workspace], StreamJob],
    root: str | None,
) -> DataFrame:
    return job_factory(
        stream_table(spark, data_dir, table), Workspace.at(spark, root, "monitor")
    ).catch_up()


def bucket_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative histograms of per-route latency and of batch sizes."""
    return traffic.request_histograms(read_table(spark, data_dir, "request_log"))


def endpoint_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each route's latency over its last 1,000 requests and its all-time errors."""
    return traffic.route_performance(read_table(spark, data_dir, "request_log"))


def api_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts fired by the error-rate and latency rules."""
    return alert_rules.api_alerts(read_table(spark, data_dir, "request_log"))


def prediction_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts fired by the traffic, volume-shift, churn-share and unused-model rules."""
    return alert_rules.prediction_alerts(read_table(spark, data_dir, "prediction_log"))


def host_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a host was down or over a resource limit for long enough to fire an alert."""
    return alert_rules.host_alerts(read_table(spark, data_dir, "host_samples"))


def weekly_monitoring_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the monitoring job and report predictions, payload quality, drift, accuracy and fired alerts by week."""
    workspace = Workspace.at(spark, root, "weekly")
    logs.load_predictions(
        read_table(spark, data_dir, "prediction_log"), workspace, load_id=1
    )
    tables = [
        read_table(spark, data_dir, name)
        for name in ("bank_customers", "request_log", "host_samples")
    ]
    return weekly_report(workspace, *tables)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each alert: its creation, suppressed duplicates and resolution."""
    return alerts.build_alert_history(read_table(spark, data_dir, "alert_calls"))


def throttle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which clients a rate limit of 100 requests per minute would have throttled, and how often."""
    return throttle.summarize_throttling_by_client(
        throttle.get_rate_limit_requests(read_table(spark, data_dir, "request_log"))
    )


def append_metric_log(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append host gauge metrics to the metric log and return the updated log."""
    metrics = hosts.gauge_metrics(read_table(spark, data_dir, "host_samples"))
    metric_log = logs.append_metrics(metrics, Workspace.at(spark, root, "metrics"))
    return metric_log.selectExpr(
        "get_json_object(tags, '$.host') AS host_name",
        "ts",
        "metric_name",
        "metric_value",
        "tags",
    )


def event_counters_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute running counts of requests, scoring calls and errors, grouped by metric labels."""
    return _run_streaming_job(
        spark, data_dir, "request_log", aggregates.event_counters, root
    )


def error_rate_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute request and error rates for the scoring endpoints over five-minute sliding windows."""
    return _run_streaming_job(
        spark, data_dir, "request_log", aggregates.error_rates, root
    )


def latency_p95_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute and grade p95 scoring latency for each five-minute window."""
    return _run_streaming_job(
        spark, data_dir, "request_log", aggregates.tail_latencies, root
    )


def throttle_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Detect requests in the access log stream that exceed the per-client rate limit."""
    return _run_streaming_job(
        spark, data_dir, "request_log", revisions.throttled_requests, root
    )


def system_alert_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Emit one alert per host, gauge and severity from the host sample stream."""
    return _run_streaming_job(
        spark, data_dir, "host_samples", aggregates.resource_alerts, root
    )


def heartbeat_gaps_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Detect host heartbeat gaps longer than one minute."""
    return _run_streaming_job(
        spark, data_dir, "host_samples", revisions.heartbeat_gaps, root
    )


def active_alerts_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the alerts still open after processing a stream of create and resolve calls."""
    return _run_streaming_job(
        spark, data_dir, "alert_calls", revisions.open_alerts, root
    )
