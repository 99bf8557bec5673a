"""Read and write a workspace's prediction log, daily rollup and metric log.

Bulk-loaded and served predictions share one log. Each rollup row stores partial aggregates for its five-minute time
slots, so new predictions only require recomputing the affected slots rather than the whole date.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.functions.numeric import finite_or_null, ratio_or_zero
from holdfast.functions.sql import to_column_map, to_aliased_columns, text
from holdfast.operators.frames import create_literal_df
from holdfast.operators.scoring import RISK_COUNTS
from holdfast.sources.storage import checkpoint_table
from holdfast.sources.stores import (
    SLOT,
    DatePartitionedTable,
    TimeSlots,
    with_time_slot,
)
from holdfast.sources.tables import SCHEMAS
from holdfast.sources.workspace import Workspace

DEFAULT_MODEL_VERSION = "1.0.0"

# Served predictions have a request_id and their position in the request (item_no); bulk-loaded ones have a load_id.
# Predictions without a model version are logged with the default version and flagged as version_assumed.
LOG_SCHEMA = (
    SCHEMAS["prediction_log"].replace("prediction_id bigint", "prediction_id string")
    + ", request_id string, item_no int, load_id int, version_assumed boolean"
)
LOG_KEYS = ("prediction_id", "request_id")

_AVERAGED_COLUMNS = ("churn_probability", "confidence")
_COUNTS = {
    "total_predictions": "count(*)",
    "served_predictions": "count(request_id)",
    "total_churners": "count_if(churn_prediction)",
}
_SLOT_AGG_EXPRS = {
    **_COUNTS,
    **RISK_COUNTS,
    **{
        f"{column}_{statistic}": f"{statistic}({finite_or_null(column)})"
        for column in _AVERAGED_COLUMNS
        for statistic in ("sum", "count")
    },
    "last_load": "max(load_id)",
}
_DAILY_AGG_EXPRS = {
    **{name: f"sum({name})" for name in _COUNTS},
    "churn_rate": "sum(total_churners) / sum(total_predictions)",
    **{
        f"avg_{column}": ratio_or_zero(f"sum({column}_sum)", f"sum({column}_count)")
        for column in _AVERAGED_COLUMNS
    },
    **{name: f"sum({name})" for name in RISK_COUNTS},
    "last_load": "max(last_load)",
    "slots": f"collect_list(struct({SLOT}, {', '.join(_SLOT_AGG_EXPRS)}))",
}


def prediction_log(workspace: Workspace) -> DatePartitionedTable:
    """Return the prediction log table, whose schema is ``LOG_SCHEMA``."""
    return DatePartitionedTable(
        workspace.spark, workspace.path("tables", "prediction_log")
    )


def metric_log(workspace: Workspace) -> DatePartitionedTable:
    """Return the metric log table."""
    return DatePartitionedTable(workspace.spark, workspace.path("tables", "metric_log"))


def rollup_table(workspace: Workspace) -> DatePartitionedTable:
    """Return the daily rollup table, which has one row per date."""
    return DatePartitionedTable(
        workspace.spark, workspace.path("tables", "daily_metrics")
    )


def daily_metrics(
    workspace: Workspace, dates: Sequence[date] | None = None
) -> DataFrame:
    """Read daily metrics from the rollup, optionally filtered to ``dates``."""
    return rollup_table(workspace).read(dates).drop("slots")


def recent_metrics(
    workspace: Workspace, days: int, as_of: date | None = None
) -> DataFrame:
    """Read only the rollup partitions for ``as_of`` (default: the latest date) and the preceding ``days`` days."""
    end_date = as_of or max(rollup_table(workspace).dates(), default=date.max)
    return daily_metrics(
        workspace, [end_date - timedelta(days=offset) for offset in range(days + 1)]
    )


def log_predictions(
    predictions: DataFrame, workspace: Workspace, slots: TimeSlots | None = None
) -> None:
    """Append predictions to the log and overwrite the rollup for the affected dates only.

    ``prediction_id`` and ``ts`` are required; other missing log columns are treated as null. The write is idempotent,
    so retrying does not create duplicates, even after a partial failure.
    """
    if missing_columns := {"prediction_id", "ts"} - set(predictions.columns):
        raise ValueError(
            f"The predictions lack {' and '.join(sorted(missing_columns))}"
        )
    log_dtypes = create_literal_df(workspace.spark, [], LOG_SCHEMA).dtypes
    column_exprs = {
        name: f"CAST({name if name in predictions.columns else 'NULL'} AS {dtype})"
        for name, dtype in log_dtypes
    }
    column_exprs["version_assumed"] = (
        f"coalesce({column_exprs['version_assumed']}, {column_exprs['model_version']} IS NULL)"
    )
    column_exprs["model_version"] = (
        f"coalesce({column_exprs['model_version']}, {text(DEFAULT_MODEL_VERSION)})"
    )
    slots = slots or TimeSlots.covering(predictions)
    prediction_log(workspace).append(
        predictions.select(*to_aliased_columns(**column_exprs)), LOG_KEYS, slots
    )
    _refresh_rollup(workspace, slots)


def load_predictions(
    predictions: DataFrame, workspace: Workspace, load_id: int
) -> None:
    """Tag predictions with ``load_id`` and append them using ``log_predictions``."""
    log_predictions(
        predictions.withColumns(to_column_map(load_id=str(load_id))), workspace
    )


def _refresh_rollup(workspace: Workspace, slots: TimeSlots) -> None:
    """Incrementally refresh the rollup for the given time slots.

    Dates missing from the rollup, whether new or lost in a failed write, are recomputed in full.
    """
    log = prediction_log(workspace)
    rollup = rollup_table(workspace)
    existing_dates = sorted(set(slots.dates).intersection(rollup.dates()))
    predictions = log.read([day for day in slots.dates if day not in existing_dates])
    if existing_dates:
        predictions = predictions.union(
            log.during(slots).filter(col("log_date").isin(existing_dates))
        )
    slot_metrics_df = (
        with_time_slot(predictions)
        .groupBy("log_date", SLOT)
        .agg(*to_aliased_columns(**_SLOT_AGG_EXPRS))
    )
    if existing_dates:
        slot_metrics_df = slot_metrics_df.unionByName(
            rollup.read(existing_dates)
            .selectExpr("log_date", "inline(slots)")
            .filter(~slots.hold())
        )
    rollup.replace_dates(
        checkpoint_table(
            slot_metrics_df.groupBy("log_date").agg(
                *to_aliased_columns(**_DAILY_AGG_EXPRS)
            )
        )
    )


def append_metrics(metrics_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Append ``metric_name``, ``metric_value``, ``ts`` and a ``tags`` map to the metric log, and return the log.

    Tags are serialized as JSON, or stored as null if empty. Records whose name, timestamp and tags already exist in the
    log are skipped.
    """
    tags_expr = "IF(cardinality(tags) > 0, to_json(map_from_entries(sort_array(map_entries(tags)))), NULL)"
    serialized_df = metrics_df.selectExpr(
        "metric_name", "metric_value", "ts", f"{tags_expr} AS tags"
    )
    metric_log(workspace).append(serialized_df, ["metric_name", "ts", "tags"])
    return metric_log(workspace).read()
