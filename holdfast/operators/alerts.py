"""Alert lifecycles reconstructed from create and resolve calls.

Calls apply in timestamp and ID order, per host and title. A create opens an alert of its severity unless one is already
open. A resolve closes the alert of its severity, or of every severity if its severity is null. The creates between two
resolves affecting their severity thus form one alert, opened by the earliest, so no sequential replay is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from holdfast.functions.sql import to_aliased_columns
from holdfast.operators.frames import deduplicate_events
from holdfast.operators.joins import salted_join
from holdfast.operators.running import running
from holdfast.sources.storage import checkpoint_table

SUBJECT_KEY_COLUMNS = ("host_name", "title")
ALERT_KEY_COLUMNS = (*SUBJECT_KEY_COLUMNS, "severity")

_CALL_ORDER_EXPR = "struct(ts, call_id)"
_OPENING_CALL_AGG = {"opening": "min(struct(ts, call_id, message))"}


def get_effective_calls(calls: DataFrame) -> DataFrame:
    """Return the calls that can open or close an alert, deduplicated by ``call_id``."""
    valid_calls = calls.filter(
        "call_type = 'resolve' OR call_type = 'create' AND severity IS NOT NULL"
    )
    return deduplicate_events(
        valid_calls, ["call_id"], ["ts", *ALERT_KEY_COLUMNS, "call_type", "message"]
    )


def build_alert_history(calls: DataFrame) -> DataFrame:
    """Return one row per opened alert, with its resolution time and number of suppressed duplicates."""
    descending_order = [desc("ts"), desc("call_id")]
    resolve_order_expr = f"IF(call_type = 'resolve', {_CALL_ORDER_EXPR}, NULL)"
    with_next_resolve_all = running(
        get_effective_calls(calls),
        SUBJECT_KEY_COLUMNS,
        descending_order,
        minima={"next_sweep": f"IF(severity IS NULL, {_CALL_ORDER_EXPR}, NULL)"},
    )
    return (
        running(
            with_next_resolve_all.filter("severity IS NOT NULL"),
            ALERT_KEY_COLUMNS,
            descending_order,
            minima={"next_resolve": resolve_order_expr},
        )
        .filter("call_type = 'create'")
        .groupBy(
            *ALERT_KEY_COLUMNS,
            *to_aliased_columns(closing="least(next_sweep, next_resolve)"),
        )
        .agg(*to_aliased_columns(**_OPENING_CALL_AGG, suppressed="count(*) - 1"))
        .selectExpr(
            "opening.call_id",
            *ALERT_KEY_COLUMNS,
            "opening.message",
            "opening.ts AS opened_at",
            "closing.ts AS resolved_at",
            "suppressed",
        )
    )


def compact_calls(calls: DataFrame) -> DataFrame:
    """Keep the latest resolves and subsequent creates, which determine open alerts even if more calls arrive late."""
    calls = checkpoint_table(get_effective_calls(calls))
    latest_resolves = (
        calls.filter("call_type = 'resolve'")
        .groupBy(*ALERT_KEY_COLUMNS)
        .agg(*to_aliased_columns(resolved=f"max({_CALL_ORDER_EXPR})"))
    )
    resolve_all_calls = latest_resolves.filter("severity IS NULL").selectExpr(
        *SUBJECT_KEY_COLUMNS, "resolved AS swept"
    )
    creates = calls.filter("call_type = 'create'")
    resolve_cutoffs = (
        creates.select(*ALERT_KEY_COLUMNS)
        .distinct()
        .join(latest_resolves, list(ALERT_KEY_COLUMNS), "left")
        .join(resolve_all_calls, list(SUBJECT_KEY_COLUMNS), "left")
        .selectExpr(*ALERT_KEY_COLUMNS, "greatest(resolved, swept) AS closed")
    )
    unresolved_creates = salted_join(
        creates, resolve_cutoffs, ALERT_KEY_COLUMNS
    ).filter(f"closed IS NULL OR {_CALL_ORDER_EXPR} > closed")
    resolves = latest_resolves.selectExpr(
        "*", "resolved.*", "'resolve' AS call_type", "string(NULL) AS message"
    )
    return unresolved_creates.select(calls.columns).union(
        resolves.select(calls.columns)
    )


def open_alerts(compacted_calls: DataFrame) -> DataFrame:
    """Return each open alert and the call that opened it, given the output of ``compact_calls``."""
    return (
        compacted_calls.filter("call_type = 'create'")
        .groupBy(*ALERT_KEY_COLUMNS)
        .agg(*to_aliased_columns(**_OPENING_CALL_AGG))
        .selectExpr(
            *ALERT_KEY_COLUMNS,
            "opening.call_id",
            "opening.message",
            "opening.ts AS opened_at",
        )
    )
