"""Command-line interface: ``python -m holdfast <job> --workspace <folder> ...``.

If validation fails or an input or model is missing, the job prints the error and exits with status 1.
"""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame

from holdfast.customers import IDENTIFIER_COLUMNS, NUMERIC_FEATURES
from holdfast.functions.scores import DECISION_THRESHOLD
from holdfast.models.base import VersionedModel
from holdfast.models.bundle import ModelBundle
from holdfast.models.linear import PRODUCTION_VERSION, load_model, load_models
from holdfast.operators.cleaning import CUSTOMER_FILLS, fill_customers
from holdfast.operators.hosts import gauge_metrics
from holdfast.operators.preprocessing import fit_fills
from holdfast.operators.selection import MAX_FOREST_ROWS
from holdfast.operators.shapley import ORDERINGS
from holdfast.operators.trends import daily_trend
from holdfast.plans import (
    analysis,
    logs,
    monitoring,
    preparation,
    serving,
    training,
    workflows,
)
from holdfast.session import build_session
from holdfast.sources import storage
from holdfast.sources.exports import exports_from_folder
from holdfast.sources.tables import stream_path
from holdfast.sources.workspace import Workspace
from holdfast.streaming import aggregates, revisions
from holdfast.streaming.job import StreamJob
from holdfast.streaming.serving import scoring_service

type Job = Callable[[argparse.Namespace, Workspace], object]

# Maps each monitor name to its source table type and streaming job factory.
MONITORS = {
    "daily-metrics": ("prediction_log", aggregates.daily_metrics),
    "churn-shares": ("prediction_log", aggregates.churn_shares),
    "event-counters": ("request_log", aggregates.event_counters),
    "error-rates": ("request_log", aggregates.error_rates),
    "tail-latencies": ("request_log", aggregates.tail_latencies),
    "throttled-requests": ("request_log", revisions.throttled_requests),
    "resource-alerts": ("host_samples", aggregates.resource_alerts),
    "heartbeat-gaps": ("host_samples", revisions.heartbeat_gaps),
    "open-alerts": ("alert_calls", revisions.open_alerts),
}

OPTIONS = {
    "csv": {"--input": {"required": True, "help": "folder of CSV exports"}},
    "table": {"--input": {"required": True, "help": "Parquet file or folder"}},
    "customers": {
        "--input": {
            "help": "customers in Parquet or a .csv file (default: the workspace's stage)"
        }
    },
    "model": {
        "--model-terms": {
            "help": "Parquet table of saved logistic models (default: the workspace's best model)"
        },
        "--model-version": {
            "default": PRODUCTION_VERSION,
            "help": "the version to take from --model-terms",
        },
    },
    "models": {
        "--model-terms": {
            "required": True,
            "help": "Parquet table of saved logistic models",
        }
    },
    "background": {
        "--background": {
            "required": True,
            "help": "Parquet table of comparison customers",
        }
    },
    "threshold": {
        "--threshold": {
            "type": float,
            "default": DECISION_THRESHOLD,
            "help": "flag from this probability",
        }
    },
    "recipe": {
        "--full": {
            "action": "store_true",
            "help": "add indicator, interaction and power features",
        },
        "--forest-rows": {
            "type": int,
            "default": MAX_FOREST_ROWS,
            "help": "rows for the forest that ranks features",
        },
    },
    "axes": {
        "--features": {
            "nargs": "+",
            "choices": NUMERIC_FEATURES,
            "default": NUMERIC_FEATURES,
            "help": "cluster by",
        },
    },
    "version": {
        "--version": {
            "default": training.NEW_VERSION,
            "help": "the version to save the models under",
        }
    },
    "peers": {
        "--background-rows": {
            "type": int,
            "default": workflows.BACKGROUND_ROWS,
            "help": "comparison customers",
        },
        "--orderings": {
            "type": int,
            "default": ORDERINGS,
            "help": "feature orders per comparison customer",
        },
    },
    "look-back": {
        "--days": {"type": int, "default": 7, "help": "how many days to look back"},
        "--as-of": {
            "type": date.fromisoformat,
            "help": "the last date (default: the latest in the rollup)",
        },
    },
    "service": {
        "--requests": {"required": True, "help": "Parquet table of the access log"},
        "--host-samples": {"required": True, "help": "Parquet table of host samples"},
    },
    "grids": {
        "--full-grids": {
            "action": "store_true",
            "help": "search all 27 forests and 243 boosted models",
        }
    },
    "restart": {
        "--from-start": {
            "action": "store_true",
            "help": "do not resume an interrupted run",
        }
    },
    "load": {
        "--load-id": {"type": int, "required": True, "help": "the number of this load"}
    },
    "stream": {
        "--every": {
            "help": "keep running at an interval like '1 minute' (default: stop when caught up)"
        }
    },
    "monitor": {"monitor": {"choices": list(MONITORS)}},
}
_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_job(*option_groups: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[job.__name__.replace("_", "-")] = (job, option_groups)
        return job

    return register


def _read_table(path: str, workspace: Workspace) -> DataFrame:
    return workspace.spark.read.parquet(
        storage.require_path(workspace.spark, path, "Parquet table")
    )


def _load_customers(
    args: argparse.Namespace, workspace: Workspace, stage: str | None = None
) -> DataFrame:
    if not args.input:
        return workspace.read_table(stage or workspace.most_refined_stage())
    if args.input.lower().endswith(".csv"):
        return exports_from_folder(workspace.spark, args.input).records()
    return _read_table(args.input, workspace)


def _load_model(args: argparse.Namespace, workspace: Workspace) -> VersionedModel:
    if args.model_terms:
        return load_model(_read_table(args.model_terms, workspace), args.model_version)
    return ModelBundle.load(
        workspace.spark, workspace.path("models", training.BEST_MODEL)
    )


def _get_model_families(args: argparse.Namespace) -> dict:
    return training.FULL_FAMILIES if args.full_grids else training.FAMILIES


def _run_streaming_job(job: StreamJob, args: argparse.Namespace) -> None:
    job.start(args.every).awaitTermination()


@_register_job("csv")
def load(args: argparse.Namespace, workspace: Workspace) -> None:
    """Validate CSV exports and publish the accepted ones as the interim stage."""
    preparation.load_exports(
        exports_from_folder(workspace.spark, args.input), workspace
    ).require_published()


@_register_job("customers")
def clean(args: argparse.Namespace, workspace: Workspace) -> None:
    """De-identify, impute, scale and encode customer data, and publish the cleaned stage."""
    preparation.clean(
        _load_customers(args, workspace, "interim"), workspace
    ).require_published()


@_register_job("customers", "recipe")
def features(args: argparse.Namespace, workspace: Workspace) -> None:
    """Derive and rank features, and publish the feature stage. Missing values in raw input are imputed first."""
    if not args.input:
        imputed_df, imputer = preparation.cleaned_stage(workspace)
    elif set(IDENTIFIER_COLUMNS) <= set(
        (customers := _load_customers(args, workspace)).columns
    ):
        imputed_df, imputer = fill_customers(customers)
    else:
        imputer = fit_fills(customers, CUSTOMER_FILLS)
        imputed_df = imputer.fill(customers)
    keys = workflows.row_keys(imputed_df)
    preparation.derive_features(
        imputed_df,
        imputer,
        workspace,
        keys,
        args.full,
        max_forest_rows=args.forest_rows,
    )


@_register_job("csv", "restart")
def prepare(args: argparse.Namespace, workspace: Workspace) -> None:
    """Run load, clean and features in order."""
    read_exports = partial(exports_from_folder, workspace.spark, args.input)
    workflows.prepare_data(args.input, read_exports, workspace, not args.from_start)


@_register_job("customers")
def explore(args: argparse.Namespace, workspace: Workspace) -> None:
    """Report the headline churn rates."""
    analysis.explore(_load_customers(args, workspace), workspace)


@_register_job("customers", "axes")
def segment(args: argparse.Namespace, workspace: Workspace) -> None:
    """Cluster customers, then profile and save the resulting segments."""
    customers = _load_customers(args, workspace)
    analysis.segment(
        customers, workspace, workflows.row_keys(customers), features=args.features
    )


@_register_job("customers")
def assign_segments(args: argparse.Namespace, workspace: Workspace) -> None:
    """Assign customers to the saved segments. Defaults to the most recently loaded customers."""
    new_customers = _load_customers(args, workspace, "interim")
    analysis.assign_segments(
        new_customers, workspace, workflows.row_keys(new_customers)
    )


@_register_job("customers", "grids", "version")
def train(args: argparse.Namespace, workspace: Workspace) -> None:
    """Tune three model families on the ten raw features, then calibrate and save the best model."""
    customers = _load_customers(args, workspace)
    keys = workflows.row_keys(customers)
    training.train_and_select(
        customers, workspace, keys, _get_model_families(args), version=args.version
    )


@_register_job("grids", "version")
def train_selected(args: argparse.Namespace, workspace: Workspace) -> None:
    """Train on the features selected by the features job. The saved models derive them from raw customer data."""
    training.train_on_selected(workspace, _get_model_families(args), args.version)


@_register_job()
def model_info(args: argparse.Namespace, workspace: Workspace) -> None:
    """Print the name, version, training time, features and metrics of the best saved model."""
    bundle = ModelBundle.load(
        workspace.spark, workspace.path("models", training.BEST_MODEL)
    )
    print(json.dumps(bundle.describe(), indent=2))


@_register_job("customers", "model", "background")
def explain(args: argparse.Namespace, workspace: Workspace) -> None:
    """Compute feature attributions for a model's scores and audit its fairness."""
    customers = _load_customers(args, workspace)
    background = _read_table(args.background, workspace)
    analysis.explain_model(
        customers,
        workspace,
        workflows.row_keys(customers),
        _load_model(args, workspace),
        background,
    )


@_register_job("grids", "version", "peers", "restart")
def train_all(args: argparse.Namespace, workspace: Workspace) -> None:
    """Run segment, train and explain in order on the most refined stage."""
    settings = (
        _get_model_families(args),
        args.version,
        args.background_rows,
        args.orderings,
    )
    workflows.build_models(workspace, *settings, resume=not args.from_start)


@_register_job("customers", "models")
def check_models(args: argparse.Namespace, workspace: Workspace) -> None:
    """Evaluate every saved logistic model on labelled customers."""
    serving.check_models(
        _load_customers(args, workspace),
        workspace,
        load_models(_read_table(args.model_terms, workspace)),
    )


@_register_job("customers", "model", "threshold")
def score(args: argparse.Namespace, workspace: Workspace) -> None:
    """Score a customer table and quarantine its invalid rows."""
    serving.score_table(
        _load_customers(args, workspace),
        workspace,
        _load_model(args, workspace),
        args.threshold,
    )


@_register_job("table", "model", "threshold")
def score_uploads(args: argparse.Namespace, workspace: Workspace) -> None:
    """Score a table of uploaded CSV files and export the result as CSV."""
    serving.score_uploads(
        _read_table(args.input, workspace),
        workspace,
        _load_model(args, workspace),
        args.threshold,
    )


@_register_job("table", "model", "threshold")
def log_batches(args: argparse.Namespace, workspace: Workspace) -> None:
    """Score stored batch requests and add their summaries to the batch log."""
    serving.log_batch_requests(
        _read_table(args.input, workspace),
        workspace,
        _load_model(args, workspace),
        args.threshold,
    )


@_register_job("table", "model", "threshold", "stream")
def score_requests(args: argparse.Namespace, workspace: Workspace) -> None:
    """Score and log requests as their files arrive, and update the daily rollup."""
    requests = stream_path(workspace.spark, args.input, "score_requests")
    _run_streaming_job(
        scoring_service(
            requests, workspace, _load_model(args, workspace), args.threshold
        ),
        args,
    )


@_register_job("table", "load")
def load_predictions(args: argparse.Namespace, workspace: Workspace) -> None:
    """Append predictions to the log and refresh the daily rollup for the affected dates."""
    logs.load_predictions(_read_table(args.input, workspace), workspace, args.load_id)


@_register_job("look-back")
def trend(args: argparse.Namespace, workspace: Workspace) -> None:
    """Print and publish the daily prediction trend, reading only the rollup."""
    report = workspace.write_report(
        "daily_trend",
        daily_trend(logs.recent_metrics(workspace, args.days, args.as_of)),
    )
    report.orderBy("recency_rank").show(args.days + 1)


@_register_job("table", "service")
def weekly_report(args: argparse.Namespace, workspace: Workspace) -> None:
    """Report weekly predictions, drift, accuracy and alerts, using the input customer table as the reference."""
    tables = [
        _read_table(path, workspace)
        for path in (args.input, args.requests, args.host_samples)
    ]
    monitoring.weekly_report(workspace, *tables)


@_register_job("table")
def log_metrics(args: argparse.Namespace, workspace: Workspace) -> None:
    """Append gauge metrics from host samples to the metric log."""
    logs.append_metrics(gauge_metrics(_read_table(args.input, workspace)), workspace)


@_register_job("monitor", "table", "stream")
def watch(args: argparse.Namespace, workspace: Workspace) -> None:
    """Update a monitoring table as log files arrive."""
    table, monitor = MONITORS[args.monitor]
    _run_streaming_job(
        monitor(stream_path(workspace.spark, args.input, table), workspace), args
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Customer retention analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, option_groups) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(run=job)
        subparser.add_argument(
            "--workspace", required=True, help="folder for stages, reports and models"
        )
        for group in option_groups:
            for flag, kwargs in OPTIONS[group].items():
                subparser.add_argument(flag, **kwargs)
    args = parser.parse_args(argv)
    try:
        args.run(args, Workspace(build_session(), args.workspace))
    except (
        preparation.ValidationError,
        FileNotFoundError,
        ValueError,
        IllegalArgumentException,
    ) as error:
        print(f"holdfast: {error}", file=sys.stderr)
        return 1
    return 0
