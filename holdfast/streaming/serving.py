"""Streaming job for the scoring service."""

from pyspark.sql import DataFrame

from holdfast.functions.scores import DECISION_THRESHOLD
from holdfast.models.base import VersionedModel
from holdfast.plans.logs import prediction_log
from holdfast.plans.serving import serve_requests
from holdfast.sources.workspace import Workspace
from holdfast.streaming.job import StreamJob


def scoring_service(
    requests: DataFrame,
    workspace: Workspace,
    model: VersionedModel,
    threshold: float = DECISION_THRESHOLD,
) -> StreamJob:
    """Build a job that validates, scores and logs incoming requests and updates the log's daily rollup.

    Log writes are deduplicated against existing records, so late duplicates and replayed micro-batches are not logged
    twice, and the stream itself is stateless.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        serve_requests(batch_df, workspace, model, threshold)

    return StreamJob(
        workspace,
        "scoring_service",
        requests,
        process_batch,
        prediction_log(workspace).read,
    )
