"""Test the parallel rate limit replay against a sequential reference implementation."""

from collections import Counter

import pytest

from holdfast.operators.throttle import (
    RateLimit,
    get_rate_limit_requests,
    refused_requests,
)
from holdfast.queries import monitoring
from tests.rate_limit import (
    generate_high_traffic_log,
    limited_requests,
    reference_rejections,
)
from tests.support import frame, collect_sorted_rows, read_stored_rows


@pytest.mark.parametrize(
    "limit",
    [
        RateLimit(1, 1),
        RateLimit(5, 10),
        RateLimit(5, 10, slice_instants=25),
        RateLimit(999),
    ],
)
def test_parallel_replay_matches_sequential_reference(spark, limit):
    log = generate_high_traffic_log(limit.requests)
    rejected_df = refused_requests(
        get_rate_limit_requests(frame(spark, "request_log", log)), limit
    )
    assert collect_sorted_rows(rejected_df) == reference_rejections(log, limit)


def test_throttle_audit_and_stream_match_reference(spark, medium_dir):
    log = read_stored_rows(medium_dir, "request_log")
    rejections = reference_rejections(log)
    assert (
        collect_sorted_rows(monitoring.throttle_stream(spark, medium_dir))
        == rejections
        != []
    )

    expected = []
    for client, count in sorted(
        Counter(client for _, client, _ in limited_requests(log)).items()
    ):
        rejection_times = [
            ts for _, rejected_client, ts in rejections if rejected_client == client
        ]
        first_ts = min(rejection_times, default=None)
        last_ts = max(rejection_times, default=None)
        expected.append(
            (
                client,
                count,
                count - len(rejection_times),
                len(rejection_times),
                first_ts,
                last_ts,
            )
        )
    assert collect_sorted_rows(monitoring.throttle_audit(spark, medium_dir)) == expected
