"""Sequential reference rate limiter and a request log generator. All keys and addresses are synthetic."""

from collections import defaultdict
from datetime import timedelta

import numpy as np

from holdfast.operators.throttle import RateLimit
from tests.support import at


def get_client_key(request: dict) -> str:
    if request.get("api_key"):
        return f"api_key:{request['api_key']}"
    if request.get("forwarded_for"):
        return "ip:" + request["forwarded_for"].partition(",")[0].strip()
    return (
        "ip:unknown"
        if request.get("client_host") is None
        else f"ip:{request['client_host']}"
    )


def limited_requests(log: list[dict]) -> list[tuple]:
    requests = {
        (r["request_id"], get_client_key(r), r["ts"])
        for r in log
        if not r["endpoint"].startswith("/health")
    }
    return sorted(requests, key=lambda request: (request[2], request[0]))


def reference_rejections(
    log: list[dict], limit: RateLimit = RateLimit()
) -> list[tuple]:
    accepted_by_client = defaultdict(list)
    rejected = []
    for request_id, client, ts in limited_requests(log):
        recent = accepted_by_client[client][-limit.requests :]
        if len(recent) == limit.requests and recent[0] >= ts - timedelta(
            seconds=limit.seconds
        ):
            rejected.append((request_id, client, ts))
        else:
            accepted_by_client[client].append(ts)
    return sorted(rejected)


def generate_high_traffic_log(seed: int) -> list[dict]:
    """Generate a log with one hot client, three intermittent clients, many timestamp ties and some duplicates."""
    rng = np.random.default_rng(seed)
    clients = [{"api_key": "hot"}] * 9 + [
        {"api_key": "HOT"},
        {"api_key": "", "forwarded_for": "\t::1 , ::2"},
        {},
    ]
    log = [
        {
            "request_id": request_id,
            "ts": at(int(rng.integers(100))),
            "endpoint": "/predict",
            **rng.choice(clients),
        }
        for request_id in rng.permutation(500).tolist()
    ]
    burst = [
        {"request_id": 900 - n, "ts": at(50), "endpoint": "/Health", "client_host": ""}
        for n in range(40)
    ]
    exempt = [
        {
            "request_id": 1000 + n,
            "ts": at(50),
            "endpoint": "/health/ready",
            "api_key": "HOT",
        }
        for n in range(9)
    ]
    return log + log[:50] + burst * 2 + exempt
