"""Edge-case rows for the input tables. All data is synthetic, including keys and corrupted text."""

import json

from holdfast.customers import FEATURES, SOURCE_HEADERS
from tests.support import BASE_CUSTOMER, INF, NAN, at

SECONDS_PER_DAY = 86_400
HEADER = ",".join(SOURCE_HEADERS.values())
UPLOAD_HEADER = ",".join(SOURCE_HEADERS[feature] for feature in FEATURES)
UPLOAD_LINE = "650,France,Female,40,5,1000.5,1,1,0,50000"


def line(row_number: int, **overrides: str) -> str:
    """Build one CSV line of a customer export."""
    return ",".join(
        map(
            str,
            {
                **BASE_CUSTOMER,
                "row_no": row_number,
                "customer_id": row_number,
                **overrides,
            }.values(),
        )
    )


def payload(**overrides) -> dict:
    """Build a scoring request payload for one customer."""
    return {
        SOURCE_HEADERS[feature]: BASE_CUSTOMER[feature] for feature in FEATURES
    } | overrides


_CUSTOMERS = [
    dict.fromkeys(BASE_CUSTOMER),
    {**dict.fromkeys(FEATURES), "exited": 1},
    {"balance": NAN, "estimated_salary": INF},
    {"balance": -INF, "estimated_salary": NAN, "exited": 1},
    {"balance": -0.0, "tenure": -1, "age": 0, "num_of_products": 0},
    {"balance": -25.5, "estimated_salary": 0.001, "credit_score": 851, "age": 101},
    {"geography": "Atlantis", "credit_score": None, "estimated_salary": None},
    {"geography": "", "gender": "", "surname": ""},
    {"geography": "O'Land \\ `x`", "gender": "12.5", "surname": "1e5", "exited": 1},
    {"geography": "\U0001f3f4", "surname": "\U0001f600"},
    {"geography": "Ａ", "gender": " Male", "exited": -1},
    *(
        {"age": age, "credit_score": score}
        for age, score in ((30, 580), (35, 670), (55, 740), (60, 850), (100, 300))
    ),
    {"has_cr_card": 2, "is_active_member": None, "exited": 2},
    {"customer_id": 77, "exited": 1},
    {"customer_id": 77, "exited": 0, "age": 90},
    {"customer_id": 77, "exited": None, "age": 95},
]

_EXPORTS = [
    None,
    b"",
    b"\r\n\n",
    HEADER.encode(),
    f"\n\n{HEADER}\r\n\r\n{line(1)}\r\n{line(2, exited='1')}".encode(),
    f"{HEADER}\n{line(1, surname='Müller')}\n".encode("latin-1"),
    f"{HEADER}\n{line(1, surname='Müller')}\n".encode("utf-8-sig"),
    f"{HEADER},Age,Note\n{line(1)},17,x\n".encode(),
    "\n".join(
        [
            HEADER.replace("Age", '"Age"'),
            line(1, surname='"a,""b"""', age='"41"', gender='""'),
        ]
    ).encode(),
    f"{HEADER}\n{line(1, age='4e1', credit_score='+702.9')}\n{line(2, customer_id='1.0')}\n".encode(),
    f"{HEADER}\n{line(1, age=' 40', balance='NaN', tenure='5.', exited='.5')}\n".encode(),
    f"{HEADER}\n{line(1, customer_id='9007199254740993')}\n{line(2, customer_id='9007199254740992')}".encode(),
    f"{HEADER}\n{line(1, row_no='99999999999999999999', estimated_salary='1e999', balance='-3')}\n1,2\n \n".encode(),
    f"{HEADER}\n{line(1, age='17', credit_score='901', geography='france', gender=' Male')}\n".encode(),
    b"Exited,age,CustomerId\n1,40,5\n",
]

_UPLOADS = [
    ("empty.csv", None),
    ("blank.csv", " \n\t\r\n"),
    ("header.csv", UPLOAD_HEADER),
    ("list.csv.txt", f"{UPLOAD_HEADER}\n{UPLOAD_LINE}"),
    ("narrow.csv", "CreditScore,Age\n650,40"),
    (
        "LOUD.CsV",
        f"\n \n{UPLOAD_HEADER.upper().replace(',', ' ,\t')}\r\n\r\n{UPLOAD_LINE.replace(',', '\t, ')}\r\n",
    ),
    ("twice.csv", f"{UPLOAD_HEADER},age\n{UPLOAD_LINE},35.7\n{UPLOAD_LINE},3.6e1"),
    ("short.csv", f"{UPLOAD_HEADER}\n{UPLOAD_LINE}\n650,France\n,,,forty,,Infinity"),
    ("long.csv", "\n".join([UPLOAD_HEADER, *[UPLOAD_LINE] * 1001])),
]

_REQUEST_BODIES = [
    (
        "/predict",
        json.dumps(
            payload(CreditScore=640.0, Age="31", Balance="2.5e3", Extra={"deep": [1]})
        ),
    ),
    ("/predict", json.dumps(payload(Balance=1e22))),
    ("/predict", json.dumps(payload(Age=35.5))),
    ("/predict", json.dumps(payload(HasCrCard=True))),
    ("/predict", json.dumps(payload(Balance="Infinity"))),
    ("/predict", json.dumps(payload()) + " trailing"),
    ("/predict", json.dumps(payload())[:-1]),
    ("/predict", json.dumps(payload()).replace('"', "'")),
    ("/predict", json.dumps(payload()).replace("Tenure", "tenure")),
    ("/predict", json.dumps([payload()])),
    ("/predict", json.dumps({"customers": [payload()]})),
    ("/predict", "null"),
    ("/predict", ""),
    ("/Predict", json.dumps(payload())),
    ("/predict/batch", json.dumps(payload())),
    ("/predict/batch", json.dumps({"customers": []})),
    ("/predict/batch", json.dumps({"customers": payload()})),
    ("/predict/batch", json.dumps({"customers": [payload(), None]})),
    ("/predict/batch", json.dumps({"customers": [payload(), 5]})),
    (
        "/predict/batch",
        json.dumps({"customers": [payload(), payload(Geography="france")]}),
    ),
    ("/predict/batch", json.dumps({"customers": [payload(), payload()]})[:-1]),
    (
        "/predict/batch",
        json.dumps(
            {"customers": [payload(Age=18 + n % 80) for n in range(1001)], "note": 1}
        ),
    ),
]

_BASE_PREDICTION = {
    "ts": at(0),
    "prediction_type": "single",
    "customer_id": 77,
    "model_version": "1.0.0",
}
_PREDICTIONS = [
    *(
        {"churn_probability": p}
        for p in (0.0, 0.1, 0.3, 0.5, 0.7, 1.0, -0.1, 1.5, NAN, INF, None)
    ),
    {
        "churn_probability": 0.9,
        "model_version": "one class",
        "risk_level": "high",
        "confidence": NAN,
    },
    {"customer_data": '{"Geography": "Spain", "Age": 4'},
    {
        "customer_data": json.dumps(
            payload(Geography="Atlantis", Gender=None, Age="forty", Balance="12.5")
        )
    },
    {"ts": at(8 * SECONDS_PER_DAY + 10 * 3600)},
    {"ts": at(2 * SECONDS_PER_DAY)},
    {"ts": at(2 * SECONDS_PER_DAY - 1e-6)},
    {"ts": at(47 * SECONDS_PER_DAY + 0.999999), "customer_data": "{}"},
    {"ts": at(17 * SECONDS_PER_DAY + 0.999999), "risk_level": "Low"},
    {
        "ts": at(17 * SECONDS_PER_DAY + 0.999998),
        "risk_level": "Low",
        "created_at": at(31.5 * SECONDS_PER_DAY),
    },
    *(
        {
            "churn_probability": 1.0,
            "churn_prediction": True,
            "risk_level": "High",
            "customer_data": json.dumps(fields),
        }
        for fields in [
            payload(Balance=amount) for amount in (-24.5, 12345.5, -0.2, None, 1e9)
        ]
        * 7
    ),
    *(
        {"ts": at(5 * SECONDS_PER_DAY + n / 11), "churn_prediction": n % 10 > 0}
        for n in range(7500)
    ),
]

_REQUESTS = [
    *(
        {
            "ts": at(SECONDS_PER_DAY + n),
            "status_code": 500 + n % 4,
            "duration_ms": 2000 if n % 15 else 6000,
        }
        for n in range(600)
    ),
    *(
        {"duration_ms": duration}
        for duration in (NAN, INF, -INF, None, 0.0, 5.0, 10000.0)
    ),
    {"http_method": "post", "status_code": None, "error_type": "", "batch_size": 0},
    {"endpoint": "/never/finished", "status_code": 404},
    {"ts": at(-1e-6)},
]

_METRIC_SAMPLES = [
    *(
        {"ts": at(30 * n), "cpu_pct": cpu}
        for n, cpu in enumerate([90.0, *[95.0] * 10, NAN, *[90.5] * 10, INF, 80.0])
    ),
    *(
        {"host_name": "ODD", "ts": at(seconds)}
        for seconds in (0, 60, 120.000001, 46 * SECONDS_PER_DAY - 60)
    ),
    *(
        {"host_name": 'never "up"', "ts": at(seconds), "is_up": False}
        for seconds in (0, 59, 46 * SECONDS_PER_DAY)
    ),
]

_ALERT_CALLS = [
    ("resolve", None, 0),
    ("create", None, 1),
    ("create", "warning", 2),
    ("create", "warning", 2),
    ("create", "unheard of", 2),
    ("resolve", "error", 3),
    ("resolve", None, 4),
    ("create", "warning", 4),
    ("snooze", "warning", 5),
    ("create", "info", 6),
    ("resolve", "info", 6),
]


def _duplicate_rows(rows) -> list[dict]:
    return 2 * list(rows)


EDGE_CASE_ROWS = {
    "bank_customers": [
        {**BASE_CUSTOMER, "record_id": n, **row} for n, row in enumerate(_CUSTOMERS * 2)
    ],
    "review_profiles": [
        {**BASE_CUSTOMER, "profile_id": n, **row} for n, row in enumerate(_CUSTOMERS)
    ],
    "customer_files": [
        {
            "file_id": n,
            "file_name": f"odd {n}+.csv",
            "received_at": at(SECONDS_PER_DAY - n),
            "content": content,
        }
        for n, content in enumerate(_EXPORTS)
    ],
    "score_uploads": [
        {"upload_id": n, "file_name": name, "uploaded_at": at(0), "content": content}
        for n, (name, content) in enumerate(_UPLOADS)
    ],
    "score_requests": _duplicate_rows(
        {"request_id": f"odd-{n}", "ts": at(n), "endpoint": endpoint, "body": body}
        for n, (endpoint, body) in enumerate(_REQUEST_BODIES)
    ),
    "prediction_log": [
        {**_BASE_PREDICTION, "prediction_id": n, **row}
        for n, row in enumerate(_PREDICTIONS)
    ],
    "request_log": _duplicate_rows(
        {
            "request_id": n,
            "ts": at(SECONDS_PER_DAY),
            "http_method": "POST",
            "endpoint": "/predict",
            **row,
        }
        for n, row in enumerate(_REQUESTS)
    ),
    "host_samples": _duplicate_rows(
        {"host_name": "odd", "is_up": True, **row} for row in _METRIC_SAMPLES
    ),
    "alert_calls": _duplicate_rows(
        {
            "call_id": n,
            "ts": at(seconds),
            "host_name": "odd",
            "title": "",
            "call_type": call_type,
            "severity": severity,
        }
        for n, (call_type, severity, seconds) in enumerate(_ALERT_CALLS)
    ),
}
