"""Tests for secret scanning and redaction. All credentials in this module are dummy values."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from holdfast.llm import queries
from holdfast.llm.secret_scan import (
    ALLOW_LIST,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
)
from tests.support import read_stored_rows

RANDOM_KEY = "q8Zr3VxL0pWm7KdT2yHb9NcF"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text or "")
            if len(match[2]) >= 12
        ],
        "access": [
            match
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 18
        ],
        "hex": [
            match
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 16
        ],
    }
    return sorted(
        (
            (kind, *match.span())
            for kind, matches in matches_by_kind.items()
            for match in matches
        ),
        key=lambda span: span[1],
    )


def collect_secret_spans(
    spark, texts: list[str | None], **options
) -> list[list[tuple]]:
    spans_by_doc = collect_by_doc_id(
        scan_secrets(documents(spark, texts), **options), "spans"
    )
    return [[tuple(span.values()) for span in spans] for spans in spans_by_doc]


def test_pattern_spans_match_brute_force(spark):
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "passwd",
        *"='\" ",
        ": ",
        "AKIA",
        "QWERTY7",
        "0f0f0f0f",
        "😀",
        "x",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "token: secret = abcdefghijklmn",
        f"{generate_text(0, 50_000)} é {'0a' * 8} " + f"{'1b' * 9} " * 3000,
    ]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    actual = [
        [span for span in spans if span[0] != "entropy"]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert actual == list(map(pattern_spans, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_sliding_window_entropy_matches_brute_force(spark):
    def compute_entropy(window: str) -> float:
        return -sum(
            count / 20 * math.log2(count / 20) for count in Counter(window).values()
        )

    rng = random.Random(1)
    texts = [
        "".join(rng.choices(string.hexdigits[: n % 22 + 1], k=20 + n))
        for n in range(80)
    ]
    entropy_df = documents(spark, texts).withColumn(
        "peak", max_window_entropy(col("text"), string.hexdigits)
    )
    expected = [
        max(compute_entropy(text[n : n + 20]) for n in range(len(text) - 19))
        for text in texts
    ]
    assert collect_by_doc_id(entropy_df, "peak") == pytest.approx(expected, abs=1e-9)


def test_entropy_detects_unlabelled_keys_and_allow_list_suppresses_false_positives(
    spark,
):
    keys = [RANDOM_KEY, "9F3A7C01B5E8D2469ACE73B1", "x" * 300 + RANDOM_KEY + "x" * 300]
    non_secrets = [
        "3f2b8c1e-9d4a-4e7b-a6c5-0f1e2d3c4b5a",
        "src/main/java/QuickBrownFox2/JumpsOver",
        generate_text(0, 500),
    ]
    non_secrets += [
        f"sha512-{RANDOM_KEY}",
        f"EXAMPLE{RANDOM_KEY}",
        "thequickbrownfoxjumpsoverdogs",
        "x1" * 20,
    ]
    assert collect_secret_spans(spark, [*keys, *non_secrets]) == [
        [("entropy", 0, len(key))] for key in keys
    ] + [[]] * len(non_secrets)
    texts = [RANDOM_KEY, f"secret={RANDOM_KEY}"]
    assert collect_secret_spans(spark, texts, allow_list=[*ALLOW_LIST, "^q8Zr"]) == [
        [],
        [("assign", 0, 31)],
    ]


def test_redaction_merges_contiguous_spans_and_preserves_rows(spark):
    digest = "5d41402abc4b2a76"
    texts = [
        *EDGE_CASE_TEXTS,
        f'😀 token = "{digest}" and {RANDOM_KEY}.',
        digest,
        f"{digest}AKIA{'Q' * 14} end",
    ]
    docs = documents(spark, texts)
    assert redact_secrets(docs).columns == docs.columns
    redacted_texts = ['😀 [REDACTED]" and [REDACTED].', "[REDACTED]", "[REDACTED] end"]
    assert collect_by_doc_id(redact_secrets(docs), "text") == [
        *EDGE_CASE_TEXTS,
        *redacted_texts,
    ]
    assert (
        scan_secrets(
            table(
                spark, [(None, "a"), (1, "a"), (1, "a")], "doc_id bigint, text string"
            )
        ).count()
        == 3
    )
    assert scan_secrets(documents(spark, [])).count() == 0


def test_query_finds_secrets_in_sample_corpus_without_python_udfs_or_shuffle(
    spark, medium_dir, capsys
):
    result_df = queries.secret_scan(spark, medium_dir)
    expected = []
    for spans in (
        pattern_spans(row["text"]) for row in read_stored_rows(medium_dir, "documents")
    ):
        kind_counts = Counter(span[0] for span in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                kind_counts["assign"],
                kind_counts["access"],
                kind_counts["hex"],
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert (
        collect_by_doc_id(result_df, "n_assign", "n_access", "n_hex", "base_sha256")
        == expected
    )
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
