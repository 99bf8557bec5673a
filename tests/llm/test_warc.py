import io
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from holdfast.llm import queries, queries_sql
from holdfast.llm.warc import WarcArchive, extract_page_id
from tests.llm.texts import generate_text, table
from tests.support import assert_results_equal, collect_sorted_rows, run_sql

PAGES_SCHEMA = "page_id bigint, url string, html string"


def collect_payloads(records_df) -> list[tuple]:
    return collect_sorted_rows(
        records_df.select(
            extract_page_id("record_id"),
            extract_page_id("refers_to"),
            "payload_bytes",
            "payload",
        )
    )


def test_round_trip_preserves_pages_and_stores_duplicate_payloads_as_revisits(
    spark, tmp_path
):
    warc_like_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    originals = [
        None,
        "",
        "é" * 50,
        "x" * 99,
        "x" * 99,
        warc_like_html,
        generate_text(0, 200_000),
    ]
    rows = [
        (n, f"https://example.org/{n}", html)
        for n, html in enumerate([*originals, *["é" * 50] * 300])
    ]
    rows += [
        (-1, None, "first"),
        (-1, None, "second"),
        (None, "https://example.org", "no id"),
        (-2, "a b\r\nü", ""),
    ]
    archive = WarcArchive(spark, str(tmp_path / "with space"))
    archive.write(table(spark, rows, PAGES_SCHEMA), datetime(2025, 3, 1, tzinfo=UTC))

    payloads = {-2: b"", -1: b"second"} | {
        n: (html or "").encode() for n, html in enumerate(originals)
    }
    responses = [(n, None, len(payload), payload) for n, payload in payloads.items()]
    assert collect_payloads(archive.read()) == responses + [
        (n, 2, 100, None) for n in range(7, 307)
    ]
    headers = collect_sorted_rows(
        archive.read().select(extract_page_id("record_id"), "url", "date")
    )[:3]
    assert [url for _, url, _ in headers] == [
        "a%20b%0D%0A%C3%BC",
        None,
        "https://example.org/0",
    ]
    assert headers[0][2] == "2025-03-01T00:00:00Z"
    with pytest.raises(FileExistsError):
        archive.write(table(spark, rows, PAGES_SCHEMA))


def test_bundles_are_standard_zstd_and_fetch_reads_only_requested_frames(
    spark, tmp_path
):
    archive = WarcArchive(spark, str(tmp_path))
    rows = [(n, None, generate_text(n, 80)) for n in range(400)]
    archive.write(
        table(spark, rows, PAGES_SCHEMA), frame_bytes=4000, bundle_bytes=20_000
    )
    bundles = list((tmp_path / "bundles").iterdir())
    compressed = b"".join(path.read_bytes() for path in bundles)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(compressed), read_across_frames=True)
        .read()
    )
    assert (
        len(bundles) > 3
        and decompressed.count(b"WARC/1.1\r\nWARC-Type: response") == 400
    )

    # Deliberately corrupt the first frame of every bundle.
    for path in bundles:
        path.write_bytes(path.read_bytes()[:40] + b"damage" + path.read_bytes()[46:])
    requested_df = archive.index().filter("frame = 2 AND offset > 0")
    page_ids = sorted(
        row[0] for row in requested_df.select(extract_page_id("record_id")).collect()
    )
    assert page_ids and [
        row[3] for row in collect_payloads(archive.fetch(requested_df))
    ] == [generate_text(n, 80).encode() for n in page_ids]
    with pytest.raises(PythonException, match="ZstdError"):
        archive.read().count()


def test_empty_archive_ignores_partial_output_from_failed_task(spark, tmp_path):
    (tmp_path / "bundles").mkdir()
    (tmp_path / "bundles" / "unfinished.warc.zst").write_bytes(b"half")
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(table(spark, [], PAGES_SCHEMA))
    assert archive.read().count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    assert_results_equal(
        queries.warc_round_trip(spark, medium_dir),
        run_sql(medium_dir, queries_sql.WARC_ROUND_TRIP_SQL),
    )
