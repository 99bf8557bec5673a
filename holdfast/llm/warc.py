"""Web archives stored as seekable Zstandard bundles of WARC records, with an index from record id to frame and offset.

Tasks stream records to uniquely named files in ``bundles/`` and return index rows, which Spark commits to ``index/``.
Readers go through the index, so orphaned files from failed tasks are never read. Bundles are accessed through
PyArrow, so the folder may be on a shared mount, HDFS, or an object store that PyArrow supports.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    octet_length,
    sha2,
    substring_index,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm import batches as arrays
from holdfast.llm.batches import Batches
from holdfast.llm.corpus import deduplicate_by_key
from holdfast.llm.seekable import SeekableReader, SeekableWriter
from holdfast.llm.warc_records import WarcRecord, parse_record
from holdfast.operators.joins import broadcast_if_small, salted_join
from holdfast.sources import storage
from holdfast.sources.storage import checkpoint_table

MIN_REVISIT_BYTES = 100
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
INDEX_BATCH_ROWS = 8192

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    dict.fromkeys(WarcRecord._fields, pa.string())
    | {"payload_bytes": pa.int64(), "payload": pa.binary()}
)


def extract_page_id(record_id_col: str) -> Column:
    """Extract the page id from a record id column."""
    return substring_index(record_id_col, ":", -1).cast("bigint")


@dataclass(frozen=True)
class WarcArchive:
    """A folder of WARC bundles and their index."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        fetched_at: datetime | None = None,
        frame_bytes: int = FRAME_BYTES,
        bundle_bytes: int = BUNDLE_BYTES,
    ) -> None:
        """Write one record per page from ``page_id``, ``url`` and ``html``. Raise if the archive already exists.

        Identical payloads of at least ``MIN_REVISIT_BYTES`` are stored once: the smallest id gets the response record
        and the others get revisit records. A null ``html`` is stored as empty, and a null or empty ``url`` reads back
        as null. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest by ``html``
        and ``url``. Other columns are ignored. An empty input produces an empty archive.
        """
        if storage.exists(self.spark, self._index_path):
            raise FileExistsError(f"There is an archive at {self.folder}")
        payloads = deduplicate_by_key(pages, "page_id", "html", "url").selectExpr(
            "page_id", "url", "CAST(coalesce(html, '') AS BINARY) AS payload"
        )
        date = (
            (fetched_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        build_records = partial(
            _build_page_records, f"urn:holdfast:{uuid.uuid4()}", date
        )
        write_bundles = partial(
            _write_bundles, self._bundles_uri, frame_bytes, bundle_bytes
        )

        def write_partition(batches: Batches) -> Batches:
            return (
                arrays.rows_to_batch(rows, INDEX_SCHEMA)
                for rows in batched(
                    write_bundles(build_records(batches)), INDEX_BATCH_ROWS
                )
            )

        with_revisits = payloads.join(
            broadcast_if_small(_find_revisits(payloads)), "page_id", "left"
        )
        with_revisits.mapInArrow(
            write_partition, from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(self._index_path)

    def index(self) -> DataFrame:
        """Read the index: the ``bundle``, ``frame`` and ``offset`` in the decompressed frame for each ``record_id``."""
        path = storage.require_path(self.spark, self._index_path, "archive index")
        return self.spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(path)

    def read(self) -> DataFrame:
        """Read all records, with one column per ``WarcRecord`` field. A payload digest mismatch raises an error."""
        uri = self._bundles_uri

        def read_bundles(batches: Batches) -> Batches:
            for bundle in chain.from_iterable(
                batch["bundle"].to_pylist() for batch in batches
            ):
                with _open_bundle(uri, bundle) as file:
                    reader = SeekableReader(file)
                    yield from (
                        _build_verified_batch(_parse_frame_records(reader.read(frame)))
                        for frame in range(reader.frames)
                    )

        bundles = self.index().where("frame = 0 AND offset = 0").select("bundle")
        return bundles.repartition(max(bundles.count(), 1)).mapInArrow(
            read_bundles, from_arrow_schema(RECORD_SCHEMA)
        )

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Look up records by ``record_id``, reading only the frames that contain them."""
        uri = self._bundles_uri

        def read_frames(batches: Batches) -> Batches:
            frames = chain.from_iterable(batch.to_pylist() for batch in batches)
            for bundle, bundle_frames in groupby(frames, itemgetter("bundle")):
                with _open_bundle(uri, bundle) as file:
                    reader = SeekableReader(file)
                    for frame in bundle_frames:
                        data = reader.read(frame["frame"])
                        yield _build_verified_batch(
                            parse_record(data, offset)[0] for offset in frame["offsets"]
                        )

        locations = self.index().join(
            record_ids.select("record_id"), "record_id", "left_semi"
        )
        offsets_by_frame = locations.groupBy("bundle", "frame").agg(
            collect_list("offset").alias("offsets")
        )
        return offsets_by_frame.sortWithinPartitions("bundle", "frame").mapInArrow(
            read_frames, from_arrow_schema(RECORD_SCHEMA)
        )

    @property
    def _index_path(self) -> str:
        return f"{self.folder}/index"

    @property
    def _bundles_uri(self) -> str:
        # Hadoop and PyArrow use different URI schemes for S3.
        return re.sub(
            r"^s3a:", "s3:", storage.qualify_path(self.spark, f"{self.folder}/bundles")
        )


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Map each page with a duplicate payload to its ``original`` page id. Shuffles digests rather than payloads."""
    large_payloads = payloads.where(octet_length("payload") >= MIN_REVISIT_BYTES)
    digests = checkpoint_table(
        large_payloads.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), count("*").alias("pages")
    )
    duplicates = salted_join(digests, originals.where("pages > 1"), ["digest"])
    return checkpoint_table(
        duplicates.where("page_id != original").select("page_id", "original")
    )


def _build_page_records(
    id_prefix: str, date: str, batches: Batches
) -> Iterator[WarcRecord]:
    for batch in arrays.split_batches_by_size(batches, "payload"):
        page_ids = batch["page_id"].to_pylist()
        original_ids = batch["original"].to_pylist()
        urls = arrays.to_strings(batch["url"])
        payloads = arrays.to_byte_strings(batch["payload"])
        for page_id, original_id, url, payload in zip(
            page_ids, original_ids, urls, payloads
        ):
            digest = hashlib.sha256(payload).hexdigest()
            response = WarcRecord(
                f"{id_prefix}:{page_id}", url, date, None, digest, len(payload), payload
            )
            yield (
                response
                if original_id is None
                else response._replace(
                    refers_to=f"{id_prefix}:{original_id}", payload=None
                )
            )


def _write_bundles(
    uri: str, frame_bytes: int, bundle_bytes: int, records: Iterator[WarcRecord]
) -> Iterator[tuple]:
    """Write records, rolling over to a new bundle at ``bundle_bytes``, and yield one index row per record."""
    file_system, folder = FileSystem.from_uri(uri)
    for first_record in records:
        file_system.create_dir(folder)
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        with file_system.open_output_stream(
            f"{folder}/{bundle}", compression=None
        ) as file:
            writer = SeekableWriter(file, frame_bytes)
            for record in chain([first_record], records):
                yield record.record_id, bundle, *writer.add(record.to_bytes())
                if file.tell() >= bundle_bytes:
                    break
            writer.finish()


def _open_bundle(uri: str, bundle: str) -> pa.NativeFile:
    file_system, folder = FileSystem.from_uri(uri)
    return file_system.open_input_file(f"{folder}/{bundle}")


def _parse_frame_records(data: bytes) -> Iterator[WarcRecord]:
    offset = 0
    while offset < len(data):
        record, offset = parse_record(data, offset)
        yield record


def _build_verified_batch(records: Iterable[WarcRecord]) -> pa.RecordBatch:
    records = list(records)
    for record in records:
        if (
            record.payload is not None
            and hashlib.sha256(record.payload).hexdigest() != record.payload_digest
        ):
            raise ValueError(
                f"The payload of {record.record_id} does not have its digest"
            )
    return arrays.rows_to_batch(records, RECORD_SCHEMA)
