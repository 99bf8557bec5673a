"""The seekable Zstandard format: independent frames, followed by a skippable frame that lists their sizes.

Any Zstandard decoder can read the file sequentially. The seek table adds random access to individual frames.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers for the skippable frame and the seek table footer, and struct formats for the seek table.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HEADER, ENTRY, FOOTER = "<II", "<II", "<IBI"
ENTRY_BYTES = struct.calcsize(ENTRY)
FOOTER_BYTES = struct.calcsize(FOOTER)


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        location = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            FOOTER, len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._file.write(
            struct.pack(HEADER, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._frame:
            compressed = self._compressor.compress(self._frame)
            self._file.write(compressed)
            self._entries.append(struct.pack(ENTRY, len(compressed), len(self._frame)))
            self._frame.clear()


class SeekableReader:
    """Reads individual frames from a file using its seek table."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_start = file.size() - FOOTER_BYTES
        self.frames, descriptor, magic = struct.unpack(
            FOOTER, file.read_at(FOOTER_BYTES, footer_start)
        )
        if magic != SEEKABLE_MAGIC or descriptor:
            raise ValueError("The file does not end in a plain seek table")
        seek_table = file.read_at(
            self.frames * ENTRY_BYTES, footer_start - self.frames * ENTRY_BYTES
        )
        self._starts = [
            0,
            *accumulate(
                compressed_size
                for compressed_size, _ in struct.iter_unpack(ENTRY, seek_table)
            ),
        ]

    def read(self, frame_index: int) -> bytes:
        """Return the decompressed content of a frame. A corrupt frame fails checksum validation."""
        start, stop = self._starts[frame_index : frame_index + 2]
        return zstandard.decompress(self._file.read_at(stop - start, start))
