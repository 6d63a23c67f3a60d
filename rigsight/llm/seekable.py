"""The Zstandard seekable format: independent frames followed by a seek table of their sizes and checksums.

The table is stored in a skippable frame, so standard Zstandard tools can still decompress the whole file.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from rigsight.llm.words import counts_to_offsets

# Magic numbers, checksum flag and little-endian struct layouts defined by the format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"


def _checksum(payload: bytes | memoryview) -> int:
    return xxhash.xxh64_intdigest(payload) & 0xFFFFFFFF


class FrameWriter:
    """Appends one frame per payload to a stream. :meth:`finish` adds the seek table."""

    def __init__(self, stream: BinaryIO, level: int = 1):
        self._stream, self._entries = stream, []
        self._compressor = zstandard.ZstdCompressor(level=level)

    def append(self, payload: bytes | memoryview) -> int:
        """Write the payload as a compressed frame and return the frame number."""
        frame = self._compressor.compress(payload)
        self._stream.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(payload), _checksum(payload))
        )
        return len(self._entries) - 1

    def finish(self) -> None:
        """Write the seek table."""
        table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._stream.write(struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Reads individual frames from a seekable stream. Raises ``ValueError`` if it detects corruption."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = stream.seek(0, 2) - struct.calcsize(_FOOTER)
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_offset, struct.calcsize(_FOOTER))
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise ValueError("The file doesn't end in a seek table with checksums.")
        table_size = n_frames * struct.calcsize(_ENTRY)
        entries = np.frombuffer(
            self._read(footer_offset - table_size, table_size), "<u4"
        ).reshape(-1, 3)
        self._frame_bounds = counts_to_offsets(entries[:, 0])
        self._checksums = entries[:, 2]
        self.payload_bounds = counts_to_offsets(entries[:, 1])
        if (
            self._frame_bounds[-1] + struct.calcsize(_HEADER) + table_size
            != footer_offset
        ):
            raise ValueError("The seek table doesn't match the size of the file.")

    def payload(self, frame_no: int) -> bytes:
        """Read, decompress and verify one frame without reading any others."""
        start, stop = self._frame_bounds[frame_no : frame_no + 2].tolist()
        try:
            payload = self._decompressor.decompress(self._read(start, stop - start))
        except zstandard.ZstdError as error:
            raise ValueError(f"Frame {frame_no} is damaged: {error}") from error
        if _checksum(payload) != self._checksums[frame_no]:
            raise ValueError(f"Frame {frame_no} is damaged: its checksum differs.")
        return payload

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise ValueError("The file is too short for its seek table.")
        self._stream.seek(offset)
        return self._stream.read(size)
