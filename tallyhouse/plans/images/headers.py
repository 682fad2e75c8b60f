"""Parse pixel dimensions from JPEG and PNG headers without decoding the image."""

import struct
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
JPEG_SIGNATURE = b"\xff\xd8"

# JPEG marker codes: start-of-frame markers, standalone markers with no length field, and markers
# that end the header (start of scan, end of image).
FRAME_MARKERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
STANDALONE_MARKERS = frozenset([0x01, *range(0xD0, 0xD9)])
HEADER_END_MARKERS = frozenset([0xD9, 0xDA])


def image_size(content: bytes | memoryview) -> tuple[int, int] | None:
    """Return (width, height), or None for unsupported formats and invalid or truncated headers."""
    try:
        if content[: len(PNG_SIGNATURE)] == PNG_SIGNATURE:
            chunk_type, width, height = struct.unpack_from(">4sii", content, 12)
            return (
                (width, height)
                if chunk_type == b"IHDR" and min(width, height) >= 0
                else None
            )
        if content[: len(JPEG_SIGNATURE)] == JPEG_SIGNATURE:
            return _parse_jpeg_size(content)
    except struct.error:
        return None
    return None


def image_size_column(content: str) -> Column:
    """Parse a binary column into a ``width`` and ``height`` struct, null if the size is unknown."""

    def parse_sizes(files: pa.Array) -> pa.Array:
        buffer_views = (memoryview(file.as_buffer() or b"").cast("B") for file in files)
        sizes = list(map(image_size, buffer_views))
        return pa.array(
            sizes, pa.struct([("width", pa.int32()), ("height", pa.int32())])
        )

    return arrow_udf(parse_sizes, "struct<width: int, height: int>")(content)


def _parse_jpeg_size(content: bytes | memoryview) -> tuple[int, int] | None:
    """Read the size from the frame header, scanning by segment to skip embedded thumbnails."""
    offset = len(JPEG_SIGNATURE)
    while True:
        prefix, marker = struct.unpack_from("BB", content, offset)
        if prefix != 0xFF or marker in HEADER_END_MARKERS:
            return None
        if marker in FRAME_MARKERS:
            height, width = struct.unpack_from(">HH", content, offset + 5)
            return width, height
        if marker == 0xFF:
            offset += 1
        elif marker in STANDALONE_MARKERS:
            offset += 2
        else:
            offset += 2 + struct.unpack_from(">H", content, offset + 2)[0]
