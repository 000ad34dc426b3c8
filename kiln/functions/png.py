"""PNG decoding with zlib and NumPy, used inside Spark tasks.

Images arrive as bytes in a binary column, not as files, so Spark's file-based
``image`` source cannot read them.  ``decode`` turns one PNG stream into a
``(height, width, channels)`` uint8 array; it accepts 8-bit, non-interlaced
gray (1 channel), RGB (3) and RGBA (4) images and rejects everything else,
including truncated streams and streams with a bad chunk checksum.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# PNG colour type -> channel count, for the 8-bit types we accept.
CHANNELS = {0: 1, 2: 3, 6: 4}

OK, EMPTY, UNDECODABLE = "ok", "empty", "undecodable"


class PngError(ValueError):
    pass


def _chunks(data: bytes):
    pos = len(SIGNATURE)
    n = len(data)
    while True:
        if pos + 8 > n:
            raise PngError("truncated chunk header")
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 8 + length
        if end + 4 > n:
            raise PngError("truncated chunk")
        body = data[pos + 8:end]
        (crc,) = struct.unpack(">I", data[end:end + 4])
        if zlib.crc32(kind + body) != crc:
            raise PngError("chunk checksum mismatch")
        yield kind, body
        if kind == b"IEND":
            return
        pos = end + 4


def _unfilter(raw: np.ndarray, height: int, width: int, bpp: int) -> np.ndarray:
    stride = width * bpp
    rows = raw.reshape(height, stride + 1)
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.uint8)
    for y in range(height):
        kind = rows[y, 0]
        line = rows[y, 1:]
        if kind == 0:
            cur = line.copy()
        elif kind == 1:
            cur = np.cumsum(line.reshape(width, bpp), axis=0, dtype=np.uint8).reshape(stride)
        elif kind == 2:
            cur = line + prev
        elif kind == 3:
            cur = line.astype(np.int32)
            up = prev.astype(np.int32)
            for i in range(stride):
                left = cur[i - bpp] if i >= bpp else 0
                cur[i] = (cur[i] + ((left + up[i]) >> 1)) & 0xFF
            cur = cur.astype(np.uint8)
        elif kind == 4:
            cur = line.astype(np.int32)
            up = prev.astype(np.int32)
            for i in range(stride):
                a = cur[i - bpp] if i >= bpp else 0
                b = up[i]
                c = up[i - bpp] if i >= bpp else 0
                p = a + b - c
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                pred = a if (pa <= pb and pa <= pc) else (b if pb <= pc else c)
                cur[i] = (cur[i] + pred) & 0xFF
            cur = cur.astype(np.uint8)
        else:
            raise PngError(f"unknown filter type {kind}")
        out[y] = cur
        prev = cur
    return out


def decode(data: bytes) -> np.ndarray:
    """Decode a PNG stream to a (height, width, channels) uint8 array; raise PngError if unusable."""
    if not data.startswith(SIGNATURE):
        raise PngError("not a PNG stream")
    header = None
    idat = []
    seen_end = False
    for kind, body in _chunks(data):
        if header is None:
            if kind != b"IHDR" or len(body) != 13:
                raise PngError("IHDR must come first")
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            seen_end = True
    if header is None or not seen_end:
        raise PngError("incomplete stream")
    width, height, depth, colour, _compression, _filter, interlace = header
    if depth != 8 or colour not in CHANNELS or interlace != 0 or width == 0 or height == 0:
        raise PngError("unsupported PNG layout")
    channels = CHANNELS[colour]
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(idat))
    except zlib.error as exc:
        raise PngError(str(exc)) from exc
    if not inflater.eof or len(raw) != height * (width * channels + 1):
        raise PngError("image data incomplete")
    pixels = _unfilter(np.frombuffer(raw, dtype=np.uint8), height, width, channels)
    return pixels.reshape(height, width, channels)


def try_decode(data) -> tuple[str, np.ndarray | None]:
    """('ok', pixels), ('empty', None) or ('undecodable', None)."""
    if data is None or len(data) == 0:
        return EMPTY, None
    try:
        return OK, decode(bytes(data))
    except (PngError, struct.error, ValueError):
        return UNDECODABLE, None


def encode(pixels: np.ndarray) -> bytes:
    """Encode a (height, width, channels) uint8 array as a PNG stream (no filtering)."""
    height, width, channels = pixels.shape
    colour = {1: 0, 3: 2, 4: 6}[channels]
    raw = b"".join(b"\x00" + pixels[y].tobytes() for y in range(height))

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    ihdr = struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0)
    return SIGNATURE + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
