"""64-bit hashes of the words, shingles and character n-grams of whole texts, with numpy.

Texts come as UTF-8 bytes. A word is a run without white space (space and the
control characters 0x09-0x0D), which are single bytes in UTF-8, so bytes can be
split without decoding. Long texts are worked through in blocks cut between
words, so memory follows the number of words and not eight bytes per byte.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 17
_PLACE = 0x9E3779B97F4A7C15 | 1
_UNPLACE = pow(_PLACE, -1, 1 << 64)
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE_CODE = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODE_LOWER = _BYTE_CODE.copy()
_BYTE_CODE_LOWER[65:91] = _BYTE_CODE[97:123]
_SHINGLE_CODE = np.random.Generator(np.random.PCG64(77)).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 12), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def utf8(texts: pa.Array) -> Iterator[bytes | None]:
    """The column's texts as bytes, one at a time, so that a batch is never held twice."""
    for text in texts.cast(pa.binary()):
        yield text.as_py()


def give_back_memory() -> None:
    """Return freed memory to the system: a worker stays alive beside its executor while other stages run."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)


def is_space(text: bytes) -> np.ndarray:
    """Which bytes of the text are white space."""
    return _IS_SPACE[np.frombuffer(text, dtype=np.uint8)]


def blocks(text: bytes, size: int = BLOCK_BYTES) -> Iterator[np.ndarray]:
    """The text's bytes in blocks of about ``size`` that never cut a word."""
    data = np.frombuffer(text, dtype=np.uint8)
    start = 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data):
            gap = np.flatnonzero(_IS_SPACE[data[end:end + size]])
            if len(gap):
                end += int(gap[0])
                break
            end = min(end + size, len(data))
        yield data[start:end]
        start = end


def word_hashes(text: bytes, fold_case: bool = False) -> np.ndarray:
    """One hash per word in text order; ``fold_case`` reads A-Z as a-z."""
    code = _BYTE_CODE_LOWER if fold_case else _BYTE_CODE
    out = []
    for data in blocks(text):
        inside = np.zeros(len(data) + 2, dtype=np.int8)
        inside[1:-1] = ~_IS_SPACE[data]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[0::2], edges[1::2]
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(code[data] * _power(_PLACE, len(data)), out=sums[1:])
        out.append((sums[ends] - sums[starts]) * _power(_UNPLACE, len(data) + 1)[starts])
    return mix(np.concatenate(out)) if out else np.zeros(0, dtype=np.uint64)


def ngram_hashes(units: np.ndarray, width: int) -> np.ndarray:
    """A hash per run of ``width`` neighbouring units; none if there are fewer."""
    n = len(units) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        total += units[k:k + n] * _SHINGLE_CODE[k]
    return mix(total)


def shingle_set(text: bytes, width: int = 5) -> np.ndarray:
    """Sorted distinct ``width``-word shingles, A-Z folded to a-z.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = word_hashes(text, fold_case=True)
    return np.unique(ngram_hashes(words, min(width, len(words)))) if len(words) else words


def char_trigrams(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash per run of three neighbouring bytes of a block."""
    unit = data.astype(np.uint32)
    run = (unit[:-2] << np.uint32(16)) | (unit[1:-1] << np.uint32(8)) | unit[2:]
    return (run * np.uint32(0x9E3779B1)) >> np.uint32(7)
