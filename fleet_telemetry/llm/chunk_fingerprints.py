"""Text fingerprints robust to insertions and deletions, using content-defined chunking (FastCDC; Xia et al., ATC 2016).

A chunk boundary depends only on the few bytes before it, so an edit changes only the chunks it touches. A
fingerprint is the set of a text's chunk digests and their lengths. No operation in this module causes a shuffle.
"""

import hashlib
from bisect import bisect_left
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from fleet_telemetry.llm.common import apply_text_udf

# One pseudo-random number per byte value. The rolling hash shifts two bits per byte, giving a 16-byte window.
GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(4 * 256), "<u4")
CHUNK_DTYPE = np.dtype([("digest", ">u8"), ("length", ">u2")])


@dataclass(frozen=True)
class Chunker:
    """A FastCDC chunker with minimum (``shortest``), target (``usual``) and maximum (``longest``) sizes in bytes.

    A boundary is ``2 ** normalisation`` times less likely before the target size and that much more likely after it.
    """

    shortest: int = 16
    usual: int = 64
    longest: int = 256
    normalisation: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.shortest <= self.usual <= self.longest < 2**16:
            raise ValueError(
                "Chunk sizes must satisfy 0 < shortest <= usual <= longest < 65536"
            )

    def cuts(self, text: bytes) -> list[int]:
        """Return the chunk boundary offsets, including 0 and the length of the text."""
        rolling_hashes = GEAR_TABLE.take(np.frombuffer(text, np.uint8))
        for span in (1, 2, 4, 8):
            rolling_hashes[span:] += rolling_hashes[:-span] << np.uint32(2 * span)
        base_threshold = 2**32 // self.usual
        end = len(text)
        strict_candidates, loose_candidates = (
            [
                *(np.flatnonzero(rolling_hashes < threshold) + 1).tolist(),
                end + self.longest,
            ]
            for threshold in (
                base_threshold >> self.normalisation,
                base_threshold << self.normalisation,
            )
        )
        boundaries = [start := 0]
        while start < end:
            boundary = strict_candidates[
                bisect_left(strict_candidates, start + self.shortest)
            ]
            if boundary >= start + self.usual:
                boundary = loose_candidates[
                    bisect_left(loose_candidates, start + self.usual)
                ]
            boundaries.append(start := min(boundary, start + self.longest, end))
        return boundaries

    def fingerprint(self, text: bytes) -> bytes:
        lengths = {
            xxhash.xxh3_64_intdigest(text[start:end]): end - start
            for start, end in pairwise(self.cuts(text))
        }
        return np.array(sorted(lengths.items()), CHUNK_DTYPE).tobytes()


def chunk_fingerprint(text: Column | str, chunker: Chunker = Chunker()) -> Column:
    """Return a binary fingerprint of the full text: its distinct chunks, sorted by digest.

    Each chunk takes ten bytes: a 64-bit digest and a 16-bit length. Identical texts have identical fingerprints,
    and a null or empty text has an empty fingerprint.
    """
    return apply_text_udf(chunker.fingerprint, "binary", text)


def containment(fingerprint: Column | str, within: Column | str) -> Column:
    """Return the length-weighted fraction (0 to 1) of the chunks in ``fingerprint`` that also occur in ``within``.

    An empty or null fingerprint scores 1 against another empty fingerprint and 0 against any other.
    """
    return apply_text_udf(_containment, "double", fingerprint, within)


def _containment(fingerprint: bytes, within: bytes) -> float:
    if not fingerprint or not within:
        return float(fingerprint == within)
    chunks = np.frombuffer(fingerprint, CHUNK_DTYPE)
    other_digests = np.frombuffer(within, CHUNK_DTYPE)["digest"]
    is_shared = (
        other_digests.take(other_digests.searchsorted(chunks["digest"]), mode="clip")
        == chunks["digest"]
    )
    return chunks["length"][is_shared].sum() / chunks["length"].sum()


def fingerprint_documents(
    docs: DataFrame, chunker: Chunker = Chunker(), **versions: str
) -> DataFrame:
    """Add a ``fingerprint`` of each row's ``text`` and compare it with other text columns in the same row.

    Each ``name="column"`` argument adds ``<name>_fingerprint`` and ``near_<name>``, the containment of ``text`` in
    that column. Rows are processed independently, so duplicates are preserved. Existing columns with the same
    names are overwritten.
    """
    text_cols = {"fingerprint": "text"} | {
        f"{name}_fingerprint": column for name, column in versions.items()
    }
    fingerprinted = docs.withColumns(
        {name: chunk_fingerprint(column, chunker) for name, column in text_cols.items()}
    )
    containment_cols = {
        f"near_{name}": containment("fingerprint", f"{name}_fingerprint")
        for name in versions
    }
    return (
        fingerprinted.withColumns(containment_cols)
        if containment_cols
        else fingerprinted
    )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string, with twenty digits per chunk."""
    return lower(F.hex(fingerprint))
