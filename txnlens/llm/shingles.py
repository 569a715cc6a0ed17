"""Shingle sets (ASCII-lowercased word n-grams), MinHash signatures and Jaccard similarity."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from txnlens.llm import arrays
from txnlens.llm.words import TokenizedTexts

# Number of MinHash values in a signature.
SIGNATURE_LENGTH = 128
SKETCH_SCHEMA = "n_shingles long, set_digest binary, tokens array<short>"

# Number of shingles processed per matrix operation.
_BLOCK_SIZE = 2048


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    The words of a text shorter than ``width`` form a single shingle.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = arrays.window_hashes(hashes, width)
    return [
        (
            arrays.distinct(shingles[start : stop - width + 1])
            if stop - start >= width
            else arrays.window_hashes(hashes[start:stop], max(stop - start, 1))
        )
        for start, stop in pairwise(words.offsets.tolist())
    ]


def sketch(texts: pa.Array, width: int) -> pa.StructArray:
    """Compute the size, digest and MinHash signature of each text's shingle set."""
    sets = shingle_sets(texts, width)
    # Multiplying by an odd number permutes the 32-bit integers.
    permutations = (
        np.random.default_rng(0).integers(2**32, size=(SIGNATURE_LENGTH, 1), dtype="u4")
        | 1
    )
    signatures = np.full((len(sets), SIGNATURE_LENGTH), 2**32 - 1, np.uint32)
    for signature, shingles in zip(signatures, sets):
        for start in range(0, len(shingles), _BLOCK_SIZE):
            block = (shingles[start : start + _BLOCK_SIZE] >> 32).astype(np.uint32) | 1
            np.minimum(signature, (permutations * block).min(axis=1), out=signature)
    short_tokens = (signatures >> 1).astype(np.int16).ravel()
    return arrays.as_struct(
        n_shingles=pa.array([len(shingles) for shingles in sets]),
        set_digest=pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets]),
        tokens=arrays.as_lists(
            np.arange(len(sets) + 1) * SIGNATURE_LENGTH, short_tokens
        ),
    )


def similar_pairs(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Return a boolean matrix of the pairs whose Jaccard similarity is at least ``threshold``.

    Compares full shingle sets pairwise, so it is intended for a small number of sets.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    code = arrays.factorize(np.concatenate(sets))
    is_shared = np.bincount(code) > 1
    set_idx = arrays.parent_indices(sizes)[is_shared[code]]
    code = code[is_shared[code]]
    cells = np.sort((np.cumsum(is_shared) - 1)[code] * len(sets) + set_idx)

    # Only shared shingles contribute to an intersection; count them block by block.
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    block_cells = min(_BLOCK_SIZE, max(is_shared.sum(), 1)) * len(sets)
    for block in np.split(cells, np.flatnonzero(np.diff(cells // block_cells)) + 1):
        incidence = np.zeros((block_cells // len(sets), len(sets)), np.float32)
        incidence.ravel()[block % block_cells] = 1
        intersections += (incidence.T @ incidence).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    ratio = Fraction(threshold).limit_denominator()
    return (
        intersections * ratio.denominator
        >= (sizes[:, None] + sizes - intersections) * ratio.numerator
    )
