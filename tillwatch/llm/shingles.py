"""Word shingling, with exact sets, sorted hashes and bottom-k sketches as outputs.

Texts are tokenized on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle
length produces a single shingle of all its words, and a text with no words produces none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillwatch.llm.batches import text_slices

SIGNATURE_WORDS = 4
OUTLINE_WORDS = 8

# Above two shingles per bit, outlines differ by chance about as much as the match threshold allows.
_MAX_OUTLINE_SHINGLES = 2 * 64 * OUTLINE_WORDS

_SLICE_BYTES = 2 << 20


def shingle_set(text: bytes, length: int) -> set[tuple[bytes, ...]]:
    """Return the exact set of shingles in a UTF-8 encoded text."""
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(length, len(words))))))


def shingle_hashes(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct 63-bit shingle hashes in ascending order."""
    for chunk in text_slices(texts, _SLICE_BYTES):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(chunk))
        is_word = pc.not_equal(tokens.flatten(), "")
        text_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
        words = tokens.flatten().filter(is_word).dictionary_encode()
        unique_words = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64
        )

        # Zeros after each text stop shingles from crossing text boundaries and pad short texts.
        padded = np.zeros(len(text_indices) + (len(chunk) + 1) * length, np.uint64)
        padded[np.arange(len(text_indices)) + text_indices * length] = word_hashes[
            words.indices.to_numpy()
        ]
        hashes = np.zeros(len(padded) - length, np.uint64)
        for offset in range(length):
            hashes = _splitmix64_finalize(hashes + padded[offset : offset - length])
        hashes = (hashes >> np.uint64(1)).view(np.int64)

        start = 0
        for word_count in np.bincount(text_indices, minlength=len(chunk)).tolist():
            text_hashes = np.sort(
                hashes[start : start + max(word_count - length + 1, min(word_count, 1))]
            )
            yield np.concatenate(
                [text_hashes[:1], text_hashes[1:][text_hashes[1:] != text_hashes[:-1]]]
            )
            start += word_count + length


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sketches(texts: pa.Array, length: int, sketch_size: int) -> dict[str, pa.Array]:
    """Compute ``n_shingles``, ``fingerprint``, ``sketch``, ``signature`` and ``outline`` per text.

    The fingerprint is a hash of the full shingle set. The sketch holds the ``sketch_size`` smallest
    hashes. Each flips one bit of the signature, so the Hamming distance between two signatures is
    at most the number of values in which their sketches differ. The outline is the same kind of
    parity bitmap over the full set, or null if the set is too large for it to be informative.
    """
    counts = []
    fingerprints = []
    bottom_k_hashes = []
    outline_hashes = []
    for hashes in shingle_hashes(texts, length):
        counts.append(len(hashes))
        fingerprints.append(xxhash.xxh3_128_digest(hashes))
        bottom_k_hashes.append(hashes[:sketch_size].copy())
        outline_hashes.append(hashes if len(hashes) <= _MAX_OUTLINE_SHINGLES else None)
    sketch = pa.array(bottom_k_hashes, pa.list_(pa.int64()))
    return {
        "n_shingles": pa.array(counts, pa.int64()),
        "fingerprint": pa.array(fingerprints, pa.binary()),
        "sketch": sketch,
        "signature": _build_parity_bitmaps(sketch, SIGNATURE_WORDS),
        "outline": _build_parity_bitmaps(
            pa.array(outline_hashes, sketch.type), OUTLINE_WORDS
        ),
    }


def _build_parity_bitmaps(
    hash_sets: pa.ListArray, words_per_bitmap: int
) -> pa.ListArray:
    hashes = hash_sets.flatten().to_numpy()
    bitmaps = np.zeros(len(hash_sets) * words_per_bitmap, np.int64)
    word_indices = (
        hash_sets.value_parent_indices().to_numpy() * words_per_bitmap
        + (hashes >> 6) % words_per_bitmap
    )
    np.bitwise_xor.at(bitmaps, word_indices, 1 << (hashes & 63))
    offsets = np.arange(len(hash_sets) + 1, dtype=np.int32) * words_per_bitmap
    return pa.ListArray.from_arrays(offsets, bitmaps, mask=hash_sets.is_null())
