"""Convert text to sets of hashed word shingles."""

from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from martsmith.llm.batches import (
    build_list_array,
    lengths_to_offsets,
    apply_text_kernel,
)
from martsmith.llm.words import split_words

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_SET_TYPE = pa.struct({"shingles": pa.list_(pa.int64()), "digest": pa.binary()})


def _compute_shingle_sets(width: int, texts: pa.Array) -> dict[str, Any]:
    row_indices, word_ids, vocabulary = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary.cast(pa.binary()).to_numpy(False)), np.uint64
    )
    n_words = np.bincount(row_indices, minlength=len(texts))

    # Zero-pad each text so that one with fewer than `width` words still fills a single shingle.
    padded = np.zeros(len(word_ids) + width * len(texts), np.uint64)
    padded[np.arange(len(word_ids)) + width * row_indices] = word_hashes[word_ids]
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _ODD_MULTIPLIER + padded[
            offset : offset + len(hashes)
        ]

    shingle_sets = []
    for start, count in zip(
        lengths_to_offsets(n_words + width),
        np.maximum(n_words - width + 1, n_words > 0),
    ):
        ordered = np.sort(hashes[start : start + count].view(np.int64))
        shingle_sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return {
        "shingles": build_list_array(
            np.concatenate(shingle_sets), np.array([len(s) for s in shingle_sets])
        ),
        "digest": [xxh3_128_digest(s.tobytes()) for s in shingle_sets],
    }


def shingle_set(text: Column, width: int) -> Column:
    """Return a struct of the ``shingles`` as ascending 64-bit hashes and a 128-bit ``digest`` of the whole set.

    A shingle is ``width`` consecutive words, with ASCII letters lowercased. Text with fewer words produces one
    shingle. Null text, or text without words, produces none.
    """
    return apply_text_kernel(
        partial(_compute_shingle_sets, width), _SHINGLE_SET_TYPE, text
    )
