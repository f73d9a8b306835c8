"""Word tokenization. Throughout this package, words are delimited by ASCII whitespace."""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


class TokenizedTexts(NamedTuple):
    """The tokens of a batch of texts, in order: each token's source text index and ``vocabulary`` index."""

    owners: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts into words, assigning a unique ID to each distinct word."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    is_word = pc.binary_length(encoded.dictionary).to_numpy()[ids] > 0
    return TokenizedTexts(
        pc.list_parent_indices(tokens).to_numpy()[is_word],
        ids[is_word],
        encoded.dictionary,
    )
