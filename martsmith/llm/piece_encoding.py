"""Encode text to SentencePiece token ids and decode it back.

The model file is read once and converted to a ``tokenizers`` tokenizer, so executors don't need access to it.
Each task deduplicates the words in a large batch, encodes the distinct words on multiple threads, and checks the
result against the ``sentencepiece`` library. No shuffle is required.
"""

import os
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from martsmith.llm.batches import (
    build_binary_array,
    build_list_array,
    lengths_to_offsets,
    apply_text_kernel,
    slice_by_size,
    get_text_buffers,
    with_struct_fields,
)
from martsmith.llm.piece_model import (
    CONTROL,
    SPACE_MARKER,
    PieceModel,
    build_tokenizer,
    parse_model,
    respects_word_boundaries,
    get_piece_bytes,
)

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_TEXT_BYTES_AT_ONCE = 12 << 20
_WORDS_AT_ONCE = 8192
_IDS_AT_ONCE = 1 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ENCODED_TYPE = pa.struct(
    {
        "token_ids": _TOKEN_IDS_TYPE,
        "n_tokens": pa.int64(),
        "parity": pa.bool_(),
        "round_trip": pa.bool_(),
    }
)


def read_model(spark: SparkSession, path: str | None = None) -> bytes:
    """Read a model file from any file system, defaulting to ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``."""
    if path is None:
        with open(
            os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE), "rb"
        ) as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on the first space between words. Return the segments and each text's offset into them.

    The separator is dropped, since the space marker that the model prepends to each segment replaces it.
    """
    data, text_offsets = get_text_buffers(texts)
    is_separator = np.append(data == ord(" "), False)
    is_separator[1:] &= (data != ord(" ")) & (data != SPACE_MARKER.encode()[-1])
    is_separator[text_offsets] = is_separator[text_offsets - 1] = False
    split_points = np.flatnonzero(is_separator)
    splits_before = np.searchsorted(split_points, text_offsets)
    segment_offsets = np.insert(
        split_points - np.arange(len(split_points)),
        splits_before,
        text_offsets - splits_before,
    )
    return build_binary_array(data[~is_separator[:-1]], segment_offsets).view(
        pa.large_string()
    ), splits_before + np.arange(len(text_offsets))


def _build_decoding_table(model: PieceModel) -> tuple[pa.Array, np.ndarray]:
    """Build the id-to-bytes table (regular forms, then start-of-text forms) and a mask of visible tokens.

    The start-of-text forms apply up to and including a text's first visible token.
    """
    piece_bytes = get_piece_bytes(model)
    strip_leading_space = model.adds_marker or model.squeezes_spaces
    leading_bytes = [
        data[1:] if strip_leading_space and piece.text[0] == SPACE_MARKER else data
        for data, piece in zip(piece_bytes, model.pieces)
    ]
    is_visible = [
        kind != CONTROL and not (model.squeezes_spaces and text == SPACE_MARKER)
        for text, _, kind in model.pieces
    ]
    return pa.array(piece_bytes + leading_bytes, pa.binary()), np.array(is_visible)


class PieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model.

    The tokenizers take a few megabytes regardless of data size and are broadcast, so each worker process loads them
    once for all its tasks. This matters because the library never fully frees the memory of a used tokenizer.
    """

    def __init__(self, spark: SparkSession, model_bytes: bytes, num_threads: int = 1):
        model = parse_model(model_bytes)
        reference_tokenizer = SentencePieceProcessor(model_proto=model_bytes)
        self._encoders = spark.sparkContext.broadcast(
            (build_tokenizer(model), reference_tokenizer)
        )
        self._threads = num_threads
        self._unknown_id = model.unknown_id
        spaces_safe_to_split = model.squeezes_spaces or not model.character_map
        self._by_word = (
            model.adds_marker
            and spaces_safe_to_split
            and respects_word_boundaries(model)
        )
        self._decoder = _build_decoding_table(model)

    def encode(self, texts: pa.Array) -> dict[str, Any]:
        """Encode non-null texts and return the columns that ``encode_pieces`` adds."""
        segments, text_offsets = (
            _pre_tokenize(texts)
            if self._by_word
            else (texts, np.arange(len(texts) + 1))
        )
        segments = segments.dictionary_encode()
        distinct_segment_ids, is_mismatch = self._encode_checked(segments.dictionary)
        segment_ids = distinct_segment_ids.take(segments.indices)
        n_tokens = np.diff(segment_ids.offsets.to_numpy()[text_offsets])
        token_ids = build_list_array(segment_ids.flatten(), n_tokens)
        return {
            "token_ids": token_ids,
            "n_tokens": n_tokens,
            "parity": ~np.logical_or.reduceat(
                is_mismatch[segments.indices.to_numpy()], text_offsets[:-1]
            ),
            "round_trip": pc.equal(
                pa.concat_arrays(list(self.decode(token_ids))), texts
            ),
        }

    def _encode_checked(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        os.environ.setdefault("RAYON_NUM_THREADS", str(self._threads))
        tokenizer, reference_tokenizer = self._encoders.value
        ids, is_mismatch = [], []
        for start in range(0, len(texts), _WORDS_AT_ONCE):
            batch = texts[start : start + _WORDS_AT_ONCE].to_pylist()
            batch_ids = [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            is_mismatch += map(
                list.__ne__, batch_ids, reference_tokenizer.encode(batch, num_threads=1)
            )
            ids.append(pa.array(batch_ids, _TOKEN_IDS_TYPE))
        return pa.concat_arrays(ids), np.array(is_mismatch)

    def decode(self, token_ids: pa.Array) -> Iterator[pa.Array]:
        """Decode lists of token ids, yielding batches of texts in input order."""
        decoding_table, is_visible = self._decoder
        for batch in slice_by_size(
            token_ids, pc.list_value_length(token_ids), _IDS_AT_ONCE
        ):
            ids = batch.flatten().fill_null(-1).to_numpy()
            ids = np.where((ids >= 0) & (ids < len(is_visible)), ids, self._unknown_id)
            row_offsets = lengths_to_offsets(
                pc.list_value_length(batch).fill_null(0).to_numpy()
            )
            n_visible_before = lengths_to_offsets(is_visible[ids])
            ids[
                n_visible_before[:-1]
                == np.repeat(n_visible_before[row_offsets[:-1]], np.diff(row_offsets))
            ] += len(is_visible)
            data, byte_offsets = get_text_buffers(decoding_table.take(ids))
            texts = [
                text.decode(errors="replace")
                for text in build_binary_array(
                    data, byte_offsets[row_offsets]
                ).to_pylist()
            ]
            yield pa.array(
                texts, pa.string(), mask=batch.is_null().to_numpy(zero_copy_only=False)
            )


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    text_col: str = "text",
    num_threads: int = 2,
) -> DataFrame:
    """Tokenize each row and add or replace the following columns.

    - ``token_ids`` and ``n_tokens``, without BOS or EOS tokens. Literal BOS or EOS strings are encoded as plain text.
    - ``parity``: whether the ``sentencepiece`` library gives the same ids for every word. They may differ when two
      segmentations of a word tie under a unigram model; both decode to the same text.
    - ``round_trip``: whether the ids decode to exactly the input text. False if the model's normaliser changes the
      text, or if the text contains the model's space marker, U+2581.

    Rows are encoded independently and never truncated. A null or empty text has no ids and passes both checks.
    ``num_threads`` is per task; use ``spark.task.cpus`` to reserve cores for the threads.
    """
    codec = PieceCodec(
        docs.sparkSession, read_model(docs.sparkSession, model_path), num_threads
    )
    return with_struct_fields(
        docs,
        apply_text_kernel(
            codec.encode, _ENCODED_TYPE, F.col(text_col), _TEXT_BYTES_AT_ONCE
        ),
    )


def decode_pieces(
    df: DataFrame,
    model_path: str | None = None,
    ids_col: str = "token_ids",
    into: str = "text",
) -> DataFrame:
    """Decode each row's token ids to text, adding or replacing the column ``into``.

    A null list decodes to null. Control tokens are skipped, null and out-of-vocabulary ids decode as the
    unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    codec = PieceCodec(df.sparkSession, read_model(df.sparkSession, model_path))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from codec.decode(batch)

    return df.withColumn(into, decode(F.col(ids_col).cast("array<bigint>")))
