"""Document tokenization and splitting into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbline.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    iter_chunks,
    concat_ranges,
    split_words,
)
from kerbline.llm.corpus import or_empty

_CHUNK_BYTES = 4 << 20
_ENCODE_BATCH_BYTES = 1 << 16
_REMEMBERED_BYTES = 64 << 20
_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_tokens: int = 2048,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``max_tokens`` tokens.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, read on the driver and broadcast to executors.
    Set ``by_word`` if the tokenizer discards whitespace and encodes each word independently. Token
    IDs are then cached per distinct word, which is several times faster.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset, its ``length``
    and its ``ids`` as little-endian unsigned 32-bit integers. The last piece may be shorter. Null
    or empty text produces only ``end_id``. Each row is tokenized independently, regardless of its
    ID. Other columns are ignored.
    """
    config = {"definition": Path(tokenizer_file).read_text("utf-8"), "by_word": by_word}
    shared = documents.sparkSession.sparkContext.broadcast(config)
    texts = documents.select(
        F.col("doc_id").cast("long"), or_empty("text").alias("text")
    )
    return texts.mapInArrow(
        partial(_tokenize_batches, shared, end_id, max_tokens), _PIECES_SCHEMA
    )


class _CachingTokenizer:
    """A tokenizer with a size-limited cache of token IDs per word."""

    def __init__(self, definition: str, by_word: bool):
        self._definition = definition
        self._by_word = by_word
        self._tokenizer: Tokenizer | None = None
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets delimiting each text."""
        if not self._by_word:
            id_lists = self._encode_each(texts)
            return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()
        words, word_offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        id_lists = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[word_offsets]

    def _recall(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = distinct_words.take(cache_misses)
        self._ids = pa.concat_arrays([self._ids, self._encode_each(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        # The allocator would otherwise retain the memory of every previous copy of the cache.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        if self._tokenizer is None:
            # Disable tokenizer parallelism by default, as Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        encoded_chunks = [self._ids[:0]]
        for chunk in iter_chunks(
            [pa.record_batch({"text": texts})], "text", _ENCODE_BATCH_BYTES
        ):
            strings = chunk["text"].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            encoded_chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(encoded_chunks)


def _tokenize_batches(
    shared: Broadcast, end_id: int, max_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = _CachingTokenizer(**shared.value)
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        ids, offsets = shared.value["encoder"].encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype(_TOKEN_ID_DTYPE, copy=False)
        token_counts = np.diff(offsets).astype(np.int64) + 1
        piece_counts = -(-token_counts // max_tokens)
        row = np.arange(len(piece_counts)).repeat(piece_counts)
        piece = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(token_counts[row] - piece * max_tokens, max_tokens)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row),
                "piece": piece.astype(np.int32),
                "start": piece * max_tokens,
                "length": lengths,
                "ids": to_binary_array(
                    ids, sizes_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize
                ),
            }
        )
