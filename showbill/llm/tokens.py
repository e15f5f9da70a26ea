"""Tokenize documents with a public tokenizer and split the token ids into pieces."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from showbill.llm.blocks import concat_ranges, slice_batches
from showbill.llm.corpus import string_or_empty

ID_TYPE = np.dtype("<u4")

_IDS_ARROW_TYPE = pa.large_list(pa.uint32())
_WORDS_PER_LINE = 64
_MAX_CACHE_BYTES = 2**26
_SPACING_PROBE = " It's  one,\ttwo .\n\nThree 4 5 \r\nIt's"


def token_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each row of `docs(doc_id, text)`, append `eos_id`, and split into pieces of at most `max_tokens`.

    Returns doc_id, piece (from 0), start, length and `ids`, encoded as little-endian unsigned 32-bit integers. A null
    or empty text yields only the EOS token. Rows are not filtered or deduplicated by id, so a document repeated in a
    data mix is encoded each time. `tokenizer_file` is read on the driver.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
        worker_state = broadcast_tokenizer.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(worker_state["definition"])
        for batch in slice_batches(batches, 2**22):
            yield _split_into_pieces(
                batch["doc_id"],
                worker_state["encoder"].encode(batch["text"]),
                max_tokens,
                eos_id,
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), string_or_empty("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class CachingEncoder:
    """A tokenizer wrapper that encodes each distinct word only once where possible.

    If the tokenizer ignores whitespace, a text's token ids are the concatenation of its words' ids, and most words
    are served from a bounded cache. Otherwise, each text is encoded in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _IDS_ARROW_TYPE)
        probe = pa.array([_SPACING_PROBE])
        self._ignores_spacing = self._word_by_word(probe) == self._whole(probe)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        return (
            self._word_by_word(texts) if self._ignores_spacing else self._whole(texts)
        )

    def _whole(self, texts: pa.Array) -> pa.LargeListArray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], _IDS_ARROW_TYPE)

    def _in_lines(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words in batches, which halves the cost, then map tokens back to words by their offsets."""
        word_starts = np.concatenate(
            [[0], np.cumsum(pc.utf8_length(words).to_numpy() + 1)]
        )
        token_ids, token_starts = [], []
        for line, line_start in zip(
            batched(words.to_pylist(), _WORDS_PER_LINE),
            word_starts[::_WORDS_PER_LINE].tolist(),
        ):
            encoding = self._tokenizer.encode(" ".join(line), add_special_tokens=False)
            token_ids += encoding.ids
            token_starts += [line_start + start for start, _ in encoding.offsets]
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_starts, word_starts), pa.array(token_ids, pa.uint32())
        )

    def _word_by_word(self, texts: pa.Array) -> pa.LargeListArray:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        words = word_lists.flatten().dictionary_encode()
        ids_by_word = self._of_distinct(words.dictionary).take(words.indices)
        return pa.LargeListArray.from_arrays(
            ids_by_word.offsets.take(word_lists.offsets), ids_by_word.values
        )

    def _of_distinct(self, words: pa.Array) -> pa.LargeListArray:
        # Look up cached words in the batch, rather than the reverse, to keep the hash table small.
        batch_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(batch_idx >= 0)
        cache_misses = np.setdiff1d(
            np.arange(len(words)), batch_idx[cache_hits], assume_unique=True
        )
        new_words = words.take(cache_misses)
        new_ids = self._in_lines(new_words)
        encoded = pa.concat_arrays([self._ids.take(cache_hits), new_ids])
        if self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, new_ids])
        return encoded.take(
            np.argsort(np.concatenate([batch_idx[cache_hits], cache_misses]))
        )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.LargeListArray, max_tokens: int, eos_id: int
) -> pa.RecordBatch:
    doc_offsets = encoded.offsets.to_numpy()
    token_ids = np.insert(
        encoded.values.to_numpy().astype(ID_TYPE, copy=False), doc_offsets[1:], eos_id
    )
    token_counts = np.diff(doc_offsets) + 1
    piece_counts = -(-token_counts // max_tokens)
    row_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    start = piece_idx * max_tokens
    length = np.minimum(token_counts[row_idx] - start, max_tokens)
    byte_offsets = (np.concatenate([[0], np.cumsum(length)]) * ID_TYPE.itemsize).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": length,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(row_idx),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
            ),
        }
    )
