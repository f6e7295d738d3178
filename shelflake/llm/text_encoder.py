"""Encode texts within a Spark task using the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelflake.llm.text_arrays import (
    blocks,
    split_bytes,
    flatten_bytes,
    make_list_array,
    lengths_to_offsets,
)
from shelflake.llm.vocabulary import ID_LIST_TYPE, WordEncodingCache, read_vocabulary

# Each encode call scans the entire word cache, so use large batches to amortize that cost.
BYTES_PER_BATCH = 8 << 20

_WORDS_PER_RUN = 64
_BYTES_PER_CALL = 8 << 10
_MAX_WHITESPACE_CODEPOINT = 0x3000


class TextEncoder:
    """Produces the same token ids as ``tokenizers`` on full texts, without adding special tokens.

    A plain byte-level tokenizer never merges across word boundaries, so in that case each distinct
    word is encoded only once, which is several times faster. With ``special_as_text``, special
    token strings in the input are encoded as ordinary text.
    """

    def __init__(self, definition: bytes, special_as_text: bool = False) -> None:
        # A task has one core, but by default the library starts a thread per core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._boundaries = _build_safe_boundary_table()
        self._by_word = self._keeps_words_apart()
        self._token_bytes = self._measure_tokens()
        self._memo = WordEncodingCache(self._encode_words)

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return the token ids of each text with ``end_id`` appended."""
        ids = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        offsets = ids.offsets.to_numpy()
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
        return make_list_array(offsets + np.arange(len(offsets)), terminated_ids)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts_within(data)
        is_boundary[offsets] = True
        splits = np.flatnonzero(is_boundary)
        ids = self._memo.ids_of(split_bytes(data, splits))
        return make_list_array(
            ids.offsets.to_numpy()[np.searchsorted(splits, offsets)], ids.values
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode runs of concatenated words, then regroup the ids by word using byte lengths."""
        data, offsets = flatten_bytes(words)
        may_merge = ~self._cuts_within(data)[offsets[1:-1] - 1]
        splits = np.unique(
            [*offsets[1:-1][may_merge], *offsets[::_WORDS_PER_RUN], offsets[-1]]
        )
        runs = split_bytes(data, splits).cast(pa.string())
        ids = np.concatenate(
            [
                self._encode_whole(runs[block]).values
                for block in blocks(runs, _BYTES_PER_CALL)
            ]
        )
        return make_list_array(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _cuts_within(self, data: np.ndarray) -> np.ndarray:
        return self._boundaries.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def _keeps_words_apart(self) -> bool:
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        has_unsupported_option = any(
            getattr(tokenizer.model, option, None)
            for option in ("continuing_subword_prefix", "end_of_word_suffix", "dropout")
        )
        added_token_spans_words = any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or self._cuts_within(np.frombuffer(token.content.encode(), np.uint8)).any()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
            )
            and not (has_unsupported_option or added_token_spans_words)
        )

    def _measure_tokens(self) -> np.ndarray:
        """Return byte lengths by token id. A byte-level vocabulary uses one character per byte."""
        lengths = {
            id_: len(token) for token, id_ in self._tokenizer.get_vocab().items()
        }
        for id_, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[id_] = len(token.content.encode())
        return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def make_cached_encoder_factory(
    spark: SparkSession, tokenizer_file: str | Path, special_as_text: bool = False
) -> Callable[[], TextEncoder]:
    """Return a factory that tasks call to get an encoder, cached per Python worker."""
    cache = spark.sparkContext.broadcast(
        {"definition": read_vocabulary(tokenizer_file)}
    )

    def get_encoder() -> TextEncoder:
        # A worker reuses its copy of a broadcast value across tasks, so added entries persist.
        if "encoder" not in cache.value:
            cache.value["encoder"] = TextEncoder(
                cache.value["definition"], special_as_text
            )
        return cache.value["encoder"]

    return get_encoder


def _build_safe_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that byte-level pre-tokenization always splits.

    It always splits at the start of whitespace, and before a period or comma that follows a letter.
    """
    spaces = [
        chr(code)
        for code in range(_MAX_WHITESPACE_CODEPOINT + 1)
        if chr(code).isspace()
    ]
    boundaries = np.zeros((256, 256), bool)
    boundaries[:, list(b" \t\r\n")] = True
    boundaries[[space.encode()[-1] for space in spaces], :] = False
    boundaries[np.ix_(list(string.ascii_letters.encode()), list(b".,"))] = True
    return boundaries
