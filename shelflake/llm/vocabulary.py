"""Vocabulary files, and a task's memory of the words that it has encoded."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa

MAX_FILE_BYTES = 64 << 20
CACHE_BYTES = 32 << 20

ID_LIST_TYPE = pa.list_(pa.int32())


def get_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """A file in ``folder``, which defaults to the environment variable ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str | Path) -> bytes:
    """A vocabulary file's content. It is sent to the executors, so its size is checked."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is over {MAX_FILE_BYTES} bytes, too large to broadcast"
        )
    return Path(path).read_bytes()


class WordEncodingCache:
    """Encodes words, and calls ``encode`` only for those that it has not seen.

    It remembers the first ``capacity`` bytes of words and ids, which hold the frequent words.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], capacity: int = CACHE_BYTES
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], ID_LIST_TYPE)

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word."""
        known = len(self._words)
        # A dictionary is in order of first appearance, so the known words keep their numbers.
        coded = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = pa.concat_arrays([self._ids, self._encode(coded.dictionary[known:])])
        if coded.dictionary.nbytes + ids.nbytes <= self._capacity:
            self._words, self._ids = coded.dictionary, ids
        return ids.take(coded.indices[known:])
