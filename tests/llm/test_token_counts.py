"""Test the block-wise EOS token scan against a sequential scan of each file."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from shelflake.llm.token_counts import count_tokens, list_token_files
from tests.llm.corpora import with_clashing_columns
from tests.support.compare import assert_same_rows

EOS_TOKEN_ID = 0x0101


def reference_token_counts(name, ids):
    end_offsets = [i for i, token in enumerate(ids) if token == EOS_TOKEN_ID]
    if ids and ids[-1] != EOS_TOKEN_ID:
        end_offsets.append(len(ids))
    return [
        {
            "path": name,
            "doc_no": doc_no,
            "start": start,
            "n_tokens": end - start,
            "ended": end < len(ids),
        }
        for doc_no, (start, end) in enumerate(
            zip([0, *(offset + 1 for offset in end_offsets)], end_offsets)
        )
    ]


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 4096)]
)
def test_counts_tokens_across_block_boundaries(spark, tmp_path, id_type, block_tokens):
    rng = random.Random(14)
    files = {
        "random.bin": rng.choices([EOS_TOKEN_ID, 1, 2, 3, 4, 5], k=400),
        "long.bin": [7] * 300 + [EOS_TOKEN_ID, EOS_TOKEN_ID] + [8] * 14,
        "only_ends.bin": [EOS_TOKEN_ID] * 14,
        # The EOS byte pattern appears unaligned, across the boundary between these two IDs.
        "unended.bin": [0x0100, 0x0001] * 5,
        "empty.bin": [],
    }
    token_dir = tmp_path / "a folder+"
    token_dir.mkdir()
    for name, ids in files.items():
        partial_token = b"\x01" if name == "long.bin" else b""
        (token_dir / name).write_bytes(np.array(ids, id_type).tobytes() + partial_token)
    (token_dir / "notes.txt").write_text("no tokens")

    files_df = list_token_files(spark, str(token_dir))
    files_df = files_df.union(files_df).union(
        spark.sql("VALUES (NULL, 4), ('file:/nowhere', NULL)")
    )
    counts_df = count_tokens(
        with_clashing_columns(files_df), EOS_TOKEN_ID, id_type, block_tokens
    )
    expected = [
        row for name, ids in files.items() for row in reference_token_counts(name, ids)
    ]
    assert_same_rows(
        counts_df.withColumn("path", substring_index("path", "/", -1)), expected
    )


def test_empty_directory_has_no_documents(spark, tmp_path):
    assert count_tokens(list_token_files(spark, str(tmp_path)), EOS_TOKEN_ID).isEmpty()
