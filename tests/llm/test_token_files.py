"""Tests for per-document token counts in flat files. All ids and truncated files are synthetic."""

from collections import Counter

import numpy as np
import pytest

from riskloom.llm import scans
from riskloom.llm.token_files import count_tokens


def count_token_file_rows(spark, input_dir, *args, **kwargs):
    rows = count_tokens(spark, str(input_dir), *args, **kwargs).collect()
    return Counter((row.file.rpartition("/")[2], *row[1:]) for row in rows)


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 7), (">u4", 64), ("<i4", 1 << 21)]
)
def test_document_lengths_round_trip(spark, tmp_path, monkeypatch, dtype, block_tokens):
    monkeypatch.setattr(scans, "SPAN", 5)
    rng = np.random.default_rng(1)
    files = {"a b%.bin": [0, 0, 6, 6, 700, *rng.integers(0, 20, 100), 0], "é.bin": [13]}
    expected = Counter()
    for name, lengths in files.items():
        # These token ids contain the separator's byte pattern at unaligned offsets.
        ids = [[*rng.choice([256, 0, 257], length), 1] for length in lengths]
        np.concatenate(ids).astype(dtype).tofile(tmp_path / name)
        starts = np.cumsum([0, *map(len, ids)])
        expected.update(
            (name, i, starts[i], length, True) for i, length in enumerate(lengths)
        )
    assert count_token_file_rows(spark, tmp_path, 1, dtype, block_tokens) == expected


def test_handles_unterminated_truncated_and_empty_files(spark, tmp_path):
    assert count_token_file_rows(spark, tmp_path, 1) == {}
    files = {
        "open": [5, 1, 5, 5, 5, 5, 5],
        "endless": [5] * 6,
        "empty": [],
        "closed": [5, 1],
    }
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes() + b"\1")
    assert set(count_token_file_rows(spark, tmp_path, 1, block_tokens=2)) == {
        ("open", 0, 0, 1, True),
        ("open", 1, 2, 5, False),
        ("endless", 0, 0, 6, False),
        ("closed", 0, 0, 1, True),
    }


def test_rejects_separator_outside_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot be 70000"):
        count_tokens(spark, str(tmp_path), 70_000)
