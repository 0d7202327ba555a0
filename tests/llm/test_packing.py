"""Tests for tokenization and best-fit sequence packing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import encoder, queries
from riskloom.llm.best_fit import best_fit_decreasing
from riskloom.llm.packing import PackingConfig, pack_pieces, pack_sequences
from riskloom.llm.queries import packed_pieces
from tests.llm.corpora import EDGE_CASE_ROWS, row_counts, documents


def vocabulary(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(texts, name="byte_bpe_50k.json", encode_special_tokens=False):
    tokenizer = Tokenizer.from_file(vocabulary(name))
    tokenizer.encode_special_tokens = encode_special_tokens
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def group_by_sequence(pieces, max_length):
    """Group pieces by sequence id, asserting each sequence is contiguous and fits ``max_length``."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *starts, end = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == starts and end <= max_length
    return sequences


@pytest.mark.parametrize(
    ("name", "plain_specials"),
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_per_word_encoding_matches_full_text_encoding(
    spark, monkeypatch, name, plain_specials
):
    monkeypatch.setattr(encoder, "MAX_REMEMBERED_WORDS", 2000)
    rng = random.Random(1)
    fragments = [
        *"  \n\n\t\r.,!?'\"-  \x1c\x85é😀漢²\0",
        "the",
        "'s",
        "12",
        "<|endoftext|>",
    ]
    text_encoder = encoder.Encoder(spark, vocabulary(name), plain_specials)
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(800)
        ]
        ids, offsets = text_encoder.encode(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == reference_token_ids(texts, name, plain_specials)


@given(st.data(), st.integers(1, 40))
@settings(deadline=None, database=None)
def test_best_fit_selects_fullest_bin_that_fits(data, capacity):
    lengths = np.array(
        data.draw(st.lists(st.integers(1, capacity), max_size=60)), np.int64
    )
    bin_ids, offsets = best_fit_decreasing(lengths, capacity)
    bin_loads = Counter()
    for i in np.argsort(-lengths, kind="stable"):
        candidate_loads = [
            load for load in bin_loads.values() if load + lengths[i] <= capacity
        ]
        assert offsets[i] == bin_loads[bin_ids[i]] == max(candidate_loads, default=0)
        bin_loads[bin_ids[i]] += lengths[i]


def test_packs_entire_corpus_with_high_utilisation(spark, corpus_dir, corpus):
    pieces = packed_pieces(spark, corpus_dir).collect()
    expected = Counter()
    for (doc_id, _), ids in zip(
        corpus, reference_token_ids(text for _, text in corpus)
    ):
        for start in range(0, len(ids) + 1, 2048):
            chunk = np.array([*ids, 1][start : start + 2048], "<u4")
            expected[doc_id, start, len(chunk), zlib.crc32(chunk), len(ids) + 1] += 1
    assert Counter(piece[:5] for piece in pieces) == expected
    assert sum(piece.length for piece in pieces) > 0.99 * 2048 * len(
        group_by_sequence(pieces, 2048)
    )


def test_report_checksum_matches_packed_token_ids(spark, corpus_dir, monkeypatch):
    packed_df = pack_pieces(documents(spark, [(1, "Some text")]))
    monkeypatch.setattr(queries, "pack_pieces", lambda *_, **__: packed_df)
    (ids,) = reference_token_ids(["Some text"])
    (piece,) = packed_pieces(spark, corpus_dir).collect()
    assert piece.ids_crc32 == zlib.crc32(np.array([*ids, 1], "<u4"))


def test_edge_case_rows_round_trip_across_multiple_pools(spark, awkward):
    config = PackingConfig(window=300, end_id=50256, pad_id=7, pool_bytes=300_000)
    pieces_df = pack_pieces(awkward, config)
    assert row_counts(pieces_df) == row_counts(
        pack_pieces(documents(spark, EDGE_CASE_ROWS[::-1], 2), config)
    )
    pieces_by_sequence = group_by_sequence(pieces_df.collect(), 300)
    actual = Counter()
    for row in pack_sequences(awkward, config).collect():
        pieces = pieces_by_sequence.pop(row.sequence_id)
        assert list(zip(row.doc_ids, row.lengths)) == [
            (piece.doc_id, piece.length) for piece in pieces
        ]
        n_pad_tokens = 0 if row.n_tokens.bit_count() == 1 else 300 - row.n_tokens
        assert row.input_ids[row.n_tokens :] == [7] * n_pad_tokens
        for piece in pieces:
            ids = row.input_ids[piece.offset : piece.offset + piece.length]
            assert ids == np.frombuffer(piece.ids, "<u4").tolist()
            actual[piece.doc_id, piece.start, *ids] += 1
    assert not pieces_by_sequence and actual == Counter(
        (doc_id, start, *ids[start : start + 300])
        for (doc_id, _), raw_ids in zip(
            EDGE_CASE_ROWS, reference_token_ids(text for _, text in EDGE_CASE_ROWS)
        )
        for ids in [[*raw_ids, 50256]]
        for start in range(0, len(ids), 300)
    )


@pytest.mark.usefixtures("any_join")
def test_duplicate_rows_do_not_skew_pools(spark):
    rows = [(i, f"Text {i}") for i in range(1000)] + [(None, None), (7, "Again")] * 1000
    pieces = pack_pieces(
        documents(spark, rows), PackingConfig(window=50, pool_bytes=20_000)
    ).collect()
    assert Counter(piece.doc_id for piece in pieces) == Counter(
        doc_id for doc_id, _ in rows
    )
    group_by_sequence(pieces, 50)
    pool_sizes = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert len(pool_sizes) > 9 and max(pool_sizes.values()) < 1.3 * len(rows) / len(
        pool_sizes
    )


def test_empty_input(nothing):
    assert pack_pieces(nothing).collect() == pack_sequences(nothing).collect() == []
