"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re
import string
from collections.abc import Sequence
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from riskloom.llm.batches import flatten_bytes
from riskloom.llm.terms import TextBytes

ID_TYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_REMEMBERED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 32
# Small enough for a batch's encodings to stay in the CPU cache.
WORDS_PER_BATCH = 64

_PUNCTUATION = ".,;:!?"


class Encoder:
    """A tokenizer that is broadcast to the executors.

    ``path`` defaults to the byte-level BPE in the ``TOKENIZER_DIR`` directory. No special tokens
    are added. A special token that appears in a text is encoded as its id, unless
    ``plain_specials`` is set.

    Byte-level tokenizers never merge across word boundaries. For these, texts are split into words
    and each worker caches their encodings, which gives the same ids many times faster.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, plain_specials: bool = False
    ):
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        definition = file.read_text(encoding="utf-8")
        self._by_word = _respects_word_boundaries(json.loads(definition))
        self._plain_specials = plain_specials
        # Each worker deserializes a broadcast once, so updates to its value persist across tasks.
        self._state = spark.sparkContext.broadcast(
            {"definition": definition, "words": {}}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. ``texts`` must not contain nulls."""
        if not self._by_word:
            data, offsets = flatten_bytes(
                pa.array(self._packed(texts.to_pylist()), pa.large_binary())
            )
            return data.view(ID_TYPE), offsets // ID_TYPE.itemsize

        text = TextBytes(texts)
        in_word = text.alphanumeric()[:-1]
        is_visible = in_word | text.among(string.punctuation)[:-1]
        ends_word = (
            is_visible & text.among(" \n")[1:] | in_word & text.among(_PUNCTUATION)[1:]
        )
        segments, starts = text.cut(ends_word)
        words = segments.dictionary_encode()
        encodings = self._remembered(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        data, offsets = flatten_bytes(
            pa.array(encodings, pa.large_binary()).take(words.indices)
        )
        first_word_indices = np.searchsorted(starts, text.offsets)
        return data.view(ID_TYPE), offsets[first_word_indices] // ID_TYPE.itemsize

    def _remembered(self, words: Sequence[str]) -> list[bytes]:
        cache = self._state.value["words"]
        encodings = list(map(cache.get, words))
        misses = [i for i, ids in enumerate(encodings) if ids is None]
        for i, ids in zip(
            misses, self._packed([words[i] for i in misses]), strict=True
        ):
            encodings[i] = ids
            if len(words[i]) <= MAX_CACHED_WORD_LENGTH:
                cache[words[i]] = ids
        # Evict the newest entries first, since the words first seen last are the rarest.
        if len(cache) > MAX_REMEMBERED_WORDS:
            for _ in range(len(cache) - MAX_REMEMBERED_WORDS * 3 // 4):
                cache.popitem()
        return encodings

    def _packed(self, texts: Sequence[str]) -> list[bytes]:
        tokenizer = self._tokenizer()
        return [
            pack(f"<{len(encoding)}I", *encoding.ids)
            for start in range(0, len(texts), WORDS_PER_BATCH)
            for encoding in tokenizer.encode_batch_fast(
                texts[start : start + WORDS_PER_BATCH], add_special_tokens=False
            )
        ]

    def _tokenizer(self) -> Tokenizer:
        state = self._state.value
        if "tokenizer" not in state:
            # Spark already runs one worker per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = Tokenizer.from_str(state["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            tokenizer.encode_special_tokens = self._plain_specials
            state["tokenizer"] = tokenizer
        return state["tokenizer"]


def _respects_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"] or re.search(f"[ \n{_PUNCTUATION}]", token["content"])
            for token in definition.get("added_tokens", ())
        )
    )
