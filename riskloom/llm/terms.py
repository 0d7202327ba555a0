"""Vectorised tokenisation of text batches, so Python processes each distinct word only once."""

import re
import string

import numpy as np
import pyarrow as pa

from riskloom.llm.batches import unflatten_bytes, flatten_bytes

# A term is a lowercased run of Unicode letters and digits.
TERM_PATTERN = re.compile(r"[^\W_]+")


class TextBytes:
    """The concatenated UTF-8 bytes of a text column."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = flatten_bytes(texts)

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes that match any of the given ASCII characters."""
        lookup_table = bytes(chr(code) in characters for code in range(256))
        return np.frombuffer(bytearray(self.data).translate(lookup_table), bool)

    def alphanumeric(self) -> np.ndarray:
        """Return a mask of the bytes that belong to a Unicode letter or digit."""
        mask = self.among(string.ascii_letters + string.digits)
        non_ascii_indices = np.flatnonzero(self.data >= 0x80)
        non_ascii_bytes = self.data[non_ascii_indices]
        characters = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<U1"
        )
        mask[non_ascii_indices] = np.strings.isalnum(characters)[
            np.cumsum(non_ascii_bytes >= 0xC0) - 1
        ]
        return mask

    def cut(self, split_mask: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Split after each flagged byte and each text, returning segments and start offsets."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return (
            unflatten_bytes(self.data, boundaries).view(pa.large_string()),
            boundaries[:-1],
        )


def find_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Return the row index and dictionary code of each term occurrence, and the vocabulary.

    Tokens that differ only in case have different codes that map to the same term.
    """
    text_bytes = TextBytes(texts)
    is_alnum = text_bytes.alphanumeric()
    segments, starts = text_bytes.cut(is_alnum[:-1] != is_alnum[1:])
    is_term = is_alnum[starts]
    encoded_tokens = segments.filter(is_term).dictionary_encode()
    n_terms = np.diff(np.searchsorted(starts[is_term], text_bytes.offsets))
    terms = [
        token.lower()
        for token in encoded_tokens.dictionary.to_numpy(zero_copy_only=False)
    ]
    return (
        np.repeat(np.arange(len(texts)), n_terms),
        encoded_tokens.indices.to_numpy(),
        terms,
    )


def count_term_occurrences(
    row_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row index, term code) pairs and their counts."""
    pairs, counts = np.unique(row_indices << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
