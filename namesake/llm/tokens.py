"""Tokenization with a Hugging Face `tokenizers` file, caching the token ids of common words."""

import functools
import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from namesake.llm.ragged import (
    as_binary,
    lengths_to_offsets,
    from_binary,
    concat_ranges,
)
from namesake.llm.words import leading_bytes, mix64

_SLOT_BITS = 20
_POOL_IDS = 12 << 20
_KEY_BYTES = 15

# (normalizer, pre-tokenizer) configs for which no token crosses a `_piece_starts` boundary.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWER_CASING = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTING = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]
_WORD_BY_WORD = [
    (None, _BYTE_LEVEL | {"use_regex": True}),
    (
        {"type": "Sequence", "normalizers": _LOWER_CASING},
        {"type": "Sequence", "pretokenizers": _WORD_SPLITTING},
    ),
]

# Texts are split between a letter and one of these bytes, and before a space followed by a visible
# character. Bytes C2 and E1 to E3 can start a Unicode space, so they don't count as visible.
_AFTER_WORD = b",.;:!?*#$%&\n"
_VISIBLE = bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])


def tokenizer_file(name: str) -> str:
    """Resolve a tokenizer file name against the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TokenEncoder:
    """Encodes texts like `Tokenizer.encode(text, add_special_tokens=False)`, appending `end_id`.

    The tokenizer file is read at construction and serialized with the encoder. When the encoder is
    broadcast, each Python worker reuses one fixed-size word cache across its tasks. Texts are
    encoded whole unless the tokenizer is known to support word-by-word encoding.
    """

    def __init__(self, path: str, end_id: int):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.by_word = _supports_word_splitting(json.loads(self.definition))
        max_id = max(end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        data, sizes = from_binary(texts.fill_null(""), np.uint8)
        text_offsets = lengths_to_offsets(sizes)
        starts = _piece_starts(data, text_offsets, self.by_word)
        if not hasattr(self, "_cache"):
            self._cache = _PieceCache(self.definition, self.dtype)
        ids, counts = self._cache.encode(
            data, starts, np.diff(starts, append=len(data))
        )
        token_offsets = lengths_to_offsets(counts)[
            np.searchsorted(starts, text_offsets)
        ]
        return (
            np.insert(ids, token_offsets[1:], self.end_id),
            np.diff(token_offsets) + 1,
        )


def _supports_word_splitting(definition: dict) -> bool:
    def may_cross_boundary(token: dict) -> bool:
        needs_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return needs_context or bool(
            set(token["content"].encode()) & set(b" " + _AFTER_WORD)
        )

    return (
        (definition["normalizer"], definition["pre_tokenizer"]) in _WORD_BY_WORD
        and not definition["model"].get("dropout")
        and not any(map(may_cross_boundary, definition["added_tokens"]))
    )


def _piece_starts(
    data: np.ndarray, text_offsets: np.ndarray, by_word: bool
) -> np.ndarray:
    is_start = np.zeros(len(data) + 1, dtype=bool)
    if by_word and len(data):
        is_in = functools.partial(_byte_mask, data.tobytes())
        is_start[:-2] = (data[:-1] == ord(" ")) & is_in(_VISIBLE)[1:]
        is_start[1:-1] |= (
            is_in(string.ascii_letters.encode())[:-1] & is_in(_AFTER_WORD)[1:]
        )
    is_start[text_offsets] = True
    return np.flatnonzero(is_start[:-1])


def _byte_mask(data: bytes, wanted: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in wanted for byte in range(256))), bool
    )


class _PieceCache:
    """A direct-mapped cache from short text pieces to pooled token ids, with exact key matching."""

    def __init__(self, definition: str, dtype: np.dtype):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Slot layout: first eight bytes; remaining bytes and length; pool offset and token count.
        self.slots = np.zeros((1 << _SLOT_BITS, 3), dtype=np.uint64)
        self.pool = np.empty(_POOL_IDS, dtype)
        self.used = 0

    def encode(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each piece."""
        if self.used > 0.9 * _POOL_IDS:
            self.slots[:] = self.used = 0
        data = np.concatenate([data, np.zeros(16, np.uint8)])
        head = leading_bytes(data, starts, lengths)
        tail = leading_bytes(data, starts + 8, lengths - 8) << np.uint64(8)
        tail |= np.minimum(lengths, 255).view(np.uint64)
        slot = (
            mix64(head + tail * np.uint64(0x100000001B3)) >> (64 - _SLOT_BITS)
        ).view(np.int64)
        entries = self.slots.take(slot, axis=0)
        spans = entries[:, 2].astype(np.int64)

        # Deduplicate cache misses: a piece equal to the first miss in its slot reuses that result.
        misses = np.flatnonzero((entries[:, 0] != head) | (entries[:, 1] != tail))
        _, first, inverse = np.unique(
            slot[misses], return_index=True, return_inverse=True
        )
        canonical = misses[first[inverse]]
        is_equal = (head[canonical] == head[misses]) & (tail[canonical] == tail[misses])
        canonical = np.where(
            is_equal & (lengths[misses] <= _KEY_BYTES), canonical, misses
        )
        new = misses[canonical == misses]
        spans[new] = self._add(
            as_binary(data[concat_ranges(starts[new], lengths[new])], lengths[new])
        )
        spans[misses] = spans[canonical]

        to_cache = misses[first][lengths[misses[first]] <= _KEY_BYTES]
        self.slots[slot[to_cache]] = np.stack(
            [head[to_cache], tail[to_cache], spans[to_cache].view(np.uint64)], 1
        )
        counts = spans & 0xFFFFFFFF
        return self.pool.take(concat_ranges(spans >> 32, counts)), counts

    def _add(self, pieces: pa.BinaryArray) -> np.ndarray:
        """Tokenize pieces into the pool and return `offset << 32 | count` for each."""
        texts = pieces.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = []
        counts = np.zeros(len(texts), dtype=np.int64)
        for start in range(0, len(texts), 256):
            batch = texts[start : start + 256]
            encoded = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            piece_indices = np.array(encoded.word_ids, dtype=np.int64)
            counts[start : start + 256] = np.bincount(
                piece_indices, minlength=len(batch)
            )
        offsets = self.used + lengths_to_offsets(counts)
        self.used = offsets[-1]
        if self.used > len(self.pool):
            self.pool = np.resize(self.pool, self.used)
        self.pool[offsets[0] : self.used] = ids
        return offsets[:-1] << 32 | counts
