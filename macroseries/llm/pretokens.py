"""Pre-tokenization: splitting text into segments that a tokenizer encodes independently."""

from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np

Encode = Callable[[Sequence[bytes]], list[int]]
"""A function that returns the token count of each UTF-8 string in a batch."""

MAX_KEY_BYTES = 15

_SPACE = ord(" ")
_SPACE_MARK = "▁"
# Non-ASCII whitespace and the SentencePiece space marker, as UTF-8 bytes packed into integers.
_MULTIBYTE_SPACES = [
    int.from_bytes(char.encode())
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace() or char == _SPACE_MARK
]
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_PROBE_TEXT = (
    "It's  a test:\n\n 12 café,  naïve <s> x\t y New York of the end. ".encode()
)


class Pretokens(NamedTuple):
    """Pre-token byte ranges in ``stream``. Text ``i`` has pre-tokens ``bounds[i]:bounds[i + 1]``."""

    stream: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def strings(self, selection: np.ndarray | slice = slice(None)) -> list[bytes]:
        """Return the bytes of the selected pre-tokens (all by default)."""
        ranges = zip(
            self.starts[selection].tolist(), self.ends[selection].tolist(), strict=True
        )
        return [self.stream[start:end] for start, end in ranges]


class Vocabulary(NamedTuple):
    """The contents of a SentencePiece ``.model`` file or a Hugging Face tokenizers ``.json`` file."""

    is_sentencepiece: bool
    content: bytes

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a tokenizer file. Raises ``ValueError`` if token counts aren't additive over pre-tokens."""
        if Path(path).suffix not in (".model", ".json"):
            raise ValueError(f"Expected a .model or .json tokenizer; got {path}.")
        vocabulary = cls(Path(path).suffix == ".model", Path(path).read_bytes())
        total_count, *pretoken_counts = vocabulary.encoder()(
            [_PROBE_TEXT, *vocabulary.split([_PROBE_TEXT]).strings()]
        )
        if total_count != sum(pretoken_counts):
            raise ValueError(
                f"The tokens of {path} depend on what lies beyond a space."
            )
        return vocabulary

    def encoder(self) -> Encode:
        """Return a token-counting function. Only the library for this file format must be installed."""
        if self.is_sentencepiece:
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [
                len(processor.encode(_decode_utf8(text))) for text in texts
            ]

        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            len(tokenizer.encode(_decode_utf8(text), add_special_tokens=False))
            for text in texts
        ]

    def split(self, texts: Sequence[bytes]) -> Pretokens:
        """Split before each space that follows a visible character, unless the space ends the text.

        SentencePiece prepends a space to its input, so the separating space is dropped for those models.
        """
        stream = b"".join(texts)
        data = np.frombuffer(stream, np.uint8)
        offsets = np.cumsum([0, *map(len, texts)])
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[offsets] = True

        spaces = np.flatnonzero(data == _SPACE)
        is_split_point = is_text_boundary.copy()
        is_split_point[
            spaces[
                _follows_non_whitespace(data, spaces) & ~is_text_boundary[spaces + 1]
            ]
        ] = True
        split_points = np.flatnonzero(is_split_point)
        starts = split_points[:-1] + (
            ~is_text_boundary[split_points[:-1]] & self.is_sentencepiece
        )
        return Pretokens(
            stream, starts, split_points[1:], np.searchsorted(split_points, offsets)
        )


class LengthTable(NamedTuple):
    """A linear-probing hash table that maps short pre-tokens to their token counts.

    Each 17-byte slot stores the full key in two 64-bit words, so lookups have no false positives.
    """

    low: np.ndarray
    high: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, token_counts: Mapping[bytes, int]) -> "LengthTable":
        """Build a table with a load factor of at most 0.5. Keys must be 1 to ``MAX_KEY_BYTES`` bytes."""
        capacity = 2 << max(len(token_counts) - 1, 0).bit_length()
        table = cls(
            np.zeros(capacity, np.uint64),
            np.zeros(capacity, np.uint64),
            np.zeros(capacity, np.uint8),
        )
        offsets = np.cumsum([0, *map(len, token_counts)])
        lows, highs = _pack_keys(b"".join(token_counts), offsets[:-1], offsets[1:])
        initial_slots = table._homes(lows, highs).tolist()
        for slot, low, high, count in zip(
            initial_slots, lows, highs, token_counts.values(), strict=True
        ):
            while table.high[slot]:
                slot = (slot + 1) % capacity
            table.low[slot], table.high[slot], table.lengths[slot] = low, high, count
        return table

    def look_up(self, pretokens: Pretokens) -> np.ndarray:
        """Return each pre-token's token count, or -1 if it is not in the table."""
        low, high = _pack_keys(pretokens.stream, pretokens.starts, pretokens.ends)
        token_counts = np.full(len(low), -1, np.int64)
        pending = np.arange(len(low))
        slots = self._homes(low, high)
        while len(pending):
            stored_high = self.high[slots]
            is_hit = (stored_high == high) & (self.low[slots] == low)
            token_counts[pending[is_hit]] = self.lengths[slots[is_hit]]
            collisions = np.flatnonzero(~is_hit & (stored_high != 0))
            pending = pending[collisions]
            low = low[collisions]
            high = high[collisions]
            slots = (slots[collisions] + 1) % len(self.high)
        return token_counts

    def _homes(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        golden_ratio = np.uint64(0x9E3779B97F4A7C15)
        hashes = (low ^ (low >> np.uint64(29)) ^ high * golden_ratio) * golden_ratio
        return (hashes >> np.uint64(65 - len(self.high).bit_length())).astype(np.intp)


def _decode_utf8(text: bytes) -> str:
    return text.decode(errors="replace")


def _pack_keys(
    stream: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each range's first 15 bytes and its size into two 64-bit words.

    Longer ranges get size 16, which never matches a stored key.
    """
    words = np.ndarray(len(stream) + 9, "<u8", stream + bytes(16), strides=(1,))
    sizes = np.minimum(ends - starts, MAX_KEY_BYTES + 1)
    low = words[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    high = words[starts + 8] & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
    return low, high | sizes.astype(np.uint64) << np.uint64(56)


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    prev_bytes = data[positions - 1]
    is_visible = prev_bytes > _SPACE
    multibyte_idx = np.flatnonzero(prev_bytes >= 0x80)
    last_three = data.take(positions[multibyte_idx, None] - [3, 2, 1], mode="clip") @ [
        2**16,
        2**8,
        1,
    ]
    is_visible[multibyte_idx] = ~np.isin(last_three, _MULTIBYTE_SPACES) & ~np.isin(
        last_three % 2**16, _MULTIBYTE_SPACES
    )
    return is_visible
