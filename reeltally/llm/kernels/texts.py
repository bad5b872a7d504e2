"""Batches of texts stored in a contiguous UTF-8 buffer, and their tokenization into words."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.llm.kernels.arrays import lengths_to_offsets, parent_indices

WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()
# UTF-8 continuation bytes.
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_OUTER_NON_ALPHANUMERIC = r"^[^\pL\pM\pN]+|[^\pL\pM\pN]+$"


@dataclass(frozen=True)
class TextBlock:
    """A batch of texts in one buffer. Text ``i`` is ``raw[offsets[i]:offsets[i + 1]]``."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> TextBlock:
        """Build a block from an Arrow string or binary array, treating nulls as empty."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        if not len(strings):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets_buffer, data_buffer = strings.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
        )
        return cls(
            bytes(memoryview(data_buffer or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def data(self) -> np.ndarray:
        """A ``uint8`` view of the buffer."""
        return np.frombuffer(self.raw, np.uint8)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the texts as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.raw),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> TextBlock:
        """Return the texts with ASCII letters lowercased."""
        return TextBlock(self.raw.lower(), self.offsets)

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        return np.frombuffer(
            self.raw.translate(bytes(byte in byte_values for byte in range(256))), bool
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def char_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert byte spans in the block to code point spans relative to the start of their text."""
        bounds = np.stack((self.offsets[self.owners(starts)], starts, ends))
        bounds -= np.searchsorted(
            np.flatnonzero(self.among(CONTINUATION_BYTES)), bounds
        )
        return bounds[1] - bounds[0], bounds[2] - bounds[0]

    def split(self, separators: bytes) -> tuple[np.ndarray, TextBlock]:
        """Split each text on ``separators`` into non-empty tokens. Return their start offsets and the tokens."""
        in_token = ~self.among(separators)
        continues_token = np.zeros(len(in_token) + 1, bool)
        continues_token[1:-1] = in_token[:-1] & in_token[1:]
        continues_token[self.offsets] = False
        starts = np.flatnonzero(in_token & ~continues_token[:-1])
        inclusive_ends = np.flatnonzero(in_token & ~continues_token[1:])
        return starts, TextBlock(
            self.raw.translate(None, separators),
            lengths_to_offsets(inclusive_ends + 1 - starts),
        )


@dataclass(frozen=True)
class WordBlock:
    """Dictionary-encoded words. Word ``i`` is ``spellings[ids[i]]`` and spans bytes ``starts[i]`` to ``ends[i]``.

    ``offsets`` delimit the words of each text. Operations on ``spellings`` run once per dictionary entry.
    """

    spellings: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBlock, separators: bytes = WHITE_SPACE) -> WordBlock:
        """Tokenize ``texts`` on ``separators`` without normalization."""
        starts, tokens = texts.split(separators)
        encoded = tokens.to_arrow().dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.intp)
        ends = starts + np.diff(tokens.offsets)
        return cls(
            encoded.dictionary,
            ids,
            starts,
            ends,
            np.searchsorted(starts, texts.offsets),
        )

    @classmethod
    def plain(cls, texts: TextBlock) -> WordBlock:
        """Tokenize into lowercase words and numbers, without punctuation. The texts must be valid UTF-8."""
        words = cls.of(texts.lower(), WHITE_SPACE + PUNCTUATION)
        spellings = pc.utf8_lower(words.spellings.cast(pa.large_string()))
        has_non_alnum = pc.invert(pc.utf8_is_alnum(spellings))
        stripped = pc.replace_substring_regex(
            spellings.filter(has_non_alnum), _OUTER_NON_ALPHANUMERIC, ""
        )
        spellings = pc.replace_with_mask(spellings, has_non_alnum, stripped)
        words = cls(spellings, words.ids, words.starts, words.ends, words.offsets)
        return words.having(pc.not_equal(spellings, ""))

    def __len__(self) -> int:
        return len(self.ids)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return parent_indices(self.offsets)

    def having(self, mask: pa.BooleanArray) -> WordBlock:
        """Filter to the words whose spelling is selected by ``mask``."""
        if not mask.false_count:
            return self
        indices = np.flatnonzero(mask.to_numpy(zero_copy_only=False)[self.ids])
        offsets = np.searchsorted(indices, self.offsets)
        return WordBlock(
            self.spellings,
            self.ids[indices],
            self.starts[indices],
            self.ends[indices],
            offsets,
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.offsets) - 1).astype(float)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start indices of all ``width``-word windows that do not cross a text boundary."""
        end_text_ids = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_ids)] == end_text_ids)
