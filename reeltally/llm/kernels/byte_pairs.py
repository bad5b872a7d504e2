"""Byte-level byte-pair encoding with a given vocabulary and list of merges."""

from __future__ import annotations

import json
import re
import string
from array import array
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import pre_tokenizers

from reeltally.llm.kernels.arrays import lengths_to_offsets
from reeltally.llm.kernels.texts import TextBlock

# Limits for the per-worker LRU cache of encoded fragments. Uncached fragments are re-encoded.
MAX_CACHED_FRAGMENTS = 300_000
MAX_CACHED_FRAGMENT_BYTES = 48

# Bytes that map to their own code point in the vocabulary. The rest map to code points starting at 256.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_TOMBSTONE = -1


class BytePairCodec:
    """Encodes text to token ids and decodes it back. ``merges`` lists token pairs, highest priority first."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        added_tokens: Mapping[str, int],
    ):
        if any(re.search(r"[\s.,]", token) for token in added_tokens):
            raise ValueError(
                "added tokens must not hold white space, periods or commas"
            )
        remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
            chr(256 + i): byte for i, byte in enumerate(remapped_bytes)
        }
        self._byte_ids = {char: vocabulary[char] for char in char_to_byte}
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [vocabulary[left + right] for left, right in merges]
        self._added = dict(added_tokens)
        added_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_pattern or '(?!)'})")
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocabulary.items()
            if token not in added_tokens
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        self._strings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.large_binary(),
        )

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Load a plain byte-level BPE ``tokenizer.json``. Truncation and padding settings are ignored."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        unsupported += map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
        unsupported += [
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ]
        if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
            unsupported
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return cls(
            model["vocab"],
            merges,
            {token["content"]: token["id"] for token in added_tokens},
        )

    def encode(self, texts: TextBlock) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        bounds = _fragment_bounds(texts)
        fragments = TextBlock(texts.raw, bounds).to_arrow().dictionary_encode()
        encode_cached = self._remembered
        encode_uncached = self._encode_fragment
        distinct = fragments.dictionary.to_numpy(zero_copy_only=False)
        encoded = [
            (
                encode_cached(fragment)
                if len(fragment) <= MAX_CACHED_FRAGMENT_BYTES
                else encode_uncached(fragment)
            )
            for fragment in distinct
        ]
        packed = TextBlock.of(
            pa.array(encoded, pa.large_binary()).take(fragments.indices)
        )
        offsets = packed.offsets[np.searchsorted(bounds, texts.offsets)] // 4
        return pa.ListArray.from_arrays(offsets, np.frombuffer(packed.raw, np.int32))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(_TOMBSTONE).to_numpy()
        tokens = TextBlock.of(
            self._strings.take(
                pa.array(
                    flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._strings))
                )
            )
        )
        bounds = tokens.offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ].tolist()
        texts = [
            tokens.raw[start:end].decode(errors="replace")
            for start, end in zip(bounds, bounds[1:])
        ]
        return pa.array(texts, pa.string())

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to a single word, lowest rank first, breaking ties by leftmost position.

        The symbols form a doubly linked list, and a min-heap holds ``(rank, position)`` for each mergeable pair.
        The heap uses lazy deletion: entries invalidated by a merge are skipped when popped.
        """
        get_rank, end = self._ranks.get, len(symbols)
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
            if rank is not None
        ]
        heapify(heap)
        # One trailing sentinel node terminates both ends of the list, as index ``end`` and as index -1.
        symbols, next_pos, prev_pos = (
            [*symbols, _TOMBSTONE],
            list(range(1, end + 1)),
            list(range(-1, end)),
        )
        while heap:
            rank, left = heappop(heap)
            right = next_pos[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            before = prev_pos[left]
            after = next_pos[right]
            merged = self._merged[rank]
            symbols[left], symbols[right], next_pos[left], prev_pos[after] = (
                merged,
                _TOMBSTONE,
                after,
                left,
            )
            if (rank := get_rank((symbols[before], merged))) is not None:
                heappush(heap, (rank, before))
            if (rank := get_rank((merged, symbols[after]))) is not None:
                heappush(heap, (rank, left))
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]

    def _encode_fragment(self, fragment: bytes) -> bytes:
        ids = array("i")
        for part in self._around_added.split(fragment.decode()):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for word, _ in self._split_words(part):
                ids.fromlist(self.merge([self._byte_ids[char] for char in word]))
        return ids.tobytes()

    @cached_property
    def _remembered(self) -> Callable[[bytes], bytes]:
        return lru_cache(MAX_CACHED_FRAGMENTS)(self._encode_fragment)

    @cached_property
    def _split_words(self) -> Callable[[str], list]:
        # Letter classification depends on the Unicode version, so use the format's reference pre-tokenizer.
        return pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_remembered", "_split_words")
        }


def _fragment_bounds(texts: TextBlock) -> np.ndarray:
    """Return boundaries that no token can span, regardless of context. The resulting fragments repeat often.

    A boundary is placed where whitespace begins and where a period or comma follows a letter.
    """
    data = texts.data
    maybe_whitespace = data <= ord(" ")
    # All non-ASCII whitespace starts with one of these UTF-8 lead bytes.
    maybe_whitespace[1:] |= data[:-1] == 0xC2
    maybe_whitespace[2:] |= texts.among(b"\xe1\xe2\xe3")[:-2]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~maybe_whitespace[:-1] & texts.among(b" \n")[1:]
    is_boundary[1:-1] |= (
        texts.among(string.ascii_letters.encode())[:-1] & texts.among(b".,")[1:]
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
