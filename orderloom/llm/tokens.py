"""Encode text with a ``tokenizers`` file, caching each distinct word's token ids per worker."""

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from orderloom.llm.arrays import (
    BATCH_BYTES,
    SPACE,
    SpanHasher,
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# The cache takes about 50 MB: 16 bytes per slot and 4 per id.
_CACHE_SLOTS, _CACHED_IDS = 1 << 21, 1 << 22
_CHUNKS_PER_CALL = 1024

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Normalizers and pre-tokenizers that process a word independently of the text before its leading space.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
)
_NEUTRAL_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {"type": "NFC"},
    {"type": "NFD"},
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition so that executors don't need access to the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Caching encoder that returns the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Texts are split into chunks at guaranteed token boundaries: before a word's leading whitespace.
    Most chunks are then served from a bounded cache. If chunking is not known to be safe for the
    tokenizer, texts are encoded whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_chunked_encoding(json.loads(definition))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._not_word_leads = {
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token.content.encode()[0] for token in added_tokens),
        }
        self._cache = _IdCache()
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, appending ``end_id`` to each text."""
        content, offsets = flatten_bytes(texts)
        boundaries = self._cuts(content, offsets)
        chunks = pc.dictionary_encode(
            SpanHasher(content)(boundaries[:-1], boundaries[1:]) | 1
        )
        codes = chunks.indices.to_numpy()
        hashes = chunks.dictionary.to_numpy()
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[codes] = np.arange(len(codes))

        starts, counts, misses = self._cache.find(hashes)
        uncached = (
            to_binary_array(content, boundaries)
            .view(pa.string())
            .take(unique_indices[misses])
        )
        new_ids, counts[misses] = self._tokenize(uncached)
        pool, starts[misses] = self._cache.add(hashes[misses], new_ids, counts[misses])

        ids = pool.take(concat_ranges(starts[codes], counts[codes]))
        id_offsets = counts_to_offsets(counts[codes])[
            np.searchsorted(boundaries, offsets)
        ]
        return np.insert(ids, id_offsets[1:], end_id), id_offsets + np.arange(
            len(offsets)
        )

    def _cuts(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._by_word:
            current_bytes = content[:-1]
            next_bytes = content[1:]
            precedes_word = (
                (current_bytes == SPACE) | (current_bytes == ord("\n"))
            ) & (next_bytes > SPACE)
            for lead_byte in self._not_word_leads:
                precedes_word &= next_bytes != lead_byte
            is_boundary[: len(current_bytes)] = precedes_word
            # Don't treat a text's trailing whitespace as the leading space of the next text's first word.
            is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _tokenize(self, chunks: pa.Array) -> tuple[np.ndarray, list[int]]:
        ids = []
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            texts = (
                chunks[start : start + _CHUNKS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), list(
            map(len, ids)
        )


class _IdCache:
    """Token id cache keyed by 64-bit chunk hash, with two candidate slots per hash.

    Entries are never evicted, since frequent words tend to appear early.
    """

    def __init__(self):
        self._hashes = np.zeros(_CACHE_SLOTS, np.uint64)
        self._starts, self._counts = np.zeros((2, _CACHE_SLOTS), np.int32)
        self._pool = np.zeros(_CACHED_IDS + BATCH_BYTES, TOKEN_ID_DTYPE)
        self._used = 0

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's pool offset and token count, plus the indices of cache misses."""
        slots = self._slots(hashes, holding=hashes)
        return (
            self._starts[slots],
            self._counts[slots],
            np.flatnonzero(self._hashes[slots] != hashes),
        )

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Cache the chunks if there is room, and return an id pool and each chunk's offset in it.

        The returned pool contains ``ids`` at least until the next call, even if they were not cached.
        """
        starts = self._used + counts_to_offsets(counts)[:-1]
        end = self._used + len(ids)
        if end > len(self._pool):
            return np.concatenate((self._pool[: self._used], ids)), starts
        self._pool[self._used : end] = ids
        if end <= _CACHED_IDS:
            slots = self._slots(hashes, holding=0)
            free = np.flatnonzero(self._hashes[slots] == 0)
            slots, first_indices = np.unique(slots[free], return_index=True)
            self._hashes[slots], self._used = hashes[free[first_indices]], end
            self._starts[slots], self._counts[slots] = (
                starts[free[first_indices]],
                counts[free[first_indices]],
            )
        return self._pool, starts

    def _slots(self, hashes: np.ndarray, holding: np.ndarray | int) -> np.ndarray:
        primary, secondary = (
            (hashes >> shift).view(np.int64) & (_CACHE_SLOTS - 1) for shift in (8, 36)
        )
        return np.where(self._hashes[primary] == holding, primary, secondary)


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the encoder reused across a worker's tasks. Defaults to one thread, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _supports_chunked_encoding(definition: dict) -> bool:
    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(all(step.get(key) == spec[key] for key in spec) for spec in specs)

    pre_tokenizers = _get_component_steps(definition["pre_tokenizer"], "pretokenizers")
    steps = (
        _get_component_steps(definition["normalizer"], "normalizers") + pre_tokenizers
    )
    return (
        bool(pre_tokenizers)
        and matches_any(pre_tokenizers[0], _SPLITTING_STEPS)
        and all(matches_any(step, _SPLITTING_STEPS + _NEUTRAL_STEPS) for step in steps)
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in definition["added_tokens"]
        )
    )


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])
