"""Tokenize whole documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import itertools
import json
import os
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from spark_filesets.llm.batches import Columns, flat_map_texts
from spark_filesets.llm.words import RaggedArray, hash_values, concat_ranges

TOKEN_ID = np.dtype("<u4")

_TRAILING_PUNCTUATION = b".,;:!?\n"
_CACHE_BYTES = 20 << 20
_CACHE_SLOTS = 1 << 20
_WORDS_PER_RUN = 64
_TEXTS_PER_CALL = 64

_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# Byte-level vocabulary encoding: visible bytes map to themselves, the rest to consecutive code points from U+0100.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE, np.arange(256), 0xFF + np.cumsum(~_IS_VISIBLE)
).astype("<u2")


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int,
    keep_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into chunks of ``max_tokens``.

    Returns ``keep_columns`` plus ``piece, start, length, ids``. Only the first chunk of a text can be shorter.
    ``ids`` holds little-endian uint32 values, and ``start`` is the chunk's token offset in the text. A null or empty
    text produces only ``end_id``, and duplicate rows are each chunked. ``tokenizer_file`` is a ``tokenizers`` JSON
    file on the submitting machine; a relative path is resolved against ``TOKENIZER_DIR``. Texts are read in full,
    other columns are ignored regardless of their names, and an empty input returns no rows.
    """
    encoder = Encoder(
        Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file).read_text(
            encoding="utf-8"
        )
    )

    def tokenize_batch(texts: pa.Array) -> tuple[np.ndarray, Columns]:
        tokens = encoder.encode(texts)
        ids = np.insert(tokens.values, tokens.offsets[1:], end_id)
        sizes = tokens.sizes + 1
        n_chunks = -(-sizes // max_tokens)
        text_idx = np.repeat(np.arange(len(texts)), n_chunks)
        chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        stops = sizes[text_idx] - (n_chunks[text_idx] - 1 - chunk_idx) * max_tokens
        starts = np.maximum(stops - max_tokens, 0)
        return text_idx, (
            chunk_idx,
            starts,
            stops - starts,
            RaggedArray.of_sizes(ids, stops - starts).to_binary(),
        )

    return flat_map_texts(
        docs,
        tokenize_batch,
        "piece int, start bigint, length bigint, ids binary",
        keep_columns,
    )


class Encoder:
    """Tokenizer wrapper that produces the same token ids while caching them per distinct word.

    Byte-level BPE never merges a visible character with a following space, or a letter with trailing punctuation,
    so texts can be split at those boundaries. Any other kind of tokenizer receives whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._wordwise = _supports_word_splitting(json.loads(tokenizer_json))
        self._known_words = self._known_ids = pa.array([], pa.large_binary())
        self._slots = np.empty(0, np.int32)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self._wordwise:
            return self._ask(texts)
        text_bytes = RaggedArray.from_binary(texts)
        split_points = _find_split_points(text_bytes)
        words = (
            RaggedArray(text_bytes.values, split_points).to_binary().dictionary_encode()
        )
        ids_by_word = RaggedArray.from_binary(
            self._recall(words.dictionary).take(words.indices), TOKEN_ID
        )
        pa.default_memory_pool().release_unused()
        return RaggedArray(
            ids_by_word.values,
            ids_by_word.offsets[np.searchsorted(split_points, text_bytes.offsets)],
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words in the cache, tokenizing any misses.

        The cache is direct-mapped: a word's hash selects a slot, which points to the last word stored there.
        """
        if not 0 < self._known_words.nbytes + self._known_ids.nbytes <= _CACHE_BYTES:
            self._known_words = self._known_ids = pa.array([b""], pa.large_binary())
            self._slots = np.zeros(_CACHE_SLOTS, np.int32)
        slots = hash_values(words) % _CACHE_SLOTS
        cache_idx = self._slots[slots]
        is_miss = pc.not_equal(self._known_words.take(cache_idx), words).to_numpy(
            zero_copy_only=False
        )
        self._slots[slots[is_miss]] = cache_idx[is_miss] = len(
            self._known_words
        ) + np.arange(is_miss.sum())
        self._known_words = pa.concat_arrays([self._known_words, words.filter(is_miss)])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._ask_words(words.filter(is_miss))]
        )
        return self._known_ids.take(cache_idx)

    def _ask_words(self, words: pa.Array) -> pa.Array:
        word_bytes = RaggedArray.from_binary(words)
        can_concat = (
            word_bytes.values[word_bytes.offsets[:-1]] == 0x20
        ) & _visible_char_ends(word_bytes.values)[word_bytes.offsets[1:] - 1]
        is_latin = pc.match_substring_regex(
            words.cast(pa.large_string()), _LATIN_WORD
        ).to_numpy(zero_copy_only=False)
        strategies = (self._ask, self._ask_in_runs, self._ask_model)
        strategy_idx = np.where(is_latin, 2, can_concat)
        results = [
            tokenize(words.filter(strategy_idx == i))
            for i, tokenize in enumerate(strategies)
        ]
        result_order = np.argsort(strategy_idx, kind="stable")
        return pa.concat_arrays([ids.to_binary() for ids in results]).take(
            np.argsort(result_order)
        )

    def _ask_model(self, words: pa.Array) -> RaggedArray:
        """Pass letter-only words directly to the BPE model, since the pre-tokenizer would not split them further."""
        word_bytes = RaggedArray.from_binary(words)
        tokenize = self._tokenizer.model.tokenize
        ids = []
        sizes = []
        byte_level_text = (
            _BYTE_TO_UNICODE.take(word_bytes.values).tobytes().decode("utf-16-le")
        )
        for start, stop in itertools.pairwise(word_bytes.offsets.tolist()):
            tokens = tokenize(byte_level_text[start:stop])
            ids += [token.id for token in tokens]
            sizes.append(len(tokens))
        return RaggedArray.of_sizes(np.array(ids, TOKEN_ID), np.array(sizes, np.int64))

    def _ask_in_runs(self, words: pa.Array) -> RaggedArray:
        """Tokenize words in concatenated runs, then recover word boundaries from the tokens' byte lengths.

        Each word must start with a space and end with a visible character.
        """
        word_bytes = RaggedArray.from_binary(words)
        runs = RaggedArray(
            word_bytes.values,
            np.append(word_bytes.offsets[:-1:_WORDS_PER_RUN], word_bytes.offsets[-1]),
        )
        ids = self._ask(runs.to_binary()).values
        return RaggedArray(
            ids,
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]), word_bytes.offsets, side="right"
            ),
        )

    def _ask(self, texts: pa.Array) -> RaggedArray:
        strings = texts.cast(pa.large_string()).to_pylist()
        batches = (
            strings[start : start + _TEXTS_PER_CALL]
            for start in range(0, len(strings), _TEXTS_PER_CALL)
        )
        ids = [
            np.array(encoding.ids, TOKEN_ID)
            for batch in batches
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return RaggedArray.of_sizes(
            np.concatenate([np.empty(0, TOKEN_ID), *ids]),
            np.fromiter(map(len, ids), np.int64),
        )


def _supports_word_splitting(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config["model"].get("type", "BPE") == "BPE"
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            token["content"].isascii()
            and not token["content"].isalpha()
            and not set(token["content"].encode()) & set(b" " + _TRAILING_PUNCTUATION)
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config.get("added_tokens", ())
        )
    )


def _find_split_points(text_bytes: RaggedArray) -> np.ndarray:
    """Return the byte offsets where the texts can be safely split, including each text's start and end."""
    data = text_bytes.values
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_punctuation = np.frombuffer(
        data.tobytes().translate(
            bytes(byte in _TRAILING_PUNCTUATION for byte in range(256))
        ),
        bool,
    )
    can_split = np.zeros(len(data) + 1, bool)
    can_split[1:-1] = (
        _visible_char_ends(data)[:-1] & (data[1:] == 0x20)
        | is_letter[:-1] & is_punctuation[1:]
    )
    can_split[text_bytes.offsets] = True
    return np.flatnonzero(can_split)


def _visible_char_ends(data: np.ndarray) -> np.ndarray:
    """Mark the last byte of each visible ASCII or U+00C0 to U+07FF character, none of which is whitespace."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return is_visible
