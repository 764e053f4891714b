"""Encode text with the tokenizers library, caching per word when that gives identical token ids."""

from __future__ import annotations

import json
import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from rollcall.llm.arrays import (
    lengths_to_offsets,
    unflatten_bytes,
    distinct,
    flatten_bytes,
    iter_text_slices,
)
from rollcall.llm.bpe import TOKENIZER_DIR_ENV_VAR

# Expected config of word-end tokenizers (those with an end-of-word suffix). They drop whitespace,
# ignore case, and never merge a letter with the punctuation that follows it.
_WORD_END_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_END_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin, Greek and Cyrillic lie below this code point. NFC never composes two of their letters.
_PLAIN_SCRIPTS_END = 0x530
_BYTE_LEVEL_SPACE = "Ġ"

_BYTES_PER_CALL = 2**16
_PLAIN_BYTES_PER_CALL = 2**12
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 48


def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load tokenizer JSON from ``folder`` or ``$TOKENIZER_DIR``, without truncation or padding."""
    tokenizer = Tokenizer.from_file(
        os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _PlainWordEncoder:
    """Fast path that encodes alphabetic words using only a word-end tokenizer's model.

    The library spends most of each call on normalisation and pre-tokenisation, which only
    lowercase these words. They are therefore batched into a single text, and the resulting ids
    are split at the end-of-word tokens.
    """

    def __init__(self, tokenizer: Tokenizer):
        def is_plain(letter: str) -> bool:
            normalised = tokenizer.normalizer.normalize_str(letter)
            pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(f"a{normalised}a")
            return normalised == pc.utf8_lower(letter).as_py() and len(pre_tokens) == 1

        letters = filter(
            is_plain, filter(str.isalpha, map(chr, range(_PLAIN_SCRIPTS_END)))
        )
        self._pattern = f"^[{''.join(letters)}]+$"
        self._bare = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        space_splitter = pre_tokenizers.CharDelimiterSplit(_BYTE_LEVEL_SPACE)
        self._bare.pre_tokenizer = pre_tokenizers.Sequence([byte_level, space_splitter])
        vocabulary = self._bare.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    def matches(self, words: pa.LargeStringArray) -> pa.BooleanArray:
        return pc.match_substring_regex(words, self._pattern)

    def encode(
        self, words: pa.LargeStringArray, id_type: np.dtype
    ) -> pa.LargeBinaryArray:
        batches = iter_text_slices(pc.utf8_lower(words), _PLAIN_BYTES_PER_CALL)
        ids = [np.zeros(0, id_type)]
        for text in (b" ".join(batch.to_numpy(False)).decode() for _, batch in batches):
            (encoding,) = self._bare.encode_batch_fast([text], add_special_tokens=False)
            ids.append(np.array(encoding.ids, id_type))
        ids = np.concatenate(ids)
        offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        return unflatten_bytes(ids.view(np.uint8), offsets * id_type.itemsize)


class TextEncoder:
    """Tokenizer wrapper for Spark tasks. Produces the library's ids without adding special tokens.

    Word-end tokenizers encode each word independently, so each worker caches the ids of up to a
    million words. All other tokenizers encode whole texts.
    """

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer):
        self.id_count = max(tokenizer.get_vocab().values()) + 1
        self.id_type = np.min_scalar_type(self.id_count - 1)
        self.by_words = _is_word_end_tokenizer(json.loads(tokenizer.to_str()))
        added_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._punctuation = "".join(
            char for char in string.punctuation if char not in added_chars
        )
        plain_encoder = _PlainWordEncoder(tokenizer) if self.by_words else None
        # Workers reuse broadcast values, so the word cache persists across tasks.
        self._shared = spark.sparkContext.broadcast((tokenizer, plain_encoder, {}))

    def encode(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self.by_words:
            chunk_lists = pc.ascii_split_whitespace(texts.view(pa.large_string()))
            chunks, indices = distinct(chunk_lists.flatten())
            data, offsets = flatten_bytes(self._of_chunks(chunks).take(indices))
            offsets = offsets[
                lengths_to_offsets(chunk_lists.value_lengths().to_numpy())
            ]
        else:
            data, offsets = flatten_bytes(self._ask_library(texts))
        return data.view(self.id_type), offsets // self.id_type.itemsize

    def _of_chunks(self, chunks: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Encode each whitespace-delimited chunk as a word followed by its trailing punctuation."""
        data, offsets = flatten_bytes(chunks.view(pa.large_binary()))
        trimmed, (_, plain_encoder, _) = (
            pc.ascii_rtrim(chunks, self._punctuation),
            self._shared.value,
        )
        word_ends = offsets[:-1] + pc.binary_length(trimmed).to_numpy()
        split_offsets = np.repeat(offsets, 2)[1:]
        split_offsets[1::2] = np.where(
            plain_encoder.matches(trimmed).to_numpy(False), word_ends, offsets[1:]
        )
        words = unflatten_bytes(data, split_offsets).view(pa.large_string())
        words, indices = distinct(
            pc.if_else(pc.ascii_is_alpha(words), pc.ascii_lower(words), words)
        )
        ids, offsets = flatten_bytes(
            self._of_words(words.view(pa.large_binary())).take(indices)
        )
        return unflatten_bytes(ids, offsets[::2])

    def _of_words(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        _, _, cache = self._shared.value
        cache_keys = words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(
            map(cache.get, cache_keys), pa.large_binary(), size=len(words)
        )
        is_miss = cached_ids.is_null()
        new_ids = self._of_new_words(words.filter(is_miss))
        if len(cache) + len(new_ids) > _MAX_CACHED_WORDS:
            cache.clear()
        entries = zip(
            cache_keys[np.flatnonzero(is_miss)], new_ids.to_numpy(zero_copy_only=False)
        )
        cache.update(
            entry for entry in entries if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
        )
        return pc.replace_with_mask(cached_ids, is_miss, new_ids)

    def _of_new_words(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        texts, (_, plain_encoder, _) = words.view(pa.large_string()), self._shared.value
        is_plain = plain_encoder.matches(texts)
        needs_fallback = pc.invert(is_plain)
        ids = pc.replace_with_mask(
            words, needs_fallback, self._ask_library(words.filter(needs_fallback))
        )
        plain_ids = plain_encoder.encode(texts.filter(is_plain), self.id_type)
        return pc.replace_with_mask(ids, is_plain, plain_ids)

    def _ask_library(self, texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        tokenizer, _, _ = self._shared.value
        ids, lengths = [np.zeros(0, self.id_type)], []
        for _, batch in iter_text_slices(texts, _BYTES_PER_CALL):
            decoded = [text.decode(errors="replace") for text in batch.to_numpy(False)]
            encodings = tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
            ids.append(
                np.fromiter(chain.from_iterable(e.ids for e in encodings), self.id_type)
            )
            lengths += map(len, encodings)
        offsets = lengths_to_offsets(lengths) * self.id_type.itemsize
        return unflatten_bytes(np.concatenate(ids).view(np.uint8), offsets)


def _is_word_end_tokenizer(config: dict) -> bool:
    """Return whether the tokenizer can safely encode text word by word.

    The config must match the word-end settings above, every byte must have a token with and
    without the end-of-word suffix, and word splitting must not break up any added token.
    """
    model = config["model"]
    suffix = config["model"].get("end_of_word_suffix") or ""
    symbols = (
        byte + end
        for byte in pre_tokenizers.ByteLevel.alphabet()
        for end in ("", suffix)
    )
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_END_NORMALISERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_END_SPLITTERS
        and not (model.get("dropout") or model.get("continuing_subword_prefix"))
        and not model.get("ignore_merges")
        and any(char in suffix for char in string.punctuation)
        and all(symbol in model["vocab"] for symbol in symbols)
        and not any(
            token["content"].isalpha() or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )
