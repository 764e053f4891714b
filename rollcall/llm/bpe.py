"""Byte-level BPE tokenization with a trie-based encoder and a decoder.

Removing the last token of a BPE encoding leaves the encoding of the remaining bytes. It is
therefore enough to store one token per prefix: the unique token that ends the prefix and would not
merge with the preceding token (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
Each task inserts its distinct words into a trie and computes these tokens in a depth-first
traversal, so shared prefixes are encoded once and each word takes linear time. No shuffle is needed.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from rollcall.llm.arrays import (
    lengths_to_offsets,
    unflatten_bytes,
    distinct,
    flatten_bytes,
    to_list_array,
    iter_row_slices,
    iter_text_slices,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization pattern that byte-level tokenizers use to split text into words before merging.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of all Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_BYTES_PER_WORD_SET = 2**24
_CHUNKS_PER_TRIE = 2**12
_REMEMBERED_BYTES = 2**25
_MAX_CACHED_TRANSITIONS = 300_000
_TOKENS_PER_SLICE = 2**19
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, merges by rank, and added tokens matched verbatim."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    added: dict[str, int]

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.json", folder: str | None = None
    ) -> Vocabulary:
        """Load a ``tokenizers`` JSON file from ``folder`` or ``$TOKENIZER_DIR``.

        Truncation and padding settings are ignored. Any other unsupported setting that would
        change the token ids raises ``ValueError``.
        """
        with open(
            os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name), "rb"
        ) as file:
            config = json.load(file)
        _require_plain_byte_level(config)
        ids = config["model"]["vocab"]
        added_tokens = {
            entry["content"]: entry["id"] for entry in config["added_tokens"]
        }
        tokens = [b""] * (max([*ids.values(), *added_tokens.values()]) + 1)
        char_to_byte = _build_byte_alphabet()
        for token_text, token_id in ids.items():
            if token_text not in added_tokens:
                tokens[token_id] = bytes(
                    char_to_byte[character] for character in token_text
                )
        for content, token_id in added_tokens.items():
            tokens[token_id] = content.encode()
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        if len({merged for _, _, merged in merges}) < len(merges):
            raise ValueError("Tokens that several merges produce are not supported")
        return cls(tokens, merges, added_tokens)


def _build_byte_alphabet() -> dict[str, int]:
    """Map each character of the byte-level alphabet to its byte value.

    Printable bytes keep their code point. The rest get consecutive code points from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    remapped = {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
    return remapped | {chr(byte): byte for byte in printable}


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(map(model.get, model_options))
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            any(entry[option] for option in ("single_word", "lstrip", "rstrip"))
            or " " in entry["content"]
            or entry["content"].isalpha()
            for entry in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


class Trie:
    """A path-compressed trie node with its incoming edge label and the word ending here, if any."""

    __slots__ = ("label", "children", "word")

    def __init__(self, label: bytes = b""):
        self.label = label
        self.children: dict[int, Trie] = {}
        self.word: bytes | None = None

    def insert(self, word: bytes) -> None:
        node, depth = self, 0
        while depth < len(word):
            child = node.children.get(word[depth])
            if child is None:
                child = node.children[word[depth]] = Trie(word[depth:])
            elif not word.startswith(child.label, depth):
                prefix_len = 1
                while (
                    depth + prefix_len < len(word)
                    and word[depth + prefix_len] == child.label[prefix_len]
                ):
                    prefix_len += 1
                split_node = node.children[word[depth]] = Trie(child.label[:prefix_len])
                child.label = child.label[prefix_len:]
                split_node.children[child.label[0]] = child
                child = split_node
            node, depth = child, depth + len(child.label)
        node.word = word


class TokenSuffixMatcher:
    """Finds the tokens that end at each byte position of a word, longest first.

    As in an Aho-Corasick automaton, a state is the longest suffix of the input so far that is a
    prefix of some token. States and transitions are built lazily.
    """

    def __init__(self, token_to_id: dict[bytes, int]):
        self._token_of = token_to_id
        self._beginnings = {
            data[:end] for data in token_to_id for end in range(len(data) + 1)
        }
        self._state_of = {b"": 0}
        self._endings = [b""]
        self.moves: dict[int, int] = {}
        self.tokens: list[list[tuple[int, int]]] = [[]]

    def add_move(self, state: int, byte: int) -> int:
        """Return the next state and cache the transition in ``moves[256 * state + byte]``."""
        suffix = self._endings[state] + bytes([byte])
        while suffix not in self._beginnings:
            suffix = suffix[1:]
        if suffix not in self._state_of:
            self._state_of[suffix] = len(self._endings)
            self._endings.append(suffix)
            suffixes = (suffix[start:] for start in range(len(suffix)))
            self.tokens.append(
                [(self._token_of[s], len(s)) for s in suffixes if s in self._token_of]
            )
        self.moves[256 * state + byte] = self._state_of[suffix]
        return self._state_of[suffix]


class WordEncoder:
    """Encodes a set of words by traversing their trie and tracking each prefix's last token."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = vocabulary.tokens
        added_ids = set(vocabulary.added.values())
        self._lengths = list(map(len, tokens))
        self._rank = [-1] * len(tokens)
        self._parts: list[tuple[int, int] | None] = [None] * len(tokens)
        self._pair_rank: dict[tuple[int, int], int] = {}
        self._may_follow: dict[int, bool] = {}
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            self._rank[merged], self._parts[merged] = rank, (left, right)
            self._pair_rank[left, right] = rank

        # A token is reachable only if applying the merges to its own bytes produces that token.
        reachable = {
            t for t, data in enumerate(tokens) if len(data) == 1 and t not in added_ids
        }
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, rank)
            ):
                reachable.add(merged)
        self._endings = TokenSuffixMatcher(
            {tokens[token]: token for token in reachable}
        )

    def encode(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """Return a mapping from each word to its token ids."""
        for cache in (self._may_follow, self._endings.moves):
            if len(cache) > _MAX_CACHED_TRANSITIONS:
                cache.clear()
        root = Trie()
        for word in words:
            root.insert(word)
        encodings = {}
        # ``last[n]`` is the last token of the first n bytes on the path to the current node.
        last = [-1]
        stack = [(root, 0, 0)]
        while stack:
            node, depth, state = stack.pop()
            del last[depth + 1 :]
            state = self._extend(last, state, node.label)
            if node.word is not None:
                encodings[node.word] = self._read_back(last)
            for child in node.children.values():
                stack.append((child, len(last) - 1, state))
        return encodings

    def _extend(self, last: list[int], state: int, label: bytes) -> int:
        """Consume ``label`` and return the new matcher state.

        For each byte, append to ``last`` the unique token that ends there and is compatible with
        the preceding token.
        """
        matcher = self._endings
        pair_cache = self._may_follow
        vocab_size = len(self._lengths)
        for byte in label:
            state = matcher.moves.get(256 * state + byte) or matcher.add_move(
                state, byte
            )
            for token, length in matcher.tokens[state]:
                prev = last[-length]
                is_valid = prev < 0 or pair_cache.get(prev * vocab_size + token)
                if is_valid is None:
                    is_valid = pair_cache[prev * vocab_size + token] = self._stay_apart(
                        prev, token
                    )
                if is_valid:
                    last.append(token)
                    break
            else:
                raise ValueError(f"The vocabulary cannot spell the byte {byte:#x}")
        return state

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the tokens' boundary.

        Undoing the merges that formed the two tokens, latest first, visits every pair that was
        ever adjacent at the boundary. For merges of equal rank, the leftmost is applied first.
        """
        while self._pair_rank.get((left, right), math.inf) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._parts[left][1]
            elif self._rank[right] >= 0:
                rank_limit = self._rank[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def _read_back(self, last: list[int]) -> list[int]:
        ids, end = [], len(last) - 1
        while end:
            ids.append(last[end])
            end -= self._lengths[last[end]]
        ids.reverse()
        return ids


class TextEncoder:
    """Encodes texts in batches, deduplicating chunks before they are processed in Python.

    Texts are split into chunks wherever two adjacent bytes guarantee a word boundary. Most chunks
    are a single word; the rest are split with the full pre-tokenization pattern. Their token ids
    are cached across calls, up to a fixed size in bytes.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._words = WordEncoder(vocabulary)
        self._added = vocabulary.added
        self._forget()
        # Use the tokenizers regex engine, since engines disagree on which new characters are letters.
        self._splitter = Split(Regex(WORD_PATTERN), "isolated")
        added_regex = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({added_regex or '(?!)'})")

        added_bytes = [token.encode() for token in self._added]
        is_letter = np.array([bytes([byte]).isalpha() for byte in range(256)])
        is_delimiter = ~is_letter & (np.arange(256) < 128)
        is_delimiter[list(b"".join(added_bytes))] = False
        can_start_word = np.ones(256, bool)
        can_start_word[
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in added_bytes)]
        ] = False
        self._ends_word = np.outer(is_letter, is_delimiter)
        self._starts_word = np.outer(np.arange(256) == ord(" "), can_start_word)

    def encode(
        self, texts: pa.LargeBinaryArray
    ) -> Iterator[tuple[slice, pa.ListArray]]:
        """Encode the texts, yielding each row slice with its token ids."""
        data, offsets = flatten_bytes(texts)
        split_offsets = self._cuts(data, offsets)
        chunks, chunk_indices = distinct(unflatten_bytes(data, split_offsets))
        chunk_offsets = np.searchsorted(split_offsets, offsets)
        del split_offsets
        ids_by_chunk = self._ids_of(chunks)
        for row_slice in iter_row_slices(chunk_offsets, _TOKENS_PER_SLICE):
            row_offsets = chunk_offsets[row_slice.start : row_slice.stop + 1]
            ids = ids_by_chunk.take(chunk_indices[row_offsets[0] : row_offsets[-1]])
            yield row_slice, to_list_array(
                ids.values, ids.offsets.to_numpy()[row_offsets - row_offsets[0]]
            )

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_binary()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _ids_of(self, chunks: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the token ids of distinct chunks, encoding only the cache misses."""
        if self._known.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        # Sort so that words with a common prefix land in the same size-limited trie.
        misses = chunks.filter(pc.invert(pc.is_in(chunks, self._known))).sort()
        batches = (
            misses[i : i + _CHUNKS_PER_TRIE]
            for i in range(0, len(misses), _CHUNKS_PER_TRIE)
        )
        encoded = [self._encode_chunks(batch.to_pylist()) for batch in batches]
        self._known = pa.concat_arrays([self._known, misses])
        self._known_ids = pa.concat_arrays([self._known_ids, *encoded])
        return self._known_ids.take(pc.index_in(chunks, self._known))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: text boundaries, ASCII word ends and spaces known to start a word."""
        is_boundary = np.zeros(len(data) + 1, bool)
        for start in range(0, len(data) - 1, _TOKENS_PER_SLICE):
            block = data[start : start + _TOKENS_PER_SLICE + 1]
            pairs = block[:-1].astype(np.uint16) << 8 | block[1:]
            is_boundary[start : start + len(pairs)] |= self._starts_word.take(pairs)
            is_boundary[start + 1 : start + len(block)] |= self._ends_word.take(pairs)
        # Discard boundaries inferred from byte pairs that span two texts.
        is_boundary[offsets[offsets > 0] - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_chunks(self, chunks: list[bytes]) -> pa.ListArray:
        word_mask = [chunk.removeprefix(b" ").isalpha() for chunk in chunks]
        splits = {
            c: self._split(c)
            for c, is_word in zip(chunks, word_mask, strict=True)
            if not is_word
        }
        words = {
            piece
            for pieces in splits.values()
            for piece in pieces
            if type(piece) is bytes
        }
        piece_ids = self._words.encode(words.union(compress(chunks, word_mask)))
        piece_ids |= {token: [token] for token in self._added.values()}
        chunk_ids = {
            c: [t for piece in pieces for t in piece_ids[piece]]
            for c, pieces in splits.items()
        }
        return pa.array(
            map((piece_ids | chunk_ids).get, chunks), _TOKEN_IDS_TYPE, size=len(chunks)
        )

    def _split(self, chunk: bytes) -> list[bytes | int]:
        """Pre-tokenize a chunk into words, replacing each added token with its id."""
        pieces: list[bytes | int] = []
        for i, part in enumerate(
            self._added_pattern.split(chunk.decode(errors="replace"))
        ):
            if i % 2:
                pieces.append(self._added[part])
            else:
                pieces.extend(
                    word.encode() for word, _ in self._splitter.pre_tokenize_str(part)
                )
        return pieces


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document into ``doc_id`` and ``ids``, which is empty for null or empty text.

    No BOS or EOS token is inserted. Added tokens that appear verbatim in a text map to their ids.
    """
    return _select_texts(documents).mapInArrow(
        partial(_encode, vocabulary=vocabulary), _ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids, returning ``doc_id``, ``ids`` and the decoded ``text``.

    Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    ids = encoded.select(
        encoded["doc_id"].cast("long"), encoded["ids"].cast("array<int>")
    )
    return ids.mapInArrow(
        partial(_decode_batches, spellings=_build_token_bytes_lookup(vocabulary)),
        _DECODED_SCHEMA,
    )


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode the documents in a single pass through one Python worker."""
    token_bytes = _build_token_bytes_lookup(vocabulary)
    return _select_texts(documents).mapInArrow(
        lambda batches: _decode_batches(_encode(batches, vocabulary), token_bytes),
        _DECODED_SCHEMA,
    )


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(documents["doc_id"].cast("long"), "text")


def _build_token_bytes_lookup(vocabulary: Vocabulary) -> pa.Array:
    """Return token bytes indexed by id, with a trailing empty entry for null and unknown ids."""
    return pa.array([*vocabulary.tokens, b""], pa.large_binary())


def _encode(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or TextEncoder(vocabulary)
        for batch_slice, texts in iter_text_slices(batch["text"], _BYTES_PER_WORD_SET):
            for row_slice, ids in encoder.encode(texts):
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][batch_slice][row_slice], "ids": ids}
                )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], spellings: pa.Array
) -> Iterator[pa.RecordBatch]:
    sentinel_id = len(spellings) - 1
    for batch in batches:
        offsets = lengths_to_offsets(
            batch["ids"].value_lengths().fill_null(0).to_numpy()
        )
        for row_slice in iter_row_slices(offsets, _TOKENS_PER_SLICE):
            ids = batch["ids"][row_slice].flatten().fill_null(sentinel_id).to_numpy()
            lookup_ids = np.where((ids < 0) | (ids > sentinel_id), sentinel_id, ids)
            data, token_offsets = flatten_bytes(spellings.take(lookup_ids))
            row_offsets = (
                offsets[row_slice.start : row_slice.stop + 1] - offsets[row_slice.start]
            )
            texts = unflatten_bytes(data, token_offsets[row_offsets]).to_pylist()
            decoded = pa.array(
                [text.decode(errors="replace") for text in texts], pa.string()
            )
            yield batch[row_slice].append_column("text", decoded)
