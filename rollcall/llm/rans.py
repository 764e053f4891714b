"""A static range asymmetric numeral system (rANS) codec for token ids (Duda, 2013; Giesen, 2014).

All blocks share one frequency table. Each block interleaves its ids across ``LANES`` coder states,
which share one stream of 32-bit words. Before every ``TOKENS_PER_SPAN`` ids, a checkpoint records
the stream offset and all states, so each span can be decoded independently. The implementation
is vectorised with NumPy across the lanes of many blocks or spans.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from rollcall.llm.arrays import lengths_to_offsets

LANES = 32
STEPS_PER_SPAN = 512
TOKENS_PER_SPAN = LANES * STEPS_PER_SPAN

_MIN_PRECISION_BITS = 20
_WORD_BITS = 32
_STATE_BITS = 63
# Between tokens, each state lies in [_STATE_LOWER_BOUND, 2**63).
_STATE_LOWER_BOUND = 2 ** (_STATE_BITS - _WORD_BITS)


class EncodedBlock(NamedTuple):
    """Encoded ids. A checkpoint is 1 + ``LANES`` little-endian int64 values; words are 32-bit."""

    n_tokens: int
    checkpoints: bytes
    words: bytes


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale per-id counts to frequencies that sum to a power of two, at least 1 per id in use."""
    in_use = counts > 0
    total = 2 ** max(_MIN_PRECISION_BITS, int(in_use.sum()).bit_length() + 4)
    free_slots = total - int(in_use.sum())
    frequencies = in_use + (counts * (free_slots / max(1, counts.sum()))).astype(
        np.int64
    )
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class RansCodec:
    """Encodes and decodes blocks of token ids using a table from ``normalize_frequencies``."""

    def __init__(self, frequencies: np.ndarray):
        self._total = int(frequencies.sum())
        self._precision = self._total.bit_length() - 1
        if self._total.bit_count() != 1:
            raise ValueError("The frequencies do not add up to a power of two")
        # An extra id pads blocks to whole spans. It covers the full range, so it costs zero bits.
        self._padding = len(frequencies)
        self._frequency = np.append(frequencies, self._total).astype(np.int64)
        self._first_slot = np.append(lengths_to_offsets(frequencies)[:-1], 0)

    def encode(self, blocks: Sequence[np.ndarray]) -> list[EncodedBlock]:
        """Encode each id array independently. Raise ``ValueError`` if an id has no frequency."""
        indices_by_span_count = defaultdict(list)
        encoded = {}
        for index, ids in enumerate(blocks):
            indices_by_span_count[_count_spans(len(ids))].append(index)
        for n_spans, indices in indices_by_span_count.items():
            encoded.update(
                zip(indices, self._encode([blocks[i] for i in indices], n_spans))
            )
        return [encoded[index] for index in range(len(blocks))]

    def decode(self, blocks: Sequence[EncodedBlock]) -> list[np.ndarray]:
        """Decode each block to 32-bit ids. Corruption gives wrong ids only in the corrupt block."""
        span_counts = np.array(
            [_count_spans(block.n_tokens) for block in blocks], np.int64
        )
        checkpoints = _concat_resized_parts(
            [block.checkpoints for block in blocks], span_counts * (1 + LANES), "<i8"
        )
        checkpoints = checkpoints.reshape(span_counts.sum(), 1 + LANES)
        word_counts = [len(block.words) // 4 + 1 for block in blocks]
        words = _concat_resized_parts(
            [block.words for block in blocks], word_counts, "<u4"
        )
        word_offsets = lengths_to_offsets(word_counts)[:-1]
        last_read_pos = (checkpoints[:, 0] + np.repeat(word_offsets, span_counts) - 1)[
            :, None
        ]
        states = checkpoints[:, 1:].copy()

        ids = np.empty((len(states), STEPS_PER_SPAN, LANES), "<u4")
        for step in range(STEPS_PER_SPAN):
            slot = states & (self._total - 1)
            ids[:, step] = step_ids = self._id_of_slot.take(slot)
            states = self._frequency.take(step_ids) * (states >> self._precision)
            states += slot - self._first_slot.take(step_ids)
            needs_renorm = states < _STATE_LOWER_BOUND
            read_pos = last_read_pos + needs_renorm.cumsum(axis=1)
            states = np.where(
                needs_renorm,
                states << _WORD_BITS | words.take(read_pos, mode="clip"),
                states,
            )
            last_read_pos = read_pos[:, -1:]
        starts = lengths_to_offsets(span_counts * TOKENS_PER_SPAN)
        return [
            ids.ravel()[start : start + block.n_tokens]
            for start, block in zip(starts, blocks)
        ]

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        ids = np.arange(self._padding, dtype=np.min_scalar_type(self._padding))
        return np.repeat(ids, self._frequency[:-1])

    def _encode(self, blocks: Sequence[np.ndarray], n_spans: int) -> list[EncodedBlock]:
        """Encode blocks with the same span count, processing their ids in reverse order."""
        shape = len(blocks), n_spans * STEPS_PER_SPAN, LANES
        ids = np.full(shape, self._padding, np.int32)
        for padded, block in zip(ids, blocks, strict=True):
            if (
                block.max(initial=0) >= self._padding
                or not self._frequency.take(block).all()
            ):
                raise ValueError("An id has no frequency")
            padded.ravel()[: len(block)] = block

        words = np.empty(shape, "<u4")
        is_written = np.empty(shape, bool)
        checkpoints = np.zeros((len(blocks), n_spans, 1 + LANES), "<i8")
        states = np.full((len(blocks), LANES), _STATE_LOWER_BOUND)
        for step in reversed(range(n_spans * STEPS_PER_SPAN)):
            step_ids = ids[:, step].astype(np.intp)
            frequency = self._frequency.take(step_ids)
            needs_renorm = states >> (_STATE_BITS - self._precision) >= frequency
            words[:, step], is_written[:, step] = states, needs_renorm
            states >>= needs_renorm * _WORD_BITS
            states += states // frequency * (
                self._total - frequency
            ) + self._first_slot.take(step_ids)
            if step % STEPS_PER_SPAN == 0:
                checkpoints[:, step // STEPS_PER_SPAN, 1:] = states

        words_per_span = is_written.reshape(len(blocks), n_spans, TOKENS_PER_SPAN).sum(
            axis=2
        )
        checkpoints[:, :, 0] = words_per_span.cumsum(axis=1) - words_per_span
        return [
            EncodedBlock(
                len(block), checkpoints[i].tobytes(), words[i][is_written[i]].tobytes()
            )
            for i, block in enumerate(blocks)
        ]


def _concat_resized_parts(
    parts: Sequence[bytes], counts: Sequence[int], dtype: str
) -> np.ndarray:
    """Truncate or zero-pad each part to its element count, then concatenate them.

    Resizing prevents a part with the wrong length from shifting the offsets of later parts.
    """
    sizes = (count * np.dtype(dtype).itemsize for count in counts)
    resized = (
        part[:size].ljust(size, b"\0") for part, size in zip(parts, sizes, strict=True)
    )
    return np.frombuffer(b"".join(resized), dtype)


def _count_spans(n_tokens: int) -> int:
    return -(-n_tokens // TOKENS_PER_SPAN)
