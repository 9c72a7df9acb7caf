"""Static range asymmetric numeral system (rANS) coding with interleaved lanes (Duda, 2013; Giesen, 2014).

A block's symbols are assigned round-robin to lanes that share one stream of 32-bit words, so each vectorized step
codes one symbol per lane. Periodic checkpoints record the lane states, the stream offset and a checksum of the
symbols up to the next checkpoint. Decoding can start at any checkpoint and requires only the frequency table.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

PRECISION = 20
STEPS_PER_CHECKPOINT = 512
# High enough to keep lane states under 2% of a block, and low enough that each step is vectorized over many lanes.
STEPS_PER_BLOCK = 1024

_SLOTS = 1 << PRECISION
_STATE_LOWER_BOUND = np.uint64(1 << 31)


class CorruptBlockError(ValueError):
    """Raised when a block is truncated or fails checksum validation."""


class Checkpoint(NamedTuple):
    """Decoder state for a segment of length ``symbols``, at symbol index ``first`` and stream offset ``word``."""

    first: int
    symbols: int
    word: int
    states: bytes
    crc32: int


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to ``2 ** PRECISION``. Nonzero counts get nonzero frequencies."""
    is_present = counts > 0
    if is_present.sum() > _SLOTS:
        raise ValueError(f"a table holds at most {_SLOTS} different symbols")
    frequencies = is_present + (
        counts / max(counts.sum(), 1) * (_SLOTS - is_present.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += _SLOTS - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes blocks of symbols using a frequency table from ``normalize_frequencies``."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        symbols = np.arange(
            len(frequencies), dtype=np.min_scalar_type(len(frequencies))
        )
        self._symbol_at = symbols.repeat(frequencies)

    def encode(self, symbols: np.ndarray) -> tuple[bytes, list[Checkpoint]]:
        """Return the encoded stream and its checkpoints. Symbols are encoded in reverse so they decode in order."""
        num_lanes = max(-(-len(symbols) // STEPS_PER_BLOCK), 1)
        segment_size = num_lanes * STEPS_PER_CHECKPOINT
        states = np.full(num_lanes, _STATE_LOWER_BOUND, "<u8")
        stream, write_pos, checkpoints = np.empty(len(symbols), "<u4"), len(symbols), []
        for start in reversed(range(0, len(symbols), num_lanes)):
            step_symbols = symbols[start : start + num_lanes].astype(np.int64)
            state = states[: len(step_symbols)]
            frequency = self._frequencies[step_symbols]
            if not frequency.all():
                raise ValueError("a symbol has no frequency in the table")
            (renorm_lanes,) = (state >> (63 - PRECISION) >= frequency).nonzero()
            write_pos -= len(renorm_lanes)
            stream[write_pos : write_pos + len(renorm_lanes)] = state[renorm_lanes]
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << PRECISION) + remainder + self._starts[step_symbols]
            if start % segment_size == 0:
                segment = symbols[start : start + segment_size].astype("<u4")
                checkpoints.append(
                    Checkpoint(
                        start,
                        len(segment),
                        write_pos,
                        states.tobytes(),
                        zlib.crc32(segment),
                    )
                )
        return stream[write_pos:].tobytes(), [
            ckpt._replace(word=ckpt.word - write_pos) for ckpt in reversed(checkpoints)
        ]

    def decode(self, stream: bytes, checkpoint: Checkpoint) -> np.ndarray:
        """Decode the symbols from one checkpoint to the next as little-endian 32-bit integers."""
        words = np.frombuffer(stream, "<u4", len(stream) // 4)
        read_pos = checkpoint.word
        states = np.frombuffer(checkpoint.states, "<u8").copy()
        symbols = np.empty(checkpoint.symbols, "<u4")
        for start in range(0, len(symbols), len(states)):
            state = states[: len(symbols) - start]
            slot = state & (_SLOTS - 1)
            symbols[start : start + len(state)] = step_symbols = self._symbol_at[
                slot.view(np.int64)
            ].astype(np.int64)
            state[:] = (
                self._frequencies[step_symbols] * (state >> PRECISION)
                + slot
                - self._starts[step_symbols]
            )
            (renorm_lanes,) = (state < _STATE_LOWER_BOUND).nonzero()
            refill_words = words[read_pos : read_pos + len(renorm_lanes)]
            if len(refill_words) < len(renorm_lanes):
                raise CorruptBlockError("the stream of a block ends too soon")
            state[renorm_lanes] = state[renorm_lanes] << 32 | refill_words
            read_pos += len(renorm_lanes)
        if zlib.crc32(symbols) != checkpoint.crc32:
            raise CorruptBlockError(
                "the symbols of a block do not match their checksum"
            )
        return symbols
