"""Match multiple glob patterns with one bit-parallel automaton (Shift-And with self-loops).

Each pattern uses one bit for its start state and one per byte it must consume. A star is a
self-loop on the preceding bit. Bits are packed into 64-bit words, so one transition for all
patterns is ``state = (state << 1) & enter[byte] | state & stay[byte]``, with carries between words.
See Navarro and Raffinot, "Flexible Pattern Matching in Strings", 2002.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from wearline.llm.words import byte_class, utf8_bytes

_GLOB_TOKEN_PATTERN = re.compile(r"\*\*|\*|\?|\[!?[ -\\^-~]+\]|\\.|.", re.DOTALL)
_NO_BYTE = np.zeros(256, bool)
_NOT_SLASH = byte_class(rb"[^/]")
_UTF8_CONTINUATION = byte_class(rb"[\x80-\xBF]")
_ONE_BYTE = np.eye(256, dtype=bool)
_MAX_STATE_WORDS = 2**16


def escape(literal: str) -> str:
    """Escape glob metacharacters so that the result matches exactly ``literal``."""
    return re.sub(r"([\\*?\[])", r"\\\1", literal)


class GlobAutomaton:
    """Finds the first of ``globs`` that fully matches a text. Masks use 64 bytes per state bit.

    ``**`` matches any sequence of characters and ``*`` any sequence without a slash. ``?`` matches
    one non-slash character, and ``[a-z]`` and ``[!a-z]`` restrict that with an ASCII character
    class. A backslash escapes the next character.
    """

    def __init__(self, globs: Sequence[str]):
        enter_masks = []
        stay_masks = []
        start_bits = []
        accept_bits = []
        for glob in globs:
            start_bits.append(len(enter_masks))
            for enter_mask, stay_mask in _compile_states(glob):
                enter_masks.append(enter_mask)
                stay_masks.append(stay_mask)
            accept_bits.append(len(enter_masks) - 1)
        self.n_words = len(enter_masks) // 64 + 1
        bits = np.arange(64 * self.n_words)
        padding = [_NO_BYTE] * (len(bits) - len(enter_masks))
        self._enter = _pack_bits(np.column_stack(enter_masks + padding))
        self._stay = _pack_bits(np.column_stack(stay_masks + padding))
        self._start = _pack_bits(np.isin(bits, start_bits))
        self._accept = _pack_bits(np.isin(bits, accept_bits))
        self._last_bits = np.array(accept_bits, np.int64)

    def first_match(self, texts: pa.Array) -> pa.Array:
        """Return the index of the first matching glob for each text, or null if none matches."""
        batch_size = max(1, _MAX_STATE_WORDS // self.n_words)
        chunks = [
            self._first_match(texts[i : i + batch_size])
            for i in range(0, len(texts), batch_size)
        ]
        return pa.chunked_array(chunks, pa.int32()).combine_chunks()

    def _first_match(self, texts: pa.Array) -> pa.Array:
        accepted = self._final_states(texts) & self._accept
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(texts)), word_index]
        lowest_set_bit = 64 * word_index + np.bitwise_count(
            ~bits & (bits - np.uint64(1))
        )
        return pa.array(
            np.searchsorted(self._last_bits, lowest_set_bit), pa.int32(), mask=bits == 0
        )

    def _final_states(self, texts: pa.Array) -> np.ndarray:
        """Run all texts in lockstep, sorted longest first so the active ones form a prefix."""
        data, bounds = utf8_bytes(texts)
        lengths = np.diff(bounds)
        order = np.argsort(-lengths)
        starts = bounds[order]
        states = np.tile(self._start, (len(texts), 1))
        active_counts = len(texts) - np.cumsum(np.bincount(lengths))[:-1]
        for offset, n_active in enumerate(active_counts):
            state = states[:n_active]
            byte = data[starts[:n_active] + offset]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state &= self._stay[byte]
            state |= shifted & self._enter[byte]
        return states[np.argsort(order)]


def _compile_states(glob: str) -> list[list[np.ndarray]]:
    """Return the byte masks for each state's incoming transition and self-loop."""
    states = [[_NO_BYTE, _NO_BYTE]]
    for token in _GLOB_TOKEN_PATTERN.findall(glob):
        if token in ("*", "**"):
            states[-1][1] = states[-1][1] | (_NOT_SLASH if token == "*" else ~_NO_BYTE)
        elif token == "?" or (token[0] == "[" and len(token) > 1):
            states.append(
                [
                    _allowed_bytes(token) & _NOT_SLASH & ~_UTF8_CONTINUATION,
                    _UTF8_CONTINUATION,
                ]
            )
        else:
            states += [[_ONE_BYTE[byte], _NO_BYTE] for byte in token[-1].encode()]
    return states


def _allowed_bytes(token: str) -> np.ndarray:
    mask = _NO_BYTE.copy()
    for first, last in re.findall(r"(.)(?:-(.))?", token[1:-1].removeprefix("!")):
        mask[ord(first) : ord(last or first) + 1] = True
    return ~mask if token.startswith(("?", "[!")) else mask


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
        "<u8"
    )
