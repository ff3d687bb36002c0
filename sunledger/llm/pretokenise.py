r"""Regex-free pre-tokenisation: split text into the slices that byte-level BPE encodes separately.

The slices are the matches of the standard pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, which also encodes the pattern's lookahead. Each
class defines a state transition function. Function composition is associative, so a prefix scan
computes the state at every position of a batch in a logarithmic number of array operations.
"""

from collections.abc import Iterator
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sunledger.llm.batches import (
    character_offsets,
    code_points,
    to_binary_array,
    all_unicode_characters,
    flat_bytes,
)


class CharClass(IntEnum):
    """Context-dependent character class of a code point."""

    LETTER = 0
    NUMBER = 1
    OTHER = 2
    BLANK = 3
    LEADING_SPACE = 4
    LAST_BLANK = 5
    SHORT_CONTRACTION = 6
    LONG_CONTRACTION = 7
    END_OF_TEXT = 8


class ScanState(IntEnum):
    """Scanner state, indicating which characters can extend the current slice."""

    LETTERS = 0
    NUMBERS = 1
    OTHERS = 2
    BLANKS = 3
    ANY_RUN = 4
    NOTHING = 5
    ONE_LETTER = 6
    TWO_LETTERS = 7


# The state after a slice's first character.
_START_STATES = {
    CharClass.LETTER: ScanState.LETTERS,
    CharClass.NUMBER: ScanState.NUMBERS,
    CharClass.OTHER: ScanState.OTHERS,
    CharClass.BLANK: ScanState.BLANKS,
    CharClass.LEADING_SPACE: ScanState.ANY_RUN,
    CharClass.LAST_BLANK: ScanState.NOTHING,
    CharClass.SHORT_CONTRACTION: ScanState.ONE_LETTER,
    CharClass.LONG_CONTRACTION: ScanState.TWO_LETTERS,
    CharClass.END_OF_TEXT: ScanState.NOTHING,
}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Arrow treats these separators as whitespace; Unicode's White_Space property does not.
_INFORMATION_SEPARATORS = slice(0x1C, 0x20)
_WINDOW_BYTES = 1 << 20
# Lookahead is at most two characters, so truncating the input affects at most the last two slices.
_UNSTABLE_TAIL_SLICES = 2


def _transition(state: ScanState, char_class: CharClass) -> tuple[ScanState, bool]:
    """Return the next state and whether the character starts a new slice."""
    if char_class == CharClass.LETTER and state == ScanState.TWO_LETTERS:
        return ScanState.ONE_LETTER, False
    if char_class == CharClass.LETTER and state == ScanState.ONE_LETTER:
        return ScanState.NOTHING, False
    is_contraction = char_class in (
        CharClass.SHORT_CONTRACTION,
        CharClass.LONG_CONTRACTION,
    )
    if is_contraction and state in (ScanState.OTHERS, ScanState.ANY_RUN):
        return ScanState.OTHERS, False
    if char_class in (
        CharClass.LETTER,
        CharClass.NUMBER,
        CharClass.OTHER,
        CharClass.BLANK,
    ):
        return _START_STATES[char_class], state not in (
            _START_STATES[char_class],
            ScanState.ANY_RUN,
        )
    return _START_STATES[char_class], True


class Pretokeniser:
    """Table-driven pre-tokeniser. The lookup tables take about 1 MB."""

    def __init__(self) -> None:
        characters = all_unicode_characters()
        self._kinds = np.full(len(characters), CharClass.OTHER, np.uint8)
        self._kinds[np.asarray(pc.utf8_is_alpha(characters))] = CharClass.LETTER
        self._kinds[np.asarray(pc.utf8_is_numeric(characters))] = CharClass.NUMBER
        self._kinds[np.asarray(pc.utf8_is_space(characters))] = CharClass.BLANK
        self._kinds[_INFORMATION_SEPARATORS] = CharClass.OTHER
        self._starts = np.array(
            [
                [_transition(state, char_class)[1] for char_class in CharClass]
                for state in ScanState
            ]
        )

        # Enumerate the transition functions of all class sequences, single classes first.
        base_transitions = [
            tuple(_transition(state, char_class)[0] for state in ScanState)
            for char_class in CharClass
        ]
        transitions = list(base_transitions)
        for first in transitions:
            composed = {
                tuple(second[state] for state in first) for second in base_transitions
            }
            transitions += sorted(composed.difference(transitions))
        self._composed = np.array(
            [
                [
                    transitions.index(tuple(second[state] for state in first))
                    for second in transitions
                ]
                for first in transitions
            ],
            np.uint8,
        )
        self._reached = np.array(
            [transition[ScanState.NOTHING] for transition in transitions], np.uint8
        )

    def slices(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the UTF-8 slices of all texts and each text's offset into the slice array."""
        data, text_offsets = flat_bytes(texts)
        char_offsets = character_offsets(data)
        text_ends = np.searchsorted(char_offsets, text_offsets[1:])
        classes = self._classify(code_points(data.tobytes().decode()), text_ends)
        # The last position is an end-of-text marker, so its state is also the initial state.
        prev_states = np.roll(self._reached[self._scan(classes)], 1)
        is_start = self._starts[prev_states, classes][classes != CharClass.END_OF_TEXT]
        offsets = char_offsets[np.append(is_start, True)]
        return to_binary_array(data, offsets), np.searchsorted(offsets, text_offsets)

    def windows(
        self, texts: pa.Array, size: int = _WINDOW_BYTES
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield ``slices`` output in windows of about ``size`` bytes. A text may span windows.

        The pattern has no lookbehind, so each window resumes at the first unstable slice of the
        previous one. A window grows only when a slice does not fit in it.
        """
        data, text_offsets = flat_bytes(texts)
        start, window_bytes = 0, size
        while start < len(data):
            end = min(start + window_bytes, len(data))
            end += character_offsets(data[end : end + 4])[0]
            slices, first_slices = self.slices(
                to_binary_array(data, text_offsets.clip(start, end))
            )
            n_stable = (
                len(slices) if end == len(data) else len(slices) - _UNSTABLE_TAIL_SLICES
            )
            if n_stable > 0:
                yield slices[:n_stable], np.minimum(first_slices, n_stable)
                start = start + slices[:n_stable].total_values_length
                window_bytes = size
            else:
                window_bytes *= 2

    def _classify(self, codes: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
        """Classify every character, inserting ``END_OF_TEXT`` after each text."""
        classes = np.insert(self._kinds[codes], text_ends, CharClass.END_OF_TEXT)
        codes = np.insert(codes, text_ends, 0)
        last_blanks = np.flatnonzero(
            (classes[:-1] == CharClass.BLANK) & (classes[1:] < CharClass.BLANK)
        )
        classes[last_blanks] = np.where(
            codes[last_blanks] == ord(" "),
            CharClass.LEADING_SPACE,
            CharClass.LAST_BLANK,
        )
        apostrophes = np.flatnonzero(codes == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[codes[matches + offset] == ord(letter)]
            classes[matches] = (
                CharClass.SHORT_CONTRACTION
                if len(suffix) == 1
                else CharClass.LONG_CONTRACTION
            )
        return classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compose the transitions with a recursive inclusive prefix scan; total work is linear."""
        if len(transitions) < 2:
            return transitions
        prefixes = transitions.copy()
        prefixes[1::2] = self._scan(
            self._composed[transitions[:-1:2], transitions[1::2]]
        )
        prefixes[2::2] = self._composed[prefixes[1:-1:2], transitions[2::2]]
        return prefixes
