"""Count greedy WordPiece tokens in linear time without materialising them.

Uses the automaton from Song et al., "Fast WordPiece Tokenization": a trie of the vocabulary with a
failure link per node. Following a link corresponds to emitting the longest pieces matched so far,
but each node stores only their count. No character is read twice.
"""

import re
import struct
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from sunledger.llm.batches import WordCache, flat_bytes, map_slices, lengths_to_offsets
from sunledger.llm.frames import clean_text, with_struct_fields

_WORD_START, _INSIDE_WORD, _NO_LINK = 0, 1, -1
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
# A word is a sequence of letters and digits, or any other single non-whitespace character.
_WORD_PATTERN = re.compile(r"[^\W_]+|\S")


class PieceAutomaton:
    """Longest-match-first token counter over word-initial and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[str], continuations: Iterable[str]
    ) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminals = {self._insert(_WORD_START, piece) for piece in initial_pieces}
        terminals |= {self._insert(_INSIDE_WORD, piece) for piece in continuations}
        self._links = [_NO_LINK] * len(self._edges)
        self._pops = [0] * len(self._edges)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for char, node in self._edges[parent].items():
                failure = (
                    (_INSIDE_WORD, 1)
                    if node in terminals
                    else self._failure(parent, char)
                )
                self._links[node], self._pops[node] = failure
                queue.append(node)

    def _insert(self, node: int, piece: str) -> int:
        for char in piece:
            if char not in self._edges[node]:
                self._edges[node][char] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][char]
        return node

    def _failure(self, parent: int, char: str) -> tuple[int, int]:
        """Return the failure link and pop count for a non-terminal child of ``parent``."""
        node = self._links[parent]
        pops = self._pops[parent]
        while node != _NO_LINK and char not in self._edges[node]:
            node, pops = self._links[node], pops + self._pops[node]
        return (_NO_LINK, 0) if node == _NO_LINK else (self._edges[node][char], pops)

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenise it."""
        edges = self._edges
        links = self._links
        pops = self._pops
        node, piece_count = _WORD_START, 0
        for char in word:
            while char not in edges[node]:
                node, piece_count = links[node], piece_count + pops[node]
                if node == _NO_LINK:
                    return 0
            node = edges[node][char]
        while node not in (_INSIDE_WORD, _NO_LINK):
            node, piece_count = links[node], piece_count + pops[node]
        return piece_count if node == _INSIDE_WORD else 0


def read_word_pieces(path: str) -> PieceAutomaton:
    """Build an automaton from a SentencePiece ``.model`` or a plain-text vocabulary.

    A plain-text vocabulary has one piece per line, with a ``##`` prefix on continuations.
    SentencePiece marks word-initial pieces instead; its single characters may also start a word.
    """
    if not path.endswith(".model"):
        pieces = Path(path).read_text("utf-8").split()
        suffixes = [piece[2:] for piece in pieces if piece.startswith("##")]
        return PieceAutomaton(
            [piece for piece in pieces if not piece.startswith("##")], suffixes
        )
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(len(model))
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    suffixes = [piece for piece in pieces if not piece.startswith("▁")]
    prefixes = [piece[1:] for piece in pieces if piece.startswith("▁")]
    return PieceAutomaton(
        prefixes + [piece for piece in suffixes if len(piece) == 1], suffixes
    )


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Add ``n_words, n_tokens, n_unknown`` for the full ``text`` of each row.

    Text is split on whitespace, and each punctuation mark or symbol is a separate word. Matching
    is case-sensitive, with no limit on word length. A word that cannot be tokenised counts as one
    unknown token. Null or empty text has zero counts, and duplicate rows get identical counts.
    Existing columns with these names are overwritten, and empty input gives empty output.
    """

    def pack_chunk_counts(chunks: list[str]) -> Iterator[bytes]:
        for chunk in chunks:
            piece_counts = [
                automaton.count(word) for word in _WORD_PATTERN.findall(chunk)
            ]
            n_unknown = piece_counts.count(0)
            yield struct.pack(
                "<3i", len(piece_counts), sum(piece_counts) + n_unknown, n_unknown
            )

    def compute_counts(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordCache(pack_chunk_counts)
        for texts in slices:
            chunks = pc.utf8_split_whitespace(texts)
            chunk_offsets = chunks.offsets.to_numpy()
            packed, _ = flat_bytes(cache.translate(chunks.values, chunk_offsets))
            per_chunk = packed.view("<i4").reshape(-1, len(_COUNT_COLUMNS))
            totals = [
                np.diff(lengths_to_offsets(column)[chunk_offsets])
                for column in per_chunk.T
            ]
            yield pa.StructArray.from_arrays(totals, _COUNT_COLUMNS)

    result_schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    return with_struct_fields(
        docs, map_slices(compute_counts, clean_text("text"), result_schema)
    )
