"""Number of tokens that a unigram tokenizer makes of each document.

For every end of a piece, an Aho-Corasick automaton lists the vocabulary pieces that end
there, longest first.  Dynamic programming keeps the best score up to each place and the
number of tokens on the way to it; ids are never made.  Of equal scores the longest
piece wins, as in unigram tokenizers, and a character without a piece counts as its
UTF-8 bytes.

Pieces never reach over the start of a word, so a text's tokens are those of its words,
and each task scores a distinct word once while it is in its memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
#: An unknown character costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words that a task remembers; longer ones are scored each time.
MEMORY, LONG = 600_000, 64


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """``(piece, score)`` of the ordinary pieces of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    special = lambda k: model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k)
    return [(model.id_to_piece(k), model.get_score(k)) for k in ids if not special(k)]


class PieceCounter:
    """Counts the pieces of the best segmentation of a text."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        # pieces with a space mark behind another character would reach over words
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in pieces)
        lines = not any("\n" in piece and len(piece) > 1 for piece, _ in pieces)
        word = f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if lines else f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        self.words = re.compile(word if apart else r"(?s:.+)").findall
        self.known: dict[str, int] = {}

    def best(self, text: str) -> int:
        """Tokens of the best segmentation of ``text``, which is not empty."""
        n = len(text)
        scores, counts = [0.0] + [float("-inf")] * n, [0] * (n + 1)
        gaps = [] if self.single.issuperset(text) else [k for k, c in enumerate(text) if c not in self.single]
        gaps = iter(gaps + [n])
        gap = next(gaps)
        for end, (length, score) in self.automaton.iter(text):
            while gap < end:  # places up to here are settled but for unknown characters
                self._unknown(text, gap, scores, counts)
                gap = next(gaps)
            score += scores[end + 1 - length]
            if score > scores[end + 1]:
                scores[end + 1] = score
                counts[end + 1] = counts[end + 1 - length] + 1
        while gap < n:
            self._unknown(text, gap, scores, counts)
            gap = next(gaps)
        return counts[n]

    def _unknown(self, text: str, k: int, scores: list[float], counts: list[int]) -> None:
        """The character at ``k`` as bytes, unless a longer piece that ends there is better."""
        score = scores[k] + self.unknown
        if score > scores[k + 1]:
            scores[k + 1], counts[k + 1] = score, counts[k] + len(text[k].encode())

    def count(self, text: str) -> int:
        if not text:
            return 0
        total, known = 0, self.known
        for word in self.words(SPACE + text.replace(" ", SPACE)):
            n = known.get(word)
            if n is None:
                n = self.best(word)
                if len(word) <= LONG:
                    if len(known) >= MEMORY:
                        known.clear()
                    known[word] = n
            total += n
        return total


def count_kernel(pieces):
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(pieces.value)
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(map(counter.count, texts), pa.int64())],
                ["doc_id", "n_chars", "n_tokens"],
            )

    return kernel


def count_tokens(documents: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """``(doc_id, n_chars, n_tokens)``, one row per row of ``documents``.

    ``pieces`` is a tokenizer's vocabulary with its scores, a fixed list of some ten
    thousand.  A space goes in front of each text, as SentencePiece does by default.
    Null and empty texts have no tokens."""
    shared = documents.sparkSession.sparkContext.broadcast(pieces)
    return documents.select("doc_id", "text").mapInArrow(count_kernel(shared), "doc_id long, n_chars long, n_tokens long")
