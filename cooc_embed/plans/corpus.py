"""The count job over one corpus: clean lines -> tokens -> vocabulary -> matrix.

:class:`CorpusCount` holds the stages of one run and materialises each of them
once (clean lines, line offsets, token counts, vocabulary, matrix), so that the
reports built on a corpus share the work.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooc_embed.operators.cooccurrence import count_cells, pair_occurrences, vocabulary_ids
from cooc_embed.operators.tokens import (
    explode_tokens,
    line_starts,
    positioned_tokens,
    with_token_counts,
    word_counts,
)
from cooc_embed.operators.vocabulary import build_vocabulary
from cooc_embed.sources.corpus import clean_lines
from cooc_embed.sources.tables import table_path
from cooc_embed.workspace import cut, new_output_dir, write_table

#: Words between which the largest cells are looked for first.
FREQUENT_WORDS = 1024


class CorpusCount:
    """Stages of counting one corpus.

    ``raw_lines`` has the corpus_lines schema (file_id, line_no, line,
    ingested_at); it is cleaned first (latest copy per line, CR removed).
    Pass ``clean=True`` when the lines are already clean.
    """

    def __init__(
        self,
        raw_lines: DataFrame,
        min_count: int = 5,
        window: int = 15,
        partitions: int | None = None,
        block: int | None = None,
        clean: bool = False,
    ):
        self.spark = raw_lines.sparkSession
        self.raw = raw_lines
        self.min_count = min_count
        self.window = window
        self.partitions = partitions
        self.block = block
        self._is_clean = clean

    @cached_property
    def lines(self) -> DataFrame:
        """Clean lines with their token count (file_id, line_no, line, ingested_at, ntok)."""
        lines = self.raw if self._is_clean else clean_lines(self.raw)
        return cut(with_token_counts(lines))

    @cached_property
    def _starts(self) -> tuple[DataFrame, int]:
        return line_starts(self.lines, self.partitions)

    @property
    def starts(self) -> DataFrame:
        """(file_id, line_no, ntok, start) per line."""
        return self._starts[0]

    @property
    def total_tokens(self) -> int:
        return self._starts[1]

    def tokens(self, extra: list[str] | None = None) -> DataFrame:
        """(pos, token, *extra) for every token of the corpus."""
        return positioned_tokens(self.lines, self.starts, extra)

    @cached_property
    def counts(self) -> DataFrame:
        """(token, n) for every distinct token."""
        return cut(word_counts(explode_tokens(self.lines)))

    @cached_property
    def _vocab(self) -> tuple[DataFrame, int]:
        vocab, size = build_vocabulary(self.counts, self.min_count, self.partitions)
        return cut(vocab), size

    @property
    def vocab(self) -> DataFrame:
        """(word, word_id, n)."""
        return self._vocab[0]

    @property
    def vocab_size(self) -> int:
        return self._vocab[1]

    def pairs(self, carry: list[str] | None = None) -> DataFrame:
        """Counted pair occurrences (anchor_pos, partner_pos, word_i, word_j, ...)."""
        ids = vocabulary_ids(self.tokens(carry), self.vocab, self.vocab_size)
        return pair_occurrences(ids, self.total_tokens - 1, self.window, self.block, carry)

    @cached_property
    def matrix(self) -> DataFrame:
        """(word_i, word_j, x)."""
        return cut(self._cells(self.vocab, self.vocab_size))

    def _cells(self, vocab: DataFrame, size: int) -> DataFrame:
        return count_cells(vocabulary_ids(self.tokens(), vocab, size), self.total_tokens - 1, self.window, self.block)

    def cells_among(self, words: int) -> DataFrame:
        """The cells of the matrix between the ``words`` most frequent words."""
        vocab = self.vocab.where(F.col("word_id") < words)
        return self._cells(vocab, min(words, self.vocab_size))

    def largest_cells(self, k: int, words: int = FREQUENT_WORDS) -> DataFrame:
        """The cells that are no smaller than the ``k``-th largest one, without the rest of the matrix.

        One occurrence of a word meets at most ``window - 1`` tokens on either side, so no cell
        exceeds ``2 * (window - 1)`` times the count of its rarer word.  Cells between frequent
        words come first; their ``k``-th largest shows which words can be in a cell as large.
        Only if there are more of those is a second pass needed, over exactly these words."""
        while True:
            cells = cut(self.cells_among(words))
            largest = cells.orderBy(F.desc("x")).limit(k).agg(F.count("*").alias("n"), F.min("x").alias("x")).first()
            least = largest["x"] if largest["n"] == k else 1
            able = self.vocab.where(2 * (self.window - 1) * F.col("n") >= least).count()
            if able <= words:
                return cells.where(F.col("x") >= least)
            words = able

    def write(self, out_dir: str | None = None) -> tuple[DataFrame, DataFrame, str]:
        """Write vocabulary and matrix, and return both, read back.  They are named as the
        tables of a data folder, so training can start from ``out_dir``."""
        out_dir = out_dir or new_output_dir(self.spark, "count_corpus")
        vocab = write_table(self.vocab, table_path(out_dir, "saved_vocab"))
        if "matrix" in self.__dict__:
            matrix = write_table(self.matrix, table_path(out_dir, "saved_cooc"))
        else:
            # computed straight into the output table, which then serves as the materialised matrix
            matrix = write_table(self._cells(self.vocab, self.vocab_size), table_path(out_dir, "saved_cooc"))
            self.__dict__["matrix"] = matrix
        return vocab, matrix, out_dir
