"""Validated saved inputs of a data folder, loaded once per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cooc_embed.sources import saved
from cooc_embed.sources.tables import read_table
from cooc_embed.workspace import cut


class SavedInputs:
    """Dictionary, matrix, checkpoints and questions saved in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._vocab: saved.Loaded | None = None
        self._cells: saved.Loaded | None = None
        self._vocab_size: int | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def vocabulary(self) -> saved.Loaded:
        if self._vocab is None:
            loaded = saved.load_vocabulary(self.table("saved_vocab"))
            self._vocab = saved.Loaded(cut(loaded.kept), loaded.rejected)
        return self._vocab

    @property
    def vocab(self) -> DataFrame:
        """(word, word_id) of the checked dictionary."""
        return self.vocabulary().kept

    @property
    def vocab_size(self) -> int:
        if self._vocab_size is None:
            self._vocab_size = self.vocab.count()
        return self._vocab_size

    def cooccurrence(self) -> saved.Loaded:
        if self._cells is None:
            loaded = saved.load_cooccurrence(self.table("saved_cooc"), self.vocab)
            self._cells = saved.Loaded(cut(loaded.kept), loaded.rejected)
        return self._cells

    @property
    def cells(self) -> DataFrame:
        """(word_i, word_j, x) of the checked matrix."""
        return self.cooccurrence().kept

    def checkpoint(self, run_id: int) -> saved.Loaded:
        return saved.load_checkpoint(
            self.table("saved_vectors"), self.table("train_runs"), self.vocab, run_id
        )

    def run(self, run_id: int):
        """The train_runs row of ``run_id`` (or None)."""
        rows = self.table("train_runs").where(f"run_id = {int(run_id)}").collect()
        return rows[0] if rows else None

    def questions(self) -> DataFrame:
        return saved.load_questions(self.table("analogy_questions"))
