"""Reading the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cooc_embed import schemas

DECLARED = {
    "corpus_lines": schemas.CORPUS_LINES,
    "corpus_files": schemas.CORPUS_FILES,
    "saved_vocab": schemas.SAVED_VOCAB,
    "saved_cooc": schemas.SAVED_COOC,
    "saved_vectors": schemas.SAVED_VECTORS,
    "train_runs": schemas.TRAIN_RUNS,
    "analogy_questions": schemas.ANALOGY_QUESTIONS,
    "lookup_words": schemas.LOOKUP_WORDS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with its declared schema."""
    schema = DECLARED[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name)).select(schema.fieldNames())
