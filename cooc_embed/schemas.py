"""Declared schemas of the input tables and of the tables the jobs write."""

from pyspark.sql import types as T

CORPUS_LINES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

CORPUS_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("encoding", T.StringType()),
    ]
)

SAVED_VOCAB = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("word_id", T.LongType())]
)

SAVED_COOC = T.StructType(
    [
        T.StructField("word_i", T.LongType()),
        T.StructField("word_j", T.LongType()),
        T.StructField("x", T.LongType()),
    ]
)

SAVED_VECTORS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("word_id", T.LongType()),
        T.StructField("vector", T.ArrayType(T.DoubleType())),
        T.StructField("bias", T.DoubleType()),
    ]
)

TRAIN_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("parent_run_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("step_size", T.DoubleType()),
        T.StructField("fraction", T.DoubleType()),
        T.StructField("x_max", T.DoubleType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("iterations", T.IntegerType()),
        T.StructField("dim", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

ANALOGY_QUESTIONS = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("section", T.StringType()),
        T.StructField("a", T.StringType()),
        T.StructField("b", T.StringType()),
        T.StructField("c", T.StringType()),
        T.StructField("expected", T.StringType()),
    ]
)

LOOKUP_WORDS = T.StructType([T.StructField("entry_id", T.LongType()), T.StructField("word", T.StringType())])

VOCAB = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("word_id", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)

MODEL = T.StructType(
    [
        T.StructField("word_id", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("vector", T.ArrayType(T.DoubleType())),
        T.StructField("bias", T.DoubleType()),
    ]
)
