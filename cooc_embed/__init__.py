"""cooc_embed: word co-occurrence counting and word-vector training on Spark.

The library turns line-oriented text into a vocabulary and a sparse word-word
co-occurrence matrix, fits one vector and one bias per word to that matrix by
synchronous mini-batch gradient descent, and scores the vectors on analogy
questions.  Every intermediate result is an ordinary DataFrame that can be
queried or written as Parquet.

Subpackages:

* ``sources``   -- reading and validating inputs and saved tables
* ``functions`` -- column expressions (tokens, keyed random numbers, vector math)
* ``operators`` -- table-level building blocks (DataFrame -> DataFrame)
* ``plans``     -- whole jobs and reports taking ``(spark, data_dir)``
* ``streaming`` -- Structured Streaming versions of the ingest and counting jobs
"""

__version__ = "0.1.0"
