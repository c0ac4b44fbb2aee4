"""Column expressions shared by the operators; all are built-in Spark SQL
expressions, so they run inside whole-stage code generation."""

from cooc_embed.functions.text import is_word, strip_one_cr, token_array
from cooc_embed.functions.random import keyed_uniform
from cooc_embed.functions.vectors import cosine_distance, dot, norm

__all__ = [
    "is_word",
    "strip_one_cr",
    "token_array",
    "keyed_uniform",
    "cosine_distance",
    "dot",
    "norm",
]
