"""Column expressions shared by the jobs; all run inside the JVM."""

from tessera.functions.hashing import md5_mod, md5_unit, md5_prefix_hex
from tessera.functions.numeric import array_dot, clamp, log_loss_term, sigmoid
from tessera.functions.text import ascii_lower, clean_line, line_words, word_tokens

__all__ = [
    "array_dot",
    "ascii_lower",
    "clamp",
    "clean_line",
    "line_words",
    "log_loss_term",
    "md5_mod",
    "md5_prefix_hex",
    "md5_unit",
    "sigmoid",
    "word_tokens",
]
