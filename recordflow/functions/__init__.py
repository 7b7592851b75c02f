"""Column expressions used by the operators; all are native Spark expressions."""

from recordflow.functions.text import (
    format_line, signed_parity, split_words, unicode_words, first_word,
)
from recordflow.functions.wire import (
    int_to_bytes, long_to_bytes, bytes_to_int, bytes_to_long, utf8_decode, utf8_encode,
)
