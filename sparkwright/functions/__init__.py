"""Column expressions built from ``pyspark.sql.functions`` so they stay in whole-stage codegen."""

from sparkwright.functions.linalg import dot, sigmoid
from sparkwright.functions.parsing import decimal_literal, int_literal, text_boolean
from sparkwright.functions.tags import split_pieces, trim_spaces

__all__ = [
    "decimal_literal",
    "dot",
    "int_literal",
    "sigmoid",
    "split_pieces",
    "text_boolean",
    "trim_spaces",
]
