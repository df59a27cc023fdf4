"""Column expressions used inside the table operators.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from scalework.functions.text import join_text, regex_tokens, space_tokens, token_set
from scalework.functions.maths import clamp, hex_to_long, linear_score, log_prob, safe_ratio
from scalework.functions.maps import weight_map

__all__ = [
    "clamp",
    "hex_to_long",
    "join_text",
    "linear_score",
    "log_prob",
    "regex_tokens",
    "safe_ratio",
    "space_tokens",
    "token_set",
    "weight_map",
]
