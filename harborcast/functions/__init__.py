"""Column expressions shared by the cleaning and joining jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from harborcast.functions.text import name_key, normalize_headers, strip_ws, first_token_list
from harborcast.functions.dates import parse_date_text, quarter_period
from harborcast.functions.numeric import coerce_numeric, round_half_even
from harborcast.functions.clock import clock_24h
from harborcast.functions.geo import decode_coordinates

__all__ = [
    "name_key",
    "normalize_headers",
    "strip_ws",
    "first_token_list",
    "parse_date_text",
    "quarter_period",
    "coerce_numeric",
    "round_half_even",
    "clock_24h",
    "decode_coordinates",
]
