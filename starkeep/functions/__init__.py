"""Column expressions: strict text conversions and JSON encode/decode."""

from starkeep.functions.casts import parse_mdy_date, to_decimal, to_int
from starkeep.functions.json import decode_message, encode_json, message_problem

__all__ = ["decode_message", "encode_json", "message_problem", "parse_mdy_date", "to_decimal", "to_int"]
