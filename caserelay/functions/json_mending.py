"""Fallback parsing for valid JSON objects that Spark's parser rejects.

Spark's parser rejects duplicate keys and has the limits below. Such input is parsed with the
standard library and reserialized within those limits, so that an oversized value does not
invalidate its whole envelope.
"""

from __future__ import annotations

import json
import re
import sys

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

MAX_NUMBER_LENGTH = 999
MAX_NAME_LENGTH = 50_000
MAX_STRING_LENGTH = 20_000_000
MAX_NESTING_DEPTH = 200

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)


def respelled(text: Column) -> Column:
    """Apply ``normalize_json`` as an Arrow UDF. Pass null for rows that need no fallback."""

    def normalize_json_batch(batch: pa.Array) -> pa.Array:
        binary_batch = batch.cast(pa.large_binary())
        return pa.array(
            [
                normalize_json(value.as_py()) if value.is_valid else None
                for value in binary_batch
            ],
            pa.string(),
        )

    return arrow_udf(normalize_json_batch, "string")(text)


def normalize_json(raw_json: bytes) -> str | None:
    """Reserialize JSON within the parser limits, or return ``None`` if it is invalid.

    Duplicate keys keep their last value. Oversized numbers become doubles, oversized strings
    become null, and fields with oversized names are dropped. Arrays and objects nested too deeply
    are emptied.
    """
    try:
        return json.dumps(
            _enforce_limits(
                _load_json(_truncate_nesting(raw_json.decode(errors="replace")))
            )
        )
    except ValueError:
        return None


def _load_json(text: str):
    def parse_clamped_float(number: str) -> float:
        return max(-sys.float_info.max, min(float(number), sys.float_info.max))

    def parse_integer(number: str) -> int | float:
        return (
            int(number)
            if len(number) <= MAX_NUMBER_LENGTH
            else parse_clamped_float(number)
        )

    def reject_constant(name: str):
        raise ValueError(f"{name} is not JSON")

    return json.loads(
        text,
        parse_float=parse_clamped_float,
        parse_int=parse_integer,
        parse_constant=reject_constant,
    )


def _truncate_nesting(text: str) -> str:
    """Validate and empty containers at the depth limit, innermost first to bound recursion."""
    chunk_stack, depth, chunk_start = [[]], 0, 0
    for token in _STRING_OR_BRACKET.finditer(text):
        char = text[token.start()]
        depth += char in "[{"
        if char != '"' and depth > 0 and depth % MAX_NESTING_DEPTH == 0:
            chunk_end = token.start() if char in "[{" else token.end()
            chunk_stack[-1].append(text[chunk_start:chunk_end])
            chunk_start = chunk_end
            if char in "[{":
                chunk_stack.append([])
            else:
                nested_value = _load_json("".join(chunk_stack.pop()))
                chunk_stack[-1].append("[]" if isinstance(nested_value, list) else "{}")
        depth -= char in "]}"
    if depth:
        raise ValueError("brackets do not match")
    return "".join(chunk_stack[0]) + text[chunk_start:]


def _enforce_limits(value):
    if isinstance(value, dict):
        return {
            key: _enforce_limits(child)
            for key, child in value.items()
            if _fits_utf16_limit(key, MAX_NAME_LENGTH)
        }
    if isinstance(value, list):
        return [_enforce_limits(child) for child in value]
    return (
        None
        if isinstance(value, str) and not _fits_utf16_limit(value, MAX_STRING_LENGTH)
        else value
    )


def _fits_utf16_limit(text: str, max_code_units: int) -> bool:
    return len(text.encode("utf-16-le", "surrogatepass")) <= 2 * max_code_units
