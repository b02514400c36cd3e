"""Strict JSON document checks and the recovery of JSON from noisy tool output.

Spark's JSON functions stop at the end of the first complete value and ignore
what follows, so ``{"a":1} junk`` would look valid. The checks here wrap the
text as ``[<text>,<sentinel>]`` and require exactly two elements with the
sentinel last: trailing text, a second value, a truncated document or a blank
body all break that shape. One parse both validates and extracts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from scanlake.functions.text import strip_ws

_SENTINEL = "__scanlake_end"
# Strict JSON: neither single-quoted strings nor numbers such as NaN.
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# ANSI colour/control sequences: ESC, '[', digits and ';', one final letter.
ANSI_ESCAPE = r"\x1b\[[0-9;]*[A-Za-z]"
BYTE_ORDER_MARK = "﻿"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _wrapped_schema(schema: StructType) -> ArrayType:
    return ArrayType(StructType(list(schema.fields) + [StructField(_SENTINEL, IntegerType())]))


def _wrapped_parse(text: Column, schema: StructType) -> Column:
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL}":1}}]')),
                       _wrapped_schema(schema), _JSON_OPTIONS)


def _object_from_wrapped(text: Column, parsed: Column) -> Column:
    # transform over a one-element array binds the parsed value to ``p`` so the
    # checks below read it without evaluating the parser again.
    def pick(p: Column) -> Column:
        first = F.get(p, 0)
        ok = (
            text.rlike(r"^[ \t\r\n]*\{")
            & (F.size(p) == 2)
            & (F.get(p, 1)[_SENTINEL] == 1)
            & first.isNotNull()
        )
        return F.when(ok, first.dropFields(_SENTINEL))

    return F.get(F.transform(F.array(parsed), pick), 0)


def parse_object(text: Column | str, schema: StructType) -> Column:
    """Parse ``text`` as exactly one JSON object with ``schema``; null if it is not one.

    Empty, blank, truncated text, trailing text after the object, several
    values, or a non-object value all give null. Fields missing from the
    object are null in the struct. The text is parsed once per row.
    """
    t = _col(text)
    return _object_from_wrapped(t, _wrapped_parse(t, schema))


def parse_array(text: Column | str, element: StructType) -> Column:
    """Parse ``text`` as exactly one JSON array of objects; null if it is not one."""
    t = _col(text)
    ended = StructType([*element.fields, StructField(_SENTINEL, IntegerType())])
    parsed = F.from_json(F.concat(F.lit("["), t, F.lit(f',[{{"{_SENTINEL}":1}}]]')), ArrayType(ArrayType(ended)), _JSON_OPTIONS)

    def pick(p: Column) -> Column:
        ok = (F.size(p) == 2) & (F.get(F.get(p, 1), 0)[_SENTINEL] == 1)
        return F.when(ok, F.transform(F.get(p, 0), lambda x: x.dropFields(_SENTINEL)))

    return F.when(t.rlike(r"^[ \t\r\n]*\["), F.get(F.transform(F.array(parsed), pick), 0))


def with_parsed_object(df: DataFrame, text: str, schema: StructType, out: str) -> DataFrame:
    """``df`` plus column ``out``: ``text`` parsed as exactly one JSON object, else null."""
    return df.withColumn(out, parse_object(F.col(text), schema))


def is_single_json_value(text: Column | str) -> Column:
    """True when ``text`` is exactly one valid JSON value (object, array, string, number...)."""
    wrapped = F.concat(F.lit("["), _col(text), F.lit(f',"{_SENTINEL}"]'))
    parsed = F.from_json(wrapped, ArrayType(StringType()), _JSON_OPTIONS)
    single = F.transform(F.array(parsed), lambda p: (F.size(p) == 2) & (F.get(p, 1) == _SENTINEL))
    return F.coalesce(F.get(single, 0), F.lit(False))


def clean_tool_output(text: Column | str) -> Column:
    """Remove ANSI escapes and byte-order marks, then strip surrounding white space."""
    no_ansi = F.regexp_replace(_col(text), ANSI_ESCAPE, "")
    return strip_ws(F.replace(no_ansi, F.lit(BYTE_ORDER_MARK), F.lit("")))


def _between(text: Column, opener: str, closer: str) -> Column:
    start = F.instr(text, opener)
    end = F.length(text) - F.instr(F.reverse(text), closer) + 1
    return F.when(
        (start > 0) & (F.instr(text, closer) > 0) & (end >= start),
        F.substring(text, start, end - start + 1),
    )


def with_salvaged_json(df: DataFrame, text: str, status_out: str = "status",
                       json_out: str = "json") -> DataFrame:
    """``df`` plus the JSON document recovered from tool output ``text``.

    After cleaning, nothing left gives status 'empty'. Otherwise the first of
    these that is exactly one JSON value wins, unchanged: the whole text, the
    text from the first '{' to the last '}', from the first '[' to the last
    ']' (status 'ok', ``json`` set). If none is, status 'unrecoverable'.
    A candidate is built and validated only if those before it failed.
    """
    def valid(candidate: Column) -> Column:
        # filtering a one-element array builds the candidate once for the check and the result
        return F.get(F.filter(F.array(candidate), is_single_json_value), 0)

    clean, found = "__salvage_clean", "__salvage_found"
    text_left = F.nullif(F.col(clean), F.lit(""))
    staged = df.withColumn(clean, clean_tool_output(F.col(text))).withColumn(found, F.when(text_left.isNotNull(), F.coalesce(
        valid(F.col(clean)), valid(_between(F.col(clean), "{", "}")), valid(_between(F.col(clean), "[", "]")))))
    status = F.when(F.col(found).isNotNull(), "ok").when(text_left.isNull(), "empty").otherwise("unrecoverable")
    return staged.withColumn(status_out, status).withColumn(json_out, F.col(found)).drop(clean, found)
