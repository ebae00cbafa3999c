"""Rate-service payloads: decoding of landed JSON responses into element rows.

A payload is the body of one fetch of one series. Only a JSON array is
data; empty bodies, error objects, HTML error pages and truncated text give
no rows. Decoding runs per row with Spark's JSON functions; the elements of
one payload are exploded in place, so no step gathers payloads together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sorteio.functions import trim_unicode

# Strict JSON: single quotes are not string delimiters.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# A JSON string, or else a number; numbers end up between the two marks, strings before an empty pair.
_STRING_OR_NUMBER = r'("(?:[^"\\]++|\\.)*+")|(-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)'
_OPEN, _CLOSE = "\x01", "\x02"  # never part of valid JSON


def _numbers_as_text(text: Column) -> Column:
    """Valid JSON with every number as a string, as the parser would write 13.60 as 13.6."""
    marked = F.regexp_replace(text, _STRING_OR_NUMBER, f"$1{_OPEN}$2{_CLOSE}")
    return F.translate(F.replace(marked, F.lit(_OPEN + _CLOSE), F.lit("")), _OPEN + _CLOSE, '""')


def _elements(text: Column) -> Column:
    """Elements of a JSON array as text; NULL for anything else, also for an array with text after it."""
    # The parser stops at the end of the first value. With a second one behind it in another array it must go on.
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", _JSON_OPTIONS)) == 2
    return F.when(text.startswith("[") & alone, F.from_json(_numbers_as_text(text), "array<string>", _JSON_OPTIONS))


def _has_key(arr: Column, key: str) -> Column:
    return F.coalesce(F.exists(arr, lambda e: F.coalesce(F.array_contains(F.json_object_keys(e), key),
                                                        F.lit(False))), F.lit(False))


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """One text row per array element: ``series_id, fetched_at, position, data, valor``.

    ``data`` and ``valor`` are the element's values as text (NULL for a
    missing key, JSON null or a non-object element). A payload none of whose
    elements has a ``data`` key, or none a ``valor`` key, gives no rows.
    """
    arr = _elements(trim_unicode(F.col("payload")))
    usable = payloads.select("series_id", "fetched_at", arr.alias("arr")).where(
        F.col("arr").isNotNull() & _has_key(F.col("arr"), "data") & _has_key(F.col("arr"), "valor"))
    exploded = usable.select("series_id", "fetched_at", F.posexplode("arr").alias("position", "e"))
    return exploded.select("series_id", "fetched_at", F.col("position").cast("int").alias("position"),
                           F.get_json_object("e", "$.data").alias("data"),
                           F.get_json_object("e", "$.valor").alias("valor"))


def reject_reason(payload: Column) -> Column:
    """Why a payload cannot be decoded, or NULL when it decodes.

    ``empty`` (blank, or an array without elements), ``invalid_json``,
    ``not_a_list`` or ``missing_keys``.
    """
    t = trim_unicode(payload)
    arr = _elements(t)
    parsed = F.try_parse_json(t)
    return (F.when((t == "") | F.coalesce(F.size(arr) == 0, F.lit(False)), F.lit("empty"))
            .when(parsed.isNull() | (t.startswith("[") & arr.isNull()), F.lit("invalid_json"))
            .when(arr.isNull(), F.lit("not_a_list"))
            .when(~(_has_key(arr, "data") & _has_key(arr, "valor")), F.lit("missing_keys")))
