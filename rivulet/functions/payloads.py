"""Decoding of binary JSON sensor payloads with strict type checks.

The payload is parsed once into a VARIANT; each field's JSON type is then
checked, so a number where a string belongs (or a string where a number
belongs) makes the message invalid instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# The types of a payload with the four fields alone, which is the usual one.
_USUAL = r"^OBJECT<location: STRING, measurementInformation: STRING, sensorId: BIGINT, value: (BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))>$"


def _field_type(v: Column, path: str) -> Column:
    return F.coalesce(F.schema_of_variant(F.variant_get(v, path, "variant")), F.lit(""))


def _mark(payload: Column) -> Column:
    return F.xxhash64(payload.cast("string")).cast("string")


def _parsed(payload: Column) -> Column:
    """The payload in an array before its own hash.  The parser stops after one value, so the
    text is one value only if the hash comes second."""
    text = payload.cast("string")
    return F.when(F.is_valid_utf8(text), F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), _mark(payload), F.lit('"]'))))


def _only(array: Column, mark: Column) -> Column:
    """The value before the hash, if it is the only one."""
    alone = (F.try_variant_get(array, "$[1]", "string") == mark) & F.try_variant_get(array, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(array, "$[0]", "variant"))


def decode_measurement(payload: Column) -> Column:
    """A struct ``(valid, sensor_id, value, location, info)`` for a payload.

    Valid means: UTF-8 text holding exactly one JSON object whose ``sensorId``
    is an integer that fits an int, ``value`` is a number within a double's range, and ``location`` and
    ``measurementInformation`` are strings.  Other fields are ignored.
    """
    # A lambda's argument is computed once, however often the fields below refer to it.
    value = F.transform(F.array(_parsed(payload)), lambda array: _only(array, _mark(payload)))
    return F.get(F.transform(value, _measurement), F.lit(0))


def _measurement(v: Column) -> Column:
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    sid_type = _field_type(v, "$.sensorId")
    value_type = _field_type(v, "$.value")
    value = F.try_variant_get(v, "$.value", "double")
    sensor_id = F.try_variant_get(v, "$.sensorId", "int")
    typed = (
        is_object
        & sid_type.isin(*_INTEGRAL)
        & (value_type.isin(*_INTEGRAL, "FLOAT", "DOUBLE") | value_type.startswith("DECIMAL"))
        & (_field_type(v, "$.location") == "STRING")
        & (_field_type(v, "$.measurementInformation") == "STRING")
    )
    # Fields are looked at one by one only where the object has others too.
    typed = F.when(F.schema_of_variant(v).rlike(_USUAL), F.lit(True)).otherwise(typed)
    valid = typed & sensor_id.isNotNull() & F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    return F.struct(
        valid.alias("valid"),
        sensor_id.alias("sensor_id"),
        value.alias("value"),
        F.try_variant_get(v, "$.location", "string").alias("location"),
        F.try_variant_get(v, "$.measurementInformation", "string").alias("info"),
    )


def decoded_rows(df: DataFrame, payload: str, keep: list[str]) -> DataFrame:
    """Rows of ``df`` whose payload is valid, with ``keep`` columns and the
    decoded ``sensor_id``, ``value``, ``location`` and ``info``.

    Each step is a projection of its own, whose result the next one uses several times, so
    Spark compiles them all and parses a payload once.  The decoded row is then expanded
    from an array of one or no element; a plain filter would be pushed below the parse.
    """
    parsed = df.select(*keep, _mark(F.col(payload)).alias("__mark"), _parsed(F.col(payload)).alias("__array"))
    value = parsed.select(*keep, _only(F.col("__array"), F.col("__mark")).alias("__value"))
    decoded = value.select(*keep, _measurement(F.col("__value")).alias("__decoded"))
    row = F.struct(*keep, "__decoded")
    kept = decoded.select(F.inline(F.filter(F.array(row), lambda r: r["__decoded"]["valid"])))
    return kept.select(*keep, *[F.col("__decoded")[c].alias(c) for c in ("sensor_id", "value", "location", "info")])
