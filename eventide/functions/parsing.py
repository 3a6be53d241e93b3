"""Strict parsers for sensor messages, as column expressions.

A sensor message is either CSV text ``id,ts,vc`` or a JSON object
``{"id": .., "ts": .., "vc": ..}``. Both parsers are total: they never throw on
bad input, they return a validity flag and typed fields, so a job can route bad
messages to a quarantine instead of failing.

Number fields must be plain decimal integers: an optional minus sign and ASCII
digits only, no spaces, plus signs, carriage returns or fractions, and within
64 bits for ``ts`` and 32 bits for ``vc``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal integer; \z is the absolute end of input, so a trailing
# carriage return or newline is not silently accepted.
DECIMAL_INTEGER = r"^-?[0-9]+\z"

READING_SCHEMA = "sensor_id string, ts bigint, vc int"


def strict_long(text: Column) -> Column:
    """``text`` as bigint if it is a plain decimal integer within 64 bits, else null."""
    return F.when(text.rlike(DECIMAL_INTEGER), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """``text`` as int if it is a plain decimal integer within 32 bits, else null."""
    return F.when(text.rlike(DECIMAL_INTEGER), text.try_cast("int"))


def parse_sensor_csv(value: Column, require_id: bool = True) -> Column:
    """Parse ``id,ts,vc`` into ``struct<valid, sensor_id, ts, vc>``.

    Valid means exactly three comma-separated fields, a non-empty id (unless
    ``require_id`` is false) and strict integers for ``ts`` and ``vc``. The id is
    kept exactly as written. Invalid values give ``valid = false`` and null fields.
    """
    parts = F.split(value, ",", -1)
    sid, ts_txt, vc_txt = parts.getItem(0), parts.getItem(1), parts.getItem(2)
    ts, vc = strict_long(ts_txt), strict_int(vc_txt)
    ok = (F.size(parts) == 3) & ts.isNotNull() & vc.isNotNull()
    if require_id:
        ok = ok & (sid != "")
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(
        ok.alias("valid"),
        F.when(ok, sid).alias("sensor_id"),
        F.when(ok, ts).alias("ts"),
        F.when(ok, vc).alias("vc"),
    )


def parse_sensor_json(value: Column) -> Column:
    """Parse a JSON sensor message into ``struct<valid, sensor_id, ts, vc>``.

    Valid means a JSON object whose ``id`` is a string, whose ``ts`` is a JSON
    integer within 64 bits and whose ``vc`` is a JSON integer within 32 bits,
    JSON null, or absent. Other keys are ignored. Quoted numbers, fractions,
    truncated text, non-objects and a missing or null id are invalid. The value
    is parsed once into a VARIANT, whose per-field types make these checks exact.
    """
    v = F.try_parse_json(value)

    def field_type(path: str) -> Column:
        return F.schema_of_variant(F.variant_get(v, path, "variant"))

    is_object = F.schema_of_variant(v).startswith("OBJECT")
    id_ok = field_type("$.id") == "STRING"
    ts_ok = field_type("$.ts") == "BIGINT"
    vc_type = field_type("$.vc")
    vc_val = F.try_variant_get(v, "$.vc", "int")
    vc_ok = vc_type.isNull() | (vc_type == "VOID") | ((vc_type == "BIGINT") & vc_val.isNotNull())
    ok = F.coalesce(v.isNotNull() & is_object & id_ok & ts_ok & vc_ok, F.lit(False))
    return F.struct(
        ok.alias("valid"),
        F.when(ok, F.variant_get(v, "$.id", "string")).alias("sensor_id"),
        F.when(ok, F.variant_get(v, "$.ts", "bigint")).alias("ts"),
        F.when(ok, vc_val).alias("vc"),
    )
