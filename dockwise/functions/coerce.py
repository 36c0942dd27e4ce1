"""Reading loosely typed JSON feed fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_flag(v: Column, field: str) -> tuple[Column, Column]:
    """An integer flag from a parsed JSON entry (``VARIANT``), and whether it was unreadable.

    ``true``/``false`` give 1/0, numbers are cut toward zero (``1.9`` gives
    1, ``2`` stays 2) and numeric strings count as their number.  A missing
    field or JSON ``null`` gives NULL.  Any other value (such as the string
    ``"true"``) gives NULL and marks the flag unreadable.
    """
    path = f"$.{field}"
    raw = F.variant_get(v, path, "variant")
    as_int = F.try_variant_get(v, path, "int")
    as_dec = F.try_variant_get(v, path, "decimal(38,9)")
    value = F.coalesce(as_int, as_dec.try_cast("int"))
    present = raw.isNotNull() & ~F.coalesce(F.is_variant_null(raw), F.lit(False))
    return value, present & value.isNull()
