"""Lookups in the event parameter bag.

The bag is an array of (key, value) records with one value slot per type.  A
map would be simpler to read, but building one fails on any repeated key, and
exports do repeat keys.  The lookup therefore finds the first entry whose key
matches with ``array_position`` over the array's key field and reads the slot
at that index: plain array expressions that stay inside generated code and let
the Parquet reader prune the value slots that are not used.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_param(params: Column | str, key: str, slot: str) -> Column:
    """Value slot ``slot`` ('int_value' or 'string_value') of the first entry named ``key``.

    NULL when the array is NULL or empty, when the key is absent, or when the
    first entry carries its value in the other slot.
    """
    params = F.col(params) if isinstance(params, str) else params
    position = F.array_position(params.getField("key"), F.lit(key))
    return F.get(params.getField("value").getField(slot), position - 1)
