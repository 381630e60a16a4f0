"""Lookup tables that map item codes to named concepts in standard units."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.cluster import create_local_table
from wardlens.functions.values import finite_or_null

_DICTIONARY_SCHEMA = "code int, concept string, priority int, offset double, multiplier double, divisor double, low double, high double"


@dataclass(frozen=True)
class UnitConversion:
    """A unit conversion: ``(value + offset) * multiplier / divisor``."""

    offset: float = 0.0
    multiplier: float = 1.0
    divisor: float = 1.0


@dataclass(frozen=True)
class Item:
    """An item code, the concept it measures, and the conversion to that concept's unit.

    ``limits``, if given, are the exclusive bounds of the plausible range for converted values.
    """

    code: int
    concept: str
    conversion: UnitConversion = UnitConversion()
    limits: tuple[float, float] | None = None


SAME_UNIT = UnitConversion()
INCHES_TO_CM = UnitConversion(multiplier=2.54)
POUNDS_TO_KG = UnitConversion(multiplier=0.453592)
FAHRENHEIT_TO_CELSIUS = UnitConversion(offset=-32, multiplier=5, divisor=9)


def concept_names(items: Sequence[Item]) -> list[str]:
    """Return the distinct concept names in ``items``, sorted."""
    return sorted({item.concept for item in items})


def map_concepts(
    events: DataFrame,
    items: Sequence[Item],
    code_col: str = "itemid",
    value_col: str = "valuenum",
) -> DataFrame:
    """Filter events to the given items and add ``concept``, ``value`` and ``priority``.

    ``value`` is unit-converted, and null if the source value is missing or not finite. For items with limits,
    only rows with in-range values are kept. ``priority`` is the item's index in ``items``, used to break ties
    between items of the same concept. This joins a lookup table because the equivalent CASE WHEN chain would
    generate a method too long for the JVM to compile.
    """
    lookup_rows = [
        (
            item.code,
            item.concept,
            priority,
            *astuple(item.conversion),
            *(item.limits or (None, None)),
        )
        for priority, item in enumerate(items)
    ]
    lookup = create_local_table(events.sparkSession, _DICTIONARY_SCHEMA, lookup_rows)
    converted = (
        (finite_or_null(value_col) + lookup["offset"])
        * lookup["multiplier"]
        / lookup["divisor"]
    )
    in_range = lookup["low"].isNull() | (
        (converted > lookup["low"]) & (converted < lookup["high"])
    )
    filtered = events.filter(F.col(code_col).isin([item.code for item in items]))
    joined = filtered.join(
        F.broadcast(lookup), (filtered[code_col] == lookup["code"]) & in_range
    )
    return joined.withColumn("value", converted).drop(
        *(
            lookup[name]
            for name in lookup.columns
            if name not in ("concept", "priority")
        )
    )
