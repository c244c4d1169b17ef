"""Spanish display labels for codes in dimensions and reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import floor, get, when

from waybill.functions.literals import array_literal

# Month names from January, weekday names from Monday, the six-hour periods of a day from
# midnight, and the placeholder for missing text.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)
WEEKDAY_NAMES = (
    "Lunes",
    "Martes",
    "Miércoles",
    "Jueves",
    "Viernes",
    "Sábado",
    "Domingo",
)
DAY_PERIODS = ("Madrugada", "Mañana", "Tarde", "Noche")
UNSPECIFIED = "No especificado"


def decode(code: Column, labels: Sequence[str], first: int = 0) -> Column:
    """Map codes starting at ``first`` to their labels. Out-of-range codes return null."""
    return get(array_literal(labels, "string"), (code - first).try_cast("int"))


def month_name(month: Column) -> Column:
    """Return the name for a month number (1-12)."""
    return decode(month, MONTH_NAMES, first=1)


def weekday_name(weekday: Column) -> Column:
    """Return the name for a weekday number (0-6, where Monday is 0)."""
    return decode(weekday, WEEKDAY_NAMES)


def day_period(hour: Column) -> Column:
    """Return the period-of-day label for an hour (0-23)."""
    return decode(floor(hour / 6), DAY_PERIODS)


def fill_unspecified(text: Column, placeholder: str = UNSPECIFIED) -> Column:
    """Replace null or empty strings with ``placeholder``. Whitespace-only strings are preserved."""
    return when(text != "", text).otherwise(placeholder)
