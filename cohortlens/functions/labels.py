"""Readable labels, grade bands and value-to-text rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens import presets as P


def class_text(col: Column | str, texts: tuple[str, str]) -> Column:
    """Class 0 becomes ``texts[0]``; any other class ``texts[1]``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == 0, F.lit(texts[0])).otherwise(F.lit(texts[1]))


def grade(value: Column, bands: list[tuple[float, str]], fallback: str) -> Column:
    """The first band whose lower bound the value reaches, else ``fallback``."""
    expr = None
    for lower, name in bands:
        expr = F.when(value >= lower, name) if expr is None else expr.when(value >= lower, name)
    return expr.otherwise(fallback)


def accuracy_status(value: Column) -> Column:
    return grade(value, P.ACCURACY_GRADES, P.ACCURACY_FALLBACK)


def silhouette_status(value: Column) -> Column:
    return grade(value, P.SILHOUETTE_GRADES, P.SILHOUETTE_FALLBACK)


def value_text(col: Column | str) -> Column:
    """Render a value as text: integers in decimal, doubles in Spark's
    round-trip form (``61.5``, ``60.0``), strings as stored, null as null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as DOUBLE; null when ``whole`` is 0 or either is null."""
    return F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double"))
