"""Mapping of raw classifier labels to the report's two sentiments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_label(result: Column) -> Column:
    """``pos`` or ``neg`` for the usual model labels; any other label lower-cased.

    Rules apply in order with SQL LIKE semantics (``_`` is any one character), so a
    three-class ``LABEL_1`` (neutral) reads as ``pos`` and ``neutral`` as ``neg``.
    """
    r = F.lower(result)
    return (
        F.when(r.like("p%") | r.like("%_1") | r.like("%_2"), F.lit("pos"))
        .when(r.like("n%") | r.like("%_0"), F.lit("neg"))
        .otherwise(r)
    )
