"""Frames that keep a caller's columns beside an operator's own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def with_results(frame: DataFrame, row: str, columns: list[str], results: dict[str, Column]) -> DataFrame:
    """The caller's ``columns``, held in the struct ``row``, then ``results``, which replace columns of their names.

    An operator that keeps its input's rows in one struct can name its own columns freely.
    """
    taken = {name.lower() for name in results}
    own = {c.lower(): c for c in columns}
    kept = [
        (results[c] if c in results else frame[row][c]).alias(c)
        for c in columns
        if c in results or c.lower() not in taken
    ]
    return frame.select(*kept, *(value.alias(name) for name, value in results.items() if own.get(name.lower()) != name))
