"""Delimited lists held in one string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_items(text: Column, delimiter: str = ",") -> Column:
    """The items of a delimited string, as an array.

    The string is cut at every occurrence of the one-character delimiter; items are not
    trimmed and leading or inner empty items stay, but one empty item after a final delimiter
    is dropped ('a,b,' gives a, b; ',' gives one empty item; '' gives one empty item).
    NULL gives NULL (no items).
    """
    if len(delimiter) != 1:
        raise ValueError("the delimiter is one character")
    parts = F.split(text, F.lit("\\Q" + delimiter + "\\E"), -1)
    return F.when(
        text.endswith(delimiter), F.slice(parts, F.lit(1), F.size(parts) - F.lit(1))
    ).otherwise(parts)
