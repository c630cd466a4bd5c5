"""Column expressions shared by the operators. All are built-in Spark functions (JVM side)."""

from tablemirror.functions.lists import split_items
from tablemirror.functions.text import (
    ci_equals,
    ci_key,
    clean_label,
    clean_label_text,
    has_key_marker,
    plain,
    quoted,
    safe_identifier,
    with_safe_names,
)

__all__ = [
    "ci_equals",
    "ci_key",
    "clean_label",
    "clean_label_text",
    "has_key_marker",
    "plain",
    "quoted",
    "safe_identifier",
    "split_items",
    "with_safe_names",
]
