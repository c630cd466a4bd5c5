"""The one cache that a Python worker keeps between tasks.

Workers outlive the operators that run in them. If each operator kept its own words there, a job of several
operators would hold them all at once.
"""

from __future__ import annotations

import gc
from collections.abc import Callable
from typing import Any

_HELD: dict[tuple, Any] = {}


def held(key: tuple, make: Callable[[], Any]) -> Any:
    """What ``make`` gives, kept by this worker until another key is asked for."""
    if key not in _HELD:
        release()
        _HELD[key] = make()
    return _HELD[key]


def release() -> None:
    """Drop what this worker keeps. For operators that keep nothing but need memory themselves."""
    if _HELD:
        _HELD.clear()
        gc.collect()  # some caches refer to themselves
