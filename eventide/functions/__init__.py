"""Column expressions shared by the operators (all JVM-side built-ins)."""

from eventide.functions.time import event_time, window_end, window_start
from eventide.functions.text import tokens

__all__ = ["event_time", "window_start", "window_end",
            "tokens"]
