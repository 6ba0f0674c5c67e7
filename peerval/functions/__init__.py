"""Scalar column helpers."""

from peerval.functions.expr import (
    clip,
    growth,
    label_of,
    log1p0,
    min1,
    strip_ws,
    to_double,
    to_long,
    z,
)

__all__ = ["clip", "growth", "label_of", "log1p0", "min1", "strip_ws", "to_double", "to_long", "z"]
