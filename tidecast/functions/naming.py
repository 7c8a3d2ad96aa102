"""Feature and column names."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def alpha_tag(alpha: float) -> str:
    """Decimal text of a smoothing factor without the dot: 0.95 -> '095', 0.5 -> '05'."""
    text = f"{alpha:.10f}".rstrip("0")
    if text.endswith("."):
        text += "0"
    return text.replace(".", "")


def sanitize(name: str) -> str:
    """Keep only letters, digits and underscores."""
    return re.sub(r"[^A-Za-z0-9_]", "", name)


def _distinct(names: list[str], out: list[str]) -> list[str]:
    seen: dict[str, str] = {}
    for orig, new in zip(names, out):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {orig!r} would both be named {new!r}")
        seen[new] = orig
    return out


def sanitize_columns(names: list[str]) -> list[str]:
    """Sanitised names; raises when two columns would end up with one name."""
    return _distinct(names, [sanitize(n) for n in names])


def replace_in_columns(df: DataFrame, old: str, new: str) -> DataFrame:
    """``df`` with ``new`` in place of ``old`` in all column names; raises when two would be the same."""
    return df.toDF(*_distinct(df.columns, [c.replace(old, new) for c in df.columns]))
