"""Fail-fast input validation with descriptive error messages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def require_known(
    names: Iterable[str], allowed: Iterable[str], description: str
) -> None:
    allowed = list(allowed)
    for name in names:
        if name not in allowed:
            raise ValueError(
                f"Unknown {description} {name!r}; choose from {', '.join(allowed)}"
            )


def require_columns(
    df: DataFrame, required_cols: Iterable[str], description: str
) -> None:
    actual_cols = set(df.columns)
    if missing_cols := [name for name in required_cols if name not in actual_cols]:
        raise ValueError(f"{description} lacks the columns {', '.join(missing_cols)}")
