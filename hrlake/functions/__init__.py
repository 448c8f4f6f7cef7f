"""Column expressions shared by the jobs: exact rounding, seeded draws, names."""

from hrlake.functions.exprs import (
    dedupe,
    draw,
    full_name,
    idiv,
    latest,
    mean2,
    pct2,
    safe_corr,
)

__all__ = ["dedupe", "draw", "full_name", "idiv", "latest", "mean2", "pct2", "safe_corr"]
