"""Text helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACES = " \t\n\x0b\x0c\r"


def present(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter alone.

    ``lower`` does the same on pure ASCII text and is much faster, so
    ``translate`` only sees texts with other characters.
    """
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


_shipped: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Send this package to the executors, once for each application.

    Python functions that run there import it. An installation on every
    machine works as well, but isn't needed.
    """
    context = (spark or SparkSession.active()).sparkContext
    root = Path(__file__).resolve().parents[1]
    if context.applicationId in _shipped or not root.is_dir():
        return
    archive = Path(tempfile.mkdtemp(prefix="package-")) / f"{root.name}-package.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for source in sorted(root.rglob("*.py")):
            z.write(source, source.relative_to(root.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)
