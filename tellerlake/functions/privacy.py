"""Masking of personally identifiable information (PII)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

REDACTED = "REDACTED"


@dataclass(frozen=True)
class Mask:
    """Masks `width` characters of the regex character class `hidden` between the patterns `head` and `tail`."""

    head: str
    hidden: str
    width: int
    tail: str

    def apply(self, value: Column) -> Column:
        """Replace the hidden part with asterisks. Non-matching values are unchanged; use `redact` to cover them."""
        pattern = rf"^({self.head}){self.hidden}{{{self.width}}}({self.tail})\z"
        return F.regexp_replace(value, pattern, f"$1{'*' * self.width}$2")

    def exposes(self, value: Column) -> Column:
        """Check whether a stored value is non-empty and unmasked. Never returns null."""
        is_masked = value.rlike(rf"^{self.head}\*{{{self.width}}}{self.tail}\z")
        return value.isNotNull() & (value != "") & ~is_masked

    def redact(self, value: Column) -> Column:
        """Replace an unmasked value entirely with `REDACTED`."""
        return F.when(self.exposes(value), REDACTED).otherwise(value)
