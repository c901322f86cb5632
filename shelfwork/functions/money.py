"""Monetary calculations. Amounts are summed as decimals so totals do not depend on partitioning or row order."""

from __future__ import annotations

from contextlib import suppress
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

TOTAL_TYPE = DecimalType(28, 2)
_SHARE_TYPE = DecimalType(7, 6)


def total(amount: Column | str) -> Column:
    """Sum amounts, ignoring nulls. Return null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum amounts, treating nulls as zero."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def combined_sales() -> Column:
    """Add the direct and reseller sales of a weekly fact row, treating nulls as zero."""
    return F.coalesce("sales_1p", F.lit(0)) + F.coalesce("sales_3p", F.lit(0))


def as_share(share: Decimal | float | str) -> Decimal:
    """Parse a share as an exact decimal between 0 and 1, rejecting percentages such as 95 instead of 0.95."""
    with suppress(InvalidOperation):
        parsed = Decimal(str(share))
        if 0 <= parsed <= 1 and parsed == round(parsed, _SHARE_TYPE.scale):
            return parsed
    raise ValueError(
        f"a share lies between 0 and 1 and has at most {_SHARE_TYPE.scale} decimals, unlike {share}"
    )


def share_of(amount: Column, share: Column | Decimal | float) -> Column:
    """Multiply an amount by a share and round to cents, rounding ties away from zero."""
    factor = share if isinstance(share, Column) else F.lit(as_share(share))
    return F.round(amount.cast(TOTAL_TYPE) * factor.cast(_SHARE_TYPE), 2).cast(
        TOTAL_TYPE
    )
