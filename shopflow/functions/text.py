"""Text expressions: phone masking, money parsing and share rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
MONEY_TYPE = "decimal(18,2)"


def is_plain_decimal(text: Column) -> Column:
    """True for an optional sign, digits, and an optional point followed by digits."""
    return F.coalesce(text.rlike(PLAIN_DECIMAL), F.lit(False))


def to_money(text: Column) -> Column:
    """Money as decimal(18,2); null when the text is not a plain decimal number."""
    return F.when(is_plain_decimal(text), text.try_cast(MONEY_TYPE))


def mask_phone(phone: Column, stars: int = 4) -> Column:
    """First three characters, ``stars`` asterisks, then everything from the eighth character.

    Null stays null; short values do not fail ('' gives '****', '12345' gives '123****').
    """
    return F.when(phone.isNotNull(),
                  F.concat(F.substring(phone, 1, 3), F.lit("*" * stars),
                           F.substr(phone, F.lit(8))))


def half_up_percent(count: Column, total: Column) -> Column:
    """count / total as a percentage with one decimal, rounded half up; 0.0 when either is 0."""
    share = F.floor(count.cast("double") * F.lit(1000.0) / total.cast("double") + F.lit(0.5)) \
        / F.lit(10.0)
    return F.when((total > 0) & (count > 0), share).otherwise(F.lit(0.0)).cast("double")
