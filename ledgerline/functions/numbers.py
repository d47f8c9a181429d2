"""Expressions that extract numbers from text and guard against non-finite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import find_all, is_full_match, null_if_empty
from ledgerline.functions.values import evaluate_once

# Dollar, euro, pound and yen.
CURRENCY_SYMBOLS = "$€£¥"
DECIMAL_PARTS_PATTERN = r"\A(-?)(\d+)(?:\.(\d+))?(?:[eE]([+-]?0*\d{1,6}))?\z"


def finite(number: Column) -> Column:
    """Cast a number to double, returning null for NaN and infinite values."""
    value = number.cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def digits(text: Column) -> Column:
    """Remove all characters except the digits 0-9."""
    return F.regexp_replace(text, "[^0-9]+", "")


def digits_and_signs(text: Column) -> Column:
    """Remove all characters except digits and the four arithmetic operators."""
    return F.regexp_replace(text, "[^0-9+*/-]+", "")


def first_number(text: Column) -> Column:
    """Extract the first digit sequence as a bigint, or null if there is none or it exceeds 18 digits."""
    return null_if_empty(F.regexp_extract(text, r"\A\D*+(\d{1,18}+)(?!\d)", 1)).cast(
        "bigint"
    )


def after_first_number(text: Column) -> Column:
    """Return the text after the first digit sequence, or null if there are no digits."""
    return F.when(text.rlike(r"\d"), F.regexp_replace(text, r"\A\D*+\d++", ""))


def split_at_numbers(text: Column) -> Column:
    """Split text into alternating sequences of digits and non-digits."""
    return find_all(text, r"\d+|\D+")


def parse_count(text: Column) -> Column:
    """Parse one to nine digits, optionally padded with spaces, as an int. Return null for anything else."""
    return F.when(is_full_match(text, r" *\d{1,9} *"), F.trim(text)).cast("int")


def dialable_phone(text: Column) -> Column:
    """Normalise a phone number to digits, adding country code 1 to ten-digit numbers. Return null if it has no digits."""
    return null_if_empty(F.regexp_replace(digits(text), r"\A(?=\d{10}\z)", "1"))


def dollar_amount(text: Column) -> Column:
    """Parse a price such as ``$ 1,250.00`` as a decimal. Return null for other currencies, signed amounts and placeholders."""
    cleaned = F.replace(F.trim(text), F.lit(","))
    return null_if_empty(
        F.regexp_extract(cleaned, r"\A\$ ?(\d{1,10}(?:\.\d\d?)?)\z", 1)
    ).cast("decimal(12,2)")


def is_mostly_money(text: Column) -> Column:
    """Check whether currency amounts make up more than half of the text."""
    remaining_text = F.regexp_replace(text, rf"[{CURRENCY_SYMBOLS}] ?\d[\d,.]*", "")
    return F.length(remaining_text) * 2 < F.length(text)


def fixed_decimals(number_text: Column, places: int = 10) -> Column:
    """Format a number in plain or scientific notation as a fixed-point string, rounding half away from zero.

    Supports arbitrary precision. A valid number returns null only if its exponent is one million or more.
    """
    # Unlike cast, try_cast never formats a decimal in scientific notation.
    as_decimal = number_text.try_cast(f"decimal(38,{places})").try_cast("string")
    parts = F.array(
        *(
            F.regexp_extract(number_text, DECIMAL_PARTS_PATTERN, group)
            for group in range(1, 5)
        )
    )
    string_fallback = evaluate_once(
        parts,
        lambda groups: _round_decimal_string(
            *(groups[group] for group in range(4)), places
        ),
    )
    return F.coalesce(
        as_decimal, F.when(number_text.rlike(DECIMAL_PARTS_PATTERN), string_fallback)
    )


def _round_decimal_string(
    sign: Column, integer_part: Column, fraction: Column, exponent: Column, places: int
) -> Column:
    """Round a number that overflows the decimal type using string operations. Rounding up carries through trailing nines."""
    num_digits = (
        F.length(integer_part)
        + F.coalesce(exponent.try_cast("int"), F.lit(0))
        + places
        + 1
    )

    def round_half_up(padded: Column) -> Column:
        truncated = F.left(padded, num_digits)
        prefix = F.rtrim(truncated, F.lit("9"))
        incremented = F.concat(
            F.left(prefix, F.length(prefix) - 1),
            F.char(F.ascii(F.right(prefix, F.lit(1))) + 1),
        )
        return F.when(
            F.right(padded, F.lit(1)) >= "5", F.rpad(incremented, num_digits, "0")
        ).otherwise(truncated)

    unscaled_digits = evaluate_once(
        F.rpad(F.concat(F.lit("0"), integer_part, fraction), num_digits + 1, "0"),
        round_half_up,
    )
    padded = F.concat(F.lit("0" * (places + 1)), unscaled_digits)
    return F.concat(
        sign, F.regexp_replace(padded, rf"\A0*(\d+)(\d{{{places}}})\z", "$1.$2")
    )
