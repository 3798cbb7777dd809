"""Masking of personal data in text and one-way keys for identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An e-mail address: non-space characters, @, and a domain of letters, digits
# and hyphens that holds a dot and ends in a letter or digit. What follows the
# domain stays, or begins the next address.
EMAIL_PATTERN = r"[^\s@]+@[\p{L}\p{M}\p{N}.-]*\.[\p{L}\p{M}\p{N}.-]*[\p{L}\p{N}]"
# A phone number: an optional +, then at least ten digits in groups split by
# single hyphens, spaces or dots.
PHONE_PATTERN = r"\+?\d(?:[-. ]?\d){9,}"
# A dotted IPv4 address.
IPV4_PATTERN = r"\b(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\b"


def mask_text(text: Column) -> Column:
    """Replace e-mail addresses, then IP addresses, then phone numbers by tags."""
    masked = F.regexp_replace(text, EMAIL_PATTERN, "[EMAIL]")
    masked = F.regexp_replace(masked, IPV4_PATTERN, "[IP]")
    return F.regexp_replace(masked, PHONE_PATTERN, "[PHONE]")


def salted_key(value: Column, salt: str) -> Column:
    """A salted SHA-256 of the value's text; null stays null.

    Equal values give equal keys; distinct values give distinct keys short
    of a SHA-256 collision. Without the salt the key cannot be recomputed
    from a guessed identifier.
    """
    return F.when(value.isNotNull(), F.sha2(F.concat(F.lit(salt), F.lit("\u0000"), value.cast("string")), 256))


def email_domain(email: Column) -> Column:
    """Lower-cased text after the last @ of the trimmed address; null without an @."""
    trimmed = F.trim(email)
    return F.when(trimmed.contains("@"), F.lower(F.substring_index(trimmed, "@", -1)))
