"""Expressions that normalize contact details for matching."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from siftline.functions.text import keep_characters


def normalize_email(email: Column) -> Column:
    """Trim spaces from an email address and lowercase its ASCII letters."""
    return F.translate(F.trim(email), ascii_uppercase, ascii_lowercase)


def normalize_phone(phone: Column) -> Column:
    """Strip everything except ASCII digits from a phone number."""
    return keep_characters(phone, "[0-9]")
