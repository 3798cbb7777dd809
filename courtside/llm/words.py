"""White space and words as the operators of this package define them."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word for counting, shingling and language modelling: no ASCII space, tab or line break inside.
WORD = r"[^\x20\x09-\x0D]+"
#: The ASCII white space between such words.
BLANKS = " \t\n\x0b\f\r"

# The white space of Unicode, without the separators U+001C to U+001F that str.split() also takes.
_SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_SEPARATORS = re.compile(r"[\x1c-\x1f]")


def chunks(text: str) -> list[str]:
    """``text`` cut at Unicode white space; tokenizers never merge across it."""
    if _SEPARATORS.search(text):
        return [c for c in _SPACES.split(text) if c]
    return text.split()


def lower_ascii(c: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def remainder(c: Column, parts: int) -> Column:
    """crc32 of the id's text modulo ``parts``, for splits that every run repeats; 0 for a null id."""
    return F.coalesce(F.crc32(c.cast("string").cast("binary")) % parts, F.lit(0)).cast("int")


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that an operator is about to add, in any letter case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])
