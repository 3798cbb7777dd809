"""Text that has to be one JSON object from its first character to its last."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "_end"


def _between_marks(text: Column, element: T.DataType, end) -> Column:
    """``text`` parsed as ``element``, null unless the whole of it is one value of that kind.

    Spark's parser stops where the first value ends and ignores what follows.
    So the text is parsed as the first of two array elements, of which the
    second is a mark made from the text itself: anything after the first value
    breaks the array, adds an element, or hides the mark.
    """
    mark = F.xxhash64(text)
    pair = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":'), mark.cast("string"), F.lit("}]"))
    parsed = F.from_json(pair, T.ArrayType(element), _STRICT)
    whole = (F.size(parsed) == 2) & (end(F.get(parsed, F.lit(1))) == mark)
    return F.when(whole, F.get(parsed, F.lit(0)))


def json_object(text: Column, schema: T.StructType) -> Column:
    """The object's declared fields, each null where it is absent or of another type; null if ``text`` is no object."""
    marked = T.StructType([*schema.fields, T.StructField(_END, T.LongType())])
    return _between_marks(text, marked, lambda e: e[_END])


def json_keys(text: Column) -> Column:
    """The distinct top-level keys of the object; null if ``text`` is no object."""
    anything = T.MapType(T.StringType(), T.StringType())
    found = _between_marks(text, anything, lambda e: F.try_element_at(e, F.lit(_END)).try_cast("long"))
    return F.array_distinct(F.map_keys(found))
