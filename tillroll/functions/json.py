"""Reading typed values out of raw JSON lines.

A landed line is parsed once into a variant.  The line is wrapped as
``[<line>,<hash of the line>]`` before parsing: Spark's parser stops after the first complete
value, so the wrapper is what lets us tell "exactly one JSON object" apart
from a line holding two concatenated objects or trailing garbage.  A valid
line parses to a two-element array whose second element is the hash we
appended, which no line holds by chance; the document itself is element ``$[0]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = "blank"
MALFORMED = "malformed"
VALID = "valid"

# A document path is relative to the parsed wrapper: element 0 is the object.
DOC = "$[0]"


def json_path(*keys: str, root: str = DOC) -> str:
    """Variant path for nested object keys, bracket-quoted so that keys such as
    ``$oid`` or ``$date`` need no escaping."""
    return root + "".join(f"['{k}']" for k in keys)


def parse_line(doc: Column) -> Column:
    """Parse a raw line into the ``[document, hash]`` variant (NULL if not JSON)."""
    return F.try_parse_json(F.concat(F.lit("["), doc, F.lit(","), F.xxhash64(doc).cast("string"), F.lit("]")))


def line_kind(doc: Column, parsed: Column) -> Column:
    """Classify a line: blank (white space only), valid (exactly one JSON
    object) or malformed (anything else)."""
    is_blank = doc.rlike(r"^\s*$")
    one_object = (
        parsed.isNotNull()
        & doc.rlike(r"^\s*\{")
        & (F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(doc))
        & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    )
    return (
        F.when(is_blank, F.lit(BLANK))
        .when(one_object, F.lit(VALID))
        .otherwise(F.lit(MALFORMED))
    )


def text_at(v: Column, path: str) -> Column:
    """A string value; numbers and booleans give their JSON text."""
    return F.try_variant_get(v, path, "string")


def whole_number(text: Column) -> Column:
    """A number from its JSON text, which keeps ``true`` from counting as 1."""
    return text.try_cast("decimal(38,18)").try_cast("bigint")
