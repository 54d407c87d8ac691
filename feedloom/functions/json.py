"""JSON access on text columns.

Messages are parsed once into a VARIANT (Spark's binary JSON) and then
navigated by path, which is far cheaper than re-parsing the text for every
field.  VARIANT also keeps the difference between an absent key and a key
whose value is JSON null, which the validation rules depend on.  Typed
getters are strict: a value of another JSON type reads as NULL instead of
being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
# What closes a text while it is parsed, to tell where its own value ends.
_END_MARK = "feedloom: end of text"
# Text that reads as a decimal number: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
_DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_object(text: Column | str) -> Column:
    """VARIANT of a JSON object, or NULL for anything else.

    Empty text, broken JSON and other JSON types (arrays, strings, numbers,
    the literal null) all give NULL, and so does an object with other text
    after it.  Of a repeated key the last value counts, where the session
    allows repeated keys (see ``plans.inputs.allow_repeated_keys``).
    """
    t = _col(text)
    # The parser stops after the first value; in an array, what follows it shows.
    parsed = F.array(F.try_parse_json(F.concat(F.lit("["), t, F.lit(f',"{_END_MARK}"]'))))
    alone = F.transform(parsed, lambda a: F.when(
        F.try_variant_get(a, "$[1]", "string") == _END_MARK, F.try_variant_get(a, "$[0]", "variant")))
    return F.when(t.rlike(r"^\s*\{"), F.get(alone, F.lit(0)))


def node(j: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``); NULL when the path is absent."""
    return F.try_variant_get(j, path, "variant")


def has(j: Column, path: str) -> Column:
    """True when ``path`` exists, even if its value is JSON null."""
    return node(j, path).isNotNull()


def json_type(j: Column, path: str) -> Column:
    """Type name of the value at ``path``: OBJECT..., ARRAY..., STRING, BIGINT, VOID for null."""
    return F.schema_of_variant(node(j, path))


def is_json_null(j: Column, path: str) -> Column:
    """True when the key exists and holds JSON null; NULL when the key is absent."""
    return F.is_variant_null(node(j, path))


def is_array(j: Column, path: str) -> Column:
    return F.coalesce(json_type(j, path).startswith("ARRAY"), F.lit(False))


def is_obj(j: Column, path: str) -> Column:
    return F.coalesce(json_type(j, path).startswith("OBJECT"), F.lit(False))


def get_string(j: Column, path: str) -> Column:
    """A JSON string at ``path``; NULL when absent, null or of another type."""
    return F.when(json_type(j, path) == "STRING", F.try_variant_get(j, path, "string"))


def get_long(j: Column, path: str) -> Column:
    """A JSON number at ``path`` as bigint; NULL for other types or fractions."""
    value = F.try_variant_get(j, path, "double")
    whole = json_type(j, path).rlike(_NUMBER_TYPES) & (value == F.floor(value))
    return F.when(whole, F.try_variant_get(j, path, "bigint"))


def get_double(j: Column, path: str) -> Column:
    """A JSON number at ``path`` as double; NULL for other types."""
    return F.when(json_type(j, path).rlike(_NUMBER_TYPES), F.try_variant_get(j, path, "double"))


def get_measure(j: Column, path: str) -> Column:
    """A JSON number, or a string that reads as a decimal number, as double."""
    t = json_type(j, path)
    text = F.try_variant_get(j, path, "string")
    return (
        F.when(t.rlike(_NUMBER_TYPES), F.try_variant_get(j, path, "double"))
        .when((t == "STRING") & text.rlike(_DECIMAL_TEXT), F.trim(text).try_cast("double"))
    )


def get_bool(j: Column, path: str) -> Column:
    """A JSON boolean at ``path``; NULL for other types."""
    return F.when(json_type(j, path) == "BOOLEAN", F.try_variant_get(j, path, "boolean"))


def get_array(j: Column, path: str, element_type: str) -> Column:
    """A JSON array at ``path`` cast to ``array<element_type>``; NULL if not an array."""
    return F.when(is_array(j, path), F.try_variant_get(j, path, f"array<{element_type}>"))


def get_strings(j: Column, path: str) -> Column:
    """An array of strings at ``path``, elements of other types becoming NULL."""
    arr = F.try_variant_get(j, path, "array<variant>")
    return F.when(
        is_array(j, path),
        F.transform(arr, lambda e: F.when(F.schema_of_variant(e) == "STRING", e.cast("string"))),
    )


def pluck_strings(j: Column, path: str, field: str) -> Column:
    """``field`` of every element of the array at ``path``, in order, same length.

    An element without the field (or with a non-string value) gives a NULL
    element; a missing or non-array path gives NULL.
    """
    arr = F.try_variant_get(j, path, "array<variant>")
    return F.when(
        is_array(j, path),
        F.transform(arr, lambda e: F.when(
            F.schema_of_variant(F.try_variant_get(e, f"$.{field}", "variant")) == "STRING",
            F.try_variant_get(e, f"$.{field}", "string"),
        )),
    )


def top_level_keys(text: Column | str) -> Column:
    """Top-level keys of a JSON object text, in order; NULL when not an object."""
    return F.json_object_keys(_col(text))


def top_level_text(text: Column | str) -> Column:
    """``map<key, text>`` of a JSON object: strings unquoted, JSON null as NULL,
    numbers, booleans, arrays and objects as their JSON text."""
    return F.from_json(_col(text), "map<string,string>")


def text_map(j: Column) -> Column:
    """``map<key, text>`` of a parsed object, as :func:`top_level_text` but without re-parsing."""
    return F.try_variant_get(j, "$", "map<string,string>")


def missing_keys(j: Column, keys: list[str]) -> Column:
    """The top-level ``keys`` absent from a parsed object, in the given order (a JSON null is present)."""
    return F.filter(F.array(*[F.when(~has(j, f"$.{k}"), F.lit(k)) for k in keys]), lambda k: k.isNotNull())


def value_text(j: Column, path: str) -> Column:
    """The value at ``path`` as text: a string's content, otherwise its JSON text."""
    return F.when(json_type(j, path) == "STRING", F.try_variant_get(j, path, "string")).when(
        ~is_json_null(j, path), F.to_json(node(j, path))
    )
