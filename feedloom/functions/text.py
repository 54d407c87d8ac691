"""Text tokens and small string transforms, all as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of white space as Python's str.split() sees them: Unicode White_Space
# plus the four ASCII information separators U+001C..U+001F.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"
NON_WHITESPACE_RUN = r"(?U)[^\s\x1c-\x1f]+"

# Entity names that scraped deal names carry without a closing ';', with the
# character each one stands for.
LOOSE_ENTITIES = [
    ("plus", "+"),
    ("dollar", "$"),
    ("lpar", "("),
    ("rpar", ")"),
    ("comma", ","),
    ("colon", ":"),
    ("period", "."),
    ("sol", "/"),
    ("percnt", "%"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """Lower-cased words split on runs of Unicode white space; no empty tokens.

    Punctuation stays part of a word, so ``go!`` and ``go`` differ.
    """
    return F.array_remove(F.split(F.lower(_col(text)), WHITESPACE_RUN), "")


def space_tokens(text: Column | str) -> Column:
    """Tokens from splitting on every single space, case kept, empty tokens kept.

    An empty string gives one empty token; a NULL gives NULL.
    """
    return F.split(_col(text), " ", -1)


def keyword_tokens(text: Column | str) -> Column:
    """Lower-cased tokens cut at every character that is not a letter, digit or underscore."""
    return F.array_remove(F.split(F.lower(_col(text)), r"(?U)[^\p{L}\p{N}_]+"), "")


def tokenize(text: Column | str, mode: str = "words") -> Column:
    """Tokens of a string column.

    ``words``: lower-cased, split on runs of white space, no empty tokens;
    ``spaces``: split on every single space, case and empty tokens kept;
    ``lines``: split on newlines (a text into its lines, empty lines kept).
    """
    if mode == "words":
        return words(text)
    if mode == "spaces":
        return space_tokens(text)
    if mode == "lines":
        return F.split(_col(text), "\n", -1)
    raise ValueError(f"unknown tokenize mode {mode!r}")


def pluck(arr: Column | str, field: str) -> Column:
    """One field of every struct in an array, keeping order, length and NULL elements."""
    return _col(arr).getField(field)


def first_token(text: Column | str) -> Column:
    """First white-space separated token, or NULL when there is none."""
    tok = F.regexp_extract(_col(text), NON_WHITESPACE_RUN, 0)
    return F.when(tok != "", tok)


def repair_entities(text: Column | str) -> Column:
    """Decode entity names left without ';' (``&lpar`` -> ``(``); others stay intact."""
    out = _col(text)
    for name, char in LOOSE_ENTITIES:
        out = F.regexp_replace(out, f"&{name};?", char.replace("$", r"\$"))
    return out


def parse_list_string(text: Column | str) -> Column:
    """``'[a, b]'`` to ``['a', 'b']``; ``'[]'`` to an empty array; other text to NULL."""
    t = _col(text)
    inner = F.substr(t, F.lit(2), F.length(t) - 2)
    return (
        F.when(t == "[]", F.array().cast("array<string>"))
        .when(t.startswith("[") & t.endswith("]"), F.split(inner, ", ", -1))
    )


def list_text(arr: Column) -> Column:
    """An array shown as ``'[a, b]'`` (``'[]'`` when empty), NULL stays NULL."""
    return F.when(arr.isNotNull(), F.concat(F.lit("["), F.array_join(arr, ", ", "None"), F.lit("]")))


def first_element(arr: Column | str) -> Column:
    """Element 0 of an array, NULL when the array is empty or NULL."""
    return F.get(_col(arr), 0)


def head_elements(arr: Column | str, n: int = 5, scalar: bool = False) -> Column:
    """The first ``n`` elements of an array; with ``scalar`` a single value counts as one element."""
    c = _col(arr)
    if scalar:
        return F.when(c.isNotNull(), F.array(c)).otherwise(F.array())
    return F.slice(c, 1, n)


def midpoint(lo: Column, hi: Column) -> Column:
    """``(lo + hi) / 2``, NULL if either side is NULL."""
    return (lo + hi) / 2


def to_number(c: Column | str) -> Column:
    """Text or numbers as double; text that is not a number gives NULL."""
    return _col(c).try_cast("double")


def utf8(binary: Column | str) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(binary).cast("string"))
