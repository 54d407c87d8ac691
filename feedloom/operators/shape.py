"""Shaping operators: projections by path, struct expansion, presence checks,
NULL filters, fallbacks, keyword and array searches, SQL over a batch, and
unions of batches."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.functions.text import keyword_tokens


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Adds ``columns``, each evaluated exactly once per row.

    The columns come out of a one-element ``inline`` generator.  A later
    filter on them therefore stays above this point instead of being pushed
    down with the expression inlined, which would evaluate an expensive
    expression (a JSON parse, say) once in the filter and again in the
    projection.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def project(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Select, rename and drop columns by dotted path: ``{alias: "a.b.c"}``."""
    return df.select(*[F.col(p).alias(a) for a, p in paths.items()])


def expand_struct(df: DataFrame, path: str, prefix: str = "", keep: Sequence[str] = ()) -> DataFrame:
    """Promote the fields of struct column ``path`` to columns (no rows are added)."""
    fields = df.select(f"{path}.*").columns
    return df.select(*keep, *[F.col(f"{path}.{f}").alias(f"{prefix}{f}") for f in fields])


def select_existing(df: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """The wanted columns that exist, in the frame's own column order."""
    want = set(wanted)
    return df.select(*[c for c in df.columns if c in want])


def require_fields(df: DataFrame, text_col: str, required: Sequence[str],
                   per: Sequence[str] | None = None) -> DataFrame:
    """Rows whose JSON object holds every required top-level key (a JSON null counts as present).

    With ``per`` (for example a batch id), a group passes when every key
    occurs somewhere in it, and all its rows are kept: the test looks at the
    union of the group's keys, computed as a grouped aggregate and joined
    back with a semi join.
    """
    keys = F.json_object_keys(F.col(text_col))
    req = F.array(*[F.lit(k) for k in required])
    if not per:
        return df.where(F.coalesce(F.size(F.array_except(req, keys)) == 0, F.lit(False)))
    present = (
        df.select(*per, F.explode(keys).alias("_k")).where(F.col("_k").isin(list(required)))
        .groupBy(*per).agg(F.count_distinct("_k").alias("_n"))
        .where(F.col("_n") == len(set(required)))
    )
    return df.join(present.select(*per), list(per), "left_semi")


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where all given columns are present (NaN is a value, unlike ``dropna``)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def first_available(df: DataFrame, alias: str, paths: Sequence[str], dtype: str, default=None) -> DataFrame:
    """Adds ``alias`` from the first of ``paths`` that exists in the schema, else ``default``."""
    schema: StructType = df.schema
    def exists(path: str) -> bool:
        t = schema
        for part in path.split("."):
            if not isinstance(t, StructType) or part not in t.fieldNames():
                return False
            t = t[part].dataType
        return True
    present = [F.col(p).cast(dtype) for p in paths if exists(p)]
    return df.withColumn(alias, F.coalesce(*present, F.lit(default).cast(dtype)))


def filter_keywords(df: DataFrame, text_col: str, keywords: Sequence[str], out: str = "keywords") -> DataFrame:
    """Rows whose text has a keyword as a whole token, ignoring case; ``out`` lists the matches in keyword order."""
    toks = keyword_tokens(text_col)
    found = F.filter(F.array(*[F.lit(k.lower()) for k in keywords]), lambda k: F.array_contains(toks, k))
    return df.withColumn(out, found).where(F.size(out) > 0)


def search_array(df: DataFrame, array_col: str, query: str) -> DataFrame:
    """Rows (each once) where some element contains ``query``, ignoring case; the query is not trimmed."""
    q = F.lower(F.lit(query))
    return df.where(F.exists(array_col, lambda x: F.contains(F.lower(x), q)))


def sql_over(df: DataFrame, query: str, name: str = "batch") -> DataFrame:
    """Run ``query`` with ``{batch}`` (or ``{<name>}``) standing for ``df``."""
    return df.sparkSession.sql(query, **{name: df})


def union_batches(dfs: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; columns missing on one side are NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def parse_json(df: DataFrame, text_col: str, schema: StructType | str, keep: Sequence[str] = ()) -> DataFrame:
    """Parse ``text_col`` with a declared schema and promote its fields to columns.

    Absent fields are NULL.  ``_corrupt`` is true when the text is not a
    JSON object (empty, broken, or another JSON type), so callers can route
    such rows aside instead of mistaking an all-NULL row for data.
    """
    parsed = compute_once(df, {
        "_r": F.from_json(F.col(text_col), schema),
        "_corrupt": F.json_object_keys(F.col(text_col)).isNull(),
    })
    return parsed.select(*keep, "_r.*", "_corrupt")


def quarantine(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split rows by the first failing rule: ``(accepted, rejected, counts)``.

    ``rules`` are ``(reason, failed_condition)`` pairs tried in order.
    ``rejected`` keeps every rejected row with its ``reason``; ``counts`` has
    one row per reason, ``accepted`` included.
    """
    reason = F.lit("accepted")
    for name, failed in reversed(list(rules)):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    tagged = compute_once(df, {"reason": reason})
    counts = tagged.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    return (tagged.where(F.col("reason") == "accepted").drop("reason"),
            tagged.where(F.col("reason") != "accepted"), counts)
