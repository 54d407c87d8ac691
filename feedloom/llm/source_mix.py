"""Mixes the documents of several sources to target shares.

Each source gets a target, in words, from its weight.  The target asks for the
same number of copies of each of its documents, which is rarely whole.  The
fractions are rounded in pairs: words move at random from one document of a
pair to the other until one of them needs a whole number of copies, and the
other one goes on to the next pair.  A pair's sum never changes, so a source
meets its target, and each document is expected as often as its fraction says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.batches import documents, stored
from feedloom.operators.window import sorted_head

GROUP = 64
"""Documents that are rounded together; the one that each group leaves meets those of other groups."""
KEY = ["source", "doc_id", "size"]


def word_count(text: str = "text") -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \x09-\x0D]+")), F.lit(0)).cast("long")


def repeating_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``source`` and ``weight``: the sources in code-point order, null last, take the weights in turn."""
    numbered = sorted_head(docs.select("source").distinct(), [F.col("source").isNull(), F.col("source")])
    turn = (F.col("rank") - 1) % len(weights) + 1
    return numbered.select("source", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")).cast("double").alias("weight"))


def source_targets(rows: DataFrame, weights: DataFrame, most: int) -> DataFrame:
    """Per ``source`` its ``source_size``, number of ``documents`` and ``target``.

    The targets share the size of all sources by weight.  None exceeds
    ``most`` times its source's size; what is cut off is shared by weight among the others,
    until none is above.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")).alias("s")
    joined = sizes.join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
    known = stored(joined.select("s.*", F.coalesce("weight", F.lit(0.0)).alias("weight")), "source_weights")
    limit, per_weight, full = most * F.col("source_size"), 0.0, None
    while True:
        above = F.col("weight") * per_weight > limit
        sums = known.agg(F.sum("source_size").alias("all"), F.sum(F.when(above, limit).otherwise(0)).alias("held"),
                         F.sum(F.when(above, 0.0).otherwise(F.col("weight"))).alias("free"), F.count_if(above).alias("full")).first()
        if sums["full"] == full or not sums["free"]:
            break
        full, per_weight = sums["full"], (sums["all"] - sums["held"]) / sums["free"]
    target = F.least(F.col("weight") * per_weight, limit.cast("double"))
    return known.select("source", "source_size", "documents", target.alias("target"))


def _round_in_turn(units: Column) -> Column:
    """Rounds the units of an array: ``open``, the one left with a fraction, and ``done``, the others with ``up`` 0 or 1.

    ``words`` is what one more copy of a unit holds, and ``part`` the fraction of a copy that it is due.
    """

    def meet(state: Column, other: Column) -> Column:
        one = state["open"]
        room, other_room = (1 - one["part"]) * one["words"], (1 - other["part"]) * other["words"]
        held, other_held = one["part"] * one["words"], other["part"] * other["words"]
        gain, loss = F.least(room, other_held), F.least(held, other_room)
        chance = F.pmod(F.xxhash64(one["doc_id"], one["size"], other["doc_id"], other["size"]), F.lit(1 << 40)) / float(1 << 40)
        gains = chance * (gain + loss) < loss
        # The first unit is settled if its own words end before the other's do.
        settles = F.when(gains, room <= other_held).otherwise(held <= other_room)
        moved = F.when(gains, gain).otherwise(-loss)
        rest = F.when(settles, other["part"] - moved / other["words"]).otherwise(one["part"] + moved / one["words"])
        left = F.when(settles, other).otherwise(one).withField("part", F.least(F.greatest(rest, F.lit(0.0)), F.lit(1.0)))
        whole = F.when(settles, one).otherwise(other)
        up = (settles == gains).cast("int")
        return F.struct(left.alias("open"), F.concat(state["done"], F.array(
            F.struct(whole["doc_id"].alias("doc_id"), whole["size"].alias("size"), up.alias("up")))).alias("done"))

    none = F.filter(F.transform(units, lambda u: F.struct(u["doc_id"].alias("doc_id"), u["size"].alias("size"), F.lit(0).alias("up"))),
                    lambda _: F.lit(False))
    start = F.struct(F.get(units, F.lit(0)).alias("open"), none.alias("done"))
    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), start, meet)


def round_parts(units: DataFrame) -> DataFrame:
    """``source``, ``doc_id``, ``size``, ``up`` (0 or 1 more copy) and ``extra`` (words of a partial copy) of units with a fraction.

    Units of a source meet in small groups, then those that the groups leave
    in groups again, up to a single one.  That one is taken in part.
    """
    units = stored(units, "fractions")
    most = units.agg(F.max("documents")).first()[0] or 0
    columns = ["doc_id", "size", "words", "part"]
    settled, level = [], 0
    while True:
        level += 1
        slots = F.ceil(F.col("documents") / float(GROUP ** level))
        slot = F.pmod(F.xxhash64("doc_id", "size", F.lit(level)), slots)
        groups = units.groupBy("source", "documents", slot.alias("slot")).agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("units"))
        met = stored(groups.select("source", "documents", _round_in_turn(F.col("units")).alias("met")), "rounded")
        settled.append(met.select("source", F.inline("met.done")).withColumn("extra", F.lit(0).cast("long")))
        units = met.select("source", "documents", "met.open.*")
        if GROUP ** level >= most:
            break
    result = units.select("source", "doc_id", "size", F.lit(0).alias("up"), F.round(F.col("part") * F.col("size")).cast("long").alias("extra"))
    for part in settled:
        result = result.union(part)
    return result


def mix_documents(docs: DataFrame, weights: DataFrame, size: Column | None = None, most: int = 3) -> DataFrame:
    """Every document as ``doc`` (a struct of its columns), with the copies that the mix takes of it.

    ``docs`` has ``doc_id``, ``source`` and ``text`` or whatever ``size``, by
    default the number of words, is computed from.  ``weights`` gives sources
    a ``weight``; those without one aren't taken.  Adds ``size``,
    ``source_size``, ``target``, ``copies`` (whole ones) and ``extra``: words
    from the start of the text that the mix takes once more, for at most one
    document of each source, so that sources meet their targets to the word.
    No document is taken more than ``most`` times.

    A null source is a source of its own.  Texts without words aren't taken.
    Rows that repeat a document are taken equally often.  The same documents
    give the same mix, in whatever order they are read.
    """
    rows = docs.select(F.struct("*").alias("doc"), "source", "doc_id", (word_count() if size is None else size).alias("size"))
    targets = stored(source_targets(rows.select(*KEY), weights, most), "source_targets")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shares = targets.withColumn("share", share).withColumnRenamed("source", "of")
    same_source = F.col("source").eqNullSafe(F.col("of"))
    units = rows.where("size > 0").groupBy(*KEY).agg(F.count("*").alias("n")).join(shares, same_source).select(
        *KEY, "documents", (F.col("n") * F.col("size")).cast("double").alias("words"), (F.col("share") - F.floor("share")).alias("part"))
    rounded = round_parts(units.where("part > 0")).toDF("a", "b", "c", "up", "extra")
    same_unit = F.col("source").eqNullSafe(F.col("a")) & F.col("doc_id").eqNullSafe(F.col("b")) & (F.col("size") == F.col("c"))
    whole = F.when(F.col("size") > 0, F.floor("share") + F.coalesce("up", F.lit(0))).otherwise(0)
    return rows.join(shares, same_source).join(rounded, same_unit, "left").select(
        "doc", "size", "source_size", "target", whole.cast("int").alias("copies"), F.coalesce("extra", F.lit(0)).alias("extra"))


def repeated_texts(mixed: DataFrame) -> DataFrame:
    """The mix itself: the columns of the documents, one row for each copy, the text of a partial copy cut after its words."""
    words = F.regexp_extract_all("doc.text", F.lit(r"([ \x09-\x0D]*[^ \x09-\x0D]+)"), 1)
    part = F.array_join(F.slice(words, 1, F.col("extra").cast("int")), "")
    copies = F.concat(F.array_repeat(F.col("doc.text"), F.col("copies")), F.when(F.col("extra") > 0, F.array(part)).otherwise(F.array()))
    return mixed.select("doc", F.explode(copies).alias("copy")).select(F.col("doc").withField("text", F.col("copy")).alias("doc")).select("doc.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes of each, its sources weighing 1, 2 and 3 in turn."""
    docs = stored(documents(spark, folder).select("doc_id", "source", word_count().alias("n_words")), "document_sizes")
    mixed = mix_documents(docs, repeating_weights(docs, (1, 2, 3)), F.col("n_words"))
    taken = F.col("copies") * F.col("size") + F.col("extra")
    return mixed.select("doc.doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "copies")
