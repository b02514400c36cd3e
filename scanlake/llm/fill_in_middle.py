"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut into units, words with the white space before them. Two cut points, drawn
from a hash of the document's id, part it into prefix, middle and suffix. One match of a
pattern built for the row finds all three: the first groups repeat the unit as often as the
cuts say. Possessive quantifiers keep the match linear and free of recursion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word with the white space before it, or white space at the end of the text.
UNIT = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++"

#: What stands before each part. Texts that hold a marker themselves stay as they are.
MARKER = "<[PSM]>"
SUFFIX_FIRST, PREFIX_FIRST = "<S>$3<P>$1<M>$2", "<P>$1<S>$3<M>$2"


def _draw(seed: int, number: int) -> Column:
    """One of eight numbers below 2**32 that the seed and the document's id fix."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def parts(form: Column, arranged: Column) -> Column:
    """(prefix, middle, suffix) of a text that :func:`rearrange` made; null for plain texts."""
    found = F.split(arranged, MARKER)
    prefix, suffix = F.when(form == "spm", found[2]).otherwise(found[1]), F.when(form == "spm", found[1]).otherwise(found[2])
    return F.when(form != "plain", F.struct(prefix.alias("prefix"), found[3].alias("middle"), suffix.alias("suffix")))


def rearrange(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """doc_id, n (units), form and arranged, the text to train on, of each document (doc_id, text).

    ``percent`` of the texts are rearranged, of these ``suffix_first_percent`` as form
    ``spm`` (suffix, prefix, middle), the others as ``psm``. The rest, empty texts and texts
    that hold a marker have form ``plain`` and stay as they are. A null text counts as empty,
    a null id as an id without digits. Repeated rows give equal results, an empty table
    gives no rows.
    """
    units = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    units = units.withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long"))
    plain = (F.col("text") == "") | F.col("text").rlike(MARKER) | (_draw(seed, 3) % 100 >= percent)
    form = F.when(plain, "plain").when(_draw(seed, 4) % 100 < suffix_first_percent, "spm").otherwise("psm")
    first, second = _draw(seed, 1) % (F.col("n") + 1), _draw(seed, 2) % (F.col("n") + 1)
    cut = units.select("*", form.alias("form"), F.least(first, second).alias("a"), F.greatest(first, second).alias("b"))
    pattern = F.format_string(rf"(?s)\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*)\z", F.col("a"), F.col("b") - F.col("a"))
    order = F.when(F.col("form") == "spm", SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    arranged = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    return cut.select("doc_id", "n", "form", arranged.alias("arranged"))
