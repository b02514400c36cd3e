"""Find license notices and license texts: passages whose words resemble those of a template.

Every passage of a text is compared, of any length that can reach the threshold, across
line breaks. Similarity is the Dice coefficient over distinct word bigrams, where a
passage's number of bigrams counts in proportion to the template's, so that an exact copy
has 1 although long texts repeat themselves.

A word pair enters the count of shared bigrams for the passages that start at most a
length before it, and after its last occurrence. Adding up these changes in order of the
starts gives the count of every passage in one pass, however long texts and templates are.
"""

from __future__ import annotations

import math
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanlake.session import written

TEXTS = resources.files("scanlake.llm") / "license_texts"

#: Usual names by SPDX license id; the GNU licenses without a version allow any.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0", "Apache Software License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "LicenseRef-BSD": ["BSD License", "BSD-style License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License - v 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License - v 2.0", "EPL 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0", "Creative Commons Zero 1.0", "Creative Commons CC0 1.0 Universal"],
}
for _id, _short, _long in [
    ("BY", "BY", "Attribution"),
    ("BY-SA", "BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    for _v in ("3.0", "4.0"):
        _full = f"Creative Commons {_long} {_v}"
        NAMES[f"CC-{_id}-{_v}"] = [f"CC {_short} {_v}", _full, f"{_full} International License", f"{_full} Unported License"]
for _id, _long, _versions in [
    ("GPL", "General Public License", ["1.0", "2.0", "3.0"]),
    ("LGPL", "Lesser General Public License", ["2.1", "3.0"]),
    ("LGPL", "Library General Public License", ["2.0"]),
    ("AGPL", "Affero General Public License", ["3.0"]),
]:
    NAMES.setdefault(f"{_id}-{_versions[0]}-or-later", []).extend([f"GNU {_long}", f"GNU {_id}", _id])
    for _v in _versions:
        for _n in dict.fromkeys([_v.removesuffix(".0"), _v]):
            NAMES.setdefault(f"{_id}-{_v}", []).extend(
                [f"GNU {_long}, version {_n}", f"GNU {_long} v{_n}", f"GNU {_long} {_n}", f"version {_n} of the GNU {_long}"]
                + [f"GNU {_id} version {_n}", f"GNU {_id} v{_n}", f"{_id} version {_n}", f"{_id} v{_n}", f"{_id}v{_n}", f"{_id} {_n}"]
                + [f"GNU {_long} as published by the Free Software Foundation; either version {_n} of the License, or (at your option) any later version"]
                + [f"GNU {_long} as published by the Free Software Foundation, version {_n}"]
            )

#: Wordings around a name.
WORDINGS = ["licensed under {}", "released under {}", "under the {}", "under the terms of the {}", "License: {}"]

#: Wordings around a short name such as MIT, which means a license only beside a word that says so.
SHORT_NAME_WORDINGS = ["licensed under {}", "licensed under the {}", "under the {} license", "License: {}"]

#: Templates of up to so many words are notices, which must agree in all numbers and in the words
#: of the license's name: those tell licenses and their versions apart.
NOTICE_WORDS = 50

#: Words of notices that tell no license apart.
_GENERAL = set(
    "licensed released under the terms of license licenses spdx identifier public general software version v as published by free "
    "foundation either or at your option any later international unported universal style".split()
)

#: Frequent words, the last to tell whether a text can hold a notice.
_FREQUENT = {"under", "the", "terms", "of", "this", "is", "by", "or", "and", "any", "to", "in", "for", "as", "with", "version"}
_SEPARATOR = r"[^\p{L}\p{N}]+"


def _notices(name: str) -> list[str]:
    if "license" in name.lower() or any(map(str.isdigit, name)):
        return [wording.format(name) for wording in WORDINGS]
    more = [f"under the terms of the {name}"] if "GPL" in name else []
    return [wording.format(name) for wording in SHORT_NAME_WORDINGS] + more


def notice_templates(spark: SparkSession) -> DataFrame:
    """license and notice: the usual wordings for each license, and full license texts."""
    rows = [(i, notice) for i, names in NAMES.items() for name in names for notice in _notices(name)]
    rows += [(i, f"SPDX-License-Identifier: {i}") for i in NAMES if not i.startswith("LicenseRef")]
    rows += [(text.name.removesuffix(".txt"), text.read_text("utf-8")) for text in sorted(TEXTS.iterdir(), key=lambda t: t.name)]
    return spark.createDataFrame(rows, "license string, notice string")


def _words(text: Column) -> Column:
    """Words in lower case; everything but letters and digits separates them."""
    return F.array_remove(F.split(F.lower(text), _SEPARATOR), "")


def _bigrams(words: Column) -> Column:
    size = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, size), F.slice(words, 2, size), lambda a, b: F.concat_ws(" ", a, b))


def _strings(values: set[str]) -> Column:
    """All values as one constant array; no value holds a line break."""
    return F.split(F.lit("\n".join(sorted(values))), "\n")


def _telling_words(bigrams: set[str], needed: float) -> set[str]:
    """Words of which every passage that shares ``needed`` of the bigrams has one."""
    telling: set[str] = set()
    left = [b.split(" ") for b in bigrams]
    for word in sorted({w for pair in left for w in pair}, key=lambda w: (w in _FREQUENT, -3 if w.isdigit() else -len(w), w)):
        if len(left) < needed:
            break
        telling.add(word)
        left = [pair for pair in left if word not in pair]
    return telling


def _telling_bigrams(bigrams: set[str], needed: float) -> list[str]:
    """Bigrams, without frequent words if possible, of which every passage that shares ``needed`` has one."""
    frequent_first = sorted(bigrams, key=lambda b: (-sum(w in _FREQUENT for w in b.split(" ")), len(b), b))
    return frequent_first[math.ceil(needed) - 1 :]


def _required(bigrams: list[str]) -> set[str]:
    """Bigrams of a notice that a passage must have: those with numbers, and one for each word of the name.

    Of a notice with up to three, all, if those don't speak of a license.
    """
    required = {b for b in bigrams if any(map(str.isdigit, b))}
    pairs = [b.split(" ") for b in bigrams]
    for word in {w for pair in pairs for w in pair} - _GENERAL:
        required.add(" ".join(next((p for p in pairs if p[0] == word), None) or next(p for p in pairs if p[1] == word)))
    return required if len(bigrams) > 3 or any("license" in b for b in required) else set(bigrams)


def find_notices(docs: DataFrame, templates: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id, line, license, similarity and notice for each passage that resembles a template.

    docs has doc_id and text; line counts the lines of the whole text from 0 and is the
    passage's first, notice holds all its lines. templates has license and notice, and must
    be small enough for every executor: a list of licenses. Of passages that overlap, the one
    with most in common with its template counts. Null texts and templates of fewer than two
    words match nothing.
    """
    least = threshold / (2 - threshold)
    telling: set[str] = set()
    telling_pairs: set[str] = set()
    grams = []
    known = templates.select("license", _bigrams(_words(F.col("notice"))).alias("bigrams")).dropna().distinct().collect()
    for number, (license_id, bigrams) in enumerate(known):
        own = set(bigrams)
        if own:
            telling |= _telling_words(own, least * len(own) - 1e-9)
            telling_pairs.update(_telling_bigrams(own, least * len(own) - 1e-9))
            exact = _required(bigrams) if len(bigrams) < NOTICE_WORDS else set()
            last = {b: i for i, b in enumerate(bigrams)}
            repeated = next(i for i, b in enumerate(bigrams) if last[b] == i)
            template = (number, license_id, len(bigrams), len(own), len(exact), repeated)
            grams += [(b, int(b in exact), template) for b in own]
    shape = "struct<number:int,license:string,length:int,bigrams:int,exact:int,repeated:int>"
    by_gram = docs.sparkSession.createDataFrame(grams, f"gram string, exact int, template {shape}")

    words = F.split(F.lower("text"), _SEPARATOR)
    able = docs.where(F.arrays_overlap(words, _strings(telling)) & F.arrays_overlap(_bigrams(_words(F.col("text"))), _strings(telling_pairs)))
    texts = written(able.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.split("text", "\n").alias("lines")))
    line_words = F.transform("lines", _words)
    pairs = texts.select("row", F.posexplode(_bigrams(F.flatten(line_words))).alias("place", "gram"))
    one_template = Window.partitionBy("row", "template")
    length, bigrams = F.col("template.length"), F.col("template.bigrams")
    hits = (
        pairs.join(F.broadcast(by_gram), "gram")
        .withColumn("hits", F.count("*").over(one_template))
        .where(F.col("hits") >= least * bigrams - 1e-9)
        .withColumn("before", F.lag("place").over(Window.partitionBy("row", "template", "gram").orderBy("place")))
    )
    # every size for notices, steps of a sixteenth of the template for texts
    step = F.greatest(F.lit(1), F.floor(length / 16)).cast("int")
    shorter, longer = F.floor(length * (1 - least) / step + 1e-9), F.floor(length * (1 / least - 1) / step + 1e-9)
    sizes = F.transform(F.sequence((-shorter).cast("int"), longer.cast("int")), lambda i: length + i * step)
    enters = F.greatest(F.col("place") - F.col("size") + 1, F.coalesce(F.col("before") + 1, F.col("place") - F.col("size") + 1))
    changes = F.array(
        F.struct(enters.alias("start"), F.lit(1).alias("shared"), F.col("exact").alias("exact")),
        F.struct((F.col("place") + 1).alias("start"), F.lit(-1).alias("shared"), (-F.col("exact")).alias("exact")),
    )
    one_size = Window.partitionBy("row", "template", "size").orderBy("start")
    passages = (
        hits.withColumn("size", F.explode(sizes))
        .select("row", "template", "size", F.inline(changes))
        .groupBy("row", "template", "size", "start")
        .agg(F.sum("shared").alias("shared"), F.sum("exact").alias("exact"))
        .where("shared <> 0 or exact <> 0")
        .select(
            "row", "template", "size",
            F.col("start").alias("first"),
            F.greatest("start", F.lead("start").over(one_size) - 1 - F.col("template.repeated")).alias("begin"),
            F.sum("shared").over(one_size).alias("shared"),
            F.sum("exact").over(one_size).alias("exact"),
        )
        .withColumn("similarity", F.least(F.lit(1.0), 2 * F.col("shared") / (bigrams * (1 + F.col("size") / length))))
        .where((F.col("similarity") >= threshold - 1e-9) & (F.col("exact") == F.col("template.exact")))
    )
    # A text that repeats its first bigrams has all of them from several starts on, the first of which is kept too.
    # Copies of a template can't begin within half its length of each other.
    common = F.struct(
        (F.col("shared") * F.col("similarity")).alias("common"), "similarity", (-F.abs(F.col("size") - length)).alias("fit"), "template.license", "first", "begin", (F.col("begin") + F.col("size")).alias("end")
    )
    best = passages.groupBy("row", "template", F.floor(2 * F.col("begin") / length)).agg(F.max(common).alias("found")).select("row", "found")
    in_order = Window.partitionBy("row").orderBy("found.first", "found.end", "found")
    apart = F.col("found.first") > F.max("found.end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    groups = best.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("group", F.sum("apart").over(in_order))
    kept = F.aggregate(
        F.sort_array(F.collect_list("found"), asc=False),
        F.array().cast("array<struct<common:double,similarity:double,fit:int,license:string,first:int,begin:int,end:int>>"),
        lambda done, new: F.when(
            F.exists(done, lambda old: (2 * old["first"] <= new["begin"] + new["end"]) & (new["begin"] + new["end"] <= 2 * old["end"])), done
        ).otherwise(F.concat(done, F.array(new))),
    )
    found = groups.groupBy("row", "group").agg(kept.alias("kept")).select("row", F.inline("kept"))
    line_of = F.flatten(F.transform(line_words, lambda words, line: F.array_repeat(line, F.size(words))))
    placed = found.join(texts.withColumn("line_of", line_of), "row")
    first, last = F.get("line_of", F.col("begin")), F.get("line_of", F.col("end"))
    last = F.coalesce(last, F.size("lines") - 1)
    return placed.select(
        "doc_id", first.cast("long").alias("line"), "license", "similarity", F.array_join(F.slice("lines", first + 1, last - first + 1), "\n").alias("notice")
    )
