"""Licences of files: matched by text, else inherited from the nearest directory that has one.

An SPDX tag names the licence of its file. Other files speak of it in lines or
sentences that mention licensing. These, freed of comment marks and of the
copyright holder's name, are compared with the names of licences and with the
sentences by which some begin; the whole text of a licence file is also compared
with the full texts in ``license_texts``. Both go by the cosine of sparse TF-IDF
vectors. Words that any notice may hold don't count. Words that no template uses
count with the highest weight, so a line about something else stays far from all.

A line that leaves the choice between licences gives all of them, as in
``Apache-2.0 OR MIT``. Wording that says a licence does not hold is left out.

A licence file (LICENSE, COPYING and the like) also holds for its directory and
everything below. Files without a match of their own take the licence of the
nearest such directory, found by joining their ancestor paths. A licence file whose
text matches nothing shields its directory from licences further up: the licence
there is unknown.

Everything is a DataFrame expression. Null and empty texts match nothing but can
inherit. Files without a path can match but not inherit. Where two licence files
lie in one directory, the better match holds, then the smaller licence name.
"Or later" is left out of licence names; a GNU licence without a version is its first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm.tables import stored

_CC_KINDS = {
    "BY": "Attribution", "BY-SA": "Attribution ShareAlike", "BY-NC": "Attribution NonCommercial", "BY-ND": "Attribution NoDerivatives",
    "BY-NC-SA": "Attribution NonCommercial ShareAlike", "BY-NC-ND": "Attribution NonCommercial NoDerivatives",
}
#: Licence identifier and the name or sentence by which files usually declare it.
WORDINGS = (
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-1.1", "Apache Software License, Version 1.1"),
    ("MIT", "MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
     "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
     "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
     "following conditions:"),
    *((f"GPL-{v}", f"GNU General Public License, version {v}") for v in ("1.0", "2.0", "3.0")),
    *((f"LGPL-{v}", f"GNU Lesser General Public License, version {v}") for v in ("2.0", "2.1", "3.0")),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    *((f"MPL-{v}", f"Mozilla Public License, version {v}") for v in ("1.1", "2.0")),
    ("BSD-3-Clause", "BSD style license"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
     "from this software without specific prior written permission."),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("ISC", "ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
     "the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "The Unlicense"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((f"CC-{kind}-{v}", f"Creative Commons {name} {v}") for kind, name in _CC_KINDS.items() for v in ("2.0", "2.5", "3.0", "4.0")),
    ("CC0-1.0", "Released into the public domain under CC0 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
)
#: Wordings that several licences share: they decide only where nothing else does.
SHARED_WORDINGS = (
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
     "conditions are met:"),
    ("GPL-1.0", "GNU General Public License"),
    ("LGPL-2.0", "GNU Lesser General Public License"),
    ("AGPL-3.0", "GNU Affero General Public License"),
)
LEAST_SIMILARITY = 0.7
MENTION = r"(?i)licen[cs]|copyright|public domain|\bcc0\b|permission (is hereby|to use)|redistribution and use|neither the name"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"

_SPDX_ID = r"[(]*[A-Za-z0-9.+-]+[)]*"
_SPDX = rf"(?i)SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)"
_COMMENT_MARK = r"(?m)^[ \t]*+(?:/?\*++/?|//++!?|#++|--++|;++|%++|<!--)[ \t]*+"
_HOLDER = r"(?i)(?:copyright[ \t:]*(?:\(c\)|©|(?=[0-9<\[]))|©|\(c\)(?=[ \t]*[0-9]))(?:(?!licen[cs]|released|distributed)[^.;\r\n])*+"
#: From a denial to the end of its sentence.
_DENIED = r"(?i)\b(?:not|never|no longer|isn't|aren't)\s+(?:[\w-]+\s+){0,3}?(?:licen[cs]ed|released|distributed|covered|available|provided)\s+under\b(?:(?![.;]\s)[\s\S])*+"
_CHOICE = r"(?i)\s*\b(?:and/or|or)\b\s*"
_SENTENCE_END = r"(?<=[.!?])(?<!\b[vV]\.)\s+|\s+-+\s+"
#: Spellings of one name made equal, in lower case; dates of licence versions go.
_SPELLINGS = (
    (r"(?:\d{1,2} )?(?:january|february|march|april|may|june|july|august|september|october|november|december),? \d{4}", ""),
    (r"\b(?:gnu )?(l|a|)gpl(?=v?\d|\b)", "gnu $1gpl general public "), (r"\blgpl\b|\blibrary(?= general public)", "lesser"), (r"\bagpl\b", "affero"),
    (r"\bgpl\b", ""), (r"\bmpl(?=v?\d|\b)", "mozilla public "), (r"\bcreative commons\b", "cc"), (r"\bby(?=-(?:nc|sa|nd)\b|[ -]\d)", "attribution"),
    (r"-nc\b", " noncommercial"), (r"-sa\b", " sharealike"), (r"-nd\b", " noderivatives"), (r"\bv\.? ?(?=\d)", " "), (r"\b(\d+)\.0\b(?!\.\d)", "$1"),
)
#: Words that a notice of any licence may hold.
_COMMON_WORDS = (
    "a all also an and any approved are as at available be by can choice code compliance conditions content copy copyright details distributed either "
    "except file files for form foundation found free full governed have in inc information into international is it later library licence licenced "
    "license licensed licenses licensing made may modify more not of on open option or osi our package program project provided published "
    "redistribute released repository reserved rights root see software source style subject terms text that the this to under unported use used "
    "version with work you your"
).split()


def _terms(text: str) -> Column:
    spelled = reduce(lambda t, s: F.regexp_replace(t, *s), _SPELLINGS, F.lower(text))
    return F.filter(F.split(spelled, r"[^\p{L}\p{N}.]+|\.(?=\P{N}|$)"), lambda t: (t != "") & ~t.isin(_COMMON_WORDS))


def _without_marks(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, _COMMENT_MARK, ""), _HOLDER, "")


def full_texts() -> list[tuple[str, str]]:
    """Licence identifier and full text of each licence whose text comes with the library."""
    return [(f.stem, f.read_text("utf-8")) for f in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))]


def _unknown_weight(templates: Sequence[tuple[str, str]]) -> Column:
    return F.log(F.lit(len({name for name, _ in templates}) + 1.0)) + 1


def template_weights(spark: SparkSession, templates: Sequence[tuple[str, str]]) -> DataFrame:
    """(term, weight, templates): each template term's weight and the templates that hold it, with their share of the unit vector."""
    texts = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, license string, text string")
    terms = texts.select("template", "license", F.explode(_terms(_without_marks(F.col("text")))).alias("term"))
    counted = terms.groupBy("template", "license", "term").agg(F.count("*").alias("n"))
    weights = counted.groupBy("term").agg((_unknown_weight(templates) - F.log(F.countDistinct("license") + 1.0)).alias("weight"))
    weighted = counted.join(weights, "term").withColumn("w", F.col("n") * F.col("weight"))
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    units = weighted.join(norms, "template").select("term", "weight", F.struct("template", "license", (F.col("w") / F.col("norm")).alias("unit")).alias("t"))
    return units.groupBy("term", "weight").agg(F.collect_list("t").alias("templates"))


def _closest(notices: DataFrame, templates: Sequence[tuple[str, str]], shared_from: int) -> DataFrame:
    """(file, b) for each notice (file, line) close enough to a template; ``b`` sorts better matches first, and templates from ``shared_from`` on last."""
    # Equal notices are compared once, however many files carry them. A digest stands for the notice, which can be long, beside each of its terms.
    keyed = notices.withColumn("key", F.sha2("line", 256))
    terms = keyed.dropDuplicates(["key"]).select("key", F.explode(_terms("line")).alias("term")).groupBy("key", "term").agg(F.count("*").alias("n"))
    # The templates' terms are a fixed table of a few thousand rows.
    weights = stored(template_weights(notices.sparkSession, templates), "licence-terms")
    known = terms.join(F.broadcast(weights), "term", "left")
    weight = F.col("n") * F.coalesce("weight", _unknown_weight(templates))
    norms = known.groupBy("key").agg(F.sqrt(F.sum(weight**2)).alias("norm"))
    rows = known.select("key", weight.alias("w"), F.explode("templates").alias("t"))
    dots = rows.groupBy("key", "t.template", "t.license").agg(F.sum(F.col("w") * F.col("t.unit")).alias("dot"))
    # Rounding keeps equal wordings equal, in whatever order their terms were summed.
    close = dots.join(norms, "key").withColumn("similarity", F.round(F.col("dot") / F.col("norm"), 9)).where(F.col("similarity") >= LEAST_SIMILARITY)
    rank = F.when(F.col("template") < shared_from, 1).otherwise(2).alias("rank")
    best = close.groupBy("key").agg(F.min(F.struct((-F.col("similarity")).alias("minus"), rank, "license")).alias("b"))
    return keyed.select("file", "key").join(best, "key").select("file", F.struct("b.rank", "b.minus", "b.license").alias("b"))


def _tagged(files: DataFrame) -> DataFrame:
    """(file, b) for files with an SPDX tag; the first one counts."""
    ids = {name.lower(): name for name, _ in WORDINGS}
    tag = F.regexp_replace(F.regexp_extract("text", _SPDX, 1), r"(?i)(?<=[0-9])(-only|-or-later|\+)(?![A-Za-z0-9.-])", "")
    spelled = F.coalesce(F.create_map(*(F.lit(x) for pair in ids.items() for x in pair))[F.lower(tag)], tag)
    found = files.select("file", spelled.alias("license")).where(~F.upper("license").isin("", "NONE", "NOASSERTION"))
    return found.select("file", F.struct(F.lit(0).alias("rank"), F.lit(-1.0).alias("minus"), "license").alias("b"))


def match_licenses(telling: DataFrame) -> DataFrame:
    """(file, license, similarity) of the best match for each of these files (file, path, text), all of which speak of licensing."""
    plain = telling.withColumn("text", F.regexp_replace(_without_marks(F.col("text")), _DENIED, ""))
    # Sentences run over line ends, but not over empty lines.
    sentences = F.flatten(F.transform(F.split("text", r"\R\s*\R"), lambda p: F.split(F.regexp_replace(p, r"\s+", " "), _SENTENCE_END)))
    mentions = F.filter(F.array_distinct(F.concat(F.split("text", r"\R"), sentences)), lambda line: line.rlike(MENTION))
    notices = plain.select("file", F.explode(mentions).alias("line"))
    whole = plain.where(F.col("path").rlike(LICENCE_FILE)).select("file", F.col("text").alias("line"))
    texts = full_texts()
    found = _tagged(telling).union(_closest(notices, WORDINGS + SHARED_WORDINGS, len(WORDINGS))).union(_closest(whole, texts, len(texts)))
    # The parts of a line with a choice are notices of their own; the line then stands for all licences found in them.
    choices = notices.where(F.col("line").rlike(_CHOICE)).select(F.struct("file", F.sha2("line", 256).alias("line")).alias("file"), F.explode(F.split("line", _CHOICE)).alias("line"))
    offered = _closest(choices, WORDINGS + SHARED_WORDINGS, len(WORDINGS)).where("b.rank = 1").groupBy("file").agg(
        F.array_sort(F.collect_set("b.license")).alias("names"), F.max("b.minus").alias("minus")
    )
    several = F.struct(F.lit(0).alias("rank"), "minus", F.array_join("names", " OR ").alias("license"))
    found = found.union(offered.where(F.size("names") > 1).select("file.file", several.alias("b")))
    best = found.groupBy("file").agg(F.min("b").alias("b"))
    return best.select("file", "b.license", (-F.col("b.minus")).alias("similarity"))


def _ancestors(path: str) -> Column:
    """The directories above a path, from the nearest to the root, which is the empty path."""
    parts = F.slice(F.split(path, "/"), 1, F.size(F.split(path, "/")) - 1)
    return F.transform(F.sequence(F.size(parts), F.lit(0)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def file_licenses(files: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text") -> DataFrame:
    """Per file: its licence, the similarity of the wording, and where it comes from.

    ``basis`` is ``text`` for a match in the file itself, ``directory`` for a
    licence inherited from ``licensed_path``, ``unknown`` where the licence file
    there matches nothing, and ``none``. Ids should be unique;
    rows that repeat an id get the same licence.
    """
    speaks = F.coalesce(F.col(text_col).rlike(r"\S"), F.lit(False)).alias("speaks")
    telling = F.when(F.col(text_col).rlike(MENTION), F.col(text_col)).alias("text")
    # Texts are read once, here; paths may be costly to find and are needed by every later step.
    read = stored(files.select(F.col(id_col).alias("file"), F.col(path_col).alias("path"), speaks, telling), "licence-files")
    own = stored(match_licenses(read.where("text is not null").select("file", "path", "text")), "licence-matches")
    placed = read.drop("text").join(own, "file", "left")
    directories = (
        placed.where(F.col("speaks") & F.col("path").rlike(LICENCE_FILE))
        .groupBy(F.element_at(_ancestors("path"), 1).alias("directory"))
        .agg(F.min(F.struct((-F.coalesce("similarity", F.lit(0.0))).alias("minus"), "license")).alias("of"))
    )
    # One row per distinct parent directory instead of one per file.
    homes = placed.where("license is null and path is not null").select(F.element_at(_ancestors("path"), 1).alias("home")).distinct()
    above = homes.select("home", F.posexplode(_ancestors(F.concat("home", F.lit("/-")))).alias("up", "directory"))
    nearest = above.join(directories, "directory").groupBy("home").agg(F.min(F.struct("up", "directory", "of")).alias("near"))
    home = F.when(F.col("license").isNull(), F.element_at(_ancestors("path"), 1))
    joined = placed.withColumn("home", home).join(nearest, "home", "left")
    return joined.select(
        F.col("file").alias(id_col), "path", F.coalesce("license", "near.of.license").alias("license"),
        F.coalesce("similarity", F.when(F.col("near.of.license").isNotNull(), -F.col("near.of.minus"))).alias("similarity"),
        F.when(F.col("license").isNotNull(), "text").when(F.col("near.of.license").isNotNull(), "directory")
        .when(F.col("near").isNotNull(), "unknown").otherwise("none").alias("basis"),
        F.when(F.col("license").isNull(), F.col("near.directory")).alias("licensed_path"),
    )
