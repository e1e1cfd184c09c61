"""Find licence notices in texts by ordered signature rules.

A rule is a regular expression over the words of a text, with a keyword that
must occur before the expression is tried.  Texts without any keyword, nearly
all of them, are done after one search.  Where detections overlap, one that
lies inside another is dropped; of two over the same words the rule of the
higher rank stays.

All of it is built-in functions: expressions run inside the row, positions are
running sums over the places found, and texts themselves are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LicenseRule:
    """``phrase`` is an expression over words parted by single spaces, letters in either case.

    ``weight`` is how sure a detection makes us that the text is licensed so.
    ``lasting`` rules are reported even where they lie inside another detection.
    """

    label: str
    keyword: str
    phrase: str
    weight: float
    lasting: bool = False


#: Phrases that are always reported.
BASE_RULES = (
    LicenseRule("cc-by", "cc by", "cc by", 0.6, True),
    LicenseRule("gpl", "general public license", "general public license", 0.7, True),
    LicenseRule("reserved", "all rights reserved", "all rights reserved", 0.5, True),
)

#: Licence families: label, keyword, names, versions.
FAMILIES = (
    ("gpl", "general public license", "(?:gnu )?general public license", "1 2 3"),
    ("lgpl", "general public license", "(?:gnu )?(?:lesser|library) general public license", "2 2.1 3"),
    ("agpl", "general public license", "(?:gnu )?affero general public license", "1 3"),
    ("gfdl", "free documentation license", "(?:gnu )?free documentation license", "1.1 1.2 1.3"),
    ("apache", "apache", "apache (?:software )?license", "1.0 1.1 2.0"),
    ("mpl", "mozilla", "mozilla public license", "1.0 1.1 2.0"),
    ("epl", "eclipse", "eclipse public license", "1.0 2.0"),
    ("cddl", "common development", "common development and distribution license", "1.0 1.1"),
    ("artistic", "artistic", "artistic license", "1.0 2.0"),
    ("osl", "open software license", "open software license", "1.0 2.0 2.1 3.0"),
    ("eupl", "european union", "european union public license", "1.0 1.1 1.2"),
    ("afl", "academic free", "academic free license", "1.2 2.0 2.1 3.0"),
    ("ofl", "open font", "(?:sil )?open font license", "1.0 1.1"),
    ("bsl", "boost", "boost software license", "1.0"),
    ("zpl", "zope", "zope public license", "1.1 2.0 2.1"),
    ("php", "php license", "php license", "3.0 3.01"),
    ("python", "python software", "python software foundation license", "2"),
)

#: Licences without versions: label, keyword, expression.
PLAIN = (
    ("mit", "mit", "(?:the )?mit license"),
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "isc", "(?:the )?isc license"),
    ("isc", "permission to use copy modify", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    ("bsd", "bsd", "(?:the )?(?:(?:[234]|two|three|four) clause )?bsd license"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification"),
    ("zlib", "zlib", "(?:the )?zlib license"),
    ("zlib", "permission is granted to anyone", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "what the", "do what the f[a-z]+ you want to public license"),
    ("cc0", "cc0", "cc0(?: 1 0)?"),
    ("public-domain", "public domain", "(?:released|dedicated|placed) (?:in|in to|into|to) the public domain"),
    ("reserved", "all rights reserved", "copyright(?: c)?(?: \\d{4})+(?: [^ ]+){1,6} all rights reserved"),
    ("proprietary", "proprietary and confidential", "proprietary and confidential"),
    ("no-redistribution", "without", "may not be (?:copied|reproduced|redistributed) without (?:prior )?written (?:permission|consent)"),
)

#: What follows "SPDX-License-Identifier" for licences without versions: label, expression.
SPDX_PLAIN = (
    ("mit", "mit"),
    ("isc", "isc"),
    ("bsd", "(?:bsd [1-4] clause|0bsd)"),
    ("zlib", "zlib"),
    ("unlicense", "unlicense"),
    ("wtfpl", "wtfpl"),
    ("cc0", "cc0 1 0"),
)

COMMONS = tuple(product(("", "nc", "nd", "sa", "nc nd", "nc sa"), ("1.0", "2.0", "2.5", "3.0", "4.0")))
COMMONS_WORDS = {"nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s?(?: works)?", "sa": "share ?alike"}
PUBLISHED = "as published by the free software foundation(?: inc)? (?:either )?version"  # in file headers, before the version
GRANT = "(?:(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?)?"


def _words(version: str) -> str:
    return version.replace(".", " ")


def license_rules() -> tuple[LicenseRule, ...]:
    """All rules by rank: notices with a version, then those without, then bare phrases."""
    rules = []
    for label, keyword, name, versions in FAMILIES:
        for version in versions.split():
            rules.append(LicenseRule(f"{label}-{version}", keyword, f"{GRANT}{name} (?:version |v ?){_words(version)}(?: 0)? or (?:any later|later)(?: version)?", 0.95))
            rules.append(LicenseRule(f"{label}-{version}", keyword, f"{GRANT}{name} (?:version |v ?)?{_words(version)}", 0.95))
            if keyword == "general public license":
                rules.append(LicenseRule(f"{label}-{version}", keyword, f"{GRANT}{name} {PUBLISHED} {_words(version)}(?: of the license)?(?: or at your option any later version)?", 0.95))
            rules.append(LicenseRule(f"{label}-{version}", "spdx", f"spdx license identifier {label} {_words(version)}(?: only| or later)?", 1.0))
        rules.append(LicenseRule(label, keyword, f"{GRANT}{name}", 0.8))
    for parts, version in COMMONS:
        label = "-".join(["cc-by", *parts.split(), version])
        full = " ".join(["attribution", *(COMMONS_WORDS[p] for p in parts.split())])
        rules.append(LicenseRule(label, "cc by", f"{GRANT}{' '.join(['cc by', *parts.split()])} {_words(version)}", 0.95))
        rules.append(LicenseRule(label, "creative commons", f"{GRANT}creative commons {full} (?:international |unported |generic )?(?:license )?{_words(version)}", 0.95))
    for parts in dict.fromkeys(p for p, _ in COMMONS if p):
        rules.append(LicenseRule("-".join(["cc-by", *parts.split()]), "cc by", f"{GRANT}cc by {parts}", 0.8))
    rules += [LicenseRule(label, "spdx", f"spdx license identifier {name}", 1.0) for label, name in SPDX_PLAIN]
    rules += [LicenseRule(label, keyword, GRANT + phrase, 0.85) for label, keyword, phrase in PLAIN]
    return (*rules, *BASE_RULES)


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: tuple[LicenseRule, ...] | None = None) -> DataFrame:
    """(id, n_words, detections) for every row; a null text counts as empty.

    ``detections`` are structs (start, end, label, weight, lasting, inner) in
    order; start and end count words, the end is exclusive.  ``inner`` marks
    lasting detections that lie inside another.  Words are runs of letters and
    digits; every character beyond ASCII counts as a letter.  Repeated rows
    and null ids stay, each with its own answer.
    """
    rules = rules or license_rules()
    keywords = sorted({r.keyword for r in rules})
    table = F.array(*[F.struct(F.lit(k).alias("rank"), F.lit(f" {r.keyword} ").alias("keyword"), F.lit(f"(?i) {r.phrase}(?= )").alias("phrase")) for k, r in enumerate(rules)])
    text = F.concat(F.lit(" "), F.coalesce(F.col(text_column), F.lit("")), F.lit(" "))
    words = F.regexp_replace(text, "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+", " ")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), words.alias("words"))

    count = lambda part: F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))
    lower = F.lower("words")
    tried = F.filter(F.col("table"), lambda r: F.contains(F.col("lower"), r["keyword"]))
    # The text between matches and the matches themselves, in turns; each word is led by a space.
    found = F.transform(
        tried,
        lambda r: F.transform(
            F.arrays_zip(F.split("words", r["phrase"]).alias("gap"), F.regexp_extract_all("words", r["phrase"], F.lit(0)).alias("match")),
            lambda z, k: F.struct(r["rank"].alias("rank"), k.alias("k"), count(z["gap"]).alias("gap"), count(z["match"]).alias("width")),
        ),
    )
    hit = F.col("words").rlike(f"(?i) (?:{'|'.join(keywords)}) ")
    searched = (
        rows.withColumns({"hit": hit, "n_words": count(F.col("words")) - 1})
        .withColumns({"lower": F.when(F.col("hit"), lower), "table": F.when(F.col("hit"), table)})
        .select("row", "id", "n_words", F.explode_outer(F.filter(F.flatten(found), lambda f: f["width"].isNotNull())).alias("f"))
        .select("row", "id", "n_words", "f.*")
    )
    order = Window.partitionBy("row", "rank").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("width")).over(order)
    meta = F.array(*[F.struct(F.lit(r.label).alias("label"), F.lit(r.weight).alias("weight"), F.lit(r.lasting).alias("lasting")) for r in rules])
    placed = searched.repartition("row").withColumn("end", end).withColumn("start", F.col("end") - F.col("width")).withColumn("rule", F.get(meta, F.col("rank")))
    # In this order a detection lies inside an earlier one if any earlier one ends as late.
    before = Window.partitionBy("row").orderBy("start", F.desc("end"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    judged = placed.withColumn("inner", F.coalesce(F.max("end").over(before) >= F.col("end"), F.lit(False)))
    kept = F.when(F.col("rank").isNotNull() & (~F.col("inner") | F.col("rule.lasting")), F.struct("start", "end", "rule.label", "rule.weight", "rule.lasting", "inner"))
    return judged.groupBy("row").agg(F.first("id").alias(id_column), F.first("n_words").alias("n_words"), F.sort_array(F.collect_list(kept)).alias("detections")).drop("row")
