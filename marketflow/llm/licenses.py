"""License scans with ordered signature rules.

Every license is known by the names it goes by, and many by sentences of their
own text or notice. Each name gives several rules, from the surest wording (an SPDX
tag) to a bare mention. A rule is tried only on
texts that hold its keyword, and of detections that lie within one another only
the longest stays, the surer rule winning between equals. All of it is SQL.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.spans import match_spans
from marketflow.sources.tables import table_path

# Phrases that always count, wherever their words stand side by side.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# label: (keyword, names as patterns over lower-case words, whether the name is
# clear without the word "license" beside it)
LICENSES = {
    "0bsd": ("0bsd", "0bsd", True),
    "afl": ("academic", "academic free license(?: version)?(?: [0-9]){0,2}", True),
    "agpl-3": ("affero", "(?:gnu )?affero general public license(?: version| v)? ?3?", True),
    "agpl-3-short": ("agpl", "agpl ?v? ?3?(?: 0)?", True),
    "apache-1.1": ("apache", "apache(?: software)? license(?: version)? 1 1", True),
    "apache-2": ("apache", "apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?(?! [0-9])", True),
    "apsl": ("apple", "apple public source license", True),
    "artistic": ("artistic", "artistic license(?: 2 0)?", True),
    "blueoak": ("blue oak", "blue oak model license", True),
    "bsd-2-clause": ("bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd)", True),
    "bsd-3-clause": ("bsd", "(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)", True),
    "bsd-4-clause": ("bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)", True),
    "bsd": ("bsd", "bsd", False),
    "bsl-1": ("boost", "boost software license", True),
    "busl": ("business", "business source license", True),
    "cc-by": ("cc by", "cc by [1-4] 0", True),
    "cc-by-long": ("creative", "creative commons attribution(?: [1-4] 0)?(?: international| unported)?", True),
    "cc-by-nc": ("cc by nc", "cc by nc(?: [1-4] 0)?", True),
    "cc-by-nc-long": ("creative", "creative commons attribution non ?commercial", True),
    "cc-by-nc-nd": ("cc by nc", "cc by nc nd", True),
    "cc-by-nc-sa": ("cc by nc", "cc by nc sa", True),
    "cc-by-nd": ("cc by nd", "cc by nd", True),
    "cc-by-sa": ("cc by sa", "cc by sa", True),
    "cc-by-sa-long": ("creative", "creative commons attribution share ?alike", True),
    "cc0": ("cc0", "cc0(?: 1 0)?(?: universal)?", True),
    "cddl": ("development and", "common development and distribution license", True),
    "cecill": ("cecill", "cecill(?: [abc])?", True),
    "cpl": ("common public", "common public license", True),
    "ecl": ("educational", "educational community license", True),
    "epl": ("eclipse", "eclipse public license(?: v)?(?: [12] 0)?", True),
    "eupl": ("european", "european union public licen[cs]e", True),
    "gfdl": ("documentation", "(?:gnu )?free documentation license", True),
    "gpl-2": ("general public", "(?:gnu )?general public license(?: version| v) ?2", True),
    "gpl-3": ("general public", "(?:gnu )?general public license(?: version| v) ?3", True),
    "gpl-2-short": ("gpl", "gpl ?v? ?2(?: 0)?", True),
    "gpl-3-short": ("gpl", "gpl ?v? ?3(?: 0)?", True),
    "gpl": ("general public", "(?:gnu )?general public license", True),
    "isc": ("isc", "isc", False),
    "lgpl-2.1": ("lesser", "(?:gnu )?lesser general public license(?: version| v) ?2 1", True),
    "lgpl-3": ("lesser", "(?:gnu )?lesser general public license(?: version| v) ?3", True),
    "lgpl": ("lgpl", "lgpl ?v? ?(?:2 1|3)?", True),
    "lppl": ("latex", "latex project public license", True),
    "mit": ("mit", "mit", False),
    "mit-0": ("mit no", "mit no attribution", True),
    "mpl-1.1": ("mozilla", "mozilla public license(?: version| v)? ?1 1", True),
    "mpl-2": ("mozilla", "mozilla public license(?: version| v)? ?2(?: 0)?", True),
    "ms-pl": ("microsoft", "microsoft public license", True),
    "ms-rl": ("microsoft", "microsoft reciprocal license", True),
    "mulan": ("mulan", "mulan (?:permissive software license|psl)", True),
    "ncsa": ("ncsa", "(?:university of illinois )?ncsa(?: open source)?", False),
    "odbl": ("database", "open (?:data commons open )?database license", True),
    "ofl": ("open font", "(?:sil )?open font license", True),
    "openssl": ("openssl", "openssl", False),
    "osl": ("open software", "open software license", True),
    "php": ("php", "php", False),
    "postgresql": ("postgresql", "postgresql", False),
    "psf": ("python", "python software foundation", False),
    "public-domain": ("public domain", "(?:in|into|to) the public domain", True),
    "ruby": ("ruby", "ruby", False),
    "sspl": ("server side", "server side public license", True),
    "unlicense": ("unlicense", "unlicense", True),
    "upl": ("universal", "universal permissive license", True),
    "vim": ("vim", "vim", False),
    "w3c": ("w3c", "w3c(?: software)?", False),
    "wtfpl": ("wtfpl", "wtfpl", True),
    "zlib": ("zlib", "zlib(?: libpng)?", False),
    "zpl": ("zope", "zope public license", True),
}
ALIASES = ("-short", "-long")
# What a name may do without, or may have in other words.
_CHOICE = re.compile(r"\(\?:[^()]*\)")

_ANY = "(?: [^ ]+){1,15}?"
_GNU = "under the terms of the gnu {}general public license as published by the free software foundation either version {}"
_ISC = "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
# (label, text that the sentence holds, sentence of a license or its notice as a pattern over lower-case words)
LICENSE_TEXTS = [
    ("0bsd", "hereby granted", _ISC),
    ("agpl-3", "free software foundation", _GNU.format("affero ", "3")),
    ("agpl-3", "free copyleft license", "the gnu affero general public license is a free copyleft license"),
    ("apache-1.1", "this product includes", "this product includes software developed by the apache software foundation"),
    ("apache-2", "in compliance with the", "apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("artistic", "package may be copied", "the intent of this document is to state the conditions under which a package may be copied"),
    ("beerware", "retain this notice", "as long as you retain this notice you can do whatever you want with this stuff"),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"
     "(?: provided that the following conditions are met)?"),
    ("bsd-3-clause", "neither the name", f"neither the names? of{_ANY} nor the names of (?:its|their|the) contributors may be used to endorse"
     "(?: or promote products)?"),
    ("bsd-4-clause", "all advertising materials", "all advertising materials mentioning features or use of this software must display"),
    ("bsl-1", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("busl", "non production use", "create derivative works redistribute and make non production use of the licensed work"),
    ("cc0", "neighboring rights", f"to the extent possible under law{_ANY} waived all copyright and related or neighboring rights"),
    ("epl", "accompanying materials", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("gpl", "designed to take away", "the licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl-2", "free software foundation", _GNU.format("", "2")),
    ("gpl-3", "free software foundation", _GNU.format("", "3")),
    ("gpl-3", "free copyleft license", "the gnu general public license is a free copyleft license"),
    ("isc", "hereby granted", _ISC + " provided that"),
    ("json", "for good not evil", "the software shall be used for good not evil"),
    ("lgpl-2.1", "free software foundation", _GNU.format("lesser ", "2 1")),
    ("lgpl-3", "free software foundation", _GNU.format("lesser ", "3")),
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"
     "(?: of this software and associated documentation files)?"),
    ("mpl-1.1", "contents of this file", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2", "source code form", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("ncsa", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal with the software"),
    ("ofl", "this font software", "this font software is licensed under the sil open font license"),
    ("openssl", "this product includes", "this product includes software developed by the openssl project"),
    ("php", "this product includes", "this product includes php software"),
    ("postgresql", "hereby granted", "permission to use copy modify and distribute this software and its documentation for any purpose "
     "without fee and without a written agreement is hereby granted"),
    ("public-domain", "disclaims copyright", "the author disclaims copyright to this source code"),
    ("sspl", "third parties as a service", "functionality of the program or a modified version available to third parties as a service"),
    ("unlicense", "unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("upl", "hereby granted", "subject to the condition set forth below permission is hereby granted to any person obtaining a copy"),
    ("w3c", "hereby granted", "with or without modification for any purpose and without fee or royalty is hereby granted"),
    ("zlib", "be held liable", "in no event will the authors be held liable for any damages arising from the use of this software"),
]
TEXT_SCORE = 0.98

# (wording around a name, text it cannot do without, score), surest first.
WORDINGS = [
    (r"spdx license identifier {}", "spdx", 1.0),
    *((rf"(?:licensed|released|distributed|published|available|provided) {link} (?:the )?"
       r"(?:terms of (?:the )?)?{}(?: licen[cs]e)?", f" {link} ", 0.95) for link in ("under", "subject to")),
    (r"(?:{} licen[cs]e|licen[cs]e {})", "licen", 0.8),
    (r"{}", "", 0.5),
]
RULES = "array<struct<keyword:string,rules:array<struct<label:string,wording:string,named:string,pattern:string,score:double>>>>"
DETECTED = "array<struct<label:string,start:bigint,end:bigint,score:double>>"


def signature_rules() -> list[tuple[str, str, str, str, str, float]]:
    """All rules, surest first: label, three texts that must occur (the name's
    keyword, one of the wording, one more of the name), pattern and score."""
    rules = []
    for wording, needs, score in WORDINGS:
        for label, (keyword, name, clear) in LICENSES.items():
            if clear or needs:
                for ending in ALIASES:
                    label = label.removesuffix(ending)
                named = "licen" if "licen" in _CHOICE.sub("", name) else ""
                rules.append((label, keyword, needs, named, rf"(?<![^\x20]){wording.replace('{}', f'(?:{name})')}(?![^\x20])", score))
    texts = [(label, keyword, "", "", rf"(?<![^\x20]){text}(?![^\x20])", TEXT_SCORE) for label, keyword, text in LICENSE_TEXTS]
    return sorted(rules + texts, key=lambda rule: -rule[-1])


def plain_words(text: Column) -> Column:
    """The text's words in lower case with one space between them; a word is a
    run of ASCII letters, digits and non-ASCII characters. Null gives ''."""
    return F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))),
                                    r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "), F.lit(" "))


def _word_at(words: Column, start: Column) -> Column:
    before = F.substring(words, F.lit(1), start.cast("int"))
    return F.length(before).cast("long") - F.length(F.replace(before, F.lit(" "), F.lit("")))


def _none() -> Column:
    return F.array().cast(DETECTED)


def base_places(words: Column) -> Column:
    """Every place of a base phrase: its label and first word's number."""
    found = [F.when(F.contains(words, F.lit(phrase)), F.transform(
        match_spans(words, rf"(?<![^\x20]){phrase}(?![^\x20])"),
        lambda x: F.struct(F.lit(label).alias("label"), _word_at(words, x["start"]).alias("word"))))
        for phrase, label in BASE_PHRASES.items()]
    none = F.array().cast("array<struct<label:string,word:bigint>>")
    return F.concat(*(F.coalesce(x, none) for x in found))


def detect(words: Column) -> Column:
    """Detections by the signature rules: label, start, end (characters of the
    plain words) and score, without those inside a longer or surer one."""
    names, by_keyword = ("label", "wording", "named", "pattern", "score"), {}
    for label, keyword, *rest in signature_rules():
        by_keyword.setdefault(keyword, []).append(dict(zip(names, (label, *rest))))
    groups = F.from_json(F.lit(json.dumps([{"keyword": k, "rules": v} for k, v in by_keyword.items()])), RULES)
    # Most texts hold no keyword at all, so their rules are not even looked at.
    held = F.flatten(F.transform(F.filter(groups, lambda group: F.contains(words, group["keyword"])), lambda group: group["rules"]))
    tried = F.filter(held, lambda rule: F.contains(words, rule["wording"]) & F.contains(words, rule["named"]))
    found = F.flatten(F.transform(tried, lambda rule: F.transform(match_spans(words, rule["pattern"]), lambda x: F.struct(
        rule["label"].alias("label"), x["start"].alias("start"), x["end"].alias("end"), rule["score"].alias("score")))))
    return _outermost(found.cast(DETECTED))


def _outermost(found: Column) -> Column:
    """One pass over detections by start, the longest and surest first: one that
    ends no later than the furthest end so far lies within another."""
    order = F.array_sort(F.transform(found, lambda x: F.struct(
        x["start"].alias("start"), (-x["end"]).alias("back"), (-x["score"]).alias("doubt"), x["label"].alias("label"))))
    return F.aggregate(order, _none(), lambda kept, x: F.when(
        (F.size(kept) > 0) & (F.element_at(kept, F.when(F.size(kept) > 0, -1).otherwise(1))["end"] >= -x["back"]),
        kept).otherwise(F.concat(kept, F.array(F.struct(x["label"].alias("label"), x["start"].alias("start"),
                                                         (-x["back"]).alias("end"), (-x["doubt"]).alias("score"))))))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``base`` (label and word number of every base phrase) and
    ``detected`` (label, start, end, score of every rule that holds)."""
    return (docs.withColumn("_words", plain_words(F.col(text)))
            .withColumns({
                "n_words": F.when(F.col("_words") == "", 0).otherwise(
                    F.length("_words") - F.length(F.replace("_words", F.lit(" "), F.lit(""))) + 1).cast("long"),
                "base": base_places(F.col("_words")), "detected": detect(F.col("_words"))})
            .drop("_words"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licenses that every document names, and where."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    labels = lambda found: F.transform(found, lambda x: x["label"])
    listed = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    places = F.transform("base", lambda x: x["word"])
    return scan_licenses(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        listed(labels("base")).alias("base_labels"),
        listed(F.concat(labels("base"), labels("detected"))).alias("labels"),
        F.greatest(F.when(F.size("base") > 0, 0.9).otherwise(0.0), F.coalesce(F.array_max(F.transform(
            "detected", lambda x: x["score"])), F.lit(0.0))).alias("score"))
