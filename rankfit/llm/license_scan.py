"""Licences named or quoted in texts, found by ordered signature rules.

A text is read as a row of words, lower-cased, with everything else taken out.  Rules are
regular expressions over that row, each with a label, a priority and a keyword.  A text that
has none of the words that every rule needs one of (`GATE`) is not looked at further, and of
the rules only those whose keyword occurs are tried.  A place that lies within a place of a better rule is
dropped: "gnu lesser general public license" is one finding, not three.  Base rules name a
phrase and are always reported.

Everything is built from column functions, row by row, so nothing is shuffled.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# What is done under a licence.
GIVEN = ["licensed", "released", "distributed", "published", "available", "redistributed"]

# Phrases that are reported wherever they stand, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Licences: label, keyword, and how the name is written (a regular expression over words).
NAMES = [
    ("mit", "mit", "mit(?: x11)?"),
    ("apache", "apache", "apache(?: software)?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache-2.0", "apache", "apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("gpl", "general public", "(?:gnu )?general public"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl(?: version| v)? ?v?2(?: 0)?"),
    ("gpl-2.0", "general public", "(?:gnu )?general public license(?: version| v)? v?2(?: 0)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl(?: version| v)? ?v?3(?: 0)?"),
    ("gpl-3.0", "general public", "(?:gnu )?general public license(?: version| v)? v?3(?: 0)?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?: version| v)? ?v?[23]?(?: [01])?"),
    ("lgpl", "general public", "(?:gnu )?(?:lesser|library) general public"),
    ("agpl", "agpl", "(?:gnu )?agpl(?: version| v)? ?v?3?(?: 0)?"),
    ("agpl", "affero", "(?:gnu )?affero general public"),
    ("gfdl", "free documentation", "(?:gnu )?free documentation"),
    ("bsd", "bsd", "bsd"),
    ("bsd-2-clause", "bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd)"),
    ("bsd-3-clause", "bsd", "(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)"),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("0bsd", "bsd", "(?:0bsd|zero clause bsd|bsd zero clause)"),
    ("isc", "isc", "isc"),
    ("mpl", "mozilla", "mozilla public"),
    ("mpl", "mpl", "mpl(?: version| v)?(?: [12] [01])?"),
    ("epl", "eclipse", "eclipse public"),
    ("epl", "epl", "epl(?: version| v)?(?: [12] 0)?"),
    ("cddl", "cddl", "cddl(?: [0-9] [0-9])?"),
    ("cddl", "common development", "common development and distribution"),
    ("cpl", "common public", "common public"),
    ("ms-pl", "microsoft", "microsoft public"),
    ("ms-rl", "microsoft", "microsoft reciprocal"),
    ("artistic", "artistic", "artistic"),
    ("python", "python", "python(?: software foundation)?"),
    ("php", "php", "php"),
    ("ruby", "ruby", "ruby"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("boost", "boost", "boost(?: software)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("ofl", "open font", "(?:sil )?open font"),
    ("eupl", "eupl", "eupl"),
    ("eupl", "european union public", "european union public"),
    ("osl", "open software", "open software"),
    ("afl", "academic free", "academic free"),
    ("odbl", "open database", "open database"),
    ("odc-by", "open data commons", "open data commons attribution"),
    ("sspl", "server side public", "server side public"),
    ("busl", "business source", "business source"),
    ("elastic", "elastic", "elastic"),
    ("openssl", "openssl", "openssl"),
    ("postgresql", "postgresql", "postgresql"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)?"),
    ("cc0", "cc0", "cc0(?: 1 0)?"),
    ("cc-by", "cc by", "cc by(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by sa", "cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by nd", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by nc", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by nc sa", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by nc nd", "cc by nc nd(?: [1-4] [05])?"),
    ("creative-commons", "creative commons", "creative commons(?: attribution)?(?: (?:non ?commercial|no ?deriv\\w+|share ?alike))*(?: [1-4] [05])?"),
]
# How a name becomes a statement: priority (lower is better), strength, and the pattern.
FORMS = [
    (10, 1.0, "spdx license identifier {}"),
    (20, 1.0, f"(?:{'|'.join(GIVEN)}) under(?: the)?(?: terms of)?(?: the)? {{}}(?: licen[sc]e)?"),
    (30, 0.9, "(?:subject to|governed by|covered by|see)(?: the)?(?: terms of)?(?: the)? {} licen[sc]e"),
    (40, 0.8, "{} licen[sc]e(?: agreement)?"),
    (50, 0.7, "licen[sc]e {}"),
]
# Names that are ordinary words too. They need the word "license" behind them, and a verb before or a version after it.
ORDINARY = frozenset(("artistic", "python", "php", "ruby", "elastic", "boost"))
ORDINARY_FORMS = [
    FORMS[0],
    (20, 1.0, f"(?:{'|'.join(GIVEN)}) under(?: the)?(?: terms of)?(?: the)? {{}} licen[sc]e"),
    FORMS[2],
    (40, 0.8, "{} licen[sc]e(?: version| v)? ?v?[0-9]+(?: [0-9]+)?"),
]
# What makes the word before it another thing than a licence to use a work.
NOT_BEFORE = "(?! (?:plate|plates|holder|holders|number|numbers|fee|fees|exam|exams)(?![^ ]))"
# Sentences of licence texts and notices that name no licence: label, keyword, priority, strength, pattern.
SENTENCES = [
    ("mit", "hereby granted", 5, 1.0, "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use", 5, 1.0, "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution", 5, 1.0, "redistribution and use in source and binary forms with or without modification are permitted"),
    ("unlicense", "public domain", 5, 1.0, "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "do what the", 5, 1.0, "you just do what the \\w+ you want to"),
    ("public-domain", "public domain", 60, 0.7, "(?:in|into|to) the public domain"),
    ("proprietary", "all rights reserved", 70, 0.5, "all rights reserved"),
    ("proprietary", "proprietary", 70, 0.6, "proprietary and confidential"),
    ("no-warranty", "warranty", 80, 0.3, "(?:without|no) warranty"),
    ("copyright-notice", "copyright", 90, 0.3, "copyright(?: c)? (?:19|20)[0-9][0-9]"),
]
# Every place of a rule has one of these in it.
GATE = ["licen", *(f"{given} under" for given in GIVEN), *dict.fromkeys(keyword for _, keyword, *_ in SENTENCES)]
_RULE = "array<struct<label:string,keyword:string,priority:int,strength:double,pattern:string,base:boolean>>"


def rules() -> list[dict]:
    """All rules: base phrases, licence sentences, and every name in every form."""
    found = [(label, phrase, 0, 1.0, phrase, True) for phrase, label in BASE_PHRASES.items()]
    found += [(*sentence, False) for sentence in SENTENCES]
    for label, key, name in NAMES:
        forms = ORDINARY_FORMS if label in ORDINARY else FORMS
        found += [(label, key, rank, strength, form.format(name), False) for rank, strength, form in forms]
    names = ("label", "keyword", "priority", "strength", "pattern", "base")
    return [dict(zip(names, r)) | {"pattern": f"(?<![^ ])(?:{r[4]})(?![^ ]){'' if r[5] else NOT_BEFORE}"} for r in found]


def word_row(text: Column | str) -> Column:
    """The words of a text, A-Z lower-cased, with single spaces between; NULL counts as empty."""
    text = F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit(""))
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.trim(F.regexp_replace(lowered, WORD_GAP, " "))


def _words_in(row: Column) -> Column:
    """Spaces in a piece of a word row: how many words end in it."""
    return F.length(row) - F.length(F.replace(row, F.lit(" "), F.lit("")))


def _places(row: Column, rule: Column) -> Column:
    """Every place of a rule in a word row: start and end in characters, and the first word's number."""
    between = F.split(row, rule["pattern"], -1)
    hits = F.regexp_extract_all(row, rule["pattern"], F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("word"), F.array().cast("array<struct<start:int,stop:int,word:int>>").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begins = state["at"] + F.length(pair["0"])
        word = state["word"] + _words_in(pair["0"])
        found = F.struct(begins.alias("start"), (begins + F.length(pair["1"])).alias("stop"), word.alias("word"))
        return F.struct(
            (begins + F.length(pair["1"])).alias("at"),
            (word + _words_in(pair["1"])).alias("word"),
            F.concat(state["found"], F.array(found)).alias("found"),
        )

    pairs = F.arrays_zip(F.slice(between, 1, F.size(hits)).alias("0"), hits.alias("1"))
    places = F.aggregate(pairs, start, step, lambda s: s["found"])
    return F.transform(
        places,
        lambda p: F.struct(
            rule["label"].alias("label"), rule["priority"].alias("priority"), rule["strength"].alias("strength"),
            rule["base"].alias("base"), p["start"].alias("start"), p["stop"].alias("stop"), p["word"].alias("word"),
        ),
    )


_FINDING = "array<struct<label:string,priority:int,strength:double,base:boolean,start:int,stop:int,word:int>>"


def rule_places(row: Column) -> Column:
    """Every place of every rule in a word row (see `word_row`), in the order of the rules."""
    all_rules = F.from_json(F.lit(json.dumps(rules())), _RULE)
    tried = F.filter(all_rules, lambda r: F.contains(row, r["keyword"]))
    gate = F.lit(False)
    for word in GATE:
        gate = gate | F.contains(row, F.lit(word))
    every = F.flatten(F.transform(tried, lambda r: _places(row, r)))
    return F.when(gate, every).otherwise(F.array().cast(_FINDING))


def without_contained(places: Column) -> Column:
    """The places that stay: base ones, and those that do not lie within a longer or better one."""

    def beaten(own: Column, other: Column) -> Column:
        within = (other["start"] <= own["start"]) & (other["stop"] >= own["stop"])
        longer = other["stop"] - other["start"] > own["stop"] - own["start"]
        return within & (longer | (other["priority"] < own["priority"]))

    return F.filter(places, lambda own: own["base"] | ~F.exists(places, lambda other: beaten(own, other)))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, findings, labels, base_labels, score)`` for every row of ``docs``.

    ``labels`` are those of all findings, distinct, sorted and comma-joined; ``base_labels``
    only those of the base phrases.  ``score`` is the strength of the strongest finding, 0
    without one.  NULL and empty texts have no words and no findings.
    """
    rows = docs.select("doc_id", word_row("text").alias("row"))
    found = rows.select(
        "doc_id",
        F.when(F.col("row") == "", 0).otherwise(_words_in(F.col("row")) + 1).cast("long").alias("n_words"),
        rule_places(F.col("row")).alias("places"),
    ).select("doc_id", "n_words", without_contained(F.col("places")).alias("findings"))
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda f: f["label"]))), ",")
    return found.select(
        "*",
        joined(F.col("findings")).alias("labels"),
        joined(F.filter("findings", lambda f: f["base"])).alias("base_labels"),
        F.coalesce(F.array_max(F.transform("findings", lambda f: f["strength"])), F.lit(0.0)).alias("score"),
    )
