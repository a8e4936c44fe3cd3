"""License detection by ordered signature rules, as DataFrame expressions.

A few hundred regular expressions describe how licenses are named and what their texts typically say. Most texts name none, so one
keyword test gates them: only texts with a license word are matched against the rules at all, in
the plain text of their words. Detections then suppress each other: of two that overlap, the rule
with the higher priority wins, and a detection inside a longer or equal one of at least the same
priority is dropped. "GNU Lesser General Public License v2.1" is so reported as lgpl-2.1 alone,
although the rules for the GPL match inside it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm.common import free_name, read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters, digits and everything beyond ASCII; upper case is folded first where it matters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

DETECTIONS = "array<struct<first:int,end:int,priority:int,label:string>>"
# Control characters never stand in a word, so they can mark where a match starts and ends.
MATCH_START, MATCH_END = "\x01", "\x02"

# Phrases that are always reported, wherever their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@dataclass(frozen=True)
class Rule:
    """A label, the pattern of its name in lower-case words, and its priority (higher wins).

    Every match holds one of the ``keywords``; a text without them is not matched at all.
    """

    label: str
    pattern: str
    priority: int
    keywords: tuple[str, ...]


def _keywords(name: str) -> tuple[str, ...]:
    """The longest fixed part of each alternative of a name; groups, classes and optional signs are not fixed."""
    fixed = re.sub(r"\([^()]*\)[?*]?|\[[^]]*\]|.\?", "\0", name)
    return tuple(max(alternative.split("\0"), key=len) for alternative in fixed.split("|"))


# Versioned families: label, how the name reads, and the versions in use. Versions are optional
# words after the name, and a version makes the detection more specific.
_VERSION_LEAD = r"(?: v| version| license| licence| public| or| only|,)*"
_FAMILIES = [
    ("agpl", r"(?:gnu )?affero general public licen[sc]e|agpl", ["1.0", "3.0"], 60),
    ("lgpl", r"(?:gnu )?(?:lesser|library) general public licen[sc]e|lgpl", ["2.0", "2.1", "3.0"], 60),
    ("gfdl", r"(?:gnu )?free documentation licen[sc]e|gfdl", ["1.1", "1.2", "1.3"], 50),
    ("gpl", r"(?:gnu )?general public licen[sc]e|gnu gpl|gpl", ["1.0", "2.0", "3.0"], 40),
    ("apache", r"apache (?:software )?licen[sc]e|apache", ["1.0", "1.1", "2.0"], 40),
    ("mpl", r"mozilla public licen[sc]e|mpl", ["1.0", "1.1", "2.0"], 40),
    ("epl", r"eclipse public licen[sc]e|epl", ["1.0", "2.0"], 40),
    ("eupl", r"european union public licen[sc]e|eupl", ["1.0", "1.1", "1.2"], 40),
    ("cddl", r"common development and distribution licen[sc]e|cddl", ["1.0", "1.1"], 40),
    ("cpl", r"common public licen[sc]e", ["0.5", "1.0"], 40),
    ("osl", r"open software licen[sc]e", ["1.0", "1.1", "2.0", "2.1", "3.0"], 40),
    ("afl", r"academic free licen[sc]e", ["1.1", "1.2", "2.0", "2.1", "3.0"], 40),
    ("artistic", r"artistic licen[sc]e", ["1.0", "2.0"], 40),
    ("boost", r"boost software licen[sc]e", ["1.0"], 40),
    ("lppl", r"latex project public licen[sc]e", ["1.0", "1.1", "1.2", "1.3"], 40),
    ("ofl", r"(?:sil )?open font licen[sc]e", ["1.0", "1.1"], 40),
    ("python", r"python software foundation licen[sc]e|psf licen[sc]e", ["2"], 40),
    ("php", r"php licen[sc]e", ["3.0", "3.01"], 40),
    ("zpl", r"zope public licen[sc]e", ["1.1", "2.0", "2.1"], 40),
    ("odbl", r"open database licen[sc]e|odbl", ["1.0"], 40),
    ("apsl", r"apple public source licen[sc]e", ["1.0", "1.1", "1.2", "2.0"], 40),
    ("cecill", r"cecill", ["1.0", "1.1", "2.0", "2.1"], 40),
    ("rpl", r"reciprocal public licen[sc]e", ["1.1", "1.5"], 40),
    ("cern-ohl", r"cern open hardware licen[sc]e", ["1.1", "1.2", "2.0"], 40),
    ("ogl", r"open government licen[sc]e", ["1.0", "2.0", "3.0"], 40),
    ("sspl", r"server side public licen[sc]e|sspl", ["1.0"], 40),
    ("busl", r"business source licen[sc]e", ["1.0", "1.1"], 40),
    ("elastic", r"elastic licen[sc]e", ["1.0", "2.0"], 40),
    ("ecl", r"educational community licen[sc]e", ["1.0", "2.0"], 40),
    ("efl", r"eiffel forum licen[sc]e", ["1.0", "2.0"], 40),
    ("npl", r"netscape public licen[sc]e", ["1.0", "1.1"], 40),
    ("nposl", r"non profit open software licen[sc]e", ["3.0"], 60),
    ("sgi-b", r"sgi free software licen[sc]e b", ["1.0", "1.1", "2.0"], 40),
    ("upl", r"universal permissive licen[sc]e", ["1.0"], 40),
    ("openldap", r"openldap public licen[sc]e", ["1.1", "2.0", "2.7", "2.8"], 40),
    ("cpal", r"common public attribution licen[sc]e", ["1.0"], 40),
    ("polyform-noncommercial", r"polyform noncommercial licen[sc]e", ["1.0"], 40),
    ("zimbra", r"zimbra public licen[sc]e", ["1.3", "1.4"], 40),
    ("yahoo", r"yahoo public licen[sc]e", ["1.0", "1.1"], 40),
    ("mulan", r"mulan (?:permissive software licen[sc]e|psl)", ["1", "2"], 40),
]
# Names without versions.
_SINGLE = [
    ("mit", r"mit licen[sc]e|licen[sc]e mit", 40), ("mit", r"expat licen[sc]e", 40),
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy", 45),
    ("isc", r"isc licen[sc]e", 40), ("zlib", r"zlib licen[sc]e|zlib libpng licen[sc]e", 40),
    ("bsd-2-clause", r"(?:2|two) clause bsd|simplified bsd licen[sc]e|bsd 2 clause", 50),
    ("bsd-3-clause", r"(?:3|three) clause bsd|(?:new|modified|revised) bsd licen[sc]e|bsd 3 clause", 50),
    ("bsd-4-clause", r"(?:4|four) clause bsd|original bsd licen[sc]e|bsd 4 clause", 50),
    ("bsd", r"bsd (?:style )?licen[sc]e", 40),
    ("bsd", r"redistribution and use in source and binary forms with or without modification", 45),
    ("unlicense", r"the unlicense|released into the public domain", 40), ("wtfpl", r"wtfpl", 40),
    ("ms-pl", r"microsoft public licen[sc]e", 40), ("ms-rl", r"microsoft reciprocal licen[sc]e", 40),
    ("openssl", r"openssl licen[sc]e", 40), ("postgresql", r"postgresql licen[sc]e", 40),
    ("cc0", r"cc0(?: 1 0)?|creative commons zero", 50), ("public-domain", r"public domain dedication", 40),
    ("beerware", r"beerware licen[sc]e", 40), ("vim", r"vim licen[sc]e", 40),
    ("all-rights-reserved", r"all rights reserved", 20),
]
# Licenses that go by one name, and their labels. Either spelling of "license" counts.
NAMES = {
    "aladdin free public license": "aladdin", "amazon software license": "amazon", "apple mit license": "aml",
    "attribution assurance license": "aal", "bittorrent open source license": "bittorrent",
    "blue oak model license": "blueoak", "bsd zero clause license": "0bsd", "bzip2 license": "bzip2",
    "clear bsd license": "bsd-3-clause-clear", "cnri python license": "cnri-python", "commons clause license": "commons-clause",
    "community data license agreement": "cdla", "computer associates trusted open source license": "catosl",
    "condor public license": "condor", "confluent community license": "confluent", "cua office public license": "cua-opl",
    "curl license": "curl", "design science license": "dsl", "detection rule license": "drl", "ecos license": "ecos",
    "entessa public license": "entessa", "erlang public license": "erlpl", "eu datagrid software license": "eudatagrid",
    "fair license": "fair", "frameworx open license": "frameworx", "free art license": "lal", "freetype license": "ftl",
    "freetype project license": "ftl", "functional source license": "fsl", "german free software license": "d-fsl",
    "gust font license": "gust-font", "hippocratic license": "hippocratic", "ibm public license": "ipl",
    "imagemagick license": "imagemagick", "independent jpeg group license": "ijg", "info zip license": "info-zip",
    "intel open source license": "intel", "interbase public license": "interbase", "ipa font license": "ipa",
    "jasper license": "jasper", "json license": "json", "leptonica license": "leptonica", "libpng license": "libpng",
    "libtiff license": "libtiff", "llama 2 community license": "llama-2", "llama 3 community license": "llama-3",
    "lucent public license": "lpl", "miros license": "miros", "mit no attribution license": "mit-0",
    "motosoto open source license": "motosoto", "mpich2 license": "mpich2", "multics license": "multics",
    "naumen public license": "naumen", "ncsa open source license": "ncsa", "net snmp license": "net-snmp",
    "nethack general public license": "ngpl", "nokia open source license": "nokia", "ntp license": "ntp",
    "oclc research public license": "oclc", "open data commons attribution license": "odc-by",
    "open group test suite license": "ogtsl", "open publication license": "opubl", "openrail license": "openrail",
    "parity public license": "parity", "plexus classworlds license": "plexus", "polyform shield license": "polyform-shield",
    "polyform small business license": "polyform-small-business", "prosperity public license": "prosperity",
    "q public license": "qpl", "realnetworks public source license": "rpsl", "red hat ecos public license": "rhecos",
    "redis source available license": "rsal", "responsible ai license": "rail", "ricoh source code public license": "rscpl",
    "ruby license": "ruby", "scea shared source license": "scea", "simple public license": "simpl", "sleepycat license": "sleepycat",
    "standard ml of new jersey license": "smlnj", "sugarcrm public license": "sugarcrm",
    "sun industry standards source license": "sissl", "sun public license": "spl", "sybase open watcom public license": "watcom",
    "tcl tk license": "tcl", "timescale license": "timescale", "unicode license": "unicode", "vovida software license": "vsl",
    "w3c software and document license": "w3c", "w3c software notice and license": "w3c", "wxwindows library license": "wxwindows",
    "x11 license": "x11", "xfree86 license": "xfree86", "xinet license": "xinet", "xnet license": "xnet", "zend license": "zend",
}
# Sentences that license texts and notices typically hold, and the licenses that they prove.
SENTENCES = {
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation": "boost",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "redistributions of source code must retain the above copyright notice": "bsd",
    "redistributions in binary form must reproduce the above copyright notice": "bsd",
    "all advertising materials mentioning features or use of this software must display": "bsd-4-clause",
    "without even the implied warranty of merchantability or fitness for a particular purpose": "gnu",
    "this software is provided as is without any express or implied warranty in no event will the authors be held liable": "zlib",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis": "apache",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "has waived all copyright and related or neighboring rights": "cc0",
    "do what the fuck you want to public license": "wtfpl",
    "this license governs use of the accompanying software": "ms-pl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons": "cc",
    "everyone is permitted to copy and distribute verbatim copies of this license document": "gnu",
    "you may not use this file except in compliance with the license": "apache",
    "the software shall be used for good not evil and the above copyright notice": "json",
}

_CC_TERMS = {"by": "attribution", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s?(?: works)?", "sa": "share ?alike"}
_CC_KINDS = [("by",), ("by", "sa"), ("by", "nd"), ("by", "nc"), ("by", "nc", "sa"), ("by", "nc", "nd")]
_CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]


def _version_words(version: str) -> str:
    """The words of a version; a trailing .0 may be left out."""
    words = version.replace(".", " ")
    return words.removesuffix(" 0") + "(?: 0)?" if words.endswith(" 0") else words


def signature_rules() -> list[Rule]:
    """All rules, the general name of each family before its versions."""
    rules = [Rule(label, pattern, priority, _keywords(pattern)) for label, pattern, priority in _SINGLE]
    for names, priority in ((NAMES, 40), (SENTENCES, 25)):
        for name, label in names.items():
            pattern = re.sub(r"\blicense\b", "licen[sc]e", name)
            rules.append(Rule(label, pattern, priority, _keywords(pattern)))
    for label, name, versions, priority in _FAMILIES:
        rules.append(Rule(label, rf"(?:{name})", priority, _keywords(name)))
        rules += [Rule(f"{label}-{v}", rf"(?:{name}){_VERSION_LEAD} ?{_version_words(v)}", priority + 5, _keywords(name))
                  for v in versions]
    for terms in _CC_KINDS:
        label = "cc-" + "-".join(terms)
        short, long = " ".join(terms), " ".join(_CC_TERMS[t] for t in terms)
        keywords = _keywords(f"cc {short}|creative commons {long}")
        name = rf"(?:cc {short}|creative commons {long})"
        rules.append(Rule(label, name, 30 + 5 * len(terms), keywords))
        rules += [Rule(f"{label}-{v}", rf"{name}{_VERSION_LEAD}(?: international| unported)? ?{_version_words(v)}",
                       32 + 5 * len(terms), keywords) for v in _CC_VERSIONS]
    return rules


# A text without any of these words can match no rule.
KEYWORDS = (r"(?i)licen[sc]e|(?<![0-9a-z])(?:a?gpl|lgpl|gfdl|mpl|epl|eupl|cddl|odbl|cecill|wtfpl|cc0|bsd|mulan|sspl|apache|cc[^0-9a-z]+by)"
            r"|creative[^0-9a-z]+commons|rights[^0-9a-z]+reserved|public[^0-9a-z]+domain"
            r"|copyright|implied[^0-9a-z]+warranty|advertising[^0-9a-z]+materials|hereby[^0-9a-z]+granted|source[^0-9a-z]+and[^0-9a-z]+binary")


def _matches(words_text: Column, rules: list[Rule]) -> Column:
    """Detections of every rule in a text of single-spaced words, as (first word, end, priority, label).

    The rules are data, one constant array, so the plan stays small with hundreds of them. Each match
    is put between two marks, so its first and last word are found in one walk over the words,
    however often a rule matches.
    """
    table = F.from_json(F.lit(json.dumps([
        {"label": r.label, "pattern": rf"(?<= )({r.pattern})(?= )", "priority": r.priority, "keywords": r.keywords}
        for r in rules])), "array<struct<label:string,pattern:string,priority:int,keywords:array<string>>>")

    def located(rule: Column) -> Column:
        marked = F.regexp_replace(words_text, rule["pattern"], F.lit(f"{MATCH_START}$1{MATCH_END}"))
        words = F.split(F.trim(marked), " ")

        def places(has_mark: Callable[[Column], Column]) -> Column:
            return F.filter(F.transform(words, lambda w, i: F.when(has_mark(w), i)), lambda i: i.isNotNull())

        firsts, lasts = places(lambda w: w.startswith(MATCH_START)), places(lambda w: w.endswith(MATCH_END))
        return F.zip_with(firsts, lasts, lambda first, last: F.struct(
            first.alias("first"), (last + 1).alias("end"), rule["priority"].alias("priority"), rule["label"].alias("label")))

    possible = F.filter(table, lambda r: F.exists(r["keywords"], lambda k: F.contains(words_text, k)))
    return F.flatten(F.transform(F.filter(possible, lambda r: F.rlike(words_text, r["pattern"])), located))


def _suppressed(found: Column) -> Column:
    """The detections that no other one overrules.

    Only overlapping detections can overrule each other. In order of their first word they fall into
    runs that do not touch, and each run is settled on its own.
    """
    def beaten(own: Column, other: Column) -> Column:
        overlaps = (other["first"] < own["end"]) & (own["first"] < other["end"])
        inside = (other["first"] <= own["first"]) & (own["end"] <= other["end"])
        longer = (other["end"] - other["first"]) > (own["end"] - own["first"])
        return (overlaps & (other["priority"] > own["priority"])) | (
            inside & longer & (other["priority"] >= own["priority"]))

    def settled(run: Column) -> Column:
        return F.filter(run, lambda own: ~F.exists(run, lambda other: beaten(own, other)))

    def add(state: Column, own: Column) -> Column:
        apart = own["first"] >= state["end"]
        return F.struct(
            F.when(apart, F.concat(state["done"], settled(state["run"]))).otherwise(state["done"]).alias("done"),
            F.when(apart, F.array(own)).otherwise(F.concat(state["run"], F.array(own))).alias("run"),
            F.greatest(state["end"], own["end"]).alias("end"))

    none = F.array().cast(DETECTIONS)
    return F.aggregate(F.sort_array(found), F.struct(none.alias("done"), none.alias("run"), F.lit(0).alias("end")), add,
                       lambda state: F.concat(state["done"], settled(state["run"])))


def scan_licenses(docs: DataFrame, text: str = "text", rules: list[Rule] | None = None) -> tuple[DataFrame, str]:
    """Add one struct column with the licenses of each text; returns the frame and its name.

    Fields: ``n_words``; ``phrases``, the places of the fixed phrases as (first word, label);
    ``detections``, the surviving signature matches as (first, end, priority, label). A null text
    counts as empty. Texts without a license word get empty arrays without any further work.
    """
    out = free_name(docs.columns, "licenses")
    plain, named, found = (free_name([*docs.columns, out], n) for n in ("plain_words", "named", "found"))
    body = F.coalesce(F.col(text), F.lit(""))
    step = docs.withColumn(plain, F.when(body.rlike(KEYWORDS), F.concat(
        F.lit(" "), F.trim(F.regexp_replace(F.translate(body, UPPER, LOWER), NOT_WORD, " ")), F.lit(" "))))
    gated = F.col(plain).isNotNull()
    step = step.withColumns({
        named: F.when(gated, _matches(F.col(plain), [Rule(label, phrase, 0, (phrase,)) for phrase, label in PHRASES.items()])),
        found: F.when(gated, _matches(F.col(plain), rules or signature_rules()))})
    none = F.array().cast(DETECTIONS)
    return step.withColumn(out, F.struct(
        F.regexp_count(body, F.lit(WORD)).cast("long").alias("n_words"),
        F.transform(F.coalesce(F.col(named), none), lambda p: F.struct(p["first"], p["label"])).alias("phrases"),
        F.coalesce(_suppressed(F.col(found)), none).alias("detections"),
    )).drop(plain, named, found), out


def _score(licenses: Column) -> Column:
    """Confidence that a license is named: each detection counts by its priority, up to 1."""
    missed = F.aggregate(licenses["detections"], F.lit(1.0), lambda p, d: p * (1 - d["priority"] / F.lit(100.0)))
    return F.when(F.size(licenses["phrases"]) > 0, F.lit(1.0) - missed * 0.5).otherwise(F.lit(1.0) - missed)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names, where the fixed phrases stand, and a confidence."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scanned, name = scan_licenses(docs)
    found = F.col(name)
    firsts = F.transform(found["phrases"], lambda p: p["first"])
    base = F.transform(found["phrases"], lambda p: p["label"])
    own = F.transform(found["detections"], lambda d: d["label"])
    return scanned.select(
        "doc_id", found["n_words"].alias("n_words"), F.size(base).cast("long").alias("n_base"),
        F.array_min(firsts).cast("long").alias("first_word"), F.array_max(firsts).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_distinct(F.concat(base, own))), ",").alias("labels"),
        _score(found).alias("score"))
