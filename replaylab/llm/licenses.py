"""Finding license notices in texts by ordered signature rules, in Spark expressions alone.

A rule is a regular expression with an opening and a word that stand in every
match of it: only texts that have both run the expression. A detection that lies within the place of one
with a higher priority, or within a longer one of the same priority, is
dropped, so that "GNU Lesser General Public License" is not also a plain GPL.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Signs that separate words once A-Z are lower-cased, and those that make them up.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

# Phrases whose words must stand one after another, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Label, a word or part of one that every such name has, and how the license is named in running text.
LICENSES = [
    ("0bsd", "bsd", r"(?:bsd zero clause|zero-clause bsd|0bsd)"),
    ("afl", "academic", r"academic free"),
    ("agpl", "affero", r"(?:gnu )?affero general public"),
    ("apache", "apache", r"apache(?: software)?"),
    ("apsl", "apple", r"apple public source"),
    ("artistic", "artistic", r"(?:perl )?artistic"),
    ("beerware", "beer", r"beer-?ware"),
    ("bsd", "bsd", r"(?:(?:new|modified|simplified|revised|original|[234]-clause) )?bsd(?: [234]-clause)?"),
    ("bsl", "boost", r"boost software"),
    ("busl", "business", r"business source"),
    ("cc-by", "attribution", r"creative commons attribution"),
    ("cc-by-nc", "noncommercial", r"creative commons attribution-noncommercial"),
    ("cc-by-nc-nd", "noderiv", r"creative commons attribution-noncommercial-noderiv(?:ative)?s"),
    ("cc-by-nc-sa", "sharealike", r"creative commons attribution-noncommercial-sharealike"),
    ("cc-by-nd", "noderiv", r"creative commons attribution-noderiv(?:ative)?s"),
    ("cc-by-sa", "sharealike", r"creative commons attribution-sharealike"),
    ("cc0", "cc0", r"cc0"),
    ("cc0", "zero", r"creative commons zero"),
    ("cddl", "development", r"common development and distribution"),
    ("cecill", "cecill", r"cecill"),
    ("cpal", "attribution", r"common public attribution"),
    ("cpl", "common", r"common public"),
    ("ecl", "educational", r"educational community"),
    ("epl", "eclipse", r"eclipse public"),
    ("eupl", "european", r"european union public"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation"),
    ("gpl", "general", r"(?:gnu )?general public"),
    ("hpnd", "historical", r"historical permission notice and disclaimer"),
    ("ipl", "ibm", r"ibm public"),
    ("isc", "isc", r"isc"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public"),
    ("lgpl", "library", r"(?:gnu )?library general public"),
    ("lppl", "latex", r"latex project public"),
    ("mit", "mit", r"mit"),
    ("mit", "expat", r"expat"),
    ("mpl", "mozilla", r"mozilla public"),
    ("ms-pl", "microsoft", r"microsoft public"),
    ("ms-rl", "reciprocal", r"microsoft reciprocal"),
    ("mulan", "mulan", r"mulan (?:psl|permissive software)"),
    ("ncsa", "ncsa", r"(?:university of illinois/)?ncsa open source"),
    ("odbl", "database", r"open database"),
    ("odc-by", "commons", r"open data commons attribution"),
    ("ofl", "font", r"(?:sil )?open font"),
    ("openssl", "openssl", r"openssl"),
    ("osl", "software", r"open software"),
    ("php", "php", r"php"),
    ("postgresql", "postgresql", r"postgresql"),
    ("psf", "python", r"python software foundation"),
    ("qpl", "public", r"q public"),
    ("ruby", "ruby", r"ruby"),
    ("sspl", "server", r"server side public"),
    ("unlicense", "unlicense", r"unlicense"),
    ("upl", "universal", r"universal permissive"),
    ("vim", "vim", r"vim"),
    ("w3c", "w3c", r"w3c software(?: notice and)?"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("wtfpl", "what", r"do what the fuck you want to public"),
    ("zlib", "zlib", r"zlib(?:/libpng)?"),
    ("zpl", "zope", r"zope public"),
]
# Openings: what every match of a rule contains, as a word or an expression.
UNDER = r"(?:licen[sc]ed|released|distributed|available|published|provided)\s+under\s"
CC_BY = f"cc{GAP}+by"
# How names stand in notices: the opening, the way, its priority and certainty.
WAYS = [
    (UNDER, rf"\b{UNDER}+(?:the\s+)?(?:terms\s+of\s+)?(?:the\s+)?{{}}\b(?:\s+licen[sc]e)?", 3, 0.95),
    ("licen", r"\bsubject\s+to\s+(?:the\s+)?(?:terms\s+of\s+)?(?:the\s+)?{}\s+licen[sc]e\b", 3, 0.9),
    ("licen", r"\b{}\s+licen[sc]e,?\s+v(?:ersion|\.)?\s*\d+(?:\.\d+)*", 2, 0.9),
    ("licen", r"\b{}\s+licen[sc]e\b", 2, 0.8),
]
# Notices that follow no common form: label, opening, expression, priority and certainty.
OWN_FORMS = [
    ("all-rights-reserved", "reserved", r"\ball\s+rights\s+reserved\b", 1, 0.5),
    ("apache", "licen", r"apache\.org/licenses/license-\d\.\d", 3, 0.95),
    ("bsd", "redistribution", r"redistribution\s+and\s+use\s+in\s+source\s+and\s+binary\s+forms", 2, 0.9),
    ("cc-by", CC_BY, r"\bcc\s+by\b(?!-)(?:\s+\d\.\d)?", 2, 0.85),
    ("cc-by-nc", CC_BY, r"\bcc\s+by-nc\b(?!-)(?:\s+\d\.\d)?", 3, 0.9),
    ("cc-by-nc-nd", CC_BY, r"\bcc\s+by-nc-nd\b(?:\s+\d\.\d)?", 3, 0.9),
    ("cc-by-nc-sa", CC_BY, r"\bcc\s+by-nc-sa\b(?:\s+\d\.\d)?", 3, 0.9),
    ("cc-by-nd", CC_BY, r"\bcc\s+by-nd\b(?:\s+\d\.\d)?", 3, 0.9),
    ("cc-by-sa", CC_BY, r"\bcc\s+by-sa\b(?:\s+\d\.\d)?", 3, 0.9),
    ("gpl", "licen", r"gnu\.org/licenses/gpl", 3, 0.95),
    ("isc", "permission", r"permission\s+to\s+use,\s+copy,\s+modify,\s+and(?:/or)?\s+distribute", 2, 0.85),
    ("mit", "permission", r"permission\s+is\s+hereby\s+granted,\s+free\s+of\s+charge", 2, 0.9),
    ("public-domain", "domain", r"\b(?:in|into|to)\s+the\s+public\s+domain\b", 1, 0.6),
]

RULE_TYPE = "array<struct<word:string,rules:array<struct<label:string,regex:string,priority:int,certainty:double>>>>"
NOTICE_TYPE = "struct<label:string,start:int,end:int,priority:int,certainty:double>"
TOP_PRIORITY = 4
BLOCK_ITEMS = 50


def signature_rules() -> dict[str, dict[str, list[dict]]]:
    """All rules by opening and word: label, regular expression, priority and certainty."""
    forms = [(opening, word, label, way.format("(?:" + name.replace(" ", r"\s+") + ")"), priority, certainty)
             for label, word, name in LICENSES for opening, way, priority, certainty in WAYS]
    tags = [("licen", "spdx", label, rf"spdx-license-identifier:\s*{label}\b(?:-[\d.]+)?", 4, 1.0) for label in sorted({x[0] for x in LICENSES})]
    own = [(opening, "", label, *rest) for label, opening, *rest in OWN_FORMS]
    rules: dict[str, dict[str, list[dict]]] = {}
    for opening, word, *rule in [*forms, *tags, *own]:
        rules.setdefault(opening, {}).setdefault(word, []).append(dict(zip(("label", "regex", "priority", "certainty"), rule)))
    return rules


def _has(text: Column, opening: str) -> Column:
    return F.contains(text, F.lit(opening)) if opening.isalpha() else text.rlike(opening)


def phrase_regex(phrase: str) -> str:
    return rf"(?<!{WORD})" + f"{GAP}+".join(phrase.split()) + rf"(?!{WORD})"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running(items: Column, start: Column, step: Callable[[Column, Column], Column],
            result: Callable[[Column, Column], Column], kind: str) -> Column:
    """``result(state, item)`` for every item, where ``step(state, item)`` gives the next state.

    ``kind`` is the type of a result. Every step copies the results gathered so
    far, so items are taken in short blocks: first the state before each block
    is found, then the results within each.
    """
    def gather(values: Column, begin: Column, move: Callable[[Column, Column], Column],
               keep: Callable[[Column, Column], Column], found: Column) -> Column:
        return F.aggregate(values, F.struct(begin.alias("state"), found.alias("found")), lambda done, x: F.struct(
            move(done["state"], x).alias("state"), F.concat(done["found"], F.array(keep(done["state"], x))).alias("found")), lambda done: done["found"])

    none, no_states = F.array().cast(f"array<{kind}>"), F.slice(F.array(start), 1, 0)
    cut = lambda xs: F.transform(F.sequence(F.lit(0), F.size(xs), F.lit(BLOCK_ITEMS)), lambda i: F.slice(xs, i + 1, BLOCK_ITEMS))
    states = lambda blocks: gather(blocks, start, lambda state, block: F.aggregate(block, state, step), lambda state, block: state, no_states)
    return _bound(items, lambda xs: _bound(cut(xs), lambda blocks: F.flatten(F.zip_with(
        blocks, states(blocks), lambda block, state: gather(block, state, step, result, none)))))


def places(text: Column, regex: Column) -> Column:
    """Start and end of every match of ``regex`` in ``text``, in characters from 0."""
    found = F.regexp_extract_all(text, regex, F.lit(0))
    # Before each match stands the piece of text of the same number; the last piece has no match.
    parts = F.zip_with(found, F.split(text, regex, -1), lambda match, before: F.struct(
        F.length(before).alias("before"), F.length(match).alias("size")))
    matches = F.filter(parts, lambda x: x["size"].isNotNull())
    return running(matches, F.lit(0), lambda at, x: at + x["before"] + x["size"], lambda at, x: F.struct(
        (at + x["before"]).alias("start"), (at + x["before"] + x["size"]).alias("end")), "struct<start:int,end:int>")


def uncovered(notices: Column) -> Column:
    """The notices that lie within none of a higher priority and within no longer one of the same, by place."""
    in_order = F.array_sort(F.transform(notices, lambda x: F.struct(
        x["start"].alias("start"), (-x["end"]).alias("back"), (-x["priority"]).alias("rank"), x.alias("notice"))))
    # Per priority, the notice so far that reaches furthest; of several, the one that starts first.
    reach = F.array_repeat(F.struct(F.lit(-1).alias("start"), F.lit(-1).alias("end")), TOP_PRIORITY)

    def step(reached: Column, x: Column) -> Column:
        own = x["notice"]
        return F.transform(reached, lambda far, i: F.when((i + 1 == own["priority"]) & (own["end"] > far["end"]), F.struct(
            own["start"].alias("start"), own["end"].alias("end"))).otherwise(far))

    def judged(reached: Column, x: Column) -> Column:
        own = x["notice"]
        same = lambda far: (far["start"] == own["start"]) & (far["end"] == own["end"])
        covers = F.transform(reached, lambda far, i: (far["end"] >= own["end"]) & (
            (i + 1 > own["priority"]) | ((i + 1 == own["priority"]) & ~same(far))))
        return F.struct(F.array_contains(covers, True).alias("covered"), own.alias("notice"))

    found = running(in_order, reach, step, judged, f"struct<covered:boolean,notice:{NOTICE_TYPE}>")
    return F.transform(F.filter(found, lambda x: ~x["covered"]), lambda x: x["notice"])


def _labelled(found: Column, label: str) -> Column:
    return F.transform(found, lambda x: F.struct(F.lit(label).alias("label"), x["start"].alias("start"), x["end"].alias("end")))


def word_count(text: Column) -> Column:
    """Words of a text, which are the same before and after lower-casing."""
    apart = F.split(F.concat(F.lit(" "), text, F.lit(" ")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", -1)
    return (F.size(apart) - 2).cast("bigint")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License notices of every whole text.

    Adds ``n_words``; ``phrases`` (label, start and end of every place of a
    known phrase); ``notices`` (label, start, end, priority and certainty of
    the detections that no other one covers), and ``lowered``, the text those
    places refer to (null if it has no notice). A null text counts as empty.
    Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    # Lower-casing letters beyond A-Z too changes no word boundary and makes none of the phrases.
    rows = docs.withColumns({"n_words": word_count(text), "lowered": F.lower(text)})
    signatures = signature_rules()
    # The phrases have an opening too, so most texts are passed over by a few plain searches.
    rows = rows.withColumn("lowered", F.when(reduce(or_, [_has(F.col("lowered"), x) for x in signatures]), F.col("lowered")))
    phrases = F.flatten(F.array(*[_labelled(places(F.col("lowered"), F.lit(phrase_regex(phrase))), label)
                                  for phrase, label in PHRASES.items()]))

    def tried(opening: str) -> Column:
        by_word = F.from_json(F.lit(json.dumps([{"word": word, "rules": rules} for word, rules in signatures[opening].items()])), RULE_TYPE)
        found = F.filter(by_word, lambda x: F.contains(F.col("lowered"), x["word"]))
        return F.when(_has(F.col("lowered"), opening), F.flatten(F.transform(found, lambda x: x["rules"]))).otherwise(F.array())

    notices = F.flatten(F.transform(F.concat(*map(tried, signatures)), lambda rule: F.transform(places(F.col("lowered"), rule["regex"]), lambda x: F.struct(
        rule["label"].alias("label"), x["start"].alias("start"), x["end"].alias("end"),
        rule["priority"].alias("priority"), rule["certainty"].alias("certainty")))))

    found = rows.withColumns({"phrases": F.when(F.col("lowered").isNotNull(), phrases), "notices": F.when(F.col("lowered").isNotNull(), notices)})
    return found.withColumn("notices", uncovered(F.col("notices")))


def license_summary(docs: DataFrame) -> DataFrame:
    """One row per text: its words, phrase places and labels, as plain columns."""
    found = scan_licenses(docs.select("doc_id", "text"))
    starts = F.transform("phrases", lambda x: x["start"])
    word_at = lambda at: word_count(F.substring(F.col("lowered"), F.lit(1), at))
    base = F.transform("phrases", lambda x: x["label"])
    joined = lambda labels: F.coalesce(F.array_join(F.array_sort(F.array_distinct(labels)), ","), F.lit(""))
    return found.select(
        "doc_id", "n_words", F.coalesce(F.size("phrases"), F.lit(0)).cast("bigint").alias("n_base"),
        F.when(F.size("phrases") > 0, word_at(F.array_min(starts))).alias("first_word"),
        F.when(F.size("phrases") > 0, word_at(F.array_max(starts))).alias("last_word"), joined(base).alias("base_labels"),
        joined(F.concat(base, F.transform("notices", lambda x: x["label"]))).alias("labels"),
        F.greatest(F.when(F.size("phrases") > 0, 0.8).otherwise(0.0),
                   F.coalesce(F.array_max(F.transform("notices", lambda x: x["certainty"])), F.lit(0.0))).alias("score"))
