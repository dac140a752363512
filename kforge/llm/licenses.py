"""Licences that texts declare, recognised sentence by sentence.

A text is cut into sentences, which end at full stops and blank lines, so a
wrapped sentence stays whole.  Each sentence that speaks of licensing is
normalised (lower case, words and version numbers only), and every known licence
statement in it gives an identifier: a sentence of a licence text, or a licence
named with its version.  What a sentence denies ("not licensed under ...") counts
for nothing.  The expression of an SPDX tag gives the identifiers of all its
licences.  The sequence of identifiers is then matched against ordered rules for
whole licence texts, and the sentences that a rule explains are not used again.
Identifiers left that name a licence declare it by themselves.  Only SQL
functions are involved, within one pass over the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stems of which every licence sentence below holds at least one.
TOPIC = (
    r"(?i)licen[sc]e|copyright|all rights reserved|public domain|permission|redistribut|warrant|liab"
    r"|spdx|copying|endorse|\bcc0|\bcc[ -]by|creative commons|\b[al]?gpl|under (?:the )?(?:apache|mit|bsd)\b"
)

#: Lines that are a statement of their own, also without a full stop or blank lines around them.
OWN_LINE = (
    r"(?im)^[^\p{L}\p{N}(©\n]*(?:(?:the )?mit licen[sc]e(?: \(mit\))?|spdx-licen[sc]e-identifier:.*"
    r"|(?:copyright|\(c\)|©)[ \t(c)©]*\d{4}.*)$"
)

#: End of a sentence. A line without letters and digits, such as an empty comment line, counts as blank.
#: The full stop of "v. 2.0" ends none.
SENTENCE_END = r"\n(?:[^\p{L}\p{N}\n]*\n)+|(?<=[.!?])(?<!\b[vV][.])\s+"

#: Identifier of a sentence of a licence text, and its pattern. At one place the first match counts.
SENTENCES = (
    ("APACHE-COMPLY", r"you may not use this file except in compliance with the licen[sc]e"),
    ("APACHE-COPY", r"you may obtain a copy of the licen[sc]e at"),
    ("APACHE-ASIS", r"software distributed under the licen[sc]e is distributed on an as is basis"),
    ("MIT-TITLE", r"^(?:the )?mit licen[sc]e(?: mit)?$"),
    ("MIT-GRANT", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("MIT-NOTICE", r"above copyright notice and this permission notice shall be included"),
    ("MIT-ASIS", r"the software is provided as is without warranty of any kind"),
    ("MIT-LIABILITY", r"in no event shall the authors or copyright holders be liable"),
    ("ISC-GRANT", r"permission to use copy modify and (?:or )?distribute this software for any purpose"),
    ("ISC-ASIS", r"the software is provided as is and \w+(?: \w+)? disclaims all warranties"),
    ("BSD-GRANT", r"redistribution and use in source and binary forms with or without modification"),
    ("BSD-SOURCE", r"redistributions of source code must retain the above copyright notice"),
    ("BSD-BINARY", r"redistributions in binary form must reproduce the above copyright notice"),
    ("BSD-ENDORSE", r"be used to endorse or promote products derived from this software"),
    ("BSD-ASIS", r"this software is provided by the copyright holders and contributors as is"),
    ("BSD-LIABILITY", r"in no event shall the copyright (?:holder|owner)s? or contributors be liable"),
    ("GPL-WARRANTY", r"without even the implied warranty of merchantability or fitness"),
    ("GPL-COPY", r"you should have received a copy of the gnu(?: \w+){0,2} public licen[sc]e"),
    ("UNLICENSE", r"this is free and unencumbered software released into the public domain"),
    ("PUBLIC-DOMAIN", r"(?:released|placed|dedicated) (?:in|to|into) the public domain"),
    ("ALL-RIGHTS-RESERVED", r"all rights reserved"),
    ("COPYRIGHT", r"^(?:copyright|c) (?:c )?\d{4}"),
    ("CC0-1.0", r"\bcc0\b|creative commons zero"),
    ("BSD-3-CLAUSE",
     r"\b(?:3|three) clause bsd\b|\bbsd (?:3|three) clause\b|\b(?:new|modified|revised) bsd licen[sc]e"),
    ("BSD-2-CLAUSE", r"\b(?:2|two) clause bsd\b|\bbsd (?:2|two) clause\b|\b(?:simplified bsd|freebsd) licen[sc]e"),
)

#: Names that stand for a licence only in a sentence that puts something under it.
GRANTED = (
    ("MIT", r"\b(?:mit|expat) licen[sc]ed?\b|(?<=\bunder )(?:the )?mit\b|(?<=\b(?:and|or) )mit$|(?<=^licen[sc]e )mit$"),
    ("ISC", r"\bisc licen[sc]ed?\b"),
    ("ZLIB", r"\bzlib licen[sc]ed?\b"),
)
GRANT = (
    r"licen[sc]ed\b|\bunder\b|\breleased\b|\bdistributed\b|\bavailable\b|\bcovered\b|\bgoverned\b|\bsubject to\b"
    r"|^licen[sc]e |^(?:the )?(?:isc|zlib) licen[sc]e$"
)

#: Licences that are named with a version, and the patterns of their names.
VERSIONED = (
    ("AGPL", r"\b(?:affero general public licen[sc]e|agpl)"),
    ("LGPL", r"\b(?:(?:lesser|library) general public licen[sc]e|lgpl)"),
    ("GPL", r"(?<!affero |lesser |library )\b(?:general public licen[sc]e|gpl)"),
    ("MPL", r"\b(?:mozilla public licen[sc]e|mpl)"),
    ("EPL", r"\b(?:eclipse public licen[sc]e|epl)"),
    ("BSL", r"\bboost(?: software)? licen[sc]e"),
    ("APACHE", r"\bapache(?: software)?(?: licen[sc]e)?"),
    ("CC-BY-NC-SA", r"\b(?:cc|creative commons) (?:by nc sa|attribution non ?commercial share ?alike)"),
    ("CC-BY-NC-ND", r"\b(?:cc|creative commons) (?:by nc nd|attribution non ?commercial no ?deriv(?:ative)?s?)"),
    ("CC-BY-NC", r"\b(?:cc|creative commons) (?:by nc|attribution non ?commercial)"),
    ("CC-BY-SA", r"\b(?:cc|creative commons) (?:by sa|attribution share ?alike)"),
    ("CC-BY-ND", r"\b(?:cc|creative commons) (?:by nd|attribution no ?deriv(?:ative)?s?)"),
    ("CC-BY", r"\b(?:cc|creative commons) (?:by|attribution)"),
)
#: A word that does not begin the name of another licence.
OTHER_WORD = (
    r" (?!(?:apache|mit|bsd|isc|gnu|lesser|affero|[al]?gpl|mozilla|mpl|eclipse|boost|creative|cc)\b)"
    r"[\p{L}\p{N}.]+"
)
NUMBER = r"\d(?:\.\d)?(?![\p{L}\p{N}]|\.\d)"
LATER = r"(?:or|any) (?:later|newer|greater|higher)"

#: A clause that says under which licence something is not.
DENIED = (
    r"\b(?:not|never|no longer|isn t|aren t|neither) (?:\p{L}+ ){0,2}?"
    r"(?:licen[sc]ed|released|distributed|available|covered|published)\b(?: (?!but\b|instead\b)[\p{L}\p{N}.]+)*"
)

#: Identifier of an SPDX licence list, and the expression of an SPDX tag.
SPDX_NAME = r"[A-Za-z0-9](?:[A-Za-z0-9.:+-]*[A-Za-z0-9+])?"
SPDX_TAG = (
    rf"(?i:spdx-licen[sc]e-identifier):\s*(\(*{SPDX_NAME}\)*(?:\s+(?:AND|OR|WITH)\s+\(*{SPDX_NAME}\)*)*)"
)

#: Licence and the sentences, in order, of its text. Earlier rules take their sentences first.
RULES = (
    ("APACHE-2.0", ("APACHE-2.0", "APACHE-COMPLY", "APACHE-COPY", "APACHE-ASIS")),
    ("MIT", ("MIT-TITLE", "MIT-GRANT", "MIT-NOTICE", "MIT-ASIS", "MIT-LIABILITY")),
    ("MIT", ("MIT-GRANT", "MIT-NOTICE", "MIT-ASIS", "MIT-LIABILITY")),
    ("BSD-3-CLAUSE", ("BSD-GRANT", "BSD-SOURCE", "BSD-BINARY", "BSD-ENDORSE", "BSD-ASIS", "BSD-LIABILITY")),
    ("BSD-2-CLAUSE", ("BSD-GRANT", "BSD-SOURCE", "BSD-BINARY", "BSD-ASIS", "BSD-LIABILITY")),
    ("ISC", ("ISC-GRANT", "ISC-ASIS")),
    ("ISC", ("ISC-GRANT", "MIT-ASIS")),
    ("MIT", ("MIT-TITLE",)),
)

#: Licences in the order in which they are returned. Their identifiers are the same in capitals.
LICENSES = (
    *("Apache-2.0", "Apache-1.1", "Apache-1.0", "MIT", "BSD-3-Clause", "BSD-2-Clause", "ISC", "Zlib"),
    *(
        f"{name}{later}"
        for name in ("AGPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "GPL-1.0", "GPL-2.0", "GPL-3.0")
        for later in ("-or-later", "")
    ),
    *("MPL-1.1", "MPL-2.0", "EPL-1.0", "EPL-2.0", "BSL-1.0"),
    *(
        f"CC-{terms}-{version}"
        for terms in ("BY-NC-SA", "BY-NC-ND", "BY-NC", "BY-SA", "BY-ND", "BY")
        for version in ("4.0", "3.0", "2.5", "2.0", "1.0")
    ),
    *("CC0-1.0", "Unlicense", "Public-Domain", "All-Rights-Reserved"),
)

UNKNOWN = "UNKNOWN"
LISTED = "SPDX:"


def versioned(name: str) -> str:
    """Pattern of a licence name with its version before or after it, and "or later" where it says so."""
    before = rf"\bversion {NUMBER}(?: {LATER}(?: version)?)? of the (?:gnu )?{name}"
    after = rf"{name}(?: \(?[al]?gpl)?(?: ?v? ?|(?:{OTHER_WORD}){{0,12}}? (?:version |v ?)){NUMBER}"
    return rf"(?:{before}|{after})(?:(?:{OTHER_WORD}){{0,8}}? {LATER})?"


def normalised(sentence: Column) -> Column:
    """Lower-case words and version numbers, single blanks between them; "2+" reads "2 or later"."""
    later = F.regexp_replace(F.lower(sentence), r"(?<=\d)\+", " or later ")
    words = F.regexp_replace(later, r"[^\p{L}\p{N}.]+|\.(?!\d)", " ")
    return F.trim(F.regexp_replace(words, r"\s+", " "))


def statement_identifiers(sentence: Column) -> Column:
    """Identifiers of the licence statements in a normalised sentence, or ``UNKNOWN`` alone."""
    names = [(name, versioned(pattern)) for name, pattern in VERSIONED]
    plain = "|".join(f"(?:{pattern})" for _, pattern in (*SENTENCES, *names))
    granting = "|".join([plain, *(f"(?:{pattern})" for _, pattern in GRANTED)])

    def identifier(statement: Column) -> Column:
        number = F.regexp_extract(statement, rf"(?<![\p{{L}}\p{{N}}.])v?({NUMBER})|v({NUMBER})", 0)
        number = F.regexp_replace(F.regexp_replace(number, "v", ""), r"^(\d)$", "$1.0")
        later = F.when(statement.rlike(LATER), F.lit("-OR-LATER")).otherwise(F.lit(""))
        known = F.when(F.lit(False), F.lit(UNKNOWN))
        for name, pattern in SENTENCES:
            known = known.when(statement.rlike(pattern), F.lit(name))
        for name, pattern in names:
            parts = [F.lit(f"{name}-"), number, *([later] if name.endswith("GPL") else [])]
            known = known.when(statement.rlike(pattern), F.concat(*parts))
        for name, _ in GRANTED:
            known = known.when(statement.rlike(rf"\b{name.lower()}\b"), F.lit(name))
        return known.otherwise(F.lit("MIT"))

    def found(pattern: str) -> Column:
        return F.transform(F.regexp_extract_all(sentence, F.lit(pattern), F.lit(0)), identifier)

    every = F.when(sentence.rlike(GRANT), found(granting)).otherwise(found(plain))
    return F.when(F.size(every) > 0, every).otherwise(F.array(F.lit(UNKNOWN)))


def tagged_identifiers(sentence: Column) -> Column:
    """Identifiers of all licences in the SPDX tags of a sentence as written; exceptions are left out."""
    expressions = F.regexp_extract_all(sentence, F.lit(SPDX_TAG), F.lit(1))
    names = F.regexp_extract_all(
        F.regexp_replace(F.array_join(expressions, " AND "), rf"\s+WITH\s+{SPDX_NAME}", ""),
        F.lit(SPDX_NAME),
        F.lit(0),
    )

    def identifier(name: Column) -> Column:
        plain = F.regexp_replace(F.regexp_replace(name, "(?i)-only$", ""), r"\+$", "-or-later")
        listed = F.array_contains(F.lit([known.upper() for known in LICENSES]), F.upper(plain))
        return F.when(listed, F.upper(plain)).otherwise(F.concat(F.lit(LISTED), name))

    return F.transform(F.filter(names, lambda name: ~name.isin("AND", "OR")), identifier)


def sentence_identifiers(sentence: Column) -> Column:
    """Identifiers of a sentence as it stands in the text."""

    def stated(text: Column) -> Column:
        return F.flatten(
            F.transform(
                F.array(F.regexp_replace(normalised(text), DENIED, "denied")), statement_identifiers
            )
        )

    beside = F.filter(stated(F.regexp_replace(sentence, SPDX_TAG, " ")), lambda name: name != UNKNOWN)
    return F.when(sentence.rlike(SPDX_TAG), F.concat(tagged_identifiers(sentence), beside)).otherwise(
        stated(sentence)
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences declared in each row's whole ``text``.

    Returns one row per row of ``docs``: ``doc_id``, ``licenses`` (distinct, in the
    order of ``LICENSES``, then others that an SPDX tag names), ``sentences``
    (identifiers in text order, with ``UNKNOWN`` for a sentence that speaks of
    licensing but is not known).  Texts without such sentences, null and empty ones
    included, have empty arrays.
    """
    lines = F.regexp_replace("text", r"\r\n?", "\n")
    sentences = F.split(F.regexp_replace(lines, OWN_LINE, "\n\n$0\n\n"), SENTENCE_END)
    topical = F.filter(sentences, lambda s: s.rlike(TOPIC))
    found = F.flatten(F.transform(topical, sentence_identifiers))
    steps = docs.select(
        "doc_id",
        F.when(F.col("text").rlike(TOPIC), found)
        .otherwise(F.array().cast("array<string>"))
        .alias("sentences"),
    )
    with_any = F.size("sentences") > 0
    steps = steps.withColumn("left", F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" ")))
    for license_name, identifiers in RULES:
        sequence = F.lit(" " + "  ".join(identifiers) + " ")
        # A blank and a bar keep the sentences around a licence text from forming a sequence.
        steps = steps.withColumn(
            "left", F.when(with_any, F.replace("left", sequence, F.lit(f" | {license_name} | ")))
        )
    declared = F.split("left", r"[ |]+")
    known = F.filter(F.lit(list(LICENSES)), lambda name: F.array_contains(declared, F.upper(name)))
    others = F.transform(
        F.filter(declared, lambda name: name.startswith(LISTED)), lambda name: F.substr(name, F.lit(len(LISTED) + 1))
    )
    licenses = F.when(with_any, F.array_distinct(F.concat(known, others)))
    return steps.select(
        "doc_id", F.coalesce(licenses, F.array().cast("array<string>")).alias("licenses"), "sentences"
    )
