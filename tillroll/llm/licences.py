"""Licence notices and texts, recognised sentence by sentence."""

from __future__ import annotations

import re
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.common import load

#: Known licence sentences, normalised (lower case, single spaces, no punctuation), and their identifiers.
#: A star stands for a name.
SENTENCES = {
    "this work is licensed under the gnu general public license version 3": "gpl3-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "gpl3-later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version": "gpl2-later",
    "you should have received a copy of the gnu general public license along with this program": "gpl-copy",
    "released under the mit license": "mit-notice",
    "licensed under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-condition",
    "licensed under the apache license version 2 0": "apache2-notice",
    "licensed under the apache license version 2 0 the license": "apache2-notice",
    "you may not use this file except in compliance with the license": "apache2-compliance",
    "licensed under cc by nc 4 0": "cc-by-nc4-notice",
    "licensed under cc by 4 0": "cc-by4-notice",
    "licensed under cc by sa 4 0": "cc-by-sa4-notice",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by4-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorse",
    "neither the name of * nor the names of contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorse",
    "the name of the author may not be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorse",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "this is free and unencumbered software released into the public domain": "unlicense-notice",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version": "lgpl21-later",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version": "lgpl3-later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version": "lgpl3-later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version": "agpl3-later",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl2-notice",
    "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide": "cc0-notice",
    "apache license version 2 0 january 2004": "apache2-title",
    "apache license version 2 0 january 2004 http www apache org licenses": "apache2-title",
    "gnu general public license version 2 june 1991": "gpl2-title",
    "gnu general public license version 3 29 june 2007": "gpl3-title",
    "gnu lesser general public license version 2 1 february 1999": "lgpl21-title",
    "gnu lesser general public license version 3 29 june 2007": "lgpl3-title",
    "gnu affero general public license version 3 19 november 2007": "agpl3-title",
    "mozilla public license version 2 0": "mpl2-title",
    "creative commons legal code cc0 1 0 universal": "cc0-title",
}
#: Licences and the sentence identifiers that prove them, in this order and without gaps.
#: Rules are tried in turn, and a rule whose sentences an earlier match has used is skipped.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-condition")),
    ("MIT", ("mit-notice",)),
    ("Apache-2.0", ("apache2-notice", "apache2-compliance")),
    ("Apache-2.0", ("apache2-notice",)),
    ("Apache-2.0", ("apache2-title",)),
    # The full texts end with the notice that a program under the licence may carry.
    ("GPL-3.0-only", ("gpl3-title", "gpl3-later")),
    ("GPL-3.0-only", ("gpl3-title",)),
    ("GPL-2.0-only", ("gpl2-title", "gpl2-later")),
    ("GPL-2.0-only", ("gpl2-title",)),
    ("LGPL-2.1-only", ("lgpl21-title", "lgpl21-later")),
    ("LGPL-2.1-only", ("lgpl21-title",)),
    ("LGPL-3.0-only", ("lgpl3-title",)),
    ("AGPL-3.0-only", ("agpl3-title", "agpl3-later")),
    ("AGPL-3.0-only", ("agpl3-title",)),
    ("LGPL-2.1-or-later", ("lgpl21-later",)),
    ("LGPL-3.0-or-later", ("lgpl3-later",)),
    ("AGPL-3.0-or-later", ("agpl3-later",)),
    ("MPL-2.0", ("mpl2-title",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("CC0-1.0", ("cc0-title",)),
    ("CC0-1.0", ("cc0-notice",)),
    ("GPL-3.0-or-later", ("gpl3-later",)),
    ("GPL-2.0-or-later", ("gpl2-later",)),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc4-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa4-notice",)),
    ("CC-BY-4.0", ("cc-by4-notice",)),
    ("ISC", ("isc-grant",)),
    ("Unlicense", ("unlicense-notice",)),
)
#: Each licence may also be stated by a line "SPDX-License-Identifier: <name>".
_NAMES = list(dict.fromkeys(name for name, _ in RULES))
SENTENCES |= {f"spdx license identifier {re.sub('[^a-z0-9]+', ' ', name.lower())}": f"spdx-{name}" for name in _NAMES}
RULES += tuple((name, (f"spdx-{name}",)) for name in _NAMES)
#: Every known sentence holds one of these; other texts need no search.
CUE = r"(?i)licen[sc]e|permission|permitted|copyright|public domain"
#: Between two words of a sentence: punctuation, line breaks and the comment marks of the next line.
GAP = r"[^\p{L}\p{N}]{1,40}+"
#: The name of a person, company or institution within a sentence.
NAME = r"[^;:]{1,150}?"
#: A sentence starts after a stop or an empty line, or with a capital on a new line; comment and list marks may precede it.
_MARKS = r"[^\p{L}]{0,40}"
SENTENCE_START = rf"(?:(?<=\A{_MARKS})|(?<=[.;:]\s{_MARKS})|(?<=[\r\n]\s{{0,8}}[\r\n]{_MARKS})|(?<=[\r\n]{_MARKS})(?=\p{{Lu}}))"
#: It ends with a stop, or with its line unless the next one goes on in lower case.
SENTENCE_END = r"(?=[^\p{L}\p{N}\r\n]*(?:[.;:]\s|\z|[\r\n]\s*(?:[^\p{Ll}\s]|\z)|[\r\n]\s*[\r\n]))"
#: The last line of a comment before code; no sentence goes on from one to the other.
COMMENT_END = r"(?m)^([ \t]*(?:#|//|--|;|%).*)\R(?![ \t]*(?:#|//|--|;|%))"
_FIRST_LETTERS = "|".join(sorted({s[:3] for s in SENTENCES}))
KNOWN = (
    rf"(?<![\p{{L}}\p{{N}}])(?=(?i:{_FIRST_LETTERS})){SENTENCE_START}"
    rf"(?i:{'|'.join(s.replace(' ', GAP).replace('*', NAME) for s in SENTENCES)})(?![\p{{L}}\p{{N}}]){SENTENCE_END}"
)


def normalised(sentence: Column) -> Column:
    """Lower case, with every run of other characters than letters and digits as one space."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _starred(sentence: Column) -> Column:
    """A normalised sentence with a star for the name in it, if one of the known sentences has a name there."""
    return reduce(lambda s, k: F.regexp_replace(s, f"^{k.replace('*', '.+')}$", k), [k for k in SENTENCES if "*" in k], sentence)


def licence_sentences(text: Column) -> Column:
    """Identifiers of the known licence sentences of a whole text, in order; NULL without any licence word."""
    known = F.create_map(*map(F.lit, chain.from_iterable(SENTENCES.items())))
    found = F.transform(F.regexp_extract_all(F.regexp_replace(text, COMMENT_END, "$1\n\n"), F.lit(KNOWN), F.lit(0)), lambda s: F.try_element_at(known, _starred(normalised(s))))
    return F.when(text.rlike(CUE), F.filter(found, lambda i: i.isNotNull()))


def with_licences(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` states a known licence, with ``sentences`` and ``licences`` (arrays).

    The ordered identifiers of a text are matched against ``RULES``; a match
    is taken out before the next rule is tried, so a full licence does not
    also count as the shorter one it contains.  Columns of ``docs`` with those
    two names are replaced.  Licences come in the order of
    the rules, each once.  NULL and empty texts state none.  Nothing is
    shuffled.
    """
    names, patterns = zip(*[(name, f" {'  '.join(ids)} ") for name, ids in RULES])
    rules = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(p).alias("ids")) for n, p in zip(names, patterns)])
    left = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    start = F.struct(left.alias("left"), F.array().cast("array<string>").alias("found"))

    def try_rule(s: Column, rule: Column) -> Column:
        hit = F.contains(s["left"], rule["ids"])
        return F.struct(
            F.when(hit, F.replace(s["left"], rule["ids"], F.lit(" | "))).otherwise(s["left"]).alias("left"),
            F.when(hit, F.array_union(s["found"], F.array(rule["name"]))).otherwise(s["found"]).alias("found"),
        )

    stated = docs.withColumn("sentences", licence_sentences(F.col("text"))).where(F.size("sentences") > 0)
    return stated.withColumn("licences", F.aggregate(rules, start, try_rule, lambda s: s["found"])).where(F.size("licences") > 0)


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that state a licence, the licences, and the sentences that show it."""
    return with_licences(load(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
