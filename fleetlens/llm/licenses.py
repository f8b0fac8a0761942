"""Licence statements in texts, recognised sentence by sentence.

Texts are freed of case, punctuation and spacing and searched for known licence
sentences.  These start and end where a sentence or a line does; within, they may
wrap over lines and hold any punctuation.  The order of the sentences found is then compared with
ordered rules: the first rule of a licence family that fits names the licence.

Short notices ("this project is licensed under ...") and SPDX lines name their
licence; they are known for every name in ``NAMES``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import documents

# Sentences of common licences and licence notices, as they read without punctuation and case.
SENTENCES = {
    "mit-notice": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-title": "the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-long-notice": "licensed under the apache license version 2 0 the license",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "gpl-notice-3": "this work is licensed under the gnu general public license version 3",
    "gpl-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl-warranty": "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "cc-by": "licensed under cc by 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "reserved": "all rights reserved",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
}
# The notice of the GNU licences, by licence and version.
_GNU = (
    "this {subject} is free software you can redistribute it and or modify it under the terms of the gnu {name} public license "
    "as published by the free software foundation either version {version} of the license or at your option any later version"
)
SENTENCES |= {
    f"{short}-{version}-{subject}": _GNU.format(subject=subject, name=name, version=version.replace(".", " "))
    for short, name, versions in [("gpl", "general", ["2"]), ("lgpl", "lesser general", ["2.1", "3"]), ("agpl", "affero general", ["3"])]
    for version in versions
    for subject in ("program", "library")
}

# SPDX identifiers with their family and the names that notices use beside the identifier.
NAMES = {
    "MIT": ("mit", ["expat"]),
    "Apache-2.0": ("apache", ["apache license version 2 0", "apache license 2 0", "apache version 2 0", "apache license v2 0"]),
    "BSD-2-Clause": ("bsd", ["2 clause bsd", "simplified bsd"]),
    "BSD-3-Clause": ("bsd", ["3 clause bsd", "new bsd", "modified bsd"]),
    "ISC": ("isc", []),
    "MPL-2.0": ("mpl", ["mozilla public license 2 0", "mozilla public license version 2 0", "mozilla public license v 2 0"]),
    "GPL-2.0-only": ("gpl", ["gpl 2 0", "gplv2", "gpl v2", "gnu general public license version 2", "gnu general public license v2 0"]),
    "GPL-2.0-or-later": ("gpl", ["gpl 2 0+", "gplv2+"]),
    "GPL-3.0-only": ("gpl", ["gpl 3 0", "gplv3", "gpl v3", "gnu general public license version 3", "gnu general public license v3 0"]),
    "GPL-3.0-or-later": ("gpl", ["gpl 3 0+", "gplv3+"]),
    "LGPL-2.1-only": ("lgpl", ["lgpl 2 1", "lgplv2 1", "gnu lesser general public license version 2 1"]),
    "LGPL-2.1-or-later": ("lgpl", ["lgpl 2 1+"]),
    "LGPL-3.0-only": ("lgpl", ["lgpl 3 0", "lgplv3", "gnu lesser general public license version 3"]),
    "LGPL-3.0-or-later": ("lgpl", ["lgpl 3 0+"]),
    "AGPL-3.0-only": ("agpl", ["agpl 3 0", "agplv3", "gnu affero general public license version 3"]),
    "AGPL-3.0-or-later": ("agpl", ["agpl 3 0+"]),
    "CC0-1.0": ("cc0", ["cc0", "cc0 1 0 universal"]),
    "CC-BY-4.0": ("cc", ["creative commons attribution 4 0 international"]),
    "CC-BY-SA-4.0": ("cc", ["creative commons attribution sharealike 4 0 international"]),
    "CC-BY-NC-4.0": ("cc", ["creative commons attribution noncommercial 4 0 international"]),
    "Unlicense": ("unlicense", []),
}

# Licence, family and the sentences that must follow each other; the first fitting rule of a family counts.
RULES = [
    ("MIT", "mit", ["mit-grant", "mit-condition"]),
    ("MIT", "mit", ["mit-grant"]),
    ("MIT", "mit", ["mit-notice"]),
    ("MIT", "mit", ["mit-licensed"]),
    ("Apache-2.0", "apache", ["apache-long-notice", "apache-compliance"]),
    ("Apache-2.0", "apache", ["apache-long-notice"]),
    ("Apache-2.0", "apache", ["apache-notice"]),
    ("BSD-3-Clause", "bsd", ["bsd-grant", "bsd-source", "bsd-endorse"]),
    ("BSD-2-Clause", "bsd", ["bsd-grant", "bsd-source"]),
    ("GPL-3.0-or-later", "gpl", ["gpl-free", "gpl-warranty"]),
    ("GPL-3.0-or-later", "gpl", ["gpl-free"]),
    ("GPL-3.0-only", "gpl", ["gpl-notice-3"]),
    ("CC-BY-NC-4.0", "cc", ["cc-by-nc"]),
    ("CC-BY-SA-4.0", "cc", ["cc-by-sa"]),
    ("CC-BY-4.0", "cc", ["cc-by"]),
    ("All rights reserved", "reserved", ["reserved"]),
    ("MIT", "mit", ["mit-title"]),
    ("ISC", "isc", ["isc-grant"]),
    ("MPL-2.0", "mpl", ["mpl-notice"]),
    ("Unlicense", "unlicense", ["unlicense-grant"]),
    ("GPL-2.0-or-later", "gpl", ["gpl-2-program"]),
    ("GPL-2.0-or-later", "gpl", ["gpl-2-library"]),
    ("LGPL-2.1-or-later", "lgpl", ["lgpl-2.1-program"]),
    ("LGPL-2.1-or-later", "lgpl", ["lgpl-2.1-library"]),
    ("LGPL-3.0-or-later", "lgpl", ["lgpl-3-program"]),
    ("LGPL-3.0-or-later", "lgpl", ["lgpl-3-library"]),
    ("AGPL-3.0-or-later", "agpl", ["agpl-3-program"]),
    ("AGPL-3.0-or-later", "agpl", ["agpl-3-library"]),
]
_NAMED_RULES = [(licence, family, [f"names-{licence}"]) for licence, (family, _) in NAMES.items()]

# Every licence text has one of these words in it.
_MARKERS = ("licens", "permission", "redistribut", "copyright", "warrant", "rights reserved", "public domain", "creative commons", "cc0")

# Each name with its licence; an identifier reads like a name once its punctuation is gone.
_NAMED = {
    name: f"names-{licence}"
    for licence, (_, others) in NAMES.items()
    for name in [licence.lower().replace("-", " ").replace(".", " "), *others]
}
# What a notice says before and after the name.
_BEFORE = (
    "(?:spdx license identifier |"
    "(?:(?:this|the|all) (?:[a-z]+ ){1,3}(?:is|are) )?(?:dual )?(?:licensed|released|distributed|published|(?:made )?available) "
    "under (?:the )?(?:terms of (?:the )?)?)"
)
_AFTER = "(?: license)?(?: (?:[0-9]{2} )?[a-z]+ [0-9]{4})?"


def _any(names: list[str]) -> str:
    return "(?:" + "|".join(sorted(names, key=len, reverse=True)).replace("+", r"\+") + ")"


# A name alone on its line counts where it says that it is a licence.
_TITLES = [n if "license" in n or n.endswith(("universal", "international")) else f"{n} license" for n in _NAMED]

_END = "\x01"
_NOTICES = [f"{_BEFORE}{_any(list(_NAMED))}{_AFTER}", f"(?:the )?{_any(_TITLES)}{_AFTER}"]
_WRAPPED = "|".join([*SENTENCES.values(), *_NOTICES]).replace(" ", rf"[ \n{_END}]+")
_KNOWN = rf"(?:^|[\n{_END}]) ?({_WRAPPED})(?= ?(?:[\n{_END}]|$))"


def find_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), ``sentences`` (ids of the licence
    sentences in the order of the text) and ``licenses`` (names, in the order
    of the rules).  A null text has none."""
    text = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    marked = F.lit(False)
    for marker in _MARKERS:
        marked = marked | F.contains(F.col("body"), F.lit(marker))
    known = F.create_map(*[F.lit(x) for name, sentence in SENTENCES.items() for x in (sentence, name)])
    named = F.create_map(*[F.lit(x) for pair in _NAMED.items() for x in pair])
    # Only words, single spaces, line ends and sentence ends are left.
    plain = F.regexp_replace("body", r"(?<=[.!?:;])\s+|\n\s*\n", _END)
    plain = F.regexp_replace(plain, f"(?<![0-9])\\+|[^a-z0-9+\n{_END}]+", " ")
    matched = F.transform(
        F.regexp_extract_all(plain, F.lit(_KNOWN), F.lit(1)), lambda s: F.regexp_replace(s, "[^a-z0-9+]+", " ")
    )
    name = lambda s: F.regexp_replace(s, f"^(?:{_BEFORE}|the )", "")
    sentences = F.transform(
        matched, lambda s: F.coalesce(known[s], named[name(s)], named[F.regexp_replace(name(s), f"{_AFTER}$", "")])
    )
    found = docs.select(F.struct("*").alias("row"), text.alias("body")).select(
        "row", F.when(marked, sentences).otherwise(F.array().cast("array<string>")).alias("sentences")
    )
    sequence = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    families: dict[str, list] = {}
    for licence, family, order in RULES + _NAMED_RULES:
        families.setdefault(family, []).append((licence, f" {' '.join(order)} "))
    named = [
        F.coalesce(*[F.when(F.contains(sequence, F.lit(order)), F.lit(licence)) for licence, order in rules])
        for rules in families.values()
    ]
    return found.withColumn("licenses", F.array_compact(F.array(*named)))


def licenses_job(spark: SparkSession, root: str) -> DataFrame:
    """Licences stated in every document."""
    return find_licenses(documents(spark, root)).select("row.doc_id", "licenses", "sentences")
