"""Licences stated in documents, recognised sentence by sentence.

Each sentence is normalised and looked up among known licence sentences; the
document's sequence of identifiers is then matched with rules, each an ordered list
of sentences that together state a licence. Built-in Spark expressions only.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.tables import read_table

# Known sentences by identifier, in lower case without punctuation, as they are after splitting.
SENTENCES = {
    "mit-name": ["released under the mit license", "licensed under the mit license",
                 "this project is licensed under the mit license", "spdx license identifier mit"],
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction including "
                  "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                  "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                  "the following conditions"],
    "mit-notice": ["the above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the software"],
    "apache-name": ["licensed under the apache license version 2 0", "spdx license identifier apache 2 0",
                    "licensed under the apache license version 2 0 the license",
                    "licensed under the apache license version 2 0 the license you may not use this file except in "
                    "compliance with the license"],
    "apache-comply": ["you may not use this file except in compliance with the license"],
    "gpl-3-name": ["this work is licensed under the gnu general public license version 3",
                   "licensed under the gnu general public license version 3", "spdx license identifier gpl 3 0 only"],
    "gpl-3-free": ["this program is free software you can redistribute it and or modify it under the terms of the gnu "
                   "general public license as published by the free software foundation either version 3 of the "
                   "license or at your option any later version", "spdx license identifier gpl 3 0 or later"],
    "gpl-2-free": ["this program is free software you can redistribute it and or modify it under the terms of the gnu "
                   "general public license as published by the free software foundation either version 2 of the "
                   "license or at your option any later version", "spdx license identifier gpl 2 0 or later"],
    "lgpl-free": ["this library is free software you can redistribute it and or modify it under the terms of the gnu "
                  "lesser general public license as published by the free software foundation either version 2 1 of "
                  "the license or at your option any later version", "spdx license identifier lgpl 2 1 or later"],
    "agpl-free": ["this program is free software you can redistribute it and or modify it under the terms of the gnu "
                  "affero general public license as published by the free software foundation either version 3 of the "
                  "license or at your option any later version", "spdx license identifier agpl 3 0 or later"],
    "gpl-copy": ["you should have received a copy of the gnu general public license along with this program"],
    "mpl-terms": ["this source code form is subject to the terms of the mozilla public license v",
                  "spdx license identifier mpl 2 0"],
    "isc-grant": ["permission to use copy modify and or distribute this software for any purpose with or without fee is "
                  "hereby granted provided that the above copyright notice and this permission notice appear in all "
                  "copies", "spdx license identifier isc"],
    "unlicense": ["this is free and unencumbered software released into the public domain",
                  "spdx license identifier unlicense"],
    "cc-by-nc-name": ["licensed under cc by nc 4 0",
                      "this work is licensed under a creative commons attribution noncommercial 4 0 international license"],
    "cc-by-name": ["licensed under cc by 4 0",
                   "this work is licensed under a creative commons attribution 4 0 international license"],
    "cc-by-sa-name": ["licensed under cc by sa 4 0",
                      "this work is licensed under a creative commons attribution sharealike 4 0 international license"],
    "bsd-terms": ["redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and "
                   "the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions "
                   "and the following disclaimer in the documentation and or other materials provided with the "
                   "distribution"],
    "bsd-names": ["neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                  "promote products derived from this software without specific prior written permission"],
    "bsd-2-name": ["spdx license identifier bsd 2 clause"],
    "bsd-3-name": ["spdx license identifier bsd 3 clause"],
    "reserved": ["all rights reserved"],
}
# Sentences that state a licence when they occur in this order, others in between.
RULES = {
    "MIT": [["mit-name"], ["mit-grant", "mit-notice"]],
    "Apache-2.0": [["apache-name"]],
    "GPL-3.0-only": [["gpl-3-name"]],
    "GPL-3.0-or-later": [["gpl-3-free"]],
    "GPL-2.0-or-later": [["gpl-2-free"]],
    "LGPL-2.1-or-later": [["lgpl-free"]],
    "AGPL-3.0-or-later": [["agpl-free"]],
    "MPL-2.0": [["mpl-terms"]],
    "ISC": [["isc-grant"]],
    "Unlicense": [["unlicense"]],
    "CC-BY-NC-4.0": [["cc-by-nc-name"]],
    "CC-BY-4.0": [["cc-by-name"]],
    "CC-BY-SA-4.0": [["cc-by-sa-name"]],
    "BSD-2-Clause": [["bsd-2-name"], ["bsd-terms", "bsd-source"]],
    "BSD-3-Clause": [["bsd-3-name"], ["bsd-terms", "bsd-source", "bsd-binary", "bsd-names"]],
    "all-rights-reserved": [["reserved"]],
}
# A licence whose sentences are part of another's does not count beside that.
PART_OF = {"BSD-2-Clause": "BSD-3-Clause"}
# Every known sentence holds one of these; other texts need no splitting.
_HINT = r"(?i)licen|permission|redistribut|rights reserved|copyright|public domain"


def find_licenses(docs: DataFrame, sentences: dict[str, list[str]] | None = None,
                  rules: dict[str, list[list[str]]] | None = None) -> DataFrame:
    """Licences that ``docs(doc_id, text)`` state.

    Returns one row ``doc_id, licenses, sentences`` per document with a known licence
    sentence: the names of the rules it fulfils, sorted and perhaps none, and its
    sentence identifiers in order. A sentence may be a line of its own or wrap over
    lines. Null and empty texts have no row; repeated rows give repeated rows; other
    columns are ignored. ``sentences`` and ``rules`` replace the built-in tables.
    """
    named = {text: name for name, texts in (sentences or SENTENCES).items() for text in texts}
    known = F.create_map(*map(F.lit, chain.from_iterable(named.items())))
    hinted = docs.select("doc_id", "text") if sentences else docs.select("doc_id", "text").where(F.col("text").rlike(_HINT))

    def identified(separator: str):
        parts = F.transform(F.split("text", separator), lambda s: F.struct(s.alias("part"), F.element_at(
            known, F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " "))).alias("name")))
        return F.transform(F.filter(parts, lambda p: p["name"].isNotNull()),
                           lambda p: F.struct(F.position(F.ltrim(p["part"]), F.col("text")).alias("at"), p["name"].alias("name")))

    # A sentence may follow a colon, be a line, or be wrapped over lines and end at a full stop,
    # a colon before a line end or a blank line.
    splits = [r"(?<=[.!?:;])\s+|\n", r"\n", r"(?<=[.!?])\s+|(?<=:|eserved)[ \t]*\n|\n\s*\n"]
    found = hinted.withColumn("places", F.array_sort(F.array_distinct(F.concat(*map(identified, splits))))) \
        .where(F.size("places") > 0).withColumn("sentences", F.transform("places", lambda p: p["name"]))
    sequence = F.concat(F.lit(","), F.array_join("sentences", ","), F.lit(","))
    names = [F.when(F.greatest(*[sequence.rlike("," + ",(?:.*,)?".join(r) + ",") for r in ordered], F.lit(False)), F.lit(name))
             for name, ordered in (rules or RULES).items()]
    licenses = F.array_compact(F.array(*names))
    for part, whole in ({} if rules else PART_OF).items():
        licenses = F.when(F.array_contains(licenses, whole), F.array_remove(licenses, part)).otherwise(licenses)
    return found.select("doc_id", F.array_sort(licenses).alias("licenses"), "sentences")


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences stated by rows of ``documents``."""
    return find_licenses(read_table(spark, base_dir, "documents"))
