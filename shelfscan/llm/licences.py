"""Licence notices in texts, recognised sentence by sentence.

A text is cut into sentences, each reduced to its letters and digits. Sentences
that a licence is known to use become identifiers; the sequence of identifiers is
matched against ordered rules, the most specific first. Texts are read in one pass
of Spark's own expressions; only texts with a known sentence go further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of well-known licences and notices, by identifier.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "mit-title": "The MIT License (MIT)",
    "mit-title-2": "MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
                 "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
                 "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
                     "of the Software.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-comply": "you may not use this file except in compliance with the License.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl3-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                   "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                   "later version.",
    "gpl2-header": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
                   "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
                   "later version.",
    "gpl2-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
                 "License version 2 as published by the Free Software Foundation.",
    "lgpl3-header": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                    "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                    "any later version.",
    "lgpl21-header": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                     "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
                     "option) any later version.",
    "agpl3-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
                    "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                    "any later version.",
    "gpl3-title": "GNU General Public License\nVersion 3, 29 June 2007",
    "gpl2-title": "GNU General Public License\nVersion 2, June 1991",
    "lgpl3-title": "GNU Lesser General Public License\nVersion 3, 29 June 2007",
    "lgpl21-title": "GNU Lesser General Public License\nVersion 2.1, February 1999",
    "agpl3-title": "GNU Affero General Public License\nVersion 3, 19 November 2007",
    "apache-title": "Apache License\nVersion 2.0, January 2004",
    "mpl-title": "Mozilla Public License Version 2.0",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                 "provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-notice": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
                  "software to the public domain worldwide.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                 "following conditions are met:",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                   "products derived from this software without specific prior written permission.",
    "reserved": "All rights reserved.",
}
#: The Creative Commons licences and their long names.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _short, _long in CREATIVE_COMMONS.items():
    SENTENCES |= {
        f"cc-{_short.lower()}-notice": f"Licensed under CC {_short} 4.0.",
        f"cc-{_short.lower()}-notice-2": f"This work is licensed under CC {_short} 4.0.",
        f"cc-{_short.lower()}-long": f"This work is licensed under a Creative Commons {_long} 4.0 International License.",
        f"cc-{_short.lower()}-long-2": f"This work is licensed under the Creative Commons {_long} 4.0 International License.",
    }
#: A licence and the sentences that show it, in their order. The first rule that fits a place in a text wins.
RULES = [
    ("MIT", ["mit-title", "mit-grant", "mit-condition"]), ("MIT", ["mit-title-2", "mit-grant", "mit-condition"]),
    ("MIT", ["mit-grant", "mit-condition"]), ("MIT", ["mit-notice"]), ("MIT", ["mit-notice-2"]),
    ("Apache-2.0", ["apache-header", "apache-comply"]), ("Apache-2.0", ["apache-notice"]), ("Apache-2.0", ["apache-title"]),
    # The full texts end with the header that they propose, which says nothing about later versions of this copy.
    ("GPL-3.0", ["gpl3-title", "gpl3-header"]), ("GPL-2.0", ["gpl2-title", "gpl2-header"]), ("AGPL-3.0", ["agpl3-title", "agpl3-header"]),
    ("LGPL-2.1", ["lgpl21-title", "lgpl21-header"]),
    ("GPL-3.0-or-later", ["gpl3-header"]), ("GPL-2.0-or-later", ["gpl2-header"]), ("GPL-2.0", ["gpl2-only"]),
    ("LGPL-3.0-or-later", ["lgpl3-header"]), ("LGPL-2.1-or-later", ["lgpl21-header"]), ("AGPL-3.0-or-later", ["agpl3-header"]),
    ("GPL-3.0", ["gpl3-notice"]), ("GPL-3.0", ["gpl3-title"]), ("GPL-2.0", ["gpl2-title"]), ("LGPL-3.0", ["lgpl3-title"]),
    ("LGPL-2.1", ["lgpl21-title"]), ("AGPL-3.0", ["agpl3-title"]), ("MPL-2.0", ["mpl-notice"]), ("MPL-2.0", ["mpl-title"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-endorse"]), ("BSD-2-Clause", ["bsd-grant"]), ("ISC", ["isc-grant"]), ("0BSD", ["0bsd-grant"]),
    ("CC0-1.0", ["cc0-title"]), ("CC0-1.0", ["cc0-notice"]),
    *((f"CC-{short}-4.0", [f"cc-{short.lower()}-{form}"]) for short in CREATIVE_COMMONS for form in ("notice", "notice-2", "long", "long-2")),
]
#: What starts a line of a comment in source code.
COMMENT = r"(?m)^[ \t]*+(?:/{2,}+|#++|/?\*++/?|--++|;++|>++)[ \t]*+"


def _plain(cut: Column) -> Column:
    """Sentences between marks, in lower case and reduced to letters and digits with single spaces."""
    return F.split(F.lower(F.trim(F.regexp_replace(cut, r"[^\p{L}\p{N}\x01]++", " "))), r" ?\x01 ?")


def _by_line(text: Column) -> Column:
    """Sentences that end at punctuation before white space, or at a line feed unless the next line goes on in lower case."""
    return _plain(F.regexp_replace(text, r"[.!?;:]++\s++|\n(?=\s*+(?:[^\p{Ll}\s]|\z))", "\x01"))


def _by_paragraph(text: Column) -> Column:
    """Sentences that end at punctuation before white space, or at an empty line. Marks of comments are left out."""
    return _plain(F.regexp_replace(F.regexp_replace(text, COMMENT, ""), r"[.!?;:]++\s++|\n[ \t\r]*+\n", "\x01"))


def _identifiers(lines: Column, names: dict[str, str]) -> Column:
    """The identifiers of the known ones among the sentences, in their order. The holder's name in the BSD licence may be any."""
    lines = F.transform(lines, lambda s: F.regexp_replace(s, "^neither the name of .* nor the names of (its|their) contributors",
                                                          "neither the name of the copyright holder nor the names of its contributors"))
    known = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    return F.array_compact(F.transform(lines, lambda s: F.try_element_at(known, s)))


def _licences(identifiers: Column, rules: list[tuple[str, list[str]]]) -> Column:
    """The licences whose rules fit. What one rule has used is not there for later ones."""
    row = F.concat(F.lit(" "), F.array_join(identifiers, "  "), F.lit(" "))
    steps = F.array(*(F.struct(F.lit(licence).alias("licence"), F.lit(f" {'  '.join(names)} ").alias("shown")) for licence, names in rules))

    def apply(seen: Column, rule: Column) -> Column:
        fits = F.contains(seen["row"], rule["shown"])
        return F.struct(F.replace(seen["row"], rule["shown"], F.lit(" | ")).alias("row"),
                        F.when(fits, F.array_append(seen["found"], rule["licence"])).otherwise(seen["found"]).alias("found"))

    return F.aggregate(steps, F.struct(row.alias("row"), F.array().cast("array<string>").alias("found")), apply, lambda seen: seen["found"])


def find_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sentences: dict[str, str] | None = None,
                  rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """Per document that shows a licence: ``doc_id``, ``licences`` and ``sentences``.

    ``sentences`` lists the identifiers of all known sentences in their order, and
    ``licences`` the different licences that the rules find in it. A known sentence with
    a colon or semicolon has an identifier for each part, and only all parts in a row
    stand for it. Each text is read twice: line by line for short notices, and by
    paragraphs, without comment marks, for wrapped ones; ``sentences`` is the longer of
    both lists. Null and empty texts and texts without a rule that fits give no row;
    repeated rows stay repeated.
    """
    known = docs.sparkSession.createDataFrame(list((sentences or SENTENCES).items()), "name string, text string")
    known = known.select("name", _by_line(F.col("text")).alias("line"), _by_paragraph(F.col("text")).alias("paragraph")).collect()
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(F.col(doc_id).alias("id"), _by_line(body).alias("line"), _by_paragraph(body).alias("paragraph"))
    names: dict[str, dict[str, str]] = {"line": {}, "paragraph": {}}
    parts: dict[str, dict[str, list[str]]] = {"line": {}, "paragraph": {}}
    for row in known:
        for way in names:
            plain = [p for p in row[way] if p]
            for k, part in enumerate(plain, 1):
                names[way].setdefault(part, row["name"] if len(plain) == 1 else f"{row['name']}.{k}")
            parts[way][row["name"]] = [names[way][p] for p in plain]
    may = [F.arrays_overlap(way, F.array(*map(F.lit, names[way]))) for way in names]
    found = found.where(may[0] | may[1]).select("id", *(_identifiers(F.col(way), names[way]).alias(way) for way in names))
    shown = [_licences(F.col(way), [(licence, [p for step in steps for p in parts[way][step]]) for licence, steps in rules or RULES]) for way in names]
    longer = F.when(F.size("paragraph") > F.size("line"), F.col("paragraph")).otherwise(F.col("line"))
    return (found.select(F.col("id").alias(doc_id), F.array_sort(F.array_union(*shown)).alias("licences"), longer.alias("sentences"))
            .where(F.size("licences") > 0))
