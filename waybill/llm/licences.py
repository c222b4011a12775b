"""Licence texts and notices among documents, by digests of their canonical form.

The canonical form ignores case, punctuation, spacing, copyright lines and
spelling variants. A document is compared as a whole with known licence texts,
whatever title it has, and line by line with the short notices that name a
licence. The digests meet in a hash join; only lines as long as some known
notice are looked up.
"""

from __future__ import annotations

import pkgutil
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.tables import read

#: Spellings that count as equal, and the one that stands for both.
EQUIVALENT = (("licence", "license"), ("sub-license", "sublicense"),
              ("non-commercial", "noncommercial"), ("organisation", "organization"),
              ("acknowledgement", "acknowledgment"), ("whilst", "while"),
              ("copyright holder", "copyright owner"), ("http://", "https://"), ("©", "(c)"))
#: A canonical line that names who holds the copyright. Licence texts also have lines that
#: start with the word: "copyright notice and this permission notice appear in all copies".
_HOLDER = (r"^(c )?copyright (c\b|\d|(?!(notices?|owners?|ownership|licenses?|laws?|line|disclaimer|"
           r"interests?|permission|treaty|statement|patent|doctrines|resulting|those|like|also|and|or|"
           r"of|on|if|in|is|are|to|the (software|library|program))\b))|^c \d{4}\b|^all rights reserved$")
#: Titles in front of a licence's own words, in canonical form.
_TITLES = (r"^((the )?(license|mit( license)?( mit)?|expat license|isc license( isc)?|"
           r"((new|modified|revised|simplified) )?bsd( [23] clause)?( (new or revised|simplified))?"
           r"( license)?|apache license|gnu ((lesser|library) )?general public license|"
           r"gnu free documentation license|mozilla public license|creative commons legal code|"
           r"cc0 1 0 universal|version \d( \d)?( (\d+ )?[a-z]+ \d{4})?|"
           r"https www apache org licenses) )+")
#: The publisher's postal address, which changed while the licences did not.
_ADDRESS = (r" ?\b(51 franklin st(reet)? fifth floor|59 temple place( suite 330)?|675 mass ave) "
            r"(boston|cambridge) ma \d{5}( \d{4})?( usa)?\b")

_WARRANTY_BSD = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

#: Licences whose texts lie in the folder ``licence_texts``.
FILES = ("Apache-2.0", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0",
         "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0")
#: Ends the terms; the advice after it on how to apply a licence is often left out.
_END = "END OF TERMS AND CONDITIONS"

#: Whole texts of the short licences by their usual names.
TEXTS = {
    "MIT": """MIT License
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """ISC License
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE.""",
    "BSD-2-Clause": f"BSD 2-Clause License{_BSD}{_WARRANTY_BSD}",
    "BSD-3-Clause": f"""BSD 3-Clause License{_BSD}
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
{_WARRANTY_BSD}""",
}

#: One-line notices that put a text under a licence.
NOTICES = (
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                     "International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("CC0-1.0", "Licensed under CC0 1.0."),
)


def canonical_lines(text: Column) -> Column:
    """A text's non-empty lines in canonical form, copyright lines left out."""
    text = F.lower(text)
    for spelling, common in EQUIVALENT:
        text = F.replace(text, F.lit(spelling), F.lit(common))
    lines = F.split(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "), "\n")
    return F.filter(F.transform(lines, lambda line: F.trim(line)), lambda line: (line != "")
                    & ~line.rlike(_HOLDER))


def _whole(lines: Column) -> Column:
    """The canonical form of a whole text: its lines joined, without titles and addresses."""
    joined = F.regexp_replace(F.array_join(lines, " "), _ADDRESS, "")
    return F.trim(F.regexp_replace(joined, _TITLES, ""))


def _filed_texts() -> list[tuple[str, str]]:
    """Licence names and texts from the package's files, with and without what follows the terms."""
    out = []
    for name in FILES:
        text = pkgutil.get_data(__package__, f"licence_texts/{name}.txt").decode()
        terms, end, _ = text.partition(_END)
        out += [(name, t) for t in dict.fromkeys((text, terms + end, terms))]
    return out


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence, scope, text``: whole texts and one-line notices."""
    rows = [(name, "text", text) for name, text in [*TEXTS.items(), *_filed_texts()]]
    # The short licences' conditions are numbered or have bullets.
    rows += [(name, "text", re.sub(r"(?m)^\d\. ", "", text)) for name, text in TEXTS.items()]
    rows += [(name, "notice", text) for name, text in NOTICES]
    return spark.createDataFrame(rows, "licence string, scope string, text string")


def licensed_documents(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, licence, scope``: documents that are, or name, a known licence.

    ``scope`` is ``text`` when the whole document is the licence text and
    ``notice`` when one of its lines is a notice. Each licence counts once per
    document and scope; NULL and empty texts match nothing.
    """
    known = (known.select("licence", "scope", canonical_lines(F.col("text")).alias("lines"))
             .select("licence", "scope", F.when(F.col("scope") == "text", _whole(F.col("lines")))
                     .otherwise(F.array_join("lines", " ")).alias("form")).where("form <> ''"))
    lengths = known.where("scope = 'notice'").agg(F.min(F.length("form")), F.max(F.length("form"))).first()
    low, high = lengths[0] or 0, lengths[1] or -1
    digests = known.select("licence", "scope", F.sha2("form", 256).alias("digest")).distinct()
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    notices = F.transform(F.filter("lines", lambda line: F.length(line).between(low, high)),
                          lambda line: F.struct(F.lit("notice").alias("scope"),
                                                F.sha2(line, 256).alias("digest")))
    whole = F.array(F.struct(F.lit("text").alias("scope"), F.sha2(_whole(F.col("lines")), 256).alias("digest")))
    return (lines.select("doc_id", F.inline(F.concat(whole, notices)))
            .join(digests, ["scope", "digest"]).select("doc_id", "licence", "scope").distinct())


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents are or name."""
    return licensed_documents(read(spark, folder, "documents"), known_licences(spark))
