"""Recognise licence texts and notices by a digest of their canonical form."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.llm.text import whole_text
from rillflow.session import ship_package

_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted")
_NO_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
    "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
    "PERFORMANCE OF THIS SOFTWARE.")
#: Licence names and texts: whole licences, and the one-line notices that stand for longer ones.
KNOWN_LICENCES = (
    ("MIT", "MIT License\n\n"
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
     "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
     "persons to whom the Software is furnished to do so, subject to the following conditions:\n\n"
     "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
     "Software.\n\n"
     'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
     "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
     "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
     "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("ISC", f"{_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n\n"
     f"{_NO_WARRANTY}"),
    ("0BSD", f"{_GRANT}.\n\n{_NO_WARRANTY}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:\n"
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer.\n"
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution.\n")
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.\n")
_BSD_NO_WARRANTY = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
#: Headings that short licences have or lack.
TITLES = {"MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"), "ISC": ("ISC License",),
          "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
          "BSD-2-Clause": ("BSD 2-Clause License",), "BSD-3-Clause": ("BSD 3-Clause License",)}
#: Long licences, each in a file that has its name.
TEXTS = Path(__file__).parent / "licence_texts"
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
#: A line that states a copyright has a sign, a year, a blank to fill in or a holder's name. Licences also begin
#: lines with "copyright notice" and the like, in capitals too, and with (c) as the number of a paragraph.
COPYRIGHT_LINE = re.compile(
    r"^\W*(?:©|all rights reserved|\(c\)\W*(?:copyright\b|\d{4})|\(c\)\s+(?-i:[A-Z][\w.'-]*\s+[A-Z])"
    r"|copyright\b(?:\W*(?:\(c\)|©|\d{4}|[\[<{])"
    r"|[\s:]+(?:by\s+)?(?!(?:holders?|owners?|notices?|licen[cs]es?|laws?|statements?|disclaimers?|interests?|treaty|and|or"
    r"|in|on|to|also|line|is|of|for|protection|permission)\b)(?-i:[A-Z])))", re.IGNORECASE)
#: Spellings that licences use for one another.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense", "v2": "2", "v3": "3",
    "authorise": "authorize", "authorised": "authorized", "organisation": "organization", "favour": "favor",
    "merchantibility": "merchantability", "creative": "cc", "noncommercial": "nc",
    "attribution": "by", "sharealike": "sa", "version": "", "commons": "",
}
WORD = re.compile(r"[^\W_]+")


def canonical(line: str) -> str:
    """A line's words in lower case and one spelling, without punctuation; nothing for a copyright line."""
    if COPYRIGHT_LINE.match(line):
        return ""
    words = (SPELLINGS.get(w, w) for w in WORD.findall(line.lower()))
    return " ".join(filter(None, words))


def digests(text: str) -> list[tuple[int, bytes]]:
    """Digests of the whole text (number 0) and of each of its lines (from 1) that has words."""
    lines = [canonical(line) for line in text.split("\n")]
    found = [(n, line) for n, line in enumerate(lines, 1) if line]
    if found:
        found.append((0, " ".join(line for _, line in found)))
    return [(n, hashlib.blake2b(s.encode("utf-8", "replace"), digest_size=16).digest()) for n, s in found]


def whole_licences() -> list[tuple[str, str]]:
    """Names and texts of the common licences, with and without their headings and appendices."""
    bodies = [(name, text.removeprefix("MIT License")) for name, text in KNOWN_LICENCES[:3]]
    for name, terms in (("BSD-2-Clause", _BSD), ("BSD-3-Clause", _BSD + _BSD_NAMES)):
        for text in (terms, re.sub(r"(?m)^\d\. ", "* ", terms)):
            bodies += [(name, text + _BSD_NO_WARRANTY),
                       (name, text + _BSD_NO_WARRANTY.replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR"))]
    found = [(name, f"{title}\n\n{text}") for name, text in bodies for title in ("", *TITLES[name])]
    for file in sorted(TEXTS.glob("*.txt")):
        text = file.read_text("utf-8")
        terms, end, _ = text.partition(END_OF_TERMS)
        found += [(file.stem, part) for part in {text, terms, terms + end}]
    return found


def _digest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, lines, found = [], [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            for n, digest in digests(text.as_py()):
                ids.append(doc_id)
                lines.append(n)
                found.append(digest)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lines, pa.int32()),
                                          pa.array(found, pa.binary())], ["doc_id", "line", "digest"])


def scan_licences(docs: DataFrame, licences: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """Find documents that are a known licence, and lines that are one or its notice.

    Case, punctuation, copyright lines, line breaks and variant spellings don't
    matter; all other words must agree. ``licences`` gives names and texts
    (default: the common licences and their notices); the list is broadcast, so it
    must be small (thousands of texts are).

    Returns one row per match: doc_id, line (from 1; 0 for the whole text) and
    licence. A text of one line that matches is reported as a whole and as a line.
    Null and empty texts match nothing; repeated rows have their matches repeated.
    """
    spark = docs.sparkSession
    ship_package(spark)
    if licences is None:
        licences = [*KNOWN_LICENCES, *whole_licences()]
    known = sorted({(dict(digests(text))[0], name) for name, text in licences if digests(text)})
    table = F.broadcast(spark.createDataFrame(known, "digest binary, licence string"))
    rows = docs.select("doc_id", whole_text().alias("text"))
    return (rows.mapInArrow(_digest_rows, "doc_id long, line int, digest binary")
            .join(table, "digest").select("doc_id", "line", "licence"))
