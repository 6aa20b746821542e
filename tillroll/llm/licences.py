"""Recognise texts that are a known licence or licence notice, whatever their typing.

Two copies of a licence differ in case, punctuation, line breaks, titles, copyright lines,
list marks and spelling.  With these taken out, equal licences have equal digests, and looking for them
is a plain join.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# One-line notices that stand for a licence.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]

# Spellings that mean the same in a licence, in lower case.
EQUIVALENTS = [
    ("licence", "license"),
    ("sub-license", "sublicense"),
    ("non-infringement", "noninfringement"),
    ("acknowledgement", "acknowledgment"),
    ("copyright owner", "copyright holder"),
    ("all rights reserved", ""),
    ("https://", "http://"),
    ("the regents and contributors", "the copyright holders and contributors"),
    ("the regents or contributors", "the copyright holder or contributors"),
]

# The line that ends the terms of a licence; advice on its use may follow.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Addresses of the Free Software Foundation, of which a copy has the one of its time.
ADDRESSES = [
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
]

# A line that starts with a copyright word and sign, or with one of them and a year or a place for one.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:copyright[^\p{L}\p{N}\n]*(?:c\)|©)|(?:(?:copyright|c\)|©)[^\p{L}\p{N}\n]*)+(?:\d{4}|year|yyyy))[^\n]*$"
)

# The number or letter of a list item at the start of a line.
LIST_MARK = r"(?m)^[^\p{L}\p{N}\n]*(?:\d{1,2}|[a-z])[.)][ \t]+"

# Whose name the third clause of a BSD licence protects.
PROTECTED_NAME = r"neither\s+the\s+names?\s+of\s+[^.;]{1,200}?\s+nor\s+the\s+names\s+of\s+(?:its|the|any)\s+contributors"

# Lines at the start of a text that consist of the words of licence titles only.
_TITLE_WORD = (
    r"(?:the|mit|isc|zlib|libpng|expat|x11|0?bsd|clause|zero|two|three|new|or|revised|simplified|modified|license|licenses|apache|gnu|"
    r"lesser|library|general|public|mozilla|creative|commons|legal|code|cc0|universal|version|v?\d|http|www|org|"
    r"january|february|june|november|(?:19|20)\d\d)"
)
TITLE_LINES = rf"\A(?:[^\p{{L}}\p{{N}}]*+{_TITLE_WORD}(?:[^\p{{L}}\p{{N}}\n]++{_TITLE_WORD})*+[^\p{{L}}\p{{N}}\n]*+(?:\n|\z))++"


def canonical_lines(text: Column) -> Column:
    """The text in lower case and usual spelling, without its title, copyright lines and list marks."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    for other, usual in EQUIVALENTS:
        text = F.replace(text, F.lit(other), F.lit(usual))
    text = F.regexp_replace(F.regexp_replace(text, TITLE_LINES, ""), LIST_MARK, "")
    return F.regexp_replace(text, PROTECTED_NAME, "neither the name of the copyright holder nor the names of its contributors")


def _variants(text: str) -> set[str]:
    """A licence with and without what follows its terms, and with each address."""
    terms, end, _ = text.partition(END_OF_TERMS)
    cut = {text, terms, terms + end}
    pattern = re.compile(r"[\s,]+".join(re.escape(word) for word in re.split(r"[\s,]+", ADDRESSES[0])))
    return cut | {pattern.sub(address, t) for t in cut for address in ADDRESSES}


def digest(lines: Column) -> Column:
    """A digest of the letters and digits of a text; null if it has none."""
    words = F.trim(F.regexp_replace(lines, r"[^\p{L}\p{N}]+", " "))
    return F.when(words != "", F.sha2(words, 256))


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``licence_id`` and ``digest`` of licences given as (id, text), or of those that come with the library."""
    if texts is None:
        files = sorted((Path(__file__).parent / "licence_texts").iterdir())
        texts = NOTICES + [(p.stem, text) for p in files for text in sorted(_variants(p.read_text()))]
    rows = F.array(*[F.struct(F.lit(i).alias("licence_id"), F.lit(t).alias("text")) for i, t in texts])
    known = spark.range(1).select(F.inline(rows))
    return known.select("licence_id", digest(canonical_lines(F.col("text"))).alias("digest")).distinct()


def licensed_texts(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that are a known licence as a whole, or have a line that is a known notice.

    Returns ``doc_id``, ``licence_id`` and ``whole`` (false if a line matched) once for
    each match; repeated rows give one.  ``known`` holds ``licence_id`` and ``digest``
    (see :func:`known_licences`).  Null and empty texts match nothing, a null id stays
    null, an empty table gives an empty result, and further columns are ignored.
    """
    prepared = docs.select(F.col(id_col).alias("doc_id"), canonical_lines(F.col(text_col)).alias("text"))
    parts = F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("part"))),
        F.transform(F.array_distinct(F.split("text", "\n")), lambda line: F.struct(F.lit(False).alias("whole"), line.alias("part"))),
    )
    parts = prepared.select("doc_id", F.inline(parts)).select("doc_id", "whole", digest(F.col("part")).alias("digest"))
    return parts.join(known, "digest").select("doc_id", "licence_id", "whole").distinct()
