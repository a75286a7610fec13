"""Known licences found in texts: two texts are the same licence if they are equal once what may vary is taken out.

Short notices are looked up by the digests of lines and paragraphs, longer ones anywhere in a text.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Short public licences and notices by SPDX identifier. The folder license_texts holds the longer licences.
LICENSES = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS
IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC0-1.0", """CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT PROVIDE LEGAL SERVICES. DISTRIBUTION OF THIS
DOCUMENT DOES NOT CREATE AN ATTORNEY-CLIENT RELATIONSHIP. CREATIVE COMMONS PROVIDES THIS INFORMATION ON AN "AS-IS" BASIS.
CREATIVE COMMONS MAKES NO WARRANTIES REGARDING THE USE OF THIS DOCUMENT OR THE INFORMATION OR WORKS PROVIDED HEREUNDER, AND
DISCLAIMS LIABILITY FOR DAMAGES RESULTING FROM THE USE OF THIS DOCUMENT OR THE INFORMATION OR WORKS PROVIDED HEREUNDER."""),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]

#: How the GNU licences are stated in source files: SPDX identifier, name and number.
GNU = [("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
       ("LGPL-2.0", "Library General Public License", "2"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
       ("LGPL-3.0", "Lesser General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3")]
GNU_NOTICE = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, "
GNU_VERSIONS = [("only", "version {} of the License."), ("only", "version {}."),
                ("or-later", "version {} of the License, or (at your option) any later version."),
                ("or-later", "either version {} of the License, or (at your option) any later version.")]

ANYWHERE = 15  # words from which on a text is looked for anywhere; shorter ones must be a line or a paragraph
TERMS_END = "END OF TERMS AND CONDITIONS"  # what follows in a licence tells how to apply it, and is often left out

#: Spellings that mean the same in a licence, as (pattern, common form), applied to normalised text. A space stands
#: for any white space.
SPELLINGS = [(r"\b(sub)?licen[cs](e[ds]?|ing|ees?|ors?)\b", "$1licens$2"), (r"\bmerchantibility\b", "merchantability"),
             (r"\bnon infringement\b", "noninfringement"), (r"\bcopyright (owner|holder)", "copyright holder"),
             (r"\bhttps\b", "http"),
             # Names of holders, and addresses.
             (r"\bneither the names? [^.]{1,150}? nor the names of (its|their|any|other)? ?contributors\b", "neither the names of contributors"),
             (r"\bsoftware is provided by [^.]{1,150}? as is\b", "software is provided by the holders as is"),
             (r"\bin no event shall [^.]{1,150}? be liable\b", "in no event shall the holders be liable"),
             (r"\b(51 franklin st(reet)?|59 temple place)( suite 330| fifth floor)? boston ma 0211[01] 130[17],? usa\b", "")]
#: Every text that a spelling changes holds one of these.
SPELLED = ["licen", "merchantib", "infringement", "copyright", "https", "contributors", "provided", "liable", "franklin", "temple"]

#: What may stand beside a licence in a document that is nothing else: its title, of so many words at most.
TITLE_WORDS = 60
TITLE = (r"^((the|a|this|software|is|under|mit|expat|x11|isc|new|modified|revised|simplified|original|bsd|zero|zlib|boost|artistic|preamble|"
         r"apache|mozilla|gnu|lesser|library|affero|general|public|free|documentation|unlicens\w*|licens\w*|creative|commons|legal|code|cc0|"
         r"universal|all|rights|reserved|version|v?[0-9]+|clause|january|february|june|november|august|th|17th|http|www|apache|opensource|fsf|org|for|more|information|please|refer|to|"
         r"licenses|spdx|identifier|end|of|terms|and|conditions)( |$))*$")


def canonical_lines(text: Column) -> Column:
    """A text without what may vary: letter case, punctuation, copyright lines, list marks, equivalent spellings.
    Lines stay apart, and an empty one parts paragraphs."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\p{N}\n©]*(copyright\b|©)[^\n]*([0-9]{4}|©|\(c\)|yyyy)[^\n]*$", " ")
    text = F.regexp_replace(text, r"(?m)^[^\p{L}\p{N}\n]*([0-9]{1,2}|[a-z])[.)](?=\s)", " ")
    text = F.regexp_replace(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "), " ?\n ?", "\n")

    def spelled(t: Column) -> Column:
        common = t
        for pattern, form in SPELLINGS:
            common = F.regexp_replace(common, pattern.replace(" ", r"\s+").replace(r"\s+?", r"\s*"), form)
        return F.when(F.array_contains(F.array(*[F.contains(t, F.lit(s)) for s in SPELLED]), True), common).otherwise(t)

    return F.transform(F.array(F.trim(text)), spelled)[0]


def paragraphs(lines: Column) -> Column:
    """The paragraphs of canonical lines, each as one line."""
    return F.transform(F.split(lines, "\n\n+"), lambda p: F.trim(F.translate(p, "\n", " ")))


def canonical(text: Column) -> Column:
    """A text without what may vary, line breaks included."""
    return F.trim(F.array_join(paragraphs(canonical_lines(text)), " "))


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text) of the licences above and of those in license_texts, with and without their instructions for use."""
    rows = list(LICENSES)
    for name, title, number in GNU:
        rows += [(f"{name}-{kind}", GNU_NOTICE.format(title) + version.format(number)) for kind, version in GNU_VERSIONS]
    for file in files(__package__).joinpath("license_texts").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        rows += [(name, text)] + ([(name, text[:text.index(TERMS_END)])] if TERMS_END in text else [])
    return spark.createDataFrame(rows, "license string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per id of `docs`: license (the document is this licence and at most its title, else null) and notices
    (licences that stand in it, sorted).

    `known` (license, text) holds the licences to look for. Texts of at least ANYWHERE words are found anywhere in a
    document, however its lines and paragraphs are broken; shorter ones if a line or a paragraph is equal. A notice
    that is part of a longer licence found does not count again. If two have equal canonical texts, the first by name
    counts. Null, empty and unmatched texts have no licence and no notices. Rows with the same id share what is found.
    An empty table gives no rows, and other columns are not read.

    Each text is brought into canonical form once. The longer licences go to all tasks; the short ones are a table of
    digests, which Spark sends to all tasks if it is small. Only matches are shuffled."""
    table = (known.select("license", canonical(F.col("text")).alias("text")).where("text <> ''")
             .groupBy("text").agg(F.min("license").alias("license")))
    long = F.size(F.split("text", " ")) >= ANYWHERE
    short = table.where(~long).select(F.sha2("text", 256).alias("digest"), F.col("license").alias("short"))
    # Longest first, so that a notice within a longer licence is taken out with it.
    size = F.length("text")
    sought = table.agg(F.sort_array(F.collect_list(F.when(long, F.struct(size.alias("size"), F.concat(F.lit(" "), "text", F.lit(" ")).alias("text"), "license"))), asc=False).alias("sought"),
                       F.coalesce(F.max(F.when(~long, size)), F.lit(0)).alias("longest"))
    lines = docs.select(F.col(id_col).alias("id"), canonical_lines(F.coalesce(F.col(text_col), F.lit(""))).alias("lines")).where("lines <> ''")
    rows = lines.withColumn("paragraphs", paragraphs(F.col("lines"))).withColumn(
        "text", F.concat(F.lit(" "), F.trim(F.array_join("paragraphs", " ")), F.lit(" "))).crossJoin(F.broadcast(sought))

    def take(state: Column, one: Column) -> Column:
        return F.when(F.contains(state["rest"], one["text"]), F.struct(
            F.replace(state["rest"], F.rtrim(one["text"]), F.lit(" ")).alias("rest"), F.array_append(state["found"], one["license"]).alias("found"))).otherwise(state)

    start = F.struct(F.col("text").alias("rest"), F.array().cast("array<string>").alias("found"))
    rows = rows.withColumn("long", F.aggregate("sought", start, take))
    beside = F.trim(F.regexp_replace("long.rest", " +", " "))
    # A pattern that repeats a group needs stack for every word, so it only sees texts short enough for a title.
    title = F.when(F.size(F.split(beside, " ")) <= TITLE_WORDS, beside.rlike(TITLE)).otherwise(False)
    alone = F.when(F.size("long.found") > 0, (F.size(F.array_distinct("long.found")) == 1) & title).otherwise(False)
    part = lambda whole, digest, license: F.struct(whole.alias("whole"), digest.alias("digest"), license.alias("license"))
    none = F.lit(None).cast("string")
    blocks = F.filter(F.array_distinct(F.concat(F.split("lines", "\n"), "paragraphs")), lambda b: (b != "") & (F.length(b) <= F.col("longest")))
    parts = F.concat(F.transform("long.found", lambda name: part(alone, none, name)),
                     F.transform(blocks, lambda b: part(b == F.trim("text"), F.sha2(b, 256), none)))
    found = (rows.select("id", F.explode(parts).alias("part")).select("id", "part.*").join(short, "digest", "left")
             .withColumn("license", F.coalesce("license", "short")).where("license IS NOT NULL")
             .groupBy("id").agg(F.min(F.when(F.col("whole"), F.col("license"))).alias("license"),
                                F.array_sort(F.collect_set("license")).alias("notices")))
    ids = docs.select(F.col(id_col).alias("doc"))
    return ids.join(found, F.col("doc").eqNullSafe(F.col("id")), "left").select(
        F.col("doc").alias(id_col), "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
