"""Licences of files, from notices and licence texts in them or from licence files above them.

Texts are sparse TF-IDF vectors, compared by cosine with known ones: the whole of a licence file
with full licence texts, each line with one-line notices, and windows of several lines with
notices, source headers and short licences. A file without any inherits from the licence file in
the nearest directory above it, found by joining directories with their ancestors.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import staged


#: Full texts by SPDX identifier, and below them the headers that source files carry.
TEXTS = Path(__file__).with_name("licences")
#: What licences are called in one-line notices.
NAMES = {
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPL v3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPL v2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPL v3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1", "LGPL v2.1", "LGPLv2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPL v3", "LGPLv3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    "Zlib": ["zlib License"],
}
NOTICES = [(name, f"{start} {called}") for name, names in NAMES.items() for called in names
           for start in ("Licensed under the", "Released under the", "This project is licensed under the")]
#: The line that names a licence by its identifier, also where later versions are allowed.
NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in [*NAMES, *(n.replace("-only", "-or-later") for n in NAMES if n.endswith("-only"))]]
LEAST_COSINE = 0.75
#: Words of a licence that is short enough to stand in source files.
SHORT = 300
#: Words too common to tell texts apart.
COMMON = "a all an and any are as at be for from has have if in is it its may not of on or such that the these this to under which with you your"
WORD = rf"(?<![a-z0-9])(?!(?:{COMMON.replace(' ', '|')})(?![a-z0-9]))[a-z0-9]+(?:\.[0-9]+)*"
#: Lines, sentences, and what follows from "licensed" on: where a notice can start.
START = r"[\r\n]+|(?<=[.!?:;])\s+|\s+(?=(?i:licensed|released)\s)"
#: Texts without any of these hold no notice.
MARK = r"(?i)licen[cs]|released|permission|redistribut|warrant"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-][^/]*)?$"
#: What a licence file without a known licence says; notice files may be mere credits.
UNKNOWN = "unknown"
TERMS_FILE = r"(?i)(^|/)(licen[cs]e|copying)([.-][^/]*)?$"


def known_texts() -> tuple[list[tuple[str, str]], list[tuple[str, str]]]:
    """Full licence texts, and passages to look for in other files, as ``(license, text)``."""
    full, headers = ([(p.stem, p.read_text("utf-8")) for p in sorted(folder.glob("*.txt"))] for folder in (TEXTS, TEXTS / "headers"))
    return full, headers + [(name, text) for name, text in full if len(text.split()) <= SHORT]


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def lookup(numbers: dict[str, float]) -> Column:
    """Constant map from words to numbers in parts by first letter, as maps are searched from end to end."""
    parts: dict[str, list[str]] = {}
    for word, x in sorted(numbers.items()):
        parts.setdefault(word[0], []).append(f"{word}:{x!r}")
    return F.expr("map(" + ", ".join(f"'{first}', cast(str_to_map('{','.join(part)}') as map<string,double>)" for first, part in parts.items()) + ")")


def found(numbers: Column, word: Column, default: float) -> Column:
    return F.coalesce(numbers[F.substring(word, 1, 1)][word], F.lit(default))


class Templates:
    """Unit TF-IDF vectors of known texts. A text that reaches the least cosine with one has at
    least ``fewest`` of its words, and one of ``needed``: without them too little is left. A single
    word, such as the German "mit", is never enough."""

    def __init__(self, texts: list[tuple[str, str]], least: float):
        counts = [(name, Counter(re.findall(WORD, text.lower()))) for name, text in texts]
        among = Counter(word for _, words in counts for word in words)
        idf = {word: 1 + math.log((1 + len(texts)) / (1 + n)) for word, n in among.items()}
        self.least, self.idf, self.unknown = least, lookup(idf), 1 + math.log(1 + len(texts))
        self.words, self.longest, rows = F.split(F.lit(" ".join(sorted(idf))), " "), max(words.total() for _, words in counts), []
        for name, words in counts:
            norm = math.sqrt(sum((n * idf[w]) ** 2 for w, n in words.items()))
            vector = {w: n * idf[w] / norm for w, n in words.items()}
            left, needed = 1.0, []
            for word, weight in sorted(vector.items(), key=lambda x: (-x[1] * len(x[0]), x[0])):  # rare in other lines
                if left < least ** 2 - 1e-9:
                    break
                needed.append(word)
                left -= weight ** 2
            held, fewest = 0.0, 0
            for weight in sorted(vector.values(), reverse=True):
                if held >= least ** 2 - 1e-9:
                    break
                held, fewest = held + weight ** 2, fewest + 1
            rows.append(F.struct(F.lit(name).alias("license"), F.lit(words.total()).alias("size"), F.lit(max(2, fewest)).alias("fewest"),
                                 F.split(F.lit(" ".join(sorted(vector))), " ").alias("words"),
                                 F.split(F.lit(" ".join(needed)), " ").alias("needed"), lookup({w: x * idf[w] for w, x in vector.items()}).alias("weights")))
        self.rows = F.array(*rows)

    def norm(self, words: Column) -> Column:
        zero = F.struct(F.lit("").alias("word"), F.lit(0.0).alias("run"), F.lit(0.0).alias("sum"))

        def add(state: Column, word: Column) -> Column:
            # Words come sorted. (run + w)^2 - run^2 turns a word's sum of squares into the square of its sum.
            weight, run = found(self.idf, word, self.unknown), F.when(word == state["word"], state["run"]).otherwise(0.0)
            return F.struct(word.alias("word"), (run + weight).alias("run"), (state["sum"] + weight * (weight + 2 * run)).alias("sum"))

        return F.aggregate(F.sort_array(words), zero, add, lambda s: F.sqrt(s["sum"]))

    def nearest(self, rows: Column, words: Column) -> Column:
        """The nearest of some templates as ``(cosine, license)``, or null below the least cosine."""
        score = lambda t: F.struct((F.aggregate(words, F.lit(0.0), lambda s, w: s + found(t["weights"], w, 0.0)) / self.norm(words)).alias("cosine"),
                                   t["license"].alias("license"))
        return F.array_max(F.filter(F.transform(sharing(rows, words), score), lambda s: s["cosine"] >= self.least))

    def nearest_start(self, rows: Column, words: Column) -> Column:
        """The same, with each template compared with as many of the first words as it has itself."""
        def score(t: Column) -> Column:
            return bound(F.slice(words, F.lit(1), t["size"]), lambda some: self.nearest(F.array(t), some))

        return F.array_max(F.transform(sharing(rows, words), score))

    def nearest_part(self, lines: Column) -> Column:
        """The template nearest to any of the lines, given as words, or to what starts with one."""
        reach = 2 + self.longest // 4  # lines that a passage takes, if they hold four words

        def search(rows: Column) -> Column:
            hits = bound(F.array_distinct(F.flatten(F.transform(rows, lambda t: t["needed"]))), lambda needed: F.filter(
                F.sequence(F.lit(1), F.size(lines)), lambda i: F.arrays_overlap(F.element_at(lines, i), needed)))
            starts = F.array_distinct(F.flatten(F.transform(hits, lambda i: F.sequence(F.greatest(i - reach, F.lit(1)), i))))
            return F.array_max(F.transform(starts, lambda i: F.array_max(F.array(
                bound(F.element_at(lines, i), lambda line: self.nearest(rows, line)),
                bound(F.slice(F.flatten(F.slice(lines, i, F.lit(2 * reach))), 1, self.longest), lambda some: self.nearest_start(rows, some))))))

        held = F.array_intersect(self.words, F.flatten(lines))
        return bound(bound(held, lambda words: sharing(self.rows, words)), lambda rows: F.when(F.size(rows) > 0, search(rows)))


def sharing(rows: Column, words: Column) -> Column:
    """Templates that have enough of the words to be near."""
    return F.filter(rows, lambda t: F.size(F.array_intersect(t["words"], words)) >= t["fewest"])


def with_best_notice(files: DataFrame, notices: list[tuple[str, str]], least: float) -> DataFrame:
    """Replace ``text`` by ``own``: the known text nearest to it or to a part of it, as ``(cosine,
    license)``, or null below ``least``. Texts are judged where they lie."""
    full, passages = known_texts()
    lines, inside, whole = (Templates(texts, least) for texts in (notices, passages, full))
    text = F.coalesce("text", F.lit(""))
    parts = F.filter(F.transform(F.split(text, START), words_of), lambda words: F.size(words) > 0)
    part = F.when(text.rlike(MARK), bound(parts, lambda words: F.array_max(F.array(lines.nearest_part(words), inside.nearest_part(words)))))
    all_of_it = F.when(is_licence_file(F.col("path")), bound(words_of(text), lambda words: whole.nearest(whole.rows, words)))
    return files.withColumn("own", F.coalesce(all_of_it, part)).drop("text")


def is_licence_file(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1).rlike(LICENCE_FILE)


def scan_licenses(files: DataFrame, notices: dict[str, str] | None = None, least: float = LEAST_COSINE,
                  id_col: str = "doc_id", path_col: str = "path", text_col: str = "text") -> DataFrame:
    """Find the licence of every file.

    Returns one row per input row: ``doc_id``, ``path``, ``license``, ``cosine`` of its notice,
    and ``found_in``: the file itself, or the directory whose licence file it inherits from ("" is
    the top). All are null for a file without either. If a licence file as a whole is a known
    licence, that counts, otherwise the nearest of the notices, headers and short licences in a
    file, of equally near ones the last by name. A licence file that resembles none, an empty one
    too, is "unknown" without a cosine, and so are the files below that would inherit from it:
    what lies further up doesn't hold for them. ``notices`` replaces the one-line notices. Null
    texts hold no notice, null paths inherit nothing. An empty table gives an empty result;
    further columns are ignored.
    """
    path = F.col(path_col)
    folder = F.when(path.isNotNull(), F.regexp_extract(path, r"^(.*)/[^/]*$", 1))
    rows = files.select(F.col(id_col).alias("doc_id"), path.alias("path"), folder.alias("folder"), F.col(text_col).alias("text"))
    judged = with_best_notice(rows, list(notices.items()) if notices else NOTICES, least)
    unknown = F.struct(F.lit(None).cast("double").alias("cosine"), F.lit(UNKNOWN).alias("license"))
    own = staged(judged.withColumn("own", F.coalesce("own", F.when(F.col("path").rlike(TERMS_FILE), unknown))), "notices")
    licensed = (own.where(F.col("own").isNotNull() & is_licence_file(F.col("path")))
                .groupBy(F.col("folder").alias("above")).agg(F.max("own").alias("theirs")))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, F.lit(1), k), "/"))
    nearest = (own.select("folder").where("folder is not null").distinct().withColumn("above", F.explode(F.array_distinct(above)))
               .join(licensed, "above").groupBy("folder").agg(F.max_by(F.struct("above", "theirs"), F.length("above")).alias("from")))
    return own.join(nearest, "folder", "left").select(
        "doc_id", "path", F.coalesce("own.license", "from.theirs.license").alias("license"), F.coalesce("own.cosine", "from.theirs.cosine").alias("cosine"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("from.above")).alias("found_in"))
