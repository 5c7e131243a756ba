"""Recognising licences by the digest of their canonical text.

Two copies of a licence differ in case, punctuation, line breaks, who holds the
copyright and a few spellings.  Without these, whole texts are equal or not, so one
hash join against the digests of known licences finds them.  The same holds for a
line of a document that is a licence notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that mean the same, and the one that is kept.
SPELLINGS = {
    "licence": "license",
    "sub-license": "sublicense",
    "non-infringement": "noninfringement",
    "merchantibility": "merchantability",
    "https:": "http:",
    "&": " and ",
}

#: Lines that say who holds the copyright: a sign, a year or a name follows the word.  Sentences
#: of a licence that happen to begin a line with "copyright" or "(c)" are not among them.
NOTICE = (
    r"(?m)^[^\p{L}\p{N}\n(©]*+(?:©|(?i:copyright)[ \t:,]*+(?:(?i:\(c\))|©|(?i:by[ \t]+)?[<\[({]?(?:\d{4}|(?i:y{4}|year)\b))"
    r"|(?i:\(c\))[ \t]*+(?i:copyright|[<\[({]?\d{4})"
    r"|[Cc]opyright[ \t:,]++(?:by[ \t]+)?(?!(?:Holder|Owner|Notice|Law|Licen[cs]e|Act|Right|Treaty))\p{Lu}\p{Ll}*)[^\n]*+$"
)


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form: lower-case words joined by one space, without copyright notices or empty ones."""
    plain = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), NOTICE, ""))
    for other, kept in SPELLINGS.items():
        plain = F.replace(plain, F.lit(other), F.lit(kept))
    lines = F.split(F.regexp_replace(plain, r"[^\p{L}\p{N}\n]++", " "), "\n")
    return F.filter(F.transform(lines, lambda line: F.trim(line)), lambda line: line != "")


def digests(known: DataFrame) -> DataFrame:
    """``license`` and ``digest`` for rows with ``license`` and ``text``; the first name holds where texts agree."""
    whole = F.array_join(canonical_lines(F.col("text")), " ")
    return known.select(F.sha2(whole, 256).alias("digest"), "license").groupBy("digest").agg(F.min("license").alias("license"))


def scan(df: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each different pair of ``key`` and text: its ``digest``, the ``license`` that the
    whole text is (else null), and ``notices``, the licences that its lines name, sorted.

    ``known`` holds digests as from :func:`digests`.  A null text counts as an empty one,
    which is no licence.  Lines are joined where they are read; only one row per text
    is exchanged.
    """
    lines = canonical_lines(F.col(text))
    texts = df.select(F.col(key).alias("_key"), lines.alias("_lines"))
    texts = texts.withColumn("_whole", F.sha2(F.array_join("_lines", " "), 256))
    parts = texts.select("_key", "_whole", F.explode(F.concat(F.array("_whole"), F.transform("_lines", lambda line: F.sha2(line, 256)))).alias("digest"))
    found = parts.join(known, "digest", "left").groupBy("_key", "_whole").agg(
        F.max(F.when(F.col("digest") == F.col("_whole"), F.col("license"))).alias("license"),
        F.array_sort(F.collect_set("license")).alias("notices"),
    )
    return found.select(F.col("_key").alias(key), F.col("_whole").alias("digest"), "license", "notices")
