"""Finding personal data and secrets in texts.

Regular expressions propose spans.  A validator confirms those of kinds that have one
(number ranges, the Luhn sum of cards, the mod-97 rule of bank accounts), and words
shortly before a span raise its score: what a pattern alone can't tell, such as a
national phone number or a secret, counts only where the text names it.

All of it is SQL expressions over whole texts.  Patterns start at the first character
of a run and give nothing back, so a long run of digits or letters is read once.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Code points before a span in which context words count, and the score a span needs.
NEAR, ENOUGH, RAISE = 40, 0.6, 0.4


class Kind(NamedTuple):
    """``hint`` is a cheap test that every text with a match passes; ``score`` is that of a valid span without context."""

    name: str
    hint: Callable[[Column], Column]
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """From the right, every second digit counts twice, less 9 where that has two digits."""
    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))
    reverse = F.reverse(digits)
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(reverse, place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _mod97(account: Column) -> Column:
    """The country and check digits move to the end, letters count 10 to 35, and the number leaves 1."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    def add(rest: Column, letter: Column) -> Column:
        code = F.ascii(letter)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97
    return F.aggregate(F.filter(F.split(moved, ""), lambda x: x != ""), F.lit(0), add) == 1


KINDS = (
    Kind(
        "email",
        lambda t: t.contains("@"),
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: F.lit(True),
        1.0,
        "mail",
    ),
    Kind(
        "ip",
        lambda t: t.rlike(r"[0-9]\.[0-9]"),
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda found: F.forall(F.split(found, r"\."), lambda part: part.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
        1.0,
        "address|host|server",
    ),
    Kind(
        "card",
        lambda t: t.rlike(r"[0-9][0-9 -]{14}"),
        r"[0-9](?:(?![ -](?![0-9]))[0-9 -])++",
        lambda found: F.length(_digits(found)).between(16, 19) & _luhn(_digits(found)),
        1.0,
        "card|visa|credit",
    ),
    Kind(
        "phone",
        lambda t: t.contains("+"),
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: F.length(_digits(found)).between(8, 15),
        1.0,
        "phone|tel|call|mobile|fax",
    ),
    Kind(
        "iban",
        lambda t: t.rlike("[A-Z]{2}[0-9]{2}[ A-Z0-9]"),
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _mod97,
        0.8,
        "iban|account|konto|compte|cuenta",
    ),
    Kind(
        "national_phone",
        lambda t: t.rlike("[0-9][0-9 ()./-]{6}"),
        r"(?<![+0-9A-Za-z(.-])\(?[0-9]{2,5}\)?[ /.-][0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}(?![0-9])",
        lambda found: F.length(_digits(found)).between(7, 12),
        0.3,
        "phone|tel|call|mobile|fax",
    ),
    Kind(
        "secret",
        lambda t: t.rlike("[A-Za-z0-9/+_-]{20}"),
        r"(?<![A-Za-z0-9/+_-])(?=[A-Za-z/+_-]*+[0-9])[A-Za-z0-9/+_-]{20,}+",
        lambda found: F.lit(True),
        0.3,
        "token|secret|password|passwd|api.?key|private.?key|credential",
    ),
)


def _spans(text: Column, kind: Kind) -> Column:
    """Valid spans of a kind.  Their places follow from the lengths of the matches and of what lies between them."""
    between = F.split(text, kind.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pairs = F.slice(F.zip_with(between, found, lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit"))), F.lit(1), F.size(found))
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    def walk(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["hit"])
        one = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["all"], F.array(one)).alias("all"))
    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("all")), walk, lambda state: state["all"])
    def scored(span: Column) -> Column:
        first = F.greatest(span["start"] - NEAR, F.lit(0))
        before = F.lower(F.substring(text, first + 1, span["start"] - first))
        score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(before.rlike(kind.context), RAISE).otherwise(0.0))
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), score.alias("score"))
    sure = F.filter(F.transform(F.filter(placed, lambda span: kind.valid(span["found"])), scored), lambda span: span["score"] >= ENOUGH)
    return F.when(kind.hint(text), sure).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal``: an array of ``kind``, ``start``, ``end`` (exclusive; code points) and ``score``.

    Spans are ordered by kind, as in :data:`KINDS`, then by place.  Those of one kind do
    not overlap; those of different kinds may.  A null or empty text has none, and a
    column named ``personal`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return df.withColumn("personal", F.concat(*(_spans(whole, kind) for kind in KINDS)))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping ones, the first names all."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        more = F.concat(state["out"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(span["start"] >= state["at"], more).otherwise(state["out"]).alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    changed = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, rest)
    return F.when(F.size(spans) > 0, changed).otherwise(text)
