"""Personal data in texts: patterns propose, checksums confirm, context weighs.

Everything is a Spark SQL expression over the text of one row, so detection
needs no shuffle and no Python.  The patterns never look at a character more
than a few times, however long a run of digits or letters is.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.session import read_table

#: Spans scoring less are dropped.
LEAST_SCORE = 0.5
#: Characters before a span in which context words count.
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3


class Kind(NamedTuple):
    """A kind of personal data: its pattern, its score without context, words
    that raise the score, and characters that texts with a match must hold."""

    name: str
    pattern: str
    score: float
    context: str
    needs: str


KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
                  r"(?:\.[A-Za-z0-9-]++)++", 0.7, "mail|contact|write to", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.5, r"\bip\b|address|host|server", "[0-9]"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.6, "card|visa|payment", "[0-9]"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, "phone|call|tel|mobile|fax", r"\+[0-9]"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11}", 0.6, "iban|account|bank",
         "[A-Z]{2}[0-9]{2}"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3,
         r"\bssn\b|social security", "[0-9]-[0-9]"),
]
BASE_KINDS = [kind.name for kind in KINDS[:4]]

#: Countries by the length of their account numbers (IBAN).
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}

#: A number from 0 to 255, with any leading zeros.
_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"


def _remainder_97(iban: Column) -> Column:
    """The account number, with its first four characters moved to the end and
    letters read as 10 to 35, modulo 97."""
    compact = F.replace(iban, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, 5, 34), F.substring(compact, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(
        F.length(c) == 0, rest).when(c >= "A", (rest * 100 + F.ascii(c) - 55) % 97)
        .otherwise((rest * 10 + F.ascii(c) - 48) % 97))


def _confirmed(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return _remainder_97(found) == 1
    return F.lit(True)


def _account_numbers(text: Column, kind: Kind) -> Column:
    """The confirmed account numbers with their places in characters.

    Words and numbers that follow can look like more of the account number, so
    the country decides on its length.  For other countries every end of a word
    is tried, the last one first.
    """
    listed = "|".join(" ".join(IBAN_COUNTRIES.values()).split())
    ends = []
    for length in range(34, 14, -1):
        own = [*IBAN_COUNTRIES.get(length, "").split(), f"(?!{listed})[A-Z]{{2}}"]
        ends.append(rf"^(?:{'|'.join(own)})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}\b")
    # Every part but the first begins where an account number may begin.
    parts = F.split(text, f"(?={kind.pattern})", -1)
    starts = F.aggregate(parts, F.array(F.lit(0)), lambda all_, part: F.array_append(
        all_, F.element_at(all_, -1) + F.length(part)))

    def longest(start: Column) -> Column:
        near = F.substring(text, start + 1, F.lit(70))
        values = F.filter(F.array(*(F.regexp_extract(near, end, 0) for end in ends)),
                          lambda v: (v != "") & _confirmed(kind.name, v))
        return F.transform(F.slice(values, 1, 1), lambda v: F.struct(
            F.lit(kind.name).alias("kind"), start.alias("start"),
            (start + F.length(v)).alias("end"), v.alias("value")))

    return F.flatten(F.transform(F.slice(starts, F.lit(1), F.size(parts)), longest))


def _matches(text: Column, kind: Kind) -> Column:
    """The confirmed matches of one pattern with their places in characters."""
    found = F.regexp_extract_all(text, F.lit(f"({kind.pattern})"), F.lit(1))
    widths = F.zip_with(F.split(text, kind.pattern, -1), found, lambda gap, match:
                        F.length(gap) + F.coalesce(F.length(match), F.lit(0)))
    ends = F.aggregate(widths, F.array(F.lit(0)), lambda all_, width: F.array_append(
        all_, F.element_at(all_, -1) + width))
    placed = F.transform(F.arrays_zip(found.alias("value"), F.slice(
        ends, F.lit(2), F.size(found)).alias("end")), lambda m: F.struct(
            F.lit(kind.name).alias("kind"),
            (m["end"] - F.length(m["value"])).alias("start"), m["end"].alias("end"),
            m["value"].alias("value")))
    return F.filter(placed, lambda m: _confirmed(kind.name, m["value"]))


def _spans(text: Column, kind: Kind) -> Column:
    """The confirmed matches of one kind that score enough."""
    confirmed = (_account_numbers if kind.name == "iban" else _matches)(text, kind)

    def scored(m: Column) -> Column:
        first = F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0))
        near = F.lower(F.substring(text, first + 1, m["start"] - first))
        score = kind.score + F.when(near.rlike(kind.context), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                        m["value"].alias("value"), score.alias("score"))

    kept = F.filter(F.transform(confirmed, scored), lambda m: m["score"] >= LEAST_SCORE)
    return F.when(text.rlike(kind.needs), kept)


def personal_data(text: Column) -> Column:
    """All personal data in a text: an array of (``kind``, ``start``, ``end``,
    ``value``, ``score``), by kind as in ``KINDS``, then by place; ``end`` is
    exclusive.  Spans of different kinds can overlap.  Null and empty texts give
    an empty array.
    """
    none = F.lit([]).cast("array<struct<kind:string,start:int,end:int,value:string,score:double>>")
    return F.concat(*(F.coalesce(_spans(text, kind), none) for kind in KINDS))


def redacted(text: Column, spans: Column) -> Column:
    """Replace the spans by their kinds in brackets; overlapping ones become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        added = F.concat(done["out"], gap, F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], added).otherwise(done["out"])
                        .alias("out"))

    def finish(done: Column) -> Column:
        return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(ordered, start, step, finish))


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace personal data in a text column; all rows and other columns stay
    as they are, and null texts stay null."""
    found = docs.withColumn("__spans", personal_data(F.col(text_col)))
    return found.withColumn(text_col, redacted(F.col(text_col), F.col("__spans"))).drop("__spans")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_data(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def counted(kind: str) -> Column:
        own = F.filter("found", lambda s: s["kind"] == kind)
        return F.size(own).cast("bigint").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select("doc_id", *map(counted, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
