"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust the score.

Everything runs on built-in SQL functions. The patterns keep to possessive repeats and start
only where a run of their characters starts, so very long texts take linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm.columns import cut_out, free_name, gather, in_pieces, let

NEARBY = 40
LEAST_SCORE = 0.5
_SPAN = "struct<start:int,end:int,value:string>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _address(value: Column) -> Column:
    part = lambda p: F.regexp_replace(p, "^0+(?=.)", "")
    return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) <= 3) & (part(p).try_cast("int") <= 255))


def mod97(value: Column) -> Column:
    """The remainder that an account number's check digits must make 1: first four characters last, A as 10."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    return F.aggregate(F.array_remove(F.split(turned, ""), ""), F.lit(0), lambda rest, c: F.when(
        c.between("0", "9"), (rest * 10 + c.try_cast("int")) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97))


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``score`` is that of a confirmed match; nearby words add ``near`` to it."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    near: float = 0.1


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.9, "mail|contact|write to"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _address, 0.7, "ip|address|host|server|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda v: F.length(digits(v)).between(14, 19) & F.call_function("luhn_check", digits(v)), 0.8,
         "card|visa|mastercard|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(digits(v)).between(10, 15), 0.8,
         "phone|tel|call|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         lambda v: mod97(v) == 1, 0.8, "iban|account|bank"),
    Kind("local_phone", r"(?<![0-9+)-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9-])", lambda v: F.lit(True), 0.3,
         "phone|tel|call|mobile|fax", 0.3),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda v: ~v.rlike("^(?:000|666|9)") & ~v.rlike("-00-|0000$"), 0.3, "ssn|social security|taxpayer", 0.4),
)
BASE = ("email", "ip", "card", "phone")


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their places: code points from 0, end exclusive.

    Spark returns either the matches or what lies between them; their lengths in turn give the places.
    """
    def place(at: Column, piece: Column) -> tuple[Column, Column]:
        start = at + F.length(piece["gap"])
        end = start + F.length(piece["value"])
        return end, F.array(F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value")))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) == 0, F.array().cast(f"array<{_SPAN}>")).otherwise(gather(F.zip_with(
            F.slice(F.split(text, pattern, -1), 1, F.size(found)), found,
            lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))), _SPAN, place)))


def _scored(text: Column, pieces: Column, kind: Kind, rank: int) -> Column:
    """The confirmed matches of one kind, as ``(start, rank, end, kind, value, score)``."""
    def score(span: Column) -> Column:
        first = F.greatest(span["start"] - NEARBY, F.lit(0))
        around = F.lower(cut_out(pieces, first, span["end"] - first + NEARBY))
        return F.lit(kind.score) + F.when(around.rlike(rf"\b(?:{kind.context})"), kind.near).otherwise(0.0)

    return F.transform(F.filter(match_spans(text, kind.pattern), lambda s: kind.confirm(s["value"])), lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind.name).alias("kind"),
        s["value"].alias("value"), score(s).alias("score")))


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_data``: an array of spans by start, each with kind, value and score.

    A confirmed email, IP address, card or phone number always stays. The other kinds need a score
    of 0.5, which account numbers reach by their check digits and bare numbers only next to
    fitting words, and must not overlap one of the first four. NULL and empty texts have no spans. A
    column ``personal_data`` is replaced.
    """
    documents = documents.drop("personal_data")
    checked, pieces, sure, likely = (free_name(documents, c) for c in ("_checked", "_pieces", "_sure", "_likely"))
    # Almost every text without an @ or a digit ends here, after one cheap scan.
    found = documents.withColumn(checked, F.when(F.col(text).rlike("[@0-9]"), F.col(text)).otherwise(""))
    found = found.withColumn(pieces, in_pieces(F.col(checked)))
    each = {k.name: _scored(F.col(checked), F.col(pieces), k, i) for i, k in enumerate(KINDS)}
    found = found.withColumns({sure: F.concat(*[each[k] for k in BASE]), likely: F.concat(*[each[k.name] for k in KINDS if k.name not in BASE])})
    apart = F.filter(likely, lambda s: (s["score"] >= LEAST_SCORE) & ~F.exists(
        sure, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return found.withColumn("personal_data", F.sort_array(F.concat(sure, apart))).drop(checked, pieces, sure, likely)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Put ``<EMAIL>``, ``<CARD>`` and so on in place of every span found; the columns stay as they are.

    Spans that overlap are masked as one, under the name of the first.
    """
    def mask(at: Column, span: Column) -> tuple[Column, Column]:
        name = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, F.array(
            cut_out(F.col("pieces"), at, span["start"] - at), name)).otherwise(F.array().cast("array<string>"))

    rows = documents.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    found = find_personal_data(rows).withColumn("pieces", in_pieces(F.col("text")))
    end = F.array_max(F.transform("personal_data", lambda s: s["end"]))
    rest = cut_out(F.col("pieces"), end, F.length("text") - end)
    masked = F.when(F.size("personal_data") > 0, F.concat(F.array_join(gather(F.col("personal_data"), "string", mask), ""), rest)).otherwise(F.col("text"))
    return found.select(*[(masked if c == text else F.col("row")[c]).alias(c) for c in documents.columns])
