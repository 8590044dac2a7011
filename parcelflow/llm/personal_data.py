"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust the score.

E-mail addresses, IP addresses, card numbers and international phone numbers count whenever they
are well formed. Account numbers need a right checksum. Identity numbers and national phone
numbers look like many harmless numbers, so only words such as "ssn" or "call" shortly before them
lift their score over the threshold.

NULL and empty texts hold nothing. Rows are judged one by one, so repeated rows and NULL ids
change nothing, and all other columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.spans import count_of, listed, replaced, spans

#: Spans of a lower score are not reported.
THRESHOLD = 0.5
#: So many characters before a match are searched for context words.
CONTEXT = 40

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9][0-9]?)"

# Not within a longer number, nor within one that starts with a plus sign; a bracket before the digits belongs to them.
_NATIONAL_START = r"(?<![0-9+])(?=\(?[0-9]{3})(?<![0-9][ .()-])(?<!\+[0-9 ().-]{1,12})(?:\(|(?<!\())"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column) -> Column:
    digits = _digits(value)
    return F.char_length(digits).between(16, 19) & F.call_function("luhn_check", digits)


def _account(value: Column) -> Column:
    """Check digits of international bank account numbers: the number modulo 97 is 1."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.filter(F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), ""), lambda c: c != "")
    rest = F.aggregate(moved, F.lit(0), lambda n, c: F.when(c.rlike("[0-9]"), n * 10 + F.ascii(c) - 48).otherwise(n * 100 + F.ascii(c) - 55) % 97)
    return F.char_length(plain).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """``needs`` is a cheap pattern that every match holds, ``well_formed`` decides whether a match counts at all, ``score`` is its score without
    context, ``words`` before it add 0.4."""

    name: str
    pattern: str
    needs: str
    well_formed: Callable[[Column], Column]
    score: float
    words: str

    def scored(self, value: Column, before: Column) -> Column:
        near = F.lower(F.right(before, F.lit(CONTEXT))).rlike(self.words)
        total = F.when(near, min(1.0, self.score + 0.4)).otherwise(self.score)
        return F.when(self.well_formed(value) & (total >= THRESHOLD), total)


# The patterns start where a run of their characters starts and never give back what they took,
# which finds the same matches in linear time on long runs.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda v: F.lit(True), 0.9, r"mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", lambda v: v.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), 0.6, r"\bip\b|address|host"),
    Kind("card", r"(?<![0-9])[0-9](?:[ -]?[0-9]){15,}+", "[0-9]", _card, 0.8, r"card|visa|credit"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", lambda v: F.char_length(_digits(v)).between(8, 15), 0.7, r"phone|call|tel|mobile"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b", "[A-Z]{2}[0-9]{2}", _account, 0.8, r"iban|account|bank"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]", lambda v: ~v.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, r"\bssn\b|social security|identity|passport"),
    Kind("local_phone", _NATIONAL_START + r"[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])", "[0-9]", lambda v: F.lit(True), 0.3, r"phone|call|\btel\b|mobile"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "personal_data") -> DataFrame:
    """Add ``out``: spans (kind, start, end, value, score), by kind in the order of ``KINDS``, then
    start. A column of that name is replaced."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn(out, F.concat(*(spans(whole, k.name, k.pattern, k.needs, k.scored, CONTEXT) for k in KINDS)))


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span in ``text`` by its kind in brackets, such as ``[EMAIL]``.

    Kinds are replaced one after the other. NULL stays NULL and a text without personal data
    stays as it is.
    """
    for kind in KINDS:
        docs = docs.withColumn(text, F.when(F.col(text).rlike(kind.needs), replaced(F.col(text), kind.pattern, kind.scored, f"[{kind.name.upper()}]", CONTEXT)).otherwise(F.col(text)))
    return docs


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each base kind, a digest of those and all spans."""
    found = find_personal_data(docs.select("doc_id", "text"), out="_found")
    base = F.filter("_found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(count_of(F.col("_found"), kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("_found")).alias("spans"),
    )
