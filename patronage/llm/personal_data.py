"""Finding and masking personal data in text.

Patterns propose spans, number checks confirm them (Luhn for cards, mod 97 for
bank accounts, value ranges for addresses), and words close before a span
raise or lower its score. Emails, IP addresses, cards and international phone
numbers that pass their check always count; bank accounts and national phone
numbers need a sufficient score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.common import bound_batches, texts_of
from patronage.sources.tables import read_table

#: Kinds in the order that breaks ties between spans with one start.
KINDS = ("email", "ip", "card", "phone", "iban", "tel")
BASE_KINDS = KINDS[:4]

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A look behind stands after the first character, so that the search can skip to that character.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# What follows the first four characters is only looked at, so that an account can start within it.
_IBAN = re.compile(r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?=((?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9]))", re.DOTALL)
# Characters of an account number by country.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_TEL = re.compile(r"0(?<![0-9A-Za-z+].)[0-9]{1,4}\)?[ /-][0-9][0-9 -]{4,10}[0-9](?![0-9A-Za-z])", re.DOTALL)

# Words that make a kind likelier when they stand close before the span.
_CONTEXT = {
    "email": r"e-?mail|contact|write to|correo|courriel",
    "ip": r"\bip\b|address|host|server",
    "card": r"card|visa|mastercard|credit|karte|carte|tarjeta",
    "phone": r"phone|\btel|call|mobile|fax|telefon|téléphone|teléfono",
    "iban": r"iban|account|bank|konto|compte|cuenta",
    "tel": r"phone|\btel|call|mobile|fax|telefon|téléphone|teléfono",
}
_CONTEXT = {kind: re.compile(words, re.IGNORECASE) for kind, words in _CONTEXT.items()}
# Words that speak against a reading as personal data.
_AGAINST = re.compile(r"version|order|invoice|isbn|example|serial", re.IGNORECASE)
_START_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "tel": 0.3}
_CONTEXT_CHARS = 40


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """Check digit test of payment cards."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Check digit test of international bank account numbers."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every match of local part, @ and domain, found from its @ so that long runs cost no more."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL_PART.match(text, start - 1):
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            end = m.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Every bank account, without the words in capitals and the numbers that follow it.

    An account ends where its country's length says; for other countries, at
    the last end of a word that passes the check.
    """
    end = 0
    for m in _IBAN.finditer(text):
        words = text[m.start() : m.end(1)].split(" ") if m.start() >= end else []
        while words:
            account = "".join(words)
            if 15 <= len(account) <= 34 and len(account) == _IBAN_LENGTHS.get(account[:2], len(account)) and passes_mod97(account):
                end = m.start() + len(" ".join(words))
                yield m.start(), end
                break
            words.pop()


def _candidates(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    for start, end in _accounts(text):
        yield "iban", start, end
    for m in _TEL.finditer(text):
        if 7 <= len(_digits(m[0])) <= 13:
            yield "tel", *m.span()


def find_spans(text: str, least_score: float = 0.5) -> list[Span]:
    """All personal data in ``text``, by start and then kind; positions count code points, ends are exclusive."""
    spans = []
    for kind, start, end in _candidates(text):
        before = text[max(0, start - _CONTEXT_CHARS) : start]
        score = _START_SCORE[kind] + 0.3 * bool(_CONTEXT[kind].search(before)) - 0.3 * bool(_AGAINST.search(before))
        if kind in BASE_KINDS or score >= least_score:
            spans.append(Span(kind, start, end, round(min(1.0, max(0.0, score)), 2)))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def mask_text(text: str) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, end = [], 0
    for span in find_spans(text):
        if span.start >= end:
            out += [text[end : span.start], f"<{span.kind}>"]
        end = max(end, span.end)
    return "".join([*out, text[end:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of each document: ``doc_id, spans`` (array of ``kind, start, end, score``).

    One row per input row; NULL and empty texts have no spans. Other columns are ignored.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "spans": [[s._asdict() for s in find_spans(text)] for text in batch["text"]],
            })

    return texts_of(docs).mapInPandas(
        find, "doc_id long, spans array<struct<kind: string, start: int, end: int, score: double>>"
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data of ``text`` masked and all other columns as they were; NULL stays NULL."""
    bound_batches(docs.sparkSession)

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(mask_text, na_action="ignore")

    return docs.withColumn("text", mask("text"))


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and positions of the personal data in every document."""
    found = find_personal_data(read_table(spark, root, "documents"))
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in BASE_KINDS],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
