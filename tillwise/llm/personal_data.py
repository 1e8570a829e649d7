"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby score them.

Everything here is SQL functions, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.spans import near, with_spans

# Lengths of international bank account numbers, by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC", 33: "RU",
}

# A start that cannot lie inside a run which an earlier start has tried in full, so that long
# runs take linear time; \G is the end of the match before.
_EMAIL_START = r"(?:\G|(?<![A-Za-z0-9._%+-]))"
_DIGIT_START = r"(?:\G|(?<![0-9]))"

PATTERNS = {
    "email": _EMAIL_START + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _DIGIT_START + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": "(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(
        rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
        for length, codes in IBAN_LENGTHS.items()) + ")(?![A-Za-z0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}

# Confidence in a confirmed span by itself, and words nearby that raise it.
BASE_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "national_id": 0.3}
CONTEXT_WORDS = {
    "email": "mail|contact|write", "ip": "ip|address|host|login",
    "card": "card|credit|debit|visa|payment", "phone": "phone|tel|call|mobile|fax",
    "iban": "iban|bank|account|transfer", "national_id": "ssn|social security|tax id|national id",
}
CONTEXT_BONUS = 0.3
CONTEXT_REACH = 50
LEAST_SCORE = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _mod97(value: Column) -> Column:
    """ISO 7064: the first four characters moved to the end, letters as 10 to 35, leave 1."""
    plain = F.replace(value, F.lit(" "))
    moved = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    number = F.transform(F.split(moved, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(number, F.lit(0),
                       lambda acc, v: (acc * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    "card": _luhn,
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
    "iban": _mod97,
    "national_id": lambda v: ~v.rlike("^(000|666|9)|-00-|-0000$"),
}
# Kinds that are reported whatever their score.
ALWAYS = ("email", "ip", "card", "phone")


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``pii``: the personal data in each whole text, by kind and then by place.

    A span has kind, first, last (code points, end exclusive), value and score. E-mail and
    network addresses, payment cards (Luhn) and international phone numbers are always
    reported; bank accounts (mod 97) and national ids need a score of ``LEAST_SCORE``, to
    which words within ``CONTEXT_REACH`` characters add. Null and empty texts have no spans,
    repeated rows are judged alike, and other columns pass through whatever their names."""
    row = df.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    found = with_spans(row, "text", PATTERNS, VALID)

    def scored(kind: str) -> Column:
        def score(span: Column) -> Column:
            bonus = F.when(near(F.col("text"), span, CONTEXT_REACH).rlike(
                rf"(?i)\b(?:{CONTEXT_WORDS[kind]})\b"), CONTEXT_BONUS).otherwise(0.0)
            return F.struct(F.lit(kind).alias("kind"), span["first"].alias("first"),
                            span["last"].alias("last"), span["value"].alias("value"),
                            (F.lit(BASE_SCORES[kind]) + bonus).alias("score"))

        spans = F.transform(kind, score)
        return spans if kind in ALWAYS else F.filter(spans, lambda s: s["score"] >= LEAST_SCORE)

    kept = [c for c in df.columns if c != "pii"]
    return found.select(*[F.col("row")[c].alias(c) for c in kept],
                        F.concat(*[scored(kind) for kind in PATTERNS]).alias("pii"))


def redact(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace each span of personal data in ``text`` by its kind in capitals, as in
    ``[EMAIL]``. Spans that overlap become one, named after the first. Texts without personal
    data, null included, and all other columns stay as they are."""
    found = find_personal_data(df.select(F.struct("*").alias("row"), F.col(text).alias("text")))
    body = F.col("text")
    by_place = F.array_sort(F.transform("pii", lambda s: F.struct(s["first"], s["last"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, s: Column) -> Column:
        apart = s["first"] >= acc["at"]
        piece = F.concat(F.substring(body, acc["at"] + 1, s["first"] - acc["at"]),
                         F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.greatest(acc["at"], s["last"]).alias("at"),
                        F.when(apart, F.concat(acc["parts"], F.array(piece)))
                        .otherwise(acc["parts"]).alias("parts"))

    def finish(acc: Column) -> Column:
        return F.concat(F.array_join(acc["parts"], ""), F.substr(body, acc["at"] + 1))

    clean = F.when(F.size("pii") > 0, F.aggregate(by_place, start, step, finish)).otherwise(body)
    return found.select(*[(clean if c == text else F.col("row")[c]).alias(c) for c in df.columns])
