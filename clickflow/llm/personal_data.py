"""Find personal data in text with SQL functions only.

Regular expressions propose spans, validators confirm them (Luhn for payment
cards, mod-97 for IBANs, number ranges for addresses), and words just before a
span raise its score. Everything runs per row: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each pattern starts where a run of its own characters starts, or where the last
# match ended, and never backtracks, so one pass over a text is linear even in
# texts that are a single long run.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = (r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])")
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Where words or numbers follow an IBAN, only its country's length tells where it ends.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}
_IBANS = "|".join(rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf"\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
                  + "(?![A-Za-z0-9])" for n, codes in IBAN_COUNTRIES.items())
IBAN = (rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBANS}"
        r"|[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9]))")
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

# kind, pattern, a character or pattern its texts must hold, score, context words.
# The score is that of a confirmed match without context; context adds CONTEXT_GAIN.
KINDS = (
    ("email", EMAIL, "@", 0.9, "mail|contact|write"),
    ("ip", IP, ".", 0.6, r"\bip\b|address|host|server"),
    ("card", CARD, None, 0.7, "card|credit|visa|pay"),
    ("phone", PHONE, "+", 0.7, "phone|tel|call|mobile|fax"),
    ("iban", IBAN, None, 0.8, "iban|account|bank"),
    ("national_id", NATIONAL_ID, "-", 0.3, "ssn|social security|national id|tax id"),
)
CONTEXT_GAIN = 0.3
CONTEXT_CHARS = 40
THRESHOLD = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(number: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    def add(total: Column, digit: Column, odd: Column) -> Column:
        twice = digit * 2
        return total + F.when(odd, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(digit)

    digits = F.transform(F.sequence(F.lit(1), F.length(number)),
                         lambda i: F.struct(F.substring(number, -i, F.lit(1)).cast("int").alias("digit"),
                                            (i % 2 == 0).alias("odd")))
    return F.aggregate(digits, F.lit(0), lambda t, d: add(t, d["digit"], d["odd"])) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an IBAN (letters, digits and spaces) passes the mod-97 checksum."""
    plain = F.regexp_replace(account, r"\x20", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def value(c: Column) -> Column:
        return F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)

    rest = F.aggregate(F.split(turned, ""), F.lit(0),
                       lambda r, c: (r * F.when(c.between("0", "9"), 10).otherwise(100) + value(c)) % 97)
    return rest == 1


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)"
        return match.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    if kind == "card":
        return luhn_valid(_digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    if kind == "iban":
        return mod97_valid(match)
    return F.lit(True)


SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double>"


def _spans(text: Column, matches: Column, rank: int) -> Column:
    """Confirmed spans of one kind: the text between matches gives their places."""
    kind, pattern, _, score, words = KINDS[rank]
    gaps = F.split(text, pattern, -1)
    pairs = F.arrays_zip(gaps.alias("gap"), matches.alias("match"))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def place(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        before = F.lower(F.substring(text, F.greatest(start - CONTEXT_CHARS, F.lit(0)) + 1,
                                     F.least(start, F.lit(CONTEXT_CHARS))))
        rating = F.lit(score) + F.when(before.rlike(words), CONTEXT_GAIN).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), F.least(rating, F.lit(1.0)).alias("score"))
        good = pair["match"].isNotNull() & _confirmed(kind, pair["match"]) & (rating >= THRESHOLD)
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(good, F.concat(acc["spans"], F.array(span)))
                        .otherwise(acc["spans"]).alias("spans"))

    found = F.aggregate(pairs, zero, place, lambda acc: acc["spans"])
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and ``findings``, an array of
    (start, rank, end, kind, score) sorted by start, then by the order of KINDS.

    Places count code points from 0, ends exclusive. Matches of one kind never
    overlap; matches of different kinds may. A null or empty text has no findings,
    repeated rows give repeated results, and other columns are ignored.
    """
    base = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))

    def matches(pattern: str, hint: str | None) -> Column:
        found = F.regexp_extract_all(F.col("body"), F.lit(pattern), F.lit(0))
        none = F.array().cast("array<string>")
        return F.when(F.col("body").contains(hint), found).otherwise(none) if hint else found

    found = base.select("id", "body", *[matches(p, hint).alias(k) for k, p, hint, _, _ in KINDS])
    spans = found.select("id", *[_spans(F.col("body"), F.col(k[0]), i).alias(k[0])
                                 for i, k in enumerate(KINDS)])
    return spans.select(F.col("id").alias(id_col),
                        F.array_sort(F.concat(*[F.col(k[0]) for k in KINDS])).alias("findings"))


def span_list(findings: Column) -> Column:
    """Findings as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(findings, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
