"""Personal data in texts, found with Spark's own functions.

Regular expressions propose spans, validators confirm them (Luhn for card numbers, mod 97 for
IBANs, value ranges for IP addresses, digit counts for phones and cards), and words near a
span raise its score. All of it runs as column expressions on the row of the text: no
shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of an IBAN, blanks aside, by its country code.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_LENGTHS.items())

# Each pattern takes what its plain form takes, leftmost first and without overlap. Possessive
# quantifiers and the look-behinds only keep a long run of digits or letters from being tried
# again from each of its characters: \G allows a match right after the previous one.
# The one for IBANs looks ahead and moves on by the country code only, so that a wrong number
# can't hide a right one that begins inside it.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?=({IBAN})(?![A-Za-z0-9]))[A-Z]{{2}}",
}
# Words that make a kind likelier when they stand within CONTEXT characters of the span.
NEAR_WORDS = {
    "email": "mail|contact|write|kontakt|courriel|correo",
    "ip": "ip|address|server|host|adresse",
    "card": "card|visa|credit|mastercard|karte|carte|tarjeta",
    "phone": "phone|call|tel|mobile|fax|telefon",
    "iban": "iban|bank|account|konto|compte|cuenta",
}
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9}
CONTEXT = 40
KINDS = list(PATTERNS)
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _mod97(iban: Column) -> Column:
    """True if the check digits of an IBAN (without blanks) are right."""
    moved = F.concat(F.substr(iban, F.lit(5)), F.substr(iban, F.lit(1), F.lit(4)))
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: F.when(c.between("0", "9"), rest * 10 + value(c)).otherwise(rest * 100 + value(c)) % 97
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c))) == 1


def _confirmed(kind: str, hit: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(hit, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.length(_digits(hit)).between(14, 19) & F.call_function("luhn_check", _digits(hit))
    if kind == "phone":
        return F.length(_digits(hit)).between(10, 15)
    if kind == "iban":
        return _mod97(F.regexp_replace(hit, " ", ""))
    return F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    """The confirmed spans of one kind: positions in code points, end exclusive."""
    pattern = F.lit(PATTERNS[kind])
    ahead = kind == "iban"
    hits = F.regexp_extract_all(text, pattern, F.lit(int(ahead)))
    # Text before each match: the pieces that splitting by the same pattern leaves.
    pieces = F.arrays_zip(hits.alias("hit"), F.slice(F.split(text, PATTERNS[kind], -1), 1, F.size(hits)).alias("gap"))
    empty = F.struct(F.lit(0).alias("at"), F.lit(None).cast(SPAN).alias("spans"))

    def add(seen: Column, piece: Column) -> Column:
        hit = piece["hit"]
        start = seen["at"] + F.length(piece["gap"])
        end = start + F.length(hit)
        near = F.lower(F.right(piece["gap"], F.lit(CONTEXT))).rlike(NEAR_WORDS[kind])
        score = F.lit(BASE_SCORE[kind]) + F.when(near, 0.1).otherwise(0.0)
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), score.alias("score")
        )
        known = F.coalesce(seen["spans"], F.array().cast(SPAN))
        return F.struct(
            (start + 2 if ahead else end).alias("at"), F.when(_confirmed(kind, hit), F.array_append(known, span)).otherwise(known).alias("spans")
        )

    found = F.aggregate(pieces, empty, add, lambda seen: seen["spans"])
    return F.when(F.size(hits) > 0, found)


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``pii``: the spans of each text, in order of their start, then of their kind.

    A span has start and end (code points, end exclusive), kind and score. A null or empty
    text has none. Spans of different kinds may overlap. Other columns stay as they are; a
    column named ``pii`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast(SPAN)
    spans = F.concat(*(F.coalesce(_spans(text, kind), none) for kind in KINDS))
    return docs.withColumn("pii", F.array_sort(spans))


def span_list(spans: Column) -> Column:
    """The spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
