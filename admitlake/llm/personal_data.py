"""Finding and masking personal data in whole texts, all in Column expressions.

A regular expression per kind proposes spans, a validator confirms them
(Luhn for card numbers, mod 97 for bank accounts, value ranges and digit
counts for addresses and phones), and words near a span raise its score, which
decides about phone numbers without a country code and dates of birth.

The expressions match what their plain forms would, but every run of
characters is entered only at its start (or where the last match ended) and
never given back, so that a text of one endless run stays linear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind, a cheap test that a text may hold it, the expression, the score of a
# confirmed span, and words that raise the score when they stand near it.
KINDS = [
    ("email", r"@",
     r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
     0.9, "mail|contact|write|address"),
    ("ip", r"[0-9]\.[0-9]",
     r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
     0.6, "ip|host|server|address|login"),
    ("card", r"[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]",
     r"[0-9](?:[ -]?[0-9])++",
     0.7, "card|visa|credit|debit|pay|expires"),
    ("phone", r"\+[0-9]",
     r"\+[0-9][ ().0-9-]+[0-9]",
     0.7, "phone|call|tel|mobile|fax"),
    ("iban", r"[A-Z]{2}[0-9]{2}",
     r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
     0.8, "iban|account|bank|transfer"),
    ("secret", r"(?i)token|secret|password|api[_-]?key",
     r"""(?i)(?:token|secret|password|api[_-]?key)["']? ?[=:] ?["']?[A-Za-z0-9_+/=-]{16,}+""",
     0.8, "key|login|auth|access"),
    ("access_key", r"A[KS]IA[0-9A-Z]{16}",
     r"(?<![A-Za-z0-9])A[KS]IA[0-9A-Z]{16}(?![A-Za-z0-9])",
     0.8, "key|login|auth|access"),
    ("local_phone", r"[0-9]{3}[.-][0-9]{4}",
     r"(?<![0-9+(./-])(?<![0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}(?![0-9]|[.-][0-9])",
     0.45, "phone|call|tel|mobile|fax|handy|llam|appel"),
    ("birth_date", r"[./-][0-9]{1,2}[./-][0-9]{4}",
     r"(?<![0-9./-])[0-9]{1,2}([./-])[0-9]{1,2}\1[0-9]{4}(?![0-9]|[./-][0-9])",
     0.45, r"born|birth|dob|gebor|geb\.|naci|n[ée]e? le|naissance"),
]
BASE_KINDS = ["email", "ip", "card", "phone"]
NEAR_CHARS = 40
NEAR_BONUS = 0.1
# Spans below this score don't count: what could as well be a part number or
# any date is personal only near words that say so.
LEAST_SCORE = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, r"[^0-9]", "")


def _mod_97(match: Column) -> Column:
    """Remainder of an account number, its first four characters moved to the
    end and letters read as 10 to 35."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    step = lambda rest, c: F.when(
        c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97)
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c)))


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        # A part is at most 255 when little is left of it without its leading zeros.
        part = lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (
            F.coalesce(F.substr(F.ltrim(p, F.lit("0")), F.lit(1), F.lit(3)).try_cast("int"), F.lit(0)) <= 255)
        return F.forall(F.split(match, r"\."), part)
    if kind == "card":
        return F.length(_digits(match)).between(12, 19) & F.expr("true") & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    if kind == "iban":
        return _mod_97(match) == 1
    return F.lit(True)


def _spans_of(kind: str, hint: str, pattern: str, score: float, near: str, text: Column, order: int) -> Column:
    """Confirmed spans of one kind: array of (start, kind_no, kind, end, score).

    The matches and the texts between them come from the same expression, so
    running lengths give each match's place, in code points.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pieces = F.arrays_zip(matches.alias("hit"), F.slice(gaps, F.lit(1), F.size(matches)).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,end:int,hit:string>>").alias("found"))

    def place(acc: Column, piece: Column) -> Column:
        begin = acc["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["hit"])
        return F.struct(end.alias("at"), F.concat(acc["found"], F.array(F.struct(
            begin.alias("start"), end.alias("end"), piece["hit"].alias("hit")))).alias("found"))

    placed = F.aggregate(pieces, start, place, lambda acc: acc["found"])

    def scored(s: Column) -> Column:
        before = F.greatest(s["start"] - NEAR_CHARS, F.lit(0))
        around = F.concat(F.substr(text, before + 1, s["start"] - before), F.lit(" "),
                          F.substr(text, s["end"] + 1, F.lit(NEAR_CHARS)))
        hinted = around.rlike(rf"(?i)\b(?:{near})")
        return F.struct(
            s["start"].alias("start"), F.lit(order).alias("kind_no"), F.lit(kind).alias("kind"), s["end"].alias("end"),
            (F.lit(score) + F.when(hinted, F.lit(NEAR_BONUS)).otherwise(F.lit(0.0))).alias("score"))

    found = F.transform(F.filter(placed, lambda s: _confirmed(kind, s["hit"])), scored)
    if score < LEAST_SCORE:
        found = F.filter(found, lambda s: s["score"] >= LEAST_SCORE)
    return F.when(text.rlike(hint), found).otherwise(F.array().cast(SPANS_TYPE))


SPANS_TYPE = "array<struct<start:int,kind_no:int,kind:string,end:int,score:double>>"


def find_personal_data(docs: DataFrame, text_col: str = "text", out: str = "personal_data") -> DataFrame:
    """``docs`` with ``out``: the spans found in each text, by start and then
    by kind in the order of ``KINDS``, each with its kind, start, end (code
    points, end exclusive) and score.

    Spans of different kinds may overlap.  A null text holds none; repeated
    rows are treated alike; ``out`` replaces a column of that name.
    """
    kept = [c for c in docs.columns if c != out]
    text = F.coalesce(F.col("_text"), F.lit(""))
    found = [_spans_of(kind, hint, pattern, score, near, text, i)
             for i, (kind, hint, pattern, score, near) in enumerate(KINDS)]
    names = [f"_{kind}" for kind, *_ in KINDS]
    return (
        docs.select(*(docs[c] for c in kept), docs[text_col].alias("_text"))
        .select(*(F.col(f"`{c}`") for c in kept), *(s.alias(n) for s, n in zip(found, names, strict=True)))
        .select(*(F.col(f"`{c}`") for c in kept), F.array_sort(F.concat(*names)).alias(out))
    )


def mask_personal_data(docs: DataFrame, text_col: str = "text", min_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with every span of at least ``min_score`` replaced by its kind
    in angle brackets; overlapping spans become one mask, named for the first.
    Texts without spans, null ones included, stay as they are."""
    found = find_personal_data(docs, text_col, "_spans")
    text = F.col(f"`{text_col}`")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def mask(acc: Column, s: Column) -> Column:
        fresh = F.concat(acc["parts"], F.array(
            F.substr(text, acc["at"] + 1, s["start"] - acc["at"]), F.concat(F.lit("<"), s["kind"], F.lit(">"))))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= acc["at"], fresh).otherwise(acc["parts"]).alias("parts"))

    spans = F.filter("_spans", lambda s: s["score"] >= min_score)
    masked = F.aggregate(spans, start, mask, lambda acc: F.concat(
        F.array_join(acc["parts"], ""), F.substr(text, acc["at"] + 1)))
    return found.withColumn(text_col, F.when(F.size(spans) > 0, masked).otherwise(text)).select(
        *(F.col(f"`{c}`") for c in docs.columns))


def personal_data_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: how many spans of each base kind, a SHA-256 over the base
    spans, the list of all spans, each written ``kind:start:end``, their number
    and the highest score (0 without any)."""
    found = find_personal_data(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        F.col("id").alias(id_col), *(count(k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(listed(F.filter("personal_data", lambda s: s["kind"].isin(BASE_KINDS))), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"), F.size("personal_data").cast("long").alias("n_found"),
        F.coalesce(F.array_max(F.transform("personal_data", lambda s: s["score"])), F.lit(0.0)).alias("top_score"))
