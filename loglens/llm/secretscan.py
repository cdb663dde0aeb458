"""Find credentials in text: by their usual forms and by how random they look.

Three patterns catch credentials written in a known form.  All other long
tokens take a battery of randomness tests for the encoding they seem to be in:

- chi-squared: are the symbols of the encoding used about equally often?
- runs: how often does the kind of character (small letter, capital, digit) change?
- serial correlation: does one symbol foretell the next?

A token counts as a secret if no test speaks against random symbols, and if
ordinary writing is an unlikely source of it.  The second decision is a
Benjamini-Hochberg procedure over the tokens of a document.  Its p-values are
weighted by length, because a long token gives the tests more to go by, and it
keeps the expected share of false finds under ``FALSE_SHARE``.

Everything is built from DataFrame functions.  Positions are code points, ends
exclusive.  Defined cases: a null text is empty and has no finds; repeated rows
are scanned alike; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.tables import read_table

SPACES = r"\x20*"
ASSIGNMENT = rf"(?i)(password|passwd|secret|token|api_?key)[\"']?{SPACES}[:=]{SPACES}[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_STRING = r"[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "random")
MIN_ASSIGNED = 12
LONG_TOKEN = r"[A-Za-z0-9+/_-]{20,}"
FALSE_SHARE = 0.01
SMALL, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
CAPITALS = SMALL.upper()
# Encodings from narrow to wide: form, symbols.  Those in small letters only take tokens of either case.
ENCODINGS = (("^[0-9A-Fa-f]+$", DIGITS + "abcdef"), ("^([A-Z2-7]+|[a-z2-7]+)$", SMALL + "234567"), ("^([A-Z0-9]+|[a-z0-9]+)$", SMALL + DIGITS),
             ("^[A-Za-z0-9]+$", CAPITALS + SMALL + DIGITS), ("", CAPITALS + SMALL + DIGITS + "+/"))
# Ordinary writing: chance that two letters of a text are equal, its spread, and how often the kind of character changes.
SAME_LETTER, SAME_LETTER_SPREAD, CHANGE_RATE = 0.065, 0.0018, 0.08
WORST_Z = 3.3


def find_all(text: Column, pattern: str) -> Column:
    """Every match from left to right: ``start, end, text``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("text")))
    empty = F.array().cast("array<struct<start:int,end:int,text:string>>")

    def place(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.coalesce(F.length(piece["text"]), F.lit(0))
        return F.struct(end.alias("at"), F.array_append(state["out"], F.struct(start.alias("start"), end.alias("end"), piece["text"].alias("text"))).alias("out"))

    placed = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("out")), place, lambda state: state["out"])
    return F.when(F.size(found) > 0, F.filter(placed, lambda m: m["text"].isNotNull())).otherwise(empty)


def _upper_tail(z: Column) -> Column:
    """Chance of a standard normal value above ``z``, to about 1%."""
    size = F.abs(z)
    tail = 0.5 * F.exp(-0.717 * size - 0.416 * size * size)
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _change_rate(symbols: str) -> float:
    """How often the kind of character changes in random symbols."""
    kinds = [sum(c in kind for c in symbols) for kind in (SMALL, CAPITALS, DIGITS, "+/")]
    return 1 - sum(n * n for n in kinds) / len(symbols) ** 2


def _test(match: Column) -> Column:
    """``start, end, n`` of a token with ``worst``, its largest deviation from random symbols, and ``chance``, that of ordinary writing."""
    token, n = match["text"], F.length(match["text"]).cast("double")

    def squares(symbols: str) -> Column:
        plain = F.translate(F.lower(token) if symbols.islower() else token, "-_", "+/")
        return F.aggregate(F.array(*map(F.lit, symbols)), F.lit(0.0),
                           lambda a, c: a + F.pow(n - F.length(F.replace(plain, c, F.lit(""))), 2))

    width, total = F.lit(float(len(ENCODINGS[-1][1]))), squares(ENCODINGS[-1][1])
    for form, symbols in reversed(ENCODINGS[:-1]):
        width = F.when(token.rlike(form), float(len(symbols))).otherwise(width)
        total = F.when(token.rlike(form), squares(symbols)).otherwise(total)
    changes = F.regexp_count(token, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")) - 1
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c).cast("double"))
    mean = F.aggregate(codes, F.lit(0.0), lambda a, c: a + c) / n
    spread = F.aggregate(codes, F.lit(0.0), lambda a, c: a + c * c) / n - mean * mean
    follow = F.aggregate(F.zip_with(codes, F.slice(codes, 2, F.size(codes)), lambda a, b: (a - mean) * (b - mean)), F.lit(0.0), lambda a, c: a + F.coalesce(c, F.lit(0.0)))
    return F.struct(match["start"].alias("start"), match["end"].alias("end"), n.alias("n"), width.alias("width"),
                    (width * total / n - n).alias("chi2"), changes.alias("changes"),
                    F.when(spread > 0, follow / (n * spread)).otherwise(1.0).alias("serial"))


def _judge(t: Column) -> Column:
    random_change = F.lit(_change_rate(ENCODINGS[-1][1]))
    for _, symbols in ENCODINGS[:-1]:
        random_change = F.when(t["width"] == len(symbols), _change_rate(symbols)).otherwise(random_change)
    pairs = t["n"] - 1
    uneven = (t["chi2"] - (t["width"] - 1)) / F.sqrt(2 * (t["width"] - 1))
    still = (pairs * random_change - t["changes"]) / F.sqrt(pairs * random_change * (1 - random_change))
    worst = F.greatest(uneven, still, F.abs(t["serial"]) * F.sqrt(t["n"]))
    even = (t["width"] - 1 + pairs * (t["width"] * SAME_LETTER - 1) - t["chi2"]) / (2 * t["width"] * F.sqrt(t["n"] * SAME_LETTER_SPREAD))
    mixed = (t["changes"] - pairs * CHANGE_RATE) / F.sqrt(pairs * CHANGE_RATE * (1 - CHANGE_RATE))
    return F.struct(t["start"].alias("start"), t["end"].alias("end"), t["n"].alias("n"), worst.alias("worst"),
                    _upper_tail((even + mixed) / F.sqrt(F.lit(2.0))).alias("chance"))


def random_tokens(text: Column) -> Column:
    """Long tokens with their test results."""
    return F.transform(F.transform(find_all(text, LONG_TOKEN), _test), _judge)


def discoveries(tokens: Column, false_share: float = FALSE_SHARE) -> Column:
    """The tokens that a length-weighted Benjamini-Hochberg procedure calls secrets."""
    count = F.size(tokens)
    mean = F.aggregate(tokens, F.lit(0.0), lambda a, t: a + t["n"]) / count
    weighted = F.array_sort(F.transform(tokens, lambda t: t["chance"] * mean / t["n"]))
    passing = F.filter(weighted, lambda p, i: p <= false_share * (i + 1) / count)
    return F.filter(tokens, lambda t: (t["worst"] < WORST_Z) & (t["chance"] * mean / t["n"] <= F.coalesce(F.array_max(passing), F.lit(-1.0))))


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``) with ``base`` and ``spans``: arrays of ``start, kind, end`` in order.

    ``kind`` is a position in ``KINDS``.  ``base`` has the finds in a known
    form, ``spans`` also the random tokens outside of them.
    """
    whole = F.coalesce(F.col(f"row.{text}"), F.lit(""))
    span = lambda kind: lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"))
    assigned = F.filter(find_all(whole, ASSIGNMENT), lambda m: F.length(F.regexp_extract(m["text"], ASSIGNMENT, 2)) >= MIN_ASSIGNED)
    found = (docs.select(F.struct("*").alias("row"))
             .select("row", assigned.alias("assigned"), find_all(whole, ACCESS_KEY).alias("access"), find_all(whole, HEX_STRING).alias("hex"),
                     random_tokens(whole).alias("tokens")))
    found = found.select("row", "tokens", F.array_sort(F.concat(F.transform("assigned", span(0)), F.transform("access", span(1)), F.transform("hex", span(2)))).alias("base"))
    fresh = F.filter(discoveries(F.col("tokens")), lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    return found.select("row", "base", F.array_sort(F.concat("base", F.transform(fresh, span(3)))).alias("spans"))


def _written(spans: Column) -> Column:
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds credentials, with a count for each known form."""
    found = scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select("row.doc_id", *map(count, range(3)), F.sha2(F.encode(_written(F.col("base")), "UTF-8"), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
