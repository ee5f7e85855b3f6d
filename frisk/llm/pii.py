"""Personal data in texts: cues found by one Aho-Corasick pass, each expanded by a small parser.

The automaton reports at-signs, plus signs, digits, URL schemes and words that announce an account.  A parser then
reads outwards from the cue, decides where the item begins and ends, and checks it: octets of an IP address, the
Luhn digit of a card, the length of a phone number, the check digits of an IBAN.

Kinds: ``email``, ``ip``, ``card`` and ``phone``; ``login`` (a URL that carries a user name) and ``account`` (IBANs,
account numbers, passwords and keys behind a cue).  Offsets are code points, the end is exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frisk.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = BASE_KINDS + ("login", "account")
SPANS = "array<struct<kind:string,start:int,end:int>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])*")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/?#@<>\"']+@[^\s<>\"']*[^\s<>\"'.,;:!?)]")
IBAN = re.compile(r"[ :=]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
NUMBER = re.compile(r"(?: (?:number|no\.?|nr\.?))?[ :=#]{1,3}([0-9](?:[ -]?[0-9]){5,17})(?![A-Za-z0-9])")
SECRET = re.compile(r"[\"']?[ ]?[:=][ ]?[\"']?([^\s\"',;]{6,})")
TOKEN = re.compile(r"[\"']?[ ]?[:=][ ]?[\"']?([A-Za-z0-9_.~+/-]{16,}=*)")
ACCESS_KEY = re.compile(r"([A-Z0-9]{16})(?![A-Za-z0-9])")
CUE_GAP = 12

SCHEMES = ("http://", "https://", "ftp://", "sftp://", "ssh://")
CUES = {
    "iban": IBAN, "account": NUMBER, "acct": NUMBER, "customer id": NUMBER, "ssn": NUMBER,
    "password": SECRET, "passwd": SECRET, "api_key": SECRET, "apikey": SECRET, "secret_key": SECRET,
    "access_token": SECRET, "secret": TOKEN, "token": TOKEN,
}
KEY_PREFIX = "AKIA"


def folded(text: str) -> str:
    """``text`` in lower case, every character at its old place (the dotted capital I alone would become two)."""
    return text.replace("\u0130", "i").lower()


@cache
def automaton() -> ahocorasick.Automaton:
    """Finds all cues in a lower-case text."""
    found = ahocorasick.Automaton()
    for sign in "@+0123456789":
        found.add_word(sign, (sign, None))
    for scheme in SCHEMES:
        found.add_word(scheme, ("login", None))
    for cue, parser in CUES.items():
        found.add_word(cue, ("account", parser))
    found.add_word(KEY_PREFIX.lower(), ("key", ACCESS_KEY))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def iban_checks(text: str) -> bool:
    """Whether an IBAN's check digits hold (ISO 7064, remainder 1 modulo 97)."""
    packed = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in packed[4:] + packed[:4])) % 97 == 1


def octet(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255


def addresses(dotted: re.Match) -> Iterator[tuple[int, int]]:
    """IP addresses in a chain of dotted numbers: each four in turn, if all are octets."""
    parts, start = dotted[0].split("."), dotted.start()
    for i in range(0, len(parts) - 3, 4):
        four = parts[i:i + 4]
        end = start + sum(map(len, four)) + 3
        if all(map(octet, four)):
            yield start, end
        start = end + 1


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) in a text, by kind and then by start; spans of one kind never overlap."""
    spans: list[tuple[str, int, int]] = []
    free = dict.fromkeys(KINDS, 0)  # where the next span of each kind may start

    def add(kind: str, start: int, end: int) -> None:
        if start >= free[kind]:
            spans.append((kind, start, end))
            free[kind] = end

    for last, (cue, parser) in automaton().iter(folded(text)):
        if cue == "@":
            start = last
            while start > free["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < last and (domain := DOMAIN.match(text, last + 1)):
                add("email", start, domain.end())
        elif cue == "+":
            if last >= free["phone"] and (found := PHONE.match(text, last)):
                free["phone"] = found.end()
                if 8 <= sum(c.isdigit() for c in found[0]) <= 15:
                    spans.append(("phone", last, found.end()))
        elif cue == "login":
            if last >= free["login"] and (found := LOGIN.match(text, last + 1)):
                start = last - 2
                while start and text[start - 1].isascii() and text[start - 1].isalpha():
                    start -= 1
                add("login", start, found.end())
        elif parser:
            # What a cue announces begins at most so many characters behind it; if that is taken, nothing is read.
            if last + CUE_GAP >= free["account"] and (found := parser.match(text, last + 1)):
                start = last - 3 if cue == "key" else found.start(1)
                if (cue != "key" or text[start:last + 1] == KEY_PREFIX) and (parser is not IBAN or iban_checks(found[1])):
                    add("account", start, found.end(1))
        else:
            if last >= free["card"]:
                found = GROUPED.match(text, last)
                free["card"] = found.end()
                digits = re.sub("[ -]", "", found[0])
                if 16 <= len(digits) <= 19 and luhn(digits):
                    spans.append(("card", last, found.end()))
            if last >= free["ip"]:
                found = DOTTED.match(text, last)
                free["ip"] = found.end()
                spans.extend(("ip", *place) for place in addresses(found))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def redact(text: str) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    out, at, end = [], 0, 0
    for kind, start, stop in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= end:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = end = max(end, stop)
    return "".join([*out, text[at:]])


def personal_spans(text: Column) -> Column:
    """Spans of a text column as an array of (kind, start, end); a null text has none."""

    @F.pandas_udf(SPANS)
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t)] if t else [] for t in texts])

    return of(text)


def redacted(text: Column) -> Column:
    """A text column with its personal data replaced; null stays null."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t) if t else t for t in texts], dtype=object)

    return of(text)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of those of the four base kinds.

    A span is written ``kind:start:end``; spans are joined by commas, by kind and then by start.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", personal_spans(F.col("text")).alias("found"))
    of_kind = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return docs.select(
        "doc_id", *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(written(of_kind(*BASE_KINDS)), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced and ``n_chars`` brought up to date; every row stays."""
    clean = docs.withColumn("text", redacted(F.col("text")))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)
