"""Find personal data by anchor expansion.

An Aho-Corasick automaton runs over the text once and finds anchors: at-signs,
plus signs, url schemes and words that introduce an identifier. From each
anchor a small parser expands to the boundaries of the address or number and
checks it. Addresses and card numbers, which are digits alone, are anchored at
runs of digits.

Kinds: ``email``, ``ip``, ``card``, ``phone``; ``address`` for a url that names a
person's account or carries a user name; ``account`` for the value behind a
word such as ``iban``, ``passport`` or ``token``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "address", "account")
SCHEMES = ("http://", "https://", "ftp://", "mailto:")
# Words that introduce an identifier of a person or of an account.
CUES = (
    "account", "acct", "api key", "api_key", "bic", "iban", "kontonummer", "login", "member id", "passport", "password",
    "passwd", "secret", "social security", "ssn", "steuernummer", "swift", "tax id", "token", "user id", "user_id", "username",
)

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Both begin where a run of digits begins, which is where the leftmost match is.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
NO_DIGIT = re.compile(r"[^0-9]")
URL = re.compile(r"[^\s<>\"']+")
PERSONAL_URL = re.compile(r"//[^/@\s]+@|/(?:~|@|u/|user/|users/|profile/|people/|in/)[^/?#\s]", re.IGNORECASE)
BETWEEN = r"[\x20\t]*(?:(?:number|no\.?|nr\.?|#)(?![A-Za-z]))?[\x20\t]*[:=]?[\x20\t]*[\"']?"
# The value follows a colon or an equals sign and holds a digit.
VALUE = re.compile(BETWEEN.replace("[:=]?", "[:=]") + r"([A-Za-z0-9][A-Za-z0-9_./+-]{4,})", re.IGNORECASE)
# Identifiers with a form of their own may also follow a plain space.
IBAN = re.compile(BETWEEN + r"([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})(?![A-Za-z0-9])", re.IGNORECASE)
FORMS = {
    "passport": re.compile(f"(?i:{BETWEEN})([A-Z]{{0,2}}[0-9]{{6,9}})(?![A-Za-z0-9])"),
    "ssn": re.compile(f"(?i:{BETWEEN})([0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})(?![0-9])"),
    "bic": re.compile(f"(?i:{BETWEEN})([A-Z]{{6}}[A-Z0-9]{{2}}(?:[A-Z0-9]{{3}})?)(?![A-Za-z0-9])"),
}
FORMS |= {"social security": FORMS["ssn"], "swift": FORMS["bic"]}


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    automaton.add_word("@", ("at", 1))
    automaton.add_word("+", ("plus", 1))
    for kind, words in (("scheme", SCHEMES), ("cue", CUES)):
        for word in words:
            for form in {word, word.capitalize(), word.title(), word.upper()}:
                automaton.add_word(form, (kind, len(form)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the check digit at the end is right."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def iban_length(text: str) -> int:
    """How much of the text is an IBAN, by its check digits: letters count from 10, the first four places come last."""
    for end in range(len(text), 14, -1):
        plain = text[:end].replace(" ", "").upper()
        if len(plain) < 15:
            return 0
        # An end at a space, or within a group of letters or digits, is none.
        if text[end - 1] != " " and text[end:end + 1] in ("", " ") and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return end
    return 0


def account_value(text: str, cue: str, at: int) -> tuple[int, int] | None:
    """Where the identifier that the ``cue`` before ``at`` introduces begins and ends, if there is one."""
    if cue == "iban":
        value = IBAN.match(text, at)
        if value and (length := iban_length(value[1])):
            return value.start(1), value.start(1) + length
    elif cue in FORMS and (value := FORMS[cue].match(text, at)):
        return value.span(1)
    # What is clearly given as a value may be mistyped or of another form.
    value = VALUE.match(text, at)
    return value.span(1) if value and any(c.isdigit() for c in value[1]) else None


def find_spans(text: str | None) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of all personal data, in code points, by start and then kind; null counts as empty."""
    if not text:
        return []
    found = []
    ends = {"at": 0, "plus": 0, "scheme": 0, "cue": 0}
    for last, (anchor, length) in _anchors().iter(text):
        at = last - length + 1
        if at < ends[anchor]:
            continue
        if anchor == "at":
            start = at
            while start > ends["at"] and LOCAL_PART.match(text, start - 1):
                start -= 1
            if start < at and (domain := DOMAIN.match(text, at + 1)):
                found.append((start, domain.end(), "email"))
                ends["at"] = domain.end()
        elif anchor == "plus":
            if number := PHONE.match(text, at):
                ends["plus"] = number.end()
                if 9 <= len(NO_DIGIT.sub("", number[0])) <= 15:
                    found.append((at, number.end(), "phone"))
        elif anchor == "scheme":
            url = URL.match(text, at)
            ends["scheme"] = url.end()
            if PERSONAL_URL.search(url[0]):
                found.append((at, at + len(url[0].rstrip(".,;:!?)")), "address"))
        elif (at == 0 or not text[at - 1].isalnum()) and (value := account_value(text, text[at:last + 1].lower(), last + 1)):
            found.append((*value, "account"))
            ends["cue"] = value[1]
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.groups()):
            found.append((*match.span(), "ip"))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 12 and 12 <= len(digits := NO_DIGIT.sub("", match[0])) <= 19 and luhn(digits):
            found.append((*match.span(), "card"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, spans`` of every row; ``spans`` is a string of ``kind:start:end``, joined by commas, in the text's order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [find_spans(t) for t in batch.column(1).to_pylist()]
            joined = [",".join(f"{kind}:{a}:{b}" for a, b, kind in s) for s in spans]
            base = [",".join(f"{kind}:{a}:{b}" for a, b, kind in s if kind in BASE_KINDS) for s in spans]
            counts = [pa.array([sum(x[2] == kind for x in s) for s in spans], pa.int64()) for kind in BASE_KINDS]
            digests = pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string())
            yield pa.record_batch([batch.column(0), *counts, digests, pa.array(joined, pa.string())],
                                  names=["id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = ", ".join(f"n_{k} long" for k in BASE_KINDS)
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {counts}, base_sha256 string, spans string")
