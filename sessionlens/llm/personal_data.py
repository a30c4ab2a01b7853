"""Find personal data by anchor expansion.

One Aho-Corasick automaton finds the few places in a text where personal data can
be: at-signs, plus signs, digits, URL schemes and words that introduce an
identifier. From each, a small parser expands to the left and right and checks
what it found. Parsers move forward only, so a text takes time in proportion to
its length. Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import re
from functools import cache
from itertools import product

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds with a fixed shape, in the order in which they are listed at the same position.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds known by their surroundings: a login inside a URL, an identifier or secret after its name.
MORE_KINDS = ("login", "account")

#: Words that introduce an identifier, and those that introduce a secret, in any case.
CUES = {
    "number": ("account", "passport", "ssn", "tax id"),
    "iban": ("iban",),
    "secret": ("token", "password", "passwd", "secret", *(f"{kind}{gap}key" for kind in ("api", "access") for gap in ("_", " ", "-", ""))),
    "bearer": ("bearer",),
    "key block": ("-----begin",),
}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9.]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"[ ().0-9-]+")
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+@")
#: What may stand between a cue and its value: a sign, or only "is" or a blank.
_SIGN = r"""["']?\s{0,3}(?i:number|no\.?|code)?\s{0,3}(?P<sign>[:=#])\s{0,3}["']?"""
_BLANK = r"\s{1,3}(?i:(?:number|no\.?)\s{1,3})?"
#: Pieces with digits, one blank apart; a bank's four letters may stand between them, a few letters before.
_PIECES = r"(?P<value>(?:[A-Z]{1,4} )?[A-Za-z_-]*+[0-9][A-Za-z0-9_-]*+(?: (?:[A-Z]{4} )?[A-Z]*+[0-9][A-Z0-9-]*+(?![A-Za-z_]))*+)"
_NUMBER = re.compile(rf"(?:{_SIGN}|{_BLANK}(?i:is\s{{1,3}})?){_PIECES}")
_VALUES = {
    "number": _NUMBER,
    "iban": _NUMBER,
    "secret": re.compile(rf"""(?:{_SIGN}|\s{{1,3}}(?i:is)\s{{1,3}})(?P<value>[^\s"'<>]*[^\s"'<>.,;)])"""),
    "bearer": re.compile(r"\s{1,3}(?P<value>[A-Za-z0-9._~+/=-]{16,})"),
    "key block": re.compile(r"(?P<value>[A-Z ]{1,40}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END[A-Z ]{1,40}-----)?)"),
}


@cache
def _anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, "digit")
    automaton.add_word("@", "at")
    automaton.add_word("+", "plus")
    automaton.add_word("://", "scheme")
    for kind, cues in CUES.items():
        for cue in cues:
            for form in product(*({letter, letter.upper()} for letter in cue)):
                automaton.add_word("".join(form), kind)
    automaton.make_automaton()
    return automaton


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _is_iban(text: str) -> bool:
    """Whether the check digits fit: with the first four characters last and A as 10, the number is 1 modulo 97."""
    plain = text.replace(" ", "")
    known = re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", plain)
    return bool(known) and int("".join(str(int(one, 36)) for one in plain[4:] + plain[:4])) % 97 == 1


def _accepted(cue: str, match: re.Match) -> int:
    """How many characters of the value after a cue belong to an identifier or secret; 0 if it is none."""
    value, signed = match["value"], match.groupdict().get("sign")
    if cue == "iban":
        while value and not _is_iban(value):
            value = value.rpartition(" ")[0]
        return len(value)
    digits = sum(map(_DIGITS.__contains__, value))
    if cue == "number":
        good = len(value) >= 6 and digits >= (4 if signed else 8)
    elif cue == "secret":
        good = len(value) >= 6 if signed else len(value) >= 8 and 0 < digits < len(value)
    else:
        good = cue == "key block" or digits > 0
    return len(value) if good else 0


def find_spans(text: str) -> list[tuple[int, str, int]]:
    """All ``(start, kind, end)`` of a text, by start, then kind.

    * email: a local part, ``@`` and a domain of at least two labels
    * ip: four dotted numbers up to 255
    * card: 14 to 19 digits, with single blanks or hyphens, that pass the Luhn check
    * phone: ``+`` and 10 to 15 digits with blanks, brackets, dots or hyphens
    * login: ``user:password@`` after a URL scheme
    * account: what follows one of ``CUES``. After ``:``, ``=`` or ``#`` that is a number of
      six characters with four digits, or any secret of six; after a blank or "is", a number
      with eight digits, or a secret of eight characters with some digits. An IBAN has
      right check digits. A bearer token or a private key's block counts by its form

    Base kinds are leftmost and don't overlap within a kind; what fails its check
    is passed over whole. Different kinds may overlap.
    """
    found = []
    email = dotted = card = cue = 0  # where each kind's last find ends
    for last, anchor in _anchors().iter(text):
        if anchor == "digit":
            if last >= card:
                match = _CARD.match(text, last)
                card = match.end() if match else last + 1
                if match and card - last >= 14:
                    digits = match[0].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and _luhn(digits):
                        found.append((last, "card", card))
            if last >= dotted:
                run = _DOTTED.match(text, last)
                dotted = run.end()
                if dotted - last >= 7:
                    found += _addresses(run[0], last)
        elif anchor == "at":
            start = last
            while start > email and text[start - 1] in _LOCAL:
                start -= 1
            domain = _DOMAIN.match(text, last + 1) if start < last else None
            if domain:
                email = domain.end()
                found.append((start, "email", email))
            else:
                email = last + 1
        elif anchor == "plus":
            if text[last + 1 : last + 2] in _DIGITS and (run := _PHONE.match(text, last + 2)):
                body = run[0].rstrip(" ().-")
                if len(body) >= 2 and 10 <= 1 + sum(map(_DIGITS.__contains__, body)) <= 15:
                    found.append((last, "phone", last + 2 + len(body)))
        elif anchor == "scheme":
            if match := _LOGIN.match(text, last + 1):
                found.append((last + 1, "login", match.end()))
        elif last >= cue and (match := _VALUES[anchor].match(text, last + 1)):
            cue = match.end()
            if size := _accepted(anchor, match):
                found.append((match.start("value"), "account", match.start("value") + size))
    order = {kind: n for n, kind in enumerate(BASE_KINDS + MORE_KINDS)}
    return sorted(found, key=lambda span: (span[0], order[span[1]]))


_DIGITS = frozenset("0123456789")


def _addresses(run: str, at: int) -> list[tuple[int, str, int]]:
    """Groups of four numbers in a run of digits and dots."""
    found, start, parts = [], at, []
    for part in run.split("."):
        if not part:
            parts = []
        else:
            parts.append((at, part))
            if len(parts) == 4:
                if all(len(n.lstrip("0")) <= 3 and int(n.lstrip("0") or 0) <= 255 for _, n in parts):
                    start = parts[0][0]
                    found.append((start, "ip", at + len(part)))
                parts = []
        at += len(part) + 1
    return found


def personal_data(text: Column) -> Column:
    """:func:`find_spans` of a text column, as ``array<struct<kind, start, end>>``; a null text has none."""

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            value = text.as_py()
            rows.append([{"kind": k, "start": s, "end": e} for s, k, e in find_spans(value)] if value else [])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.list_(kind))

    return spans(text)
