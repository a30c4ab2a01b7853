"""Column expressions that label requests: kind of page, user-agent family, client pseudonym."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# First names in user agents that nearly all browsers share, so they tell nothing.
COMMON_AGENT_NAMES = ("Mozilla", "AppleWebKit", "Gecko", "Version")


def without_query(url: Column) -> Column:
    """The URL before its first ``?`` or ``#``."""
    return F.regexp_extract(url, r"^[^?#]*", 0)


def page_kind(url: Column) -> Column:
    """``home``, ``product``, ``category``, ``search``, ``cart``, ``checkout`` or ``other``, by the path of a full URL."""
    plain = without_query(url)
    scheme_end = F.instr(plain, "://")
    path = F.regexp_replace(plain.substr(scheme_end + 3, F.length(plain)), r"^[^/]*", "")
    path = F.lower(F.rtrim(path, F.lit("/")))
    return (
        F.when(scheme_end == 0, "other")
        .when(path == "", "home")
        .when(path.startswith("/p/"), "product")
        .when(path.startswith("/c/"), "category")
        .when(path.isin("/search", "/cart", "/checkout"), F.substring(path, 2, 100))
        .otherwise("other")
    )


def agent_family(user_agent: Column) -> Column:
    """Name of the first telling ``name/version`` piece outside parentheses, or ``(none)``."""
    outside = F.regexp_replace(user_agent, r"\([^)]*\)?", " ")
    common = "|".join(COMMON_AGENT_NAMES)
    name = F.regexp_extract(outside, rf"(?:^| )(?!(?:{common})/)([^ /]+)/", 1)
    return F.when(name == "", "(none)").otherwise(name)


def pseudonym(text: Column, secret: str) -> Column:
    """HMAC-SHA256 of ``text`` under ``secret``, in hex.

    Equal texts have equal pseudonyms; without the secret, trying all addresses
    doesn't reveal whose a pseudonym is. Query plans hold a key derived from it, so
    keep plans and event logs as safe as the secret.
    """
    key = secret.encode("utf-8")
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)
