"""Copies of the payment data in which people and cards cannot be identified.

Identifiers become tokens by HMAC-SHA256 (RFC 2104) with a key made from a
secret.  Without it a token cannot be traced, also not by trying all
identifiers.  The secret itself stands in no table and no query plan.  Plans,
and so Spark's event logs, hold values made from the key: guard the logs of a
run as you guard the secret.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns that say nothing about who a card or user is.
SHARED_TRANSACTION = ["id", "business_id", "timestamp", "amount", "declined", "product_ids",
                      "channel"]
SHARED_CARD = ["card_type", "card_renewal_flag"]
SHARED_USER = ["country", "user_segment", "income_band"]


def token(column: str, kind: str, secret: str) -> Column:
    """The token of an identifier, as 64 hex digits; null stays null.

    Tokens of different ``kind`` never match, even for equal identifiers.
    """
    key = hashlib.sha256(f"{kind}:{secret}".encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    once = F.sha2(F.concat(inner, F.col(column).cast("binary")), 256)
    return F.sha2(F.concat(outer, F.unhex(once)), 256)


def pseudonymised(src: dict[str, DataFrame], secret: str) -> dict[str, DataFrame]:
    """Transactions, cards and users that join by ``card_token`` and ``user_token``."""
    card, user = token("card_id", "card", secret), token("user_id", "user", secret)
    tx = src["transactions"].select(
        "id", card.alias("card_token"), user.alias("user_token"),
        *[c for c in SHARED_TRANSACTION if c != "id"])
    cards = src["credit_cards"].select(token("id", "card", secret).alias("card_token"),
                                       user.alias("user_token"), *SHARED_CARD)
    people = [src[f"{region}_users"].select(token("id", "user", secret).alias("user_token"),
                                            F.lit(region).alias("region"), *SHARED_USER)
              for region in ("european", "american")]
    return {"transactions": tx, "credit_cards": cards, "users": people[0].unionByName(people[1])}
