"""People behind events: owners of guest sessions, and pseudonyms in place of user ids."""

from __future__ import annotations

import hashlib
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions import parse_long
from eventloom.operators.graph import connected_components
from eventloom.schemas import DEFAULT_VOCABULARY, EVENT_COLUMNS, Vocabulary
from eventloom.sources.sinks import materialize


def _number(node: Column, salt: int) -> Column:
    return F.xxhash64(node["analyticskey"], node["kind"], node["value"], F.lit(salt))


def numbered(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Distinct ``nodes`` with a 64-bit ``id`` each, and the salt with which no two share one."""
    for salt in count():
        found = nodes.withColumn("id", _number(F.col("node"), salt))
        if found.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").isEmpty():
            return found, salt


def session_owners(events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """users, user_id: how many people a session is linked with, and the smallest of their ids.

    An event links its session, its form transaction and its users, and links carry on from
    event to event within a tenant.  Empty sessions and transactions and invalid user ids
    link nothing.  A session without any known user has 0 users and a null ``user_id``.
    Links are followed between numbers that stand for the texts.
    """
    def node(kind: str, value: Column) -> Column:
        key = F.struct("analyticskey", F.lit(kind).alias("kind"), value.cast("string").alias("value"))
        return F.when(value.isNotNull() & (value.cast("string") != ""), key)

    ep = F.col("eventproperties")
    held = (events.where("analyticskey is not null").select(F.array_compact(F.array(
        node("session", F.col("context")[vocab.session_key]),
        node("transaction", ep[vocab.transaction_key]),
        node("user", parse_long(F.col("userid"))), node("user", parse_long(ep[vocab.user_id_key])))
    ).alias("nodes")).where(F.size("nodes") > 0))
    nodes, salt = numbered(materialize(held.select(F.explode("nodes").alias("node")).distinct()))
    links = (held.where(F.size("nodes") > 1)
             .select(_number(F.col("nodes")[0], salt).alias("a"), F.explode("nodes").alias("other"))
             .select("a", _number(F.col("other"), salt).alias("b")))
    components = connected_components(links).withColumnRenamed("node", "id")
    found = (nodes.where("node.kind != 'transaction'").join(components, "id", "left")
             .select("node.*", F.coalesce("component", "id").alias("component")))
    people = (found.where("kind = 'user'").groupBy("component")
              .agg(F.min(F.col("value").cast("bigint")).alias("user_id"), F.count("*").alias("users")))
    return (found.where("kind = 'session'").join(people, "component", "left")
            .select("analyticskey", F.col("value").alias("session_id"), "user_id",
                    F.coalesce("users", F.lit(0)).cast("bigint").alias("users")))


def pseudonym(secret: bytes, tenant: str | None, number: int, rounds: int = 8) -> int:
    """Another 64-bit integer for ``number``: a keyed one-to-one mapping per tenant.

    A Feistel network: whatever its round function gives, two numbers never meet.
    """
    salt = hashlib.blake2b(b"" if tenant is None else b"=" + tenant.encode(), digest_size=16).digest()
    left, right = (number >> 32) & 0xFFFFFFFF, number & 0xFFFFFFFF
    for turn in range(rounds):
        digest = hashlib.blake2b(right.to_bytes(4) + bytes([turn]), key=secret, salt=salt, digest_size=4)
        left, right = right, left ^ int.from_bytes(digest.digest())
    return int.from_bytes((left << 32 | right).to_bytes(8), signed=True)


def pseudonymize(events: DataFrame, secret: bytes, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """The log without client addresses and with pseudonyms for user ids; all else is unchanged.

    Equal ids of a tenant get equal pseudonyms, in the column and in the payload, and
    different ids different ones; without a tenant, rows share one.  An id that is no 64-bit
    integer is removed.  The ``secret`` (16 to 64 bytes) decides the mapping.  It travels
    inside the function and so appears neither in the copy nor in query plans.
    """
    if not 16 <= len(secret) <= 64:
        raise ValueError("the secret must have 16 to 64 bytes")

    @F.pandas_udf("string")
    def hidden(tenants: pd.Series, numbers: pd.Series) -> pd.Series:
        known = {}
        for key in zip(tenants, numbers, strict=True):
            if key[1] is not None and key not in known:
                known[key] = str(pseudonym(secret, key[0], int(key[1])))
        return pd.Series([known.get(k) for k in zip(tenants, numbers, strict=True)], dtype=object)

    ep, key = F.col("eventproperties"), vocab.user_id_key
    # Passed as text, since a column of numbers with nulls would lose digits on the way.
    named = events.withColumns({
        "_column": hidden("analyticskey", parse_long(F.col("userid")).cast("string")),
        "_payload": hidden("analyticskey", parse_long(ep[key]).cast("string"))})
    payload = F.map_filter(
        F.transform_values(ep, lambda k, v: F.when((k == key) & v.isNotNull(), F.col("_payload")).otherwise(v)),
        lambda k, v: (k != key) | v.isNotNull() | ep[key].isNull())
    return named.withColumns({"clientip": F.lit(None).cast("string"), "eventproperties": payload,
                              "userid": F.col("_column")}).select(*EVENT_COLUMNS)
