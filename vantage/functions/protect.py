"""Deterministic, reversible pseudonymisation of key columns.

A value becomes ``base64(AES-GCM(value))`` whose 12-byte IV is taken from a
keyed SHA-256 of the value.  The same value under the same key always gives
the same token, so protected columns still join and group; different values
give different tokens because decryption is unique.  ``unprotect_column``
verifies the GCM tag, so a token made under another key, or altered text,
fails the job instead of returning wrong clear text.

The secret never enters a query plan as a literal: it travels as a one-row
broadcast relation that is attached to each row and dropped in the same
projection, so ``explain()`` output and logged plans do not contain it.
"""

from __future__ import annotations

import base64
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.functions.columns import normalize_key

_KEY_COL = "__vantage_secret"
_PROCESS_KEY: bytes | None = None

# Name of the environment variable a deployment may use to hand in the key.
KEY_ENV = "VANTAGE_TOKEN_KEY"


def run_key() -> bytes:
    """The key of this run: base64 text from ``VANTAGE_TOKEN_KEY``, else a fresh random key.

    A random key lives only in this process's memory, which is enough for
    tokens that are created and resolved within one run.
    """
    global _PROCESS_KEY
    text = os.environ.get(KEY_ENV)
    if text:
        return _check_key(base64.b64decode(text))
    if _PROCESS_KEY is None:
        _PROCESS_KEY = os.urandom(32)
    return _PROCESS_KEY


def _check_key(key: bytes) -> bytes:
    if len(key) not in (16, 24, 32):
        raise ValueError("protection key must be 16, 24 or 32 bytes")
    return key


def _with_key(df: DataFrame, key: bytes) -> DataFrame:
    spark = df.sparkSession
    # Made inside the JVM: createDataFrame would pass the key through a temporary file.
    jvm, gateway = spark._jvm, spark.sparkContext._gateway
    cells = gateway.new_array(jvm.java.lang.Object, 1)
    cells[0] = bytearray(_check_key(key))
    rows = jvm.java.util.ArrayList()
    rows.add(jvm.org.apache.spark.sql.RowFactory.create(cells))
    schema = jvm.org.apache.spark.sql.types.StructType.fromDDL(f"{_KEY_COL} BINARY")
    secret = DataFrame(spark._jsparkSession.createDataFrame(rows, schema), spark)
    # A single row, so the attach is a broadcast of exactly one row per task.
    return df.crossJoin(F.broadcast(secret))


def token_expr(value: Column) -> Column:
    k = F.col(_KEY_COL)
    clear = value.cast("binary")
    iv = F.substring(F.unhex(F.sha2(F.concat(k, clear), 256)), 1, 12)
    return F.base64(F.aes_encrypt(clear, k, F.lit("GCM"), F.lit("DEFAULT"), iv))


def clear_expr(token: Column) -> Column:
    k = F.col(_KEY_COL)
    return F.aes_decrypt(F.unbase64(token), k, F.lit("GCM"), F.lit("DEFAULT")).cast("string")


def _apply(df: DataFrame, key: bytes, out: str, expr: Column, drop: str | None) -> DataFrame:
    keyed = _with_key(df, key)
    cols = []
    for c in df.columns:
        if c == drop:
            cols.append(expr.alias(out))
        elif c != out:
            cols.append(F.col(c))
    if drop is None or drop not in df.columns:
        cols.append(expr.alias(out))
    return keyed.select(*cols)


def protect_column(df: DataFrame, column: str, key: bytes, out: str | None = None) -> DataFrame:
    """Replace ``column`` by its token (named ``out``, default the same name), in place."""
    return _apply(df, key, out or column, token_expr(F.col(column)), column)


def unprotect_column(df: DataFrame, column: str, key: bytes, out: str | None = None) -> DataFrame:
    """Replace a token column by its clear text, in place."""
    return _apply(df, key, out or column, clear_expr(F.col(column)), column)


def rekey_protected(df: DataFrame, column: str, key: bytes, fn=normalize_key, out: str | None = None) -> DataFrame:
    """Unprotect, transform (``normalize_key`` by default) and protect again in one projection.

    The clear value exists only inside the expression, never as a stored column.
    """
    return _apply(df, key, out or column, token_expr(fn(clear_expr(F.col(column)))), column)

