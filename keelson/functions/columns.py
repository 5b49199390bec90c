"""Column jobs over whole tables, as built-in Spark expressions.

Row hashes, fallback keys, codecs, token decryption, date and count features,
lineage tags and timestamp normalisation. Everything here is a ``Column``
expression, so it runs inside whole-stage generated code with no Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keelson.operators.schema import DEFAULT_TIME_FORMATS, parse_time_text


def json_string_literal(c: Column) -> Column:
    """A string as a JSON literal with ASCII-only output.

    Quotes and backslashes are escaped, control characters become ``\\n``,
    ``\\r``, ``\\t`` or ``\\u00XX``, and every non-ASCII character becomes
    ``\\uXXXX`` in lower-case hex of its UTF-16 units (two for characters
    outside the basic plane). Text that is printable ASCII takes a fast path of
    two replacements; only other text is walked character by character.
    """
    simple = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))

    def one(ch: Column) -> Column:
        hexed = F.lower(F.hex(F.encode(ch, "UTF-16BE")))
        return (
            F.when(ch == "\\", F.lit("\\\\"))
            .when(ch == '"', F.lit('\\"'))
            .when(ch == "\n", F.lit("\\n"))
            .when(ch == "\r", F.lit("\\r"))
            .when(ch == "\t", F.lit("\\t"))
            .when(F.ascii(ch).between(32, 126), ch)
            .when(F.length(hexed) == 4, F.concat(F.lit("\\u"), hexed))
            .otherwise(F.concat(F.lit("\\u"), F.substring(hexed, 1, 4), F.lit("\\u"), F.substring(hexed, 5, 4)))
        )

    slow = F.array_join(F.transform(F.split(c, ""), one), "")
    escaped = F.when(c.rlike("^[\\x20-\\x7e]*\\z"), simple).otherwise(slow)
    return F.when(c.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), escaped, F.lit('"')))


def json_scalar_literal(c: Column, data_type: str) -> Column:
    """A scalar as JSON text: integers and Booleans bare, strings escaped, NULL as null."""
    if data_type in ("bigint", "int", "smallint", "tinyint"):
        return F.coalesce(c.cast("string"), F.lit("null"))
    if data_type == "boolean":
        return F.when(c.isNull(), F.lit("null")).when(c, F.lit("true")).otherwise(F.lit("false"))
    return json_string_literal(c.cast("string"))


def sorted_key_json(df: DataFrame, columns: Sequence[str]) -> Column:
    """The row as a JSON object with sorted keys, ``', '`` and ``': '`` separators."""
    types = dict(df.dtypes)
    parts = []
    for name in sorted(columns):
        parts.append(F.concat(F.lit(f'"{name}": '), json_scalar_literal(F.col(name), types[name])))
    return F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}"))


def with_row_hash(df: DataFrame, columns: Sequence[str], name: str = "row_hash") -> DataFrame:
    """SHA-1 hex of the row's sorted-key JSON text, as a content-derived surrogate key.

    Equal digests are promised for strings, integers, Booleans and NULL.
    """
    return df.withColumn(name, F.sha1(F.encode(sorted_key_json(df, columns), "UTF-8")))


def with_fallback_key(df: DataFrame, candidates: Sequence[Column], name: str = "record_key") -> DataFrame:
    """First candidate that is neither NULL nor empty (not trimmed), and which one it was.

    Adds ``name`` and ``key_source`` (``primary`` for the first candidate,
    ``fallback`` for any later one, NULL when none qualifies).
    """
    usable = [F.when(c != "", c) for c in candidates]
    source = F.when(usable[0].isNotNull(), F.lit("primary"))
    if len(usable) > 1:
        source = source.when(F.coalesce(*usable[1:]).isNotNull(), F.lit("fallback"))
    return df.withColumn(name, F.coalesce(*usable)).withColumn("key_source", source)


def base64_text(c: Column) -> Column:
    """Standard base64 of the UTF-8 bytes, padded, with no line breaks."""
    return F.regexp_replace(F.base64(F.encode(c, "UTF-8")), "[\\r\\n]", "")


def unbase64_text(c: Column) -> Column:
    """Decode standard base64 back to UTF-8 text."""
    return F.decode(F.unbase64(c), "UTF-8")


def base64_columns(df: DataFrame, columns: Sequence[str], decode: bool = False, suffix: str = "") -> DataFrame:
    """Encode (or decode) text columns; with a suffix the result is a new column."""
    f = unbase64_text if decode else base64_text
    for c in columns:
        df = df.withColumn(f"{c}{suffix}", f(F.col(c)))
    return df


class TokenKey:
    """A 32-byte signed-token key: first half signs (HMAC-SHA256), second encrypts (AES-128-CBC).

    The key reaches executors only through a one-row frame read as scalar
    subqueries, so query plans and logs show the subquery, never the bytes.
    The HMAC pads are derived from the key once here on the driver.
    """

    def __init__(self, key: bytes):
        if len(key) != 32:
            raise ValueError("a token key has 32 bytes")
        self._sign, self._enc = key[:16], key[16:]

    def frame(self, spark: SparkSession) -> DataFrame:
        block = self._sign.ljust(64, b"\x00")
        inner = bytes(b ^ 0x36 for b in block)
        outer = bytes(b ^ 0x5C for b in block)
        return spark.createDataFrame(
            [(bytearray(self._enc), bytearray(inner), bytearray(outer))],
            "enc binary, inner_pad binary, outer_pad binary",
        )


def hmac_sha256(message: Column, inner_pad: Column, outer_pad: Column) -> Column:
    """HMAC-SHA256 from precomputed pads: ``H(outer || H(inner || m))``."""
    inner = F.unhex(F.sha2(F.concat(inner_pad, message), 256))
    return F.unhex(F.sha2(F.concat(outer_pad, inner), 256))


def urlsafe_b64decode(c: Column) -> Column:
    """Decode URL-safe base64 (``-`` and ``_``), padding optional."""
    std = F.translate(c, "-_", "+/")
    return F.try_to_binary(F.concat(std, F.repeat(F.lit("="), (F.lit(4) - F.length(std) % 4) % 4)), F.lit("base64"))


def decrypt_tokens(df: DataFrame, token_col: str, key: TokenKey, name: str = "plaintext") -> DataFrame:
    """Decrypt version-0x80 signed tokens; a bad signature or layout gives NULL.

    Token bytes: version (1), timestamp (8), IV (16), AES-128-CBC ciphertext
    with PKCS7 padding, HMAC-SHA256 (32) of everything before it.
    """
    k = key.frame(df.sparkSession)
    enc = k.select("enc").scalar()
    inner = k.select("inner_pad").scalar()
    outer = k.select("outer_pad").scalar()
    raw = urlsafe_b64decode(F.col(token_col))
    n = F.octet_length(raw)
    body = F.substring(raw, 1, n - 32)
    mac = F.substring(raw, n - 31, 32)
    iv_and_ct = F.substring(raw, 10, n - 9 - 32)
    ok = (
        raw.isNotNull()
        & (n >= 1 + 8 + 16 + 16 + 32)
        & (F.substring(raw, 1, 1) == F.unhex(F.lit("80")))
        & (hmac_sha256(body, inner, outer) == mac)
    )
    plain = F.try_aes_decrypt(iv_and_ct, enc, F.lit("CBC"), F.lit("PKCS"))
    return df.withColumn(name, F.when(ok, F.decode(plain, "UTF-8")))


def with_date_features(df: DataFrame, col: str, fmt_digits: int = 8) -> DataFrame:
    """Parse ``yyyyMMdd`` text into date, year, month and weekday (Monday is 0).

    Anything that is not exactly eight digits forming a real date gives NULLs.
    """
    text = F.col(col)
    d = F.when(text.rlike(f"^[0-9]{{{fmt_digits}}}$"), F.try_to_date(text, "yyyyMMdd"))
    return (
        df.withColumn("parsed_date", d)
        .withColumn("year", F.year(d))
        .withColumn("month", F.month(d))
        .withColumn("weekday", F.weekday(d))
    )


def with_count_features(df: DataFrame, counts: Sequence[str], total: str = "total_events") -> DataFrame:
    """Row total of several counts (NULL as 0) and a ``has_<count>`` flag for each."""
    zeroed = [F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in counts]
    out = df.withColumn(total, sum(zeroed[1:], zeroed[0]))
    for c, z in zip(counts, zeroed):
        out = out.withColumn(f"has_{c}", z > 0)
    return out


def with_lineage(df: DataFrame, source: str, batch: str, at) -> DataFrame:
    """Tag rows with source name, batch id and sync time."""
    return (
        df.withColumn("_source", F.lit(source))
        .withColumn("_batch_id", F.lit(batch))
        .withColumn("_synced_at", F.lit(at).cast("timestamp"))
    )


def normalize_timestamps(c: Column, formats: Sequence[str] = DEFAULT_TIME_FORMATS) -> Column:
    """ISO-8601 UTC text (``yyyy-MM-ddTHH:mm:ss+00:00``); NULL when no format matches."""
    ts = parse_time_text(c, formats)
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ssxxx")


def fill_by_kind(df: DataFrame, counts: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """Counts default to 0 and text to the empty string; other values are unchanged."""
    rules: Mapping[str, object] = {**{c: 0 for c in counts}, **{t: "" for t in texts}}
    return df.select(
        *[F.coalesce(F.col(c), F.lit(rules[c])).alias(c) if c in rules else F.col(c) for c in df.columns]
    )
