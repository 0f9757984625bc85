"""Identity keys: product ids, history row keys and generated import ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import unicode_trim


def product_id(name: Column, source: Column) -> Column:
    """Lower-case hex MD5 of the untrimmed name followed by the source, NULL as ''."""
    return F.md5(F.concat(F.coalesce(name, F.lit("")), F.coalesce(source, F.lit(""))))


def history_key(title: Column, ts: Column) -> Column:
    """First 12 hex digits of the trimmed title's MD5, '#', then yyyyMMddHHmmss (UTC)."""
    return F.concat(F.substring(F.md5(unicode_trim(title)), 1, 12), F.lit("#"),
                    F.date_format(ts, "yyyyMMddHHmmss"))


def sequence_id(prefix: Column | str, position: Column) -> Column:
    """Standard base64 of '<prefix>_<position padded to at least 4 digits>'."""
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    text = F.format_string("%s_%04d", p, position.cast("long"))
    return F.regexp_replace(F.base64(F.encode(text, "UTF-8")), r"[\r\n]", "")
