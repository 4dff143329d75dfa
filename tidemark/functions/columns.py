"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors; only NFC normalisation needs Python and is an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Order statuses and clickstream event types a clean row may carry.
ORDER_STATUSES = ("placed", "paid", "shipped", "delivered", "cancelled", "returned")
EVENT_TYPES = ("page_view", "search", "add_to_cart", "purchase", "login", "error")

# Exact money type of a summed revenue.
REVENUE_TYPE = "decimal(38,4)"


def col(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Without surrounding ASCII white space."""
    return F.btrim(col(c), F.lit(" \t\n\r\f\x0b"))


def norm_lower(c: str | Column) -> Column:
    """Trimmed, lower-cased text; null stays null."""
    return F.lower(strip_ws(c))


def line_revenue(quantity="quantity", unit_price="unit_price", discount="discount") -> Column:
    """quantity × unit_price × (1 − discount), exact in decimal arithmetic."""
    one = F.lit(1).cast("decimal(3,2)")
    return (col(quantity).cast("decimal(10,0)") * col(unit_price)
            * (one - col(discount)))


def sum_revenue(c: str | Column = "revenue", name: str = "revenue") -> Column:
    """Exact sum of a revenue column, as decimal(38,4)."""
    return F.sum(col(c)).cast(REVENUE_TYPE).alias(name)


def zero_if_null(c: Column, dtype: str = REVENUE_TYPE) -> Column:
    """``c``, or zero of ``dtype`` when null (empty groups after an outer join)."""
    return F.coalesce(c, F.lit(0).cast(dtype))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp (the session time zone is UTC)."""
    return F.to_date(col(ts))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(col(ts)), "month")


def week_start(ts: str | Column) -> Column:
    """The Monday that starts the ISO week."""
    return F.to_date(F.date_trunc("week", col(ts)))


def hour_start(ts: str | Column) -> Column:
    """Start of the hour of a timestamp."""
    return F.date_trunc("hour", col(ts))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact difference of two timestamps in seconds, as double."""
    micros = F.unix_micros(col(later)) - F.unix_micros(col(earlier))
    return micros / F.lit(1_000_000.0)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def url_path(url: str | Column) -> Column:
    """page_url up to, not including, the first '?' or '#'."""
    return F.regexp_extract(col(url), r"^[^?#]*", 0)


def query_param(url: str | Column, name: str) -> Column:
    """Raw (still percent-encoded) value of one query-string parameter."""
    raw = F.regexp_extract(col(url), rf"[?&]{name}=([^&#]*)", 1)
    has = col(url).rlike(rf"[?&]{name}=")
    return F.when(has, raw)


def json_object(text: str | Column) -> Column:
    """Parse JSON text as a variant when it is a syntactically valid object.

    Null for malformed text and for valid JSON that is not an object.  The
    parser ignores what follows a value, so the text is parsed as the first
    element of an array with one known element after it: trailing text then
    breaks the array or adds elements.  Of repeated keys the last counts.
    Select the result as a column once and derive fields from that column, so
    each text is parsed a single time.
    """
    t = col(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), t, F.lit(",7]")))
    alone = (F.try_variant_get(wrapped, "$[1]", "int") == 7) & F.try_variant_get(
        wrapped, "$[2]", "variant").isNull()
    return F.when(F.ltrim(t, F.lit(" \t\r\n")).startswith("{") & alone,
                  F.try_variant_get(wrapped, "$[0]", "variant"))


def variant_field(v: Column, path: str, dtype: str) -> Column:
    """A member of a parsed object, null when absent or of another JSON type."""
    member = F.variant_get(v, path, "variant")
    kind = F.schema_of_variant(member)
    wanted = {
        "string": kind == "STRING",
        "int": kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
        "array<bigint>": kind.startswith("ARRAY<BIGINT") | kind.startswith("ARRAY<INT")
        | kind.startswith("ARRAY<SMALLINT") | kind.startswith("ARRAY<TINYINT")
        | (kind == "ARRAY<VOID>"),
    }[dtype]
    return F.when(wanted, F.try_variant_get(member, "$", dtype))


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC normalisation (Arrow-batched; Spark has no built-in)."""
    return texts.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def raw_search_term(url: str | Column) -> Column:
    """The search term in ``q``: percent-decoded, trimmed and lower-cased (not yet NFC).

    Empty or missing terms give null.
    """
    term = norm_lower(F.try_url_decode(query_param(url, "q")))
    return F.when(term != "", term)


def search_term(url: str | Column) -> Column:
    """:func:`raw_search_term` followed by NFC normalisation (one UDF call per row)."""
    return nfc(raw_search_term(url))
