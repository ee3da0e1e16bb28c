"""String standardisation as native column expressions.

Covers blank checks, zero padding that never truncates, strict integer
parsing, edge-comma trimming, delimited lists split the way the upstream
writers split them (trailing empty pieces dropped) and packed ``k=v``
attribute strings.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_SHAPE = r"^[+-]?[0-9]+\z"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c) -> Column:
    """An optional sign and ASCII digits within int range, else null.

    ``' 12 '``, ``'1.5'``, full-width digits and ``'2147483648'`` give null.
    """
    s = as_col(c)
    return F.when(s.rlike(_INT_SHAPE), s.try_cast("int"))


def is_blank(c) -> Column:
    """Null or the empty string; a space is not blank."""
    s = as_col(c)
    return s.isNull() | (s == "")


def is_present(c) -> Column:
    s = as_col(c)
    return s.isNotNull() & (s != "")


def pad_left(c, width: int, fill: str = "0") -> Column:
    """Left-pad to ``width`` without ever truncating; null stays null."""
    s = as_col(c)
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, fill))


def pad_single(c) -> Column:
    """Prefix a zero to a one-character value only (``'7'`` -> ``'07'``)."""
    s = as_col(c)
    return F.when(F.length(s) == 1, F.concat(F.lit("0"), s)).otherwise(s)


def trim_one_comma(c) -> Column:
    """Remove at most one comma from each end (``',,a,,'`` -> ``',a,'``)."""
    return F.regexp_replace(as_col(c), r"^,|,$", "")


def split_list(c, sep: str = ",") -> Column:
    """Split on a literal separator, dropping trailing empty pieces only.

    ``'a,b,,'`` gives ``[a, b]``, ``',,'`` gives ``[]``, ``''`` gives ``['']``
    and ``',a'`` gives ``['', a]``.  Null stays null.
    """
    s = as_col(c)
    sep_re = re.escape(sep)
    stripped = F.regexp_replace(s, f"(?:{sep_re})+$", "")
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep_re, -1))
    )


# A packed attribute is valid when, split on '=' with trailing empty pieces
# dropped, exactly a key and a non-empty value remain: 'a=1' and 'a=1=' are
# valid; 'b=', 'c=1=2' and bare words are not.
_PAIR_SHAPE = r"^[^=]*=[^=]+=*\z"


def _pair_key(t: Column) -> Column:
    return F.substring_index(t, "=", 1)


def _pair_value(t: Column) -> Column:
    return F.regexp_extract(t, r"^[^=]*=([^=]+)", 1)


def valid_pairs(c, sep: str = "|") -> Column:
    """The valid ``k=v`` tokens of a packed string, in order."""
    tokens = F.split(as_col(c), re.escape(sep), -1)
    return F.filter(tokens, lambda t: t.rlike(_PAIR_SHAPE))


def attribute(c, field: str, sep: str = "|") -> Column:
    """Value of the first valid pair whose key is ``field``, else null."""
    hits = F.filter(valid_pairs(c, sep), lambda t: _pair_key(t) == F.lit(field))
    return F.when(as_col(c).isNotNull(), _pair_value(F.get(hits, 0)))


def attribute_map(c, sep: str = "|") -> Column:
    """Map of every valid key to the value of its last valid pair."""
    pairs = valid_pairs(c, sep)
    last = F.filter(
        pairs,
        lambda t, i: ~F.exists(
            F.slice(pairs, i + 2, F.greatest(F.size(pairs), F.lit(1))),
            lambda u: _pair_key(u) == _pair_key(t),
        ),
    )
    entries = F.transform(last, lambda t: F.struct(_pair_key(t).alias("key"), _pair_value(t).alias("value")))
    return F.when(as_col(c).isNotNull(), F.map_from_entries(entries))


def set_attribute(c, field: str, value: str, sep: str = "|", join_with: str = "|") -> Column:
    """Replace the first token whose key is ``field`` by ``field=value``.

    The key of a token is its text before the first ``=``, or the whole token.
    Later tokens with the same key stay; nothing is inserted when none
    matches.  Tokens are re-joined with ``join_with``.
    """
    tokens = split_list(c, sep)
    pos = F.array_position(F.transform(tokens, _pair_key), F.lit(field))
    replaced = F.transform(
        tokens, lambda t, i: F.when(i + 1 == pos, F.lit(f"{field}={value}")).otherwise(t)
    )
    return F.array_join(replaced, join_with)
