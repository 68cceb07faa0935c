"""Column expressions for cleaning review text and computing writing-style features.

Cleaning and features are built-in Spark expressions, which run inside whole-stage code generation
on the executors. Terms are counted in Python over Arrow batches: with Spark's array functions, which
are interpreted element by element, this took longer.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Whitespace as Python's ``str.split`` / ``re`` ``\s`` see it: Java's Unicode
# White_Space set plus the four ASCII separators U+001C..U+001F.
WS_CLASS = r"\s\x{1c}-\x{1f}"
# The same characters written out, which Java tests much faster than the Unicode property.
_WS = r"\t-\r\x{1c}- \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
# Everything but a-z, 0-9, "!", "?" and "'", as ranges: Java takes six times as long over a negated class.
_NOT_KEPT = r"[\x00- \"-&(-/:->@-`{-\x{10ffff}]+"
# Runs of whitespace other than a single space, which is most of them and stays as it is.
_WS_TO_COLLAPSE = rf"[{_WS}&&[^ ]][{_WS}]*| [{_WS}]+"

# ``string.punctuation``: the 32 ASCII punctuation marks (training profile).
PUNCT_ASCII32 = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# The 15 marks counted by the serving code path (serving profile).
PUNCT_BASIC15 = "!?,.:;-'\"()[]{}"


def _char_class(chars: str) -> str:
    return "[" + "".join("\\" + c if not c.isalnum() else c for c in chars) + "]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_for_split(text) -> Column:
    """Lower-case, collapse whitespace runs to one space, strip. Null becomes ''."""
    t = F.lower(F.coalesce(_col(text), F.lit("")))
    return F.trim(F.regexp_replace(t, _WS_TO_COLLAPSE, " "))


def clean_for_model(text) -> Column:
    """Model text: lower-case, URLs removed, only ``[a-z0-9 !?']`` kept, spaces collapsed."""
    t = F.lower(F.coalesce(_col(text), F.lit("")))
    # Few texts have a URL, and looking for its first letters costs next to nothing.
    t = F.when(F.contains(t, F.lit("http")) | F.contains(t, F.lit("www.")),
               F.regexp_replace(t, rf"http[^{_WS}]+|www\.[^{_WS}]+", " ")).otherwise(t)
    return F.trim(F.regexp_replace(t, _NOT_KEPT, " "))


def model_tokens(clean_text) -> Column:
    """Tokens the tf-idf vocabulary is built from: runs of two or more ``[a-z0-9]``."""
    return F.regexp_extract_all(_col(clean_text), F.lit("[a-z0-9]{2,}"), 0)


#: Texts whose terms are held as Python strings at once.
_COUNTED_TEXTS = 256
_TERMS = pa.list_(pa.struct([("term", pa.string()), ("tf", pa.int32())]))


def _counted_terms(texts: list[list[str]]) -> pa.Array:
    terms, counts, ends = [], [], [0]
    for tokens in texts:
        found = Counter(tokens + [f"{a} {b}" for a, b in zip(tokens, tokens[1:])])
        # In a fixed order, in which the weights are added up later.
        ordered = sorted(found)
        terms += ordered
        counts += map(found.__getitem__, ordered)
        ends.append(len(terms))
    pairs = pa.StructArray.from_arrays([pa.array(terms, pa.string()), pa.array(counts, pa.int32())], fields=list(_TERMS.value_type))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs, type=_TERMS)


@F.arrow_udf(from_arrow_type(_TERMS))
def _term_counts(tokens: pa.Array) -> pa.Array:
    parts = [_counted_terms(tokens.slice(at, _COUNTED_TEXTS).to_pylist()) for at in range(0, len(tokens), _COUNTED_TEXTS)]
    return pa.concat_arrays(parts) if parts else pa.array([], _TERMS)


def term_counts(text) -> Column:
    """(term, tf) of the terms of raw text, sorted by term: tokens, and pairs of consecutive tokens joined by one space."""
    return _term_counts(model_tokens(clean_for_model(text)))


def char_count(text) -> Column:
    """Code points of the raw text ('' for null)."""
    return F.length(F.coalesce(_col(text), F.lit(""))).cast("double")


def word_count(clean_text) -> Column:
    """Space separated words of cleaned model text, 0 when empty."""
    c = _col(clean_text)
    # Without a branch, so that Spark cleans the text once for all its uses.
    return (F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit(""))) + (c != "").cast("int")).cast("double")


def count_chars(text, char_class: str) -> Column:
    """Code points of the text that belong to a regex character class; whole runs are cut out at once."""
    t = F.coalesce(_col(text), F.lit(""))
    return (F.length(t) - F.length(F.regexp_replace(t, f"{char_class}+", ""))).cast("double")


def punctuation_ratio(text, profile: str = "serving") -> Column:
    """Share of punctuation marks among all characters; 0 for empty text.

    ``serving`` counts the 15 marks of the scoring path, ``training`` the 32 ASCII marks.
    """
    chars = PUNCT_BASIC15 if profile == "serving" else PUNCT_ASCII32
    t = F.coalesce(_col(text), F.lit(""))
    n = F.length(t)
    return F.when(n == 0, F.lit(0.0)).otherwise(count_chars(t, _char_class(chars)) / n)


def uppercase_ratio(text) -> Column:
    """Upper-case letters over all letters (at least 1); 0 for empty text."""
    t = F.coalesce(_col(text), F.lit(""))
    upper = count_chars(t, r"\p{IsUppercase}")
    alpha = count_chars(t, r"\p{L}")
    return F.when(F.length(t) == 0, F.lit(0.0)).otherwise(upper / F.greatest(alpha, F.lit(1.0)))


STYLE_FEATURES = [
    "char_count", "word_count", "avg_word_len", "exclamation_count",
    "question_count", "punctuation_ratio", "uppercase_ratio",
]
BEHAVIOUR_FEATURES = ["rating", "helpful_vote", "verified_purchase"]
NUMERIC_FEATURES = BEHAVIOUR_FEATURES + STYLE_FEATURES


def style_feature_columns(text, profile: str = "serving") -> dict[str, Column]:
    """The seven writing-style features of a raw text column, as named columns."""
    raw = F.coalesce(_col(text), F.lit(""))
    clean = clean_for_model(raw)
    cc = char_count(raw)
    wc = word_count(clean)
    return {
        "char_count": cc,
        "word_count": wc,
        "avg_word_len": cc / F.greatest(wc, F.lit(1.0)),
        "exclamation_count": count_chars(raw, "!"),
        "question_count": count_chars(raw, r"\?"),
        "punctuation_ratio": punctuation_ratio(raw, profile),
        "uppercase_ratio": uppercase_ratio(raw),
    }
