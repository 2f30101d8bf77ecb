"""Rewrite JSON text to fit the limits of Spark's parser without changing its validity.

The parser rejects more than 1,000 levels of nesting, numbers with over 1,000 digits, and very long
keys and strings, even though all are valid JSON. Only text long enough to hit a limit is rewritten.
The logic is written in SQL, so building the expression takes one call and no row leaves the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_SAFE_LENGTH = 1000
MAX_KEY_LENGTH = 40_000
MAX_STRING_LENGTH = 10_000_000

# Matches a string literal, a structural character, or a run of other non-whitespace characters.
TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[\[\]{}:,]|[^\[\]{}:,"\x20\t\r\n]++'
NUMBER_PATTERN = r"\A-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+\z"
STRING_PATTERN = r'\A"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"\z'


def wrap_with_sentinel(col_name: str, sentinel: Column) -> Column:
    """Build a JSON array string from column ``col_name`` and the numeric ``sentinel``.

    The array is valid, with the sentinel as its second element, only if the column holds exactly
    one JSON value. In long values, nested objects and arrays are emptied and their contents are
    appended after the sentinel, where the parser still validates them.
    """
    separator = F.concat(F.lit(","), sentinel.cast("string"))
    parts = F.expr(
        f"IF(length({col_name}) < {MAX_SAFE_LENGTH}, array({col_name}, ''), {_flatten_json_sql(col_name)})"
    )
    joined = F.transform(
        F.array(parts), lambda pair: F.concat(pair[0], separator, pair[1])
    )[0]
    return F.when(F.isnotnull(col_name), F.concat(F.lit("["), joined, F.lit("]")))


def _let_sql(name: str, value: str, body: str) -> str:
    """Build a SQL let-binding that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _flatten_json_sql(col_name: str) -> str:
    """Build SQL that splits JSON into its top-level value and a list of all nested values.

    The result is null if the brackets are unbalanced. Sorting tokens by depth groups the members of
    each object and array. Each opening bracket also emits an empty placeholder at its parent's depth.
    """
    tokens = _let_sql(
        "raw",
        f"regexp_extract_all({col_name}, r'{TOKEN_PATTERN}', 0)",
        _shorten_tokens_sql("raw"),
    )
    depth_deltas = "transform(tokens, t -> int(t IN ('[', '{')) - int(t IN (']', '}')))"
    depths = f"""aggregate(sequence(0, int(log2(size(tokens) + 1))), {depth_deltas}, (sums, k) ->
        transform(sums, (x, i) -> x + coalesce(get(sums, i - shiftleft(1, k)), 0)))"""

    def item_sql(depth: str, token: str) -> str:
        return f"named_struct('depth', {depth}, 'place', i, 'token', {token})"

    placeholder = "IF(t = '[', '[]', '{}')"
    opening_token = "IF(depths[i] > 1, concat(',', t), t)"
    items = f"""sort_array(flatten(transform(tokens, (t, i) -> IF(t IN ('[', '{{'),
        array({item_sql("depths[i] - 1", placeholder)}, {item_sql("depths[i]", opening_token)}),
        array({item_sql("depths[i] + int(t IN (']', '}'))", "t")})))))"""
    parts = """IF(try_element_at(depths, -1) = 0 AND size(filter(items, x -> x.depth <= 0)) = 1,
        array(array_join(filter(items, x -> x.depth = 1 OR size(items) = 1).token, ' '),
              array_join(filter(items, x -> x.depth > 1).token, ' ')),
        NULL)"""
    return _let_sql(
        "tokens", tokens, _let_sql("depths", depths, _let_sql("items", items, parts))
    )


def _shorten_tokens_sql(tokens: str) -> str:
    """Build SQL that replaces valid but oversized tokens with shorter ones of the same JSON type."""
    return f"""transform({tokens}, (t, i) -> CASE
        WHEN length(t) < {MAX_SAFE_LENGTH} THEN t
        WHEN t RLIKE r'{NUMBER_PATTERN}' THEN IF(t RLIKE r'\\A-?\\d{{1,400}}\\.\\d++\\z',
            left(t, {MAX_SAFE_LENGTH - 1}), replace(string(double(t)), 'Infinity', '1e999'))
        WHEN length(t) > IF(get({tokens}, i + 1) = ':', {MAX_KEY_LENGTH}, {MAX_STRING_LENGTH})
            AND t RLIKE r'{STRING_PATTERN}' THEN concat('"sha256:', sha2(t, 256), '"')
        ELSE t END)"""
