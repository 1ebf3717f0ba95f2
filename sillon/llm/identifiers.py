"""Column expressions that detect PII: e-mail and IP addresses, card and phone numbers, and other id-like strings.

The patterns use possessive quantifiers and only start at the beginning of a run of their characters or at the end of
the previous match. They match the same text as their backtracking equivalents, but in linear time and without
recursion, regardless of run length.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

CANDIDATE = "candidate"

_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # An account name, code or number of at least six characters that includes a digit or an at sign.
    CANDIDATE: r"(?<![\w@./+-])(?=[\w@./+-]*?[0-9@])[\w@./+-]{5,}[A-Za-z0-9]",
}
PII_KINDS = tuple(kind for kind in _PATTERNS if kind != CANDIDATE)

_OCTET_PATTERN = r"(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"
_CONTEXT_CHARS = 64
_SPAN_ORDER = ("start", "end", "kind")


def may_contain_pii(text: Column) -> Column:
    """Return whether the text contains a digit or an at sign, which every pattern requires."""
    return text.rlike("[0-9@]")


def matches(text: Column, kind: str) -> Column:
    """Return the leftmost, non-overlapping matches of ``kind`` that pass validation, in order.

    Each match is a struct of ``kind``, ``start`` and ``end`` (in code points), ``value``, and the ``before`` and
    ``after`` context, which stops at the adjacent match.
    """

    def build_matches(parts: Column) -> Column:
        gaps, values = parts["gaps"], parts["values"]
        lengths = F.transform(
            values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
        )
        return F.transform(
            _prefix_scan(add, lengths),
            lambda end, i: F.struct(
                F.lit(kind).alias("kind"),
                (end - F.length(F.get(values, i))).cast("long").alias("start"),
                end.cast("long").alias("end"),
                F.get(values, i).alias("value"),
                F.right(F.get(gaps, i), F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(F.get(gaps, i + 1), F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    pattern = F.lit(_PATTERNS[kind])
    parts = F.struct(
        F.split(text, pattern).alias("gaps"),
        F.regexp_extract_all(text, pattern, 0).alias("values"),
    )
    return F.filter(
        _let(parts, build_matches), lambda match: _is_valid(kind, match["value"])
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, e.g. ``<email>``. Overlapping spans use the first one's kind."""

    def build_masked_text(parts: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(parts["reach"], i - 1), F.lit(0))
            gap = F.array_join(
                F.slice(parts["characters"], prev_end + 1, span["start"] - prev_end), ""
            )
            return F.when(
                span["start"] >= prev_end,
                F.concat(gap, F.lit("<"), span["kind"], F.lit(">")),
            )

        return F.array_join(F.transform(parts["spans"], build_segment), "")

    sorted_spans = F.sort_array(
        F.transform(
            spans,
            lambda span: F.struct(*(span[name].alias(name) for name in _SPAN_ORDER)),
        )
    )
    # Slice a character array: substring scans from the start of the text, which is quadratic with many spans.
    characters = F.split(text, "").alias("characters")
    parts = F.struct(
        characters,
        sorted_spans.alias("spans"),
        _prefix_scan(F.greatest, sorted_spans["end"]).alias("reach"),
    )
    suffix = F.substr(text, F.array_max(spans["end"]) + 1)
    return F.when(
        F.size(spans) > 0, F.concat(_let(parts, build_masked_text), suffix)
    ).otherwise(text)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, binding ``value`` as a lambda argument so it is evaluated once per row, not per use."""
    return F.get(F.transform(F.array(value), body), 0)


def _prefix_scan(combine: Callable[[Column, Column], Column], values: Column) -> Column:
    """Compute running sums or maxima of non-negative values by stride doubling. Appending would take quadratic time."""
    steps = F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1)))
    strides = F.transform(steps, lambda step: (2**step).cast("int"))

    def apply_stride(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return F.aggregate(strides, values, apply_stride)


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    validators: dict[str, Callable[[], Column]] = {
        "ip": lambda: value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
        "card": lambda: F.length(digits).between(16, 19) & _passes_luhn(digits),
        "phone": lambda: F.length(digits).between(8, 15),
    }
    return validators[kind]() if kind in validators else F.lit(True)


def _passes_luhn(digits: Column) -> Column:
    weighted = F.transform(
        F.split(F.reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    checksum = F.aggregate(
        weighted, F.lit(0), lambda acc, x: acc + x - F.when(x > 9, 9).otherwise(0)
    )
    return checksum % 10 == 0
