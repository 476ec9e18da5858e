"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Regex patterns detect the standard formats. A character-level tagger, trained on labelled spans,
also scans every text and adds what the patterns miss, such as ``name[at]host.org`` or a phone
number without its country code. Labels may be annotated manually, including custom kinds, or
generated by the patterns.

A span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Null and empty texts
have no spans, and empty input gives empty output. Long texts are never truncated. Rows are
processed independently, so null and duplicate ids are preserved, and other columns are passed
through. Spans with the same start follow the order of `PII_KINDS`.
"""

from __future__ import annotations

import re
import string
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.frames import (
    broadcast_if_small,
    map_rows,
    store,
    stores_result,
    apply_text_udf,
    sanitize_text,
)
from earshot.llm.tagger import SpanTagger, to_symbol_ids, train
from earshot.llm.words import to_code_points
from earshot.operators.ranking import first_n
from earshot.runtime import scratch_scope

PII_KINDS = ("email", "ip", "card", "phone")

# Patterns for each kind, written to run in linear time on any input. An email address is matched
# by its domain and then extended backwards over the local part.
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGITS_PATTERN = re.compile("[0-9]+")
_AT_AND_DOMAIN_PATTERN = re.compile(r"(?:@|\Wat\W) ?[\w-]++\.\w")

# Regex substitutions that produce alternative formats of each kind, to augment the training data.
_AUGMENTATION_RULES = {
    "email": [("@", "[at]"), ("@", "(at)"), ("@", " @ ")],
    "ip": [(r"\.", "[.]")],
    "card": [(r"([0-9]{4})[ -]?(?=[0-9])", r"\1.")],
    "phone": [(r"^\+[0-9]+ ", ""), (r"^\+", "00")],
}

_EXAMPLE_CHARS = 72
_MAX_KINDS = 64
_SPANS_SCHEMA = "array<struct<kind string, start int, end int, learned boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "learned": pa.bool_(),
        }
    )
)


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    learned: bool = False


@dataclass(frozen=True)
class TaggerConfig:
    """Tagger hyperparameters: ``width`` hidden units per direction and ``steps`` training steps.

    Training uses a stratified sample of short windows from all labelled rows. It draws at most
    ``max_examples`` from each stratum: spans of each kind, unlabelled digits, and arbitrary text.
    """

    max_examples: int = 600
    width: int = 8
    steps: int = 300
    seed: int = 42


def detect_personal_data(
    text: Column | str, tagger: SpanTagger | None = None
) -> Column:
    """Return a text's PII spans in order. Spans added by the ``tagger`` are marked ``learned``.

    Tagger spans are added only where no pattern matched, and must pass the same validation: an IP
    address has four octets up to 255, a card number has 12 to 19 digits and passes the Luhn check,
    and a phone number has 9 to 15 digits. An email address has some form of "at" before its domain.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_detect_spans(texts, tagger), _ARROW_SPANS_TYPE)

    return apply_text_udf(detect_batch, _SPANS_SCHEMA, text)


def mask_personal_data(
    documents: DataFrame, tagger: SpanTagger | None = None, numbered: bool = False
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<email>``.

    Overlapping spans are merged and take the kind of the first. Null texts stay null.

    If ``numbered``, distinct values of a kind become ``<email_1>``, ``<email_2>`` and so on, so
    entities stay distinguishable. Values are compared ignoring case and, for card and phone
    numbers, separators. Numbering restarts in each text.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), _detect_spans(texts, tagger))
        return pa.array(
            (_mask_spans(text, spans, numbered) for text, spans in pairs), pa.string()
        )

    masked = apply_text_udf(mask_batch, "string", F.col("text"))
    return documents.withColumn("text", F.when(F.col("text").isNotNull(), masked))


def fit_tagger(
    labelled: DataFrame, config: TaggerConfig = TaggerConfig()
) -> SpanTagger:
    """Train a tagger on rows of ``text`` and ``spans``. With no spans, it detects nothing.

    Spans with a null field or out-of-bounds offsets are ignored.
    """
    rows = labelled.select(sanitize_text().alias("text"), "spans")
    windows = map_rows(
        rows, _generate_examples, f"about string, text string, spans {_SPANS_SCHEMA}"
    ).distinct()
    with scratch_scope(labelled.sparkSession):
        sample = store(_sample_windows(store(windows), config.max_examples))
        if sample.select(F.explode("spans.kind")).distinct().count() > _MAX_KINDS:
            raise ValueError(f"A tagger tells at most {_MAX_KINDS} kinds apart.")
        sampled_rows = sorted(sample.select("text", "spans").collect())

    examples = [
        (text, [_Span(*span) for span in spans]) for text, spans in sampled_rows
    ]
    examples += [_augment_example(*example) for example in examples if example[1]]
    kinds = sorted({span.kind for _, spans in examples for span in spans})
    tags = np.zeros((len(examples), _EXAMPLE_CHARS), dtype=np.int8)
    for example_tags, (_, spans) in zip(tags, examples):
        for span in reversed(spans):
            example_tags[span.start : span.end] = 1 + kinds.index(span.kind)
    texts = [text.ljust(_EXAMPLE_CHARS)[:_EXAMPLE_CHARS] for text, _ in examples]
    symbols = to_symbol_ids(
        to_code_points(pa.array(texts, pa.string())).values
    ).reshape(tags.shape)
    steps = config.steps if kinds else 0
    weights = train(symbols, tags, 1 + len(kinds), config.width, steps, config.seed)
    return SpanTagger(tuple(kinds), weights)


@stores_result
def span_accuracy(labelled: DataFrame, tagger: SpanTagger | None = None) -> DataFrame:
    """Evaluate `detect_personal_data` against the ``spans`` of held-out rows, per ``kind``.

    ``n_labelled`` and ``n_found`` count the labelled and predicted spans, and ``n_right`` counts
    exact matches on kind, start and end. ``precision`` and ``recall`` are null if their denominator
    is zero. Duplicate labels in a row count once, and those that `fit_tagger` ignores are excluded.
    """
    predicted = detect_personal_data("text", tagger).alias("found")
    rows = store(
        labelled.select(F.length(sanitize_text()).alias("n_chars"), "spans", predicted)
    )

    def span_keys_expr(column: str) -> str:
        is_valid = "s.kind IS NOT NULL AND 0 <= s.start AND s.start < s.end AND s.end <= n_chars"
        key = "concat_ws(':', s.start, s.end, s.kind)"
        return f"array_distinct(transform(filter({column}, s -> {is_valid}), s -> {key})) {column}"

    span_sets = {
        "n_labelled": "spans",
        "n_found": "found",
        "n_right": "array_intersect(spans, found)",
    }
    return (
        rows.selectExpr(span_keys_expr("spans"), span_keys_expr("found"))
        .selectExpr(
            f"posexplode(array({', '.join(span_sets.values())})) AS (number, names)"
        )
        .selectExpr("number", "explode(names) AS name")
        .groupBy(F.expr("split(name, ':', 3)[2]").alias("kind"))
        .agg(
            *(
                F.expr(f"count_if(number = {i}) AS {name}")
                for i, name in enumerate(span_sets)
            )
        )
        .withColumn("precision", F.try_divide("n_right", "n_found"))
        .withColumn("recall", F.try_divide("n_right", "n_labelled"))
    )


def _sample_windows(windows: DataFrame, n: int) -> DataFrame:
    """Sample ``n`` windows per ``about`` stratum, prefiltering by hash to reduce the shuffle."""
    row_hash = F.xxhash64("text", "spans")
    counts = store(windows.groupBy("about").count())
    is_candidate = (row_hash / 2.0**64 + 0.5) * F.col("count") <= 2 * n + 50
    return first_n(
        windows.join(broadcast_if_small(counts), "about").where(is_candidate),
        "about",
        n,
        row_hash,
    )


def _detect_spans(texts: pa.Array, tagger: SpanTagger | None) -> list[list[_Span]]:
    spans_by_row = [[] for _ in texts]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@]")
    ).to_pylist():
        spans_by_row[row] += _find_pattern_spans(texts[row].as_py())
    if tagger:
        code_points = to_code_points(texts)
        is_covered = code_points.holding(np.zeros(len(code_points.values), dtype=bool))
        for row, spans in enumerate(spans_by_row):
            for span in spans:
                is_covered[row][span.start : span.end] = True
        for row, kind, start, end in tagger.spans(code_points):
            value = code_points[row][start:end].tobytes().decode("utf-32-le")
            if not is_covered[row][start:end].any() and _is_valid_match(kind, value):
                spans_by_row[row].append(_Span(kind, start, end, learned=True))
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _find_pattern_spans(text: str) -> Iterator[_Span]:
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield _Span("email", start, domain.end())
    for kind, pattern in _NUMERIC_PATTERNS.items():
        matches = pattern.finditer(text)
        yield from (
            _Span(kind, *m.span()) for m in matches if _is_valid_match(kind, m[0])
        )


def _is_valid_match(kind: str, value: str) -> bool:
    digit_groups = _DIGITS_PATTERN.findall(value)
    digits = "".join(digit_groups)
    if kind == "email":
        return bool(_AT_AND_DOMAIN_PATTERN.search(value))
    if kind == "ip":
        return len(digit_groups) == 4 and all(
            float(octet) <= 255 for octet in digit_groups
        )
    if kind == "card":
        return 12 <= len(digits) <= 19 and _luhn_sum(digits) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def _luhn_sum(digits: str) -> int:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted)


def _mask_spans(text: str, spans: list[_Span], numbered: bool) -> str:
    parts, pos, ids_by_kind = [], 0, defaultdict(dict)
    for kind, start, end, _ in spans:
        if start >= pos:
            value_ids = ids_by_kind[kind]
            value_id = value_ids.setdefault(
                _normalize_value(kind, text[start:end]), len(value_ids) + 1
            )
            parts += text[pos:start], (
                f"<{kind}_{value_id}>" if numbered else f"<{kind}>"
            )
        pos = max(pos, end)
    return "".join([*parts, text[pos:]])


def _normalize_value(kind: str, value: str) -> str:
    return (
        "".join(_DIGITS_PATTERN.findall(value))
        if kind in ("card", "phone")
        else value.casefold()
    )


def _generate_examples(text: str, labels: list[dict] | None) -> Iterator[tuple]:
    """Yield windows around each span, a pseudorandom position, and an unlabelled run of digits."""
    raw_spans = (
        [label[name] for name in ("kind", "start", "end")]
        for label in labels or ()
        if label
    )
    spans = [
        _Span(*raw)
        for raw in raw_spans
        if None not in raw and 0 <= raw[1] < raw[2] <= len(text)
    ]
    span_index_by_char = np.full(len(text), -1, dtype=np.int32)
    for index, span in reversed(list(enumerate(spans))):
        span_index_by_char[span.start : span.end] = index

    random_pos = zlib.crc32(text.encode()) % max(1, len(text))
    targets = [(f"span of {span.kind}", span.start, span.end) for span in spans]
    targets.append(("text", random_pos, random_pos))
    unlabelled_digits = (
        match
        for match in _DIGITS_PATTERN.finditer(text)
        if span_index_by_char[match.start()] < 0
    )
    if nearest := min(
        unlabelled_digits,
        key=lambda match: abs(match.start() - random_pos),
        default=None,
    ):
        targets.append(("digits", *nearest.span()))

    for stratum, start, end in targets:
        context_chars = max(1, _EXAMPLE_CHARS - (end - start))
        left = max(0, start - (random_pos + start) % context_chars)
        right = left + _EXAMPLE_CHARS
        overlapping = (
            spans[i]
            for i in sorted(set(span_index_by_char[left:right].tolist()) - {-1})
        )
        window_spans = [
            _Span(s.kind, max(s.start, left) - left, min(s.end, right) - left)
            for s in overlapping
        ]
        yield stratum, text[left:right], window_spans


def _augment_example(text: str, spans: list[_Span]) -> tuple[str, list[_Span]]:
    """Rewrite an example's spans in an alternative format, for kinds with augmentation rules."""
    augmented, new_spans, pos = "", [], 0
    for span in sorted(spans, key=lambda span: span.start):
        value = text[max(pos, span.start) : span.end]
        if rules := _AUGMENTATION_RULES.get(span.kind):
            value = re.sub(*rules[zlib.crc32(text.encode()) % len(rules)], value)
        augmented += text[pos : span.start]
        new_spans.append(_Span(span.kind, len(augmented), len(augmented) + len(value)))
        augmented = augmented + value
        pos = max(pos, span.end)
    return augmented + text[pos:], new_spans
