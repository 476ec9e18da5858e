"""Test PII patterns against plain regexes, and the tagger against reference implementations.

All addresses and numbers in this module are synthetic.
"""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import crf
from earshot.llm.personal_data import (
    _detect_spans,
    fit_tagger,
    mask_personal_data,
    detect_personal_data,
    span_accuracy,
)
from earshot.llm.saved_models import load_tagger, save_tagger
from earshot.llm.tagger import WINDOW_STRIDE, TaggerWeights
from earshot.llm.words import to_code_points
from tests.llm.support import collect_by_id, create_test_df
from tests.support.frames import rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_spans(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in reversed(match[0]) if c.isdigit()]
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def generate_text(rng, n_words):
    return " ".join(
        "".join(rng.choice(list("aeinorstl"), 2 + n % 7)) for n in range(n_words)
    )


def generate_fake_pii(kind, rng):
    numbers = rng.integers(100, 256, size=4).tolist()
    if kind == "email":
        return f"{generate_text(rng, 4).split()[-1]}.{numbers[0]}@mail.example.org"
    templates = {"ip": "{}.{}.{}.{}", "phone": "+1 ({}) 555-0{}", "order": "no. {}{}"}
    return templates[kind].format(*numbers)


@pytest.fixture(scope="module")
def tagger(spark):
    rng = np.random.default_rng(0)
    kinds = ["email", "ip", "phone", "order"] * 150
    texts = (
        f"{generate_text(rng, 20)} {generate_fake_pii(kind, rng)} {generate_text(rng, 20)}"
        for kind in kinds
    )
    return fit_tagger(
        create_test_df(spark, enumerate(texts)).withColumn(
            "spans", detect_personal_data("text")
        )
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"@@..+- (aé😀", "a.b", "0", "1.2", "256", "000000", "+1 2345"]
        )
    )
)
def test_detected_spans_match_reference_regexes(parts):
    text = "".join(parts)
    assert [
        span[:3] for span in _detect_spans(pa.array([text]), None)[0]
    ] == reference_spans(text)


def test_crf_loss_matches_brute_force_sum_over_paths():
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=(4, 1, 3))
    transitions = rng.normal(size=(3, 3))

    def score_path(path):
        return (
            emissions[range(4), 0, path].sum() + transitions[path[:-1], path[1:]].sum()
        )

    log_partition = np.logaddexp.reduce(
        [score_path(path) for path in itertools.product(range(3), repeat=4)]
    )
    loss, *_ = crf.loss_and_gradients(
        emissions, transitions, np.array([[0], [2], [2], [1]])
    )
    assert loss == pytest.approx(log_partition - score_path((0, 2, 2, 1)))


def test_emissions_match_reference_bidirectional_lstm():
    rng = np.random.default_rng(4)
    weights = TaggerWeights.random(3, 4, rng)
    symbols = rng.integers(288, size=(20, 5))

    def iter_hidden_states(gates, window):
        hidden = cell = np.zeros(4)
        for symbol in window:
            forget_gate, output_gate, candidate = np.split(
                gates @ [*weights.embedding[:, symbol], *hidden, 1], 3
            )
            forget_gate, output_gate = np.clip(
                [0.5 + 0.4 * forget_gate, 0.5 + 0.4 * output_gate], 0, 1
            )
            cell = forget_gate * cell + (1 - forget_gate) * np.tanh(candidate)
            hidden = output_gate * np.tanh(cell)
            yield hidden

    for window, actual in zip(symbols.T, weights.emissions(symbols, margin=3).T):
        forward, backward = map(
            list, map(iter_hidden_states, weights.gates, [window, window[::-1]])
        )
        expected = weights.output @ np.hstack([forward, backward[::-1]]).T
        assert actual == pytest.approx(expected[:, 3:-3], abs=1e-5)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    weights = TaggerWeights(
        *(param.astype(float) for param in TaggerWeights.random(3, 4, rng))
    )
    batch = rng.integers(6, size=(7, 5)), rng.integers(3, size=(7, 5))
    for name, gradient in weights.loss_and_gradients(*batch)[1]._asdict().items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            weights._replace(
                **{name: getattr(weights, name) + delta}
            ).loss_and_gradients(*batch)[0]
            for delta in (step, -step)
        )
        assert loss_plus - loss_minus == pytest.approx(
            2 * np.sum(gradient * step), rel=1e-5
        )


@pytest.mark.parametrize("length", [1, 63, 64, 65, 500])
def test_chunked_viterbi_finds_best_path_and_prefilter_keeps_all_spans(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(size=(length, 3))
    emissions[:, crf.OUTSIDE_TAG] += 3 * np.sin(np.arange(length) / 9)
    transitions = rng.normal(size=(3, 3)) + 3 * np.eye(3)
    paths = [(0.0, [0])]
    for scores in emissions:
        step_scores = transitions + scores
        paths = [
            max((s + step_scores[p[-1], tag], [*p, tag]) for s, p in paths)
            for tag in range(3)
        ]
    _, (_, *best_path) = max(
        (score + transitions[path[-1], 0], path) for score, path in paths
    )
    assert crf.viterbi_decode(emissions, transitions).tolist() == best_path
    candidate_mask = crf.may_be_in_span(
        crf.compute_span_gains(emissions, transitions), transitions
    )
    assert candidate_mask[np.nonzero(best_path)].all()


def test_held_out_spans_are_tagged_across_window_boundaries(tagger):
    rng = np.random.default_rng(3)
    texts = []
    expected = set()
    for row_idx, kind in enumerate(["email", "ip", "phone", "order"] * 50):
        prefix = generate_text(rng, 80)[: WINDOW_STRIDE - 40 + row_idx // 4] + " "
        value = generate_fake_pii(kind, rng)
        texts.append(f"{prefix}{value} {generate_text(rng, 30)}")
        if kind != "order":
            expected.add((row_idx, kind, len(prefix), len(prefix) + len(value)))
    actual = set(tagger.spans(to_code_points(pa.array(texts))))
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_reloaded_tagger_detects_pii_missed_by_patterns(spark, tagger, tmp_path):
    missed_pii = {"email": "rosa.17[at]mail.example.org", "ip": "110[.]120[.]130[.]140"}
    missed_pii["phone"] = "(212) 555-0142"
    documents_df = create_test_df(
        spark, enumerate(f"tell it to {value} at noon" for value in missed_pii.values())
    )
    save_tagger(spark, tagger, str(tmp_path))
    spans_df = documents_df.select(
        "doc_id", detect_personal_data("text", load_tagger(spark, str(tmp_path)))
    )
    assert collect_by_id(spans_df, 1) == {
        n: [(kind, 11, 11 + len(value), True)]
        for n, (kind, value) in enumerate(missed_pii.items())
    }


def test_span_accuracy_reports_metrics_per_kind_with_and_without_tagger(spark, tagger):
    records = [
        ("tell it to rosa.17[at]mail.example.org at noon", [("email", 11, 38)]),
        *[("a@b.c", [("email", 0, 5)] * 2)] * 2,
        ("1.2.3.4", None),
        ("rosa", [("name:first", 0, 4), ("name:first", 2, 9), (None, 0, 1), None]),
        (None, [("email", 0, 1)]),
        ("", []),
    ]
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    labelled_df = create_test_df(spark, records, schema)
    non_email_metrics = [("ip", 0, 1, 0, 0.0, None), ("name:first", 1, 0, 0, None, 0.0)]
    assert rows(span_accuracy(labelled_df)) == [
        ("email", 3, 2, 2, 1.0, 2 / 3),
        *non_email_metrics,
    ]
    assert rows(span_accuracy(labelled_df, tagger)) == [
        ("email", 3, 3, 3, 1.0, 1.0),
        *non_email_metrics,
    ]
    assert span_accuracy(labelled_df.limit(0), tagger).isEmpty()


def test_mask_personal_data_handles_edge_case_rows(spark, tagger):
    long_text = "a" * 200_000 + " " + "7" * 100_000 + " 😀 "
    records = [(None, "a@b.c"), (1, None), (2, ""), *[(3, "+1 000 000 000 008.")] * 2]
    documents_df = create_test_df(spark, [*records, (4, f"{long_text}1.2.3.4")])
    masked_df = mask_personal_data(documents_df, tagger)
    assert masked_df.columns == documents_df.columns
    assert rows(masked_df, "doc_id", "text") == [
        (None, "<email>"),
        (1, None),
        (2, ""),
        *[(3, "<phone>.")] * 2,
        (4, f"{long_text}<ip>"),
    ]
    assert mask_personal_data(documents_df.limit(0), tagger).isEmpty()


def test_numbered_masks_identify_distinct_values_within_a_document(spark):
    text = "a@b.c wrote to d@b.c (+1 000 000 0008), and A@B.c rang +1-000-000-0008 from 1.11.1.1"
    documents_df = create_test_df(
        spark, [(1, f"{text}, not 11.1.1.1"), (2, "d@b.c"), (3, None), (4, "")]
    )
    assert rows(mask_personal_data(documents_df, numbered=True), "doc_id", "text") == [
        (
            1,
            "<email_1> wrote to <email_2> (<phone_1>), and <email_1> rang <phone_1> from <ip_1>,"
            " not <ip_2>",
        ),
        (2, "<email_1>"),
        (3, None),
        (4, ""),
    ]


def test_tagger_trained_on_invalid_labels_adds_no_spans(spark):
    labels = [None, [], [None], [("x", 2, 1)], [("x", 0, 99)], [(None, 0, 1)]]
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    tagger = fit_tagger(
        create_test_df(
            spark, itertools.product([None, "", "some text"], labels), schema
        )
    )
    assert _detect_spans(pa.array(["some text a@b.c"]), tagger) == [
        [("email", 10, 15, False)]
    ]
