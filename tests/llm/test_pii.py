"""Tests for PII detection. All addresses, numbers and identifiers are synthetic."""

import hashlib
import math
import random
import re
from itertools import pairwise

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    read_texts,
)
from tiercraft.llm import jobs
from tiercraft.llm.pii import SEED_KINDS, BootstrapConfig, detect_pii


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(n * (1 + position % 2), 10))
            for position, n in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and is_luhn_valid(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    rules = {
        kind: rule
        for kind, rule in RULES.items()
        if kind != "email" or "@" in (text or "")
    }
    matches = (
        (kind, is_valid, m)
        for kind, (regex, is_valid) in rules.items()
        for m in re.finditer(regex, text or "")
    )
    return sorted(
        ((kind, *m.span()) for kind, is_valid, m in matches if is_valid(m[0])),
        key=lambda span: span[1],
    )


def collect_spans(findings, kinds):
    rows = collect_by_doc_id(findings.spans).items()
    return {
        doc_id: [
            (s["kind"], s["start"], s["end"])
            for s in row["spans"]
            if s["kind"] in kinds
        ]
        for doc_id, row in rows
    }


def test_seed_spans_match_reference_rules(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "@",
        ".",
        "b.c",
        "_",
        " ",
        "-",
        "+",
        "1",
        "255.",
        "256",
        "4111",
        "(",
        "😀",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 ann@example.com_bob@example.org 10.0.0.0255 1.2.3.256.7 1.2.3.4.5.6.7.8",
        "4111 1111-1111 1111 or 4111111111111112 or +1 (555) 010-0199 or +4222222222222@example.com",
        "1 " * 40_000 + "x@" + "y." * 20_000 + "z " + prose(20_000, 1) + " 192.0.2.1",
        *("".join(rng.choices(fragments, k=150)) for _ in range(300)),
    ]
    expected = {doc_id: reference_spans(text) for doc_id, text in enumerate(texts)}
    assert {kind for spans in expected.values() for kind, _, _ in spans} == set(
        SEED_KINDS
    )
    assert collect_spans(detect_pii(documents(spark, texts)), SEED_KINDS) == expected


def make_bootstrap_corpus():
    texts = [f"Please contact: user{i}@example.com soon" for i in range(30)]
    texts += [f"Please contact: member_{i} soon" for i in range(6)]
    texts += [f"My handle member_{i} here" for i in range(6)] + [
        "My handle stranger_77 here"
    ]
    texts += [
        f"Some of the host{i}@example.com, of the rest, of the others, of the model_x{i}"
        for i in range(9)
    ]
    return texts + ["Copied from one@example.com"] * 20 + ["Copied from chapter_12"]


def run_pattern_discovery(spark, config):
    texts = make_bootstrap_corpus()
    findings = detect_pii(documents(spark, texts), config)
    spans_by_doc = collect_spans(findings, ["identifier"])
    identifiers = {
        texts[doc_id][start:end]
        for doc_id, spans in spans_by_doc.items()
        for _, start, end in spans
    }
    return identifiers, {row.pattern for row in findings.patterns.collect()}


def test_learns_patterns_from_discovered_identifiers_and_ignores_common_phrases(spark):
    identifiers, patterns = run_pattern_discovery(spark, BootstrapConfig())
    assert identifiers == {*(f"member_{i}" for i in range(6)), "stranger_77"}
    assert patterns == {"contact:", "please contact:", "handle", "my handle"}


def reference_bootstrap(texts):
    """Return the confidence of each trusted pattern and flagged text. Texts must be two words followed by a value."""
    mentions = [
        ({second, f"{first} {second}"}, value)
        for first, second, value in map(str.split, dict.fromkeys(texts))
    ]
    trusted, discovered = {}, {}
    while True:
        known, n_trusted_before = discovered | {
            value: 1 for _, value in mentions if "@" in value
        }, len(trusted)
        for pattern in set().union(*(patterns for patterns, _ in mentions)):
            values = [value for patterns, value in mentions if pattern in patterns]
            confidence = sum(known.get(value, 0) for value in values) / (
                len(values) + 1
            )
            if len(known.keys() & values) >= 3 and confidence >= 0.5:
                trusted[pattern] = confidence
        for value in {
            value
            for patterns, value in mentions
            if patterns & trusted.keys() and "_" in value
        }:
            supporting_patterns = (
                set().union(
                    *(patterns for patterns, other in mentions if other == value)
                )
                & trusted.keys()
            )
            discovered[value] = 0.9 * (
                1 - math.prod(1 - trusted[pattern] for pattern in supporting_patterns)
            )
        if len(trusted) == n_trusted_before:
            break
    flagged = {}
    for text, (patterns, value) in zip(dict.fromkeys(texts), mentions):
        has_cue = [
            bool(other_patterns & trusted.keys())
            for other_patterns, other in mentions
            if other == value
        ]
        confidence = discovered.get(value, 0) * (
            1 if patterns & trusted.keys() else sum(has_cue) / len(has_cue)
        )
        if value in discovered and (patterns & trusted.keys() or confidence >= 0.5):
            flagged[text] = confidence
    return trusted, flagged


def test_multi_hop_bootstrapping_matches_reference(spark):
    texts = [f"please contact: user{i}@example.com" for i in range(1_500)]
    cues = ["please contact:", "my handle", "the login=", "our key", "her tag"]
    for hop, (prev_cue, next_cue) in enumerate(pairwise(cues)):
        texts += [
            f"{cue} chain{hop}_{i}"
            for i in range(5 * 4 ** (3 - hop))
            for cue in (prev_cue, next_cue)
        ]
    texts += ["her tag chain3_0"] * 3 + [
        "my handle nobody",
        "far away chain0_1",
        "the login= chain0_1",
    ]
    texts += [
        "please contact: 2024_01_05",
        "report of 2024_01_05",
        "please contact:" + " " * 70 + "member_77",
    ]
    findings, (trusted, flagged) = detect_pii(
        documents(spark, texts)
    ), reference_bootstrap(texts)
    assert {
        row.pattern: row.confidence for row in findings.patterns.collect()
    } == pytest.approx(trusted)
    spans = [
        (texts[doc_id], span)
        for doc_id, row in collect_by_doc_id(findings.spans).items()
        for span in row["spans"]
    ]
    assert {
        text: span["confidence"] for text, span in spans if span["kind"] == "identifier"
    } == pytest.approx(flagged)
    assert (
        "her tag" in trusted
        and {texts[-1], texts[-3], "far away chain0_1"} < flagged.keys()
    )
    assert texts[-2] not in flagged


def test_single_round_learns_patterns_only_from_seeds(spark, no_broadcasts):
    identifiers, patterns = run_pattern_discovery(spark, BootstrapConfig(rounds=1))
    assert identifiers == {f"member_{i}" for i in range(6)} and patterns == {
        "contact:",
        "please contact:",
    }


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "cue, others",
    [
        ("From: ", [f"far from home {i}" for i in range(40)]),
        ("user=", [f"the user left {i}" for i in range(40)]),
        ("From: ", ["From: nobody"] * 200),
    ],
)
def test_cue_stays_trusted_despite_prose_and_duplicate_documents(spark, cue, others):
    texts = [
        *[f"{cue}member_77"] * 2,
        *(f"{cue}ann{i}@example.com" for i in range(8)),
        *others,
    ]
    spans_by_doc = collect_spans(detect_pii(documents(spark, texts)), ["identifier"])
    expected = [("identifier", len(cue), len(texts[0]))]
    assert {doc_id: spans for doc_id, spans in spans_by_doc.items() if spans} == {
        0: expected,
        1: expected,
    }


@pytest.mark.side_by_side
@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_tables_without_pii(spark, texts):
    assert [
        row.spans for row in detect_pii(documents(spark, texts)).spans.collect()
    ] == [[]] * len(texts)


def test_job_reports_span_counts_and_digests(spark, medium_dir):
    expected = {}
    for doc_id, text in read_texts(medium_dir).items():
        serialised = ",".join(
            ":".join(map(str, span)) for span in reference_spans(text)
        )
        counts = {f"n_{kind}": serialised.count(kind) for kind in SEED_KINDS}
        expected[doc_id] = counts | {
            "base_sha256": hashlib.sha256(serialised.encode()).hexdigest(),
            "spans": serialised,
        }
    assert collect_by_doc_id(jobs.personal_data(spark, medium_dir)) == expected
