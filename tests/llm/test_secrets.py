"""Tests for secret detection and redaction. All credentials are fake and grant no access."""

import random
from hashlib import sha256

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from debtlens.llm import queries
from debtlens.llm.secrets import DETECTORS, find_secrets, redact_secrets
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import plain
from tests.llm.corpus import make_documents_df, read_input_rows, edge_case_rows

ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
OPAQUE_TOKEN = "Made0Up/" * 5
HEX_TOKEN = "0123456789abcdef" * 2
HIGH_CONFIDENCE_KINDS = ("assign", "access", "hex")


@pytest.mark.parametrize("detector", DETECTORS, ids=lambda detector: detector.kind)
@given(data=st.data())
@settings(max_examples=50, deadline=None, suppress_health_check=list(HealthCheck))
def test_every_regex_match_contains_a_detector_cue(detector, data):
    match = data.draw(
        st.from_regex(
            detector.pattern, fullmatch=True, alphabet=st.characters(codec="ascii")
        )
    )
    assert any(cue in match for cue in detector.cues)


def test_low_confidence_matches_require_nearby_counterpart(spark):
    cases = {
        f"just {OPAQUE_TOKEN} here": [],
        f"{ACCESS_KEY_ID} alone": ["access"],
        f"{ACCESS_KEY_ID}\n{OPAQUE_TOKEN}": ["access linked", "opaque linked"],
        f"{OPAQUE_TOKEN}{' ' * 200}{ACCESS_KEY_ID}": ["opaque linked", "access linked"],
        f"{OPAQUE_TOKEN}{' ' * 201}{ACCESS_KEY_ID}": ["access"],
        f"{ACCESS_KEY_ID}\r\n \r\n{OPAQUE_TOKEN}": ["access"],
        f"a\n\nb\n\n{ACCESS_KEY_ID} {OPAQUE_TOKEN}\n\n{OPAQUE_TOKEN}": [
            "access linked",
            "opaque linked",
        ],
        "user=nobody host=db.invalid:5432": [],
        "Server=db.invalid;User=nobody;Pwd=ab!": [
            "endpoint linked",
            "account linked",
            "passphrase linked",
        ],
        f"https://api.invalid/v1 with {HEX_TOKEN}": ["endpoint linked", "hex linked"],
        f"https://news.invalid/ {OPAQUE_TOKEN}": [],
        f"login={HEX_TOKEN}": ["hex"],
    }
    findings = (
        find_secrets(make_documents_df(spark, list(enumerate(cases))))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        dict(
            zip(
                cases,
                (
                    [span.kind + " linked" * span.linked for span in row.spans]
                    for row in findings
                ),
            )
        )
        == cases
    )


@pytest.mark.usefixtures("cluster_like")
def test_high_confidence_spans_match_reference(spark, executed_plans):
    rng = random.Random(3)
    fragments = [
        "token",
        "API_key",
        "Secret",
        "ſecret",
        "=",
        "=",
        " : ",
        '"',
        "abc",
        "AKIA",
        ACCESS_KEY_ID,
    ]
    fragments += [HEX_TOKEN[:23], "0", "token=", " ", "\n\n", "\U0001f30d", "\xe9"]
    rows = [(100 + i, "".join(rng.choices(fragments, k=40))) for i in range(150)]
    rows += [
        *edge_case_rows(),
        *[(12, HEX_TOKEN)] * 2,
        (12, f" {HEX_TOKEN}"),
        (None, ACCESS_KEY_ID),
        (13, f"{ACCESS_KEY_ID} {HEX_TOKEN} " * 3_000),
    ]
    findings = find_secrets(make_documents_df(spark, rows)).collect()
    actual = [
        (
            row.doc_id,
            [
                tuple(span)[:3]
                for span in row.spans
                if span.kind in HIGH_CONFIDENCE_KINDS
            ],
        )
        for row in findings
    ]
    expected = [
        (doc_id, plain.find_high_confidence_secrets(text)) for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert not any(
        name in plan
        for plan in executed_plans
        for name in ("InArrow", "Pandas", "EvalPython")
    )


def test_redaction_replaces_only_secrets(spark):
    cases = {
        f'\xe9\U0001f30d token = "{HEX_TOKEN}" and \xfc {HEX_TOKEN}': '\xe9\U0001f30d #" and \xfc #',
        f"{ACCESS_KEY_ID} {OPAQUE_TOKEN}\n\n{OPAQUE_TOKEN}": f"# #\n\n{OPAQUE_TOKEN}",
    }
    docs = make_documents_df(
        spark,
        edge_case_rows()
        + [(doc_id, text) for text in cases for doc_id in (20, 20, None)],
    )
    redacted = redact_secrets(docs, placeholder="#")
    assert redacted.dtypes == docs.dtypes
    assert_same_rows(
        redacted,
        [(row[0], cases.get(row[1], row[1]), *row[2:]) for row in collect_rows(docs)],
    )


def test_empty_input(spark):
    assert find_secrets(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference(spark, medium_dir):
    def summarize_secrets(text):
        spans = plain.find_high_confidence_secrets(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            *(sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_KINDS),
            sha256(serialized.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *summarize_secrets(text))
        for doc_id, text in read_input_rows(medium_dir)
    ]
    assert_same_rows(queries.secret_scan(spark, medium_dir).drop("spans"), expected)
