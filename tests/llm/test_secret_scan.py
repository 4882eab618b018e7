"""Test secret detection and reported spans in plain text and nested encodings.

All credentials in this module are fake test values.
"""

from __future__ import annotations

import base64
import bz2
import gzip
import lzma
import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetscope.llm import encoded_layers, queries
from fleetscope.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import collect_row_counts

SECRET = "password = made.up.4.tests"
ACCESS_KEY = "AKIA" + "MADEUP" * 3


def encode_base64(content):
    return base64.b64encode(content).decode().rstrip("=")


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(rf"\u{ord(char):04x}" for char in text),
    "html": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "base64": lambda text: encode_base64(text.encode()),
    "gzip": lambda text: encode_base64(gzip.compress(text.encode(), mtime=0)),
    "zlib": lambda text: encode_base64(zlib.compress(text.encode())).replace("/", "_"),
    "bzip2": lambda text: encode_base64(bz2.compress(text.encode())),
    "xz": lambda text: "".join(
        rf"\x{byte:02x}" for byte in lzma.compress(text.encode(), preset=0)
    ),
}


def find_expected_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    spans = [
        (*m.span(), "assign")
        for m in re.finditer(assignment_pattern, text)
        if len(m[2]) >= 8
    ]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 16),
        ("hex", "[0-9a-f]+", 32),
    ):
        spans += [
            (*m.span(), kind)
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_length
        ]
    return [
        (kind, start, end)
        for start, end, kind in sorted(spans, key=lambda span: span[0])
    ]


FRAGMENTS = [
    "Token",
    "api_key",
    "ſecret",
    "=",
    ":",
    " ",
    "'",
    "AKIA",
    "0123456789",
    "ab",
    "🙂",
]


@given(
    st.lists(st.sampled_from([*FRAGMENTS, "token=", "f" * 22, ACCESS_KEY]), max_size=15)
)
@settings(deadline=None, max_examples=500)
def test_plaintext_findings_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert [
        finding[:3] for finding in find_secrets(text) if not finding.decoded
    ] == find_expected_spans(text)


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_findings_in_nested_encodings_map_to_source_span(depth):
    for encodings in product(ENCODERS, repeat=depth):
        encoded = SECRET
        for name in encodings:
            encoded = ENCODERS[name](encoded)
        outer_finding, *inner_findings = find_secrets(f"é🙂 {encoded} end")
        assert outer_finding == ("assign", 3, 3 + len(encoded), True), encodings
        # xz stores incompressible data verbatim, so the secret can be detected a second time.
        assert all(
            "xz" in encodings and finding.end <= outer_finding.end
            for finding in inner_findings
        ), encodings


def test_reports_only_secret_span_within_blob():
    blob = base64.encodebytes(f"{'.' * 48}{ACCESS_KEY}{'.' * 50}".encode()).decode()
    [finding] = find_secrets(blob)
    assert (
        base64.b64decode(blob[finding.start : finding.end] + "==").decode()
        == ACCESS_KEY
    )
    assert find_secrets(f"see/files/{encode_base64(SECRET.encode())}")[0].start == len(
        "see/files/"
    )


def test_detects_unicode_obfuscation_and_plaintext_next_to_escapes():
    assert find_secrets("ｔo\u200bken=abcdefgh") == [("assign", 0, 15, True)]
    assert find_secrets("%20 token=abcdefgh") == [("assign", 4, 18, False)]
    findings = find_secrets("token=abcdefgh%41")
    assert findings == [("assign", 0, 14, False), ("assign", 0, 17, True)]


def test_decoding_depth_is_unlimited():
    encoded = "token%" + "25" * 300 + "3Dabcdefgh"
    assert find_secrets(encoded)[0] == ("assign", 0, len(encoded), True)


def test_decoding_terminates_when_layer_decodes_to_itself(monkeypatch):
    def identity_decoder(layer):
        yield encoded_layers.Layer(
            layer.content, layer, lambda start, end: (start, end)
        )

    monkeypatch.setattr(encoded_layers, "_unescaped", identity_decoder)
    assert len(list(encoded_layers.decode_layers("a quine"))) == 2


def test_decompression_bomb_is_reported_as_opaque(monkeypatch):
    monkeypatch.setattr(encoded_layers, "_ALLOWANCE", 1000)
    bomb = ENCODERS["bzip2"]("." * 10**6 + SECRET)
    assert ("opaque", 2, 2 + len(bomb), True) in find_secrets(f"a {bomb} b")


def test_scans_and_redacts_edge_case_rows(spark):
    text_with_secrets = f"é token={'ab' * 20} and {ENCODERS['gzip'](ACCESS_KEY)}."
    clean_rows = [
        row for row in EDGE_CASE_ROWS if not find_expected_spans(row[1] or "")
    ]
    docs = make_documents_df(
        spark, [*clean_rows, (1, text_with_secrets), (1, text_with_secrets)]
    )
    kinds = Counter(
        (r.doc_id, *(f.kind for f in r.findings)) for r in scan_secrets(docs).collect()
    )
    assert kinds == Counter(
        [(row[0],) for row in clean_rows] + [(1, "assign", "hex", "access")] * 2
    )
    redacted = redact_secrets(docs)
    assert redacted.dtypes == docs.dtypes
    expected = Counter(clean_rows + [(1, "é [REDACTED] and [REDACTED].")] * 2)
    assert collect_row_counts(redacted, "doc_id", "text") == expected
    assert scan_secrets(make_documents_df(spark, [])).count() == 0
