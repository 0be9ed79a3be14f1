"""Tests for PII redaction. All names, addresses and numbers are synthetic."""

import random

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows_equal, collect_rows
from tripmart.llm.privacy import sanitise


def test_pii_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "é😀",
        "0",
        "1",
        "255",
        "256",
        "0007",
        "4111 1111",
        "b.c",
        "1.2",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "+4111 1111 1117",
        "1.2.3.4@a.b",
        "0" * 400 + "1.2.3.4",
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        (None, "a@b.c"),
        (None, "x a@b.c"),
        (0, "a@b.c"),
        (0, "a@b.c"),
    ]
    result = collect_rows(sanitise(documents(spark, rows)).select("doc_id", "spans"))
    expected = [
        (doc_id, brute_force.find_identifiers(text) if len(text or "") < 10_000 else [])
        for doc_id, text in rows
    ]
    assert {span[0] for _, spans in expected[:400] for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert_rows_equal(
        [
            (doc_id, [tuple(span.values()) for span in spans])
            for doc_id, spans in result
        ],
        expected,
    )


def test_long_runs_and_many_identifiers_are_masked_in_linear_time(spark):
    long_text = f"{'1' * 300_000} {'a' * 300_000} @ {'1 ' * 100_000}"
    cases = {
        f"{long_text} x@{'b.' * 50_000}c": f"{long_text} [email]",
        "😀 me@x.org," * 20_000: "😀 [email]," * 20_000,
        "﻿call +4111 1111 1117﻿ or 1.2.3.4@a.b": "﻿call [phone][card]﻿ or [email][ip]",
        None: "",
    }
    assert_rows_equal(
        sanitise(documents(spark, list(enumerate(cases)))).drop("spans"),
        enumerate(cases.values()),
    )


def test_quasi_identifiers_are_generalised_or_removed(spark):
    padding = " the" * 40
    cases = {
        "the Zyxan thornby lives at ada@x.org": "the [removed] th* lives at [email]",
        f"ADA@x.org is the zyxan of Thornby{padding} ZYXAN remote": (
            f"[email] is the [removed] of th*{padding} [removed] remote"
        ),
        f"ada@x.org{padding} thornby remote": f"[email]{padding} th* remote",
        # Duplicate documents do not count as evidence, and a term shared by several entities identifies none of them.
        "unique at bob@x.org": "unique at [email]",
        **{
            f"{verb} baker 10.0.0.{host}": f"{verb} baker [ip]"
            for host in range(6)
            for verb in ("ask", "see")
        },
    }
    clean_texts = [f"the other {prose(seed, 5)} lives" for seed in range(40)]
    rows = [*enumerate([*cases, *clean_texts]), (None, "unique at bob@x.org")]
    result = collect_rows(sanitise(documents(spark, rows), threshold=0.8))
    expected = [
        *enumerate([*cases.values(), *clean_texts]),
        (None, "unique at [email]"),
    ]
    assert_rows_equal([(doc_id, text) for doc_id, _, text in result], expected)
    [spans] = [
        [tuple(span.values()) for span in spans]
        for doc_id, spans, _ in result
        if doc_id == 0
    ]
    assert spans == [("removed", 4, 9), ("generalised", 10, 17), ("email", 27, 36)]


def test_threshold_is_fraction_of_entity_information_content(spark):
    # The entity is in 2 of 16 documents (3 bits). The term is in 4, leaving 1 bit of uncertainty, so it reveals 2/3.
    texts = [
        "a harbour ada@x.org",
        "b harbour ada@x.org",
        "harbour",
        "Harbour!",
        *["hall"] * 12,
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    for threshold, term in ((0.66, "ha*"), (0.67, "harbour")):
        expected = [f"a {term} [email]", f"b {term} [email]", *texts[2:]]
        assert_rows_equal(
            sanitise(docs_df, threshold).drop("spans"), enumerate(expected)
        )
