"""Votes, estimates and spans of the credential search. All credentials are made up for the tests."""

from __future__ import annotations

import pytest

from linkmart.llm import personal_data as pd_


def test_estimates_follow_the_reliable_labelers():
    """Two labelers agree, the third votes at random: its votes hardly matter."""
    likely = pd_.estimate_labelers({"111": 250, "110": 250, "001": 750, "000": 750})
    assert likely["110"] > 0.95 and likely["111"] > 0.95 and likely["001"] < 0.05 and likely["000"] < 0.05
    assert pd_.estimate_labelers({}) == {}


@pytest.mark.parametrize("other", ["nothing of note", "build 3f2a9c7b1e4d5f60718293a4b5c6d7e8f9012345 passed"])
def test_short_passwords_are_found_and_plain_words_are_not(spark, other):
    known = [f'token = "{i:02}f5790b897549d620aedfc0705a565f96e37"' for i in range(30)]
    texts = {
        "login: password = hunter2 ok": ["hunter2"],
        "password: Tr0ub4dor&3x!": ["Tr0ub4dor&3x!"],
        "the password policy and a secret garden": [],
        "commit 3f2a9c7b1e4d5f60718293a4b5c6d7e8f9012345": [],
        "see http://example.org/page12345678901234567/index": [],
        'api_key="abcd1234efgh5678", then': ["abcd1234efgh5678"],
    }
    corpus, docs = (
        spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string") for rows in ([*known, *[other] * 30], texts)
    )
    found = pd_.find_personal_data(docs, pd_.train_span_classifier(corpus)).collect()
    assert {r.doc_id: [s.value for s in r.secret] for r in found} == dict(enumerate(texts.values()))
