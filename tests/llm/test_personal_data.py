"""The field's decoding against all label sequences, its reach on sentences kept out of training, and odd texts."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest

from tidewater.llm import personal_data

#: Made up for the test; none of it belongs to anybody.
KEPT_OUT = (
    "the key is in {\"token\":\"[[secret:91fe0c3ab77d42e5b6d80a1c]]\"} now", "mail [[email:j.doe@site.example]] soon",
    "password = [[secret:hunter_two]] was shared", "his ssn [[id:078-05-1120]] leaked", "account [[id:DE89370400440532013000]] is open",
    "Mr. [[name:Paul Ferrer]] was late", "my name is [[name:Ines Halvorsen]] and", "meet me at [[address:88 Willow Road]] tonight",
    "tel [[phone:(040) 555-9921]] please", "Dr [[name:Amara Nwosu]] will see you", "card [[card:4716 3322 9981 0042]] expired",
    "regards, [[name:Petra Novak]]", "ring [[phone:020 7946 0011]] at six", "the password was changed in 2019", "about 300 people and 20 dogs",
    "what a lovely name for a dog", "version 3.11 of the tool", "lines 12 to 40 are new", "he wrote 14 letters in 2 days", "the secret is simple",
)


@pytest.fixture(scope="module")
def field() -> personal_data.ChainField:
    return personal_data.train_field()


def test_sentences_kept_out_of_training(field):
    right = found = wanted = 0
    for marked in KEPT_OUT:
        text = re.sub(r"\[\[\w+:(.*?)\]\]", r"\1", marked)
        ((_, spans),) = personal_data.find_spans([text], field)
        got, want = {(k, text[a:b]) for k, a, b in spans}, set(re.findall(r"\[\[(\w+):(.*?)\]\]", marked))
        right, found, wanted = right + len(got & want), found + len(got), wanted + len(want)
    assert right >= 0.9 * found and right >= 0.9 * wanted


def test_decoding_equals_trying_all_label_sequences(field):
    chains = [["mail", "a@b.org", "now"], ["tel", "030", "555-7741"], ["Mr", "Li"], ["x"]]
    scores, lengths = field.emissions(chains)
    for chain, score, n, labels in zip(chains, scores, lengths, field.decode(chains), strict=True):
        value = lambda path: sum(score[t, k] for t, k in enumerate(path)) + sum(field.move[a, b] for a, b in itertools.pairwise(path))
        best = max(itertools.product(range(len(personal_data.LABELS)), repeat=n), key=value)
        assert np.isclose(value(labels.tolist()), value(best)) and len(labels) == len(chain)


@pytest.mark.parametrize("before", [1, 30, 60, 100, 400])
def test_a_token_is_found_in_runs_of_any_length(field, before):
    # The token opens nothing.
    token = "0c497b5014f705c0be648d68b816f88c209136eb"
    text = f"https://example.org/{'find/' * (before // 5)}?name=value&token={token}&kind=plain"
    ((_, spans),) = personal_data.find_spans([text], field)
    assert [(k, text[a:b]) for k, a, b in spans] == [("secret", token)]


def test_numbers_of_any_length(field):
    text = "at 10.0.0." + "0" * 5000 + "7 and " + "9" * 5000 + ".1.2.3"
    assert personal_data.pattern_spans(text) == [("ip", 3, 5011)]
    assert personal_data.find_spans([text], field)[0][0] == [("ip", 3, 5011)]
