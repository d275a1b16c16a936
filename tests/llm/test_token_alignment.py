"""Token alignment against a plain version that goes over every byte."""

from __future__ import annotations

from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyspark.llm import token_alignment
from tests.llm.test_operators import ODD_TEXTS, documents, prose, tokenizer


@cache
def reference_tokenizer() -> Tokenizer:
    found = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def plain_alignment(aligner: token_alignment.Aligner, text: str | None):
    """(groups, linked pairs with repeats), or None for a text without tokens."""
    if not text:
        return None
    ids = [reference_tokenizer().encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)]
    if any(b"".join(t[i] for i in x) != (" " + text).encode() for t, x in zip(aligner.bytes, ids, strict=True)):
        return None
    spans = []
    for x, sizes in zip(ids, aligner.sizes, strict=True):
        at, own = 0, []
        for i in x:
            own.append((at, at + int(sizes[i]), i))
            at += int(sizes[i])
        spans.append(own)
    ends = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups, links, start = [], [], 0
    for end in ends:
        inside = [[s for s in own if start <= s[0] and s[1] <= end] for own in spans]
        groups.append("|".join(",".join(str(s[2]) for s in own) for own in inside))
        links += [(a[2], b[2]) for a in inside[0] for b in inside[1] if a[0] < b[1] and b[0] < a[1]]
        start = end
    return ";".join(groups), links


@pytest.fixture(scope="module")
def files():
    return tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def aligner(files):
    return token_alignment.Aligner(*files)


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("ab \n\t.é你▁<s>|1\u0000"), max_size=30))
def test_any_text(aligner, text):
    n_a, n_b, n_groups, groups, links, times = aligner.align([text])[0]
    want = plain_alignment(aligner, text)
    if want is None:
        assert (n_a, n_b, n_groups, groups, len(links)) == (0, 0, 0, "", 0)
    else:
        assert groups == want[0] and n_groups == len(groups.split(";"))
        assert Counter({(x >> 32, x & 0xFFFFFFFF): n for x, n in zip(links.tolist(), times.tolist(), strict=True)}) == Counter(want[1])


@pytest.mark.parametrize("common_keys", [1, 100_000], ids=["shuffled", "broadcast"])
def test_counts_over_the_corpus(spark, files, aligner, monkeypatch, common_keys):
    monkeypatch.setattr(token_alignment.lookup, "__defaults__", (common_keys,))
    texts = ODD_TEXTS + [prose(i % 7, 40 + i) for i in range(30)] + ["x▁y"]
    found = token_alignment.count_links(token_alignment.align_documents(documents(spark, texts), *files)).collect()
    plain = [plain_alignment(aligner, t) for t in texts]
    n_docs = Counter(link for p in plain if p for link in set(p[1]))
    highest = Counter()
    for (a, _), n in n_docs.items():
        highest[a] = max(highest[a], n)
    assert len(found) == len(texts)
    for r in found:
        groups, links = plain[r.doc_id] or ("", [])
        assert r.groups == groups
        assert (r.n_links, r.count_sum) == (len(links), sum(n_docs[x] for x in links))
        assert r.n_best == sum(n_docs[x] == highest[x[0]] for x in links)


def test_empty_table(spark, files):
    assert token_alignment.count_links(token_alignment.align_documents(documents(spark, []), *files)).collect() == []


@pytest.mark.parametrize("text", [" " * 3_000_000, "a" * 1_000_000, "x" + "\n" * 1_000_000 + "y"], ids=["spaces", "letters", "lines"])
def test_very_long_runs(aligner, text):
    n_a, n_b, n_groups, groups, links, times = aligner.align([text])[0]
    assert n_a and n_b and n_groups == groups.count("|") and times.sum() >= max(n_a, n_b)
