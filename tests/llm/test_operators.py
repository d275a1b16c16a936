"""Each operator against a plain version of itself, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyspark.llm import (
    boosted_trees,
    byte_bpe,
    chunk_dedup,
    lattice_lm,
    license_scan,
    neighbour_search,
    packing,
    quality_model,
    quality_rules,
    simhash,
    url_filter,
)
from tallyspark.llm.components import connected_components
from tallyspark.llm.text_stats import COUNTS, text_counts

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def prose(seed: int, n: int) -> str:
    """n made-up words, the same for the same seed."""
    r = random.Random(seed)
    words = ["".join(r.choices(["ta", "re", "on", "li", "sé", "mu"], k=r.randint(1, 4))) for _ in range(n)]
    return " ".join(words).capitalize() + "."


def documents(spark, texts, ids=None):
    rows = [(i, t, "en", "s", 0 if t is None else len(t)) for i, t in zip(ids or range(len(texts)), texts, strict=True)]
    return spark.createDataFrame(rows, DOCS)


ODD_TEXTS = [None, "", " \n\t", "x", "\n\n", "the " * 3000, "é́ 你好", "<|endoftext|>", "a" * 3000, "same text here", "same text here"]


# --- urls -----------------------------------------------------------------------


def test_urls_follow_the_longest_rule_else_the_models(spark):
    rows = [
        ("http://A.Example.org/es/1?q#x", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("https://other.org/es/1", "other.org", "/es/1", "org/", "allow"),
        ("http://myexample.org/en/1", "myexample.org", "/en/1", "org/", "allow"),
        ("http://x.com/de/9#t", "x.com", "/de/9", "com/de/", "block"),
        ("http://x.org?q=/", "x.org", "", None, None),
        ("no scheme", "", "", None, None),
        (None, "", "", None, None),
        ("", "", "", None, None),
    ]
    taught = [f"http://h{i}.com/{lang}/{i}" for i in range(200) for lang in ("fr", "de")]
    asked = ["http://h7.net/fr/5", "http://h7.net/de/5"] * 2
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([r[0] for r in rows] + taught + asked)], "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(got) == len(rows) + len(taught) + len(asked)
    for i, (_, host, path, rule, verdict) in enumerate(rows):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict or verdict is None
    assert [got[i].verdict for i in range(len(got) - 4, len(got))] == ["allow", "block"] * 2


def test_urls_without_anything_to_learn_from(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x"), (2, None)], "page_id long, url string")
    assert {r.verdict for r in url_filter.judge_urls(pages).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


# --- licences -------------------------------------------------------------------


def test_licence_phrases_and_changed_notices(spark):
    notice = dict(license_scan.NOTICES)["bsd"].split()
    texts = [*ODD_TEXTS, "All  RIGHTS-reserved, cc by cc by", "all rights are reserved", " ".join([*notice[:9], "or", "so", *notice[9:]]), "redistribution and use"]
    got = {r.doc_id: r for r in license_scan.scan_licences(documents(spark, texts)).collect()}
    assert len(got) == len(texts) and not any(got[i].spans for i in range(len(ODD_TEXTS)))
    n = len(ODD_TEXTS)
    assert [(s.label, s.first) for s in got[n].spans] == [("cc-by", 3), ("cc-by", 5), ("reserved", 0)]
    assert not got[n + 1].spans and not got[n + 3].spans
    assert [s.label for s in got[n + 2].spans] == ["bsd"]


def test_a_phrase_of_one_word_is_found_alone(spark):
    docs = documents(spark, ["Unlicense", "see the unlicense here", "no such word", "", None])
    got = {r.doc_id: r.spans for r in license_scan.scan_licences(docs, phrases=[("free", "unlicense")]).collect()}
    assert [[(s.label, s.first, s.last) for s in got[i]] for i in range(5)] == [[("free", 0, 0)], [("free", 2, 2)], [], [], []]


# --- near duplicates --------------------------------------------------------------


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_the_plain_ones():
    for text in [*ODD_TEXTS, prose(1, 300)]:
        assert simhash.fingerprint((text or "").encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_masks_cover_every_choice_of_bits(radius):
    r = random.Random(radius)
    masks = simhash.covering_masks(radius)
    for _ in range(3000):
        flipped = sum(1 << b for b in r.sample(range(64), radius))
        assert any(not mask & flipped for mask in masks)


@pytest.mark.parametrize("radius,max_bucket", [(4, 20_000), (4, 1), (3, 1)])
def test_groups_equal_brute_force(spark, radius, max_bucket):
    r = random.Random(5)
    prints = set()
    for _ in range(30):
        x = r.getrandbits(64)
        for _ in range(6):
            prints.add(x)
            for b in r.sample(range(64), r.randint(1, 6)):
                x ^= 1 << b
    values = sorted(v - 2**64 if v >> 63 else v for v in prints)
    root = {v: v for v in values}
    for a in values:
        for b in values:
            if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= radius and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    df = spark.createDataFrame([(v,) for v in values], "fp long")
    found = {x.node: x.root for x in connected_components(simhash.fingerprint_links(df, radius, max_bucket)).collect()}
    assert {v: found.get(v, v) for v in values} == root


def test_one_document_of_each_group_stays(spark):
    ids = [None, 5, 3, 3, 9, 8, None, 7, 6, 2, 4]
    docs = documents(spark, ODD_TEXTS, ids).withColumn("h1", F.lit("clash"))
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    prints = Counter(plain_fingerprint(r.text) for r in kept.collect())
    assert set(prints) == {plain_fingerprint(t) for t in ODD_TEXTS} and max(prints.values()) == 1
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


# --- likelihood -------------------------------------------------------------------


def test_scores_equal_plain_sums(spark):
    path = tokenizer("piece_bpe_32k.model")
    texts = [*ODD_TEXTS, *[prose(i % 20, 40) for i in range(60)]]
    got = {r.doc_id: r for r in lattice_lm.score_documents(documents(spark, texts), path).collect()}
    tokens = [[*(t or "").encode().lower().split(), b""] for t in texts]
    counts = Counter(w for i, words in enumerate(tokens) if zlib.crc32(str(i).encode()) % 7 != 2 for w in words)
    n, v = sum(counts.values()), len(counts)
    for i, words in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0


def test_forward_recursion_sums_all_segmentations():
    pieces = ["▁a", "▁ab", "b", "bc", "c", "▁"]
    lattice, logs = lattice_lm.Lattice(pieces), np.log([0.2, 0.1, 0.2, 0.1, 0.1, 0.1])
    scores = lattice_lm.Scores(logs, np.full(256, -1e9), -1.0)
    got = np.exp(lattice_lm.word_log_probabilities(lattice, scores, [b"abc", b"a"]))
    assert got == pytest.approx([0.2 * 0.2 * 0.1 + 0.2 * 0.1 + 0.1 * 0.1, 0.2])
    assert lattice_lm.expected_counts(lattice, scores, [b"a"], np.array([3.0]))[0] == pytest.approx([3, 0, 0, 0, 0, 0])


# --- nearest neighbours --------------------------------------------------------------


def test_neighbours_with_copies_ties_and_unusable_vectors(spark):
    random_numbers = np.random.default_rng(1)
    vectors = random_numbers.normal(size=(60, 8)).astype(np.float32)
    vectors[10:50] = vectors[0]  # many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(100, None), (120, [0.0] * 8), (140, [float("nan")] * 8), (160, [None] * 8), (180, [1.0]), (None, [1.0] * 8), rows[3]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbour_search.search(df, F.col("vec_id") % 20 == 0, 5).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(got) == {0, 20, 40}
    exact = vectors.astype(np.float64)
    for q, found in got.items():
        scores = exact @ exact[q]
        order = [i for i in np.lexsort((np.arange(60), -np.round(scores, 9))) if i != q][:5]
        assert [found[i + 1][0] for i in range(5)] == order
    few = spark.createDataFrame(rows[:3], df.schema)
    assert neighbour_search.search(few, F.col("vec_id") == 0, 5).count() == 2
    assert neighbour_search.search(few.limit(0), F.col("vec_id") == 0, 5).count() == 0


def test_learned_parts_reach_the_promised_recall(spark):
    random_numbers = np.random.default_rng(2)
    centres = random_numbers.normal(size=(30, 16))
    x = centres[random_numbers.integers(0, 30, 4000)] + 0.6 * random_numbers.normal(size=(4000, 16))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbour_search.search(df, F.col("vec_id") % 100 == 0, 10).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = sum(len(near & set(np.argsort(-(x @ x[q]) + 1e9 * (np.arange(4000) == q))[:10].tolist())) for q, near in found.items())
    assert hits >= 0.9 * 10 * 40


def test_scattered_vectors_get_few_parts_and_clustered_ones_many():
    r = np.random.default_rng(3)
    scattered = r.normal(size=(2000, 64))
    clustered = 3 * r.normal(size=(200, 64))[r.integers(0, 200, 2000)] + 0.1 * r.normal(size=(2000, 64))
    few, many = (
        neighbour_search.cheapest_router(x / np.linalg.norm(x, axis=1, keepdims=True), 70_000, 10).second.shape[1] for x in (scattered, clustered)
    )
    assert few == 16 < many


# --- packing --------------------------------------------------------------------------


def test_sequences_hold_every_token_once_without_padding(spark):
    path = tokenizer("word_bpe_49k.json")
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, "it's 3.14, (well), x\x00y!!", *[prose(i, 37 * i) for i in range(60)]]
    rows = packing.pack_documents(documents(spark, texts), path, buffer_tokens=5000).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at == 4096 or (at < 4096 and at & (at - 1) == 0)


def test_the_window_is_filled_as_far_as_any_subset_can():
    r = random.Random(3)
    for _ in range(200):
        pieces = [r.randint(1, 40) for _ in range(8)]
        capacity = r.randint(1, 90)
        sums = {0}
        for p in pieces:
            sums |= {s + p for s in sums}
        counts = {length: [None] * n for length, n in Counter(pieces).items()}
        used = packing.fullest(sorted(counts), counts, capacity)
        assert all(n <= len(counts[length]) for length, n in used.items())
        assert sum(length * n for length, n in used.items()) == max(s for s in sums if s <= capacity)


# --- byte-level BPE ---------------------------------------------------------------------


def test_ids_equal_the_reference_library(spark):
    import tiktoken

    path = tokenizer("byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    r = random.Random(4)
    texts = [*ODD_TEXTS, "".join(r.choices("abcdethion", k=700)), "".join(map(chr, r.choices([*range(32, 127), *range(160, 3000)], k=500))), prose(2, 500)]
    docs = documents(spark, texts).select("doc_id", byte_bpe.encoded(F.col("text"), path).alias("ids"))
    for row in docs.select("doc_id", "ids", byte_bpe.decoded(F.col("ids"), path).alias("back")).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(text) and bytes(row.back) == text.encode()
    for row in documents(spark, texts).select("doc_id", byte_bpe.round_trip(F.col("text"), path).alias("c")).select("doc_id", "c.*").collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(text) and bytes(row.decoded) == text.encode()


# --- quality ------------------------------------------------------------------------------


def test_text_counts_of_known_texts():
    window = "a b c d e f g h"
    text = f"Ab# 1,\n\nAb# 1,\n {window} {window} é"
    got = dict(zip(COUNTS, text_counts(text.encode()), strict=True))
    assert (got["n_words"], got["word_chars"], got["n_symbols"], got["n_dup_lines"], got["n_repeat_words"]) == (21, 27, 2, 1, 16)
    assert text_counts(b"") == [0] * len(COUNTS)


def test_outliers_go_and_ordinary_documents_stay(spark):
    good = [prose(i, 60 + i) for i in range(120)]
    junk = [" ".join(w + "###" for w in prose(i, 80).split()) for i in range(500, 512)]
    texts = [*ODD_TEXTS, *good, *junk]
    docs = documents(spark, texts)
    got = {r.doc_id: r.kept for r in quality_rules.judge_documents(docs).collect()}
    n = len(ODD_TEXTS)
    assert not any(got[i] for i in range(n))
    assert all(got[n + i] for i in range(len(good))) and not any(got[n + len(good) + i] for i in range(len(junk)))
    kept = quality_rules.keep_good(docs.withColumn("document", F.lit(1)))
    assert kept.columns == [*docs.columns, "document"] and {r.doc_id for r in kept.collect()} == {i for i, k in got.items() if k}
    assert quality_rules.judge_documents(docs.limit(0)).count() == 0


def test_boosted_trees_learn_an_interaction():
    random_numbers = np.random.default_rng(0)
    x = random_numbers.normal(size=(4000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    forest = boosted_trees.fit(x[:3000], y[:3000])
    assert np.mean((forest.probability(x[3000:]) > 0.5) == y[3000:]) > 0.95
    assert boosted_trees.fit(x[:0], y[:0]).probability(x[:2]).tolist() == [0.5, 0.5]


def test_held_out_quality(spark, mid_dir):
    docs, labels = (spark.read.parquet(os.path.join(mid_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    rows = quality_model.score_documents(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


# --- repeated passages ----------------------------------------------------------------------


def test_passages_stay_in_one_document_only(spark):
    passage = prose(99, 70)
    texts = [f"{prose(1, 30)} {passage} {prose(2, 30)}", f"{prose(3, 45)} {passage}", prose(4, 100), f"{passage} {prose(5, 20)}", None, "", "one short line", "one short line"]
    docs = documents(spark, texts).withColumn("dedup", F.lit(1)).withColumn("marks", F.lit(2))
    got = {r.doc_id: r["dedup_"] for r in chunk_dedup.deduplicate_passages(docs).collect()}
    middle = " ".join(passage.split()[20:50])
    assert [i for i in range(4) if middle in got[i].text] == [0]
    assert all(got[i].text == texts[i] and not got[i].n_words_cut for i in (0, 2, 4, 5, 6, 7))
    assert got[1].kept_in == got[3].kept_in == [0]
    assert prose(3, 45)[:-1] in got[1].text and got[3].text.endswith(prose(5, 20)[-60:])


@pytest.mark.parametrize(("first", "last", "length"), [(0x4E00, 0x9FA5, 120), (0x3042, 0x3093, 120), (0x0E01, 0x0E2E, 500), (0x1780, 0x17A2, 500)])
def test_passages_without_spaces_are_cut(spark, first, last, length):
    def letters(seed, n):
        """Made-up text: random characters of one script."""
        r = random.Random(seed)
        return "".join(chr(r.randint(first, last)) for _ in range(n))

    passage = letters(1, length)
    texts = [f"{letters(2, 90)}{passage}{letters(3, 90)}", f"{letters(4, 90)}{passage}", passage, passage[:12], passage[:12]]
    got = {r.doc_id: r.dedup for r in chunk_dedup.deduplicate_passages(documents(spark, texts)).collect()}
    middle = passage[length // 3 : length // 2]
    assert [i for i in range(3) if middle in got[i].text] == [0]
    assert got[1].text.startswith(letters(4, 90)[:60]) and got[1].kept_in == [0] and 0 in got[2].kept_in
    assert [got[i].text for i in (0, 3, 4)] == [texts[i] for i in (0, 3, 4)]


def test_every_passage_of_over_50_words_is_cut():
    r = random.Random(0)
    for seed in range(3000):
        # Ordinary words, single letters, or few different words.
        words = [prose(seed, 51).split(), r.choices("abcdefgh", k=51), r.choices(["red", "blue", "green"], k=51)][seed % 3]
        passage = " ".join(words)
        first, second = (f"{prose(r.random(), 20)} {passage}{end}".encode() for end in (f" {prose(r.random(), 20)}", ""))
        kept = set(chunk_dedup.chunk_digests(first, chunk_dedup.chunk_ends(first)))
        assert chunk_dedup.cut_repeats(second, kept)[1] >= chunk_dedup.MIN_WORDS


def test_words_are_counted_as_written():
    for text in ODD_TEXTS[1:6] + [prose(8, 50), " two  words\n\n", "é à\tb", "\n\na", "한국어 문장 하나"]:
        assert len(chunk_dedup.word_ends(text.encode())) == len(text.split())
    assert chunk_dedup.word_ends("你好 hi".encode()).tolist() == [3, 6, 9]


def test_gear_hash_and_chunks_depend_on_the_nearby_text_only():
    data = np.frombuffer(prose(7, 400).encode(), np.uint8)
    h, rolled = 0, []
    for b in data:
        h = (2 * h + int(chunk_dedup._GEAR[b])) & 0xFFFF
        rolled.append(h)
    assert chunk_dedup.gear_hashes(data).tolist() == rolled
    text = prose(7, 400).encode()
    ends, moved = chunk_dedup.chunk_ends(text), chunk_dedup.chunk_ends(b"inserted words " + text)
    assert {e for e in ends if e > 30} == {e - 15 for e in moved if e > 45}
