"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts, addresses and numbers here are made up for the tests.
"""

import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import (
    backoff_lm,
    byte_bpe,
    line_dedup,
    ngram_join,
    packing,
    personal_data,
    quality_cnn,
    quality_rules,
    span_tagger,
    url_filter,
    weighted_sampling,
)
from riskloom.llm.vocabularies import encoder, read_vocabulary

SCHEMA = "doc_id bigint, text string, kept boolean, ids string, score string, slice int, removed_lines int"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefg", k=3)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = words(rng, 120)
    edited = base.split()
    edited[60] = "changed"
    odd = [None, "", " \n\t ", "one", "one", "a b c", base, base, " ".join(edited), base + "\n" + words(rng, 40)]
    return odd + [words(rng, 60) for _ in range(10)] + ["line number 1 of the page\n" * 300, "x" * 20_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd texts with columns whose names clash with results; the last row repeats a row, one has no id."""
    rows = [(i, t, None, "x", "y", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6], (None, "no id here", None, "x", "y", 1, 2)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_rules_count_repeated_windows_like_a_plain_loop(docs, texts, empty):
    def repeated(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = list(zip(w, w[1:], w[2:]))
        return len({j for i, g in enumerate(grams) if grams.count(g) > 1 for j in (i, i + 1, i + 2)})

    got = {r["doc_id"]: r for r in quality_rules.apply_rules(docs).collect()}
    for i, text in enumerate(texts):
        if text is None or len(text) < 5000:
            assert got[i]["n_repeat_words"] == repeated(text)
    assert got[0]["base_failed"] and not got[20]["kept"]
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.apply_rules(empty).count() == 0


def test_fingerprints_estimate_generalised_jaccard(docs, empty):
    rows = weighted_sampling.compare_with_edits(docs, slots=64).collect()
    assert len(rows) == docs.count()
    same = {r["doc_id"]: r["fingerprint"] for r in rows}
    assert same[6] == same[7] and same[0] == same[1] == ""
    near = {r["doc_id"]: r["near_next"] for r in rows}
    assert near[7] > 0.9 and near[12] < 0.3
    assert weighted_sampling.compare_with_edits(empty).count() == 0


def test_bpe_joins_equal_encoding_the_whole(docs, texts, vocabulary):
    rng, coder = random.Random(1), encoder(vocabulary)
    for _ in range(2000):
        text = "".join(rng.choices(["'s", "'", "re", "  ", "\n", " ", "a", "é", "12", "!", "\xa0", "李"], k=rng.randint(0, 40)))
        ids = byte_bpe.encode_text(text, vocabulary, rng.randint(1, 7))
        assert ids == coder.encode_ordinary(text)
        assert byte_bpe.decode_ids(ids, vocabulary, 3).decode() == text
    decoded = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).collect()
    assert all(bytes(r["decoded"]).decode() == (texts[r["doc_id"]] or "") for r in decoded if r["doc_id"] is not None)


def test_packing_fills_sequences_without_gaps(docs, empty, vocabulary):
    pieces = packing.cut_pieces(docs, vocabulary, 64).drop("ids")
    rows = packing.pack(pieces, 64).toPandas().sort_values(["sequence_id", "offset"])
    grouped = rows.groupby("sequence_id")["length"]
    assert len(rows) == pieces.count() and grouped.sum().max() <= 64
    assert (rows["offset"] == grouped.cumsum() - rows["length"]).all()
    alone = (rows["length"] > 32).sum()  # no two of these fit into one sequence
    assert grouped.ngroups <= max(alone, rows["length"].sum() / 64) + 1
    assert packing.pack(packing.cut_pieces(empty, vocabulary).drop("ids")).count() == 0


def test_fullest_combination_is_the_best_one():
    rng = random.Random(3)
    for _ in range(100):
        lengths = [rng.randint(1, 30) for _ in range(8)]
        chosen = packing.fullest_combination({n: lengths.count(n) for n in lengths}, 50)
        others = sorted(lengths)[:-1]
        best = max(sum(c) for k in range(8) for c in itertools.combinations(others, k) if sum(c) <= 50 - max(lengths))
        assert sum(n * k for n, k in chosen.items()) == best + max(lengths)


def test_similarity_join_finds_the_components_of_all_pairs(docs, texts, empty):
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}

    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in ngram_join.link_documents(docs).collect()}
    assert {g for g in got if g[0] is not None} == {(i, len(s), root[i]) for i, s in enumerate(sets)}
    assert ngram_join.keep_one_each(docs).columns == docs.columns
    assert ngram_join.link_documents(empty).count() == 0


def test_similarity_join_links_through_rows_without_id(spark):
    def changed(text, *places):
        return " ".join("new" if i in places else w for i, w in enumerate(text.split()))

    base = words(random.Random(4), 100)
    near = changed(base, 20, 40)
    rows = [(1, changed(base, 60, 80)), (None, base), (None, near), (2, changed(near, 10, 30))]
    got = ngram_join.link_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [r["component_id"] for r in got] == [1] * 4


def test_line_dedup_keeps_the_first_of_equal_and_similar_lines(spark, empty):
    line = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200))
    rows = [(1, f"{line}\nOk."), (2, f"{line.upper()}!\nOk."), (3, line.replace("wordaa ", "")), (4, None), (5, "quite another line of text"), (None, line)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[1] == f"{line}\nOk." and got[2] == "" and got[4] is None
    assert got[5] == "quite another line of text" and got[None] == line
    assert line_dedup.edit_similarity("a b c d".split(), "a c d e".split()) == 0.75
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_line_dedup_cuts_exact_repeats_of_short_lines(spark):
    unspaced = "这是一行没有空格的文字，它在语料中出现了两次。"
    rows = [(1, f"Read more\n\n{unspaced}\nPage 3\n* * *"), (2, f"Page 4\n\n Read  more\n{unspaced}\n* * *\nread more")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [rows[0][1], "Page 4\n\nread more"]


def test_line_dedup_finds_all_similar_lines_of_ordinary_length(spark):
    rng = random.Random(8)
    lines = []
    for n in [*range(7, 51)] * 3:
        line = words(rng, n).split()
        lines.append(line)
        for _ in range(2):
            near = list(line)
            for _ in range(rng.randint(1, max(1, n // 7))):
                at = rng.randrange(len(near))
                near[at : at + 1] = rng.choice([["new"], [], [near[at], "more"]])
            lines.append(near)
    root = list(range(len(lines)))
    for a, b in itertools.combinations(range(len(lines)), 2):
        if root[a] != root[b] and line_dedup.edit_similarity(lines[a], lines[b]) >= line_dedup.MIN_EDIT_SIMILARITY:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    rows = [(i, " ".join(line)) for i, line in enumerate(lines)]
    got = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"] for r in got} == {i for i, r in enumerate(root) if i != r}


def test_line_dedup_compares_only_lines_that_can_align(spark):
    def candidates(*lines):
        rows = list(enumerate(" ".join(line) for line in lines))
        return line_dedup.lines_with_shared_parts(spark.createDataFrame(rows, "doc_id bigint, text string"), len(rows)).count()

    one, other = (4 * [f"{name}{c}" for c in "abcde"] for name in ("left", "right"))
    assert candidates(["rare", "pair", *one], [*other, "rare", "pair"]) == 0
    assert candidates(["rare", "pair", *one], ["rare", "pair", *one[:-1]]) > 0


def test_line_dedup_lists_lines_with_much_in_common_once(spark):
    line = [f"word{c}" for c in "abcdefghijklmnopqrstuvwxyz"]
    docs = spark.createDataFrame([(1, " ".join(line)), (2, " ".join(line[:-1]))], "doc_id bigint, text string")
    assert line_dedup.lines_with_shared_parts(docs, 2).count() == 2


def test_line_dedup_counts_lines_after_empty_texts_and_last_lines(spark):
    rows = [(1, "first\nsame"), (2, ""), (3, None), (4, "second\nsame\nthird\n"), (5, "same\nfourth")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {1: "first\nsame", 2: "", 3: None, 4: "second\nthird\n", 5: "fourth"}


def test_simhash_has_the_majority_of_each_bit():
    rng = np.random.default_rng(3)
    sizes = np.array([5, 63, 64, 400, 7])
    hashes, starts = rng.integers(0, 1 << 63, sizes.sum(), dtype=np.uint64), np.cumsum(sizes) - sizes
    got = np.unpackbits(line_dedup._simhashes(hashes, starts).view(np.uint8), axis=1)[:, :64]
    bits = np.unpackbits(hashes[:, None].view(np.uint8), axis=1)
    assert (got == [2 * bits[s : s + n].sum(0, dtype=int) > n for s, n in zip(starts, sizes)]).all()


def test_language_model_is_a_distribution(spark, docs):
    from pyspark.sql import functions as F

    scored = backoff_lm.score_texts(docs, F.col("doc_id") % 3 == 1).collect()
    assert len(scored) == docs.count() and all(r["score"] < 0 and r["n_tokens"] >= 1 for r in scored)
    expected = katz_scores([((r["text"] or ""), r["doc_id"] is not None and r["doc_id"] % 3 == 1) for r in docs.collect()])
    assert sorted(r["score"] for r in scored) == pytest.approx(sorted(expected), rel=1e-9)


def katz_scores(texts):
    """Scores by the textbook formulas over plain dictionaries; shares after every history must sum to 1."""
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t)), None] for t, _ in texts]
    pairs, totals = Counter(), Counter()
    for words_, (_, held_out) in zip(tokens, texts):
        if not held_out:
            totals.update(words_)
            pairs.update(zip([None, *words_], words_))

    def shares(counts, factors):
        n = sum(counts.values())
        kept = {w: c * factors[min(c, 6)] for w, c in counts.items()}
        scale = min(1, n / (n + 1) * n / sum(kept.values())) / n
        return {w: c * scale for w, c in kept.items()}

    overall = shares(totals, backoff_lm.discounts(Counter(totals.values())))
    unknown = 1 - sum(overall.values())
    factors, after = backoff_lm.discounts(Counter(pairs.values())), defaultdict(dict)
    for (history, word), n in pairs.items():
        after[history][word] = n
    after = {h: shares(counts, factors) for h, counts in after.items()}
    weight = {h: (1 - sum(s.values())) / (1 - sum(overall[w] for w in s)) for h, s in after.items()}

    def share(history, word):
        return after.get(history, {}).get(word) or weight.get(history, 1) * overall.get(word, unknown)

    for history in after:
        assert sum(share(history, w) for w in [*overall, "never seen"]) == pytest.approx(1)
    return [sum(math.log10(share(h, w)) for h, w in zip([None, *words_], words_)) for words_ in tokens]


def test_network_tells_clean_from_noisy_texts(docs):
    rng = random.Random(2)
    good = [words(rng, 30) for _ in range(120)]
    bad = [words(rng, 30).replace(" ", "*** ") for _ in range(120)]
    weights = quality_cnn.fit(good[:80] + bad[:80], [1] * 80 + [0] * 80)
    scores = [quality_cnn.probability(np.frombuffer(t.encode(), np.uint8), weights) for t in good[80:] + bad[80:]]
    assert np.mean((np.array(scores) >= 0.5) == ([True] * 40 + [False] * 40)) > 0.95
    assert quality_cnn.score_quality(docs, weights).filter("score between 0 and 1").count() == docs.count()


def test_tagger_finds_whole_spans_in_each_format():
    rng = random.Random(12)
    formats = ["000-000-0000", "(000) 000-0000", "000.000.0000", "+0 (000) 000-0000", "+00 000 000 0000", "+00000000000"]
    formats += ["0" * 16, "0000 0000 0000 0000", "0000-0000-0000-0000", "100.00.200.0", "jo.00@mail.example.com"]
    for form in formats:
        texts, spans = [], []
        for _ in range(100):
            value = re.sub("0", lambda _: rng.choice("123456789"), form)
            while form.count("0") == 16 and not personal_data._luhn(re.sub("[^0-9]", "", value)):
                value = re.sub("0", lambda _: rng.choice("123456789"), form)  # card numbers carry a check digit
            before = words(rng, rng.randint(1, 20)) + " "
            texts.append(f"{before}{value} {words(rng, rng.randint(1, 20))}")
            spans.append((len(before), len(before) + len(value)))
        found = personal_data.tagged_spans(texts, span_tagger.trained_weights())
        assert sum(span in [(a, b) for a, _, b in f] for span, f in zip(spans, found)) >= 95, form


def test_tagger_adds_to_the_patterns(docs):
    x, y = span_tagger.training_windows(200, seed=11)
    assert (span_tagger.decode(x, span_tagger.trained_weights()) == y).mean() > 0.95
    text = "ask jo.8@mail.example.com or 4111 1111 1111 1111 at 10.0.0.1, +1 (136) 555-7479, or (136) 555-7479 now"
    base, spans = personal_data.all_spans([text], span_tagger.trained_weights())[0]
    assert [s[1] for s in base] == [0, 2, 1, 3] and set(base) < set(spans)
    assert personal_data.redact(docs).count() == docs.count()
    assert personal_data.find_personal_data(docs).filter("spans <> ''").count() == 0


def test_url_rules_and_learned_verdicts(spark):
    assert url_filter.split_name("freebets", {"free": 9, "bets": 5, "be": 2}, 100) == ["free", "bets"]
    urls = ["http://a.Good.org/x?q#f", "http://freebets.bad.net/y", "http://freebets.example.com/z", None, "no url", "x://good.org"]
    pages = spark.createDataFrame([(i, u, "free bets free bets") for i, u in enumerate(urls)], "page_id bigint, url string, html string")
    rules = (url_filter.UrlRule("allow", "org/"), url_filter.UrlRule("block", "bad.net/"))
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert (got[0]["host"], got[0]["path"], got[0]["rule"]) == ("a.good.org", "/x", "org/")
    assert got[1]["verdict"] == got[2]["verdict"] == "block" and got[2]["rule"] is None
    assert got[3]["host"] == got[4]["path"] == "" and got[5]["rule"] is None and len(got) == 6
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_lines_with_different_numbers_stay(spark):
    line = "In the year {} the old town by the river counted {} people who lived there all year, as the register says"
    texts = [line.format(2019, 51234), line.format(2023, 88761), line.format(2019, 51234) + " today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r["removed_lines"] for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 1}


@pytest.mark.parametrize("texts", [[], [(1, "all held out"), (2, None)]])
def test_language_model_without_training_texts(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in backoff_lm.score_texts(docs, F.lit(True)).collect()}
    assert len(got) == len(texts)
    assert all(r["train_tokens"] == r["n_known"] == 0 and math.isfinite(r["score"]) for r in got.values())


def test_tagger_adds_no_card_that_fails_its_checksum():
    assert personal_data._plausible(2, "4111 1111 1111 1111")
    assert not personal_data._plausible(2, "4111 1111 1111 1112")


def test_large_groups_are_searched_in_shards(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SHARD_SHINGLES", 300)
    rng, rows = random.Random(8), []
    for family in range(2):
        text = words(rng, 60).split()
        for i in range(25):  # a chain of edits: far ends differ, neighbours link
            text[rng.randrange(60)] = f"new{family}x{i}"
            rows.append((len(rows), " ".join(text)))
    rows.append((len(rows), words(rng, 60)))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(56)} for _, t in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for a, b in itertools.combinations(range(len(rows)), 2):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = ngram_join.link_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(root))


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(5)
    for size in rng.integers(5, 1500, 2000):
        base = rng.integers(0, 1 << 64, int(size), np.uint64, endpoint=False)
        extra = rng.integers(0, 1 << 64, int(size), np.uint64, endpoint=False)
        lost = int(rng.integers(0, size // 7 + 1))
        added = int((size - lost) / 0.75 - size + 1e-9)
        near = np.concatenate([base[lost:], extra[:added]])
        assert np.intersect1d(ngram_join.signatures(np.sort(base)), ngram_join.signatures(np.sort(near))).size


def test_large_group_of_near_copies_is_connected_by_its_centres(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SHARD_SHINGLES", 4000)
    monkeypatch.setattr(ngram_join, "_search_shards", None)  # would search all shards again and again
    rng = random.Random(9)
    base, rows = words(rng, 300).split(), []
    for i in range(60):
        text = list(base)
        text[rng.randrange(300)] = f"new{i}"
        rows.append((i, " ".join(text)))
    got = ngram_join.link_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [r["component_id"] for r in got] == [0] * 60
