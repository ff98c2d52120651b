"""The text operators against brute force, on small rows made up for these tests."""

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import in_wanted_language
from obsrelay.llm import suffix_tree_scoring
from obsrelay.llm.components import connected_components
from obsrelay.llm.language import identify_languages
from obsrelay.llm.license_scan import scan_licenses
from obsrelay.llm.mixing import mix_sources, mixing_rates
from obsrelay.llm.packing import pack_documents, plan_pieces, word_tokenizer
from obsrelay.llm.quality import judge_quality
from obsrelay.llm.repeated_sentences import remove_repeated_sentences, repeated_spans
from obsrelay.llm.simhash import cover_masks, keep_one_of_each_group, near_copy_groups, near_links
from obsrelay.llm.suffix_tree_scoring import score_documents
from obsrelay.llm.url_rules import judge_urls
from obsrelay.llm.vector_search import top_matches
from obsrelay.llm.words import word_hashes

DOCS = "doc_id long, text string, lang string, source string, n_chars long, h int, row_key string"
WORD = re.compile("[^\x20\x09-\x0d]+")


def prose(seed: int, words: int, letters: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    said = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)]
    return " ".join(w + "." if i % 7 == 6 else w for i, w in enumerate(said))


@pytest.fixture(scope="module")
def texts():
    """Ordinary, null, empty, blank, very long, repeated and near-copied texts."""
    base = prose(1, 200)
    near = base.replace(base.split()[50], "changed", 1)
    rows = [(i, prose(i, 40 + i), "xx", f"s{i % 4}") for i in range(10, 40)]
    rows += [(1, base, "xx", "s1"), (2, base, "xx", "s2"), (3, near, "xx", None), (3, near, "xx", None)]
    rows += [(4, None, "xx", "s1"), (5, "", None, "s1"), (6, " \n\t ", "yy", "s2"), (None, "Only. One", "yy", "s3")]
    rows += [(7, prose(7, 30_000), "xx", "s0"), (8, "!!! 123 ??", "yy", "s0"), (9, prose(9, 60, "klmnopqrst"), "yy", "s0")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, len(r[1] or ""), 1, "x") for r in texts], DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_word_hashes_tell_words_apart():
    said = ["The cat the", "", "cat\tThé\n a", " ", "a"]
    hashes, bounds = word_hashes(pa.array(said))
    words = [w.lower() for text in said for w in WORD.findall(text)]
    assert len(set(zip(words, hashes.tolist(), strict=True))) == len(set(words)) == len(set(hashes.tolist()))
    assert np.diff(bounds).tolist() == [len(WORD.findall(text)) for text in said]


def test_base_scores_match_word_frequencies_and_the_tree_gains_on_copies(docs, texts, none):
    scored = score_documents(docs.selectExpr("*", "doc_id = 2 as held_out"))
    tokens = [[*WORD.findall((t or "").lower()), "<end>"] for _, t, *_ in texts]
    counts = Counter(w for (i, *_), ws in zip(texts, tokens, strict=True) if i != 2 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    want = sorted(
        (str(i), len(ws), sum(w in counts for w in ws), round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in ws), 5))
        for (i, *_), ws in zip(texts, tokens, strict=True)
    )
    rows = scored.collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 5)) for r in rows) == want
    assert {r.train_tokens for r in rows} == {total}
    held_out = next(r for r in rows if r.held_out)
    assert held_out.score > held_out.base_score + 50
    assert score_documents(none.selectExpr("*", "false as held_out")).count() == 0


@pytest.mark.parametrize("ahead", [0, 100, 1_000_000])
def test_scores_match_a_tree_of_all_contexts_seen_twice(spark, monkeypatch, ahead):
    monkeypatch.setattr(suffix_tree_scoring, "_SENT_AHEAD", ahead)
    monkeypatch.setattr(suffix_tree_scoring, "_COMMON", ahead)
    said = [prose(i, 30) for i in range(60)]
    rows = [(i, t + " " + said[i // 2], i % 7 == 3) for i, t in enumerate(said)]
    tokens = {i: [*WORD.findall(t.lower()), "<end>"] for i, t, _ in rows}
    seen = Counter(
        tuple(tokens[i][a : a + n]) for i, _, out in rows if not out for n in (1, 2, 3) for a in range(len(tokens[i]) - n + 1)
    )
    words = {k[0]: c for k, c in seen.items() if len(k) == 1}
    space = sum(words.values()) + 0.5 * (len(words) + 1)
    own, rest = {}, {}

    def p(run):
        if len(run) == 1:
            return (words.get(run[0], 0) + 0.5) / space
        return own[run] if run in own else rest.get(run[:-1], 1.0) * p(run[1:])

    for n in (2, 3):
        sums = {}
        for run, c in seen.items():
            if len(run) == n and c >= 2:
                context, less = seen[run[:-1]], p(run[1:])
                if c > context * less and c * math.log(c / (context * less)) - (c - context * less) > 10:
                    sums.setdefault(run[:-1], []).append((run, (c - 0.5) / context, less))
        for context, found in sums.items():
            own |= {run: mine for run, mine, _ in found}
            rest[context] = max(1 - sum(x[1] for x in found), 1e-9) / max(1 - sum(x[2] for x in found), 1e-9)
    assert min(seen[run] for run in own) == 2
    want = {i: sum(math.log10(p(tuple(ws[max(0, k - 2) : k + 1]))) for k in range(len(ws))) for i, ws in tokens.items()}
    got = score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    assert {r.doc_id: r.score for r in got} == pytest.approx(want)


def test_repeated_passages_stay_in_the_first_document_only(spark, docs, none):
    passage, own = prose(100, 60), [prose(i, 50) for i in (101, 102, 103)]
    rows = [(1, own[0] + " " + passage), (2, passage + ". " + own[1]), (3, own[2]), (4, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in remove_repeated_sentences(table).collect()}
    assert left[1] == rows[0][1] and left[3] == own[2] and left[4] is None
    assert own[1] in left[2] and passage[30:300] not in left[2]
    assert {(r.doc_id, r.first_doc_id) for r in repeated_spans(table).collect()} == {(2, 1)}
    cleaned = remove_repeated_sentences(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    assert cleaned.where("n_chars <> length(text)").count() == 0
    assert remove_repeated_sentences(none).count() == 0


def test_passages_spliced_into_sentences_are_found_wherever_they_stand(spark):
    rows, spliced = [], []
    for i in range(120):
        passage = prose(1000 + i, 51).replace(".", "" if i % 2 else ".").split()
        for copy in range(2):
            around = prose(2000 + 2 * i + copy, 60 + i % 13).replace(".", "").split()
            at = 20 + (7 * i + 5 * copy) % 30
            rows.append((2 * i + copy, " ".join(around[:at] + passage + around[at:])))
        spliced.append((2 * i + 1, around[:at], around[at:]))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text.split() for r in remove_repeated_sentences(table).collect()}
    assert all(left[i] == text.split() for i, text in rows if i % 2 == 0)
    for i, before, after in spliced:
        assert left[i][: len(before)] == before and left[i][-len(after) :] == after
        assert len(left[i]) <= len(before) + len(after) + 51 - 33


def test_masks_cover_all_small_differences():
    masks = [m & (2**64 - 1) for m in cover_masks(2)]
    assert all(any(not m & (1 << a | 1 << b) for m in masks) for a, b in itertools.combinations(range(64), 2))


def test_components_match_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    group = {i: {i} for i in range(300)}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for x in group[b]:
                group[x] = group[a]
    assert all((roots[a] == roots[b]) == (group[a] is group[b]) for a, b in itertools.combinations(roots, 2))


def test_crowded_buckets_lose_no_link(spark):
    rng = random.Random(8)
    centers = [rng.getrandbits(64) for _ in range(6)]
    points = {0, *centers} | {c ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 7))}) for c in centers for _ in range(60)}
    points |= {c & ~0xFFFFF | rng.getrandbits(20) for c in centers[:2] for _ in range(200)}
    signed = [p - 2**64 if p >> 63 else p for p in points]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")

    def groups(links):
        group = {p: {p} for p in signed}
        for a, b in links:
            if group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
        return {frozenset(g) for g in group.values()}

    near = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    for large in (2, 40, 1 << 16):
        links = [tuple(r) for r in near_links(table, 4, large).collect()]
        assert groups(links) == groups(near)
        assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 4 for a, b in links)


def test_near_copies_share_a_group(docs, none):
    rows = near_copy_groups(docs).collect()
    ids = {}
    for r in rows:
        ids.setdefault(r.doc_id, r)
    for a, b in itertools.combinations(ids.values(), 2):
        if ((a.fingerprint ^ b.fingerprint) & (2**64 - 1)).bit_count() <= 4:
            assert a.component_id == b.component_id
    assert len(rows) == docs.count() and ids[2].component_id == 1 and ids[5].component_id == ids[6].component_id == 4
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.group for r in rows})
    assert keep_one_of_each_group(none).count() == 0


def test_pieces_cover_all_tokens_once(docs, texts, none):
    rng = random.Random(3)
    for _ in range(50):
        lengths = np.array([rng.choice([1, 2, 255, 256, 700, 2047, 2048, 2049, 9000]) for _ in range(rng.randint(1, 30))])
        doc, start, length, sequence, _, sizes = plan_pieces(lengths, 2048, 256)
        assert sorted(i for d, s, n in zip(doc, start, length, strict=True) for i in range(d * 10**6 + s, d * 10**6 + s + n)) == [
            d * 10**6 + i for d, n in enumerate(lengths) for i in range(n)
        ]
        assert np.bincount(sequence, length).tolist() == sizes.tolist() and (sizes & (sizes - 1) > 0).sum() <= 1
    import os

    tokenizer = word_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pack_documents(docs).collect()
    assert sum(p.length for p in pieces) == sum(len(tokenizer.encode(t or "")) + 1 for _, t, *_ in texts)
    whole = next(p for p in pieces if p.doc_id == 9 and p.length == p.doc_tokens or p.doc_id == 5)
    text = next(t for i, t, *_ in texts if i == whole.doc_id)
    ids = [*tokenizer.tokenizer.encode(text, add_special_tokens=False).ids, 1]
    assert whole.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    long = sorted((p for p in pieces if p.doc_id == 7), key=lambda p: p.start)
    text = next(t for i, t, *_ in texts if i == 7)
    assert [i for p in long for i in p.ids] == [*tokenizer.encode(text).tolist(), 1]
    assert all(len(p.ids) == p.length and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) for p in pieces)
    assert pack_documents(none).count() == 0


def test_word_tokenizer_matches_the_file():
    import os

    tokenizer = word_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text in ("Don't STOP, Été. ΟΣ a b x\x1fy", "a<|endoftext|>b 12.5", "é 你好 café!", ""):
        assert tokenizer.encode(text).tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


def test_sources_meet_their_targets(docs, none):
    rows = mixing_rates(docs).collect()
    for target in {r.target for r in rows}:
        mine = [r for r in rows if r.target == target]
        sources = len({r.source_size for r in mine})
        assert abs(sum(r.taken for r in mine) - sources * target) <= max(60, 0.1 * sources * target) or max(r.size for r in mine) > target
    assert all(0 <= r.taken <= 3 * r.size for r in rows) and len(rows) == docs.count()
    assert sorted(map(str, rows)) == sorted(map(str, mixing_rates(docs.repartition(2)).collect()))
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mix_sources(none).count() == 0


def test_languages_of_held_out_texts(docs, none):
    rows = {r.doc_id: r for r in identify_languages(docs.selectExpr("*", "doc_id % 5 = 0 as held_out")).collect()}
    assert all(rows[i].lang_pred == "xx" for i in range(10, 40)) and rows[9].lang_pred == "yy"
    assert {rows[i].lang_pred for i in (4, 5, 6, 8)} == {"und"} and all(0 <= r.score <= 1 for r in rows.values())
    assert identify_languages(none.selectExpr("*", "false as held_out")).count() == 0


def test_unlabelled_texts_stay_if_they_have_letters(spark, docs, texts):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = in_wanted_language(spark, unlabelled, "")
    assert kept.columns == docs.columns
    lettered = [str(i) for i, t, *_ in texts if re.search("[a-z]", t or "", re.I)]
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(lettered)
    assert sorted(str(r.doc_id) for r in in_wanted_language(spark, docs, "").collect()) == sorted(lettered)


def test_texts_in_other_languages_go(spark):
    # Two made-up languages with letters of their own; every fifth text has no label.
    rows = [(i, prose(i, 80, "abcdefghij" if i % 2 else "ghijklmnop"), None if i % 5 == 0 else "ab" if i % 2 else "gh") for i in range(60)]
    rows += [(90, None, "ab"), (91, "", "ab"), (92, "12 !", "ab")]
    kept = in_wanted_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "", ("ab",))
    found = {r.doc_id: r.lang for r in kept.collect()}
    assert found == {i: "ab" for i in range(1, 60, 2)}


def test_license_notices_are_found_where_they_stand(spark, none):
    text = "Été – released under the MIT license. More words here."
    rows = [(1, text), (2, "Released a book under the bridge"), (3, None), (4, "")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license, r.coverage) for r in found] == [(1, "MIT", 1.0)]
    assert text.encode()[found[0].start : found[0].stop] == b"released under the MIT license"
    assert scan_licenses(none).count() == 0


def test_url_rules_match_brute_force(spark):
    hosts = ["a.com", "x.a.com", "X.A.com", "ba.com", "com", "b.org", "a.com:80", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/x", "/en", "?/en/", "/de/en/")] + [None, "a.com/en/", "://"]
    rules = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("x.a.com", "/en/", "allow"), ("org", "/de/", "block")]
    pages = spark.createDataFrame([*enumerate(urls), (1, urls[1]), (None, urls[2])], "page_id long, url string")
    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), ranges=5)

    def judge(page_id, url):
        found = re.match("[^/?#]*", rest := (url or "").partition("://")[2])[0]
        path = re.match("[^?#]*", rest[len(found) :])[0]
        host = found.lower()
        fits = [r for r in rules if ("." + host).endswith("." + r[0]) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        return page_id, host, path, best and best[0] + best[1], best[2] if best else "allow"

    want = [judge(*r) for r in pages.collect()]
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got.collect())


def test_top_matches_equal_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(8)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(9)] + [(400, None), (401, [1.0, None] * 4), (402, [float("nan")] * 8), (403, [1e30] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got = top_matches(table, table.where("vec_id % 50 = 0")).collect()
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and None not in v and all(map(math.isfinite, v))]
    want = []
    for i, q in whole:
        if i % 50 == 0:
            scores = sorted((-max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(q, v, strict=True)))), j) for j, v in whole if j != i)
            want += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_quality_measures_and_verdicts(docs, texts, none):
    rows = judge_quality(docs).collect()
    want = []
    for i, text, *_ in texts:
        words = WORD.findall(text or "")
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        seen = Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if seen[run] > 1 for j in range(5)}
        want.append((str(i), len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(covered)))
    assert sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_repeat_words) for r in rows) == sorted(want)
    assert all(r.kept for r in rows if r.doc_id in range(10, 40)) and not any(r.kept for r in rows if r.base_failed)
    assert judge_quality(none).count() == 0
