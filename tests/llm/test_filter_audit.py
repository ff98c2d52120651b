"""The audit of filter orders against running the filters one after another, on rows made up for the test."""

import re
from collections import Counter
from itertools import permutations

import pytest

from obsrelay.llm.filter_audit import FILTERS, audit_filters

DOCS = "doc_id long, text string, lang string, mask string, n long"
LABELS = "doc_id long, quality int, toxic int"
WORD = re.compile("[^\x20\x09-\x0d]+")


def rows():
    long = " ".join(f"word{i}" for i in range(250))
    texts = [long, long, long + " #", long.upper(), "a b", "a a a a a", "A A A A", "", None, " \n ", "5 % off", "ça va", long + "\x0b" + long]
    docs = [(i, text, ("en", "fr", None, "")[i % 4]) for i, text in enumerate(texts * 3)]
    # Rows without an id, a repeated row, and one id with two texts.
    docs += [(None, long, "en"), (None, long, "en"), (0, long, "en"), (3, "a b", "en")]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 30, 2)] + [(1, None, 1), (1, 1, None), (None, 1, 1), (99, 1, 1)]
    return docs, labels


def failures(docs):
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, text, _ in docs:
        text = text or ""
        words = WORD.findall(text)
        yield {
            name
            for name, fails in {
                "A": len(words) < 200,
                "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                "D": re.search(r"[#$%&*|]", text),
                "E": doc_id is not None and first[text] < doc_id,
            }.items()
            if fails
        }


def one_after_another(docs, labels):
    good = {i for i, quality, _ in labels if i is not None and quality == 1}
    toxic = {i for i, _, toxic in labels if i is not None and toxic == 1}
    counts, shapley = {}, Counter()
    failed = list(failures(docs))
    for order in map("".join, permutations(FILTERS)):
        left = set(range(len(docs)))
        for step, name in enumerate(order, 1):
            for part in {lang or "" for *_, lang in docs}:
                mine = {at for at, (*_, lang) in enumerate(docs) if (lang or "") == part}
                failing = {at for at in mine if name in failed[at]}
                removed = failing & left
                counts[part, order, step] = (
                    len(left & mine - failing),
                    len(removed),
                    len(failing - left),
                    sum(failed[at] == {name} for at in mine),
                    sum(docs[at][0] in good for at in removed),
                    sum(docs[at][0] in toxic for at in removed),
                )
                shapley[part, name] += len(removed)
            left = {at for at in left if name not in failed[at]}
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in counts.items()}


def test_every_order_equals_running_the_filters(spark):
    docs, labels = rows()
    got = audit_filters(spark.createDataFrame([(*d, "x", 7) for d in docs], DOCS).repartition(3), spark.createDataFrame(labels, LABELS))
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got.collect()}
    assert found == one_after_another(docs, labels)
    assert got.count() == len(found) == 3 * 600


@pytest.mark.parametrize("labelled", [True, False])
def test_empty_tables(spark, labelled):
    docs, labels = rows()
    none = spark.createDataFrame([], DOCS)
    if labelled:
        assert audit_filters(none, spark.createDataFrame(labels, LABELS)).count() == 0
    else:
        few = spark.createDataFrame([(1, "a b", "en", "x", 7)], DOCS)
        found = audit_filters(few, spark.createDataFrame([], LABELS)).where("removed = 1 and good_lost = 0")
        assert found.count() == 120
