"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from sitewright.llm import near_duplicates
from sitewright.llm.near_duplicates import document_components, link_components
from sitewright.llm.tables import read_table
from tests.conftest import sf_dir


def plain(texts):
    sets = {}
    for number, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[number] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {number: number for number in texts}

    def find(number):
        while root[number] != number:
            number = root[number]
        return number

    where = {}
    for number, own in sets.items():
        for shingle in own:
            where.setdefault(shingle, []).append(number)
    for a, b in {(a, b) for held in where.values() for i, a in enumerate(held) for b in held[i + 1:]}:
        both = len(sets[a] & sets[b])
        if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {(n, len(sets[n]), find(n), find(n) == n) for n in texts}


def rows(df):
    return {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_documents(spark):
    texts = {r.doc_id: r.text for r in read_table(spark, sf_dir("0.01"), "documents").collect()}
    assert rows(document_components(spark, sf_dir("0.01"))) == plain(texts)


def test_odd_texts(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("alpha beta gamma delta eps zeta eta theta iota kappa".split()) + str(rng.randrange(60))
    shared = [word() for _ in range(40)]
    base = [word() for _ in range(60)]
    texts = [None, "", " \n", "one", "ONE", "a b c d", "a b c d e", "a b c d e", "É x", "é x", " ".join(base) * 300]
    for _ in range(60):  # near copies, some of them chained
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(60)] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(shared + [word() for _ in range(rng.randrange(5, 40))]) for _ in range(60)]
    texts = dict(enumerate(texts, 5))
    docs = spark.createDataFrame([(n, t, 1) for n, t in texts.items()], "doc_id long, text string, value int")
    assert rows(link_components(docs)) == plain(texts)
    assert link_components(docs.limit(0)).count() == 0


def test_many_edited_copies_without_their_original(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 50, raising=False)  # lists of several blocks
    rng = random.Random(4)
    base = [f"word{rng.randrange(10_000)}" for _ in range(150)]
    texts = {}
    for number in range(160):  # copies edited in the same four places are similar enough, others are not
        copy = list(base)
        for place in range(10 + number % 4 * 7, 150, 36):
            copy[place] = f"edit{rng.randrange(10**9)}"
        texts[number] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = plain(texts)
    assert {component for _, _, component, _ in expected} == {0, 1, 2, 3}
    assert rows(link_components(docs)) == expected
