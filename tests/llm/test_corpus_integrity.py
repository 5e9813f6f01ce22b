"""Token alignment, table manifests and repeated windows against plain re-statements.

All texts are invented for the tests.
"""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import alignment, merkle, windows
from fleetlens.llm.ordering import with_running_total

SCHEMA = "doc_id long, text string, lang string, place string"
ODD_TEXTS = [None, "", " \n\t ", "one", "É ß İ 日本 <|endoftext|> </s> \\", "a▁b", "word " * 3000, "a" * 30000]


def docs_of(spark, texts, schema=SCHEMA):
    """Rows with a column whose name the operators use themselves; the last row is repeated."""
    rows = [(i, text, [None, "en", "é", ""][i % 4], "own") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[-1:], (None, "no id", None, None)], schema)


def digest(text):
    return sha256(text.encode()).hexdigest()


# --- token alignment


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000])
def test_pieces_of_a_merge_find_all_common_values(size):
    rng = random.Random(size)
    for _ in range(200):
        a, b = (np.array(sorted(rng.sample(range(60), rng.randint(0, 40))), np.int64) for _ in range(2))
        in_a, in_b = alignment.common_ends(a, b, size)
        assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
        at_a, at_b = alignment.merge_path(a, b, size)
        assert (np.diff(at_a + at_b)[:-1] == size).all()


def test_alignment_matches_the_libraries(spark, files):
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    bytewise = tokenizers.Tokenizer.from_file(files[0])
    bytewise.encode_special_tokens = True
    pieces, pair = sentencepiece.SentencePieceProcessor(model_file=files[1]), alignment.TokenPair(*files)
    rng = random.Random(1)
    parts = ["the ", "token", "isation", " ", "\n", "é", "日本", "12", "  ", "ing ", "<s>", "Ω", "\x00"]
    docs = docs_of(spark, [*ODD_TEXTS, *("".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300))])
    found = docs.select("doc_id", "text", alignment.align(spark, "text", *files).alias("found")).select("doc_id", "text", "found.*").cache()
    counts = alignment.link_counts(found)
    expected, links_of = Counter(), {}
    for row in found.collect():
        text = " " + (row.text or "")
        a = bytewise.encode(text, add_special_tokens=False).ids if row.text else []
        b = pieces.encode(row.text) if row.text and "▁" not in row.text else []
        ends_a, ends_b = (np.cumsum([len(s[i]) for i in ids]).tolist() for ids, s in ((a, pair.spelled_a), (b, pair.spelled_b)))
        both = sorted(set(ends_a) & set(ends_b))
        groups, start = [], 0
        for end in both:
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= end) for ids, ends in ((a, ends_a), (b, ends_b))))
            start = end
        links = [(a[ends_a.index(end)], b[ends_b.index(end)]) for end in both]
        assert (row.n_a, row.n_b, row.groups) == ((len(a), len(b), ";".join(groups)) if both else (0, 0, ""))
        assert [divmod(int(pair.links[i]), len(pair.spelled_b)) for i in row.links] == links
        expected.update(links)
        links_of[row.doc_id, row.text] = links
    most = defaultdict(int)
    for (_, b), count in expected.items():
        most[b] = max(most[b], count)
    for row in found.select("doc_id", "text", alignment.link_strength("links", counts, *files).alias("s")).collect():
        links = links_of[row.doc_id, row.text]
        assert (row.s.n_best, row.s.count_sum) == (sum(expected[x] == most[x[1]] for x in links), sum(expected[x] for x in links))


def test_very_long_runs_of_blanks_are_encoded(files):
    n_a, n_b, groups, links = alignment._Aligner(*files).align(b" " * 1_200_000 + b"x")
    assert n_a > 0 and n_b > 0 and len(links) == groups.count("|")


# --- running totals and manifests


def test_running_totals_span_all_tasks(spark):
    rng = random.Random(2)
    rows = [(str(rng.randint(0, 2)), rng.randint(0, 30), rng.randint(1, 9)) for _ in range(2000)]
    found = with_running_total(spark.createDataFrame(rows, "part string, key long, weight long").repartition(7), order=["key"], weight=F.col("weight"), within=["part"])
    for part in "012":
        mine, total = sorted((r.key, r.before, r.weight) for r in found.where(F.col("part") == part).collect()), 0
        for _, before, weight in mine:
            assert before == total
            total += weight
        assert total == sum(w for p, _, w in rows if p == part)


def plain_tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


@pytest.mark.parametrize("count", [1, 8, 9, 600])
def test_manifest_matches_a_plain_tree(spark, count, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK", 64)
    docs = docs_of(spark, [f"text {i}" for i in range(count)]).repartition(5)
    leaf = merkle.row_digest("doc_id", "text")
    found = merkle.manifest(docs, part="lang", order="doc_id", leaf=leaf, keep=["doc_id", "lang", "place"]).collect()
    assert len(found) == count + 2
    parts = defaultdict(list)
    for row in sorted(found, key=lambda r: (r.row.doc_id is not None, r.row.doc_id)):
        written = "-" if row.row.doc_id is None else f"{len(str(row.row.doc_id))}:{row.row.doc_id}"
        text = "no id" if row.row.doc_id is None else f"text {row.row.doc_id}"
        assert row.leaf == digest(f"{written}{len(text)}:{text}")
        parts[row.row.lang].append(row.leaf)
    order = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = {lang: plain_tree(parts[lang])[-1][0] for lang in order}
    root = plain_tree(list(subroots.values()))[-1][0]
    for row in found:
        node = row.leaf
        for beside in row.proof:
            node = digest(beside.left + node + beside.right)
        assert (row.subroot, row.root, node) == (subroots[row.row.lang], root, root)


def test_proofs_of_a_few_rows_and_changed_rows(spark):
    rows = spark.createDataFrame([("t", i, digest(str(i))) for i in range(700)], "tree string, order long, leaf string")
    leaves = merkle._plant(rows, ["order"])
    nodes = merkle._grow(leaves)
    root = nodes.where("width = 1").first().digest
    some = merkle.prove(leaves.where("order % 97 = 3"), nodes)
    folded = some.select(merkle.fold("leaf").alias("right"), merkle.fold(F.sha2("leaf", 256)).alias("wrong")).collect()
    assert len(folded) == 8 and all(r.right == root != r.wrong for r in folded)


# --- repeated windows


def plain_cut(texts, window):
    """Texts in order of their ids, and the words that windows seen earlier cover."""
    seen, out = set(), {}
    for doc_id, text in texts:
        words, gone = (text or "").encode().split(), set()
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            if key in seen:
                gone.update(range(at, at + window))
            seen.add(key)
        out[doc_id] = len(words), len(gone), " ".join(w.decode() for i, w in enumerate(words) if i not in gone)
    return out


@pytest.mark.parametrize("window, run", [(20, 10), (5, 3), (3, 3), (2, 1)])
def test_repeated_windows_match_a_scan(spark, window, run):
    rng = random.Random(window)
    shared = [" ".join(rng.choices("abcdefgh", k=rng.randint(window - 1, 60))) for _ in range(6)]
    texts = [" ".join(rng.choice([rng.choice(shared), rng.choice("xyzXYZ"), "é ü"]) for _ in range(rng.randint(0, 12))) for _ in range(150)]
    texts += [*ODD_TEXTS, texts[7], texts[7], "b a " * 40]
    docs = docs_of(spark, texts).repartition(3)
    found = windows.remove_repeats(docs, window=window, run=run).collect()
    expected = plain_cut([*enumerate(texts), (None, "no id")], window)
    assert len(found) == len(texts) + 2
    for row in found:
        assert (row.n_words, sum(s.end - s.start for s in row.removed), row.text) == expected[row.doc_id]
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:]))


def test_empty_tables(spark, files):
    none = docs_of(spark, ["x"]).limit(0)
    assert windows.remove_repeats(none).count() == 0
    assert merkle.manifest(none, part="lang", order="doc_id", leaf=merkle.row_digest("text"), keep=["doc_id"]).count() == 0
    found = none.select(alignment.align(spark, "text", *files)["links"].alias("links"))
    assert found.select(alignment.link_strength("links", alignment.link_counts(found), *files)).count() == 0
