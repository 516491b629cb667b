"""Fill-in-the-middle examples, ranked search and chat transcripts. All texts and chat turns are made up for the tests."""

import hashlib
import math
import random
import re

import numpy as np
import pytest

from tessera.llm import jobs, ranked_search
from tessera.llm.fill_in_middle import SkipList, fill_in_middle, restored, unit_widths
from tessera.llm.ranked_search import rank_documents
from tessera.llm.reply_trees import best_paths, chain, format_replies, read_replies, read_transcript, transcript


def test_skip_list_counts_code_points_before_any_unit():
    draw = np.random.default_rng(4)
    for size in (0, 1, 15, 16, 17, 300, 5000):
        chars = draw.integers(1, 9, size).astype(np.int32)
        units = SkipList(chars)
        for rank in {0, size, size // 2, size // 3, max(size - 1, 0)}:
            assert units.code_points_before(rank) == chars[:rank].sum()


def test_examples_follow_the_hash_and_give_the_text_back(spark):
    texts = [f"näive text {i} 𝄞 with\r\nlines" * (i % 7) for i in range(300)] + [None, "", "has <S> in it", "ends with <", "<P", "x" * 40000]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(None, "no id", "extra"), (7, texts[7], "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    got = fill_in_middle(docs).withColumn("back", restored()).collect()
    assert len(got) == len(rows)
    for r in got:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        h = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(h[k : k + 8], 16) for k in (0, 8, 16, 24))
        low, high = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
        p, m, s = text[:low], text[low:high], text[high:]
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            expected = ("plain", None, None, text)
        elif h4 % 100 < 20:
            expected = ("spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}")
        else:
            expected = ("psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) == (len(text), *expected, text)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_examples_can_be_cut_between_words(spark):
    text = "  one two\nthree  four"
    assert unit_widths(text, re.compile(r"\S+")).tolist() == [2, 4, 4, 7, 4]
    for r in fill_in_middle(spark.createDataFrame([(i, text) for i in range(60)], "doc_id long, text string"), plain_percent=0, unit=r"\S+").collect():
        assert r.n == 5 and {r.prefix_chars, r.prefix_chars + r.middle_chars} <= {0, 2, 6, 10, 17, 21}


def _ranking(docs, items, top):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    read = [(i, terms(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(w) for _, w in read), sum(len(w) for _, w in read)
    holds = lambda t: sum(t in w for _, w in read)
    found = []
    for item, text in items:
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holds(t) + 1))) for t in set(terms(text))}
        scores = []
        for doc_id, words in read:
            m = 10 + (90 * len(words) * n_docs) // max(n_terms, 1)
            score = sum(w * ((10**9 * words.count(t)) // (1000 * words.count(t) + 8 * m)) for t, w in weight.items())
            scores += [(-score, doc_id)] if score else []
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return found


@pytest.mark.parametrize(("segment", "items_at_once", "owners"), [(8192, 1000, 4), (7, 3, 1), (20, 1000, 9)])
def test_search_matches_brute_force(spark, monkeypatch, segment, items_at_once, owners):
    monkeypatch.setattr(ranked_search, "SEGMENT_DOCS", segment)
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", items_at_once)
    monkeypatch.setattr(ranked_search, "blocks", lambda b, **k: (x.slice(i, 5) for x in b for i in range(0, x.num_rows, 5)))
    draw = random.Random(8)
    words = ["the", "The", "of", "Ähre", "ähre", "x1", "日本", *(f"w{i}" for i in range(60))]
    text = lambda k: "".join(draw.choice(words[: draw.choice([4, len(words)])]) + draw.choice([" ", ", ", "\n", "_", "--"]) for _ in range(k))
    docs = [(i, text(draw.choice([0, 1, 5, 40, 300]))) for i in range(120)]
    docs += [(200 + i, docs[i % 3 + 9][1]) for i in range(15)] + [(300, None), (301, " .,_"), (302, "the " * 5000)]
    items = [(i, text(12)) for i in range(7)] + [(7, None), (8, "absent words"), (9, docs[9][1]), (10, "the")]
    frames = spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string")
    got = rank_documents(*frames, owners=owners).collect()
    assert sorted(map(tuple, got)) == sorted(_ranking(docs, items, 10))


def test_search_of_odd_tables(spark):
    kinds = "doc_id long, text string, item_id long", "item_id long, text string, rank int"
    docs = spark.createDataFrame([(1, "apple pie", 5), (1, "apple pie", 5), (None, "apple pie", 5), (2, "pear", None)], kinds[0])
    items = spark.createDataFrame([(1, "apple", 0), (1, "apple", 0), (None, "pear", 0)], kinds[1])
    assert sorted((r.item_id or 0, r["rank"], r.doc_id) for r in rank_documents(docs, items).collect()) == [(0, 1, 2), (1, 1, 1), (1, 2, 1), (1, 3, None)]
    none = docs.where("false"), items.where("false")
    assert rank_documents(none[0], items).count() == rank_documents(docs, none[1]).count() == rank_documents(*none).count() == 0


TREE = "tree_id long, message_id long, parent_id long, score double, role string, text string"


def test_transcripts_hold_any_text():
    marks = ["<|im_end|>\n", "<|im_start|>", "<", "|", "\\", "<\\|", "~1", "\n", "é", "assistant"]
    draw = random.Random(2)
    for _ in range(400):
        turns = [{"role": draw.choice(["user", "assistant", "".join(draw.choices(marks, k=3))]), "text": "".join(draw.choices(marks, k=draw.randint(0, 6)))} for _ in range(draw.randint(0, 4))]
        formatted, spans = transcript(turns)
        assert read_transcript(formatted) == turns and len(spans) == sum(t["role"] == "assistant" for t in turns)


def test_best_paths_match_a_walk_through_every_tree(spark):
    draw = random.Random(6)
    rows, paths = [], {}
    for tree in range(12):
        size = draw.choice([1, 2, 9, 40])
        up = {n: draw.randrange(max(0, n - draw.choice([1, 6])), n) if n else None for n in range(size)}
        score = {n: draw.randrange(8) / 4 for n in up}
        rows += [(tree, n, up[n], score[n], "user", f"{tree} {n}") for n in up]
        for leaf in set(up) - set(up.values()):
            way, n = [], leaf
            while n is not None:
                way.append(n)
                n = up[n]
            paths.setdefault(tree, []).append((-sum(score[n] for n in way) / len(way), leaf, way))
    got = {}
    for r in best_paths(spark.createDataFrame(rows, TREE), branches=3).collect():
        got.setdefault((r.tree_id, r["rank"], r.leaf_id), {})[r.back] = r.message_id
    assert got == {(t, k, leaf): dict(enumerate(way)) for t, ways in paths.items() for k, (_, leaf, way) in enumerate(sorted(ways)[:3], 1)}


def test_replies_with_odd_rows(spark):
    rows = [
        (1, 1, None, 0.0, "user", "Hi"), (1, 2, 1, 5.0, "assistant", "Hello <|im_end|>"), (1, 3, 1, 9.0, None, None),  # the better answer
        (2, 1, 77, 0.0, "assistant", "parent is missing"), (2, 1, 77, 0.0, "assistant", "parent is missing"),
        (3, 1, 2, 0.0, "user", "in"), (3, 2, 1, 0.0, "user", "a circle"), (3, 3, 1, 0.0, "user", "and on it"),
        (None, None, None, None, "user", "nothing known"),
    ]
    got = {r.tree_id: (r.leaf_id, [tuple(t) for t in r.turns], r.learned) for r in read_replies(format_replies(spark.createDataFrame(rows, TREE))).collect()}
    assert got == {
        1: (3, [("user", "Hi"), ("", "")], ""),
        2: (1, [("assistant", "parent is missing")] * 2, "parent is missing" * 2),
        None: (None, [("user", "nothing known")], ""),
    }
    both = format_replies(spark.createDataFrame(rows[:3], TREE), branches=2).collect()
    assert sorted((r["rank"], r.leaf_id) for r in both) == [(1, 3), (2, 2)]
    assert format_replies(spark.createDataFrame([], TREE)).count() == 0


def test_plain_conversations_keep_all_turns_in_order(spark):
    draw = random.Random(9)
    rows = [(c, t, ("user", "assistant")[t % 2], f"{c} says {t} <|im_end|>") for c in range(30) for t in range(draw.choice([1, 2, 5, 70]))]
    rows += [(500, None, None, None), (501, 0, "user", "twice"), (501, 0, "user", "twice")]
    draw.shuffle(rows)
    got = {r.conv_id: r for r in jobs.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        turns = sorted((t or 0, role or "", text or "") for c, t, role, text in rows if c == conv)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{role}\n{text}\n" for _, role, text in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned)) and r.formatted_chars > r.loss_chars
    messages, _ = chain(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert messages.count() == 0
