"""Corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

import hashlib
import itertools
import os
import random
import re
from datetime import datetime

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import language_model
from tessera.llm import near_duplicates as near_module
from tessera.llm.decontamination import benchmark_leaks
from tessera.llm.language_model import score_documents
from tessera.llm.line_spread import remove_spread_lines
from tessera.llm.near_duplicates import linked_sets, near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.quality_rules import judge_documents
from tessera.llm.repeated_bytes import remove_repeated_bytes
from tessera.llm.repeated_passages import remove_repeated_passages
from tessera.llm.suffix_array import suffix_array
from tessera.llm.url_lists import judge_captures
from tessera.llm.web_archive import read_archive, write_archive

DOCS = "doc_id long, text string, lang string, source string, n_chars long, spans int, kind int, x int, component long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts(count, seed=3):
    """Texts over few words, with copies, near copies and shared passages."""
    draw = random.Random(seed)
    words = ["alpha", "Beta", "gamma,", "delta", "épsilon", "zeta.", "eta", "12", "theta", "iota"]
    passage = " ".join(draw.choices(words, k=70))
    texts = []
    for i in range(count):
        text = " ".join(draw.choices(words, k=draw.choice([0, 3, 40, 120])))
        if i % 3 == 1:
            text = f"{text} {passage}\n{text}"
        if i % 5 == 4:
            text = texts[draw.randrange(i)]
        if i % 7 == 6:
            text = re.sub("delta", "omega", texts[draw.randrange(i)], count=1)
        texts.append(text)
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*_texts(50), None, "", " \t\n", "x" * 30000, "word " * 9000]
    return spark.createDataFrame([(i, t, "en", f"s{i % 4}", len(t or ""), 1, 2, 3, 4) for i, t in enumerate(texts)], DOCS).repartition(3).cache()


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_suffix_array_sorts_suffixes():
    draw = np.random.default_rng(0)
    for _ in range(300):
        text = np.append(draw.integers(1, draw.choice([2, 3, 600]), draw.integers(0, 400)), 0)
        plain = text.tolist()
        assert suffix_array(text, int(text.max()) + 1).tolist() == sorted(range(len(plain)), key=lambda i: plain[i:])


@pytest.mark.parametrize("crowd", [200_000, 1])
def test_repeated_bytes_match_brute_force(docs, crowd):
    seen, expected = set(), {}
    for row in sorted(docs.select("doc_id", "text").collect()):
        data = (row.text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected[row.doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(docs, crowd=crowd).collect()}
    assert got == expected


@pytest.mark.parametrize("crowd", [200_000, 1])
def test_repeated_passages_match_brute_force(docs, crowd):
    seen, expected = {}, {}
    for row in sorted(docs.select("doc_id", "text").collect()):
        words = _words(row.text)
        gone = [False] * len(words)
        for i in range(len(words) - 49):
            if seen.setdefault(tuple(words[i : i + 50]), row.doc_id) < row.doc_id:
                gone[i : i + 50] = [True] * 50
        expected[row.doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(docs, crowd=crowd).collect()}
    assert got == expected


@pytest.mark.parametrize("block", [50_000, 3])
def test_near_duplicates_match_brute_force(docs, block):
    sets = {}
    for row in docs.select("doc_id", "text").collect():
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        sets[row.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
                if linked and component[a] > component[b]:
                    component[a], changed = component[b], True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, block=block).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in sets}


def test_chain_of_near_copies_is_one_component_in_any_order():
    # Neighbours share 9 of 11 numbers, all others fewer than 80 %.
    chain = [np.arange(i, i + 10, dtype=np.uint64) for i in range(5)]
    for order in itertools.permutations(chain):
        assert len(set(linked_sets(np.concatenate(order), np.arange(6) * 10, 80).tolist())) == 1


def test_blocks_of_near_copies_are_bounded_by_their_length(spark, monkeypatch):
    held = spark.sparkContext.accumulator(0)
    search = near_module._search

    def counted(*settings):
        def count(batches):
            for batch in batches:
                held.add(batch.num_rows)
                yield batch

        return lambda batches: search(*settings)(count(batches))

    monkeypatch.setattr(near_module, "_search", counted)
    words = [f"w{i}" for i in range(1000)]
    rows = [(i, " ".join([*words, f"end{i}"])) for i in range(8)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), block=2000).collect()
    assert {r.component_id for r in got} == {0} and held.value > len(rows)


def test_packing_is_whole_and_gapless(docs):
    pieces = pack_documents(docs, TOKENIZER).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    found, windows = {}, {}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(piece.tokens, "<u4").tolist()
        assert len(ids) == piece.length and piece.start == len(found.setdefault(piece.doc_id, []))
        found[piece.doc_id] += ids
        windows.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for row in docs.collect():
        assert found[row.doc_id] == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
    for parts in windows.values():
        ends = [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts) + 1)]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048


def test_reworded_benchmark_item_is_found(spark):
    item = "A train leaves Boston at 40 miles per hour and Anna boards it after 3 hours of waiting near Boston harbour"
    changed = item.replace("Boston", "Leeds").replace("40 miles", "65 km").replace("Anna", "Peter")
    torn = item.replace("near Boston", "near Leeds")  # one name can't be two
    rows = [(1, f"Some words before. {item} and after"), (2, changed), (3, torn), (4, "A train leaves quite another station today"), (5, None), (None, "")]
    leaks = benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.reworded) for r in leaks.collect()} == {(1, 7, False), (2, 7, True)}


def test_benchmark_item_is_found_in_other_units(spark):
    item = "The parcel of 3 pounds travels 40 miles along the river before the driver rests beside an empty barn"
    others = [("kilograms", "kilometers"), ("kg", "km"), ("kilos", "metres"), ("lbs", "kilometres")]
    rows = [(i, item.replace("pounds", weight).replace("miles", length)) for i, (weight, length) in enumerate(others)]
    leaks = benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {(r.doc_id, r.reworded) for r in leaks.collect()} == {(i, True) for i in range(len(others))}


def test_benchmark_item_is_found_with_words_more_or_less(spark):
    item = "A farmer in Leeds sells apples at the weekly market and then walks home along the old canal with Anna before the evening train to London brings their cousins for a long summer visit"
    longer, shorter = item.replace("old canal", "old and muddy canal"), item.replace("old canal", "canal")
    renamed = item.replace("with Anna before", "with Mary Jane Smith before").replace("Leeds", "York")
    rows = [(1, f"Before it. {item}"), (2, f"Before it. {longer}"), (3, f"Before it. {shorter}"), (4, f"Before it. {renamed}"), (5, " ".join(item.split()[:14]))]
    leaks = benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {(r.doc_id, r.first_word, r.reworded) for r in leaks.collect()} == {(1, 2, False), (2, 2, True), (3, 2, True), (4, 2, True)}


def test_different_values_of_a_benchmark_item_may_coincide(spark):
    item = "Anna buys 3 apples and 4 pears and walks one mile to school and then two more miles to the old market"
    changed = item.replace("3 apples", "5 apples").replace("4 pears", "5 pears").replace("miles", "km").replace("mile", "km")
    leaks = benchmark_leaks(spark.createDataFrame([(1, changed)], "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [(r.doc_id, r.reworded) for r in leaks.collect()] == [(1, True)]


def test_leaks_are_grouped_without_whole_documents(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    leaks = benchmark_leaks(docs, spark.createDataFrame([(7, "one two three")], "item_id long, text string"))
    plan = leaks._jdf.queryExecution().executedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate(" in line and "collect_set(" in line]
    assert grouped and not any("words#" in line for line in grouped)


def test_spread_lines_stay_once(spark):
    rows = [(i, f"Follow us everywhere\nown line {i}\n", f"site{i}") for i in range(12)] + [(20 + i, "Only here\n", "site1") for i in range(30)]
    rows += [(90, None, None), (None, "Follow us everywhere", "z")]
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[0] == ("Follow us everywhere\nown line 0\n", 0)
    assert all(got[i] == (f"own line {i}\n", 1) for i in range(1, 12))
    assert got[25] == ("Only here\n", 0) and got[90] == (None, 0) and got[None] == ("Follow us everywhere", 0)


def test_spread_lines_match_brute_force(spark):
    draw = random.Random(12)
    common = [f"common line {i}" for i in range(12)]
    often = lambda: draw.choice(common[: draw.choice([3, 12])])
    line = lambda: draw.choice([often(), f"  {often()}\t", f"own {draw.random()}", "", " "])
    rows = [(draw.randrange(90), "\n".join(line() for _ in range(draw.randint(0, 6))), draw.choice([None, *(f"s{k}" for k in range(draw.choice([4, 14])))]), 1, 2, 3) for _ in range(130)]
    rows += [rows[5], rows[5], (None, common[0], "s1", 1, 2, 3), (7, None, "s1", 1, 2, 3)]
    places, sites = {}, {}
    for doc_id, text, site, *_ in rows:
        for n, words in enumerate((text or "").split("\n") if doc_id is not None else []):
            if words.strip():
                places.setdefault(words.strip(), set()).add((doc_id, n))
                sites.setdefault(words.strip(), set()).add(site or "")
    spread = {x for x in sites if len(sites[x]) >= 10}
    assert 0 < len(spread) < len(sites)
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, `__doc` long, `drop` long, n_removed_lines long")
    got = remove_spread_lines(frame).collect()
    assert len(got) == len(rows) and got[0].asDict().keys() == set(frame.columns)
    kept = {x: [] for x in spread}
    for r in got:
        source = [t for i, t, s, *_ in rows if (i, s) == (r.doc_id, r.source)]
        left = (r.text or "").split("\n")
        for x in spread if r.doc_id is not None else []:
            kept[x] += [(r.doc_id, r.text)] * sum(w.strip() == x for w in left)
        others = [w for w in left if w.strip() not in spread]
        was = [(t or "").split("\n") for t in source]
        assert any(others == [w for w in t if w.strip() not in spread] and len(t) - r.n_removed_lines == len(left) for t in was) or not r.text or r.doc_id is None
        assert (r["__doc"], r["drop"]) == (1, 2)
    for x, where in kept.items():  # each line stays once, in a row of its first document
        assert len(set(where)) == 1 and where[0][0] == min(places[x])[0]


def test_texts_of_one_id_lose_only_their_own_lines(spark):
    rows = [(i, f"Subscribe now\nown {i}", f"s{i}") for i in range(12)] + [(5, "keep me 1\nkeep me 2", "s1")]
    got = {r.text for r in remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("doc_id = 5").collect()}
    assert got == {"own 5", "keep me 1\nkeep me 2"}


def test_quality_rules_reject_outliers(spark):
    draw = random.Random(1)
    plain = lambda: " ".join("".join(draw.choices("abcdefgh", k=draw.randint(3, 8))) for _ in range(draw.randint(80, 200)))
    rows = [(i, plain(), "en", "a") for i in range(300)] + [(900, " ".join(w + "#$%" for w in plain().split()), "en", "a"), (901, "too short", "en", "a"), (902, "again and " * 60, None, None)]
    got = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(got[i].kept for i in range(300))
    assert not got[900].kept and not got[900].base_failed and got[901].base_failed and got[902].base_failed
    assert (got[902].n_words, got[902].word_chars, got[902].n_repeat_words) == (120, 480, 120)


def test_small_sources_are_judged_by_their_language_or_the_table(spark):
    draw = random.Random(2)
    plain = lambda: " ".join("".join(draw.choices("abcdefgh", k=draw.randint(3, 8))) for _ in range(draw.randint(80, 200)))
    marked = lambda: " ".join(w + "#$%" for w in plain().split())
    places = [("en", f"small{i % 30}") for i in range(240)] + [("de", None), (None, "a"), (None, None)] * 3
    rows = [(i, plain(), *place) for i, place in enumerate(places)] + [(900, marked(), "en", "small3"), (901, marked(), "de", None), (902, marked(), None, "new")]
    got = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(got) == len(rows) and {i for i, r in got.items() if not r.kept} == {900, 901, 902}
    few = judge_documents(spark.createDataFrame(rows[:9] + rows[-3:-2], "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in few if not r.kept} == {900}


def test_captures_follow_the_list_of_their_time(spark):
    day = lambda m, d: datetime(2024, m, d)
    entries = [("bad.example", "spam", day(1, 10), True), ("bad.example", "spam", day(3, 1), False), ("b.bad.example", "ads", day(2, 1), True), (None, "x", day(1, 1), True)]
    captures = [(1, "http://www.bad.example/x", day(1, 9)), (2, "http://WWW.bad.example:80/x", day(2, 20)), (3, "https://a.bad.example", day(3, 1)), (4, "//b.bad.example/?q", day(12, 1)), (5, None, day(2, 2)), (6, "http://notbad.example", day(2, 2)), (7, "http://bad.example", None)]
    got = judge_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), spark.createDataFrame(entries, "domain string, category string, dated timestamp, listed boolean"))
    assert {r.page_id: r.domain for r in got.collect()} == {1: None, 2: "bad.example", 3: None, 4: "b.bad.example", 5: None, 6: None, 7: None}


def test_archive_gives_back_every_payload(spark):
    long = "<p>ü</p>" * 20
    pages = [(5, "http://a/", long), (3, "http://b/", long), (4, "http://c/", "short"), (6, "http://d/", "short"), (7, None, None), (None, "http://e/", "nameless" * 20)]
    folder = write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r.page_id: r for r in read_archive(spark, folder).collect()}
    assert {i: bytes(r.payload).decode() for i, r in got.items()} == {i: h or "" for i, _, h in pages}
    assert (got[5].record_type, got[5].refers_to) == ("revisit", 3) and got[6].record_type == got[3].record_type == "response"
    assert got[None].record_type == "response" and "WARC-Target-URI: http://e/\r\n" in got[None].headers
    assert all(r.payload_digest == hashlib.sha256(bytes(r.payload)).hexdigest() for r in got.values())
    assert spark.read.parquet(f"{folder}/payloads").count() == 4


def test_archive_of_repeated_pages_has_a_record_for_each_row(spark):
    one, other, nameless = "<p>one</p>" * 20, "<p>other</p>" * 20, "<p>nameless</p>" * 20
    pages = [(1, "http://a/", one), (1, "http://a/", one), (1, "http://a/", other), (2, "http://b/", other), (None, None, nameless), (None, None, nameless)]
    folder = write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = [(r.page_id, bytes(r.payload).decode()) for r in read_archive(spark, folder).collect()]
    assert sorted(got, key=str) == sorted([(i, html) for i, _, html in pages], key=str)
    assert spark.read.parquet(f"{folder}/payloads").count() == 3


def test_tables_without_rows_give_none(spark):
    none = lambda kind: spark.createDataFrame([], kind)
    pages, texts, items = none("page_id long, url string, html string"), none("doc_id long, text string"), none("item_id long, text string")
    assert read_archive(spark, write_archive(pages)).count() == 0
    assert benchmark_leaks(texts, items).count() == 0
    entries = none("domain string, category string, dated timestamp, listed boolean")
    assert judge_captures(none("page_id long, url string, fetched_at timestamp"), entries).count() == 0
    one = spark.createDataFrame([(1, "http://a.example", datetime(2024, 1, 1))], "page_id long, url string, fetched_at timestamp")
    assert [r.blocked for r in judge_captures(one, entries).collect()] == [False]


@pytest.mark.parametrize("empty", [True, False])
def test_pipeline_keeps_clean_documents_once(spark, tmp_path, empty):
    draw = random.Random(11)
    plain = lambda: " ".join("".join(draw.choices("abcdefgh", k=draw.randint(3, 8))) for _ in range(draw.randint(80, 200)))
    item = "A train leaves Boston at 40 miles per hour and Anna boards it after 3 hours of waiting near Boston harbour"
    clean = {i: plain() for i in range(120)}
    texts = [*clean.items(), (500, clean[0] + " tail"), (501, clean[1]), (502, f"{plain()} {item.replace('40', '65')} {plain()}"), (503, "too short"), (504, None), (505, "")]
    rows = [] if empty else [(i, t, "en", f"site{i % 2}", len(t or ""), i) for i, t in texts]
    kind = "doc_id long, text string, lang string, source string, n_chars long, site long"
    spark.createDataFrame(rows, kind).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "start").collect()
    assert len(set(pieces)) == len(pieces)
    assert {p.doc_id for p in pieces} == (set() if empty else set(clean))


def test_pipeline_stages_with_odd_rows(spark, tmp_path):
    draw = random.Random(4)
    plain = lambda: " ".join("".join(draw.choices("abcdefgh", k=draw.randint(3, 8))) for _ in range(draw.randint(80, 200)))
    nameless, twice, other = plain(), plain(), plain()
    item = "A train leaves Boston at 40 miles per hour and Anna boards it after 3 hours of waiting near Boston harbour"
    leak = f"{plain()} {item} {plain()}"
    texts = [(i, plain()) for i in range(120)] + [(7, other), (None, nameless), (None, "too short"), (None, nameless + " end"), (None, leak), (500, twice), (500, twice)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), 0) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long, __text long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {name: stage(spark, docs, str(tmp_path)).select("doc_id", "text", "__text").collect() for name, stage in corpus_pipeline.STAGES[:-1]}
    assert all(r.doc_id is not None and r["__text"] == 0 for rows in left.values() for r in rows)
    kept = {name: [r.text for r in rows] for name, rows in left.items()}
    assert "too short" not in kept["quality rules"] and nameless in kept["quality rules"]
    assert len(kept["line dedup"]) == len(texts)
    once = kept["near duplicates"]
    assert once.count(twice) == 1 and (nameless in once) != (nameless + " end" in once) and other in once
    assert leak not in kept["benchmark decontamination"] and len(kept["benchmark decontamination"]) == len(texts) - 1


def test_model_beats_counts_on_held_out_texts(spark):
    draw = random.Random(5)
    tongues = [[f"{a}{i}" for i in range(40)] for a in "abcd"]
    rows = [(i, " ".join(draw.choices(tongues[i % 4], k=60))) for i in range(600)] + [(None, None)]
    got = score_documents(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").collect()
    assert got and sum(r.score for r in got) > 0.9 * sum(r.base_score for r in got)


def test_count_scores_leave_a_share_for_unknown_words(spark):
    rows = [(1, "a b a"), (2, "b c"), (3, "a unknown")]
    got = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string"), held_out="doc_id = 3").collect()}
    # Seven training tokens, of which four are distinct: a, b, c and the end.
    assert got[3].base_score == pytest.approx(np.log10(3 / 12) + np.log10(1 / 12) + np.log10(3 / 12))


def test_model_learns_from_all_training_documents(spark, monkeypatch):
    trained = []
    train = language_model.train
    monkeypatch.setattr(language_model, "train", lambda numbers, *rest: trained.append(numbers) or train(numbers, *rest))
    rows = spark.range(0, 2000, 1, 4).selectExpr("id doc_id", "repeat(concat('word', id % 50, ' other', id % 7, ' '), 500) text")
    got = score_documents(rows).agg({"train_tokens": "max"}).first()[0]
    assert got > 1_700_000 and sum(len(r.words) // 4 for r in trained[0].collect()) == got


@pytest.mark.parametrize("empty", [True, False])
def test_odd_and_empty_tables(spark, docs, empty):
    rows = docs.where("doc_id < 0") if empty else docs.limit(5).union(docs.limit(5)).union(docs.limit(2).selectExpr("null", "text", "null", "null", "null", "spans", "kind", "x", "component"))
    count = rows.count()
    for operator in (remove_repeated_bytes, remove_repeated_passages, near_duplicates, judge_documents, remove_spread_lines, score_documents):
        assert operator(rows).count() == count, operator.__name__
    assert pack_documents(rows, TOKENIZER).count() >= count
