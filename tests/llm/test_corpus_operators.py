"""Corpus operators against plain Python versions, on small made-up texts with odd rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from candleflow.llm import mixing
from candleflow.llm.decontaminate import leaked_items, without_leaks
from candleflow.llm.language import detect, fit
from candleflow.llm.line_dedup import repeated_lines, without_repeated_lines
from candleflow.llm.mixing import drawn, mixed
from candleflow.llm.near_duplicates import near_duplicates, one_of_each
from candleflow.llm.pii import personal_data, trusted_labels
from candleflow.llm.quality import keep_good, quality_report
from candleflow.llm.scoring import lm_scores
from candleflow.llm.tokens import Pieces, count_tokens, read_pieces
from candleflow.llm.warc import find, read_archives, write_archives

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, size string, key string"
WORD = re.compile("[^ \t-\r]+")


def docs(spark, texts, source=lambda i: f"s{i % 3}"):
    """A documents table with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", source(i), "r", "s", "k") for i, t in enumerate(texts)], SCHEMA)


def sentence(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def edited(rng, text, edits):
    w = text.split(" ")
    for _ in range(edits):
        w[rng.randrange(len(w))] = f"new{rng.randrange(10**6)}"
    return " ".join(w)


ODD = [None, "", " \t\n", "one", "one", "é ü ß", "\n\nword\n"]


def test_quality_measures_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = ODD + [sentence(rng, 30, 5), "a b c d e f g h i a b c d e f g h x", "same line\n" * 30, "the cat sat on the mat and " * 2 + sentence(rng, 60)]
    texts += ["#*$ " * 30, sentence(rng, 40) + "\n" + sentence(rng, 8) + "\n\n"]
    for r in quality_report(docs(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        w = WORD.findall(text)
        windows = defaultdict(list)
        for i in range(len(w) - 7):
            windows[tuple(w[i : i + 8])].append(i)
        repeated = {i + j for at in windows.values() if len(at) > 1 for i in at for j in range(8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
        assert not (r.base_failed and r.kept)
    kept = keep_good(docs(spark, texts))
    assert kept.columns == docs(spark, texts).columns


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or len(a) < 4 or len(b) < 4:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_line_dedup_matches_all_pairs(spark):
    rng = random.Random(2)
    base = [sentence(rng, n) for n in (8, 9, 10, 15, 16, 30, 3, 2, 4, 5, 6, 7)]
    pool = list(base)
    for line in base:
        w = line.split(" ")
        i = rng.randrange(len(w))
        pool += [edited(rng, line, 1), " ".join(w[:i] + w[i + 1 :]), " ".join(w[:i] + ["added"] + w[i:]), edited(rng, line, 2)]
        pool += [" ".join(w[1:]), " ".join(w[:-1]), " ".join(["added", *w]), " ".join([*w, "added"])]
    texts = ODD + ["\n".join(rng.choice([*pool, ""]) for _ in range(rng.randrange(1, 6))) for _ in range(90)]
    texts += ["Copyright 2019 Example Press", "Copyright 2021 Example Press\nAll rights reserved", "All rights waived"]
    seen, expected = [], {}
    for i, text in enumerate(texts):
        for no, line in enumerate((text or "").split("\n")):
            w = WORD.findall(line)
            if w and any(w == x or _near(w, x) for x in seen):
                expected.setdefault(i, set()).add(no)
            if w:
                seen.append(w)
    assert expected[len(texts) - 2] == {0}
    table = docs(spark, texts)
    found = {r.doc_id: set(r.dropped) for r in repeated_lines(table).collect()}
    assert found == expected
    rows = without_repeated_lines(table).select("row.*").collect()
    assert len(rows) == len(texts)
    for r in rows:
        lines = (texts[r.doc_id] or "").split("\n")
        assert (r.text or "") == "\n".join(x for no, x in enumerate(lines) if no not in expected.get(r.doc_id, ()))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    base = [sentence(rng, n) for n in (40, 60, 100, 300, 5, 4)]
    texts = ODD + base + [edited(rng, t, rng.randrange(0, 4)) for t in base for _ in range(8)]
    sets = []
    for t in texts:
        w = WORD.findall(t or "")
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1 if w else 0))})
    near = lambda a, b: a == b or bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    links = {i: {j for j in range(len(texts)) if j != i and near(sets[i], sets[j])} for i in range(len(texts))}
    group = {}
    for i in range(len(texts)):
        todo, seen = [i], {i}
        while todo:
            for j in links[todo.pop()] - seen:
                seen.add(j)
                todo.append(j)
        group[i] = min(seen)
    table = docs(spark, texts)
    found = near_duplicates(table).collect()
    assert {r.doc_id: r.class_id for r in found} == group
    assert {r.doc_id: r.n_links for r in found} == {i: len(x) for i, x in links.items()}
    kept = one_of_each(table.unionAll(table))
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_leaks_survive_exchanged_slots_only_if_consistent(spark):
    item = "If Tom buys 5 apples for 3 dollars and Tom sells 2 of these apples to his neighbour, how many apples does Tom keep at home?"
    other = item.replace("Tom", "Anna").replace("5", "17").replace("3 dollars", "9 euros").replace("2", "4")
    mixed_up = "If Anna buys 17 apples for 9 euros and Bob sells 4 of these apples to his neighbour, how many apples does Carl keep at home?"
    rng = random.Random(4)
    texts = ODD + [f"{sentence(rng, 20)} {t} {sentence(rng, 20)}" for t in (item, other, mixed_up)] + [sentence(rng, 200)]
    bench = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "unseen words in a short item")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.exact) for r in leaked_items(docs(spark, texts), bench).collect()}
    first = len(ODD)
    assert found == {(first, 7, True), (first + 1, 7, False)}
    assert without_leaks(docs(spark, texts), bench).count() == len(texts) - 2
    assert leaked_items(docs(spark, texts), bench.limit(0)).count() == 0


def test_leaks_survive_exchanged_number_words_and_measures(spark):
    apples = "a farmer packs three crates of ripe apples and then carries them slowly up the hill to the old village market"
    flour = "the baker pours 5kg of white flour into a wide bowl and stirs it for seven minutes before adding any warm milk to the soft dough"
    walk = "each twelve-year-old child walks a 3-mile path and pays €4 for lunch at the small wooden hut beside the lake"
    texts = [
        apples.replace("three", "five"),
        apples.replace("three", "12"),
        flour.replace("5kg", "7kg"),
        flour.replace("5kg", "750g").replace("seven", "twenty-five"),
        walk.replace("3-mile", "10-km").replace("€4", "€6.50"),
        apples.replace("farmer", "driver").replace("crates", "lorries").replace("hill", "road"),
    ]
    bench = spark.createDataFrame(list(enumerate([apples, flour, walk])), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.exact) for r in leaked_items(docs(spark, texts), bench).collect()}
    assert found == {(0, 0, False), (1, 0, False), (2, 1, False), (3, 1, False), (4, 2, False)}


def test_leaks_are_found_in_any_letter_case_and_nowhere_else(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abdeéioßtrsnlmü") for _ in range(rng.randrange(2, 9)))
    odd = lambda: rng.choice([word().capitalize(), str(rng.randrange(100)), "km"])
    items = [" ".join(odd() if rng.random() < 0.15 else word() for _ in range(rng.randrange(12, 60))) for _ in range(40)]
    items += ["3 5 8 13 21 34 55", "Anna Bob Carl Dora Emil Fritz"]
    forms = [str, str.lower, str.upper, str.title, lambda t: t.replace(" ", "\n  "), lambda t: f'"{t}."']
    texts, want = [], set()
    for i, item in enumerate(items):
        for form in forms:
            want.add((len(texts), i))
            texts.append(f"{' '.join(word() for _ in range(30))} {form(item)} {' '.join(word() for _ in range(30))}")
        w = item.split()
        texts += [" ".join(w[: len(w) // 2]), " ".join(rng.sample(w, len(w))) if i < 40 else "1 2 3 4 5 6 7 8 9"]
    texts.append(" ".join(str(rng.randrange(1000)) for _ in range(300_000)))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in leaked_items(docs(spark, texts), bench).collect()} == want


def test_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(5)
    texts = ODD + [sentence(rng, rng.randrange(5, 60)) for _ in range(400)]
    table = docs(spark, texts, source=lambda i: [None, "a", "b", "b", "b", "b"][i % 6])
    run = lambda t: drawn(t, (3.0, 1.0, 2.0), 1.5, keep=["doc_id", "source"]).collect()
    rows = run(table)
    size = {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    by_source, taken, target = Counter(), Counter(), {}
    for i, n in size.items():
        by_source[[None, "a", "b", "b", "b", "b"][i % 6]] += n
    for r in rows:
        target[r.row.source] = r.target
        assert (r["pass"] is None) == (r.shard is None)
        if r.shard is not None:
            taken[r.row.source] += r["size"]
    assert {r.row.doc_id for r in rows} == set(size)
    assert max(Counter(r.row.doc_id for r in rows).values()) <= 2
    total, free, goal = 1.5 * sum(by_source.values()), {"a": 3.0, "b": 1.0, None: 2.0}, {}
    while True:  # share, cap, and share again what is left
        level = (total - sum(goal.values())) / sum(free.values())
        over = [s for s in free if level * free[s] > 2 * by_source[s]]
        if not over:
            break
        for s in over:
            goal[s] = 2 * by_source[s]
            del free[s]
    goal |= {s: level * w for s, w in free.items()}
    for s in by_source:
        assert target[s] == pytest.approx(goal[s])
        assert abs(taken[s] - goal[s]) <= 60
    key = lambda rs: sorted((r.row.doc_id, r["pass"] or 0, r.shard is None) for r in rs)
    assert key(rows) == key(run(table.repartition(5)))
    assert mixed(table, (1.0,), 1.0).columns == table.columns
    assert mixed(table.limit(0), (1.0,), 1.0).count() == 0


@pytest.mark.parametrize("budget", [0.5, 1.5])
def test_mix_keeps_sources_of_few_long_documents(spark, monkeypatch, budget):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 10)
    rng = random.Random(9)
    table = docs(spark, [sentence(rng, 6) for _ in range(48)], source=lambda i: f"s{i % 24:02}")
    taken = Counter()
    for r in drawn(table, (1.0,), budget, keep=["source"]).collect():
        taken[r.row.source] += r["size"] if r.shard is not None else 0
    assert taken == {f"s{i:02}": 12 * budget for i in range(24)}


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(6)
    syllables = {"xx": "ka to mi ra su ne".split(), "yy": "bru gla sche wint dor fle".split(), "zz": "ça é où ñi lé ão".split()}
    text = lambda lang, n: " ".join("".join(rng.choice(syllables[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))
    train = spark.createDataFrame([(i, text(lang, 80), lang) for i in range(60) for lang in syllables] + [(0, None, "xx"), (1, "x", None)], "doc_id bigint, text string, lang string")
    filters = fit(train)
    tests = [(i, text(lang, 25), lang) for i in range(30) for lang in syllables] + [(0, None, "und"), (1, "12 --", "und"), (2, "", "und")]
    table = spark.createDataFrame(tests, "doc_id bigint, text string, lang string")
    found = table.select("lang", detect(table["text"], filters, spark).alias("d")).select("lang", "d.*", F.col("d.lang").alias("p")).collect()
    assert all(r[0] == r.p and 0 <= r.score <= 1 for r in found)
    nothing = fit(train.limit(0))
    assert {r[0] for r in table.select(detect(table["text"], nothing, spark)["lang"]).collect()} == {"und"}


def _segment(word, scores, unknown):
    best = {0: (0.0, 0)}
    for end in range(1, len(word) + 1):
        options = [(best[i][0] + scores[word[i:end]], best[i][1] + 1) for i in range(end) if word[i:end] in scores]
        if word[end - 1] not in scores:
            options.append((best[end - 1][0] + unknown, best[end - 1][1] + len(word[end - 1].encode())))
        best[end] = max(options, key=lambda x: x[0])
    return best[len(word)][1]


def test_token_counts_match_a_plain_segmentation():
    rng = random.Random(7)
    letters = "abcdé▁"
    scores = {c: -rng.uniform(5, 9) for c in letters if c != "d"}
    scores |= {"".join(rng.choice(letters[:-1]) for _ in range(rng.randrange(2, 6))): -rng.uniform(2, 12) for _ in range(200)}
    scores |= {"▁" + w: s - 0.123 for w, s in list(scores.items())[:40] if "▁" not in w}
    pieces = Pieces({p.encode(): s for p, s in scores.items()})
    texts = [" ".join("".join(rng.choice("abcdéß") for _ in range(rng.randrange(1, 14))) for _ in range(rng.randrange(0, 30))) for _ in range(60)]
    texts += ["", " \n", "a" * 3000]
    expected = [sum(_segment("▁" + w, scores, min(scores.values()) - 10) for w in WORD.findall(t)) for t in texts]
    assert count_tokens([t.encode() for t in texts], pieces).tolist() == expected
    assert count_tokens([b"The cats"], read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))).tolist() == [2]


def test_language_model_scores_match_plain_counts(spark):
    rng = random.Random(8)
    texts = ODD + [sentence(rng, rng.randrange(1, 40), 12) for _ in range(40)]
    ws = [WORD.findall(t or "") for t in texts]
    pairs = [list(zip(w, w[1:])) for w in ws]
    one, two = Counter(x for w in ws for x in w), Counter(x for p in pairs for x in p)
    for r in lm_scores(docs(spark, texts)).collect():
        w, own, own_pairs = ws[r.doc_id], Counter(ws[r.doc_id]), Counter(pairs[r.doc_id])
        assert r.n_words == len(w)
        if not w:
            assert r.log_score is None
            continue
        score = 0.0
        for i, x in enumerate(w):
            seen = two[w[i - 1], x] - own_pairs[w[i - 1], x] if i else 0
            score += math.log(seen / (one[w[i - 1]] - own[w[i - 1]]) if seen else 0.4 * max(one[x] - own[x], 0.5) / sum(one.values()))
        assert r.log_score == pytest.approx(score)


def test_archives_round_trip(spark):
    big = "<p>é</p>" * 400
    pages = [(1, "https://b.example.com/x?a=1", big), (2, "http://a.example.com/ü", "small"), (3, "http://a.example.com/z", big), (4, None, None)]
    pages += [(5, "http://a.example.com/z", "small"), (None, "http://n.example.com/", big), (6, "not a url", "")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, digest string")
    directory = write_archives(table)
    rows = {r.page_id: r for r in read_archives(directory).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        r = rows[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if html == big and page_id != 3 else ("response", None))
    found = find(spark, directory, "http://a.example.com/z")
    assert sorted(p for _, p in found) == sorted([big.encode(), b"small"])
    assert find(spark, directory, "http://nowhere.example.com/") == []
    assert read_archives(write_archives(table.limit(0))).count() == 0


def test_personal_data_rules_and_unseen_identifiers(spark):
    # All addresses and numbers are made up for the test.
    texts = ODD + [f"contact: user{i}@mail.example.com and so on" for i in range(5)]
    texts += ["contact: QX-774-19b today", "version: QX-774-19b today", "a@b.c_d@e.f 1.2.3.4.5.6.7.8 300.1.1.1 x 4111 1111 1111 1111 +1 (555) 010-9999 x"]
    texts += ["1" * 30000, "a" * 30000 + "@", "+1" + "-" * 20000]
    rows = {r.doc_id: r for r in personal_data(docs(spark, texts)).collect()}
    unseen, plain, many = len(ODD) + 5, len(ODD) + 6, len(ODD) + 7
    spans = lambda i, kind="rules": [(s.kind, texts[i][s.start : s.end]) for s in rows[i][kind]]
    assert spans(unseen, "found") == [("found", "QX-774-19b")]
    assert spans(plain, "found") == []
    assert spans(many) == [
        ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    assert all(not rows[i].rules for i in [*range(len(ODD)), *range(many + 1, len(texts))])


def test_labels_are_not_evidence_for_themselves(spark):
    # All values are made up for the test.
    rows = [("from", f"user{i}@example.com", True) for i in range(3)] + [("from", f"2020-01-{i:02}", False) for i in range(10, 21)]
    rows += [("contact", f"user{i}@example.com", True) for i in range(6)] + [("contact", f"QX-{i}", False) for i in range(4)]
    rows += [("member", f"user{i}@example.com", True) for i in range(3)] + [("member", f"QX-{i}", False) for i in range(4)]
    labelled = spark.createDataFrame(rows, "label string, value string, known boolean")
    assert {r.label for r in trusted_labels(labelled).collect()} == {"contact", "member"}
