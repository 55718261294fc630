"""Identifiers learned from the words around them. All personal data here is made up for the test."""

import random

from candleflow.llm.pii import personal_data


def found_values(spark, texts):
    rows = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    return {(r.doc_id, texts[r.doc_id][s.start : s.end]) for r in rows for s in r.found}


def test_words_around_seeds_reveal_unseen_identifiers(spark):
    rng = random.Random(1)
    word = lambda: f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}"
    prose = lambda n=12: " ".join(word() for _ in range(n))
    texts, want = [], set()
    for i in range(8):
        texts.append(f"{prose()} please write to anna{i}@example.com before noon, {prose()}")
        texts.append(f"{prose()} as agreed +44 20 7946 09{i}0 belongs to our client. {prose()}")
        texts.append(f"{prose()} sales in the 2020-01-0{i + 1} of the year {prose()} in the end of the day {prose()}")
    for text, value in ((f"{prose()} or write to\n KX-4471-Z if {prose()}", "KX-4471-Z"), (f"é ü {prose()} so QQ77-0123, belongs to nobody", "QQ77-0123"), (f"{prose()} and 88-XY-901 belongs to them", "88-XY-901")):
        want.add((len(texts), value))
        texts.append(text)
    texts += [None, "", "in the 123456 of the", "write to", "123456", "write to " + "x" * 200 + "9", "7-7-7-7 " * 50_000]
    assert found_values(spark, texts) == want


def test_common_words_mark_nothing(spark):
    texts = [f"we met in the anna{i}@example.com list" for i in range(5)] + ["what stands in the text is plain"] * 20 + ["we met in the 2020-01-17 list"]
    assert found_values(spark, [t.replace("we met", f"u{i} v{i}").replace(" list", f" q{i} r{i}") for i, t in enumerate(texts)]) == set()
