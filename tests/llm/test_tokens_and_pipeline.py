"""Token counts beside the tokenizer's own, and the corpus pipeline, stage by stage, on made-up and on given documents."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from candleflow.llm import decontaminate, language, line_dedup, mixing, near_duplicates, pii, quality, scoring, tokens

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, key string"


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_token_counts_are_close_to_the_tokenizer(spark, sf001, model):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) between 1 and 20000").limit(300)
    rows = docs.select("text", tokens.token_count(spark, docs["text"], model).alias("n")).collect()
    own = sentencepiece.SentencePieceProcessor(model_file=model)
    true = sum(len(own.encode(r.text)) for r in rows)
    assert abs(sum(r.n for r in rows) - true) < 0.01 * true


def prose(rng, n=60):
    return " ".join(rng.choice("the of and to in".split()) if rng.random() < 0.3 else f"w{rng.randrange(3000)}" for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or ""), "r", "k") for i, t in enumerate(texts)], SCHEMA)


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_stages_on_planted_documents(spark, scratch):
    rng = random.Random(5)
    clean = [prose(rng) for _ in range(12)]
    item = prose(rng, 40)
    texts = clean + [None, "", "too short", "same words again " * 30, clean[0], clean[1].replace(" the ", " a ", 1), f"{prose(rng)}\n{item}", f"{clean[2]}\n{prose(rng)}"]
    spark.createDataFrame([(1, item.upper())], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = table(spark, texts), {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, scratch)
        kept[name] = ids(out)
        if name != "source mix":
            assert out.columns == docs.columns
    assert kept["quality rules"] == [*range(12), 16, 17, 18, 19]
    assert kept["line dedup"] == [i for i in range(len(texts)) if i not in (16, 17)]
    lines = {r.doc_id: r.text for r in corpus_pipeline.line_dedup(spark, docs, scratch).collect()}
    assert lines[19] == texts[19].split("\n")[1] and lines[0] == texts[0]
    assert kept["near duplicates"] == [i for i in range(len(texts)) if i not in (13, 16, 17)]
    assert kept["benchmark decontamination"] == [i for i in range(len(texts)) if i != 18]
    assert set(kept["source mix"]) <= set(range(len(texts)))


def test_the_whole_pipeline(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf001)
    assert set(docs.columns) <= set(out.columns) and 0 < out.select("doc_id").distinct().count() < docs.count()
    assert out.join(docs, "doc_id", "left_anti").count() == 0


def test_operators_on_an_empty_table_and_on_repeated_rows(spark, sf001, model):
    bench = spark.createDataFrame([(1, "an item of the benchmark")], "item_id bigint, text string")
    operators = {
        "language": lambda d: d.select("doc_id", language.detect(d["text"], language.fit(d), spark).alias("x")),
        "mix": lambda d: mixing.drawn(d, (3.0, 1.0), 1.5, keep=["doc_id"]),
        "personal data": pii.personal_data,
        "tokens": lambda d: d.select("doc_id", tokens.token_count(spark, d["text"], model).alias("x")),
        "near duplicates": near_duplicates.near_duplicates,
        "one of each": near_duplicates.one_of_each,
        "lines": lambda d: line_dedup.without_repeated_lines(d).select("row.doc_id", "row.text", "n_dropped"),
        "scores": scoring.lm_scores,
        "leaks": lambda d: decontaminate.leaked_items(d, bench),
        "quality": quality.quality_report,
    }
    rng = random.Random(6)
    once = table(spark, [prose(rng), f"{prose(rng)} an item of the benchmark", None, ""])
    twice = once.unionAll(once)
    for name, operator in operators.items():
        assert operator(once.limit(0)).collect() == [], name
        if name in ("mix", "one of each"):
            continue
        found = {}
        for r in operator(twice).collect():
            found.setdefault(r.doc_id, []).append(tuple(round(x, 9) if isinstance(x, float) else x for x in r))
        assert all(len(rows) == 2 and len({str(x) for x in rows}) == 1 for rows in found.values()), name
    assert ids(near_duplicates.one_of_each(twice)) == [0, 1, 2]
    assert mixing.drawn(twice, (3.0, 1.0), 1.5, keep=["doc_id"]).where(F.col("shard").isNotNull()).count() > 0
