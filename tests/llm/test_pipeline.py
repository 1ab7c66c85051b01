import corpus_pipeline
from equicat.llm.mixing import WORD
from equicat.session import stage


def test_stages_keep_their_promises(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = {}
    for name, step in corpus_pipeline.STAGES:
        docs = stage(step(spark, docs, sf001), "stage-of-test")
        kept[name] = docs
    toxic = {r["doc_id"] for r in spark.read.parquet(f"{sf001}/labels.parquet").where("toxic = 1").collect()}
    clean = {r["doc_id"] for r in kept["toxicity"].collect()}
    assert len(toxic & clean) <= 0.5 * len(toxic)  # the table has few labels to learn from
    assert len(clean) >= 880
    assert kept["near duplicates"].count() < len(clean)
    assert kept["secrets"].count() == kept["near duplicates"].count()
    assert kept["secrets"].where("text rlike 'token = .[0-9a-f]{40}'").count() == 0
    words = [kept[n].selectExpr(f"sum(regexp_count(text, r'{WORD}'))").first()[0] for n in ("secrets", "mix")]
    assert abs(words[1] / words[0] - 1) < 0.02
    assert kept["tokens"].count() == kept["mix"].count()
    assert kept["tokens"].where("n_tokens * 4 <> octet_length(ids)").count() == 0
    for name in list(kept)[:-1]:
        assert kept[name].columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_null_and_repeated_ids_count_row_by_row(spark):
    texts = [(None, "one two three"), (None, "four five six"), (7, "seven eight nine"), (7, "seven eight nine"), (7, "ten eleven twelve")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars int")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in mixed.collect()) == sorted((i or 0, t) for i, t in texts)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted({(i or 0, t) for i, t in texts})


def test_clashing_columns(spark):
    docs = stage(spark.createDataFrame([(1, "one two", "en", "web", 7, 5, "f")], "doc_id long, text string, lang string, source string, n_chars int, row_no int, file string"), "clashing")
    for step in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources):
        assert [tuple(r) for r in step(spark, docs, "").collect()] == [(1, "one two", "en", "web", 7, 5, "f")]
    assert corpus_pipeline.mix_sources(spark, docs.where("false"), "").count() == 0


def test_texts_of_a_small_mix_are_joined_like_those_of_a_large_one(spark, capsys):
    docs = spark.createDataFrame([(1, "one two", "en", "web", 7)], "doc_id long, text string, lang string, source string, n_chars int")
    corpus_pipeline.mix_sources(spark, docs, "").explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
