"""The corpus pipeline, stage by stage and as a whole, on odd and empty tables."""

import corpus_pipeline as pipeline
import pytest
from pyspark.sql import functions as F

#: Names that operators give to columns of their own.
CLASHING = ["kept", "clean_text", "spans", "copies", "size", "target", "component_id", "n_words", "ids", "form"]


def prose(k, words=60):
    """Made-up prose that shares no shingles with that of other numbers."""
    return " ".join(f"w{k}x{j}" for j in range(words)) + "."


@pytest.fixture
def docs(spark, odd_docs):
    near = prose(1).split()
    near[-1] = "changed."
    rows = [(10, prose(1)), (11, " ".join(near)), (12, prose(2)), (12, prose(3)), (None, prose(4)), (None, prose(5)), (13, prose(5)), (14, prose(6)), (14, prose(6))]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({
        "lang": F.lit("en"), "source": F.lit("s"), "n_chars": F.length("text").cast("long")})
    table = table.unionByName(odd_docs.select("doc_id", "text", "lang", "source", "n_chars"))
    return table.withColumns({name: F.concat(F.lit(f"{name} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))) for name in CLASHING})


def stage(name):
    return dict(pipeline.STAGES)[name]


def test_near_duplicates_go_and_others_stay(spark, docs):
    good = docs.where("text LIKE 'w%.' OR text LIKE '%changed.'")
    kept = stage("near_dedup")(spark, good, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [(10, prose(1)), (12, prose(2)), (12, prose(3)), (0, prose(4)), (13, prose(5)), (14, prose(6))])


def test_stages_keep_columns_of_the_documents(spark, docs):
    for name, run in pipeline.STAGES[:-1]:
        out = run(spark, docs, "")
        assert out.dtypes == docs.dtypes, name
        wrong = F.lit(False)
        for column in CLASHING:
            wrong |= F.col(column) != F.concat(F.lit(f"{column} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none")))
        assert out.where(wrong | (F.length("text") != F.col("n_chars"))).count() == 0, name
        assert run(spark, docs.limit(0), "").collect() == [], name


def test_whole_pipeline(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    tokens = pipeline.run(spark, f"{tmp_path}/some").collect()
    # the one source may take each document up to 1.5 times; those without enough words are gone
    assert {r.doc_id for r in tokens} <= {10, 12, 13, 14, None} and 6 <= len(tokens) <= 12
    assert all(r.n_tokens == len(r.ids) > 60 for r in tokens)
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert pipeline.run(spark, f"{tmp_path}/none").collect() == []
