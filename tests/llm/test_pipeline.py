"""Which documents each stage of the corpus pipeline keeps, on made-up documents."""

import random

import corpus_pipeline
from cadastra.llm import packing
from cadastra.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _corpus():
    """Clean texts of random words, hostile ones with made-up slurs, an exact copy, a near copy and texts without words."""
    draw = random.Random(5)
    clean = {i: " ".join(f"w{draw.randrange(2000)}" for _ in range(60)) for i in range(300)}
    toxic = {i: " ".join(f"w{draw.randrange(2000)}" for _ in range(30)) + " grubble snarfing vermits" for i in range(300, 420)}
    copies = {420: clean[0].replace(" ", "\n"), 421: clean[1] + " more"}
    return clean, toxic, copies, {422: None, 423: ""}


def test_every_stage_keeps_what_it_should(spark, tmp_path):
    clean, toxic, copies, empty = _corpus()
    texts = clean | toxic | copies | empty
    tables = str(tmp_path)
    spark.createDataFrame([(i, t, "en", ("web", "books", None)[i % 3], len(t or "")) for i, t in texts.items()], SCHEMA).write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in texts], "doc_id long, toxic int").write.parquet(f"{tables}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, tables).write.parquet(path)
        before, docs = docs.columns, spark.read.parquet(path)
        kept[name] = {x.doc_id for x in docs.select("doc_id").collect()}
        assert name == "packing" or docs.columns == before

    assert kept["toxicity"] == set(texts) - set(toxic)
    exact = kept["exact duplicates"]
    assert len(exact & {0, 420}) == 1 and len(exact & set(empty)) == 1 and exact | {0, 420} | set(empty) == kept["toxicity"]
    near = kept["near duplicates"]
    assert len(near & {1, 421}) == 1 and near | {1, 421} == exact
    assert kept["source mix"] == kept["packing"] == near
    for part in docs.selectExpr("_metadata.file_name AS file", "length", "sequence_id", "_metadata.row_index AS row").toPandas().sort_values("row").groupby("file"):
        order = list(zip(part[1]["length"], part[1]["sequence_id"]))
        assert order == sorted(order)


def test_buckets_hold_one_length_each(spark, tmp_path, odd_documents, tokenizer):
    packed = packing.pack(odd_documents.filter("doc_id IS NOT NULL"), tokenizer)
    packing.write_buckets(packed, str(tmp_path / "buckets"))
    stored = spark.read.parquet(str(tmp_path / "buckets"))
    assert stored.filter("cast(bucket AS bigint) <> length OR size(ids) <> length").isEmpty()
    assert stored.drop("bucket").exceptAll(packed).isEmpty() and stored.count() == packed.count()
