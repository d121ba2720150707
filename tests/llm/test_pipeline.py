from collections import Counter

import pytest

import corpus_pipeline
from rowtide.storage.parquet import write_parquet
from tests.llm.corpus import documents, passed_through, records, read_sample_table

# Fake credential used only for testing.
SECRET = "0123456789abcdef0123456789abcdef"


def staged(spark, docs_df, data_dir, output_dir):
    """Run the pipeline stages in order and return each stage's output rows."""
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        output_df = write_parquet(
            stage(spark, docs_df, data_dir), f"{output_dir}/{name}"
        )
        assert output_df.dtypes[:4] == docs_df.dtypes[:4]
        outputs.append(records(docs_df := output_df))
    return outputs


def test_every_stage_takes_effect(spark, sample_dir, tmp_path):
    texts_by_id = {
        doc["doc_id"]: doc["text"] for doc in read_sample_table(sample_dir, "documents")
    }
    high_quality = [
        texts_by_id[label["doc_id"]]
        for label in read_sample_table(sample_dir, "labels")
        if label["quality"] == 1
    ]
    new_texts = [
        " ".join(reversed(text.split(" ")))
        for text in dict.fromkeys(high_quality)
        if len(text) > 2000 and "=" not in text
    ]
    injected = {
        -1: new_texts[0],
        -2: "!! ".join(new_texts[1].upper().split()),
        -3: new_texts[2] + " Postscript.",
        -4: new_texts[2],
        -5: f"{new_texts[3]} {read_sample_table(sample_dir, 'benchmark')[0]['text']}",
        -6: f"{new_texts[4]} token={SECRET}",
    }
    edge_cases = [(None, new_texts[5], None), (-7, None), (-8, ""), (-1, new_texts[0])]
    outputs = staged(
        spark,
        documents(spark, [*texts_by_id.items(), *injected.items(), *edge_cases]),
        sample_dir,
        tmp_path,
    )

    remaining_ids = [
        sorted(row["doc_id"] for row in rows if row["doc_id"] in injected)
        for rows in outputs
    ]
    assert remaining_ids[:4] == [
        [-6, -5, -4, -3, -1, -1],
        [-6, -5, -4, -1],
        [-6, -4, -1],
        [-6, -4, -1],
    ]
    redacted = {row["doc_id"]: row for row in outputs[3]}
    assert (
        redacted[-1]["text"] == new_texts[0]
        and redacted[-6]["text"] == f"{new_texts[4]} token=[SECRET]"
    )
    assert redacted[-6]["n_chars"] == len(redacted[-6]["text"])
    assert Counter(row["doc_id"] for row in outputs[4])[None] == 3
    assert all(map(passed_through, outputs))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, sample_dir, name, stage):
    labels = {
        label["doc_id"]: label["quality"]
        for label in read_sample_table(sample_dir, "labels")
    }
    labeled_rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_table(sample_dir, "documents")
        if doc["doc_id"] in labels
    ]
    words = [
        word
        for doc_id, text in labeled_rows
        if labels[doc_id] and "=" not in text
        for word in text.split(" ")
    ]
    long_text = " ".join(reversed(words))
    text = " ".join(reversed(words[:200]))
    edge_cases = [
        (-1, None, None),
        (-2, "", None),
        (None, long_text, None),
        (-3, text, None),
        (-3, text, None),
    ]
    docs_df = documents(
        spark,
        [*edge_cases, *labeled_rows] if name == "quality_classifier" else edge_cases,
    )
    rows = records(
        stage(
            spark,
            docs_df.selectExpr("*", "1 AS contaminated", "1 AS quality_score"),
            sample_dir,
        )
    )

    counts = Counter((row["doc_id"], row["text"]) for row in rows)
    assert (counts[None, long_text], counts[-3, text]) == (
        1,
        1 if name == "jaccard_join" else 2,
    )
    assert counts[-1, None] == counts[-2, ""]
    assert name == "quality_classifier" or counts[-1, None] == (name != "source_mixing")
    assert passed_through(rows) and all(
        row["contaminated"] == row["quality_score"] == 1 for row in rows
    )


def test_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{sample_dir}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.count() == 0 and result_df.columns[-2:] == ["epoch", "position"]
