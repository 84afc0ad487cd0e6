import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hearthmart.runtime.workspace import stage
from tests.llm.corpus import CLASHING_COLUMNS, clashing_columns_preserved, generate_text

BENCHMARK_ITEM = generate_text(1, 25)
PASSAGE = "\n".join(generate_text(100 + line, 6) for line in range(30))
ESSAY = generate_text(2, 4000)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    """Write a corpus of 60 labelled documents, every fourth with a synthetic insult, plus a test case per stage."""
    texts = {
        n: f"{generate_text(500 + n, 20)}{' zyxwump' * (n % 4 == 0)}" for n in range(60)
    }
    labels = pa.table(
        {"doc_id": list(texts), "toxic": [int(n % 4 == 0) for n in texts]}
    )
    texts |= {
        70: PASSAGE,
        71: PASSAGE,
        72: f"{generate_text(3, 50)}\n{PASSAGE}",
        80: ESSAY,
        81: f"{ESSAY} more",
    }
    texts |= {
        90: f"{generate_text(4, 100_000)} {BENCHMARK_ITEM}",
        95: None,
        96: "",
        None: generate_text(5, 20),
    }
    rows = [
        {
            "doc_id": n,
            "text": text,
            "lang": text and "en",
            "source": f"s{n % 3}" if n else None,
        }
        | {"n_chars": len(text or "")}
        | {
            name: name
            for name in (*CLASHING_COLUMNS, "n_removed_lines", "toxicity", "leaks")
        }
        for n, text in texts.items()
    ]
    tables = {"documents": pa.Table.from_pylist(rows + rows[1:2]), "labels": labels}
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, table in (
        tables | {"benchmark": pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]})}
    ).items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_the_expected_documents(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for (_, transform), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(range(0, 60, 4)), {71}, {81, 96}, {90}]
    ):
        output_docs = stage(transform(spark, docs, corpus_dir)).rows
        rows = output_docs.collect()
        assert output_docs.dtypes == docs.dtypes and clashing_columns_preserved(rows)
        assert {row.doc_id for row in docs.select("doc_id").collect()} - {
            row.doc_id for row in rows
        } == dropped_ids
        assert all(row.n_chars == len(row.text or "") for row in rows)
        docs = output_docs
    assert len(rows) == len({row.doc_id for row in rows})
    assert next(row.n_chars for row in rows if row.doc_id == 72) < len(PASSAGE)
    mixed = corpus_pipeline.mix_sources(spark, docs, corpus_dir).collect()
    token_budget = sum(len((row.text or "").split()) for row in rows)
    assert sum(row.n_tokens for row in mixed) == pytest.approx(token_budget, abs=2)
    assert clashing_columns_preserved(mixed)


def test_empty_input_returns_empty_output(spark, corpus_dir):
    empty_docs = stage(
        spark.read.parquet(f"{corpus_dir}/documents.parquet").filter("doc_id < 0")
    ).rows
    for _, transform in corpus_pipeline.STAGES:
        assert transform(spark, empty_docs, corpus_dir).collect() == []


def test_sample_corpus_is_deduplicated_and_decontaminated(spark, sample_dir):
    mixed = corpus_pipeline.run(spark, sample_dir).collect()
    items = [
        row.text
        for row in spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    ]
    first_epoch_texts = [row.text for row in mixed if row.epoch == 0]
    assert len(set(first_epoch_texts)) == len(first_epoch_texts) > 400
    assert not any(item in text for text in first_epoch_texts for item in items)
