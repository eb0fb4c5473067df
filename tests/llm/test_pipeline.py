import hashlib

from pyspark.sql.functions import length

import corpus_pipeline
from rankloom.llm.support import store
from rankloom.tasks import create_local_df
from tests.llm.support import documents, generate_text, with_conflicting_columns


def write_tables(spark, data_dir, rows, labels):
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    with_conflicting_columns(docs, "kept rate spans row").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = generate_text(999, 60)
    texts = {
        i: generate_text(i, 100, "sch" if i % 5 == 0 else "ka") for i in range(100)
    }
    texts |= {i: generate_text(i, 100).replace(" ", "$$ ") for i in range(100, 120)}
    texts |= {
        120: None,
        121: "",
        122: texts[1],
        123: texts[2] + " ka",
        124: generate_text(124, 20_000),
    }
    texts |= {
        i: f"{generate_text(i, 100)}{separator}{passage}"
        for i, separator in ((125, ","), (126, "."))
    }
    rows = [
        (i, text, "sch" if i % 5 == 0 else "ka", f"s{i % 2}")
        for i, text in texts.items()
    ]
    rows += [rows[3], (None, generate_text(500, 100), None, None)]
    write_tables(spark, tmp_path, rows, [(i, int(i < 100)) for i in range(50, 112)])

    stage_dfs = [spark.read.parquet(f"{tmp_path}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], str(tmp_path)), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    filtered, deduplicated, trimmed, resampled, tokenized = (
        df.collect() for df in stage_dfs[1:]
    )

    assert {row.doc_id for row in filtered} == {*range(100), *range(122, 127), None}
    assert sorted(row.doc_id for row in deduplicated) == [*range(100), 124, 125, 126]
    texts[126] = texts[126].removesuffix(passage)
    assert len(trimmed) == len(deduplicated)
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(row.text)) for row in trimmed
    )
    assert sum(row.lang == "sch" for row in resampled) > 1.5 * sum(
        row.lang == "sch" for row in trimmed
    )
    assert sorted((row.doc_id, row.decoded_sha256) for row in tokenized) == sorted(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in resampled
    )


def test_pipeline_succeeds_when_all_documents_are_filtered_out(spark, tmp_path):
    write_tables(spark, tmp_path, [(1, None), (None, "")], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
