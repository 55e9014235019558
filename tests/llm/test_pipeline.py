"""End-to-end pipeline tests on a small corpus with synthetic spam, duplicates and contamination."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from jobloom.llm.mixing import MixConfig
from jobloom.llm.queries import TOKENIZER
from jobloom.sources.storage import checkpoint, materialize
from tests.llm.plain_mixing import reference_mix
from tests.llm.support import (
    make_dataframe,
    require_tokenizer,
    make_edge_case_documents,
    prose,
    write_tables,
)
from tests.support.plans import settings
from tests.support.tables import assert_rows

BENCHMARK_ITEM = prose("item", 25)
CLEAN_DOCS = [(n, prose(n, 200), "abc"[n % 3]) for n in range(100, 190)]
SPAM_DOCS = [
    (n, "$$$ ".join(prose(n, 200).upper().split()), "a") for n in range(200, 240)
]
DUPLICATE_DOCS = [
    (n, CLEAN_DOCS[0][1].replace(" ", "\n", n % 3), "b") for n in range(300, 320)
]
CONTAMINATED_DOC = (400, f"{prose(400, 100)} {BENCHMARK_ITEM} {prose(401, 100)}", "c")


def test_each_stage_transforms_rows_and_intermediate_stages_preserve_schema(
    spark, tmp_path
):
    labels = [(row[0], 1) for row in CLEAN_DOCS] + [(row[0], 0) for row in SPAM_DOCS]
    data_dir = write_tables(tmp_path, labels=labels, benchmark=[(1, BENCHMARK_ITEM)])
    docs_df = make_dataframe(
        spark,
        [
            *CLEAN_DOCS,
            *SPAM_DOCS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            *make_edge_case_documents(),
        ],
    )
    stage_dfs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize(stage(spark, stage_dfs[-1] if stage_dfs else docs_df, data_dir))
        )
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])

    id_counts = [
        Counter(row.doc_id for row in df.select("doc_id").collect()) for df in stage_dfs
    ]
    retained_ids = [{n for n in counts if n in range(100, 500)} for counts in id_counts]
    clean_ids = {row[0] for row in CLEAN_DOCS}
    assert retained_ids[:3] == [
        clean_ids | {row[0] for row in DUPLICATE_DOCS} | {400},
        clean_ids | {400},
        clean_ids,
    ]
    assert (id_counts[0][7], id_counts[1][7]) == (2, 1)
    assert max(id_counts[3][n] for n in clean_ids) == 3 and id_counts[4] == id_counts[3]


def test_run_stores_clean_documents_in_reference_mix_order(spark, tmp_path):
    labels = [(row[0], 1) for row in CLEAN_DOCS] + [(row[0], 0) for row in SPAM_DOCS]
    documents = [*CLEAN_DOCS, *SPAM_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC]
    data_dir = write_tables(
        tmp_path, documents=documents, labels=labels, benchmark=[(1, BENCHMARK_ITEM)]
    )
    tokenizer = Tokenizer.from_file(require_tokenizer(TOKENIZER))
    text_by_id = {n: t for n, t, _ in CLEAN_DOCS}
    expected, start = [], 0
    for _, doc_id in reference_mix(CLEAN_DOCS, MixConfig()):
        token_ids = [
            *tokenizer.encode(text_by_id[doc_id], add_special_tokens=False).ids,
            2,
        ]
        expected.append(
            (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        start += len(token_ids)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows(corpus_pipeline.run(spark, data_dir), expected)


def test_mix_and_encode_handle_unfiltered_edge_case_rows(spark):
    rows = make_edge_case_documents()
    mixed_df = corpus_pipeline.mix(spark, make_dataframe(spark, rows), "unused")
    assert [row.doc_id for row in mixed_df.collect()] == [
        n for _, n in reference_mix(rows, MixConfig())
    ]
    docs_df = checkpoint(make_dataframe(spark, rows))
    encoded_df = corpus_pipeline.encode(spark, docs_df, "unused").orderBy("start")
    assert [row.doc_id for row in encoded_df.collect()] == [
        row.doc_id for row in docs_df.collect()
    ]


def test_encode_preserves_part_file_order_regardless_of_file_size(spark, tmp_path):
    parts = [
        [(9, "a")],
        [(n, prose(n, 50)) for n in (7, 8, 1)],
        [(5, prose(5, 900))],
        [(0, "b")],
    ]
    for part_index, rows in enumerate(parts):
        write_tables(tmp_path, documents=rows)
        (tmp_path / "documents.parquet").rename(
            tmp_path / f"part-{part_index:05}.parquet"
        )
    encoded_df = corpus_pipeline.encode(
        spark, spark.read.parquet(str(tmp_path)), "unused"
    )
    assert [row.doc_id for row in encoded_df.orderBy("start").collect()] == [
        9,
        7,
        8,
        1,
        5,
        0,
    ]

    repartitioned_df = spark.read.parquet(str(tmp_path)).repartition(2)
    rows = (
        corpus_pipeline.encode(spark, repartitioned_df, "unused")
        .orderBy("start")
        .collect()
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_handles_empty_inputs(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=[], labels=[], benchmark=[])
    result_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/tokens")
    assert (tmp_path / "tokens/index").exists()
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
