"""Test the pipeline on a synthetic corpus with rows for every filter stage to reject."""

import pytest

import corpus_pipeline
from sessionflow.runtime import materialize
from tests.llm.support import (
    sort_rows,
    create_corpus_df,
    edited,
    enumerate_texts,
    generate_words,
)
from tests.llm.test_packing import expected_pieces, get_validated_sequence_lengths
from tests.llm.test_quality_rules import GROUP_COLUMNS
from tests.llm.test_toxicity import INSULTS, insert_insult
from tests.support import make_df

BENCHMARK_ITEM = generate_words("item", 30)
CLEAN_ROWS = enumerate_texts(generate_words(n, 100 + 3 * n) for n in range(200))
REJECTED_TEXTS_BY_STAGE = {
    "toxicity": [
        insert_insult(generate_words(-n, 120), n, INSULTS[n % 4]) for n in range(1, 81)
    ],
    "quality_rules": [
        None,
        "",
        "too short",
        ["again"] * 90,
        [f"{w}$" for w in generate_words("$", 90)],
    ],
    "near_duplicates": [
        CLEAN_ROWS[0][1],
        CLEAN_ROWS[0][1].upper(),
        edited(CLEAN_ROWS[99][1].split(), 5, 0),
    ],
    "decontamination": [
        generate_words("a", 90) + BENCHMARK_ITEM,
        edited(BENCHMARK_ITEM, 4, 0) + generate_words("b", 90),
    ],
}
REJECTED_ROWS_BY_STAGE = {
    name: enumerate_texts(texts, 1000 * n)
    for n, (name, texts) in enumerate(REJECTED_TEXTS_BY_STAGE.items(), 1)
}


def write_data_dir(spark, data_dir, rows):
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_ROWS[:150]]
    labels += [(doc_id, 1) for doc_id, _ in REJECTED_ROWS_BY_STAGE["toxicity"][:60]]
    tables = {
        "documents": create_corpus_df(
            spark, [(*row, "en", None) for row in rows], GROUP_COLUMNS
        ),
        "labels": make_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": make_df(
            spark,
            enumerate_texts([BENCHMARK_ITEM, None]),
            "item_id bigint, text string",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir), tables["documents"]


def test_each_stage_drops_expected_rows_and_clean_documents_are_packed(spark, tmp_path):
    remaining_rows = {
        row for rows in (CLEAN_ROWS, *REJECTED_ROWS_BY_STAGE.values()) for row in rows
    }
    data_dir, documents_df = write_data_dir(
        spark, tmp_path, [*remaining_rows, CLEAN_ROWS[5]]
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(REJECTED_ROWS_BY_STAGE)
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, documents_df, data_dir), name)
        remaining_rows -= set(REJECTED_ROWS_BY_STAGE[name])
        assert filtered_df.dtypes == documents_df.dtypes
        assert set(sort_rows(filtered_df.select("doc_id", "text"))) == remaining_rows
        documents_df = filtered_df
    pieces = packing_stage(spark, documents_df, data_dir).collect()
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(
        expected_pieces(CLEAN_ROWS, 1024)
    )
    assert max(map(sum, get_validated_sequence_lengths(pieces))) <= 1024


def test_cli_writes_stage_outputs_and_reports_row_counts(spark, tmp_path, capsys):
    data_dir, _ = write_data_dir(
        spark, tmp_path, [*CLEAN_ROWS[:3], (500, "too short"), (501, CLEAN_ROWS[0][1])]
    )
    corpus_pipeline.main(["--data", data_dir, "--output", f"{tmp_path}/prepared"])
    pieces = spark.read.parquet(f"{tmp_path}/prepared/5_packing").collect()
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(
        expected_pieces(CLEAN_ROWS[:3], 1024)
    )
    assert (
        "|quality_rules|5|4|\n|near_duplicates|4|3|"
        in capsys.readouterr().out.replace(" ", "")
    )


@pytest.mark.parametrize(
    "rows", [[], CLEAN_ROWS[:3]], ids=["no documents", "only clean documents"]
)
def test_end_to_end_run_with_no_rejected_rows(spark, tmp_path, rows):
    data_dir, _ = write_data_dir(spark, tmp_path, rows)
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(
        expected_pieces(rows, 1024)
    )
