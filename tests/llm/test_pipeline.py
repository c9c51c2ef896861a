"""End-to-end tests of the pipeline stages, and of every query on empty tables."""

import pytest

import corpus_pipeline
from drawsight.llm import queries
from drawsight.workspace import materialize_as_parquet
from tests.helpers import collect_records
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, table


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, data_dir):
    docs = queries.read(spark, data_dir)
    edge_case_rows = [
        (-1 - index, text, "x") for index, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, "the and of", None)]
    docs = docs.unionByName(
        table(spark, edge_case_rows * 2, "doc_id long, text string, score string"),
        allowMissingColumns=True,
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_as_parquet(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_dtypes
        stage_outputs.append(
            {row["doc_id"]: row["text"] for row in collect_records(docs)}
        )
    language_filtered, quality_filtered, deduplicated, trimmed = stage_outputs

    labels = collect_by_id(queries.read(spark, data_dir, "labels"))
    clean_ids = {
        doc_id for doc_id, row in labels.items() if row["quality"] and not row["toxic"]
    }
    assert -1 not in language_filtered and len(
        clean_ids - quality_filtered.keys()
    ) <= 0.01 * len(clean_ids)
    assert len((labels.keys() - clean_ids) & quality_filtered.keys()) <= 0.05 * len(
        labels.keys() - clean_ids
    )
    assert len(set(deduplicated.values())) == len(deduplicated) < len(quality_filtered)
    assert (
        trimmed.keys() <= deduplicated.keys()
        and 0
        < sum(trimmed.get(doc_id) != text for doc_id, text in deduplicated.items())
        < len(trimmed) / 2
    )
    pieces = collect_records(corpus_pipeline.STAGES[-1][1](spark, docs, data_dir))
    assert {piece["doc_id"] for piece in pieces} == trimmed.keys()


@pytest.mark.parametrize(
    "query",
    [
        queries.token_file_index,
        queries.quality_verdicts,
        queries.embedding_components,
        queries.packed_pieces,
        queries.repeated_passages,
        queries.simhash_components,
        queries.quality_grades,
        queries.sentence_piece_digests,
        queries.language_predictions,
        queries.language_model_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "embeddings"):
        queries.read(spark, small_dir, name).limit(0).write.parquet(
            f"{directory}/{name}.parquet"
        )
    return str(directory)
