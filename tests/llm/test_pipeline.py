"""Test the pipeline end to end on the sample corpus with injected test documents."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import documents, edge_case_rows, query_sample_corpus, random_text
from tests.support import sample_data, session_with


def test_drops_injected_bad_documents_and_encodes_clean_ones(spark, tmp_path):
    ((benchmark_text,),) = query_sample_corpus("SELECT min(text) FROM benchmark")
    ((clean_text,),) = query_sample_corpus(
        "SELECT max_by(text, n_chars) FROM documents JOIN labels USING (doc_id) WHERE toxic = 0"
    )
    text_a, text_b, text_c, text_d = (
        " ".join(clean_text.split()[start:800:4]) for start in range(4)
    )
    # The insults are test data for the toxicity filter.
    expected_dropped = {
        -1: f"{text_a} you stupid idiot, worthless moron",
        -3: text_b,
        -4: f"{text_c} the end",
        -6: f"{text_d} {benchmark_text}",
    }
    expected_retained = {-2: text_b.encode().upper().decode(), -5: text_c, -7: None}
    injected_rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in (expected_dropped | expected_retained).items()
    ]
    for name in ("documents", "labels", "benchmark"):
        sample_table = pq.read_table(f"{sample_data('sf0.01')}/{name}.parquet")
        injected_table = pa.Table.from_pylist(
            injected_rows if name == "documents" else [], sample_table.schema
        )
        pq.write_table(
            pa.concat_tables([sample_table, injected_table]),
            tmp_path / f"{name}.parquet",
        )

    encoded_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()

    expected_digests = {
        doc_id: sha256((text or "").encode()).hexdigest()
        for doc_id, text in expected_retained.items()
    }
    assert {
        row.doc_id: row.decoded_sha256 for row in encoded_rows if row.doc_id < 0
    } == expected_digests
    assert len({row.decoded_sha256 for row in encoded_rows}) == len(encoded_rows) > 700


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    input_df = documents(spark, [*edge_case_rows(), (77, random_text(1, 3))])
    result_df = stage(spark, input_df, sample_data("sf0.001"))
    assert result_df.filter("doc_id = 77").count() == 1
    assert result_df.dtypes == input_df.dtypes or name == "byte_bpe"
    assert stage(spark, input_df.limit(0), sample_data("sf0.001")).isEmpty()


@pytest.mark.parametrize(("chosen", "most"), [(None, 4 << 20), (500_000, 1 << 19)])
def test_arrow_batches_respect_default_or_configured_size_limit(spark, chosen, most):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows], "size": [batch.nbytes]})

    session = session_with(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": chosen} if chosen else {}
    )
    input_df = session.range(0, 1200, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) AS text"
    )
    corpus_pipeline.tokenize(session, input_df, sample_data("sf0.001"))
    batch_stats = input_df.mapInArrow(measure_batches, "rows long, size long").collect()

    assert sum(batch.rows for batch in batch_stats) == 1200
    assert max(batch.size for batch in batch_stats) < most
