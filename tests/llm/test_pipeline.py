"""Test the corpus pipeline stage by stage and end to end."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quotelake.llm.recipe import tokenizer_file
from quotelake.workspace import get_shared_dir, stage
from tests.builders import make_arrow_table
from tests.comparison import to_multiset
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

FOOTER = "Printed on recycled paper."
CLEAN = range(60)
JUNK = range(100, 130)
REWRAPPED = 200


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, f"{prose(rng, 70)}\n{FOOTER}", "rare" if doc_id < 5 else "web")
        for doc_id in CLEAN
    ]
    rows += [(doc_id, prose(rng, 70).replace(" ", "!! "), "web") for doc_id in JUNK]
    text = prose(rng, 200)
    rows += [
        (REWRAPPED - 1, text, "web"),
        (REWRAPPED, text.replace("a ", "a\n", 12), "web"),
    ]
    rows += [(*row, None) for row in make_edge_case_rows()]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in CLEAN)}
        for doc_id in [*CLEAN[::2], *JUNK[::2]]
    ]
    pq.write_table(
        make_arrow_table(labels, "doc_id long, quality int"),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def tables(spark, corpus_dir):
    """Run the stages in order and return the input documents followed by each stage's output."""
    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], corpus_dir)))
    return stage_dfs


def test_intermediate_stages_preserve_schema(tables):
    for df in tables[1:-1]:
        assert df.dtypes == tables[0].dtypes
        assert to_multiset(
            df.select("score", "row", "copies").distinct()
        ) == to_multiset([("mine",) * 3])


def test_stages_filter_deduplicate_and_mix_documents(tables):
    _, filtered, line_deduped, doc_deduped, mixed = (df.collect() for df in tables[:-1])
    assert set(CLEAN) <= {row.doc_id for row in filtered}
    assert not set(JUNK) & {row.doc_id for row in filtered}

    assert Counter(row.doc_id for row in line_deduped) == Counter(
        row.doc_id for row in filtered
    )
    assert [row.doc_id for row in line_deduped if FOOTER in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in line_deduped)

    assert REWRAPPED in {row.doc_id for row in line_deduped} - {
        row.doc_id for row in doc_deduped
    }
    assert {*CLEAN, REWRAPPED - 1} <= {row.doc_id for row in doc_deduped}
    assert max(to_multiset(doc_deduped).values()) == 1

    assert set(mixed) <= set(doc_deduped)
    assert [count for row, count in Counter(mixed).items() if row.source == "rare"] == [
        3
    ] * 5


def test_packed_sequences_decode_to_mixed_documents(tables):
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    chunks = to_multiset(tables[-1].select("doc_id", "doc_tokens", "start", "ids"))
    decoded = Counter()
    for (*doc_key, start, _), copies in chunks.items():
        if start == 0:
            doc_chunks = sorted(
                chunk[2:] for chunk in chunks if list(chunk[:2]) == doc_key
            )
            *ids, eos_id = np.frombuffer(
                b"".join(chunk_bytes for _, chunk_bytes in doc_chunks), "<u4"
            ).tolist()
            decoded[doc_key[0], tokenizer.decode(ids), eos_id] = copies
    assert decoded == to_multiset(tables[-2].selectExpr("doc_id", "text", "0"))


def test_end_to_end_run_matches_stages_and_cleans_up_scratch_data(
    spark, corpus_dir, tables
):
    assert to_multiset(corpus_pipeline.run(spark, corpus_dir)) == to_multiset(
        tables[-1]
    )
    assert not list(Path(get_shared_dir(spark)).glob("scratch-*"))


def test_empty_input_returns_no_rows(spark, corpus_dir):
    for _, transform in corpus_pipeline.STAGES:
        assert transform(spark, documents(spark, []), corpus_dir).collect() == []
