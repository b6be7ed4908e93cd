import subprocess
import sys
from collections import Counter

from pyspark import cloudpickle
from tokenizers import Tokenizer

import corpus_pipeline
from offercast.llm import (
    components,
    kneser_ney,
    near_duplicates,
    quality,
    shingles,
    token_files,
    vector_search,
)
from offercast.llm.batches import register_pickle_by_value
from offercast.llm.queries import get_default_tokenizer_path
from offercast.sources.folders import stage
from tests.llm.corpora import documents, generate_text, with_conflicting_columns


def test_each_stage_processes_previous_stage_output(spark):
    article = "\n".join(generate_text(100 + line, 12) for line in range(8))
    rows = [(i, generate_text(i, 90), "en", "ab"[i % 2]) for i in range(12)]
    rows += [
        (20, article),
        (21, generate_text(21, 40_000)),
        (None, generate_text(22, 90), None, None),
        rows[1],
    ]
    rows += [
        (30, None),
        (31, ""),
        (32, "buy now " * 50),
        (40, article),
        (50, rows[0][1] + " more"),
    ]
    docs = with_conflicting_columns(documents(rows))
    results = [docs]
    for _, apply_stage in corpus_pipeline.STAGES:
        results.append(stage(apply_stage(spark, results[-1], "unused")))
    input_ids, filtered_ids, trimmed_ids, deduped_ids, mixed_ids = (
        Counter(row.doc_id for row in df.collect()) for df in results[:-1]
    )

    assert all(df.columns == docs.columns for df in results[:-1])
    assert (
        set(input_ids - filtered_ids),
        set(filtered_ids - trimmed_ids),
        set(trimmed_ids - deduped_ids),
    ) == ({30, 31, 32}, {40}, {1, 50})
    assert set(mixed_ids) <= set(deduped_ids)
    assert max(mixed_ids.values()) == 2

    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    remaining_tokens = Counter()
    for row in results[-2].collect():
        remaining_tokens[row.doc_id] += len(tokenizer.encode(row.text).ids)
    for row in results[-1].collect():
        remaining_tokens[row.doc_id] -= row.n_tokens
    assert set(remaining_tokens.values()) == {0}


def test_empty_corpus_returns_no_batches(spark, tmp_path):
    documents([]).selectExpr("*", "0L AS n_chars").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []


def test_task_functions_unpickle_without_package_installed(tmp_path):
    register_pickle_by_value()
    tasks = [
        components._union_find,
        kneser_ney._emit_bigram_lookups,
        kneser_ney._resolve_bigram_lookups,
        near_duplicates._sketch_batches,
    ]
    tasks += [
        quality._compute_batch_statistics,
        shingles._filter_similar_pairs,
        token_files._write_files,
        vector_search._search_blocks,
    ]
    script = "import pickle, sys; sys.modules['offercast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(tasks),
        cwd=tmp_path,
        check=True,
    )
