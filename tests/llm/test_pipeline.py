import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reviewtide.cluster import materialize_as_parquet
from reviewtide.llm.queries import PACKING_TOKENIZER
from reviewtide.llm.tokens import resolve_tokenizer_path
from tests.llm.corpora import make_documents_df, replace_random_words, generate_text

BENCHMARK_ITEM = generate_text(500, 30)


def write_corpus(spark, data_dir, rows):
    columns = {
        "lang": F.lit("xx"),
        "source": F.lit(None).cast("string"),
        "block": F.lit("mine"),
    }
    docs_df = make_documents_df(spark, rows).withColumns(
        columns | {"n_chars": F.length("text").cast("long")}
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = make_documents_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs_df


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(20)} | {
        None: generate_text(99, 200)
    }
    dirty_texts = {
        30: None,
        31: "",
        32: generate_text(32, 200).upper(),
        40: clean_texts[1],
        41: replace_random_words(clean_texts[2], 0, 2),
        50: f"{generate_text(50, 200)}[{clean_texts[3][:400]}]",
        60: f"{generate_text(60, 200)} {replace_random_words(BENCHMARK_ITEM, 0, 3)}",
    }
    docs_df, expected_texts = (
        write_corpus(spark, tmp_path, (clean_texts | dirty_texts).items()),
        clean_texts | dirty_texts,
    )
    dropped_ids = {
        "quality_rules": {30, 31, 32},
        "near_duplicates": {40, 41},
        "decontamination": {60},
    }
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        result_df = materialize_as_parquet(stage(spark, docs_df, str(tmp_path)), name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df, expected_texts = result_df, {
            doc_id: expected_texts[doc_id]
            for doc_id in expected_texts.keys() - dropped_ids.get(name, set())
        }
        if name == "repeated_passages":
            expected_texts[50] = f"{generate_text(50, 200)}[]"
        assert {row.doc_id: row[1:] for row in docs_df.collect()} == {
            doc_id: (text, "xx", None, "mine", len(text))
            for doc_id, text in expected_texts.items()
        }

    token_bytes_by_doc = dict.fromkeys(expected_texts, b"")
    for segment in (
        packing_stage(spark, docs_df, str(tmp_path)).orderBy("start").collect()
    ):
        token_bytes_by_doc[segment.doc_id] += segment.ids
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in expected_texts.items():
        assert np.frombuffer(token_bytes_by_doc[doc_id], "<u4").tolist() == [
            *tokenizer.encode(text).ids,
            1,
        ]


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    write_corpus(spark, tmp_path, [(1, None), (1, None), (None, "")])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
