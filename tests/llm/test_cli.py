from pyspark.sql import functions as F

from reviewtide.llm.cli import COMMANDS, main
from reviewtide.llm.queries import COUNTING_TOKENIZER
from reviewtide.llm.tokens import resolve_tokenizer_path
from reviewtide.llm.warc import Message, read_warc
from tests.llm.corpora import make_documents_df, generate_text


def test_every_command_writes_output(spark, tmp_path):
    input_path = f"{tmp_path}/input"
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    id_cols = dict.fromkeys(["page_id", "item_id"], F.col("doc_id"))
    extra_cols = {
        "html": F.col("text"),
        "url": F.lit("http://a.example"),
        "lang": F.lit("xx"),
    }
    docs_df = make_documents_df(
        spark,
        [(1, generate_text(1, 60)), (2, generate_text(1, 60)), (3, "short")],
        partitions=1,
    )
    docs_df.withColumns(id_cols | extra_cols).write.parquet(input_path)
    expected_row_counts = {
        "extract": 3,
        "licenses": 3,
        "filter": 2,
        "deduplicate --threshold 0.9": 2,
        "cut-repeats": 3,
        f"decontaminate --benchmark {input_path}": 1,
        f"count-tokens --tokenizer {tokenizer_path}": 2,
        f"pack --tokenizer {tokenizer_path} --end-id 0": 1,
        "shard --shards 2": 3,
    }
    assert {
        command_line.split()[0] for command_line in expected_row_counts
    } == COMMANDS.keys() - {"derive"}
    for command_line, expected_count in expected_row_counts.items():
        command, *options = command_line.split()
        main([command, input_path, f"{tmp_path}/{command}", *options], spark)
        assert spark.read.parquet(f"{tmp_path}/{command}").count() == expected_count

    # Build a synthetic WARC archive.
    record = Message("WARC/1.1", [("WARC-Type", "response")], b"<p>text").to_record()
    (tmp_path / "crawl.warc").write_bytes(record)
    main(["derive", f"{tmp_path}/crawl.warc", f"{tmp_path}/derived"], spark)
    assert read_warc(spark, f"{tmp_path}/derived").count() == 2
