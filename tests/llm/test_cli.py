from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from martwright.llm.cli import main
from martwright.llm.queries import COUNTING_MODEL, TRAINING_TOKENIZER, tokenizer_path
from tests.llm.support import prose
from tests.support.frames import make_df

INPUT_SCHEMA = (
    "doc_id bigint, page_id bigint, item_id bigint, quality int, "
    + ", ".join(
        f"{name} string" for name in ("text", "html", "url", "host", "path", "verdict")
    )
)


def test_each_command_writes_one_row_for_single_row_input(spark, tmp_path):
    input_path = tmp_path / "table"
    tokenizer_args = f"--tokenizer {tokenizer_path(TRAINING_TOKENIZER)} --end-id 2"
    make_df(
        spark,
        INPUT_SCHEMA,
        [(1, 1, 1, 1, prose(1), "<p>", "http://a/", "a", "/", "block")],
    ).write.parquet(str(input_path))
    main(f"write-warc --pages {input_path} --output {tmp_path}/warc".split(), spark)
    output_subdirs = {
        f"salvage-warc --archives {tmp_path}/warc": "records",
        f"judge-urls --pages {input_path} --rules {input_path}": "",
        f"scan-licenses --files {input_path}": "",
        f"judge-quality --docs {input_path}": "",
        f"score-quality --docs {input_path} --labels {input_path}": "",
        f"drop-near-duplicates --docs {input_path}": "",
        f"find-contamination --docs {input_path} --benchmark {input_path}": "",
        f"count-tokens --docs {input_path} --model {tokenizer_path(COUNTING_MODEL)}": "",
        f"write-tokens --docs {input_path} {tokenizer_args}": "manifest",
        f"pack --docs {input_path} {tokenizer_args}": "",
    }

    def run_and_count_rows(command):
        output_dir = tmp_path / command.split()[0]
        main([*command.split(), "--output", str(output_dir)], spark)
        return spark.read.parquet(str(output_dir / output_subdirs[command])).count()

    with ThreadPoolExecutor(max_workers=5) as pool:
        assert list(pool.map(run_and_count_rows, output_subdirs)) == [1] * len(
            output_subdirs
        )
