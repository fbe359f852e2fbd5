from tests.llm.support import assert_matches_definition
from tests.support import get_test_data_path
from tierhouse.llm.__main__ import main


def test_cli_writes_full_query_result(spark, tmp_path):
    data_dir = get_test_data_path("sf0.001")
    output_path = str(tmp_path / "result")
    main(["deduplicated_lines", "--tables", data_dir, "--output", output_path])
    assert_matches_definition(
        spark.read.parquet(output_path), data_dir, "deduplicated_lines"
    )
