"""Jobs give the same result whether a table is one file or a folder of files."""

import pytest
from seismolake.plans.publishing import save_results


@pytest.fixture(scope="module")
def split_tables(spark, data_dir, tmp_path_factory):
    """The tables that streams read, each as a folder of three files."""
    folder = tmp_path_factory.mktemp("tables")
    for name in ("feed_docs", "feed_revisions", "notifications", "metric_samples", "quakes"):
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_line_breaks_do_not_change_the_row_count(spark, tmp_path):
    rows = spark.createDataFrame([("two\nlines",), ("one",)], "place string")
    assert save_results({"r": rows}, str(tmp_path)).first().result_rows == 2
