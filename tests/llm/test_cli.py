import pytest

from rimeway.llm.cli import main
from rimeway.sources.tables import publish
from tests.llm.corpus import create_corpus_df


def test_writes_report_to_table_with_same_name(spark, tmp_path):
    pages_df = create_corpus_df(
        spark, "pages", [(1, "u", "<nav>Home</nav><p>Ice ahead.")]
    )
    publish(pages_df, str(tmp_path), "pages.parquet")
    main(["page_texts", "--data", str(tmp_path), "--output", str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out" / "page_texts"))
    assert output_df.collect() == [(1, "u", "Ice ahead.", 10)]


def test_help_describes_reports(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "page_texts: The main text of each page." in capsys.readouterr().out
